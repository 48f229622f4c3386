"""Landed claim CSV lines -> staging rows, with malformed lines set aside.

Landed files arrive as one row per physical line (file_name, line_no,
received_at, line). Parsing is pure Spark SQL, so it runs in the JVM inside
generated code:

* only the earliest delivery of each file name counts; repeated copies of a
  line (same file, delivery and line number) count once;
* a trailing carriage return is removed; line 1 (the header) and empty lines
  are skipped;
* a line is valid when one anchored regular expression matches it as exactly
  twelve comma-separated fields, each either quoted (`"..."`, with `""` for a
  quote) or unquoted (not starting with a quote, no comma). An unbalanced
  quote, or too few or too many fields, fails the match;
* the fields of a valid line are cut out by a second expression, unquoted,
  and `\\N` becomes NULL while an empty field stays the empty string;
* batch_id must be digits and loaded_at `yyyy-MM-dd HH:mm:ss` naming a real
  time, else the line is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsieve.schemas import CLAIMS_RAW_COLUMNS

N_FIELDS = len(CLAIMS_RAW_COLUMNS)
# Possessive, so that a long quoted field needs no deep stack.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD = r"(?:" + _QUOTED + r'|[^,"][^,]*|)'
LINE_PATTERN = r"\A" + _FIELD + r"(?:," + _FIELD + r"){" + str(N_FIELDS - 1) + r"}\z"
TOKEN_PATTERN = r"(" + _QUOTED + r'|[^,"][^,]*|)(?:,|\z)'
LOADED_AT_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
NULL_TOKEN = "\\N"


def strip_cr(line: Column) -> Column:
    return F.regexp_replace(line, r"\r\z", "")


def first_deliveries(landing: DataFrame) -> DataFrame:
    """Lines of the earliest delivery of each file name, copies removed."""
    first = landing.groupBy("file_name").agg(F.min("received_at").alias("_first_at"))
    return (
        landing.dropDuplicates(["file_name", "received_at", "line_no"])
        .join(first, "file_name")
        .where(F.col("received_at") == F.col("_first_at"))
        .drop("_first_at")
    )


def _unquote(token: Column) -> Column:
    inner = F.substring(token, F.lit(2), F.length(token) - F.lit(2))
    return (
        F.when(token == F.lit(NULL_TOKEN), F.lit(None).cast("string"))
        .when(token.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"')))
        .otherwise(token)
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Classify data lines and cut valid ones into fields.

    Input: file_name, line_no, received_at, line. Output: those columns plus
    `text` (line without its carriage return), `valid` and the twelve staging
    columns (NULL on rejected lines). Header and empty lines are dropped.
    """
    text = strip_cr(F.col("line"))
    data = lines.withColumn("text", text).where((F.col("line_no") != 1) & (F.col("text") != F.lit("")))
    tokens = F.slice(F.regexp_extract_all(F.col("text"), F.lit(TOKEN_PATTERN), 1), 1, N_FIELDS)
    parsed = data.withColumn("_shape_ok", F.col("text").rlike(LINE_PATTERN)).withColumn(
        "_f", F.when(F.col("_shape_ok"), F.transform(tokens, _unquote))
    )
    fields = {name: F.col("_f")[i] for i, name in enumerate(CLAIMS_RAW_COLUMNS)}
    batch_ok = fields["batch_id"].rlike(r"\A[0-9]+\z") & fields["batch_id"].try_cast("int").isNotNull()
    loaded_ts = F.when(
        fields["loaded_at"].rlike(LOADED_AT_PATTERN),
        fields["loaded_at"].try_cast("timestamp_ntz"),
    )
    valid = F.coalesce(F.col("_shape_ok") & batch_ok & loaded_ts.isNotNull(), F.lit(False))
    out_cols = []
    for name in CLAIMS_RAW_COLUMNS:
        if name == "batch_id":
            value = fields[name].try_cast("int")
        elif name == "loaded_at":
            value = loaded_ts
        else:
            value = fields[name]
        out_cols.append(F.when(F.col("_valid"), value).alias(name))
    return parsed.withColumn("_valid", valid).select(
        "file_name", "line_no", "received_at", "text", F.col("_valid").alias("valid"), *out_cols
    )


def loaded_rows(parsed: DataFrame) -> DataFrame:
    """The staging rows of valid lines, in staging column order."""
    return parsed.where("valid").select(*CLAIMS_RAW_COLUMNS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Rejected data lines with their file, delivery, line number and text."""
    return parsed.where(~F.col("valid")).select("file_name", "received_at", "line_no", F.col("text").alias("line"))


def claims_from_landing(landing: DataFrame) -> DataFrame:
    """Staging rows of every file's first delivery."""
    return loaded_rows(parse_lines(first_deliveries(landing)))


def landing_file_audit(landing: DataFrame) -> DataFrame:
    """Per file delivery: physical lines, data lines, rejected lines, and
    whether an earlier delivery of the same name exists."""
    parsed = parse_lines(landing)
    per_delivery_lines = landing.groupBy("file_name", "received_at").agg(F.count(F.lit(1)).alias("lines"))
    per_delivery_data = parsed.groupBy("file_name", "received_at").agg(
        F.count(F.lit(1)).alias("data_lines"), F.count_if(~F.col("valid")).alias("rejected_lines")
    )
    earlier = Window.partitionBy("file_name").orderBy("received_at")
    return (
        per_delivery_lines.join(per_delivery_data, ["file_name", "received_at"], "left")
        .select(
            "file_name",
            "received_at",
            F.col("lines").cast("long"),
            F.coalesce("data_lines", F.lit(0)).cast("long").alias("data_lines"),
            F.coalesce("rejected_lines", F.lit(0)).cast("long").alias("rejected_lines"),
        )
        .withColumn("repeat_delivery", F.row_number().over(earlier) > 1)
    )
