"""CSV sources and sinks.

Reading always uses an explicit schema (never inference). A quoted value may hold
line breaks, so where a record begins depends on all quotes before it in its file.
One large file is still read by many tasks: each line first tells how it ends when it
begins inside quotes and when it begins outside, these steps are combined over a part
of the file, and then over the parts.

The dashboard export writes `;`-separated text with a header, text values quoted with
inner quotes doubled, numbers and dates bare, and NULL as an empty field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimsieve import schemas
from claimsieve.sources.store import DqStore


#: A quoted value, in which two quotes stand for one, as far as its closing quote.
QUOTED = r'[^"]*+(?:""[^"]*+)*+"'


def _unclosed(fields: Column) -> Column:
    """Whether fields, each after a comma, end inside quotes."""
    return F.contains(F.regexp_replace(fields, f',"{QUOTED}[^,]*+', ""), F.lit(',"'))


def _combined(steps: DataFrame, order: Window) -> DataFrame:
    """`if_outside` and `if_inside` tell whether a step ends inside quotes if it begins
    outside or inside them. Make them tell it of all steps up to this one."""
    turns, fixed = F.col("if_outside") & ~F.col("if_inside"), F.col("if_outside") == F.col("if_inside")
    steps = steps.withColumn("_turns", F.sum(turns.cast("int")).over(order))
    # The last step that ends in one way however it begins, and the turns after it.
    steps = steps.withColumn("_fixed", F.last(F.when(fixed, F.struct("if_outside", "_turns")), ignorenulls=True).over(order))
    turned = (F.col("_turns") - F.coalesce("_fixed._turns", F.lit(0))) % 2 == 1
    return steps.withColumns({
        "if_outside": F.coalesce("_fixed.if_outside", F.lit(False)) != turned,
        "if_inside": F.coalesce("_fixed.if_outside", F.lit(True)) != turned,
    }).drop("_turns", "_fixed")


def _records(spark: SparkSession, path: str) -> DataFrame:
    """The records of files as text, without the first one of each file."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("at"), "value",
    )
    rest = F.regexp_replace("value", f"^{QUOTED}[^,]*+", "")
    lines = lines.withColumns({
        "if_outside": _unclosed(F.concat(F.lit(","), "value")),
        "if_inside": F.when(F.col("value").rlike(f"^{QUOTED}"), _unclosed(rest)).otherwise(True),
    })
    # A part is what one task reads of a file at most.
    inside_part = Window.partitionBy("file", "part").orderBy("at")
    lines = _combined(lines, inside_part).withColumns({
        "begins_if_outside": ~F.lag("if_outside", 1, False).over(inside_part),
        "begins_if_inside": ~F.lag("if_inside", 1, True).over(inside_part),
    })
    parts = lines.groupBy("file", "part").agg(
        F.max_by(F.struct("if_outside", "if_inside"), "at").alias("ends"),
        F.max(F.when(F.col("begins_if_outside"), F.col("at"))).alias("last_if_outside"),
        F.max(F.when(F.col("begins_if_inside"), F.col("at"))).alias("last_if_inside"),
    )
    inside_file = Window.partitionBy("file").orderBy("part")
    parts = _combined(parts.select("*", "ends.*"), inside_file)
    parts = parts.withColumn("inside", F.lag("if_outside", 1, False).over(inside_file))
    last = F.when(F.col("inside"), F.col("last_if_inside")).otherwise(F.col("last_if_outside"))
    parts = parts.withColumn("last", last).select(
        "file", "part", "inside",
        F.last("last", ignorenulls=True).over(inside_file.rowsBetween(Window.unboundedPreceding, -1)).alias("continued"),
    )
    begins = F.when(F.col("inside"), F.col("begins_if_inside")).otherwise(F.col("begins_if_outside"))
    own = F.max(F.when(begins, F.col("at"))).over(inside_part)
    placed = lines.join(parts, ["file", "part"]).select(
        "file", F.coalesce(own, "continued").alias("record"), "at", "value",
        ((F.col("part") == 0) & (F.row_number().over(inside_part) == 1)).alias("first"),
    )
    text = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "value"))), lambda line: line["value"]), "\n")
    records = placed.groupBy("file", "record").agg(text.alias("text"), F.bool_or("first").alias("first"))
    return records.where(~F.col("first") & (F.col("text") != "")).select("text")


def load_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Comma-separated, `"`-quoted UTF-8 files with a header line; columns bound
    by position to `schema`. An unquoted `\\N` reads as NULL, a quoted one as text, and
    an empty field as empty text. Values keep their spaces, backslashes and line
    breaks; text that does not read as its column's type becomes NULL, as do fields
    that a record lacks. Lines without any text are no records."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), "text"), F.lit(f',("{QUOTED}[^,]*+|[^,]*+)'), 1)
    rows = _records(spark, path).select(fields.alias("fields"))

    def value(at: int) -> Column:
        field = F.get("fields", F.lit(at))
        unquoted = F.replace(F.regexp_replace(field, f'^"({QUOTED[:-1]})"', "$1"), F.lit('""'), F.lit('"'))
        return F.when(field.startswith('"'), unquoted).when(field != "\\N", field)

    return rows.select(*[value(at).try_cast(f.dataType).alias(f.name) for at, f in enumerate(schema.fields)])


def load_reference_csv(store: DqStore, folder: str) -> None:
    """Load facilities.csv, providers.csv and patients.csv of a folder (files, or
    folders of part files) into the reference tables of a quality database."""
    store.load_reference(*[
        load_csv(store.spark, f"{folder.rstrip('/')}/{name}.csv", schemas.TABLES[name][0])
        for name in ("facilities", "providers", "patients")
    ])


def export_csv(df: DataFrame, path: str, sep: str = ";", null: str = "") -> None:
    """Replace the export at `path` with `df` as separator-delimited text. Each
    part begins with the header; an empty table is a header alone."""
    fields = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.StringType):
            c = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
        fields.append(F.coalesce(c.cast("string"), F.lit(null)))
    header = sep.join(df.columns)
    # The lower 33 bits number the rows of a part.
    first = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0
    line = F.concat_ws(sep, *fields)
    lines = df.select(F.when(first, F.concat(F.lit(header + "\n"), line)).otherwise(line).alias("value"))
    if df.isEmpty():
        lines = df.sparkSession.createDataFrame([(header,)], "value string")
    lines.write.mode("overwrite").text(path)


def write_dataset(tables: dict[str, DataFrame], folder: str) -> None:
    """Write tables as comma-separated files that `load_csv` reads back
    unchanged, one `<name>.csv` folder each, NULL as an unquoted `\\N`."""
    for name, df in tables.items():
        export_csv(df, f"{folder.rstrip('/')}/{name}.csv", sep=",", null="\\N")
