"""Profiles of the staging and reference tables, read before any rule runs.

All profiles are single grouped aggregates over a pruned scan (only the
columns they read), so they cost one pass and a shuffle of one row per group
and map task. Samples use `row_number() <= n`, which Spark executes with a
partial window group limit before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsieve.functions.columns import (
    blank,
    is_plain_amount,
    lenient_date,
    plain_amount,
    present,
    strict_date,
)
from claimsieve.functions.rules import DEFAULT_AS_OF
from claimsieve.operators.lookup import dimension_join_key, spread_join_key
from claimsieve.operators.metrics import first_rows_per_group
from claimsieve.operators.ranking import running_total
from claimsieve.schemas import CLAIMS_RAW_COLUMNS, REFERENCE_TABLE_SPECS, TableSpec

# A number as people write it: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent, surrounding whitespace.
NUMBER_PATTERN = r"\A\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"

#: Columns of the reference tables in one layout.
REFERENCE_COLUMNS = (
    "table_name", "record_id", "facility_name", "npi", "provider_name", "specialty", "facility_id", "mrn", "first_name",
    "last_name", "dob", "gender", "city", "state_code",
)

BUSINESS_KEY_RAW = ("patient_id", "service_date", "icd10_code", "paid_amount")


def staged_order(first: tuple[str, ...] = ("loaded_at", "claim_id")) -> list[Column]:
    """The stable listing order: the given columns, then the remaining staging
    columns in table order; ascending, NULLs first, code-point order."""
    rest = [c for c in CLAIMS_RAW_COLUMNS if c not in first]
    return [F.col(c).asc_nulls_first() for c in list(first) + rest]


def batch_counts(raw: DataFrame) -> DataFrame:
    return raw.groupBy("batch_id").agg(F.count(F.lit(1)).alias("count_records")).orderBy("batch_id")


def table_counts(facilities: DataFrame, providers: DataFrame, patients: DataFrame, raw: DataFrame) -> DataFrame:
    """One row with the four table sizes; four one-row aggregates, joined."""
    parts = [
        facilities.agg(F.count(F.lit(1)).alias("facilities_cnt")),
        providers.agg(F.count(F.lit(1)).alias("providers_cnt")),
        patients.agg(F.count(F.lit(1)).alias("patients_cnt")),
        raw.agg(F.count(F.lit(1)).alias("claims_raw_cnt")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.crossJoin(p)  # each side is exactly one row
    return out


def date_profile(raw: DataFrame) -> DataFrame:
    d = lenient_date("service_date")
    return raw.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("row_cnt"),
        F.count_if(d.isNull()).alias("invalid_service_date_rows"),
        F.min(d).alias("min_service_date"),
        F.max(d).alias("max_service_date"),
    )


def number_text(col: str) -> Column:
    """A lenient numeric reading (whitespace, exponents) of text; else NULL."""
    c = F.col(col)
    return F.when(c.rlike(NUMBER_PATTERN), F.trim(c, F.lit(" \t\n\r\f\u000b")).try_cast("double"))


def amount_profile(raw: DataFrame) -> DataFrame:
    amt = plain_amount("paid_amount")
    text = F.col("paid_amount")
    return raw.agg(
        F.count(F.lit(1)).alias("cnt"),
        F.count_if(text.isNotNull() & ~is_plain_amount(text)).alias("invalid_paid_amount_rows"),
        F.count_if(amt < 0).alias("negative_paid_amount_rows"),
        F.count_if(number_text("paid_amount") < 0).alias("negative_as_number_rows"),
        F.min(text).alias("min_paid_amount"),
        F.max(text).alias("max_paid_amount"),
        F.min(amt).alias("min_amount_value"),
        F.max(amt).alias("max_amount_value"),
    )


def completeness_profile(raw: DataFrame) -> DataFrame:
    return raw.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(blank("patient_id")).alias("missing_patient_id"),
        F.count_if(blank("provider_id")).alias("missing_provider_id"),
        F.count_if(blank("member_id")).alias("missing_member_id"),
        F.count_if(blank("icd10_code")).alias("missing_icd10"),
    )


def validity_profile(raw: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    d = lenient_date("service_date")
    text = F.col("paid_amount")
    return raw.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(d.isNull()).alias("invalid_service_date"),
        F.count_if(d > F.lit(as_of)).alias("future_service_date"),
        F.count_if(text.isNotNull() & ~is_plain_amount(text)).alias("invalid_paid_amount"),
        F.count_if(plain_amount(text) < 0).alias("negative_paid_amount"),
    )


def duplicate_groups(raw: DataFrame) -> DataFrame:
    """Raw-text business keys repeated within a batch."""
    return (
        raw.groupBy("batch_id", *BUSINESS_KEY_RAW)
        .agg(F.count(F.lit(1)).alias("dup_cnt"))
        .where(F.col("dup_cnt") > 1)
    )


def duplicate_extra_rows(raw: DataFrame) -> DataFrame:
    """Surplus rows on the raw-text business key, all batches together."""
    groups = raw.groupBy(*BUSINESS_KEY_RAW).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("duplicates"))


def status_distribution(raw: DataFrame) -> DataFrame:
    """Rows per raw status, with a running total in code-point order (NULL first)."""
    per_status = raw.groupBy("claim_status").agg(F.count(F.lit(1)).alias("cnt"))
    return running_total(per_status, ["claim_status"], "cnt", "rolling_number").select(
        "claim_status", "cnt", "rolling_number"
    )


def _constraint_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Violations of one table's declared constraints, one row per constraint."""
    checks: list[tuple[str, str, Column]] = []
    for col in spec.columns:
        checks.append((col.name, "not_null", F.count_if(F.col(col.name).isNull())))
        if col.max_length is not None:
            checks.append((col.name, "max_length", F.count_if(F.length(col.name) > col.max_length)))
        if col.allowed is not None:
            ok = F.col(col.name).isin(*col.allowed)
            checks.append((col.name, "allowed_values", F.count_if(F.col(col.name).isNotNull() & ~ok)))
    counts = df.agg(*[expr.alias(f"_v{i}") for i, (_, _, expr) in enumerate(checks)])
    entries = F.array(
        *[
            F.struct(
                F.lit(spec.name).alias("table_name"),
                F.lit(name).alias("column_name"),
                F.lit(kind).alias("constraint_kind"),
                F.col(f"_v{i}").cast("long").alias("violations"),
            )
            for i, (name, kind, _) in enumerate(checks)
        ]
    )
    per_column = counts.select(F.inline(entries))
    key = F.col(spec.key)
    key_groups = df.groupBy(key.alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    pk = key_groups.agg(
        F.coalesce(F.sum(F.when(F.col("_k").isNull() | (F.col("_n") > 1), F.col("_n"))), F.lit(0)).cast("long").alias("violations")
    ).select(
        F.lit(spec.name).alias("table_name"),
        F.lit(spec.key).alias("column_name"),
        F.lit("primary_key").alias("constraint_kind"),
        "violations",
    )
    return pk.unionByName(per_column)


def constraint_report(facilities: DataFrame, providers: DataFrame, patients: DataFrame) -> DataFrame:
    """Key, not-null, length and allowed-value violations of the reference tables."""
    frames = {"facilities": facilities, "providers": providers, "patients": patients}
    out = None
    for spec in REFERENCE_TABLE_SPECS:
        rows = _constraint_rows(frames[spec.name], spec)
        out = rows if out is None else out.unionByName(rows)
    return out


def _orphan_flag(raw: DataFrame, dim: DataFrame, key: str, dim_key: str) -> DataFrame:
    """Staging rows with `_orphan`: raw id present and matching no dimension key exactly."""
    keys = (
        dim.select(F.col(dim_key).alias("_dim_key"))
        .where(F.col("_dim_key").isNotNull())
        .distinct()
        .withColumn("_dim_jk", dimension_join_key(F.col("_dim_key")))
    )
    left = raw.withColumn("_row_jk", spread_join_key(F.col(key), [F.col(c) for c in raw.columns]))
    joined = left.join(keys, F.col("_row_jk") == F.col("_dim_jk"), "left")
    return joined.withColumn("_orphan", present(key) & F.col("_dim_key").isNull()).drop("_dim_key", "_row_jk", "_dim_jk")


def orphan_count(raw: DataFrame, dim: DataFrame, key: str, out_col: str) -> DataFrame:
    """Per batch, staged rows (not distinct ids) whose id is orphaned; 0 when none."""
    # A frequent id is counted before the lookup, which then meets it once a batch.
    ids = raw.groupBy("batch_id", key).agg(F.count("*").alias("_rows"))
    flagged = _orphan_flag(ids, dim, key, key)
    return flagged.groupBy("batch_id").agg(F.sum(F.when(F.col("_orphan"), F.col("_rows")).otherwise(0)).alias(out_col))


def orphan_patient_sample(raw: DataFrame, patients: DataFrame, n: int = 10) -> DataFrame:
    keys = patients.select(F.col("patient_id").alias("_dim_key")).where(F.col("_dim_key").isNotNull())
    orphans = raw.where(present("patient_id")).join(keys, F.col("patient_id") == F.col("_dim_key"), "left_anti")
    sample = first_rows_per_group(orphans, ["batch_id"], staged_order(), n, "sample_rank")
    return sample.select(*CLAIMS_RAW_COLUMNS, "sample_rank")


def sample_invalid_date(raw: DataFrame, n: int = 25) -> DataFrame:
    bad = raw.where(lenient_date("service_date").isNull())
    return first_rows_per_group(bad, ["batch_id"], staged_order(), n, "sample_rank").select(*CLAIMS_RAW_COLUMNS, "sample_rank")


def _amount_sample(rows: DataFrame, n: int) -> DataFrame:
    sample = first_rows_per_group(rows, ["batch_id"], staged_order(), n, "sample_rank")
    return sample.select("batch_id", "sample_rank", "claim_id", "patient_id", "provider_id", "paid_amount")


def sample_invalid_amount(raw: DataFrame, n: int = 25) -> DataFrame:
    text = F.col("paid_amount")
    return _amount_sample(raw.where(text.isNotNull() & ~is_plain_amount(text)), n)


def sample_negative_amount(raw: DataFrame, n: int = 25) -> DataFrame:
    return _amount_sample(raw.where(plain_amount("paid_amount") < 0), n)


def table_preview(raw: DataFrame, n: int = 100) -> DataFrame:
    """The first n staged rows in a stable total order, numbered 1..n.

    Planned as a top-k (TakeOrderedAndProject): each task keeps n rows.
    """
    order = staged_order(("batch_id", "loaded_at", "claim_id"))
    top = raw.orderBy(*order).limit(n)
    # Numbering n rows: the global window sees only the n kept rows.
    return top.withColumn("row_rank", F.row_number().over(Window.orderBy(*order))).select("row_rank", *CLAIMS_RAW_COLUMNS)


def provider_facility_orphans(providers: DataFrame, facilities: DataFrame) -> DataFrame:
    keys = facilities.select(F.col("facility_id").alias("_fa_id")).where(F.col("_fa_id").isNotNull())
    return providers.join(keys, F.col("facility_id") == F.col("_fa_id"), "left_anti").select("provider_id", "facility_id")


def service_to_load_lag(raw: DataFrame) -> DataFrame:
    """Per batch: dated rows, rows serviced after their load day, and the
    min / max / mean lag in days over the others."""
    d = strict_date("service_date")
    lag = F.datediff(F.to_date("loaded_at"), d)
    dated = raw.select("batch_id", lag.alias("lag")).where(F.col("lag").isNotNull())
    ok = F.when(F.col("lag") >= 0, F.col("lag"))
    return dated.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("dated_rows"),
        F.count_if(F.col("lag") < 0).alias("service_after_load_rows"),
        F.min(ok).cast("int").alias("min_lag_days"),
        F.max(ok).cast("int").alias("max_lag_days"),
        F.avg(ok).cast("double").alias("avg_lag_days"),
    )


def repeated_load_rows(raw: DataFrame) -> DataFrame:
    """Per batch and file: row contents staged more than once, and the surplus."""
    copies = raw.groupBy(*CLAIMS_RAW_COLUMNS).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return copies.groupBy("batch_id", "source_file").agg(
        F.count(F.lit(1)).alias("distinct_repeated"), F.sum(F.col("n") - 1).cast("long").alias("extra_rows")
    )


def reference_rows(facilities: DataFrame, providers: DataFrame, patients: DataFrame) -> DataFrame:
    """The rows of the reference tables in one layout: the table's name, its id
    as `record_id`, and the other columns, NULL where a table has none."""
    tables = {"facilities": facilities, "providers": providers, "patients": patients}
    rows = [
        df.select(F.lit(name).alias("table_name"), F.col(df.columns[0]).alias("record_id"), *df.columns[1:])
        for name, df in tables.items()
    ]
    joined = rows[0].unionByName(rows[1], allowMissingColumns=True).unionByName(rows[2], allowMissingColumns=True)
    return joined.select(*REFERENCE_COLUMNS)


def reference_preview(facilities: DataFrame, providers: DataFrame, patients: DataFrame, n: int = 100) -> DataFrame:
    """All facilities and the first `n` providers and patients, each table
    numbered in the order of its ids."""

    def by_id(df: DataFrame) -> list[Column]:
        return [F.col(c).asc_nulls_first() for c in df.columns]

    first = reference_rows(facilities.limit(0), *[df.orderBy(*by_id(df)).limit(n) for df in (providers, patients)])
    order = [F.col(c).asc_nulls_first() for c in REFERENCE_COLUMNS[1:]]
    ranked = first.withColumn("row_rank", F.row_number().over(Window.partitionBy("table_name").orderBy(*order)))
    every = reference_rows(facilities, providers.limit(0), patients.limit(0))
    numbered = running_total(every.withColumn("_one", F.lit(1)), REFERENCE_COLUMNS[1:], "_one", "row_rank")
    return ranked.unionByName(numbered.drop("_one")).select(
        "table_name", F.col("row_rank").cast("int").alias("row_rank"), *REFERENCE_COLUMNS[1:]
    )
