"""Reporting marts for the dashboard and the error-rate reports.

Aggregate first, join later: every aggregated mart reduces the evaluation to
one row per reporting key before it meets another table, so those joins run
between small results. The row-level error detail is the exception; its
lookups spread rows with a missing id over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsieve.functions.columns import load_day, pct_half_up, severity
from claimsieve.functions.rules import DAILY_BUCKETS, DEFAULT_AS_OF, PROCEDURE_RULES, SCRIPT_TOP_BUCKETS, RuleSet, bucket_of
from claimsieve.operators.lookup import dimension_join_key, spread_join_key


def daily_kpis(evaluation: DataFrame, reason_col: str = "final_reason") -> DataFrame:
    """Per batch and load day: staged, failed and passed rows, rates and score.

    One aggregate over the evaluation, which holds each staged row exactly
    once, gives both the staged and the quarantined counts.
    """
    per_day = evaluation.groupBy("batch_id", load_day("loaded_at").alias("dt")).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col(reason_col) != F.lit("")).alias("failed_rows"),
    )
    return daily_rates(per_day)


def daily_rates(per_day: DataFrame, *more: Column) -> DataFrame:
    """Rates and score from (batch_id, dt, total_rows, failed_rows), and any
    further columns."""
    passed = F.col("total_rows") - F.col("failed_rows")
    return per_day.select(
        "batch_id",
        "dt",
        F.col("total_rows").cast("long").alias("total_rows"),
        F.col("failed_rows").cast("long").alias("failed_rows"),
        passed.cast("long").alias("passed_rows"),
        pct_half_up(passed, "total_rows").alias("pass_rate_pct"),
        pct_half_up("failed_rows", "total_rows").alias("fail_rate_pct"),
        pct_half_up(passed, "total_rows").alias("dq_score"),
        *more,
    )


def error_bucket_daily(quarantine: DataFrame) -> DataFrame:
    """Quarantined rows per batch, load day and their single error bucket."""
    return quarantine.groupBy(
        "batch_id", load_day("loaded_at").alias("dt"), bucket_of("error_reason", DAILY_BUCKETS).alias("error_bucket")
    ).agg(F.count(F.lit(1)).alias("error_rows"))


def error_detail(quarantine: DataFrame, providers: DataFrame, facilities: DataFrame) -> DataFrame:
    """Quarantined rows with load day and provider and facility attributes.

    Unmatched rows stay, with NULL attributes. The provider side is joined
    first and the facility side on the provider's facility id.
    """
    prov = providers.select(
        dimension_join_key(F.col("provider_id")).alias("_pr_jk"),
        "provider_name",
        "npi",
        "specialty",
        F.col("facility_id").alias("facility_id"),
    )
    fac = facilities.select(
        dimension_join_key(F.col("facility_id")).alias("_fa_jk"),
        "facility_name",
        F.col("state_code").alias("facility_state"),
    )
    spread_by = [F.col("loaded_at"), F.col("source_file"), F.col("claim_id")]
    q = quarantine.withColumn("dt", load_day("loaded_at")).withColumn(
        "_q_jk", spread_join_key(F.col("provider_id"), spread_by)
    )
    # NULL ids are spread over tasks and never match (see spread_join_key).
    joined = (
        q.join(prov, F.col("_q_jk") == F.col("_pr_jk"), "left")
        .withColumn("_qf_jk", spread_join_key(F.col("facility_id"), spread_by))
        .join(fac, F.col("_qf_jk") == F.col("_fa_jk"), "left")
    )
    return joined.select(
        "batch_id",
        "dt",
        "source_file",
        "loaded_at",
        "claim_id",
        "patient_id",
        "provider_id",
        "member_id",
        "service_date",
        "icd10_code",
        "cpt_code",
        "paid_amount",
        "claim_status",
        "error_reason",
        "provider_name",
        "npi",
        "specialty",
        "facility_id",
        "facility_name",
        "facility_state",
    )


def dashboard_summary(
    evaluation: DataFrame, run_at: dt.datetime, rules: RuleSet = PROCEDURE_RULES, as_of: dt.date = DEFAULT_AS_OF,
    dataset_name: str = "claims_raw", reason_col: str = "final_reason",
) -> DataFrame:
    """Daily figures repeated once per check logged for the batch on the same
    day as the run; other days appear once with NULL check columns.

    One aggregate per batch and day counts the rows and the failures of every
    rule; the checks of a batch add up its days.
    """
    per_day = evaluation.groupBy("batch_id", load_day("loaded_at").alias("dt")).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col(reason_col) != F.lit("")).alias("failed_rows"),
        *[F.count_if(rule.fails(as_of)).alias(f"_fail{i}") for i, rule in enumerate(rules.rules)],
    )
    batch = Window.partitionBy("batch_id")
    summed = per_day.select(
        "*", F.sum("total_rows").over(batch).alias("_rows"),
        *[F.sum(f"_fail{i}").over(batch).alias(f"_failed{i}") for i in range(len(rules.rules))],
    )

    def check(name: str, failed: str) -> Column:
        pct = pct_half_up(failed, "_rows")
        return F.struct(
            F.lit(dataset_name).alias("dataset_name"), F.lit(name).alias("check_name"), F.col(failed).alias("check_failed_rows"),
            pct.alias("check_fail_pct"), severity(pct).alias("severity"),
        )

    logged = F.col("batch_id").isNotNull() & (F.col("dt") == F.lit(run_at.date()))
    checks = F.when(logged, F.array(*[check(rule.name, f"_failed{i}") for i, rule in enumerate(rules.rules)]))
    return daily_rates(summed, checks.alias("_checks")).select("*", F.inline_outer("_checks")).drop("_checks")


def stored_dashboard(trusted: DataFrame, quarantine: DataFrame, results: DataFrame) -> DataFrame:
    """The dashboard summary from stored tables: the daily figures of trusted and
    quarantined rows, repeated for each check that was logged on that day."""
    rows = trusted.select("batch_id", "loaded_at", F.lit(0).alias("failed")).unionAll(quarantine.select("batch_id", "loaded_at", F.lit(1)))
    per_day = rows.groupBy("batch_id", load_day("loaded_at").alias("dt")).agg(
        F.count("*").alias("total_rows"), F.sum("failed").alias("failed_rows")
    )
    checks = results.select(
        "batch_id", F.to_date("run_at").alias("dt"), "dataset_name", "check_name", F.col("failed_rows").alias("check_failed_rows"),
        F.col("fail_pct").alias("check_fail_pct"), "severity",
    )
    return daily_rates(per_day).join(checks, ["batch_id", "dt"], "left")


def top_error_buckets(evaluation_script: DataFrame, reason_col: str = "error_reason") -> DataFrame:
    """Failed rows per bucket of the script's short list, largest first."""
    return (
        evaluation_script.where(F.col(reason_col) != F.lit(""))
        .groupBy(bucket_of(reason_col, SCRIPT_TOP_BUCKETS).alias("error_bucket"))
        .agg(F.count(F.lit(1)).alias("cnt"))
        .orderBy(F.col("cnt").desc(), F.col("error_bucket").asc())
    )


def _failures_by_provider(evaluation: DataFrame, reason_col: str) -> DataFrame:
    return evaluation.groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col(reason_col) != F.lit("")).alias("failed_rows"),
    )


def provider_error_rates(evaluation: DataFrame, providers: DataFrame, reason_col: str = "final_reason") -> DataFrame:
    """Per known provider with claims: claims, failed claims, failure rate."""
    per_provider = _failures_by_provider(evaluation, reason_col).withColumnRenamed("provider_id", "_p_id")
    prov = providers.select("provider_id", "provider_name", "specialty", "facility_id")
    return prov.join(per_provider, F.col("provider_id") == F.col("_p_id"), "inner").select(
        "provider_id",
        "provider_name",
        "specialty",
        "facility_id",
        "total_rows",
        "failed_rows",
        pct_half_up("failed_rows", "total_rows").alias("fail_pct"),
    )


def specialty_error_rates(evaluation: DataFrame, providers: DataFrame, reason_col: str = "final_reason") -> DataFrame:
    """Per provider specialty (NULL for claims without one): spellings,
    providers, claims, failed claims and failure rate.

    Spellings that differ only in case or outer spaces are one specialty, named
    by the trimmed spelling that most providers have. A provider id listed with
    several specialties counts its claims under the first of them.
    """
    name = F.trim("specialty")
    spelled = providers.select("provider_id", "specialty", F.when(name != "", name).alias("_name")).withColumn(
        "_folded", F.upper("_name")
    )
    names = (
        spelled.groupBy("_folded", "_name")
        .agg(F.count(F.lit(1)).alias("providers"), F.count_distinct("specialty").alias("spellings"))
        .groupBy("_folded")
        .agg(
            F.min_by("_name", F.struct(-F.col("providers"), "_name")).alias("specialty"),
            F.sum("spellings").alias("spellings"),
            F.sum("providers").alias("providers"),
        )
        .withColumns({"total_rows": F.lit(0), "failed_rows": F.lit(0)})
    )
    per_provider = _failures_by_provider(evaluation, reason_col)
    claims = per_provider.join(spelled.groupBy("provider_id").agg(F.min("_folded").alias("_folded")), "provider_id", "left")
    counted = claims.select(
        "_folded", F.lit(None).cast("string").alias("specialty"), F.lit(0).alias("spellings"), F.lit(0).alias("providers"),
        "total_rows", "failed_rows",
    )
    sums = [F.sum(c).cast("long").alias(c) for c in ("spellings", "providers", "total_rows", "failed_rows")]
    rates = names.unionByName(counted).groupBy("_folded").agg(F.max("specialty").alias("specialty"), *sums).drop("_folded")
    pct = F.when(F.col("total_rows") > 0, pct_half_up("failed_rows", "total_rows")).otherwise(F.lit(0))
    return rates.withColumn("fail_pct", pct.cast("decimal(6,2)"))


def facility_state_error_rates(
    evaluation: DataFrame, providers: DataFrame, facilities: DataFrame, reason_col: str = "final_reason"
) -> DataFrame:
    """Per facility state reached via provider then facility (NULL when any
    step fails): claims, failed claims, failure rate."""
    per_provider = _failures_by_provider(evaluation, reason_col)
    prov = providers.select(F.col("provider_id").alias("_p_id"), F.col("facility_id").alias("_p_fac"))
    fac = facilities.select(F.col("facility_id").alias("_f_id"), F.col("state_code").alias("state_code"))
    with_state = per_provider.join(prov, F.col("provider_id") == F.col("_p_id"), "left").join(
        fac, F.col("_p_fac") == F.col("_f_id"), "left"
    )
    return (
        with_state.groupBy("state_code")
        .agg(F.sum("total_rows").cast("long").alias("total_rows"), F.sum("failed_rows").cast("long").alias("failed_rows"))
        .withColumn("fail_pct", pct_half_up("failed_rows", "total_rows"))
    )


def clean_paid_by_month(trusted: DataFrame) -> DataFrame:
    """Trusted claims per service month and procedure code: rows, distinct
    patients and the exact paid total."""
    return trusted.groupBy(F.trunc("service_date", "month").alias("service_month"), "cpt_code").agg(
        F.count(F.lit(1)).alias("claims"),
        F.count_distinct("patient_id").alias("patients"),
        F.sum("paid_amount").cast("decimal(28,2)").alias("total_paid"),
    )
