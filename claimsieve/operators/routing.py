"""Routing evaluated rows to the trusted and quarantine tables, and the checks
that guard that routing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.schemas import CLAIMS_CLEAN, CLAIMS_ERROR

QUARANTINE_COLUMNS = tuple(f.name for f in CLAIMS_ERROR.fields)
TRUSTED_COLUMNS = tuple(f.name for f in CLAIMS_CLEAN.fields)


def quarantine_rows(evaluation: DataFrame, reason_col: str = "final_reason") -> DataFrame:
    """Failing rows with the raw date and amount text and their reason."""
    ev = evaluation.where(F.col(reason_col) != F.lit(""))
    if "service_date_raw" in evaluation.columns:
        service_date, paid_amount = F.col("service_date_raw"), F.col("paid_amount_raw")
    else:
        service_date, paid_amount = F.col("service_date"), F.col("paid_amount")
    return ev.select(
        "batch_id",
        "source_file",
        "loaded_at",
        "claim_id",
        "patient_id",
        "provider_id",
        "member_id",
        service_date.alias("service_date"),
        "icd10_code",
        "cpt_code",
        paid_amount.alias("paid_amount"),
        "claim_status",
        F.col(reason_col).alias("error_reason"),
    )


def trusted_rows(evaluation: DataFrame, reason_col: str = "final_reason") -> DataFrame:
    """Passing rows with the typed date and amount; the source file is not kept."""
    return evaluation.where(F.col(reason_col) == F.lit("")).select(
        "claim_id",
        "patient_id",
        "provider_id",
        "member_id",
        F.col("service_date_dt").alias("service_date"),
        "icd10_code",
        "cpt_code",
        F.col("paid_amount_amt").alias("paid_amount"),
        "claim_status",
        "batch_id",
        "loaded_at",
    )


def clean_key_violations(trusted: DataFrame) -> DataFrame:
    """(batch_id, claim_id) pairs carried by more than one passing row.

    A partial aggregate per key, so a repeated key costs one counter, not a
    group held in memory.
    """
    return (
        trusted.groupBy("batch_id", "claim_id")
        .agg(F.count(F.lit(1)).alias("passing_rows"))
        .where(F.col("passing_rows") > 1)
    )


def routing_reconcile(raw: DataFrame, evaluation: DataFrame, reason_col: str = "final_reason") -> DataFrame:
    """Per batch: staged, trusted and quarantined rows and whether they add up.

    Trusted and quarantined counts come from one aggregate over the
    evaluation; the staged count is a separate aggregate over the staging
    table, so the check does not assume what it verifies.
    """
    staged = raw.groupBy("batch_id").agg(F.count(F.lit(1)).alias("raw_rows"))
    routed = evaluation.groupBy("batch_id").agg(
        F.count_if(F.col(reason_col) == F.lit("")).alias("clean_rows"),
        F.count_if(F.col(reason_col) != F.lit("")).alias("error_rows"),
    )
    return (
        staged.join(routed, "batch_id", "left")
        .select(
            "batch_id",
            "raw_rows",
            F.coalesce("clean_rows", F.lit(0)).cast("long").alias("clean_rows"),
            F.coalesce("error_rows", F.lit(0)).cast("long").alias("error_rows"),
        )
        .withColumn("balanced", (F.col("clean_rows") + F.col("error_rows")) == F.col("raw_rows"))
    )
