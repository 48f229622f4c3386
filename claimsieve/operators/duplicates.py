"""Duplicates across batches and chains of resubmitted claims."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.operators.components import connected_components

TYPED_KEY = ("patient_id", "service_date_dt", "icd10_code", "paid_amount_amt")


def cross_batch_duplicates(typed: DataFrame) -> DataFrame:
    """Typed business keys that occur in at least two batches.

    Reduced per (key, batch) first, so a hot key costs one partial row per
    batch and map task, never a group in memory.
    """
    per_batch = typed.groupBy(*TYPED_KEY, "batch_id").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_batch.groupBy(*TYPED_KEY)
        .agg(
            F.count(F.lit(1)).alias("batch_count"),
            F.sum("_n").cast("long").alias("row_count"),
            F.min("batch_id").alias("first_batch_id"),
            F.max("batch_id").alias("last_batch_id"),
        )
        .where(F.col("batch_count") >= 2)
        .select(
            "patient_id",
            F.col("service_date_dt").alias("service_date"),
            "icd10_code",
            F.col("paid_amount_amt").alias("paid_amount"),
            "batch_count",
            "row_count",
            "first_batch_id",
            "last_batch_id",
        )
    )


def resubmission_chains(typed: DataFrame) -> DataFrame:
    """Connected components of claim ids linked by a shared typed business key.

    Every id of a key is linked to the key's smallest one, so keys with a
    single id add nothing and a hot key adds one link per id.
    """
    known = typed.dropna(subset=["claim_id", *TYPED_KEY]).select("claim_id", *TYPED_KEY).distinct()
    first = known.groupBy(*TYPED_KEY).agg(F.min("claim_id").alias("b"), F.count(F.lit(1)).alias("_ids")).where("_ids > 1")
    links = known.join(first, list(TYPED_KEY)).select(F.col("claim_id").alias("a"), "b")
    labels = connected_components(links, "chains")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("chain_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("claim_id"), F.col("component").alias("chain_id"), F.col("chain_size").cast("long")
    )


def claim_status_updates(evaluation: DataFrame) -> DataFrame:
    """Passing claims with the newest status that any copy of them carries.

    Copies agree in claim, patient, service date, diagnosis and amount, in any
    batch. A batch has at most one passing row of them, so the rows gathered per
    claim are bounded by the number of batches; the copies are only aggregated.
    """
    key = {
        "claim_id": "claim_id", "patient_id": "patient_id", "service_date_dt": "service_date", "icd10_code": "icd10_code",
        "paid_amount_amt": "paid_amount",
    }
    passing = F.when(F.col("final_reason") == "", F.struct("batch_id", F.col("claim_status").alias("first_status")))
    status = F.when(F.col("claim_status").isNotNull(), F.struct("loaded_at", "batch_id", "claim_status"))
    return (
        evaluation.dropna(subset=list(key))
        .groupBy(*[F.col(c).alias(name) for c, name in key.items()])
        .agg(F.collect_list(passing).alias("passing"), F.max(status).alias("latest"))
        .select("*", F.inline("passing"))
        .select(
            "batch_id", *key.values(), "first_status", F.col("latest.claim_status").alias("current_status"),
            F.col("latest.loaded_at").alias("status_at"),
            (~F.col("first_status").eqNullSafe(F.col("latest.claim_status"))).alias("changed"),
        )
    )
