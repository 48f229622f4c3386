"""Cheap estimates for very large batches, from Spark's built-in sketches.

All three are mergeable sketches computed as partial aggregates: HyperLogLog++
for distinct counts, the Greenwald-Khanna style quantile summary behind
`percentile_approx`, and a frequent-items sketch behind `approx_top_k`. None
keeps an exact counter per value, and each map task ships one small sketch per
group across the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILES = (0.25, 0.50, 0.75, 0.95)


def approx_distinct_patients(typed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per batch: exact rows and an HLL++ estimate of distinct patient ids.

    With rsd 0.01 the standard error is 1%, so a 5% error is a five-sigma event.
    """
    return typed.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.approx_count_distinct("patient_id", rsd).cast("long").alias("approx_patients"),
    )


def approx_amount_quantiles(trusted: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per procedure code: exact rows and approximate quartiles and p95 of
    the paid amount (rank error at most 1/accuracy of the rows)."""
    q = F.percentile_approx(F.col("paid_amount").cast("double"), list(QUANTILES), accuracy)
    return (
        trusted.where(F.col("cpt_code").isNotNull())
        .groupBy("cpt_code")
        .agg(F.count(F.lit(1)).alias("claims"), q.alias("_q"))
        .select(
            "cpt_code",
            "claims",
            F.col("_q")[0].alias("p25"),
            F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p75"),
            F.col("_q")[3].alias("p95"),
        )
    )


def approx_heavy_providers(
    typed: DataFrame,
    min_share: float = 0.01,
    report_share: float = 0.0095,
    max_items_tracked: int = 10_000,
) -> DataFrame:
    """Providers holding at least about `min_share` of all staged rows.

    The frequent-items sketch tracks up to `max_items_tracked` items; its
    count error is a few parts in `max_items_tracked` of all rows (well under
    0.1 percentage point here). Providers are reported at an estimated share
    of `report_share`, halfway between the must-report share and the
    must-not-report share of 0.9%, so the sketch error cannot push a provider
    across either line.
    """
    k = int(1 / report_share) + 1  # no more providers than this can reach the share
    top = F.expr(f"approx_top_k(_pid, {k}, {max_items_tracked})")
    summary = typed.select(F.col("provider_id").alias("_pid")).agg(F.count(F.lit(1)).alias("_total"), top.alias("_top"))
    items = summary.select("_total", F.explode("_top").alias("_it"))
    return items.select(
        F.col("_it.item").alias("provider_id"),
        (F.col("_it.count") / F.col("_total")).cast("double").alias("approx_share"),
    ).where(F.col("provider_id").isNotNull() & (F.col("approx_share") >= report_share))
