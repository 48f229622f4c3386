"""Sketch-based estimates stay within their stated tolerance of the exact
answers computed by plain aggregation."""

from __future__ import annotations

from pyspark.sql import functions as F

from claimsieve.plans import reports


def test_distinct_patients_within_five_percent(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        exact = {
            r["batch_id"]: (r["n"], r["d"])
            for r in reports.claims_typed(spark, folder)
            .groupBy("batch_id")
            .agg(F.count("*").alias("n"), F.count_distinct("patient_id").alias("d"))
            .collect()
        }
        for r in reports.approx_distinct_patients(spark, folder).collect():
            n, d = exact[r["batch_id"]]
            assert r["row_count"] == n
            assert abs(r["approx_patients"] - d) <= 0.05 * d


def test_heavy_providers(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        typed = reports.claims_typed(spark, folder)
        total = typed.count()
        exact = {
            r["provider_id"]: r["n"] / total
            for r in typed.where(F.col("provider_id").isNotNull()).groupBy("provider_id").agg(F.count("*").alias("n")).collect()
        }
        got = {r["provider_id"]: r["approx_share"] for r in reports.approx_heavy_providers(spark, folder).collect()}
        for pid, share in exact.items():
            if share >= 0.01:
                assert pid in got
            if share < 0.009:
                assert pid not in got
        for pid, approx in got.items():
            assert abs(approx - exact[pid]) <= 0.001


def test_amount_quantiles_within_rank_tolerance(spark, sf_small):
    trusted = reports.trusted_rows(spark, sf_small).where(F.col("cpt_code").isNotNull())
    values = {}
    for r in trusted.select("cpt_code", "paid_amount").collect():
        values.setdefault(r["cpt_code"], []).append(float(r["paid_amount"]))
    for r in reports.approx_amount_quantiles(spark, sf_small).collect():
        vs = sorted(values[r["cpt_code"]])
        n = len(vs)
        assert r["claims"] == n
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.95, "p95")):
            lo = vs[min(n - 1, max(0, int((q - 0.01) * n) - 1))]
            hi = vs[min(n - 1, max(0, -(-int((q + 0.01) * n * 1000) // 1000)))]
            assert lo <= r[col] <= hi, (r["cpt_code"], col)
