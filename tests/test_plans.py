"""Physical plans: no Python in the evaluation, one exchange for the
duplicate ranking, filters and column pruning reach the Parquet scan, and
top-k samples use a partial window group limit."""

from __future__ import annotations

from pyspark.sql import functions as F

from claimsieve.plans import reports
from claimsieve.plans.runs import _by_batch
from claimsieve.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_evaluation_stays_in_the_jvm_with_one_ranking_exchange(spark, sf_small):
    plan = _plan(reports.claims_evaluation(spark, sf_small))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert plan.count("hashpartitioning(batch_id") == 1
    windows = [line for line in plan.splitlines() if "Window [" in line]
    over_rows = [line for line in windows if "_sum#" not in line]
    # The others add up the row counts of segments.
    assert len(over_rows) == 1 and "row_number()" in over_rows[0] and "count(1)" in over_rows[0]


def test_rows_are_neither_sorted_nor_exchanged_before_the_ranking(spark, sf_small):
    plan = _plan(reports.claims_evaluation(spark, sf_small))
    assert "rangepartitioning" not in plan and "TakeOrdered" not in plan and "GlobalLimit" not in plan
    # Below the exchange for the ranking there are only the scan and the cuts of large groups.
    lines = plan.splitlines()
    at = next(i for i, line in enumerate(lines) if "hashpartitioning(batch_id" in line)
    column = lambda line: len(line) - len(line.lstrip(" :+-"))
    below = [line for line in lines[at + 1 :] if column(line) > column(lines[at])]
    own = below[: next(i for i, line in enumerate(below) if "BroadcastExchange" in line)]
    assert not [line for line in own if "Sort" in line or "Exchange hash" in line]


def test_claims_are_exchanged_once_for_patients_and_ranking(spark, sf_small):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(reports.claims_evaluation(spark, sf_small))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "hashpartitioning(_k_patient" in plan and "hashpartitioning(batch_id" not in plan


def test_parsed_values_are_not_exchanged_for_the_ranking(spark, sf_small):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = _plan(reports.claims_evaluation(spark, sf_small)).splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    below = [lines[n + 1] for n, line in enumerate(lines) if "hashpartitioning(_k_patient" in line]
    (claims,) = [line for line in below if "member_id" in line]
    assert "Project [" in claims and not [name for name in ("_k_date", "_k_icd10", "_k_amount AS", "_k_claim") if f"AS {name}#" in claims or f" {name}#" in claims.split("CASE")[0]]


def test_few_batches_are_written_without_an_exchange(spark):
    rows = spark.range(10).select(F.col("id").alias("batch_id"))
    assert "Exchange" not in _plan(_by_batch(rows, 6)) and "Exchange" in _plan(_by_batch(rows, 600))


def test_batch_filter_and_columns_reach_the_scan(spark, sf_small):
    raw = read_table(spark, sf_small, "claims_raw").where(F.col("batch_id") == 101)
    plan = _plan(raw.groupBy("batch_id").agg(F.count("*")))
    assert "PushedFilters: [IsNotNull(batch_id), EqualTo(batch_id,101)]" in plan
    profile_plan = _plan(reports.date_profile(spark, sf_small))
    assert "ReadSchema: struct<batch_id:int,service_date:string>" in profile_plan


def test_samples_limit_rows_per_group_before_the_shuffle(spark, sf_small):
    plan = _plan(reports.sample_invalid_date(spark, sf_small))
    assert "WindowGroupLimit" in plan
