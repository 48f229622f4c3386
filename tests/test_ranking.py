"""The ranking equals plain sorting, also for groups that are spread over many
tasks, and starts no Spark job while a report is built."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from claimsieve.operators.ranking import _with_segments, rank_within_groups, running_total
from claimsieve.plans import reports


def _nulls_first(values):
    return [(v is not None, v) for v in values]


def test_hot_groups_rank_like_sorting(spark):
    # One hot group of NULL keys, a hot group with a key, ties, and singletons.
    data = (
        [(None, None, i % 7, f"c{i:03d}") for i in range(600)]
        + [("k1", 5, i % 3, f"d{i:03d}") for i in range(40)]
        + [("k2", 1, 0, "same"), ("k2", 1, 0, "same"), ("k3", None, 2, None)]
    )
    df = spark.createDataFrame(data, "a string, b int, t int, c string").repartition(5)
    groups = defaultdict(list)
    for row in data:
        groups[row[:2]].append(row)
    expected = Counter(
        (*row, rank, len(rows))
        for rows in groups.values()
        for rank, row in enumerate(sorted(rows, key=lambda r: _nulls_first(r[2:])), 1)
    )
    for segments in (1, 16, 256):
        ranked = rank_within_groups(df, ["a", "b"], ["t", "c"], segments=segments)
        assert Counter(map(tuple, ranked.collect())) == expected


def test_a_lookup_and_the_ranking_share_one_exchange(spark):
    # A frequent key that is known, one that is not, NULL, and rare ones.
    data = [(key, i % 9, i) for key in ("known", "unknown", None) for i in range(300)] + [(f"r{i}", 0, i) for i in range(60)]
    df = spark.createDataFrame(data, "a string, b int, t int").repartition(5)
    keys = spark.createDataFrame([("known",), *[(f"r{i}",) for i in range(0, 90, 2)]], "match string")
    known = {r["match"] for r in keys.collect()}
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        ranked = rank_within_groups(df, ["b", "a"], ["t"], segments=16, lookup=("a", keys))
        rows = ranked.select("a", "b", "t", "match", "dup_rn", "dup_cnt").collect()
        plan = ranked._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    times = defaultdict(list)
    for a, b, t in data:
        times[a, b].append(t)
    expected = Counter((a, b, t, a if a in known else None, sorted(times[a, b]).index(t) + 1, len(times[a, b])) for a, b, t in data)
    assert Counter(map(tuple, rows)) == expected
    assert "SortMergeJoin" in plan and "hashpartitioning(b" not in plan


def test_one_large_group_is_spread_evenly(spark):
    rows = spark.range(20_000).select(F.lit(None).cast("string").alias("k"), "id")
    sizes = [r["count"] for r in _with_segments(rows, ["k"], ["id"], 64).groupBy("_segment").count().collect()]
    assert len(sizes) >= 64 and max(sizes) < 20_000 / 64 * 3


def test_small_groups_stay_whole(spark):
    rows = spark.range(20_000).select((F.col("id") % 5_000).alias("k"), "id")
    assert _with_segments(rows, ["k"], ["id"], 64).where("_segment > 0").isEmpty()


def test_building_a_report_starts_no_job(spark, sf_small):
    spark.sparkContext.setJobGroup("building", "reports under test")
    try:
        reports.claims_evaluation(spark, sf_small)
        reports.status_distribution(spark, sf_small)
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("building")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_running_total_matches_prefix_sums(spark):
    data = [(f"s{i:03d}", i + 1) for i in range(300)] + [(None, 5)]
    df = spark.createDataFrame(data, "k string, n long").repartition(3)
    got = {r["k"]: r["run"] for r in running_total(df, ["k"], "n", "run", segments=8).collect()}
    total = 0
    for key, value in sorted(data, key=lambda r: _nulls_first(r[:1])):
        total += value
        assert got[key] == total
