"""The dashboard feed agrees with the daily figures and check metrics that it
combines; the current-state table does not depend on how batches arrive."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from claimsieve.operators.current_state import CurrentStateTable
from claimsieve.plans import jobs, reports
from claimsieve.session import fresh_dir


def test_dashboard_repeats_days_with_the_checks_of_their_batch(spark, sf_small):
    days = reports.daily_kpis(spark, sf_small).collect()
    checks = reports.check_metrics(spark, sf_small).collect()
    day = next(d.dt for d in days if d.dt is not None)
    expected = Counter()
    for d in days:
        own = [c for c in checks if c.batch_id == d.batch_id] if d.dt == day else []
        for c in own:
            expected[(*d, "claims_raw", c.check_name, c.failed_rows, c.fail_pct, c.severity)] += 1
        if not own:
            expected[(*d, None, None, None, None, None)] += 1
    got = reports.dashboard_summary(spark, sf_small, dt.datetime.combine(day, dt.time(18)))
    assert Counter(map(tuple, got.collect())) == expected
    assert {r[9] is None for r in expected} == {True, False}


def test_state_is_the_same_batch_by_batch_and_at_once(spark, sf_small):
    trusted = reports.trusted_rows(spark, sf_small).cache()
    table = CurrentStateTable(spark, fresh_dir(spark, "state"))
    assert table.read() is None
    for batch in sorted(r.batch_id for r in trusted.select("batch_id").distinct().collect()):
        assert table.apply(trusted.where(F.col("batch_id") == batch))
    one_by_one = Counter(map(tuple, table.read().collect()))
    assert not table.apply(trusted)
    assert Counter(map(tuple, table.read().collect())) == one_by_one
    assert Counter(map(tuple, jobs.claim_latest_state(spark, sf_small).collect())) == one_by_one
    assert sum(r[-1] * n for r, n in one_by_one.items()) == trusted.count()
    trusted.unpersist()
