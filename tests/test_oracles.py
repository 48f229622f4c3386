"""Every query with a SQL statement of its result matches DuckDB, on the
smallest tables and on the odd tables (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from claimsieve.operators.sql import oracle_queries
from claimsieve.plans import jobs, reports, streams
from tests.compare import assert_same_rows

ORACLES = oracle_queries()

# Query name -> library function of (spark, data_dir).
STREAMED = {"claims_stream_dq", "stream_daily_kpis", "stream_error_bucket_counts"}
JOBS = {"claim_latest_state"}


def _function(name: str):
    if name in STREAMED:
        return getattr(streams, name)
    if name in JOBS:
        return getattr(jobs, name)
    return getattr(reports, name)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_duckdb_small(spark, sf_small, name):
    assert_same_rows(_function(name)(spark, sf_small), sf_small, ORACLES[name])


ODD_SET = sorted(n for n in ORACLES if n not in STREAMED | JOBS)


@pytest.mark.parametrize("name", ODD_SET)
def test_matches_duckdb_odd(spark, odd_dir, name):
    assert_same_rows(_function(name)(spark, odd_dir), odd_dir, ORACLES[name])
