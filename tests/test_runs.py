"""Batch runs: replace only their batch, refuse repeated passing claim ids
before writing, clear outputs of empty batches, re-run idempotently, and
resume a backfill without redoing finished batches."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from claimsieve.plans import runs
from claimsieve.schemas import CLAIMS_RAW
from claimsieve.sources.store import DqStore
from claimsieve.sources.tables import ClaimsSources
from tests.test_columns import _dims, _row


def _sources(spark, rows):
    patients, providers = _dims(spark)
    facilities = spark.createDataFrame([], "facility_id string, facility_name string, state_code string")
    return ClaimsSources(spark.createDataFrame(rows, CLAIMS_RAW), patients, providers, facilities)


def _table(store, name):
    return sorted((tuple(r) for r in store.read(name).collect()), key=repr)


@pytest.fixture()
def two_batches(spark):
    return _sources(spark, [
        _row(claim="A1", batch=1),
        _row(claim="A2", batch=1, member="", date="2025-01-06"),
        _row(claim="B1", batch=2, patient="P000002"),
    ])


def test_run_writes_routes_and_is_idempotent(spark, two_batches):
    store = DqStore.fresh(spark, "test-run")
    summary = runs.run_batch(store, two_batches, 1).collect()
    assert [tuple(r) for r in summary] == [(1, 2, 1, 1, 0)]
    runs.run_batch(store, two_batches, 2)
    first = {t: _table(store, t) for t in ("claims_clean", "claims_error", "dq_results")}
    runs.run_batch(store, two_batches, 1)
    again = {t: _table(store, t) for t in ("claims_clean", "claims_error", "dq_results")}
    assert first == again
    assert store.read("dq_results").where("batch_id = 1").count() == 12
    assert store.read("claims_error").where("batch_id = 1").first()["error_reason"] == "Missing member_id; "


def test_rejected_batch_writes_nothing(spark):
    sources = _sources(spark, [_row(claim="X", batch=5), _row(claim="X", batch=5, patient="P000002")])
    store = DqStore.fresh(spark, "test-reject")
    store.create_tables()
    with pytest.raises(runs.BatchRejected):
        runs.run_batch(store, sources, 5)
    for table in ("claims_clean", "claims_error", "dq_results"):
        assert store.read(table).count() == 0


def test_empty_batch_clears_old_outputs(spark, two_batches):
    store = DqStore.fresh(spark, "test-empty")
    runs.run_batch(store, two_batches, 1)
    runs.run_batch(store, two_batches, 2)
    emptied = _sources(spark, [_row(claim="B1", batch=2, patient="P000002")])
    summary = runs.run_batch(store, emptied, 1).collect()
    assert [tuple(r) for r in summary] == [(1, 0, 0, 0, 0)]
    assert store.read("claims_clean").where("batch_id = 1").count() == 0
    assert store.read("claims_error").where("batch_id = 1").count() == 0
    assert store.read("claims_clean").where("batch_id = 2").count() == 1
    zeros = store.read("dq_results").where("batch_id = 1").select("failed_rows", "fail_pct", "severity").distinct()
    assert [tuple(r) for r in zeros.collect()] == [(0, 0, "Low")]


def test_rerun_without_failures_drops_old_quarantine_rows(spark):
    store = DqStore.fresh(spark, "test-clean-rerun")
    runs.run_batch(store, _sources(spark, [_row(claim="A1", batch=1, member="")]), 1)
    assert store.read("claims_error").where("batch_id = 1").count() == 1
    runs.run_batch(store, _sources(spark, [_row(claim="A1", batch=1)]), 1)
    assert store.read("claims_error").where("batch_id = 1").count() == 0


def test_backfill_resumes_and_reports_rejections(spark):
    sources = _sources(spark, [
        _row(claim="A1", batch=1),
        _row(claim="X", batch=2), _row(claim="X", batch=2, patient="P000002"),
        _row(claim="C1", batch=3),
    ])
    store = DqStore.fresh(spark, "test-backfill")
    runs.run_batches(store, sources, [1], skip_finished=True)
    when = dt.datetime(2026, 2, 6, 18, 0, 0)
    out = runs.backfill(store, sources, run_at=when).collect()
    assert [(r["batch_id"], r["outcome"]) for r in out] == [(1, "ok"), (2, "rejected"), (3, "ok")]
    assert out[1]["total_rows"] is None
    again = runs.backfill(store, sources, run_at=when).collect()
    assert [tuple(r) for r in again] == [tuple(r) for r in out]
    assert store.read_ledger().where(F.col("batch_id") == 1).count() == 1


class StoppingStore(DqStore):
    """Stops right after writing the table that `stops` names, or before the
    ledger rows when it names none."""

    stops: list[str] = []

    def write(self, run, table, rows):
        super().write(run, table, rows)
        if table in self.stops:
            raise KeyboardInterrupt

    def record(self, run, summary):
        raise KeyboardInterrupt


def test_a_stopped_rerun_changes_nothing_and_is_redone(spark, two_batches, monkeypatch):
    store = DqStore.fresh(spark, "test-stop")
    runs.run_batches(store, two_batches, [1, 2])
    before = {t: _table(store, t) for t in ("claims_clean", "claims_error", "dq_results")}
    changed = _sources(spark, [_row(claim="A9", batch=1), _row(claim="B1", batch=2, member="")])
    for stops in (["claims_error"], ["claims_clean"], []):
        monkeypatch.setattr(StoppingStore, "stops", stops)
        with pytest.raises(KeyboardInterrupt):
            runs.run_batches(StoppingStore(spark, store.root), changed, [1, 2])
    assert before == {t: _table(store, t) for t in before}
    runs.run_batches(store, changed, [1, 2])
    assert [r["claim_id"] for r in store.read("claims_clean").collect()] == ["A9"]
    assert [r["claim_id"] for r in store.read("claims_error").collect()] == ["B1"]


def test_listed_batches_are_checked_together(spark):
    sources = _sources(spark, [
        _row(claim="A1", batch=1),
        _row(claim="X", batch=2), _row(claim="X", batch=2, patient="P000002"),
        _row(claim="C1", batch=3),
    ])
    store = DqStore.fresh(spark, "test-listed")
    out = runs.run_batches(store, sources, [9, 2, 1, 2]).collect()
    assert [tuple(r) for r in out] == [
        (1, 1, 1, 0, 0, "ok"), (2, None, None, None, None, "rejected"), (9, 0, 0, 0, 0, "ok"),
    ]
    logged = store.read("dq_results").groupBy("batch_id").count().orderBy("batch_id").collect()
    assert [tuple(r) for r in logged] == [(1, 12), (9, 12)]
