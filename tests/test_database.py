"""The lasting quality database: what it loads, checks and reports, also after
stops, new files and runs with nothing new."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import DataFrameWriter

from claimsieve.operators import marts
from claimsieve.operators.evaluate import evaluate_claims
from claimsieve.plans import database, jobs
from claimsieve.schemas import CLAIMS_LANDING
from claimsieve.sources.store import DqStore
from claimsieve.sources.tables import ClaimsSources, read_table
from tests.test_columns import _row
from tests.test_runs import _sources, _table

TABLES = ("claims_raw", "claims_clean", "claims_error", "dq_results")
MARTS = ("dq_dashboard_summary", "dq_error_detail", "dq_error_bucket_daily")
AT = dt.datetime(2026, 2, 7, 8, 0, 0)


def _landed(spark, files: dict[str, list[str]]):
    rows = [(name, i, AT, line) for name, lines in files.items() for i, line in enumerate(["header", *lines], 1)]
    return spark.createDataFrame(rows, CLAIMS_LANDING)


def _line(claim: str, batch: int, member: str = "M1", date: str = "2025-01-05") -> str:
    return f"{batch},g.csv,2026-02-06 08:00:00,{claim},P000001,PR00001,{member},{date},I10,99213,10.00,Paid"


def _contents(store: DqStore) -> dict[str, list]:
    found = {name: _table(store, name) for name in TABLES}
    return found | {name: sorted((tuple(r[c] for c in sorted(r.asDict())) for r in store.read_mart(name).collect()), key=repr) for name in MARTS}


@pytest.fixture()
def claims(spark):
    return _sources(spark, [
        _row(claim="A1", batch=1), _row(claim="B1", batch=2), _row(claim="B2", batch=2, member=""),
        _row(claim="X", batch=3), _row(claim="X", batch=3, patient="P000002"),
    ])


def test_new_files_change_only_their_batches(spark, claims):
    store = DqStore.fresh(spark, "test-database")
    first = _landed(spark, {"one": [_line("N1", 7), "too,short"]})
    assert sorted(map(tuple, database.operate(store, claims, first).collect())) == [
        (1, 1, 1, 0, 12, "ok"), (2, 2, 1, 1, 12, "ok"), (3, 2, 0, 0, 0, "rejected"), (7, 1, 1, 0, 12, "ok"),
    ]
    assert [tuple(r) for r in store.rejected_lines().collect()] == [("one", AT, 3, "too,short")]
    before, ledger = _contents(store), store._runs().count()
    database.operate(store, claims, first)
    assert _contents(store) == before and store._runs().count() == ledger

    # A kept claim turns into a copy, as the new file holds an earlier one of it.
    more = _landed(spark, {"one": [_line("N9", 7)], "two": [_line("B0", 2, date="2025-01-06"), _line("B3", 2)]})
    status = {r.batch_id: tuple(r)[1:] for r in database.operate(store, claims, more).collect()}
    assert status[2] == (4, 2, 2, 12, "ok") and status[7] == (1, 1, 0, 12, "ok")
    assert {r.batch_id for r in store._runs().where(f"run_order > {ledger}").collect()} <= {2, 1, 3, 7}
    newest = store._runs().orderBy("run_order", ascending=False).first().run
    assert [r.batch_id for r in store._runs().where(f"run = '{newest}'").collect()] == [2]


def test_a_restart_after_any_write_ends_in_the_same_tables(spark, claims, monkeypatch):
    landed = _landed(spark, {"one": [_line("N1", 7), _line("N2", 2, member=""), "too,short"]})
    whole, stopped = DqStore.fresh(spark, "test-whole"), DqStore.fresh(spark, "test-stopped")
    status = sorted(map(tuple, database.operate(whole, claims, landed).collect()))
    write, left = DataFrameWriter.parquet, [0]

    def stop_after(writer, path, *args, **kwargs):
        write(writer, path, *args, **kwargs)
        if str(path).startswith(stopped.root):
            left[0] -= 1
            if left[0] == 0:
                raise KeyboardInterrupt

    monkeypatch.setattr(DataFrameWriter, "parquet", stop_after)
    stops = 0
    for allowed in range(1, 30):
        left[0] = allowed
        try:
            again = database.operate(stopped, claims, landed)
            break
        except KeyboardInterrupt:
            stops += 1
    assert stops >= 5 and sorted(map(tuple, again.collect())) == status
    assert _contents(stopped) == _contents(whole)


def test_marts_equal_those_of_an_evaluation(spark, sf_small):
    root = DqStore.fresh(spark, "test-marts").root
    status = jobs.quality_database_run(spark, sf_small, location=root).collect()
    assert all(r.clean_rows + r.error_rows == r.total_rows and r.result_rows == 12 for r in status if r.outcome == "ok")
    store = DqStore(spark, root)
    ok = store.read_ledger().where("outcome = 'ok'").select("batch_id")
    staged = store.read("claims_raw").join(ok, "batch_id", "left_semi")
    sources = ClaimsSources.from_dir(spark, sf_small)
    evaluation = evaluate_claims(staged, sources.patients, sources.providers)
    expected = marts.dashboard_summary(evaluation, jobs.DEFAULT_RUN_AT)
    found = store.read_mart("dq_dashboard_summary").select(*expected.columns)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)
    assert staged.count() > read_table(spark, sf_small, "claims_raw").join(ok, "batch_id", "left_semi").count()
