"""Repaired claims, worked out by hand, and what must stay in quarantine."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimsieve.operators.evaluate import evaluate_claims
from claimsieve.operators.repair import repair_quarantined, repaired_amount, repaired_date
from claimsieve.operators.routing import trusted_rows
from claimsieve.plans import jobs
from claimsieve.schemas import CLAIMS_RAW
from tests.test_columns import _dims, _row


def test_dates_and_amounts(spark):
    dates = {
        "2025-1-5": (2025, 1, 5), "1/5/2025": (2025, 1, 5), "12/31/2025 23:59:59": (2025, 12, 31), " 2025-01-05 ": (2025, 1, 5),
        "2025-02-30": None, "13/1/2025": None, "2025-01-05T10:00:00": None, "2025-01-05 1": None, "0000-00-00": None, "soon": None, None: None,
    }
    found = spark.createDataFrame([(d,) for d in dates], "d string").select("d", repaired_date(F.col("d")).alias("r")).collect()
    assert {r.d: r.r for r in found} == {d: v and dt.date(*v) for d, v in dates.items()}
    amounts = {
        "$5": "5.00", "$1,234.50": "1234.50", " 12.345 ": "12.35", "1,234,567": "1234567.00", "-1,000": "-1000.00",
        "12,34": None, "1234,567": None, "$$5": None, "1e3": None, "5.": None, "": None, None: None,
    }
    found = spark.createDataFrame([(a,) for a in amounts], "a string").select("a", repaired_amount(F.col("a")).alias("r")).collect()
    assert {r.a: r.r for r in found} == {a: v and Decimal(v) for a, v in amounts.items()}


@pytest.fixture()
def released(spark):
    late = dt.datetime(2026, 1, 6)
    rows = [
        _row(claim="T1"),
        _row(claim="COPY", date="1/5/2025"),  # equals T1 once repaired
        _row(claim="ID", patient="p000002 ", provider="pr00001"),
        _row(claim="LATER", date="2025-2-1", loaded=late), _row(claim="FIRST", date="2/1/2025"),
        _row(claim="MONEY", date="2025-03-01", amount="$1,000"),
        _row(claim="OWES", date="2025-03-02", amount="$-5"),
        _row(claim="AHEAD", date="12/31/2027"),
        _row(claim="NOBODY", patient="P999999"), _row(claim="NOMEMBER", member="", date="2025-1-9"),
        _row(claim="OTHER", batch=2, date="1/5/2025"),  # T1 is in another batch
    ]
    patients, providers = _dims(spark)
    evaluation = evaluate_claims(spark.createDataFrame(rows, CLAIMS_RAW), patients, providers)
    return {r.claim_id: r for r in repair_quarantined(evaluation, trusted_rows(evaluation), patients, providers).collect()}


def test_claims_are_released_once_and_only_if_they_pass(released):
    assert set(released) == {"ID", "FIRST", "MONEY", "OTHER"}
    assert (released["ID"].patient_id, released["ID"].provider_id) == ("P000002", "PR00001")
    assert released["ID"].error_reason == "Orphan patient_id; Orphan provider_id; "
    assert released["FIRST"].service_date == dt.date(2025, 2, 1)
    assert released["MONEY"].paid_amount == Decimal("1000.00")


def test_odd_tables_give_unique_keys(spark, odd_dir):
    found = jobs.quarantine_repair(spark, odd_dir)
    key = ["batch_id", "patient_id", "service_date", "icd10_code", "paid_amount"]
    rows = found.collect()
    assert len({tuple(r[c] for c in key) for r in rows}) == len(rows) and all(r[c] is not None for r in rows for c in key)
