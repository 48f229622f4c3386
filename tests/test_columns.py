"""Edge cases of parsing, normalisation, rules, buckets and percentages on
hand-built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from claimsieve.functions import columns as C
from claimsieve.functions.rules import DAILY_BUCKETS, PROCEDURE_RULES, SCRIPT_RULES, bucket_of
from claimsieve.operators.evaluate import evaluate_claims, evaluate_claims_script
from claimsieve.schemas import CLAIMS_RAW


def _one(spark, col_type, values, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {col_type}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_strict_date(spark):
    values = ["2025-01-05", "2025-1-5", "2025-02-30", "0000-00-00", " 2025-01-05", "2025-13-01", "abc", "", None,
              "2025-01-05\n", "2024-02-29", "2025-01-05 00:00:00"]
    got = _one(spark, "string", values, C.strict_date)
    assert got == [dt.date(2025, 1, 5), None, None, None, None, None, None, None, None, None, dt.date(2024, 2, 29), None]


def test_lenient_date(spark):
    got = _one(spark, "string", ["2025-1-5", "2025-01-05", " 2025-01-05", "2025-02-30", "01/05/2025"], C.lenient_date)
    assert got == [dt.date(2025, 1, 5), dt.date(2025, 1, 5), None, None, None]


def test_plain_amount(spark):
    values = ["xyz", "+5", ".5", "5.", "1e3", " 12", "12\n", "12345678901234567", "1.005", "-0.004", "-1.005",
              "$5", "1,000", "", None, "10.0"]
    got = _one(spark, "string", values, C.plain_amount)
    assert got == [None] * 8 + [Decimal("1.01"), Decimal("0.00"), Decimal("-1.01"), None, None, None, None, Decimal("10.00")]


def test_normalisation_trims_only_ordinary_spaces(spark):
    got = _one(spark, "string", ["  P1  ", "", "   ", "\tP1", "P1 ", None], C.normalize_text)
    assert got == ["P1", None, None, "\tP1", "P1 ", None]
    assert _one(spark, "string", [" i10 ", "e11.9"], C.normalize_code) == ["I10", "E11.9"]


def test_percentage_and_severity(spark):
    df = spark.createDataFrame([(199, 20000), (1, 1000), (1, 2000), (0, 5), (1, 0), (2, 3)], "f long, t long")
    rows = df.select(C.pct_half_up("f", "t").alias("p")).select("p", C.severity("p").alias("s")).collect()
    assert [(r["p"], r["s"]) for r in rows] == [
        (Decimal("1.00"), "High"), (Decimal("0.10"), "Medium"), (Decimal("0.05"), "Low"),
        (Decimal("0.00"), "Low"), (None, "Low"), (Decimal("66.67"), "High"),
    ]


def _claims(spark, rows):
    return spark.createDataFrame(rows, CLAIMS_RAW)


def _dims(spark):
    patients = spark.createDataFrame([("P000001",), ("P000002",)], "patient_id string").selectExpr(
        "patient_id", "null as mrn", "null as first_name", "null as last_name", "cast(null as date) as dob",
        "null as gender", "null as city", "null as state_code")
    providers = spark.createDataFrame([("PR00001",)], "provider_id string").selectExpr(
        "provider_id", "null as npi", "null as provider_name", "null as specialty", "null as facility_id")
    return patients, providers


def _row(claim="C1", patient="P000001", provider="PR00001", member="M1", date="2025-01-05", icd="I10",
         amount="10.00", loaded=dt.datetime(2026, 1, 5, 10, 0, 0), batch=1):
    return (batch, "f.csv", loaded, claim, patient, provider, member, date, icd, "99213", amount, "Paid")


def test_reason_text_and_bucket(spark):
    patients, providers = _dims(spark)
    raw = _claims(spark, [_row(member="", amount="-10")])
    ev = evaluate_claims(raw, patients, providers)
    r = ev.select("final_reason", bucket_of("final_reason", DAILY_BUCKETS).alias("b")).first()
    assert r["final_reason"] == "Missing member_id; Negative paid_amount; "
    assert r["b"] == "Missing member_id"


def test_padded_id_passes_procedure_but_is_orphan_in_script(spark):
    patients, providers = _dims(spark)
    raw = _claims(spark, [_row(patient=" P000001 ")])
    assert evaluate_claims(raw, patients, providers).first()["final_reason"] == ""
    assert evaluate_claims_script(raw, patients, providers).first()["error_reason"] == "Orphan patient_id; "


def test_missing_ids_are_not_orphans(spark):
    patients, providers = _dims(spark)
    # Different dates keep the three rows out of one duplicate group.
    raw = _claims(spark, [
        _row(patient=None, claim="C1", date="2025-01-01"),
        _row(patient="", claim="C2", date="2025-01-02"),
        _row(patient="   ", claim="C3", date="2025-01-03"),
    ])
    reasons = {r["claim_id"]: r["final_reason"] for r in evaluate_claims(raw, patients, providers).collect()}
    assert set(reasons.values()) == {"Missing patient_id; "}


def test_future_dates(spark):
    patients, providers = _dims(spark)
    raw = _claims(spark, [_row(claim="A", date="2026-02-06"), _row(claim="B", date="2026-02-07", patient="P000002")])
    reasons = {r["claim_id"]: r["final_reason"] for r in evaluate_claims(raw, patients, providers).collect()}
    assert reasons == {"A": "", "B": "Future service_date; "}


def test_duplicates_compare_typed_values(spark):
    patients, providers = _dims(spark)
    early, late = dt.datetime(2026, 1, 5, 9), dt.datetime(2026, 1, 5, 10)
    raw = _claims(spark, [
        _row(claim="C1", amount="10.0", loaded=late),
        _row(claim="C2", amount="10.00", loaded=early),
        _row(claim="C3", date="abc", loaded=early, patient="P000002"),
        _row(claim="C4", date="def", loaded=late, patient="P000002"),
        _row(claim="C5", batch=2, amount="10.00"),
    ])
    out = {(r["batch_id"], r["claim_id"]): r for r in evaluate_claims(raw, patients, providers).collect()}
    assert out[(1, "C2")]["dup_rn"] == 1 and out[(1, "C1")]["dup_rn"] == 2
    assert out[(1, "C1")]["final_reason"] == "Duplicate claim (kept first record); "
    assert out[(1, "C4")]["final_reason"] == "Invalid/Missing service_date; Duplicate claim (kept first record); "
    assert out[(2, "C5")]["final_reason"] == ""


def test_rule_lists_have_twelve_rules_in_order(spark):
    assert len(PROCEDURE_RULES.rules) == len(SCRIPT_RULES.rules) == 12
    assert PROCEDURE_RULES.names()[5] == "Invalid/Missing service_date"
    assert SCRIPT_RULES.names()[5] == "Invalid service_date"
