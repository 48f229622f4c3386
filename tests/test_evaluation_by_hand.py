"""Evaluation results worked out by hand for a few made-up claims, and streams
over a table that lies in several files."""

from __future__ import annotations

import datetime as dt

from claimsieve import schemas
from claimsieve.plans import reports, streams

AT = dt.datetime(2026, 2, 6, 8)


def claim(number: str, patient="P1", provider="PR1", member="M1", date="2026-01-02", code="a10 ", amount="12.50") -> tuple:
    return (7, "f.csv", AT, number, patient, provider, member, date, code, "99213", amount, "Paid")


CLAIMS = {
    "C1": (claim("C1"), None),
    "C2": (claim("C2", date="2025-02-30", amount="$5"), "Invalid/Missing service_date; Invalid paid_amount; "),
    "C3": (claim("C3", patient=" P9 ", member="  "), "Missing member_id; Orphan patient_id; "),
    "C4": (claim("C4", date="2026-02-07", amount="-1"), "Future service_date; Negative paid_amount; "),
    "C5": (claim("C5"), "Duplicate claim (kept first record); "),
    "C6": (claim("C6", provider=None, code=None, date="2026-01-03"), "Missing provider_id; Missing ICD10; "),
}


def write_tables(spark, folder: str) -> None:
    rows = spark.createDataFrame([row for row, _ in CLAIMS.values()], schemas.CLAIMS_RAW)
    rows.repartition(3).write.parquet(f"{folder}/claims_raw.parquet")
    for name, schema, key in (("patients", schemas.PATIENTS, "P1"), ("providers", schemas.PROVIDERS, "PR1"), ("facilities", schemas.FACILITIES, "F1")):
        spark.createDataFrame([(key, *[None] * (len(schema.fields) - 1))], schema).write.parquet(f"{folder}/{name}.parquet")


def test_reasons_routing_and_stream(spark, tmp_path):
    folder = str(tmp_path)
    write_tables(spark, folder)
    failed = {r.claim_id: r.error_reason for r in reports.quarantine_rows(spark, folder).collect()}
    expected = {claim_id: reason.strip() for claim_id, (_, reason) in CLAIMS.items() if reason}
    assert {claim_id: reason.strip() for claim_id, reason in failed.items()} == expected
    assert [r.claim_id for r in reports.trusted_rows(spark, folder).collect()] == ["C1"]
    summary = reports.pass_fail_summary(spark, folder).first()
    assert sorted(summary) == [1, 5, 6]
    streamed = streams.claims_stream_dq(spark, folder).first()
    assert (streamed["total_rows"], streamed["passed_rows"], streamed["failed_rows"]) == (6, 1, 5)
