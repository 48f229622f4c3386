"""Hand-worked rows for the reports by specialty, over the reference tables and
on resent claims."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

from claimsieve.operators.duplicates import claim_status_updates
from claimsieve.operators.evaluate import evaluate_claims
from claimsieve.operators.marts import specialty_error_rates
from claimsieve.operators.profile import reference_preview, reference_rows
from claimsieve.plans import jobs
from claimsieve.plans.database import start
from claimsieve.schemas import CLAIMS_RAW, FACILITIES, PATIENTS
from claimsieve.session import fresh_dir
from claimsieve.sources.store import DqStore
from claimsieve.sources.tables import ClaimsSources, read_table
from tests.test_columns import _dims, _row


def test_specialty_spellings_fall_together(spark):
    providers = spark.createDataFrame(
        [("PR1", "Cardiology"), ("PR2", "cardiology "), ("PR3", "Cardiology"), ("PR4", "  "), ("PR5", "Oncology"), ("PR6", None)],
        "provider_id string, specialty string",
    )
    evaluated = spark.createDataFrame(
        [("PR1", ""), ("PR2", "Missing member_id; "), ("PR2", ""), ("PR4", "x; "), ("unknown", "y; "), (None, "")],
        "provider_id string, final_reason string",
    )
    rows = specialty_error_rates(evaluated, providers).collect()
    assert {tuple(r) for r in rows} == {
        ("Cardiology", 2, 3, 3, 1, Decimal("33.33")),
        ("Oncology", 1, 1, 0, 0, Decimal("0.00")),
        (None, 1, 2, 3, 2, Decimal("66.67")),
    }


def test_newest_status_of_resent_claims(spark):
    day = dt.datetime(2026, 1, 5, 10)

    def sent(hours, status, **values):
        return (*_row(loaded=day + dt.timedelta(hours=hours), **values)[:-1], status)

    raw = [
        sent(0, "Open"), sent(1, "Paid"), sent(2, None), sent(1, "Denied", batch=2),
        sent(0, "Open", claim="C2", amount="11"), sent(5, "Paid", claim="C3", amount="11", batch=3),
    ]
    found = claim_status_updates(evaluate_claims(spark.createDataFrame(raw + raw[1:2], CLAIMS_RAW), *_dims(spark)))
    rows = found.select("batch_id", "claim_id", "first_status", "current_status", "status_at", "changed").collect()
    later = day + dt.timedelta(hours=1)
    assert {tuple(r) for r in rows} == {
        (1, "C1", "Open", "Denied", later, True),
        (2, "C1", "Denied", "Denied", later, False),
        (1, "C2", "Open", "Open", day, False),
        (3, "C3", "Paid", "Paid", day + dt.timedelta(hours=5), False),
    }


def test_preview_numbers_each_table(spark):
    def table(schema, ids):
        return spark.createDataFrame([(i, *[None] * (len(schema) - 1)) for i in ids], schema)

    _, providers = _dims(spark)
    preview = reference_preview(table(FACILITIES, ["F2", "F3", "F1"]), providers, table(PATIENTS, ["b", "a", "B"]), n=2)
    assert {tuple(r)[:3] for r in preview.collect()} == {
        ("facilities", 1, "F1"), ("facilities", 2, "F2"), ("facilities", 3, "F3"),
        ("providers", 1, "PR00001"), ("patients", 1, "B"), ("patients", 2, "a"),
    }


def test_reference_tables_survive_their_csv_files(spark, odd_dir):
    tables = [read_table(spark, odd_dir, name) for name in ("facilities", "providers", "patients")]
    location = fresh_dir(spark, "test-reference")
    loaded = jobs.reference_csv_load(spark, odd_dir, location=location)
    assert Counter(map(tuple, loaded.collect())) == Counter(map(tuple, reference_rows(*tables).collect()))
    # A quality database that starts there looks ids up in the loaded tables.
    store = DqStore(spark, location)
    none = [table.limit(0) for table in tables]
    start(store, ClaimsSources(read_table(spark, odd_dir, "claims_raw"), none[2], none[1], none[0]))
    assert store.read("patients").count() == tables[2].count()
