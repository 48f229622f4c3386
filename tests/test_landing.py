"""Landed CSV lines: the Spark parser agrees with a plain sequential parser,
and loading is exactly once across repeated deliveries and restarts."""

from __future__ import annotations

import datetime as dt
import re

from claimsieve.plans.ingest import LandingLoader
from claimsieve.schemas import CLAIMS_LANDING
from claimsieve.session import fresh_dir
from claimsieve.sources.landing import claims_from_landing, first_deliveries, landing_file_audit, parse_lines
from claimsieve.sources.tables import read_table

HEADER = "batch_id,source_file,loaded_at,claim_id,patient_id,provider_id,member_id,service_date,icd10_code,cpt_code,paid_amount,claim_status"


def reference_parse(line: str):
    """Sequential reading of one line; None when the line is rejected."""
    if line.endswith("\r"):
        line = line[:-1]
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(line[j])
                j += 1
            fields.append(("quoted", "".join(buf)))
            if j == n:
                break
            if line[j] != ",":
                return None
            i = j + 1
        else:
            j = line.find(",", i)
            fields.append(("plain", line[i:] if j < 0 else line[i:j]))
            if j < 0:
                break
            i = j + 1
    if len(fields) != 12:
        return None
    values = [None if kind == "plain" and v == "\\N" else v for kind, v in fields]
    if not re.fullmatch(r"[0-9]+", values[0] or "") or int(values[0]) > 2**31 - 1:
        return None
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", values[2] or ""):
        return None
    try:
        dt.datetime.strptime(values[2], "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return values


def _check_against_reference(parsed_rows):
    for r in parsed_rows:
        want = reference_parse(r["text"])
        if want is None:
            assert not r["valid"], r["text"]
            continue
        assert r["valid"], r["text"]
        got = [str(r["batch_id"]), r["source_file"], r["loaded_at"].strftime("%Y-%m-%d %H:%M:%S")] + [
            r[c] for c in ("claim_id", "patient_id", "provider_id", "member_id", "service_date", "icd10_code",
                           "cpt_code", "paid_amount", "claim_status")
        ]
        assert got == want, r["text"]


def test_parser_matches_sequential_reading_on_landed_files(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        parsed = parse_lines(first_deliveries(read_table(spark, folder, "claims_landing"))).collect()
        assert parsed
        _check_against_reference(parsed)


def test_parser_edge_lines(spark):
    at = dt.datetime(2026, 2, 7, 8, 0, 0)
    good = '151,f.csv,2026-02-07 08:00:00,C1,P1,PR1,,2025-01-05,I10,99213,"1,000",Paid'
    lines = [
        HEADER,
        good,
        good + "\r",
        "",
        "\r",
        '151,f.csv,2026-02-07 08:00:00,C2,\\N,PR1,M,2025-01-05,I10,99213,"say ""hi""",Paid',
        '151,f.csv,2026-02-07 08:00:00,C3,P1,PR1,M,2025-01-05,I10,99213,5,Paid,EXTRA',
        '151,f.csv,2026-02-07 08:00:00,C4,P1,PR1,M,2025-01-05',
        '151,f.csv,2026-02-07 08:00:00,"C5,P1,PR1,M,2025-01-05,I10,99213,5,Paid',
        'x151,f.csv,2026-02-07 08:00:00,C6,P1,PR1,M,2025-01-05,I10,99213,5,Paid',
        '151,f.csv,2026-02-30 08:00:00,C7,P1,PR1,M,2025-01-05,I10,99213,5,Paid',
        '151,f.csv,2026-02-07T08:00:00,C8,P1,PR1,M,2025-01-05,I10,99213,5,Paid',
        '151,f.csv,2026-02-07 08:00:00, C9 ,P1,PR1,M,2025-01-05,i10,99213,5,Paid',
    ]
    df = spark.createDataFrame([("f.csv", i + 1, at, line) for i, line in enumerate(lines)], CLAIMS_LANDING)
    parsed = parse_lines(df).collect()
    assert len(parsed) == len(lines) - 3  # header and two empty lines skipped
    _check_against_reference(parsed)
    valid = {r["claim_id"]: r for r in parsed if r["valid"]}
    assert set(valid) == {"C1", "C2", " C9 "}
    assert valid["C1"]["member_id"] == "" and valid["C1"]["paid_amount"] == "1,000"
    assert valid["C2"]["patient_id"] is None and valid["C2"]["paid_amount"] == 'say "hi"'


def test_loads_each_file_once_across_deliveries_and_restarts(spark, sf_small):
    landing = read_table(spark, sf_small, "claims_landing")
    expected = sorted((tuple(r) for r in claims_from_landing(landing).collect()), key=repr)
    loader = LandingLoader(spark, fresh_dir(spark, "test-ingest"))
    assert loader.load(landing) is not None
    assert loader.load(landing) is None  # a restart finds every file committed
    got = sorted((tuple(r) for r in loader.staged_rows().collect()), key=repr)
    assert got == expected
    audit = {(r["file_name"], r["received_at"]): r for r in landing_file_audit(landing).collect()}
    rejected = sum(r["rejected_lines"] for r in audit.values() if not r["repeat_delivery"])
    assert loader.rejected_lines().count() == rejected


def test_uncommitted_run_is_invisible_and_redone(spark, sf_small):
    landing = read_table(spark, sf_small, "claims_landing")
    root = fresh_dir(spark, "test-ingest-crash")
    loader = LandingLoader(spark, root)
    # A load that wrote its rows but stopped before it listed its files.
    claims_from_landing(landing).write.partitionBy("batch_id").parquet(f"{root}/claims_raw/load=stopped")
    assert loader.staged_rows().count() == 0
    loader.load(landing)
    assert loader.staged_rows().count() == claims_from_landing(landing).count()
