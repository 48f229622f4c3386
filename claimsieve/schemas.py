"""Declared schemas of the quality database and the constraints they carry.

Spark types are used throughout; declared maximum lengths and NOT NULL are
not enforced by Parquet, so they are kept here as data and checked by
`claimsieve.operators.profile.constraint_report` instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

S = T.StringType()

FACILITIES = T.StructType(
    [
        T.StructField("facility_id", S),
        T.StructField("facility_name", S),
        T.StructField("state_code", S),
    ]
)

PROVIDERS = T.StructType(
    [
        T.StructField("provider_id", S),
        T.StructField("npi", S),
        T.StructField("provider_name", S),
        T.StructField("specialty", S),
        T.StructField("facility_id", S),
    ]
)

PATIENTS = T.StructType(
    [
        T.StructField("patient_id", S),
        T.StructField("mrn", S),
        T.StructField("first_name", S),
        T.StructField("last_name", S),
        T.StructField("dob", T.DateType()),
        T.StructField("gender", S),
        T.StructField("city", S),
        T.StructField("state_code", S),
    ]
)

# Business columns of a staged claim, all text as delivered.
CLAIM_TEXT_COLUMNS = (
    "claim_id",
    "patient_id",
    "provider_id",
    "member_id",
    "service_date",
    "icd10_code",
    "cpt_code",
    "paid_amount",
    "claim_status",
)

CLAIMS_RAW = T.StructType(
    [
        T.StructField("batch_id", T.IntegerType()),
        T.StructField("source_file", S),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
    + [T.StructField(c, S) for c in CLAIM_TEXT_COLUMNS]
)
CLAIMS_RAW_COLUMNS = tuple(f.name for f in CLAIMS_RAW.fields)

CLAIMS_CLEAN = T.StructType(
    [
        T.StructField("claim_id", S),
        T.StructField("patient_id", S),
        T.StructField("provider_id", S),
        T.StructField("member_id", S),
        T.StructField("service_date", T.DateType()),
        T.StructField("icd10_code", S),
        T.StructField("cpt_code", S),
        T.StructField("paid_amount", T.DecimalType(18, 2)),
        T.StructField("claim_status", S),
        T.StructField("batch_id", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

CLAIMS_ERROR = T.StructType(list(CLAIMS_RAW.fields) + [T.StructField("error_reason", S)])

DQ_RESULTS = T.StructType(
    [
        T.StructField("run_at", T.TimestampNTZType()),
        T.StructField("batch_id", T.IntegerType()),
        T.StructField("dataset_name", S),
        T.StructField("check_name", S),
        T.StructField("total_rows", T.LongType()),
        T.StructField("failed_rows", T.LongType()),
        T.StructField("fail_pct", T.DecimalType(6, 2)),
        T.StructField("severity", S),
        T.StructField("sample_query", S),
    ]
)

CLAIMS_LANDING = T.StructType(
    [
        T.StructField("file_name", S),
        T.StructField("line_no", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("line", S),
    ]
)

# name -> (schema, partition columns)
TABLES: dict[str, tuple[T.StructType, tuple[str, ...]]] = {
    "facilities": (FACILITIES, ()),
    "providers": (PROVIDERS, ()),
    "patients": (PATIENTS, ()),
    "claims_raw": (CLAIMS_RAW, ("batch_id",)),
    "claims_clean": (CLAIMS_CLEAN, ("batch_id",)),
    "claims_error": (CLAIMS_ERROR, ("batch_id",)),
    "dq_results": (DQ_RESULTS, ("batch_id",)),
}


@dataclass(frozen=True)
class ColumnSpec:
    """A declared column: not-null, an optional maximum length in characters,
    and an optional set of allowed values."""

    name: str
    max_length: int | None = None
    allowed: tuple[str, ...] | None = None


@dataclass(frozen=True)
class TableSpec:
    name: str
    key: str
    columns: tuple[ColumnSpec, ...]


# Declared constraints of the three reference tables. Every listed column is
# NOT NULL; lengths are VARCHAR/CHAR sizes; gender is an enum.
REFERENCE_TABLE_SPECS = (
    TableSpec(
        "facilities",
        "facility_id",
        (
            ColumnSpec("facility_id", 20),
            ColumnSpec("facility_name", 100),
            ColumnSpec("state_code", 2),
        ),
    ),
    TableSpec(
        "providers",
        "provider_id",
        (
            ColumnSpec("provider_id", 20),
            ColumnSpec("npi", 20),
            ColumnSpec("provider_name", 100),
            ColumnSpec("specialty", 50),
            ColumnSpec("facility_id", 20),
        ),
    ),
    TableSpec(
        "patients",
        "patient_id",
        (
            ColumnSpec("patient_id", 20),
            ColumnSpec("mrn", 20),
            ColumnSpec("first_name", 50),
            ColumnSpec("last_name", 50),
            ColumnSpec("dob"),
            ColumnSpec("gender", allowed=("M", "F", "U")),
            ColumnSpec("city", 60),
            ColumnSpec("state_code", 2),
        ),
    ),
)
