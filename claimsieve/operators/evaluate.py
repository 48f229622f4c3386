"""Typed staging rows and the rule evaluation.

The evaluation is one lazy plan per call:

    scan claims_raw -> normalise and parse (narrow) -> look up patients and
    rank duplicates (one exchange for both, as the patient is part of the
    business key) -> look up providers -> reason text (narrow).

Lookups are left joins on the dimension key. Spark broadcasts a side only when
its measured size is under the threshold, else it is a sort-merge join.

Every staging row comes out exactly once; nothing is filtered or sampled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsieve.functions.columns import normalize_code, normalize_text, plain_amount, strict_date
from claimsieve.functions.rules import DEFAULT_AS_OF, PROCEDURE_RULES, SCRIPT_RULES, RuleSet
from claimsieve.operators.lookup import match_reference, reference_keys
from claimsieve.operators.ranking import rank_within_groups
from claimsieve.schemas import CLAIM_TEXT_COLUMNS, CLAIMS_RAW_COLUMNS

TYPED_COLUMNS = (
    "batch_id",
    "source_file",
    "loaded_at",
    "claim_id",
    "patient_id",
    "provider_id",
    "member_id",
    "service_date_dt",
    "icd10_code",
    "cpt_code",
    "paid_amount_amt",
    "claim_status",
    "service_date_raw",
    "paid_amount_raw",
)

EVALUATION_COLUMNS = TYPED_COLUMNS + (
    "patient_match",
    "provider_match",
    "dup_rn",
    "dup_cnt",
    "final_reason",
)

SCRIPT_EVALUATION_COLUMNS = CLAIMS_RAW_COLUMNS + (
    "service_date_dt",
    "paid_amount_amt",
    "patient_match",
    "provider_match",
    "dup_rn",
    "dup_cnt",
    "error_reason",
)

def _typed_exprs() -> list[Column]:
    return [
        F.col("batch_id"),
        F.col("source_file"),
        F.col("loaded_at"),
        normalize_text("claim_id").alias("claim_id"),
        normalize_text("patient_id").alias("patient_id"),
        normalize_text("provider_id").alias("provider_id"),
        normalize_text("member_id").alias("member_id"),
        strict_date("service_date").alias("service_date_dt"),
        normalize_code("icd10_code").alias("icd10_code"),
        normalize_code("cpt_code").alias("cpt_code"),
        plain_amount("paid_amount").alias("paid_amount_amt"),
        normalize_text("claim_status").alias("claim_status"),
        F.col("service_date").alias("service_date_raw"),
        F.col("paid_amount").alias("paid_amount_raw"),
    ]


def claims_typed(raw: DataFrame, *more: Column | str) -> DataFrame:
    """Normalised ids and codes, safely parsed date and amount, raw text kept, and
    any further columns of `raw`.

    One row per staging row; a narrow projection, so it runs inside the scan's
    code-generated stage with no shuffle.
    """
    return raw.select(*_typed_exprs(), *more)


def _rank_order(claim_col: str) -> list[str]:
    """loaded_at, claim id, then every other raw staging column."""
    return list(dict.fromkeys(["loaded_at", claim_col, "source_file", *CLAIM_TEXT_COLUMNS]))


def evaluate_claims(
    raw: DataFrame,
    patients: DataFrame,
    providers: DataFrame,
    as_of: dt.date = DEFAULT_AS_OF,
    rules: RuleSet = PROCEDURE_RULES,
    with_raw: bool = False,
) -> DataFrame:
    """Evaluate every staging row against the rules on normalised text.

    Duplicates are ranked within a batch on (patient_id, service_date_dt,
    icd10_code, paid_amount_amt), NULL equal to NULL; the first row by load
    time and claim id is kept, the others fail the duplicate rule.

    `with_raw` adds the staged row as it was delivered, as one column `raw`.

    Little more than the raw row crosses the shuffle; typed columns are computed
    after it.
    """
    ranked = rank_within_groups(
        raw.select(*CLAIMS_RAW_COLUMNS),
        ["batch_id", "_k_patient", "_k_date", "_k_icd10", "_k_amount"],
        _rank_order("_k_claim"),
        lookup=("_k_patient", reference_keys(patients, "patient_id", "patient_match")),
        derive={
            "_k_patient": normalize_text("patient_id"),
            "_k_date": strict_date("service_date"),
            "_k_icd10": normalize_code("icd10_code"),
            "_k_amount": plain_amount("paid_amount"),
            "_k_claim": normalize_text("claim_id"),
        },
    )
    delivered = [F.struct(*CLAIMS_RAW_COLUMNS).alias("raw")] if with_raw else []
    typed = ranked.select(
        "batch_id",
        "source_file",
        "loaded_at",
        F.col("_k_claim").alias("claim_id"),
        F.col("_k_patient").alias("patient_id"),
        normalize_text("provider_id").alias("provider_id"),
        normalize_text("member_id").alias("member_id"),
        F.col("_k_date").alias("service_date_dt"),
        F.col("_k_icd10").alias("icd10_code"),
        normalize_code("cpt_code").alias("cpt_code"),
        F.col("_k_amount").alias("paid_amount_amt"),
        normalize_text("claim_status").alias("claim_status"),
        F.col("service_date").alias("service_date_raw"),
        F.col("paid_amount").alias("paid_amount_raw"),
        "patient_match",
        "dup_rn",
        "dup_cnt",
        *delivered,
    )
    matched = match_reference(typed, providers, "provider_id", "provider_id", "provider_match")
    out = matched.withColumn("final_reason", rules.reason(as_of))
    return out.select(*EVALUATION_COLUMNS, *(["raw"] if with_raw else []))


def evaluate_claims_script(
    raw: DataFrame,
    patients: DataFrame,
    providers: DataFrame,
    as_of: dt.date = DEFAULT_AS_OF,
    rules: RuleSet = SCRIPT_RULES,
) -> DataFrame:
    """The hand-run script's evaluation: rules on untrimmed staging text.

    Ids are matched and ranked as delivered, so ' P000000001' is an orphan
    here; blanks are tested with an explicit trim.
    """
    ranked = rank_within_groups(
        raw.select(*CLAIMS_RAW_COLUMNS),
        ["batch_id", "patient_id", "service_date_dt", "icd10_code", "paid_amount_amt"],
        _rank_order("claim_id"),
        lookup=("patient_id", reference_keys(patients, "patient_id", "patient_match")),
        derive={"service_date_dt": strict_date("service_date"), "paid_amount_amt": plain_amount("paid_amount")},
    )
    matched = match_reference(ranked, providers, "provider_id", "provider_id", "provider_match")
    out = matched.withColumn("error_reason", rules.reason(as_of))
    return out.select(*SCRIPT_EVALUATION_COLUMNS)
