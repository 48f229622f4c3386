"""Release quarantined claims whose values are only written differently.

An id may be in lower case or padded, a date in another order, an amount with a
currency sign. Such values are rewritten, the row is checked again against the
same rules, and what passes now is released once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsieve.functions.columns import plain_amount
from claimsieve.functions.rules import DEFAULT_AS_OF, PROCEDURE_RULES
from claimsieve.operators.lookup import match_reference
from claimsieve.operators.routing import QUARANTINE_COLUMNS

#: What makes two claims of a batch the same one.
CLAIM_KEY = ["batch_id", "patient_id", "service_date", "icd10_code", "paid_amount"]
TIME = r"(?: (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"


def stripped(text: Column) -> Column:
    """Without white space around it, no-break spaces included."""
    return F.regexp_replace(text, r"(?U)\A\s+|\s+\z", "")


def repaired_date(text: Column) -> Column:
    """The day that `2025-1-5` or `1/5/2025` names, with or without a time."""
    bare = stripped(text)
    year_first = F.regexp_extract(bare, rf"\A([0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}){TIME}\z", 1)
    month_first = F.regexp_extract(bare, rf"\A([0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}){TIME}\z", 1)
    return F.coalesce(F.try_to_date(F.nullif(year_first, F.lit("")), "yyyy-M-d"), F.try_to_date(F.nullif(month_first, F.lit("")), "M/d/yyyy"))


def repaired_amount(text: Column) -> Column:
    """The amount without a leading `$` and without commas between thousands."""
    bare = F.regexp_replace(stripped(text), r"\A\$", "")
    grouped = bare.rlike(r"\A-?[0-9]{1,3}(?:,[0-9]{3})+(?:\.[0-9]+)?\z")
    return plain_amount(F.when(grouped, F.replace(bare, F.lit(","), F.lit(""))).otherwise(bare))


def _with_known_id(rows: DataFrame, reference: DataFrame, key: str, match: str) -> DataFrame:
    """Replace an id that matches nothing by the existing one that its
    upper-cased text equals."""
    looked_up = rows.withColumn("_wanted", F.when(F.col(match).isNull(), F.upper(stripped(F.col(key)))))
    found = match_reference(looked_up, reference, "_wanted", key, "_found")
    return found.withColumn(key, F.coalesce("_found", key)).withColumn(match, F.coalesce(match, "_found")).drop("_wanted", "_found")


def repair_quarantined(
    evaluation: DataFrame, trusted: DataFrame, patients: DataFrame, providers: DataFrame, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """The failing rows of `evaluation` that pass once repaired, with a typed
    date and amount and the reason that they were held back for.

    A row that equals a trusted one of its batch in patient, date, diagnosis and
    amount stays out; of equal repaired rows the earliest loaded one is released.
    """
    failing = evaluation.where(F.col("final_reason") != "").withColumns(
        {"_patient_text": F.col("patient_id"), "_provider_text": F.col("provider_id")}
    )
    rows = failing.withColumn("service_date_dt", F.coalesce("service_date_dt", repaired_date(F.col("service_date_raw"))))
    rows = rows.withColumn("paid_amount_amt", F.coalesce("paid_amount_amt", repaired_amount(F.col("paid_amount_raw"))))
    # Ids are looked up only for rows that nothing else holds back.
    for rule in PROCEDURE_RULES:
        if rule.category in ("Completeness", "Validity"):
            rows = rows.where(~rule.fails(as_of))
    rows = _with_known_id(rows, patients, "patient_id", "patient_match")
    rows = _with_known_id(rows, providers, "provider_id", "provider_match")
    # Copies are judged below, on the repaired values.
    passing = rows.withColumn("dup_rn", F.lit(1)).where(PROCEDURE_RULES.reason(as_of) == "").withColumns(
        {"service_date": F.col("service_date_dt"), "paid_amount": F.col("paid_amount_amt"), "error_reason": F.col("final_reason")}
    )
    # The order that duplicates are ranked in, then the other columns to return.
    order = [
        "loaded_at", "claim_id", "source_file", "_patient_text", "_provider_text", "member_id", "service_date_raw", "cpt_code",
        "paid_amount_raw", "claim_status", "provider_id", "error_reason",
    ]
    new = passing.join(trusted.select(*CLAIM_KEY), CLAIM_KEY, "left_anti")
    first = new.groupBy(*CLAIM_KEY).agg(F.min(F.struct(*order)).alias("first"))
    return first.select(*CLAIM_KEY, "first.*").select(*QUARANTINE_COLUMNS)
