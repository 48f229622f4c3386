"""The claim rules as data.

One ordered list of `Rule` values drives everything that depends on the rules:
the reason text (labels concatenated in list order), the error buckets (first
matching label in list order), the per-check metrics, and the drill-downs.
Keeping a single list is what stops names, counts and buckets drifting apart.

Two presets exist because the checks are run two ways:

* `PROCEDURE_RULES` work on normalised text (ids trimmed, empty as NULL,
  codes upper-cased) and are the default.
* `SCRIPT_RULES` work on the untrimmed staging text, test blanks explicitly,
  and use the hand-run script's label for bad dates.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimsieve.functions.columns import blank

DEFAULT_AS_OF = dt.date(2026, 2, 6)
DEFAULT_RUN_AT = dt.datetime(2026, 2, 6, 18, 0, 0)

SEPARATOR = "; "


@dataclass(frozen=True)
class Rule:
    """One row-level check.

    name      label written into the reason text (followed by '; ') and used as
              the check name in metrics
    category  Completeness, Validity, Referential or Duplicates
    predicate as_of -> Column that is true when the row fails
    """

    name: str
    category: str
    predicate: Callable[[dt.date], Column]

    def fails(self, as_of: dt.date = DEFAULT_AS_OF) -> Column:
        return F.coalesce(self.predicate(as_of), F.lit(False))


@dataclass(frozen=True)
class Bucket:
    """One error bucket: its name and the texts whose presence selects it."""

    name: str
    matches: tuple[str, ...]

    def matched(self, reason: Column) -> Column:
        cond = None
        for text in self.matches:
            c = reason.contains(text)
            cond = c if cond is None else (cond | c)
        return cond


@dataclass(frozen=True)
class RuleSet:
    name: str
    rules: tuple[Rule, ...]
    reason_column: str

    def __iter__(self):
        return iter(self.rules)

    def names(self) -> list[str]:
        return [r.name for r in self.rules]

    def reason(self, as_of: dt.date = DEFAULT_AS_OF) -> Column:
        """Labels of all failed rules, in rule order, each followed by '; '.

        The empty string means the row passes.
        """
        return F.concat(
            *[F.when(r.fails(as_of), F.lit(r.name + SEPARATOR)).otherwise(F.lit("")) for r in self.rules]
        )

    def failed_rules(self, as_of: dt.date = DEFAULT_AS_OF) -> Column:
        """array<struct<rule_name, rule_order>> of the rules a row fails."""
        items = [
            F.when(r.fails(as_of), F.struct(F.lit(r.name).alias("rule_name"), F.lit(i).alias("rule_order")))
            for i, r in enumerate(self.rules, start=1)
        ]
        return F.filter(F.array(*items), lambda x: x.isNotNull())


def _future(col: str) -> Callable[[dt.date], Column]:
    return lambda as_of: F.col(col) > F.lit(as_of)


# Normalised-text preset: a missing value is NULL after normalisation.
PROCEDURE_RULES = RuleSet(
    name="procedure",
    reason_column="final_reason",
    rules=(
        Rule("Missing claim_id", "Completeness", lambda _: F.col("claim_id").isNull()),
        Rule("Missing patient_id", "Completeness", lambda _: F.col("patient_id").isNull()),
        Rule("Missing provider_id", "Completeness", lambda _: F.col("provider_id").isNull()),
        Rule("Missing member_id", "Completeness", lambda _: F.col("member_id").isNull()),
        Rule("Missing ICD10", "Completeness", lambda _: F.col("icd10_code").isNull()),
        Rule("Invalid/Missing service_date", "Validity", lambda _: F.col("service_date_dt").isNull()),
        Rule("Future service_date", "Validity", _future("service_date_dt")),
        Rule("Invalid paid_amount", "Validity", lambda _: F.col("paid_amount_amt").isNull()),
        Rule("Negative paid_amount", "Validity", lambda _: F.col("paid_amount_amt") < F.lit(0)),
        Rule(
            "Orphan patient_id",
            "Referential",
            lambda _: F.col("patient_id").isNotNull() & F.col("patient_match").isNull(),
        ),
        Rule(
            "Orphan provider_id",
            "Referential",
            lambda _: F.col("provider_id").isNotNull() & F.col("provider_match").isNull(),
        ),
        Rule("Duplicate claim (kept first record)", "Duplicates", lambda _: F.col("dup_rn") > F.lit(1)),
    ),
)

# Raw-text preset: blanks are tested on the untrimmed staging text.
SCRIPT_RULES = RuleSet(
    name="script",
    reason_column="error_reason",
    rules=(
        Rule("Missing claim_id", "Completeness", lambda _: blank("claim_id")),
        Rule("Missing patient_id", "Completeness", lambda _: blank("patient_id")),
        Rule("Missing provider_id", "Completeness", lambda _: blank("provider_id")),
        Rule("Missing member_id", "Completeness", lambda _: blank("member_id")),
        Rule("Missing ICD10", "Completeness", lambda _: blank("icd10_code")),
        Rule("Invalid service_date", "Validity", lambda _: F.col("service_date_dt").isNull()),
        Rule("Future service_date", "Validity", _future("service_date_dt")),
        Rule("Invalid paid_amount", "Validity", lambda _: F.col("paid_amount_amt").isNull()),
        Rule("Negative paid_amount", "Validity", lambda _: F.col("paid_amount_amt") < F.lit(0)),
        Rule(
            "Orphan patient_id",
            "Referential",
            lambda _: ~blank("patient_id") & F.col("patient_match").isNull(),
        ),
        Rule(
            "Orphan provider_id",
            "Referential",
            lambda _: ~blank("provider_id") & F.col("provider_match").isNull(),
        ),
        Rule("Duplicate claim (kept first record)", "Duplicates", lambda _: F.col("dup_rn") > F.lit(1)),
    ),
)

# The checks the hand-run script logs: (check name, rule it counts).
SCRIPT_LOGGED_CHECKS = (
    ("Missing ICD10", "Missing ICD10"),
    ("Orphan patient_id", "Orphan patient_id"),
    ("Duplicate claims (extra rows)", "Duplicate claim (kept first record)"),
)

# Error buckets for the daily bucket view, first match wins. The date bucket
# also matches the normalised preset's longer label.
DAILY_BUCKETS = (
    Bucket("Missing claim_id", ("Missing claim_id",)),
    Bucket("Missing patient_id", ("Missing patient_id",)),
    Bucket("Missing provider_id", ("Missing provider_id",)),
    Bucket("Missing member_id", ("Missing member_id",)),
    Bucket("Missing ICD10", ("Missing ICD10",)),
    Bucket("Invalid service_date", ("Invalid service_date", "Invalid/Missing service_date")),
    Bucket("Future service_date", ("Future service_date",)),
    Bucket("Invalid paid_amount", ("Invalid paid_amount",)),
    Bucket("Negative paid_amount", ("Negative paid_amount",)),
    Bucket("Orphan patient_id", ("Orphan patient_id",)),
    Bucket("Orphan provider_id", ("Orphan provider_id",)),
    Bucket("Duplicate claim", ("Duplicate claim",)),
)

# The shorter list the script's top-errors report uses; ids and future dates
# fall through to Other there.
SCRIPT_TOP_BUCKETS = (
    Bucket("Missing member_id", ("Missing member_id",)),
    Bucket("Missing ICD10", ("Missing ICD10",)),
    Bucket("Invalid service_date", ("Invalid service_date",)),
    Bucket("Invalid paid_amount", ("Invalid paid_amount",)),
    Bucket("Negative paid_amount", ("Negative paid_amount",)),
    Bucket("Orphan patient_id", ("Orphan patient_id",)),
    Bucket("Orphan provider_id", ("Orphan provider_id",)),
    Bucket("Duplicate claim", ("Duplicate claim",)),
)

OTHER_BUCKET = "Other"


def bucket_of(reason: Column | str, buckets: Sequence[Bucket] = DAILY_BUCKETS) -> Column:
    """The first bucket whose text occurs in the reason, else 'Other'."""
    r = F.col(reason) if isinstance(reason, str) else reason
    expr = None
    for b in buckets:
        expr = F.when(b.matched(r), F.lit(b.name)) if expr is None else expr.when(b.matched(r), F.lit(b.name))
    return expr.otherwise(F.lit(OTHER_BUCKET))
