"""Read-only reports over a folder of staging and reference tables.

Each function takes a session and the folder holding `claims_raw.parquet`,
`patients.parquet`, `providers.parquet` and `facilities.parquet`, and returns
a lazy DataFrame over the whole tables. Nothing is written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from claimsieve.functions.rules import DEFAULT_AS_OF, DEFAULT_RUN_AT, PROCEDURE_RULES
from claimsieve.operators import (
    casefold,
    duplicates,
    estimates,
    marts,
    metrics,
    profile,
    routing,
)
from claimsieve.operators.evaluate import claims_typed as typed_rows
from claimsieve.operators.evaluate import evaluate_claims, evaluate_claims_script
from claimsieve.sources.tables import ClaimsSources, read_table


def _sources(spark: SparkSession, data_dir: str) -> ClaimsSources:
    return ClaimsSources.from_dir(spark, data_dir)


def _evaluation(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    s = _sources(spark, data_dir)
    return evaluate_claims(s.claims_raw, s.patients, s.providers, as_of=as_of)


def _evaluation_script(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    s = _sources(spark, data_dir)
    return evaluate_claims_script(s.claims_raw, s.patients, s.providers, as_of=as_of)


# -- evaluation and routing ----------------------------------------------------


def claims_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised staging rows with safely parsed date and amount, raw text kept."""
    return typed_rows(read_table(spark, data_dir, "claims_raw"))


def claims_evaluation(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Every staged row against the twelve rules: matches, duplicate rank, reason."""
    return _evaluation(spark, data_dir, as_of)


def claims_evaluation_script(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The same rules applied to the untrimmed text, with the script's labels."""
    return _evaluation_script(spark, data_dir, as_of)


def quarantine_rows(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Failing rows as the quarantine table holds them, all batches."""
    return routing.quarantine_rows(_evaluation(spark, data_dir, as_of))


def trusted_rows(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Passing rows as the trusted table holds them, all batches."""
    return routing.trusted_rows(_evaluation(spark, data_dir, as_of))


def clean_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim ids passing more than once within a batch."""
    return routing.clean_key_violations(trusted_rows(spark, data_dir))


def routing_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: staged = trusted + quarantined."""
    s = _sources(spark, data_dir)
    ev = evaluate_claims(s.claims_raw, s.patients, s.providers)
    return routing.routing_reconcile(s.claims_raw, ev)


# -- metrics -------------------------------------------------------------------


def check_metrics(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per batch and rule: checked, failing, percentage, severity."""
    return metrics.check_metrics(_evaluation(spark, data_dir, as_of), PROCEDURE_RULES, as_of)


def failed_rule_rows(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One row per staged row and failed rule."""
    return metrics.failed_rule_rows(_evaluation(spark, data_dir, as_of), PROCEDURE_RULES, as_of)


def pass_fail_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.pass_fail_summary(_evaluation(spark, data_dir))


def top_failing_checks(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per batch, the k checks with the most failing rows."""
    return metrics.top_failing_checks(check_metrics(spark, data_dir), k)


def check_drilldown(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """Per batch and rule, the first n quarantined rows failing it."""
    return metrics.check_drilldown(quarantine_rows(spark, data_dir), PROCEDURE_RULES, n)


def rule_failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch, load day and rule: failing rows (overlaps counted)."""
    return metrics.rule_failure_counts(_evaluation(spark, data_dir), PROCEDURE_RULES)


def error_reason_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.error_reason_combinations(_evaluation(spark, data_dir))


def source_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.source_file_summary(_evaluation(spark, data_dir))


# -- marts -----------------------------------------------------------------------


def daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.daily_kpis(_evaluation(spark, data_dir))


def error_bucket_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.error_bucket_daily(quarantine_rows(spark, data_dir))


def error_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _sources(spark, data_dir)
    q = routing.quarantine_rows(evaluate_claims(s.claims_raw, s.patients, s.providers))
    return marts.error_detail(q, s.providers, s.facilities)


def dashboard_summary(spark: SparkSession, data_dir: str, run_at: dt.datetime = DEFAULT_RUN_AT) -> DataFrame:
    """Daily figures joined to the checks logged for the batch on the run's day."""
    return marts.dashboard_summary(_evaluation(spark, data_dir), run_at)


def top_error_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.top_error_buckets(_evaluation_script(spark, data_dir))


def provider_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _sources(spark, data_dir)
    return marts.provider_error_rates(evaluate_claims(s.claims_raw, s.patients, s.providers), s.providers)


def facility_state_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _sources(spark, data_dir)
    ev = evaluate_claims(s.claims_raw, s.patients, s.providers)
    return marts.facility_state_error_rates(ev, s.providers, s.facilities)


def specialty_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims, failed claims and failure rate per provider specialty."""
    s = _sources(spark, data_dir)
    return marts.specialty_error_rates(evaluate_claims(s.claims_raw, s.patients, s.providers), s.providers)


def clean_paid_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.clean_paid_by_month(trusted_rows(spark, data_dir))


# -- profiles --------------------------------------------------------------------


def batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.batch_counts(read_table(spark, data_dir, "claims_raw"))


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _sources(spark, data_dir)
    return profile.table_counts(s.facilities, s.providers, s.patients, s.claims_raw)


def date_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.date_profile(read_table(spark, data_dir, "claims_raw"))


def amount_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.amount_profile(read_table(spark, data_dir, "claims_raw"))


def completeness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.completeness_profile(read_table(spark, data_dir, "claims_raw"))


def validity_profile(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return profile.validity_profile(read_table(spark, data_dir, "claims_raw"), as_of)


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.duplicate_groups(read_table(spark, data_dir, "claims_raw"))


def duplicate_extra_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.duplicate_extra_rows(read_table(spark, data_dir, "claims_raw"))


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.status_distribution(read_table(spark, data_dir, "claims_raw"))


def constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _sources(spark, data_dir)
    return profile.constraint_report(s.facilities, s.providers, s.patients)


def orphan_patient_count(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _sources(spark, data_dir)
    return profile.orphan_count(s.claims_raw, s.patients, "patient_id", "count_of_patient_id")


def orphan_provider_count(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _sources(spark, data_dir)
    return profile.orphan_count(s.claims_raw, s.providers, "provider_id", "count_of_providers")


def orphan_patient_sample(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    s = _sources(spark, data_dir)
    return profile.orphan_patient_sample(s.claims_raw, s.patients, n)


def sample_invalid_date(spark: SparkSession, data_dir: str, n: int = 25) -> DataFrame:
    return profile.sample_invalid_date(read_table(spark, data_dir, "claims_raw"), n)


def sample_invalid_amount(spark: SparkSession, data_dir: str, n: int = 25) -> DataFrame:
    return profile.sample_invalid_amount(read_table(spark, data_dir, "claims_raw"), n)


def sample_negative_amount(spark: SparkSession, data_dir: str, n: int = 25) -> DataFrame:
    return profile.sample_negative_amount(read_table(spark, data_dir, "claims_raw"), n)


def table_preview(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    return profile.table_preview(read_table(spark, data_dir, "claims_raw"), n)


def reference_preview(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """All facilities and the first n providers and patients."""
    s = _sources(spark, data_dir)
    return profile.reference_preview(s.facilities, s.providers, s.patients, n)


def provider_facility_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _sources(spark, data_dir)
    return profile.provider_facility_orphans(s.providers, s.facilities)


def service_to_load_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.service_to_load_lag(read_table(spark, data_dir, "claims_raw"))


def repeated_load_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.repeated_load_rows(read_table(spark, data_dir, "claims_raw"))


# -- duplicates, matching, estimates ---------------------------------------------


def cross_batch_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicates.cross_batch_duplicates(claims_typed(spark, data_dir))


def resubmission_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicates.resubmission_chains(claims_typed(spark, data_dir))


def claim_status_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trusted claims with the newest status among their resent copies."""
    return duplicates.claim_status_updates(_evaluation(spark, data_dir))


def orphan_counts_casefold(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _sources(spark, data_dir)
    return casefold.orphan_counts_casefold(s.claims_raw, s.patients, s.providers)


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_distinct_patients(claims_typed(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_amount_quantiles(trusted_rows(spark, data_dir))


def approx_heavy_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_heavy_providers(claims_typed(spark, data_dir))

