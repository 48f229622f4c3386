"""Per-check metrics and the reports derived from an evaluation.

Every metric over the rules is a single grouped aggregate with one
`count_if` per rule (partial aggregation before the shuffle, one scan for all
checks), unpivoted afterwards with `inline`. Top-k listings use
`row_number() <= k`, which Spark plans with a partial window group limit, so
only k rows per group and map task cross the shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsieve.functions.columns import load_day, pct_half_up, severity
from claimsieve.functions.rules import (
    DEFAULT_AS_OF,
    PROCEDURE_RULES,
    SCRIPT_LOGGED_CHECKS,
    SCRIPT_RULES,
    SEPARATOR,
    RuleSet,
)


def _per_rule_counts(evaluation: DataFrame, keys: Sequence[Column | str], rules: RuleSet, as_of: dt.date) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("total_rows")] + [
        F.count_if(r.fails(as_of)).alias(f"_fail{i}") for i, r in enumerate(rules.rules)
    ]
    grouped = evaluation.groupBy(*keys).agg(*aggs)
    key_names = [k if isinstance(k, str) else grouped.columns[i] for i, k in enumerate(keys)]
    entries = F.array(
        *[
            F.struct(
                F.lit(r.name).alias("check_name"),
                F.lit(i + 1).alias("rule_order"),
                F.col(f"_fail{i}").cast("long").alias("failed_rows"),
            )
            for i, r in enumerate(rules.rules)
        ]
    )
    return grouped.select(*key_names, F.col("total_rows").cast("long").alias("total_rows"), F.inline(entries))


def check_metrics(
    evaluation: DataFrame, rules: RuleSet = PROCEDURE_RULES, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Per batch and rule: rows checked, rows failing (rules overlap), rounded
    failure percentage and severity. Rules with no failures still get a row."""
    per_rule = _per_rule_counts(evaluation, ["batch_id"], rules, as_of)
    pct = pct_half_up("failed_rows", "total_rows")
    return per_rule.select(
        "batch_id",
        "check_name",
        "total_rows",
        "failed_rows",
        pct.alias("fail_pct"),
        severity(pct).alias("severity"),
    )


def script_logged_metrics(evaluation_script: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The three checks the hand-run script logs, per batch."""
    by_name = {r.name: r for r in SCRIPT_RULES.rules}
    aggs = [F.count(F.lit(1)).alias("total_rows")] + [
        F.count_if(by_name[rule].fails(as_of)).alias(f"_c{i}") for i, (_, rule) in enumerate(SCRIPT_LOGGED_CHECKS)
    ]
    grouped = evaluation_script.groupBy("batch_id").agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(name).alias("check_name"),
                F.col(f"_c{i}").cast("long").alias("failed_rows"),
                F.lit(rule).alias("rule_name"),
            )
            for i, (name, rule) in enumerate(SCRIPT_LOGGED_CHECKS)
        ]
    )
    out = grouped.select("batch_id", F.col("total_rows").cast("long").alias("total_rows"), F.inline(entries))
    pct = F.coalesce(pct_half_up("failed_rows", "total_rows"), F.lit(0).cast("decimal(6,2)"))
    return out.select(
        "batch_id", "check_name", "total_rows", "failed_rows", pct.alias("fail_pct"), severity(pct).alias("severity"), "rule_name"
    )


def pass_fail_summary(evaluation: DataFrame, reason_col: str = "final_reason") -> DataFrame:
    return evaluation.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col(reason_col) == F.lit("")).alias("passed_rows"),
        F.count_if(F.col(reason_col) != F.lit("")).alias("failed_rows"),
    )


def run_summary(evaluation: DataFrame, reason_col: str = "final_reason") -> DataFrame:
    """Per batch: rows, passed, failed and surplus duplicate rows."""
    return evaluation.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col(reason_col) == F.lit("")).alias("passed_rows"),
        F.count_if(F.col(reason_col) != F.lit("")).alias("failed_rows"),
        F.count_if(F.col("dup_rn") > 1).alias("duplicate_extra_rows"),
    )


def failed_rule_rows(
    evaluation: DataFrame, rules: RuleSet = PROCEDURE_RULES, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """One row per evaluated row and rule it fails (narrow: no shuffle)."""
    return evaluation.select("batch_id", "loaded_at", "claim_id", F.inline(rules.failed_rules(as_of))).select(
        "batch_id", "loaded_at", "claim_id", "rule_name", F.col("rule_order").cast("int").alias("rule_order")
    )


def rule_failure_counts(
    evaluation: DataFrame, rules: RuleSet = PROCEDURE_RULES, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Per batch, load day and rule: failing rows, overlaps counted."""
    per_rule = _per_rule_counts(evaluation, ["batch_id", load_day("loaded_at").alias("dt")], rules, as_of)
    return per_rule.where(F.col("failed_rows") > 0).select(
        "batch_id", "dt", F.col("check_name").alias("rule_name"), "failed_rows"
    )


def error_reason_combinations(evaluation: DataFrame, reason_col: str = "final_reason") -> DataFrame:
    reason = F.col(reason_col)
    labels = ((F.length(reason) - F.length(F.replace(reason, F.lit(SEPARATOR), F.lit("")))) / len(SEPARATOR)).cast("int")
    return (
        evaluation.where(reason != F.lit(""))
        .groupBy("batch_id", reason.alias("final_reason"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select("batch_id", "final_reason", labels.alias("rule_count"), "row_count")
    )


def source_file_summary(evaluation: DataFrame, reason_col: str = "final_reason") -> DataFrame:
    return evaluation.groupBy("batch_id", "source_file").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col(reason_col) != F.lit("")).alias("failed_rows"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def top_failing_checks(metrics: DataFrame, k: int = 5) -> DataFrame:
    w = Window.partitionBy("batch_id").orderBy(F.col("failed_rows").desc(), F.col("check_name").asc())
    return (
        metrics.withColumn("check_rank", F.row_number().over(w))
        .where(F.col("check_rank") <= k)
        .select("batch_id", "check_rank", "check_name", "failed_rows", "fail_pct", "severity")
    )


def first_rows_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], n: int, rank_col: str) -> DataFrame:
    """The first n rows of each group in the given order, numbered 1..n.

    `row_number() <= n` lets Spark insert a partial window group limit before
    the exchange, so each map task forwards at most n rows per group.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def check_drilldown(
    quarantine: DataFrame, rules: RuleSet = PROCEDURE_RULES, n: int = 50
) -> DataFrame:
    """Per batch and rule, the first n quarantined rows whose reason names it."""
    names = F.array(*[F.lit(r.name) for r in rules.rules])
    matched = quarantine.withColumn(
        "check_name",
        F.explode(F.filter(names, lambda name: F.col("error_reason").contains(F.concat(name, F.lit(SEPARATOR))))),
    )
    order = [F.col(c).asc_nulls_first() for c in ("loaded_at", "claim_id", "source_file", "patient_id", "provider_id",
                                                  "member_id", "service_date", "icd10_code", "cpt_code", "paid_amount",
                                                  "claim_status", "error_reason")]
    ranked = first_rows_per_group(matched, ["batch_id", "check_name"], order, n, "row_rank")
    return ranked.select(
        "batch_id", "check_name", "row_rank", "claim_id", "patient_id", "provider_id", "service_date", "paid_amount", "error_reason"
    )


def sample_query_for(check_name: Column, batch_id: Column, table: str = "claims_error") -> Column:
    """A query a person can run to see the quarantined rows failing a check."""
    return F.concat(
        F.lit(f"SELECT * FROM {table} WHERE batch_id = "),
        batch_id.cast("string"),
        F.lit(" AND error_reason LIKE '%"),
        check_name,
        F.lit("%' ORDER BY loaded_at, claim_id LIMIT 50;"),
    )


def results_rows(metrics: DataFrame, run_at: dt.datetime, dataset_name: str = "claims_raw") -> DataFrame:
    """Metric rows in the results-log layout, stamped with the run time.

    The drill-down query matches the rule's label in the quarantine reason;
    `rule_name` names it when the check name differs from the label.
    """
    label = F.col("rule_name") if "rule_name" in metrics.columns else F.col("check_name")
    return metrics.select(
        F.lit(run_at).cast("timestamp_ntz").alias("run_at"),
        F.col("batch_id").cast("int").alias("batch_id"),
        F.lit(dataset_name).alias("dataset_name"),
        "check_name",
        "total_rows",
        "failed_rows",
        "fail_pct",
        "severity",
        sample_query_for(label, F.col("batch_id")).alias("sample_query"),
    )
