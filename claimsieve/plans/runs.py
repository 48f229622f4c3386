"""Batch quality runs: evaluate, route, log, and report a summary.

A run handles all of its batches together, whatever their number: one scan and
one evaluation, written once to an intermediate table, then one write per
output table. The ledger rows come last and make the outputs current, so a run
that stops anywhere leaves every batch as it was, and running it again gives
the tables of an uninterrupted run.

A batch is refused when passing rows repeat a claim id (the trusted table's
key). It keeps its earlier outputs, and the other batches are completed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimsieve.functions.rules import DEFAULT_AS_OF, DEFAULT_RUN_AT, PROCEDURE_RULES, SCRIPT_LOGGED_CHECKS
from claimsieve.operators.evaluate import evaluate_claims, evaluate_claims_script
from claimsieve.operators.metrics import check_metrics, results_rows, run_summary, script_logged_metrics
from claimsieve.operators.routing import clean_key_violations, quarantine_rows, trusted_rows
from claimsieve.scratch import Scratch
from claimsieve.sources.store import REJECTED, DqStore
from claimsieve.sources.tables import ClaimsSources

SUMMARY_COLUMNS = ("batch_id", "total_rows", "passed_rows", "failed_rows", "duplicate_extra_rows")

#: Outcome of a batch that the hand-run script checked; a backfill still does it.
SCRIPT_OUTCOME = "script"

#: So many batches are written without an exchange of their rows.
FEW_BATCHES = 50


class BatchRejected(Exception):
    """Passing rows of the batch repeat a claim id; nothing was written."""

    def __init__(self, batch_id: int):
        super().__init__(f"batch {batch_id}: passing rows repeat a claim_id; batch not written")
        self.batch_id = batch_id


def _listed(spark: SparkSession, batch_ids: Iterable[int] | DataFrame) -> DataFrame:
    if not isinstance(batch_ids, DataFrame):
        batch_ids = spark.createDataFrame([(int(b),) for b in batch_ids], "batch_id int")
    return batch_ids.select("batch_id").where(F.col("batch_id").isNotNull()).distinct()


def _by_batch(rows: DataFrame, batches: int) -> DataFrame:
    """Rows to write by batch. Each task writes a file for every batch that it has rows
    of, so the rows of many batches are brought together first."""
    return rows.hint("rebalance", "batch_id") if batches > FEW_BATCHES else rows


def _zero_metrics(batches: DataFrame, names: list[str]) -> DataFrame:
    """Every check at 0 / 0.00 / Low for batches without rows, which a grouped
    aggregate leaves out."""
    return batches.select(
        "batch_id",
        F.explode(F.array(*[F.lit(n) for n in names])).alias("check_name"),
        F.lit(0).cast("long").alias("total_rows"),
        F.lit(0).cast("long").alias("failed_rows"),
        F.lit(0).cast("decimal(6,2)").alias("fail_pct"),
        F.lit("Low").alias("severity"),
    )


def _ledger_rows(pending: DataFrame, counts: DataFrame, rejected: DataFrame, outcome: str, run_at: dt.datetime) -> DataFrame:
    refused = F.col("_refused").isNotNull()
    return (
        pending.join(counts, "batch_id", "left")
        .join(rejected.withColumn("_refused", F.lit(True)), "batch_id", "left")
        .select(
            "batch_id",
            *[F.when(~refused, F.coalesce(c, F.lit(0))).cast("long").alias(c) for c in SUMMARY_COLUMNS[1:]],
            F.when(refused, REJECTED).otherwise(outcome).alias("outcome"),
            F.lit(run_at).cast("timestamp_ntz").alias("run_at"),
        )
    )


def run_batches(
    store: DqStore,
    sources: ClaimsSources,
    batch_ids: Iterable[int] | DataFrame,
    as_of: dt.date = DEFAULT_AS_OF,
    run_at: dt.datetime = DEFAULT_RUN_AT,
    skip_finished: bool = False,
    dataset_name: str = "claims_raw",
) -> DataFrame:
    """Run the quality check for the given batches (ids, or a table with a
    batch_id column) and return one row for each: the summary counts and
    outcome 'ok', or 'rejected' with NULL counts."""
    scratch = Scratch(store.spark, "quality-run")
    wanted = _listed(store.spark, batch_ids)
    todo = wanted
    if skip_finished:
        finished = store.read_ledger().where(F.col("outcome") != SCRIPT_OUTCOME)
        todo = wanted.join(finished, "batch_id", "left_anti")
    pending = scratch.store(todo, "pending")
    batches = pending.count()
    if batches:
        raw = sources.claims_raw.join(pending, "batch_id", "left_semi")
        evaluation = scratch.store(evaluate_claims(raw, sources.patients, sources.providers, as_of=as_of), "evaluation")
        repeated = clean_key_violations(trusted_rows(evaluation)).select("batch_id").distinct()
        rejected = scratch.store(repeated, "rejected")
        counts = scratch.store(run_summary(evaluation), "counts")
        accepted = evaluation.join(rejected, "batch_id", "left_anti")
        run = uuid.uuid4().hex
        store.write(run, "claims_error", _by_batch(quarantine_rows(accepted), batches))
        store.write(run, "claims_clean", _by_batch(trusted_rows(accepted), batches))
        empty = _zero_metrics(pending.join(counts, "batch_id", "left_anti"), PROCEDURE_RULES.names())
        checked = check_metrics(accepted, PROCEDURE_RULES, as_of).unionByName(empty)
        store.write(run, "dq_results", _by_batch(results_rows(checked, run_at, dataset_name), batches))
        store.record(run, _ledger_rows(pending, counts, rejected, "ok", run_at))
        scratch.drop("evaluation", "rejected", "counts")
    scratch.drop("pending")
    ledger = store.read_ledger().join(wanted, "batch_id", "left_semi")
    return ledger.select(*SUMMARY_COLUMNS, "outcome").orderBy("batch_id")


def run_batch(
    store: DqStore,
    sources: ClaimsSources,
    batch_id: int,
    as_of: dt.date = DEFAULT_AS_OF,
    run_at: dt.datetime = DEFAULT_RUN_AT,
) -> DataFrame:
    """Run one batch and return its one-row summary.

    Raises `BatchRejected`, having written nothing, when passing rows repeat
    a claim id.
    """
    out = run_batches(store, sources, [batch_id], as_of, run_at)
    row = out.collect()
    if row and row[0]["outcome"] == "rejected":
        raise BatchRejected(batch_id)
    return out.drop("outcome")


def backfill(
    store: DqStore,
    sources: ClaimsSources,
    as_of: dt.date = DEFAULT_AS_OF,
    run_at: dt.datetime = DEFAULT_RUN_AT,
) -> DataFrame:
    """Run every staged batch that no earlier run finished."""
    return run_batches(store, sources, sources.claims_raw.select("batch_id"), as_of, run_at, skip_finished=True)


def run_script_batch(
    store: DqStore,
    sources: ClaimsSources,
    batch_id: int = 101,
    as_of: dt.date = DEFAULT_AS_OF,
    run_at: dt.datetime = DEFAULT_RUN_AT,
    dataset_name: str = "claims_raw",
) -> DataFrame:
    """The hand-run script path for one batch.

    Evaluates the untrimmed text, replaces the batch's quarantined rows (raw
    text kept), trusted rows (typed date and amount) and logged checks, and
    returns the three checks that the script logs.
    """
    scratch = Scratch(store.spark, "script-run")
    batch = _listed(store.spark, [batch_id])
    raw = sources.claims_raw.where(F.col("batch_id") == F.lit(int(batch_id)))
    ev = scratch.store(evaluate_claims_script(raw, sources.patients, sources.providers, as_of=as_of), "evaluation")
    counts = run_summary(ev, reason_col="error_reason")
    logged = results_rows(script_logged_metrics(ev, as_of), run_at, dataset_name)
    names = [name for name, _ in SCRIPT_LOGGED_CHECKS]
    empty = results_rows(_zero_metrics(batch.join(counts, "batch_id", "left_anti"), names), run_at, dataset_name)
    run = uuid.uuid4().hex
    store.write(run, "claims_error", quarantine_rows(ev, reason_col="error_reason"))
    store.write(run, "claims_clean", trusted_rows(ev, reason_col="error_reason"))
    store.write(run, "dq_results", logged.unionByName(empty))
    store.record(run, _ledger_rows(batch, counts, batch.limit(0), SCRIPT_OUTCOME, run_at))
    scratch.drop("evaluation")
    return store.read("dq_results").where(F.col("batch_id") == F.lit(int(batch_id))).select(
        "run_at", "batch_id", "dataset_name", "check_name", "total_rows", "failed_rows", "fail_pct", "severity", "sample_query"
    )


def latest_results(store: DqStore, sources: ClaimsSources, first_run_at: dt.datetime, second_run_at: dt.datetime,
                   as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Build the log with a backfill, re-run every batch later, and read the
    log back newest run first, then by check name, numbered within a batch."""
    backfill(store, sources, as_of, first_run_at)
    run_batches(store, sources, sources.claims_raw.select("batch_id"), as_of, second_run_at)
    log = store.read("dq_results")
    w = Window.partitionBy("batch_id").orderBy(F.col("run_at").desc(), F.col("check_name").asc())
    return log.withColumn("row_rank", F.row_number().over(w)).select(
        "batch_id", "row_rank", "run_at", "dataset_name", "check_name", "total_rows", "failed_rows", "fail_pct", "severity"
    )
