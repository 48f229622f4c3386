"""One lasting quality database: load, check and report on the same tables.

Each step asks the database what is new and does only that: files that are not
loaded yet, batches with rows that are not checked yet, and checked batches that
the marts do not show yet. A step becomes visible as a whole, so a run that
stopped anywhere is finished by the next one, and a run with nothing new changes
nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.functions.rules import DEFAULT_AS_OF, DEFAULT_RUN_AT
from claimsieve.operators import marts
from claimsieve.plans.ingest import LandingLoader
from claimsieve.plans.runs import run_batches
from claimsieve.scratch import Scratch
from claimsieve.sources.store import REJECTED, REJECTED_LINES, DqStore
from claimsieve.sources.tables import ClaimsSources


def start(store: DqStore, sources: ClaimsSources) -> None:
    """Fill a new database with the staged claims and, unless it has them, the
    reference tables."""
    if not store.files().isEmpty():
        return
    if not store.has_reference():
        store.load_reference(sources.facilities, sources.providers, sources.patients)
    first = sources.claims_raw.agg(
        F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("timestamp_ntz").alias("received_at"),
        F.collect_set("batch_id").alias("batches"),
    )
    store.append(uuid.uuid4().hex[:12], sources.claims_raw, store.spark.createDataFrame([], REJECTED_LINES), first)


def refresh_marts(store: DqStore) -> None:
    """Write the marts of every batch whose outputs are newer, from the stored
    tables; the other batches keep theirs."""
    scratch = Scratch(store.spark, "marts")
    batches = scratch.store(store.unreported(), "batches")
    if not batches.isEmpty():
        changed = lambda table: store.read(table).join(batches, "batch_id", "left_semi")
        quarantined = changed("claims_error")
        built = {
            "dq_dashboard_summary": marts.stored_dashboard(changed("claims_clean"), quarantined, changed("dq_results")),
            "dq_error_detail": marts.error_detail(quarantined, store.read("providers"), store.read("facilities")),
            "dq_error_bucket_daily": marts.error_bucket_daily(quarantined),
        }
        store.report(uuid.uuid4().hex, built, batches)
    scratch.drop("batches")


def status(store: DqStore) -> DataFrame:
    """Per staged batch the rows in each table, and its last outcome."""
    count = lambda table, name: store.read(table).groupBy("batch_id").agg(F.count("*").alias(name))
    report = count("claims_raw", "total_rows")
    for table, name in (("claims_clean", "clean_rows"), ("claims_error", "error_rows"), ("dq_results", "result_rows")):
        report = report.join(count(table, name), "batch_id", "left").withColumn(name, F.coalesce(name, F.lit(0)))
    refused = store.read_ledger().where(F.col("outcome") == REJECTED).select("batch_id", "outcome")
    return report.join(refused, "batch_id", "left").withColumn("outcome", F.coalesce("outcome", F.lit("ok")))


def operate(
    store: DqStore, sources: ClaimsSources, landing: DataFrame, as_of: dt.date = DEFAULT_AS_OF, run_at: dt.datetime = DEFAULT_RUN_AT
) -> DataFrame:
    """Bring the database up to date with the landed files; returns its status.

    `sources` fill a new database only. Later runs read the stored tables."""
    start(store, sources)
    LandingLoader(store.spark, store.root).load(landing)
    stored = ClaimsSources(*[store.read(table) for table in ("claims_raw", "patients", "providers", "facilities")])
    run_batches(store, stored, store.unchecked(), as_of, run_at)
    refresh_marts(store)
    return status(store)
