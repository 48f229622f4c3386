"""Jobs that write, runnable against a folder of tables.

Each function takes a session and the folder holding the input tables, runs
the job and returns what it reports. Results go to the quality database at
`location`; without one, to a new database under the cluster's shared folder
(see `claimsieve.session.shared_root`).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsieve.functions.rules import DEFAULT_AS_OF, DEFAULT_RUN_AT
from claimsieve.operators import marts, routing
from claimsieve.operators.current_state import CurrentStateTable, latest_per_claim
from claimsieve.operators.evaluate import evaluate_claims
from claimsieve.operators.profile import reference_rows
from claimsieve.operators.repair import repair_quarantined
from claimsieve.plans import database, runs
from claimsieve.plans.ingest import LandingLoader
from claimsieve.scratch import Scratch
from claimsieve.session import fresh_dir
from claimsieve.sources import landing
from claimsieve.sources.csv_files import export_csv, load_reference_csv, write_dataset
from claimsieve.sources.store import DqStore
from claimsieve.sources.tables import ClaimsSources, read_table

SUMMARY_SCHEMA = "batch_id int, total_rows long, passed_rows long, failed_rows long, duplicate_extra_rows long"
SECOND_RUN_AT = dt.datetime(2026, 2, 7, 9, 0, 0)


def _first_batch(sources: ClaimsSources) -> int:
    return int(sources.claims_raw.agg(F.min("batch_id")).first()[0])


def claims_dq_run(
    spark: SparkSession,
    data_dir: str,
    batch_id: int | None = None,
    as_of: dt.date = DEFAULT_AS_OF,
    run_at: dt.datetime = DEFAULT_RUN_AT,
    location: str | None = None,
) -> DataFrame:
    """Run the check for one batch (default: the lowest staged batch id).

    Returns its one-row summary, or no row when the batch is refused because
    passing rows repeat a claim id.
    """
    sources = ClaimsSources.from_dir(spark, data_dir)
    store = DqStore.at(spark, location, "claims-dq-run")
    batch = _first_batch(sources) if batch_id is None else int(batch_id)
    try:
        return runs.run_batch(store, sources, batch, as_of, run_at)
    except runs.BatchRejected:
        return spark.createDataFrame([], SUMMARY_SCHEMA)


def claims_dq_script_run(
    spark: SparkSession,
    data_dir: str,
    batch_id: int = 101,
    as_of: dt.date = DEFAULT_AS_OF,
    run_at: dt.datetime = DEFAULT_RUN_AT,
    location: str | None = None,
) -> DataFrame:
    """The hand-run script path for one batch; returns its three logged checks."""
    sources = ClaimsSources.from_dir(spark, data_dir)
    store = DqStore.at(spark, location, "claims-dq-script")
    return runs.run_script_batch(store, sources, batch_id, as_of, run_at)


def claims_dq_run_all(
    spark: SparkSession,
    data_dir: str,
    batch_ids: Iterable[int] | None = None,
    as_of: dt.date = DEFAULT_AS_OF,
    run_at: dt.datetime = DEFAULT_RUN_AT,
    location: str | None = None,
) -> DataFrame:
    """Check the listed batches (default: all staged ones) together, replacing
    earlier outputs; one summary row and outcome per batch."""
    sources = ClaimsSources.from_dir(spark, data_dir)
    store = DqStore.at(spark, location, "claims-dq-run-all")
    wanted = sources.claims_raw.select("batch_id") if batch_ids is None else batch_ids
    return runs.run_batches(store, sources, wanted, as_of, run_at)


def claims_dq_backfill(
    spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF, run_at: dt.datetime = DEFAULT_RUN_AT,
    location: str | None = None,
) -> DataFrame:
    """Run every staged batch that is not finished yet; one summary row and outcome per batch."""
    sources = ClaimsSources.from_dir(spark, data_dir)
    store = DqStore.at(spark, location, "claims-dq-backfill")
    return runs.backfill(store, sources, as_of, run_at)


def latest_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The results log after a backfill and a later re-run of every batch."""
    sources = ClaimsSources.from_dir(spark, data_dir)
    store = DqStore.fresh(spark, "latest-results")
    return runs.latest_results(store, sources, DEFAULT_RUN_AT, SECOND_RUN_AT)


MART_NAMES = ("dq_dashboard_summary", "dq_error_detail", "dq_error_bucket_daily")


def dq_marts_refresh(
    spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF, run_at: dt.datetime = DEFAULT_RUN_AT,
    export_root: str | None = None,
) -> DataFrame:
    """Rebuild the three marts from one evaluation of every staged row, store
    them, export each as `;`-separated text, and report their row counts."""
    sources = ClaimsSources.from_dir(spark, data_dir)
    store = DqStore.fresh(spark, "dq-marts")
    ev = evaluate_claims(sources.claims_raw, sources.patients, sources.providers, as_of=as_of)
    scratch = Scratch(spark, "marts")
    ev = scratch.store(ev, "evaluation")
    q = routing.quarantine_rows(ev)
    built = {
        "dq_dashboard_summary": marts.dashboard_summary(ev, run_at, as_of=as_of),
        "dq_error_detail": marts.error_detail(q, sources.providers, sources.facilities),
        "dq_error_bucket_daily": marts.error_bucket_daily(q),
    }
    exports = export_root or store.path("exports")
    counts = []
    for name in MART_NAMES:
        table_path = store.path(f"marts/{name}")
        built[name].write.mode("overwrite").parquet(table_path)
        stored = spark.read.parquet(table_path)
        export_csv(stored, f"{exports.rstrip('/')}/{name}")
        counts.append(stored.select(F.lit(name).alias("mart"), F.count(F.lit(1)).alias("row_count")))
    scratch.drop("evaluation")
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def claim_latest_state(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Merge the passing rows of every batch into a stored current-state table
    keyed by claim id, and return it."""
    sources = ClaimsSources.from_dir(spark, data_dir)
    store = DqStore.fresh(spark, "claim-latest-state")
    ev = evaluate_claims(sources.claims_raw, sources.patients, sources.providers, as_of=as_of)
    scratch = Scratch(spark, "trusted")
    trusted = scratch.store(routing.trusted_rows(ev), "trusted")
    table = CurrentStateTable(spark, store.path("claims_current"))
    table.apply(trusted)
    current = table.read()
    if current is None:
        return latest_per_claim(trusted)
    scratch.drop("trusted")
    return current


def quarantine_repair(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Quarantined claims that pass once their ids, dates and amounts are written
    as the checks expect."""
    sources = ClaimsSources.from_dir(spark, data_dir)
    ev = evaluate_claims(sources.claims_raw, sources.patients, sources.providers, as_of=as_of)
    ev = Scratch(spark, "repair").store(ev, "evaluation")
    return repair_quarantined(ev, routing.trusted_rows(ev), sources.patients, sources.providers, as_of)


def claims_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed files into staging (each file once, malformed lines
    set aside) and return the staged rows."""
    store = DqStore.fresh(spark, "claims-ingest")
    loader = LandingLoader(spark, store.root)
    loader.load(read_table(spark, data_dir, "claims_landing"))
    return loader.staged_rows()


def quality_database_run(
    spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF, run_at: dt.datetime = DEFAULT_RUN_AT,
    location: str | None = None,
) -> DataFrame:
    """Load the landed files into the quality database at `location`, check every
    batch that they touch, rebuild those batches' marts, and report per batch."""
    store = DqStore.at(spark, location, "quality-database")
    return database.operate(store, ClaimsSources.from_dir(spark, data_dir), read_table(spark, data_dir, "claims_landing"), as_of, run_at)


def reference_csv_load(spark: SparkSession, data_dir: str, folder: str | None = None, location: str | None = None) -> DataFrame:
    """Load facilities.csv, providers.csv and patients.csv of `folder` into the quality
    database at `location`, whose checks look ids up there, and return the loaded rows.
    Without a folder the tables of `data_dir` are first written as such files."""
    store = DqStore.at(spark, location, "reference-load")
    names = ("facilities", "providers", "patients")
    if folder is None:
        folder = fresh_dir(spark, "reference-csv")
        write_dataset({name: read_table(spark, data_dir, name) for name in names}, folder)
    load_reference_csv(store, folder)
    return reference_rows(*[store.read(name) for name in names])


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file delivery: lines, data lines, rejected lines, repeat flag."""
    return landing.landing_file_audit(read_table(spark, data_dir, "claims_landing"))

