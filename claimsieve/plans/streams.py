"""Streaming jobs runnable against a folder of tables.

Each function streams a table of the folder to exhaustion into a fresh state
folder under the cluster's shared folder and returns the final result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from claimsieve import schemas
from claimsieve.functions.rules import DEFAULT_AS_OF
from claimsieve.plans.ingest import LandingLoader
from claimsieve.session import fresh_dir
from claimsieve.sources.tables import read_table
from claimsieve.streaming.claims_stream import StreamingClaimsCheck, run_claims_stream, stream_files, stream_table
from claimsieve.streaming.hourly import HourlyArrivals
from claimsieve.streaming.landing_stream import run_landing_stream


def _checked_stream(spark: SparkSession, data_dir: str, as_of: dt.date) -> StreamingClaimsCheck:
    root = fresh_dir(spark, "claims-stream")
    check = StreamingClaimsCheck(
        spark, root, read_table(spark, data_dir, "patients"), read_table(spark, data_dir, "providers"), as_of
    )
    source = stream_files(spark, data_dir, "claims_raw")
    run_claims_stream(spark, source, check, f"{root}/_checkpoint")
    return check


def claims_stream_dq(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per batch: rows, passed and failed once the staged claims are consumed."""
    return _checked_stream(spark, data_dir, as_of).summary()


def stream_daily_kpis(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Daily figures per batch kept up to date as staged claims stream in."""
    return _checked_stream(spark, data_dir, as_of).daily_kpis()


def stream_error_bucket_counts(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Quarantined rows per batch, load day and bucket, as claims stream in."""
    return _checked_stream(spark, data_dir, as_of).error_buckets()


def stream_hourly_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged claims per batch and hour of load time, late rows tolerated up to 12 hours."""
    root = fresh_dir(spark, "hourly-arrivals")
    arrivals = HourlyArrivals(spark, root)
    source = stream_table(spark, data_dir, "claims_raw", schemas.CLAIMS_RAW)
    # Columns are chosen here, as a micro-batch is read with all that its stream has.
    query = (
        source.select("batch_id", "loaded_at", "claim_id").writeStream.foreachBatch(arrivals.process)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return arrivals.result()


def landing_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows after streaming every landed file into staging once."""
    root = fresh_dir(spark, "landing-stream")
    loader = LandingLoader(spark, root)
    # A delivery may lie in several files; one trigger takes all that are there.
    source = stream_table(spark, data_dir, "claims_landing", schemas.CLAIMS_LANDING)
    run_landing_stream(source, loader, f"{root}/_checkpoint")
    return loader.staged_rows()
