"""Streaming jobs end equal to their batch counterparts, also when the
source arrives over several micro-batches and the job is restarted."""

from __future__ import annotations

import datetime as dt
import glob
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from claimsieve import schemas
from claimsieve.operators import marts, metrics, routing
from claimsieve.operators.evaluate import evaluate_claims
from claimsieve.plans import jobs, streams
from claimsieve.plans.ingest import LandingLoader
from claimsieve.plans.runs import run_batches
from claimsieve.scratch import Scratch
from claimsieve.session import fresh_dir
from claimsieve.sources.store import DqStore
from claimsieve.sources.tables import ClaimsSources, read_table
from claimsieve.streaming import hourly
from claimsieve.streaming.claims_stream import StreamingClaimsCheck, run_claims_stream, stream_files, stream_table
from claimsieve.streaming.hourly import HourlyArrivals


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _split_into_files(spark, df, folder, name, parts):
    """Write `df` as `parts` files named like the table, in stored order."""
    indexed = df.withColumn("_i", F.monotonically_increasing_id())
    n = df.count()
    bounds = [int(n * k / parts) for k in range(parts + 1)]
    ordered = indexed.withColumn("_r", F.row_number().over(Window.orderBy("_i")) - 1)
    for k in range(parts):
        chunk = ordered.where((F.col("_r") >= bounds[k]) & (F.col("_r") < bounds[k + 1])).orderBy("_r").drop("_i", "_r")
        path = f"{folder}/part{k:02d}"
        chunk.coalesce(1).write.parquet(path)
        # Stream sources pick files by name; give each chunk the table's name.
        src = glob.glob(f"{path}/*.parquet")[0]
        os.makedirs(f"{folder}/in", exist_ok=True)
        os.link(src, f"{folder}/in/{name}.parquet.{k:02d}")
    return f"{folder}/in"


def test_claims_stream_over_several_micro_batches_with_restart(spark, sf_small):
    raw = read_table(spark, sf_small, "claims_raw")
    patients = read_table(spark, sf_small, "patients")
    providers = read_table(spark, sf_small, "providers")
    root = fresh_dir(spark, "test-stream")
    source_dir = _split_into_files(spark, raw, f"{root}/source", "claims_raw", 4)
    source = (
        spark.readStream.schema(schemas.CLAIMS_RAW)
        .option("pathGlobFilter", "claims_raw.parquet.*")
        .option("maxFilesPerTrigger", 1)
        .parquet(source_dir)
    )
    check = StreamingClaimsCheck(spark, f"{root}/state", patients, providers)
    run_claims_stream(spark, source, check, f"{root}/state/_checkpoint")
    run_claims_stream(spark, source, check, f"{root}/state/_checkpoint")  # restart: nothing new
    ev = evaluate_claims(raw, patients, providers)
    assert _rows(check.summary()) == _rows(metrics.run_summary(ev).drop("duplicate_extra_rows"))
    assert _rows(check.daily_kpis()) == _rows(marts.daily_kpis(ev))
    store = DqStore.fresh(spark, "test-stream-batch")
    outcomes = run_batches(store, ClaimsSources.from_dir(spark, sf_small), raw.select("batch_id")).collect()
    assert {r["outcome"] for r in outcomes} == {"ok", "rejected"}
    assert _rows(check.trusted()) == _rows(store.read("claims_clean"))
    assert _rows(check.quarantine()) == _rows(store.read("claims_error"))


def _sequential_hourly(rows, lateness=dt.timedelta(hours=12)):
    counts, seen = {}, None
    for batch_id, loaded_at, claim_id in rows:
        if seen is None or loaded_at >= seen - lateness:
            start = loaded_at.replace(minute=0, second=0, microsecond=0)
            n, b = counts.get((batch_id, start), (0, 0))
            blank = claim_id is None or claim_id.strip(" ") == ""
            counts[(batch_id, start)] = (n + 1, b + int(blank))
        seen = loaded_at if seen is None else max(seen, loaded_at)
    return sorted((k[0], k[1], v[0], v[1]) for k, v in counts.items())


def test_hourly_arrivals_follow_stored_order(spark, sf_small):
    raw = read_table(spark, sf_small, "claims_raw")
    stored = [(r["batch_id"], r["loaded_at"], r["claim_id"]) for r in raw.select("batch_id", "loaded_at", "claim_id").collect()]
    # Late rows: move some rows a day back, so the 12-hour rule drops them.
    late = stored[:50] + [(b, t - dt.timedelta(days=1), c) for b, t, c in stored[50:60]] + stored[60:]
    df = spark.createDataFrame(late, "batch_id int, loaded_at timestamp_ntz, claim_id string")
    root = fresh_dir(spark, "test-hourly")
    full = df.select(
        "batch_id", F.lit("f").alias("source_file"), "loaded_at", "claim_id",
        *[F.lit(None).cast("string").alias(c) for c in schemas.CLAIM_TEXT_COLUMNS if c != "claim_id"],
    ).select(*schemas.CLAIMS_RAW_COLUMNS)
    source_dir = _split_into_files(spark, full, f"{root}/source", "claims_raw", 3)
    arrivals = HourlyArrivals(spark, f"{root}/state")
    source = (
        spark.readStream.schema(schemas.CLAIMS_RAW)
        .option("pathGlobFilter", "claims_raw.parquet.*")
        .option("maxFilesPerTrigger", 1)
        .parquet(source_dir)
    )
    q = source.writeStream.foreachBatch(arrivals.process).option("checkpointLocation", f"{root}/ck").trigger(availableNow=True).start()
    q.awaitTermination()
    got = sorted(tuple(r) for r in arrivals.result().collect())
    assert got == _sequential_hourly(late)
    assert arrivals.emitted().count() > 0


def _in_files(spark, rows, sizes):
    """A folder whose table `claims_raw` has files of these numbers of rows."""
    folder, at = fresh_dir(spark, "test-files"), 0
    for number, size in enumerate(sizes):
        some = spark.createDataFrame(rows[at : at + size], schemas.CLAIMS_RAW).coalesce(1)
        some.write.parquet(f"{folder}/written/{number}")
        os.makedirs(f"{folder}/claims_raw.parquet", exist_ok=True)
        os.link(glob.glob(f"{folder}/written/{number}/*.parquet")[0], f"{folder}/claims_raw.parquet/part-{number:05d}.parquet")
        at += size
    return folder


def test_one_trigger_takes_all_files_of_a_table(spark, sf_small):
    folder = _in_files(spark, read_table(spark, sf_small, "claims_raw").limit(12).collect(), [3, 1, 5, 3])
    taken = []
    source = stream_table(spark, folder, "claims_raw", schemas.CLAIMS_RAW)
    query = source.writeStream.foreachBatch(lambda rows, epoch: taken.append(rows.count())).trigger(availableNow=True)
    query.option("checkpointLocation", f"{folder}/checkpoint").start().awaitTermination()
    assert taken == [12]


def _claims_in_files(spark, sf_small):
    """Forty claims in four files, with the reference tables, and their evaluation."""
    raw, patients, providers = (read_table(spark, sf_small, name) for name in ("claims_raw", "patients", "providers"))
    folder = _in_files(spark, raw.limit(40).collect(), [10, 5, 20, 5])
    patients.write.parquet(f"{folder}/patients.parquet")
    providers.write.parquet(f"{folder}/providers.parquet")
    return folder, evaluate_claims(read_table(spark, folder, "claims_raw"), patients, providers)


def test_daily_figures_of_a_table_in_several_files_take_one_trigger(spark, sf_small):
    folder, ev = _claims_in_files(spark, sf_small)
    figures = streams.stream_daily_kpis(spark, folder)
    assert all("/epoch=0/" in file for file in figures.inputFiles())
    assert _rows(figures) == _rows(marts.daily_kpis(ev))


def test_error_buckets_of_a_table_in_several_files_take_one_trigger(spark, sf_small):
    folder, ev = _claims_in_files(spark, sf_small)
    buckets = streams.stream_error_bucket_counts(spark, folder)
    assert all("/epoch=0/" in file for file in buckets.inputFiles())
    assert _rows(buckets) == _rows(marts.error_bucket_daily(routing.quarantine_rows(ev)))


def test_claims_are_checked_where_they_lie(spark, sf_small, monkeypatch):
    folder, _ = _claims_in_files(spark, sf_small)
    table = f"{folder}/claims_raw.parquet"
    os.rename(f"{table}/part-00001.parquet", f"{table}/part-{{1}}[a]*?.parquet")
    ev = evaluate_claims(*(read_table(spark, folder, name) for name in ("claims_raw", "patients", "providers")))
    stored, store = [], Scratch.store
    monkeypatch.setattr(Scratch, "store", lambda self, df, name: stored.append(name) or store(self, df, name))
    buckets = streams.stream_error_bucket_counts(spark, folder)
    assert _rows(buckets) == _rows(marts.error_bucket_daily(routing.quarantine_rows(ev)))
    assert stored == ["evaluation"]


def test_files_that_come_after_a_restart_are_added(spark, sf_small):
    folder, ev = _claims_in_files(spark, sf_small)
    table, later = f"{folder}/claims_raw.parquet", f"{folder}/later.parquet"
    os.rename(f"{table}/part-00002.parquet", later)
    check = StreamingClaimsCheck(spark, f"{folder}/state", read_table(spark, folder, "patients"), read_table(spark, folder, "providers"))
    for _ in range(2):
        run_claims_stream(spark, stream_files(spark, folder, "claims_raw"), check, f"{folder}/state/_checkpoint")
    assert check.summary().agg(F.sum("total_rows")).first()[0] == 20
    os.rename(later, f"{table}/part-00002.parquet")
    run_claims_stream(spark, stream_files(spark, folder, "claims_raw"), check, f"{folder}/state/_checkpoint")
    assert _rows(check.error_buckets()) == _rows(marts.error_bucket_daily(routing.quarantine_rows(ev)))


def _claims_of_many_batches(spark, sf_small):
    # Made-up claims of twelve batches in two files.
    day = dt.datetime(2026, 1, 5)
    rows = [(n % 12, "f.csv", day + dt.timedelta(hours=n), f"C{n}", *[None] * 8) for n in range(48)]
    folder = _in_files(spark, rows, [30, 18])
    for name in ("patients", "providers"):
        read_table(spark, sf_small, name).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_files_of_daily_figures_do_not_grow_with_the_batches(spark, sf_small):
    figures = streams.stream_daily_kpis(spark, _claims_of_many_batches(spark, sf_small))
    assert figures.agg(F.sum("total_rows")).first()[0] == 48
    assert len(figures.inputFiles()) < 12


def test_files_of_error_buckets_do_not_grow_with_the_batches(spark, sf_small):
    buckets = streams.stream_error_bucket_counts(spark, _claims_of_many_batches(spark, sf_small))
    assert buckets.agg(F.sum("error_rows")).first()[0] == 48
    assert len(buckets.inputFiles()) < 12


def test_late_rows_are_found_across_blocks_without_sorting_the_table(spark, monkeypatch):
    monkeypatch.setattr(hourly, "BLOCK_BITS", 2)
    # Made-up claims: blocks of four rows with and without late ones.
    start = dt.datetime(2026, 1, 1)
    hours = [0, 1, 2, 3, 20, 21, 22, 23, 9, 11, 40, 27, 50, 51, 52, 53, 39, 38, 37, 60, 61, 62, 48, 47, 70, 71]
    rows = [(1, "f.csv", start + dt.timedelta(hours=h), f"C{n}", *[None] * 8) for n, h in enumerate(hours)]
    folder = _in_files(spark, rows, [10, 16])
    got = sorted(tuple(r) for r in streams.stream_hourly_arrivals(spark, folder).collect())
    assert got == _sequential_hourly([(r[0], r[2], r[3]) for r in rows])
    blocks = hourly.block_extremes(read_table(spark, folder, "claims_raw"), "loaded_at")
    assert "Sort" not in blocks._jdf.queryExecution().executedPlan().toString()


def test_hourly_arrivals_follow_the_names_of_files(spark):
    # Made-up claims. The files get larger, and Spark reads large ones first.
    start = dt.datetime(2026, 1, 1)
    hours = [0, 20, 9, 7, 30, 19, 17, 31, 60, 50, 47, 61, *range(62, 400), 380, 395]
    rows = [(1, "f.csv", start + dt.timedelta(hours=h), f"C{n}", *[None] * 8) for n, h in enumerate(hours)]
    folder = _in_files(spark, rows, [2, 4, len(rows) - 6])
    # Written last, the first file is also the newest one.
    os.utime(f"{folder}/claims_raw.parquet/part-00000.parquet")
    got = sorted(tuple(r) for r in streams.stream_hourly_arrivals(spark, folder).collect())
    assert got == _sequential_hourly([(r[0], r[2], r[3]) for r in rows])


def test_landing_stream_equals_batch_load(spark, sf_small):
    got = _rows(streams.landing_stream_ingest(spark, sf_small))
    want = _rows(jobs.claims_csv_ingest(spark, sf_small))
    assert got == want
    loader = LandingLoader(spark, fresh_dir(spark, "unused"))
    assert loader.staged_rows().count() == 0


def test_a_repeated_epoch_emits_its_windows_again(spark):
    at = lambda day, hour: dt.datetime(2026, 1, day, hour)
    claims = lambda *times: spark.createDataFrame([(1, t, "C1") for t in times], "batch_id int, loaded_at timestamp_ntz, claim_id string")
    arrivals = HourlyArrivals(spark, fresh_dir(spark, "test-replay"))
    arrivals.process(claims(at(1, 1), at(1, 2), at(2, 1)), 0)
    arrivals.process(claims(at(2, 2), at(3, 3)), 1)
    before = _rows(arrivals.emitted())
    assert len(before) == 4
    arrivals.process(claims(at(2, 2), at(3, 3)), 1)
    assert _rows(arrivals.emitted()) == before


def test_an_earlier_copy_that_arrives_later_takes_the_place_of_the_kept_one(spark, sf_small):
    patients, providers = (read_table(spark, sf_small, name) for name in ("patients", "providers"))
    patient, provider = patients.first()["patient_id"], providers.first()["provider_id"]

    def claims(*rows):
        # Made-up claims: hour of loading, claim id, amount and, if another, patient.
        return spark.createDataFrame([
            (1, "f.csv", dt.datetime(2026, 1, 5 + hour // 24, hour % 24), claim, *(who or [patient]), provider, "M1", "2026-01-02", "a10", "99213", amount, "Paid")
            for hour, claim, amount, *who in rows
        ], schemas.CLAIMS_RAW)

    arrivals = [
        claims((30, "C1", "5"), (31, "C2", "5"), (30, "C3", "7"), (30, "C4", "8", None)),
        claims((2, "C5", "5.00"), (40, "C6", "5"), (2, "C7", "8", None)),
        claims((1, "C8", "7"), (1, "C8", "7")),
    ]
    root = fresh_dir(spark, "test-copies")
    check = StreamingClaimsCheck(spark, root, patients, providers)
    for epoch in (0, 1, 1, 2, 2):  # Repeating an epoch changes nothing.
        check.process(arrivals[epoch], epoch)
    ev = evaluate_claims(arrivals[0].unionAll(arrivals[1]).unionAll(arrivals[2]), patients, providers)
    assert _rows(check.summary()) == _rows(metrics.run_summary(ev).drop("duplicate_extra_rows"))
    assert _rows(check.error_buckets()) == _rows(marts.error_bucket_daily(routing.quarantine_rows(ev)))
    assert _rows(check.trusted()) == _rows(routing.trusted_rows(ev).select(*schemas.CLAIMS_CLEAN.names))
    assert _rows(check.quarantine()) == _rows(routing.quarantine_rows(ev).select(*schemas.CLAIMS_ERROR.names))
    # Only groups with new rows are ranked again.
    again = spark.read.parquet(f"{root}/kept").groupBy("epoch").agg(F.sort_array(F.collect_list("claim_id"))).orderBy("epoch")
    assert [tuple(r) for r in again.collect()] == [(0, ["C1", "C3", "C4"]), (1, ["C5", "C7"]), (2, ["C8"])]
