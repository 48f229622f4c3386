"""Hourly arrival counts over a stream, tolerating rows that arrive late.

A row is counted when its load time is at most `allowed_lateness` earlier
than the latest load time of all rows before it in the stream's stored
order; later ones are dropped. This is a per-row rule, so it must not depend
on where micro-batch boundaries fall. Each micro-batch therefore computes,
for every row, the running maximum of the load times before it:

* the maximum carried over from earlier micro-batches (one stored value), and
* a prefix maximum inside the micro-batch in stored order: by file name, then by
  place in the file. A small table has the least and largest load time of each block
  of rows. It shows that most blocks have no late rows; these are counted as they
  are read. Only rows of other blocks are exchanged and taken one after another.
  Spark deals files out by size, so tasks are not in stored order.

Counts per (batch, hour window) are merged into a state table. A window is
emitted (appended to the output) once the maximum seen has moved more than
the allowed lateness past its end, because no later row can be counted in it
any more. When the source is exhausted, the still-open windows complete the
result. Every write is keyed by epoch, so a replayed epoch changes nothing.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimsieve.functions.columns import blank
from claimsieve.scratch import Scratch

COUNTS_SCHEMA = "batch_id int, window_start timestamp_ntz, row_count long, blank_claim_id_rows long"
MARK_SCHEMA = "epoch long, max_seen timestamp_ntz"
#: A block has this many rows of a piece at most, as a power of two.
BLOCK_BITS = 12


def _places() -> dict[str, Column]:
    """Where a row is stored: the piece of a file, the block of rows in it, and the
    row. Rows that come from no file are in the frame's current partition order."""
    row = F.monotonically_increasing_id()
    return {
        "_pid": F.spark_partition_id(), "_file": F.input_file_name(), "_from": F.input_file_block_start(),
        "_block": F.shiftright(row, BLOCK_BITS), "_pos": row,
    }


def block_extremes(df: DataFrame, value_col: str) -> DataFrame:
    """The least and largest `value_col` of each block of rows."""
    # The file is part of the group, as Spark sorts all rows to aggregate texts.
    rows = df.select(value_col).withColumns(_places())
    return rows.groupBy("_pid", "_file", "_from", "_block").agg(F.min(value_col).alias("_least"), F.max(value_col).alias("_most"))


def rows_in_time(df: DataFrame, value_col: str, blocks: DataFrame, carried: dt.datetime | None, lateness: Column) -> DataFrame:
    """The rows whose `value_col` is at most `lateness` below the largest one of all
    earlier rows in stored order, starting from `carried`. `blocks` are the extremes
    of the frame's blocks."""
    key = ["_pid", "_file_hash", "_from", "_block"]
    # One row per block, as is what is sent to the tasks.
    earlier = Window.orderBy("_file", "_from", "_pid", "_block").rowsBetween(Window.unboundedPreceding, -1)
    before = F.greatest(F.lit(carried).cast("timestamp_ntz"), F.max("_most").over(earlier))
    starts = blocks.withColumns({"_before": before, "_file_hash": F.xxhash64("_file")})
    in_time = F.coalesce(F.col("_least") >= F.greatest("_before", "_most") - lateness, F.lit(True))
    starts = starts.select(*key, "_before", in_time.alias("_all"))
    placed = df.withColumns(_places()).withColumn("_file_hash", F.xxhash64("_file")).drop("_file")
    whole = placed.join(F.broadcast(starts.where("_all")), key).select(*df.columns)
    # Only blocks that may have late rows are taken row by row.
    inside = Window.partitionBy(*key).orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    rest = placed.join(F.broadcast(starts.where("not _all")), key).withColumn("_before", F.greatest("_before", F.max(value_col).over(inside)))
    return whole.unionAll(rest.where(F.col("_before").isNull() | (F.col(value_col) >= F.col("_before") - lateness)).select(*df.columns))


@dataclass
class HourlyArrivals:
    spark: SparkSession
    root: str
    allowed_lateness: dt.timedelta = dt.timedelta(hours=12)

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def _marks(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(MARK_SCHEMA).parquet(self.path("marks"))
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise

    def _max_seen_before(self, epoch_id: int) -> dt.datetime | None:
        marks = self._marks()
        if marks is None:
            return None
        row = marks.where(F.col("epoch") < epoch_id).agg(F.max("max_seen")).first()
        return row[0]

    def _counts(self, before_epoch: int | None = None) -> DataFrame:
        path = self.path("counts")
        try:
            df = self.spark.read.schema(COUNTS_SCHEMA + ", epoch long").option("basePath", path).parquet(path)
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return self.spark.createDataFrame([], COUNTS_SCHEMA)
            raise
        if before_epoch is not None:
            df = df.where(F.col("epoch") < before_epoch)
        return df.groupBy("batch_id", "window_start").agg(
            F.sum("row_count").cast("long").alias("row_count"),
            F.sum("blank_claim_id_rows").cast("long").alias("blank_claim_id_rows"),
        )

    def process(self, micro: DataFrame, epoch_id: int) -> None:
        carried = self._max_seen_before(epoch_id)
        scratch = Scratch(self.spark, "hourly-blocks")
        blocks = scratch.store(block_extremes(micro, "loaded_at"), "blocks")
        claims = micro.select("batch_id", "loaded_at", blank("claim_id").alias("blank"))
        lateness = F.make_dt_interval(F.lit(0), F.lit(int(self.allowed_lateness.total_seconds() // 3600)))
        counted = rows_in_time(claims, "loaded_at", blocks, carried, lateness)
        window_start = F.window("loaded_at", "1 hour").start.cast("timestamp_ntz")
        counts = counted.groupBy("batch_id", window_start.alias("window_start")).agg(
            F.count(F.lit(1)).alias("row_count"), F.count_if("blank").alias("blank_claim_id_rows")
        )
        counts.write.mode("overwrite").parquet(self.path(f"counts/epoch={epoch_id}"))
        batch_max = blocks.agg(F.max("_most")).first()[0]
        scratch.drop("blocks")
        new_max = max([m for m in (carried, batch_max) if m is not None], default=None)
        mark = self.spark.range(1).select(F.lit(epoch_id).cast("long").alias("epoch"), F.lit(new_max).cast("timestamp_ntz").alias("max_seen"))
        mark.write.mode("overwrite").parquet(self.path(f"marks/epoch={epoch_id}"))
        if new_max is not None:
            closed_before = new_max - self.allowed_lateness - dt.timedelta(hours=1)
            previously = self._counts(before_epoch=epoch_id + 1)
            emitted = previously.where(F.col("window_start") <= F.lit(closed_before).cast("timestamp_ntz"))
            # A repeated epoch replaces its own windows, so only earlier ones count.
            done = self._emitted(before_epoch=epoch_id)
            fresh = emitted.join(done, ["batch_id", "window_start"], "left_anti") if done is not None else emitted
            fresh.write.mode("overwrite").parquet(self.path(f"emitted/epoch={epoch_id}"))

    def _emitted(self, before_epoch: int | None = None) -> DataFrame | None:
        try:
            df = self.spark.read.schema(COUNTS_SCHEMA + ", epoch long").option("basePath", self.path("emitted")).parquet(
                self.path("emitted")
            )
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise
        if before_epoch is not None:
            df = df.where(F.col("epoch") < before_epoch)
        return df.select("batch_id", "window_start")

    def result(self) -> DataFrame:
        """Every window with a counted row: emitted ones and still-open ones."""
        return self._counts()

    def emitted(self) -> DataFrame:
        e = self._emitted()
        return self.spark.createDataFrame([], "batch_id int, window_start timestamp_ntz") if e is None else e
