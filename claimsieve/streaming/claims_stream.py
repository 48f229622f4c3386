"""Quality checks over a stream of staged claims.

The stream is consumed with `foreachBatch`. Of the copies of a claim the first by
load time is kept, and it may arrive last. A row that is not the first of its group
never becomes the first later, so only the kept row of each group can change its
decision. It is the state. Each micro-batch:

1. looks up the kept rows of the groups that it has rows of;
2. evaluates these and the arrived rows, and no others;
3. writes the rows that are extra copies to `repeated`, for good, and the first row
   of each group to `kept`, where it replaces the group's earlier one;
4. writes to `counts`, last, by how much each day's figures change. A kept row that
   was decided before is taken back from them.

A batch whose passing rows repeat a claim id keeps its counts, but its rows
stay out of the trusted and quarantined ones, as in the batch job.

Progress (which source files were consumed) lives in the stream checkpoint, and
every table is written under `epoch=<id>` from the state of earlier epochs. An epoch
that is repeated after a restart writes the same again, and readers see only epochs
that have their counts. Once the source is consumed, the results equal those of the
batch job.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader

from claimsieve import schemas
from claimsieve.functions.columns import load_day
from claimsieve.functions.rules import DAILY_BUCKETS, DEFAULT_AS_OF, bucket_of
from claimsieve.operators import marts, routing
from claimsieve.operators.evaluate import claims_typed, evaluate_claims
from claimsieve.scratch import Scratch
from claimsieve.session import setting

#: Spark joins by a table in memory, and sorts neither side, where no task's part of the
#: smaller side is larger than this. It has to be the usual size of a part at least.
HASHED_UP_TO = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"
PART_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

#: Rows of a batch that agree in these typed columns are copies of one claim.
COPIES = ("patient_id", "service_date_dt", "icd10_code", "paid_amount_amt")

#: The first row of each group as it was delivered, and what it fails.
KEPT = T.StructType([*schemas.CLAIMS_RAW.fields, T.StructField("final_reason", T.StringType())])

#: Rows gained or lost; passing rows have no bucket.
COUNTS = T.StructType(
    [
        T.StructField("batch_id", T.IntegerType()),
        T.StructField("dt", T.DateType()),
        T.StructField("error_bucket", T.StringType()),
        T.StructField("change", T.LongType()),
    ]
)


def stream_table(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    """A streaming read of `<data_dir>/<name>.parquet`, one file or a folder of
    part files. A trigger takes every file that is there, as each costs a fixed
    number of Spark jobs and reads the state of earlier ones."""
    return _stream(spark.readStream.schema(schema).format("parquet"), spark, data_dir, name)


def stream_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A streaming read of the `path` of each file that `stream_table` takes. Each use
    of a micro-batch reads all its columns, but one of files that it names only some."""
    schema = "path string, modificationTime timestamp, length long, content binary"
    return _stream(spark.readStream.schema(schema).format("binaryFile"), spark, data_dir, name).select("path")


def _stream(stream: DataStreamReader, spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{data_dir.rstrip('/')}/{name}.parquet")
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return stream.load(str(path.toString()))
    return stream.option("pathGlobFilter", f"{name}.parquet").load(data_dir)


@dataclass
class StreamingClaimsCheck:
    """State and results of a streaming quality check, all under `root`."""

    spark: SparkSession
    root: str
    patients: DataFrame
    providers: DataFrame
    as_of: dt.date = DEFAULT_AS_OF

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def _read(self, name: str, schema: T.StructType) -> DataFrame:
        with_epoch = T.StructType([*schema.fields, T.StructField("epoch", T.LongType())])
        return self.spark.read.schema(with_epoch).option("basePath", self.path(name)).parquet(self.path(name))

    def _write(self, name: str, epoch_id: int, rows: DataFrame, mode: str = "overwrite") -> None:
        rows.write.mode(mode).parquet(self.path(f"{name}/epoch={epoch_id}"))

    @staticmethod
    def _by_group(kept: DataFrame) -> DataFrame:
        return claims_typed(kept, "final_reason", "epoch", F.struct(*schemas.CLAIMS_RAW_COLUMNS).alias("raw")).withColumn("_copies", F.struct(*COPIES))

    @staticmethod
    def _newest(kept: DataFrame) -> DataFrame:
        """Each group's row of its last epoch. A group has one row in an epoch."""
        epochs = Window.partitionBy("batch_id", "_copies").orderBy(F.desc("epoch"))
        return kept.withColumn("_age", F.row_number().over(epochs)).where("_age = 1").drop("_age", "_copies", "epoch")

    def _kept_copies(self, arrived: DataFrame, epoch_id: int) -> DataFrame:
        """The rows kept in earlier epochs of the groups that have arrived rows."""
        # A state folder without earlier epochs has an empty table.
        self._write("kept", epoch_id, self.spark.createDataFrame([], KEPT), "ignore")
        # Written rows lie in the order of batches, so others are hardly read.
        first, last = arrived.agg(F.min("batch_id"), F.max("batch_id")).first()
        kept = self._read("kept", KEPT).where((F.col("epoch") < epoch_id) & F.col("batch_id").between(F.lit(first), F.lit(last)))
        groups = claims_typed(arrived).select("batch_id", F.struct(*COPIES).alias("_copies")).distinct()
        return self._newest(self._by_group(kept).join(groups, ["batch_id", "_copies"], "left_semi"))

    def process(self, micro: DataFrame, epoch_id: int) -> None:
        """Check the claims of a micro-batch."""
        scratch = Scratch(self.spark, "stream-claims")
        self._check(scratch.store(micro.select(*schemas.CLAIMS_RAW_COLUMNS), "arrived"), epoch_id)
        scratch.drop("arrived")

    def process_files(self, micro: DataFrame, epoch_id: int) -> None:
        """Check the claims in the Parquet files that a micro-batch names."""
        # Spark takes paths for patterns. It lists a file once for each that it matches.
        paths = sorted({re.sub(r"([\\*?\[\]{}])", r"\\\1", row["path"]) for row in micro.select("path").collect()})
        self._check(self.spark.read.schema(schemas.CLAIMS_RAW).parquet(*paths), epoch_id)

    def _check(self, arrived: DataFrame, epoch_id: int) -> None:
        scratch = Scratch(self.spark, "stream-check")
        rows = arrived
        decided = ["batch_id", "loaded_at", "final_reason"]
        if epoch_id > 0:
            earlier = scratch.store(self._kept_copies(arrived, epoch_id), "earlier")
            rows = arrived.unionByName(earlier.select("raw.*"))
        ev = evaluate_claims(rows, self.patients, self.providers, as_of=self.as_of, with_raw=True)
        # The patients may be too many to send to every task, but are few to each.
        with setting(self.spark, HASHED_UP_TO, self.spark.conf.get(PART_SIZE)):
            ev = scratch.store(ev.select("raw.*", "final_reason", "dup_rn"), "evaluation")
        self._write("repeated", epoch_id, routing.quarantine_rows(claims_typed(ev.where("dup_rn > 1"), "final_reason")))
        self._write("kept", epoch_id, ev.where("dup_rn = 1").drop("dup_rn"))
        changes = ev.select(*decided, F.lit(1).alias("n"))
        if epoch_id > 0:
            changes = changes.unionAll(earlier.select(*decided, F.lit(-1)))
        bucket = F.when(F.col("final_reason") != "", bucket_of("final_reason", DAILY_BUCKETS))
        self._write("counts", epoch_id, changes.groupBy("batch_id", load_day("loaded_at").alias("dt"), bucket.alias("error_bucket")).agg(
            F.sum("n").alias("change")
        ))
        scratch.drop("evaluation", *(["earlier"] if epoch_id > 0 else []))

    # -- results ---------------------------------------------------------------

    def _finished(self, name: str, schema: T.StructType) -> DataFrame:
        return self._read(name, schema).join(self._read("counts", COUNTS).select("epoch").distinct(), "epoch", "left_semi")

    def _figures(self, *by: str) -> DataFrame:
        """Rows and failing rows, summed over all epochs."""
        failed = F.when(F.col("error_bucket").isNotNull(), F.col("change")).otherwise(0)
        return self._read("counts", COUNTS).groupBy(*by).agg(F.sum("change").alias("total_rows"), F.sum(failed).alias("failed_rows"))

    def summary(self) -> DataFrame:
        passed = (F.col("total_rows") - F.col("failed_rows")).alias("passed_rows")
        return self._figures("batch_id").select("batch_id", "total_rows", passed, "failed_rows")

    def daily_kpis(self) -> DataFrame:
        return marts.daily_rates(self._figures("batch_id", "dt").where("total_rows > 0"))

    def error_buckets(self) -> DataFrame:
        rows = self._figures("batch_id", "dt", "error_bucket").where("failed_rows > 0")
        return rows.select("batch_id", "dt", "error_bucket", F.col("failed_rows").alias("error_rows"))

    def _accepted(self, rows: DataFrame, kept: DataFrame) -> DataFrame:
        """Rows of batches whose passing rows do not repeat a claim id."""
        refused = routing.clean_key_violations(routing.trusted_rows(kept)).select("batch_id").distinct()
        return rows.join(refused, "batch_id", "left_anti").select(*rows.columns)

    def trusted(self) -> DataFrame:
        kept = self._newest(self._by_group(self._finished("kept", KEPT)))
        return self._accepted(routing.trusted_rows(kept), kept)

    def quarantine(self) -> DataFrame:
        kept = self._newest(self._by_group(self._finished("kept", KEPT)))
        repeated = self._finished("repeated", schemas.CLAIMS_ERROR).select(*routing.QUARANTINE_COLUMNS)
        return self._accepted(routing.quarantine_rows(kept).unionByName(repeated), kept).select(*schemas.CLAIMS_ERROR.names)


def run_claims_stream(
    spark: SparkSession,
    source: DataFrame,
    check: StreamingClaimsCheck,
    checkpoint: str,
) -> None:
    """Consume everything available now, then stop (restartable). The source has
    claims, or the `path` of files of claims."""
    query = (
        source.writeStream.foreachBatch(check.process_files if source.columns == ["path"] else check.process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
