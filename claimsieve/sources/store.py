"""The quality database as Parquet tables in one shared folder.

Layout under `root`:

    facilities/ providers/ patients/            reference tables
    claims_raw/load=<id>/batch_id=N/            staging
    rejected_lines/load=<id>/                   lines of landed files that are no rows
    claims_clean/run=<id>/batch_id=N/           trusted rows
    claims_error/run=<id>/batch_id=N/           quarantined rows
    dq_results/run=<id>/batch_id=N/             metrics log
    marts/<name>/run=<id>/                      reporting marts
    _files/load=<id>/                           one row per file of a load
    _ledger/run=<id>/                           one summary row per batch of a run
    _reported/run=<id>/                         one row per batch whose marts a run wrote

A run writes every output table once, for all of its batches, and its ledger
rows last. Readers see the rows of the latest recorded run of each batch, so a
batch is replaced in one step, an emptied batch is cleared, other batches are
never touched, and a run that stopped halfway changes nothing. Loads and marts work
the same way. Loads and runs are numbered in one sequence, which tells what has
changed since a batch was last checked or reported; one job writes at a time. Rows
of replaced runs stay on disk until someone removes their `run=<id>` folders.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimsieve import schemas
from claimsieve.session import fresh_dir

LEDGER = T.StructType(
    [
        T.StructField("batch_id", T.IntegerType()),
        T.StructField("total_rows", T.LongType()),
        T.StructField("passed_rows", T.LongType()),
        T.StructField("failed_rows", T.LongType()),
        T.StructField("duplicate_extra_rows", T.LongType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("run_at", T.TimestampNTZType()),
    ]
)


#: A loaded file and the batches it has rows of. The first load of a database, which
#: is no file, has no name.
FILES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("batches", T.ArrayType(T.IntegerType())),
        T.StructField("load_order", T.LongType()),
        T.StructField("load", T.StringType()),
    ]
)
REJECTED_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

#: The run that wrote a row, and the place of that run among all.
RUN = T.StructType([T.StructField("run_order", T.LongType()), T.StructField("run", T.StringType())])

#: Tables that a run writes.
OUTPUTS = ("claims_clean", "claims_error", "dq_results")

#: A refused batch keeps the outputs of its earlier run.
REJECTED = "rejected"


def _latest(runs: DataFrame) -> DataFrame:
    """Of several ledger rows of a batch, the one written last."""
    row = F.struct(*[c for c in runs.columns if c != "batch_id"])
    return runs.groupBy("batch_id").agg(F.max_by(row, F.struct("run_order", "run")).alias("row")).select("batch_id", "row.*")


@dataclass(frozen=True)
class DqStore:
    spark: SparkSession
    root: str

    @classmethod
    def fresh(cls, spark: SparkSession, name: str = "dq-store") -> DqStore:
        """A new, empty store under the shared folder."""
        return cls(spark, fresh_dir(spark, name))

    @classmethod
    def at(cls, spark: SparkSession, location: str | None, name: str) -> DqStore:
        """The store at `location`, or a new one where none is given."""
        return cls(spark, location) if location else cls.fresh(spark, name)

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def _exists(self, table: str) -> bool:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(table))
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path)

    # -- setup -----------------------------------------------------------------

    def create_tables(self) -> None:
        """Create the tables that do not exist yet, empty, with declared schemas."""
        for name, (schema, parts) in schemas.TABLES.items():
            writer = self.spark.createDataFrame([], schema).write.mode("ignore")
            (writer.partitionBy(*parts) if parts else writer).parquet(self.path(name))

    # -- reads -----------------------------------------------------------------

    def _stored(self, table: str, schema: T.StructType) -> DataFrame:
        if not self._exists(table):
            return self.spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
        return self.spark.read.schema(schema).option("basePath", self.path(table)).parquet(self.path(table))

    def _runs(self) -> DataFrame:
        return self._stored("_ledger", T.StructType([*LEDGER.fields, *RUN.fields]))

    def read(self, table: str) -> DataFrame:
        """The current rows of a table."""
        schema, _ = schemas.TABLES[table]
        if table == "claims_raw":
            return self._loaded(table, schema)
        if table not in OUTPUTS:
            return self._stored(table, schema)
        current = _latest(self._runs().where(F.col("outcome") != REJECTED)).select("batch_id", "run")
        rows = self._stored(table, T.StructType([*schema.fields, RUN["run"]]))
        return rows.join(current, ["batch_id", "run"], "left_semi").select(*schema.names)

    def read_ledger(self) -> DataFrame:
        """The latest summary row of every batch."""
        return _latest(self._runs()).select(*LEDGER.names)

    def files(self) -> DataFrame:
        """The files of all finished loads."""
        return self._stored("_files", FILES)

    def _loaded(self, table: str, schema: T.StructType) -> DataFrame:
        rows = self._stored(table, T.StructType([*schema.fields, FILES["load"]]))
        return rows.join(self.files().select("load").distinct(), "load", "left_semi").select(*schema.names)

    def rejected_lines(self) -> DataFrame:
        return self._loaded("rejected_lines", REJECTED_LINES)

    def unchecked(self) -> DataFrame:
        """Batches with rows that were loaded after the batch was last checked."""
        loaded = self.files().select(F.explode("batches").alias("batch_id"), "load_order").groupBy("batch_id").agg(F.max("load_order").alias("load_order"))
        last = _latest(self._runs()).select("batch_id", "run_order")
        return loaded.join(last, "batch_id", "left").where(F.coalesce("run_order", F.lit(0)) < F.col("load_order")).select("batch_id")

    def _reported(self) -> DataFrame:
        return _latest(self._stored("_reported", T.StructType([LEDGER["batch_id"], *RUN.fields])))

    def unreported(self) -> DataFrame:
        """Batches whose outputs are newer than their marts."""
        last = _latest(self._runs().where(F.col("outcome") != REJECTED)).select("batch_id", "run_order")
        done = self._reported().select("batch_id", F.col("run_order").alias("done"))
        return last.join(done, "batch_id", "left").where(F.coalesce("done", F.lit(0)) < F.col("run_order")).select("batch_id")

    def read_mart(self, name: str) -> DataFrame:
        """A mart with the current rows of every reported batch."""
        path = self.path(f"marts/{name}")
        return self.spark.read.parquet(path).join(self._reported().select("batch_id", "run"), ["batch_id", "run"], "left_semi").drop("run")

    # -- writes ----------------------------------------------------------------

    def next_order(self) -> int:
        """The place of a new load or run after all earlier ones."""
        runs = self._runs().select(F.col("run_order").alias("at"))
        return (runs.unionAll(self.files().select("load_order")).agg(F.max("at")).first()[0] or 0) + 1

    def append(self, load: str, rows: DataFrame, rejected: DataFrame, files: DataFrame) -> None:
        """Add a load to the staging table. `files` has a file_name, received_at and
        batches for each file and comes last, which makes the load visible."""
        rows.select(*schemas.CLAIMS_RAW.names).hint("rebalance", "batch_id").write.partitionBy("batch_id").parquet(
            f"{self.path('claims_raw')}/load={load}"
        )
        rejected.select(*REJECTED_LINES.names).write.parquet(f"{self.path('rejected_lines')}/load={load}")
        order = F.lit(self.next_order()).cast("long").alias("load_order")
        files.select("file_name", "received_at", "batches", order).coalesce(1).write.parquet(f"{self.path('_files')}/load={load}")

    def report(self, run: str, marts: dict[str, DataFrame], batches: DataFrame) -> None:
        """Replace the marts of these batches; each mart has a batch_id."""
        order = self.next_order()
        for name, rows in marts.items():
            rows.write.parquet(f"{self.path(f'marts/{name}')}/run={run}")
        batches.select("batch_id", F.lit(order).cast("long").alias("run_order")).coalesce(1).write.parquet(f"{self.path('_reported')}/run={run}")

    def write(self, run: str, table: str, rows: DataFrame) -> None:
        """Write the rows of all batches of a run; hidden until it is recorded."""
        schema, _ = schemas.TABLES[table]
        rows.select(*schema.names).write.partitionBy("batch_id").parquet(f"{self.path(table)}/run={run}")

    def record(self, run: str, summary: DataFrame) -> None:
        """Write the ledger rows of a run, which makes its outputs current."""
        order = F.lit(self.next_order()).cast("long").alias("run_order")
        summary.select(*LEDGER.names, order).coalesce(1).write.parquet(
            f"{self.path('_ledger')}/run={run}"
        )

    def has_reference(self) -> bool:
        """Whether all reference tables were loaded; patients come last."""
        return self._exists("patients/_SUCCESS")

    def load_reference(self, facilities: DataFrame, providers: DataFrame, patients: DataFrame) -> None:
        for name, df in (("facilities", facilities), ("providers", providers), ("patients", patients)):
            schema, _ = schemas.TABLES[name]
            df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).write.mode("overwrite").parquet(self.path(name))
