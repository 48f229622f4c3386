"""A current-state table of claims, one row per claim id.

Each merge unions the stored state with the new batches' rows reduced to one
candidate per claim id, and keeps, per claim id, the row that sorts last on
(loaded_at, batch_id, the remaining columns in output order, NULL lowest);
`versions` adds up the rows seen. Both steps are partial aggregates
(`max` of a struct, `sum`), so a claim id seen many times costs one running
value, not a group in memory.

All batches that are new to the table are merged together, so the state is
written once however many there are. Merged versions go to new folders, and a
ledger row per applied batch names the version that it is part of. Re-applying a
batch is a no-op, and a merge that stops before its ledger rows leaves the
previous version current.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STATE_COLUMNS = (
    "claim_id",
    "patient_id",
    "provider_id",
    "member_id",
    "service_date",
    "icd10_code",
    "cpt_code",
    "paid_amount",
    "claim_status",
    "batch_id",
    "loaded_at",
)
# Which row wins for a claim id: latest load, then larger batch, then the
# remaining columns in output order.
PRECEDENCE = ("loaded_at", "batch_id") + tuple(c for c in STATE_COLUMNS if c not in ("claim_id", "batch_id", "loaded_at"))

LEDGER = "batch_id int, version int, folder string"


def latest_per_claim(rows: DataFrame) -> DataFrame:
    """One row per claim id: the winning row and the number of rows seen."""
    best = F.max(F.struct(*[F.col(c) for c in PRECEDENCE])).alias("_best")
    return rows.groupBy("claim_id").agg(best, F.count(F.lit(1)).alias("versions")).select(
        "claim_id", *[F.col(f"_best.{c}").alias(c) for c in STATE_COLUMNS if c != "claim_id"], "versions"
    ).select(*STATE_COLUMNS, "versions")


def merge_state(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge two current-state frames (same layout) into one."""
    both = current.unionByName(incoming)
    best = F.max(F.struct(*[F.col(c) for c in PRECEDENCE])).alias("_best")
    return both.groupBy("claim_id").agg(best, F.sum("versions").cast("long").alias("versions")).select(
        "claim_id", *[F.col(f"_best.{c}").alias(c) for c in STATE_COLUMNS if c != "claim_id"], "versions"
    ).select(*STATE_COLUMNS, "versions")


@dataclass(frozen=True)
class CurrentStateTable:
    spark: SparkSession
    root: str

    def _path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    def _applied(self) -> DataFrame:
        """The applied batches, each with the version that it went into."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self._path("_applied"))
        if not path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path):
            return self.spark.createDataFrame([], LEDGER)
        return self.spark.read.schema(LEDGER).parquet(self._path("_applied"))

    def read(self) -> DataFrame | None:
        """The current state; None before any batch was applied."""
        folder = self._applied().agg(F.max_by("folder", "version")).first()[0]
        return self.spark.read.parquet(self._path(folder)) if folder else None

    def apply(self, rows: DataFrame) -> bool:
        """Merge the passing rows of all batches that were not applied before;
        False when there are none."""
        applied = self._applied()
        done = applied.select(F.col("batch_id").alias("_done")).distinct()
        pending = rows.join(done, F.col("batch_id").eqNullSafe(F.col("_done")), "left_anti")
        if pending.isEmpty():
            return False
        merged, current = latest_per_claim(pending.select(*STATE_COLUMNS)), self.read()
        if current is not None:
            merged = merge_state(current, merged)
        version = (applied.agg(F.max("version")).first()[0] or 0) + 1
        folder = f"v={version}-{uuid.uuid4().hex}"
        merged.write.parquet(self._path(folder))
        batches = pending.select("batch_id").distinct()
        marked = batches.select("batch_id", F.lit(version).alias("version"), F.lit(folder).alias("folder"))
        marked.coalesce(1).write.mode("append").parquet(self._path("_applied"))
        return True
