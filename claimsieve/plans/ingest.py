"""Loading landed claim files into staging, each file exactly once.

A load writes the rows of its files to the staging table of a quality database
and the rejected lines beside it, and lists its files last, which makes all of
them visible. A load that stops before leaves nothing to see, and the next one
loads those files again. A listed file is never loaded again, whether it was
delivered twice or the job was restarted.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsieve.scratch import Scratch
from claimsieve.sources.landing import first_deliveries, loaded_rows, parse_lines, rejected_lines
from claimsieve.sources.store import DqStore


@dataclass(frozen=True)
class LandingLoader:
    spark: SparkSession
    root: str

    @property
    def store(self) -> DqStore:
        return DqStore(self.spark, self.root)

    def staged_rows(self) -> DataFrame:
        """claims_raw as loaded so far."""
        return self.store.read("claims_raw")

    def rejected_lines(self) -> DataFrame:
        return self.store.rejected_lines()

    def load(self, landing: DataFrame) -> str | None:
        """Load the first delivery of every file not loaded before; returns
        the load's id, or None when there was nothing new."""
        scratch = Scratch(self.spark, "landing")
        pending = first_deliveries(landing).join(self.store.files().select("file_name"), "file_name", "left_anti")
        files = scratch.store(pending.select("file_name", "received_at").distinct(), "files")
        if files.isEmpty():
            return None
        parsed = scratch.store(parse_lines(pending), "parsed")
        load = uuid.uuid4().hex[:12]
        batches = parsed.where("valid").groupBy("file_name").agg(F.collect_set("batch_id").alias("batches"))
        self.store.append(load, loaded_rows(parsed), rejected_lines(parsed), files.join(batches, "file_name", "left"))
        scratch.drop("files", "parsed")
        return load
