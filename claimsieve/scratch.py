"""Intermediate tables of one run.

A job that reads something it computed more than once writes it to a Parquet
table in the cluster's shared folder: the table survives the loss of an
executor and cuts the lineage. Each run works in a new folder of its own and
removes only tables that it wrote there itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimsieve.session import fresh_dir


#: Whether Spark removes the exchanged files of a query when the query ends.
REMOVE_EXCHANGED = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = fresh_dir(spark, name)
        self._written: dict[str, str] = {}

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write `df` once and return a DataFrame that reads the written table.
        What was exchanged for it goes at once, as nothing will read it again."""
        path = f"{self.root}/{len(self._written)}-{name}"
        before = self.spark.conf.get(REMOVE_EXCHANGED, "false")
        self.spark.conf.set(REMOVE_EXCHANGED, "true")
        try:
            df.write.option("compression", "zstd").parquet(path)
        finally:
            self.spark.conf.set(REMOVE_EXCHANGED, before)
        self._written[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Remove tables stored by this object that nothing reads any more."""
        for name in names:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self._written.pop(name))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
