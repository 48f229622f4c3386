"""Reading the staging and reference tables from a folder of Parquet files.

Each table is one Parquet dataset named `<table>.parquet` under the folder.
Reads use the declared schema, so a drifted file fails loudly instead of
silently changing types, and Catalyst can prune columns and push filters into
the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from claimsieve import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    schema = {
        "facilities": schemas.FACILITIES,
        "providers": schemas.PROVIDERS,
        "patients": schemas.PATIENTS,
        "claims_raw": schemas.CLAIMS_RAW,
        "claims_landing": schemas.CLAIMS_LANDING,
    }.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class ClaimsSources:
    """The inputs of a quality run: staging claims and the three reference tables."""

    claims_raw: DataFrame
    patients: DataFrame
    providers: DataFrame
    facilities: DataFrame

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str) -> ClaimsSources:
        return cls(
            claims_raw=read_table(spark, data_dir, "claims_raw"),
            patients=read_table(spark, data_dir, "patients"),
            providers=read_table(spark, data_dir, "providers"),
            facilities=read_table(spark, data_dir, "facilities"),
        )
