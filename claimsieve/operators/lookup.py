"""Look ids up in the reference tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NULL_SPREAD = 4096


def spread_join_key(key: Column, spread_by: list[Column]) -> Column:
    """Join key that keeps NULL ids apart: (is-null flag, id), where a NULL id
    is replaced by a hash bucket of the row's other columns.

    Rows whose id is NULL could be a large share of a table; with a plain key
    they would all hash to one shuffle partition. The flag guarantees they
    never equal a dimension key (whose flag is false), and the bucket spreads
    them over many tasks.
    """
    bucket = F.pmod(F.xxhash64(*spread_by), F.lit(NULL_SPREAD)).cast("string")
    return F.struct(key.isNull().alias("missing"), F.coalesce(key, bucket).alias("value"))


def dimension_join_key(key: Column) -> Column:
    return F.struct(F.lit(False).alias("missing"), key.alias("value"))


def reference_keys(dim: DataFrame, dim_key: str, out_col: str) -> DataFrame:
    """The distinct keys of a dimension, as `out_col`."""
    return dim.select(F.col(dim_key).alias(out_col)).where(F.col(out_col).isNotNull()).distinct()


def match_reference(df: DataFrame, dim: DataFrame, key: str, dim_key: str, out_col: str) -> DataFrame:
    """Add `out_col` = the dimension key when `key` equals one exactly, else NULL.

    The dimension side is reduced to its distinct keys so a repeated key can
    never multiply staging rows; the row count of `df` is unchanged. NULL ids
    are spread across tasks instead of meeting in one (see `spread_join_key`).
    """
    keys = reference_keys(dim, dim_key, out_col).withColumn("_dim_jk", dimension_join_key(F.col(out_col)))
    spread_by = [F.col(c) for c in ("loaded_at", "source_file", "claim_id") if c in df.columns]
    left = df.withColumn("_row_jk", spread_join_key(F.col(key), spread_by))
    return left.join(keys, F.col("_row_jk") == F.col("_dim_jk"), "left").drop("_row_jk", "_dim_jk")
