"""Reference matching that ignores case and accents.

Payers send ids in any case and occasionally with accented letters. The fold
key is the id after Unicode case folding and canonical decomposition with
combining marks dropped. It is computed by a vectorised (Arrow-batched)
pandas UDF: Python's `str.casefold` and `unicodedata` implement exactly these
Unicode operations, which no built-in Spark expression does. The matching
itself is an ordinary equi-join on the fold key.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.functions.columns import normalize_text
from claimsieve.operators.lookup import dimension_join_key, spread_join_key


def fold_text(value: str) -> str:
    decomposed = unicodedata.normalize("NFD", value.casefold())
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


def fold_key(col):
    """Column of fold keys; NULL stays NULL.

    The batch function is defined here so it is shipped to the Python
    workers by value and needs nothing but the standard library there.
    """

    def fold_series(values: pd.Series) -> pd.Series:
        def one(v):
            if v is None:
                return None
            decomposed = unicodedata.normalize("NFD", v.casefold())
            return "".join(ch for ch in decomposed if not unicodedata.combining(ch))

        return values.map(one)

    return F.pandas_udf(fold_series, "string")(col)


def _orphan_rows(claims: DataFrame, dim: DataFrame, key: str, out_col: str) -> DataFrame:
    keys = (
        dim.select(fold_key(F.col(key)).alias("_dim_fold"))
        .where(F.col("_dim_fold").isNotNull())
        .distinct()
        .withColumn("_dim_jk", dimension_join_key(F.col("_dim_fold")))
    )
    rows = claims.select(
        "batch_id",
        spread_join_key(fold_key(F.col(key)), [F.col(c) for c in claims.columns]).alias("_row_jk"),
        F.col(key).isNotNull().alias("_present"),
    )
    joined = rows.join(keys, F.col("_row_jk") == F.col("_dim_jk"), "left")
    return joined.groupBy("batch_id").agg(F.count_if(F.col("_present") & F.col("_dim_fold").isNull()).alias(out_col))


def orphan_counts_casefold(raw: DataFrame, patients: DataFrame, providers: DataFrame) -> DataFrame:
    """Per batch, orphan patient and provider rows under case- and
    accent-insensitive matching of normalised ids."""
    ids = raw.select(
        "batch_id",
        normalize_text("patient_id").alias("patient_id"),
        normalize_text("provider_id").alias("provider_id"),
    )
    pat = _orphan_rows(ids, patients, "patient_id", "orphan_patient_rows")
    prov = _orphan_rows(ids, providers, "provider_id", "orphan_provider_rows")
    return pat.join(prov, "batch_id", "full").select(
        "batch_id",
        F.coalesce("orphan_patient_rows", F.lit(0)).cast("long").alias("orphan_patient_rows"),
        F.coalesce("orphan_provider_rows", F.lit(0)).cast("long").alias("orphan_provider_rows"),
    )
