"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame

TABLES = ("claims_raw", "patients", "providers", "facilities", "claims_landing")


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, Decimal):
        return ("num", format(value.normalize(), "f") if value == value.to_integral() else str(value.normalize()))
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("float", round(value, 9))
    if isinstance(value, int):
        return ("num", str(value))
    if isinstance(value, dt.datetime):
        return ("ts", value.replace(tzinfo=None).isoformat())
    if isinstance(value, dt.date):
        return ("date", value.isoformat())
    return value


def _normalize_rows(rows, float_cols: set[int]) -> Counter:
    out = Counter()
    for row in rows:
        vals = []
        for i, v in enumerate(row):
            if i in float_cols and v is not None:
                vals.append(("float", round(float(v), 9)))
            else:
                vals.append(_norm(v))
        out[tuple(vals)] += 1
    return out


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same_rows(df: DataFrame, data_dir: str, sql: str) -> None:
    cols, expected = duckdb_rows(data_dir, sql)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    float_cols = {i for i, f in enumerate(df.schema.fields) if f.dataType.typeName() in ("double", "float")}
    got = _normalize_rows([tuple(r) for r in df.collect()], float_cols)
    want = _normalize_rows(expected, float_cols)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} expected rows missing, {sum(extra.values())} unexpected rows; "
        f"e.g. missing {list(missing)[:2]} extra {list(extra)[:2]}"
    )
