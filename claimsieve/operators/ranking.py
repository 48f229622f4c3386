"""Rank rows within groups, and sum along an order, over many tasks.

`row_number()` over a window puts a whole group into one task. That is fine for
a handful of duplicates, but "every row whose key parts are all NULL" can be a
third of a table. Groups are therefore cut into segments along their order:

1. A sample of about the same size for every table shows which groups have a
   large share of the rows and where to cut them. A row is in it if a hash of the
   row is, so it is picked in the scan and no other row is sorted or exchanged.
2. Each row's segment follows from its own values and the cuts, so it is the
   same wherever it is computed. Rows of other groups are in segment 0.
3. A row's rank is its row number within its segment plus the rows of its group
   in earlier segments, which are counted for the cut groups alone.

Where one of the group's columns is looked up in a reference table, too, rows are
exchanged by that column once, which serves both. A value that many rows of the
sample share would bring them all into one task. Such values, of which there are few,
are looked up beforehand, and their rows are dealt out by group and segment.

The sample decides only how the work is dealt out. Every row is ranked, the
ranks are those of a plain window, and one lazy plan serves tables of any size.
Rows that agree in every ordering column have no place to cut between them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsieve.operators.lookup import NULL_SPREAD

#: A segment has about this share of all rows at most: one in so many.
SEGMENTS = 256
#: Sampled rows for each segment.
SAMPLED = 16


def _key(group_cols: Sequence[str]) -> Column:
    """The group as one value; NULL parts are equal to each other in it."""
    return F.struct(F.lit(0).alias("_"), *group_cols)


def _ascending(order_cols: Sequence[str]) -> list[Column]:
    """The order that structs of these columns have, too."""
    return [F.col(c).asc_nulls_first() for c in order_cols]


def _sample(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], segments: int, derive: Mapping[str, Column]
) -> DataFrame:
    """Group and place of the sampled rows."""
    rows = F.greatest(df.select(F.count("*")).scalar(), F.lit(1))
    # An eighth more than needed, as their number varies.
    picked = df.where(F.pmod(F.xxhash64(*df.columns), rows) < segments * SAMPLED * 9 // 8)
    # Copies of a row are picked together; there is no place to cut between them.
    return picked.withColumns(dict(derive)).select(_key(group_cols).alias("_large"), F.struct(*order_cols).alias("_place")).distinct()


def _with_segments(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], segments: int,
    derive: Mapping[str, Column] = {},
) -> DataFrame:
    """`df` with the columns of `derive`, `_segment`, and `_cut`: whether the row's
    group has several."""
    place = F.struct(*order_cols)
    sample = _sample(df, group_cols, order_cols, segments, derive)
    every = F.filter(F.sort_array(F.collect_list("_place")), lambda _, n: n % SAMPLED == SAMPLED - 1)
    cuts = sample.groupBy("_large").agg(every.alias("_cuts")).where(F.size("_cuts") > 0)
    # At most one row for each segment.
    return (
        df.withColumns(dict(derive)).join(F.broadcast(cuts), _key(group_cols) == F.col("_large"), "left")
        .withColumn("_cut", F.col("_cuts").isNotNull())
        .withColumn("_segment", F.when(F.col("_cut"), F.size(F.filter("_cuts", lambda cut: cut < place))).otherwise(0))
        .drop("_large", "_cuts")
    )


def _earlier(segmented: DataFrame, group_cols: Sequence[str], value: Column) -> DataFrame:
    """For each segment of the cut groups, the sum of `value` in the group's
    earlier segments and in the whole group: at most two rows for each of the
    segments asked for."""
    sums = segmented.where("_cut").groupBy(_key(group_cols).alias("_large"), F.col("_segment").alias("_part")).agg(value.alias("_sum"))
    group = Window.partitionBy("_large")
    return sums.select(
        "_large", "_part", (F.sum("_sum").over(group.orderBy("_part")) - F.col("_sum")).alias("_before"),
        F.sum("_sum").over(group).alias("_total"),
    )


def _looked_up(rows: DataFrame, sample: DataFrame, group_cols: Sequence[str], column: str, keys: DataFrame) -> DataFrame:
    """Add the key that equals `column`, and `_spread`. Rows are exchanged by both: by
    the key alone, whose length is there, or by a negative number that is the same for
    all rows of a group and segment."""
    (match,) = keys.columns
    # Joined null-safe, as a filter for NULL would make Spark read the sample again.
    frequent = sample.groupBy(F.col("_large")[column].alias("_frequent")).count().where(F.col("count") >= SAMPLED)
    # At most one row for each segment, as are those found.
    found = keys.join(F.broadcast(frequent), F.col(match).eqNullSafe(F.col("_frequent"))).select(F.col(match).alias("_found"))
    frequent = frequent.join(F.broadcast(found), F.col("_frequent").eqNullSafe(F.col("_found")), "left").select("_frequent", "_found")
    apart = -1 - F.pmod(F.xxhash64(*group_cols, "_segment"), F.lit(NULL_SPREAD)).cast("int")
    rare = F.col(column).isNotNull() & F.col("_frequent").isNull()
    known = keys.select(match, F.length(match).alias("_length"))
    return (
        rows.join(F.broadcast(frequent), F.col(column).eqNullSafe(F.col("_frequent")), "left")
        .withColumn("_spread", F.when(rare, F.length(column)).otherwise(apart))
        .join(known, (F.col(column) == F.col(match)) & (F.col("_spread") == F.col("_length")), "left")
        .withColumn(match, F.coalesce(match, "_found"))
        .drop("_frequent", "_found", "_length")
    )


def rank_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    rank_col: str = "dup_rn",
    count_col: str = "dup_cnt",
    segments: int = SEGMENTS,
    derive: Mapping[str, Column] = {},
    lookup: tuple[str, DataFrame] | None = None,
) -> DataFrame:
    """Add `rank_col` (1-based row number in ascending `order_cols` order, NULLs
    first) and `count_col` (group size) to every row; groups compare NULL equal
    to NULL. `derive` adds columns that are costly to compute, such as parsed
    dates, row by row; the sample needs them for its own rows only, and they are
    computed again where that saves exchanging them. `lookup` names one
    of the group's columns and a table of distinct keys; the key that equals it is
    added under its name there, or NULL."""
    segmented = _with_segments(df, group_cols, order_cols, segments, derive)
    earlier = _earlier(segmented, group_cols, F.count(F.lit(1)))
    together = [*group_cols, "_segment"]
    rows = segmented.drop("_cut")
    if lookup:
        rows = _looked_up(rows, _sample(df, group_cols, order_cols, segments, derive), group_cols, *lookup)
        rows = rows.withColumns({name: value for name, value in derive.items() if name != lookup[0]})
        together.append("_spread")
    inside = Window.partitionBy(*together).orderBy(*_ascending(order_cols))
    whole = inside.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        rows
        .withColumn(rank_col, F.row_number().over(inside).cast("long"))
        .withColumn(count_col, F.count(F.lit(1)).over(whole).cast("long"))
        .join(F.broadcast(earlier), (_key(group_cols) == F.col("_large")) & (F.col("_segment") == F.col("_part")), "left")
        .withColumn(rank_col, F.col(rank_col) + F.coalesce("_before", F.lit(0)))
        .withColumn(count_col, F.coalesce("_total", count_col))
        .drop("_segment", "_spread", "_large", "_part", "_before", "_total")
    )


def running_total(
    df: DataFrame, order_cols: Sequence[str], value_col: str, out_col: str, segments: int = SEGMENTS
) -> DataFrame:
    """Running sum of `value_col` over the whole frame in ascending `order_cols`
    order, NULLs first. The columns must order rows totally for the result to be
    unique."""
    segmented = _with_segments(df, [], order_cols, segments)
    earlier = _earlier(segmented, [], F.sum(value_col)).drop("_large", "_total")
    inside = Window.partitionBy("_segment").orderBy(*_ascending(order_cols)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        segmented.drop("_cut")
        .withColumn(out_col, F.sum(value_col).over(inside))
        .join(F.broadcast(earlier), F.col("_segment") == F.col("_part"), "left")
        .withColumn(out_col, (F.col(out_col) + F.coalesce("_before", F.lit(0))).cast("long"))
        .drop("_segment", "_part", "_before")
    )
