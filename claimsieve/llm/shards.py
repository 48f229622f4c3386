"""Deal documents into shards of equal size by histogram sort.

Rows are ordered by a hash of their text and then by id, so equal texts lie
next to each other. The boundaries between shards are found without sorting:
each round counts the exact bytes below a few candidate positions in one
aggregate over all partitions and keeps the interval that holds the boundary,
until every boundary is within the tolerance. Then the rows are exchanged once,
into ranges of that order. A group of equal texts is cut only where a boundary
within the tolerance falls inside it, so a group of any size is spread out.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsieve.scratch import Scratch


def _reached(positions: list[int], ids: int, low: int, first: int) -> Column:
    """How many of the positions a row has reached. Positions number all pairs
    of a text hash and an id, in order."""
    pairs = [divmod(p, ids) for p in positions]
    points = F.array(*[F.struct(F.lit(key + low).cast("long"), F.lit(id_ + first).cast("long")) for key, id_ in pairs])
    return F.size(F.filter(points, lambda point: point <= F.struct("_key", "_id")))


def find_boundaries(rows: DataFrame, shards: int, tolerance: float, probes: int = 126) -> Column:
    """The shard of a row with _key and _id (long) and size.

    A boundary is settled at a candidate once the bytes before it are within
    `tolerance` times a shard's share of their target, or once at most one row
    (or several with the same text and id) is left between two candidates.
    """
    total, low, high, first, last = rows.agg(
        F.sum("size"), F.min("_key"), F.max("_key"), F.min("_id"), F.max("_id")
    ).first()
    if total is None:
        return F.lit(0)
    ids = last - first + 1
    targets = [total * k / shards for k in range(1, shards)]
    intervals = [(0, (high - low + 1) * ids - 1)] * len(targets)
    settled: dict[int, int] = {}
    while open_ := [k for k in range(len(targets)) if k not in settled]:
        parts = max(2, probes // len(open_))
        candidates = sorted({a + (b - a) * n // parts for a, b in (intervals[k] for k in open_) for n in range(parts + 1)})
        counted = rows.groupBy(_reached(candidates, ids, low, first).alias("b")).agg(F.sum("size"), F.count("*")).collect()
        size, count = {b: s for b, s, _ in counted}, {b: c for b, _, c in counted}
        before = list(accumulate(size.get(i, 0) for i in range(len(candidates))))
        for k in open_:
            right = min(bisect_right(before, targets[k]), len(candidates) - 1)
            left = max(right - 1, 0)
            intervals[k] = candidates[left], candidates[right]
            near = min(left, right, key=lambda i: abs(before[i] - targets[k]))
            close = abs(before[near] - targets[k]) <= tolerance * total / shards
            if close or count.get(right, 0) <= 1 or candidates[right] - candidates[left] <= 1:
                settled[k] = candidates[near]
    return _reached([settled[k] for k in range(len(targets))], ids, low, first)


def shard_documents(
    documents: DataFrame, shards: int = 8, tolerance: float = 0.001, row: str = "doc_id", text: str = "text",
    keep: list[str] | None = None,
) -> DataFrame:
    """Return the columns `keep` (default: all) of every document with size
    (UTF-8 bytes and one more), text_crc32, shard and slot, the row's place in
    its shard, from 0 without gaps.

    Columns of these names are replaced. A null text has no bytes. Rows without an id come first among equal texts;
    repeated rows stay together.
    """
    scratch = Scratch(documents.sparkSession, "shards")
    added = {"size", "text_crc32", "shard", "slot"}
    keep = [c for c in (documents.columns if keep is None else keep) if c not in added]
    bytes_ = F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8")
    own = F.struct(*[F.col(f"`{c}`") for c in keep]).alias("_row")
    rows = documents.select(
        own, (F.octet_length(bytes_) + 1).cast("long").alias("size"), F.crc32(bytes_).alias("text_crc32"),
        F.xxhash64(bytes_).alias("_key"), F.coalesce(F.col(row).cast("long"), F.lit(-1)).alias("_id"),
    )
    small = scratch.store(rows.select("size", "_key", "_id"), "sizes")
    ordered = scratch.store(
        rows.withColumn("shard", find_boundaries(small, shards, tolerance))
        .repartitionByRange("_key", "_id")
        .sortWithinPartitions("_key", "_id")
        .withColumn("_place", F.monotonically_increasing_id()),
        "exchanged",
    )
    # _place counts the rows of one partition; its upper bits name the partition.
    part = F.shiftright("_place", 33)
    counts = ordered.groupBy("shard", part.alias("_part")).agg(F.count("*").alias("n"), F.min("_place").alias("first"))
    earlier = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col("shard").alias("_shard"), "_part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("_shift")
    )
    scratch.drop("sizes")
    return ordered.join(offsets, (ordered.shard == offsets._shard) & (part == offsets._part)).select(
        "_row.*", "size", "text_crc32", "shard", (F.col("_place") + F.col("_shift")).alias("slot")
    )
