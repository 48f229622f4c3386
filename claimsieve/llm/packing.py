"""Pack tokenised documents into sequences of a fixed length.

Documents are cut into pieces of at most `length` tokens and the pieces are
packed by best fit in a tree of rounds:

* every leaf group packs its pieces by best fit, longest first, and emits the
  bins that are full or that no other bin could still fill;
* the underfull bins go up as single items: the groups of a round are merged
  `fan_in` at a time and packed by best fit again, until one group is left.

After best fit at most one bin of a group is half empty, because two such bins
would have shared one. A round therefore has at most one small bin per group
to place, and a group passes up only as many of its emptiest bins as there are
groups left: no further bin could receive anything. This bounds what reaches
the last group by the number of groups, whatever the lengths are.
"""

from __future__ import annotations

import bisect
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsieve.llm.subwords import encoder
from claimsieve.llm.words import slices
from claimsieve.scratch import Scratch

PIECES = "row long, piece int, start long, length long, ids_crc32 long"


def token_pieces(documents: DataFrame, tokenizer: str, end_id: int, length: int, row: str, text: str) -> DataFrame:
    """One row per piece of every document: its ids by `tokenizer` and then
    `end_id`, cut so that only the first piece may be shorter than `length`.
    A null or empty text is one piece with the end id alone."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, 2 << 20):
            ids, bounds = encoder(tokenizer).encode(batch.column(text))
            out = []
            for key, a, b in zip(batch.column(row).to_pylist(), bounds, bounds[1:]):
                own = np.append(ids[a:b], end_id).astype("<u4")
                at = 0
                for piece in range(math.ceil(len(own) / length)):
                    end = at + ((len(own) - 1) % length + 1 if piece == 0 else length)
                    out.append((key, piece, at, end - at, zlib.crc32(own[at:end].tobytes())))
                    at = end
            columns = list(zip(*out))
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.record_batch(
                [pa.array(c, t) for c, t in zip(columns, types)], ["row", "piece", "start", "length", "ids_crc32"]
            )

    return documents.select(F.col(row).alias(row), F.col(text).alias(text)).mapInArrow(cut, PIECES)


def best_fit(sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best fit, longest item first: for each item its bin and its place in the
    bin, and for each bin what it holds."""
    into, place, held = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64), []
    by_room: dict[int, list[int]] = {}
    rooms: list[int] = []
    for item in np.argsort(-sizes, kind="stable"):
        size = int(sizes[item])
        at = bisect.bisect_left(rooms, size)
        if at == len(rooms):
            chosen, room = len(held), length
            held.append(0)
        else:
            room = rooms[at]
            chosen = by_room[room].pop()
            if not by_room[room]:
                del rooms[at], by_room[room]
        into[item], place[item] = chosen, held[chosen]
        held[chosen] += size
        if room := room - size:
            if room not in by_room:
                bisect.insort(rooms, room)
                by_room[room] = []
            by_room[room].append(chosen)
    return into, place, np.array(held, np.int64)


def pack(
    spark: SparkSession, pieces: DataFrame, length: int, group_rows: int = 50_000, fan_in: int = 8
) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with a `length` column.

    `group_rows` is the mean number of pieces that one task packs.
    """
    scratch = Scratch(spark, "packing")
    groups = max(1, math.ceil(pieces.count() / group_rows))

    def pack_group(table: pa.Table, size: str, keep: int) -> tuple[pa.Table, np.ndarray, np.ndarray]:
        into, place, held = best_fit(table[size].to_numpy(), length)
        group = table["bin_group"][0].as_py()
        # The emptiest bins go up; a bin with no room never does.
        emptiest = np.argsort(held, kind="stable")[:keep]
        rises = np.zeros(len(held), bool)
        rises[emptiest] = held[emptiest] < length
        bins = (group << 32) + into
        return table.append_column("bin", pa.array(bins)).append_column("place", pa.array(place)), held[into], rises[into]

    def leaf(table: pa.Table) -> pa.Table:
        table = table.sort_by([("row", "ascending"), ("piece", "ascending")])
        out, held, rises = pack_group(table, "length", groups)
        return out.append_column("held", pa.array(held)).append_column("rises", pa.array(rises))

    def merge(keep: int, tier: int):
        """Pack the bins of merged groups as items."""

        def pack_bins(table: pa.Table) -> pa.Table:
            table = table.sort_by([("bin", "ascending")]).rename_columns(["item", "held", "bin_group"])
            out, held, rises = pack_group(table, "held", keep)
            return pa.table({
                "item": out["item"], "bin": pa.array(out["bin"].to_numpy() + (tier << 56)), "place": out["place"],
                "total": held, "rises": rises, "bin_group": out["bin_group"],
            })

        return pack_bins

    spread = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)).alias("bin_group")
    packed = scratch.store(
        pieces.select("*", spread)
        .groupBy("bin_group")
        .applyInArrow(leaf, f"{PIECES}, bin_group long, bin long, place long, held long, rises boolean"),
        "leaves",
    )
    items = packed.where("rises").groupBy("bin").agg(F.first("held").alias("held"), F.first("bin_group").alias("bin_group"))
    moves = items.select(F.col("bin").alias("leaf_bin"), F.col("bin").alias("sequence"), F.lit(0).cast("long").alias("shift"))
    level = 0
    while groups > 1:
        groups, level = math.ceil(groups / fan_in), level + 1
        merged = scratch.store(
            items.withColumn("bin_group", F.floor(F.col("bin_group") / fan_in))
            .groupBy("bin_group")
            .applyInArrow(merge(groups, level), "item long, bin long, place long, total long, rises boolean, bin_group long"),
            f"round-{level}",
        )
        # Where the bins of the leaves are by now.
        moves = scratch.store(
            moves.join(merged, moves.sequence == merged.item, "left").select(
                "leaf_bin", F.coalesce("bin", "sequence").alias("sequence"),
                (F.col("shift") + F.coalesce("place", F.lit(0))).alias("shift"),
            ),
            f"moves-{level}",
        )
        items = merged.where("rises").groupBy("bin").agg(F.first("total").alias("held"), F.first("bin_group").alias("bin_group"))
    return packed.join(moves, packed.bin == moves.leaf_bin, "left").select(
        "row", "piece", "start", "length", "ids_crc32",
        F.coalesce("sequence", "bin").alias("sequence_id"),
        (F.col("place") + F.coalesce("shift", F.lit(0))).alias("offset"),
    )


def pack_documents(
    documents: DataFrame, tokenizer: str, end_id: int, length: int = 1024, row: str = "doc_id", text: str = "text",
    group_rows: int = 50_000,
) -> DataFrame:
    """Tokenise and pack whole documents: one row per piece with `row`, piece,
    start, length, ids_crc32, sequence_id and offset. Every row of the input is
    packed, repeated ones and ones without an id included."""
    spark = documents.sparkSession
    pieces = Scratch(spark, "pieces").store(token_pieces(documents, tokenizer, end_id, length, row, text), "pieces")
    return pack(spark, pieces, length, group_rows).withColumnRenamed("row", row)
