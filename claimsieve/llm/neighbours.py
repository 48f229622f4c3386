"""Approximate nearest neighbours by cross-polytope hashing.

A hash table turns every unit vector by a pseudo-rotation (three rounds of
random signs and a fast Hadamard transform) and files it under the signed axis
that is nearest. A query looks into the buckets of its nearest few axes in
every table, and each bucket answers with its best vectors by exact inner
product. Vectors are filed by direction alone. Where their lengths differ, a long
one can have the largest inner product with a query that points elsewhere, so
every query is also compared with the longest few hundred. A query with fewer
than `k` answers is compared with all vectors.

Equal vectors are searched as one. A bucket of more than `block_rows` vectors
is split into blocks, and its queries go to each of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsieve.scratch import Scratch


#: Vectors that every query is compared with where lengths differ.
LONGEST = 512
ANSWERS = "query_id long, ids array<long>, score double"


def hadamard(rows: np.ndarray) -> np.ndarray:
    """The orthonormal fast Hadamard transform of each row; the width is a power of two."""
    width, half = rows.shape[1], 1
    while half < width:
        pairs = rows.reshape(len(rows), -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([a + b, a - b], axis=2).reshape(len(rows), width)
        half *= 2
    return rows / np.sqrt(width)


def nearest_axes(vectors: np.ndarray, table: int, count: int, seed: int = 1) -> np.ndarray:
    """The `count` nearest signed axes of each vector in a table's rotation:
    2i for axis i, 2i + 1 for its opposite."""
    random = np.random.default_rng([seed, table])
    width = 1 << (vectors.shape[1] - 1).bit_length()
    turned = np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))
    for _ in range(3):
        turned = hadamard(turned * random.choice([-1.0, 1.0], width))
    axes = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :count]
    return 2 * axes + (np.take_along_axis(turned, axes, 1) < 0)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def nearest(
    vectors: DataFrame, is_query, k: int = 20, tables: int = 10, probes: int = 16, row: str = "vec_id",
    vector: str = "embedding", block_rows: int = 20_000,
) -> DataFrame:
    """For each row for which `is_query` (a condition on `vectors`) holds, the
    `k` rows found with the largest inner product, the query itself excepted:
    query_id, rank (from 1), `row` and score. Ties go to the smaller id.

    Null or zero vectors, ones with null or non-finite parts, ones whose length
    is not the table's most common one, and rows without an id take no part.
    """
    scratch = Scratch(vectors.sparkSession, "neighbours")
    v = F.col("v")
    given = vectors.select(F.col(row).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"), is_query.alias("asks"))
    sound = given.where(F.col("id").isNotNull() & F.coalesce(F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False)))
    common = sound.groupBy(F.size(v).alias("n")).count().orderBy(F.desc("count"), "n").first()
    norm = F.sqrt(F.aggregate(v, F.lit(0.0), lambda a, x: a + x * x))
    sound = scratch.store(sound.where(F.size(v) == (common.n if common else 0)).withColumn("norm", norm).where("norm > 0"), "sound")
    least, most = sound.agg(F.min("norm"), F.max("norm")).first()
    even = most is None or least > most * (1 - 1e-6)

    # No query needs more than k + 1 rows with the same vector.
    alike = Window.partitionBy("v").orderBy("id")
    classes = (
        sound.withColumn("n", F.row_number().over(alike)).where(F.col("n") <= k + 1)
        .groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids"), F.first("norm").alias("norm"))
    )

    def file(batches: Iterator[pa.RecordBatch], count: int) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            unit = _matrix(batch.column("v")) / batch.column("norm").to_numpy()[:, None]
            count = min(count, 1 << (unit.shape[1] - 1).bit_length())
            again = pa.array(np.repeat(np.arange(len(unit)), count))
            for table in range(tables):
                buckets = pa.array(nearest_axes(unit, table, count).ravel() + (table << 32))
                yield pa.record_batch([buckets, batch.column(0).take(again), batch.column("v").take(again)], ["bucket", "key", "v"])

    stored = scratch.store(
        classes.select("ids", "v", "norm").mapInArrow(lambda b: file(b, 1), "bucket long, key array<long>, v array<double>"), "tables"
    )
    asked = sound.where("asks").select("id", "v", "norm").mapInArrow(
        lambda b: file(b, probes), "bucket long, key long, v array<double>"
    )
    # One row per bucket: at most twice the width for each table.
    blocks = stored.groupBy("bucket").agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
    right = stored.join(blocks, "bucket").withColumn("block", F.pmod(F.xxhash64(F.col("key")[0]), F.col("blocks")))
    left = asked.join(blocks.toDF("bucket", "parts"), "bucket").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))

    def answer(queries: pa.Table, rows: pa.Table) -> pa.Table:
        best = min(k + 1, rows.num_rows)
        if not best or not queries.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "ids": pa.array([], pa.list_(pa.int64())), "score": pa.array([], pa.float64())})
        candidates, found, scores = _matrix(rows["v"]), [], []
        lowest = np.array([ids[0] for ids in rows["key"].to_pylist()])
        for query in _matrix(queries["v"]):
            score = candidates @ query
            edge = np.partition(score, -best)[-best]
            top = np.flatnonzero(score >= edge)
            top = top[np.lexsort((lowest[top], -score[top]))][:best]
            found.append(top)
            scores.append(score[top])
        return pa.table({
            "query_id": queries["key"].take(pa.array(np.repeat(np.arange(queries.num_rows), best))),
            "ids": rows["key"].cast(pa.list_(pa.int64())).take(pa.array(np.concatenate(found))), "score": np.concatenate(scores),
        })

    deal = ["bucket", "block"]
    answers = left.groupBy(*deal).cogroup(right.groupBy(*deal)).applyInArrow(answer, ANSWERS)
    if not even:
        longest = classes.orderBy(F.desc("norm"), F.col("ids")[0]).limit(LONGEST).select(F.col("ids").alias("key"), "v").toArrow()

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from answer(pa.Table.from_batches([batch]), longest).to_batches()

        answers = answers.unionByName(sound.where("asks").select(F.col("id").alias("key"), "v").mapInArrow(compare, ANSWERS))

    def best_of(answers: DataFrame) -> DataFrame:
        # Tables find the same vector again and again.
        once = answers.groupBy("query_id", F.col("ids")[0].alias("lowest")).agg(F.first("ids").alias("ids"), F.max("score").alias("score"))
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), row)
        return (
            once.select("query_id", F.explode("ids").alias(row), "score")
            .where(F.col("query_id") != F.col(row))
            .withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("query_id", "rank", row, "score")
        )

    found = scratch.store(best_of(answers), "found")
    full = found.where(F.col("rank") == k).select(F.col("query_id").alias("key"))
    short = scratch.store(sound.where("asks").select(F.col("id").alias("key"), "v").join(full, "key", "left_anti"), "short")
    if short.isEmpty():
        return found
    count = max(1, -(-classes.count() // block_rows))
    everything = classes.select(F.col("ids").alias("key"), "v", F.pmod(F.xxhash64(F.col("ids")[0]), F.lit(count)).alias("block"))
    asking = short.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))))
    exact = asking.groupBy("block").cogroup(everything.groupBy("block")).applyInArrow(answer, ANSWERS)
    return found.join(full.withColumnRenamed("key", "query_id"), "query_id", "left_semi").select(found.columns).unionByName(best_of(exact))
