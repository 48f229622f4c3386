"""Cluster vectors by Lloyd's rounds that are split by dimension.

Vectors are turned into whole numbers and cut into blocks of neighbouring
components, one Parquet column for each. In a round, the tasks of a block read
only its column and know only their slice of every centroid: they give each
vector's exact squared distances within the block. The distances are summed by
vector, which then takes the nearest centroid, and every block moves its own
slices to the new means. All arithmetic is on whole numbers, so the result does
not depend on how rows are dealt to tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.scratch import Scratch


def _distances(centres: np.ndarray):
    """Squared distances of a block's column to the slices of all centroids."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column(1).flatten().to_numpy().reshape(-1, centres.shape[1])
            sums = [pa.array(np.square(parts - centre).sum(1)) for centre in centres]
            yield pa.record_batch([batch.column(0), *sums], ["_number", *[f"to{c}" for c in range(len(centres))]])

    return measure


def _assign(kept: DataFrame, centres: list[np.ndarray]) -> DataFrame:
    """Each vector's number, nearest centroid (the first of equally near ones)
    and squared distance. `centres` has a matrix for each block."""
    names = [f"to{c}" for c in range(len(centres[0]))]
    schema = ", ".join(["_number long", *[f"{name} long" for name in names]])
    partial = None
    for block, slices in enumerate(centres):
        own = kept.select("_number", f"part{block}").mapInArrow(_distances(slices), schema)
        partial = own if partial is None else partial.unionAll(own)
    whole = partial.groupBy("_number").agg(F.array(*[F.sum(name) for name in names]).alias("to"))
    return whole.select("_number", (F.array_position("to", F.array_min("to")) - 1).cast("int").alias("cluster"), F.array_min("to").alias("distance"))


def _means(kept: DataFrame, assigned: DataFrame, centres: list[np.ndarray]) -> list[np.ndarray]:
    """The centroids moved to the means of their vectors, rounded down; those
    without vectors stay. One row for each block and centroid is collected."""
    sums = None
    widest = max(slices.shape[1] for slices in centres)
    for block in range(len(centres)):
        totals = F.array(*[F.sum(F.get(f"part{block}", F.lit(i))) for i in range(widest)])
        own = (
            kept.select("_number", f"part{block}").join(assigned.select("_number", "cluster"), "_number")
            .groupBy("cluster").agg(F.count("*").alias("size"), totals.alias("totals")).withColumn("block", F.lit(block))
        )
        sums = own if sums is None else sums.unionAll(own)
    moved = [slices.copy() for slices in centres]
    for row in sums.collect():
        slices = moved[row.block]
        slices[row.cluster] = [total // row.size for total in row.totals[: slices.shape[1]]]
    return moved


def cluster_vectors(
    vectors: DataFrame, clusters: int = 16, rounds: int = 3, dimensions: int = 64, scale: int = 64, blocks: int = 4, seed: int = 1,
    row: str = "vec_id", vector: str = "embedding",
) -> DataFrame:
    """Give every vector its cluster after `rounds` rounds.

    Components become whole numbers, floor(scale * x). Centroids start as the
    vectors whose `seed:id` has the smallest SHA-256. Returns the id, cluster,
    squared distance, its sum over the cluster and over all vectors, and the
    SHA-256 of the centroid's components.

    Vectors that are null, of other length than `dimensions`, or have a null or
    non-finite component take no part. Repeated rows are vectors of their own; a
    null id comes last in the choice of starts. With fewer vectors than clusters
    there are as many clusters as vectors, and none in an empty table.
    """
    scratch = Scratch(vectors.sparkSession, "clusters")
    numbers = F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("long"))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    edges = [dimensions * b // blocks for b in range(blocks + 1)]
    parts = [F.slice("_whole", a + 1, b - a).alias(f"part{i}") for i, (a, b) in enumerate(zip(edges, edges[1:]))]
    kept = vectors.select(F.col(row).alias("_id"), F.col(vector)).where((F.size(vector) == dimensions) & finite)
    kept = scratch.store(
        kept.select("_id", numbers.alias("_whole")).select("_id", F.monotonically_increasing_id().alias("_number"), *parts), "parts"
    )
    names = [f"part{i}" for i in range(blocks)]
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("_id").cast("string")), 256)
    starts = kept.orderBy(place.asc_nulls_last(), *names).limit(clusters).select(*names).collect()
    schema = f"{row} {vectors.schema[row].dataType.simpleString()}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not starts:
        return vectors.sparkSession.createDataFrame([], schema)
    centres = [np.array([start[name] for start in starts], np.int64) for name in names]
    for _ in range(rounds):
        assigned = scratch.store(_assign(kept, centres), "assigned")
        centres = _means(kept, assigned, centres)
        scratch.drop("assigned")
    assigned = scratch.store(_assign(kept, centres), "final")
    inertia = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digest = lambda centre: hashlib.sha256(",".join(map(str, centre)).encode()).hexdigest()
    report = [
        (cluster, inertia[cluster], sum(inertia.values()), digest(centre))
        for cluster, centre in enumerate(np.hstack(centres).tolist()) if cluster in inertia
    ]
    # A row for each cluster.
    about = F.broadcast(vectors.sparkSession.createDataFrame(report, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"))
    return (
        kept.select(F.col("_id").alias(row), "_number").join(assigned, "_number").join(about, "cluster")
        .select(row, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
    )
