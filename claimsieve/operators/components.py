"""Connected components of links, without a limit on their length.

Each round points every node's neighbours at the smallest node among them,
first the larger ones and then the smaller ones, until nothing changes. A chain
of n links needs a number of rounds that grows with log n, and the links never
get more than at the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.scratch import Scratch


def connected_components(links: DataFrame, name: str = "components") -> DataFrame:
    """From links `a`, `b` (any order, any type with an order) to one row per
    linked `node` with its `component`, the smallest node that it reaches.
    Links with a null end or from a node to itself are left out."""
    scratch = Scratch(links.sparkSession, name)
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before, step = scratch.store(ordered, "links"), None, 0
    while True:
        total = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if total == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component"))
            ).distinct()
        before, step = total, step + 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        first = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(first, "a").select(F.explode(F.array(
            F.struct(F.col("b").alias("a"), F.col("least").alias("b")), F.struct("a", F.col("least").alias("b"))
        )).alias("e")).select("e.*").where("a <> b").distinct()
        edges = scratch.store(small, f"round-{step}")
        scratch.drop("links" if step == 1 else f"round-{step - 1}")
