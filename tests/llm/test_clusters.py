"""Clusters against plain Lloyd rounds on whole numbers."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from claimsieve.llm.clusters import cluster_vectors

SCHEMA = "vec_id long, embedding array<double>, cluster string, distance string"


def plain(ids: list[int], numbers: np.ndarray, clusters: int, rounds: int):
    order = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"1:{ids[i]}".encode()).hexdigest())
    centres = numbers[order[:clusters]].copy()
    nearest = lambda: np.square(numbers[:, None] - centres[None]).sum(2)
    for _ in range(rounds):
        own = nearest().argmin(1)
        for c in set(own.tolist()):
            centres[c] = numbers[own == c].sum(0) // (own == c).sum()
    return nearest().argmin(1), nearest().min(1), centres


@pytest.mark.parametrize("blocks", [1, 3])
def test_clusters_equal_plain_rounds(spark, blocks):
    r = np.random.default_rng(5)
    vectors = r.normal(size=(300, 8))
    vectors[50:120] = vectors[50]
    rows = [(i, v.tolist(), "kept", "kept") for i, v in enumerate(vectors)]
    odd = [[None] * 8, [float("nan")] * 8, [float("-inf")] + [0.0] * 7, [0.0] * 7, [], None]
    table = spark.createDataFrame(rows + [(900 + i, v, "", "") for i, v in enumerate(odd)], SCHEMA).repartition(4)
    found = cluster_vectors(table, clusters=7, rounds=2, dimensions=8, blocks=blocks).toPandas().sort_values("vec_id")
    own, distance, centres = plain(list(range(300)), np.floor(64 * vectors).astype(np.int64), 7, 2)
    assert found.vec_id.to_list() == list(range(300))
    assert (found.cluster.to_numpy() == own).all() and (found.distance.to_numpy() == distance).all()
    assert set(found.inertia) == {distance.sum()}
    for row in found.itertuples():
        assert row.cluster_inertia == distance[own == row.cluster].sum()
        assert row.centroid_sha256 == hashlib.sha256(",".join(map(str, centres[row.cluster])).encode()).hexdigest()


def test_few_repeated_and_no_vectors(spark):
    two = [(1, [0.0, 1.0], "", ""), (1, [0.0, 1.0], "", ""), (None, [5.0, 1.0], "", "")]
    found = cluster_vectors(spark.createDataFrame(two, SCHEMA), clusters=16, dimensions=2, blocks=2).collect()
    assert [(r.vec_id, r.cluster, r.distance) for r in sorted(found, key=str)] == [(1, 0, 0), (1, 0, 0), (None, 2, 0)]
    assert cluster_vectors(spark.createDataFrame([], SCHEMA), dimensions=2).count() == 0
