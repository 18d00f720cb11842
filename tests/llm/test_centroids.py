"""Centroid clustering against plain whole-number arithmetic."""

import hashlib
import math

import numpy as np
import pytest

from tripflow.llm import centroids

KIND = "vec_id long, embedding array<double>, cluster int"


def _plain(rows, clusters, rounds, dimensions):
    kept = [(i, [max(-2**27, min(2**27, math.floor(64 * x))) for x in v]) for i, v, _ in rows
            if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"1:{r[0]}".encode()).hexdigest() if r[0] is not None else "", r[1]))
    centres = [v for _, v in first[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centres))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        for k, members in groups.items():
            centres[k] = [sum(x) // len(members) for x in zip(*members)]
    found = [(i, *nearest(v)) for i, v in kept]
    total = {k: sum(d for _, d, c in found if c == k) for k in range(len(centres))}
    return sorted(((i, k, d, total[k], sum(total.values()), hashlib.sha256(",".join(map(str, centres[k])).encode()).hexdigest())
                   for i, d, k in found), key=str)


@pytest.mark.parametrize("dimensions", [4, 5])
def test_clusters_are_exact(spark, dimensions):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(0, 0.3, dimensions).round(2).tolist(), 0) for i in range(200)]
    odd = [[None] * dimensions, [float("nan")] * dimensions, [float("inf")] * dimensions, [1.0], None, [1e300] * dimensions, [-1e9] * dimensions]
    rows += [(1000 + k, v, 0) for k, v in enumerate(odd)] + [(3, rows[3][1], 0), (None, rows[4][1], 0)]
    vectors = spark.createDataFrame(rows, KIND).repartition(5)
    found = centroids.cluster_vectors(vectors, clusters=6, dimensions=dimensions)
    assert sorted((tuple(r) for r in found.collect()), key=str) == _plain(rows, 6, 3, dimensions)


def test_few_or_no_vectors(spark):
    two = spark.createDataFrame([(1, [0.0, 0.0], 0), (2, [1.0, 1.0], 0)], KIND)
    assert {r.distance for r in centroids.cluster_vectors(two, dimensions=2).collect()} == {0}
    assert centroids.cluster_vectors(two.limit(0), dimensions=2).count() == 0
