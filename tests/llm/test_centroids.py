"""Centroid clusters against the plain algorithm in Python's integers."""

from __future__ import annotations

import hashlib
import math
import random

from pointcluster.llm.centroids import centroid_clusters

SCHEMA = "vec_id long, embedding array<float>, cluster string, distance double"


def _expected(vectors: list, k: int, rounds: int, dims: int) -> list:
    rows = [(i, [math.floor(1024 * x) for x in v]) for i, v in vectors if v and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted((r for r in rows if r[0] is not None), key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:k]]

    def assign() -> list:
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids)) for _, v in rows]

    for _ in range(rounds):
        nearest = [j for _, j in assign()]
        for j in range(len(centroids)):
            own = [v for (_, v), at in zip(rows, nearest) if at == j]
            centroids[j] = [sum(x) // len(own) for x in zip(*own)] if own else centroids[j]
    found = assign()
    inertia = [sum(d for d, at in found if at == j) for j in range(len(centroids))]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return [(i, j, d, inertia[j], sum(inertia), digests[j]) for (i, _), (d, j) in zip(rows, found)]


def test_clusters_equal_plain_python(spark):
    rng = random.Random(8)
    vectors = [(i, [rng.choice([-0.5, 0.25, 1.0]) + rng.random() / 9 for _ in range(6)]) for i in range(200)]
    # Ties, repeated vectors, and rows that can't be used.
    vectors += [(i, [0.0, 0.0, 1.0, -1.0, 0.5, 0.5]) for i in range(200, 240)]
    vectors += [vectors[0], (None, [1.0] * 6), (300, None), (301, []), (302, [1.0] * 5), (303, [1.0] * 7)]
    vectors += [(304, [float("nan")] * 6), (305, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (306, [float("inf")] * 6)]
    rows = spark.createDataFrame([(*row, "old", -1.0) for row in vectors], SCHEMA).repartition(4)
    single = [(i, v and [None if x is None else spark_float(x) for x in v]) for i, v in vectors]
    for rounds in (0, 1, 10):
        found = centroid_clusters(rows, dims=6, k=8, rounds=rounds).collect()
        assert sorted(map(tuple, found), key=str) == sorted(_expected(single, 8, rounds, 6), key=str)


def spark_float(x: float) -> float:
    """``x`` as a single-precision number, as the table holds it."""
    import numpy as np

    return float(np.float32(x))


def test_few_huge_and_no_vectors(spark):
    found = centroid_clusters(spark.createDataFrame([(1, [0.0, 3e38], "", 0.0), (2, [0.0, -3e38], "", 0.0)], SCHEMA), dims=2).collect()
    assert sorted((r.distance, r.inertia) for r in found) == [(0, 0), (0, 0)]
    assert centroid_clusters(spark.createDataFrame([], SCHEMA), dims=2).collect() == []
    assert centroid_clusters(spark.createDataFrame([(1, None, "", 0.0)], SCHEMA), dims=2).collect() == []
