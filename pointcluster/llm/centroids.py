"""Clusters of vectors around centroids, in whole numbers throughout.

Every vector keeps its dot product with every centroid. After a centroid has moved,
only the components in which it moved are multiplied again, and the change is added
to the product kept. Lengths and products are exact integers, so the nearest centroid
is the same in any order of the rows, and late in a run most components stand still.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointcluster.llm.tables import Scratch

#: A component ``x`` becomes ``floor(SCALE * x)``, and nothing beyond ``LARGEST``, so that 64-bit sums hold.
SCALE, LARGEST = 1024, 1 << 24


def whole_vectors(vectors: DataFrame, column: str, dims: int) -> DataFrame:
    """``vec_id, parts`` for all vectors of ``dims`` components, none of them null, NaN or infinite."""
    parts = F.transform(column, lambda x: x.cast("double"))
    usable = (F.size(parts) == dims) & F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform(parts, lambda x: F.floor(F.greatest(F.least(x * SCALE, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int"))
    return vectors.where(usable).select(F.col("vec_id").cast("long"), scaled.alias("parts"))


def first_centroids(vectors: DataFrame, k: int, seed: int) -> list[list[int]]:
    """The vectors whose ``seed:vec_id`` has the ``k`` smallest SHA-256 digests, in that order."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    return [row.parts for row in vectors.orderBy(F.asc_nulls_last(digest), "parts").limit(k).collect()]


def _moved(state: DataFrame, before: np.ndarray, centroids: np.ndarray) -> DataFrame:
    """``state`` with its ``dots`` moved on from the centroids ``before``, and each vector's nearest centroid."""
    change, lengths = centroids - before, (centroids**2).sum(axis=1)

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column("parts").flatten().to_numpy().reshape(batch.num_rows, -1).astype(np.int64)
            dots = batch.column("dots").flatten().to_numpy().reshape(batch.num_rows, -1).copy()
            for cluster, own in enumerate(change):
                at = np.flatnonzero(own)
                dots[:, cluster] += parts[:, at] @ own[at]
            apart = lengths - 2 * dots
            nearest = apart.argmin(axis=1)
            distance = (parts**2).sum(axis=1) + apart[np.arange(len(apart)), nearest]
            ends = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * len(change))
            columns = {"dots": pa.ListArray.from_arrays(ends, pa.array(dots.ravel())), "cluster": nearest.astype(np.int32), "distance": distance}
            yield pa.RecordBatch.from_pydict({"vec_id": batch.column("vec_id"), "parts": batch.column("parts")} | columns)

    schema = "vec_id long, parts array<int>, dots array<long>, cluster int, distance long"
    return state.select("vec_id", "parts", "dots").mapInArrow(move, schema)


def _means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid as the floor of its vectors' mean; one without vectors stays."""
    sums = [F.sum(F.get("parts", F.lit(i)).cast("long")).alias(f"s{i}") for i in range(centroids.shape[1])]
    moved = centroids.copy()
    for row in state.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), *sums).collect():
        moved[row.cluster] = [total // row.n for total in row[2:]]
    return moved


def centroid_clusters(
    vectors: DataFrame, column: str = "embedding", dims: int = 64, k: int = 8, rounds: int = 10, seed: int = 3
) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` for each usable vector.

    Vectors need exactly ``dims`` finite components; others are left out, and components
    count in units of 1 / 1024, up to 16,384. ``k`` vectors picked by a hash of ``seed`` and ``vec_id``
    are the first centroids (fewer, if there are fewer vectors). Each of ``rounds`` assigns
    every vector to the nearest centroid (ties: the lowest number) and moves centroids to the floor
    of their vectors' mean; then vectors are assigned once more. ``distance`` is squared;
    inertia sums it up, and stops at the largest 64-bit number. ``centroid_sha256`` is the digest of the
    final centroid's components. Repeated rows each count; other columns are ignored.
    """
    scratch = Scratch(vectors.sparkSession, "centroids")
    usable = whole_vectors(vectors, column, dims)
    centroids = np.array(first_centroids(usable, k, seed), dtype=np.int64).reshape(-1, dims)
    none = F.array_repeat(F.lit(0).cast("long"), len(centroids)).alias("dots")
    if not len(centroids):
        return _described(usable.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids)
    state = scratch.keep(_moved(usable.select("vec_id", "parts", none), np.zeros_like(centroids), centroids))
    for _ in range(rounds):
        moved = _means(state, centroids)
        if (moved == centroids).all():
            break
        last, state = state, scratch.keep(_moved(state, centroids, moved))
        scratch.drop(last)
        centroids = moved
    return _described(state.select("vec_id", "cluster", "distance"), centroids)


def _described(assigned: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add each cluster's and the total inertia, and the centroids' digests: one row for each cluster passes the driver."""
    largest = (1 << 63) - 1
    sums = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()
    total = min(int(sum(row.inertia for row in sums)), largest)
    digests = [hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest() for centroid in centroids]
    clusters = assigned.sparkSession.createDataFrame(
        [(row.cluster, min(int(row.inertia), largest), total, digests[row.cluster]) for row in sums],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return assigned.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
