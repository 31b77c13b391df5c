"""Scoring points against a model: nearest centre, distances and updated means.

The model's centres are inlined as literals (a model is small and its size is
checked when it is loaded), so assignment is a map-only projection: no join,
no shuffle, and it fuses with the scan and any following partial aggregate.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointcluster.functions.geometry import distance_to, nearest_center, nearest_two

Model = Sequence[tuple[int, Sequence[float]]]


def _coords(dims: Sequence[str]) -> list[Column]:
    return [F.col(d) for d in dims]


# Centre coordinates (centres x dimensions) above which a model is scored by
# the Arrow-batched NumPy kernel instead of inlined expressions.
INLINE_MODEL_COORDINATES = 64


def nearest_kernel(model: Model, dims: int):
    """Arrow-batched NumPy nearest-centre scorer for a large model.

    Returns a pandas UDF over a struct of the ``dims`` coordinates producing the
    struct ``(distance, cluster_id)``; ties go to the lowest ``cluster_id``
    (centres are scanned in id order and only a strictly smaller distance
    replaces the best so far). The model travels with the function, once per
    task; its size is bounded by the model-store limit.
    """
    ids = np.array([int(c) for c, _ in sorted(model)], dtype=np.int32)
    centers = np.array([list(v) for _, v in sorted(model)], dtype=float)

    @F.pandas_udf("struct<distance: double, cluster_id: int>")
    def nearest(point: pd.DataFrame) -> pd.DataFrame:
        x = point.to_numpy(dtype=float)
        best = np.zeros(len(x), dtype=np.int64)
        best_d = np.full(len(x), np.inf)
        for j in range(len(centers)):
            diff = x - centers[j]
            d = np.sqrt((diff * diff).sum(axis=1))
            better = d < best_d
            best[better] = j
            best_d[better] = d[better]
        return pd.DataFrame({"distance": best_d, "cluster_id": ids[best]})

    return nearest


def assign_nearest(
    points: DataFrame,
    model: Model,
    dims: Sequence[str] = ("x", "y"),
    cluster_col: str = "cluster_id",
    distance_col: str | None = "distance",
    engine: str = "auto",
) -> DataFrame:
    """Add the nearest centre's id (ties: lowest id) and, optionally, the distance to it.

    ``engine='codegen'`` inlines the centres in generated code (no join, no
    Python); ``'numpy'`` scores Arrow batches with NumPy; ``'auto'`` inlines
    models of up to ``INLINE_MODEL_COORDINATES`` centre coordinates.
    """
    if engine not in ("auto", "codegen", "numpy"):
        raise ValueError("engine must be 'auto', 'codegen' or 'numpy'")
    pairs = [(int(c), list(v)) for c, v in model]
    big = len(pairs) * len(dims) > INLINE_MODEL_COORDINATES
    if engine == "numpy" or (engine == "auto" and big):
        best = nearest_kernel(pairs, len(dims))(F.struct(*_coords(dims)))
    else:
        best = nearest_center(_coords(dims), pairs)
    out = points.withColumn("_best", best).withColumn(cluster_col, F.col("_best.cluster_id"))
    if distance_col:
        out = out.withColumn(distance_col, F.col("_best.distance"))
    return out.drop("_best")


def assign_rounds(points: DataFrame, dims: Sequence[str], rounds: Sequence[tuple[int, Sequence[Sequence[float]]]]) -> DataFrame:
    """Every point once for each of ``rounds`` (number and centres), with ``round`` and its ``cluster_id`` then.

    One scan serves all rounds. Ties go to the lowest number.
    """
    models = [(int(number), np.array(centers, dtype=float)) for number, centers in rounds]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.stack([batch.column(d).to_numpy() for d in dims], axis=1)
            for number, centers in models:
                best, least = np.zeros(len(x), dtype=np.int32), np.full(len(x), np.inf)
                for j, center in enumerate(centers):
                    d = np.sqrt(((x - center) ** 2).sum(axis=1))
                    closer = d < least
                    best[closer], least[closer] = j, d[closer]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(best), pa.array(np.full(len(x), number, dtype=np.int32))],
                    names=[*batch.schema.names, "cluster_id", "round"],
                )

    schema = points.withColumns({"cluster_id": F.lit(0), "round": F.lit(0)}).schema
    return points.mapInArrow(assign, schema)


def assign_two_nearest(points: DataFrame, model: Model, dims: Sequence[str] = ("x", "y")) -> DataFrame:
    """Add ``cluster_id``, ``a`` (distance to the nearest centre) and ``b`` (to the
    second nearest; null with a single centre)."""
    two = nearest_two(_coords(dims), [(int(c), list(v)) for c, v in model])
    return (
        points.withColumn("_two", two)
        .withColumn("cluster_id", F.col("_two")[0]["cluster_id"])
        .withColumn("a", F.col("_two")[0]["distance"])
        .withColumn("b", F.get(F.col("_two"), 1)["distance"])
        .drop("_two")
    )


def center_columns(model: Model, cluster_col: str = "cluster_id", prefix: str = "c", dims: int = 2) -> list[Column]:
    """Columns ``c0, c1, ...`` holding the centre of each row's cluster (null when unknown)."""
    mapping = {int(c): list(v) for c, v in model}
    cols = []
    for i in range(dims):
        expr = None
        for cid, center in mapping.items():
            cond = F.col(cluster_col) == F.lit(cid)
            expr = F.when(cond, F.lit(float(center[i]))) if expr is None else expr.when(cond, F.lit(float(center[i])))
        cols.append(expr.alias(f"{prefix}{i}"))
    return cols


def distance_to_center(model: Model, dims: Sequence[str] = ("x", "y"), cluster_col: str = "cluster_id") -> Column:
    """Distance from the point to the centre of its (already assigned) cluster."""
    centers = center_columns(model, cluster_col, "_c", len(dims))
    return distance_to(_coords(dims), centers)


def attach_centroids(members: DataFrame, centers: DataFrame, dims: int = 2, cluster_col: str = "cluster_id") -> DataFrame:
    """Pair every member with its cluster's centre (``cx, cy`` or ``c0..``) from a
    centres table ``cluster_id, c0..``. The table has one row per cluster, as
    small as the model it came from, and travels with the plan."""
    rows = centers.collect()
    model = [(r[cluster_col], [r[f"c{i}"] for i in range(dims)]) for r in rows]
    return members.select("*", *center_columns(model, cluster_col, "c", dims))
