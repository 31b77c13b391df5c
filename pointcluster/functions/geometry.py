"""Distance, nearest-centre and grid expressions.

Centres are passed as Python literals: a model has a handful of centres, and
inlining them lets Spark fuse the scan, the distance arithmetic and the
partial aggregate into one generated stage with no join and no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Center = Sequence[float]


def distance_to(coords: Sequence[Column], center: Sequence[Column | float]) -> Column:
    """Euclidean distance between a point and a centre, dimension by dimension."""
    if len(coords) != len(center):
        raise ValueError(f"dimension mismatch: {len(coords)} vs {len(center)}")
    sq = None
    for c, v in zip(coords, center):
        d = c - (v if isinstance(v, Column) else F.lit(float(v)))
        term = d * d
        sq = term if sq is None else sq + term
    return F.sqrt(sq)


def _candidates(coords, centers):
    out = []
    for cid, center in centers:
        out.append(
            F.struct(
                distance_to(coords, center).alias("distance"),
                F.lit(int(cid)).cast("int").alias("cluster_id"),
            )
        )
    return out


def nearest_center(
    coords: Sequence[Column], centers: Sequence[tuple[int, Center]]
) -> Column:
    """Struct ``(distance, cluster_id)`` of the nearest centre.

    ``centers`` is a list of ``(cluster_id, center)``. Ties on distance go to
    the lowest ``cluster_id`` because structs compare field by field.
    ``array_min`` (not ``least``) keeps a single centre legal.
    """
    if not centers:
        raise ValueError("a model needs at least one centre")
    return F.array_min(F.array(*_candidates(coords, centers)))


def nearest_two(
    coords: Sequence[Column], centers: Sequence[tuple[int, Center]]
) -> Column:
    """Array of the two nearest ``(distance, cluster_id)`` structs, nearest first.

    With one centre the array holds one element.
    """
    if not centers:
        raise ValueError("a model needs at least one centre")
    return F.slice(F.array_sort(F.array(*_candidates(coords, centers))), 1, 2)


def in_box(x: Column, y: Column, x_range=(-74.10, -73.80), y_range=(40.50, 41.0)) -> Column:
    """Inclusive bounding-box test; NaN fails every comparison except in Spark's
    ordering, so it is excluded explicitly."""
    return (
        ~F.isnan(x)
        & ~F.isnan(y)
        & (x >= F.lit(x_range[0]))
        & (x <= F.lit(x_range[1]))
        & (y >= F.lit(y_range[0]))
        & (y <= F.lit(y_range[1]))
    )


def grid_cell(c: Column, origin: float, cell: float) -> Column:
    """Integer cell index ``floor((c - origin) / cell)`` in double arithmetic."""
    return F.floor((c - F.lit(float(origin))) / F.lit(float(cell))).cast("int")
