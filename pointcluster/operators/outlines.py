"""Convex outlines of point sets: what a map needs to show a cluster of any size.

The outline of two sets together is the outline of their corners, so every task
sends on only the corners of its own points, and those meet in two steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Groups in which the tasks' corners meet before they all come together.
MEETING_GROUPS = 32


def convex_outlines(points: DataFrame, key: str = "cluster_id", groups: int = MEETING_GROUPS) -> DataFrame:
    """``key, vertex_no, x, y``: the corners of the smallest convex polygon around each key's points.

    Vertices are counted from 0, counterclockwise from the one with the least ``x`` (ties:
    least ``y``). Points along an edge are no corners: whether three points lie on a line is
    decided exactly. One distinct point has one vertex, points on a line have its two ends.
    ``x`` and ``y`` must be finite; ``key`` is an integer.
    """

    def turn(a: tuple, b: tuple, c: tuple) -> float:
        """Above 0 if a, b, c turn left, 0 if they lie on a line."""
        left, right = (b[0] - a[0]) * (c[1] - a[1]), (b[1] - a[1]) * (c[0] - a[0])
        if abs(left - right) > 1e-15 * (abs(left) + abs(right)):
            return left - right
        (ax, ay), (bx, by), (cx, cy) = (tuple(map(Fraction, p)) for p in (a, b, c))
        exact = (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)
        return (exact > 0) - (exact < 0)

    def chain(ordered: list[tuple]) -> list[tuple]:
        corners: list[tuple] = []
        for point in ordered:
            while len(corners) > 1 and turn(corners[-2], corners[-1], point) <= 0:
                corners.pop()
            corners.append(point)
        return corners[:-1]

    def outline(xy: np.ndarray) -> np.ndarray:
        if len(xy) > 64:
            # Most points lie well inside the outline of a few extreme ones.
            angles = np.arange(16) * np.pi / 8
            frame = outline(xy[np.unique((xy @ np.stack([np.cos(angles), np.sin(angles)])).argmax(axis=0))])
            inside = np.full(len(xy), len(frame) > 2)
            for a, b in zip(frame, np.roll(frame, -1, axis=0)):
                left, right = (b[0] - a[0]) * (xy[:, 1] - a[1]), (b[1] - a[1]) * (xy[:, 0] - a[0])
                inside &= left - right > 1e-15 * (np.abs(left) + np.abs(right))
            xy = xy[~inside]
        ordered = sorted(set(map(tuple, xy.tolist())))
        return np.array(ordered if len(ordered) < 3 else chain(ordered) + chain(ordered[::-1]))

    def corners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            keys = batch.column(0).to_numpy()
            xy = np.stack([batch.column(1).to_numpy(), batch.column(2).to_numpy()], axis=1)
            for own in np.unique(keys).tolist():
                more = xy[keys == own]
                held[own] = outline(np.concatenate([held[own], more]) if own in held else more)
        for own, found in held.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(found), own)).cast(kind), np.arange(len(found), dtype=np.int32), *(pa.array(c) for c in found.T.copy())],
                names=names,
            )

    names, kind = [key, "vertex_no", "x", "y"], pa.int32() if points.schema[key].dataType.typeName() == "integer" else pa.int64()
    schema = f"{key} {points.schema[key].dataType.simpleString()}, vertex_no int, x double, y double"
    met = points.select(key, "x", "y").mapInArrow(corners, schema).withColumn("_group", F.pmod(F.spark_partition_id(), F.lit(groups)))
    met = met.repartition(key, "_group").select(key, "x", "y").mapInArrow(corners, schema)
    return met.repartition(key).select(key, "x", "y").mapInArrow(corners, schema)
