"""Near-duplicate vectors: an exact metric range join on cells around pivots.

Unit vectors with a cosine of at least ``c`` lie within ``r = sqrt(2 - 2 * c)`` of
each other. Every vector belongs to its nearest pivot's cell. By the triangle
inequality a vector can only have partners in another cell if it is within ``r``
of the plane between both pivots and of the cell's reach, so it is copied there;
after that, cells are joined independently, in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointcluster.llm.graph import connected_components
from pointcluster.llm.tables import Scratch

#: Vectors for each pivot, the most pivots in all, and the vectors in one side of a block.
PER_PIVOT, MOST_PIVOTS, BLOCK = 2_000, 4_096, 1_500
_SLACK = 1e-9


def _units(vectors: DataFrame) -> DataFrame:
    """``vec_id, kind, unit``: unit vectors of all usable rows; only equal kinds (label and length) are compared."""

    def units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for vec_id, label, values in zip(*(batch.column(name).to_pylist() for name in ("vec_id", "label", "embedding"))):
                if vec_id is None or label is None or not values or None in values:
                    continue
                vector = np.array(values, dtype=np.float64)
                largest = np.abs(vector).max()
                if not np.isfinite(largest) or not largest:
                    continue
                vector /= largest
                rows.append((vec_id, f"{len(vector)}:{label}", (vector / np.sqrt(vector @ vector)).tobytes()))
            ids, kinds, raw = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_pydict(
                {"vec_id": pa.array(ids, pa.int64()), "kind": pa.array(kinds, pa.string()), "unit": pa.array(raw, pa.binary())}
            )

    chosen = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), "embedding")
    return chosen.mapInArrow(units, "vec_id long, kind string, unit binary")


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.float64).reshape(len(column), -1)


def _pivots(nodes: DataFrame) -> dict[str, np.ndarray]:
    """Pivots of each kind with enough vectors for two, picked by hash, in proportion to its size."""
    sizes = nodes.groupBy("kind").agg(F.count("*").alias("n"))
    per_pivot = max(PER_PIVOT, math.ceil(nodes.count() / MOST_PIVOTS))
    large = {row.kind: row.n // per_pivot for row in sizes.where(F.col("n") >= 2 * per_pivot).collect()}
    found = {}
    for kind, wanted in large.items():
        own = nodes.where(F.col("kind") == kind).orderBy(F.xxhash64("unit"), "vec_id").limit(wanted)
        found[kind] = np.stack([np.frombuffer(row.unit, dtype=np.float64) for row in own.select("unit").collect()])
    return found


def _distances(units: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * units @ pivots.T))


def _placed(nodes: DataFrame, pivots: dict[str, np.ndarray], radius: float, reach: dict | None) -> DataFrame:
    """Each vector with its home ``cell``; given each cell's ``reach``, also its copies in later cells."""
    shared = nodes.sparkSession.sparkContext.broadcast((pivots, reach))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivots, reach = shared.value
        for batch in batches:
            kinds = np.array(batch.column("kind").to_pylist(), dtype=object)
            for kind in set(kinds.tolist()):
                at = np.flatnonzero(kinds == kind)
                rows = batch.take(pa.array(at))
                near = np.zeros((len(at), 1))
                if kind in pivots:
                    near = _distances(_matrix(rows.column("unit")), pivots[kind])
                home = near.argmin(axis=1)
                own = near[np.arange(len(at)), home]
                row, cell = np.arange(len(at)), home
                if reach is not None and kind in pivots:
                    apart = np.maximum(_distances(pivots[kind], pivots[kind]), _SLACK)
                    close = (near**2 - own[:, None] ** 2) / (2 * apart[home]) <= radius + _SLACK
                    close &= near <= radius + _SLACK + np.array([reach.get((kind, c), -9.0) for c in range(near.shape[1])])
                    more, there = np.nonzero(close & (np.arange(near.shape[1]) > home[:, None]))
                    row, cell = np.concatenate([row, more]), np.concatenate([cell, there])
                picked = rows.take(pa.array(row))
                yield pa.RecordBatch.from_pydict(
                    {name: picked.column(name) for name in ("vec_id", "kind", "unit", "copies")}
                    | {"cell": pa.array(cell, pa.int32()), "home": pa.array(cell == home[row]), "away": pa.array(own[row])}
                )

    return nodes.select("vec_id", "kind", "unit", "copies").mapInArrow(
        place, "vec_id long, kind string, unit binary, copies long, cell int, home boolean, away double"
    )


def _forest(linked: np.ndarray) -> np.ndarray:
    """For each node of an adjacency matrix, the first node of its component."""
    root = np.arange(len(linked))
    left = linked.any(axis=1)
    while left.any():
        first = int(left.argmax())
        new = np.zeros(len(linked), dtype=bool)
        new[first] = True
        while new.any():
            root[new] = first
            left &= ~new
            new = linked[new].any(axis=0) & left
    return root


def near_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (``vec_id, embedding, label``).

    Vectors of equal, non-null labels are linked when their cosine, in double
    precision, is at least ``cosine``. ``n_links`` counts the other vectors linked
    directly, ``component_id`` is the least id reachable over links, and ``kept``
    marks the row that has it. Vectors that are null, empty or zero, or that hold
    null or non-finite values, link with nothing, as do vectors of different
    lengths. Equal vectors are compared once. Ids are taken to be unique; a row
    without one has no component and is kept. Other columns are ignored.
    """
    radius = math.sqrt(max(0.0, 2 - 2 * cosine))
    scratch = Scratch(vectors.sparkSession, "near-vectors")
    units = scratch.keep(_units(vectors))
    nodes = scratch.keep(units.groupBy("kind", "unit").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")))
    same = scratch.keep(
        units.join(nodes.withColumnRenamed("vec_id", "node"), ["kind", "unit"]).select("vec_id", "node", "copies")
    )
    pivots = _pivots(nodes)
    reach = _placed(nodes.where(F.col("kind").isin(*pivots)), pivots, radius, None).groupBy("kind", "cell").agg(F.max("away").alias("r"))
    placed = scratch.keep(_placed(nodes, pivots, radius, {(row.kind, row.cell): row.r for row in reach.collect()}))

    # A cell of several blocks is joined block against block.
    cells = placed.groupBy("kind", "cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = (
        placed.join(cells, ["kind", "cell"])
        .withColumn("block", block)
        .withColumn("other", other)
        .withColumns({"x": F.least("block", "other"), "y": F.greatest("block", "other")})
        .select("kind", "cell", "x", "y", "block", "vec_id", "unit", "copies", "home")
    )

    def join(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        units, copies = _matrix(group.column("unit")), group.column("copies").to_numpy()
        ids, home, block = (group.column(name).to_numpy() for name in ("vec_id", "home", "block"))
        linked = units @ units.T >= cosine
        linked &= home[:, None] | home
        np.fill_diagonal(linked, False)
        if group.column("x")[0] != group.column("y")[0]:
            linked &= block[:, None] != block
        times, root = linked @ copies.astype(np.float64), _forest(linked)
        own, joined = np.flatnonzero(times), np.flatnonzero(root != np.arange(len(root)))
        return pa.table(
            {
                "a": np.concatenate([ids[own], ids[joined]]),
                "b": np.concatenate([ids[own], ids[root[joined]]]),
                "n": np.concatenate([times[own], np.zeros(len(joined))]).astype(np.int64),
            }
        )

    found = scratch.keep(dealt.groupBy("kind", "cell", "x", "y").applyInArrow(join, "a long, b long, n long"))
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    parts = connected_components(
        scratch, found.select("a", "b").union(same.select("vec_id", "node"))
    )
    links = same.join(counts, "node", "left").select("vec_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    component = F.coalesce("component", "vec_id")
    return (
        vectors.select(F.col("vec_id").cast("long"))
        .join(links, "vec_id", "left")
        .join(parts.withColumnRenamed("id", "vec_id"), "vec_id", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            component.alias("component_id"),
            component.eqNullSafe(F.col("vec_id")).alias("kept"),
        )
    )
