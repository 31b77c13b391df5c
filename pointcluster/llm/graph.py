"""Connected components of a graph of any size, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointcluster.llm.tables import Scratch


def _stars(edges: DataFrame) -> DataFrame:
    """One large-star step, then one small-star step, on edges ``a > b``."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    # Each node hands its least neighbour to the neighbours above it ...
    large = (
        edges.select(F.col("b").alias("n"), "a")
        .join(least.withColumnRenamed("a", "n"), "n")
        .select("a", F.col("m").alias("b"))
        .union(least.where("m < a").select("a", F.col("m").alias("b")))
        .distinct()
    )
    # ... then to those below it and to itself.
    lower = large.groupBy("a").agg(F.min("b").alias("m"))
    return (
        large.join(lower, "a")
        .select(F.explode(F.array(F.struct("b", "m"), F.struct(F.col("a").alias("b"), "m"))).alias("e"))
        .select(F.col("e.b").alias("a"), F.col("e.m").alias("b"))
        .where("a > b")
        .distinct()
    )


def connected_components(scratch: Scratch, links: DataFrame) -> DataFrame:
    """``id, component`` for every id in ``links`` (long columns ``a`` and ``b``).

    ``component`` is the least id reachable. Links may repeat, point either way
    or join an id to itself; null ends are ignored. A node's links are never
    gathered in one place: only their minimum is, summed up before the shuffle.
    """
    edges = scratch.keep(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    state = None
    while True:
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == state or not after[0]:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            )
        state, before = after, edges
        edges = scratch.keep(_stars(before))
        scratch.drop(before)
