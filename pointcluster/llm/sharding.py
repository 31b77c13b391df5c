"""Shards that all have the mixture of the whole: proportional stratified interleaving.

Rows are shuffled with a seed within their source; the row at place ``r`` of
``n`` gets the fraction ``(r + 0.5) / n``. Sorted by that fraction the sources
interleave in proportion, and cutting the order into equal stretches gives every
stretch its share of each source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointcluster.llm.tables import Scratch, numbered


def interleaved_shards(rows: DataFrame, source: str, key: str, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (from 0 without gaps) to ``rows``.

    Shard sizes differ by one row at most, and each source's rows are spread
    evenly. A null source is a source of its own; rows with equal keys, and
    equal rows, are placed one by one. Give only the columns that the result
    needs, since every row is sorted twice. No source is ever gathered in one
    task: ranks come from global positions. Columns named ``shard`` or ``slot``
    are replaced.
    """
    scratch = Scratch(rows.sparkSession, "shards")
    rows = rows.drop("shard", "slot").withColumn("_dice", F.xxhash64(key, F.lit(seed)))
    dealt = scratch.keep(numbered(scratch, rows, [source, "_dice", key], "_place"))
    sources = dealt.groupBy(source).agg(F.min("_place").alias("_from"), F.count("*").alias("_rows"))
    mixed = dealt.alias("d").join(sources.alias("s"), F.col(f"d.{source}").eqNullSafe(F.col(f"s.{source}")))
    share = (F.col("_place") - F.col("_from") + 0.5) / F.col("_rows")
    ordered = numbered(
        scratch, mixed.select("d.*", share.alias("_share")), ["_share", "_dice", "_place"], "_slot"
    )
    total = dealt.count()
    shard = F.expr(f"_slot * {shards} div {max(1, total)}")
    start = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return (
        ordered.withColumn("shard", shard.cast("int"))
        .withColumn("slot", F.col("_slot") - start)
        .drop("_dice", "_place", "_share", "_slot")
    )
