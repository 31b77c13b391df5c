"""Keyed upserts into Parquet tables.

An upsert replaces the rows of ``target`` whose key appears in ``updates``
and adds the new ones. With a partition column, only the partitions the
updates touch are read and rewritten (partition pruning on read, dynamic
partition overwrite on write), so the cost follows the update, not the
table. Merged rows are first written to the session's shared work folder,
as they come from the files being replaced. Replaying the same updates leaves the table as it was.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointcluster.session import path_exists, staged


def upsert_by_key(
    spark: SparkSession,
    target: str,
    updates: DataFrame,
    keys: Sequence[str],
    partition_col: str | None = None,
) -> None:
    """Replace-or-insert ``updates`` into ``target`` by ``keys`` (one row per key)."""
    keys = list(keys)
    rows = nullcontext(updates)
    if path_exists(spark, target):
        current = spark.read.schema(updates.schema).parquet(target).select(*updates.columns)
        if partition_col is not None:
            touched = [r[0] for r in updates.select(partition_col).distinct().collect()]
            current = current.filter(F.col(partition_col).isin(touched))
        rows = staged(current.join(updates.select(*keys), keys, "left_anti").unionByName(updates), "upsert")
    with rows as merged:
        writer = merged.write.mode("overwrite")
        if partition_col is not None:
            writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(partition_col)
        writer.parquet(target)


def read_table(spark: SparkSession, target: str, columns: Sequence[str] | None = None) -> DataFrame:
    df = spark.read.parquet(target)
    return df.select(*columns) if columns else df
