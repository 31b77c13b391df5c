"""Data-quality operators for the trip feed: duplicates, corrections, lateness.

Repeated deliveries and corrections are resolved with aggregates keyed by the
record identity. Spark aggregates partially before the shuffle, so even a
record delivered millions of times collapses map-side instead of landing in
one task.
"""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pointcluster.functions.geometry import in_box
from pointcluster.functions.seeds import seed_fraction, seed_key
from pointcluster.functions.validity import is_finite, is_valid_pair
from pointcluster.session import path_exists, staged


def dedupe_exact(df: DataFrame) -> DataFrame:
    """One row per distinct row (nulls equal nulls); corrections stay separate rows."""
    return df.distinct()


def latest_versions(df: DataFrame, key: str = "trip_id", order: str = "received_at") -> DataFrame:
    """For each ``key`` the row with the greatest ``order`` (ties are identical copies).

    ``max_by`` over a struct of all columns is an algebraic aggregate, so the
    result does not depend on order or batching, and merging rows again
    changes nothing.
    """
    cols = [c for c in df.columns if c != key]
    latest = df.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(order)).alias("_row"))
    return latest.select(key, *[F.col(f"_row.{c}").alias(c) for c in cols]).select(*df.columns)


def merge_latest(
    spark: SparkSession,
    target: str,
    batch: DataFrame,
    key: str = "trip_id",
    order: str = "received_at",
    buckets: int = 64,
) -> DataFrame:
    """Upsert ``batch`` into the Parquet table at ``target`` by ``key``: a row is
    replaced only by one with a later ``order``; replaying a batch changes nothing.

    The table is partitioned into ``buckets`` hash buckets of ``key``. A merge
    reads and rewrites only the buckets the batch touches (partition pruning
    on read, dynamic partition overwrite on write), so a small batch costs a
    small part of the table. Merged buckets are first written to the shared
    work folder, as they come from the files being replaced; a new table is
    written at once. Returns the table (without the bucket column).
    """
    bucket_col = f"{key}_bucket"
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")
    incoming = latest_versions(batch, key, order).withColumn(bucket_col, bucket)
    if path_exists(spark, target):
        touched = [r[0] for r in incoming.select(bucket_col).distinct().collect()]
        current = (
            spark.read.schema(incoming.schema)
            .parquet(target)
            .filter(F.col(bucket_col).isin(touched))
            .select(*incoming.columns)
        )
        rows = staged(latest_versions(current.unionByName(incoming), key, order), "merge")
    else:
        rows = nullcontext(incoming)
    with rows as merged:
        # one shuffle by bucket, with adaptive execution splitting oversized buckets
        # and packing small ones, so each bucket lands in few files
        (
            merged.hint("rebalance", bucket_col)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(bucket_col)
            .parquet(target)
        )
    return read_merged(spark, target, batch.columns, bucket_col)


def read_merged(spark: SparkSession, target: str, columns, bucket_col: str) -> DataFrame:
    return spark.read.parquet(target).drop(bucket_col).select(*columns)


def late_arrivals(trips: DataFrame, max_delay_hours: int = 1) -> DataFrame:
    """Rows received more than ``max_delay_hours`` after the trip ended (dropoff,
    or pickup when dropoff is missing), with the whole seconds of lateness."""
    end = F.coalesce(F.col("dropoff_ts"), F.col("pickup_ts"))
    late = F.col("received_at") > end + F.expr(f"INTERVAL {int(max_delay_hours)} HOURS")
    secs = F.timestamp_diff("SECOND", end, F.col("received_at"))
    return trips.filter(late).select("trip_id", "received_at", secs.cast("bigint").alias("lateness_seconds"))


def quality_report(trips: DataFrame, box=((-74.10, -73.80), (40.50, 41.0))) -> DataFrame:
    """Rows per data-quality issue (a row may count under several issues).

    Row-level flags are summed in one pass; ``repeated`` (extra copies of rows
    that agree in every column) and ``corrected`` (rows later than their trip's
    first arrival) come from one aggregate over distinct rows.
    """
    spark = trips.sparkSession
    x, y = F.col("pickup_longitude"), F.col("pickup_latitude")

    def flag(c: Column) -> Column:
        return F.sum(F.when(c, 1).otherwise(0)).cast("bigint")

    valid = is_valid_pair(x, y)
    end = F.coalesce(F.col("dropoff_ts"), F.col("pickup_ts"))
    flags = trips.agg(
        F.count(F.lit(1)).alias("all"),
        flag(x.isNull() | y.isNull()).alias("null_pickup"),
        flag(F.coalesce(~is_finite(x), F.lit(False)) | F.coalesce(~is_finite(y), F.lit(False))).alias("not_finite_pickup"),
        flag(F.coalesce(x == 0.0, F.lit(False)) | F.coalesce(y == 0.0, F.lit(False))).alias("zero_pickup"),
        flag(valid & ~in_box(x, y, box[0], box[1])).alias("outside_box"),
        flag(F.coalesce(F.col("dropoff_ts") < F.col("pickup_ts"), F.lit(False))).alias("dropoff_before_pickup"),
        flag(F.coalesce(F.col("received_at") > end + F.expr("INTERVAL 1 HOURS"), F.lit(False))).alias("late"),
    ).collect()[0].asDict()
    copies = trips.groupBy(*trips.columns).agg(F.count(F.lit(1)).alias("c"))
    arrivals = copies.groupBy("trip_id", "received_at").agg(F.sum("c").alias("c"), F.count(F.lit(1)).alias("versions"))
    arrived = F.col("trip_id").isNotNull() & F.col("received_at").isNotNull()
    per_trip = arrivals.groupBy("trip_id").agg(
        F.sum(F.when(arrived, F.col("c"))).alias("rows"),
        F.min_by(F.when(arrived, F.col("c")), "received_at").alias("first_rows"),
        F.sum(F.col("c") - F.col("versions")).alias("repeated"),
    )
    corrected, repeated = per_trip.agg(
        F.coalesce(F.sum(F.col("rows") - F.col("first_rows")), F.lit(0)),
        F.coalesce(F.sum("repeated"), F.lit(0)),
    ).first()
    counts = [
        ("all", flags["all"]),
        ("repeated", int(repeated)),
        ("corrected", int(corrected)),
        ("null_pickup", flags["null_pickup"] or 0),
        ("not_finite_pickup", flags["not_finite_pickup"] or 0),
        ("zero_pickup", flags["zero_pickup"] or 0),
        ("outside_box", flags["outside_box"] or 0),
        ("dropoff_before_pickup", flags["dropoff_before_pickup"] or 0),
        ("late", flags["late"] or 0),
    ]
    return spark.createDataFrame([(k, int(v)) for k, v in counts], "issue STRING, rows BIGINT")


def sample_by_key(df: DataFrame, key: str, fraction: float, seed: int | str = 42) -> DataFrame:
    """Keep rows whose key hashes below ``fraction``: every key is chosen
    independently with that probability, the same way on any layout."""
    return df.filter(seed_fraction(seed_key(seed, F.col(key))) < F.lit(float(fraction)))

