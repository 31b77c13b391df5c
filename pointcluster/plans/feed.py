"""Raw trip feed in: fields, typed trips, clean pickup points and a quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointcluster.functions.text import split_fields
from pointcluster.operators.feed import FEED_FIELDS, feed_body, parse_feed, pickup_lines
from pointcluster.plans.common import table
from pointcluster.session import path_exists, work_dir
from pointcluster.sources.csv import read_text_lines, write_points

TRIP_COLUMNS = [name for _, name, _ in FEED_FIELDS]


def feed_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw feed text files as ``file_name, line_no, line``: the same shape as
    the line table, so every feed job runs on files directly."""
    if not path_exists(spark, path):
        raise FileNotFoundError(path)
    return read_text_lines(spark, path)


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{data_dir.rstrip('/')}/trip_lines.parquet"
    if not path_exists(spark, path):
        raise FileNotFoundError(path)
    return table(spark, data_dir, "trip_lines")


def read_trip_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-header feed line split into its positional string fields."""
    body = feed_body(feed_lines(spark, data_dir))
    return body.select("file_name", "line_no", split_fields(F.col("line")).alias("fields"))


READ_TRIP_FIELDS_SQL = """
WITH l AS (SELECT DISTINCT file_name, line_no, line FROM trip_lines WHERE line_no > 1),
s AS (SELECT file_name, line_no, regexp_replace(regexp_replace(line, '\\r$', ''), ',+$', '') AS body FROM l)
SELECT file_name, line_no, CASE WHEN body = '' THEN []::VARCHAR[] ELSE string_split(body, ',') END AS fields FROM s
"""


def ingest_feed(lines: DataFrame, output_dir: str) -> DataFrame:
    """Parse feed lines into typed trips, keeping rejected lines with a reason.

    Accepted and rejected lines are appended to ``output_dir`` in one job,
    partitioned by ``status`` ('trip' or 'rejected'), so a run commits whole
    or not at all. Lines already present are skipped, so a file delivered again
    adds nothing, and one that arrives in parts is ingested whole. Returns the typed trips.
    """
    spark = lines.sparkSession
    if path_exists(spark, output_dir):
        known = spark.read.parquet(output_dir).select("file_name", "line_no")
        lines = lines.join(known, ["file_name", "line_no"], "left_anti")
    parsed = parse_feed(lines).withColumn(
        "status", F.when(F.col("reject_reason").isNull(), F.lit("trip")).otherwise(F.lit("rejected"))
    )
    parsed.write.mode("append").partitionBy("status").parquet(output_dir)
    return read_ingested(spark, output_dir)


def read_ingested(spark: SparkSession, output_dir: str) -> DataFrame:
    """The typed trips of an ingestion folder."""
    return spark.read.parquet(output_dir).filter(F.col("status") == "trip").select("file_name", "line_no", *TRIP_COLUMNS)


def read_rejected(spark: SparkSession, output_dir: str) -> DataFrame:
    """Rejected feed lines of an ingestion folder, with their reason."""
    return (
        spark.read.parquet(output_dir)
        .filter(F.col("status") == "rejected")
        .select("file_name", "line_no", F.col("reject_reason").alias("reason"), "line")
    )


def parse_trip_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trip records from the feed, with a declared positional schema."""
    return ingest_feed(feed_lines(spark, data_dir), work_dir(spark, "feed"))


def prepare_points_from_feed(lines: DataFrame, points_path: str, quarantine_path: str) -> DataFrame:
    """Clean pickup points from feed lines; rejected lines go to the quarantine
    with their reason and kept points to a headerless ``x,y`` CRLF file."""
    marked = pickup_lines(lines).cache()
    marked.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line").write.mode(
        "overwrite"
    ).parquet(quarantine_path)
    kept = marked.filter(F.col("reason").isNull()).select("file_name", "line_no", "x", "y")
    write_points(kept.sortWithinPartitions("file_name", "line_no"), points_path)
    return kept


def prepare_pickup_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines to clean pickup points (headers skipped, zero and junk coordinates rejected)."""
    root = work_dir(spark, "prepare")
    return prepare_points_from_feed(feed_lines(spark, data_dir), f"{root}/points", f"{root}/quarantine")


def quarantine_bad_trip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines that cannot yield a pickup point, with the first reason that applies."""
    root = work_dir(spark, "prepare")
    prepare_points_from_feed(feed_lines(spark, data_dir), f"{root}/points", f"{root}/quarantine")
    return spark.read.parquet(f"{root}/quarantine").select("file_name", "line_no", "reason", "line")
