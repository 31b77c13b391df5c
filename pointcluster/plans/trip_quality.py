"""Cleaning and checking the typed trip records before clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointcluster.functions.geometry import grid_cell
from pointcluster.operators.prepare import (
    CITY_BOX,
    InvalidRowsError,
    distinct_rows,
    drop_zero_coordinates,
    filter_bbox,
    pickup_points,
    project_coordinates,
    validate_points,
)
from pointcluster.operators.quality import (
    dedupe_exact,
    late_arrivals,
    merge_latest,
    quality_report,
    sample_by_key,
)
from pointcluster.plans.common import trips
from pointcluster.plans.sql import VALID_PICKUP
from pointcluster.session import work_dir
from pointcluster.sources.csv import CRLF, read_csv, write_points


def validate_trips(trips_df: DataFrame, mode: str = "quarantine", quarantine_path: str | None = None) -> DataFrame:
    """Mark every distinct trip row valid or invalid with a reason.

    ``mode='strict'`` fails on the first invalid row; ``'quarantine'`` writes
    the invalid rows with their reason to ``quarantine_path`` and returns all
    rows marked.
    """
    rows = distinct_rows(trips_df, ["trip_id", "received_at"])
    marked = validate_points(rows)
    if mode == "strict":
        bad = marked.filter(~F.col("valid")).select("trip_id", "reason").limit(1).collect()
        if bad:
            raise InvalidRowsError(f"trip {bad[0]['trip_id']}: {bad[0]['reason']} pickup coordinates")
    elif mode == "quarantine":
        if quarantine_path:
            marked.filter(~F.col("valid")).write.mode("overwrite").parquet(quarantine_path)
    else:
        raise ValueError("mode must be 'strict' or 'quarantine'")
    return marked.select("trip_id", "received_at", "valid", "reason")


def validate_trip_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct trip row marked valid/invalid; invalid rows quarantined."""
    return validate_trips(trips(spark, data_dir), "quarantine", work_dir(spark, "quarantine"))


VALIDATE_TRIP_POINTS_SQL = """
SELECT trip_id, received_at, reason IS NULL AS valid, reason FROM (
  SELECT DISTINCT trip_id, received_at,
    CASE WHEN pickup_longitude IS NULL OR pickup_latitude IS NULL THEN 'null'
         WHEN NOT isfinite(pickup_longitude) OR NOT isfinite(pickup_latitude) THEN 'not_finite'
         WHEN pickup_longitude = 0 OR pickup_latitude = 0 THEN 'zero' END AS reason
  FROM taxi_trips)
"""


def export_points_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid pickups as headerless ``x,y`` CRLF lines and read them back."""
    out = work_dir(spark, "points")
    write_points(pickup_points(trips(spark, data_dir)), out)
    return read_csv(spark, out, "x DOUBLE, y DOUBLE", line_sep=CRLF)


EXPORT_POINTS_CSV_SQL = f"SELECT pickup_longitude AS x, pickup_latitude AS y FROM taxi_trips WHERE {VALID_PICKUP}"


def project_trip_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """``trip_id, features=[lon, lat]`` per row (null when a coordinate is null)."""
    return project_coordinates(trips(spark, data_dir))


PROJECT_TRIP_COORDINATES_SQL = """
SELECT trip_id, CASE WHEN pickup_longitude IS NULL OR pickup_latitude IS NULL THEN NULL
                     ELSE [pickup_longitude, pickup_latitude] END AS features
FROM taxi_trips
"""


def drop_zero_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose pickup coordinates are both present and non-zero."""
    kept = drop_zero_coordinates(trips(spark, data_dir))
    return kept.select("trip_id", "received_at", F.col("pickup_longitude").alias("x"), F.col("pickup_latitude").alias("y"))


DROP_ZERO_PICKUPS_SQL = """
SELECT trip_id, received_at, pickup_longitude AS x, pickup_latitude AS y FROM taxi_trips
WHERE pickup_longitude IS NOT NULL AND pickup_latitude IS NOT NULL
  AND pickup_longitude <> 0 AND pickup_latitude <> 0
"""


def filter_pickup_bbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid pickups inside the city box, edges included."""
    return filter_bbox(pickup_points(trips(spark, data_dir), ["received_at"])).select("trip_id", "received_at", "x", "y")


FILTER_PICKUP_BBOX_SQL = f"""
SELECT trip_id, received_at, pickup_longitude AS x, pickup_latitude AS y FROM taxi_trips
WHERE {VALID_PICKUP} AND pickup_longitude BETWEEN -74.10 AND -73.80 AND pickup_latitude BETWEEN 40.50 AND 41.0
"""


def density_grid(points: DataFrame, cell: float = 0.05, box=CITY_BOX) -> DataFrame:
    """Points per grid cell inside ``box``; cells are counted from the box corner."""
    inside = filter_bbox(points, box=box)
    return inside.groupBy(
        grid_cell(F.col("x"), box[0][0], cell).alias("ix"),
        grid_cell(F.col("y"), box[1][0], cell).alias("iy"),
    ).agg(F.count(F.lit(1)).alias("n"))


def pickup_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid pickups per 0.05-degree cell of the city box."""
    return density_grid(pickup_points(trips(spark, data_dir)))


PICKUP_DENSITY_GRID_SQL = f"""
SELECT CAST(floor((pickup_longitude + 74.10) / 0.05) AS INTEGER) AS ix,
       CAST(floor((pickup_latitude - 40.50) / 0.05) AS INTEGER) AS iy, count(*) AS n
FROM taxi_trips
WHERE {VALID_PICKUP} AND pickup_longitude BETWEEN -74.10 AND -73.80 AND pickup_latitude BETWEEN 40.50 AND 41.0
GROUP BY ALL
"""


def dedupe_trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trip rows, written as a table and read back (a rerun gives the same table)."""
    out = work_dir(spark, "trips_dedup")
    src = trips(spark, data_dir)
    dedupe_exact(src).write.mode("overwrite").parquet(out)
    return spark.read.schema(src.schema).parquet(out)


DEDUPE_TRIP_RECORDS_SQL = "SELECT DISTINCT * FROM taxi_trips"


def latest_trip_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the trips into a table keyed by trip_id, keeping the latest received version."""
    return merge_latest(spark, work_dir(spark, "trips_latest"), trips(spark, data_dir))


LATEST_TRIP_VERSIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY received_at DESC) AS rn FROM taxi_trips)
WHERE rn = 1
"""


def trip_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per data-quality issue of the trip table."""
    return quality_report(trips(spark, data_dir))


TRIP_QUALITY_REPORT_SQL = """
WITH t AS (SELECT * FROM taxi_trips),
c AS (
  SELECT count(*) AS all_rows,
    count(*) FILTER (WHERE pickup_longitude IS NULL OR pickup_latitude IS NULL) AS null_pickup,
    count(*) FILTER (WHERE NOT isfinite(pickup_longitude) OR NOT isfinite(pickup_latitude)) AS not_finite_pickup,
    count(*) FILTER (WHERE pickup_longitude = 0 OR pickup_latitude = 0) AS zero_pickup,
    count(*) FILTER (WHERE pickup_longitude IS NOT NULL AND pickup_latitude IS NOT NULL
      AND isfinite(pickup_longitude) AND isfinite(pickup_latitude)
      AND pickup_longitude <> 0 AND pickup_latitude <> 0
      AND NOT (pickup_longitude BETWEEN -74.10 AND -73.80 AND pickup_latitude BETWEEN 40.50 AND 41.0)) AS outside_box,
    count(*) FILTER (WHERE dropoff_ts < pickup_ts) AS dropoff_before_pickup,
    count(*) FILTER (WHERE received_at > coalesce(dropoff_ts, pickup_ts) + INTERVAL 1 HOUR) AS late
  FROM t),
d AS (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM t)),
m AS (SELECT trip_id, min(received_at) AS first FROM t GROUP BY trip_id),
k AS (SELECT count(*) AS n FROM t JOIN m USING (trip_id) WHERE received_at > first)
SELECT * FROM (VALUES
  ('all', (SELECT all_rows FROM c)),
  ('repeated', (SELECT all_rows FROM c) - (SELECT n FROM d)),
  ('corrected', (SELECT n FROM k)),
  ('null_pickup', (SELECT null_pickup FROM c)),
  ('not_finite_pickup', (SELECT not_finite_pickup FROM c)),
  ('zero_pickup', (SELECT zero_pickup FROM c)),
  ('outside_box', (SELECT outside_box FROM c)),
  ('dropoff_before_pickup', (SELECT dropoff_before_pickup FROM c)),
  ('late', (SELECT late FROM c))) AS v(issue, rows)
"""


def late_trip_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trip rows received more than an hour after the trip ended."""
    rows = distinct_rows(trips(spark, data_dir), ["trip_id", "received_at"])
    return late_arrivals(rows, 1)


LATE_TRIP_ARRIVALS_SQL = """
SELECT DISTINCT trip_id, received_at,
  CAST(floor(epoch_us(received_at - coalesce(dropoff_ts, pickup_ts)) / 1000000) AS BIGINT) AS lateness_seconds
FROM taxi_trips WHERE received_at > coalesce(dropoff_ts, pickup_ts) + INTERVAL 1 HOUR
"""


def sample_trips_by_zone(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible 1% sample of distinct trips, taken independently per trip,
    so every pickup zone keeps about 1% of its trips. A trip's zone is that
    of its first delivery. The hash filter runs before the shuffle, so only
    the sampled rows are de-duplicated."""
    t = trips(spark, data_dir).select("trip_id", "pickup_zone", "received_at")
    kept = sample_by_key(t, "trip_id", fraction, seed)
    return kept.groupBy("trip_id").agg(F.min_by("pickup_zone", "received_at").alias("pickup_zone"))
