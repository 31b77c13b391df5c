"""Labelled points: plot colours, plot grids and a nearest-letter classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointcluster.functions.geometry import distance_to
from pointcluster.functions.labels import CLUSTER_LETTERS
from pointcluster.functions.validity import is_finite
from pointcluster.operators.assign import assign_nearest
from pointcluster.operators.prepare import pickup_points
from pointcluster.operators.report import scatter_grid, with_color
from pointcluster.plans.common import table, trips
from pointcluster.plans.sql import VALID_PICKUP
from pointcluster.session import work_dir
from pointcluster.sources.models import save_models

# Labelled run whose letter centres label new pickups.
REFERENCE_RUN = 20260305001

COLOR_CASE = """CASE cluster_label WHEN 'A' THEN 'red' WHEN 'B' THEN 'blue' WHEN 'C' THEN 'yellow'
  WHEN 'D' THEN 'black' WHEN 'E' THEN 'navy' WHEN 'F' THEN 'plum' WHEN 'G' THEN 'pink' ELSE 'green' END"""


def color_labelled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled point with the plot colour of its exact label text."""
    return with_color(table(spark, data_dir, "labelled_points").select("run_id", "cluster_label", "x", "y"))


COLOR_LABELLED_POINTS_SQL = f"SELECT run_id, cluster_label, x, y, {COLOR_CASE} AS color FROM labelled_points"


def plot_cluster_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points inside the city box per run, label and 0.05-degree cell, with the label's colour."""
    pts = table(spark, data_dir, "labelled_points")
    grid = scatter_grid(pts, by=("run_id", "cluster_label"))
    return with_color(grid).select("run_id", "cluster_label", "ix", "iy", "n", "color")


PLOT_CLUSTER_GRID_SQL = f"""
SELECT run_id, cluster_label, CAST(floor((x + 74.10) / 0.05) AS INTEGER) AS ix,
       CAST(floor((y - 40.50) / 0.05) AS INTEGER) AS iy, count(*) AS n, any_value({COLOR_CASE}) AS color
FROM labelled_points
WHERE NOT isnan(x) AND NOT isnan(y) AND x BETWEEN -74.10 AND -73.80 AND y BETWEEN 40.50 AND 41.0
GROUP BY run_id, cluster_label, ix, iy
"""


def letter_centers(points: DataFrame) -> DataFrame:
    """Mean point and count per run and letter, for letters 'A'-'H' exactly."""
    kept = points.filter(F.col("cluster_label").isin(list(CLUSTER_LETTERS)))
    return kept.groupBy("run_id", "cluster_label").agg(
        F.avg("x").alias("cx"), F.avg("y").alias("cy"), F.count(F.lit(1)).alias("n")
    )


def save_letter_model(centers: DataFrame, store: str) -> None:
    """Save letter centres as models, one per run (``labels_<run_id>``), cluster ids by letter order."""
    letter_id = F.array_position(F.array(*[F.lit(c) for c in CLUSTER_LETTERS]), F.col("cluster_label")) - 1
    rows = centers.select(
        F.col("run_id").alias("model_id"),
        F.concat(F.lit("labels_"), F.col("run_id").cast("string")).alias("model_name"),
        F.lit(1).alias("version"),
        letter_id.cast("int").alias("cluster_id"),
        F.array("cx", "cy").alias("center"),
        F.col("n").cast("bigint"),
        F.localtimestamp().alias("saved_at"),
    )
    save_models(rows, store)


def nearest_label_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn one centre per letter and run, and save them as models."""
    centers = letter_centers(table(spark, data_dir, "labelled_points")).cache()
    save_letter_model(centers, work_dir(spark, "letter_models"))
    return centers


NEAREST_LABEL_CLASSIFIER_SQL = """
SELECT run_id, cluster_label, avg(x) AS cx, avg(y) AS cy, count(*) AS n FROM labelled_points
WHERE cluster_label IN ('A', 'B', 'C', 'D', 'E', 'F', 'G', 'H') GROUP BY run_id, cluster_label
"""


def predict_labels(points: DataFrame, centers: list[tuple[str, list[float]]]) -> DataFrame:
    """Nearest letter centre for each point (ties: alphabetically first letter)."""
    ordered = sorted(centers)
    model = [(i, c) for i, (_, c) in enumerate(ordered)]
    scored = assign_nearest(points, model, cluster_col="_i")
    letters = F.array(*[F.lit(label) for label, _ in ordered])
    return scored.withColumn("cluster_label", F.element_at(letters, F.col("_i") + 1)).drop("_i")


def predict_labels_for_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct valid pickup labelled with the nearest letter centre of the reference run."""
    centers = letter_centers(table(spark, data_dir, "labelled_points").filter(F.col("run_id") == REFERENCE_RUN))
    rows = centers.limit(len(CLUSTER_LETTERS) + 1).collect()
    model = [(r["cluster_label"], [r["cx"], r["cy"]]) for r in rows]
    pts = pickup_points(trips(spark, data_dir)).dropDuplicates(["trip_id"])
    return predict_labels(pts, model).select("trip_id", "cluster_label", "distance")


PREDICT_LABELS_FOR_TRIPS_SQL = f"""
WITH c AS (SELECT cluster_label, avg(x) AS cx, avg(y) AS cy FROM labelled_points
           WHERE run_id = {REFERENCE_RUN} AND cluster_label IN ('A', 'B', 'C', 'D', 'E', 'F', 'G', 'H')
           GROUP BY cluster_label),
p AS (SELECT trip_id, any_value(pickup_longitude) AS x, any_value(pickup_latitude) AS y
      FROM taxi_trips WHERE {VALID_PICKUP} GROUP BY trip_id),
d AS (SELECT trip_id, cluster_label, sqrt((x - cx) * (x - cx) + (y - cy) * (y - cy)) AS distance FROM p CROSS JOIN c),
r AS (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY distance, cluster_label) AS rn FROM d)
SELECT trip_id, cluster_label, distance FROM r WHERE rn = 1
"""


def label_confusion(labelled: DataFrame) -> DataFrame:
    """``run_id, cluster_label, nearest_label, n``: which letters' centre each letter's points are nearest to.

    A letter's centre is the mean of its points in the run; ties go to the first letter. Only rows
    with exactly one of the letters 'A' to 'H' and finite coordinates count, repeats included.
    """
    points = labelled.where(F.col("cluster_label").isin(*CLUSTER_LETTERS) & is_finite(F.col("x")) & is_finite(F.col("y")))
    centers = letter_centers(points).groupBy("run_id").agg(F.collect_list(F.struct("cluster_label", "cx", "cy")).alias("centers"))
    own = [F.col("x"), F.col("y")]
    distances = F.transform("centers", lambda c: F.struct(distance_to(own, [c["cx"], c["cy"]]).alias("d"), c["cluster_label"].alias("label")))
    nearest = F.array_min(distances)["label"].alias("nearest_label")
    return points.join(centers, "run_id").groupBy("run_id", "cluster_label", nearest).agg(F.count(F.lit(1)).alias("n"))


LABELLED_FILE_CONFUSION_SQL = """
WITH p AS (SELECT row_number() OVER () AS rid, * FROM labelled_points
           WHERE cluster_label IN ('A', 'B', 'C', 'D', 'E', 'F', 'G', 'H') AND isfinite(x) AND isfinite(y)),
c AS (SELECT run_id, cluster_label AS letter, avg(x) AS cx, avg(y) AS cy FROM p GROUP BY ALL),
d AS (SELECT rid, run_id, cluster_label, letter,
             row_number() OVER (PARTITION BY rid ORDER BY sqrt((x - cx) * (x - cx) + (y - cy) * (y - cy)), letter) AS r
      FROM p JOIN c USING (run_id))
SELECT run_id, cluster_label, letter AS nearest_label, count(*) AS n FROM d WHERE r = 1 GROUP BY ALL
"""
