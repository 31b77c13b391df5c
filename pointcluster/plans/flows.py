"""The application's file-to-file flows.

1. ``prepare_points_file``: a raw trips CSV (header, pickup longitude and
   latitude at 0-based fields 5 and 6) to a headerless ``x,y`` points file
   with zero coordinates dropped.
2. ``cluster_points_file``: a points file to a fitted model, per-round history
   and the ``cx,cy,x,y`` assignment export.
3. ``plot_data_file``: a headerless ``label,x,y`` file to plot data: points
   inside the city box counted per label and grid cell, with each label's
   colour.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointcluster.operators.prepare import add_point_ids, project_coordinates, valid_points
from pointcluster.operators.report import scatter_grid, with_color
from pointcluster.plans.clustering_job import ClusteringJobResult, fit_and_publish
from pointcluster.session import path_exists
from pointcluster.sources.csv import read_labeled, read_points, read_trips, write_points

# 0-based positions of pickup longitude and latitude in a raw trips file.
PICKUP_FIELDS = (5, 6)


def prepare_points_file(spark: SparkSession, trips_path: str, points_path: str) -> DataFrame:
    """Raw trips CSV to a CRLF ``x,y`` points file; returns the points written.

    Coordinates are taken by position (the header is skipped, not
    interpreted), parsed as doubles, and rows whose pair is missing,
    unparsable, not finite or zero are dropped, so the file always reads back
    cleanly.
    """
    trips = read_trips(spark, trips_path)
    lon, lat = (trips.columns[i] for i in PICKUP_FIELDS)
    pts = project_coordinates(trips, (lon, lat), id_col=None).select(
        F.col("features")[0].alias("x"), F.col("features")[1].alias("y")
    )
    kept = valid_points(pts, ("x", "y"))
    write_points(kept, points_path)
    return kept


def cluster_points_file(
    spark: SparkSession,
    points_path: str,
    output_dir: str,
    k: int = 4,
    seed: int = 42,
    max_iter: int | None = None,
    on_invalid: str = "raise",
    init: Sequence[Sequence[float]] | None = None,
    assignments_path: str | None = None,
) -> ClusteringJobResult:
    """Fit k-means on a points file and publish model, history and export.

    Lines that are short or not finite numbers make the job fail, unless ``on_invalid`` is
    'drop'; points get stable ids before seeding.
    """
    pts = add_point_ids(read_points(spark, points_path, on_invalid=on_invalid).select("x", "y"))
    return fit_and_publish(
        pts, "point_id", output_dir, k=k, seed=seed, max_iter=max_iter, init=init, assignments_path=assignments_path
    )


def write_first_centers(spark: SparkSession, centers: Sequence[Sequence[float]], work: str) -> None:
    """Put the centres that the next clustering starts from into its ``work`` folder, in this order."""
    rows = [(i, float(x), float(y)) for i, (x, y) in enumerate(centers)]
    spark.createDataFrame(rows, "cluster_id INT, x DOUBLE, y DOUBLE").coalesce(1).write.mode("overwrite").parquet(f"{work}/first")


def cluster_command(spark: SparkSession, work: str, points_path: str, results_path: str, k: int, on_invalid: str = "raise") -> ClusteringJobResult:
    """Cluster the points file at ``points_path`` and write ``cx,cy,x,y`` lines to ``results_path``.

    ``work`` holds state, history and model. If it also holds first centres, the fit starts from those.
    """
    init = None
    if path_exists(spark, f"{work}/first"):
        init = [[row.x, row.y] for row in spark.read.parquet(f"{work}/first").orderBy("cluster_id").collect()]
    result = cluster_points_file(spark, points_path, work, k, on_invalid=on_invalid, init=init, assignments_path=results_path)
    result.fit.points.unpersist()
    return result


def plot_data_file(spark: SparkSession, labelled_path: str) -> DataFrame:
    """Labelled points file to ``cluster_label, ix, iy, n, color`` plot data."""
    return with_color(scatter_grid(read_labeled(spark, labelled_path)))
