"""From raw feed files to a finished hot-spot report, and the reports on result files that it is made of.

Everything lies in one output folder and is replaced by the next run:

* ``quarantine/``  feed lines that give no point, with the reason
* ``points/``      clean pickups, ``x,y`` lines ending in CRLF
* ``work/``        the clustering command's work folder: first centres, state, history, model
* ``results/``     ``cx,cy,x,y`` lines, each cluster's lines in one piece
* ``labelled/``    ``label,x,y`` lines ending in CRLF
* ``plot/``        points per label and grid cell, with the label's colour
* ``report/``      one row for each cluster

The report is emptied first and written last, so it never describes the files of another run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointcluster.functions.geometry import distance_to
from pointcluster.functions.labels import CLUSTER_LETTERS, UNMAPPED_LABEL
from pointcluster.operators.kmeans import select_seeds
from pointcluster.operators.report import keep_complete_records, label_by_center, scatter_grid, with_color
from pointcluster.plans.clustering_job import DIMS
from pointcluster.plans.feed import feed_lines, prepare_points_from_feed
from pointcluster.plans.flows import cluster_command, write_first_centers
from pointcluster.session import work_dir
from pointcluster.sources.csv import read_labeled, write_labeled

REPORT_SCHEMA = "cluster_label STRING, cx DOUBLE, cy DOUBLE, n BIGINT, sum_distance DOUBLE, plotted BIGINT"


def read_result_file(spark: SparkSession, path: str) -> DataFrame:
    """Complete ``cx,cy,x,y`` lines of result files, with their ``place`` in file order."""
    name = F.input_file_name()
    place = F.struct(F.length(name), name, F.input_file_block_start(), F.monotonically_increasing_id())
    return keep_complete_records(spark.read.text(path).select("value", place.alias("place")), "value", ["place"])


def centers_in_file_order(records: DataFrame) -> DataFrame:
    """``cx, cy, n, sum_distance, place`` of each centre: its lines, their distances and where it first stands.

    Every task sends on one row for each centre that it has seen.
    """
    distance = distance_to([F.col("x"), F.col("y")], [F.col("cx"), F.col("cy")])
    return records.groupBy("cx", "cy").agg(
        F.count(F.lit(1)).alias("n"), F.sum(distance).alias("sum_distance"), F.min("place").alias("place")
    )


def first_feed_points(points: DataFrame, k: int, seed: int) -> list[list[float]]:
    """The ``k`` lines with the smallest hash of ``seed``, file name and line number, in file order."""
    named = points.withColumn("line_id", F.concat_ws(":", "file_name", "line_no"))
    found = []
    for line_id, point in select_seeds(named, k, "line_id", DIMS, seed=seed)[None]:
        file_name, line_no = line_id.rsplit(":", 1)
        found.append((file_name, int(line_no), point))
    return [point for _, _, point in sorted(found)]


def publish_hotspot_report(lines: DataFrame, output_dir: str, k: int = 8, seed: int = 42) -> DataFrame:
    """Clean, cluster, list, score, letter and plot the pickups of feed ``lines`` (``file_name, line_no, line``).

    Clusters are lettered from 'A' in the order of the result file; those after the seventh
    are all 'H'. Fails if no line gives a point.
    """
    spark = lines.sparkSession
    report = f"{output_dir}/report"
    spark.createDataFrame([], REPORT_SCHEMA).write.mode("overwrite").parquet(report)

    points = prepare_points_from_feed(lines, f"{output_dir}/points", f"{output_dir}/quarantine")
    write_first_centers(spark, first_feed_points(points, k, seed), f"{output_dir}/work")
    cluster_command(spark, f"{output_dir}/work", f"{output_dir}/points", f"{output_dir}/results", k)

    records = read_result_file(spark, f"{output_dir}/results")
    centers = centers_in_file_order(records).orderBy("place").collect()
    letters = [*CLUSTER_LETTERS, *[UNMAPPED_LABEL] * len(centers)]
    rows = [(letter, c.cx, c.cy, c.n, c.sum_distance) for letter, c in zip(letters, centers)]
    listed = spark.createDataFrame(rows, "cluster_label STRING, cx DOUBLE, cy DOUBLE, n BIGINT, sum_distance DOUBLE")
    write_labeled(label_by_center(records, listed.select("cx", "cy", "cluster_label"), ["cx", "cy"]), f"{output_dir}/labelled")

    plot = with_color(scatter_grid(read_labeled(spark, f"{output_dir}/labelled")))
    plot.write.mode("overwrite").parquet(f"{output_dir}/plot")
    drawn = spark.read.parquet(f"{output_dir}/plot").groupBy("cluster_label").agg(F.sum("n").alias("plotted"))
    result = listed.join(drawn, "cluster_label", "left").withColumn("plotted", F.coalesce("plotted", F.lit(0)))
    result.select("cluster_label", "cx", "cy", "n", "sum_distance", "plotted").coalesce(1).write.mode("overwrite").parquet(report)
    return spark.read.schema(REPORT_SCHEMA).parquet(report)


def feed_to_hotspot_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hot-spot report of all feed lines, with eight clusters."""
    return publish_hotspot_report(feed_lines(spark, data_dir), work_dir(spark, "hotspot-report"))
