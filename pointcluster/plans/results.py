"""Reports over the lines of earlier clustering result files."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pointcluster.functions.geometry import distance_to
from pointcluster.operators.report import collapse_adjacent, keep_complete_records, label_by_center
from pointcluster.plans.common import table
from pointcluster.session import work_dir
from pointcluster.sources.csv import CRLF, read_csv, read_text_lines, write_csv

# Complete result lines, typed (DuckDB): four numeric fields once trailing empty fields are dropped.
COMPLETE_LINES = r"""complete AS (
  SELECT run_id, line_no, TRY_CAST(trim(f[1]) AS DOUBLE) AS cx, TRY_CAST(trim(f[2]) AS DOUBLE) AS cy,
         TRY_CAST(trim(f[3]) AS DOUBLE) AS x, TRY_CAST(trim(f[4]) AS DOUBLE) AS y
  FROM (SELECT run_id, line_no, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM result_lines)
  WHERE len(f) = 4
    AND regexp_full_match(trim(f[1]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND regexp_full_match(trim(f[2]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND regexp_full_match(trim(f[3]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND regexp_full_match(trim(f[4]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))"""


def result_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return keep_complete_records(table(spark, data_dir, "result_lines"))


def keep_complete_result_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed complete result lines: ``run_id, line_no, cx, cy, x, y``."""
    return result_records(spark, data_dir)


KEEP_COMPLETE_RESULT_LINES_SQL = f"WITH {COMPLETE_LINES} SELECT * FROM complete"


def split_result_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each complete line's centre, duplicates kept, also written as ``cx,cy`` CRLF lines."""
    rec = result_records(spark, data_dir).select("run_id", "line_no", "cx", "cy")
    out = work_dir(spark, "centers")
    write_csv(rec.orderBy("run_id", "line_no"), out, ["cx", "cy"], CRLF)
    return rec


SPLIT_RESULT_CENTERS_SQL = f"WITH {COMPLETE_LINES} SELECT run_id, line_no, cx, cy FROM complete"


def read_centers_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, "cx DOUBLE, cy DOUBLE", line_sep=CRLF)


def list_result_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's centres in file order, consecutive repeats collapsed into blocks.

    The typed lines feed three branches of the plan, so they are parsed once
    and kept (memory, spilling to disk).
    """
    rec = result_records(spark, data_dir).select("run_id", "line_no", "cx", "cy").persist(StorageLevel.MEMORY_AND_DISK)
    return collapse_adjacent(rec, "line_no", ["run_id"], ["cx", "cy"]).select(
        "run_id", "first_line_no", "cx", "cy", "lines"
    )


LIST_RESULT_CENTERS_SQL = f"""
WITH {COMPLETE_LINES},
f AS (SELECT *, CASE WHEN lag(cx) OVER w IS NULL OR lag(cx) OVER w <> cx OR lag(cy) OVER w <> cy THEN 1 ELSE 0 END AS s
      FROM complete WINDOW w AS (PARTITION BY run_id ORDER BY line_no)),
b AS (SELECT *, sum(s) OVER (PARTITION BY run_id ORDER BY line_no) AS blk FROM f)
SELECT run_id, min(line_no) AS first_line_no, arg_min(cx, line_no) AS cx, arg_min(cy, line_no) AS cy, count(*) AS lines
FROM b GROUP BY run_id, blk
"""


def result_distance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: complete lines and summed (plain and squared) point-to-centre distances."""
    lines = table(spark, data_dir, "result_lines")
    runs = lines.select("run_id").distinct()
    rec = result_records(spark, data_dir)
    d = distance_to([F.col("x"), F.col("y")], [F.col("cx"), F.col("cy")])
    per = rec.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(d).alias("sum_distance"), F.sum(d * d).alias("sse")
    )
    return runs.join(per, "run_id", "left").select(
        "run_id",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        F.coalesce(F.col("sum_distance"), F.lit(0.0)).alias("sum_distance"),
        F.coalesce(F.col("sse"), F.lit(0.0)).alias("sse"),
    )


RESULT_DISTANCE_REPORT_SQL = f"""
WITH {COMPLETE_LINES},
runs AS (SELECT DISTINCT run_id FROM result_lines),
per AS (SELECT run_id, count(*) AS n, sum(sqrt((x - cx) * (x - cx) + (y - cy) * (y - cy))) AS sd,
               sum((x - cx) * (x - cx) + (y - cy) * (y - cy)) AS sse FROM complete GROUP BY run_id)
SELECT run_id, coalesce(n, 0) AS n, coalesce(sd, 0) AS sum_distance, coalesce(sse, 0) AS sse
FROM runs LEFT JOIN per USING (run_id)
"""


def label_result_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each complete line's point with its centre's letter (by run and centre longitude; 'H' if unmapped).

    The labelled lines are both written and returned, so they are computed once and kept.
    """
    rec = result_records(spark, data_dir)
    labels = table(spark, data_dir, "center_labels")
    out = label_by_center(rec, labels).select("run_id", "line_no", "cluster_label", "x", "y")
    out = out.persist(StorageLevel.MEMORY_AND_DISK)
    write_csv(out.orderBy("run_id", "line_no"), work_dir(spark, "labelled"), ["cluster_label", "x", "y"], CRLF)
    return out


LABEL_RESULT_POINTS_SQL = f"""
WITH {COMPLETE_LINES}
SELECT c.run_id, c.line_no, coalesce(l.cluster_label, 'H') AS cluster_label, c.x, c.y
FROM complete c LEFT JOIN center_labels l ON l.run_id = c.run_id AND l.cx = c.cx
"""


def audit_results(lines: DataFrame) -> DataFrame:
    """Check result ``lines`` (``run_id, line_no, line``): one row for each run and centre.

    ``n`` counts its complete lines and ``blocks`` the unbroken stretches they form;
    ``mean_x, mean_y`` is where the centre should be, and ``misplaced`` counts points that
    are nearer to another centre of the run. Other lines are skipped and break no stretch.
    """
    records = keep_complete_records(lines)
    keys = ["run_id", "cx", "cy"]
    blocks = collapse_adjacent(records, "line_no", ["run_id"], ["cx", "cy"]).groupBy(*keys).agg(F.count(F.lit(1)).alias("blocks"))
    centers = blocks.groupBy("run_id").agg(F.collect_list(F.struct("cx", "cy")).alias("centers"))
    point = [F.col("x"), F.col("y")]
    own = distance_to(point, [F.col("cx"), F.col("cy")])
    misplaced = F.exists("centers", lambda c: distance_to(point, [c["cx"], c["cy"]]) < own)
    checked = records.join(centers, "run_id").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.avg("x").alias("mean_x"), F.avg("y").alias("mean_y"), F.count_if(misplaced).alias("misplaced")
    )
    return checked.join(blocks, keys).select(*keys, "n", "blocks", "mean_x", "mean_y", "misplaced")


def audit_result_folder(spark: SparkSession, path: str, run_id: int = 0) -> DataFrame:
    """The same check of the files that the clustering job wrote to ``path``, read in the order of their names."""
    lines = read_text_lines(spark, path)
    files = lines.groupBy("file_name").agg(F.max("line_no").alias("_lines"))
    before = Window.orderBy(F.length("file_name"), "file_name").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("file_name", F.coalesce(F.sum("_lines").over(before), F.lit(0)).alias("_start"))
    line_no = (F.col("_start") + F.col("line_no")).alias("line_no")
    return audit_results(lines.join(starts, "file_name").select(F.lit(run_id).cast("bigint").alias("run_id"), line_no, "line"))


def audit_result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """All earlier result files, checked before anyone reports on them."""
    return audit_results(table(spark, data_dir, "result_lines"))


AUDIT_RESULT_FILES_SQL = f"""
WITH {COMPLETE_LINES},
s AS (SELECT *, coalesce(lag(cx) OVER w <> cx OR lag(cy) OVER w <> cy, true) AS starts
      FROM complete WINDOW w AS (PARTITION BY run_id ORDER BY line_no)),
centers AS (SELECT DISTINCT run_id, cx AS ox, cy AS oy FROM complete),
wrong AS (SELECT DISTINCT run_id, line_no FROM complete JOIN centers USING (run_id)
          WHERE sqrt((x - ox) * (x - ox) + (y - oy) * (y - oy)) < sqrt((x - cx) * (x - cx) + (y - cy) * (y - cy)))
SELECT run_id, cx, cy, count(*) AS n, count(*) FILTER (starts) AS blocks, avg(x) AS mean_x, avg(y) AS mean_y, count(w.line_no) AS misplaced
FROM s LEFT JOIN wrong w USING (run_id, line_no) GROUP BY ALL
"""
