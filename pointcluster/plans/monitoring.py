"""Monitoring hot spots over time and comparing saved models on current data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointcluster.functions.geometry import nearest_center
from pointcluster.operators.assign import assign_nearest
from pointcluster.operators.prepare import pickup_points
from pointcluster.plans.common import saved_model, table, trips
from pointcluster.plans.sql import PICKUP_ROWS, nearest_ctes

PICKUP_MODEL = 203


#: Models scored in one scan; more take further scans.
MODELS_PER_SCAN = 64


def cluster_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trips per pickup day and nearest centre of the current pickup
    model: how each hot spot's traffic moves from day to day."""
    model = saved_model(spark, data_dir, PICKUP_MODEL)
    rows = assign_nearest(pickup_points(trips(spark, data_dir), ["pickup_ts"]), model, distance_col=None)
    return rows.groupBy(F.to_date("pickup_ts").alias("day"), "cluster_id").agg(F.countDistinct("trip_id").alias("trips"))


CLUSTER_DAILY_TREND_SQL = f"""
WITH {PICKUP_ROWS},
{nearest_ctes('pts', PICKUP_MODEL)}
SELECT CAST(pickup_ts AS DATE) AS day, cluster_id, count(DISTINCT trip_id) AS trips FROM near GROUP BY ALL
"""


def model_cost_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every saved two-dimensional model scored on the valid pickups (repeats
    counted): rows, summed distance and summed squared distance to the nearest
    centre. One scan of the trips scores up to ``MODELS_PER_SCAN`` models."""
    models = table(spark, data_dir, "saved_models").filter(F.size("center") == 2)
    rows = models.select("model_id", "model_name", "version", "cluster_id", "center").collect()
    by_model: dict[int, dict] = {}
    for r in rows:
        m = by_model.setdefault(r["model_id"], {"name": r["model_name"], "version": r["version"], "centers": {}})
        m["centers"][r["cluster_id"]] = [float(v) for v in r["center"]]
    pts = pickup_points(trips(spark, data_dir))
    coords = [F.col("x"), F.col("y")]
    dist = {
        mid: nearest_center(coords, sorted(m["centers"].items())).getField("distance") for mid, m in by_model.items()
    }
    totals: dict[str, float] = {}
    scored = list(dist.items())
    for at in range(0, max(1, len(scored)), MODELS_PER_SCAN):
        aggs = [F.count(F.lit(1)).alias("n")]
        for mid, d in scored[at : at + MODELS_PER_SCAN]:
            aggs += [F.coalesce(F.sum(d), F.lit(0.0)).alias(f"s{mid}"), F.coalesce(F.sum(d * d), F.lit(0.0)).alias(f"q{mid}")]
        totals |= pts.agg(*aggs).first().asDict()
    out = [
        (mid, m["name"], m["version"], len(m["centers"]), totals["n"], totals[f"s{mid}"], totals[f"q{mid}"])
        for mid, m in sorted(by_model.items())
    ]
    schema = "model_id BIGINT, model_name STRING, version INT, clusters INT, n BIGINT, sum_distance DOUBLE, sse DOUBLE"
    return spark.createDataFrame(out, schema)


MODEL_COST_BY_VERSION_SQL = f"""
WITH {PICKUP_ROWS},
m AS (SELECT model_id, model_name, version, cluster_id, center[1] AS cx, center[2] AS cy
      FROM saved_models WHERE len(center) = 2),
d AS (SELECT rid, model_id, model_name, version,
             min(sqrt((x - cx) * (x - cx) + (y - cy) * (y - cy))) AS distance
      FROM pts CROSS JOIN m GROUP BY rid, model_id, model_name, version),
c AS (SELECT model_id, CAST(count(*) AS INTEGER) AS clusters FROM m GROUP BY model_id)
SELECT model_id, model_name, version, clusters, count(*) AS n, sum(distance) AS sum_distance,
       sum(distance * distance) AS sse
FROM d JOIN c USING (model_id) GROUP BY ALL
"""
