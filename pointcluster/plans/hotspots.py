"""Hot-spot reports: trips per saved-model cluster, by hour, zone, flow and fare,
plus cluster-quality measures.

"Trips" are distinct ``trip_id`` values with a valid pickup (repeated
deliveries of a trip share its coordinates and times). Distinct counts plan as
a two-level aggregate keyed by ``(group, trip_id)``, so a hot cluster or zone
is spread over many reducers instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pointcluster.functions.validity import is_valid_pair
from pointcluster.operators.assign import assign_nearest, assign_two_nearest
from pointcluster.operators.metrics import (
    approx_distinct_cells,
    approx_quantiles,
    davies_bouldin,
    silhouette_estimate,
    simplified_silhouette,
)
from pointcluster.operators.prepare import pickup_points
from pointcluster.plans.common import saved_model, trips
from pointcluster.plans.sql import PICKUP_ROWS, PICKUP_TRIPS, VALID_PICKUP, nearest_ctes

PICKUP_MODEL = 203
OLDER_MODEL = 202


def _pickup_trips(spark, data_dir, extra=()):
    """One row per distinct trip with a valid pickup: ``trip_id, x, y`` (+ extra)."""
    rows = pickup_points(trips(spark, data_dir), extra)
    return rows.dropDuplicates(["trip_id"])


def _assigned_trips(spark, data_dir, extra=(), model_id=PICKUP_MODEL):
    model = saved_model(spark, data_dir, model_id)
    return model, assign_nearest(_pickup_trips(spark, data_dir, extra), model)


def _assigned_rows(spark, data_dir, model_id=PICKUP_MODEL):
    model = saved_model(spark, data_dir, model_id)
    return model, assign_nearest(pickup_points(trips(spark, data_dir)), model)


# ---------------------------------------------------------------------------
# Trip counts


def cluster_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trips per cluster and pickup hour."""
    model = saved_model(spark, data_dir, PICKUP_MODEL)
    rows = assign_nearest(pickup_points(trips(spark, data_dir), ["pickup_ts"]), model)
    return rows.groupBy("cluster_id", F.hour("pickup_ts").alias("hour")).agg(
        F.countDistinct("trip_id").alias("trips")
    )


CLUSTER_HOURLY_PROFILE_SQL = f"""
WITH {PICKUP_TRIPS},
{nearest_ctes('pts', PICKUP_MODEL)}
SELECT cluster_id, CAST(hour(pickup_ts) AS INTEGER) AS hour, count(DISTINCT trip_id) AS trips
FROM near GROUP BY ALL
"""


def zone_cluster_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trips per pickup zone (null is a zone) and nearest cluster."""
    model = saved_model(spark, data_dir, PICKUP_MODEL)
    rows = assign_nearest(pickup_points(trips(spark, data_dir), ["pickup_zone"]), model)
    return rows.groupBy("pickup_zone", "cluster_id").agg(F.countDistinct("trip_id").alias("trips"))


ZONE_CLUSTER_CROSSTAB_SQL = f"""
WITH {PICKUP_ROWS},
{nearest_ctes('pts', PICKUP_MODEL)}
SELECT pickup_zone, cluster_id, count(DISTINCT trip_id) AS trips FROM near GROUP BY ALL
"""


def top_hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three clusters with most distinct trips, with their share of all trips."""
    model = saved_model(spark, data_dir, PICKUP_MODEL)
    rows = assign_nearest(pickup_points(trips(spark, data_dir)), model, distance_col=None)
    per = rows.groupBy("cluster_id").agg(F.countDistinct("trip_id").alias("trips"))
    # per holds one row per cluster: the window below runs over k rows
    w = Window.orderBy(F.desc("trips"), "cluster_id")
    total = Window.partitionBy()
    return (
        per.withColumn("rank", F.row_number().over(w).cast("int"))
        .withColumn("share", F.col("trips") / F.sum("trips").over(total))
        .filter(F.col("rank") <= 3)
        .select("rank", "cluster_id", "trips", "share")
    )


TOP_HOTSPOT_CLUSTERS_SQL = f"""
WITH {PICKUP_TRIPS},
{nearest_ctes('pts', PICKUP_MODEL)},
per AS (SELECT cluster_id, count(*) AS trips FROM near GROUP BY cluster_id),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY trips DESC, cluster_id) AS INTEGER) AS rank,
                  cluster_id, trips, trips / sum(trips) OVER () AS share FROM per)
SELECT * FROM ranked WHERE rank <= 3
"""


def origin_destination_cluster_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trips per (pickup cluster, dropoff cluster), both ends valid."""
    model = saved_model(spark, data_dir, PICKUP_MODEL)
    t = trips(spark, data_dir).filter(
        is_valid_pair(F.col("pickup_longitude"), F.col("pickup_latitude"))
        & is_valid_pair(F.col("dropoff_longitude"), F.col("dropoff_latitude"))
    )
    t = assign_nearest(t, model, ["pickup_longitude", "pickup_latitude"], "pickup_cluster", None)
    t = assign_nearest(t, model, ["dropoff_longitude", "dropoff_latitude"], "dropoff_cluster", None)
    return t.groupBy("pickup_cluster", "dropoff_cluster").agg(F.countDistinct("trip_id").alias("trips"))


ORIGIN_DESTINATION_CLUSTER_FLOWS_SQL = f"""
WITH t AS (
  SELECT row_number() OVER () AS rid, trip_id, pickup_longitude AS x, pickup_latitude AS y,
         dropoff_longitude AS dx, dropoff_latitude AS dy
  FROM taxi_trips WHERE {VALID_PICKUP}
    AND dropoff_longitude IS NOT NULL AND dropoff_latitude IS NOT NULL
    AND isfinite(dropoff_longitude) AND isfinite(dropoff_latitude)
    AND dropoff_longitude <> 0 AND dropoff_latitude <> 0),
{nearest_ctes('t', PICKUP_MODEL, out='pk')},
{nearest_ctes('t', PICKUP_MODEL, x='dx', y='dy', out='dp')}
SELECT pk.cluster_id AS pickup_cluster, dp.cluster_id AS dropoff_cluster, count(DISTINCT pk.trip_id) AS trips
FROM pk JOIN dp USING (rid) GROUP BY ALL
"""


def membership_change_between_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trips by nearest cluster under the older and the current model."""
    old = saved_model(spark, data_dir, OLDER_MODEL)
    new = saved_model(spark, data_dir, PICKUP_MODEL)
    rows = pickup_points(trips(spark, data_dir))
    rows = assign_nearest(rows, old, cluster_col="from_cluster", distance_col=None)
    rows = assign_nearest(rows, new, cluster_col="to_cluster", distance_col=None)
    return rows.groupBy("from_cluster", "to_cluster").agg(F.countDistinct("trip_id").alias("trips"))


MEMBERSHIP_CHANGE_BETWEEN_MODELS_SQL = f"""
WITH {PICKUP_TRIPS},
{nearest_ctes('pts', OLDER_MODEL, out='a')},
{nearest_ctes('pts', PICKUP_MODEL, out='b')}
SELECT a.cluster_id AS from_cluster, b.cluster_id AS to_cluster, count(*) AS trips
FROM a JOIN b USING (rid) GROUP BY ALL
"""


# ---------------------------------------------------------------------------
# Per-trip spreads


def cluster_extent_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cluster: distinct trips, bounding box, mean and largest distance to the centre."""
    _, rows = _assigned_trips(spark, data_dir)
    return rows.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.min("x").alias("min_x"),
        F.max("x").alias("max_x"),
        F.min("y").alias("min_y"),
        F.max("y").alias("max_y"),
        F.avg("distance").alias("mean_distance"),
        F.max("distance").alias("max_distance"),
    )


CLUSTER_EXTENT_SUMMARY_SQL = f"""
WITH {PICKUP_TRIPS},
{nearest_ctes('pts', PICKUP_MODEL)}
SELECT cluster_id, count(*) AS trips, min(x) AS min_x, max(x) AS max_x, min(y) AS min_y, max(y) AS max_y,
       avg(distance) AS mean_distance, max(distance) AS max_distance
FROM near GROUP BY cluster_id
"""


def outlier_trips_far_from_center(spark: SparkSession, data_dir: str, ratio: float = 3.0) -> DataFrame:
    """Trips more than ``ratio`` times their cluster's mean distance from the centre."""
    _, rows = _assigned_trips(spark, data_dir)
    rows = rows.cache()
    means = {r["cluster_id"]: r["m"] for r in rows.groupBy("cluster_id").agg(F.avg("distance").alias("m")).collect()}
    mean_col = None
    for cid, m in means.items():
        cond = F.col("cluster_id") == F.lit(cid)
        mean_col = F.when(cond, F.lit(m)) if mean_col is None else mean_col.when(cond, F.lit(m))
    if mean_col is None:
        mean_col = F.lit(None).cast("double")
    return (
        rows.withColumn("_m", mean_col)
        .filter(F.col("_m") > 0)
        .withColumn("ratio", F.col("distance") / F.col("_m"))
        .filter(F.col("ratio") > F.lit(ratio))
        .select("trip_id", "cluster_id", "distance", "ratio")
    )


OUTLIER_TRIPS_FAR_FROM_CENTER_SQL = f"""
WITH {PICKUP_TRIPS},
{nearest_ctes('pts', PICKUP_MODEL)},
m AS (SELECT cluster_id, avg(distance) AS md FROM near GROUP BY cluster_id)
SELECT trip_id, cluster_id, distance, distance / md AS ratio
FROM near JOIN m USING (cluster_id) WHERE md > 0 AND distance / md > 3
"""


def cluster_fare_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fares per cluster from each trip's latest received version.

    The cluster comes from the trip's valid pickup; the fare, tip and total
    from its most recently received row. One aggregate keyed by ``trip_id``
    (partial aggregation map-side) gives both; one ``max_by`` per column keeps
    it a hash aggregate, where a struct would have all rows sorted.
    """
    model = saved_model(spark, data_dir, PICKUP_MODEL)
    valid = is_valid_pair(F.col("pickup_longitude"), F.col("pickup_latitude"))
    per_trip = (
        trips(spark, data_dir)
        .groupBy("trip_id")
        .agg(
            *(F.max_by(c, "received_at").alias(c) for c in ("fare_amount", "tip_amount", "total_amount")),
            F.max_by("pickup_longitude", F.when(valid, F.col("received_at"))).alias("x"),
            F.max_by("pickup_latitude", F.when(valid, F.col("received_at"))).alias("y"),
        )
        .filter(F.col("x").isNotNull())
    )
    latest = assign_nearest(per_trip, model, distance_col=None)
    fare, tip = F.col("fare_amount"), F.col("tip_amount")
    return latest.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg(fare).alias("avg_fare"),
        F.avg(F.when(fare.isNotNull() & tip.isNotNull() & (fare > 0), tip / fare)).alias("avg_tip_share"),
        F.sum("total_amount").alias("revenue"),
    )


CLUSTER_FARE_SUMMARY_SQL = f"""
WITH latest AS (
  SELECT trip_id, fare_amount, tip_amount, total_amount FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY received_at DESC) AS rn FROM taxi_trips)
  WHERE rn = 1),
vp AS (
  SELECT trip_id, any_value(pickup_longitude) AS x, any_value(pickup_latitude) AS y
  FROM taxi_trips WHERE {VALID_PICKUP} GROUP BY trip_id),
j AS (SELECT row_number() OVER () AS rid, * FROM vp JOIN latest USING (trip_id)),
{nearest_ctes('j', PICKUP_MODEL)}
SELECT cluster_id, count(*) AS trips, avg(fare_amount) AS avg_fare,
       avg(CASE WHEN fare_amount > 0 AND tip_amount IS NOT NULL THEN tip_amount / fare_amount END) AS avg_tip_share,
       sum(total_amount) AS revenue
FROM near GROUP BY cluster_id
"""


# ---------------------------------------------------------------------------
# Quality measures


def davies_bouldin_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Davies-Bouldin index of the valid pickups (repeats counted) under the model."""
    model, rows = _assigned_rows(spark, data_dir)
    return davies_bouldin(spark, rows, model)


DAVIES_BOULDIN_INDEX_SQL = f"""
WITH {PICKUP_ROWS},
{nearest_ctes('pts', PICKUP_MODEL)},
s AS (SELECT cluster_id, avg(distance) AS s FROM near GROUP BY cluster_id),
c AS (SELECT s.cluster_id, s.s, near_m.cx, near_m.cy FROM s JOIN near_m USING (cluster_id)),
r AS (SELECT a.cluster_id, max((a.s + b.s) / sqrt((a.cx - b.cx) * (a.cx - b.cx) + (a.cy - b.cy) * (a.cy - b.cy))) AS r
      FROM c a JOIN c b ON a.cluster_id <> b.cluster_id GROUP BY a.cluster_id)
SELECT CAST((SELECT count(*) FROM s) AS INTEGER) AS clusters, (SELECT avg(r) FROM r) AS db_index
"""


def simplified_silhouette_per_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centre-based silhouette per cluster from nearest and second-nearest centres."""
    model = saved_model(spark, data_dir, PICKUP_MODEL)
    rows = assign_two_nearest(pickup_points(trips(spark, data_dir)), model)
    return simplified_silhouette(rows)


SIMPLIFIED_SILHOUETTE_PER_CLUSTER_SQL = f"""
WITH {PICKUP_ROWS},
m AS (SELECT cluster_id, center[1] AS cx, center[2] AS cy FROM saved_models WHERE model_id = {PICKUP_MODEL}),
d AS (SELECT rid, cluster_id, sqrt((x - cx) * (x - cx) + (y - cy) * (y - cy)) AS dist FROM pts CROSS JOIN m),
r AS (SELECT *, row_number() OVER (PARTITION BY rid ORDER BY dist, cluster_id) AS rn FROM d),
ab AS (SELECT rid, max(CASE WHEN rn = 1 THEN cluster_id END) AS cluster_id,
              max(CASE WHEN rn = 1 THEN dist END) AS a, max(CASE WHEN rn = 2 THEN dist END) AS b
       FROM r GROUP BY rid)
SELECT cluster_id, count(*) AS n,
       avg(CASE WHEN b IS NULL OR greatest(a, b) = 0 THEN 0 ELSE (b - a) / greatest(a, b) END) AS mean_s
FROM ab GROUP BY cluster_id
"""


def approx_distinct_cells_per_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct 0.001-degree pickup cells per cluster (HyperLogLog++)."""
    _, rows = _assigned_rows(spark, data_dir)
    return approx_distinct_cells(rows, 0.001, rsd=0.01)


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cluster: exact count, approximate median and 90th percentile distance."""
    _, rows = _assigned_rows(spark, data_dir)
    return approx_quantiles(rows, (0.5, 0.9))


def silhouette_score_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated mean silhouette over distinct trips, and the number of clusters."""
    _, rows = _assigned_trips(spark, data_dir)
    est, clusters = silhouette_estimate(rows.select("trip_id", "cluster_id", "x", "y"))
    return spark.createDataFrame([(est, clusters)], "silhouette DOUBLE, clusters INT")

