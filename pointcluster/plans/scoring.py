"""Scoring taxi pickups against saved k-means models.

Each job reads the trips, keeps valid pickups, assigns each to the nearest
centre of a model from the ``saved_models`` table and summarises. The model
is inlined in the assignment expression, so every job is one scan plus, at
most, a small aggregate shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointcluster.operators.assign import assign_nearest, center_columns
from pointcluster.operators.prepare import distinct_rows
from pointcluster.operators.stats import clustering_cost, count_points, shift_value
from pointcluster.plans.common import saved_model, table, valid_pickups
from pointcluster.plans.sql import PICKUP_ROWS, nearest_ctes

# The current pickup model (8 centres) and an older 4-centre model.
PICKUP_MODEL = 203
OLDER_MODEL = 202
ROUND_MODEL = 101
VECTOR_MODEL = 301


def _pickup_rows(spark, data_dir, extra=("received_at",)):
    return valid_pickups(spark, data_dir, extra)


# ---------------------------------------------------------------------------


def assign_trips_to_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest centre of the pickup model, and its distance, per trip row."""
    model = saved_model(spark, data_dir, PICKUP_MODEL)
    rows = distinct_rows(_pickup_rows(spark, data_dir), ["trip_id", "received_at"])
    return assign_nearest(rows, model).select("trip_id", "received_at", "cluster_id", "distance")


ASSIGN_TRIPS_TO_MODEL_SQL = f"""
WITH {PICKUP_ROWS},
{nearest_ctes('pts', PICKUP_MODEL)}
SELECT DISTINCT trip_id, received_at, cluster_id, distance FROM near
"""


def _members(spark, data_dir, model_id, extra=("received_at",)):
    model = saved_model(spark, data_dir, model_id)
    return model, assign_nearest(_pickup_rows(spark, data_dir, extra), model, distance_col=None)


def _updated_means(members: DataFrame) -> list[tuple[int, list[float], int]]:
    """One k-row aggregate, collected: the model's updated means."""
    rows = members.groupBy("cluster_id").agg(
        F.avg("x").alias("cx"), F.avg("y").alias("cy"), F.count(F.lit(1)).alias("n")
    )
    return sorted((r["cluster_id"], [r["cx"], r["cy"]], r["n"]) for r in rows.collect())


def attach_updated_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One round from the 4-centre model: each trip row with its cluster's new mean."""
    _, members = _members(spark, data_dir, ROUND_MODEL)
    members = members.cache()
    means = [(c, m) for c, m, _ in _updated_means(members)]
    out = distinct_rows(members, ["trip_id", "received_at"]).select(
        "trip_id", "received_at", "cluster_id", *center_columns(means)
    )
    return out.withColumnRenamed("c0", "cx").withColumnRenamed("c1", "cy")


ATTACH_UPDATED_CENTERS_SQL = f"""
WITH {PICKUP_ROWS},
{nearest_ctes('pts', ROUND_MODEL)},
means AS (SELECT cluster_id, avg(x) AS cx, avg(y) AS cy FROM near GROUP BY cluster_id)
SELECT DISTINCT trip_id, received_at, cluster_id, cx, cy FROM near JOIN means USING (cluster_id)
"""


def count_points_per_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid pickup rows per nearest centre, plus an overall row (null cluster)."""
    _, members = _members(spark, data_dir, PICKUP_MODEL, extra=())
    return count_points(members, ["cluster_id"], with_total=True)


COUNT_POINTS_PER_CLUSTER_SQL = f"""
WITH {PICKUP_ROWS},
{nearest_ctes('pts', PICKUP_MODEL)}
SELECT cluster_id, count(*) AS n FROM near GROUP BY ROLLUP (cluster_id)
"""


def update_centroids_one_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """One k-means update from the 4-centre model: mean and count per centre."""
    _, members = _members(spark, data_dir, ROUND_MODEL, extra=())
    return members.groupBy("cluster_id").agg(
        F.avg("x").alias("cx"), F.avg("y").alias("cy"), F.count(F.lit(1)).alias("n")
    )


UPDATE_CENTROIDS_ONE_ROUND_SQL = f"""
WITH {PICKUP_ROWS},
{nearest_ctes('pts', ROUND_MODEL)}
SELECT cluster_id, avg(x) AS cx, avg(y) AS cy, count(*) AS n FROM near GROUP BY cluster_id
"""


def centroid_shift_one_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each centre of the 4-centre model moves in one round, and whether it moved."""
    model, members = _members(spark, data_dir, ROUND_MODEL, extra=())
    old = dict(model)
    rows = []
    for cid, mean, _ in _updated_means(members):
        s = shift_value(mean, old[cid])
        rows.append((cid, s, s > 0.1))
    return spark.createDataFrame(rows, "cluster_id INT, shift DOUBLE, moved BOOLEAN")


CENTROID_SHIFT_ONE_ROUND_SQL = f"""
WITH {PICKUP_ROWS},
{nearest_ctes('pts', ROUND_MODEL)},
means AS (SELECT cluster_id, avg(x) AS nx, avg(y) AS ny FROM near GROUP BY cluster_id),
s AS (SELECT cluster_id, sqrt(abs(nx - cx) + abs(ny - cy)) AS shift
      FROM means JOIN near_m USING (cluster_id))
SELECT cluster_id, shift, shift > 0.1 AS moved FROM s
"""


def clustering_cost_for_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, summed distance and summed squared distance of valid pickups to the model."""
    model = saved_model(spark, data_dir, PICKUP_MODEL)
    scored = assign_nearest(_pickup_rows(spark, data_dir, ()), model)
    return clustering_cost(scored)


CLUSTERING_COST_FOR_MODEL_SQL = f"""
WITH {PICKUP_ROWS},
{nearest_ctes('pts', PICKUP_MODEL)}
SELECT count(*) AS n, coalesce(sum(distance), 0) AS sum_distance,
       coalesce(sum(distance * distance), 0) AS sse FROM near
"""


def score_trip_vectors_with_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest centre of the six-dimensional vector model for each valid vector."""
    from pointcluster.operators.kmeans import expand_vector
    from pointcluster.operators.prepare import valid_vectors

    model = saved_model(spark, data_dir, VECTOR_MODEL)
    dims = len(model[0][1])
    vecs = distinct_rows(valid_vectors(table(spark, data_dir, "trip_vectors"), "features", dims), ["vec_id"])
    vecs, cols = expand_vector(vecs.select("vec_id", "features"), "features", dims)
    return assign_nearest(vecs, model, cols).select("vec_id", "cluster_id", "distance")


SCORE_TRIP_VECTORS_WITH_MODEL_SQL = f"""
WITH v AS (
  SELECT vec_id, any_value(features) AS f FROM trip_vectors
  WHERE features IS NOT NULL AND len(features) = 6
    AND list_count(list_filter(features, lambda e: e IS NOT NULL AND isfinite(e))) = 6
  GROUP BY vec_id),
m AS (SELECT cluster_id, center AS c FROM saved_models WHERE model_id = {VECTOR_MODEL}),
d AS (
  SELECT vec_id, cluster_id,
         sqrt(list_sum(list_transform(range(1, 7), lambda i: (f[i] - c[i]) * (f[i] - c[i])))) AS distance
  FROM v CROSS JOIN m),
r AS (SELECT *, row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster_id) AS rn FROM d)
SELECT vec_id, cluster_id, distance FROM r WHERE rn = 1
"""
