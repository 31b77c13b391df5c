"""Reusable fragments for the DuckDB reference queries kept beside each plan.

The reference queries state results in plain SQL over the same tables
(registered as views under their table names); tests run them in DuckDB and
compare with the Spark plans.
"""

# A valid pickup: both coordinates present, finite and non-zero.
VALID_PICKUP = (
    "pickup_longitude IS NOT NULL AND pickup_latitude IS NOT NULL "
    "AND isfinite(pickup_longitude) AND isfinite(pickup_latitude) "
    "AND pickup_longitude <> 0 AND pickup_latitude <> 0"
)


def model_cte(model_id: int, name: str = "m") -> str:
    return f"{name} AS (SELECT cluster_id, center[1] AS cx, center[2] AS cy FROM saved_models WHERE model_id = {model_id})"


def nearest_ctes(source: str, model_id: int, x: str = "x", y: str = "y", out: str = "near") -> str:
    """CTEs giving ``out``: every row of ``source`` (needs a unique ``rid``) with its
    nearest ``cluster_id`` and ``distance`` (ties: lowest id)."""
    return f"""{model_cte(model_id, out + '_m')},
{out}_d AS (
  SELECT s.*, {out}_m.cluster_id,
         sqrt(({x} - {out}_m.cx) * ({x} - {out}_m.cx) + ({y} - {out}_m.cy) * ({y} - {out}_m.cy)) AS distance
  FROM {source} s CROSS JOIN {out}_m),
{out}_r AS (
  SELECT *, row_number() OVER (PARTITION BY rid ORDER BY distance, cluster_id) AS _rn FROM {out}_d),
{out} AS (SELECT * EXCLUDE (_rn) FROM {out}_r WHERE _rn = 1)"""


# Valid pickups, one row per input row, with a unique row id.
PICKUP_ROWS = f"""pts AS (
  SELECT row_number() OVER () AS rid, trip_id, received_at, pickup_ts, pickup_zone,
         pickup_longitude AS x, pickup_latitude AS y
  FROM taxi_trips WHERE {VALID_PICKUP})"""

# Valid pickups, one row per distinct trip_id (its rows share coordinates and times).
PICKUP_TRIPS = f"""pts AS (
  SELECT row_number() OVER () AS rid, * FROM (
    SELECT trip_id, any_value(pickup_ts) AS pickup_ts, any_value(pickup_zone) AS pickup_zone,
           any_value(pickup_longitude) AS x, any_value(pickup_latitude) AS y
    FROM taxi_trips WHERE {VALID_PICKUP} GROUP BY trip_id))"""
