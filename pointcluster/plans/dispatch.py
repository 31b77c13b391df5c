"""Where and when cabs are wanted: expected demand, waits between fares, and outlines of the hot spots.

Hot spots are the nearest centres of the current pickup model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pointcluster.functions.validity import is_valid_pair
from pointcluster.operators.assign import assign_nearest
from pointcluster.operators.metrics import exact_medians
from pointcluster.operators.outlines import convex_outlines
from pointcluster.operators.prepare import filter_bbox, pickup_points, valid_points
from pointcluster.operators.quality import latest_versions
from pointcluster.plans.common import saved_model, trips
from pointcluster.plans.sql import VALID_PICKUP, nearest_ctes

PICKUP_MODEL = 203


def cluster_outline_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """One convex polygon for each hot spot, around its pickups inside the city box."""
    points = filter_bbox(pickup_points(trips(spark, data_dir)))
    return convex_outlines(assign_nearest(points, saved_model(spark, data_dir, PICKUP_MODEL), distance_col=None))


def expected_demand(pickups: DataFrame) -> DataFrame:
    """``cluster_id, hour_start, expected_trips`` for the seven days after the last pickup's date.

    ``pickups`` has one row for each trip: ``cluster_id, pickup_ts``. A cluster's expected
    trips are its mean over all past hours of the same weekday and hour of day, from the
    first to the last date, both whole. Hours without trips count as 0 without being
    created: the mean is the sum over the number of such weekdays. It is null if the
    past has none.
    """
    hour = F.date_trunc("hour", "pickup_ts").cast("timestamp_ntz")
    hourly = pickups.groupBy("cluster_id", hour.alias("hour")).agg(F.count(F.lit(1)).alias("trips"))
    # One row for each cluster and hour of the calendar is left, however many trips there are.
    everywhere = Window.partitionBy(F.lit(0))
    hourly = hourly.select(
        "cluster_id",
        "trips",
        (F.weekday("hour") * 24 + F.hour("hour")).alias("slot"),
        F.min(F.to_date("hour")).over(everywhere).alias("first"),
        F.max(F.to_date("hour")).over(everywhere).alias("last"),
    )
    usual = hourly.groupBy("cluster_id", "first", "last", "slot").agg(F.sum("trips").alias("trips"))
    clusters = usual.groupBy("cluster_id", "first", "last").agg(F.map_from_entries(F.collect_list(F.struct("slot", "trips"))).alias("usual"))
    ahead = clusters.select("*", F.explode(F.sequence(F.lit(0), F.lit(7 * 24 - 1))).alias("ahead"))
    day = F.date_add("last", (F.floor(F.col("ahead") / 24) + 1).cast("int"))
    start = day.cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("ahead") % 24)
    weeks = F.floor(F.datediff(day, "first") / 7)
    trips_then = F.coalesce(F.try_element_at("usual", F.weekday(day) * 24 + F.col("ahead") % 24), F.lit(0))
    return ahead.select("cluster_id", start.alias("hour_start"), F.when(weeks > 0, trips_then / weeks).alias("expected_trips"))


def hotspot_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next week's expected trips for each hot spot and hour."""
    latest = latest_versions(pickup_points(trips(spark, data_dir), ["pickup_ts", "received_at"]))
    return expected_demand(assign_nearest(latest, saved_model(spark, data_dir, PICKUP_MODEL), distance_col=None))


HOTSPOT_DEMAND_FORECAST_SQL = f"""
WITH pts AS (
  SELECT trip_id AS rid, arg_max(pickup_longitude, received_at) AS x, arg_max(pickup_latitude, received_at) AS y,
         arg_max(pickup_ts, received_at) AS pickup_ts
  FROM taxi_trips WHERE {VALID_PICKUP} GROUP BY trip_id),
{nearest_ctes('pts', PICKUP_MODEL)},
span AS (SELECT CAST(min(pickup_ts) AS DATE) AS first, CAST(max(pickup_ts) AS DATE) AS last FROM pts),
past AS (SELECT cluster_id, h FROM (SELECT DISTINCT cluster_id FROM near),
         (SELECT unnest(generate_series(CAST(first AS TIMESTAMP), last + INTERVAL 23 HOUR, INTERVAL 1 HOUR)) AS h FROM span)),
counts AS (SELECT cluster_id, date_trunc('hour', pickup_ts) AS h, count(*) AS n FROM near GROUP BY ALL),
means AS (SELECT cluster_id, dayofweek(h) AS d, hour(h) AS hr, avg(coalesce(n, 0)) AS mean
          FROM past LEFT JOIN counts USING (cluster_id, h) GROUP BY ALL),
ahead AS (SELECT cluster_id, a FROM (SELECT DISTINCT cluster_id FROM near),
          (SELECT unnest(generate_series(last + INTERVAL 1 DAY, last + INTERVAL 191 HOUR, INTERVAL 1 HOUR)) AS a FROM span))
SELECT ahead.cluster_id, a AS hour_start, mean AS expected_trips
FROM ahead LEFT JOIN means ON ahead.cluster_id = means.cluster_id AND dayofweek(a) = d AND hour(a) = hr
"""


def with_next_trip(cab_trips: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next``, the ``columns`` of the same cab's next trip by pickup time and trip id; null after the last.

    Trips are ordered within one cab's day. The last one of a day takes the first trip
    of the cab's next active day from a table with one row for each cab and day, so no
    task holds all trips of a busy cab.
    """
    days = ["medallion", "_day"]
    rows = cab_trips.withColumn("_day", F.to_date("pickup_ts")).withColumn("_own", F.struct("pickup_ts", "trip_id", *columns))
    first = rows.groupBy(*days).agg(F.min("_own").alias("_first"))
    first = first.select(*days, F.lead("_first").over(Window.partitionBy("medallion").orderBy("_day")).alias("_following"))
    own_next = F.lead("_own").over(Window.partitionBy(*days).orderBy("pickup_ts", "trip_id"))
    return (
        rows.withColumn("_next", own_next)
        .join(first, days, "left")
        .withColumn("next", F.coalesce("_next", "_following"))
        .drop("_day", "_own", "_next", "_following")
    )


def cab_wait_by_dropoff_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Waits of cabs from a drop-off to their next pickup, for the hot spot nearest to the drop-off.

    ``waits`` counts them, ``median_wait_s`` is the exact median, and ``same_cluster`` counts
    next pickups at the same hot spot. A wait without a drop-off time or place, or below
    zero, is left out, but its trip still follows the one before.
    """
    model = saved_model(spark, data_dir, PICKUP_MODEL)
    pickup = ["pickup_longitude", "pickup_latitude"]
    dropoff = ["dropoff_longitude", "dropoff_latitude"]
    columns = ["trip_id", "medallion", "pickup_ts", "dropoff_ts", *pickup, *dropoff]
    latest = latest_versions(trips(spark, data_dir).select(*columns, "received_at")).drop("received_at")
    followed = with_next_trip(latest, pickup)
    wait = (F.unix_micros(F.col("next.pickup_ts").cast("timestamp")) - F.unix_micros(F.col("dropoff_ts").cast("timestamp"))) / 1e6
    waits = valid_points(followed.withColumn("wait", wait), dropoff).where("wait >= 0")
    ended = assign_nearest(waits, model, dropoff, distance_col=None)
    begun = assign_nearest(
        ended.select("cluster_id", "wait", *[F.col(f"next.{name}").alias(name) for name in pickup]), model, pickup, "next_cluster", None
    )
    same = is_valid_pair(*map(F.col, pickup)) & (F.col("next_cluster") == F.col("cluster_id"))
    # Equal waits are counted first, so few rows are left to sort.
    counted = begun.groupBy("cluster_id", "wait").agg(F.count(F.lit(1)).alias("waits"), F.count_if(same).alias("same_cluster"))
    sums = counted.groupBy("cluster_id").agg(F.sum("waits").alias("waits"), F.sum("same_cluster").alias("same_cluster"))
    medians = exact_medians(counted, "cluster_id", "wait", "waits", width=3600.0)
    return sums.join(medians, "cluster_id").select("cluster_id", "waits", F.col("median").alias("median_wait_s"), "same_cluster")


CAB_WAIT_BY_DROPOFF_CLUSTER_SQL = f"""
WITH latest AS (
  SELECT DISTINCT ON (trip_id) trip_id, medallion, pickup_ts, dropoff_ts, pickup_longitude AS px, pickup_latitude AS py,
         dropoff_longitude AS dx, dropoff_latitude AS dy
  FROM taxi_trips ORDER BY trip_id, received_at DESC),
followed AS (
  SELECT *, lead(pickup_ts) OVER w AS next_ts, lead(px) OVER w AS nx, lead(py) OVER w AS ny
  FROM latest WINDOW w AS (PARTITION BY medallion ORDER BY pickup_ts, trip_id)),
waits AS (
  SELECT trip_id AS rid, dx AS x, dy AS y, nx, ny, epoch_us(next_ts) / 1e6 - epoch_us(dropoff_ts) / 1e6 AS wait
  FROM followed WHERE next_ts >= dropoff_ts AND isfinite(dx) AND isfinite(dy) AND dx <> 0 AND dy <> 0),
{nearest_ctes('waits', PICKUP_MODEL, out='ended')},
nexts AS (SELECT rid, nx AS x, ny AS y FROM waits WHERE isfinite(nx) AND isfinite(ny) AND nx <> 0 AND ny <> 0),
{nearest_ctes('nexts', PICKUP_MODEL, out='begun')}
SELECT e.cluster_id, count(*) AS waits, median(e.wait) AS median_wait_s,
       count(*) FILTER (b.cluster_id = e.cluster_id) AS same_cluster
FROM ended e LEFT JOIN begun b USING (rid) GROUP BY e.cluster_id
"""
