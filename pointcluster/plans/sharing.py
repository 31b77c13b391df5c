"""Trips that could have shared a cab, and places that are busier than chance allows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pointcluster.functions.geometry import distance_to
from pointcluster.operators.assign import assign_nearest
from pointcluster.operators.prepare import filter_bbox, valid_points
from pointcluster.operators.quality import latest_versions
from pointcluster.plans.common import saved_model, trips
from pointcluster.plans.sql import model_cte

PICKUP_MODEL = 203
PICKUP, DROPOFF = ["pickup_longitude", "pickup_latitude"], ["dropoff_longitude", "dropoff_latitude"]


def _cells(values: list[Column], sides: list[float]) -> list[Column]:
    # rint keeps a double, so places far off the map don't all end in the largest integer.
    return [F.rint(value / side) for value, side in zip(values, sides)]


def with_company(rides: DataFrame, seconds: float = 300.0, degrees: float = 0.01) -> DataFrame:
    """Count ``trips`` and ``shareable`` ones for each ``cluster_id``.

    ``rides`` has one row for each trip, with ``trip_id``, ``pickup_ts`` and valid pickup
    and drop-off coordinates. A trip is shareable if another one begins within ``seconds``
    and both its ends lie within ``degrees``.

    Trips in the same small cell of time, pickup and drop-off always fit, so a crowded cell
    is only counted. Trips alone in their cell, at most one for each cell however busy the
    place, look for company in the larger cells that they can reach, and stop at the first.
    """
    at = F.unix_micros(F.col("pickup_ts").cast("timestamp"))
    rides = rides.select("trip_id", "cluster_id", at.alias("at"), *PICKUP, *DROPOFF)
    places = [F.col(name) for name in (*PICKUP, *DROPOFF)]
    micros = seconds * 1e6

    small = [f"_small{i}" for i in range(5)]
    keys = _cells([F.col("at"), *places], [0.99 * micros, *[0.7 * degrees] * 4])
    ride = F.struct("trip_id", "at", *PICKUP, *DROPOFF)
    counted = rides.groupBy(*[key.alias(name) for key, name in zip(keys, small)], "cluster_id").agg(
        F.count(F.lit(1)).alias("trips"), F.min(ride).alias("ride")
    )
    together = F.sum("trips").over(Window.partitionBy(*small))
    counted = counted.select("cluster_id", "trips", "ride", (together > 1).alias("crowded"))

    reach = {"at": micros, **dict.fromkeys((*PICKUP, *DROPOFF), degrees)}

    def in_large_cells(rows: DataFrame, wide: list[str]) -> DataFrame:
        """Each row once for every large cell within reach along ``wide``; ``cell`` is a hash, as pairs are compared anyway."""
        for name, far in reach.items():
            # A little more than the reach, so that rounding loses nothing.
            ends = [F.col(name) + way * 1.01 * far for way in (-1, 1)] if name in wide else [F.col(name)]
            cells = _cells(ends, [4 * far] * len(ends))
            rows = rows.withColumn(f"_{name}", F.explode(F.array_distinct(F.array(*cells))) if name in wide else cells[0])
        return rows.withColumn("cell", F.xxhash64(*(f"_{name}" for name in reach))).drop(*(f"_{name}" for name in reach))

    # Each side goes to the neighbouring cells along other axes, which takes far fewer copies than one side along all.
    alone = counted.where(~F.col("crowded")).select("cluster_id", "ride.*")
    a = in_large_cells(alone, ["at", *PICKUP]).alias("a")
    b = in_large_cells(rides.drop("cluster_id"), DROPOFF).alias("b")

    def near(names: list[str]) -> Column:
        return distance_to([F.col(f"a.{n}") for n in names], [F.col(f"b.{n}") for n in names]) <= degrees

    fits = (F.abs(F.col("a.at") - F.col("b.at")) <= micros) & near(PICKUP) & near(DROPOFF)
    condition = (F.col("a.cell") == F.col("b.cell")) & (F.col("a.trip_id") != F.col("b.trip_id")) & fits
    found = a.join(b, condition, "left_semi").select("cluster_id", "trip_id").distinct()

    sums = counted.groupBy("cluster_id").agg(F.sum("trips").alias("trips"), F.sum(F.when(F.col("crowded"), F.col("trips")).otherwise(0)).alias("crowd"))
    joined = found.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("joined"))
    return sums.join(joined, "cluster_id", "left").select("cluster_id", "trips", (F.col("crowd") + F.coalesce("joined", F.lit(0))).alias("shareable"))


def shareable_trips_by_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each hot spot, its trips and how many of them could have shared a cab with another."""
    latest = latest_versions(trips(spark, data_dir).select("trip_id", "received_at", "pickup_ts", *PICKUP, *DROPOFF))
    rides = valid_points(valid_points(latest, PICKUP), DROPOFF)
    return with_company(assign_nearest(rides, saved_model(spark, data_dir, PICKUP_MODEL), PICKUP, distance_col=None))


SHAREABLE_TRIPS_BY_CLUSTER_SQL = f"""
WITH {model_cte(PICKUP_MODEL)},
latest AS (
  SELECT DISTINCT ON (trip_id) trip_id, pickup_ts AS t, pickup_longitude AS px, pickup_latitude AS py,
         dropoff_longitude AS dx, dropoff_latitude AS dy
  FROM taxi_trips ORDER BY trip_id, received_at DESC),
rides AS (
  SELECT * FROM latest WHERE isfinite(px) AND isfinite(py) AND isfinite(dx) AND isfinite(dy)
    AND px <> 0 AND py <> 0 AND dx <> 0 AND dy <> 0),
near AS (
  SELECT trip_id, arg_min(cluster_id, (sqrt((px - cx) * (px - cx) + (py - cy) * (py - cy)), cluster_id)) AS cluster_id
  FROM rides CROSS JOIN m GROUP BY trip_id),
pairs AS (
  SELECT DISTINCT a.trip_id FROM rides a JOIN rides b
    ON b.t BETWEEN a.t - INTERVAL 300 SECOND AND a.t + INTERVAL 300 SECOND
  WHERE a.trip_id <> b.trip_id
    AND sqrt((a.px - b.px) * (a.px - b.px) + (a.py - b.py) * (a.py - b.py)) <= 0.01
    AND sqrt((a.dx - b.dx) * (a.dx - b.dx) + (a.dy - b.dy) * (a.dy - b.dy)) <= 0.01)
SELECT cluster_id, count(*) AS trips, count(p.trip_id) AS shareable
FROM near LEFT JOIN pairs p USING (trip_id) GROUP BY cluster_id
"""


def busy_cells(pickups: DataFrame, least_z: float = 2.576, side: float = 0.01, origin=(-74.10, 40.50), size=(30, 50)) -> DataFrame:
    """Cells of place and day with significantly more trips around them than the city at large.

    ``pickups`` has ``trip_id, x, y, day`` inside the box of ``size`` cells from ``origin``;
    repeated rows don't matter. ``z`` is the Getis-Ord statistic of a cell and its neighbours
    in place and day, over all cells from the first to the last day. Empty cells count
    without being created: only those next to a trip can be significant.
    """
    ix, iy = (F.least(F.floor((F.col(c) - F.lit(o)) / F.lit(side)), F.lit(n - 1)).cast("int") for c, o, n in zip("xy", origin, size))
    cells = pickups.select("trip_id", "day", ix.alias("ix"), iy.alias("iy")).distinct().groupBy("day", "ix", "iy").agg(F.count(F.lit(1)).alias("trips"))
    city = cells.agg(
        F.struct(
            F.min("day").alias("first"), F.max("day").alias("last"), F.sum("trips").alias("total"),
            F.sum(F.col("trips").cast("double") * F.col("trips")).alias("squares"),
        )
    ).scalar()

    steps = F.array(*map(F.lit, (-1, 0, 1)))
    around = cells.select("*", F.explode(steps).alias("dx")).select("*", F.explode(steps).alias("dy")).select("*", F.explode(steps).alias("dt"))
    own = (F.col("dx") == 0) & (F.col("dy") == 0) & (F.col("dt") == 0)
    sums = (
        around.groupBy(F.date_add("day", F.col("dt")).alias("day"), (F.col("ix") + F.col("dx")).alias("ix"), (F.col("iy") + F.col("dy")).alias("iy"))
        .agg(F.sum(F.when(own, F.col("trips")).otherwise(0)).alias("trips"), F.sum("trips").alias("t"))
        .where(F.col("ix").between(0, size[0] - 1) & F.col("iy").between(0, size[1] - 1))
        .withColumn("city", city)
        .where(F.col("day").between(F.col("city.first"), F.col("city.last")))
    )

    def width(at: Column, first: Column, last: Column) -> Column:
        return 3 - (at == first).cast("int") - (at == last).cast("int")

    n = (F.datediff("city.last", "city.first") + 1) * F.lit(float(size[0] * size[1]))
    w = (
        width(F.col("ix"), F.lit(0), F.lit(size[0] - 1))
        * width(F.col("iy"), F.lit(0), F.lit(size[1] - 1))
        * width(F.col("day"), F.col("city.first"), F.col("city.last"))
    )
    mean = F.col("city.total") / n
    spread = F.sqrt(F.col("city.squares") / n - mean * mean)
    # Nothing stands out where all cells are equal.
    z = F.try_divide(F.col("t") - mean * w, spread * F.sqrt((n * w - w * w) / (n - 1)))
    return sums.select("day", "ix", "iy", "trips", z.alias("z")).where(F.col("z") >= least_z)


def significant_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places and days with significantly many pickups, without choosing a number of clusters."""
    inside = filter_bbox(trips(spark, data_dir), *PICKUP)
    return busy_cells(inside.select("trip_id", F.col(PICKUP[0]).alias("x"), F.col(PICKUP[1]).alias("y"), F.to_date("pickup_ts").alias("day")))


SIGNIFICANT_HOTSPOTS_SQL = """
WITH trips AS (
  SELECT DISTINCT trip_id, CAST(pickup_ts AS DATE) AS day,
         least(floor((pickup_longitude + 74.10::DOUBLE) / 0.01::DOUBLE), 29)::INT AS ix,
         least(floor((pickup_latitude - 40.50::DOUBLE) / 0.01::DOUBLE), 49)::INT AS iy
  FROM taxi_trips WHERE pickup_longitude BETWEEN -74.10 AND -73.80 AND pickup_latitude BETWEEN 40.50 AND 41.0),
days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM trips),
cube AS (
  SELECT day, ix::INT AS ix, iy::INT AS iy, count(trip_id) AS trips
  FROM days CROSS JOIN range(30) a(ix) CROSS JOIN range(50) b(iy) LEFT JOIN trips USING (day, ix, iy) GROUP BY ALL),
city AS (SELECT count(*)::DOUBLE AS n, avg(trips) AS m, stddev_pop(trips) AS s FROM cube),
sums AS (
  SELECT c.day, c.ix, c.iy, any_value(c.trips) AS trips, count(*) AS w, sum(o.trips) AS t
  FROM cube c JOIN (SELECT day + d::INT AS day, ix + i AS ix, iy + j AS iy, trips
                    FROM cube, range(-1, 2) x(d), range(-1, 2) y(i), range(-1, 2) z(j)) o USING (day, ix, iy)
  GROUP BY ALL)
SELECT day, ix, iy, trips, (t - m * w) / (s * sqrt((n * w - w * w) / (n - 1))) AS z
FROM sums CROSS JOIN city WHERE s > 0 AND z >= 2.576
"""
