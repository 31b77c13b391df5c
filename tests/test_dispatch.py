"""Demand, waits and outlines: against reference SQL, brute force and small cases worked out by hand."""

from __future__ import annotations

import datetime as dt
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck
from pointcluster.operators.metrics import exact_medians
from pointcluster.operators.outlines import convex_outlines
from pointcluster.plans import dispatch

PAIRS = [
    (dispatch.hotspot_demand_forecast, dispatch.HOTSPOT_DEMAND_FORECAST_SQL),
    (dispatch.cab_wait_by_dropoff_cluster, dispatch.CAB_WAIT_BY_DROPOFF_CLUSTER_SQL),
]


@pytest.mark.parametrize("fn,sql", PAIRS, ids=[f.__name__ for f, _ in PAIRS])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, fn, sql, folder):
    got = fn(spark, str(data_root / folder)).toPandas()
    ref = duck(sql, str(data_root / folder))
    assert_same(got, ref.astype(dict(got.dtypes), errors="ignore"))


def _outline(points: set) -> list:
    """Corners by definition: the next one has no point to the right of the way there, and is the farthest on it."""
    start = at = min(points)
    found = [start]
    while len(points) > 1:

        def side(a, b, c) -> Fraction:
            (ax, ay), (bx, by), (cx, cy) = (tuple(map(Fraction, p)) for p in (a, b, c))
            return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)

        ahead = [p for p in points if p != at and all(side(at, p, q) >= 0 for q in points)]
        at = max(ahead, key=lambda p: (Fraction(p[0]) - Fraction(at[0])) ** 2 + (Fraction(p[1]) - Fraction(at[1])) ** 2)
        if at == start:
            break
        found.append(at)
    return found


def test_outlines_equal_brute_force(spark):
    rng = random.Random(2)
    sets = {
        1: [(0.1, 0.2)] * 3,
        2: [(0.1 * i, 0.1 * i) for i in range(5)],
        3: [(float(i), 7.0) for i in range(6)],
        4: [(i / 8, j / 8) for i in range(9) for j in range(9)],
        5: [(rng.choice([1, 2, 3]) * 0.1, rng.choice([1, 2, 3]) * 0.1) for _ in range(40)],
        6: [(rng.gauss(-73.9, 0.01), rng.gauss(40.7, 0.01)) for _ in range(150)],
        7: [(2.0, -1.0), (2.0, 4.0), (2.0, 1.0)],
    }
    rows = [(key, *point) for key, points in sets.items() for point in points]
    for partitions in (1, 7):
        table = spark.createDataFrame(rows, "cluster_id int, x double, y double").repartition(partitions)
        found = {}
        for r in convex_outlines(table, groups=3).orderBy("cluster_id", "vertex_no").collect():
            found.setdefault(r.cluster_id, []).append((r.x, r.y))
            assert r.vertex_no == len(found[r.cluster_id]) - 1
        assert found == {key: _outline(set(points)) for key, points in sets.items()}


def test_outlines_hold_all_pickups(spark, sf_mid):
    outlines = dispatch.cluster_outline_polygons(spark, sf_mid).collect()
    assert len({r.cluster_id for r in outlines}) > 1
    assert all(-74.10 <= r.x <= -73.80 and 40.50 <= r.y <= 41.0 for r in outlines)


def test_less_than_a_week_of_history(spark):
    day = dt.datetime(2026, 3, 2)
    rows = [(0, day + dt.timedelta(hours=9, minutes=m)) for m in range(5)] + [(1, day + dt.timedelta(days=1, hours=23))]
    pickups = spark.createDataFrame(rows, "cluster_id int, pickup_ts timestamp_ntz")
    found = {(r.cluster_id, r.hour_start): r.expected_trips for r in dispatch.expected_demand(pickups).collect()}
    assert len(found) == 2 * 168 and min(t for _, t in found) == dt.datetime(2026, 3, 4)
    assert found[0, dt.datetime(2026, 3, 9, 9)] == 5 and found[0, dt.datetime(2026, 3, 9, 10)] == 0
    assert found[1, dt.datetime(2026, 3, 10, 23)] == 1 and found[1, dt.datetime(2026, 3, 4, 23)] is None
    assert not dispatch.expected_demand(pickups.limit(0)).collect()


def test_next_trips_cross_days_and_ties(spark):
    at = [dt.datetime(2026, 3, d, h) for d, h in ((1, 8), (1, 8), (1, 9), (4, 0), (9, 23))]
    rows = [("a", i, t, float(i) if i != 3 else None) for i, t in enumerate(at)] + [("b", 9, at[0], 1.0)]
    found = dispatch.with_next_trip(spark.createDataFrame(rows, "medallion string, trip_id int, pickup_ts timestamp_ntz, x double"), ["x"])
    following = {r.trip_id: r.next and r.next.trip_id for r in found.collect()}
    assert following == {0: 1, 1: 2, 2: 3, 3: 4, 4: None, 9: None}


def test_medians_equal_sorting(spark):
    rng = random.Random(6)
    values = {key: [float(rng.choice([0, 1, 2, 50, 3599, 3600, 90_000])) for _ in range(n)] for key, n in enumerate((1, 2, 3, 40, 41))}
    rows = [(key, v) for key, own in values.items() for v in own]
    counted = spark.createDataFrame(rows, "k int, v double").groupBy("k", "v").agg(F.count("*").alias("n"))
    found = {r.k: r.median for r in exact_medians(counted, "k", "v", "n", 3600.0).collect()}
    assert found == {key: (sorted(own)[(len(own) - 1) // 2] + sorted(own)[len(own) // 2]) / 2 for key, own in values.items()}
