"""Shared cabs and significant places: against reference SQL and small cases worked out by hand."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck
from pointcluster.plans import sharing

PAIRS = [
    (sharing.shareable_trips_by_cluster, sharing.SHAREABLE_TRIPS_BY_CLUSTER_SQL),
    (sharing.significant_hotspots, sharing.SIGNIFICANT_HOTSPOTS_SQL),
]


@pytest.mark.parametrize("fn,sql", PAIRS, ids=[f.__name__ for f, _ in PAIRS])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, fn, sql, folder):
    got = fn(spark, str(data_root / folder)).toPandas()
    assert len(got)
    assert_same(got, duck(sql, str(data_root / folder)), tol=1e-8)


def test_company_equals_all_pairs(spark):
    rng = random.Random(4)
    start = dt.datetime(2026, 3, 1)
    rows = []
    for i in range(600):
        # Steps of the limits themselves, so that many pairs lie exactly on them.
        time = start + dt.timedelta(seconds=rng.choice([0, 100, 300, 301, 600, 5000, 9000]))
        x, y, u, v = (base + rng.choice([0, 0.004, 0.01, 0.02, 0.05, 0.3, 7.0]) for base in (-74.0, 40.0, -73.5, 40.5))
        rows.append((i, i % 3, time, x, y, u, v))
    rows += [(1000 + i, 3, start, 1e300 * (i + 1), 1.0, 1.0, 1.0) for i in range(3)]

    def fits(a: tuple, b: tuple) -> bool:
        far = [((a[i] - b[i]) * (a[i] - b[i]) + (a[i + 1] - b[i + 1]) * (a[i + 1] - b[i + 1])) ** 0.5 for i in (3, 5)]
        return a[0] != b[0] and abs((a[2] - b[2]).total_seconds()) <= 300 and max(far) <= 0.01

    expected = {k: [0, 0] for k in range(4)}
    for a in rows:
        expected[a[1]][0] += 1
        expected[a[1]][1] += any(fits(a, b) for b in rows)
    assert 0 < expected[0][1] < expected[0][0]
    columns = ", ".join(f"{name} double" for name in (*sharing.PICKUP, *sharing.DROPOFF))
    rides = spark.createDataFrame(rows, f"trip_id long, cluster_id int, pickup_ts timestamp_ntz, {columns}")
    assert {r.cluster_id: [r.trips, r.shareable] for r in sharing.with_company(rides).collect()} == expected


def _shuffled_rows(plan) -> int:
    """Rows that the exchanges of a finished plan have written."""
    name = plan.nodeName()
    if name == "AdaptiveSparkPlan":
        return _shuffled_rows(plan.executedPlan())
    if name.endswith("QueryStage"):
        return _shuffled_rows(plan.plan())
    if name == "ReusedExchange":
        return 0
    own = plan.metrics().apply("shuffleRecordsWritten").value() if name == "Exchange" else 0
    return own + sum(_shuffled_rows(plan.children().apply(i)) for i in range(plan.children().size()))


def test_lonely_trips_are_sent_to_few_cells(spark):
    rng = random.Random(5)
    start = dt.datetime(2026, 3, 1)
    rows = [(i, i % 3, start + dt.timedelta(seconds=rng.random() * 1e6), *(rng.uniform(10, 80) for _ in range(4))) for i in range(2000)]
    rows += [(2000, 0, start, 5.0, 5.0, 5.0, 5.0), (2001, 0, start, 5.0069, 5.0, 5.0, 5.0)]
    columns = ", ".join(f"{name} double" for name in (*sharing.PICKUP, *sharing.DROPOFF))
    rides = spark.createDataFrame(rows, f"trip_id long, cluster_id int, pickup_ts timestamp_ntz, {columns}")
    broadcast = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(broadcast)
    spark.conf.set(broadcast, "-1")
    try:
        company = sharing.with_company(rides)
        assert sum(r.shareable for r in company.collect()) == 2
        assert 3 * len(rows) < _shuffled_rows(company._jdf.queryExecution().executedPlan()) < 12 * len(rows)
    finally:
        spark.conf.set(broadcast, before)


def test_equal_or_no_cells_have_no_hot_spot(spark):
    day = dt.date(2026, 3, 1)
    rows = [(i * 50 + j, -74.095 + i / 100, 40.505 + j / 100, day) for i in range(30) for j in range(50)]
    pickups = spark.createDataFrame(rows, "trip_id long, x double, y double, day date")
    assert sharing.busy_cells(pickups).count() == 0
    assert sharing.busy_cells(pickups.where(F.lit(False))).count() == 0
    busy = sharing.busy_cells(pickups.where("trip_id = 0")).collect()
    assert sorted((r.ix, r.iy, r.trips) for r in busy) == [(0, 0, 1), (0, 1, 0), (1, 0, 0), (1, 1, 0)]
