"""Streaming jobs on small hand-built arrival batches, with a restart in between."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import functions as F

from pointcluster.streaming import jobs

SCHEMA = (
    "trip_id BIGINT, pickup_ts TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ, "
    "pickup_longitude DOUBLE, pickup_latitude DOUBLE, fare_amount DOUBLE, total_amount DOUBLE"
)
MODEL = [(0, [-74.0, 40.7]), (1, [-73.8, 40.6])]
T0 = dt.datetime(2026, 3, 1, 10, 0, 0)


def ts(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def _deliver(spark, root, batches, first=0):
    """Write each batch as its own folder, oldest first, as an arriving feed would."""
    for i, rows in enumerate(batches, start=first):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{root}/source/{i:05d}")
        time.sleep(0.02)


def _run(spark, root, start):
    schema = spark.createDataFrame([], SCHEMA).schema
    jobs.run_available(start(jobs.trip_stream(spark, f"{root}/source/*", schema)))


def test_first_arrival_wins_even_within_one_batch(spark, tmp_out):
    batch1 = [
        (1, ts(0), ts(40), -74.0, 40.7, 12.0, 15.0),  # correction, stored first in the file
        (1, ts(0), ts(20), -74.0, 40.7, 10.0, 13.0),  # the first arrival
        (2, ts(5), ts(25), -73.8, 40.6, 7.0, 9.0),
        (2, ts(5), ts(25), -73.8, 40.6, 7.0, 9.0),  # identical repeat
    ]
    batch2 = [(1, ts(0), ts(300), -74.0, 40.7, 11.0, 14.0), (3, ts(200), ts(230), -74.0, 40.7, 5.0, 6.0)]

    def start(stream):
        return jobs.first_arrivals(stream, f"{tmp_out}/first", f"{tmp_out}/ckpt")

    _deliver(spark, tmp_out, [batch1])
    _run(spark, tmp_out, start)
    _deliver(spark, tmp_out, [batch2], first=1)
    _run(spark, tmp_out, start)
    _run(spark, tmp_out, start)  # a rerun with nothing new emits nothing
    got = sorted(
        (r["trip_id"], r["received_at"], r["fare_amount"])
        for r in spark.read.schema(jobs.FIRST_ARRIVAL_SCHEMA).parquet(f"{tmp_out}/first").collect()
    )
    assert got == [(1, ts(20), 10.0), (2, ts(25), 7.0), (3, ts(230), 5.0)]


def test_window_counts_respect_the_deadline_across_batches(spark, tmp_out):
    deadline = ts(15) + dt.timedelta(hours=2)  # window [10:00, 10:15) closes, plus two hours
    batch1 = [
        (1, ts(1), ts(10), -74.0, 40.7, 1.0, 1.0),
        (1, ts(1), ts(50), -74.0, 40.7, 1.0, 1.0),  # same trip again: counted once
        (2, ts(2), ts(11), -73.8, 40.6, 1.0, 1.0),
        (5, ts(30), ts(40), -74.0, 40.7, 1.0, 1.0),
    ]
    batch2 = [
        (3, ts(3), deadline, -74.0, 40.7, 1.0, 1.0),  # exactly at the deadline: counts
        (6, ts(200), deadline, -74.0, 40.7, 1.0, 1.0),
    ]
    batch3 = [
        (4, ts(4), deadline + dt.timedelta(microseconds=1), -74.0, 40.7, 1.0, 1.0),  # too late
        (7, ts(400), ts(410), -73.8, 40.6, 1.0, 1.0),
    ]

    def start(stream):
        return jobs.windowed_counts(stream, MODEL, f"{tmp_out}/windows", f"{tmp_out}/ckpt")

    _deliver(spark, tmp_out, [batch1, batch2])
    _run(spark, tmp_out, start)
    # Exactly at the deadline, another row can still count.
    assert not any(r["final"] for r in jobs.read_windows(spark, f"{tmp_out}/windows").collect())
    _deliver(spark, tmp_out, [batch3], first=2)
    _run(spark, tmp_out, start)
    got = {
        (r["window_start"], r["cluster_id"]): (r["trips"], r["final"])
        for r in jobs.read_windows(spark, f"{tmp_out}/windows").collect()
    }
    assert got == {
        (ts(0), 0): (2, True),
        (ts(0), 1): (1, True),
        (ts(30), 0): (1, True),
        (ts(195), 0): (1, True),
        (ts(390), 1): (1, False),
    }


def test_a_pickup_far_ahead_makes_no_other_row_late(spark, tmp_out):
    month = 30 * 24 * 60
    batches = [
        [(1, ts(month), ts(1), -74.0, 40.7, 1.0, 1.0), (2, ts(1), ts(2), -74.0, 40.7, 1.0, 1.0)],
        [(3, ts(20), ts(30), -74.0, 40.7, 1.0, 1.0)],
        [(4, ts(300), ts(310), -73.8, 40.6, 1.0, 1.0), (1, ts(month), ts(311), -74.0, 40.7, 1.0, 1.0)],
        [(5, ts(320), ts(330), -74.0, 40.7, 1.0, 1.0)],
    ]

    def start(stream):
        return jobs.windowed_counts(stream, MODEL, f"{tmp_out}/windows", f"{tmp_out}/ckpt")

    _deliver(spark, tmp_out, batches[:2])
    _run(spark, tmp_out, start)
    _deliver(spark, tmp_out, batches[2:], first=2)
    _run(spark, tmp_out, start)
    got = {
        (r["window_start"], r["cluster_id"]): r["trips"] for r in spark.read.parquet(f"{tmp_out}/windows").collect()
    }
    assert got == {(ts(0), 0): 1, (ts(15), 0): 1, (ts(300), 1): 1, (ts(315), 0): 1, (ts(month), 0): 1}


def test_rows_are_routed_with_reasons_and_counted(spark, tmp_out):
    batch1 = [
        (1, ts(0), ts(5), -74.0, 40.7, 1.0, 1.0),
        (2, ts(0), ts(5), None, 40.7, 1.0, 1.0),
        (3, ts(0), ts(5), float("nan"), 40.7, 1.0, 1.0),
        (4, ts(0), ts(5), -0.0, 40.7, 1.0, 1.0),
    ]
    batch2 = [(5, ts(0), ts(9), -73.8, 40.6, 1.0, 1.0), (5, ts(0), ts(9), -73.8, 40.6, 1.0, 1.0)]

    def route(stream):
        return jobs.route_rows(stream, f"{tmp_out}/good", f"{tmp_out}/bad", f"{tmp_out}/ckpt")

    def count(stream):
        return jobs.assign_counts(stream, MODEL, f"{tmp_out}/counts", f"{tmp_out}/ckpt2")

    _deliver(spark, tmp_out, [batch1])
    _run(spark, tmp_out, route)
    _run(spark, tmp_out, count)
    _deliver(spark, tmp_out, [batch2], first=1)
    _run(spark, tmp_out, route)
    _run(spark, tmp_out, count)
    bad = {r["trip_id"]: r["reason"] for r in spark.read.parquet(f"{tmp_out}/bad").collect()}
    assert bad == {2: "null", 3: "not_finite", 4: "zero"}
    good = sorted(r["trip_id"] for r in spark.read.parquet(f"{tmp_out}/good").collect())
    assert good == [1, 5, 5]
    counts = {r["cluster_id"]: r["n"] for r in spark.read.parquet(f"{tmp_out}/counts").collect()}
    assert counts == {0: 1, 1: 2}


def test_online_centres_move_toward_each_batch(spark, tmp_out):
    batch = [(i, ts(0), ts(1), -74.0 + 0.001 * i, 40.7, 1.0, 1.0) for i in range(1, 5)]

    def start(stream):
        return jobs.online_centroids(stream, MODEL, {0: 4, 1: 10}, f"{tmp_out}/models", f"{tmp_out}/ckpt")

    _deliver(spark, tmp_out, [batch])
    _run(spark, tmp_out, start)
    rows = spark.read.parquet(f"{tmp_out}/models").filter(F.col("version") == 1).orderBy("cluster_id").collect()
    xs = [-74.0 + 0.001 * i for i in range(1, 5)]
    assert rows[0]["n"] == 8
    assert abs(rows[0]["center"][0] - (-74.0 * 4 + sum(xs)) / 8) < 1e-12
    assert list(rows[1]["center"]) == [-73.8, 40.6] and rows[1]["n"] == 10


def test_first_arrivals_run_no_python_for_each_trip(spark, tmp_out, capsys):
    _deliver(spark, tmp_out, [[(i, ts(0), ts(1), -74.0, 40.7, 1.0, 1.0) for i in range(20)]])
    schema = spark.createDataFrame([], SCHEMA).schema
    query = jobs.first_arrivals(jobs.trip_stream(spark, f"{tmp_out}/source/*", schema), f"{tmp_out}/first", f"{tmp_out}/ckpt")
    jobs.run_available(query)
    query.explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and "Pandas" not in plan
    assert spark.read.parquet(f"{tmp_out}/first").count() == 20


def test_windows_are_counted_once_for_each_upsert(spark, tmp_out, monkeypatch):
    kept, upsert = [], jobs.upsert_by_key

    def watched(spark, path, rows, keys, partition_col):
        kept.append(rows.is_cached)
        upsert(spark, path, rows, keys, partition_col=partition_col)

    monkeypatch.setattr(jobs, "upsert_by_key", watched)
    _deliver(spark, tmp_out, [[(1, ts(0), ts(1), -74.0, 40.7, 1.0, 1.0)], [(2, ts(1), ts(2), -74.0, 40.7, 1.0, 1.0)]])
    _run(spark, tmp_out, lambda stream: jobs.windowed_counts(stream, MODEL, f"{tmp_out}/windows", f"{tmp_out}/ckpt"))
    assert kept and all(kept)
    assert [r["trips"] for r in jobs.read_windows(spark, f"{tmp_out}/windows").collect()] == [2]
