"""Small hand-built inputs for the preparation, report and file operators."""

from __future__ import annotations

import datetime
import math
import pathlib

import pytest
from pyspark.sql import functions as F

from pointcluster.functions.labels import color_of
from pointcluster.operators.feed import pickup_lines
from pointcluster.operators.prepare import drop_zero_coordinates, filter_bbox, validate_points
from pointcluster.operators.quality import quality_report
from pointcluster.operators.report import (
    collapse_adjacent,
    distinct_centers,
    keep_complete_records,
    label_by_center,
    scatter_grid,
)
from pointcluster.sources.csv import read_points, write_csv, write_points
from pointcluster.sources.models import MODEL_SCHEMA, load_models, save_models, upsert_model_version


def test_zero_coordinates_are_dropped(spark):
    rows = [(-73.99, 40.73), (0.0, 40.73), (-73.99, 0.0), (0.0, 0.0), (-0.0, 40.73), (None, 40.73), (float("nan"), 40.7)]
    df = spark.createDataFrame(rows, "pickup_longitude DOUBLE, pickup_latitude DOUBLE")
    kept = drop_zero_coordinates(df).collect()
    assert [(r[0], r[1]) for r in kept if not math.isnan(r[0])] == [(-73.99, 40.73)]
    assert len(kept) == 2  # NaN is not zero
    reasons = [r["reason"] for r in validate_points(df).collect()]
    assert reasons == [None, "zero", "zero", "zero", "zero", "null", "not_finite"]


def test_only_identical_rows_are_repeated(spark):
    """Different records of one trip and arrival time, or with neither, are no copies."""
    fields = "trip_id STRING, received_at TIMESTAMP, pickup_ts TIMESTAMP, dropoff_ts TIMESTAMP, pickup_longitude DOUBLE, pickup_latitude DOUBLE"
    at = datetime.datetime(2024, 1, 1)
    rows = [("a", at, at, at, -74.0, 40.7), ("a", at, at, at, -73.9, 40.7), ("a", at, at, at, -73.9, 40.7)]
    rows += [(None, None, at, at, -74.0, None), (None, None, at, at, None, -74.0), ("a", at + datetime.timedelta(1), at, at, -74.0, 40.7)]
    found = {r.issue: r.rows for r in quality_report(spark.createDataFrame(rows, fields)).collect()}
    assert (found["all"], found["repeated"], found["corrected"]) == (6, 1, 1)


def test_complete_result_lines(spark):
    lines = ["1,2,3,4", "1,2,3", "1,2,3,", "1,2,3,4,,", "1,2,3,4,5", "", " 1 , 2,3,4", "1,2,x,4", "NaN,2,3,4"]
    df = spark.createDataFrame([(1, i, s) for i, s in enumerate(lines)], "run_id BIGINT, line_no BIGINT, line STRING")
    got = sorted(r["line_no"] for r in keep_complete_records(df).collect())
    assert got == [0, 3, 6]


def test_points_reader_strict_and_lenient(spark, tmp_out):
    path = pathlib.Path(tmp_out)
    path.mkdir(parents=True)
    (path / "part.csv").write_text("1,2\n1,2,extra\n1\nabc,2\nNaN,2\n")
    with pytest.raises(ValueError):
        read_points(spark, str(path))
    got = [(r["x"], r["y"]) for r in read_points(spark, str(path), on_invalid="drop").collect()]
    assert got == [(1.0, 2.0), (1.0, 2.0)]


@pytest.mark.parametrize("block", [1, 2, 3, 1 << 20])
def test_adjacent_centres_collapse_for_any_block(spark, block):
    centres = [(1, 1), (1, 1), (2, 2), (1, 1), (3, 3), (3, 3)]
    df = spark.createDataFrame(
        [(7, i + 1, float(a), float(b)) for i, (a, b) in enumerate(centres)], "run_id BIGINT, line_no BIGINT, cx DOUBLE, cy DOUBLE"
    )
    got = sorted(tuple(r) for r in collapse_adjacent(df, block=block).select("first_line_no", "cx", "lines").collect())
    assert got == [(1, 1.0, 2), (3, 2.0, 1), (4, 1.0, 1), (5, 3.0, 2)]
    assert distinct_centers(df).count() == 3


def test_label_by_centre_longitude(spark):
    rec = spark.createDataFrame([(1, 1, 1.0, 5.0), (1, 2, 1.0, 9.0), (1, 3, 2.0, 5.0)], "run_id BIGINT, line_no BIGINT, cx DOUBLE, cy DOUBLE")
    mapping = spark.createDataFrame([(1, 1.0, "A")], "run_id BIGINT, cx DOUBLE, cluster_label STRING")
    got = [r["cluster_label"] for r in label_by_center(rec, mapping).orderBy("line_no").collect()]
    assert got == ["A", "A", "H"]


def test_box_colours_and_grid(spark):
    pts = [(-74.10, 40.50), (-73.80, 41.0), (-74.11, 40.7), (-73.78, 40.7), (-74.0, 40.49), (-74.0, 41.01), (float("nan"), 40.7)]
    df = spark.createDataFrame(pts, "x DOUBLE, y DOUBLE")
    assert sorted((r["x"], r["y"]) for r in filter_bbox(df).collect()) == [(-74.10, 40.50), (-73.80, 41.0)]
    labels = spark.createDataFrame([("A",), ("G",), ("H",), ("Z",), ("a",), (" B",), (None,)], "cluster_label STRING")
    colors = [r[0] for r in labels.select(color_of(F.col("cluster_label"))).collect()]
    assert colors == ["red", "pink", "green", "green", "green", "green", "green"]
    grid_pts = spark.createDataFrame([("A", 0.0, 0.0), ("A", 0.5, 0.5), ("A", 1.0, 0.0), ("A", -0.5, 0.0)], "cluster_label STRING, x DOUBLE, y DOUBLE")
    grid = scatter_grid(grid_pts, cell=1.0, origin=(0.0, 0.0), box=((-10, 10), (-10, 10)))
    assert sorted((r["ix"], r["iy"], r["n"]) for r in grid.collect()) == [(-1, 0, 1), (0, 0, 2), (1, 0, 1)]


def test_feed_line_reasons(spark):
    header = "vendor_id,pickup_datetime,dropoff_datetime,passenger_count,trip_distance,pickup_longitude,pickup_latitude"
    body = ",2026-03-01 00:00:00,2026-03-01 00:10:00,1,1.0"
    lines = [
        header,
        body + ",-73.98,40.75,1,N",
        "   ",
        header,
        "1,2,3",
        body + ",abc,40.75",
        body + ",0,40.75",
        body + ", -7.398E+01 ,40.75\r",
        body + ",NaN,40.75",
    ]
    df = spark.createDataFrame([("f", i + 1, s) for i, s in enumerate(lines)], "file_name STRING, line_no BIGINT, line STRING")
    got = {r["line_no"]: (r["reason"], r["x"]) for r in pickup_lines(df).collect()}
    assert 1 not in got
    assert got[2] == (None, -73.98)
    assert [got[i][0] for i in range(3, 10)] == ["blank", "header", "short", "bad_coordinate", "zero_coordinate", None, "bad_coordinate"]
    assert got[8][1] == -73.98


def test_csv_writers_end_lines_as_asked(spark, tmp_out):
    df = spark.createDataFrame([(1.5, 2.0), (3.0, 4.25)], "x DOUBLE, y DOUBLE").coalesce(1)
    write_points(df, tmp_out)
    text = b"".join(p.read_bytes() for p in sorted(pathlib.Path(tmp_out).glob("part-*")))
    assert text == b"1.5,2.0\r\n3.0,4.25\r\n"
    write_csv(df, tmp_out + "-lf", ["x", "y"], "\n")
    text = b"".join(p.read_bytes() for p in sorted(pathlib.Path(tmp_out + "-lf").glob("part-*")))
    assert text == b"1.5,2.0\n3.0,4.25\n"


def test_model_store_versions_replace_whole_and_upsert_is_idempotent(spark, tmp_out):
    rows = [(1, "m", 1, i, [float(i), 0.0], 10, None) for i in range(3)]
    save_models(spark.createDataFrame(rows, MODEL_SCHEMA), tmp_out)
    save_models(spark.createDataFrame([(1, "m", 1, 0, [9.0, 9.0], 5, None)], MODEL_SCHEMA), tmp_out)
    got = load_models(spark, tmp_out).collect()
    assert [(r["cluster_id"], list(r["center"])) for r in got] == [(0, [9.0, 9.0])]
    centers = spark.createDataFrame([(0, [1.0, 2.0], 3)], "cluster_id INT, center ARRAY<DOUBLE>, n BIGINT")
    assert upsert_model_version(spark, tmp_out, "m", 2, centers) is True
    first = sorted(map(tuple, load_models(spark, tmp_out).collect()))
    assert upsert_model_version(spark, tmp_out, "m", 2, centers) is False
    assert sorted(map(tuple, load_models(spark, tmp_out).collect())) == first


def test_raw_trips_and_labelled_points_round_trip(spark, tmp_out):
    from pointcluster.operators.prepare import project_coordinates
    from pointcluster.operators.report import project_centers
    from pointcluster.sources.csv import read_labeled, read_trips, write_labeled

    raw = pathlib.Path(tmp_out) / "raw"
    raw.mkdir(parents=True)
    header = "a,b,c,d,e,lon,lat,h\n"
    (raw / "one.csv").write_text(header + "1,2,3,4,5,-73.98,40.75,x\n1,2,3,4,5,0,40.75,x\n")
    (raw / "two.csv").write_text(header + "1,2,3,4,5,-73.9,40.7,x\n")
    trips = read_trips(spark, str(raw))
    pts = project_coordinates(trips, ("lon", "lat"), id_col=None)
    assert sorted(tuple(r["features"]) for r in pts.collect()) == [(-73.98, 40.75), (-73.9, 40.7), (0.0, 40.75)]

    lab = spark.createDataFrame([("A", -73.98, 40.75), ("H", -73.9, 40.7)], "cluster_label STRING, x DOUBLE, y DOUBLE")
    write_labeled(lab.coalesce(1), tmp_out + "/labelled")
    back = read_labeled(spark, tmp_out + "/labelled")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, lab.collect()))
    cen = spark.createDataFrame([(1.0, 2.0, 0.0, 0.0), (1.0, 2.0, 5.0, 5.0)], "cx DOUBLE, cy DOUBLE, x DOUBLE, y DOUBLE")
    assert project_centers(cen).count() == 2


def test_feed_files_are_ingested_once(spark, tmp_out):
    from pointcluster.plans.feed import ingest_feed, read_rejected

    header = "vendor_id,pickup_datetime,dropoff_datetime,passenger_count,trip_distance,pickup_longitude,pickup_latitude,rate_code,store_and_fwd_flag,dropoff_longitude,dropoff_latitude,payment_type,fare_amount,tip_amount,total_amount"
    good = "1,2026-03-01 00:00:00,2026-03-01 00:10:00,1,1.0,-73.98,40.75,1,N,-73.9,40.7,1,5.0,1.0,6.0"
    rows = [("a.csv", 1, header), ("a.csv", 2, good), ("a.csv", 3, "junk"), ("a.csv", 2, good)]
    lines = spark.createDataFrame(rows, "file_name STRING, line_no BIGINT, line STRING")
    first = ingest_feed(lines, tmp_out)
    assert first.count() == 1
    more = spark.createDataFrame(rows + [("b.csv", 1, header), ("b.csv", 2, good)], "file_name STRING, line_no BIGINT, line STRING")
    second = ingest_feed(more, tmp_out)
    assert sorted(r["file_name"] for r in second.collect()) == ["a.csv", "b.csv"]
    assert [r["reason"] for r in read_rejected(spark, tmp_out).collect()] == ["short"]
    # the rest of a file that arrived in parts
    rest = spark.createDataFrame(rows + [("a.csv", 4, good)], "file_name STRING, line_no BIGINT, line STRING")
    assert sorted(r["line_no"] for r in ingest_feed(rest, tmp_out).filter("file_name = 'a.csv'").collect()) == [2, 4]


def test_strict_validation_fails_on_invalid_rows(spark, sf_mid):
    from pointcluster.operators.prepare import InvalidRowsError
    from pointcluster.plans.common import trips
    from pointcluster.plans.trip_quality import validate_trips

    with pytest.raises(InvalidRowsError):
        validate_trips(trips(spark, sf_mid), "strict")


def test_latest_versions_do_not_depend_on_batching(spark, sf_mid, tmp_out):
    from pointcluster.operators.quality import latest_versions, merge_latest
    from pointcluster.plans.common import trips

    t = trips(spark, sf_mid)
    late, early = t.filter("received_at >= '2026-03-15'"), t.filter("received_at < '2026-03-15'")
    merge_latest(spark, tmp_out, late, buckets=8)
    merge_latest(spark, tmp_out, early, buckets=8)
    merged = merge_latest(spark, tmp_out, late, buckets=8)
    want = latest_versions(t)
    assert merged.exceptAll(want).count() == 0 and want.exceptAll(merged).count() == 0
    one = t.limit(1).collect()[0]
    again = merge_latest(spark, tmp_out, spark.createDataFrame([one], t.schema), buckets=8)
    assert again.count() == want.count()


def test_upserts_leave_no_work_folders(spark, tmp_out):
    from pointcluster.session import checkpoint_root, list_dirs
    from pointcluster.sources.tables import read_table, upsert_by_key

    for rows in ([(1, "a", 1), (2, "b", 1)], [(2, "c", 1), (3, "d", 2)]):
        upsert_by_key(spark, tmp_out, spark.createDataFrame(rows, "id INT, name STRING, day INT"), ["id"], "day")
    assert sorted(map(tuple, read_table(spark, tmp_out).collect())) == [(1, "a", 1), (2, "c", 1), (3, "d", 2)]
    assert not [name for name in list_dirs(spark, f"{checkpoint_root(spark)}/pointcluster") if name.startswith("upsert")]


@pytest.mark.parametrize("engine", ["codegen", "numpy"])
def test_scoring_engines_agree_and_break_ties_low(spark, sf_mid, engine):
    from pointcluster.operators.assign import assign_nearest
    from pointcluster.operators.prepare import pickup_points
    from pointcluster.plans.common import saved_model, trips

    ties = spark.createDataFrame([(0, 1.0, 0.0), (1, 0.5, 0.0), (2, 2.0, 0.0)], "pid BIGINT, x DOUBLE, y DOUBLE")
    model = [(0, [0.0, 0.0]), (1, [2.0, 0.0]), (2, [2.0, 0.0])]
    got = {r["pid"]: (r["cluster_id"], r["distance"]) for r in assign_nearest(ties, model, engine=engine).collect()}
    assert got == {0: (0, 1.0), 1: (0, 0.5), 2: (1, 0.0)}

    m = saved_model(spark, sf_mid, 203)
    pts = pickup_points(trips(spark, sf_mid))
    a = assign_nearest(pts, m, engine=engine).select("trip_id", "x", "y", "cluster_id", "distance")
    b = assign_nearest(pts, m, engine="codegen").select("trip_id", "x", "y", "cluster_id", "distance")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_point_checks_and_centre_file_round_trip(spark, tmp_out):
    from pointcluster.operators.prepare import InvalidRowsError, check_points
    from pointcluster.plans.results import read_centers_csv
    from pointcluster.sources.csv import write_csv

    df = spark.createDataFrame([(-73.9, 40.7), (0.0, 40.7)], "pickup_longitude DOUBLE, pickup_latitude DOUBLE")
    with pytest.raises(InvalidRowsError):
        check_points(df)
    assert check_points(df, on_invalid="drop").count() == 1
    centres = spark.createDataFrame([(-73.9, 40.7), (-73.9, 40.7), (-74.0, 40.6)], "cx DOUBLE, cy DOUBLE").coalesce(1)
    write_csv(centres, tmp_out, ["cx", "cy"])
    assert sorted(map(tuple, read_centers_csv(spark, tmp_out).collect())) == sorted(map(tuple, centres.collect()))


def test_text_lines_are_numbered_per_file_across_splits(tmp_out):
    from pyspark.sql import SparkSession

    from pointcluster.sources.csv import read_text_lines

    spark = SparkSession.getActiveSession()
    folder = pathlib.Path(tmp_out)
    folder.mkdir(parents=True)
    want = {}
    for f, n in (("one.csv", 500), ("two.csv", 37), ("three.csv", 1)):
        lines = ["header"] + [f"{f},{i},{'x' * (i % 7)}" for i in range(1, n)]
        (folder / f).write_text("\n".join(lines) + "\n")
        want[f] = lines
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")  # many splits per file
    try:
        got = read_text_lines(spark, str(folder)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    by_file = {}
    for r in got:
        by_file.setdefault(r["file_name"], {})[r["line_no"]] = r["line"]
    for f, lines in want.items():
        assert by_file[f] == {i + 1: s for i, s in enumerate(lines)}


def test_feed_files_round_trip_the_line_table(spark, sf_small, tmp_out):
    import pandas as pd

    from pointcluster.plans.feed import feed_files, feed_lines, prepare_points_from_feed

    folder = pathlib.Path(tmp_out) / "feed"
    folder.mkdir(parents=True)
    table = pd.read_parquet(f"{sf_small}/trip_lines.parquet").drop_duplicates(["file_name", "line_no"])
    for name, grp in table.groupby("file_name"):
        grp = grp.sort_values("line_no")
        assert list(grp.line_no) == list(range(1, len(grp) + 1))
        (folder / name).write_bytes(("\n".join(grp.line) + "\n").encode("utf-8"))
    from_files = feed_files(spark, str(folder))
    from_table = feed_lines(spark, sf_small).dropDuplicates(["file_name", "line_no"])
    assert sorted(map(tuple, from_files.collect())) == sorted(map(tuple, from_table.collect()))
    a = prepare_points_from_feed(from_files, tmp_out + "/p1", tmp_out + "/q1")
    b = prepare_points_from_feed(from_table, tmp_out + "/p2", tmp_out + "/q2")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    with pytest.raises(FileNotFoundError):
        feed_files(spark, tmp_out + "/missing")


def test_feed_times_do_not_depend_on_the_session_time_zone(spark):
    from pointcluster.operators.feed import parse_timestamp

    text = ["2026-03-08 02:30:00", "2026-02-30 00:00:00", "soon"]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(t,) for t in text], "t STRING")
        got = [r[0] for r in df.select(parse_timestamp(F.col("t")).cast("string")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [text[0], None, None]


def test_a_stray_quote_loses_no_trip(spark, tmp_path):
    from pointcluster.sources.csv import read_trips

    (tmp_path / "t.csv").write_text('a,b\n1,"x\n2,y"\n3,z\n')
    assert [tuple(r) for r in read_trips(spark, str(tmp_path)).orderBy("a").collect()] == [("1", '"x'), ("2", 'y"'), ("3", "z")]
