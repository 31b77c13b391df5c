"""The three file-to-file flows, run on files written from the tables."""

from __future__ import annotations

import math
import pathlib

import numpy as np
import pandas as pd

from brute import lloyd, md5_seeds
from pointcluster.plans.flows import cluster_points_file, plot_data_file, prepare_points_file
from pointcluster.sources.csv import read_points


def test_trips_file_to_points_file_to_clusters(spark, sf_small, tmp_out):
    trips = pd.read_parquet(f"{sf_small}/taxi_trips.parquet")
    raw = pathlib.Path(tmp_out) / "raw"
    raw.mkdir(parents=True)
    cols = ["vendor_id", "pickup_ts", "dropoff_ts", "passenger_count", "trip_distance",
            "pickup_longitude", "pickup_latitude", "rate_code", "store_and_fwd_flag"]
    text = trips[cols].copy()
    text.loc[text.index[:3], "pickup_longitude"] = np.nan  # written as empty fields
    text.to_csv(raw / "trips.csv", index=False)

    kept = prepare_points_file(spark, str(raw), tmp_out + "/points")
    x, y = text.pickup_longitude, text.pickup_latitude
    ok = x.notna() & y.notna() & np.isfinite(x) & np.isfinite(y) & (x != 0) & (y != 0)
    want = sorted(zip(x[ok], y[ok]))
    back = read_points(spark, tmp_out + "/points")
    assert sorted((r["x"], r["y"]) for r in back.collect()) == want
    assert kept.count() == len(want)
    part = next(pathlib.Path(tmp_out + "/points").glob("part-*"))
    assert part.read_bytes().endswith(b"\r\n")

    res = cluster_points_file(spark, tmp_out + "/points", tmp_out + "/fit", k=4)
    pts = res.fit.points.toPandas()
    arr = pts[["x", "y"]].to_numpy()
    seeds = md5_seeds(pts.point_id, 4)
    init = np.array([pts[pts.point_id == s][["x", "y"]].iloc[0].to_numpy() for s in seeds])
    means, counts, _, rounds, _, _ = lloyd(arr, init)
    assert res.fit.rounds == rounds and res.fit.counts == counts
    np.testing.assert_allclose(np.array(res.fit.centers), means, atol=1e-9)
    assert (pathlib.Path(tmp_out) / "fit" / "assignments").exists()


def test_labelled_file_to_plot_data(spark, sf_mid, tmp_out):
    pts = pd.read_parquet(f"{sf_mid}/labelled_points.parquet")
    folder = pathlib.Path(tmp_out)
    folder.mkdir(parents=True)
    lines = [f"{'' if lab is None else lab},{x!r},{y!r}" for lab, x, y in zip(pts.cluster_label, pts.x, pts.y)]
    (folder / "labelled.csv").write_bytes(("\r\n".join(lines) + "\r\n").encode())
    got = {(r["cluster_label"], r["ix"], r["iy"]): (r["n"], r["color"]) for r in plot_data_file(spark, str(folder)).collect()}
    colors = {"A": "red", "B": "blue", "C": "yellow", "D": "black", "E": "navy", "F": "plum", "G": "pink"}
    want = {}
    for lab, x, y in zip(pts.cluster_label, pts.x, pts.y):
        lab = None if lab in (None, "") else lab
        if math.isnan(x) or math.isnan(y) or not (-74.10 <= x <= -73.80 and 40.50 <= y <= 41.0):
            continue
        key = (lab, math.floor((x + 74.10) / 0.05), math.floor((y - 40.50) / 0.05))
        n, _ = want.get(key, (0, None))
        want[key] = (n + 1, colors.get(lab, "green"))
    assert got == want
