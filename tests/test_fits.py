"""Fit variants and estimates against brute-force NumPy on the real tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from brute import md5_seeds, nearest
from pointcluster.plans import hotspots, trip_quality


def _pickups(sf_dir, cols=("trip_id", "pickup_longitude", "pickup_latitude")):
    df = pd.read_parquet(f"{sf_dir}/taxi_trips.parquet")
    x, y = df.pickup_longitude, df.pickup_latitude
    ok = x.notna() & y.notna() & np.isfinite(x) & np.isfinite(y) & (x != 0) & (y != 0)
    return df[ok].reset_index(drop=True)


def _init(pts, k, seed=42):
    ids = md5_seeds(pts.trip_id, k, seed)
    return np.array([pts[pts.trip_id == i][["pickup_longitude", "pickup_latitude"]].iloc[0].to_numpy() for i in ids])


def _xy(pts):
    return pts[["pickup_longitude", "pickup_latitude"]].to_numpy(dtype=float)


def _model(sf_dir, model_id):
    m = pd.read_parquet(f"{sf_dir}/saved_models.parquet")
    m = m[m.model_id == model_id].sort_values("cluster_id")
    return np.array([list(c) for c in m.center])


def _scored_trips(sf_dir):
    pts = _pickups(sf_dir).drop_duplicates("trip_id").reset_index(drop=True)
    idx, dist = nearest(_xy(pts), _model(sf_dir, 203))
    return pts.assign(cluster_id=idx, distance=dist)


def test_approx_distinct_cells_within_five_percent(spark, sf_mid):
    rows = _pickups(sf_mid)
    idx, _ = nearest(_xy(rows), _model(sf_mid, 203))
    cells = pd.DataFrame(
        {"c": idx, "ix": np.floor(rows.pickup_longitude / 0.001), "iy": np.floor(rows.pickup_latitude / 0.001)}
    ).drop_duplicates()
    exact = cells.groupby("c").size()
    got = hotspots.approx_distinct_cells_per_cluster(spark, sf_mid).toPandas().set_index("cluster_id")["cells"]
    for c, n in exact.items():
        assert abs(got[c] - n) <= 0.05 * n


def test_approx_quantiles_rank_error(spark, sf_mid):
    rows = _pickups(sf_mid)
    idx, dist = nearest(_xy(rows), _model(sf_mid, 203))
    got = hotspots.approx_distance_quantiles(spark, sf_mid).toPandas().set_index("cluster_id")
    for c in np.unique(idx):
        d = np.sort(dist[idx == c])
        n = len(d)
        assert got.loc[c, "n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            ranks = np.nonzero(np.isclose(d, got.loc[c, col], rtol=0, atol=0))[0] + 1
            assert any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


def test_silhouette_estimate_close_to_exact(spark, sf_small):
    t = _scored_trips(sf_small)
    xy = _xy(t)
    lab = t.cluster_id.to_numpy()
    d = np.sqrt(((xy[:, None, :] - xy[None, :, :]) ** 2).sum(axis=2))
    s = np.zeros(len(t))
    for i in range(len(t)):
        own = lab == lab[i]
        if own.sum() <= 1:
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == c].mean() for c in np.unique(lab) if c != lab[i])
        s[i] = (b - a) / max(a, b) if max(a, b) > 0 else 0.0
    got = hotspots.silhouette_score_sampled(spark, sf_small).collect()[0]
    assert got["clusters"] == len(np.unique(lab))
    assert abs(got["silhouette"] - s.mean()) <= 0.02


def test_zone_sample_is_reproducible_and_proportional(spark, sf_mid):
    a = trip_quality.sample_trips_by_zone(spark, sf_mid).toPandas()
    b = trip_quality.sample_trips_by_zone(spark, sf_mid).toPandas()
    assert a["trip_id"].is_unique
    assert sorted(a["trip_id"]) == sorted(b["trip_id"])
    trips = pd.read_parquet(f"{sf_mid}/taxi_trips.parquet", columns=["trip_id", "pickup_zone"]).drop_duplicates("trip_id")
    per_zone = trips.groupby(trips.pickup_zone.fillna(-1)).size()
    got = a.groupby(a.pickup_zone.fillna(-1)).size()
    for zone, m in per_zone.items():
        assert abs(got.get(zone, 0) - 0.01 * m) <= 3 * np.sqrt(0.01 * m) + 1
