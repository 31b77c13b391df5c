"""Property tests on small random point sets, against the brute-force fit."""

from __future__ import annotations

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from brute import lloyd
from pointcluster.operators.kmeans import kmeans_fit

# Coordinates on a 1/8 grid keep every sum exact, so Spark and NumPy agree bit for bit.
coord = st.integers(min_value=-400, max_value=400).map(lambda v: v / 8.0)
point = st.tuples(coord, coord)
point_sets = st.lists(point, min_size=1, max_size=40)


def _df(spark, pts, parts=1):
    return spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(pts)], "pid BIGINT, x DOUBLE, y DOUBLE").repartition(parts)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pts=point_sets, k=st.integers(min_value=1, max_value=5), parts=st.integers(min_value=1, max_value=5))
def test_fit_matches_brute_force_on_any_layout(spark, pts, k, parts):
    arr = np.array(pts, dtype=float)
    init = arr[: min(k, len(arr))]
    means, counts, member, rounds, conv, log = lloyd(arr, init)
    fit = kmeans_fit(_df(spark, pts, parts), len(init), "pid", ["x", "y"], init=init.tolist(), track_cost=True)
    assert fit.rounds == rounds and fit.counts == counts
    assert np.allclose(np.array(fit.centers), means, atol=0)
    assert sum(fit.counts) == len(pts)
    got = {r["pid"]: r["cluster_id"] for r in fit.members().collect()}
    assert [got[i] for i in range(len(pts))] == member.tolist()
    clusters = [r.clusters for r in fit.state.history]
    assert all(b <= a for a, b in zip(clusters, clusters[1:])) and clusters[0] <= len(init)
    sse = [r.sse for r in fit.state.history]
    assert all(b <= a + 1e-9 for a, b in zip(sse, sse[1:]))
