"""Small exact cases for the k-means rules (explicit starting centres)."""

from __future__ import annotations

import pytest

from pointcluster.operators.kmeans import kmeans_fit, select_seeds


def _points(spark, pts, scale=1.0):
    dims = [f"_d{i}" for i in range(len(pts[0]))]
    rows = [(i, *[float(v) / scale for v in p]) for i, p in enumerate(pts)]
    return spark.createDataFrame(rows, ["pid", *dims]), dims


def _fit(spark, pts, init, scale=1.0, **kw):
    df, dims = _points(spark, pts, scale)
    init = [[v / scale for v in c] for c in init]
    fit = kmeans_fit(df, len(init), "pid", dims, init=init, **kw)
    members = {r["pid"]: r["cluster_id"] for r in fit.members().collect()}
    return fit, [members[i] for i in range(len(pts))]


CASES = [
    # points, initial centres, final centres, cluster of each point, rounds, scale
    ("basic", [[0, 0], [0, 4], [10, 0], [10, 4]], [[0, 0], [10, 0]], [[0, 2], [10, 2]], [0, 0, 1, 1], 2, 1),
    ("tie_lowest_id", [[0, 0], [2, 0], [1, 0]], [[0, 0], [2, 0]], [[0.5, 0], [2, 0]], [0, 1, 0], 2, 1),
    ("empty_cluster", [[0, 0], [0, 0], [8, 0], [10, 0]], [[0, 0], [0, 0], [8, 0]], [[0, 0], [9, 0]], [0, 0, 1, 1], 2, 1),
    ("no_reassign", [[0, 0], [2, 0], [3, 0], [10, 0]], [[0, 0], [2, 0]], [[0, 0], [5, 0]], [0, 1, 1, 1], 1, 1024),
    ("l1_shift", [[0, 0], [12, 12]], [[0, 0]], [[6, 6]], [0, 0], 2, 1024),
    ("single_centre_duplicates", [[0, 0], [0, 0], [0, 0], [4, 0]], [[4, 0]], [[1, 0]], [0, 0, 0, 0], 2, 1),
    ("three_dims", [[0, 0, 0], [2, 4, 4], [20, 0, 0]], [[0, 0, 0], [20, 0, 0]], [[1, 2, 2], [20, 0, 0]], [0, 0, 1], 2, 1),
]


@pytest.mark.parametrize("name,pts,init,final,labels,rounds,scale", CASES, ids=[c[0] for c in CASES])
def test_fixture_cases(spark, name, pts, init, final, labels, rounds, scale):
    fit, got = _fit(spark, pts, init, scale)
    assert fit.centers == [[v / scale for v in c] for c in final]
    assert got == labels
    assert fit.rounds == rounds
    assert fit.converged


def test_round_cap_stops_without_convergence(spark):
    fit, _ = _fit(spark, [[0, 0], [0, 4], [10, 0], [10, 4]], [[0, 0], [10, 0]], max_iter=1)
    assert fit.centers == [[0, 2], [10, 2]]
    assert fit.rounds == 1
    assert not fit.converged


def test_invalid_k_and_empty_input(spark):
    df, dims = _points(spark, [[0, 0]])
    with pytest.raises(ValueError):
        kmeans_fit(df, 0, "pid", dims)
    empty = df.filter("false")
    with pytest.raises(ValueError):
        kmeans_fit(empty, 2, "pid", dims)


def test_seeds_without_replacement(spark):
    df, dims = _points(spark, [[0, 0], [0, 4], [10, 0], [10, 4]])
    seeds = select_seeds(df, 10, "pid", dims)[None]
    assert sorted(i for i, _ in seeds) == [0, 1, 2, 3]


def test_seeds_are_smallest_hashes(spark):
    import hashlib

    rows = [(i, float(i), float(-i)) for i in range(500)] + [(7, 7.0, -7.0)] * 50
    df = spark.createDataFrame(rows, ["pid", "x", "y"]).repartition(7)
    seeds = select_seeds(df, 5, "pid", ["x", "y"], seed=42)[None]
    want = sorted(range(500), key=lambda i: hashlib.md5(f"42:{i}".encode()).hexdigest())[:5]
    assert [i for i, _ in seeds] == sorted(want)
    assert all(c == [float(i), float(-i)] for i, c in seeds)


@pytest.mark.parametrize("engine", ["codegen", "numpy"])
@pytest.mark.parametrize("name,pts,init,final,labels,rounds,scale", CASES, ids=[c[0] for c in CASES])
def test_both_round_engines_follow_the_rules(spark, engine, name, pts, init, final, labels, rounds, scale):
    fit, got = _fit(spark, pts, init, scale, engine=engine)
    assert fit.centers == [[v / scale for v in c] for c in final]
    assert got == labels and fit.rounds == rounds
