"""Size guards and skew: hot ids in seeding, model-size checks, invalid arguments."""

from __future__ import annotations

import hashlib

import pytest

from pointcluster.operators.assign import assign_nearest
from pointcluster.operators.kmeans import FitState, kmeans_fit, run_lloyd, select_seeds
from pointcluster.sources import models as model_store


def test_seeds_with_a_hot_id_holding_a_third_of_the_rows(spark):
    rows = [(i, float(i), 0.0) for i in range(300)] + [(7, 7.0, 0.0)] * 150
    df = spark.createDataFrame(rows, "pid BIGINT, x DOUBLE, y DOUBLE").repartition(6)
    for k in (1, 5, 120, 300, 400):
        got = [i for i, _ in select_seeds(df, k, "pid", ["x", "y"], seed=3)[None]]
        ranked = sorted(range(300), key=lambda i: hashlib.md5(f"3:{i}".encode()).hexdigest())
        assert got == sorted(ranked[:k])


def test_models_of_any_size_load_and_missing_ones_fail(spark):
    rows = [(9, "m", 1, i, [float(i), 0.0], 1, None) for i in range(5000)]
    models = spark.createDataFrame(rows, model_store.MODEL_SCHEMA)
    assert len(model_store.model_centers(models, 9)) == 5000
    with pytest.raises(ValueError):
        model_store.model_centers(models, 10)


def test_more_fits_than_one_pass_holds(spark):
    rows = [(10 * g + i, g, float(i), 0.0) for g in range(1100) for i in range(4)]
    points = spark.createDataFrame(rows, "pid BIGINT, g INT, x DOUBLE, y DOUBLE").cache()
    fits = [FitState(key=g, centers=[[float(i), 0.0] for i in range(4)], group=g) for g in range(1100)]
    done = run_lloyd(points, ["x", "y"], fits, group_col="g")
    assert all(fit.converged and sum(fit.last.counts.values()) == 4 for fit in done)


def test_invalid_arguments_are_refused(spark):
    df = spark.createDataFrame([(1, 0.0, 1.0)], "pid BIGINT, x DOUBLE, y DOUBLE")
    with pytest.raises(ValueError):
        assign_nearest(df, [(0, [0.0, 0.0])], engine="gpu")
    with pytest.raises(ValueError):
        kmeans_fit(df, 1, "pid", ["x", "y"], engine="gpu")
    with pytest.raises(ValueError):
        run_lloyd(df, ["x", "y"], [], max_iter=0)
    with pytest.raises(ValueError):
        select_seeds(df, 0, "pid", ["x", "y"])
