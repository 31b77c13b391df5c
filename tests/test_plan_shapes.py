"""Physical-plan checks: no all-pairs joins, filters pushed into scans, no Python
in the generated-code round, and a single shuffle of partial sums per round."""

from __future__ import annotations

import pytest

from pointcluster.operators.kmeans import _round_sums, prepare_points
from pointcluster.operators.prepare import pickup_points
from pointcluster.plans import hotspots, scoring, trip_quality
from pointcluster.plans.common import trips


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "fn", [scoring.clustering_cost_for_model, hotspots.cluster_hourly_profile, trip_quality.filter_pickup_bbox]
)
def test_pickup_filters_reach_the_scan(spark, sf_small, fn):
    df = fn(spark, sf_small)
    plan = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert "IsNotNull(pickup_longitude)" in plan and "Not(EqualTo(pickup_latitude,0.0))" in plan
    assert "fare_amount" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_codegen_round_is_one_scan_without_python(spark, sf_small):
    pts = prepare_points(pickup_points(trips(spark, sf_small)), "trip_id", ["x", "y"])
    centers = [[-73.98, 40.75], [-73.78, 40.64]]
    plan = _plan(_round_sums(pts, ["x", "y"], None, [(0, None, centers, None)]))
    # what runs every round sits above the cached points; below is the one-time load
    per_round = plan.split("InMemoryRelation")[0]
    assert "InMemoryTableScan" in per_round
    assert "Python" not in per_round and "ArrowEvalPython" not in per_round
    assert per_round.count("Exchange") == 1
    assert "Join" not in per_round
