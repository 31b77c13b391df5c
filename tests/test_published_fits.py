"""Fits with independently worked-out results.

The ``trips`` view places four synthetic hot spots, zeroed coordinates and far
outliers on the ``events`` table; its coordinates are multiples of 2^-17, so
every sum is exact and the expected sizes and costs are exact too. The
64-dimensional ``embeddings`` fit exercises the NumPy round kernel.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pointcluster.operators.kmeans import expand_vector, kmeans_fit
from pointcluster.operators.prepare import drop_zero_coordinates

TRIPS_VIEW = """
SELECT event_id AS point_id, ts,
  CAST(CASE WHEN event_id % 53 = 0 THEN 0
            WHEN event_id % 499 = 7 THEN -9764864
            ELSE CASE WHEN event_id % 10 < 4 THEN -9698017 WHEN event_id % 10 < 8 THEN -9694085
                      WHEN event_id % 10 = 8 THEN -9682813 ELSE -9670754 END
                 + (event_id * 7919 + user_id * 104729) % 4001 - 2000
       END AS DOUBLE) / 131072 AS lon,
  CAST(CASE WHEN event_id % 53 = 0 OR event_id % 211 = 5 THEN 0
            ELSE CASE WHEN event_id % 10 < 4 THEN 5338563 WHEN event_id % 10 < 9 THEN 5343805
                      ELSE 5327421 END
                 + (event_id * 6007 + user_id * 15485863) % 4003 - 2001
       END AS DOUBLE) / 131072 AS lat
FROM events
"""

EXPECTED = {
    # scale: (non-zero rows, rounds, cluster sizes, sum_distance, sse)
    "sf0.001": (976, 4, [59, 469, 38, 410], 21.378214, 1.256714),
    "sf0.01": (9764, 3, [974, 3919, 3897, 974], 125.564359, 6.982847),
}


@pytest.mark.parametrize("scale", sorted(EXPECTED))
def test_trips_view_fit(spark, data_root, scale):
    spark.read.parquet(str(data_root / scale / "events.parquet")).createOrReplaceTempView("events")
    view = spark.sql(TRIPS_VIEW)
    pts = drop_zero_coordinates(view, ("lon", "lat")).select("point_id", F.col("lon").alias("x"), F.col("lat").alias("y"))
    rows, rounds, sizes, sum_distance, sse = EXPECTED[scale]
    assert pts.count() == rows
    fit = kmeans_fit(pts, 4, "point_id", ["x", "y"], seed=42, final_cost=True)
    assert fit.rounds == rounds
    assert fit.counts == sizes
    assert fit.state.sum_distance == pytest.approx(sum_distance, abs=1e-6)
    assert fit.state.sse == pytest.approx(sse, abs=1e-6)


def test_embeddings_fit_uses_many_dimensions(spark, data_root):
    emb = spark.read.parquet(str(data_root / "sf0.001" / "embeddings.parquet"))
    vecs, cols = expand_vector(emb.select("vec_id", F.col("embedding").cast("array<double>").alias("f")), "f", 64)
    fit = kmeans_fit(vecs, 4, "vec_id", cols, seed=42, final_cost=True)
    assert fit.rounds == 19
    assert fit.counts == [137, 115, 115, 133]
    assert fit.state.sse == pytest.approx(477.157044, abs=1e-4)
