"""Helpers shared by the query plans: table access and model lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pointcluster.operators.prepare import pickup_points
from pointcluster.sources.models import model_centers


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "taxi_trips")


def valid_pickups(spark: SparkSession, data_dir: str, extra=()) -> DataFrame:
    """Valid pickups ``trip_id, x, y`` (plus ``extra``), every row counting."""
    return pickup_points(trips(spark, data_dir), extra)


def saved_model(spark: SparkSession, data_dir: str, model_id: int) -> list[tuple[int, list[float]]]:
    """Centres of a saved model from the ``saved_models`` table."""
    return model_centers(table(spark, data_dir, "saved_models"), model_id)
