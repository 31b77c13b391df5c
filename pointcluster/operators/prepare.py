"""Turning trip records into clean points.

All of these are narrow transformations (projections and filters): Catalyst
pushes the predicates and the column list into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointcluster.functions.geometry import in_box
from pointcluster.functions.validity import invalid_reason, is_valid_pair, is_valid_vector

PICKUP = ("pickup_longitude", "pickup_latitude")
DROPOFF = ("dropoff_longitude", "dropoff_latitude")
# City plotting box: longitude range, then latitude range (all edges inside).
CITY_BOX = ((-74.10, -73.80), (40.50, 41.0))


class InvalidRowsError(ValueError):
    """Raised in strict mode when input rows fail validation."""


def project_coordinates(df: DataFrame, cols: Sequence[str] = PICKUP, id_col: str | None = "trip_id") -> DataFrame:
    """``id_col`` plus ``features = [x, y]``; null when either coordinate is null.

    NaN, infinite and zero values are kept: validation is a separate step.
    """
    x, y = (F.col(c).try_cast("double") for c in cols)
    feats = F.when(x.isNull() | y.isNull(), F.lit(None).cast("array<double>")).otherwise(F.array(x, y))
    keep = [id_col] if id_col else []
    return df.select(*keep, feats.alias("features"))


def drop_zero_coordinates(df: DataFrame, cols: Sequence[str] = PICKUP) -> DataFrame:
    """Keep rows whose two coordinates are non-null and both non-zero.

    ``-0.0`` counts as zero. NaN and infinity pass (they are not zero).
    """
    x, y = (F.col(c) for c in cols)
    return df.filter(x.isNotNull() & y.isNotNull() & (x != 0.0) & (y != 0.0))


def validate_points(df: DataFrame, cols: Sequence[str] = PICKUP) -> DataFrame:
    """Add ``reason`` (null, 'null', 'not_finite' or 'zero') and ``valid``."""
    x, y = (F.col(c) for c in cols)
    reason = invalid_reason(x, y)
    return df.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def valid_points(df: DataFrame, cols: Sequence[str] = PICKUP) -> DataFrame:
    """Rows whose coordinate pair is non-null, finite and non-zero."""
    x, y = (F.col(c) for c in cols)
    return df.filter(is_valid_pair(x, y))


def check_points(df: DataFrame, cols: Sequence[str] = PICKUP, on_invalid: str = "raise") -> DataFrame:
    """Strict or lenient validation.

    ``on_invalid='raise'`` scans for the first invalid row and fails with its
    reason; ``'drop'`` filters them out.
    """
    if on_invalid == "drop":
        return valid_points(df, cols)
    if on_invalid != "raise":
        raise ValueError("on_invalid must be 'raise' or 'drop'")
    bad = validate_points(df, cols).filter(~F.col("valid")).select("reason").limit(1).collect()
    if bad:
        raise InvalidRowsError(f"invalid coordinates: {bad[0]['reason']}")
    return df


def valid_vectors(df: DataFrame, vector_col: str, dims: int) -> DataFrame:
    """Rows whose vector has exactly ``dims`` non-null finite values."""
    return df.filter(is_valid_vector(F.col(vector_col), dims))


def filter_bbox(df: DataFrame, x: str = "x", y: str = "y", box=CITY_BOX) -> DataFrame:
    """Keep points inside the box, edges included; NaN is outside."""
    return df.filter(in_box(F.col(x), F.col(y), box[0], box[1]))


def pickup_points(trips: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Valid pickups as ``trip_id, x, y`` (plus ``extra`` columns), repeats kept."""
    return valid_points(trips).select(
        "trip_id",
        *extra,
        F.col("pickup_longitude").alias("x"),
        F.col("pickup_latitude").alias("y"),
    )


def distinct_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key, for tables where rows equal in ``keys`` are copies.

    Plans as a hash aggregate with a map-side partial step, so repeated
    deliveries collapse before the shuffle.
    """
    return df.dropDuplicates(list(keys))


def add_point_ids(df: DataFrame, name: str = "point_id") -> DataFrame:
    """Give rows without a key a stable id, for seeding and history.

    ``monotonically_increasing_id`` depends on the partitioning, so the ids
    are materialised once with a reliable checkpoint (in the session's shared
    checkpoint folder): recomputing a lost partition later cannot renumber
    rows.
    """
    from pointcluster.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    return df.withColumn(name, F.monotonically_increasing_id()).checkpoint()
