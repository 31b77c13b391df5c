"""Validity rules for coordinates and vectors.

A pickup is usable when both coordinates are present, finite and non-zero.
A zero coordinate (including ``-0.0``) is how the taxi feed marks a missing
location, so it is rejected even though it is a number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INF = float("inf")


def is_finite(c: Column) -> Column:
    """True when ``c`` is neither NaN nor infinite (null stays null)."""
    return ~F.isnan(c) & (F.abs(c) != F.lit(_INF))


def invalid_reason(lon: Column, lat: Column) -> Column:
    """Reason a coordinate pair is unusable, or null when it is valid.

    ``'null'`` if either is null, else ``'not_finite'`` if either is NaN or
    infinite, else ``'zero'`` if either equals zero (``-0.0 == 0``).
    """
    return (
        F.when(lon.isNull() | lat.isNull(), F.lit("null"))
        .when(~(is_finite(lon) & is_finite(lat)), F.lit("not_finite"))
        .when((lon == 0.0) | (lat == 0.0), F.lit("zero"))
    )


def is_valid_pair(lon: Column, lat: Column) -> Column:
    """Both coordinates non-null, finite and non-zero.

    Never null: a null coordinate makes its ``isNotNull`` conjunct false, and
    ``false AND null`` is false. Written as a plain conjunction so that the
    null and zero tests are pushed down into the Parquet scan.
    """
    return (
        lon.isNotNull()
        & lat.isNotNull()
        & (lon != 0.0)
        & (lat != 0.0)
        & is_finite(lon)
        & is_finite(lat)
    )


def is_valid_vector(features: Column, dims: int) -> Column:
    """``features`` has exactly ``dims`` non-null finite values (never null)."""
    ok = features.isNotNull() & (F.size(features) == dims)
    for i in range(dims):
        v = features.getItem(i)
        ok = ok & v.isNotNull() & is_finite(v)
    return ok
