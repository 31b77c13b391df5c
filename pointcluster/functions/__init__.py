"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from built-in Spark
functions, so it stays inside whole-stage code generation.
"""

from pointcluster.functions.geometry import (
    distance_to,
    grid_cell,
    in_box,
    nearest_center,
    nearest_two,
)
from pointcluster.functions.labels import CLUSTER_COLORS, DEFAULT_COLOR, color_of
from pointcluster.functions.text import is_decimal_text, parse_decimal, split_fields
from pointcluster.functions.validity import (
    invalid_reason,
    is_finite,
    is_valid_pair,
    is_valid_vector,
)

__all__ = [
    "CLUSTER_COLORS",
    "DEFAULT_COLOR",
    "color_of",
    "distance_to",
    "grid_cell",
    "in_box",
    "invalid_reason",
    "is_decimal_text",
    "is_finite",
    "is_valid_pair",
    "is_valid_vector",
    "nearest_center",
    "nearest_two",
    "parse_decimal",
    "split_fields",
]
