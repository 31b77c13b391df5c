"""Cluster letters and their plotting colours."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plot colour for each cluster letter; any other label (or none) is drawn green.
CLUSTER_COLORS = {
    "A": "red",
    "B": "blue",
    "C": "yellow",
    "D": "black",
    "E": "navy",
    "F": "plum",
    "G": "pink",
}
DEFAULT_COLOR = "green"

# Letters a fitted clustering may carry; 'H' is the label for an unmapped centre.
CLUSTER_LETTERS = ("A", "B", "C", "D", "E", "F", "G", "H")
UNMAPPED_LABEL = "H"


def color_of(label: Column, palette: dict[str, str] | None = None, default: str = DEFAULT_COLOR) -> Column:
    """Colour by exact label text; case and white space matter, null gets ``default``."""
    palette = CLUSTER_COLORS if palette is None else palette
    expr = None
    for key, color in palette.items():
        expr = F.when(label == key, color) if expr is None else expr.when(label == key, color)
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))
