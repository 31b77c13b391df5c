"""Text handling for comma-separated feed and result lines.

The feeds are split on every comma with no quoting. Trailing empty fields are
dropped (``'1,2,3,'`` has three fields, a blank line has none), which is the
behaviour of the line splitter the files were written for; Spark's ``split``
keeps them, so trailing commas are stripped first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def strip_line_end(line: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(line, "\r$", "")


def split_fields(line: Column) -> Column:
    """Split a line into its fields, dropping a trailing CR and trailing empty fields."""
    body = F.regexp_replace(strip_line_end(line), ",+$", "")
    return F.when(body == "", F.array().cast("array<string>")).otherwise(F.split(body, ",", -1))


def trim_ws(s: Column) -> Column:
    """Trim leading and trailing white space (spaces, tabs, CR/LF)."""
    return F.regexp_replace(s, r"^\s+|\s+$", "")


def is_decimal_text(s: Column) -> Column:
    """True when the trimmed text is a plain decimal number (no NaN/Infinity words)."""
    return F.coalesce(trim_ws(s).rlike(DECIMAL_PATTERN), F.lit(False))


def parse_decimal(s: Column) -> Column:
    """Parse trimmed decimal text to a finite double, else null.

    Overflowing literals such as ``1e400`` parse to infinity and are nulled.
    """
    t = trim_ws(s)
    v = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    return F.when(F.abs(v) != F.lit(float("inf")), v)


def field(fields: Column, i: int) -> Column:
    """0-based field ``i`` or null when the line is shorter."""
    return F.get(fields, i)
