"""Parsing the raw comma-separated trip feed.

The feed arrives as text lines ``(file_name, line_no, line)``. Line 1 of every
file is its header. Fields are positional; nothing is inferred. A file
delivered twice repeats its lines identically, so lines are keyed by
``(file_name, line_no)`` and ingested once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointcluster.functions.text import DECIMAL_PATTERN, split_fields, strip_line_end, trim_ws

# Positional layout of a feed line (0-based field index, column, type).
FEED_FIELDS = [
    (0, "vendor_id", "int"),
    (1, "pickup_ts", "timestamp"),
    (2, "dropoff_ts", "timestamp"),
    (3, "passenger_count", "int"),
    (4, "trip_distance", "double"),
    (5, "pickup_longitude", "double"),
    (6, "pickup_latitude", "double"),
    (7, "rate_code", "int"),
    (8, "store_and_fwd_flag", "string"),
    (9, "dropoff_longitude", "double"),
    (10, "dropoff_latitude", "double"),
    (11, "payment_type", "int"),
    (12, "fare_amount", "double"),
    (13, "tip_amount", "double"),
    (14, "total_amount", "double"),
]
FEED_WIDTH = len(FEED_FIELDS)
HEADER_MARKER = "pickup_longitude"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def feed_body(lines: DataFrame) -> DataFrame:
    """Distinct lines without each file's header (line 1)."""
    return lines.select("file_name", "line_no", "line").filter(F.col("line_no") > 1).distinct()


def raw_fields(line: Column) -> Column:
    """Split on every comma after removing a trailing CR; empty fields are kept."""
    return F.split(strip_line_end(line), ",", -1)


def parse_int(s: Column) -> Column:
    t = trim_ws(s)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def parse_double(s: Column) -> Column:
    t = trim_ws(s)
    v = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    return F.when(F.abs(v) != F.lit(float("inf")), v)


def parse_timestamp(s: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` to TIMESTAMP_NTZ, else null (no time zone involved)."""
    t = trim_ws(s)
    return F.when(t.rlike(TIMESTAMP_PATTERN), t.try_cast("timestamp_ntz"))


def parse_text(s: Column) -> Column:
    t = trim_ws(s)
    return F.when(t != "", t)


_PARSERS = {"int": parse_int, "double": parse_double, "timestamp": parse_timestamp, "string": parse_text}


def parse_feed(lines: DataFrame) -> DataFrame:
    """Typed trips plus ``reject_reason``: 'short' (fewer than 15 fields) or
    'bad_pickup_time' (field 1 is not a timestamp); null for accepted lines."""
    body = feed_body(lines).withColumn("_f", raw_fields(F.col("line")))
    typed = [
        _PARSERS[kind](F.get(F.col("_f"), idx)).alias(name) for idx, name, kind in FEED_FIELDS
    ]
    out = body.select("file_name", "line_no", "line", F.size("_f").alias("_n"), *typed)
    reason = F.when(F.col("_n") < FEED_WIDTH, F.lit("short")).when(F.col("pickup_ts").isNull(), F.lit("bad_pickup_time"))
    return out.withColumn("reject_reason", reason).drop("_n")


def pickup_line_reason(fields: Column, line: Column) -> Column:
    """Why a feed line cannot give a pickup point (first that applies), or null.

    'blank', 'header', 'short' (fewer than 7 fields), 'bad_coordinate' (field 5
    or 6 is not a finite decimal number), 'zero_coordinate'.
    """
    x = parse_double(F.get(fields, 5))
    y = parse_double(F.get(fields, 6))
    return (
        F.when(trim_ws(strip_line_end(line)) == "", F.lit("blank"))
        .when(F.coalesce(trim_ws(F.get(fields, 5)) == HEADER_MARKER, F.lit(False)), F.lit("header"))
        .when(F.size(fields) < 7, F.lit("short"))
        .when(x.isNull() | y.isNull(), F.lit("bad_coordinate"))
        .when((x == 0.0) | (y == 0.0), F.lit("zero_coordinate"))
    )


def pickup_lines(lines: DataFrame) -> DataFrame:
    """Feed body lines with ``x``, ``y`` parsed and ``reason`` (null when usable)."""
    body = feed_body(lines).withColumn("_f", split_fields(F.col("line")))
    return body.select(
        "file_name",
        "line_no",
        "line",
        parse_double(F.get(F.col("_f"), 5)).alias("x"),
        parse_double(F.get(F.col("_f"), 6)).alias("y"),
        pickup_line_reason(F.col("_f"), F.col("line")).alias("reason"),
    )
