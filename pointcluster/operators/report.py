"""Reports over earlier clustering results and labelled points.

Result files hold one ``cx,cy,x,y`` line per point. Lines are typed once
(complete four-field numeric lines only) and then reduced: centre lists,
distance sums, letter labels and plot grids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pointcluster.functions.geometry import grid_cell, in_box
from pointcluster.functions.labels import UNMAPPED_LABEL, color_of
from pointcluster.functions.text import parse_decimal, split_fields

RESULT_FIELDS = ("cx", "cy", "x", "y")
# Lines per ordering block when collapsing adjacent repeats.
DEFAULT_BLOCK = 1 << 20


def keep_complete_records(lines: DataFrame, line_col: str = "line", keep: Sequence[str] = ("run_id", "line_no")) -> DataFrame:
    """Type result lines, keeping lines with exactly four numeric fields once
    trailing empty fields are dropped (``'a,b,c,d,,'`` counts, ``'a,b,c,'`` not)."""
    fields = split_fields(F.col(line_col))
    vals = [parse_decimal(F.get(fields, i)).alias(n) for i, n in enumerate(RESULT_FIELDS)]
    typed = lines.select(*keep, F.size(fields).alias("_n"), *vals)
    ok = F.col("_n") == 4
    for n in RESULT_FIELDS:
        ok = ok & F.col(n).isNotNull()
    return typed.filter(ok).drop("_n")


def distinct_centers(df: DataFrame, keys: Sequence[str] = ("cx", "cy")) -> DataFrame:
    """Each distinct centre once (the adjacent-collapse result when every
    cluster's lines are contiguous)."""
    return df.select(*keys).distinct()


def collapse_adjacent(
    df: DataFrame,
    order_col: str = "line_no",
    partition: Sequence[str] = ("run_id",),
    keys: Sequence[str] = ("cx", "cy"),
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Collapse consecutive rows with equal ``keys`` (in ``order_col`` order per
    ``partition``) into blocks: ``partition..., first_<order_col>, keys..., lines``.

    A value that returns after another starts a new block. Windows run over
    fixed-size ranges of ``order_col`` (``block`` wide), never over a whole
    partition; the only cross-range information is one row per range (its
    last row and its last block start), carried forward on that small table.
    """
    part = list(partition)
    o = F.col(order_col)
    rows = df.withColumn("_b", F.floor(o / F.lit(block)))
    w_in = Window.partitionBy(*part, "_b").orderBy(order_col)
    key_struct = F.struct(*[F.col(k) for k in keys])

    # last row of each non-empty range, and the previous range's last row
    ranges = rows.groupBy(*part, "_b").agg(F.max_by(key_struct, o).alias("_last"))
    w_r = Window.partitionBy(*part).orderBy("_b")
    ranges = ranges.withColumn("_prev_last", F.lag("_last").over(w_r)).drop("_last")

    rows = rows.join(ranges, [*part, "_b"], "left")
    prev = F.coalesce(F.lag(key_struct).over(w_in), F.col("_prev_last"))
    start = prev.isNull() | (prev != key_struct)
    rows = rows.withColumn("_start", F.when(start, o))
    rows = rows.withColumn(
        "_in", F.max("_start").over(w_in.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )

    # last block start of every earlier range, carried on the per-range table
    starts = rows.groupBy(*part, "_b").agg(F.max("_start").alias("_s"))
    starts = starts.withColumn(
        "_carry", F.max("_s").over(w_r.rowsBetween(Window.unboundedPreceding, -1))
    ).drop("_s")
    rows = rows.join(starts, [*part, "_b"], "left")
    block_id = F.coalesce(F.col("_in"), F.col("_carry"))
    out = rows.groupBy(*part, block_id.alias(f"first_{order_col}")).agg(
        *[F.min_by(F.col(k), o).alias(k) for k in keys], F.count(F.lit(1)).alias("lines")
    )
    return out


def label_by_center(
    records: DataFrame,
    mapping: DataFrame,
    on: Sequence[str] = ("run_id", "cx"),
    default: str = UNMAPPED_LABEL,
    max_mapping_rows: int = 100_000,
) -> DataFrame:
    """Replace each record's centre by its letter from ``mapping`` (``on...,
    cluster_label``), matching numerically; unmatched records get ``default``.

    The mapping has one row per centre; its size is checked before it is
    broadcast, and a larger mapping is joined by shuffle instead.
    """
    keys = list(on)
    m = mapping.select(*keys, "cluster_label").dropDuplicates(keys)
    small = m.limit(max_mapping_rows + 1).count() <= max_mapping_rows
    right = F.broadcast(m) if small else m
    joined = records.join(right, keys, "left")
    return joined.withColumn("cluster_label", F.coalesce(F.col("cluster_label"), F.lit(default)))


def with_color(df: DataFrame, label_col: str = "cluster_label") -> DataFrame:
    return df.withColumn("color", color_of(F.col(label_col)))


def scatter_grid(
    labeled: DataFrame,
    cell: float = 0.05,
    origin=(-74.10, 40.50),
    box=((-74.10, -73.80), (40.50, 41.0)),
    by: Sequence[str] = ("cluster_label",),
) -> DataFrame:
    """Points per label and grid cell inside ``box``: plot data of bounded size."""
    inside = labeled.filter(in_box(F.col("x"), F.col("y"), box[0], box[1]))
    return inside.groupBy(
        *by,
        grid_cell(F.col("x"), origin[0], cell).alias("ix"),
        grid_cell(F.col("y"), origin[1], cell).alias("iy"),
    ).agg(F.count(F.lit(1)).alias("n"))


def project_centers(assignments: DataFrame, keys: Sequence[str] = ("cx", "cy")) -> DataFrame:
    """The centre of every assignment row, duplicates kept."""
    return assignments.select(*keys)
