"""Headerless CSV points files, as the downstream plotting and reporting tools read them.

Files are folders of part files written by Spark. Line endings are explicit:
points, centres and labelled points end in CRLF, assignment exports in LF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CRLF = "\r\n"
LF = "\n"


def write_csv(
    df: DataFrame,
    path: str,
    columns: Sequence[str],
    line_sep: str = CRLF,
    sort_within: Sequence[str] | None = None,
    folders: Sequence[str] = (),
) -> None:
    """Overwrite ``path`` with headerless comma-separated lines of ``columns``.

    Doubles are printed by Spark's CSV writer (shortest round-trip text).
    ``folders`` names columns that become ``name=value`` folders instead of fields.
    """
    out = df.select(*folders, *columns)
    if sort_within:
        out = out.sortWithinPartitions(*sort_within)
    (
        out.write.mode("overwrite")
        .partitionBy(*folders)
        .option("header", "false")
        .option("lineSep", line_sep)
        .option("encoding", "UTF-8")
        .option("quoteAll", "false")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: str, line_sep: str | None = None) -> DataFrame:
    """Read a headerless CSV folder with a declared schema (nothing inferred).

    Mode is FAILFAST: a malformed line aborts rather than turning into nulls.
    """
    reader = spark.read.schema(schema).option("header", "false").option("mode", "FAILFAST")
    if line_sep:
        reader = reader.option("lineSep", line_sep)
    return reader.csv(path)


def write_points(df: DataFrame, path: str, x: str = "x", y: str = "y") -> None:
    """Write ``x,y`` lines ending in CRLF."""
    write_csv(df.select(F.col(x).alias("x"), F.col(y).alias("y")), path, ["x", "y"], CRLF)


def read_points(spark: SparkSession, path: str, dims: int = 2, on_invalid: str = "raise") -> DataFrame:
    """Read a headerless points file: the leading ``dims`` fields as doubles.

    Extra fields are ignored. A short or non-numeric line raises unless
    ``on_invalid='drop'``, which skips it. Returns ``features ARRAY<DOUBLE>``
    plus ``x``, ``y`` for the two-dimensional case, and a column for each
    ``name=value`` level of the folders.
    """
    from pointcluster.functions.text import parse_decimal, split_fields
    from pointcluster.functions.validity import is_finite

    lines = spark.read.text(path)
    fields = split_fields(F.col("value"))
    vals = [parse_decimal(F.get(fields, i)) for i in range(dims)]
    ok = F.lit(True)
    for v in vals:
        ok = ok & v.isNotNull() & is_finite(v)
    ok = F.coalesce(ok, F.lit(False))
    levels = [name for name in lines.columns if name != "value"]
    typed = lines.select(*levels, ok.alias("_ok"), F.array(*vals).alias("features"), *[v.alias(f"_v{i}") for i, v in enumerate(vals)])
    if on_invalid == "raise":
        if typed.filter(~F.col("_ok")).limit(1).count():
            raise ValueError(f"{path}: a line is short or not numeric")
    elif on_invalid != "drop":
        raise ValueError("on_invalid must be 'raise' or 'drop'")
    out = typed.filter(F.col("_ok"))
    if dims == 2:
        return out.select(*levels, "features", F.col("_v0").alias("x"), F.col("_v1").alias("y"))
    return out.select(*levels, "features")


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    """Read raw trip CSV files as strings, skipping each file's header line.

    Nothing is inferred: every field stays text, to be typed by position
    (see :func:`pointcluster.operators.prepare.project_coordinates`).
    """
    return (
        spark.read.option("header", "true")
        .option("inferSchema", "false")
        .option("mode", "PERMISSIVE")
        # The feed knows no quotes: every comma separates.
        .option("quote", "")
        .csv(path)
    )


LABELED_SCHEMA = "cluster_label STRING, x DOUBLE, y DOUBLE"


def read_labeled(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless ``label,x,y`` lines (CRLF or LF) with a declared schema."""
    return spark.read.schema(LABELED_SCHEMA).option("header", "false").option("mode", "FAILFAST").csv(path)


def write_labeled(df: DataFrame, path: str) -> None:
    """Write ``label,x,y`` lines ending in CRLF."""
    write_csv(df, path, ["cluster_label", "x", "y"], CRLF)


def write_assignments(assignments: DataFrame, path: str, order: Sequence[str] = ("cluster_id",)) -> None:
    """Overwrite ``path`` with one ``cx,cy,x,y`` line per point, LF-terminated,
    UTF-8, each cluster's lines contiguous and clusters ascending.

    A global sort on ``order`` range-partitions the rows, so a large cluster
    spreads over many tasks while part files stay in cluster order
    (partitioning by cluster alone would cap parallelism at ``k``).
    """
    write_csv(assignments.orderBy(*order), path, ["cx", "cy", "x", "y"], line_sep=LF)


def read_text_lines(spark: SparkSession, path: str, max_broadcast_splits: int = 1_000_000) -> DataFrame:
    """Read text files as ``file_name, line_no, line`` with exact 1-based line
    numbers per file, without reading any file whole into one task.

    Files are scanned in splits as usual. Within a split, lines come in file
    order and ``monotonically_increasing_id`` numbers them consecutively; a
    split's first line number is the count of lines in the earlier splits of
    the same file (ordered by their start offset), a prefix sum over a table
    with one row per split. A trailing carriage return is kept in ``line``.
    """
    from pyspark.sql.window import Window

    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.input_file_name().alias("file_path"),
        F.input_file_block_start().alias("_start"),
        F.monotonically_increasing_id().alias("_mid"),
        F.col("value").alias("line"),
    )
    # the per-row ids must be the same for both uses below: compute them once
    raw = raw.persist(StorageLevel.MEMORY_AND_DISK)
    splits = raw.groupBy("file_path", "_start").agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("file_path").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = (
        splits.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .select("file_path", "_start", "_first", "_offset")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    # one row per file split; broadcast when its size is checked small, else a shuffle join
    small = splits.count() <= max_broadcast_splits
    numbered = raw.join(F.broadcast(splits) if small else splits, ["file_path", "_start"])
    line_no = F.col("_offset") + (F.col("_mid") - F.col("_first")) + 1
    return numbered.select(
        F.regexp_extract("file_path", r"([^/]+)$", 1).alias("file_name"),
        line_no.cast("bigint").alias("line_no"),
        "line",
    )
