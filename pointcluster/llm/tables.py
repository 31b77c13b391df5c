"""Tables written once and read again, and positions in a global order.

Intermediate tables go to the session's shared folder, so a lost executor costs
a re-read and never a re-run of everything before.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pointcluster.session import work_dir


class Scratch:
    """Intermediate tables of one run; ``drop`` removes those it wrote itself."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark, self.root = spark, work_dir(spark, name)
        self.written: list[tuple[DataFrame, str]] = []

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and read it back: same rows, no lineage."""
        path = f"{self.root}/{len(self.written)}"
        df.write.option("compression", "zstd").parquet(path)
        kept = self.spark.read.schema(df.schema).parquet(path)
        self.written.append((kept, path))
        return kept

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables that ``keep`` of this object wrote and nobody reads any more."""
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        for name in (name for table, name in self.written if any(table is x for x in tables)):
            path = jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(conf).delete(path, True)

    def finish(self, result: DataFrame) -> DataFrame:
        """Write the ``result`` and delete all tables written before it."""
        kept = self.keep(result)
        self.drop(*(table for table, _ in self.written[:-1]))
        return kept


def numbered(scratch: Scratch, df: DataFrame, order: Iterable[Column | str], name: str) -> DataFrame:
    """Add ``name``: each row's position, from 0, in the global ``order``.

    Rows are range-partitioned and sorted in parallel; only one count for each
    partition reaches the driver. ``order`` must tell rows apart for the result
    to be repeatable; equal rows are interchangeable.
    """
    order = list(order)
    spark = df.sparkSession
    local = F.monotonically_increasing_id()
    rows = scratch.keep(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.shiftright(local, 33).cast("int"))
        .withColumn("_row", local.bitwiseAND(F.lit((1 << 33) - 1)))
    )
    counts = sorted((r._part, r.n) for r in rows.groupBy("_part").agg(F.count("*").alias("n")).collect())
    starts = [0, *accumulate(n for _, n in counts)]
    first = spark.createDataFrame(
        [(part, start) for (part, _), start in zip(counts, starts)], "_part int, _start long"
    )
    return rows.join(F.broadcast(first), "_part").withColumn(name, F.col("_row") + F.col("_start")).drop("_part", "_row", "_start")


#: Bits of the filter in ``likely_rows``: 8 MB, whatever the number of ids.
_FILTER_BITS = 1 << 26


def likely_rows(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """The ``rows`` whose id in ``column`` is in ``ids`` (column ``id``), and perhaps some others.

    Thins out a large table before a join without shuffling it: all ids are marked
    in a bitmap of fixed size, which every task gets.
    """
    spot = F.pmod(F.xxhash64("id"), F.lit(_FILTER_BITS))
    marked = (
        ids.select(spot.alias("spot"))
        .groupBy(F.bitmap_bucket_number("spot").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("spot")).alias("bits"))
        .collect()
    )
    parts = {row.bucket: np.frombuffer(row.bits, np.uint8) for row in marked}
    shared = rows.sparkSession.sparkContext.broadcast(parts)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, none = shared.value, np.zeros(4096, np.uint8)
        for batch in batches:
            spots = batch.column("_spot").to_pylist()
            seen = [bool(parts.get(bucket, none)[bit >> 3] >> (bit & 7) & 1) for bucket, bit in ((s["bucket"], s["bit"]) for s in spots)]
            yield batch.select(names).filter(pa.array(seen, pa.bool_()))

    names = rows.columns
    own = F.pmod(F.xxhash64(F.col(column).cast("long")), F.lit(_FILTER_BITS))
    place = F.struct(F.bitmap_bucket_number(own).alias("bucket"), F.bitmap_bit_position(own).alias("bit"))
    return rows.withColumn("_spot", place).mapInArrow(keep, rows.schema)
