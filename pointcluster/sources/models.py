"""The model store: saved k-means models, one row per centre.

Every write adds one file, whole or not at all, with a number that grows from
write to write. Readers take the latest write of each model version, so a
version is replaced at the moment its new file appears: a crash before leaves
the old one, and nobody sees half of either.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pointcluster.session import path_exists

MODEL_SCHEMA = (
    "model_id BIGINT, model_name STRING, version INT, cluster_id INT, "
    "center ARRAY<DOUBLE>, n BIGINT, saved_at TIMESTAMP_NTZ"
)
MODEL_COLUMNS = ["model_id", "model_name", "version", "cluster_id", "center", "n", "saved_at"]


def save_models(models: DataFrame, store: str) -> None:
    """Write every (model_name, version) in ``models`` to the store, replacing it whole."""
    numbered = models.select(*MODEL_COLUMNS, F.lit(time.time_ns()).alias("write_no"))
    numbered.coalesce(1).write.mode("append").parquet(store)


def load_models(spark: SparkSession, store: str) -> DataFrame:
    """The latest write of each model version; an absent store reads as empty."""
    if not path_exists(spark, store):
        return spark.createDataFrame([], MODEL_SCHEMA)
    rows = spark.read.schema(f"{MODEL_SCHEMA}, write_no BIGINT").parquet(store)
    latest = F.max("write_no").over(Window.partitionBy("model_name", "version"))
    return rows.withColumn("_latest", latest).where("write_no = _latest").select(*MODEL_COLUMNS)


def model_centers(models: DataFrame, model_id: int) -> list[tuple[int, list[float]]]:
    """Centres of one model as ``[(cluster_id, center), ...]`` by ascending id.

    A fit holds its centres on the driver, so a saved model fits there too; a
    model with no rows is an error.
    """
    rows = (
        models.filter(F.col("model_id") == F.lit(model_id))
        .select("cluster_id", "center")
        .dropDuplicates(["cluster_id"])
        .collect()
    )
    if not rows:
        raise ValueError(f"model {model_id} has no centres")
    return sorted((int(r["cluster_id"]), [float(v) for v in r["center"]]) for r in rows)


def centers_rows(model_id: int, name: str, version: int, centers: Sequence[Sequence[float]], counts: Sequence[int]):
    return [
        (model_id, name, version, i, [float(v) for v in c], int(n), None)
        for i, (c, n) in enumerate(zip(centers, counts))
    ]


def upsert_model_version(
    spark: SparkSession,
    store: str,
    name: str,
    version: int,
    centers: DataFrame,
) -> bool:
    """Merge ``centers`` (``cluster_id, center, n``) into the store as ``name`` v``version``.

    Idempotent: when the version already holds the same centres and counts,
    nothing is written and the call returns False. Otherwise the version is
    written whole (new ``model_id`` = largest id in the store + 1, or the
    existing id when the version is being replaced) and True is returned.
    """
    current = load_models(spark, store)
    existing = current.filter((F.col("model_name") == name) & (F.col("version") == version))
    new = centers.select("cluster_id", "center", "n")
    old = existing.select("cluster_id", "center", "n")
    # The version is small (one row per centre): compare both ways.
    if existing.limit(1).count() and not old.exceptAll(new).limit(1).count() and not new.exceptAll(old).limit(1).count():
        return False
    ids = existing.select("model_id").limit(1).collect()
    if ids:
        model_id = int(ids[0][0])
    else:
        top = current.agg(F.max("model_id")).collect()[0][0]
        model_id = int(top or 0) + 1
    rows = new.select(
        F.lit(model_id).cast("bigint").alias("model_id"),
        F.lit(name).alias("model_name"),
        F.lit(version).cast("int").alias("version"),
        F.col("cluster_id").cast("int"),
        F.col("center").cast("array<double>"),
        F.col("n").cast("bigint"),
        F.localtimestamp().alias("saved_at"),
    )
    save_models(rows, store)
    return True
