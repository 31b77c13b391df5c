"""Where jobs keep intermediate and output folders.

Jobs that write (exports, model stores, fit state, stream checkpoints) and do
not get an explicit path use a fresh folder under the cluster's shared
checkpoint directory (``spark.checkpoint.dir``), so every executor and a
restarted driver see the same files. Only a local-mode session without that
setting gets a private temporary folder, which is then registered as its
checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint directory of this session.

    Raises on a cluster without ``spark.checkpoint.dir``: a machine-local
    folder would not be visible to the executors.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(_CONF_KEY, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = sc.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {_CONF_KEY} to a shared folder (HDFS/S3/...) before running jobs that write"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pointcluster-"))
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root (not created yet)."""
    return f"{checkpoint_root(spark)}/pointcluster/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def staged(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """The rows of ``df``, written to a new work folder that is removed afterwards.

    For rows that are read from the very files they are about to replace.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system it names (local, HDFS, S3 ...)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]
