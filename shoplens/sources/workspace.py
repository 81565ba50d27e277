"""The shared folder where jobs keep checkpoints, state tables and outputs.

On a cluster this is the folder named by ``spark.checkpoint.dir`` (a shared
file system such as HDFS or an object store), so lost executors and restarted
drivers find the same state.  Only when the setting is absent on a local
master do we make a private folder, as tests and single-machine runs need.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_local_roots: dict[int, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, making a local one only where none is set."""
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a shared folder the whole cluster can reach"
            )
        key = id(sc)
        if key not in _local_roots:
            _local_roots[key] = tempfile.mkdtemp(prefix="shoplens-")
        root = _local_roots[key]
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def settled(df: DataFrame, name: str) -> DataFrame:
    """Write a frame to the shared work folder and read it back, so nothing before it runs again."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def shuffles_deleted(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete each query's shuffle files when it ends, so that a job of several passes needs disk for one at a time."""
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF, None)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP_CONF)
        else:
            spark.conf.set(SHUFFLE_CLEANUP_CONF, before)
