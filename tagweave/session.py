"""Session helpers: building a session and finding a shared work folder."""

from __future__ import annotations

import logging
import os
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "tagweave",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    On a cluster, pass the cluster's master and size ``shuffle_partitions`` so
    that one shuffle partition stays well under executor memory (for example
    total shuffle bytes / 128 MB).
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder the cluster names for checkpoints.

    The folder comes from the running context (``setCheckpointDir``) or the
    ``spark.checkpoint.dir`` setting; when neither is set, a folder inside the
    session's warehouse is used.  Jobs never pick a machine-local temporary
    folder: on a cluster only a shared file system survives lost executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        # Unset: fall back to a folder inside the session's warehouse, the
        # storage location the session is configured to share.
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_tagweave_checkpoints"
        log.warning("spark.checkpoint.dir is not set; using %s", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, below the checkpoint root."""
    root = checkpoint_root(spark)
    return os.path.join(_strip_scheme(root), "tagweave", f"{name}-{uuid.uuid4().hex[:12]}")


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") and not path.startswith("file://") else path


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and cut its lineage.

    Used where one intermediate result feeds several branches of a plan, or
    where an iterative job would otherwise grow its plan without bound.  The
    data goes to the shared checkpoint folder, so it survives lost executors.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as a table in the shared work folder and read it back.

    Like :func:`checkpointed` this cuts the lineage and survives lost
    executors.  A table read back also has a known size, so a join can choose
    to broadcast it, and no fixed partitioning, so Spark can split a skewed key
    of a later join.  The table is removed when the application ends, or at the
    end of a block of :func:`short_lived_tables`.
    """
    spark = df.sparkSession
    path = work_dir(spark, "table")
    getattr(_blocks, "paths", []).append(path)
    df.write.parquet(path)
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)


_blocks = threading.local()  # paths of the tables stored in the current block of this thread


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that :func:`stored` writes in this block, in this thread, when it ends.

    For jobs that never end, such as streams: what a micro-batch stores for
    itself would otherwise pile up.  Nothing read from those tables may be used
    after the block.
    """
    outer, _blocks.paths = getattr(_blocks, "paths", []), []
    try:
        yield
    finally:
        for path in _blocks.paths:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
            files.delete(folder, True)
            files.cancelDeleteOnExit(folder)
        _blocks.paths = outer
