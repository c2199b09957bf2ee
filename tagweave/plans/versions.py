"""Versioned table folders with an append-only commit log.

A job never overwrites the data it reads.  Each run writes a complete new
version to ``<root>/v=<version>`` and then commits it by appending one row to
``<root>/_commits``; readers open the highest committed version.  A run that
dies before its commit leaves an orphan folder that nobody reads, and a rerun
with the same version number overwrites that folder before committing it.
Everything goes through Spark's file writers, so the same code works on any
file system the cluster can reach.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

COMMIT_SCHEMA = "version BIGINT, path STRING, committed_at TIMESTAMP"


def _commits_path(root: str) -> str:
    return os.path.join(root, "_commits")


def committed_versions(spark: SparkSession, root: str) -> DataFrame:
    try:
        return spark.read.schema(COMMIT_SCHEMA).parquet(_commits_path(root))
    except AnalysisException:
        return spark.createDataFrame([], COMMIT_SCHEMA)


def latest_version(spark: SparkSession, root: str) -> int | None:
    """Highest committed version number, or ``None`` before the first commit."""
    row = committed_versions(spark, root).agg(F.max("version")).first()
    return None if row is None else row[0]


def version_path(root: str, version: int) -> str:
    return os.path.join(root, f"v={version}")


def write_version(df: DataFrame, root: str, version: int) -> str:
    """Write ``df`` as version ``version`` of the table at ``root`` and commit it."""
    spark = df.sparkSession
    path = version_path(root, version)
    df.write.mode("overwrite").parquet(path)
    commit = spark.createDataFrame([(version, path)], "version BIGINT, path STRING").withColumn(
        "committed_at", F.current_timestamp())
    commit.coalesce(1).write.mode("append").parquet(_commits_path(root))
    return path


def append(df: DataFrame, root: str) -> str:
    """Write ``df`` as one more part of the table at ``root`` and commit it."""
    return write_version(df, root, (latest_version(df.sparkSession, root) or 0) + 1)


def read_all(spark: SparkSession, root: str, schema) -> DataFrame:
    """All committed parts of a table written with :func:`append`; no rows before the first one."""
    parts = [version_path(root, row.version) for row in committed_versions(spark, root).select("version").distinct().collect()]
    return spark.read.schema(schema).parquet(*parts) if parts else spark.createDataFrame([], schema)


def read_latest(spark: SparkSession, root: str, schema) -> DataFrame | None:
    """The latest committed version of the table at ``root``, or ``None``."""
    version = latest_version(spark, root)
    if version is None:
        return None
    return spark.read.schema(schema).parquet(version_path(root, version))
