"""Streaming upsert of the article store from the article topic.

The store is a base and, on top of it, one layer per micro-batch that holds only
the documents the micro-batch changed; the newest layer with a document has its
current state.  Layers are written as ``versions/version=<n>``, split into hash
buckets of the article id, and count once ``commits`` lists them, so a failed
attempt leaves nothing behind that readers see.  :func:`compact` folds the
layers into a new base while the stream goes on.

A micro-batch that Spark replays after a failure finds its version committed and
does nothing.  Because applied deliveries have ``seq`` no greater than the
stored ``last_seq``, the final store does not depend on how messages were
batched.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from tagweave.operators import store as ST
from tagweave.plans import versions
from tagweave.session import short_lived_tables, stored
from tagweave.sources import tables as tb
from tagweave.streaming import common

BASE_SCHEMA = "id BIGINT, version BIGINT, last_seq BIGINT, payload STRING, bucket INT"
BUCKETS = 64  # parts of a layer, so that a small micro-batch reads few files


def bucket_of(article_id: Column) -> Column:
    return F.pmod(F.xxhash64(article_id), F.lit(BUCKETS)).cast("int")


def _commits(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    try:
        return spark.read.schema(tb.STORE_COMMITS).parquet(path or os.path.join(root, "commits"))
    except AnalysisException:
        return spark.createDataFrame([], tb.STORE_COMMITS)


def _write_base(documents: DataFrame, root: str, upto: int) -> None:
    """Write the store as of version ``upto`` and commit it as the new base."""
    versions.write_version(documents.withColumn("bucket", bucket_of(F.col("id"))), os.path.join(root, "base"), upto)


def _write_layer(documents: DataFrame, root: str, version: int) -> None:
    spark = documents.sparkSession
    path = os.path.join(root, "versions", f"version={version}")
    (documents.withColumn("bucket", bucket_of(F.col("id"))).write.mode("overwrite").partitionBy("bucket").parquet(path))
    commit = spark.range(1).select(F.lit(version).cast("bigint").alias("version"), F.current_timestamp().alias("committed_at"),
                                   F.sequence(F.lit(0), F.lit(BUCKETS - 1)).alias("buckets"))
    commit.write.mode("overwrite").parquet(os.path.join(root, "commits", f"attempt={version}"))


def _store(spark: SparkSession, root: str, wanted: DataFrame | None = None, layers_path: str | None = None,
           commits_path: str | None = None) -> DataFrame:
    """``id``, ``version``, ``last_seq``, ``payload`` of all documents, or of the ids in ``wanted``."""
    upto = versions.latest_version(spark, os.path.join(root, "base"))
    base = versions.read_latest(spark, os.path.join(root, "base"), BASE_SCHEMA)
    if base is None:
        base, upto = spark.createDataFrame([], BASE_SCHEMA), -1
    newer = _commits(spark, root, commits_path).where(F.col("version") > upto)
    if newer.isEmpty():
        layers = spark.createDataFrame([], tb.STORE_VERSIONS)
    else:
        layers = (spark.read.schema(tb.STORE_VERSIONS).parquet(layers_path or os.path.join(root, "versions"))
                  .where(F.col("version") > upto))
    if wanted is not None:
        base, layers = (part.join(wanted, "id", "left_semi") for part in (base, layers))
    changed = ST.committed_documents(layers, newer)
    rest = base.select("id", "version", "last_seq", "payload").join(changed.select("id"), "id", "left_anti")
    return rest.unionByName(changed)


def start_store_upsert(spark: SparkSession, source: str | DataFrame, store_root: str, checkpoint: str,
                       initial_store: DataFrame, available_now: bool = False,
                       max_files_per_trigger: int | None = None, trigger_seconds: float = 5.0,
                       on_change: Callable[[DataFrame, DataFrame, int], None] | None = None) -> StreamingQuery:
    """Keep the store at ``store_root`` up to date; it starts as ``initial_store``, which may be empty.

    ``on_change(before, after, batch_id)`` gets the touched documents of each
    micro-batch before it is committed; after a failure it is called again.
    """
    if versions.latest_version(spark, os.path.join(store_root, "base")) is None:
        _write_base(initial_store.select("id", F.lit(0).cast("bigint").alias("version"), "last_seq", "payload"), store_root, 0)
    stream = common.topic_stream(spark, source, tb.ARTICLE_MESSAGES, max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if not _commits(spark, store_root).where(F.col("version") == version).isEmpty():
            return
        deliveries, rejects = ST.parse_deliveries(batch)
        common.write_batch(rejects, os.path.join(store_root, "quarantine"), batch_id)
        deliveries = deliveries.persist()
        try:
            with short_lived_tables(spark):
                touched = _store(spark, store_root, deliveries.select("id").distinct()).drop("version")
                merged = ST.merge_store(touched, deliveries)
                if on_change is not None:
                    merged = stored(merged)
                    on_change(touched, merged, batch_id)
                _write_layer(merged, store_root, version)
        finally:
            deliveries.unpersist()

    return common.start(stream, checkpoint, merge, available_now, trigger_seconds)


def compact(spark: SparkSession, store_root: str, layers_path: str | None = None, commits_path: str | None = None) -> DataFrame:
    """Fold all committed layers into a new base; return its ``id``, ``version``, ``last_seq`` and ``payload``.

    Layers committed meanwhile stay on top of it.  Until the base is committed,
    readers use the old one.  Compacting again changes no document.  The paths
    are for a store whose layers and commit log lie outside ``store_root``.
    """
    base = os.path.join(store_root, "base")
    upto, before = _commits(spark, store_root, commits_path).agg(F.max("version")).first()[0], versions.latest_version(spark, base)
    if before is None or (upto is not None and upto > before):
        # A document changed since then is whole in its newer layer.
        documents = _store(spark, store_root, None, layers_path, commits_path).where(F.col("version") <= F.lit(upto))
        _write_base(documents, store_root, -1 if upto is None else upto)
    return versions.read_latest(spark, base, BASE_SCHEMA).drop("bucket")


def current_store(spark: SparkSession, store_root: str, layers_path: str | None = None, commits_path: str | None = None) -> DataFrame:
    """The store as of the latest commit: ``id``, ``last_seq``, ``payload``."""
    return _store(spark, store_root, None, layers_path, commits_path).drop("version")
