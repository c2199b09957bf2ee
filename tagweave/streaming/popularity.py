"""All-time tag popularity of the store, kept exact while the article topic changes it.

Each micro-batch of the store upsert appends, per tag, how many mentions its
documents gained or lost.  A tag's count is its count at the start plus those
changes, which equals a full recount of the merged store.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagweave.operators import popularity as P
from tagweave.streaming import common, upsert

CHANGES = "tag STRING, start_count BIGINT, change BIGINT"


def _changes(before: DataFrame, after: DataFrame) -> DataFrame:
    sides = P.tag_popularity(before).withColumn("count", -F.col("count")).unionByName(P.tag_popularity(after))
    return sides.groupBy("tag").agg(F.lit(0).cast("bigint").alias("start_count"), F.sum("count").cast("bigint").alias("change"))


def start_live_popularity(spark: SparkSession, source: str | DataFrame, out_dir: str, checkpoint: str,
                          initial_store: DataFrame, available_now: bool = False,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Upsert the store below ``out_dir`` and keep its tag counts."""
    changes = os.path.join(out_dir, "changes")
    if common.read_batches(spark, changes, CHANGES).isEmpty():
        start = P.tag_popularity(initial_store).select("tag", F.col("count").alias("start_count"),
                                                       F.lit(0).cast("bigint").alias("change"))
        common.write_batch(start, changes, "start")

    def record(before: DataFrame, after: DataFrame, batch_id: int) -> None:
        common.write_batch(_changes(before, after), changes, batch_id)

    return upsert.start_store_upsert(spark, source, os.path.join(out_dir, "store"), checkpoint, initial_store,
                                     available_now, max_files_per_trigger, on_change=record)


def live_popularity(spark: SparkSession, out_dir: str) -> DataFrame:
    """``tag``, ``start_count``, ``count`` of every tag mentioned at the start or now."""
    summed = (common.read_batches(spark, os.path.join(out_dir, "changes"), CHANGES).groupBy("tag")
              .agg(F.sum("start_count").alias("start_count"), F.sum("change").alias("change")))
    return (summed.select("tag", "start_count", (F.col("start_count") + F.col("change")).alias("count"))
            .where((F.col("start_count") > 0) | (F.col("count") > 0)))
