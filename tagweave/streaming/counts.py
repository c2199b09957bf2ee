"""Running all-time tag counts over the article topic as a streaming query.

Each micro-batch appends its own counts and smallest seq per tag; the running
count is their sum.  It equals the count over the whole topic and does not
depend on how messages fall into micro-batches or on restarts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagweave.operators import trending as TR
from tagweave.sources import tables as tb
from tagweave.streaming import common

COUNTS = "tag STRING, count BIGINT, first_seq BIGINT"


def start_cumulative_counts(spark: SparkSession, source: str | DataFrame, out_dir: str, checkpoint: str,
                            available_now: bool = False, max_files_per_trigger: int | None = None,
                            trigger_seconds: float = 5.0) -> StreamingQuery:
    stream = common.topic_stream(spark, source, tb.ARTICLE_MESSAGES, max_files_per_trigger)

    def record(batch: DataFrame, batch_id: int) -> None:
        common.write_batch(TR.cumulative_tag_counts(batch), os.path.join(out_dir, "counts"), batch_id)

    return common.start(stream, checkpoint, record, available_now, trigger_seconds)


def latest_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Mentions and first seq of each tag with all messages so far."""
    return (common.read_batches(spark, os.path.join(out_dir, "counts"), COUNTS).groupBy("tag")
            .agg(F.sum("count").cast("long").alias("count"), F.min("first_seq").alias("first_seq")))
