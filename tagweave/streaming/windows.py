"""Sliding-window trending tags and per-article daily tags as streaming queries.

Each micro-batch appends partial results under its id, and a result combines
all of them, so it doesn't depend on batching, restarts or how late a message
comes:

* sliding: mentions per slide slot and tag; a window sums its slots;
* daily articles: the first message of each article and day (by seq), from
  which distinct articles per day and tag are counted.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tagweave.operators import trending as TR
from tagweave.sources import tables as tb
from tagweave.streaming import common

SLOTS = "slot TIMESTAMP, tag STRING, n BIGINT"
FIRSTS = "day DATE, id BIGINT, first STRUCT<seq: BIGINT, tags: ARRAY<STRING>>"


def start_sliding_top_tags(spark: SparkSession, source: str | DataFrame, out_dir: str, checkpoint: str,
                           slide_minutes: int = 5, available_now: bool = False,
                           max_files_per_trigger: int | None = None, trigger_seconds: float = 60.0) -> StreamingQuery:
    stream = common.topic_stream(spark, source, tb.ARTICLE_MESSAGES, max_files_per_trigger)

    def record(batch: DataFrame, batch_id: int) -> None:
        common.write_batch(TR.slot_counts(batch, slide_minutes), os.path.join(out_dir, "slots"), batch_id)

    return common.start(stream, checkpoint, record, available_now, trigger_seconds)


def sliding_top_tags(spark: SparkSession, out_dir: str, window_minutes: int = 60, slide_minutes: int = 5,
                     k: int = TR.TOP_K) -> DataFrame:
    """Top ``k`` tags of every sliding window with all messages so far."""
    slots = common.read_batches(spark, os.path.join(out_dir, "slots"), SLOTS)
    return TR.top_tags_of_windows(slots, window_minutes, slide_minutes, k)


def start_daily_articles(spark: SparkSession, source: str | DataFrame, out_dir: str, checkpoint: str,
                         available_now: bool = False, max_files_per_trigger: int | None = None,
                         trigger_seconds: float = 60.0) -> StreamingQuery:
    stream = common.topic_stream(spark, source, tb.ARTICLE_MESSAGES, max_files_per_trigger)

    def record(batch: DataFrame, batch_id: int) -> None:
        common.write_batch(TR.first_of_day(batch), os.path.join(out_dir, "firsts"), batch_id)

    return common.start(stream, checkpoint, record, available_now, trigger_seconds)


def daily_article_tags(spark: SparkSession, out_dir: str) -> DataFrame:
    """Distinct articles per UTC day and tag with all messages so far."""
    return TR.articles_per_day_and_tag(common.read_batches(spark, os.path.join(out_dir, "firsts"), FIRSTS))
