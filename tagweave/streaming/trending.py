"""Trending tags as a streaming query over the article topic.

A batch is the epoch-aligned interval of ``arrived_at`` (5 seconds by default);
counts restart in every interval.  Messages can arrive in any order and at any
time, so nothing is ever closed: each micro-batch appends its partial counts
under its id, and an interval's count is the sum of its partial counts.  A retry
overwrites what it wrote before, and a restart goes on where the last one ended.

Below ``out_dir``:

* ``counts``           - partial (interval, tag) counts;
* ``messages``         - partial message and reject counts per interval;
* ``quarantine``       - invalid messages with seq and value;
* ``topic/tag_counts`` - the published top ``k`` of each interval, keyed by tag.

An interval is published once, after a message of a later interval has come or,
with a finite input, at its end.  Messages that come later still correct
:func:`results`; they don't publish the interval again.  Counts not yet published
(``waiting``) and the intervals published lately (``sent``) are handed from each
micro-batch to the next, so none of them reads the history of the topic.

The files of a retried micro-batch are overwritten.  Kafka gets its messages at
least once: if a micro-batch fails after sending them, its retry sends them again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagweave.functions import tags as TG
from tagweave.functions import timeutil as TU
from tagweave.operators import messages as M
from tagweave.operators import ranking as R
from tagweave.operators import trending as TR
from tagweave.session import short_lived_tables, stored
from tagweave.sources import tables as tb
from tagweave.sources import topics
from tagweave.streaming import common

COUNTS = "batch_start TIMESTAMP, tag STRING, count BIGINT"
MESSAGES = "batch_start TIMESTAMP, articles BIGINT, rejects BIGINT"
TOPIC = "batch_start TIMESTAMP, rank INT, key STRING, value STRING"
SENT = "batch_start TIMESTAMP"
SENT_HOURS = 48.0  # how long a published interval is remembered; messages later than that publish nothing


def _top(counts: DataFrame, k: int) -> DataFrame:
    summed = counts.groupBy("batch_start", "tag").agg(F.sum("count").cast("long").alias("count"))
    ranked = R.top_k_per_group(summed, ["batch_start"], k, R.count_desc_tag_asc())
    return ranked.select("batch_start", F.col("rank").cast("int").alias("rank"), "tag", "count",
                         TR.tag_count_value(F.col("tag"), F.col("count")).alias("value"))


def _kept(out_dir: str) -> tuple[common.KeptRows, common.KeptRows]:
    return common.KeptRows(os.path.join(out_dir, "waiting"), COUNTS), common.KeptRows(os.path.join(out_dir, "sent"), SENT)


def _send(due: DataFrame, out_dir: str, label: int | str, k: int, kafka: tuple[str, str] | None) -> None:
    """Publish the top ``k`` of the intervals in ``due`` (counts)."""
    messages = (_top(due.where(F.col("tag").isNotNull()), k)
                .select("batch_start", "rank", F.col("tag").alias("key"), "value"))
    common.write_batch(messages, os.path.join(out_dir, "topic", "tag_counts"), label)
    if kafka is not None:
        topics.publish_to_kafka(messages.orderBy("batch_start", "rank"), *kafka)


def _publish(counts: DataFrame, out_dir: str, kept: tuple[common.KeptRows, common.KeptRows], batch_id: int, k: int,
             kafka: tuple[str, str] | None) -> None:
    """Publish the finished intervals among those waiting and those counted now; ``counts`` has a row for each interval seen."""
    spark, (waiting, sent) = counts.sparkSession, kept
    known = sent.before(spark, batch_id).persist()
    open_counts = waiting.before(spark, batch_id).unionByName(counts).join(known, "batch_start", "left_anti").persist()
    try:
        newest_sent = known.agg(F.max("batch_start")).first()[0]
        if newest_sent is not None:
            open_counts = open_counts.where(F.col("batch_start") > F.lit(newest_sent) - TR.hours(SENT_HOURS))
        newest_open = open_counts.agg(F.max("batch_start")).first()[0]
        newest = F.greatest(*[F.lit(time).cast("timestamp") for time in (newest_sent, newest_open)])
        finished = F.col("batch_start") < newest
        _send(open_counts.where(finished), out_dir, batch_id, k, kafka)
        done = known.unionByName(open_counts.where(finished).select("batch_start").distinct())
        sent.write(done.where(F.col("batch_start") > newest - TR.hours(SENT_HOURS)), batch_id)
        waiting.write(open_counts.where(~finished), batch_id)
    finally:
        open_counts.unpersist()
        known.unpersist()


def start_trending_tags(spark: SparkSession, source: str | DataFrame, out_dir: str, checkpoint: str,
                        interval: float = TR.BATCH_SECONDS, k: int = TR.TOP_K, available_now: bool = False,
                        max_files_per_trigger: int | None = None,
                        kafka: tuple[str, str] | None = None) -> StreamingQuery:
    """Start the trending query; ``kafka`` = (servers, topic) also publishes there.

    A failed publish fails the micro-batch, which Spark retries.
    """
    stream = common.topic_stream(spark, source, tb.ARTICLE_MESSAGES, max_files_per_trigger)
    tagged = (M.with_message_tags(stream).withColumn("batch_start", TU.floor_to(F.col("arrived_at"), interval))
              .select("batch_start", "seq", "arrived_at", "value", "valid", "tags"))
    kept = _kept(out_dir)

    def record(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            counts = (batch.select("batch_start", TG.explode_present("tags").alias("tag"))
                      .where(F.col("tag").isNotNull()).groupBy("batch_start", "tag").agg(F.count(F.lit(1)).alias("count")))
            common.write_batch(counts, os.path.join(out_dir, "counts"), batch_id)
            seen = batch.groupBy("batch_start").agg(F.count(F.lit(1)).alias("articles"),
                                                    F.count(F.when(~F.col("valid"), True)).alias("rejects"))
            common.write_batch(seen, os.path.join(out_dir, "messages"), batch_id)
            common.write_batch(batch.where(~F.col("valid")).select("seq", "arrived_at", "value"),
                               os.path.join(out_dir, "quarantine"), batch_id)
            intervals = seen.select("batch_start", F.lit(None).cast("string").alias("tag"), F.lit(0).cast("bigint").alias("count"))
            _publish(counts.unionByName(intervals), out_dir, kept, batch_id, k, kafka)
        finally:
            batch.unpersist()

    return common.start(tagged, checkpoint, record, available_now, interval)


def run_to_completion(spark: SparkSession, source: str | DataFrame, out_dir: str, checkpoint: str,
                      interval: float = TR.BATCH_SECONDS, k: int = TR.TOP_K, max_files_per_trigger: int | None = None,
                      kafka: tuple[str, str] | None = None) -> None:
    """Process everything in ``source`` now, then publish the intervals still open."""
    common.await_completion(start_trending_tags(spark, source, out_dir, checkpoint, interval, k, True,
                                                max_files_per_trigger, kafka))
    waiting, sent = _kept(out_dir)
    last = common.last_batch(spark, waiting.root)
    if last is not None:
        with short_lived_tables(spark):
            due, before = stored(waiting.last(spark)), stored(sent.last(spark))
            _send(due, out_dir, f"{last}-end", k, kafka)
            sent.write(before.unionByName(due.select("batch_start")).distinct(), last)
            waiting.write(due.limit(0), last)


def results(spark: SparkSession, out_dir: str, k: int = TR.TOP_K) -> DataFrame:
    """The top ``k`` of every interval with all messages so far: batch_start, rank, tag, count, value."""
    return _top(common.read_batches(spark, os.path.join(out_dir, "counts"), COUNTS), k)


def published(spark: SparkSession, out_dir: str) -> DataFrame:
    """The messages sent to the tag-count topic: batch_start, rank, key, value."""
    return common.read_batches(spark, os.path.join(out_dir, "topic", "tag_counts"), TOPIC).drop("batch_id")


def summary(spark: SparkSession, out_dir: str) -> DataFrame:
    """Messages, rejects, distinct tags and mentions of every interval."""
    seen = (common.read_batches(spark, os.path.join(out_dir, "messages"), MESSAGES).groupBy("batch_start")
            .agg(F.sum("articles").cast("long").alias("articles"), F.sum("rejects").cast("long").alias("rejects")))
    tags = (common.read_batches(spark, os.path.join(out_dir, "counts"), COUNTS).groupBy("batch_start", "tag")
            .agg(F.sum("count").alias("count")).groupBy("batch_start")
            .agg(F.count(F.lit(1)).alias("unique_tags"), F.sum("count").cast("long").alias("mentions")))
    return (seen.join(tags, "batch_start", "left")
            .select("batch_start", "articles", "rejects",
                    F.coalesce("unique_tags", F.lit(0)).cast("long").alias("unique_tags"),
                    F.coalesce("mentions", F.lit(0)).cast("long").alias("mentions")))
