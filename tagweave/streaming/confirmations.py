"""Published tag counts whose message did not reach the tag-count topic in time, as a join of two streams.

The trending job logs each message it sends; the topic says when it arrived.
Both are read as streams and joined on ``seq``.  Spark keeps the rows of either
side until the other has caught up, so it doesn't matter which one is ahead, and
then reports the log entries without a message in time.

Entries are kept by how far the streams have been read, not by the times in
them: ``seq`` serves as the event time of both sides.  An entry about an old
interval is therefore judged like any other, and state goes as soon as both
streams have passed its ``seq``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagweave.operators import trending as TR
from tagweave.sources import tables as tb
from tagweave.streaming import common

GRACE_SECONDS = 10.0  # how long after its interval's end a message may arrive
REPORTED = "seq BIGINT, batch_start TIMESTAMP, rank INT"


def _read_position(seq: Column) -> Column:
    """``seq`` as a time, in milliseconds, which is how fine watermarks are."""
    return F.timestamp_millis(seq)


def _in_time(grace_seconds: float) -> Column:
    limit = int((TR.BATCH_SECONDS + grace_seconds) * 1_000_000)
    delay = F.unix_micros("arrived_at") - F.unix_micros("batch_start")
    return (F.col("seq") == F.col("sent_seq")) & delay.between(0, limit)


def start_publication_check(spark: SparkSession, log: str | DataFrame, topic: str | DataFrame, out_dir: str, checkpoint: str,
                            grace_seconds: float = GRACE_SECONDS, available_now: bool = False,
                            max_files_per_trigger: int | None = None, trigger_seconds: float = 5.0) -> StreamingQuery:
    """Report unconfirmed entries of the publish log below ``out_dir`` while both streams run.

    Both must come in ``seq`` order.  Repeated log rows are one entry; entries
    without an interval are left out.
    """
    entries = (common.topic_stream(spark, log, tb.TAG_PUBLISH_LOG, max_files_per_trigger)
               .withColumn("entry_at", _read_position(F.col("seq"))).withWatermark("entry_at", "0 seconds")
               .where(F.col("batch_start").isNotNull()))
    messages = (common.topic_stream(spark, topic, tb.TAG_COUNT_MESSAGES, max_files_per_trigger)
                .select(F.col("seq").alias("sent_seq"), "arrived_at", _read_position(F.col("seq")).alias("message_at"))
                .withWatermark("message_at", "0 seconds"))
    joined = entries.join(messages, _in_time(grace_seconds) & (F.col("entry_at") == F.col("message_at")), "left")

    def record(batch: DataFrame, batch_id: int) -> None:
        common.write_batch(batch.select("seq", "batch_start", "rank").distinct(), os.path.join(out_dir, "unconfirmed"), batch_id)

    return common.start(joined.where(F.col("sent_seq").isNull()), checkpoint, record, available_now, trigger_seconds)


def _waiting(spark: SparkSession, checkpoint: str, grace_seconds: float) -> DataFrame:
    """Entries that the join still keeps and has found no message for."""
    entries, messages = (spark.read.format("statestore").option("path", checkpoint).option("joinSide", side).load().select("value.*")
                         for side in ("left", "right"))
    return entries.join(messages, _in_time(grace_seconds), "left_anti").select("seq", "batch_start", "rank").distinct()


def unconfirmed_publications(spark: SparkSession, out_dir: str, ended: str | None = None,
                             grace_seconds: float = GRACE_SECONDS) -> DataFrame:
    """``seq``, ``batch_start`` and ``rank`` of the unconfirmed entries so far.

    ``ended`` is the checkpoint folder of a stopped stream whose input has
    ended; entries still waiting for their message then come too.  They aren't
    marked as reported, so a restart on more input goes on waiting.
    """
    reported = common.read_batches(spark, os.path.join(out_dir, "unconfirmed"), REPORTED).drop("batch_id")
    return reported if ended is None else reported.unionByName(_waiting(spark, ended, grace_seconds))
