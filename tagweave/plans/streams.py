"""Query forms of the streaming jobs: run the job over a table, return its result.

Each function streams the named table (as a topic folder) through the job
with an ``availableNow`` trigger into a fresh folder below the checkpoint
root, waits for completion, and returns what the job wrote.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagweave.operators import snapshots as S
from tagweave.operators import trending as TR
from tagweave.plans import jobs
from tagweave.session import work_dir
from tagweave.sources import tables as tb
from tagweave.streaming import board as SB
from tagweave.streaming import common
from tagweave.streaming import confirmations as SF
from tagweave.streaming import counts as SC
from tagweave.streaming import event_windows as SE
from tagweave.streaming import popularity as SP
from tagweave.streaming import runs as SR
from tagweave.streaming import trending as STR
from tagweave.streaming import upsert as SU
from tagweave.streaming import windows as SW

log = logging.getLogger(__name__)


def live_board_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Board state after streaming the whole tag-count topic."""
    run = work_dir(spark, "board")
    q = SB.start_live_board(spark, tb.table_path(base_dir, "tag_count_messages"), os.path.join(run, "out"),
                            os.path.join(run, "checkpoint"), available_now=True)
    common.await_completion(q)
    return SB.latest_board(spark, os.path.join(run, "out"))


def cumulative_stream_tag_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running all-time tag counts after streaming the whole article topic."""
    run = work_dir(spark, "counts")
    q = SC.start_cumulative_counts(spark, tb.table_path(base_dir, "article_messages"), os.path.join(run, "out"),
                                   os.path.join(run, "checkpoint"), available_now=True)
    common.await_completion(q)
    return SC.latest_counts(spark, os.path.join(run, "out"))


def trending_tags_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top tags of every interval after streaming the whole article topic."""
    run = work_dir(spark, "trending")
    out = os.path.join(run, "out")
    STR.run_to_completion(spark, tb.table_path(base_dir, "article_messages"), out, os.path.join(run, "checkpoint"))
    return STR.results(spark, out)


def stream_article_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The article store after streaming the whole article topic into it."""
    run = work_dir(spark, "upsert")
    root = os.path.join(run, "store")
    q = SU.start_store_upsert(spark, tb.table_path(base_dir, "article_messages"), root,
                              os.path.join(run, "checkpoint"), tb.stored_articles(spark, base_dir),
                              available_now=True)
    common.await_completion(q)
    return SU.current_store(spark, root)


def sliding_trending_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 10 tags of each one-hour window sliding every 5 minutes, after streaming the article topic."""
    run = work_dir(spark, "sliding")
    common.await_completion(SW.start_sliding_top_tags(
        spark, tb.table_path(base_dir, "article_messages"), os.path.join(run, "out"), os.path.join(run, "checkpoint"),
        available_now=True))
    return SW.sliding_top_tags(spark, os.path.join(run, "out"))


def deduplicated_daily_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct articles per UTC day and tag, after streaming the article topic."""
    run = work_dir(spark, "daily")
    common.await_completion(SW.start_daily_articles(
        spark, tb.table_path(base_dir, "article_messages"), os.path.join(run, "out"), os.path.join(run, "checkpoint"),
        available_now=True))
    return SW.daily_article_tags(spark, os.path.join(run, "out"))


def _event_windows(spark: SparkSession, base_dir: str, run: str) -> DataFrame:
    """Every window of publication time after streaming the whole article topic."""
    out = os.path.join(run, "out")
    common.await_completion(SE.start_event_windows(
        spark, tb.table_path(base_dir, "article_messages"), out, os.path.join(run, "checkpoint"), available_now=True))
    return SE.emitted_windows(spark, out, at_end=True)


def windowed_trending_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ranked tags per hour of publication, after streaming the article topic."""
    return TR.ranked_windows(_event_windows(spark, base_dir, work_dir(spark, "hourly")))


def windowed_trending_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tags per hour of publication with the message that closed each hour.

    The counts are compared with a replay over the table; differences, of which
    there should be none, are written beside the job's output.
    """
    run = work_dir(spark, "hourly")
    emitted = _event_windows(spark, base_dir, run)
    differences = SE.differences(emitted, TR.windowed_trending_tags(tb.article_messages(spark, base_dir)))
    differences.write.parquet(os.path.join(run, "differences"))
    found = spark.read.parquet(os.path.join(run, "differences")).count()
    if found:
        log.warning("%d window counts differ from the replay; see %s/differences", found, run)
    return emitted


def live_tag_popularity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tag popularity of the store before and after streaming the article topic into it; saves it as the snapshot."""
    run = work_dir(spark, "popularity")
    out = os.path.join(run, "out")
    common.await_completion(SP.start_live_popularity(
        spark, tb.table_path(base_dir, "article_messages"), out, os.path.join(run, "checkpoint"),
        tb.stored_articles(spark, base_dir), available_now=True))
    counts = SP.live_popularity(spark, out)
    current = counts.where(F.col("count") > 0).select("tag", "count")
    snapshot = S.assemble_snapshot(current, SU.current_store(spark, os.path.join(out, "store")))
    jobs.save_snapshot(spark, snapshot, os.path.join(run, "snapshots"))
    return counts


def unconfirmed_publications(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logged tag counts whose message didn't reach the tag-count topic in time, after streaming log and topic."""
    run = work_dir(spark, "confirmations")
    out, checkpoint = os.path.join(run, "out"), os.path.join(run, "checkpoint")
    common.await_completion(SF.start_publication_check(
        spark, tb.table_path(base_dir, "tag_publish_log"), tb.table_path(base_dir, "tag_count_messages"), out, checkpoint,
        available_now=True))
    return SF.unconfirmed_publications(spark, out, ended=checkpoint)


def silent_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every time a tag went without a mention for a day, after streaming the article topic."""
    run = work_dir(spark, "silences")
    common.await_completion(SR.start_silent_tags(
        spark, tb.table_path(base_dir, "article_messages"), os.path.join(run, "out"), os.path.join(run, "checkpoint"),
        available_now=True))
    return SR.silent_tags(spark, os.path.join(run, "out"), at_end=True)


def redelivery_bursts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bursts in which the topic delivers an article again and again, after streaming the article topic."""
    run = work_dir(spark, "bursts")
    common.await_completion(SR.start_redelivery_bursts(
        spark, tb.table_path(base_dir, "article_messages"), os.path.join(run, "out"), os.path.join(run, "checkpoint"),
        available_now=True))
    return SR.redelivery_bursts(spark, os.path.join(run, "out"), at_end=True)
