"""Batch jobs that write: popularity snapshots, feed ingest and store merges."""

from __future__ import annotations

import logging
import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagweave.functions import jsonfields as J
from tagweave.functions import timeutil as TU
from tagweave.operators import board as B
from tagweave.operators import history as H
from tagweave.operators import ingest as I
from tagweave.operators import messages as M
from tagweave.operators import popularity as P
from tagweave.operators import snapshots as S
from tagweave.operators import store as ST
from tagweave.operators import trending as TR
from tagweave.plans import versions
from tagweave.session import checkpointed, stored
from tagweave.sources import tables as tb
from tagweave.sources import topics

log = logging.getLogger(__name__)

REPORT_LINES = 100
REJECT_SCHEMA = "seq BIGINT, arrived_at TIMESTAMP, value STRING"
STORE_VERSION_SCHEMA = "id BIGINT, last_seq BIGINT, payload STRING"


@dataclass
class PopularityRun:
    ranked: DataFrame
    snapshot_written: bool
    report: list[str] = field(default_factory=list)


def save_snapshot(spark: SparkSession, snapshot: DataFrame, snapshot_dir: str) -> None:
    """Replace the popularity snapshot in a snapshot table, in one commit.

    The table's rows of other analysis types are carried over unchanged into
    the new version.  Readers see either the old table or the new one.
    """
    others = read_snapshots(spark, snapshot_dir).where(~F.col("analysis_type").eqNullSafe(S.POPULARITY))
    version = (versions.latest_version(spark, snapshot_dir) or 0) + 1
    versions.write_version(others.unionByName(snapshot.select(*others.columns)), snapshot_dir, version)


def read_snapshots(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """The snapshot table as last committed; empty before the first commit."""
    table = versions.read_latest(spark, snapshot_dir, tb.TAG_SNAPSHOTS)
    return table if table is not None else spark.createDataFrame([], tb.TAG_SNAPSHOTS)


def run_popularity_job(spark: SparkSession, store: DataFrame, snapshot_dir: str,
                       as_of=None, report_lines: int = REPORT_LINES) -> PopularityRun:
    """Count all-time tag mentions and save them as the current snapshot.

    An empty store writes nothing and leaves the previous snapshot in place.
    A store without tags writes an empty snapshot (``total_tags`` 0).
    """
    if store.isEmpty():
        log.info("no stored articles; the previous snapshot stays")
        empty = spark.createDataFrame([], "tag STRING, count BIGINT, rank INT")
        return PopularityRun(empty, False)
    ranked = P.tag_ranking(store)
    counts = ranked.select("tag", "count")
    stamp = F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")
    snapshot = (S.assemble_snapshot(counts, store, as_of)
                .withColumn("analysis_date", stamp)
                .select("analysis_date", "total_tags", "tag_counts", "analysis_type"))
    save_snapshot(spark, snapshot, snapshot_dir)
    top = ranked.where(F.col("rank") <= report_lines).select("rank", "tag", "count")
    lines = [r.line for r in TR.report_lines(top, spark.createDataFrame(
        [], "batch_start TIMESTAMP, rank INT, tag STRING, count BIGINT")).orderBy("rank").collect()]
    for line in lines:
        log.info(line)
    return PopularityRun(ranked, True, lines)


@dataclass
class IngestRun:
    deliveries: DataFrame
    store_path: str | None


DELIVERY_SCHEMA = "run_id BIGINT, page INT, pos INT, delivery_no INT, id BIGINT, value STRING"
REJECTED_PAGE_SCHEMA = "run_id BIGINT, page INT, fetched_at TIMESTAMP, status INT, body STRING"
TOPIC_SCHEMA = "run_id BIGINT, delivery_no INT, key STRING, value STRING"


def _replace_runs(rows: DataFrame, runs: DataFrame, path: str) -> None:
    """Replace what ``path`` holds of each of ``runs`` by ``rows``.

    Every run gets a row of nulls besides, so that one which has no rows any
    more loses its old ones; :func:`_runs_rows` leaves those rows out.
    """
    (rows.unionByName(runs, allowMissingColumns=True).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(path))


def _runs_rows(spark: SparkSession, path: str, schema: str, key: str) -> DataFrame:
    fields = StructType.fromDDL(schema)
    return spark.read.schema(fields).parquet(path).where(F.col(key).isNotNull()).select(*fields.names)


def run_feed_ingest(spark: SparkSession, pages: DataFrame, out_dir: str, cap: int = I.DELIVERY_CAP,
                    kafka: tuple[str, str] | None = None) -> DataFrame:
    """Turn landed pages into the delivery log, quarantine and article topic.

    Writes, below ``out_dir`` and partitioned by run:

    * ``deliveries``        - the delivery log;
    * ``quarantine/pages``  - 200 landings whose body is not a JSON array;
    * ``quarantine/deliveries`` - deliveries without an integer id;
    * ``topic/articles``    - every delivery as an unkeyed JSON message.

    Ingesting a run again replaces all it wrote before and leaves other runs
    alone.  ``kafka`` = (servers, topic) also publishes the messages there.
    Returns the delivery log of all runs as written.
    """
    runs = pages.select("run_id").distinct()
    log_dir = os.path.join(out_dir, "deliveries")
    _replace_runs(I.ingest_feed_run(pages, cap), runs, log_dir)
    logged = _runs_rows(spark, log_dir, DELIVERY_SCHEMA, "delivery_no")
    own = logged.join(runs, "run_id", "left_semi")
    _replace_runs(I.rejected_pages(pages), runs, os.path.join(out_dir, "quarantine", "pages"))
    _replace_runs(own.where(F.col("id").isNull()), runs, os.path.join(out_dir, "quarantine", "deliveries"))
    messages = I.article_message_encode(own)
    _replace_runs(messages, runs, os.path.join(out_dir, "topic", "articles"))
    if kafka is not None:
        topics.publish_to_kafka(messages.orderBy("run_id", "delivery_no"), *kafka)
    return logged


def read_article_topic(spark: SparkSession, out_dir: str) -> DataFrame:
    """The article messages written by :func:`run_feed_ingest`."""
    return _runs_rows(spark, os.path.join(out_dir, "topic", "articles"), TOPIC_SCHEMA, "delivery_no")


def read_rejected_pages(spark: SparkSession, out_dir: str) -> DataFrame:
    """The pages that :func:`run_feed_ingest` could not read."""
    return _runs_rows(spark, os.path.join(out_dir, "quarantine", "pages"), REJECTED_PAGE_SCHEMA, "page")


def run_ingest_job(spark: SparkSession, pages: DataFrame, store: DataFrame, out_dir: str,
                   cap: int = I.DELIVERY_CAP) -> IngestRun:
    """Whole ingest: :func:`run_feed_ingest`, then upsert the store.

    The merged store (``id``, ``payload``, ``changed``) is written below
    ``out_dir/store`` as a new committed version; the store being read is
    never overwritten.
    """
    logged = run_feed_ingest(spark, pages, out_dir, cap)
    ordered = I.delivery_order(pages, logged)
    merged = ST.feed_store_upsert(store, ordered)
    store_root = os.path.join(out_dir, "store")
    next_version = (versions.latest_version(spark, store_root) or 0) + 1
    path = versions.write_version(merged, store_root, next_version)
    return IngestRun(logged, path)


TAG_TOPIC_SCHEMA = "batch_start TIMESTAMP, rank INT, key STRING, value STRING"


def run_feed_to_board(spark: SparkSession, pages: DataFrame, out_dir: str) -> DataFrame:
    """Everything from landed feed pages to the live board, and the board's tags as the result.

    Besides what :func:`run_feed_ingest` writes, ``out_dir`` gets

    * ``quarantine/messages`` - deliveries whose tags can't be read;
    * ``topic/tag_counts``    - the top tags of each interval of arrival, keyed by tag;
    * ``board``               - the payload that the board shows its viewers.

    The board is folded from the tag-count topic as written.  A rerun replaces
    all three.
    """
    deliveries = run_feed_ingest(spark, pages, out_dir)
    messages = stored(I.arriving_messages(pages, deliveries))
    M.rejected_messages(messages).write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine", "messages"))
    topic = os.path.join(out_dir, "topic", "tag_counts")
    TR.trending_tag_messages(messages).write.mode("overwrite").parquet(topic)
    sent = spark.read.schema(TAG_TOPIC_SCHEMA).parquet(topic)
    counts = sent.select("batch_start", "rank", F.col("key").alias("tag"),
                         J.integer_field(J.strict_object("value"), "count").alias("count"))
    board = stored(B.published_board(counts))
    B.board_payload(board.select("tag", "count", "first_seen")).write.mode("overwrite").parquet(os.path.join(out_dir, "board"))
    return board


def _quarantine(rejects: DataFrame, folder: str, again: bool) -> None:
    """Append rejected messages to ``folder``; with ``again``, only those it doesn't hold yet."""
    if again:
        known = rejects.sparkSession.read.schema(REJECT_SCHEMA).parquet(folder).select("seq")
        rejects = checkpointed(rejects.join(known, "seq", "left_anti").select("seq", "arrived_at", "value"))
    rejects.write.mode("append").parquet(folder)


def run_store_merge_job(spark: SparkSession, store_root: str, messages: DataFrame,
                        initial_store: DataFrame | None = None) -> str:
    """Merge an article message log into the latest committed store version.

    Unusable deliveries (not one JSON object, or no integer id) go to
    ``<store_root>/_quarantine``.  The merged store is written as a new
    version; the version being read is never overwritten.  Rerunning with
    the same log changes nothing, because applied deliveries have a seq no
    greater than the stored ``last_seq``.
    """
    current = versions.read_latest(spark, store_root, STORE_VERSION_SCHEMA)
    base = current if current is not None else initial_store.select("id", "last_seq", "payload")
    deliveries, rejects = ST.parse_deliveries(messages)
    _quarantine(rejects, os.path.join(store_root, "_quarantine"), again=current is not None)
    merged = ST.merge_store(base, deliveries)
    version = (versions.latest_version(spark, store_root) or 0) + 1
    return versions.write_version(merged, store_root, version)


def run_article_history(spark: SparkSession, root: str, messages: DataFrame, initial_store: DataFrame) -> DataFrame:
    """Extend the article history at ``root`` by an article message log and return all of it.

    The first run begins with ``initial_store``; later ones go on from the
    latest states.  Each run adds only the states it found, so earlier ones are
    never rewritten, and a log that comes again adds nothing.  Deliveries that
    can't be applied go to ``<root>/_quarantine``.
    """
    states = os.path.join(root, "states")
    again = versions.latest_version(spark, states) is not None
    _, rejects = ST.parse_deliveries(messages)
    _quarantine(rejects, os.path.join(root, "_quarantine"), again)
    if again:
        found = H.new_states(H.current_states(versions.read_all(spark, states, H.STATE)), messages)
    else:
        found = H.first_states(initial_store).unionByName(H.new_states(initial_store, messages))
    versions.append(found, states)
    return read_article_history(spark, root)


def read_article_history(spark: SparkSession, root: str) -> DataFrame:
    """``id``, ``valid_from``, ``valid_to`` and ``payload`` of every state written at ``root``."""
    return H.with_end(versions.read_all(spark, os.path.join(root, "states"), H.STATE))


def run_popularity_history(spark: SparkSession, snapshot_dir: str, messages: DataFrame, initial_store: DataFrame) -> DataFrame:
    """Save a popularity snapshot for every day of an article message log; return ``day``, ``tag``, ``count`` and ``rank``.

    Snapshots of the same days are replaced in one commit.  Other days and other
    analysis types stay.  The rows returned are those of the days in ``messages``.
    """
    days = stored(H.message_days(messages))
    found = S.daily_snapshots(H.daily_popularity(initial_store, messages), days)
    old = read_snapshots(spark, snapshot_dir)
    replaced = F.col("analysis_type").eqNullSafe(S.POPULARITY) & (TU.utc_date(F.col("analysis_date")) == F.col("day"))
    version = (versions.latest_version(spark, snapshot_dir) or 0) + 1
    versions.write_version(old.join(days, replaced, "left_anti").unionByName(found.select(*old.columns)), snapshot_dir, version)
    rows = S.snapshot_tag_counts(read_snapshots(spark, snapshot_dir)).withColumn("day", TU.utc_date(F.col("analysis_date")))
    return rows.join(days, "day", "left_semi").select("day", "tag", "count", F.col("position").alias("rank"))


def replace_snapshot(spark: SparkSession, snapshot_dir: str, store: DataFrame, as_of=None) -> bool:
    """Write a new tag_popularity snapshot into a snapshot table, if the store has articles.

    Only ``tag_popularity`` rows are replaced; other analysis types
    stay.  With an empty store nothing is written and ``False`` is returned.
    """
    if store.isEmpty():
        log.info("no stored articles; the snapshot table is unchanged")
        return False
    snapshot = S.popularity_snapshot(store, as_of).select("analysis_date", "total_tags", "tag_counts",
                                                          "analysis_type")
    save_snapshot(spark, snapshot, snapshot_dir)
    return True


def dashboard(spark: SparkSession, snapshots: DataFrame, k: int = 20) -> DataFrame:
    """The dashboard rows; logs a notice instead of failing when no snapshot exists."""
    rows = S.snapshot_dashboard(snapshots, k)
    if rows.isEmpty():
        log.warning("no tag_popularity snapshot with tags exists; the dashboard is empty")
    return rows
