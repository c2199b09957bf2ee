"""Runs of activity closed by a gap: tags that fall silent, and bursts in which an article is delivered again.

Events of one key belong to the same run while each comes within ``gap`` of the
one before.  A run is closed, and emitted once, when the watermark has passed its
end by more than the gap: no message can join it any more, and none needs to
come to close it.  The watermark trails the greatest arrival time so far; messages
behind it are late and kept aside.

Micro-batches come in ``seq`` order.  Each one folds its events into at most one
piece per key and gap-wide slot, merges them with the runs still open, and hands
those on, so neither a busy key nor a long history makes it slower.  A piece that
comes out of order can join two runs.  A retry starts from the same open runs and
overwrites what it wrote before.  Below ``out_dir``:

* ``closed``         - runs that ended;
* ``late``           - late messages;
* ``open``           - runs still open after a micro-batch;
* ``items``          - their different items, where items are counted;
* ``reached``        - the greatest arrival time after a micro-batch.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagweave.functions import timeutil as TU
from tagweave.operators import messages as M
from tagweave.operators import trending as TR
from tagweave.sources import tables as tb
from tagweave.streaming import common

RUN = "key STRING, first TIMESTAMP, last TIMESTAMP, events BIGINT"
CLOSED = RUN + ", items BIGINT"
ITEM = "key STRING, first TIMESTAMP, item BINARY"
REACHED = "event_us BIGINT"
LATE = "seq BIGINT, arrived_at TIMESTAMP, value STRING"
DELAY_HOURS = 2.0
SILENT_HOURS = 24.0
BURST_HOURS = 1.0


def merged_runs(pieces: DataFrame, gap_hours: float) -> DataFrame:
    """Runs made of ``pieces`` (key, first, last, events), each of which has no gap inside."""
    earlier = Window.partitionBy("key").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("key").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, 0)
    reached = F.max("last").over(earlier)
    begins = F.coalesce(F.col("first") > reached + TR.hours(gap_hours), F.lit(True))
    return (pieces.withColumn("_begins", begins).withColumn("_run", F.count(F.when(F.col("_begins"), True)).over(upto))
            .groupBy("key", "_run").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("events").alias("events"))
            .drop("_run"))


def start_runs(spark: SparkSession, source: str | DataFrame, out_dir: str, checkpoint: str,
               events: Callable[[DataFrame], DataFrame], gap_hours: float, delay_hours: float = DELAY_HOURS,
               available_now: bool = False, max_files_per_trigger: int | None = None,
               trigger_seconds: float = 60.0) -> StreamingQuery:
    """Start the query.  ``events`` turns messages into ``key``, ``at`` and ``item`` (binary, null if items don't matter)."""
    stream = common.topic_stream(spark, source, tb.ARTICLE_MESSAGES, max_files_per_trigger)
    kept = {name: common.KeptRows(os.path.join(out_dir, name), schema)
            for name, schema in (("open", RUN), ("items", ITEM), ("reached", REACHED))}

    def record(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        row = kept["reached"].before(session, batch_id).first()
        before = F.timestamp_micros(F.lit(row and row.event_us).cast("bigint"))
        batch = batch.persist()
        late = (TR.with_watermark(batch.select("seq", F.col("arrived_at").alias("event_time")), delay_hours, before)
                .where("late").select("seq"))
        common.write_batch(batch.join(late, "seq", "left_semi").select("seq", "arrived_at", "value"), os.path.join(out_dir, "late"), batch_id)
        reached = batch.agg(F.greatest(F.unix_micros(F.max("arrived_at")), F.unix_micros(before)).alias("event_us"))
        kept["reached"].write(reached, batch_id)
        latest = common.read_batch(session, kept["reached"].root, batch_id, REACHED).first().event_us

        slot = TU.floor_to(F.col("at"), gap_hours * 3600)
        found = (events(batch.join(late, "seq", "left_anti")).groupBy("key", slot.alias("_slot"), "item")
                 .agg(F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("events"))).persist()
        fresh = found.groupBy("key", "_slot").agg(F.min("first").alias("first"), F.max("last").alias("last"),
                                                  F.sum("events").alias("events")).drop("_slot")
        runs = merged_runs(kept["open"].before(session, batch_id).unionByName(fresh), gap_hours).persist()
        try:
            items = kept["items"].before(session, batch_id).unionByName(
                found.where(F.col("item").isNotNull()).select("key", "first", "item"))
            held = (items.withColumnRenamed("first", "_at").join(runs, "key").where(F.col("_at").between(F.col("first"), F.col("last")))
                    .select("key", "first", "last", "item").distinct())
            ended = F.unix_micros("last") + int((gap_hours + delay_hours) * 3_600_000_000) < F.lit(latest)
            counts = held.where(ended).groupBy("key", "first").agg(F.count(F.lit(1)).alias("items"))
            common.write_batch(runs.where(ended).join(counts, ["key", "first"], "left"), os.path.join(out_dir, "closed"), batch_id)
            kept["items"].write(held.where(~ended).drop("last"), batch_id)
            kept["open"].write(runs.where(~ended), batch_id)
        finally:
            for rows in (runs, found, batch):
                rows.unpersist()

    return common.start(stream, checkpoint, record, available_now, trigger_seconds)


def all_runs(spark: SparkSession, out_dir: str, at_end: bool) -> DataFrame:
    """The closed runs, and with ``at_end`` those still open; open runs aren't marked as emitted."""
    closed = common.read_batches(spark, os.path.join(out_dir, "closed"), CLOSED).drop("batch_id")
    if not at_end:
        return closed
    opened = common.KeptRows(os.path.join(out_dir, "open"), RUN).last(spark)
    items = common.KeptRows(os.path.join(out_dir, "items"), ITEM).last(spark).groupBy("key", "first").agg(F.count(F.lit(1)).alias("items"))
    return closed.unionByName(opened.join(items, ["key", "first"], "left"))


def late_messages(spark: SparkSession, out_dir: str) -> DataFrame:
    """The late messages so far: ``seq``, ``arrived_at``, ``value``."""
    return common.read_batches(spark, os.path.join(out_dir, "late"), LATE).drop("batch_id")


def tag_mentions(messages: DataFrame) -> DataFrame:
    return M.tag_mentions(messages).select(F.col("tag").alias("key"), F.col("arrived_at").alias("at"), F.lit(None).cast("binary").alias("item"))


def start_silent_tags(spark: SparkSession, source: str | DataFrame, out_dir: str, checkpoint: str, **options) -> StreamingQuery:
    """Report each tag below ``out_dir`` once nobody has mentioned it for a day; options as for :func:`start_runs`."""
    return start_runs(spark, source, out_dir, checkpoint, tag_mentions, SILENT_HOURS, **options)


def silent_tags(spark: SparkSession, out_dir: str, at_end: bool = False) -> DataFrame:
    """``tag``, ``last_mention``, ``silent_at`` and ``mentions``, all of the tag's mentions until then, for every silence.

    With ``at_end`` the input has ended, and a tag is silent if the last message
    of any kind came more than a day after its last mention.
    """
    upto = Window.partitionBy("key").orderBy("last")
    rows = all_runs(spark, out_dir, at_end).select(
        F.col("key").alias("tag"), F.col("last").alias("last_mention"), (F.col("last") + TR.hours(SILENT_HOURS)).alias("silent_at"),
        F.sum("events").over(upto).alias("mentions"))
    if not at_end:
        return rows
    reached = common.KeptRows(os.path.join(out_dir, "reached"), REACHED).last(spark).select("event_us").scalar()
    return rows.where(F.unix_micros("silent_at") < reached)


def deliveries(messages: DataFrame) -> DataFrame:
    return (M.with_article_id(messages).where(F.col("id").isNotNull())
            .select(F.col("id").cast("string").alias("key"), F.col("arrived_at").alias("at"),
                    F.unhex(F.sha2(F.col("value").cast("binary"), 256)).alias("item")))


def start_redelivery_bursts(spark: SparkSession, source: str | DataFrame, out_dir: str, checkpoint: str, **options) -> StreamingQuery:
    """Find runs of deliveries of an article at most an hour apart; options as for :func:`start_runs`."""
    return start_runs(spark, source, out_dir, checkpoint, deliveries, BURST_HOURS, **options)


def redelivery_bursts(spark: SparkSession, out_dir: str, at_end: bool = False) -> DataFrame:
    """``id``, ``burst_start``, ``burst_end``, ``deliveries`` and ``distinct_values`` of bursts of two or more deliveries."""
    return (all_runs(spark, out_dir, at_end).where(F.col("events") >= 2)
            .select(F.col("key").cast("bigint").alias("id"), F.col("first").alias("burst_start"), F.col("last").alias("burst_end"),
                    F.col("events").alias("deliveries"), F.col("items").alias("distinct_values")))
