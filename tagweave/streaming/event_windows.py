"""Tag counts per window of publication time as a streaming query that emits each window once.

The watermark trails the greatest publication time so far by a delay.  A message
older than the watermark is late: it is kept aside and not counted.  A window is
complete when the watermark passes its end; no later message can change it.

Micro-batches come in ``seq`` order.  Each leaves behind the counts of the
windows still open and the time reached, and the next one starts from those, so
the work doesn't grow with the history of the topic.  A retry starts from the
same state and overwrites what it wrote before.  Below ``out_dir``:

* ``emitted`` - complete windows with their final counts;
* ``late``    - late messages with their event time and watermark;
* ``open``    - counts of the windows still open after a micro-batch;
* ``reached`` - the greatest event time after a micro-batch.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagweave.functions import timeutil as TU
from tagweave.operators import trending as TR
from tagweave.sources import tables as tb
from tagweave.streaming import common

COUNTS = "window_start TIMESTAMP, tag STRING, count BIGINT"
EMITTED = COUNTS + ", closed_by BIGINT"
REACHED = "event_us BIGINT"


def _closers(windows: DataFrame, dated: DataFrame, window_hours: float, delay_hours: float) -> DataFrame:
    """``window_start`` and ``closed_by``: the first message that moves the watermark to the window's end.

    Windows and the points that messages reach are swept together from the
    latest back, on one row per window and point.
    """
    point = TU.floor_to(F.col("event_time") - TR.hours(delay_hours), window_hours * 3600)
    points = dated.groupBy(point.alias("window_start")).agg(F.min("seq").alias("seq"))
    sweep = (Window.orderBy(F.desc("window_start"), F.col("seq").isNotNull())
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (windows.withColumn("seq", F.lit(None).cast("bigint")).unionByName(points)
            .withColumn("closed_by", F.min("seq").over(sweep)).where(F.col("seq").isNull()).drop("seq"))


def start_event_windows(spark: SparkSession, source: str | DataFrame, out_dir: str, checkpoint: str,
                        window_hours: float = 1.0, delay_hours: float = 6.0, available_now: bool = False,
                        max_files_per_trigger: int | None = None, trigger_seconds: float = 60.0) -> StreamingQuery:
    """Start the query; ``delay_hours`` is how far the watermark trails."""
    dated = TR.dated_messages(common.topic_stream(spark, source, tb.ARTICLE_MESSAGES, max_files_per_trigger))

    def folder(name: str) -> str:
        return os.path.join(out_dir, name)

    opened, reached = common.KeptRows(folder("open"), COUNTS), common.KeptRows(folder("reached"), REACHED)

    def reached_before(session: SparkSession, batch_id: int) -> Column:
        row = reached.before(session, batch_id).first()
        return F.timestamp_micros(F.lit(row and row.event_us).cast("bigint"))

    def record(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        before = reached_before(session, batch_id)
        batch.persist()
        judged = TR.with_watermark(batch.select("seq", "tags", "event_time"), delay_hours, before).persist()
        try:
            late = judged.where(F.col("late")).select("seq", "event_time", "watermark")
            common.write_batch(batch.select("seq", "arrived_at", "value").join(late, "seq"), folder("late"), batch_id)
            counts = (opened.before(session, batch_id)
                      .unionByName(TR.window_counts(judged.where(~F.col("late")), window_hours))
                      .groupBy("window_start", "tag").agg(F.sum("count").alias("count")))
            closers = _closers(counts.select("window_start").distinct(), judged, window_hours, delay_hours)
            settled = counts.join(closers, "window_start").select("window_start", "tag", "count", "closed_by")
            common.write_batch(settled.where(F.col("closed_by").isNotNull()), folder("emitted"), batch_id)
            opened.write(settled.where(F.col("closed_by").isNull()).drop("closed_by"), batch_id)
            latest = F.greatest(F.unix_micros(F.max("event_time")), F.unix_micros(before))
            reached.write(judged.agg(latest.alias("event_us")), batch_id)
        finally:
            judged.unpersist()
            batch.unpersist()

    return common.start(dated, checkpoint, record, available_now, trigger_seconds)


def emitted_windows(spark: SparkSession, out_dir: str, at_end: bool = False) -> DataFrame:
    """``window_start``, ``tag``, ``count`` and ``closed_by`` of the complete windows.

    With ``at_end``, the input has ended and the windows still open come too,
    with a null ``closed_by``.  They aren't marked as emitted, so a restart on
    more input goes on counting them.
    """
    complete = common.read_batches(spark, os.path.join(out_dir, "emitted"), EMITTED).drop("batch_id")
    last = common.last_batch(spark, os.path.join(out_dir, "open")) if at_end else None
    if last is None:
        return complete
    rest = common.read_batch(spark, os.path.join(out_dir, "open"), last, COUNTS)
    return complete.unionByName(rest.withColumn("closed_by", F.lit(None).cast("bigint")))


def late_messages(spark: SparkSession, out_dir: str) -> DataFrame:
    """The late messages so far: ``seq``, ``arrived_at``, ``event_time``, ``watermark``, ``value``."""
    fields = "seq BIGINT, arrived_at TIMESTAMP, event_time TIMESTAMP, watermark TIMESTAMP, value STRING"
    return common.read_batches(spark, os.path.join(out_dir, "late"), fields).drop("batch_id")


def differences(emitted: DataFrame, expected: DataFrame) -> DataFrame:
    """Windows and tags whose counts differ: ``window_start``, ``tag``, ``emitted``, ``expected``."""
    sides = [counts.select("window_start", "tag", F.col("count").alias(name))
             for counts, name in ((emitted, "emitted"), (expected, "expected"))]
    return sides[0].join(sides[1], ["window_start", "tag"], "full").where(~F.col("emitted").eqNullSafe(F.col("expected")))
