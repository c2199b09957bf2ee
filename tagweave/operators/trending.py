"""Trending tags of the article topic: per-batch counts and their top k.

The stream job counts tag mentions per 5-second micro-batch and publishes the
top 10 of each batch; nothing carries over between batches.  Here a batch is
the epoch-aligned interval of ``arrived_at``, so a replay over the topic table
gives repeatable batches.  Counting is ``groupBy(batch_start, tag)`` with
map-side partial aggregation; ranking is a per-batch ``row_number`` that Spark
limits to k rows per batch before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagweave.functions import jsonfields as J
from tagweave.functions import tags as TG
from tagweave.functions import timeutil as TU
from tagweave.operators import messages as M
from tagweave.operators import ranking as R
from tagweave.session import checkpointed

BATCH_SECONDS = 5.0
TOP_K = 10



def batch_tag_counts(messages: DataFrame, interval: float = BATCH_SECONDS) -> DataFrame:
    """``batch_start``, ``tag``, ``count``: mentions per batch interval and tag."""
    mentions = M.tag_mentions(messages)
    return (mentions.groupBy(TU.floor_to(F.col("arrived_at"), interval).alias("batch_start"), "tag")
            .agg(F.count(F.lit(1)).alias("count")))


def batch_top_tags(messages: DataFrame, interval: float = BATCH_SECONDS, k: int = TOP_K) -> DataFrame:
    """Per batch, the ``k`` tags with the highest count (ties by tag)."""
    counts = batch_tag_counts(messages, interval)
    ranked = R.top_k_per_group(counts, ["batch_start"], k, R.count_desc_tag_asc())
    return ranked.select("batch_start", F.col("rank").cast("int").alias("rank"), "tag", "count")


def batch_summary(messages: DataFrame, interval: float = BATCH_SECONDS) -> DataFrame:
    """Per batch: messages, rejects, distinct tags and mentions.

    One scan: each message is exploded with positions (``posexplode_outer``,
    so untagged messages keep one row), aggregated per (batch, tag) while
    counting each message at its first position, then per batch.  Both
    aggregations reduce map-side before their shuffles.
    """
    tagged = M.with_message_tags(messages).select(
        TU.floor_to(F.col("arrived_at"), interval).alias("batch_start"), "valid",
        F.posexplode_outer("tags").alias("pos", "tag"))
    first = F.col("pos").isNull() | (F.col("pos") == 0)
    per_tag = tagged.groupBy("batch_start", "tag").agg(
        F.count(F.when(first, True)).alias("_messages"),
        F.count(F.when(first & ~F.col("valid"), True)).alias("_rejects"),
        F.count("tag").alias("_mentions"))
    return per_tag.groupBy("batch_start").agg(
        F.sum("_messages").cast("long").alias("articles"),
        F.sum("_rejects").cast("long").alias("rejects"),
        F.count("tag").alias("unique_tags"),
        F.sum("_mentions").cast("long").alias("mentions"))


def daily_top_tags(messages: DataFrame, k: int = TOP_K) -> DataFrame:
    """Per UTC day of arrival, the ``k`` most-mentioned tags."""
    counts = (M.tag_mentions(messages)
              .groupBy(TU.utc_date(F.col("arrived_at")).alias("day"), "tag")
              .agg(F.count(F.lit(1)).alias("count")))
    ranked = R.top_k_per_group(counts, ["day"], k, R.count_desc_tag_asc())
    return ranked.select("day", F.col("rank").cast("int").alias("rank"), "tag", "count")


def tag_count_value(tag: Column, count: Column) -> Column:
    """The tag-count topic payload: ``{"tag": ..., "count": ...}``, escaped."""
    return F.to_json(F.struct(tag.alias("tag"), count.alias("count")))


def trending_tag_messages(messages: DataFrame, interval: float = BATCH_SECONDS,
                          k: int = TOP_K) -> DataFrame:
    """Published top tags as topic messages: key is the tag, value its JSON."""
    top = batch_top_tags(messages, interval, k)
    return top.select("batch_start", "rank", F.col("tag").alias("key"),
                      tag_count_value(F.col("tag"), F.col("count")).alias("value"))


def cumulative_tag_counts(messages: DataFrame) -> DataFrame:
    """All-time mentions and first seq of each tag (redeliveries counted)."""
    return (M.tag_mentions(messages).groupBy("tag")
            .agg(F.count(F.lit(1)).alias("count"), F.min("seq").alias("first_seq")))


def tag_first_seen(messages: DataFrame) -> DataFrame:
    """When each tag first and last appeared, on how many days, how often."""
    mentions = M.tag_mentions(messages).withColumn("day", TU.utc_date(F.col("arrived_at")))
    return mentions.groupBy("tag").agg(
        F.min("arrived_at").alias("first_arrived_at"),
        F.max("arrived_at").alias("last_arrived_at"),
        F.min("seq").alias("first_seq"),
        F.count_distinct("day").alias("days"),
        F.count(F.lit(1)).alias("mentions"))


def sliding_trending_tags(messages: DataFrame, window_minutes: int = 60, slide_minutes: int = 5,
                          k: int = TOP_K) -> DataFrame:
    """Top ``k`` tags of every sliding window of arrival time.

    Mentions are first counted per slide slot and tag; each slot count is then
    added to the ``window / slide`` windows that contain the slot.  The
    expansion works on aggregated rows, not on messages.
    """
    return top_tags_of_windows(slot_counts(messages, slide_minutes), window_minutes, slide_minutes, k)


def slot_counts(messages: DataFrame, slide_minutes: int = 5) -> DataFrame:
    """``slot``, ``tag``, ``n``: mentions per slide slot of arrival time and tag."""
    return (M.tag_mentions(messages)
            .groupBy(TU.floor_to(F.col("arrived_at"), slide_minutes * 60.0).alias("slot"), "tag")
            .agg(F.count(F.lit(1)).alias("n")))


def top_tags_of_windows(per_slot: DataFrame, window_minutes: int, slide_minutes: int, k: int) -> DataFrame:
    """Top ``k`` tags of each sliding window from slot counts; a slot may come in parts."""
    if window_minutes % slide_minutes:
        raise ValueError("window length must be a multiple of the slide")
    slide = slide_minutes * 60.0
    steps = window_minutes // slide_minutes
    shifts = F.sequence(F.lit(0), F.lit(steps - 1))
    expanded = per_slot.select(
        "tag", "n",
        F.explode(F.transform(shifts, lambda i: F.timestamp_micros(
            F.unix_micros("slot") - i.cast("long") * F.lit(int(slide * 1_000_000)).cast("long")))).alias("window_start"))
    counts = expanded.groupBy("window_start", "tag").agg(F.sum("n").cast("long").alias("count"))
    ranked = R.top_k_per_group(counts, ["window_start"], k, R.count_desc_tag_asc())
    return ranked.select("window_start", F.col("rank").cast("int").alias("rank"), "tag", "count")


def deduplicated_daily_tags(messages: DataFrame) -> DataFrame:
    """Distinct articles per UTC day and tag, counting each article's first message of the day."""
    return articles_per_day_and_tag(first_of_day(messages))


def first_of_day(messages: DataFrame) -> DataFrame:
    """``day``, ``id`` and ``first`` (seq, distinct tags): each article's first message of the day."""
    ided = M.with_article_id(messages).where(F.col("id").isNotNull() & TG.message_valid(F.col("doc")))
    return (ided.select(TU.utc_date(F.col("arrived_at")).alias("day"), "id",
                        F.struct("seq", TG.message_tags(F.col("doc"), distinct=True).alias("tags")).alias("first"))
            .groupBy("day", "id").agg(F.min("first").alias("first")))


def articles_per_day_and_tag(firsts: DataFrame) -> DataFrame:
    """``day``, ``tag``, ``articles`` from first messages, of which an article may have several."""
    earliest = firsts.groupBy("day", "id").agg(F.min("first").alias("first"))
    return (earliest.select("day", "id", TG.explode_present("first.tags").alias("tag"))
            .where(F.col("tag").isNotNull()).groupBy("day", "tag").agg(F.count(F.lit(1)).alias("articles")))


def tag_burst_detection(messages: DataFrame, factor: float = 3.0, min_count: int = 20,
                        lookback_days: int = 7) -> DataFrame:
    """Days on which a tag's mentions exceed ``factor`` times its recent mean.

    The baseline is the mean over the ``lookback_days`` preceding days that
    are not before the table's first day; days without mentions count as 0,
    which a range frame over day numbers gives without materialising them.
    """
    day = TU.utc_date(F.col("arrived_at"))
    first_day = messages.select(F.min(day)).scalar()
    daily = (M.tag_mentions(messages).groupBy(day.alias("day"), "tag")
             .agg(F.count(F.lit(1)).alias("count"))
             .withColumn("_d", F.unix_date("day")))
    frame = Window.partitionBy("tag").orderBy("_d").rangeBetween(-lookback_days, -1)
    prior_days = F.least(F.lit(lookback_days), F.col("_d") - F.unix_date(first_day))
    with_base = (daily.withColumn("_sum", F.coalesce(F.sum("count").over(frame), F.lit(0)))
                 .withColumn("_days", prior_days)
                 .where(F.col("_days") >= 1)
                 .withColumn("baseline", F.col("_sum") / F.col("_days")))
    return (with_base.where((F.col("count") >= min_count) & (F.col("count") > factor * F.col("baseline")))
            .select("day", "tag", "count", F.col("baseline").cast("double").alias("baseline")))


def publication_time(doc: Column) -> Column:
    """Event time: ``published_at`` in the exact form ``yyyy-MM-ddTHH:mm:ssZ``."""
    text = J.string_value(J.field(doc, "published_at"))
    full = text.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$")
    return F.when(full, TU.parse_utc_instant(text))


def dated_messages(messages: DataFrame) -> DataFrame:
    """``messages`` that name their publication time, with ``tags`` and ``event_time``.

    Messages with an invalid tag list have no tags, but their time counts.
    """
    return (M.with_message_tags(messages).withColumn("event_time", publication_time(F.col("doc")))
            .where(F.col("event_time").isNotNull()).drop("doc", "valid"))


def hours(number: float) -> Column:
    """An interval of so many hours."""
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(number * 3600.0))


def with_watermark(dated: DataFrame, delay_hours: float = 6.0, reached: Column | None = None) -> DataFrame:
    """``dated`` messages with their ``watermark`` and whether they are ``late``.

    The watermark of a message is the greatest event time among messages with
    a smaller ``seq``, minus the delay.  ``reached`` is the greatest event time
    of messages before those given, if there are any.
    """
    greatest = F.greatest("_before", F.lit(None).cast("timestamp") if reached is None else reached)
    return (R.greatest_before(dated, "event_time", "seq", "_before")
            .withColumn("watermark", greatest - hours(delay_hours)).drop("_before")
            .withColumn("late", F.coalesce(F.col("event_time") < F.col("watermark"), F.lit(False))))


def with_event_watermark(messages: DataFrame, delay_hours: float = 6.0) -> DataFrame:
    """``seq``, ``tags``, ``event_time``, ``watermark`` and ``late`` of dated messages.

    The dated rows feed both the block maxima and each row's watermark, so they
    are parsed once and checkpointed.
    """
    return with_watermark(checkpointed(dated_messages(messages).select("seq", "tags", "event_time")), delay_hours)


def window_counts(kept: DataFrame, window_hours: float = 1.0) -> DataFrame:
    """``window_start``, ``tag``, ``count``: mentions per window of event time."""
    return (kept.select(TU.floor_to(F.col("event_time"), window_hours * 3600).alias("window_start"),
                        TG.explode_present("tags").alias("tag"))
            .where(F.col("tag").isNotNull()).groupBy("window_start", "tag").agg(F.count(F.lit(1)).alias("count")))


def ranked_windows(counts: DataFrame) -> DataFrame:
    """Window counts with each tag's ``rank`` in its window."""
    w = Window.partitionBy("window_start").orderBy(*R.count_desc_tag_asc())
    return counts.select("window_start", "tag", "count", F.row_number().over(w).cast("int").alias("rank"))


def windowed_trending_tags(messages: DataFrame, window_hours: float = 1.0,
                           delay_hours: float = 6.0) -> DataFrame:
    """Tag counts per event-time window with late messages dropped, ranked."""
    return ranked_windows(window_counts(with_event_watermark(messages, delay_hours).where(~F.col("late")), window_hours))


def late_messages(messages: DataFrame, delay_hours: float = 6.0) -> DataFrame:
    """Messages the event-time watermark drops, kept for inspection."""
    late = with_event_watermark(messages, delay_hours).where(F.col("late"))
    return (messages.join(late, "seq")
            .select("seq", "arrived_at", "event_time", "watermark", "value"))


def report_lines(top_100: DataFrame, batch_top: DataFrame) -> DataFrame:
    """Printed report lines of the batch job and of each stream batch."""
    popularity = top_100.select(
        F.lit("popularity").alias("source"), F.lit(None).cast("timestamp").alias("batch_start"),
        F.col("rank").cast("int").alias("rank"),
        F.format_string("Tag: %s | Count: %d", F.col("tag"), F.col("count")).alias("line"))
    pad = F.greatest(F.lit(0), F.lit(20) - F.length("tag"))
    trending = batch_top.select(
        F.lit("trending").alias("source"), "batch_start", F.col("rank").cast("int").alias("rank"),
        F.concat(F.col("tag"), F.repeat(F.lit(" "), pad), F.lit(" | "),
                 F.col("count").cast("string")).alias("line"))
    return popularity.unionByName(trending)
