"""Article-topic messages: validation, tag extraction and quarantine.

These are the stream job's rules applied to a DataFrame of messages
(``seq``, ``arrived_at``, ``value``).  Batch replays and the streaming jobs
share them, so a replay over the topic table gives the stream's answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagweave.functions import jsonfields as J
from tagweave.functions import tags as TG
from tagweave.operators import ranking as R


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add ``doc`` (VARIANT of a strict JSON object, else NULL).

    Later steps read fields from ``doc`` so each message is parsed once.
    """
    return J.with_parsed(messages, J.strict_object("value"), "doc")


def with_message_tags(messages: DataFrame, distinct: bool = False) -> DataFrame:
    """Add ``valid`` and ``tags`` by the stream rules; invalid messages get ``[]``."""
    parsed = parse_messages(messages)
    doc = F.col("doc")
    return (parsed.withColumn("valid", TG.message_valid(doc))
            .withColumn("tags", TG.message_tags(doc, distinct=distinct)))


def message_tags(messages: DataFrame, distinct: bool = False) -> DataFrame:
    """One row per message: ``seq``, ``valid``, ``tags``."""
    return with_message_tags(messages, distinct).select("seq", "valid", "tags")


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Messages the stream cannot use, kept whole instead of dropped."""
    parsed = parse_messages(messages)
    return (parsed.where(~TG.message_valid(F.col("doc")))
            .select("seq", "arrived_at", "value"))


def tag_mentions(messages: DataFrame, distinct: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per tag mention: ``seq``, ``arrived_at``, ``tag`` plus ``keep`` columns.

    Redelivered messages count again; invalid messages give no rows.
    """
    tagged = with_message_tags(messages, distinct)
    return (tagged.select("seq", "arrived_at", *keep, TG.explode_present("tags").alias("tag"))
            .where(F.col("tag").isNotNull()))


def with_article_id(messages: DataFrame) -> DataFrame:
    """Add ``doc`` and ``id``: the integer id of a strict JSON object, else NULL."""
    parsed = parse_messages(messages)
    return parsed.withColumn("id", J.integer_field(F.col("doc"), "id"))


def partitioned_topic_order(records: DataFrame) -> DataFrame:
    """``partition``, ``offset``, ``position`` and ``value`` of a topic with several partitions.

    ``records`` has ``partition``, ``offset``, ``timestamp`` and ``value``.  A
    message's time is the greatest timestamp in its partition up to its own
    offset, so one stamped too early doesn't pass those before it.  Positions
    count from 1 by that time, then partition, then offset.  Only these keys
    are sorted; the values are joined on afterwards.
    """
    keys = R.greatest_before(records.select("partition", "offset", "timestamp"), "timestamp", "offset", "_earlier",
                             by=("partition",))
    timed = keys.select("partition", "offset", F.greatest("timestamp", "_earlier").alias("_time"))
    placed = R.global_rank(timed, [F.col("_time").asc(), F.col("partition").asc(), F.col("offset").asc()],
                           "position", "bigint").drop("_time")
    return (records.select("partition", "offset", "value").join(placed, ["partition", "offset"])
            .select("partition", "offset", "position", "value"))
