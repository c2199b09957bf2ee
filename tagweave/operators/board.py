"""The live board: last published count of each tag from the tag-count topic.

The board folds tag-count messages (``{"tag": ..., "count": ...}``) in seq
order and overwrites: a tag keeps the count of its latest message, nothing is
summed and nothing expires.  Because "latest" is decided by ``seq`` and not by
arrival, the state is an order-insensitive aggregate -
``max_by(count, seq)``, ``min(seq)``, ``max(seq)`` - which Spark computes with
partial aggregation in batch and keeps as checkpointed state in a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagweave.functions import jsonfields as J
from tagweave.functions import timeutil as TU
from tagweave.operators import messages as M
from tagweave.operators import ranking as R
from tagweave.session import checkpointed, stored

TOP_K = 10
REFRESH_SECONDS = 2.0
FANOUT = 8  # time ranges of one level that make up a range of the next

ENTRY = "struct<tag:string,count:bigint>"



def decode_tag_counts(messages: DataFrame) -> DataFrame:
    """``seq``, ``arrived_at``, ``usable``, ``tag``, ``count`` per message.

    Usable: a strict JSON object whose ``tag`` is a string and ``count`` an
    integer.  The message key is not used.
    """
    doc = F.col("doc")
    tag = J.string_value(J.field(doc, "tag"))
    count = J.integer_field(doc, "count")
    usable = doc.isNotNull() & tag.isNotNull() & count.isNotNull()
    parsed = J.with_parsed(messages, J.strict_object("value"), "doc")
    return parsed.select("seq", "arrived_at", usable.alias("usable"),
                         F.when(usable, tag).alias("tag"), F.when(usable, count).alias("count"))


def usable_tag_counts(messages: DataFrame) -> DataFrame:
    return decode_tag_counts(messages).where("usable").drop("usable")


def fold_board(decoded: DataFrame) -> DataFrame:
    """Board state from usable decoded rows: tag, count, first_seen, last_seq."""
    return decoded.groupBy("tag").agg(
        F.max_by("count", "seq").alias("count"),
        F.min("seq").alias("first_seen"),
        F.max("seq").alias("last_seq"))


def board_state(messages: DataFrame) -> DataFrame:
    return fold_board(usable_tag_counts(messages))


def board_order():
    return [F.col("count").desc(), F.col("first_seen").asc()]


def board_top_tags(state: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` tags with the highest latest count; ties to the first seen."""
    return R.top_k(state, k, board_order()).select(F.col("rank").cast("int").alias("rank"), "tag", "count")


def board_totals(state: DataFrame) -> DataFrame:
    """Number of board tags and the sum of their latest counts (zeros if empty)."""
    return state.agg(F.count(F.lit(1)).alias("total_tags"),
                     F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("total_occurrences"))


def board_payload(state: DataFrame, as_of=None, k: int = TOP_K) -> DataFrame:
    """The one-row payload the board pushes to its viewers.

    ``labels`` and ``values`` follow first-seen order; ``top_tags`` is the top
    ``k``.  The payload is one document by design; its size is the number of
    tags ever published, which the top-k publication keeps small.
    """
    by_first_seen = F.array_sort(F.collect_list(F.struct("first_seen", "tag", "count")))
    ranked = F.array_sort(F.collect_list(F.struct("rank", "tag", "count")))
    top = board_top_tags(state, k).agg(
        F.transform(ranked, lambda e: F.struct(e["tag"].alias("tag"), e["count"].alias("count"))).alias("_top"))
    ts = F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")
    doc = state.agg(by_first_seen.alias("_seen"),
                    F.count(F.lit(1)).alias("total_tags"),
                    F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("total_occurrences"))
    return doc.select(
        F.transform("_seen", lambda e: e["tag"]).alias("labels"),
        F.transform("_seen", lambda e: e["count"]).alias("values"),
        F.coalesce(top.select("_top").scalar(), F.array().cast(f"array<{ENTRY}>")).alias("top_tags"),
        "total_tags", "total_occurrences",
        TU.epoch_seconds(ts).alias("timestamp"))


def board_drift(messages: DataFrame) -> DataFrame:
    """How far last-write counts are from the total of all published counts."""
    usable = usable_tag_counts(messages)
    return (usable.groupBy("tag").agg(
        F.max_by("count", "seq").alias("board_count"),
        F.sum("count").cast("long").alias("published_total"),
        F.count(F.lit(1)).alias("publications"))
        .withColumn("drift", F.col("published_total") - F.col("board_count")))


def tag_publication_stats(messages: DataFrame) -> DataFrame:
    """Per tag: publications, highest count, first and last arrival, active days."""
    usable = usable_tag_counts(messages)
    return usable.groupBy("tag").agg(
        F.count(F.lit(1)).alias("publications"),
        F.max("count").alias("max_count"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.max("arrived_at").alias("last_arrived_at"),
        F.count_distinct(TU.utc_date(F.col("arrived_at"))).alias("active_days"))


def trending_publication_lag(messages: DataFrame, log: DataFrame, interval_seconds: float = 5.0) -> DataFrame:
    """Per published interval: its messages, and how long after its end the first and last arrived.

    ``log`` says for each message (``seq``) which interval it counted; repeated
    log rows are one.  Lags are whole microseconds and may be negative.
    """
    sent = log.where(F.col("batch_start").isNotNull()).select("seq", "batch_start").distinct()
    end = F.unix_micros("batch_start") + int(interval_seconds * 1_000_000)
    lag = F.unix_micros("arrived_at") - end
    return (messages.select("seq", "arrived_at").join(sent, "seq").groupBy("batch_start")
            .agg(F.count(F.lit(1)).alias("messages"), F.min(lag).alias("first_lag_us"), F.max(lag).alias("last_lag_us")))


def published_board(counts: DataFrame) -> DataFrame:
    """The board that published top tags (batch_start, rank, tag, count) leave behind.

    Per tag: its last published count and interval, its publications, and its
    1-based place in the order in which tags first reached the board.
    """
    per_tag = counts.groupBy("tag").agg(
        F.max_by("count", "batch_start").alias("count"), F.max("batch_start").alias("last_batch"),
        F.count(F.lit(1)).alias("publications"), F.min(F.struct("batch_start", "rank")).alias("_first"))
    placed = R.global_rank(per_tag, [F.col("_first").asc()], "first_seen")
    return placed.select("tag", "count", "last_batch", "publications", F.col("first_seen").cast("bigint").alias("first_seen"))


def board_count_at_arrival(messages: DataFrame, tag_counts: DataFrame, block_hours: float = 1.0) -> DataFrame:
    """``seq``, ``tag``, ``board_count`` and ``board_seq``: each message's tags with their count on the board when it came.

    An as-of join: messages and board changes of a tag are put on one time line,
    and each message takes the greatest ``seq`` among earlier changes.  The line
    is cut into blocks of ``block_hours``, so a tag in a large share of all
    messages is spread over many tasks.  Changes at the same instant as a message
    aren't earlier.
    """
    changes = (usable_tag_counts(tag_counts).groupBy("tag", F.unix_micros("arrived_at").alias("at"))
               .agg(F.max(F.struct("seq", "count")).alias("board")))
    mentions = M.tag_mentions(messages, distinct=True).select("seq", "tag", F.unix_micros("arrived_at").alias("at"))
    line = stored(mentions.unionByName(changes, allowMissingColumns=True))
    joined = R.greatest_before(line, "board", "at", "_shown", by=("tag",), block_size=int(block_hours * 3_600_000_000))
    return (joined.where(F.col("seq").isNotNull())
            .select("seq", "tag", F.col("_shown.count").alias("board_count"), F.col("_shown.seq").alias("board_seq")))


def _span_nodes(first: Column, end: Column, levels: int) -> Column:
    """The fewest aligned ranges that make up ``[first, end)``, as an array of (level, node).

    A range of level n holds ``FANOUT ** n`` numbers.  At each level those are
    taken that lie in no whole range of the level above.
    """
    def nodes(low: Column, high: Column, level: int) -> Column:
        none = F.array().cast("array<struct<level:int,node:bigint>>")
        return F.when(low < high, F.transform(F.sequence(low, high - 1), lambda n: F.struct(
            F.lit(level).alias("level"), n.alias("node")))).otherwise(none)

    found = []
    for level in range(levels + 1):
        size, above = F.lit(FANOUT ** level), F.lit(FANOUT ** (level + 1))
        low, high = F.ceil(first / size), F.floor(end / size)
        low_above, high_above = F.ceil(first / above), F.floor(end / above)
        if level == levels:
            found.append(nodes(low, high, level))
        else:
            inner = low_above < high_above
            found.append(nodes(low, F.when(inner, low_above * FANOUT).otherwise(high), level))
            found.append(nodes(F.when(inner, high_above * FANOUT).otherwise(high), high, level))
    return F.concat(*found)


def board_refresh(messages: DataFrame, refresh_seconds: float = REFRESH_SECONDS, k: int = TOP_K,
                  block_seconds: float = 3600.0) -> DataFrame:
    """The board as each refresh shows it, over the history of the topic.

    Refresh times T are the ends of the refresh intervals that received a
    message.  The board at T folds the usable messages that arrived before T.

    Plan, with no cross product and no task holding the whole history:

    1. per tag, in refresh-time order, keep the running latest-seq count and
       smallest seq; each change begins a segment of refresh times during which
       the tag shows that state;
    2. totals at T are running sums of per-T deltas (new tags, count changes),
       summed inside blocks of ``block_seconds`` plus a prefix over blocks;
    3. each segment is cut into a few aligned time ranges, whose number grows
       with the logarithm of its length.  A range keeps its top ``k``, and the
       top ``k`` at T is chosen among those of the ranges that hold T, one for
       each level.
    """
    refresh_us = int(refresh_seconds * 1_000_000)
    block_us = int(block_seconds * 1_000_000)

    def refresh_of(arrived: Column) -> Column:
        """Number of the refresh, counted from the epoch, that first shows a message."""
        return F.floor(F.unix_micros(arrived) / F.lit(refresh_us)) + 1

    # Both inputs below feed several branches; they are checkpointed once so
    # the topic is read and decoded a single time.
    times = checkpointed(messages.select(refresh_of(F.col("arrived_at")).alias("t")).distinct())
    earliest, latest = times.agg(F.min("t"), F.max("t")).first()
    origin, span = earliest or 0, (latest or 0) - (earliest or 0) + 1
    levels = 0
    while FANOUT ** levels < span:
        levels += 1

    # 1. state per tag at each refresh where it received messages.
    usable = usable_tag_counts(messages).withColumn("t", refresh_of(F.col("arrived_at")))
    per_t = usable.groupBy("tag", "t").agg(F.max(F.struct("seq", "count")).alias("_last"),
                                           F.min("seq").alias("_first"))
    upto = Window.partitionBy("tag").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    step = Window.partitionBy("tag").orderBy("t")
    state = (per_t.withColumn("count", F.max("_last").over(upto)["count"])
             .withColumn("first_seen", F.min("_first").over(upto)).select("tag", "t", "count", "first_seen"))
    changes = checkpointed(
        state.withColumn("_prev_count", F.lag("count").over(step))
        .withColumn("_prev_first", F.lag("first_seen").over(step))
        .where(F.col("_prev_count").isNull() | (F.col("_prev_count") != F.col("count"))
               | (F.col("_prev_first") != F.col("first_seen")))
        .withColumn("_until", F.lead("t").over(step)))

    # 2. totals.
    deltas = changes.groupBy("t").agg(
        F.count(F.when(F.col("_prev_count").isNull(), True)).alias("_new"),
        F.sum(F.col("count") - F.coalesce(F.col("_prev_count"), F.lit(0))).alias("_occ"))
    timeline = (times.join(deltas, "t", "left").fillna(0, ["_new", "_occ"])
                .withColumn("_block", F.floor(F.col("t") * F.lit(refresh_us) / F.lit(block_us))))
    in_block = Window.partitionBy("_block").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    block_sums = timeline.groupBy("_block").agg(F.sum("_new").alias("_bn"), F.sum("_occ").alias("_bo"))
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    block_prefix = block_sums.select(
        "_block", F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_pn"),
        F.coalesce(F.sum("_bo").over(before), F.lit(0)).alias("_po"))
    totals = (timeline.withColumn("_rn", F.sum("_new").over(in_block))
              .withColumn("_ro", F.sum("_occ").over(in_block))
              .join(block_prefix, "_block")
              .select("t", (F.col("_rn") + F.col("_pn")).cast("long").alias("total_tags"),
                      (F.col("_ro") + F.col("_po")).cast("long").alias("total_occurrences")))

    # 3. the top k of each time range, then of each refresh.
    last = F.coalesce(F.col("_until") - origin, F.lit(FANOUT ** levels))
    ranges = changes.select("tag", "count", "first_seen", F.explode(
        _span_nodes(F.col("t") - origin, last, levels)).alias("_range")).select("_range.*", "tag", "count", "first_seen")
    best = stored(R.top_k_per_group(ranges, ["level", "node"], k, board_order(), rank="_r").drop("_r"))
    held = F.array(*[F.struct(F.lit(level).alias("level"), F.floor((F.col("t") - origin) / F.lit(FANOUT ** level)).alias("node"))
                     for level in range(levels + 1)])
    candidates = times.select("t", F.explode(held).alias("_range")).select("t", "_range.*").join(best, ["level", "node"])
    top = R.top_k_per_group(candidates, ["t"], k, board_order(), rank="_r")
    top_arrays = top.groupBy("t").agg(F.array_sort(F.collect_list(F.struct("_r", "tag", "count"))).alias("_top"))
    entries = F.transform("_top", lambda e: F.struct(e["tag"].alias("tag"), e["count"].alias("count")))
    return (totals.join(top_arrays, "t", "left")
            .select(F.timestamp_micros(F.col("t") * F.lit(refresh_us)).alias("refresh_at"), "total_tags",
                    "total_occurrences", F.coalesce(entries, F.array().cast(f"array<{ENTRY}>")).alias("top_tags")))


# Reference SQL (DuckDB) over the raw tables, used by the tests.
USABLE_TAG_COUNTS_SQL = """
SELECT seq, arrived_at, value->>'$.tag' AS tag, CAST(value->>'$.count' AS BIGINT) AS count
FROM tag_count_messages
WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
  AND json_type(value, '$.tag') = 'VARCHAR' AND json_type(value, '$.count') IN ('BIGINT', 'UBIGINT')
"""

TAG_COUNT_DECODE_SQL = f"""
WITH u AS ({USABLE_TAG_COUNTS_SQL})
SELECT m.seq, m.arrived_at, u.seq IS NOT NULL AS usable, u.tag, u.count
FROM tag_count_messages m LEFT JOIN u ON m.seq = u.seq
"""

BOARD_STATE_SQL = f"""
WITH u AS ({USABLE_TAG_COUNTS_SQL})
SELECT tag, arg_max(count, seq) AS count, min(seq) AS first_seen, max(seq) AS last_seq
FROM u GROUP BY tag
"""

BOARD_TOTALS_SQL = f"""
WITH b AS ({BOARD_STATE_SQL})
SELECT count(*) AS total_tags, CAST(coalesce(sum(count), 0) AS BIGINT) AS total_occurrences FROM b
"""

BOARD_TOP_TAGS_SQL = f"""
WITH b AS ({BOARD_STATE_SQL})
SELECT CAST(row_number() OVER (ORDER BY count DESC, first_seen) AS INTEGER) AS rank, tag, count
FROM b ORDER BY count DESC, first_seen LIMIT 10
"""

BOARD_DRIFT_SQL = f"""
WITH u AS ({USABLE_TAG_COUNTS_SQL})
SELECT tag, arg_max(count, seq) AS board_count, CAST(sum(count) AS BIGINT) AS published_total,
       count(*) AS publications, CAST(sum(count) - arg_max(count, seq) AS BIGINT) AS drift
FROM u GROUP BY tag
"""

TAG_PUBLICATION_STATS_SQL = f"""
WITH u AS ({USABLE_TAG_COUNTS_SQL})
SELECT tag, count(*) AS publications, max(count) AS max_count, min(arrived_at) AS first_arrived_at,
       max(arrived_at) AS last_arrived_at,
       count(DISTINCT CAST(timezone('UTC', arrived_at) AS DATE)) AS active_days
FROM u GROUP BY tag
"""
