"""Every past state of the store's articles, and what changed between two states of the store.

A state starts with the delivery that changed the document and holds until the
next one does.  A document is put together by laying the delivered fields over the state
before, in ``seq`` order.  Articles with very many deliveries are cut into blocks
of ``seq``: what a block starts from follows from the last value of each field in
earlier blocks, so that an article in a large share of all messages is rebuilt by
many tasks.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from decimal import Decimal
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagweave.functions import jsonfields as J
from tagweave.functions import tags as TG
from tagweave.functions import timeutil as TU
from tagweave.operators import messages as M
from tagweave.operators import popularity as P
from tagweave.operators import store as ST
from tagweave.session import checkpointed, stored

STATE = "id bigint, valid_from bigint, payload string"
BLOCK_SEQS = 100_000
NUMBER_STARTS = "-0123456789"


def _same(old: str, new: str) -> bool:
    """Whether two JSON texts are equal; 1 and 1e0 are the same number."""
    return old == new or (old[0] in NUMBER_STARTS and new[0] in NUMBER_STARTS and Decimal(old) == Decimal(new))


def _documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """States from rows (id, block, seq, since, names, values) in that order; one without a seq is what a block starts from."""
    at, since, fields = None, None, {}
    for batch in batches:
        states = []
        for article, block, seq, last_seq, names, values in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if (article, block) != at:
                at, since, fields = (article, block), None, {}
            delivered = dict(zip(names or (), values or (), strict=True))
            if seq is None:
                since, fields = last_seq, delivered
            elif since is None or seq > since:
                changed = {name: value for name, value in delivered.items() if name not in fields or not _same(fields[name], value)}
                if changed:
                    fields.update(changed)
                    states.append((article, seq, "{" + ",".join(f"{json.dumps(name)}:{value}" for name, value in fields.items()) + "}"))
        yield _states(states)


def _states(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else ([], [], [])
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
        columns, (pa.int64(), pa.int64(), pa.string()), strict=True)], names=["id", "valid_from", "payload"])


def new_states(store: DataFrame, messages: DataFrame, block_seqs: int = BLOCK_SEQS) -> DataFrame:
    """``id``, ``valid_from`` and ``payload`` of each state that an applicable delivery starts.

    Only articles with more than a hundredth of ``block_seqs`` deliveries are cut into blocks.
    """
    deliveries, _ = ST.parse_deliveries(messages)
    crowded = stored(deliveries.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > block_seqs // 100).select("id"))
    known = store.join(F.broadcast(crowded), "id", "left_semi").select("id", "last_seq", J.strict_object("payload").alias("doc"))
    block = F.floor(F.col("seq") / block_seqs)
    # What each field was last set to before a block; a field has a row for every block of its article.
    cut = (ST.applicable_deliveries(known.select("id", "last_seq"), deliveries.join(F.broadcast(crowded), "id", "left_semi"))
           .withColumn("block", block))
    kept = (ST.field_rows(known, "last_seq").where(F.col("key").isNotNull())
            .select("id", F.lit(None).cast("bigint").alias("block"), F.col("key").alias("field"), F.col("value_json").alias("value")))
    last = stored(cut.select("id", "block", "seq", F.explode(ST.field_texts("doc")).alias("entry"))
                  .groupBy("id", F.col("entry.key").alias("field"), "block").agg(F.max_by("entry.value", "seq").alias("value")))
    fields = last.select("id", "field").unionByName(kept.select("id", "field")).distinct()
    grid = last.select("id", "block").distinct().join(fields, "id").join(last, ["id", "field", "block"], "left")
    earlier = Window.partitionBy("id", "field").orderBy(F.col("block").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    starts = (grid.unionByName(kept).withColumn("value", F.last("value", ignorenulls=True).over(earlier))
              .where(F.col("block").isNotNull() & F.col("value").isNotNull())
              .groupBy("id", "block").agg(F.collect_list(F.struct(F.col("field").alias("key"), "value")).alias("entries")))
    whole = deliveries.join(F.broadcast(crowded), "id", "left_anti").withColumn("block", F.lit(0).cast("bigint"))
    before = (store.join(F.broadcast(crowded), "id", "left_anti")
              .select("id", F.lit(0).cast("bigint").alias("block"), F.col("last_seq").alias("since"),
                      ST.field_texts(J.strict_object("payload")).alias("entries")))
    parts = [side.select("id", "block", "seq", ST.field_texts("doc").alias("entries")) for side in (whole, cut)]
    rows = reduce(lambda one, other: one.unionByName(other, allowMissingColumns=True), [*parts, before, starts])
    rows = rows.select("id", "block", "seq", "since", F.col("entries.key").alias("names"), F.col("entries.value").alias("values"))
    return rows.repartition("id", "block").sortWithinPartitions("id", "block", "seq").mapInArrow(_documents, STATE)


def first_states(store: DataFrame) -> DataFrame:
    """The stored documents as states; one that is no JSON object is empty."""
    payload = F.when(J.strict_object("payload").isNotNull(), F.col("payload")).otherwise("{}")
    return store.select("id", F.col("last_seq").alias("valid_from"), payload.alias("payload"))


def current_states(states: DataFrame) -> DataFrame:
    """The latest state of each article as a store: ``id``, ``last_seq``, ``payload``."""
    last = states.groupBy("id").agg(F.max(F.struct("valid_from", "payload")).alias("_last"))
    return last.select("id", F.col("_last.valid_from").alias("last_seq"), "_last.payload")


def with_end(states: DataFrame) -> DataFrame:
    """Add ``valid_to``, the start of the article's next state; null for the current one."""
    backwards = states.withColumn("_back", -F.col("valid_from"))
    return (ST.previous_value(backwards, ["id"], "_back", "valid_from", "valid_to", BLOCK_SEQS)
            .select("id", "valid_from", "valid_to", "payload"))


def as_of(history: DataFrame, seq: int) -> DataFrame:
    """The store after the message ``seq``: ``id`` and ``payload``."""
    return (history.where((F.col("valid_from") <= seq) & (F.col("valid_to").isNull() | (F.col("valid_to") > seq)))
            .select("id", "payload"))


def tag_mention_changes(store: DataFrame, messages: DataFrame) -> DataFrame:
    """``tag``, ``gained`` and ``lost``: mentions that articles gained and lost through the messages, repeats counted.

    A difference of multisets: each article's mentions of a tag are compared
    before and after.  Only articles with a delivery are read again.
    """
    deliveries, _ = ST.parse_deliveries(messages)
    touched = checkpointed(deliveries.select("id").distinct())
    before = store.join(touched, "id", "left_semi")
    sides = [P.stored_tags(side).select("id", TG.explode_present("tags").alias("tag"), F.lit(sign).alias("n")).where(F.col("tag").isNotNull())
             for side, sign in ((before, -1), (ST.merge_store(before, deliveries), 1))]
    changes = sides[0].unionByName(sides[1]).groupBy("id", "tag").agg(F.sum("n").alias("n")).where(F.col("n") != 0)
    return changes.groupBy("tag").agg(F.sum(F.greatest("n", F.lit(0))).cast("bigint").alias("gained"),
                                      F.sum(F.greatest(-F.col("n"), F.lit(0))).cast("bigint").alias("lost"))


def message_days(messages: DataFrame) -> DataFrame:
    """``day``: the UTC dates on which at least one message arrived."""
    return messages.select(TU.utc_date(F.col("arrived_at")).alias("day")).distinct()


def daily_popularity(store: DataFrame, messages: DataFrame) -> DataFrame:
    """``day``, ``tag`` and ``count``: tag popularity of the store at the end of every day with messages.

    A day's store holds what arrived up to then, applied by ``seq``; a message
    that arrives later never changes it.  Only the ``tags`` field matters, so an
    article has at most one state a day: the setting of ``tags`` with the
    greatest ``seq`` so far.  Each new state takes away the mentions of the one
    before and adds its own, and running totals of those changes give the counts.
    """
    tags = J.field("doc", "tags")
    settings = (M.with_article_id(messages).where(F.col("id").isNotNull() & tags.isNotNull())
                .select("id", TU.utc_date(F.col("arrived_at")).alias("day"), "seq", J.json_text(tags).alias("_tags"))
                .groupBy("id", "day").agg(F.max("seq").alias("seq"), F.max_by("_tags", "seq").alias("_tags")))
    settings = stored(settings.select("id", "day", "seq", F.lit(False).alias("kept"), TG.stored_tags(
        F.concat(F.lit('{"tags":'), "_tags", F.lit("}"))).alias("tags")))
    before = (store.join(settings.select("id").distinct(), "id", "left_semi")
              .select("id", F.lit(None).cast("date").alias("day"), F.col("last_seq").alias("seq"), F.lit(True).alias("kept"),
                      TG.stored_tags("payload").alias("tags")))
    # A delivery that isn't newer than the stored document doesn't apply.
    by_day = Window.partitionBy("id").orderBy(F.col("day").asc_nulls_first())
    states = (settings.unionByName(before)
              .withColumn("_now", F.max(F.struct("seq", "kept", "tags")).over(by_day)).withColumn("_old", F.lag("_now").over(by_day))
              .where(F.col("day").isNotNull() & ~F.col("_now").eqNullSafe(F.col("_old"))))

    def signed(state: str, sign: int):
        return F.transform(F.coalesce(F.col(state)["tags"], TG.empty_tags()), lambda tag: F.struct(tag.alias("tag"), F.lit(sign).alias("n")))

    changes = (states.select("day", F.explode_outer(F.concat(signed("_old", -1), signed("_now", 1))).alias("change"))
               .select("day", "change.*").where(F.col("tag").isNotNull()).groupBy("day", "tag").agg(F.sum("n").alias("n"))
               .where(F.col("n") != 0))
    first = P.tag_popularity(store).select(F.lit(None).cast("date").alias("day"), "tag", F.col("count").alias("n"))
    of_tag = Window.partitionBy("tag").orderBy(F.col("day").asc_nulls_first())
    spans = (changes.unionByName(first).withColumn("count", F.sum("n").over(of_tag)).withColumn("_until", F.lead("day").over(of_tag))
             .where(F.col("count") > 0))
    days = message_days(messages).agg(F.collect_set("day")).scalar()  # one entry a day
    inside = F.filter(F.col("_days"), lambda day: (F.col("day").isNull() | (day >= F.col("day")))
                      & (F.col("_until").isNull() | (day < F.col("_until"))))
    return spans.withColumn("_days", days).select(F.explode(inside).alias("day"), "tag", "count")
