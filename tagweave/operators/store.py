"""The article store: field-level merge of deliveries into documents.

A delivery sets every top-level field it carries on the document of its id:
absent fields keep their value, an explicit ``null`` overwrites, nested values
are replaced whole, and a new id starts from an empty document.

The merge is expressed as two aggregations, both safe for a hot article that
appears in a large share of the deliveries:

1. every document and delivery is exploded to ``(id, key, value_json, ord)``
   rows and reduced with ``max_by(value_json, ord)`` per ``(id, key)``; map-side
   partial aggregation collapses a hot id's many deliveries before the shuffle;
2. the surviving fields, one per key, are gathered per id into a map and
   written back as JSON text.

Untouched documents are passed through unchanged and are never re-serialised.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagweave.functions import jsonfields as J
from tagweave.functions import tags as TG
from tagweave.operators import messages as M
from tagweave.session import checkpointed, stored


def _fields(doc) -> F.Column:
    """``array<struct<key, value:variant>>`` of the top-level fields of an object."""
    return F.try_variant_get(doc, "$", "map<string,variant>")


def field_texts(doc: F.Column | str) -> F.Column:
    """``array<struct<key, value>>`` of the top-level fields of an object, values as JSON text."""
    return F.transform(F.map_entries(_fields(doc)), lambda e: F.struct(e["key"].alias("key"), J.json_text(e["value"]).alias("value")))


def parse_deliveries(messages: DataFrame) -> DataFrame:
    """Split article messages into usable deliveries and quarantined ones.

    Returns ``(deliveries, rejects)``: deliveries are strict JSON objects with
    an integer id (``id``, ``seq``, ``doc``); rejects keep ``seq`` and ``value``.
    """
    ided = M.with_article_id(messages)
    return (ided.where(F.col("id").isNotNull()).select("id", "seq", "doc"),
            ided.where(F.col("id").isNull()).select("seq", "arrived_at", "value"))


def field_rows(docs: DataFrame, order_col: str) -> DataFrame:
    """Explode documents (``id``, ``doc`` variant) into one row per field.

    A marker row with a NULL key is kept per document so that a document with
    no fields still carries its order value.
    """
    return (docs.select("id", F.col(order_col).alias("ord"),
                        F.explode_outer(_fields(F.col("doc"))).alias("key", "value"))
            .select("id", "ord", "key", J.json_text(F.col("value")).alias("value_json")))


def latest_fields(docs: DataFrame, order_col: str) -> DataFrame:
    """Per (id, key): the value of the latest document setting it, and that order.

    ``max_by`` aggregates partially in every map task, so an id delivered
    very often is reduced before the shuffle.  The NULL key carries the
    greatest order of any document of the id.
    """
    return field_rows(docs, order_col).groupBy("id", "key").agg(
        F.max_by("value_json", "ord").alias("value_json"), F.max("ord").alias("ord"))


def _overlay(stored_text, updates):
    """Stored document text with ``updates`` (array of key/value_json) laid over it."""
    stored = F.coalesce(_fields(J.strict_object(stored_text)), F.create_map().cast("map<string,variant>"))
    keys = F.transform(updates, lambda e: e["key"])
    kept = F.map_filter(stored, lambda k, v: ~F.array_contains(keys, k))
    fresh = F.map_from_entries(F.transform(updates, lambda e: F.struct(e["key"], F.parse_json(e["value_json"]))))
    return F.to_json(F.map_concat(kept, fresh))


def merge_latest(store: DataFrame, latest: DataFrame, applies) -> DataFrame:
    """Lay the latest delivered fields over the stored documents.

    ``store`` has ``id``, ``base_ord`` (order of the stored state, NULL when
    everything applies) and ``payload``; ``latest`` comes from
    :func:`latest_fields`.  ``applies(ord, base_ord)`` says whether a field
    written at ``ord`` is newer than the stored document.  One aggregation by
    id brings both sides together, with at most one row per field per id.
    Returns ``id``, ``payload``, ``applied`` (greatest applied order, NULL if
    none) and ``base_ord``.
    """
    ord_type = latest.schema["ord"].dataType.simpleString()
    stored = store.select(
        "id", F.struct(F.col("base_ord").cast(ord_type).alias("o"), F.col("payload").alias("p")).alias("_stored"),
        F.lit(None).cast(f"struct<key:string,value_json:string,o:{ord_type}>").alias("_entry"))
    entries = latest.select(
        "id", F.lit(None).cast(f"struct<o:{ord_type},p:string>").alias("_stored"),
        F.struct("key", "value_json", F.col("ord").alias("o")).alias("_entry"))
    per_id = stored.unionByName(entries).groupBy("id").agg(
        F.max("_stored").alias("_stored"), F.collect_list("_entry").alias("_entries"))
    base_ord = F.col("_stored.o")
    fresh = F.filter("_entries", lambda e: applies(e["o"], base_ord))
    updates = F.filter(fresh, lambda e: e["key"].isNotNull())
    touched = F.size(fresh) > 0
    payload = F.when(touched, _overlay(F.col("_stored.p"), updates)).otherwise(F.col("_stored.p"))
    return per_id.select("id", payload.alias("payload"),
                         F.when(touched, F.array_max(F.transform(fresh, lambda e: e["o"]))).alias("applied"),
                         base_ord.alias("base_ord"))


def applicable_deliveries(store: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Deliveries whose seq is above the stored ``last_seq`` of their id."""
    known = store.select("id", F.col("last_seq").alias("_stored_seq"))
    return (deliveries.join(known, "id", "left")
            .where(F.col("_stored_seq").isNull() | (F.col("seq") > F.col("_stored_seq")))
            .drop("_stored_seq"))


def merge_store(store: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Apply deliveries (``id``, ``seq``, ``doc``) to the store; see module doc.

    A delivery applies when its seq is above the stored ``last_seq`` of its
    id.  Deliveries apply in seq order, so a field's final value is that of
    its greatest-seq delivery, provided that delivery applies.  The per-field
    latest values are therefore computed first (hot ids collapse map-side),
    stored, and compared with ``last_seq`` in the per-id step.  Only
    stored documents of ids with deliveries enter that step; the rest pass
    through a left-anti join unchanged, and when the touched ids are few the
    adaptive planner broadcasts them so the store is not shuffled at all.
    Returns ``id``, ``last_seq``, ``payload``.
    """
    latest = stored(latest_fields(deliveries, "seq"))
    touched = latest.select("id").distinct()
    base = (store.join(touched, "id", "left_semi")
            .select("id", F.col("last_seq").alias("base_ord"), "payload"))
    merged = merge_latest(base, latest, lambda o, b: b.isNull() | (o > b))
    untouched = store.join(touched, "id", "left_anti").select("id", "last_seq", "payload")
    return merged.select("id", F.coalesce("applied", "base_ord").alias("last_seq"), "payload") \
        .unionByName(untouched)


def article_store_merge(store: DataFrame, messages: DataFrame) -> DataFrame:
    deliveries, _ = parse_deliveries(messages)
    return merge_store(store, deliveries)


def latest_delivery_per_article(messages: DataFrame) -> DataFrame:
    """The whole last delivery (greatest seq) of each article id."""
    ided = M.with_article_id(messages).where(F.col("id").isNotNull())
    last = ided.groupBy("id").agg(F.max(F.struct("seq", "arrived_at", "value")).alias("_m"))
    return last.select("id", "_m.seq", "_m.arrived_at", "_m.value")


def redelivery_stats(messages: DataFrame) -> DataFrame:
    """Per article id: deliveries, distinct texts, exact repeats and span.

    Distinct texts are counted by SHA-256 digest, so the distinct-count
    shuffle moves 32 bytes per delivery instead of the article text.
    """
    ided = M.with_article_id(messages).where(F.col("id").isNotNull())
    stats = ided.groupBy("id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct(F.sha2("value", 256)).alias("distinct_values"),
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
        F.min("arrived_at").alias("first_arrived_at"), F.max("arrived_at").alias("last_arrived_at"))
    return stats.select("id", "deliveries", "distinct_values",
                        (F.col("deliveries") - F.col("distinct_values")).alias("repeats"),
                        "first_seq", "last_seq", "first_arrived_at", "last_arrived_at")


def article_change_log(store: DataFrame, messages: DataFrame) -> DataFrame:
    """Fields each applicable delivery actually changed, with old and new JSON.

    Delivery fields are parsed once into a checkpointed table; applicability
    (seq above the stored ``last_seq``) is a join with the store's narrow
    (id, last_seq) columns, and only the stored documents of touched ids are
    parsed.  Field values are compared as canonical JSON text (``to_json`` of
    the parsed value, which orders object keys), so formatting differences
    are not changes.
    """
    deliveries, _ = parse_deliveries(messages)
    known = store.select("id", F.col("last_seq").alias("_stored_seq"))
    fields = checkpointed(
        field_rows(deliveries, "seq").where(F.col("key").isNotNull())
        .join(known, "id", "left")
        .where(F.col("_stored_seq").isNull() | (F.col("ord") > F.col("_stored_seq")))
        .drop("_stored_seq"))
    touched = fields.select("id").distinct()
    old = (store.join(touched, "id", "left_semi")
           .select("id", "last_seq", J.strict_object(F.col("payload")).alias("doc")))
    rows = (field_rows(old, "last_seq").where(F.col("key").isNotNull()).withColumn("_new", F.lit(False))
            .unionByName(fields.withColumn("_new", F.lit(True))))
    with_old = previous_value(rows, ["id", "key"], "ord", "value_json", "old_json")
    number = "decimal(38,18)"  # 1 and 1e0 are the same number
    same = (F.col("old_json") == F.col("value_json")) | F.coalesce(
        F.col("old_json").try_cast(number) == F.col("value_json").try_cast(number), F.lit(False))
    changes = with_old.where(F.col("_new") & (F.col("old_json").isNull() | ~same))
    return changes.select("id", F.col("ord").alias("seq"), F.col("key").alias("field"),
                          "old_json", F.col("value_json").alias("new_json"))


def previous_value(rows: DataFrame, keys: list[str], order: str, value: str, out: str,
                   bucket_width: int = 100_000) -> DataFrame:
    """``lag(value)`` over ``keys`` ordered by ``order``, without one task per key.

    A plain window would put every row of a key into one task, and one
    article may hold a large share of all deliveries.  Rows are split into
    buckets of ``bucket_width`` consecutive order values: the lag inside a
    bucket is a window over that bucket alone, and the first row of a bucket
    takes the last value of the nearest earlier bucket of its key, found in a
    table with one row per (key, bucket).
    """
    bucket = F.floor(F.col(order) / F.lit(bucket_width))
    staged = rows.withColumn("_bucket", bucket)
    inside = Window.partitionBy(*keys, "_bucket").orderBy(order)
    lasts = staged.groupBy(*keys, "_bucket").agg(F.max_by(value, order).alias("_last"))
    before = Window.partitionBy(*keys).orderBy("_bucket")
    carried = lasts.select(*keys, "_bucket", F.lag("_last").over(before).alias("_carry"))
    return (staged.withColumn("_lag", F.lag(value).over(inside))
            .withColumn("_first", F.row_number().over(inside) == 1)
            .join(carried, [*keys, "_bucket"])
            .withColumn(out, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_lag")))
            .drop("_bucket", "_lag", "_first", "_carry"))


def feed_store_upsert(store: DataFrame, ordered_deliveries: DataFrame) -> DataFrame:
    """Apply feed deliveries (``id``, ``apply_order``, ``value``) to the store.

    Every delivery applies (the feed has no per-id sequence to compare), in
    ``apply_order``.  Returns ``id``, ``payload``, ``changed``.
    """
    docs = (ordered_deliveries.where(F.col("id").isNotNull())
            .select("id", "apply_order", J.strict_object(F.col("value")).alias("doc")))
    latest = checkpointed(latest_fields(docs, "apply_order"))
    touched = latest.select("id").distinct()
    base = store.join(touched, "id", "left_semi").select("id", F.lit(None).alias("base_ord"), "payload")
    merged = merge_latest(base, latest, lambda o, b: F.lit(True))
    untouched = store.join(touched, "id", "left_anti").select("id", "payload", F.lit(False).alias("changed"))
    return merged.select("id", "payload", F.col("applied").isNotNull().alias("changed")).unionByName(untouched)


def committed_documents(versions: DataFrame, commits: DataFrame) -> DataFrame:
    """The newest committed state of every document of a versioned store.

    A row of ``versions`` (id, version, bucket, last_seq, payload) counts if
    ``commits`` (version, buckets) lists its bucket under its version; rows of
    attempts that were never committed don't.  Returns ``id``, ``version``,
    ``last_seq`` and ``payload``.
    """
    listed = commits.select("version", F.explode("buckets").alias("bucket")).distinct()
    newest = (versions.join(listed, ["version", "bucket"], "left_semi")
              .groupBy("id").agg(F.max(F.struct("version", "last_seq", "payload")).alias("_newest")))
    return newest.select("id", "_newest.*")


def reconcile_mentions(store: DataFrame, messages: DataFrame) -> DataFrame:
    """Mentions per normalised tag over all messages, the latest deliveries and the merged store.

    ``redelivered`` is what repeated deliveries add to the stream's count, and
    ``gap`` how far the stream's count is above the store's.
    """
    stored_side = (article_store_merge(store, messages)
                   .select(TG.explode_present(TG.stored_tags(F.col("payload"))).alias("tag")).where(F.col("tag").isNotNull())
                   .select(TG.normalise(F.col("tag")).alias("tag")).where(F.col("tag") != ""))
    sides = {"stream_mentions": M.tag_mentions(messages), "latest_mentions": M.tag_mentions(latest_delivery_per_article(messages)),
             "store_mentions": stored_side}
    counts = [rows.groupBy("tag").agg(F.count(F.lit(1)).alias(name)) for name, rows in sides.items()]
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), counts)
    summed = every.groupBy("tag").agg(*[F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name) for name in sides])
    return summed.select("*", (F.col("stream_mentions") - F.col("latest_mentions")).alias("redelivered"),
                         (F.col("stream_mentions") - F.col("store_mentions")).alias("gap"))
