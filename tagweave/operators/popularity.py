"""All-time tag popularity over the article store (the batch job's reading).

The store holds one JSON document per article id.  Tags come from the
``tags`` field by the stored rules (case and spacing kept).  Counting is a
plain ``groupBy(tag).count()``: Spark aggregates partially in every map task
before the shuffle, which also absorbs a tag that carries a large share of
all mentions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagweave.functions import jsonfields as J
from tagweave.functions import tags as TG
from tagweave.functions import timeutil as TU
from tagweave.operators import ranking as R


def stored_tags(store: DataFrame) -> DataFrame:
    """One row per stored article: ``id`` and its ``tags`` in order."""
    return store.select("id", TG.stored_tags(F.col("payload")).alias("tags"))


def stored_article_fields(store: DataFrame) -> DataFrame:
    """``id``, the ``tags`` field as JSON text and ``published_at`` if a string."""
    doc = J.strict_object(F.col("payload"))
    return store.select(
        "id",
        J.json_text(J.field(doc, "tags")).alias("tags_json"),
        J.string_value(J.field(doc, "published_at")).alias("published_at"))


def tag_popularity(store: DataFrame) -> DataFrame:
    """``tag``, ``count``: mentions of each distinct tag over the store."""
    mentions = stored_tags(store).select(TG.explode_present("tags").alias("tag")).where(F.col("tag").isNotNull())
    return mentions.groupBy("tag").agg(F.count(F.lit(1)).alias("count"))


def tag_ranking(store: DataFrame) -> DataFrame:
    """Every tag with a gap-free ``rank`` by count descending, tag ascending."""
    counts = tag_popularity(store)
    return R.global_rank(counts, R.count_desc_tag_asc()).select("tag", "count", "rank")


def top_tags(store: DataFrame, k: int) -> DataFrame:
    """The ``k`` most-mentioned tags: ``rank``, ``tag``, ``count``."""
    counts = tag_popularity(store)
    return R.top_k(counts, k, R.count_desc_tag_asc()).select("rank", "tag", "count")


def distinct_tag_count(store: DataFrame) -> DataFrame:
    """One row: articles, tagged articles, distinct tags and mentions.

    Document figures and tag figures are aggregated separately and combined
    as one-row aggregates, so the distinct count never builds a global set
    in one task.
    """
    per_doc = stored_tags(store)
    docs = per_doc.agg(
        F.count(F.lit(1)).alias("articles"),
        F.count(F.when(F.size("tags") > 0, True)).alias("tagged_articles"),
        F.coalesce(F.sum(F.size("tags")), F.lit(0)).cast("long").alias("mentions"))
    distinct_tags = tag_popularity(store).agg(F.count(F.lit(1)).alias("total_tags"))
    return (docs.select("articles", "tagged_articles", "mentions",
                        distinct_tags.select("total_tags").scalar().alias("total_tags"))
            .select("articles", "tagged_articles", "total_tags", "mentions"))


def tags_per_article(store: DataFrame) -> DataFrame:
    """How many documents carry n tags (repeats counted) and n distinct tags."""
    per_doc = stored_tags(store)
    both = per_doc.select(
        F.explode(F.array(
            F.struct(F.size("tags").alias("n"), F.lit(1).alias("a"), F.lit(0).alias("d")),
            F.struct(F.size(F.array_distinct("tags")).alias("n"), F.lit(0).alias("a"), F.lit(1).alias("d")),
        )).alias("x")).select("x.*")
    return (both.groupBy("n").agg(F.sum("a").cast("long").alias("articles"),
                                  F.sum("d").cast("long").alias("distinct_n_articles"))
            .select(F.col("n").cast("int").alias("n"), "articles", "distinct_n_articles"))


def tag_variants(store: DataFrame) -> DataFrame:
    """Raw spellings that the stream's normalisation folds into one tag."""
    raw = stored_tags(store).select(TG.explode_present("tags").alias("raw")).where(F.col("raw").isNotNull())
    spelled = (raw.withColumn("normal", TG.normalise(F.col("raw")))
               .where(F.col("normal") != "")
               .groupBy("normal", "raw").agg(F.count(F.lit(1)).alias("n")))
    return (spelled.groupBy("normal")
            .agg(F.sort_array(F.collect_list("raw")).alias("variants"),
                 F.sum("n").cast("long").alias("mentions"))
            .where(F.size("variants") >= 2))


def tag_engagement(store: DataFrame) -> DataFrame:
    """Articles, known reactions and comments, and median reactions per normalised tag.

    A document counts once and in full for each of its tags.  Counts that are
    absent or not integers are unknown and left out.
    """
    doc = J.strict_object(F.col("payload"))
    tags = F.array_distinct(F.filter(F.transform(TG.stored_tags(F.col("payload")), TG.normalise), lambda t: t != ""))
    rows = store.select(J.integer_field(doc, "public_reactions_count").alias("_reactions"),
                        J.integer_field(doc, "comments_count").alias("_comments"), TG.explode_present(tags).alias("tag"))
    return rows.where(F.col("tag").isNotNull()).groupBy("tag").agg(
        F.count(F.lit(1)).alias("articles"), F.coalesce(F.sum("_reactions"), F.lit(0)).cast("bigint").alias("reactions"),
        F.coalesce(F.sum("_comments"), F.lit(0)).cast("bigint").alias("comments"),
        F.percentile("_reactions", F.lit(0.5)).alias("median_reactions"))


def published_instant(store: DataFrame) -> DataFrame:
    """Add ``published_ts``: the readable ``published_at`` of each document."""
    doc = J.strict_object(F.col("payload"))
    text = J.string_value(J.field(doc, "published_at"))
    return J.with_parsed(store, TU.parse_utc_instant(text), "published_ts")


def published_day_tag_trend(store: DataFrame) -> DataFrame:
    """Mentions and distinct documents per publication day and tag."""
    dated = published_instant(store).where(F.col("published_ts").isNotNull())
    mentions = dated.select("id", TU.utc_date(F.col("published_ts")).alias("day"),
                            TG.explode_present(TG.stored_tags(F.col("payload"))).alias("tag"))
    mentions = mentions.where(F.col("tag").isNotNull())
    per_doc = mentions.groupBy("day", "tag", "id").agg(F.count(F.lit(1)).alias("n"))
    return per_doc.groupBy("day", "tag").agg(F.sum("n").cast("long").alias("count"),
                                             F.count(F.lit(1)).alias("articles"))


def tag_mention_rollup(store: DataFrame) -> DataFrame:
    """Mentions and articles per day, per month and in total, for each tag and for all tags together.

    One pass over grouping sets.  Documents without a readable publication time
    have a null ``period_start`` at the levels ``day`` and ``month``.  A document
    has one row per tag, and its first one counts it for all tags together.
    """
    dated = published_instant(store).select("id", TU.utc_date(F.col("published_ts")).alias("day"),
                                            TG.stored_tags(F.col("payload")).alias("tags"))
    mentions = dated.select("day", F.posexplode_outer(F.array_distinct("tags")).alias("at", "tag"), "tags").where(F.col("tag").isNotNull())
    rows = mentions.select(
        "day", F.trunc("day", "month").alias("month"), "tag", (F.col("at") == 0).cast("int").alias("document"),
        F.size(F.filter("tags", lambda t: t == F.col("tag"))).alias("n"))
    day, month, tag = (F.col(name) for name in ("day", "month", "tag"))
    sums = rows.groupingSets([[day, tag], [day], [month, tag], [month], [tag], []], day, month, tag).agg(
        F.grouping("day").alias("_no_day"), F.grouping("month").alias("_no_month"), F.grouping("tag").alias("_all"),
        F.sum("n").alias("mentions"), F.count(F.lit(1)).alias("_rows"), F.sum("document").alias("_documents"))
    return (sums.where(F.col("mentions").isNotNull())
            .select(F.when(F.col("_no_day") == 0, "day").when(F.col("_no_month") == 0, "month").otherwise("total").alias("level"),
                    F.coalesce("day", "month").alias("period_start"), "tag", "mentions",
                    F.when(F.col("_all") == 1, F.col("_documents")).otherwise(F.col("_rows")).alias("articles")))


def tag_popularity_window(store: DataFrame, start=None, end=None) -> DataFrame:
    """Tag counts over documents published in ``[start, end)``, ranked.

    ``start`` and ``end`` are UTC timestamps (or ISO text); ``None`` leaves
    that side open.
    """
    dated = published_instant(store).where(F.col("published_ts").isNotNull())
    if start is not None:
        dated = dated.where(F.col("published_ts") >= _utc_literal(start))
    if end is not None:
        dated = dated.where(F.col("published_ts") < _utc_literal(end))
    counts = (dated.select(TG.explode_present(TG.stored_tags(F.col("payload"))).alias("tag"))
              .where(F.col("tag").isNotNull()).groupBy("tag").agg(F.count(F.lit(1)).alias("count")))
    return R.global_rank(counts, R.count_desc_tag_asc()).select("tag", "count", "rank")


def _utc_literal(value):
    text = value if isinstance(value, str) else value.strftime("%Y-%m-%dT%H:%M:%S.%f")
    wall = F.lit(text).cast("timestamp_ntz")
    return F.convert_timezone(F.lit("UTC"), F.current_timezone(), wall).cast("timestamp")


# Reference SQL (DuckDB) over the raw tables, used by the tests.  The stored
# tag rules: split at ',\s*', one tag for another string, array elements, or
# the JSON text of any other value; empty tags dropped.
STORED_TAGS_SQL = r"""
WITH d AS (
  SELECT id, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS doc
  FROM stored_articles),
t AS (SELECT id, json_extract(doc, '$.tags') AS tj, json_type(doc, '$.tags') AS tt FROM d)
SELECT id,
  CASE
    WHEN tj IS NULL OR tt = 'NULL' THEN CAST([] AS VARCHAR[])
    WHEN tt = 'VARCHAR' THEN
      CASE WHEN contains(tj->>'$', ',') THEN list_filter(regexp_split_to_array(tj->>'$', ',\s*'), lambda x: x <> '')
           WHEN tj->>'$' <> '' THEN [tj->>'$']
           ELSE CAST([] AS VARCHAR[]) END
    WHEN tt = 'ARRAY' THEN list_filter(json_extract_string(tj, '$[*]'), lambda x: x <> '')
    ELSE [CAST(tj AS VARCHAR)]
  END AS tags
FROM t
"""

TAG_POPULARITY_SQL = f"""
WITH s AS ({STORED_TAGS_SQL})
SELECT tag, count(*) AS count FROM (SELECT unnest(tags) AS tag FROM s) GROUP BY tag
"""

TAG_RANKING_SQL = f"""
WITH c AS ({TAG_POPULARITY_SQL})
SELECT tag, count, CAST(row_number() OVER (ORDER BY count DESC, tag) AS INTEGER) AS rank FROM c
"""

TOP_100_TAGS_SQL = f"SELECT rank, tag, count FROM ({TAG_RANKING_SQL}) WHERE rank <= 100"

TOP_20_TAGS_SQL = f"SELECT rank, tag, count FROM ({TAG_RANKING_SQL}) WHERE rank <= 20"

DISTINCT_TAG_COUNT_SQL = f"""
WITH s AS ({STORED_TAGS_SQL})
SELECT count(*) AS articles, count(*) FILTER (WHERE len(tags) > 0) AS tagged_articles,
       (SELECT count(*) FROM ({TAG_POPULARITY_SQL})) AS total_tags,
       CAST(coalesce(sum(len(tags)), 0) AS BIGINT) AS mentions
FROM s
"""

TAGS_PER_ARTICLE_SQL = f"""
WITH s AS ({STORED_TAGS_SQL}),
a AS (SELECT len(tags) AS n, 1 AS a, 0 AS d FROM s UNION ALL SELECT len(list_distinct(tags)), 0, 1 FROM s)
SELECT CAST(n AS INTEGER) AS n, CAST(sum(a) AS BIGINT) AS articles, CAST(sum(d) AS BIGINT) AS distinct_n_articles
FROM a GROUP BY n
"""

PUBLISHED_TAGS_SQL = rf"""
WITH s AS ({STORED_TAGS_SQL}),
p AS (
  SELECT id, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
                       AND json_type(payload, '$.published_at') = 'VARCHAR'
                  THEN payload->>'$.published_at' END AS pub
  FROM stored_articles),
d AS (
  SELECT id, CASE
      WHEN regexp_full_match(pub, '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}Z')
        THEN CAST(try_strptime(pub, '%Y-%m-%dT%H:%M:%SZ') AS DATE)
      WHEN regexp_full_match(pub, '\d{{4}}-\d{{2}}-\d{{2}}') THEN CAST(try_strptime(pub, '%Y-%m-%d') AS DATE)
    END AS day
  FROM p)
SELECT d.day, s.id, unnest(s.tags) AS tag FROM s JOIN d ON s.id = d.id
"""

PUBLISHED_DAY_TAG_TREND_SQL = f"""
SELECT day, tag, count(*) AS count, count(DISTINCT id) AS articles
FROM ({PUBLISHED_TAGS_SQL}) WHERE day IS NOT NULL GROUP BY day, tag
"""

TAG_MENTION_ROLLUP_SQL = f"""
WITH m AS (SELECT *, CAST(date_trunc('month', day) AS DATE) AS month FROM ({PUBLISHED_TAGS_SQL}))
SELECT CASE WHEN grouping(day) = 0 THEN 'day' WHEN grouping(month) = 0 THEN 'month' ELSE 'total' END AS level,
       coalesce(day, month) AS period_start, tag, count(*) AS mentions, count(DISTINCT id) AS articles
FROM m GROUP BY GROUPING SETS ((day, tag), (day), (month, tag), (month), (tag), ()) HAVING count(*) > 0
"""
