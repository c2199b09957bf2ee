"""Popularity snapshots: assembling, storing, fetching and comparing them.

A snapshot is one document per run: ``analysis_date``, ``analysis_type``,
``tag_counts`` (every tag with its count, highest first) and ``total_tags``.
Only one ``tag_popularity`` snapshot is kept; other analysis types are left
alone.  The long-form counts remain the primary output; nesting happens only
when a snapshot document is built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagweave.functions import timeutil as TU
from tagweave.operators import popularity as P
from tagweave.operators import ranking as R

POPULARITY = "tag_popularity"
ENTRY = "struct<tag:string,count:bigint>"


def _as_of(as_of):
    return F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")


def assemble_snapshot(counts: DataFrame, articles: DataFrame, as_of=None) -> DataFrame:
    """One snapshot row from long-form ``counts`` (tag, count), or none.

    ``articles`` is the store; with no documents no snapshot is produced.
    The tag counts and the article count are combined as one aggregate over a
    union, so no join is needed.  The document holds every tag, so its size
    is the tag vocabulary; the counts are reduced to one row per tag first.
    """
    entries = counts.select(F.struct((-F.col("count")).alias("k"), "tag", "count").alias("e"),
                            F.lit(0).cast("long").alias("docs"))
    docs = articles.agg(F.count(F.lit(1)).alias("docs")).select(
        F.lit(None).cast(f"struct<k:bigint,tag:string,count:bigint>").alias("e"), "docs")
    combined = entries.unionByName(docs).agg(
        F.sort_array(F.collect_list("e")).alias("_e"), F.sum("docs").alias("_docs"))
    tag_counts = F.transform("_e", lambda e: F.struct(e["tag"].alias("tag"), e["count"].alias("count")))
    return combined.where(F.col("_docs") > 0).select(
        _as_of(as_of).alias("analysis_date"), F.lit(POPULARITY).alias("analysis_type"),
        tag_counts.alias("tag_counts"), F.size("_e").cast("long").alias("total_tags"))


def daily_snapshots(counts: DataFrame, days: DataFrame) -> DataFrame:
    """One tag_popularity snapshot for each of ``days`` from ``counts`` (day, tag, count).

    Dated with the last millisecond of its UTC day.  A day without counts gets
    an empty snapshot.
    """
    entries = counts.select("day", F.struct((-F.col("count")).alias("k"), "tag", "count").alias("e"))
    every = entries.unionByName(days.select("day"), allowMissingColumns=True)
    tag_counts = F.transform("_e", lambda e: F.struct(e["tag"].alias("tag"), e["count"].alias("count")))
    return every.groupBy("day").agg(F.sort_array(F.collect_list("e")).alias("_e")).select(
        F.timestamp_millis((F.unix_date("day") + 1).cast("bigint") * 86_400_000 - 1).alias("analysis_date"),
        F.lit(POPULARITY).alias("analysis_type"), tag_counts.alias("tag_counts"), F.size("_e").cast("long").alias("total_tags"))


def popularity_snapshot(store: DataFrame, as_of=None) -> DataFrame:
    return assemble_snapshot(P.tag_popularity(store), store, as_of)


def popularity_rows(snapshots: DataFrame) -> DataFrame:
    return snapshots.where(F.col("analysis_type") == POPULARITY)


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """The newest tag_popularity snapshot(s): greatest date, then total_tags.

    The winning key is a one-row global aggregate used as a scalar subquery,
    so the snapshot rows are filtered in place.
    """
    pop = popularity_rows(snapshots)
    best = pop.select(F.max(F.struct("analysis_date", "total_tags"))).scalar()
    return (pop.where(F.struct("analysis_date", "total_tags") == best)
            .select("analysis_date", "analysis_type", "total_tags", "tag_counts"))


def snapshot_tag_counts(snapshots: DataFrame) -> DataFrame:
    """Stored tag_popularity snapshots unnested, keeping the stored order."""
    pop = popularity_rows(snapshots)
    return (pop.select("analysis_date", F.posexplode("tag_counts"))
            .select("analysis_date", (F.col("pos") + 1).cast("int").alias("position"),
                    F.col("col.tag").alias("tag"), F.col("col.count").alias("count")))


def snapshot_dashboard(snapshots: DataFrame, k: int = 20) -> DataFrame:
    """The latest snapshot's top ``k`` tags with rank, caption time and total."""
    latest = latest_snapshot(snapshots)
    ordered = F.slice(F.sort_array(F.transform(
        "tag_counts", lambda e: F.struct((-e["count"]).alias("k"), e["tag"].alias("tag"),
                                         e["count"].alias("count")))), 1, k)
    return (latest.select(F.concat(TU.utc_text(F.col("analysis_date")), F.lit(" UTC")).alias("updated"),
                          "total_tags", F.posexplode(ordered))
            .select((F.col("pos") + 1).cast("int").alias("rank"), F.col("col.tag").alias("tag"),
                    F.col("col.count").alias("count"), "updated", "total_tags"))


def snapshot_rank_changes(snapshots: DataFrame) -> DataFrame:
    """How each tag's count and rank moved between the two latest snapshots."""
    pop = popularity_rows(snapshots)
    last_two = (pop.orderBy(F.col("analysis_date").desc(), F.col("total_tags").desc()).limit(2)
                .withColumn("_which", F.row_number().over(
                    Window.orderBy(F.col("analysis_date").desc(), F.col("total_tags").desc()))))
    pairs = last_two.select("_which", F.explode("tag_counts").alias("e"))
    present = last_two.select(F.count(F.lit(1))).scalar()
    counts = (pairs.groupBy("_which", F.col("e.tag").alias("tag"))
              .agg(F.sum("e.count").cast("long").alias("count")))
    # Rank within each snapshot without one task per snapshot: a global rank
    # over (snapshot, count desc, tag) minus the size of the newer snapshot.
    newer = counts.where("_which = 1").select(F.count(F.lit(1))).scalar()
    ranked = (R.global_rank(counts, [F.col("_which").asc(), F.col("count").desc(), F.col("tag").asc()], "_pos")
              .withColumn("rank", F.when(F.col("_which") == 1, F.col("_pos"))
                          .otherwise(F.col("_pos") - newer).cast("int")))
    new = ranked.where("_which = 1").select("tag", F.col("count").alias("new_count"), F.col("rank").alias("new_rank"))
    old = ranked.where("_which = 2").select("tag", F.col("count").alias("old_count"), F.col("rank").alias("old_rank"))
    both = old.join(new, "tag", "full_outer").where(present >= 2)
    return both.select("tag", F.coalesce("old_count", F.lit(0)).cast("long").alias("old_count"),
                       F.coalesce("new_count", F.lit(0)).cast("long").alias("new_count"),
                       "old_rank", "new_rank",
                       (F.coalesce("new_count", F.lit(0)) - F.coalesce("old_count", F.lit(0))).cast("long")
                       .alias("change"))


def snapshot_store_replace(snapshots: DataFrame, store: DataFrame, as_of=None) -> DataFrame:
    """The snapshot table after a run: other types kept, tag_popularity replaced.

    With an empty store no new snapshot exists and the old table is returned
    unchanged, old tag_popularity rows included.
    """
    new = popularity_snapshot(store, as_of).select("analysis_date", "analysis_type", "total_tags", "tag_counts")
    others = snapshots.where(~F.coalesce(F.col("analysis_type") == POPULARITY, F.lit(False)))
    old_pop = popularity_rows(snapshots).join(new.select("analysis_type"), "analysis_type", "left_anti")
    cols = ["analysis_date", "analysis_type", "total_tags", "tag_counts"]
    return others.select(*cols).unionByName(old_pop.select(*cols)).unionByName(new)


# Reference SQL (DuckDB) over the raw tables, used by the tests.
LATEST_SNAPSHOT_SQL = """
WITH p AS (SELECT * FROM tag_snapshots WHERE analysis_type = 'tag_popularity'),
     best AS (SELECT max(analysis_date) AS d FROM p),
     best2 AS (SELECT max(total_tags) AS t FROM p, best WHERE analysis_date = best.d)
SELECT analysis_date, analysis_type, total_tags, tag_counts
FROM p, best, best2 WHERE p.analysis_date = best.d AND p.total_tags = best2.t
"""

SNAPSHOT_TAG_COUNTS_SQL = """
SELECT analysis_date, CAST(i AS INTEGER) AS position, tag_counts[i].tag AS tag, tag_counts[i].count AS count
FROM (SELECT analysis_date, tag_counts, unnest(range(1, len(tag_counts) + 1)) AS i
      FROM tag_snapshots WHERE analysis_type = 'tag_popularity')
"""

SNAPSHOT_DASHBOARD_SQL = f"""
WITH latest AS ({LATEST_SNAPSHOT_SQL}),
entries AS (
  SELECT analysis_date, total_tags, e.tag AS tag, e.count AS count
  FROM (SELECT analysis_date, total_tags, unnest(tag_counts) AS e FROM latest)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY analysis_date, total_tags ORDER BY count DESC, tag) AS r FROM entries)
SELECT CAST(r AS INTEGER) AS rank, tag, count,
       strftime(timezone('UTC', analysis_date), '%Y-%m-%d %H:%M:%S') || ' UTC' AS updated, total_tags
FROM ranked WHERE r <= 20
"""
