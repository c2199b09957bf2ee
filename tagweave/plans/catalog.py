"""Named queries: one function per question the service answers.

Each function reads the raw tables under ``base_dir`` with declared schemas
and returns the answer as a DataFrame.  Queries that stand for streaming or
writing jobs run that job into a fresh work folder and return what it wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tagweave.operators import approx as AX
from tagweave.operators import board as B
from tagweave.operators import details as D
from tagweave.operators import forecast as FC
from tagweave.operators import graph as G
from tagweave.operators import history as H
from tagweave.operators import ingest as I
from tagweave.operators import languages as L
from tagweave.operators import messages as M
from tagweave.operators import popularity as P
from tagweave.operators import snapshots as S
from tagweave.operators import store as ST
from tagweave.operators import suggest as SG
from tagweave.operators import tagsets as TS
from tagweave.operators import trending as TR
from tagweave.plans import jobs, versions
from tagweave.sources import csvfiles
from tagweave.sources import tables as tb
from tagweave.session import work_dir
from tagweave.streaming import upsert as SU

# Publication window used by the windowed popularity query when none is given.
POPULARITY_WINDOW = ("2026-02-01", "2026-03-01")

# Reference SQL (DuckDB) for tag_popularity_window over the default window.
TAG_POPULARITY_WINDOW_SQL = rf"""
WITH s AS ({P.STORED_TAGS_SQL}),
p AS (
  SELECT id, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
                       AND json_type(payload, '$.published_at') = 'VARCHAR'
                  THEN payload->>'$.published_at' END AS pub
  FROM stored_articles),
t AS (
  SELECT id, CASE
      WHEN regexp_full_match(pub, '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}Z')
        THEN try_strptime(pub, '%Y-%m-%dT%H:%M:%SZ')
      WHEN regexp_full_match(pub, '\d{{4}}-\d{{2}}-\d{{2}}') THEN try_strptime(pub, '%Y-%m-%d')
    END AS ts
  FROM p),
m AS (SELECT unnest(s.tags) AS tag FROM s JOIN t ON s.id = t.id
      WHERE t.ts >= TIMESTAMP '{POPULARITY_WINDOW[0]}' AND t.ts < TIMESTAMP '{POPULARITY_WINDOW[1]}')
SELECT tag, count(*) AS count, CAST(row_number() OVER (ORDER BY count(*) DESC, tag) AS INTEGER) AS rank
FROM m GROUP BY tag
"""


# -- article store and the batch popularity path ---------------------------------

def stored_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each stored article's tag list by the batch rules."""
    return P.stored_tags(tb.stored_articles(spark, base_dir))


def stored_article_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """id, raw tags field as JSON and published_at of each stored document."""
    return P.stored_article_fields(tb.stored_articles(spark, base_dir))


def tag_popularity(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-time mentions per tag over the store."""
    return P.tag_popularity(tb.stored_articles(spark, base_dir))


def tag_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every tag of the store with a gap-free rank."""
    return P.tag_ranking(tb.stored_articles(spark, base_dir))


def top_100_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 100 most-mentioned tags of the store."""
    return P.top_tags(tb.stored_articles(spark, base_dir), 100)


def top_20_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 most-mentioned tags of the store with display rank."""
    return P.top_tags(tb.stored_articles(spark, base_dir), 20)


def distinct_tag_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Articles, tagged articles, distinct tags and mentions of the store."""
    return P.distinct_tag_count(tb.stored_articles(spark, base_dir))


def tags_per_article(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many tags stored articles carry."""
    return P.tags_per_article(tb.stored_articles(spark, base_dir))


def tag_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw spellings that normalisation folds together."""
    return P.tag_variants(tb.stored_articles(spark, base_dir))


def tag_engagement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reactions and comments per tag, beside how many stored articles use it."""
    return P.tag_engagement(tb.stored_articles(spark, base_dir))


def published_day_tag_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mentions per publication day and tag."""
    return P.published_day_tag_trend(tb.stored_articles(spark, base_dir))


def tag_popularity_window(spark: SparkSession, base_dir: str, start=POPULARITY_WINDOW[0],
                          end=POPULARITY_WINDOW[1]) -> DataFrame:
    """Tag counts over articles published in ``[start, end)``."""
    return P.tag_popularity_window(tb.stored_articles(spark, base_dir), start, end)


def popularity_snapshot(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """The one-row nested popularity snapshot of the store."""
    return S.popularity_snapshot(tb.stored_articles(spark, base_dir), as_of)


def tag_popularity_job(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Run the popularity job into a fresh snapshot folder; return the ranked counts."""
    out = work_dir(spark, "popularity")
    return jobs.run_popularity_job(spark, tb.stored_articles(spark, base_dir),
                                   os.path.join(out, "snapshots"), as_of=as_of).ranked


def approx_tag_count_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quantiles of per-tag counts in the store."""
    return AX.approx_tag_count_quantiles(tb.stored_articles(spark, base_dir))


def tag_cooccurrence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents per pair of different normalised tags."""
    return G.tag_cooccurrence(tb.stored_articles(spark, base_dir))


def tag_cooccurrence_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Connected clusters of frequently co-occurring tags."""
    return G.tag_cooccurrence_clusters(tb.stored_articles(spark, base_dir), 3)


def tag_pagerank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weighted PageRank of the co-occurrence graph."""
    return G.tag_pagerank(tb.stored_articles(spark, base_dir))


def tag_suggestion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 3 suggested tags for each untagged stored article."""
    return SG.tag_suggestion(tb.stored_articles(spark, base_dir))


def tag_suggestion_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out hit rate of the tag suggester and of the popular-tags baseline."""
    return SG.held_out_evaluation(tb.stored_articles(spark, base_dir))


def tag_counts_csv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the ranking as a Tag,Count CSV file set and return its lines."""
    ranking = P.tag_ranking(tb.stored_articles(spark, base_dir))
    path = os.path.join(work_dir(spark, "csv"), "tag_counts")
    csvfiles.write_tag_counts_csv(ranking, path)
    return ranking.select(ranking["rank"].alias("line_no"), ranking["tag"].alias("Tag"),
                          ranking["count"].alias("Count"))


def tag_counts_csv_import(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export the ranking as CSV, then read it back with the declared schema."""
    ranking = P.tag_ranking(tb.stored_articles(spark, base_dir))
    path = os.path.join(work_dir(spark, "csv"), "tag_counts")
    csvfiles.write_tag_counts_csv(ranking, path)
    return csvfiles.read_tag_counts_csv(spark, path)


# -- snapshots -------------------------------------------------------------------

def latest_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest stored tag_popularity snapshot (ties on date go to the larger total)."""
    return S.latest_snapshot(tb.tag_snapshots(spark, base_dir))


def snapshot_tag_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored tag_popularity snapshots unnested to one row per entry, in stored order."""
    return S.snapshot_tag_counts(tb.tag_snapshots(spark, base_dir))


def snapshot_dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 20 tags of the latest snapshot with display rank, caption time and total."""
    return jobs.dashboard(spark, tb.tag_snapshots(spark, base_dir))


def snapshot_rank_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each tag's count and rank moved between the two newest snapshots."""
    return S.snapshot_rank_changes(tb.tag_snapshots(spark, base_dir))


def snapshot_store_replace(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Copy the snapshot table to a fresh folder, run one snapshot replacement, return the table."""
    target = os.path.join(work_dir(spark, "snapshots"), "table")
    before = tb.tag_snapshots(spark, base_dir)
    versions.write_version(before, target, 1)
    jobs.replace_snapshot(spark, target, tb.stored_articles(spark, base_dir), as_of)
    return jobs.read_snapshots(spark, target)


# -- article topic: tags, trending, statistics ------------------------------------

def message_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validity and normalised tags of every article message (both tag fields)."""
    return M.message_tags(tb.article_messages(spark, base_dir))


def message_tags_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    """Message tags with each tag kept once per message."""
    return M.message_tags(tb.article_messages(spark, base_dir), distinct=True)


def rejected_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Article messages the trending stream cannot use, kept whole."""
    return M.rejected_messages(tb.article_messages(spark, base_dir))


def batch_tag_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tag mentions per 5-second arrival interval."""
    return TR.batch_tag_counts(tb.article_messages(spark, base_dir))


def batch_top_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 10 tags of each 5-second arrival interval."""
    return TR.batch_top_tags(tb.article_messages(spark, base_dir))


def batch_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages, rejects, distinct tags and mentions per 5-second interval."""
    return TR.batch_summary(tb.article_messages(spark, base_dir))


def daily_top_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 10 tags of each UTC day of arrival."""
    return TR.daily_top_tags(tb.article_messages(spark, base_dir))


def trending_tag_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published top tags encoded as tag-count topic messages."""
    return TR.trending_tag_messages(tb.article_messages(spark, base_dir))


def report_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Printed report lines: the store's top 100 and each interval's top 10."""
    top = P.top_tags(tb.stored_articles(spark, base_dir), 100)
    return TR.report_lines(top, TR.batch_top_tags(tb.article_messages(spark, base_dir)))


def tag_first_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last arrival, first seq, active days and mentions per tag."""
    return TR.tag_first_seen(tb.article_messages(spark, base_dir))


def tag_burst_detection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days on which a tag's mentions jump above its recent daily mean."""
    return TR.tag_burst_detection(tb.article_messages(spark, base_dir))


def late_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages the event-time watermark drops as late, kept for inspection."""
    return TR.late_messages(tb.article_messages(spark, base_dir))


def approx_distinct_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct tags and exact mentions per UTC day."""
    return AX.approx_distinct_tags(tb.article_messages(spark, base_dir))


def approx_distinct_articles_per_tag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact mentions and approximate distinct articles per tag."""
    return AX.approx_distinct_articles_per_tag(tb.article_messages(spark, base_dir))


def approx_heavy_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tags holding at least 1% of all mentions."""
    return AX.approx_heavy_tags(tb.article_messages(spark, base_dir))


def sampled_tag_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of mentions per popular tag estimated from a 10% message sample."""
    return AX.sampled_tag_shares(tb.article_messages(spark, base_dir))


def tag_forecast_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily forecasts of the 10 most-mentioned tags beside the plain mean and what came."""
    return FC.tag_forecast_backtest(tb.article_messages(spark, base_dir))


def tag_trend_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next-day mention forecast for the 10 most-mentioned tags."""
    return FC.tag_trend_forecast(tb.article_messages(spark, base_dir))


# -- article store merge -------------------------------------------------------------

def article_store_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the topic into a copy of the store as a new version; return that version."""
    root = os.path.join(work_dir(spark, "store"), "articles")
    jobs.run_store_merge_job(spark, root, tb.article_messages(spark, base_dir),
                             initial_store=tb.stored_articles(spark, base_dir))
    return versions.read_latest(spark, root, jobs.STORE_VERSION_SCHEMA)


def store_compaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fold the streaming store's committed versions into one fresh base; return its documents."""
    return SU.compact(spark, os.path.join(work_dir(spark, "store"), "compacted"), tb.table_path(base_dir, "store_versions"),
                      tb.table_path(base_dir, "store_commits"))


def article_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every past state of each article into a fresh history; return it with the span of each state."""
    return jobs.run_article_history(spark, os.path.join(work_dir(spark, "history"), "articles"), tb.article_messages(spark, base_dir),
                                    tb.stored_articles(spark, base_dir))


def tag_mention_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mentions per tag that articles gained and lost through the message log."""
    return H.tag_mention_changes(tb.stored_articles(spark, base_dir), tb.article_messages(spark, base_dir))


def tag_mention_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mentions by day, by month and in total, per tag and for all tags together."""
    return P.tag_mention_rollup(tb.stored_articles(spark, base_dir))


def popularity_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Save and return the popularity snapshot of every past day of the article topic."""
    return jobs.run_popularity_history(spark, work_dir(spark, "snapshots"), tb.article_messages(spark, base_dir),
                                       tb.stored_articles(spark, base_dir))


def popularity_by_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tag mentions per language of the article text, with declared and found counts of held-out articles."""
    return L.popularity_by_language(tb.market_articles(spark, base_dir))


def frequent_tag_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sets of three or more tags that at least two stored articles carry together."""
    return TS.frequent_tag_sets(tb.stored_articles(spark, base_dir))


def weekly_tag_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store a summary per tag and day, and estimate from them how many articles mentioned each tag in the week up to each day."""
    summaries = AX.daily_reach(tb.article_messages(spark, base_dir))
    folder = os.path.join(work_dir(spark, "reach"), "summaries")
    summaries.write.parquet(folder)
    return AX.reach_upto(spark.read.schema(summaries.schema).parquet(folder))


def board_count_at_arrival(spark: SparkSession, base_dir: str) -> DataFrame:
    """How popular each message's tags were on the live board when it arrived."""
    return B.board_count_at_arrival(tb.article_messages(spark, base_dir), tb.tag_count_messages(spark, base_dir))


def batch_stream_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tag, how far stream mentions, latest deliveries and the merged store disagree."""
    return ST.reconcile_mentions(tb.stored_articles(spark, base_dir), tb.article_messages(spark, base_dir))


def latest_delivery_per_article(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole last delivery of every article id."""
    return ST.latest_delivery_per_article(tb.article_messages(spark, base_dir))


def redelivery_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deliveries, exact repeats and delivery span per article id."""
    return ST.redelivery_stats(tb.article_messages(spark, base_dir))


def article_change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fields each applicable delivery changed, with old and new JSON."""
    return ST.article_change_log(tb.stored_articles(spark, base_dir), tb.article_messages(spark, base_dir))


# -- feed ingest and details ---------------------------------------------------------

def paged_article_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every element of every readable landed page, without cut-off or cap."""
    return I.paged_article_scan(tb.feed_pages(spark, base_dir))


def page_cutoff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ingest run: pages landed, first unusable page and pages used."""
    return I.page_cutoff(tb.feed_pages(spark, base_dir))


def ingest_feed_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the delivery log, quarantine and topic; return the log as written."""
    return jobs.run_feed_ingest(spark, tb.feed_pages(spark, base_dir), work_dir(spark, "ingest"))


def ingest_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running delivery count after each contributing page of each run."""
    return I.ingest_progress(tb.feed_pages(spark, base_dir))


def ingest_cap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run: deliveries offered, delivered under the cap, and the last page used."""
    return I.ingest_cap(tb.feed_pages(spark, base_dir))


def article_message_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish every kept delivery to a topic folder; return the messages as written."""
    out = work_dir(spark, "ingest")
    jobs.run_feed_ingest(spark, tb.feed_pages(spark, base_dir), out)
    return jobs.read_article_topic(spark, out)


def feed_store_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the whole ingest job into a fresh folder; return the new store version."""
    run = jobs.run_ingest_job(spark, tb.feed_pages(spark, base_dir), tb.stored_articles(spark, base_dir),
                              work_dir(spark, "ingest"))
    return spark.read.parquet(run.store_path).select("id", "payload", "changed")


def rejected_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resolved 200 landings whose body is not a JSON array (quarantined)."""
    return I.rejected_pages(tb.feed_pages(spark, base_dir))


def article_detail_enrichment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest successful detail of every stored article, or an empty record."""
    return D.article_detail_enrichment(tb.stored_articles(spark, base_dir), tb.article_details(spark, base_dir))


def detail_fetch_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detail fetch attempts, outcomes and latest status per article."""
    return D.detail_fetch_outcomes(tb.article_details(spark, base_dir))


# -- tag-count topic and the live board --------------------------------------------

def tag_count_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every tag-count message decoded, with a flag for messages the board cannot use."""
    return B.decode_tag_counts(tb.tag_count_messages(spark, base_dir))


def board_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest published count, first and last seq of every board tag."""
    return B.board_state(tb.tag_count_messages(spark, base_dir))


def board_top_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """The board's 10 highest counts, ties to the tag seen first."""
    return B.board_top_tags(B.board_state(tb.tag_count_messages(spark, base_dir)))


def board_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of board tags and the sum of their latest counts."""
    return B.board_totals(B.board_state(tb.tag_count_messages(spark, base_dir)))


def board_payload(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """The one-row payload the live board pushes to its viewers."""
    return B.board_payload(B.board_state(tb.tag_count_messages(spark, base_dir)), as_of)


def board_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Board totals and top 10 at every 2-second refresh with new messages."""
    return B.board_refresh(tb.tag_count_messages(spark, base_dir))


def board_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Difference between each tag's board count and all counts published for it."""
    return B.board_drift(tb.tag_count_messages(spark, base_dir))


def trending_publication_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long after each trending interval's end its messages reached the tag-count topic."""
    return B.trending_publication_lag(tb.tag_count_messages(spark, base_dir), tb.tag_publish_log(spark, base_dir))


def feed_to_board(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run landed pages through ingest, interval counts and the tag-count topic; return the board they leave."""
    return jobs.run_feed_to_board(spark, tb.feed_pages(spark, base_dir), work_dir(spark, "feed"))


def tag_publication_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often, when and how high the trending job published each tag."""
    return B.tag_publication_stats(tb.tag_count_messages(spark, base_dir))
