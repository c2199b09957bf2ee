"""Queries compared with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import pytest

from tagweave.operators import board, details, ingest, popularity, snapshots
from tagweave.plans import catalog
from tests.compare import differences, duckdb_multiset, spark_multiset

CASES = {
    "tag_count_decode": board.TAG_COUNT_DECODE_SQL,
    "board_state": board.BOARD_STATE_SQL,
    "board_totals": board.BOARD_TOTALS_SQL,
    "board_top_tags": board.BOARD_TOP_TAGS_SQL,
    "board_drift": board.BOARD_DRIFT_SQL,
    "tag_publication_stats": board.TAG_PUBLICATION_STATS_SQL,
    "detail_fetch_outcomes": details.DETAIL_FETCH_OUTCOMES_SQL,
    "article_detail_enrichment": details.ARTICLE_DETAIL_ENRICHMENT_SQL,
    "latest_snapshot": snapshots.LATEST_SNAPSHOT_SQL,
    "snapshot_tag_counts": snapshots.SNAPSHOT_TAG_COUNTS_SQL,
    "snapshot_dashboard": snapshots.SNAPSHOT_DASHBOARD_SQL,
    "page_cutoff": ingest.PAGE_CUTOFF_SQL,
    "ingest_progress": ingest.INGEST_PROGRESS_SQL,
    "ingest_cap": ingest.INGEST_CAP_SQL,
    "stored_tags": popularity.STORED_TAGS_SQL,
    "tag_popularity": popularity.TAG_POPULARITY_SQL,
    "tag_ranking": popularity.TAG_RANKING_SQL,
    "top_100_tags": popularity.TOP_100_TAGS_SQL,
    "top_20_tags": popularity.TOP_20_TAGS_SQL,
    "distinct_tag_count": popularity.DISTINCT_TAG_COUNT_SQL,
    "tags_per_article": popularity.TAGS_PER_ARTICLE_SQL,
    "published_day_tag_trend": popularity.PUBLISHED_DAY_TAG_TREND_SQL,
    "tag_mention_rollup": popularity.TAG_MENTION_ROLLUP_SQL,
    "tag_popularity_window": catalog.TAG_POPULARITY_WINDOW_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, name, folder, sf001, odd_dir):
    base = sf001 if folder == "sf0.01" else odd_dir
    df = getattr(catalog, name)(spark, base)
    cols = df.columns
    ours, theirs = spark_multiset(df, cols), duckdb_multiset(base, CASES[name], cols)
    only_ours, only_theirs = differences(ours, theirs)
    assert not only_ours and not only_theirs, (only_ours, only_theirs)
