"""Results do not depend on the session time zone."""

from __future__ import annotations

import pytest

from tagweave.plans import catalog, streams
from tests.compare import spark_multiset

QUERIES = ["daily_top_tags", "approx_distinct_tags", "published_day_tag_trend", "tag_popularity_window",
           "batch_summary", "tag_first_seen", "tag_publication_stats", "snapshot_dashboard",
           "windowed_trending_tags", "deduplicated_daily_tags", "board_refresh"]


@pytest.mark.parametrize("name", QUERIES)
def test_same_answer_in_another_session_zone(spark, sf001, name):
    query = getattr(catalog, name, None) or getattr(streams, name)
    utc = query(spark, sf001)
    expected = spark_multiset(utc, utc.columns)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        shifted = query(spark, sf001)
        got = spark_multiset(shifted, shifted.columns)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == expected
