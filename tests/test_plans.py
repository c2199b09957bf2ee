"""Physical plans: no Python evaluation, pruned scans, partial aggregation, bounded top-k."""

from __future__ import annotations

import re

import pytest

from tagweave.plans import catalog

PLAIN_QUERIES = ["stored_tags", "tag_popularity", "top_20_tags", "message_tags", "batch_top_tags",
                 "batch_summary", "daily_top_tags", "board_state", "board_drift", "redelivery_stats",
                 "latest_delivery_per_article", "article_detail_enrichment", "detail_fetch_outcomes",
                 "paged_article_scan", "page_cutoff", "tag_cooccurrence", "snapshot_tag_counts",
                 "approx_distinct_tags", "tag_variants", "tag_engagement", "trending_publication_lag"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAIN_QUERIES)
def test_no_python_in_plan(spark, sf0001, name):
    plan = _plan(getattr(catalog, name)(spark, sf0001))
    assert not re.search(r"PythonUDF|BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas", plan)


@pytest.mark.parametrize("name, columns", [
    ("top_20_tags", "struct<payload:string>"),
    ("board_state", "struct<seq:bigint,value:string>"),
    ("batch_top_tags", "struct<arrived_at:timestamp,value:string>"),
    ("detail_fetch_outcomes", "struct<id:bigint,fetched_at:timestamp,status:int>"),
])
def test_scans_read_only_needed_columns(spark, sf0001, name, columns):
    plan = _plan(getattr(catalog, name)(spark, sf0001))
    assert f"ReadSchema: {columns}" in plan


def test_counts_aggregate_before_the_shuffle(spark, sf0001):
    plan = _plan(catalog.tag_popularity(spark, sf0001))
    assert re.search(r"HashAggregate\(keys=\[tag.*partial_count", plan, re.S)


def test_top_k_is_bounded(spark, sf0001):
    assert "TakeOrderedAndProject" in _plan(catalog.top_20_tags(spark, sf0001))
    assert "WindowGroupLimit" in _plan(catalog.batch_top_tags(spark, sf0001))


def test_status_filter_reaches_the_scan(spark, sf0001):
    plan = _plan(catalog.article_detail_enrichment(spark, sf0001))
    assert "EqualTo(status,200)" in plan


def test_scans_are_dealt_out_only_on_request(spark, sf0001):
    from tagweave.sources import tables
    assert "Exchange" not in _plan(tables.article_messages(spark, sf0001))
    spark.conf.set(tables.MIN_PARTITIONS, "3")
    try:
        assert tables.article_messages(spark, sf0001).rdd.getNumPartitions() == 3
    finally:
        spark.conf.unset(tables.MIN_PARTITIONS)
