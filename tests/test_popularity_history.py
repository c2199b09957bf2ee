"""Daily popularity snapshots against the store merged afresh for each day."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tagweave.operators import history as H
from tagweave.operators import popularity as P
from tagweave.operators import store as ST
from tagweave.plans import jobs, versions
from tagweave.sources import tables


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_each_day_is_the_store_merged_up_to_it(spark, scratch, name):
    base = os.path.join(os.environ["TEST_DATA_DIR"], name)
    store, messages = tables.stored_articles(spark, base), tables.article_messages(spark, base)
    days = defaultdict(dict)
    for r in jobs.run_popularity_history(spark, scratch, messages, store).collect():
        days[r.day][r["rank"]] = (r.tag, r["count"])
    arrived = sorted(r.day for r in H.message_days(messages).collect())
    assert sorted(days) == arrived
    for day in {arrived[0], arrived[len(arrived) // 2], arrived[-1]}:
        merged = ST.article_store_merge(store, messages.where(F.to_date("arrived_at") <= F.lit(day)))
        counts = [(r.tag, r["count"]) for r in P.tag_popularity(merged).collect()]
        ranked = sorted(counts, key=lambda entry: (-entry[1], entry[0]))
        assert days[day] == dict(enumerate(ranked, 1))


def made_up(spark, rows):
    """Made-up messages from (seq, day of March, fields)."""
    return spark.createDataFrame([(seq, dt.datetime(2026, 3, day, 23, 59), json.dumps(doc)) for seq, day, doc in rows],
                                 tables.ARTICLE_MESSAGES)


def test_late_repeated_and_outdated_messages(spark):
    store = spark.createDataFrame([(1, 10, None, '{"tags": "a, a"}'), (2, 10, None, "no json")], tables.STORED_ARTICLES)
    messages = made_up(spark, [
        (10, 1, {"id": 1, "tags": "never"}),                        # not newer than the stored document
        (12, 1, {"id": 1, "tags": ["b", "a"]}), (11, 3, {"id": 1, "tags": "late"}),
        (13, 3, {"id": 2, "title": "x"}), (14, 4, {"id": 3, "tags": "c"}), (15, 4, {"id": 1, "tags": None})])
    found = defaultdict(Counter)
    for r in H.daily_popularity(store, messages).collect():
        found[r.day.day][r.tag] = r["count"]
    assert found == {1: {"a": 1, "b": 1}, 3: {"a": 1, "b": 1}, 4: {"c": 1}}
    assert H.daily_popularity(store, messages.limit(0)).isEmpty()


def test_runs_replace_only_their_days(spark, scratch):
    at = dt.datetime(2026, 3, 2, 5)
    others = [(at, 0, [], "tag_trending"), (at, 0, [], None), (at, 0, [], "tag_popularity"),
              (at - dt.timedelta(days=1), 1, [("old", 9)], "tag_popularity")]
    table = spark.createDataFrame([(a, t, c, k) for a, t, c, k in others],
                                  "analysis_date timestamp, total_tags bigint, tag_counts array<struct<tag:string,count:bigint>>, analysis_type string")
    versions.write_version(table.select(*tables.TAG_SNAPSHOTS.names), scratch, 1)
    store = spark.createDataFrame([], tables.STORED_ARTICLES)
    messages = made_up(spark, [(1, 2, {"id": 1, "tags": "a"}), (2, 3, {"id": 1, "tags": ""})])
    for _ in range(2):
        rows = jobs.run_popularity_history(spark, scratch, messages, store).collect()
        assert [tuple(r) for r in rows] == [(dt.date(2026, 3, 2), "a", 1, 1)]
        kept = Counter((r.analysis_type, r.analysis_date.day, r.total_tags) for r in jobs.read_snapshots(spark, scratch).collect())
        assert kept == Counter([("tag_trending", 2, 0), (None, 2, 0), ("tag_popularity", 1, 1), ("tag_popularity", 2, 1), ("tag_popularity", 3, 0)])
