"""Ingest of landed pages, field-level upserts and detail lookups."""

from __future__ import annotations

import datetime as dt
import json

from tagweave.operators import details as D
from tagweave.operators import ingest as I
from tagweave.operators import store as ST
from tagweave.sources import tables

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _pages(spark, rows):
    full = [(run, page, 300, T0 + dt.timedelta(seconds=page + extra), status, body)
            for run, page, status, body, extra in rows]
    return spark.createDataFrame(full, tables.FEED_PAGES)


def test_run_stops_at_first_unusable_page(spark):
    pages = _pages(spark, [(1, 1, 200, '[{"id":1},{"id":2}]', 0), (1, 2, 200, '[{"id":2},{"id":3}]', 0),
                           (1, 3, 429, None, 0), (1, 4, 200, '[{"id":4}]', 0)])
    got = [(r.delivery_no, r.id) for r in I.ingest_feed_run(pages).orderBy("delivery_no").collect()]
    assert got == [(1, 1), (2, 2), (3, 2), (4, 3)]
    assert [(r.page, r.delivered) for r in I.ingest_progress(pages).orderBy("page").collect()] == [(1, 2), (2, 4)]
    cut = I.page_cutoff(pages).first()
    assert (cut.pages_landed, cut.first_bad_page, cut.pages_used) == (4, 3, 2)


def test_empty_page_and_cap(spark):
    pages = _pages(spark, [(1, 1, 200, '[{"id":1},{"id":2}]', 0), (1, 2, 200, '[{"id":2},{"id":3}]', 0),
                           (1, 3, 200, "[]", 0), (1, 4, 200, '[{"id":4}]', 0)])
    assert I.ingest_feed_run(pages).count() == 4
    capped = I.ingest_feed_run(pages, cap=3).orderBy("delivery_no").collect()
    assert [(r.page, r.pos, r.id) for r in capped] == [(1, 0, 1), (1, 1, 2), (2, 0, 2)]
    cap = I.ingest_cap(pages, cap=3).first()
    assert (cap.available, cap.delivered, cap.cap_hit, cap.last_page) == (4, 3, True, 2)


def test_missing_page_and_latest_landing(spark):
    pages = _pages(spark, [(7, 1, 500, None, 0), (7, 1, 200, '[{"id":9}]', 5), (7, 1, 200, '[{"id":9}]', 5),
                           (7, 3, 200, '[{"id":10}]', 0), (8, 2, 200, '[{"id":11}]', 0)])
    assert [(r.run_id, r.id) for r in I.ingest_feed_run(pages).collect()] == [(7, 9)]
    cuts = {r.run_id: (r.pages_landed, r.first_bad_page, r.pages_used) for r in I.page_cutoff(pages).collect()}
    assert cuts == {7: (2, 2, 1), 8: (1, 1, 0)}
    scan = I.paged_article_scan(pages).collect()
    assert sorted((r.run_id, r.page, r.id) for r in scan) == [(7, 1, 9), (7, 3, 10), (8, 2, 11)]


def test_field_level_upsert(spark):
    store = spark.createDataFrame([], tables.STORED_ARTICLES)
    deliveries = ['{"id":1,"title":"A","tags":"x"}', '{"id":2,"title":"B","tags":"y"}', '{"id":1,"title":"A2"}',
                  '{"id":2,"tags":null}', '{"id":3,"tags":"z"}', '{"title":"no id"}']
    msgs = spark.createDataFrame([(i + 1, T0, v) for i, v in enumerate(deliveries)], tables.ARTICLE_MESSAGES)
    merged = {r.id: (r.last_seq, json.loads(r.payload)) for r in ST.article_store_merge(store, msgs).collect()}
    assert merged == {1: (3, {"id": 1, "title": "A2", "tags": "x"}),
                      2: (4, {"id": 2, "title": "B", "tags": None}),
                      3: (5, {"id": 3, "tags": "z"})}
    _, rejects = ST.parse_deliveries(msgs)
    assert [r.seq for r in rejects.collect()] == [6]


def test_store_merge_is_idempotent_and_skips_applied(spark):
    store = spark.createDataFrame([(1, 5, T0, '{"id":1,"title":"old","n":{"a":1}}'), (2, 1, T0, "not json")],
                                  tables.STORED_ARTICLES)
    msgs = spark.createDataFrame([(4, T0, '{"id":1,"title":"ignored"}'), (6, T0, '{"id":1,"n":{"b":2}}'),
                                  (7, T0, '{"id":2,"title":"fresh"}')], tables.ARTICLE_MESSAGES)
    once = ST.article_store_merge(store, msgs)
    got = {r.id: (r.last_seq, json.loads(r.payload)) for r in once.collect()}
    assert got == {1: (6, {"id": 1, "title": "old", "n": {"b": 2}}), 2: (7, {"id": 2, "title": "fresh"})}
    again = ST.article_store_merge(once.withColumn("stored_at", once["last_seq"].cast("timestamp")), msgs)
    assert {r.id: (r.last_seq, json.loads(r.payload)) for r in again.collect()} == got


def test_change_log(spark):
    store = spark.createDataFrame([(1, 1, T0, '{"id":1,"title":"A","tags":"x"}')], tables.STORED_ARTICLES)
    msgs = spark.createDataFrame([(2, T0, '{"id":1,"title":"A","tags":"y"}'), (3, T0, '{"id":1,"extra":null}'),
                                  (4, T0, '{"id":1,"title":"A"}')], tables.ARTICLE_MESSAGES)
    log = sorted((r.seq, r.field, r.old_json, r.new_json) for r in ST.article_change_log(store, msgs).collect())
    assert log == [(2, "tags", '"x"', '"y"'), (3, "extra", None, "null")]


def test_detail_lookup(spark):
    details = spark.createDataFrame([(1, T0, 200, '{"id":1}'), (2, T0, 404, None), (1, T0, 200, '{"id":1}')],
                                    tables.ARTICLE_DETAILS)
    store = spark.createDataFrame([(i, 0, T0, "{}") for i in (1, 2, 3)], tables.STORED_ARTICLES)
    got = {r.id: (r.found, r.detail) for r in D.article_detail_enrichment(store, details).collect()}
    assert got == {1: (True, '{"id":1}'), 2: (False, "{}"), 3: (False, "{}")}
    outcomes = {r.id: (r.attempts, r.ok, r.not_found) for r in D.detail_fetch_outcomes(details).collect()}
    assert outcomes == {1: (1, 1, 0), 2: (1, 0, 1)}


def test_previous_value_across_buckets(spark):
    rows = [("a", "k", seq, f"v{seq % 3}") for seq in range(0, 50, 3)] + [("b", "k", 7, "x")]
    df = spark.createDataFrame(rows, "id STRING, key STRING, ord BIGINT, value_json STRING")
    got = {(r.id, r.ord): r.old for r in ST.previous_value(df, ["id", "key"], "ord", "value_json", "old",
                                                          bucket_width=10).collect()}
    expected, last = {}, {}
    for rid, _, ord_, value in sorted(rows, key=lambda r: (r[0], r[2])):
        expected[(rid, ord_)] = last.get(rid)
        last[rid] = value
    assert got == expected
