"""Jobs that write give the same tables when they run again (made-up rows, and corrupted ones on purpose)."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from tagweave.functions import jsonfields as J
from tagweave.functions import timeutil as TU
from tagweave.operators import forecast as FC
from tagweave.operators import snapshots as S
from tagweave.plans import catalog, jobs, versions
from tagweave.sources import tables

STORE = "id bigint, last_seq bigint, payload string"


def _pages(spark, rows):
    return (spark.createDataFrame(rows, "run_id bigint, page int, status int, body string")
            .selectExpr("run_id", "page", "30 per_page", "timestamp'2026-03-01 00:00:00Z' fetched_at", "status", "body"))


def test_ingest_again_replaces_each_run(spark, scratch):
    first = _pages(spark, [(1, 1, 200, '[{"id":1}]'), (2, 1, 200, '[{"id":2},{}]'), (3, 1, 200, "not json")])
    assert jobs.run_feed_ingest(spark, first, scratch).count() == 3
    again = _pages(spark, [(1, 1, 429, None)])
    for _ in range(2):
        assert {r.run_id for r in jobs.run_feed_ingest(spark, again, scratch).collect()} == {2}
    assert {r.run_id for r in jobs.read_article_topic(spark, scratch).collect()} == {2}
    assert [r.run_id for r in jobs.read_rejected_pages(spark, scratch).collect()] == [3]


def test_store_merge_again_changes_nothing(spark, scratch):
    store = spark.createDataFrame([(1, 0, '{"id":1,"a":1}')], STORE)
    log = (spark.createDataFrame([(1, '{"id":1,"b":2}'), (2, "broken"), (3, '{"id":1}{"b":3}')], "seq bigint, value string")
           .selectExpr("seq", "timestamp'2026-03-01 00:00:00Z' arrived_at", "value"))
    for _ in range(2):
        jobs.run_store_merge_job(spark, scratch, log, initial_store=store)
        (row,) = versions.read_latest(spark, scratch, jobs.STORE_VERSION_SCHEMA).collect()
        assert (row.last_seq, json.loads(row.payload)) == (1, {"id": 1, "a": 1, "b": 2})
        rejects = spark.read.schema(jobs.REJECT_SCHEMA).parquet(os.path.join(scratch, "_quarantine"))
        assert sorted(r.seq for r in rejects.collect()) == [2, 3]


def test_snapshot_replaces_only_its_own_type(spark, scratch):
    day = dt.datetime(2026, 3, 1)
    old = [(day, kind, 0, []) for kind in ("", None, "tag_trending", S.POPULARITY, S.POPULARITY)]
    versions.write_version(spark.createDataFrame(old, tables.TAG_SNAPSHOTS), scratch, 1)
    store = spark.createDataFrame([(1, 0, '{"id":1,"tags":"x, y"}')], STORE)
    for _ in range(2):
        assert jobs.replace_snapshot(spark, scratch, store)
        kinds = [r.analysis_type for r in jobs.read_snapshots(spark, scratch).collect()]
        assert sorted(kinds, key=str) == sorted(["", None, "tag_trending", S.POPULARITY], key=str)
    assert not jobs.replace_snapshot(spark, scratch, store.limit(0))


@pytest.mark.parametrize("text, good", [
    ('{"id":1}', True), (' {"id":1}\n', True), ('{"id":1}{"b":1}', False), ('{"id":1} x}', False), ('{"id":1},{"b":1}', False),
    ('{"id":1}],[1', False), ('{"id":1},0]}', False), ("[1]", False), ('{"a":1,"a":2}', False), ("", False), (None, False)])
def test_one_strict_object(spark, text, good):
    (row,) = spark.createDataFrame([(text,)], "t string").select(J.strict_object("t").isNotNull(), J.strict_array("t").isNotNull()).collect()
    assert tuple(row) == (good, text == "[1]")
    assert not spark.createDataFrame([('[{"id":1}] [2]',)], "t string").where(J.strict_array("t").isNotNull()).count()


def test_utc_across_clock_changes(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    texts = ["2026-03-08T02:30:00Z", "2026-11-01T05:30:00Z", "2026-11-01T06:30:00Z", "2026-03-08", "2026-02-30"]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        frame = spark.createDataFrame([(t,) for t in texts], "t string")
        parsed = TU.parse_utc_instant(frame.t)
        got = {r.t: r.u for r in frame.select("t", TU.utc_text(parsed).alias("u")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    expected = {**{t: t.replace("T", " ").rstrip("Z") for t in texts[:3]}, "2026-03-08": "2026-03-08 00:00:00", "2026-02-30": None}
    assert got == expected


def test_forecasts_use_earlier_days_only(spark, sf001):
    messages = tables.article_messages(spark, sf001)
    every = {(r.day, r.tag): r for r in FC.tag_forecast_backtest(messages).collect()}
    error = {name: sum(abs(r[name] - r.actual) for r in every.values()) for name in ("forecast", "baseline")}
    assert error["forecast"] <= 1.1 * error["baseline"] + 1
    daily = {(r.day, r.tag): r["count"] for r in FC.daily_counts(messages).collect()}
    first, day = min(d for d, _ in daily), sorted({d for d, _ in every})[5]
    totals = {}
    for (d, tag), n in daily.items():
        if d < day:
            totals[tag] = totals.get(tag, 0) + n
    top = sorted(totals, key=lambda t: (-totals[t], t))[:10]
    rows = {tag: r for (d, tag), r in every.items() if d == day}
    assert set(rows) == set(top)
    for tag in top:
        assert rows[tag].actual == daily.get((day, tag), 0)
        assert rows[tag].baseline == pytest.approx(totals[tag] / (day - first).days)


def test_reconciliation_and_engagement_add_up(spark, sf0001):
    for r in catalog.batch_stream_reconciliation(spark, sf0001).collect():
        assert r.redelivered == r.stream_mentions - r.latest_mentions >= 0 and r.gap == r.stream_mentions - r.store_mentions
    rows = spark.createDataFrame([(1, 0, '{"tags":"A, a ,b","public_reactions_count":3,"comments_count":"x"}'),
                                  (2, 0, '{"tags":"a","public_reactions_count":6}'), (3, 0, '{"tags":["b"]}')], STORE)
    from tagweave.operators import popularity as P
    got = {r.tag: tuple(r)[1:] for r in P.tag_engagement(rows).collect()}
    assert got == {"a": (2, 9, 0, 4.5), "b": (2, 3, 0, 3.0)}


def test_compaction_keeps_the_newest_committed_document(spark, sf001):
    import duckdb
    expected = duckdb.sql(f"""
        WITH c AS (SELECT version, unnest(buckets) AS bucket FROM '{sf001}/store_commits.parquet'),
        v AS (SELECT DISTINCT v.id, v.version, v.last_seq, v.payload FROM '{sf001}/store_versions.parquet' v JOIN c USING (version, bucket))
        SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC) = 1""").fetchall()
    assert sorted(tuple(r) for r in catalog.store_compaction(spark, sf001).collect()) == sorted(expected)


def test_numbers_keep_their_text_and_value(spark):
    from tagweave.operators import messages as M
    from tagweave.operators import popularity as P
    from tagweave.operators import store as ST
    texts = ['{"id":1,"tags":1.0}', '{"id":2,"tags":[1.0,2,"x"]}', '{"id":3,"tags":12}', '{"id":4,"tags":1.5}']
    store = spark.createDataFrame([(i, 0, t) for i, t in enumerate(texts)], STORE)
    assert [r.tags for r in P.stored_tags(store).orderBy("id").collect()] == [["1.0"], ["1.0", "2", "x"], ["12"], ["1.5"]]
    log = (spark.createDataFrame([(1, '{"id":9,"a":1,"b":1}'), (2, '{"id":9,"a":1e0,"b":2}')], "seq bigint, value string")
           .selectExpr("seq", "timestamp'2026-03-01 00:00:00Z' arrived_at", "value"))
    assert [r.field for r in ST.article_change_log(store.limit(0), log).where("seq = 2").collect()] == ["b"]
    assert M.message_tags(spark.createDataFrame([(1, texts[0])], "seq bigint, value string")).first().tags == ["1.0"]
