"""Streaming jobs give the batch answer regardless of batching and restarts."""

from __future__ import annotations

import json
import os
import time

import pyarrow.parquet as pq
import pytest

from tagweave.operators import board as B
from tagweave.operators import messages as M
from tagweave.operators import store as ST
from tagweave.operators import trending as TR
from tagweave.sources import tables
from tagweave.streaming import board as SB
from tagweave.streaming import common
from tagweave.streaming import counts as SC
from tagweave.streaming import trending as STR
from tagweave.streaming import upsert as SU

PARTS = 5


def _split(source: str, folder: str, parts: int = PARTS) -> list[str]:
    """Write ``source`` as ``parts`` files in seq order, each file newer than the last."""
    table = pq.read_table(source).sort_by("seq")
    size = -(-table.num_rows // parts)
    staged = os.path.join(folder, "staged")
    os.makedirs(staged, exist_ok=True)
    files = []
    for i in range(parts):
        path = os.path.join(staged, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        stamp = time.time() - 1000 + i
        os.utime(path, (stamp, stamp))
        files.append(path)
    return files


def _release(files, topic: str, upto: int) -> None:
    os.makedirs(topic, exist_ok=True)
    for path in files[:upto]:
        target = os.path.join(topic, os.path.basename(path))
        if not os.path.exists(target):
            os.link(path, target)


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_board_stream_survives_restart(spark, sf001, scratch):
    files = _split(tables.table_path(sf001, "tag_count_messages"), scratch)
    topic, out, ck = (os.path.join(scratch, x) for x in ("topic", "out", "ck"))
    for upto in (2, PARTS):
        _release(files, topic, upto)
        common.await_completion(SB.start_live_board(spark, topic, out, ck, available_now=True,
                                                    max_files_per_trigger=1))
    cols = ["tag", "count", "first_seen", "last_seq"]
    expected = B.board_state(tables.tag_count_messages(spark, sf001))
    assert _rows(SB.latest_board(spark, out), cols) == _rows(expected, cols)


def test_cumulative_counts_stream(spark, sf001, scratch):
    files = _split(tables.table_path(sf001, "article_messages"), scratch)
    topic, out, ck = (os.path.join(scratch, x) for x in ("topic", "out", "ck"))
    for upto in (3, PARTS):
        _release(files, topic, upto)
        common.await_completion(SC.start_cumulative_counts(spark, topic, out, ck, available_now=True,
                                                           max_files_per_trigger=2))
    cols = ["tag", "count", "first_seq"]
    expected = TR.cumulative_tag_counts(tables.article_messages(spark, sf001))
    assert _rows(SC.latest_counts(spark, out), cols) == _rows(expected, cols)


def test_trending_stream_equals_replay(spark, sf001, scratch):
    files = _split(tables.table_path(sf001, "article_messages"), scratch)
    topic, out, ck = (os.path.join(scratch, x) for x in ("topic", "out", "ck"))
    sent = set()
    for upto in (2, 4, PARTS):  # each stop publishes what is open, and the next start goes on
        _release(files, topic, upto)
        STR.run_to_completion(spark, topic, out, ck, max_files_per_trigger=1)
        assert sent <= {r.batch_start for r in STR.published(spark, out).select("batch_start").collect()}
        sent = {r.batch_start for r in STR.published(spark, out).select("batch_start").collect()}
    messages = tables.article_messages(spark, sf001)
    cols = ["batch_start", "rank", "tag", "count"]
    assert _rows(STR.results(spark, out), cols) == _rows(TR.batch_top_tags(messages), cols)
    published = STR.published(spark, out)
    assert published.groupBy("batch_start", "rank").count().where("count > 1").isEmpty()
    assert sent == {r.batch_start for r in TR.batch_top_tags(messages).select("batch_start").collect()}
    for row in published.limit(20).collect():
        assert json.loads(row.value)["tag"] == row.key
    summary_cols = ["batch_start", "articles", "rejects", "unique_tags", "mentions"]
    assert _rows(STR.summary(spark, out), summary_cols) == _rows(TR.batch_summary(messages), summary_cols)
    quarantined = spark.read.parquet(os.path.join(out, "quarantine"))
    assert _rows(quarantined, ["seq"]) == _rows(M.rejected_messages(messages), ["seq"])


@pytest.mark.parametrize("per_trigger", [1, 3])
def test_store_upsert_stream(spark, sf001, scratch, per_trigger):
    files = _split(tables.table_path(sf001, "article_messages"), scratch)
    topic, root, ck = (os.path.join(scratch, x) for x in ("topic", "store", "ck"))
    store = tables.stored_articles(spark, sf001)
    for upto in (2, PARTS):
        _release(files, topic, upto)
        common.await_completion(SU.start_store_upsert(spark, topic, root, ck, store, available_now=True,
                                                      max_files_per_trigger=per_trigger))
    got = {r.id: (r.last_seq, json.loads(r.payload)) for r in SU.current_store(spark, root).collect()}
    expected = {r.id: (r.last_seq, json.loads(r.payload)) for r in
                ST.article_store_merge(store, tables.article_messages(spark, sf001)).collect()}
    assert got == expected
    SU.compact(spark, root)
    assert {r.id: (r.last_seq, json.loads(r.payload)) for r in SU.current_store(spark, root).collect()} == expected


def test_late_messages_and_an_empty_store(spark, scratch):
    """Arrivals at 10, 20, 21, 12 and 22 h in micro-batches of their own (made-up articles)."""
    from tagweave.operators import popularity as P
    from tagweave.streaming import popularity as SP
    topic, out, ck = (os.path.join(scratch, x) for x in ("topic", "out", "ck"))
    for seq, hour in enumerate((10, 20, 21, 12, 22)):
        value = json.dumps({"id": seq % 2, "tags": f"at{hour}, shared"})
        (spark.createDataFrame([(seq, value)], "seq bigint, value string")
         .selectExpr("seq", f"timestamp'2026-03-01 {hour}:00:00Z' arrived_at", "value").coalesce(1).write.mode("append").parquet(topic))
        STR.run_to_completion(spark, topic, out, ck)
    messages = spark.read.schema(tables.ARTICLE_MESSAGES).parquet(topic)
    cols = ["batch_start", "rank", "tag", "count"]
    assert _rows(STR.results(spark, out), cols) == _rows(TR.batch_top_tags(messages), cols)
    assert STR.published(spark, out).count() == 10
    nothing = spark.createDataFrame([], tables.STORED_ARTICLES)
    live = os.path.join(scratch, "live")
    common.await_completion(SP.start_live_popularity(spark, topic, live, ck + "-live", nothing, True, 1))
    recount = P.tag_popularity(ST.article_store_merge(nothing, messages))
    assert _rows(SP.live_popularity(spark, live).where("count > 0"), ["tag", "count"]) == _rows(recount, ["tag", "count"])


def test_kafka_messages_have_one_order(spark):
    rows = [(p, o, f"{p}-{o}") for p in range(3) for o in range(4)]
    records = (spark.createDataFrame(rows, "partition int, offset bigint, value string")
               .selectExpr("*", "null key", "timestamp'2026-03-01 00:00:00Z' timestamp"))
    seq = {r.value: r.seq for r in common.numbered(records).collect()}
    assert len(set(seq.values())) == 12 and all(seq[f"{p}-{o}"] < seq[f"{p}-{o + 1}"] for p in range(3) for o in range(3))


def test_sliding_and_daily_streams_equal_replay(spark, sf001, scratch):
    from tagweave.streaming import windows as SW
    files = _split(tables.table_path(sf001, "article_messages"), scratch)
    topic = os.path.join(scratch, "topic")
    _release(files, topic, PARTS)
    messages = tables.article_messages(spark, sf001)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    common.await_completion(SW.start_sliding_top_tags(spark, topic, out, ck, available_now=True, max_files_per_trigger=1))
    sliding = SW.sliding_top_tags(spark, out)
    cols = ["window_start", "rank", "tag", "count"]
    assert _rows(sliding, cols) == _rows(TR.sliding_trending_tags(messages), cols)
    common.await_completion(SW.start_daily_articles(spark, topic, out, ck + "-daily", available_now=True, max_files_per_trigger=2))
    daily = SW.daily_article_tags(spark, out)
    cols = ["day", "tag", "articles"]
    assert _rows(daily, cols) == _rows(TR.deduplicated_daily_tags(messages), cols)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_event_windows_close_once(spark, sf001, scratch, folder):
    from tagweave.streaming import event_windows as SE
    base = os.path.join(os.path.dirname(sf001), folder)
    files = _split(tables.table_path(base, "article_messages"), scratch)
    topic, out, ck = (os.path.join(scratch, x) for x in ("topic", "out", "ck"))
    closed = set()
    for upto in (1, 3, PARTS):
        _release(files, topic, upto)
        common.await_completion(SE.start_event_windows(spark, topic, out, ck, available_now=True, max_files_per_trigger=1))
        now = set(_rows(SE.emitted_windows(spark, out), ["window_start", "tag", "count", "closed_by"]))
        assert closed <= now
        closed = now
    messages = tables.article_messages(spark, base)
    result = SE.emitted_windows(spark, out, at_end=True)
    assert SE.differences(result, TR.windowed_trending_tags(messages)).isEmpty()
    cols = ["seq", "arrived_at", "event_time", "watermark", "value"]
    assert _rows(SE.late_messages(spark, out), cols) == _rows(TR.late_messages(messages), cols)
    times = [(r.seq, r.us) for r in TR.dated_messages(messages).selectExpr("seq", "unix_micros(event_time) us").collect()]
    ends = {r.start: r.closed_by for r in result.selectExpr("unix_micros(window_start) start", "closed_by").distinct().collect()}
    hour = 3_600_000_000
    assert ends == {start: min((seq for seq, us in times if us >= start + 7 * hour), default=None) for start in ends}
    assert len(closed) > 0
