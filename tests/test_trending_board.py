"""Trending tags and the live board on hand-written batches."""

from __future__ import annotations

import datetime as dt
import json


from tagweave.operators import board as B
from tagweave.operators import trending as TR
from tagweave.sources import tables

T0 = dt.datetime(2026, 3, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


def _messages(spark, batches):
    rows, seq = [], 0
    for b, tags in enumerate(batches):
        for t in tags:
            seq += 1
            rows.append((seq, T0 + dt.timedelta(seconds=5 * b + 1), json.dumps({"id": seq, "tags": t})))
    return spark.createDataFrame(rows, tables.ARTICLE_MESSAGES)


def test_batch_top_tags_restart_each_batch(spark):
    msgs = _messages(spark, [list("aaazzc"), list("cca"), ["d"]])
    top = TR.batch_top_tags(msgs, k=2).orderBy("batch_start", "rank").collect()
    assert [(r.tag, r["count"]) for r in top] == [("a", 3), ("z", 2), ("c", 2), ("a", 1), ("d", 1)]


def _published(spark, pairs):
    rows = [(i, T0 + dt.timedelta(seconds=i), tag, json.dumps({"tag": tag, "count": c}))
            for i, (tag, c) in enumerate(pairs)]
    return spark.createDataFrame(rows, tables.TAG_COUNT_MESSAGES)


def test_board_overwrites_and_keeps_first_seen_order(spark):
    msgs = _published(spark, [("a", 3), ("z", 2), ("c", 2), ("a", 1), ("d", 1)])
    state = B.board_state(msgs)
    payload = B.board_payload(state, as_of="2026-03-01 00:00:00").first()
    assert payload.labels == ["a", "z", "c", "d"]
    assert payload.values == [1, 2, 2, 1]
    assert payload.total_tags == 4 and payload.total_occurrences == 6
    assert [e.tag for e in payload.top_tags] == ["z", "c", "a", "d"]


def test_empty_board(spark):
    empty = spark.createDataFrame([], tables.TAG_COUNT_MESSAGES)
    payload = B.board_payload(B.board_state(empty), as_of="2026-03-01 00:00:00").first()
    assert payload.labels == [] and payload.values == [] and payload.top_tags == []
    assert payload.total_tags == 0 and payload.total_occurrences == 0
    assert B.board_totals(B.board_state(empty)).first().asDict() == {"total_tags": 0, "total_occurrences": 0}


def test_unusable_tag_counts(spark):
    # Made-up topic messages, including broken ones, for the test.
    values = ['{"tag":"a","count":3}', '{"tag":"a"b","count":1}', '{"tag":"b","count":"2"}', None,
              '{"count":4}', '{"tag":"C","count":5}', '{"tag":"d","count":1.5}']
    rows = [(i, T0, None, v) for i, v in enumerate(values)]
    decoded = {r.seq: (r.usable, r.tag, r["count"]) for r in
               B.decode_tag_counts(spark.createDataFrame(rows, tables.TAG_COUNT_MESSAGES)).collect()}
    assert decoded == {0: (True, "a", 3), 1: (False, None, None), 2: (False, None, None),
                       3: (False, None, None), 4: (False, None, None), 5: (True, "C", 5),
                       6: (False, None, None)}


def test_report_lines_format(spark):
    top = spark.createDataFrame([(1, "spark", 12)], "rank INT, tag STRING, count BIGINT")
    batch = spark.createDataFrame([(T0, 1, "ai", 3), (T0, 2, "x" * 25, 1)],
                                  "batch_start TIMESTAMP, rank INT, tag STRING, count BIGINT")
    lines = {(r.source, r.rank): r.line for r in TR.report_lines(top, batch).collect()}
    assert lines[("popularity", 1)] == "Tag: spark | Count: 12"
    assert lines[("trending", 1)] == "ai" + " " * 18 + " | 3"
    assert lines[("trending", 2)] == "x" * 25 + " | 1"


def test_trending_messages_escape_any_tag(spark):
    tricky = 'q"uote\\back\tslash'
    msgs = spark.createDataFrame([(1, T0, json.dumps({"id": 1, "tag_list": [tricky]}))], tables.ARTICLE_MESSAGES)
    row = TR.trending_tag_messages(msgs).first()
    assert json.loads(row.value) == {"tag": tricky.lower().strip(), "count": 1}
    assert row.key == tricky.lower().strip()
