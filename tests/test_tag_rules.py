"""Tag extraction rules on hand-written documents and messages."""

from __future__ import annotations

import json

import pytest

from tagweave.operators import messages as M
from tagweave.operators import popularity as P
from tagweave.sources import tables

STORED_CASES = [
    (None, []),
    ("", []),
    ("spark", ["spark"]),
    ("spark, sql", ["spark", "sql"]),
    ("spark,sql", ["spark", "sql"]),
    ("Spark , sql", ["Spark ", "sql"]),
    (" spark", [" spark"]),
    ("a,,b,", ["a", "b"]),
    (" ", [" "]),
    (", ", []),
    ("ai, ai", ["ai", "ai"]),
    ("a,\tb", ["a", "b"]),
    (["a", "b", "", 3], ["a", "b", "3"]),
    (42, ["42"]),
    ("2031", ["2031"]),
]


def test_stored_tags_cases(spark):
    rows = [(i, 0, None, json.dumps({"id": i, "tags": t})) for i, (t, _) in enumerate(STORED_CASES)]
    rows.append((100, 0, None, '{"id": 100}'))
    rows.append((101, 0, None, "[1, 2]"))
    rows.append((102, 0, None, '{"id": 102, "tags": "x"'))
    store = spark.createDataFrame(rows, tables.STORED_ARTICLES)
    got = {r.id: r.tags for r in P.stored_tags(store).collect()}
    for i, (_, expected) in enumerate(STORED_CASES):
        assert got[i] == expected, (STORED_CASES[i], got[i])
    assert got[100] == [] and got[101] == [] and got[102] == []


# (value, valid, tags) by the stream rules.
MESSAGE_CASES = [
    ('{"id":1,"tag_list":["Spark"," SQL "]}', True, ["spark", "sql"]),
    ('{"id":2,"tags":"Spark , sql,,"}', True, ["spark", "sql"]),
    ('{"id":3,"tag_list":["spark","ai"],"tags":"spark, ai"}', True, ["spark", "ai", "spark", "ai"]),
    ('{"id":4}', True, []),
    ('{"id":5,"tag_list":[],"tags":""}', True, []),
    ('{"id":6,"tag_list":["ai"],"tags":null}', True, ["ai"]),
    ('{"id":7,"tag_list":null,"tags":"ai"}', False, []),
    ('{"id":8,"tag_list":"a, b","tags":"ai"}', False, []),
    ('{"id":9,"tag_list":["ai",7]}', False, []),
    ('{"id":10,"tag_list":["ai",null]}', False, []),
    ('{"id":11,"tags":["a","b"]}', True, ["a", "b"]),
    ('{"id":12,"tags":42}', True, ["42"]),
    ('{"id":13,"tag_list":["a,b","\\tGo\\n"," "]}', True, ["a,b", "go"]),
    ('{"id":14,"tags":"a\\"b"}', True, ['a"b']),
    ('{"id":15,', False, []),
    ("[1,2]", False, []),
    (None, False, []),
    ('{"id":18,"tags":"a","tags":"b"}', False, []),
    ("{'id':19,'tags':'a'}", False, []),
    ("", False, []),
    ("null", False, []),
    ('{"id":22} trailing', False, []),
    ('  {"id":23,"tags":"ΣΑΣ"}\n', True, ["σας"]),
]


@pytest.fixture()
def message_frame(spark):
    rows = [(i + 1, None, v) for i, (v, _, _) in enumerate(MESSAGE_CASES)]
    return spark.createDataFrame(rows, tables.ARTICLE_MESSAGES)


def test_message_tags_cases(message_frame):
    got = {r.seq: (r.valid, r.tags) for r in M.message_tags(message_frame).collect()}
    for i, (value, valid, tags) in enumerate(MESSAGE_CASES):
        assert got[i + 1] == (valid, tags), value


def test_message_batch_totals(message_frame):
    """19 original messages: 9 rejects, 9 unique tags; spark 4, ai 3, sql 2."""
    first = message_frame.where("seq <= 19")
    rows = M.message_tags(first).collect()
    assert sum(not r.valid for r in rows) == 9
    mentions = [t for r in rows for t in r.tags]
    assert len(set(mentions)) == 9
    assert mentions.count("spark") == 4 and mentions.count("ai") == 3 and mentions.count("sql") == 2


def test_distinct_variant_keeps_first_occurrence(message_frame):
    got = {r.seq: r.tags for r in M.message_tags(message_frame, distinct=True).collect()}
    assert got[3] == ["spark", "ai"]


def test_rejected_messages_keep_value(message_frame):
    rejected = {r.seq: r.value for r in M.rejected_messages(message_frame).collect()}
    expected = {i + 1 for i, (_, valid, _) in enumerate(MESSAGE_CASES) if not valid}
    assert set(rejected) == expected
    assert rejected[18] == MESSAGE_CASES[17][0]
