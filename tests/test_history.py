"""Article history, as-of board counts, tag reach, tag sets and mention changes against plain recomputation."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tagweave.operators import approx as AX
from tagweave.operators import board as B
from tagweave.operators import graph as G
from tagweave.operators import history as H
from tagweave.operators import messages as M
from tagweave.operators import popularity as P
from tagweave.operators import store as ST
from tagweave.operators import tagsets as TS
from tagweave.plans import jobs
from tagweave.sources import tables
from tests.compare import shuffled_files
from tests.test_bruteforce_store_board import _int_id, _strict_object


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def replayed_states(store, messages):
    """{(id, valid_from): document} of every state, message by message."""
    now, states = {}, {}
    for r in store:
        now[r.id] = (r.last_seq, _strict_object(r.payload) or {})
        states[r.id, r.last_seq] = now[r.id][1]
    for seq, value in sorted((r.seq, r.value) for r in messages):
        doc = _strict_object(value)
        own = _int_id(doc)
        if own is None or (own in now and seq <= now[own][0]):
            continue
        old = now[own][1] if own in now else None
        new = {**(old or {}), **doc}
        if new != old:
            states[own, seq] = new
        now[own] = (seq, new)
    return states


def test_history_matches_replay(spark, base, scratch):
    store, messages = tables.stored_articles(spark, base), tables.article_messages(spark, base)
    expected = replayed_states(store.collect(), messages.collect())
    middle = messages.approxQuantile("seq", [0.5], 0.1)[0]
    jobs.run_article_history(spark, scratch, messages.where(f"seq <= {middle}"), store)
    history = jobs.run_article_history(spark, scratch, messages, store)  # the first half comes again
    rows = history.collect()
    assert len(rows) == len(expected)
    assert {(r.id, r.valid_from): json.loads(r.payload) for r in rows} == expected
    starts = defaultdict(list)
    for article, begin in sorted(expected):
        starts[article].append(begin)
    ends = {(article, a): b for article, own in starts.items() for a, b in zip(own, [*own[1:], None], strict=True)}
    assert {(r.id, r.valid_from): r.valid_to for r in rows} == ends
    merged = {r.id: _strict_object(r.payload) or {} for r in ST.article_store_merge(store, messages).collect()}
    assert {r.id: json.loads(r.payload) for r in rows if r.valid_to is None} == merged
    at_middle = {r.id: json.loads(r.payload) for r in H.as_of(history, int(middle)).collect()}
    assert at_middle == {a: expected[a, max(s for s in own if s <= middle)] for a, own in starts.items() if own[0] <= middle}


def test_states_do_not_depend_on_blocks(spark, base):
    store, messages = tables.stored_articles(spark, base), tables.article_messages(spark, base)
    whole, cut = ({(r.id, r.valid_from): json.loads(r.payload) for r in H.new_states(store, messages, size).collect()}
                  for size in (10 ** 9, 500))
    assert whole == cut and whole


def test_states_of_deliveries_far_apart_shuffle_each_delivery_once(spark):
    # Made-up articles: ten deliveries each, as far apart as in a very long log; one field changes every time.
    rows = [(at * 250_000 + article, dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc),
             json.dumps({"id": article, "n": at, **{f"field{i}": f"{article * 7919 * i:040x}" for i in range(15)}}))
            for article in range(300) for at in range(10)]
    messages = spark.createDataFrame(rows, tables.ARTICLE_MESSAGES)
    with shuffled_files(spark) as written:
        states = H.new_states(spark.createDataFrame([], tables.STORED_ARTICLES), messages).collect()
    assert {(r.id, r.valid_from): json.loads(r.payload) for r in states} == {(json.loads(v)["id"], seq): json.loads(v) for seq, _, v in rows}
    assert 0 < sum(written.values()) < sum(len(value) for _, _, value in rows)


def test_mention_changes(spark, base):
    store, messages = tables.stored_articles(spark, base), tables.article_messages(spark, base)
    before, after = ({r.id: Counter(r.tags) for r in P.stored_tags(side).collect()}
                     for side in (store, ST.article_store_merge(store, messages)))
    gained, lost = Counter(), Counter()
    for article, tags in after.items():
        gained += tags - before.get(article, Counter())
        lost += before.get(article, Counter()) - tags
    found = {r.tag: (r.gained, r.lost) for r in H.tag_mention_changes(store, messages).collect()}
    assert found == {tag: (gained[tag], lost[tag]) for tag in gained.keys() | lost.keys()}
    assert H.tag_mention_changes(store, messages.limit(0)).isEmpty()


@pytest.mark.parametrize("block_hours", [0.1, 24.0])
def test_board_count_at_arrival(spark, base, block_hours):
    messages, counts = tables.article_messages(spark, base), tables.tag_count_messages(spark, base)
    board = defaultdict(list)
    for r in B.usable_tag_counts(counts).collect():
        board[r.tag].append((r.arrived_at, r.seq, r["count"]))
    expected = {}
    for r in M.with_message_tags(messages, distinct=True).select("seq", "arrived_at", "tags").collect():
        for tag in r.tags:
            shown = max(((seq, n) for at, seq, n in board[tag] if at < r.arrived_at), default=(None, None))
            expected[r.seq, tag] = shown[::-1]
    rows = B.board_count_at_arrival(messages, counts, block_hours).collect()
    assert len(rows) == len(expected)
    assert {(r.seq, r.tag): (r.board_count, r.board_seq) for r in rows} == expected


def test_board_change_at_the_same_instant_is_not_earlier(spark):
    at = dt.datetime(2026, 3, 1, 12)
    messages = spark.createDataFrame([(1, at, '{"tags": "a"}'), (2, at + dt.timedelta(microseconds=1), '{"tags": "a"}')], tables.ARTICLE_MESSAGES)
    counts = spark.createDataFrame([(7, at, None, '{"tag": "a", "count": 3}')], tables.TAG_COUNT_MESSAGES)
    assert {tuple(r) for r in B.board_count_at_arrival(messages, counts).collect()} == {(1, "a", None, None), (2, "a", 3, 7)}


def test_weekly_reach_is_close(spark, base):
    messages = tables.article_messages(spark, base)
    rows = M.with_article_id(messages).select("seq", "arrived_at", "id").join(M.message_tags(messages), "seq").collect()
    days, daily = {r.arrived_at.date() for r in rows}, defaultdict(set)
    for r in rows:
        for tag in r.tags if r.id is not None else []:
            daily[r.arrived_at.date(), tag].add(r.id)
    exact = defaultdict(set)
    for (day, tag), ids in daily.items():
        for later in range(7):
            if day + dt.timedelta(days=later) in days:
                exact[day + dt.timedelta(days=later), tag] |= ids
    found = {(r.day, r.tag): r.approx_articles for r in AX.reach_upto(AX.daily_reach(messages)).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[key] - len(ids)) <= max(2, 0.05 * len(ids)) for key, ids in exact.items())


def test_reach_of_many_articles(spark):
    """Made-up messages: 60,000 articles a day, half of them the same on the next day."""
    messages = spark.range(180_000).selectExpr(
        "id AS seq", "timestamp_seconds(1772323200 + 86400 * (id div 60000)) AS arrived_at",
        "concat('{\"id\": ', id % 60000 + 30000 * (id div 60000), ', \"tags\": \"a\"}') AS value")
    found = [r.approx_articles for r in AX.reach_upto(AX.daily_reach(messages)).orderBy("day").collect()]
    assert all(abs(n - exact) <= 0.05 * exact for n, exact in zip(found, (60_000, 90_000, 120_000), strict=True))


def test_frequent_tag_sets(spark, base):
    documents = [r.tags for r in G.document_tag_sets(tables.stored_articles(spark, base)).collect()]
    counts = Counter(tags for own in documents for size in range(3, len(own) + 1) for tags in combinations(own, size))
    found = {tuple(r.tags): (r.size, r.articles) for r in TS.frequent_tag_sets(tables.stored_articles(spark, base)).collect()}
    assert found == {tags: (len(tags), n) for tags, n in counts.items() if n >= 2}


def test_large_tag_sets(spark):
    """Made-up documents that share up to five tags, in different order and case."""
    tags = ["a,b,c,d,e", "E, d,c,B,a,a", "a,b,c,x", "a,b,c,x", "b,c,d", "x,y", "", "q,r,s"]
    store = spark.createDataFrame([(i, 0, None, json.dumps({"tags": t})) for i, t in enumerate(tags)], tables.STORED_ARTICLES)
    sets = [set(t.lower().replace(" ", "").split(",")) - {""} for t in tags]
    counts = Counter(own for s in sets for size in range(3, 6) for own in combinations(sorted(s), size))
    for least in (2, 3):
        found = {tuple(r.tags): r.articles for r in TS.frequent_tag_sets(store, least).collect()}
        assert found == {own: n for own, n in counts.items() if n >= least}
    assert TS.frequent_tag_sets(store.limit(0)).isEmpty()
