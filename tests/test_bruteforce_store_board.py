"""Board history, store merges, feed ingest and graph scores against brute force."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from tagweave.operators import board as B
from tagweave.operators import graph as G
from tagweave.operators import ingest as I
from tagweave.operators import store as ST
from tagweave.sources import tables

UTC = dt.timezone.utc


def _utc(ts):
    return ts if ts.tzinfo else ts.replace(tzinfo=UTC)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _strict_object(text):
    """Python reading of 'one strict JSON object without repeated keys'."""
    if text is None:
        return None

    def pairs(items):
        keys = [k for k, _ in items]
        if len(keys) != len(set(keys)):
            raise ValueError("repeated key")
        return dict(items)

    try:
        value = json.loads(text, object_pairs_hook=pairs)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _int_id(doc):
    rid = None if doc is None else doc.get("id")
    return rid if isinstance(rid, int) and not isinstance(rid, bool) else None


def test_board_refresh_matches_fold(spark, base):
    msgs = tables.tag_count_messages(spark, base)
    decoded = [(r.seq, _utc(r.arrived_at), r.usable, r.tag, r["count"])
               for r in B.decode_tag_counts(msgs).collect()]
    width = 2_000_000

    def t_of(ts):
        us = int(ts.timestamp() * 1_000_000)
        return us - us % width + width

    times = sorted({t_of(ts) for _, ts, _, _, _ in decoded})
    usable = sorted((t_of(ts), seq, tag, c) for seq, ts, ok, tag, c in decoded if ok)
    expected, state, i = {}, {}, 0
    for t in times:
        while i < len(usable) and usable[i][0] <= t:
            _, seq, tag, c = usable[i]
            cur = state.get(tag)
            if cur is None:
                state[tag] = [seq, c, seq]
            else:
                if seq > cur[0]:
                    cur[0], cur[1] = seq, c
                cur[2] = min(cur[2], seq)
            i += 1
        top = sorted(state.items(), key=lambda kv: (-kv[1][1], kv[1][2]))[:10]
        expected[t] = (len(state), sum(v[1] for v in state.values()), [(k, v[1]) for k, v in top])
    got = {int(_utc(r.refresh_at).timestamp() * 1_000_000):
           (r.total_tags, r.total_occurrences, [(e.tag, e["count"]) for e in r.top_tags])
           for r in B.board_refresh(msgs, block_seconds=3600).collect()}
    assert got == expected
    small_blocks = {int(_utc(r.refresh_at).timestamp() * 1_000_000):
                    (r.total_tags, r.total_occurrences, [(e.tag, e["count"]) for e in r.top_tags])
                    for r in B.board_refresh(msgs, block_seconds=60).collect()}
    assert small_blocks == expected


def _apply(doc, fields):
    doc = dict(doc)
    doc.update(fields)
    return doc


def test_article_store_merge_matches_replay(spark, base):
    store = tables.stored_articles(spark, base)
    msgs = tables.article_messages(spark, base)
    docs = {}
    for r in store.collect():
        parsed = _strict_object(r.payload)
        docs[r.id] = [r.last_seq, parsed, r.payload, False]
    log = sorted((r.seq, r.value) for r in msgs.collect())
    for seq, value in log:
        doc = _strict_object(value)
        rid = _int_id(doc)
        if rid is None:
            continue
        cur = docs.get(rid)
        if cur is not None and seq <= cur[0]:
            continue
        if cur is None:
            docs[rid] = [seq, dict(doc), None, True]
        else:
            cur[1] = _apply(cur[1] or {}, doc)
            cur[0], cur[3] = seq, True
    got = {r.id: (r.last_seq, json.loads(r.payload)) for r in ST.article_store_merge(store, msgs).collect()}
    expected = {k: (v[0], v[1] if v[3] else json.loads(v[2])) for k, v in docs.items()}
    assert got.keys() == expected.keys()
    mismatched = [k for k in expected if got[k] != expected[k]]
    assert not mismatched, mismatched[:3]


def test_change_log_matches_replay(spark, base):
    store = tables.stored_articles(spark, base)
    msgs = tables.article_messages(spark, base)
    docs = {r.id: [r.last_seq, _strict_object(r.payload) or {}] for r in store.collect()}
    expected = set()
    for seq, value in sorted((r.seq, r.value) for r in msgs.collect()):
        doc = _strict_object(value)
        rid = _int_id(doc)
        if rid is None:
            continue
        cur = docs.setdefault(rid, [None, {}])
        if cur[0] is not None and seq <= cur[0]:
            continue
        for k, v in doc.items():
            if k not in cur[1] or cur[1][k] != v:
                old = json.dumps(cur[1][k]) if k in cur[1] else None
                expected.add((rid, seq, k, old is None, json.dumps(v, sort_keys=True)))
        cur[1] = _apply(cur[1], doc)
        cur[0] = seq
    got = {(r.id, r.seq, r.field, r.old_json is None, json.dumps(json.loads(r.new_json), sort_keys=True))
           for r in ST.article_change_log(store, msgs).collect()}
    assert got == expected


def test_latest_delivery_and_redelivery_stats(spark, base):
    msgs = tables.article_messages(spark, base)
    per_id = defaultdict(list)
    for r in msgs.collect():
        rid = _int_id(_strict_object(r.value))
        if rid is not None:
            per_id[rid].append((r.seq, _utc(r.arrived_at), r.value))
    latest = {r.id: (r.seq, r.value) for r in ST.latest_delivery_per_article(msgs).collect()}
    assert latest == {k: (max(v)[0], max(v)[2]) for k, v in per_id.items()}
    stats = {r.id: (r.deliveries, r.distinct_values, r.repeats) for r in ST.redelivery_stats(msgs).collect()}
    assert stats == {k: (len(v), len({x[2] for x in v}), len(v) - len({x[2] for x in v}))
                     for k, v in per_id.items()}


def _feed_replay(pages_rows, cap=5000):
    landings = {}
    for r in pages_rows:
        key = (r.run_id, r.page)
        if key not in landings or r.fetched_at > landings[key].fetched_at:
            landings[key] = r
    runs = defaultdict(dict)
    for (run, page), r in landings.items():
        runs[run][page] = r
    out = []
    for run, pages in runs.items():
        delivered, page = 0, 1
        while page in pages and delivered < cap:
            r = pages[page]
            items = None
            if r.status == 200 and r.body is not None:
                try:
                    items = json.loads(r.body)
                except ValueError:
                    items = None
            if not isinstance(items, list) or not items:
                break
            for pos, item in enumerate(items):
                if delivered >= cap:
                    break
                delivered += 1
                rid = item.get("id") if isinstance(item, dict) else None
                rid = rid if isinstance(rid, int) and not isinstance(rid, bool) else None
                out.append((run, page, pos, delivered, rid, item))
            page += 1
    return out


def test_ingest_feed_run_matches_replay(spark, base):
    pages = tables.feed_pages(spark, base)
    expected = _feed_replay(pages.collect())
    got = [(r.run_id, r.page, r.pos, r.delivery_no, r.id, json.loads(r.value))
           for r in I.ingest_feed_run(pages).collect()]
    key = lambda x: (x[0], x[3])
    assert sorted(got, key=key) == sorted(expected, key=key)
    small = _feed_replay(pages.collect(), cap=7)
    assert I.ingest_feed_run(pages, cap=7).count() == len(small)


def test_cooccurrence_graph(spark, base):
    store = tables.stored_articles(spark, base)
    pairs = Counter()
    for r in G.document_tag_sets(store).collect():
        tags = r.tags
        for i in range(len(tags)):
            for j in range(i + 1, len(tags)):
                pairs[(tags[i], tags[j])] += 1
    got = {(r.tag_a, r.tag_b): r.articles for r in G.tag_cooccurrence(store).collect()}
    assert got == dict(pairs)

    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for (a, b), n in pairs.items():
        if n >= 3:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    expected = {t: (min(m), len(m)) for m in members.values() for t in m}
    got_clusters = {r.tag: (r.cluster, r.size) for r in G.tag_cooccurrence_clusters(store).collect()}
    assert got_clusters == expected


def test_pagerank_matches_power_iteration(spark, sf001):
    store = tables.stored_articles(spark, sf001)
    edges = [(r.tag_a, r.tag_b, r.articles) for r in G.tag_cooccurrence(store).collect()]
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    index = {t: i for i, t in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for a, b, n in edges:
        w[index[a], index[b]] = w[index[b], index[a]] = n
    transition = w / w.sum(axis=0, keepdims=True)
    score = np.full(len(nodes), 1.0 / len(nodes))
    for _ in range(2000):
        score = 0.15 / len(nodes) + 0.85 * transition @ score
    got = {r.tag: (r.score, r.rank) for r in G.tag_pagerank(store).collect()}
    assert abs(sum(s for s, _ in got.values()) - 1.0) < 1e-9
    for t, i in index.items():
        assert abs(got[t][0] - score[i]) < 1e-10
    ranked = sorted(got, key=lambda t: got[t][1])
    assert [got[t][1] for t in ranked] == list(range(1, len(ranked) + 1))
    for a, b in zip(ranked, ranked[1:]):
        sa, sb = score[index[a]], score[index[b]]
        assert sa > sb or abs(sa - sb) < 1e-9


def test_feed_store_upsert_matches_replay(spark, base):
    pages = tables.feed_pages(spark, base)
    store = tables.stored_articles(spark, base)
    rows = pages.collect()
    run_start = {}
    for r in rows:
        run_start[r.run_id] = min(run_start.get(r.run_id, r.fetched_at), r.fetched_at)
    deliveries = sorted(_feed_replay(rows), key=lambda d: (run_start[d[0]], d[0], d[3]))
    docs = {r.id: [r.payload, False] for r in store.collect()}
    for _, _, _, _, rid, item in deliveries:
        if rid is None:
            continue
        cur = docs.get(rid)
        if cur is None:
            base_doc = {}
        elif cur[1]:
            base_doc = cur[0]
        else:
            base_doc = _strict_object(cur[0]) or {}
        docs[rid] = [_apply(base_doc, item), True]
    expected = {k: (v[0] if v[1] else json.loads(v[0]), v[1]) for k, v in docs.items()}
    ordered = I.delivery_order(pages, I.ingest_feed_run(pages))
    got = {r.id: (json.loads(r.payload), r.changed) for r in ST.feed_store_upsert(store, ordered).collect()}
    assert got == expected
