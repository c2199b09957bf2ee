"""Article-topic aggregations checked against plain-Python recomputation.

The inputs are the real tables; tag extraction is taken from
``message_tags`` (checked on its own cases elsewhere) and everything after it
is recomputed row by row in Python.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter, defaultdict
from random import Random

import pytest

from tagweave.operators import approx as AX
from tagweave.operators import messages as M
from tagweave.operators import trending as TR
from tagweave.sources import tables

UTC = dt.timezone.utc


def _utc(ts):
    return ts if ts.tzinfo else ts.replace(tzinfo=UTC)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def topic(request, spark):
    import os
    base = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    msgs = tables.article_messages(spark, base)
    rows = M.with_message_tags(msgs).select("seq", "arrived_at", "value", "valid", "tags").collect()
    return msgs, [(r.seq, _utc(r.arrived_at), r.value, r.valid, list(r.tags)) for r in rows]


def _floor(ts, seconds):
    us = int(ts.timestamp() * 1_000_000)
    width = int(seconds * 1_000_000)
    return dt.datetime.fromtimestamp((us - us % width) / 1_000_000, UTC)


def _top(counts, k):
    return sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:k]


def test_batch_top_tags(spark, topic):
    msgs, rows = topic
    per_batch = defaultdict(Counter)
    for _, ts, _, _, tags in rows:
        for t in tags:
            per_batch[_floor(ts, 5)][t] += 1
    expected = {(b, i + 1): (t, c) for b, cnt in per_batch.items() for i, (t, c) in enumerate(_top(cnt, 10))}
    got = {(_utc(r.batch_start), r.rank): (r.tag, r["count"]) for r in TR.batch_top_tags(msgs).collect()}
    assert got == expected


def test_batch_summary(spark, topic):
    msgs, rows = topic
    art, rej, tags = Counter(), Counter(), defaultdict(list)
    for _, ts, _, valid, tg in rows:
        b = _floor(ts, 5)
        art[b] += 1
        rej[b] += 0 if valid else 1
        tags[b].extend(tg)
    expected = {b: (art[b], rej[b], len(set(tags[b])), len(tags[b])) for b in art}
    got = {_utc(r.batch_start): (r.articles, r.rejects, r.unique_tags, r.mentions)
           for r in TR.batch_summary(msgs).collect()}
    assert got == expected


def test_daily_top_and_first_seen(spark, topic):
    msgs, rows = topic
    per_day = defaultdict(Counter)
    first = {}
    for seq, ts, _, _, tags in rows:
        for t in tags:
            per_day[ts.date()][t] += 1
            f = first.setdefault(t, [ts, ts, seq, set(), 0])
            f[0], f[1], f[2] = min(f[0], ts), max(f[1], ts), min(f[2], seq)
            f[3].add(ts.date())
            f[4] += 1
    expected = {(d, i + 1): tc for d, cnt in per_day.items() for i, tc in enumerate(_top(cnt, 10))}
    got = {(r.day, r.rank): (r.tag, r["count"]) for r in TR.daily_top_tags(msgs).collect()}
    assert got == expected
    seen = {r.tag: (_utc(r.first_arrived_at), _utc(r.last_arrived_at), r.first_seq, r.days, r.mentions)
            for r in TR.tag_first_seen(msgs).collect()}
    assert seen == {t: (f[0], f[1], f[2], len(f[3]), f[4]) for t, f in first.items()}


def test_sliding_windows(spark, topic):
    msgs, rows = topic
    counts = defaultdict(Counter)
    for _, ts, _, _, tags in rows:
        slot = _floor(ts, 300)
        for i in range(12):
            w = slot - dt.timedelta(minutes=5 * i)
            for t in tags:
                counts[w][t] += 1
    expected = {(w, i + 1): tc for w, cnt in counts.items() if cnt for i, tc in enumerate(_top(cnt, 10))}
    got = {(_utc(r.window_start), r.rank): (r.tag, r["count"]) for r in TR.sliding_trending_tags(msgs).collect()}
    assert got == expected


FULL = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$")


def test_event_time_windows_with_watermark(spark, topic):
    msgs, rows = topic
    events = []
    for seq, _, value, valid, tags in sorted(rows):
        if not valid:
            continue
        pub = json.loads(value).get("published_at")
        if isinstance(pub, str) and FULL.match(pub):
            try:
                events.append((seq, dt.datetime.strptime(pub, "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=UTC), tags))
            except ValueError:
                pass
    counts, best = defaultdict(Counter), None
    for seq, et, tags in events:
        late = best is not None and et < best - dt.timedelta(hours=6)
        if not late:
            for t in tags:
                counts[_floor(et, 3600)][t] += 1
        best = et if best is None else max(best, et)
    expected = {}
    for w, cnt in counts.items():
        for i, (t, c) in enumerate(_top(cnt, len(cnt))):
            expected[(w, t)] = (c, i + 1)
    got = {(_utc(r.window_start), r.tag): (r["count"], r.rank) for r in TR.windowed_trending_tags(msgs).collect()}
    assert got == expected


def test_burst_detection(spark, topic):
    msgs, rows = topic
    daily = defaultdict(Counter)
    for _, ts, _, _, tags in rows:
        for t in tags:
            daily[t][ts.date()] += 1
    first_day = min(ts for _, ts, _, _, _ in rows).date()
    expected = {}
    for t, days in daily.items():
        for d, c in days.items():
            prior = [d - dt.timedelta(days=k) for k in range(1, 8) if d - dt.timedelta(days=k) >= first_day]
            if not prior:
                continue
            base = sum(days.get(p, 0) for p in prior) / len(prior)
            if c >= 20 and c > 3.0 * base:
                expected[(d, t)] = (c, base)
    got = {(r.day, r.tag): (r["count"], r.baseline) for r in TR.tag_burst_detection(msgs).collect()}
    assert got.keys() == expected.keys()
    for k, (c, b) in expected.items():
        assert got[k][0] == c and abs(got[k][1] - b) < 1e-9


def test_deduplicated_daily(spark, topic):
    msgs, rows = topic
    firsts = {}
    for seq, ts, value, valid, _ in rows:
        if not valid:
            continue
        doc = json.loads(value)
        rid = doc.get("id")
        if not isinstance(rid, int) or isinstance(rid, bool):
            continue
        key = (ts.date(), rid)
        if key not in firsts or seq < firsts[key][0]:
            firsts[key] = (seq,)
    distinct = {r.seq: r.tags for r in M.message_tags(msgs, distinct=True).collect()}
    counts = Counter()
    for (day, _), (seq,) in firsts.items():
        for t in distinct[seq]:
            counts[(day, t)] += 1
    got = {(r.day, r.tag): r.articles for r in TR.deduplicated_daily_tags(msgs).collect()}
    assert got == dict(counts)


def test_approximations_stay_in_bounds(spark, topic):
    msgs, rows = topic
    per_day, mentions = defaultdict(set), Counter()
    for _, ts, _, _, tags in rows:
        for t in tags:
            per_day[ts.date()].add(t)
            mentions[t] += 1
    for r in AX.approx_distinct_tags(msgs).collect():
        exact = len(per_day[r.day])
        assert abs(r.approx_tags - exact) <= max(2, 0.05 * exact)
    total = sum(mentions.values())
    heavy = {r.tag: r.approx_count for r in AX.approx_heavy_tags(msgs).collect()}
    for t, c in mentions.items():
        if c >= 0.01 * total:
            assert t in heavy
        if c < 0.005 * total:
            assert t not in heavy
    for t, c in heavy.items():
        assert abs(c - mentions[t]) <= 0.005 * total
    cumulative = {r.tag: r["count"] for r in TR.cumulative_tag_counts(msgs).collect()}
    assert cumulative == dict(mentions)


def test_order_of_a_partitioned_topic(spark):
    random = Random(3)
    start = dt.datetime(2026, 3, 1, tzinfo=UTC)
    rows = [(p, o, start + dt.timedelta(seconds=random.randrange(60)), random.choice(["a", "b", None]))
            for p in range(3) for o in range(20 * p + 1)]
    clock, timed = {}, []
    for p, o, stamp, _ in rows:
        clock[p] = max(stamp, clock.get(p, stamp))
        timed.append((clock[p], p, o))
    expected = {(p, o): i + 1 for i, (_, p, o) in enumerate(sorted(timed))}
    random.shuffle(rows)
    records = spark.createDataFrame(rows, "partition int, offset bigint, timestamp timestamp, value string")
    got = M.partitioned_topic_order(records).collect()
    assert {(r.partition, r.offset): r.position for r in got} == expected and len(got) == len(rows)
    assert {(r.partition, r.offset): r.value for r in got} == {(p, o): value for p, o, _, value in rows}
