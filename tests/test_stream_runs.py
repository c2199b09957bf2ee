"""Runs of activity and unconfirmed publications against a replay in plain Python, over many micro-batches and a restart."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tagweave.operators import messages as M
from tagweave.sources import tables as tb
from tagweave.streaming import common
from tagweave.streaming import confirmations as SF
from tagweave.streaming import runs as SR

HOUR = dt.timedelta(hours=1)
START = dt.datetime(2026, 3, 1)


def write_files(spark, rows, schema, folder, files):
    """Deal rows into files read one after the other."""
    os.makedirs(folder, exist_ok=True)
    size = -(-len(rows) // files)
    for i in range(files):
        name = os.path.join(folder, f"{len(os.listdir(folder)):04d}.parquet")
        pq.write_table(spark.createDataFrame(rows[i * size:(i + 1) * size], schema).toArrow(), name)
        when = 1_700_000_000 + len(os.listdir(folder)) * 10
        os.utime(name, (when, when))


def kept_in_time(rows):
    """(seq, time, ...) without those more than two hours behind the greatest earlier time, and the greatest time."""
    greatest, kept = dt.datetime.min, []
    for row in sorted(rows):
        if greatest == dt.datetime.min or row[1] >= greatest - 2 * HOUR:
            kept.append(row)
        greatest = max(greatest, row[1])
    return kept, greatest


def expected_runs(events, gap):
    """{key: [[event, ...], ...]} with events (time, ...) of a run at most ``gap`` apart."""
    runs = defaultdict(list)
    for key, *event in sorted(events, key=lambda e: (e[0], e[1])):
        own = runs[key]
        if own and event[0] - own[-1][-1][0] <= gap:
            own[-1].append(event)
        else:
            own.append([event])
    return runs


def made_up_messages(seed, n=400):
    """Messages of a few days with pauses, late ones, exact gaps, repeats and broken values."""
    pick, now, rows = random.Random(seed), START, []
    for seq in range(n):
        now += pick.choice([dt.timedelta(0), dt.timedelta(minutes=7), HOUR, HOUR, dt.timedelta(hours=3), dt.timedelta(seconds=3601)])
        at = now - pick.choice([dt.timedelta(0)] * 5 + [HOUR, 2 * HOUR, 3 * HOUR])
        tags = ",".join(pick.sample("abcdefgh", 2)) if pick.random() < 0.3 else pick.choice("aaab")
        value = f'{{"id": {pick.choice([1, 1, 1, 2, 3, 4, 5])}, "title": "{pick.choice("xy")}", "tags": "{tags}"}}'
        rows.append((seq, at, pick.choice([value] * 12 + [None, "", "[1]", '{"tags": "a"}'])))
    return rows


def stream(spark, start, rows, scratch, files=3):
    """Run over the first half of the rows, stop, and go on with the rest."""
    topic, half = os.path.join(scratch, "topic"), len(rows) // 2
    for part in (rows[:half], rows[half:]):
        write_files(spark, part, tb.ARTICLE_MESSAGES, topic, files)
        common.await_completion(start(spark, topic, os.path.join(scratch, "out"), os.path.join(scratch, "checkpoint"),
                                      available_now=True, max_files_per_trigger=1))
    return os.path.join(scratch, "out")


def test_silent_tags(spark, scratch):
    rows = made_up_messages(1)
    out = stream(spark, SR.start_silent_tags, rows, scratch)
    kept, greatest = kept_in_time(rows)
    tags = {r.seq: r.tags for r in M.message_tags(spark.createDataFrame(rows, tb.ARTICLE_MESSAGES)).collect()}
    expected, day = set(), 24 * HOUR
    for tag, runs in expected_runs([(tag, at) for seq, at, _ in kept for tag in tags[seq]], day).items():
        total = 0
        for run in runs:
            total += len(run)
            if greatest - run[-1][0] > day:
                expected.add((tag, run[-1][0], run[-1][0] + day, total))
    found = [tuple(r) for r in SR.silent_tags(spark, out, at_end=True).collect()]
    assert len(found) == len(set(found)) and set(found) == expected and expected
    assert {r.seq for r in SR.late_messages(spark, out).collect()} == {r[0] for r in rows} - {r[0] for r in kept}
    assert len(os.listdir(os.path.join(out, "open"))) <= 4  # two for each of the two runs


def test_redelivery_bursts(spark, scratch):
    rows = made_up_messages(2)
    out = stream(spark, SR.start_redelivery_bursts, rows, scratch)
    kept, _ = kept_in_time(rows)
    ids = {r.seq: r.id for r in M.with_article_id(spark.createDataFrame(rows, tb.ARTICLE_MESSAGES)).select("seq", "id").collect()}
    runs = expected_runs([(ids[seq], at, value) for seq, at, value in kept if ids[seq] is not None], HOUR)
    expected = {(key, run[0][0], run[-1][0], len(run), len({value for _, value in run})) for key, own in runs.items()
                for run in own if len(run) > 1}
    found = [tuple(r) for r in SR.redelivery_bursts(spark, out, at_end=True).collect()]
    assert len(found) == len(set(found)) and set(found) == expected and expected


@pytest.mark.parametrize("log_files,topic_files", [(1, 1), (4, 1), (1, 4)])
def test_unconfirmed_publications(spark, scratch, log_files, topic_files):
    pick, second = random.Random(4), dt.timedelta(seconds=1)
    log, topic = [], []
    for seq in range(300):
        begin = START + pick.randint(-5000, 5000) * 5 * second  # old intervals are published again
        log += [(seq, pick.choice([begin] * 9 + [None]), pick.choice([1, 2, None]))] * pick.choice([1, 1, 1, 2])
        if pick.random() < 0.9:
            topic.append((seq, begin + pick.choice([0, 5, 15, 15.000001, 60, -1]) * second, None, None))
    log, folders = [row for row in log if pick.random() < 0.97], [os.path.join(scratch, name) for name in ("log", "topic")]
    out, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "checkpoint")
    for part in (0, 1):
        write_files(spark, log[part * 150:150 + part * 400], tb.TAG_PUBLISH_LOG, folders[0], log_files)
        write_files(spark, topic[part * 100:100 + part * 400], tb.TAG_COUNT_MESSAGES, folders[1], topic_files)
        common.await_completion(SF.start_publication_check(spark, *folders, out, checkpoint, available_now=True, max_files_per_trigger=1))
    arrived = {seq: at for seq, at, *_ in topic}
    expected = {row for row in log if row[1] is not None
                and not (row[0] in arrived and 0 * second <= arrived[row[0]] - row[1] <= 15 * second)}
    found = [tuple(r) for r in SF.unconfirmed_publications(spark, out, ended=checkpoint).collect()]
    assert len(found) == len(set(found)) and set(found) == expected
    assert 0 < SF.unconfirmed_publications(spark, out).count() <= len(found)
