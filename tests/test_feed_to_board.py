"""From landed feed pages to the board, replayed by hand, and compaction of a store that goes on growing."""

from __future__ import annotations

import datetime as dt
import json
import os

from tagweave.plans import jobs
from tagweave.sources import tables
from tagweave.streaming import upsert as SU

AT = dt.datetime(2026, 3, 1, 12)


def page(run, number, seconds, articles, status=200):
    body = articles if isinstance(articles, str) or articles is None else json.dumps(articles)
    return run, number, 30, AT + dt.timedelta(seconds=seconds), status, body


def test_feed_to_board(spark, scratch):
    """Made-up pages: one landed twice, one failed with a later page after it, one truncated, and an unreadable tag list."""
    first = [{"id": 1, "tags": "Python, spark"}, {"id": 2, "tag_list": ["python"]}, {"id": 3, "tag_list": "broken", "tags": "never"}]
    second = [{"id": 1, "tags": "python"}, {"id": 4, "tags": "kafka"}]
    pages = [page(1, 1, 0, first), page(1, 2, 3, second), page(1, 2, 3, second), page(1, 3, 4, None, 500), page(1, 4, 6, [{"id": 9, "tags": "late"}]),
             page(2, 1, 7, [{"id": 5, "tags": "spark"}, {"id": 6, "tags": ""}]), page(2, 2, 8, '[{"id": 7, "tags": "cut')]
    for _ in range(2):  # a rerun replaces everything
        board = jobs.run_feed_to_board(spark, spark.createDataFrame(pages, tables.FEED_PAGES), scratch)
        later = AT + dt.timedelta(seconds=5)
        assert {tuple(r) for r in board.collect()} == {("python", 3, AT, 1, 1), ("kafka", 1, AT, 1, 2), ("spark", 1, later, 2, 3)}
        assert jobs.read_article_topic(spark, scratch).count() == 7
        assert [(r.run_id, r.page) for r in jobs.read_rejected_pages(spark, scratch).collect()] == [(2, 2)]
        rejected = spark.read.parquet(os.path.join(scratch, "quarantine", "messages")).collect()
        assert [json.loads(r.value)["id"] for r in rejected] == [3]
        sent = spark.read.parquet(os.path.join(scratch, "topic", "tag_counts")).orderBy("batch_start", "rank").collect()
        assert [(r.key, json.loads(r.value)) for r in sent] == [
            (tag, {"tag": tag, "count": n}) for tag, n in (("python", 3), ("kafka", 1), ("spark", 1), ("spark", 1))]
        payload = spark.read.parquet(os.path.join(scratch, "board")).first()
        assert (payload.labels, payload["values"], payload.total_tags, payload.total_occurrences) == (["python", "kafka", "spark"], [3, 1, 1], 3, 5)


def test_compaction_keeps_what_is_committed_meanwhile(spark, scratch, monkeypatch):
    def documents(*rows):
        return spark.createDataFrame(rows, "id bigint, last_seq bigint, payload string")

    def shown():
        return {r.id: r.payload for r in SU.current_store(spark, scratch).collect()}

    SU._write_layer(documents((1, 1, "a"), (2, 1, "b")), scratch, 1)
    SU._write_layer(documents((2, 2, "b2"), (3, 2, "c")), scratch, 2)
    write_base = SU._write_base

    def interrupted(*_):
        raise RuntimeError("stopped")

    def delayed(folded, root, upto):
        SU._write_layer(documents((1, 3, "a3"), (4, 3, "d")), root, 3)
        write_base(folded, root, upto)

    monkeypatch.setattr(SU, "_write_base", interrupted)
    try:
        SU.compact(spark, scratch)
    except RuntimeError:
        pass
    assert shown() == {1: "a", 2: "b2", 3: "c"}
    monkeypatch.setattr(SU, "_write_base", delayed)
    SU.compact(spark, scratch)
    assert shown() == {1: "a3", 2: "b2", 3: "c", 4: "d"}
    monkeypatch.setattr(SU, "_write_base", write_base)
    for _ in range(2):
        assert {r.id: (r.version, r.payload) for r in SU.compact(spark, scratch).collect()} == {
            1: (3, "a3"), 2: (2, "b2"), 3: (2, "c"), 4: (3, "d")}
    assert shown() == {1: "a3", 2: "b2", 3: "c", 4: "d"}
