"""Snapshot runs: replace, keep on empty store, empty snapshot, dashboard."""

from __future__ import annotations

import datetime as dt
import json
import os

from tagweave.operators import snapshots as S
from tagweave.plans import jobs
from tagweave.sources import tables

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _store(spark, tag_values):
    rows = [(i, 0, T0, json.dumps({"id": i, "tags": t})) for i, t in enumerate(tag_values)]
    return spark.createDataFrame(rows, tables.STORED_ARTICLES)


def test_snapshot_runs(spark, scratch):
    target = os.path.join(scratch, "snapshots")
    run1 = jobs.run_popularity_job(spark, _store(spark, ["b, a", "c, b"]), target, as_of="2026-03-01 10:00:00")
    assert run1.snapshot_written and run1.report[0] == "Tag: b | Count: 2"
    latest = S.latest_snapshot(jobs.read_snapshots(spark, target)).first()
    assert [(e.tag, e["count"]) for e in latest.tag_counts] == [("b", 2), ("a", 1), ("c", 1)]
    assert latest.total_tags == 3

    jobs.run_popularity_job(spark, _store(spark, ["x"]), target, as_of="2026-03-02 10:00:00")
    table = jobs.read_snapshots(spark, target)
    assert table.count() == 1
    assert S.latest_snapshot(table).first().total_tags == 1

    empty = spark.createDataFrame([], tables.STORED_ARTICLES)
    assert not jobs.run_popularity_job(spark, empty, target, as_of="2026-03-03 10:00:00").snapshot_written
    assert S.latest_snapshot(jobs.read_snapshots(spark, target)).first().analysis_date == dt.datetime(2026, 3, 2, 10)

    jobs.run_popularity_job(spark, _store(spark, [""]), target, as_of="2026-03-04 10:00:00")
    last = S.latest_snapshot(jobs.read_snapshots(spark, target)).first()
    assert last.total_tags == 0 and last.tag_counts == []
    assert S.snapshot_dashboard(jobs.read_snapshots(spark, target)).count() == 0


def test_store_replace_keeps_other_types(spark):
    snaps = spark.createDataFrame(
        [(dt.datetime(2026, 1, 1), "tag_popularity", 1, [("a", 1)]),
         (dt.datetime(2026, 1, 2), "tag_trending", 1, [("b", 1)]),
         (dt.datetime(2026, 1, 3), None, 0, [])], tables.TAG_SNAPSHOTS)
    replaced = S.snapshot_store_replace(snaps, _store(spark, ["z, z"]), as_of="2026-03-01 00:00:00")
    types = sorted((r.analysis_type or "", r.total_tags) for r in replaced.collect())
    assert types == [("", 0), ("tag_popularity", 1), ("tag_trending", 1)]
    unchanged = S.snapshot_store_replace(snaps, spark.createDataFrame([], tables.STORED_ARTICLES))
    assert unchanged.count() == 3


def test_dashboard_and_rank_changes(spark):
    snaps = spark.createDataFrame(
        [(dt.datetime(2026, 1, 1, 8, 0, 5), "tag_popularity", 2, [("a", 5), ("b", 7)]),
         (dt.datetime(2026, 1, 2, 9, 30), "tag_popularity", 3, [("c", 1), ("a", 9), ("b", 1), ("c", 1)])],
        tables.TAG_SNAPSHOTS)
    dash = [(r.rank, r.tag, r["count"], r.updated) for r in S.snapshot_dashboard(snaps).orderBy("rank").collect()]
    assert dash[0] == (1, "a", 9, "2026-01-02 09:30:00 UTC")
    assert [d[1] for d in dash] == ["a", "b", "c", "c"]
    moves = {r.tag: (r.old_count, r.new_count, r.old_rank, r.new_rank, r.change)
             for r in S.snapshot_rank_changes(snaps).collect()}
    assert moves == {"a": (5, 9, 2, 1, 4), "b": (7, 1, 1, 3, -6), "c": (0, 2, None, 2, 2)}


def test_csv_round_trip_keeps_awkward_tags(spark, scratch):
    from tagweave.sources import csvfiles
    # Made-up tags covering every quoting case of the file format.
    tags = [" lead", "trail ", 'q"uote', "a,b", "line\nbreak", "0042", "2031", "Spark ", "plain", "tab\tin"]
    ranking = spark.createDataFrame([(t, 100 - i, i + 1) for i, t in enumerate(tags)],
                                    "tag STRING, count BIGINT, rank INT")
    path = os.path.join(scratch, "csv")
    csvfiles.write_tag_counts_csv(ranking, path)
    back = csvfiles.read_tag_counts_csv(spark, path)
    assert sorted((r.Tag, r.Count) for r in back.collect()) == sorted((t, 100 - i) for i, t in enumerate(tags))
    text = "".join(open(os.path.join(path, f)).read() for f in sorted(os.listdir(path)) if f.startswith("part-"))
    assert text.startswith("Tag,Count\n")
    assert '" lead",100' in text and '"q""uote",98' in text and "\n0042,95\n" in text
