"""Helpers that compare Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

import duckdb

TABLES = ["article_messages", "feed_pages", "stored_articles", "article_details",
          "tag_count_messages", "tag_snapshots"]


def duckdb_rows(base_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normalise(value):
    """A hashable, engine-neutral form of a result value."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return ("ts", int(value.timestamp() * 1_000_000))
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, dict):
        return tuple((k, normalise(v)) for k, v in value.items())
    if hasattr(value, "asDict"):
        return tuple((k, normalise(v)) for k, v in value.asDict().items())
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def spark_multiset(df, columns):
    return Counter(tuple(normalise(r[c]) for c in columns) for r in df.collect())


def duckdb_multiset(base_dir, sql, columns):
    cols, rows = duckdb_rows(base_dir, sql)
    index = [cols.index(c) for c in columns]
    return Counter(tuple(normalise(row[i]) for i in index) for row in rows)


def differences(left: Counter, right: Counter, limit: int = 5):
    only_left = list((left - right).elements())[:limit]
    only_right = list((right - left).elements())[:limit]
    return only_left, only_right


@contextmanager
def shuffled_files(spark) -> Iterator[dict[str, int]]:
    """Sizes of the shuffle and spill files that Spark writes inside the block, filled in at its end.

    No table is broadcast meanwhile, as if all were too large for it.
    """
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()

    def files():
        return {os.path.join(top, name): os.path.getsize(os.path.join(top, name))
                for folder in folders for top, _, names in os.walk(folder) for name in names}

    before, written, limit = files(), {}, spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        yield written
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    written.update({path: size for path, size in files().items() if path not in before})
