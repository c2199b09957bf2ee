"""Sharding: contiguous shards of nearly equal size in bytes.

Documents are put in order of id over range partitions.  Each partition's total
gives the number of bytes before it; a running sum inside the partition then
gives every document its place in the global sequence of bytes, which is cut at
equal targets.  Only sizes and ids are sorted.  Texts stay where they are and
find their shard by comparing their id with the first id of each shard.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagweave.session import checkpointed

ROW_BYTES = 8  # stored with each text
_KEY = ("_order", "text_crc32", "size")  # documents of one id and equal text and size share a shard


def _sized(documents: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit(""))
    return documents.withColumns({
        "_order": F.coalesce(F.col("doc_id"), F.lit(-(1 << 63)).cast("bigint")),
        "text_crc32": F.crc32(text.cast("binary")),
        "size": (F.octet_length(text) + ROW_BYTES).cast("bigint")})


@dataclass(frozen=True)
class Places:
    """Sorted ids and sizes of all documents, and where each range partition begins."""

    rows: DataFrame
    bytes_before: dict[int, int]
    rows_before: dict[int, int]
    total_bytes: int


def _places(documents: DataFrame) -> Places:
    rows = checkpointed(_sized(documents).select("doc_id", *_KEY).repartitionByRange(*_KEY).sortWithinPartitions(*_KEY))
    totals = (rows.groupBy(F.spark_partition_id().alias("part"))
              .agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows")).orderBy("part").collect())
    parts = [row["part"] for row in totals]
    size, count = ([0, *accumulate(row[name] for row in totals)] for name in ("bytes", "rows"))
    return Places(rows, dict(zip(parts, size, strict=False)), dict(zip(parts, count, strict=False)), size[-1])


def _dealt(places: Places, n_shards: int) -> DataFrame:
    """Every document's key with ``shard`` and ``_row``, its place in the global order."""
    bytes_before, rows_before, total = places.bytes_before, places.rows_before, max(1, places.total_bytes)

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = row = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if at is None:
                part = batch["_part"][0].as_py()
                at, row = bytes_before[part], rows_before[part]
            size = batch["size"].to_numpy()
            ends = at + np.cumsum(size)
            # A document goes where its middle byte falls, in whole numbers of half bytes.
            shard = np.array([middle * n_shards // (2 * total) for middle in (2 * ends - size).tolist()], np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(shard), pa.array(np.arange(row, row + len(size)))],
                names=[*batch.schema.names[:-1], "shard", "_row"])
            at, row = int(ends[-1]), row + len(size)

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in places.rows.schema)
    return (places.rows.withColumn("_part", F.spark_partition_id())
            .mapInArrow(deal, f"{fields}, shard int, _row bigint"))


def shard_places(documents: DataFrame, n_shards: int) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every document.

    Shards are numbered from 0 in order of ``doc_id`` and slots from 0 inside
    each.  ``size`` is the text's UTF-8 bytes (null: none) plus ``ROW_BYTES``.
    Null ids come first; repeated rows each get a slot.
    """
    dealt = _dealt(_places(documents), n_shards)
    first = {row["shard"]: row["row"] for row in dealt.groupBy("shard").agg(F.min("_row").alias("row")).collect()}
    begins = F.create_map(*[F.lit(x) for pair in sorted(first.items()) for x in pair]) if first else F.lit(None)
    slot = F.col("_row") - F.element_at(begins, F.col("shard")) if first else F.col("_row")
    return dealt.select("doc_id", "size", "text_crc32", "shard", slot.cast("bigint").alias("slot"))


def with_shard(documents: DataFrame, n_shards: int) -> DataFrame:
    """``documents`` with their ``shard``; rows equal in id and text share one."""
    dealt = _dealt(_places(documents), n_shards)
    key = F.struct(*_KEY)
    first = dealt.groupBy("shard").agg(F.min(key).alias("key")).orderBy("shard").collect()
    names = [*documents.drop("shard").columns]
    return (documents.drop("shard").select(F.struct(*names).alias("_row"), "doc_id", "text")
            .transform(_sized).select("_row.*", _shard_of(key, first).alias("shard")))


def _shard_of(key: Column, first: list) -> Column:
    """The last shard whose first key isn't after ``key``; an expression of a few comparisons."""
    def within(low: int, high: int) -> Column:
        if high - low <= 1:
            return F.lit(first[low]["shard"] if first else 0)
        middle = (low + high) // 2
        order, crc, size = first[middle]["key"]
        begin = F.struct(F.lit(order).cast("bigint").alias(_KEY[0]), F.lit(crc).cast("bigint").alias(_KEY[1]),
                         F.lit(size).cast("bigint").alias(_KEY[2]))
        return F.when(key < begin, within(low, middle)).otherwise(within(middle, high))

    return within(0, len(first)).cast("int")
