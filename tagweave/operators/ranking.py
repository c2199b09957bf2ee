"""Ordering helpers: top-k, per-group top-k and a distributed global rank.

* :func:`top_k` keeps k rows of an ordering.  Spark plans ``orderBy().limit(k)``
  as ``TakeOrderedAndProject``: every task keeps its own k best rows and only
  those reach the final merge, so no task sees more than k rows per input task.
* :func:`top_k_per_group` ranks inside groups with ``row_number() <= k``; Spark
  inserts a ``WindowGroupLimit`` before the shuffle, so each map task forwards
  at most k rows per group.
* :func:`global_rank` numbers every row of an ordering without funnelling the
  rows through one task: the data is range-partitioned and sorted, each
  partition counts its rows, and a small table of per-partition offsets (one
  row per partition, so its size is bounded by the partition count) is
  broadcast back.  The sorted rows are checkpointed first so that partition
  ids stay fixed if an executor is lost and a task reruns.
* :func:`greatest_before` gives each row the greatest value of all earlier
  rows, from maxima of blocks, so no task holds the whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagweave.session import checkpointed


def count_desc_tag_asc(count: str = "count", tag: str = "tag") -> list[Column]:
    """The house order for tag counts: count descending, tag by code point."""
    return [F.col(count).desc(), F.col(tag).asc()]


def top_k(df: DataFrame, k: int, order: list[Column], rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``order`` with a 1-based ``rank`` column."""
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, group: list[str], k: int, order: list[Column],
                    rank: str = "rank") -> DataFrame:
    """Per group, the first ``k`` rows of ``order`` with a 1-based ``rank``."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def global_rank(df: DataFrame, order: list[Column], rank: str = "rank", rank_type: str = "int") -> DataFrame:
    """Add a 1-based, gap-free ``rank`` for a total ``order`` of ``df``.

    ``order`` must be total (no ties) for the ranks to be deterministic.  Rank
    messages and other unbounded rows with ``rank_type="bigint"``.
    """
    columns = df.columns
    staged = checkpointed(df.orderBy(*order)
                          .select("*", F.spark_partition_id().alias("_part"),
                                  F.monotonically_increasing_id().alias("_mono")))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (staged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
               .select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")))
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (staged.join(F.broadcast(offsets), "_part")
            .select(*columns, (F.col("_offset") + local + 1).cast(rank_type).alias(rank)))


def greatest_before(df: DataFrame, value: str, order: str, result: str, by: tuple[str, ...] = (),
                    block_size: int = 1_000_000) -> DataFrame:
    """Add ``result``: the greatest ``value`` among rows of the same ``by`` with a smaller ``order``.

    ``order`` is a whole number; rows equal in it don't see each other.  The
    maximum is taken inside blocks of ``block_size`` consecutive numbers and over
    the maxima of earlier blocks, one row per block.  Null if there is no earlier
    value.
    """
    keys = [*by, "_block"]
    blocks = df.withColumn("_block", F.floor(F.col(order) / F.lit(block_size)))
    earlier = Window.partitionBy(*by).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = (blocks.groupBy(*keys).agg(F.max(value).alias("_greatest"))
              .select(*keys, F.max("_greatest").over(earlier).alias("_before")))
    inside = Window.partitionBy(*keys).orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    return (blocks.withColumn("_inside", F.max(value).over(inside)).join(before, keys)
            .select(*df.columns, F.greatest("_inside", "_before").alias(result)))
