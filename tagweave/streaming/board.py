"""Live board as a streaming query over the tag-count topic.

State: one row per tag with ``max_by(count, seq)``, ``min(seq)``, ``max(seq)``.
The aggregate does not depend on the order or batching of messages, so the
board is the same whatever micro-batches the topic falls into, and the state
store keeps it across a stop and restart.  Unusable messages fold into a
NULL-tag group whose count is the number skipped.  Each micro-batch lays the tags
it changed over the board before it, so a refresh costs as much as the board is
large, however long the topic has been running.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagweave.operators import board as B
from tagweave.sources import tables as tb
from tagweave.streaming import common

BOARD = "tag STRING, count BIGINT, first_seen BIGINT, last_seq BIGINT, messages BIGINT"


def board_aggregate(messages: DataFrame) -> DataFrame:
    decoded = B.decode_tag_counts(messages)
    return decoded.groupBy(F.when(F.col("usable"), F.col("tag")).alias("tag")).agg(
        F.max_by("count", "seq").alias("count"), F.min("seq").alias("first_seen"),
        F.max("seq").alias("last_seq"), F.count(F.lit(1)).alias("messages"))


def start_live_board(spark: SparkSession, source: str | DataFrame, out_dir: str, checkpoint: str,
                     refresh_seconds: float = B.REFRESH_SECONDS, available_now: bool = False,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the board query; writes ``board/`` and ``payload/``, both as of the last refreshes."""
    stream = common.topic_stream(spark, source, tb.TAG_COUNT_MESSAGES, max_files_per_trigger)
    board, payload = common.KeptRows(os.path.join(out_dir, "board"), BOARD), common.KeptRows(os.path.join(out_dir, "payload"))

    def record(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        # A tag's number of messages only grows, so its largest row is its last one.
        row = F.struct("messages", "count", "first_seen", "last_seq")
        shown = (board.before(session, batch_id).unionByName(batch).groupBy("tag").agg(F.max(row).alias("_row"))
                 .select("tag", "_row.*"))
        board.write(shown, batch_id)
        written = common.read_batch(session, board.root, batch_id, BOARD)
        payload.write(B.board_payload(_tags(written)), batch_id)

    return common.start(board_aggregate(stream), checkpoint, record, available_now, refresh_seconds, mode="update")


def _tags(board: DataFrame) -> DataFrame:
    return board.where(F.col("tag").isNotNull()).select("tag", "count", "first_seen", "last_seq")


def _latest(spark: SparkSession, out_dir: str) -> DataFrame:
    return common.KeptRows(os.path.join(out_dir, "board"), BOARD).last(spark)


def latest_board(spark: SparkSession, out_dir: str) -> DataFrame:
    """The board after the most recent micro-batch."""
    return _tags(_latest(spark, out_dir))


def skipped_messages(spark: SparkSession, out_dir: str) -> int:
    """How many messages the board could not use so far."""
    row = _latest(spark, out_dir).where(F.col("tag").isNull()).first()
    return row["messages"] if row else 0
