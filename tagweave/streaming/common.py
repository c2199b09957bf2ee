"""Shared streaming plumbing: topic sources, per-batch outputs and run-to-completion helpers."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

PARTITION_BITS = 20  # low bits of a Kafka message's seq that hold its partition


def topic_stream(spark: SparkSession, path, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a topic folder of Parquet files as a stream with a declared schema.

    A path ending in ``.parquet`` may be a single file or a folder of files; it
    is read through a glob that only it matches, since the file source watches
    folders.  A streaming DataFrame (for example from :func:`kafka_stream`) is
    returned as it is.
    """
    if isinstance(path, DataFrame):
        return path
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet"):
        folder, name = os.path.split(path)
        return reader.option("basePath", folder).parquet(os.path.join(folder, f"[{name[0]}]{name[1:]}"))
    return reader.parquet(path)


def kafka_stream(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "latest") -> DataFrame:
    """Read a Kafka topic as article or tag-count messages (needs the Kafka connector)."""
    return numbered(spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
                    .option("subscribe", topic).option("startingOffsets", starting_offsets).load())


def numbered(records: DataFrame) -> DataFrame:
    """Kafka records as ``key``, ``value``, ``seq`` and ``arrived_at``.

    Offsets repeat across partitions, so ``seq`` joins both: it is unique, and
    it rises with the offset inside a partition.  Messages of different
    partitions are ordered by offset, then partition.
    """
    seq = F.shiftleft(F.col("offset").cast("bigint"), PARTITION_BITS) + F.col("partition")
    return records.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
                          seq.alias("seq"), F.col("timestamp").alias("arrived_at"))


def start(stream: DataFrame, checkpoint: str, record: Callable[[DataFrame, int], None], available_now: bool,
          trigger_seconds: float, mode: str = "append") -> StreamingQuery:
    """Start a query that hands each micro-batch and its id to ``record``."""
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(record)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=f"{trigger_seconds} seconds")
    return writer.start()


def batch_path(root: str, batch_id: int | str) -> str:
    return os.path.join(root, f"batch_id={batch_id}")


def write_batch(df: DataFrame, root: str, batch_id: int | str) -> None:
    """Write one micro-batch's rows to ``root/batch_id=<n>``; a retry overwrites."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All rows written below ``root``, with ``batch_id`` as text; no rows before the first batch."""
    fields = StructType.fromDDL(schema).add("batch_id", "string")
    try:
        return spark.read.schema(fields).parquet(root)
    except AnalysisException:
        return spark.createDataFrame([], fields)


def read_batch(spark: SparkSession, root: str, batch_id: int, schema: str) -> DataFrame:
    """The rows of one micro-batch; none before the first one.

    A missing folder is an error: going on without it would lose what the
    stream has seen so far.
    """
    if batch_id < 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(batch_path(root, batch_id))


class KeptRows:
    """Rows that a stream hands from each micro-batch to the next, below a folder of their own.

    Only the last two micro-batches are kept: a retry starts from the one before
    it.  Older folders go when they were written by this object; those that an
    earlier run left stay.  Rows that nobody here reads back need no ``schema``.
    """

    def __init__(self, root: str, schema: str = ""):
        self.root, self.schema, self._written = root, schema, set()

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        return read_batch(spark, self.root, batch_id - 1, self.schema)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        write_batch(rows, self.root, batch_id)
        self._written.add(batch_id)
        for old in [done for done in self._written if done < batch_id - 1]:
            path = rows.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(batch_path(self.root, old))
            path.getFileSystem(rows.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
            self._written.remove(old)

    def last(self, spark: SparkSession) -> DataFrame:
        """The rows after the latest micro-batch."""
        last = last_batch(spark, self.root)
        return read_batch(spark, self.root, -1 if last is None else last, self.schema)


def last_batch(spark: SparkSession, root: str) -> int | None:
    """Number of the latest micro-batch that wrote below ``root``, from the folder names."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(path):
        return None
    names = [status.getPath().getName() for status in files.listStatus(path)]
    return max((int(name.partition("=")[2]) for name in names if name.startswith("batch_id=")), default=None)


def await_completion(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    return query
