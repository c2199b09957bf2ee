"""Topic folders: the file stand-in for the article and tag-count topics.

A topic is a folder of Parquet files with the message columns (``key``,
``value`` and ordering columns).  Writers publish one folder per batch id and
overwrite it on a retry, so a replayed batch never produces duplicates and a
file-stream reader never sees half a batch.  The same DataFrames can be sent
to Kafka with ``write.format("kafka")`` where a broker exists; that path
needs the Kafka connector on the class path.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame


def publish_batch(messages: DataFrame, topic_dir: str, batch_id: int) -> str:
    """Write one batch of messages to ``topic_dir/batch_id=<n>`` (idempotent)."""
    target = os.path.join(topic_dir, f"batch_id={batch_id}")
    messages.write.mode("overwrite").parquet(target)
    return target


def publish(messages: DataFrame, topic_dir: str) -> None:
    """Append messages to a topic folder (one Parquet file set per call)."""
    messages.write.mode("append").parquet(topic_dir)


def publish_to_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Send ``key``/``value`` rows to a Kafka topic (needs the Kafka connector)."""
    (messages.selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value")
     .write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save())
