"""Structured Streaming jobs: trending tags, the live board, cumulative counts
and the streaming article-store upsert.

Each job reads a topic folder (or Kafka, where a connector is present) with a
declared schema, keeps its state in Spark's checkpointed state store, and
writes its output per micro-batch under the batch id, so a retried batch
overwrites instead of duplicating.
"""
