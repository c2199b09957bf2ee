"""Declared schemas and readers for the raw tables of the service.

Every reader takes the folder that holds the tables, so the same jobs run on
any copy of the data.  Schemas are declared, never inferred, so a column that
is all null or oddly typed in one file cannot change the meaning of a query.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ARTICLE_MESSAGES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

FEED_PAGES = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("per_page", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

STORED_ARTICLES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("last_seq", T.LongType()),
    T.StructField("stored_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

ARTICLE_DETAILS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

TAG_COUNT_MESSAGES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

TAG_COUNT_ENTRY = T.StructType([
    T.StructField("tag", T.StringType()),
    T.StructField("count", T.LongType()),
])

TAG_SNAPSHOTS = T.StructType([
    T.StructField("analysis_date", T.TimestampType()),
    T.StructField("analysis_type", T.StringType()),
    T.StructField("total_tags", T.LongType()),
    T.StructField("tag_counts", T.ArrayType(TAG_COUNT_ENTRY)),
])

TAG_PUBLISH_LOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("batch_start", T.TimestampType()),
    T.StructField("rank", T.IntegerType()),
])

STORE_VERSIONS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("version", T.LongType()),
    T.StructField("bucket", T.IntegerType()),
    T.StructField("last_seq", T.LongType()),
    T.StructField("payload", T.StringType()),
])

STORE_COMMITS = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("buckets", T.ArrayType(T.IntegerType())),
])

MARKET_ARTICLES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("language", T.StringType()),
    T.StructField("payload", T.StringType()),
])

SCHEMAS = {
    "market_articles": MARKET_ARTICLES,
    "tag_publish_log": TAG_PUBLISH_LOG,
    "store_versions": STORE_VERSIONS,
    "store_commits": STORE_COMMITS,
    "article_messages": ARTICLE_MESSAGES,
    "feed_pages": FEED_PAGES,
    "stored_articles": STORED_ARTICLES,
    "article_details": ARTICLE_DETAILS,
    "tag_count_messages": TAG_COUNT_MESSAGES,
    "tag_snapshots": TAG_SNAPSHOTS,
}


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``base_dir`` (``<name>.parquet``)."""
    return os.path.join(base_dir, f"{name}.parquet")


MIN_PARTITIONS = "tagweave.scan.minPartitions"  # session setting; unset: scans stay as they are


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the service's tables with its declared schema.

    A table stored as one row group is parsed by one task.  Where tables are
    that small, set ``tagweave.scan.minPartitions`` to the number of cores, and
    every scan is dealt out to that many tasks first.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
    wanted = spark.conf.get(MIN_PARTITIONS, None)
    return df.repartition(int(wanted)) if wanted else df


def article_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "article_messages")


def feed_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "feed_pages")


def stored_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "stored_articles")


def article_details(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "article_details")


def tag_count_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "tag_count_messages")


def tag_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "tag_snapshots")


def tag_publish_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "tag_publish_log")


def store_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "store_versions")


def store_commits(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "store_commits")


def market_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "market_articles")
