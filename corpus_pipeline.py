"""Corpus pipeline: from raw documents to sharded training text.

Five stages run one after the other, each on everything the stage before it
kept: drop documents of poor quality, keep one of each group of near copies,
drop documents that hold benchmark passages, mix sources to target weights, and
deal the rest into shards of equal size.  Each stage's result is written as
Parquet and read back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagweave.llm import decontamination, mixing, quality_classifier, sharding, simhash_dedup
from tagweave.llm.queries import SHARDS, mixture_levels
from tagweave.session import stored
from tagweave.sources.tables import table_path

MIXED_SHARE = 2.0  # tokens of the mixture for each token there is: room to repeat small groups instead of cutting large ones
MIXED_EPOCHS = 4  # times a document may come at most


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier fitted on the ``labels`` table does not reject."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    return quality_classifier.keep_good(docs, quality_classifier.train(docs, labels))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash_dedup.keep_one_per_group(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of the ``benchmark`` table."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn to target weights of domain, language and source, with their ``epoch``.

    Groups below their weight come up to ``MIXED_EPOCHS`` times.  The budget is
    ``MIXED_SHARE`` times all tokens, so a group loses documents only if it holds
    more than that many times its part of the mixture.
    """
    return mixing.mix(docs, mixture_levels(), share=MIXED_SHARE, max_epochs=MIXED_EPOCHS)


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their ``shard``, contiguous by id and nearly equal in bytes."""
    return sharding.with_shard(docs, SHARDS)


STAGES = [
    ("quality classifier", drop_poor_quality),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mixing", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
