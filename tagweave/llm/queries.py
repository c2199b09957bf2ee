"""Named queries over a table folder, one per operator.

Each takes ``(spark, base_dir)``, applies its operator to the whole table and
returns a compact row per document, page or conversation: counts, ids and
SHA-256 digests instead of texts.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagweave.llm import (
    chat_format, decontamination, line_dedup, manifest, mixing, quality_classifier, quality_rules, secret_scan, sharding,
    simhash_dedup, spelling, url_filter, vector_search,
)
from tagweave.sources.tables import table_path

SHARDS = 24
NEIGHBOURS = 20
FOLDS = 5  # one document in five is held out from the classifier's labels


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def _held_out() -> Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(FOLDS)) == 0


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score and prediction of every document; a fifth of the labels is held out."""
    documents, labels = _table(spark, base_dir, "documents"), _table(spark, base_dir, "labels")
    model = quality_classifier.train(documents, labels.where(~_held_out()))
    scored = documents.select("doc_id", _held_out().alias("held_out"),
                              quality_classifier.quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality_classifier.KEEP_SCORE).cast("int"))


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of every document and whether the fixed and the learned rules keep it."""
    documents = _table(spark, base_dir, "documents")
    rules = quality_rules.train(documents, _table(spark, base_dir, "labels"))
    return quality_rules.judge(documents.select("doc_id", "text"), rules).drop("text")


def shared_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many lines of every document went as copies of common lines, and a digest of the rest."""
    kept = line_dedup.drop_common_lines(_table(spark, base_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: counts per kind, all spans, and a digest of the basic kinds' spans."""
    found = secret_scan.find_secrets(_table(spark, base_dir, "documents").select("doc_id", "text")).drop("text")
    basic = ("assign", "access", "hex")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    digest = F.sha2(listed(F.filter("secrets", lambda s: s["kind"].isin(*basic))).cast("binary"), 256)
    return found.select("doc_id", *[number(kind) for kind in basic], digest.alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def shard_places(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard and slot of every document in 24 contiguous shards of nearly equal bytes."""
    placed = sharding.shard_places(_table(spark, base_dir, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies it belongs to."""
    groups = simhash_dedup.near_copy_groups(_table(spark, base_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items, and which items those are."""
    found = decontamination.find_benchmark(_table(spark, base_dir, "documents").select("doc_id", "text"),
                                           _table(spark, base_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.col("matches.item_id")))
    return found.select("doc_id", "n_words", "n_hit", F.size(items).cast("bigint").alias("n_items"),
                        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def text_domain(text: Column) -> Column:
    """Domain of a document by its length, for tables that name none."""
    size = F.coalesce(F.octet_length(text), F.lit(0))
    return F.when(size < 1_000, "notes").when(size < 10_000, "articles").otherwise("long reads")


def mixture_levels() -> list[mixing.Level]:
    """Domain, language and source, with target weights; sources share equally."""
    domain = text_domain(F.col("text"))
    return [
        mixing.Level("domain", domain, F.when(domain == "notes", 0.2).when(domain == "articles", 0.5).otherwise(0.3)),
        mixing.Level("lang", F.col("lang"), F.when(F.col("lang") == "en", 3.0).otherwise(1.0)),
        mixing.Level("source", F.col("source"), F.lit(1.0)),
    ]


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents drawn to target weights of domain, language and source, up to four epochs each."""
    mixed = mixing.mix(_table(spark, base_dir, "documents"), mixture_levels())
    return mixed.select("doc_id", text_domain(F.col("text")).alias("domain"), "lang", "source",
                        mixing.estimated_tokens(F.col("text")).alias("tokens"), "epoch")


def url_verdicts(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Rule and verdict for the URL of every page."""
    return url_filter.judge_urls(pages, rules)


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Every conversation formatted for training, then read back from the output and digested."""
    @F.arrow_udf("struct<n_turns:bigint,turns_sha256:string,loss_chars:bigint,loss_sha256:string,formatted_chars:bigint>")
    def read_back(formatted: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, own in zip(formatted.to_pylist(), spans.to_pylist(), strict=True):
            turns = chat_format.read_turns(text)
            loss = "".join(chat_format.unescape(text[span["start"]:span["end"]]) for span in own)
            rows.append({"n_turns": len(turns), "turns_sha256": sha256("".join(
                f"{role}\n{said}\n" for role, said in turns).encode()).hexdigest(), "loss_chars": len(loss),
                "loss_sha256": sha256(loss.encode()).hexdigest(), "formatted_chars": len(text)})
        return pa.array(rows, pa.struct([("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                                         ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]))

    formatted = chat_format.format_conversations(turns)
    return formatted.select("conv_id", read_back("formatted", "loss_spans").alias("_read")).select("conv_id", "_read.*")


def spelling_variants(documents: DataFrame) -> DataFrame:
    """Every frequent enough word of the documents with its standard form and group of variants."""
    return spelling.spelling_variants(spelling.vocabulary(documents))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    embeddings = _table(spark, base_dir, "embeddings").select("vec_id", "embedding")
    return vector_search.nearest(embeddings, embeddings.where(F.col("vec_id") % 20 == 0), NEIGHBOURS)


def manifest_proofs(documents: DataFrame) -> DataFrame:
    """Leaf, roots and proof of every document, and whether what was found of it (``found_n_chars``) still gives the root."""
    def leaf(n_chars: str) -> Column:
        return manifest.digest(manifest.leaf_text(*[F.col(name) for name in ("doc_id", "source", "lang", n_chars, "text")]))

    rows = documents.select(F.col("lang").alias("part"), F.col("doc_id").alias("id"), leaf("n_chars").alias("leaf"),
                            leaf("found_n_chars").alias("changed_leaf"))
    return manifest.manifest(rows).select(
        F.col("id").alias("doc_id"), "leaf", "subroot", "root", manifest.digest(F.col("siblings")).alias("proof_sha256"),
        F.col("changed_root").alias("folded_root"), (F.col("changed_root") == F.col("root")).alias("verified"))
