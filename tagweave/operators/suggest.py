"""Tag suggestions for untagged stored articles from their title and description.

Training data are the stored articles that carry tags.  Each article
contributes its distinct words (title and description, lower-cased, letters
and digits only) and its distinct normalised tags.  A tag's score for an article
is its share of all training articles plus, for each word of the article, how
much larger its share is among the articles with that word.  Evidence from few
articles weighs less, but always something.  Tags without evidence compete by their
overall share alone, so articles without any known word get suggestions too.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tagweave.functions import jsonfields as J
from tagweave.functions import tags as TG
from tagweave.operators import graph as G
from tagweave.operators import ranking as R
from tagweave.session import stored

WORD_PATTERN = r"[^\p{L}\p{N}]+"  # anything that is not a letter or digit separates words
HALF_WEIGHT = 3.0  # standard deviations above chance at which evidence counts half
BLOCK_PAIRS = 4_000_000  # pairs of a word and a tag that one task holds
PART_ARTICLES = 200_000  # articles that one task scores


def article_words(store: DataFrame) -> DataFrame:
    """Per stored article: ``id`` and its distinct words from title and description."""
    return store.select("id", _words().alias("words"))


def _words() -> Column:
    doc = J.strict_object(F.col("payload"))
    text = F.concat_ws(" ", J.string_value(J.field(doc, "title")), J.string_value(J.field(doc, "description")))
    return F.array_distinct(F.filter(F.split(F.lower(text), WORD_PATTERN), lambda w: w != ""))


def training_pairs(store: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(words, tags) per tagged article, and the words of untagged articles.

    Words and tags of an article come from the same row, so texts aren't shuffled.
    Only where several rows share an id, all their words meet all their tags.
    """
    repeated = stored(store.groupBy("id").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1).select("id"))
    single = store.where(F.col("id").isNotNull()).join(repeated, "id", "left_anti")
    several = store.join(repeated, "id", "left_semi")
    joined = stored(single.select("id", _words().alias("words"), TG.stored_tags("payload").alias("tags"))
                    .withColumn("tags", G.tag_set("tags"))
                    .unionByName(article_words(several).join(G.document_tag_sets(several), "id")))
    return (joined.where(F.size("tags") > 0),
            joined.where(F.size("tags") == 0).select("id", "words"))


def _pack(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """A row for each ``part``: the part and its other columns as a compressed table."""
    parts = table["part"].to_numpy()
    order = np.argsort(parts, kind="stable")
    found, starts = np.unique(parts[order], return_index=True)
    for part, rows in zip(found, np.split(order, starts[1:]), strict=True):
        piece = table.drop_columns("part").take(rows)
        piece = pa.table({name: column.dictionary_encode() if pa.types.is_string(column.type) else column
                          for name, column in zip(piece.column_names, piece.columns, strict=True)}).unify_dictionaries().combine_chunks()
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, piece.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            stream.write_table(piece)
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "data": pa.array([sink.getvalue().to_pybytes()], pa.binary())})


def _unpack(data: pa.ChunkedArray) -> pa.Table:
    """The tables of :func:`_pack` as one."""
    tables = [pa.ipc.open_stream(piece.as_buffer()).read_all() for piece in data]
    return pa.concat_tables(tables).unify_dictionaries().combine_chunks()


def _tables(batches: Iterable[pa.RecordBatch], words: str | None = None) -> Iterator[pa.Table]:
    """Batches joined to tables of about ``BLOCK_PAIRS`` rows, or elements of the list ``words``."""
    held, size = [], 0
    for batch in filter(len, batches):
        held.append(batch)
        size += len(batch[words].flatten()) if words else len(batch)
        if size >= BLOCK_PAIRS:
            yield pa.Table.from_batches(held).combine_chunks()
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _count(batches: Iterable[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """How many articles of a task have each word with each tag, dealt into parts by word."""
    for rows in _tables(batches, "words"):
        words = rows["words"].combine_chunks()
        pairs = pa.table({"word": words.flatten(), "tag": rows["tag"].take(pc.list_parent_indices(words))})
        counts = pairs.group_by(["word", "tag"], use_threads=False).aggregate([([], "count_all")]).rename_columns(["word", "tag", "both"])
        word = counts["word"].combine_chunks().dictionary_encode(null_encoding="encode")
        part = np.array([zlib.crc32((value or "").encode()) % parts for value in word.dictionary.to_pylist()], np.int32)
        yield from _pack(counts.append_column("part", pa.array(part[word.indices.to_numpy()])))


def _add_up(part: pa.Table) -> pa.Table:
    """Counts of all tasks for the words of a part, with ``df``, the articles that have the word."""
    counts = _unpack(part["data"])
    counts = counts.set_column(0, "word", counts["word"].cast(pa.string())).set_column(1, "tag", counts["tag"].cast(pa.string()))
    counts = (counts.group_by(["word", "tag"], use_threads=False).aggregate([("both", "sum")]).rename_columns(["word", "tag", "both"])
              .sort_by([("word", "ascending"), ("tag", "ascending")]))
    whole = counts.filter(counts["tag"].is_null())
    pairs = counts.filter(counts["tag"].is_valid())
    return pairs.append_column("df", whole["both"].take(pc.index_in(pairs["word"], value_set=whole["word"].combine_chunks())))


def fit(train: DataFrame) -> DataFrame:
    """Per word and tag found together: ``both``, the training articles with both, and ``df``, those with the word.

    Rows without a word count all training articles.  Tasks count their own
    articles first and pass the counts on compressed.
    """
    parts = train.sparkSession.sparkContext.defaultParallelism
    pairs = train.select(F.sum(F.size("words").cast("long") * F.size("tags"))).first()[0] or 0
    parts = max(parts, math.ceil(pairs / BLOCK_PAIRS))
    nothing = F.array(F.lit(None).cast("string"))
    rows = train.select(F.concat("words", nothing).alias("words"), F.explode(F.concat("tags", nothing)).alias("tag"))
    counts = rows.mapInArrow(lambda batches: _count(batches, parts), "part int, data binary")
    return stored(counts.repartitionById(parts, F.col("part")).groupBy("part")
                  .applyInArrow(_add_up, "word string, tag string, both long, df long"))


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` largest scores, largest first, ties by position."""
    least = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
    found = np.flatnonzero(scores >= least)
    return found[np.lexsort((found, -scores[found]))][:k]


def _evidence(counts: pa.Table) -> tuple:
    """Words, where the tags of each begin, places of those tags, their gains, and the tags and shares of all places."""
    word, tag = (counts[name].combine_chunks() for name in ("word", "tag"))
    order = pc.sort_indices(tag.dictionary).to_numpy()
    places = np.argsort(order)[tag.indices.to_numpy()]
    both, df = counts["both"].to_numpy(), counts["df"].to_numpy()
    whole = word.is_null().to_numpy(zero_copy_only=False)
    shares = np.zeros(len(order))
    shares[places[whole]] = both[whole] / df[whole]
    excess = both - df * shares[places]  # articles beyond those expected by chance
    rows = np.flatnonzero(~whole & (excess > 0))
    words = word.indices.fill_null(0).to_numpy()
    rows = rows[np.argsort(words[rows], kind="stable")]
    excess, both, df = excess[rows], both[rows], df[rows]
    gains = excess / df * (excess * excess / (excess * excess + HALF_WEIGHT ** 2 * both))
    starts = np.searchsorted(words[rows], np.arange(len(word.dictionary) + 1))
    return word.dictionary, starts, places[rows], gains, tag.dictionary.take(pa.array(order)), shares


def _score(part: pa.Table, k: int, id_type: pa.DataType) -> pa.Table:
    """The best ``k`` tags of a block for each article of a part."""
    counts, texts = (part.filter(pc.equal(part["is_article"], kind))["data"] for kind in (False, True))
    if not len(counts) or not len(texts):
        return pa.table({"id": pa.array([], id_type), "tag": pa.array([], pa.string()), "score": pa.array([], pa.float64())})
    vocabulary, starts, places, gains, tags, shares = _evidence(_unpack(counts))
    texts = _unpack(texts)
    word, ids = texts["word"].combine_chunks(), texts["id"].combine_chunks()
    ids = ids if pa.types.is_dictionary(ids.type) else ids.dictionary_encode(null_encoding="encode")
    known = np.append(pc.fill_null(pc.index_in(word.dictionary, value_set=vocabulary), -1).to_numpy(), -1)
    found = known[word.indices.fill_null(-1).to_numpy()]
    articles = ids.indices.to_numpy()
    order = np.argsort(articles, kind="stable")
    ends = np.searchsorted(articles[order], np.arange(len(ids.dictionary)), side="right")
    which, best_tags, scores = [], [], []
    for at, (start, end) in enumerate(zip([0, *ends[:-1]], ends, strict=True)):
        evidence = [slice(starts[code], starts[code + 1]) for code in found[order[start:end]] if code >= 0]
        total = shares
        if evidence:
            total = shares + np.bincount(np.concatenate([places[tags_of] for tags_of in evidence]),
                                         np.concatenate([gains[tags_of] for tags_of in evidence]), len(shares))
        best = _best(total, k)
        which.append(np.full(len(best), at))
        best_tags.append(best)
        scores.append(total[best])
    return pa.table({"id": ids.dictionary.take(pa.array(np.concatenate(which))), "tag": tags.take(pa.array(np.concatenate(best_tags))),
                     "score": np.concatenate(scores)})


def suggest(evidence: DataFrame, articles: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` tags for each article (``id``, ``words``): id, rank, tag, score.

    Tags are dealt into blocks with a bounded amount of evidence.  A task holds the
    evidence of one block, scores all its tags for a part of the articles and
    passes on the best ``k`` of each article, so scores of single words or of
    tags that lose are never shuffled.  Evidence and articles travel compressed.
    """
    blocks = max(1, math.ceil(evidence.count() / BLOCK_PAIRS))
    copies = max(math.ceil(articles.sparkSession.sparkContext.defaultParallelism / blocks), math.ceil(articles.count() / PART_ARTICLES))

    def packed(rows: DataFrame, is_article: bool, part: Column) -> DataFrame:
        """Packed rows, sent to all parts that the list ``part`` names."""
        return (rows.mapInArrow(lambda batches: (piece for table in _tables(batches) for piece in _pack(table)), "part int, data binary")
                .select(F.explode(part).alias("part"), F.lit(is_article).alias("is_article"), "data"))

    counts = packed(evidence.withColumn("part", F.pmod(F.xxhash64("tag"), F.lit(blocks)).cast("int")), False,
                    F.transform(F.sequence(F.lit(0), F.lit(copies - 1)), lambda copy: copy * blocks + F.col("part")))
    texts = packed(articles.select("id", F.explode_outer("words").alias("word"), F.pmod(F.xxhash64("id"), F.lit(copies)).cast("int").alias("part")), True,
                   F.transform(F.sequence(F.lit(0), F.lit(blocks - 1)), lambda block: F.col("part") * blocks + block))
    id_type = to_arrow_type(articles.schema["id"].dataType)
    best = (counts.unionByName(texts).repartitionById(copies * blocks, F.col("part")).groupBy("part")
            .applyInArrow(lambda part: _score(part, k, id_type), f"id {articles.schema['id'].dataType.simpleString()}, tag string, score double"))
    ranked = R.top_k_per_group(best, ["id"], k, [F.col("score").desc(), F.col("tag").asc()])
    return ranked.select("id", F.col("rank").cast("int").alias("rank"), "tag", "score")


def tag_suggestion(store: DataFrame, k: int = 3) -> DataFrame:
    """Suggested tags for every untagged stored article."""
    train, untagged = training_pairs(store)
    return suggest(fit(train), untagged, k)


def held_out_evaluation(store: DataFrame, k: int = 3, test_share: float = 0.2, seed: int = 7) -> DataFrame:
    """Hit rate on held-out tagged articles, against the most-popular-tags baseline.

    Tagged articles are split by a hash of their id; the model is fitted on
    the rest and asked for ``k`` tags for each held-out article.  A hit is a
    held-out article for which at least one suggestion is among its real
    tags.  Returns one row: ``articles``, ``model_hit_rate``,
    ``baseline_hit_rate``.
    """
    tagged, _ = training_pairs(store)
    bucket = F.pmod(F.xxhash64(F.col("id"), F.lit(seed)), F.lit(1000)) < int(test_share * 1000)
    test = tagged.where(bucket)
    train = tagged.where(~bucket)
    guesses = suggest(fit(train), test.select("id", "words"), k)
    hits = (guesses.join(test.select("id", "tags"), "id")
            .groupBy("id").agg(F.max(F.array_contains("tags", F.col("tag")).cast("int")).alias("hit")))
    popular = (train.select(TG.explode_present("tags").alias("tag")).where(F.col("tag").isNotNull())
               .groupBy("tag").agg(F.count(F.lit(1)).alias("count")))
    top = R.top_k(popular, k, R.count_desc_tag_asc()).select("tag")
    top_list = top.agg(F.collect_list("tag").alias("t")).select("t").scalar()
    return test.select("id", "tags").join(hits, "id", "left").select(
        F.count(F.lit(1)).alias("articles"),
        F.avg(F.coalesce("hit", F.lit(0))).alias("model_hit_rate"),
        F.avg((F.size(F.array_intersect("tags", top_list)) > 0).cast("int")).alias("baseline_hit_rate"))
