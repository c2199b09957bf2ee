"""Nearest vectors by inner product, found with a forest of hash prefixes.

Each tree gives a vector a long string of bits, one for the side of each of 32
random planes it lies on; near vectors tend to agree on a long prefix.  The
strings of a tree are kept as sorted arrays, so all vectors that share a prefix
with a query lie side by side.  A query goes down every tree to its longest match
and then up again, in all trees at once, until the vectors below its nodes are
enough; those are compared with it exactly.  So crowded regions are searched
through long prefixes and sparse ones through short prefixes.

How many vectors are enough is measured, not guessed: some queries are compared
with every vector first, and the smallest number is taken that finds ``RECALL`` of
their true neighbours.  On data without any structure that can be all vectors.

Strings are cut into sections by their first bits, one task's work each.  A
section with very many vectors or queries is dealt out to several tasks.  The
inner product is turned into an angle by one more coordinate, which gives all
vectors the length of the longest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagweave.operators import ranking as R
from tagweave.session import stored

TREES = 6
BITS = 32  # length of a hash string
RECALL = 0.96  # share of true neighbours to find among the measured queries
MEASURED_QUERIES = 512
SAMPLE_ROWS = 1 << 16  # vectors whose strings tell how crowded a prefix is
SECTION_ROWS = 1 << 13  # vectors, and queries, compared in one task
QUERIES_AT_ONCE = 256
TIE = 1e-9  # relative rounding error of a matrix product, with room to spare


@dataclass
class Forest:
    """What every task needs to know of the trees."""

    planes: np.ndarray  # dimensions + 1 rows, a column for each bit of each tree
    longest: float
    rows: int
    section_bits: int  # first bits of a string that name its section
    sample: np.ndarray  # sorted strings of sampled vectors, a row for each tree
    wanted: float = 0.0

    def strings(self, vectors: np.ndarray, queries: bool = False) -> np.ndarray:
        """Hash strings as numbers, a column for each tree."""
        scaled = vectors / self.longest
        lift = np.zeros(len(vectors)) if queries else np.sqrt(np.maximum(0.0, 1.0 - (scaled ** 2).sum(1)))
        sides = np.column_stack([scaled, lift]) @ self.planes > 0
        packed = np.packbits(sides.reshape(len(vectors), -1, BITS), axis=2)
        return packed.view(">u4")[:, :, 0].astype(np.int64)

    def levels(self, strings: np.ndarray, wanted: float) -> np.ndarray:
        """For each query the longest prefix length at which all trees together hold ``wanted`` vectors; else 0."""
        level = np.zeros(len(strings), np.int64)
        scale = self.rows / max(1, self.sample.shape[1])
        for length in range(1, BITS + 1):
            size = 1 << (BITS - length)
            low = strings // size * size
            held = sum(np.searchsorted(tree, low[:, t] + size) - np.searchsorted(tree, low[:, t]) for t, tree in enumerate(self.sample))
            level[held * scale >= wanted] = length
        return level


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _best(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Positions of query and vector and the score of each query's ``k`` best vectors, ties to the smaller id."""
    products = queries @ vectors.T
    products[query_ids[:, None] == ids[None, :]] = -np.inf
    least = np.partition(products, -k, axis=1)[:, -k] if products.shape[1] > k else np.full(len(queries), -np.inf)
    room = TIE * np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max(initial=0.0)
    query, vector = np.nonzero((products >= (least - room)[:, None]) & (products > -np.inf))
    score = (queries[query] * vectors[vector]).sum(1)  # the same for equal vectors, wherever they stand
    order = np.lexsort((ids[vector], -score, query))
    query, vector, score = query[order], vector[order], score[order]
    first = np.searchsorted(query, query)
    top = np.arange(len(query)) - first < k
    return query[top], vector[top], score[top]


def usable(embedding: Column) -> Column:
    """Whether a vector can be compared: not null or zero, and every component a finite number."""
    finite = F.forall(embedding, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


def _comparable(rows: DataFrame, dimensions: int) -> DataFrame:
    return (rows.where(F.col("vec_id").isNotNull() & (F.size("embedding") == dimensions) & usable(F.col("embedding")))
            .select("vec_id", "embedding"))


def _without_spare_copies(vectors: DataFrame, k: int) -> DataFrame:
    """Of equal vectors only the ``k`` + 1 with the smallest ids, since no query can have more of them as neighbours."""
    key = F.xxhash64("embedding")
    ranked = R.top_k_per_group(vectors.select(key.alias("_key"), "vec_id"), ["_key"], k + 1, [F.col("vec_id").asc()])
    full = stored(ranked.where(F.col("rank") == k + 1).select("_key", F.col("vec_id").alias("_last")))
    if full.isEmpty():
        return vectors
    return (vectors.withColumn("_key", key).join(full, "_key", "left")
            .where(F.col("_last").isNull() | (F.col("vec_id") <= F.col("_last"))).select("vec_id", "embedding"))


def _sampled(rows: DataFrame, count: int, wanted: int) -> DataFrame:
    """About ``wanted`` of the rows, the same on every run."""
    share = min(1.0, wanted / max(1, count))
    return rows.where(F.xxhash64("vec_id", F.lit(7)) / F.lit(2.0 ** 64) + 0.5 < share) if share < 1 else rows


def _measured(forest: Forest, vectors: DataFrame, queries: pa.Table, k: int) -> float:
    """The fewest vectors that must lie below a query's nodes to find ``RECALL`` of the neighbours of ``queries``."""
    query_ids, compared = queries["vec_id"].to_numpy(), _matrix(queries["embedding"].combine_chunks())

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = _matrix(batch.column(1))
            query, vector, score = _best(compared, query_ids, members, batch.column(0).to_numpy(), k)
            strings = forest.strings(members[vector])
            yield pa.RecordBatch.from_arrays([pa.array(query), batch.column(0).take(pa.array(vector)), pa.array(score),
                                              pa.array(list(strings), pa.list_(pa.int64()))], names=["query", "vec_id", "score", "strings"])

    near = vectors.mapInArrow(compare, "query bigint, vec_id bigint, score double, strings array<bigint>")
    true = R.top_k_per_group(near, ["query"], k, [F.col("score").desc(), F.col("vec_id").asc()]).select("query", "strings").toArrow()
    if not len(true):
        return np.inf
    strings = forest.strings(compared, queries=True)
    query = true["query"].to_numpy()
    differs = _matrix(true["strings"].combine_chunks()).astype(np.int64) ^ strings[query]
    shared = BITS - np.ceil(np.log2(differs + 1)).astype(np.int64).min(axis=1)
    wanted = float(k)
    while wanted < forest.rows * len(forest.sample):
        if (shared >= forest.levels(strings, wanted)[query]).mean() >= RECALL:
            return wanted
        wanted *= 1.25
    return np.inf


def _index(forest: Forest, whole: bool) -> Callable:
    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each vector and tree, with the section of its string."""
        for batch in batches:
            strings = forest.strings(_matrix(batch.column(1)))
            for tree in range(strings.shape[1]):
                own = strings[:, tree]
                columns = [pa.array(np.full(len(own), tree, np.int32)), pa.array(own >> (BITS - forest.section_bits))]
                yield pa.RecordBatch.from_arrays(columns + ([pa.array(own), *batch.columns] if whole else []),
                                                 names=["tree", "section", "string", "vec_id", "embedding"][:5 if whole else 2])

    return index


def _route(forest: Forest, whole: bool) -> Callable:
    def route(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each query, tree and section below the query's node."""
        for batch in batches:
            strings = forest.strings(_matrix(batch.column(1)), queries=True)
            levels = forest.levels(strings, forest.wanted)
            width = 1 << np.maximum(0, forest.section_bits - levels)
            rows = np.repeat(np.arange(len(levels)), width)
            nth = np.arange(len(rows)) - np.repeat(np.cumsum(width) - width, width)
            for tree in range(strings.shape[1]):
                section = (strings[:, tree] >> (BITS - forest.section_bits)) // width * width
                columns = [pa.array(np.full(len(rows), tree, np.int32)), pa.array(section[rows] + nth)]
                if whole:
                    columns += [pa.array(strings[rows, tree]), pa.array(levels[rows]), *[c.take(pa.array(rows)) for c in batch.columns]]
                yield pa.RecordBatch.from_arrays(columns, names=["tree", "section", "string", "level", "vec_id", "embedding"][:len(columns)])

    return route


def _compare_section(k: int) -> Callable:
    def compare(queries: pa.Table, members: pa.Table) -> pa.Table:
        found = []
        if len(queries) and len(members):
            members, queries = members.sort_by("string").combine_chunks(), queries.sort_by([("level", "ascending"), ("string", "ascending")])
            ids, vectors = members["vec_id"].to_numpy(), _matrix(members["embedding"].combine_chunks())
            query_ids, wanted = queries["vec_id"].to_numpy(), _matrix(queries["embedding"].combine_chunks())
            size = 1 << (BITS - queries["level"].to_numpy())
            low = queries["string"].to_numpy() // size * size
            start, end = (np.searchsorted(members["string"].to_numpy(), bound) for bound in (low, low + size))
            edges = np.flatnonzero(np.diff(start, prepend=-1) | np.diff(end, prepend=-1)).tolist()
            for first, last in zip(edges, [*edges[1:], len(start)], strict=True):
                below = slice(start[first], end[first])
                for at in range(first, last if start[first] < end[first] else first, QUERIES_AT_ONCE):
                    some = slice(at, min(last, at + QUERIES_AT_ONCE))
                    query, vector, score = _best(wanted[some], query_ids[some], vectors[below], ids[below], k)
                    found.append((query_ids[some][query], ids[below][vector], score))
        columns = [np.concatenate(column) for column in zip(*found, strict=True)] if found else [np.array([], np.int64)] * 2 + [np.array([])]
        return pa.table(columns, names=["query_id", "vec_id", "score"])

    return compare


def nearest(vectors: DataFrame, queries: DataFrame, k: int, section_rows: int = SECTION_ROWS) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` vectors found nearest to each query.

    Both tables have ``vec_id`` and ``embedding``.  The score is the inner
    product of the original vectors in double precision; ties go to the smaller
    ``vec_id``.  Vectors with the query's own id are no neighbours.  Null and
    zero vectors, those with a component that isn't a finite number, those of
    another length than most and rows without an id take no part.  Rows that
    share a ``vec_id`` give it the score of the best of them.
    """
    lengths = vectors.where(usable(F.col("embedding"))).groupBy(F.size("embedding").alias("size")).agg(
        F.count(F.lit(1)).alias("rows"), F.max(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x)).alias("square"))
    common = lengths.orderBy(F.desc("rows"), "size").first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    vectors = _without_spare_copies(_comparable(vectors, common["size"]), k)
    queries = _comparable(queries, common["size"])
    planes = np.random.default_rng(1).standard_normal((common["size"] + 1, TREES * BITS))
    section_bits = min(BITS, max(0, int(np.ceil(np.log2(common["rows"] / section_rows)))))
    forest = Forest(planes, float(np.sqrt(common["square"])), common["rows"], section_bits, np.zeros((TREES, 0), np.int64))
    sample = _sampled(vectors, common["rows"], SAMPLE_ROWS).toArrow()
    forest.sample = np.sort(forest.strings(_matrix(sample["embedding"].combine_chunks())).T, axis=1)
    forest.wanted = _measured(forest, vectors, _sampled(queries, queries.count(), MEASURED_QUERIES).toArrow(), k)

    place = ["tree", "section"]
    sizes = [rows.mapInArrow(send(forest, False), "tree int, section bigint").groupBy(*place).agg(
        F.ceil(F.count(F.lit(1)) / section_rows).cast("int").alias(name))
        for rows, send, name in ((vectors, _index, "parts"), (queries, _route, "query_parts"))]
    crowded = stored(sizes[0].join(sizes[1], place).where((F.col("parts") > 1) | (F.col("query_parts") > 1)))

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Rows of a crowded section in one of its own parts, once for each part of the other side."""
        rows = rows.join(crowded, place, "left")
        part = F.pmod(F.xxhash64("vec_id"), F.coalesce(own, F.lit(1)))
        return (rows.withColumn(f"_{own}", part).withColumn(f"_{other}", F.explode(F.sequence(F.lit(0), F.coalesce(other, F.lit(1)) - 1)))
                .withColumn(f"_{other}", F.col(f"_{other}").cast("bigint")).drop("parts", "query_parts"))

    members = dealt(vectors.mapInArrow(_index(forest, True), "tree int, section bigint, string bigint, vec_id bigint, embedding array<float>"),
                    "parts", "query_parts")
    routed = dealt(queries.mapInArrow(
        _route(forest, True), "tree int, section bigint, string bigint, level bigint, vec_id bigint, embedding array<float>"),
        "query_parts", "parts")
    task = [*place, "_parts", "_query_parts"]
    found = (routed.groupBy(*task).cogroup(members.groupBy(*task))
             .applyInArrow(_compare_section(k), "query_id bigint, vec_id bigint, score double"))
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    ranked = R.top_k_per_group(best, ["query_id"], k, [F.col("score").desc(), F.col("vec_id").asc()])
    return ranked.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
