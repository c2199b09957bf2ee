"""SimHash near-dedup: documents whose fingerprints differ in few bits, found with a Gray-order index.

A 64-bit fingerprint summarises the word shingles of a text, so near copies get
fingerprints that differ in few bits.  Links between *all* fingerprints within
``max_distance`` bits are found with a hierarchical index:

* Upper nodes factor out shared masked bits.  The free bits are cut into
  ``max_distance + 1`` parts; two fingerprints within the distance agree on at
  least one whole part, so they meet under the node of that part.  A node that
  holds too many fingerprints is split again on its remaining free bits, which
  spreads one crowded neighbourhood over many tasks.
* Under an upper node, fingerprints are sorted by Gray rank, which puts similar
  ones side by side, and runs of them form a tree.  A tree node knows the bits
  all its members share; a search adds up differences on those bits on the way
  down and leaves a whole group as soon as the sum passes the distance.

Equal fingerprints count once, so a thousand exact copies cost as much as one.
Each search keeps a spanning forest of the links it finds, not every pair, and
connected components of those links are the groups of near copies.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tagweave.llm.texts import unused, utf8
from tagweave.operators.graph import connected_components
from tagweave.session import stored

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
NODE_FINGERPRINTS = 1024  # an upper node with more fingerprints is split again
FANOUT = 8  # children of a tree node
_SHINGLES_AT_ONCE = 1 << 15
_ALL_BITS = (1 << 64) - 1


def text_fingerprint(text: bytes, width: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text: a bit is set if more than half of the shingle hashes set it.

    A-Z are lower-cased; a text with fewer than ``width`` words is one shingle,
    and one without words gets 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    parts = zip(*(words[i:] for i in range(width)), strict=False) if len(words) >= width else [words]
    hashes = map(partial(xxh64_intdigest, seed=42), map(b" ".join, parts))
    counts, n = np.zeros(64, np.int64), 0
    while len(some := np.fromiter(islice(hashes, _SHINGLES_AT_ONCE), np.uint64)):
        counts += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        n += len(some)
    return int(np.packbits(counts * 2 > n, bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column | str, width: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as a signed 64-bit number; null counts as an empty text."""
    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([text_fingerprint(each, width) for each in utf8(texts)], np.uint64).view(np.int64))

    return simhash(text)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the Gray sequence, where neighbours differ in one bit."""
    ranks = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> np.uint64(shift)
    return ranks


def near_pairs(codes: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j), i < j, of all codes at most ``max_distance`` bits apart.

    ``codes`` should be in Gray order: the result doesn't depend on it, but
    pruning does.
    """
    patterns, shared = [codes], [np.full(len(codes), _ALL_BITS, np.uint64)]
    while len(patterns[-1]) > FANOUT:
        starts = np.arange(0, len(patterns[-1]), FANOUT)
        first = patterns[-1][starts]
        differs = patterns[-1] ^ np.repeat(first, FANOUT)[:len(patterns[-1])]
        patterns.append(first)
        shared.append(np.bitwise_and.reduceat(shared[-1] & ~differs, starts))
    query = np.repeat(np.arange(len(codes)), len(patterns[-1]))
    node = np.tile(np.arange(len(patterns[-1])), len(codes))
    differences = np.zeros(len(query), np.uint8)
    counted = np.zeros(len(query), np.uint64)
    for level in range(len(patterns) - 1, -1, -1):
        bits = shared[level][node]
        differences = differences + np.bitwise_count((codes[query] ^ patterns[level][node]) & bits & ~counted)
        last = (node + 1) * FANOUT ** level - 1
        keep = np.flatnonzero((differences <= max_distance) & (last > query))
        query, node, differences, counted = query[keep], node[keep], differences[keep], bits[keep]
        if level:
            query, differences, counted = (np.repeat(x, FANOUT) for x in (query, differences, counted))
            node = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            inside = np.flatnonzero(node < len(patterns[level - 1]))
            query, node, differences, counted = query[inside], node[inside], differences[inside], counted[inside]
    return query, node


def _forest(codes: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Each code that has a link, with the first code of its component among ``codes``."""
    codes = codes[np.argsort(gray_rank(codes))]
    a, b = near_pairs(codes, max_distance)
    root = np.arange(len(codes))
    while True:
        least = np.minimum(root[a], root[b])
        following = root.copy()
        np.minimum.at(following, a, least)
        np.minimum.at(following, b, least)
        following = following[following]
        if (following == root).all():
            break
        root = following
    linked = np.flatnonzero(root != np.arange(len(codes)))
    return codes[linked], codes[root[linked]]


def _search_nodes(max_distance: int):
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links under each upper node; rows come sorted by node, and a node may span batches."""
        rest = np.empty((0, 3), np.int64)
        for batch in chain(batches, [None]):
            rows = rest if batch is None else np.concatenate(
                [rest, np.column_stack([batch.column(i).to_numpy() for i in range(3)])])
            changes = np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(axis=1)) + 1
            edges = [0, *changes.tolist(), len(rows)]
            ended = len(edges) - 1 if batch is None else len(edges) - 2
            found = [_forest(np.ascontiguousarray(rows[start:end, 2]).view(np.uint64), max_distance)
                     for start, end in zip(edges[:ended], edges[1:ended + 1], strict=True) if end - start > 1]
            rest = rows[edges[ended]:] if batch is not None else rows[:0]
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(side).view(np.int64)) for side in zip(*found, strict=True)], names=["a", "b"])

    return search


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _split(mask: int, parts: int) -> list[int]:
    """``mask`` extended by each of ``parts`` nearly equal runs of its free bits."""
    free = [bit for bit in range(63, -1, -1) if not mask >> bit & 1]
    return [mask | sum(1 << bit for bit in run.tolist()) for run in np.array_split(np.array(free), parts)]


def near_links(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE,
               node_fingerprints: int = NODE_FINGERPRINTS) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values within ``max_distance`` bits.

    The links are a spanning forest per index node: two fingerprints within the
    distance are always connected, directly or through others.
    """
    parts = max_distance + 1

    def under(rows: DataFrame, masks: dict[int, list[int]]) -> DataFrame:
        """The rows of each parent mask under the nodes of its child masks."""
        children = F.array()
        for parent, own in masks.items():
            own_masks = F.array(*[F.lit(_signed(mask)) for mask in own])
            children = own_masks if len(masks) == 1 else F.when(F.col("mask") == _signed(parent), own_masks).otherwise(children)
        return (rows.select("fingerprint", F.explode(children).alias("mask"))
                .select("mask", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("pattern"), "fingerprint"))

    masks = {0: _split(0, parts)}
    rows = under(fingerprints.withColumn("mask", F.lit(0).cast("bigint")), masks)
    settled = []
    while True:
        crowded = stored(rows.groupBy("mask", "pattern").agg(F.count(F.lit(1)).alias("size"))
                         .where(F.col("size") > node_fingerprints).drop("size"))
        if crowded.isEmpty():
            settled.append(rows)
            break
        settled.append(rows.join(crowded, ["mask", "pattern"], "left_anti"))
        masks = {mask: _split(mask, parts) for own in masks.values() for mask in own}
        rows = stored(under(rows.join(crowded, ["mask", "pattern"], "left_semi"), masks))
    nodes = settled[0]
    for more in settled[1:]:
        nodes = nodes.unionByName(more)
    return (nodes.repartition("mask", "pattern").sortWithinPartitions("mask", "pattern")
            .mapInArrow(_search_nodes(max_distance), "a bigint, b bigint"))


def _groups(prints: DataFrame, max_distance: int) -> DataFrame:
    """Each ``fingerprint`` with its ``group``, the group's smallest fingerprint, and its ``component_id``."""
    owners = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    linked = connected_components(near_links(owners.select("fingerprint"), max_distance), "a", "b")
    named = linked.join(owners, F.col("node") == F.col("fingerprint"))
    smallest = stored(named.groupBy("component").agg(F.min("first_id").alias("component_id")))
    moved = linked.join(smallest, "component").select(F.col("node").alias("fingerprint"), "component", "component_id")
    return stored(owners.join(moved, "fingerprint", "left")
                  .select("fingerprint", F.coalesce("component", "fingerprint").alias("group"),
                          F.coalesce("component_id", "first_id").alias("component_id")))


def near_copy_groups(documents: DataFrame, width: int = SHINGLE_WORDS,
                     max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` that links of at most
    ``max_distance`` bits reach, the document itself included.  Null ids are
    ignored in that minimum.  Repeated rows give repeated results.
    """
    prints = stored(documents.select("doc_id", fingerprint("text", width).alias("fingerprint")))
    return prints.join(_groups(prints, max_distance), "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(documents: DataFrame, width: int = SHINGLE_WORDS,
                       max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The documents without near copies: one row of each group stays, that with the smallest ``doc_id``.

    Columns are unchanged.  A null id comes after all others, and among rows of
    one id a hash of their columns decides, so ids may repeat or be missing.
    """
    # Spark can't hash maps.
    row_hash = F.xxhash64(*[F.col(f"`{name}`") for name, kind in documents.dtypes if "map<" not in kind])
    prints = stored(documents.select("doc_id", row_hash.alias("_hash"), fingerprint("text", width).alias("fingerprint")))
    first = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_hash")
    kept = stored(prints.join(_groups(prints, max_distance), "fingerprint").groupBy("group").agg(F.min(first).alias("_first"))
                  .select(F.col("_first.doc_id").alias("_kept_id"), F.col("_first._hash").alias("_kept_hash")))
    same = F.col("doc_id").eqNullSafe(F.col("_kept_id")) & (F.col("_hash") == F.col("_kept_hash"))
    repeated = stored(prints.join(kept, same, "left_semi").groupBy("doc_id", "_hash").agg(F.count(F.lit(1)).alias("rows"))
                      .where(F.col("rows") > 1).select(F.col("doc_id").alias("_kept_id"), F.col("_hash").alias("_kept_hash")))
    own_hash, kept_id, kept_hash = unused(documents, "_hash", "_kept_id", "_kept_hash")
    rows = documents.withColumn(own_hash, row_hash)
    kept, repeated = kept.toDF(kept_id, kept_hash), repeated.toDF(kept_id, kept_hash)
    same = F.col("doc_id").eqNullSafe(F.col(kept_id)) & (F.col(own_hash) == F.col(kept_hash))
    if repeated.isEmpty():
        return rows.join(kept, same, "left_semi").drop(own_hash)
    single = kept.join(repeated, kept[kept_id].eqNullSafe(repeated[kept_id])
                       & (kept[kept_hash] == repeated[kept_hash]), "left_anti")
    once = rows.join(repeated, same, "left_semi").dropDuplicates(["doc_id", own_hash])
    return rows.join(single, same, "left_semi").unionByName(once).drop(own_hash)
