"""Benchmark decontamination: find benchmark passages in training texts with suffix arrays.

Training texts are indexed where they lie: each shard, a batch of documents
inside a task, gets a suffix array over its words.  Every suffix of every
benchmark item is then binary-searched in each shard, one word deeper at a
time, which gives the places of all its windows and, from windows that follow
each other, the longest verbatim matches.  Texts are never shuffled.

Only words that occur in the benchmark can match, so a suffix array holds just
the runs of such words that are long enough for a window.

Benchmark items travel to the tasks in blocks of limited size.  A benchmark of
one block needs one pass over the documents; a larger one takes a pass per block.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagweave.llm.texts import unused, utf8
from tagweave.session import stored

WINDOW_WORDS = 10
BLOCK_BYTES = 16 << 20  # benchmark text sent to the tasks at a time

FOUND = ("struct<n_words:bigint,ranges:array<struct<start:bigint,end:bigint>>,"
         "matches:array<struct<item_id:string,start:bigint,n_words:bigint>>>")

# Words are runs of digits, letters and anything beyond ASCII, with A-Z in lower case.
_FOLD = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def words_of(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text."""
    return text.translate(_FOLD).split()


@dataclass(frozen=True)
class Block:
    """Benchmark items as numbered words, one item after the other.

    ``suffixes`` are the places in ``words`` where a window starts, ``ends``
    and ``widths`` the end of the item and the window's length for each, and
    ``items`` the position of its item in ``item_ids``.
    """

    vocabulary: dict[bytes, int]
    words: np.ndarray
    suffixes: np.ndarray
    ends: np.ndarray
    widths: np.ndarray
    items: np.ndarray
    item_ids: list[str]


def block_of(items: list[tuple[str, bytes]], width: int) -> Block:
    """Number the words of the items (id, UTF-8 text); items without words have no window."""
    vocabulary: dict[bytes, int] = {}
    words: list[int] = []
    parts = [np.empty((4, 0), np.int64)]
    for number, (_, text) in enumerate(items):
        own = [vocabulary.setdefault(word, len(vocabulary) + 1) for word in words_of(text)]
        if own:
            window = min(width, len(own))
            starts = np.arange(len(words), len(words) + len(own) - window + 1)
            parts.append(np.stack([starts, *(np.full(len(starts), x) for x in (len(words) + len(own), window, number))]))
        words += own
    suffixes, ends, widths, numbers = np.concatenate(parts, axis=1)
    return Block(vocabulary, np.array(words, np.int64), suffixes, ends, widths, numbers, [i for i, _ in items])


def suffix_array(words: np.ndarray, shortest: int) -> np.ndarray:
    """Starts of the suffixes of ``words`` in lexicographic order, by prefix doubling.

    0 is an unknown word that ends a suffix; suffixes that end within
    ``shortest`` words are left out.
    """
    breaks = np.flatnonzero(np.append(words, 0) == 0)
    run_ends = np.repeat(breaks, np.diff(breaks, prepend=-1))[:len(words)]
    run_starts = np.repeat(np.append(-1, breaks[:-1]) + 1, np.diff(breaks, prepend=-1))[:len(words)]
    inside = np.flatnonzero((run_ends - run_starts >= shortest) & (words > 0))
    if not len(inside):
        return inside
    left = run_ends[inside] - inside  # words up to the end of the run
    _, rank = np.unique(words[inside], return_inverse=True)
    rank, step = rank + 1, 1
    while step < left.max() and rank.max() < len(rank):
        # Runs are contiguous in ``inside``, so the suffix ``step`` words on lies ``step`` places on.
        onward = np.where(left > step, np.roll(rank, -step), 0)
        _, rank = np.unique(rank * (len(rank) + 1) + onward, return_inverse=True)
        rank, step = rank + 1, 2 * step
    order = np.argsort(rank, kind="stable")
    return inside[order[left[order] >= shortest]]


def _bound(words: np.ndarray, array: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int,
           wanted: np.ndarray) -> np.ndarray:
    """First place in each [low, high) whose suffix has at least ``wanted`` as its word number ``depth``."""
    low, high = low.copy(), high.copy()
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        less = words[array[middle] + depth] < wanted[open_]
        low[open_[less]] = middle[less] + 1
        high[open_[~less]] = middle[~less]
    return low


def occurrences(words: np.ndarray, block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Places of every benchmark window in ``words``: (index of the suffix, start in ``words``)."""
    array = suffix_array(words, int(block.widths.min(initial=1 << 30)))
    words = np.append(words, 0)
    live = np.arange(len(block.suffixes))
    low, high = np.zeros(len(live), np.int64), np.full(len(live), len(array))
    found = [np.empty((3, 0), np.int64)]
    depth = 0
    while len(live):
        wanted = block.words[block.suffixes[live] + depth]
        low = _bound(words, array, low, high, depth, wanted)
        high = _bound(words, array, low, high, depth, wanted + 1)
        depth += 1
        live, low, high = live[low < high], low[low < high], high[low < high]
        full = block.widths[live] == depth
        found.append(np.stack([live[full], low[full], high[full]]))
        live, low, high = live[~full], low[~full], high[~full]
    suffix, low, high = np.concatenate(found, axis=1)
    size = high - low
    offsets = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    return np.repeat(suffix, size), array[np.repeat(low, size) + offsets]


def search(texts: list[bytes] | pa.Array, block: Block) -> list[dict]:
    """What the shard ``texts`` holds of the benchmark block: a ``FOUND`` value for each text."""
    number = block.vocabulary.get
    parts, sizes = [], []
    for text in utf8(texts) if isinstance(texts, pa.Array) else texts:
        own = words_of(text)
        parts.append(np.fromiter((number(word, 0) for word in own), np.int64, len(own)))
        parts.append(np.zeros(1, np.int64))  # no match runs on into the next text
        sizes.append(len(own))
    result = [{"n_words": size, "ranges": [], "matches": []} for size in sizes]
    if not sizes:
        return result
    starts = np.cumsum([0, *[size + 1 for size in sizes]])
    suffix, at = occurrences(np.concatenate(parts), block)

    # Hit words: the union of all windows, as ranges.
    change = np.zeros(starts[-1] + 1, np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + block.widths[suffix], -1)
    edges = np.flatnonzero(np.diff((np.cumsum(change) > 0).astype(np.int8), prepend=0, append=0))
    for start, end in edges.reshape(-1, 2).tolist():
        text = int(np.searchsorted(starts, start, "right")) - 1
        result[text]["ranges"].append({"start": start - int(starts[text]), "end": end - int(starts[text])})

    # Windows that follow each other in item and text are one longer match.
    order = np.lexsort((at, at - block.suffixes[suffix]))
    suffix, at = suffix[order], at[order]
    item, shift = block.items[suffix], at - block.suffixes[suffix]
    new = np.ones(len(at), bool)
    new[1:] = (shift[1:] != shift[:-1]) | (at[1:] != at[:-1] + 1) | (item[1:] != item[:-1])
    first = np.flatnonzero(new)
    length = np.diff(np.append(first, len(at))) - 1 + block.widths[suffix[first]]
    text = np.searchsorted(starts, at[first], "right") - 1
    longest = np.lexsort((at[first], -length, item[first], text))
    previous = (-1, -1)
    for k in longest.tolist():
        if (int(text[k]), int(item[first[k]])) != previous:
            previous = int(text[k]), int(item[first[k]])
            result[previous[0]]["matches"].append({
                "item_id": block.item_ids[previous[1]], "start": int(at[first[k]] - starts[previous[0]]),
                "n_words": int(length[k])})
    return result


def _union_length(ranges: Column) -> Column:
    """Number of words in the union of the ranges."""
    start = F.struct(F.lit(0).cast("bigint").alias("end"), F.lit(0).cast("bigint").alias("total"))
    return F.aggregate(F.array_sort(ranges), start, lambda seen, r: F.struct(
        F.greatest(seen["end"], r["end"]).alias("end"),
        (seen["total"] + F.greatest(F.lit(0), r["end"] - F.greatest(r["start"], seen["end"]))).alias("total")),
        lambda seen: seen["total"])


_FOUND_TYPE = pa.struct([
    ("n_words", pa.int64()),
    ("ranges", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
    ("matches", pa.list_(pa.struct([("item_id", pa.string()), ("start", pa.int64()), ("n_words", pa.int64())]))),
])


def _found(block: Broadcast[Block]) -> Callable[[Column], Column]:
    @F.arrow_udf(FOUND)
    def found(texts: pa.Array) -> pa.Array:
        return pa.array(search(texts, block.value), _FOUND_TYPE)

    return found


def find_benchmark(documents: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS,
                   block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``documents`` with what each text holds of the benchmark (item_id, text).

    A window is ``width`` consecutive words of an item, or the whole item if it
    is shorter.  Adds ``n_words``, ``n_hit`` (words inside any window found)
    and ``matches``: for each item found, the longest verbatim match with its
    first word's position.  Null texts have no words; items without words match
    nothing; an item without an id is listed as an empty string.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = 1 + int(total) // block_bytes
    documents = documents.drop("n_words", "n_hit", "matches")
    columns = unused(documents, *[f"_found{number}" for number in range(n_blocks)])
    for number, column in enumerate(columns):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == number).toArrow()
        block = documents.sparkSession.sparkContext.broadcast(
            block_of(list(zip(own["item_id"].to_pylist(), utf8(own["text"].combine_chunks()), strict=True)), width))
        documents = documents.withColumn(column, _found(block)(F.col("text")))
        if n_blocks > 1:
            documents = stored(documents)  # a task holds one block at a time
    every = [F.col(column) for column in columns]
    return (documents.withColumn("n_words", every[0]["n_words"])
            .withColumn("n_hit", _union_length(F.concat(*[each["ranges"] for each in every])))
            .withColumn("matches", F.concat(*[each["matches"] for each in every]))
            .drop(*columns))


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """The documents that hold no benchmark window, with their columns unchanged."""
    found = find_benchmark(documents.select(F.struct("*").alias("_row"), "text"), benchmark, width)
    return found.where(F.col("n_hit") == 0).select("_row.*")
