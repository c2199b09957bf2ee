"""Spelling variants: words one edit apart, and for each rare word the common word it is probably meant to be.

The vocabulary is too large to compare pairwise and too large to send to every
task, but a Bloom filter of it is small.  Every task generates the edits of its
words (a letter left out or replaced; an insertion is the same pair seen from
the other word) and looks their hashes up in a broadcast filter.  Only edits the
filter lets through are spelled out and shuffled to an exact join with the
vocabulary, which removes the filter's false positives.

The filter has a shard for each word length and keeps a word's bits in one
64-bit cell, so a lookup reads one number.  Hashes are polynomials of the letters:
an edit's hash follows from the word's by one multiplication.  A vocabulary
beyond ``FILTER_WORDS`` is searched in several rounds, each with the filter of a
part of it, so a broadcast never grows beyond about 4 bytes times that number.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagweave.llm.texts import utf8
from tagweave.session import stored

MIN_LETTERS = 7  # shorter words have too many chance neighbours
MIN_COUNT = 2  # occurrences below which a word isn't looked at
MUCH_MORE = 10  # how many times as frequent a word's standard form is at least
FILTER_WORDS = 1 << 22  # words in one broadcast filter
CELL_WORDS = 2  # words to a 64-bit cell of the filter, on average
HASH_BITS = 4  # bits a word sets in its cell
WORDS_AT_ONCE = 512  # keeps the edits of a letter's place in the processor's cache
COUNTED_AT_ONCE = 1 << 18  # different words a task counts before it passes the counts on

WORD = re.compile("[A-Za-z\u00C0-\u00FF]+")
BASE = 0x9E3779B97F4A7C15  # any odd number has an inverse modulo 2**64
INVERSE = np.uint64(pow(BASE, -1, 1 << 64))


def vocabulary(documents: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n``: the words of all texts with their occurrences.

    A word is a run of letters up to U+00FF with A-Z in lower case.  Null and
    empty texts have none.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()

        def counted() -> pa.RecordBatch:
            words = {word: n for word, n in counts.items() if len(word) >= min_letters}
            counts.clear()
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(words.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in utf8(batch.column(0)):
                counts.update(WORD.findall(text.lower().decode()))
                if len(counts) > COUNTED_AT_ONCE:
                    yield counted()
        yield counted()

    return (documents.select("text").mapInArrow(count, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def _powers(length: int) -> np.ndarray:
    return np.array([pow(BASE, i, 1 << 64) for i in range(length + 1)], np.uint64)


def _by_length(words: pa.Array) -> Iterator[np.ndarray]:
    """Letters of the words, one matrix of at most ``WORDS_AT_ONCE`` rows at a time for words of equal length."""
    texts = np.array([word.encode("latin-1") for word in words.to_pylist()], object)
    lengths = np.array([len(text) for text in texts], np.int64)
    for length in np.unique(lengths):
        same = texts[lengths == length]
        for start in range(0, len(same), WORDS_AT_ONCE):
            some = same[start:start + WORDS_AT_ONCE]
            yield np.frombuffer(b"".join(some), np.uint8).reshape(len(some), length).astype(np.uint64)


def _mixed(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)


def _cell(mixed: np.ndarray, cells: int) -> np.ndarray:
    return (mixed >> np.uint64(32)) * np.uint64(cells) >> np.uint64(32)


def _bit(mixed: np.ndarray, nth: int) -> np.ndarray:
    """Number of a hash's ``nth`` bit in its cell."""
    return mixed >> np.uint64(2 + 6 * nth) & np.uint64(63)


def _round(hashes: np.ndarray, rounds: int) -> np.ndarray:
    """The round in which a word is in the filter."""
    return (hashes >> np.uint64(40)) % np.uint64(rounds)


def _filter(words: DataFrame, sizes: dict[int, int], nth: int, rounds: int) -> dict[int, np.ndarray]:
    """Bloom filter of the words of one round: an array of cells for each word length."""
    def fill(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for letters in _by_length(batch.column(0)):
                length = letters.shape[1]
                hashes = (letters * _powers(length)[:-1]).sum(1, dtype=np.uint64)
                mixed = _mixed(hashes[_round(hashes, rounds) == nth])
                bits = np.bitwise_or.reduce([np.uint64(1) << _bit(mixed, i) for i in range(HASH_BITS)])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(bits), length, np.int32)), pa.array(
                    _cell(mixed, sizes[length]).view(np.int64)), pa.array(bits.view(np.int64))], names=["length", "cell", "bits"])

    cells = (words.select("word").mapInArrow(fill, "length int, cell bigint, bits bigint")
             .groupBy("length", "cell").agg(F.bit_or("bits").alias("bits")).toArrow())
    length, cell, bits = (column.to_numpy() for column in cells.columns)
    shards = {}
    for each, size in sizes.items():
        shards[each] = np.zeros(size, np.uint64)
        own = length == each
        shards[each][cell[own]] = bits[own].view(np.uint64)
    return shards


def _edits(letters: np.ndarray, alphabet: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Edits of words of one length: the place, the new length, hashes, which of them count, and the letters put in.

    Each pair of neighbours comes up once: a letter is only replaced by a later
    one, and of equal letters in a row only the first is left out.
    """
    length = letters.shape[1]
    powers = _powers(length)
    terms = letters * powers[:-1]
    upto = np.cumsum(terms, axis=1, dtype=np.uint64)
    whole = upto[:, -1]
    for at in range(length):
        yield at, length, (whole - terms[:, at])[:, None] + alphabet * powers[at], letters[:, at, None] < alphabet, alphabet
        rest = upto[:, at] - terms[:, at] + (whole - upto[:, at]) * INVERSE
        first = letters[:, at] != letters[:, at - 1] if at else np.ones(len(letters), bool)
        yield at, length - 1, rest[:, None], first[:, None], np.zeros(1, np.uint64)


def _probe(shards: Broadcast, alphabet: np.ndarray, nth: int, rounds: int):
    def probe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for letters in (letters for batch in batches for letters in _by_length(batch.column(0))):
            words, likely = [], []
            for at, length, hashes, counts, inserted in _edits(letters, alphabet):
                if (cells := shards.value.get(length)) is None:
                    continue
                mixed = _mixed(hashes)
                held = cells[_cell(mixed, len(cells))]
                row, put = np.nonzero((held >> _bit(mixed, 0)) & counts)  # most edits fail at the first bit
                mixed, held = mixed[row, put], held[row, put]
                found = _round(hashes[row, put], rounds) == nth
                for i in range(1, HASH_BITS):
                    found &= (held >> _bit(mixed, i) & np.uint64(1)).astype(bool)
                for word, new in zip(letters[row[found]].astype(np.uint8), inserted[put[found]].tolist(), strict=True):
                    text = word.tobytes().decode("latin-1")
                    words.append(text)
                    likely.append(text[:at] + (chr(new) if new else "") + text[at + 1:])
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(likely, pa.string())], names=["word", "near"])

    return probe


def near_words(words: DataFrame, filter_words: int = FILTER_WORDS) -> DataFrame:
    """``word``, ``near`` and ``near_n``: every pair of words one inserted, deleted or replaced letter apart, both ways round.

    ``words`` has different values of ``word``, of letters as in
    :func:`vocabulary`, and their ``n``.
    """
    counts = {row["length"]: row["words"] for row in
              words.groupBy(F.length("word").alias("length")).agg(F.count(F.lit(1)).alias("words")).collect()}
    alphabet = np.array(sorted(ord(row[0]) for row in words.select(F.explode(F.split("word", ""))).distinct().collect()), np.uint64)
    rounds = max(1, -(-sum(counts.values()) // filter_words))
    sizes = {length: n // (CELL_WORDS * rounds) + 1 for length, n in counts.items()}
    context = words.sparkSession.sparkContext
    likely = []
    for nth in range(rounds):
        shards = context.broadcast(_filter(words, sizes, nth, rounds))
        likely.append(stored(words.select("word").mapInArrow(_probe(shards, alphabet, nth, rounds), "word string, near string")))
        shards.unpersist()
    pairs = (reduce(DataFrame.unionByName, likely).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
             .join(words, "word"))
    return (pairs.select(F.explode(F.array(
        F.struct(F.col("word"), F.col("near"), F.col("near_n")),
        F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))).alias("_pair"))
        .select("_pair.*"))


def _last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where following each word's ``root`` ends; a form is always more frequent than its word."""
    while True:
        forms = stored(forms)
        onward = forms.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        if forms.join(onward, "root", "left_semi").isEmpty():
            return forms
        forms = forms.join(onward, "root", "left").select("word", F.coalesce("_next", "root").alias("root"))


def spelling_variants(words: DataFrame, much_more: int = MUCH_MORE, filter_words: int = FILTER_WORDS) -> DataFrame:
    """Every word with its standard form and the group of variants it belongs to.

    ``words`` comes from :func:`vocabulary`.  ``form`` is the most frequent near
    word (ties: the first by code point), if it is at least ``much_more`` times
    as frequent as the word itself, else null.  ``root`` is the last of the forms
    that lead on from the word, or the word itself; words of one root are
    variants of each other.  Also ``n``, ``n_near`` (number of near words) and
    ``form_n``.
    """
    words = stored(words)
    near = (near_words(words, filter_words).groupBy("word")
            .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("_best")))
    form_n = -F.col("_best.less")
    common = form_n >= much_more * F.col("n")
    formed = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(common, F.col("_best.near")).alias("form"), F.when(common, form_n).alias("form_n")))
    roots = _last_forms(formed.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root")))
    return (formed.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
