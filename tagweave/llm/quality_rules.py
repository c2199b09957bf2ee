"""Quality rules: a learned decision list over document statistics.

Sequential covering learns an ordered list of readable rules from labelled
documents.  Each rule is a conjunction of thresholds on document statistics,
grown condition by condition on one part of the examples and pruned on the
other.  The list becomes a single Spark conditional expression, so applying it
is plain column arithmetic.

Two fixed rules come first: a document with fewer than ``MIN_WORDS`` words, or
with more than ``MAX_REPEAT_PERCENT`` percent of its words in repeated
eight-word windows, fails whatever the learned list says.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagweave.llm.texts import labelled_sample, unused, utf8

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW_WORDS = 8
SAMPLE_ROWS = 20_000  # labelled documents the list is learned from, at most about

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks", "n_echoes")

_SPACE = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
_MARKS = b"!?"
_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_CONTINUATION = bytes(range(0x80, 0xC0))  # UTF-8 bytes that start no code point
_MULTIPLIERS = np.random.default_rng(8).integers(1, 2 ** 63, WINDOW_WORDS, dtype=np.uint64)


def word_ids(words: list[bytes]) -> np.ndarray:
    """The words as small numbers, equal for equal words."""
    index = dict(zip(dict.fromkeys(words), range(1, len(words) + 1), strict=False))
    return np.fromiter(map(index.__getitem__, words), np.uint64, len(words))


def repeated_window_words(ids: np.ndarray, width: int = WINDOW_WORDS) -> int:
    """Words inside ``width``-word windows that occur at least twice in the text, the first included."""
    n = len(ids) - width + 1
    if n < 2:
        return 0
    hashes = np.zeros(n, np.uint64)
    for k in range(width):
        hashes += ids[k:k + n] * _MULTIPLIERS[k]
    ordered = np.sort(hashes)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):  # different hashes prove different windows
        return 0
    starts = np.flatnonzero(np.isin(hashes, twice)).tolist()
    windows = [ids[i:i + width].tobytes() for i in starts]
    seen = Counter(windows)
    covered = np.zeros(len(ids) + 1, np.int64)
    for start, window in zip(starts, windows, strict=True):
        if seen[window] > 1:
            covered[start] += 1
            covered[start + width] -= 1
    return int((np.cumsum(covered) > 0).sum())


def text_counts(text: bytes) -> tuple[int, ...]:
    """The counts of one UTF-8 text, in the order of ``COUNTS``.

    Words are runs of anything but U+0020 and U+0009 to U+000D; a duplicate
    line holds a word and equals an earlier line; an echo is a word equal to
    the one before it.
    """
    words = text.split()
    ids = word_ids(words)
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]

    def count(kinds: bytes) -> int:
        return len(text) - len(text.translate(None, kinds))

    return (len(words), len(text.translate(None, _SPACE + _CONTINUATION)), count(_SYMBOLS),
            len(lines) - len(set(lines)), repeated_window_words(ids), count(_UPPER), count(_MARKS),
            int((ids[1:] == ids[:-1]).sum()))


def counts_of(text: Column | str) -> Column:
    """``text_counts`` of a text column as a struct; null counts as an empty text."""
    @F.arrow_udf("struct<" + ",".join(f"{name}:bigint" for name in COUNTS) + ">")
    def counts(texts: pa.Array) -> pa.Array:
        table = np.array([text_counts(each) for each in utf8(texts)], dtype=np.int64).reshape(-1, len(COUNTS))
        return pa.StructArray.from_arrays([pa.array(column) for column in table.T], names=list(COUNTS))

    return counts(text)


def with_counts(documents: DataFrame) -> DataFrame:
    """``documents`` with one long column per count; columns of those names are replaced."""
    documents = documents.drop(*COUNTS)
    [counts] = unused(documents, "_counts")
    return documents.withColumn(counts, counts_of("text")).select("*", f"{counts}.*").drop(counts)


def measures() -> dict[str, Column]:
    """The statistics that learned conditions may test, as expressions over the counts."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    chars = F.greatest(F.col("word_chars"), F.lit(1))
    return {
        "words": F.col("n_words").cast("double"),
        "chars_per_word": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "marks_per_word": F.col("n_marks") / words,
        "upper_share": F.col("n_upper") / chars,
        "repeat_share": F.col("n_repeat_words") / words,
        "echo_share": F.col("n_echoes") / words,
        "duplicate_lines_per_word": F.col("n_dup_lines") / words,
    }


def base_failed() -> Column:
    """True for documents that the fixed rules reject."""
    return ((F.col("n_words") < MIN_WORDS)
            | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEAT_PERCENT))


@dataclass(frozen=True)
class Condition:
    """``measure >= threshold``, or ``measure < threshold`` when ``below``."""

    measure: str
    below: bool
    threshold: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        values = table[self.measure]
        return values < self.threshold if self.below else values >= self.threshold

    def column(self) -> Column:
        value = measures()[self.measure]
        return value < self.threshold if self.below else value >= self.threshold

    def __str__(self) -> str:
        return f"{self.measure} {'<' if self.below else '>='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _covered(rule: Rule, table: dict[str, np.ndarray], size: int) -> np.ndarray:
    held = np.ones(size, bool)
    for condition in rule:
        held &= condition.holds(table)
    return held


def _best_condition(table: dict[str, np.ndarray], poor: np.ndarray) -> Condition | None:
    """The condition with the largest information gain over the rows given."""
    total, bad = len(poor), int(poor.sum())
    best, best_gain = None, 1e-9
    before = np.log2(bad / total)
    for measure, values in table.items():
        order = np.argsort(values, kind="stable")
        ranked = values[order]
        cuts = np.flatnonzero(ranked[1:] > ranked[:-1]) + 1
        bad_below = np.cumsum(poor[order])[cuts - 1]
        for below, hits, size in ((True, bad_below, cuts), (False, bad - bad_below, total - cuts)):
            with np.errstate(divide="ignore", invalid="ignore"):
                gain = np.where(hits > 0, hits * (np.log2(hits / size) - before), 0.0)
            if len(gain) and gain.max() > best_gain:
                at = int(gain.argmax())
                best_gain = float(gain[at])
                best = Condition(measure, below, float(ranked[cuts[at] - 1] + ranked[cuts[at]]) / 2)
    return best


def learn(table: dict[str, np.ndarray], poor: np.ndarray, min_precision: float = 0.8,
          max_conditions: int = 4, seed: int = 1) -> list[Rule]:
    """Learn an ordered list of rules that pick out poor documents.

    ``table`` holds one array per measure, ``poor`` marks the documents to
    catch.  Learning ends when no poor examples are left or the best new rule
    is right for less than ``min_precision`` of the pruning examples it covers.
    """
    rules: list[Rule] = []
    left = np.ones(len(poor), bool)
    random = np.random.default_rng(seed)
    while (poor & left).any() and (~poor & left).any():
        growing = left & (random.random(len(poor)) < 2 / 3)
        pruning = left & ~growing
        rule: Rule = ()
        inside = growing.copy()
        while len(rule) < max_conditions and (poor & inside).any() and (~poor & inside).any():
            condition = _best_condition({k: v[inside] for k, v in table.items()}, poor[inside])
            if condition is None:
                break
            rule += (condition,)
            inside &= condition.holds(table)

        def worth(candidate: Rule, on: np.ndarray = pruning) -> float:
            held = on & _covered(candidate, table, len(poor))
            return float((poor & held).sum() + 1) / float(held.sum() + 2)

        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule = rule[:-1]
        caught = left & _covered(rule, table, len(poor))
        tested = caught & pruning
        if not rule or not (poor & tested).any() or (poor & tested).sum() < min_precision * tested.sum():
            break
        rules.append(rule)
        left &= ~caught
    return rules


def train(documents: DataFrame, labels: DataFrame, max_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Learn rules from the documents that ``labels`` (doc_id, quality 0 or 1) marks.

    At most about ``max_rows`` labelled documents are read, and of them those
    that the fixed rules leave open.  Without poor examples the list is empty.
    """
    names = measures()
    rows = (with_counts(labelled_sample(documents.select("doc_id", "text"), labels, "quality", max_rows))
            .select(*(column.alias(name) for name, column in names.items()), (F.col("quality") == 0).alias("poor"),
                    base_failed().alias("failed")).toArrow())
    # Filtered here: Spark would move the filter below the join and count the words of every document for it.
    rows = rows.filter(pc.invert(rows["failed"]))
    return learn({name: rows[name].to_numpy() for name in names}, rows["poor"].to_numpy().astype(bool))


def verdict(rules: list[Rule]) -> Column:
    """The list as one expression: false for the first rule that holds, true if none does."""
    result = None
    for rule in rules:
        test = rule[0].column()
        for condition in rule[1:]:
            test = test & condition.column()
        result = F.when(test, F.lit(False)) if result is None else result.when(test, F.lit(False))
    return F.lit(True) if result is None else result.otherwise(F.lit(True))


def judge(documents: DataFrame, rules: list[Rule]) -> DataFrame:
    """``documents`` with their counts, ``base_failed`` and ``kept``."""
    return (with_counts(documents).withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & verdict(rules)))
