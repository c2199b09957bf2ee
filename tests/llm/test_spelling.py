"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tagweave.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(counts: dict[str, int]) -> dict[str, tuple]:
    forms = {}
    for word, n in counts.items():
        near = [(-m, other) for other, m in counts.items() if one_edit(word, other)]
        best = min(near, default=None)
        form = best[1] if best and -best[0] >= 10 * n else None
        forms[word] = (form, n, len(near), counts[form] if form else None)
    result = {}
    for word, (form, *rest) in forms.items():
        root = word
        while forms[root][0]:
            root = forms[root][0]
        result[word] = (form, root, *rest)
    return result


def made_up_words(seed: int) -> dict[str, int]:
    """Words of few letters, so that many are near each other, with doubled and accented letters."""
    pick = random.Random(seed)
    words = ["".join(pick.choice("abé÷ÿ") for _ in range(pick.randint(7, 9))) for _ in range(150)]
    words += [w[:i] + pick.choice("abzé") + w[i + pick.randint(0, 1):] for w in words for i in (0, 3, len(w) - 1)]
    return {w: 10 ** pick.randint(0, 4) * pick.randint(2, 9) for w in words if len(w) >= 7}


@pytest.mark.parametrize("filter_words", [1 << 22, 200])
def test_same_as_all_pairs(spark, filter_words):
    """A small filter makes several rounds."""
    counts = made_up_words(3)
    found = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n bigint"), filter_words=filter_words)
    rows = found.collect()
    assert len(rows) == len(counts)
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows} == expected(counts)
    assert any(r.root != r.form for r in rows if r.form)


def test_vocabulary_counts_whole_texts(spark):
    texts = [None, "", "  ", "Letters lettERS, letters9letters", "ÀLPHABET àlphabet ÀLPHABETĀàlphabet", "x" * 70_000 + " " + "x" * 70_000,
             "short short", "singular", "don't-separated separated", "letters " * 5000]
    found = {r.word: r.n for r in spelling.vocabulary(spark.createDataFrame([(t,) for t in texts], "text string")).collect()}
    words = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    assert found == {w: n for w, n in words.items() if len(w) >= 7 and n >= 2}


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n bigint")).isEmpty()
    assert spelling.vocabulary(spark.createDataFrame([(None,)], "text string")).isEmpty()
