"""Languages found in article texts, against declared languages and plain recounts."""

from __future__ import annotations

import json
import os
from collections import Counter

import pytest

from tagweave.operators import languages as L
from tagweave.sources import tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def articles(request, spark):
    return tables.market_articles(spark, os.path.join(os.environ["TEST_DATA_DIR"], request.param))


def test_held_out_articles_and_recount(articles):
    found = L.with_language(L.with_text(articles)).collect()
    test = [r for r in found if r.declared is not None and r.id % 5 == 0]
    assert sum(r.found == r.declared for r in test) >= 0.95 * len(test) > 0
    mentions = Counter((r.found, tag) for r in found for tag in r.tags)
    declared = Counter((r.declared, tag) for r in test for tag in r.tags)
    assigned = Counter((r.found, tag) for r in test for tag in r.tags)
    rows = L.popularity_by_language(articles).collect()
    assert {(r.language, r.tag): (r.mentions, r.test_declared, r.test_found) for r in rows} == {
        key: (mentions[key], declared[key], assigned[key]) for key in mentions.keys() | declared.keys()}
    assert len(rows) == len({(r.language, r.tag) for r in rows})


def made_up(spark, rows):
    """Made-up articles from (id, language, title, tags)."""
    return spark.createDataFrame([(i, language, json.dumps({"title": title, "tags": tags}))
                                  for i, language, title, tags in rows], tables.MARKET_ARTICLES)


WORDS = {"aa": "lalo malo", "bb": "krug trug", "cc": "щука жук"}


def test_declared_language_of_test_articles_is_never_learned(spark):
    learned = [(5 * i + 1, f" {language.upper()}\t", words, "x") for i in range(4) for language, words in WORDS.items()]
    wrong = [(5 * i, "zz", "lalo malo", "x, X ,,") for i in range(3)]
    rows = L.popularity_by_language(made_up(spark, learned + wrong)).collect()
    assert {(r.language, r.tag, r.mentions, r.test_declared, r.test_found) for r in rows} == {
        ("aa", "x", 10, 0, 6), ("bb", "x", 4, 0, 0), ("cc", "x", 4, 0, 0), ("zz", "x", 0, 6, 0)}


@pytest.mark.parametrize("at_once", [1, 2, 128])
def test_languages_learned_in_blocks(spark, at_once):
    learned = [(1, language, words, "x") for language, words in WORDS.items()]
    asked = [(2, None, "Malo", ""), (3, "", "TRUG!", None), (4, " ", "жук " * 50_000, "")]
    found = L.with_language(L.with_text(made_up(spark, learned + asked)), at_once=at_once).where("id > 1").collect()
    assert {r.id: (r.declared, r.found) for r in found} == {2: (None, "aa"), 3: (None, "bb"), 4: (None, "cc")}


def test_articles_without_text_or_languages(spark):
    rows = [(1, "aa", "12 + 3", "x"), (2, "aa", None, "x"), (3, None, "malo", "y")]
    broken = spark.createDataFrame([(4, "aa", "no json"), (5, "aa", None)], tables.MARKET_ARTICLES)
    articles = made_up(spark, rows).unionByName(broken)
    assert [tuple(r) for r in L.popularity_by_language(articles).collect()] == [(None, "y", 1, 0, 0)]
    assert L.popularity_by_language(articles.limit(0)).isEmpty()


def test_runs_of_letters():
    assert len(L.letter_runs("")) == len(L.letter_runs(None)) > 0
    assert L.letter_runs("É a, B").tolist() == L.letter_runs("é-A\n1b").tolist()
    assert L.letter_runs("ab").tolist() != L.letter_runs("ba").tolist()
