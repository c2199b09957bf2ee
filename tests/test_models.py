"""Suggestions, forecasts, samples and quantiles: accuracy on controlled inputs."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
from collections import Counter

import pytest

from tagweave.functions import tags as TG
from tagweave.operators import approx as AX
from tagweave.operators import forecast as FC
from tagweave.operators import messages as M
from tagweave.operators import popularity as P
from tagweave.operators import suggest as SG
from tagweave.sources import tables
from tests.compare import shuffled_files

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 1, tzinfo=UTC)


def _planted_store(spark, n=400, seed=3):
    """Made-up articles whose titles name words tied to their tags, plus noise words."""
    rng = random.Random(seed)
    topics = {"rust": ["borrow", "cargo", "crate"], "spark": ["shuffle", "executor", "partition"],
              "cooking": ["recipe", "oven", "flour"], "music": ["guitar", "chord", "melody"]}
    noise = ["today", "great", "notes", "simple", "guide", "really"]
    rows = []
    for i in range(n):
        tag = rng.choice(sorted(topics))
        words = rng.sample(topics[tag], 2) + rng.sample(noise, 2)
        untagged = i % 5 == 0
        doc = {"id": i, "title": " ".join(words), "description": rng.choice(noise)}
        if not untagged:
            doc["tags"] = tag if rng.random() < 0.9 else rng.choice(sorted(topics))
        rows.append((i, 0, T0, json.dumps(doc)))
    # The most frequent tag appears on extra articles with only noise words.
    for j in range(n, n + 150):
        rows.append((j, 0, T0, json.dumps({"id": j, "title": " ".join(rng.sample(noise, 3)), "tags": "popular"})))
    return spark.createDataFrame(rows, tables.STORED_ARTICLES)


def test_suggestions_beat_popularity_on_planted_signal(spark):
    store = _planted_store(spark)
    result = SG.held_out_evaluation(store, k=1).first()
    assert result.articles > 50
    assert result.model_hit_rate > 0.7 > result.baseline_hit_rate + 0.3
    suggestions = SG.tag_suggestion(store, k=1).collect()
    assert len(suggestions) == 80 and all(s.rank == 1 for s in suggestions)


def test_a_rare_tag_is_suggested_by_its_word(spark):
    # Made-up articles: all four with the word "kiln" carry a tag that no other article has.
    docs = [{"title": f"kiln notes {i}", "tags": "pottery"} for i in range(4)]
    docs += [{"title": f"notes {i}", "tags": f"common{i % 5}"} for i in range(4, 100)] + [{"title": "my kiln"}]
    rows = [(i, 0, T0, json.dumps({"id": i, **doc})) for i, doc in enumerate(docs)]
    suggestions = SG.tag_suggestion(spark.createDataFrame(rows, tables.STORED_ARTICLES)).collect()
    assert {s.rank: s.tag for s in suggestions}[1] == "pottery" and len(suggestions) == 3


def _wordy_store(spark, tagged=800, untagged=200):
    """Made-up articles: each has half of 100 words, and tagged ones 40 of 200 tags, all at random."""
    rng = random.Random(5)
    docs = [{"title": " ".join(f"word{i}" for i in rng.sample(range(100), 50)),
             "tags": ",".join(f"tag{i}" for i in rng.sample(range(200), 40)) if at < tagged else ""} for at in range(tagged + untagged)]
    return spark.createDataFrame([(i, 0, T0, json.dumps({"id": i, **doc})) for i, doc in enumerate(docs)], tables.STORED_ARTICLES)


def test_evaluation_does_not_shuffle_scores_of_single_words(spark):
    store = _wordy_store(spark)
    with shuffled_files(spark) as written:
        assert SG.held_out_evaluation(store).first().articles > 100
    assert 0 < sum(written.values()) < 5_000_000


def test_suggestions_do_not_shuffle_scores_of_single_words(spark):
    store = _wordy_store(spark)
    with shuffled_files(spark) as written:
        assert SG.tag_suggestion(store).count() == 600
    assert 0 < sum(written.values()) < 5_000_000


def test_suggestions_shuffle_a_few_times_the_texts_at_most(spark):
    # Made-up articles: 10 to 20 of 2,000 words and up to 3 of 500 tags each, at random.
    rng = random.Random(11)
    docs = [{"title": " ".join(f"word{i}" for i in rng.sample(range(2000), rng.randint(10, 20))),
             "tags": ",".join(f"tag{i}" for i in rng.sample(range(500), at % 4))} for at in range(12_000)]
    store = spark.createDataFrame([(i, 0, T0, json.dumps({"id": i, **doc})) for i, doc in enumerate(docs)], tables.STORED_ARTICLES)
    with shuffled_files(spark) as written:
        assert SG.tag_suggestion(store).count() == 9000
    assert 0 < sum(written.values()) < 4 * sum(len(doc["title"]) for doc in docs)


def test_articles_of_one_id_share_their_words_and_tags(spark):
    # Made-up articles: two rows of id 1, one without tags, and a row without an id.
    rows = [(1, {"title": "kiln", "tags": "pottery"}), (1, {"title": "clay"}), (2, {"title": "oven", "tags": "baking"}), (None, {"title": "lost", "tags": "x"})]
    store = spark.createDataFrame([(i, 0, T0, json.dumps(doc)) for i, doc in rows], tables.STORED_ARTICLES)
    train, untagged = SG.training_pairs(store)
    assert sorted((r.id, *r.words, *r.tags) for r in train.collect()) == [(1, "clay", "pottery"), (1, "kiln", "pottery"), (2, "oven", "baking")]
    assert sorted((r.id, *r.words) for r in untagged.collect()) == [(1, "clay"), (1, "kiln")]


@pytest.mark.parametrize("pairs", [60, 10 ** 6])
def test_suggestions_match_plain_scores(spark, monkeypatch, pairs):
    monkeypatch.setattr(SG, "BLOCK_PAIRS", pairs)
    store = _planted_store(spark, 150)
    train, untagged = SG.training_pairs(store)
    texts = [(set(r.words), set(r.tags)) for r in train.collect()]
    share = {t: n / len(texts) for t, n in Counter(t for _, tags in texts for t in tags).items()}
    expected = {}
    for article in untagged.collect():
        score = dict(share)
        for word in article.words:
            holders = [tags for words, tags in texts if word in words]
            for tag, both in Counter(t for tags in holders for t in tags).items():
                excess = both - len(holders) * share[tag]
                if excess > 0:
                    score[tag] += excess / len(holders) * excess ** 2 / (excess ** 2 + SG.HALF_WEIGHT ** 2 * both)
        for rank, (tag, value) in enumerate(sorted(score.items(), key=lambda e: (-round(e[1], 12), e[0]))[:3], 1):
            expected[article.id, rank] = (tag, pytest.approx(value))
    assert {(r.id, r.rank): (r.tag, r.score) for r in SG.suggest(SG.fit(train), untagged).collect()} == expected


def test_suggestions_on_real_articles(spark, sf001):
    store = tables.stored_articles(spark, sf001)
    result = SG.held_out_evaluation(store).first()
    assert result.articles > 0 and result.model_hit_rate >= 0.8 * result.baseline_hit_rate


def _topic_with_trend(spark, days=10):
    rows, seq = [], 0
    for d in range(days):
        for tag, per_day in (("rising", 5 + 3 * d), ("flat", 20), ("falling", 40 - 2 * d)):
            for j in range(per_day):
                seq += 1
                ts = T0 + dt.timedelta(days=d, seconds=j)
                rows.append((seq, ts, json.dumps({"id": seq, "tag_list": [tag]})))
    return spark.createDataFrame(rows, tables.ARTICLE_MESSAGES)


def test_forecast_recovers_linear_trend(spark):
    msgs = _topic_with_trend(spark)
    got = {r.tag: r.forecast for r in FC.tag_trend_forecast(msgs, k=3).collect()}
    assert abs(got["rising"] - 35) < 1e-9 and abs(got["flat"] - 20) < 1e-9 and abs(got["falling"] - 20) < 1e-9
    held = {r.tag: r.forecast for r in FC.tag_trend_forecast(msgs, k=3, holdout_days=1).collect()}
    assert abs(held["rising"] - 32) < 1e-9


def test_sampled_shares_cover_exact_shares(spark, sf001):
    msgs = tables.article_messages(spark, sf001)
    exact = Counter(r.tag for r in M.tag_mentions(msgs).collect())
    total = sum(exact.values())
    sample = AX.sampled_tag_shares(msgs, fraction=0.5, seed=11).collect()
    assert sample
    for row in sample:
        assert abs(row.share - exact[row.tag] / total) <= 5 * row.std_error + 1e-3


def test_quantile_ranks_within_bound(spark, sf001):
    store = tables.stored_articles(spark, sf001)
    counts = sorted(r["count"] for r in P.tag_popularity(store).collect())
    n = len(counts)
    for row in AX.approx_tag_count_quantiles(store).collect():
        target = math.ceil(row.p * n)
        ranks = [i + 1 for i, c in enumerate(counts) if c == row.value]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_distinct_articles_per_tag_bound(spark, sf001):
    msgs = tables.article_messages(spark, sf001)
    ided = M.with_article_id(msgs).where("id IS NOT NULL")
    exact = {}
    for r in ided.select("id", TG.message_tags(ided["doc"]).alias("tags")).collect():
        for t in r.tags:
            exact.setdefault(t, set()).add(r.id)
    for row in AX.approx_distinct_articles_per_tag(msgs).collect():
        e = len(exact[row.tag])
        assert abs(row.approx_articles - e) <= max(2, 0.05 * e)
