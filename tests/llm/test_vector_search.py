"""Nearest vectors against a comparison with every vector."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tagweave.llm import vector_search

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def brute_force(rows, query_ids, k):
    """Query id to its k nearest (score, vec_id), best first."""
    usable = {i: np.array(v, np.float32).astype(float) for i, v, *_ in rows if i is not None and v and len(v) == 8 and any(v)
              and all(x is not None and math.isfinite(x) for x in v)}
    return {q: sorted((-(usable[q] * v).sum(), i) for i, v in usable.items() if i != q)[:k] for q in query_ids if q in usable}


def search(spark, rows, k, section_rows=vector_search.SECTION_ROWS):
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = {}
    for r in vector_search.nearest(vectors, vectors.where("vec_id % 5 = 0"), k, section_rows).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((-r.score, r.vec_id))
        assert r["rank"] == len(found[r.query_id])
    return found


def clustered(n: int, spread: float) -> list:
    random = np.random.default_rng(5)
    centres = random.standard_normal((12, 8)) * random.uniform(0.2, 3.0, (12, 1))
    return [(i, (centres[i % 12] + spread * random.standard_normal(8)).tolist(), None) for i in range(n)]


@pytest.mark.parametrize("spread", [0.1, 2.0])
def test_recall_and_scores(spark, spread):
    """Small sections make crowded ones; vectors differ much in length."""
    rows = clustered(2000, spread)
    found, true = search(spark, rows, 10, 150), brute_force(rows, range(0, 2000, 5), 10)
    assert set(found) == set(true)
    hits = sum(len({i for _, i in found[q]} & {i for _, i in near}) for q, near in true.items())
    assert hits >= 0.9 * 10 * len(true)
    for own in found.values():
        assert own == sorted(own)


def test_odd_vectors_and_ties(spark):
    """Copies beyond number, vectors that can't be compared, and fewer candidates than asked for."""
    rows = [(i, [1.0] + [0.0] * 6 + [0.5], 1) for i in range(60)]
    rows += [(100, None, 1), (105, [0.0] * 8, 1), (110, [float("nan")] + [1.0] * 7, 1), (115, [None] + [1.0] * 7, None),
             (120, [float("inf")] * 8, 1), (125, [1.0] * 3, 1), (None, [1.0] * 8, 1), (130, [], 1), (135, [-1.0] * 8, 2)]
    found, true = search(spark, rows, 4), brute_force(rows, range(0, 140, 5), 4)
    assert {q: [i for _, i in near] for q, near in found.items()} == {q: [i for _, i in near] for q, near in true.items()}
    few = search(spark, [(0, [1.0] * 8, 1), (5, [2.0] * 8, 1), (7, [0.5] * 8, 1)], 20)
    assert few == {0: [(-16.0, 5), (-4.0, 7)], 5: [(-16.0, 0), (-8.0, 7)]}
    assert search(spark, [], 4) == {} and search(spark, [(0, None, 1)], 4) == {}
