"""Budgets of the source mixture against water-filling on random trees, with null and zero weights."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tagweave.llm import mixing

LEVELS = ["domain", "lang", "source"]


def supply(node, epochs):
    """Tokens that can be drawn below a node: those of children without a weight can't."""
    _, below = node
    return below * epochs if isinstance(below, int) else sum(supply(child, epochs) for child in below.values() if child[0])


def filled(node, budget, epochs, path=()):
    """{leaf path: budget}: children share by weight, and what a short one leaves goes to its siblings."""
    _, below = node
    if isinstance(below, int):
        return {path: budget}
    given, open_children = dict.fromkeys(below, 0.0), [name for name, child in below.items() if child[0]]
    while open_children:
        rest, weights = budget - sum(given.values()), sum(below[name][0] for name in open_children)
        short = [name for name in open_children if supply(below[name], epochs) <= rest * below[name][0] / weights + 1e-9]
        for name in short or open_children:
            given[name] = supply(below[name], epochs) if short else rest * below[name][0] / weights
        open_children = [name for name in open_children if name not in short] if short else []
    return {leaf: n for name, child in below.items() for leaf, n in filled(child, given[name], epochs, (*path, name)).items()}


def made_up_tree(pick, depth=0):
    weight = pick.choice([None, 0.0, 1.0, 1.0, 2.0, 5.0]) if depth else 1.0
    if depth == len(LEVELS):
        return weight, pick.choice([0, 10, 50, 500])
    names = [None, "a", "b", "c"][:pick.randint(1, 4)]
    return weight, {name: made_up_tree(pick, depth + 1) for name in names}


def leaves(node, path=(), weights=()):
    _, below = node
    if isinstance(below, int):
        return [(*path, *weights, below)]
    return [leaf for name, child in below.items() for leaf in leaves(child, (*path, name), (*weights, child[0]))]


@pytest.mark.parametrize("seed", range(4))
def test_budgets_match_water_filling(spark, seed):
    pick = random.Random(seed)
    tree, epochs = made_up_tree(pick), pick.choice([1, 3])
    schema = ", ".join([f"{name} string" for name in LEVELS] + [f"{name}_weight double" for name in LEVELS] + ["tokens bigint"])
    rows = leaves(tree)
    total = sum(row[-1] for row in rows) * pick.choice([0.3, 1.0, 9.0])
    found = mixing.leaf_budgets(spark.createDataFrame(rows, schema), LEVELS, F.lit(total), epochs).collect()
    expected = filled(tree, min(total, supply(tree, epochs)), epochs)
    assert {tuple(r[name] for name in LEVELS): r.budget for r in found} == pytest.approx(expected, abs=1e-6)
