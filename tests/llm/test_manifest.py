"""The Merkle manifest against a tree built in one piece."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tagweave.llm import manifest

SCHEMA = "part string, id bigint, leaf string, changed_leaf string"


def h(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def root_and_siblings(nodes: list[str], at: int) -> tuple[str, str]:
    siblings = ""
    while len(nodes) > 1:
        siblings += "".join(node for i, node in enumerate(nodes) if i // 2 == at // 2 and i != at)
        nodes, at = [h("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)], at // 2
    return nodes[0], siblings


def expected(rows):
    """(part, id, leaf) to subroot, root, siblings and the root after the change."""
    parts = sorted({part for part, *_ in rows}, key=lambda p: (p is not None, (p or "").encode()))
    leaves = {p: sorted((r[1:] for r in rows if r[0] == p), key=lambda r: (r[0] is not None, r[0] or 0, r[1])) for p in parts}
    subroots = [root_and_siblings([leaf for _, leaf, _ in leaves[p]], 0)[0] for p in parts]
    result = []
    for nth, part in enumerate(parts):
        for at, (own, leaf, changed) in enumerate(leaves[part]):
            digests = [x for _, x, _ in leaves[part]]
            root, above = root_and_siblings(subroots, nth)
            new = None
            if changed is not None:
                subroot = root_and_siblings(digests[:at] + [changed] + digests[at + 1:], 0)[0]
                new = root_and_siblings(subroots[:nth] + [subroot] + subroots[nth + 1:], 0)[0]
            result.append((part, own, leaf, subroots[nth], root, root_and_siblings(digests, at)[1] + above, new))
    return result


def check(spark, rows, levels=manifest.LEVELS):
    found = [tuple(r) for r in manifest.manifest(spark.createDataFrame(rows, SCHEMA), levels).collect()]
    assert sorted(found, key=str) == sorted(expected(rows), key=str)


@pytest.mark.parametrize("levels", [2, 10])
def test_same_as_one_tree(spark, levels):
    """Small blocks make several tiers of a small table."""
    pick = random.Random(levels)
    rows = [(part, i, h(f"{part}{i}"), h(f"new{i}") if pick.random() < 0.3 else None)
            for part, n in ((None, 5), ("", 1), ("en", 19), ("é", 8), ("z", 2)) for i in range(n)]
    rows += [("en", 3, h("other"), None), ("en", 3, h("other"), None), ("en", None, h("no id"), h("changed"))]
    pick.shuffle(rows)
    check(spark, rows, levels)


def test_one_row_and_none(spark):
    check(spark, [("en", 7, h("x"), h("y"))])
    assert manifest.manifest(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_versions_share_all_other_nodes():
    tree = manifest.grow([h(str(i)) for i in range(11)], 4)
    before = [list(level) for level in tree]
    for at in range(11):
        copies = manifest.copied_path(tree, at, h("new"))
        assert tree == before and len(copies) == 5
        assert copies[-1] == root_and_siblings(before[0][:at] + [h("new")] + before[0][at + 1:], 0)[0]


def test_leaf_text_tells_rows_apart(spark):
    rows = spark.createDataFrame([(None, "a"), ("", "a"), ("-", "a"), ("é1:", ""), ("é", "1:")], "a string, b string")
    texts = [r[0] for r in rows.select(manifest.leaf_text(F.col("a"), F.col("b"))).collect()]
    assert texts == ["-1:a", "0:1:a", "1:-1:a", "4:é1:0:", "2:é2:1:"]
