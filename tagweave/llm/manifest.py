"""Merkle manifest of a dataset: one root digest, a proof for every row, and a cheap new version for every change.

Rows are leaves of a binary hash tree for each part of the dataset, and the
parts' roots are leaves of one more tree, whose root stands for the whole
dataset.  The tree is persistent: a changed leaf makes a new version that copies
only the leaf's ancestors and shares every other node with the old tree.

Trees are cut into aligned blocks of 1,024 nodes.  A task builds the nodes
of a block and copies the paths of the leaves changed in it.  The blocks' own
roots form the next, a thousand times smaller tier, and a version goes on there
by a join with the few upper nodes beside its path.  No task holds a whole tree,
however many rows one part has.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagweave.operators import ranking as R
from tagweave.session import stored

RUN = 2  # nodes that are hashed together into one of the next level
LEVELS = 10  # levels of a block
TIER = "tree bigint, at bigint, digest string, steps array<string>, top string, changed_top string"


def digest(text: Column) -> Column:
    """Lowercase hex SHA-256 of a text's UTF-8 bytes."""
    return F.sha2(text.cast("binary"), 256)


def leaf_text(*fields: Column) -> Column:
    """Fields joined so that different rows give different texts: ``-`` for null, else byte length, ``:`` and value."""
    values = [field.cast("string") for field in fields]
    return F.concat(*[F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-")) for value in values])


def _joined(nodes: list[str]) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def grow(leaves: list[str], levels: int) -> list[list[str]]:
    """The nodes of a block, level by level; the last run of a level may be shorter than ``RUN``."""
    tree = [leaves]
    for _ in range(levels):
        below = tree[-1]
        tree.append([_joined(below[i:i + RUN]) for i in range(0, len(below), RUN)])
    return tree


def copied_path(tree: list[list[str]], at: int, leaf: str) -> list[str]:
    """A version of ``tree`` with another leaf at ``at``: the new leaf and copied ancestors; it shares all other nodes."""
    copies = [leaf]
    for level in tree[:-1]:
        first = at // RUN * RUN
        copies.append(_joined([*level[first:at], copies[-1], *level[at + 1:first + RUN]]))
        at //= RUN
    return copies


def _siblings(tree: list[list[str]], at: int) -> list[str]:
    """For each level, what stands before and after the node in its run."""
    steps = []
    for level in tree[:-1]:
        first = at // RUN * RUN
        steps += ["".join(level[first:at]), "".join(level[at + 1:first + RUN])]
        at //= RUN
    return steps


def _build_block(levels: int) -> Callable[[pa.Table], pa.Table]:
    def build(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("at")
        nodes, size = rows["digest"].to_pylist(), rows["size"][0].as_py()
        tree = grow(nodes, min(levels, (size - 1).bit_length()))
        changed = [new and copied_path(tree, at, new)[-1] for at, new in enumerate(rows["changed"].to_pylist())]
        steps = pa.array([_siblings(tree, at) for at in range(len(nodes))], pa.list_(pa.string()))
        return pa.table([rows["tree"], rows["at"], rows["digest"], steps, pa.array([tree[-1][0]] * len(nodes), pa.string()),
                         pa.array(changed, pa.string())], names=["tree", "at", "digest", "steps", "top", "changed_top"])

    return build


def _climb(start: Column, steps: Column) -> Column:
    """The root above ``start``, from the nodes before and after its path at each level."""
    runs = F.transform(F.sequence(F.lit(1), F.size(steps) - 1, F.lit(2)), lambda i: F.slice(steps, i, 2))
    return F.when(F.size(steps) == 0, start).otherwise(
        F.aggregate(runs, start, lambda node, run: digest(F.concat(run[0], node, run[1]))))


def with_roots(nodes: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Leaves of hash trees with their siblings, root and, if changed, the root of their new version.

    ``nodes`` has ``tree``, ``at`` (place in the tree from 0, without gaps),
    ``size`` (leaves of the tree), ``digest`` and ``changed``, a new digest for
    a leaf that changes, else null.  Each change is a version of its own.
    Returns ``tree``, ``at``, ``digest``, ``steps`` (for each level the nodes
    before and after the path), ``root`` and ``changed_root``.
    """
    largest = nodes.agg(F.max("size")).first()[0] or 0
    width = RUN ** levels  # nodes of a block
    block = F.floor(F.col("at") / width)
    tier = nodes.groupBy("tree", block.alias("_block")).applyInArrow(_build_block(levels), TIER)
    if largest <= width:
        return tier.select("tree", "at", "digest", "steps", F.col("top").alias("root"), F.col("changed_top").alias("changed_root"))
    tier = stored(tier)
    sizes = nodes.groupBy("tree").agg(F.ceil(F.max("size") / width).alias("size"))
    upper = (tier.where(F.col("at") % width == 0).join(sizes, "tree")
             .select("tree", block.alias("at"), "size", F.col("top").alias("digest"), F.lit(None).cast("string").alias("changed")))
    above = stored(with_roots(upper, levels).select("tree", F.col("at").alias("_block"), F.col("steps").alias("_above"), "root"))
    return (tier.withColumn("_block", block).join(above, ["tree", "_block"])
            .select("tree", "at", "digest", F.concat("steps", "_above").alias("steps"), "root",
                    _climb(F.col("changed_top"), F.col("_above")).alias("changed_root")))


def manifest(rows: DataFrame, levels: int = LEVELS) -> DataFrame:
    """The manifest of ``rows``: ``part``, ``id``, ``leaf`` and ``changed_leaf`` (null where nothing changes).

    Leaves of a part ascend by ``id``, parts by name; nulls come first.  Rows
    that share an id are ordered by leaf, so repeated rows are leaves of their
    own.  No rows give no manifest.  Returns ``part``, ``id`` and ``leaf`` with
    ``subroot`` (root of the part), ``root``, ``siblings`` (those of every level
    up to the root, left to right, as one text) and ``changed_root``.
    """
    placed = R.global_rank(rows, [F.col("part").asc_nulls_first(), F.col("id").asc_nulls_first(), F.col("leaf").asc()],
                           "place", "bigint")
    parts = placed.groupBy("part").agg(F.min("place").alias("_first"), F.count(F.lit(1)).alias("size"))
    parts = stored(R.global_rank(parts, [F.col("part").asc_nulls_first()], "tree", "bigint").withColumnRenamed("part", "_part"))
    leaves = stored(placed.join(parts, F.col("part").eqNullSafe(F.col("_part")))
                    .select("part", "id", "tree", (F.col("place") - F.col("_first")).alias("at"), "size",
                            F.col("leaf").alias("digest"), F.col("changed_leaf").alias("changed")))
    trees = stored(with_roots(leaves.drop("part", "id"), levels))
    subroots = (trees.where(F.col("at") == 0)
                .select(F.lit(0).cast("bigint").alias("tree"), (F.col("tree") - 1).alias("at"), F.lit(parts.count()).cast("bigint").alias("size"),
                        F.col("root").alias("digest"), F.lit(None).cast("string").alias("changed")))
    tops = stored(with_roots(subroots, levels).select((F.col("at") + 1).alias("tree"), F.col("steps").alias("_above"), F.col("root").alias("_root")))
    return (leaves.select("part", "id", "tree", "at").join(trees, ["tree", "at"]).join(tops, "tree")
            .select("part", "id", F.col("digest").alias("leaf"), F.col("root").alias("subroot"), F.col("_root").alias("root"),
                    F.array_join(F.concat("steps", "_above"), "").alias("siblings"),
                    _climb(F.col("changed_root"), F.col("_above")).alias("changed_root")))
