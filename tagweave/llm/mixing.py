"""Mixing sources to target weights: hierarchical token budgets over a tree of groups.

Documents hang in a tree, for example domain, language, source.  A total budget
of tokens flows down: siblings share their parent's budget by weight, and no
group gets more than it can supply in ``max_epochs`` passes.  What a short group
leaves over goes to its siblings first; only when a whole branch runs short does
the rest go to the branch's own siblings.

Each leaf then takes whole epochs and, in the last one, the first documents of a
seeded order until its budget is spent.  Documents larger than what is left for
that epoch are passed over, and one document more is taken if that brings the
leaf closer to its budget.  The order's cut is found from totals of
hash ranges and one range per leaf, so a leaf that holds a third of all
documents is never sorted in one task.  Everything runs as Spark expressions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagweave.session import stored


@dataclass(frozen=True)
class Level:
    """A level of the tree: the group of a document and that group's weight among its siblings."""

    name: str
    group: Column
    weight: Column


def estimated_tokens(text: Column) -> Column:
    """About one token for every four UTF-8 bytes; null and empty texts have none."""
    return F.coalesce(F.ceil(F.octet_length(text) / 4), F.lit(0)).cast("bigint")


def _shared(groups: DataFrame, parents: list[str]) -> DataFrame:
    """``groups`` with ``budget``: their parent's ``above`` shared by weight, up to ``supply``.

    Groups are filled in order of supply per weight.  The level at which the
    first group isn't filled is the largest one seen, and it holds for the rest.
    """
    siblings = Window.partitionBy(*parents)
    filling = siblings.orderBy(F.when(F.col("weight") > 0, F.col("supply") / F.col("weight")).asc_nulls_last(), "group")
    before = F.coalesce(F.sum("supply").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weights = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (groups.withColumn("_level", F.when(weights > 0, (F.col("above") - before) / weights))
            .withColumn("_level", F.coalesce(F.max("_level").over(siblings), F.lit(0.0)))
            .withColumn("budget", F.greatest(F.lit(0.0), F.least("supply", F.col("_level") * F.col("weight"))))
            .drop("_level"))


def leaf_budgets(leaves: DataFrame, levels: list[str], total: Column, max_epochs: int) -> DataFrame:
    """``leaves`` with their ``budget`` in tokens.

    ``leaves`` has a row for each leaf with its ``tokens``, a column for each
    level and a column ``<level>_weight``.  Weights count relative to siblings;
    a group whose weight is 0, negative or null gets nothing, and what it holds is
    no supply of the groups above it.
    """
    result = leaves.withColumn("above", total.cast("double"))
    for depth, name in enumerate(levels):
        own = F.max(f"{name}_weight").over(Window.partitionBy(*levels[:depth + 1]))
        result = result.withColumn(f"{name}_weight", F.greatest(own.cast("double"), F.lit(0.0)))
    for depth, name in enumerate(levels):
        path = levels[:depth + 1]
        drawn = reduce(and_, [F.col(f"{below}_weight") > 0 for below in levels[depth + 1:]], F.lit(True))
        groups = (result.groupBy(*path).agg(
            (F.sum(F.when(drawn, F.col("tokens")).otherwise(0)) * F.lit(float(max_epochs))).alias("supply"),
            F.max(f"{name}_weight").alias("weight"), F.max("above").alias("above"))
            .withColumn("group", F.col(name)))
        shared = _shared(groups, levels[:depth] or [F.lit(0)]).select(*[F.col(p).alias(f"_{p}") for p in path], "budget")
        same = reduce(and_, [F.col(p).eqNullSafe(F.col(f"_{p}")) for p in path])
        result = (result.drop("above").join(shared, same).withColumnRenamed("budget", "above")
                  .drop(*[f"_{p}" for p in path]))
    return result.withColumnRenamed("above", "budget")


def mix(documents: DataFrame, levels: list[Level], share: float = 1.0, max_epochs: int = 4, seed: int = 1) -> DataFrame:
    """``documents`` drawn to the target weights, with ``epoch`` counted from 1.

    The budget is ``share`` times the tokens there are.  A document drawn in
    several epochs comes several times.  In its last epoch a leaf takes
    documents while they fit its budget, and one more if it then misses the
    budget by less.  Null groups are groups of their own.
    Documents without tokens cost nothing and come with every epoch begun.
    Rows equal in id and size are drawn together.
    """
    names = [level.name for level in levels]
    path = [f"_{name}" for name in names]
    tokens = estimated_tokens(F.col("text"))
    groups = {f"_{level.name}": level.group.cast("string") for level in levels}
    small = stored(documents.select("doc_id", tokens.alias("tokens"), *[
        column.alias(name) for name, column in groups.items()], *[
        level.weight.cast("double").alias(f"_{level.name}_weight") for level in levels]))
    leaves = stored(small.groupBy(*path).agg(F.sum("tokens").alias("tokens"),
                                             *[F.max(f"{p}_weight").alias(f"{p}_weight") for p in path]))
    total = (leaves.agg(F.sum("tokens")).first()[0] or 0) * share
    budgets = stored(leaf_budgets(leaves, path, F.lit(float(total)), max_epochs)
                     .withColumn("epochs", F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9))
                                 .otherwise(F.lit(1)).cast("int"))
                     .withColumn("rest", F.greatest(F.lit(0.0), F.col("budget") - F.col("epochs") * F.col("tokens")))
                     .select(*[F.col(p).alias(f"{p}_leaf") for p in path], "epochs", "rest"))

    def in_leaf(rows: DataFrame, table: DataFrame) -> DataFrame:
        """Each row with its leaf's columns; the table's size is known, so Spark broadcasts it if it is small."""
        return rows.join(table, reduce(and_, [F.col(p).eqNullSafe(F.col(f"{p}_leaf")) for p in path]))

    def place(size: str) -> Column:
        return F.xxhash64(F.lit(seed), F.col("epochs"), F.col("doc_id"), F.col(size))

    leaf = [f"{p}_leaf" for p in path]
    ordered = (in_leaf(small.select("doc_id", "tokens", *path), budgets).withColumn("_place", place("tokens"))
               .withColumn("_range", F.shiftright("_place", 54)).drop(*path))
    fits = F.col("tokens") <= F.col("rest")
    ranges = stored(ordered.where(F.col("rest") > 0).groupBy(*leaf, "_range").agg(
        F.coalesce(F.sum(F.when(fits, F.col("tokens"))), F.lit(0)).alias("_tokens"), F.max("rest").alias("rest"),
        F.min(F.when(~fits, F.struct("tokens", "_place", "_range"))).alias("_large")))
    running = Window.partitionBy(*leaf).orderBy("_range")
    # The first range that doesn't fit holds the cut; ranges before it are taken whole.
    cut_range = (ranges.withColumn("_ends", F.sum("_tokens").over(running)).where(F.col("_ends") > F.col("rest"))
                 .groupBy(*leaf).agg(F.min_by(F.struct("_range", (F.col("rest") - F.col("_ends") + F.col("_tokens"))
                                                       .alias("room")), "_range").alias("_cut")))
    # Where all that fit are taken, the smallest of the larger documents may still bring the leaf closer.
    spare = ranges.groupBy(*leaf).agg((F.max("rest") - F.sum("_tokens")).alias("room"), F.min("_large").alias("_large"))
    cut_range = stored(cut_range.select(*leaf, "_cut._range", "_cut.room", F.lit(None).cast("bigint").alias("_only"))
                       .unionByName(spare.where((F.col("room") >= 0) & F.col("_large").isNotNull())
                                    .select(*leaf, "_large._range", "room", F.col("_large._place").alias("_only")))
                       .withColumnsRenamed({**{name: f"{name}_cut" for name in leaf}, "_range": "_cut_range"}))
    same_leaf = reduce(and_, [F.col(name).eqNullSafe(F.col(f"{name}_cut")) for name in leaf])
    inside = Window.partitionBy(*leaf).orderBy("_place")
    missed = F.col("room") - F.col("_ends") + F.col("_here")  # without the document at the cut
    cuts = (ordered.join(cut_range, same_leaf & (F.col("_range") == F.col("_cut_range")))
            .where(F.when(F.col("_only").isNull(), fits).otherwise(F.col("_place") == F.col("_only")))
            .groupBy(*leaf, "_place", "_only", "room").agg(F.sum("tokens").alias("_here"))
            .withColumn("_ends", F.sum("_here").over(inside)).where(F.col("_ends") > F.col("room"))
            .withColumn("_closer", F.col("_ends") - F.col("room") < missed)
            .groupBy(*leaf).agg(F.min(F.struct("_place", "_only", "_closer")).alias("_at")))
    cuts = cuts.select(*[F.col(name).alias(f"{name}_cut") for name in leaf],
                       F.when(F.col("_at._only").isNull(), F.col("_at._place")).alias("cut"),
                       F.when(F.col("_at._closer"), F.col("_at._place")).alias("also"))
    table = stored(budgets.join(cuts, same_leaf, "left").drop(*[f"{name}_cut" for name in leaf]))

    rows = documents.drop("epoch").select(F.struct(*documents.drop("epoch").columns).alias("_row"), "doc_id",
                                          tokens.alias("_size"), *[column.alias(name) for name, column in groups.items()])
    before_cut = (F.col("_size") <= F.col("rest")) & (F.col("cut").isNull() | (place("_size") < F.col("cut")))
    in_last = (F.col("rest") > 0) & (before_cut | F.coalesce(place("_size") == F.col("also"), F.lit(False)))
    drawn = F.col("epochs") + in_last.cast("int")
    return (in_leaf(rows, table).withColumn("_drawn", drawn).where(F.col("_drawn") > 0)
            .select("_row.*", F.explode(F.sequence(F.lit(1), F.col("_drawn"))).alias("epoch")))
