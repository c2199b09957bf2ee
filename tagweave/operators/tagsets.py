"""Sets of tags that recur together on stored articles, grown level by level.

A set can only be frequent if all its subsets are.  Each document therefore
keeps the frequent sets of one size that it carries, and two of them that differ
only in their last tag make a set of the next size.  Sets found in too few
documents go, and the next level grows from what is left.  All joins stay within
a document, so a common tag makes no large group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagweave.operators import graph as G
from tagweave.session import stored


def _frequent(held: DataFrame, min_articles: int) -> tuple[DataFrame, DataFrame]:
    """The sets (``tags``, ``articles``) in enough documents, and the rows of ``held`` (``id``, ``tags``) with such a set."""
    held = stored(held)
    sets = stored(held.groupBy("tags").agg(F.count(F.lit(1)).alias("articles")).where(F.col("articles") >= min_articles))
    return sets, held.join(sets.select("tags"), "tags", "left_semi").select("id", "tags")


def frequent_tag_sets(store: DataFrame, min_articles: int = 2) -> DataFrame:
    """``tags`` (ascending), ``size`` and ``articles`` of every set of three or more tags that enough articles carry."""
    documents = G.document_tag_sets(store).where(F.size("tags") >= 3)
    single = documents.select("id", F.explode("tags").alias("tag")).select("id", F.array("tag").alias("tags"))
    _, held = _frequent(single, min_articles)
    found, size = [], 1
    while True:
        size += 1
        shared = F.slice("tags", 1, size - 2)
        one = held.select("id", shared.alias("shared"), F.element_at("tags", -1).alias("last"))
        other = one.withColumnRenamed("last", "next")
        grown = (one.join(other, ["id", "shared"]).where(F.col("last") < F.col("next"))
                 .select("id", F.concat("shared", F.array("last", "next")).alias("tags")))
        sets, held = _frequent(grown, min_articles)
        if size > 2:
            found.append(sets.select("tags", F.lit(size).alias("size"), "articles"))
        if sets.isEmpty():
            return reduce(DataFrame.unionByName, found or [sets.select("tags", F.lit(size).alias("size"), "articles")])
