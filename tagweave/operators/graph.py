"""Tag co-occurrence graph: pair counts, connected clusters and PageRank.

Pairs are built per document from its distinct normalised tags, so the work is
the sum over documents of (tags per document)^2 - the size of the answer -
and never all pairs of a key group.  Pair counts use partial aggregation.

Iterative algorithms (graph contraction, power iteration) run as a loop of
DataFrame steps.  Lineage is cut in the cluster's checkpoint folder.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagweave.functions import tags as TG
from tagweave.operators import popularity as P
from tagweave.operators import ranking as R
from tagweave.session import checkpointed, stored


def document_tag_sets(store: DataFrame) -> DataFrame:
    """Per stored document: distinct normalised tags, sorted by code point."""
    return P.stored_tags(store).select("id", tag_set("tags").alias("tags"))


def tag_set(tags: Column | str) -> Column:
    """Distinct normalised tags of a list, sorted by code point."""
    return F.array_sort(F.array_distinct(F.filter(F.transform(tags, TG.normalise), lambda t: t != "")))


def tag_cooccurrence(store: DataFrame, min_articles: int = 1) -> DataFrame:
    """Documents holding each unordered pair of different tags (tag_a < tag_b)."""
    sets = document_tag_sets(store).where(F.size("tags") >= 2)
    exploded = (sets.select("tags", F.posexplode("tags").alias("_at", "tag_a"))
                .select("tag_a", F.explode(F.slice("tags", F.col("_at") + 2, F.size("tags"))).alias("tag_b")))
    return (exploded.groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("articles"))
            .where(F.col("articles") >= min_articles))


def connected_components(edges: DataFrame, src: str = "tag_a", dst: str = "tag_b") -> DataFrame:
    """``node`` and ``component``, the smallest node of its component, for every node with an edge.

    Works by contraction: each node points to its smallest neighbour or itself,
    pointers are followed until they reach a root, and edges between roots form
    the next, at most half as large graph.  A long chain takes a logarithmic
    number of steps, not one per link.  The joins read stored tables, so Spark
    can split the rows of a node with very many neighbours.
    """
    links = stored(edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
                   .where(F.col("a") != F.col("b")).distinct())
    labels = None
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        roots = _followed(both.groupBy("a").agg(F.min("b").alias("b"))
                          .select(F.col("a").alias("node"), F.least("a", "b").alias("component")))
        if labels is None:
            labels = roots
        else:
            onward = roots.select(F.col("node").alias("component"), F.col("component").alias("_root"))
            labels = stored(labels.join(onward, "component", "left")
                            .select("node", F.coalesce("_root", "component").alias("component")))
        ends = {end: roots.select(F.col("node").alias(end), F.col("component").alias(f"_{end}")) for end in "ab"}
        links = stored(links.join(ends["a"], "a").join(ends["b"], "b").where(F.col("_a") != F.col("_b"))
                       .select(F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b")).distinct())
    return labels if labels is not None else links.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _followed(pointers: DataFrame) -> DataFrame:
    """Pointers (node, component) to smaller nodes, replaced by pointers to their last stop."""
    while True:
        pointers = stored(pointers)
        onward = pointers.select(F.col("node").alias("component"), F.col("component").alias("_next"))
        further = pointers.join(onward, "component")
        if further.where(F.col("_next") < F.col("component")).isEmpty():
            return pointers
        pointers = further.select("node", F.col("_next").alias("component"))


def tag_cooccurrence_clusters(store: DataFrame, min_articles: int = 3) -> DataFrame:
    """Tags grouped into components of the frequent co-occurrence graph."""
    edges = tag_cooccurrence(store, min_articles)
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return (comp.join(sizes, "component")
            .select(F.col("node").alias("tag"), F.col("component").alias("cluster"), "size"))


def weighted_pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-13,
                      check_every: int = 5) -> DataFrame:
    """PageRank of an undirected weighted graph given as (tag_a, tag_b, articles).

    score(a) = (1 - d)/N + d * sum_b score(b) * w(a, b) / W(b).  Every node has
    an edge, so no mass is lost and scores sum to 1.

    The fixed point of ``x = G x + c`` with ``G = d W D^-1`` is found by
    Chebyshev semi-iteration (Golub and Varga, 1961).  On an undirected graph
    ``G`` is similar to a symmetric matrix, so its spectrum is real and lies
    in ``[-d, d]``; the Chebyshev recurrence then contracts the error by about
    ``d / (1 + sqrt(1 - d^2))`` (0.56 for d = 0.85) per step instead of ``d``,
    with one sparse product per step and no inner products.  The walk's
    stationary vector (proportional to weighted degree) is the start point.
    Iteration goes on until the largest change of a step is below ``tolerance``.
    """
    arcs = (edges.select(F.col("tag_a").alias("src"), F.col("tag_b").alias("dst"), F.col("articles").alias("w"))
            .unionByName(edges.select(F.col("tag_b").alias("src"), F.col("tag_a").alias("dst"),
                                      F.col("articles").alias("w"))))
    weights = arcs.groupBy("src").agg(F.sum("w").alias("_w"))
    arcs_p = checkpointed(arcs.join(weights, "src").select("src", "dst", (F.col("w") / F.col("_w")).alias("p")))
    total = weights.select(F.sum("_w")).scalar()
    state = checkpointed(weights.select(F.col("src").alias("tag"), (F.col("_w") / total).alias("x"))
                        .withColumn("xp", F.col("x")))
    n = state.count()
    if n == 0:
        return state.select("tag", F.col("x").alias("score"))
    base = (1.0 - damping) / n
    rho2 = damping * damping
    omega = 1.0
    for i in count(1):
        if i == 2:
            omega = 2.0 / (2.0 - rho2)
        elif i > 2:
            omega = 1.0 / (1.0 - rho2 * omega / 4.0)
        spread = (arcs_p.join(state.withColumnRenamed("tag", "src"), "src")
                  .groupBy(F.col("dst").alias("tag")).agg(F.sum(F.col("x") * F.col("p")).alias("_gx")))
        step = F.lit(base) + F.lit(damping) * F.coalesce(F.col("_gx"), F.lit(0.0))
        new = (state.join(spread, "tag", "left")
               .select("tag", (F.lit(omega) * (step - F.col("xp")) + F.col("xp")).alias("x"),
                       F.col("x").alias("xp")))
        # Each step reads the previous scores twice, so an uncut plan would
        # double in size every step; the lineage is cut at every step.
        state = checkpointed(new)
        if i % check_every == 0:
            delta = state.select(F.max(F.abs(F.col("x") - F.col("xp")))).first()[0]
            if delta is not None and delta < tolerance:
                break
    return state.select("tag", F.col("x").alias("score"))


def tag_pagerank(store: DataFrame) -> DataFrame:
    """Tags scored by weighted PageRank over co-occurrence, with a rank."""
    scores = weighted_pagerank(tag_cooccurrence(store, 1))
    # Scores equal up to float noise (symmetric tags) rank by tag.
    settled = scores.withColumn("_key", F.round("score", 12))
    return R.global_rank(settled, [F.col("_key").desc(), F.col("tag").asc()]).select("tag", "score", "rank")
