"""Approximate and sampled tag statistics for very large topics.

* distinct tags per day and distinct articles per tag use HyperLogLog++
  (``approx_count_distinct``), whose state is a few kilobytes per group and
  merges map-side, so memory does not grow with the data;
* heavy hitters are counted exactly with partial aggregation and compared with
  a threshold computed as a scalar subquery;
* quantiles of per-tag counts use ``percentile_approx`` (a mergeable
  Greenwald-Khanna summary);
* distinct articles over a range of days merge one stored HyperLogLog sketch
  per tag and day, so no message is read again;
* tag shares come from a Bernoulli sample of messages, scaled back up, with a
  binomial standard error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagweave.functions import tags as TG
from tagweave.functions import timeutil as TU
from tagweave.operators import messages as M
from tagweave.operators import popularity as P

REACH_PRECISION = 14  # log2 of a sketch's registers: a relative standard error of 0.8%
RELATIVE_SD = 0.01  # HyperLogLog++ target relative standard deviation


def approx_distinct_tags(messages: DataFrame, rsd: float = RELATIVE_SD) -> DataFrame:
    """Per UTC day of arrival: estimated distinct tags and exact mentions."""
    mentions = M.tag_mentions(messages)
    return (mentions.groupBy(TU.utc_date(F.col("arrived_at")).alias("day"))
            .agg(F.approx_count_distinct("tag", rsd).cast("long").alias("approx_tags"),
                 F.count(F.lit(1)).alias("mentions")))


def approx_distinct_articles_per_tag(messages: DataFrame, rsd: float = RELATIVE_SD) -> DataFrame:
    """Per tag: exact mentions and estimated distinct article ids."""
    ided = M.with_article_id(messages).where(F.col("id").isNotNull())
    mentions = (ided.select("id", TG.explode_present(TG.message_tags(F.col("doc"))).alias("tag"))
                .where(F.col("tag").isNotNull()))
    return mentions.groupBy("tag").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.approx_count_distinct("id", rsd).cast("long").alias("approx_articles"))


def approx_heavy_tags(messages: DataFrame, share: float = 0.01) -> DataFrame:
    """Tags holding at least ``share`` of all mentions, with their counts."""
    counts = M.tag_mentions(messages).groupBy("tag").agg(F.count(F.lit(1)).alias("approx_count"))
    total = counts.select(F.sum("approx_count")).scalar()
    return counts.where(F.col("approx_count") >= F.lit(share) * total).select("tag", "approx_count")


QUANTILE_PROBABILITIES = (0.5, 0.9, 0.99, 0.999)


def approx_tag_count_quantiles(store: DataFrame, probabilities=QUANTILE_PROBABILITIES,
                               accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of per-tag mention counts in the store."""
    counts = P.tag_popularity(store)
    summary = counts.agg(
        F.percentile_approx("count", list(probabilities), accuracy).alias("values"),
        F.count(F.lit(1)).alias("tags"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probabilities]).alias("p"),
                         F.col("values").alias("value"))
    return (summary.where(F.col("tags") > 0)
            .select(F.inline(pairs))
            .select(F.col("p").cast("double").alias("p"), F.col("value").cast("long").alias("value")))


def sampled_tag_shares(messages: DataFrame, fraction: float = 0.1, seed: int = 17,
                       min_share: float = 0.005) -> DataFrame:
    """Estimated share of mentions of each popular tag from a message sample.

    A Bernoulli sample of messages is tagged and counted.  ``share`` is the
    tag's fraction of sampled mentions, ``std_error`` its binomial standard
    error, and ``estimated_mentions`` the sampled count scaled by
    ``1 / fraction``.  Tags below ``min_share`` of the sample are not reported.
    """
    sample = messages.sample(withReplacement=False, fraction=fraction, seed=seed)
    counts = M.tag_mentions(sample).groupBy("tag").agg(F.count(F.lit(1)).alias("sample_mentions"))
    total = counts.select(F.sum("sample_mentions")).scalar()
    share = F.col("sample_mentions") / total
    return (counts.withColumn("share", share)
            .where(F.col("share") >= min_share)
            .select("tag", "sample_mentions", "share",
                    F.sqrt(F.col("share") * (1 - F.col("share")) / total).alias("std_error"),
                    F.round(F.col("sample_mentions") / F.lit(fraction)).cast("long").alias("estimated_mentions")))


def daily_reach(messages: DataFrame) -> DataFrame:
    """``day``, ``tag`` and ``articles``: a mergeable sketch of the articles that mentioned the tag on that day.

    Every day with a message of any kind has a row without a tag besides, so that
    days can be told from the summaries alone.
    """
    day = TU.utc_date(F.col("arrived_at")).alias("day")
    ided = M.with_article_id(messages).where(F.col("id").isNotNull() & TG.message_valid(F.col("doc")))
    mentions = ided.select(day, "id", TG.explode_present(TG.message_tags(F.col("doc"), distinct=True)).alias("tag"))
    sketches = (mentions.where(F.col("tag").isNotNull()).groupBy("day", "tag")
                .agg(F.hll_sketch_agg("id", REACH_PRECISION).alias("articles")))
    return sketches.unionByName(messages.select(day).distinct(), allowMissingColumns=True)


def reach_upto(summaries: DataFrame, days: int = 7) -> DataFrame:
    """``day``, ``tag`` and ``approx_articles``: different articles that mentioned the tag in the ``days`` up to each day.

    Only the stored summaries are read.  Each one counts for the days whose
    range holds it, and their sketches are merged.
    """
    reached = F.explode(F.sequence("day", F.date_add("day", days - 1)))
    spread = summaries.where(F.col("tag").isNotNull()).select(reached.alias("day"), "tag", "articles")
    known = summaries.select("day").distinct()
    return (spread.join(known, "day", "left_semi").groupBy("day", "tag")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("articles")).alias("approx_articles")))
