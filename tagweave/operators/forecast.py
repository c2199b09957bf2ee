"""Next-day mention forecasts for the most popular tags of the article topic.

A forecast starts at the mean daily count of all earlier days and goes towards
their least-squares line, as far as the line explains the counts: a steady rise
is followed to the full, noise hardly at all.  :func:`tag_forecast_backtest`
compares it with the mean alone, day by day, on what was known before each day.
Days without mentions count 0; the sums that the line needs don't name them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagweave.functions import timeutil as TU
from tagweave.operators import messages as M
from tagweave.operators import ranking as R


def daily_counts(messages: DataFrame) -> DataFrame:
    return (M.tag_mentions(messages).groupBy(TU.utc_date(F.col("arrived_at")).alias("day"), "tag")
            .agg(F.count(F.lit(1)).alias("count")))


def _day(ts: Column) -> Column:
    return F.unix_date(TU.utc_date(ts))


def forecasts(messages: DataFrame, k: int, first: Column, last: Column) -> DataFrame:
    """``_day``, ``tag``, ``mentions``, ``baseline``, ``forecast``, ``actual`` for days ``first`` to ``last``.

    Days are counted from 1970-01-01; each lists the ``k`` tags with the most
    mentions on all earlier days.  A tag's mentions before a day stay the same
    until it is mentioned again, so its daily rows are spread over the days in
    between and no further row is read.
    """
    start = messages.select(F.min(_day(F.col("arrived_at")))).scalar()
    daily = daily_counts(messages).select("tag", F.unix_date("day").alias("_at"), "count")
    in_order = Window.partitionBy("tag").orderBy("_at")
    x = F.col("_at") - start
    spans = (daily.withColumn("mentions", F.sum("count").over(in_order))
             .withColumn("_xy", F.sum(x * F.col("count")).over(in_order).cast("double"))
             .withColumn("_yy", F.sum(F.col("count") * F.col("count")).over(in_order).cast("double"))
             .withColumn("_next", F.coalesce(F.lead("_at").over(in_order), last)))
    low, high = F.greatest(F.col("_at") + 1, first), F.least(F.col("_next"), last)
    rows = (spans.where(low <= high).select("tag", "mentions", "_xy", "_yy", F.explode(F.sequence(low, high)).alias("_day")))
    top = R.top_k_per_group(rows, ["_day"], k, [F.col("mentions").desc(), F.col("tag").asc()])
    actual = daily.select("tag", F.col("_at").alias("_day"), F.col("count").alias("_actual"))
    n, y = (F.col("_day") - start).cast("double"), F.col("mentions").cast("double")
    sum_x = n * (n - 1) / 2
    together = n * F.col("_xy") - sum_x * y
    spread_x = n * (n - 1) * n * (2 * n - 1) / 6 - sum_x * sum_x
    spread_y = n * F.col("_yy") - y * y
    unexplained = 1 - together * together / (spread_x * spread_y)
    trust = F.greatest(F.lit(0.0), 1 - unexplained * (n - 1) / (n - 2))
    follows = F.when((n > 2) & (spread_y > 0), trust * together / spread_x * (n + 1) / 2).otherwise(F.lit(0.0))
    return top.join(actual, ["_day", "tag"], "left").select(
        "_day", "rank", "tag", "mentions", (y / n).alias("baseline"), F.greatest(F.lit(0.0), y / n + follows).alias("forecast"),
        F.coalesce("_actual", F.lit(0)).cast("bigint").alias("actual"))


def tag_trend_forecast(messages: DataFrame, k: int = 10, holdout_days: int = 0) -> DataFrame:
    """Forecast of the next day's mentions for the ``k`` most-mentioned tags.

    The last ``holdout_days`` days are left out, so that the forecast can be
    compared with what came.
    """
    after = messages.select(F.max(_day(F.col("arrived_at"))) + 1 - holdout_days).scalar()
    day = F.date_from_unix_date("_day")
    return forecasts(messages, k, after, after).select(
        "rank", "tag", F.col("mentions").cast("bigint").alias("mentions"), F.date_sub(day, 1).alias("last_day"),
        day.alias("forecast_day"), F.col("baseline").alias("mean_daily"), "forecast")


def tag_forecast_backtest(messages: DataFrame, k: int = 10, first_day: int = 8) -> DataFrame:
    """Forecast, plain mean and actual mentions of every day from the ``first_day``-th on."""
    bounds = messages.select(F.min(_day(F.col("arrived_at"))).alias("lo"), F.max(_day(F.col("arrived_at"))).alias("hi"))
    every = forecasts(messages, k, bounds.select("lo").scalar() + (first_day - 1), bounds.select("hi").scalar())
    return every.select(F.date_from_unix_date("_day").alias("day"), "tag", "actual", "baseline", "forecast")
