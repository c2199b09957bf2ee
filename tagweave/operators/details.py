"""Per-article detail lookups landed as ``article_details`` rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def article_detail_enrichment(store: DataFrame, details: DataFrame) -> DataFrame:
    """Every stored id with its latest successful detail, or ``'{}'``.

    The latest body per id is picked with ``max_by`` on the details side
    first (partial aggregation keeps one body per id per task), then a left
    join brings it to the stored ids; only the id column of the store moves.
    """
    ok = details.where((F.col("status") == 200) & F.col("body").isNotNull())
    latest = ok.groupBy("id").agg(F.max_by("body", "fetched_at").alias("_body"))
    return (store.select("id").join(latest, "id", "left")
            .select("id", F.col("_body").isNotNull().alias("found"),
                    F.coalesce("_body", F.lit("{}")).alias("detail")))


def detail_fetch_outcomes(details: DataFrame) -> DataFrame:
    """Per id: distinct fetches, their outcomes and the latest status.

    Landings equal in (id, fetched_at) are copies, so fetches are deduplicated
    on those two columns without moving the bodies.
    """
    fetches = (details.select("id", "fetched_at", "status")
               .groupBy("id", "fetched_at").agg(F.max("status").alias("status")))
    return fetches.groupBy("id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("status") == 200, True)).alias("ok"),
        F.count(F.when(F.col("status") == 404, True)).alias("not_found"),
        F.count(F.when(~F.col("status").isin(200, 404), True)).alias("other"),
        F.max(F.struct("fetched_at", "status"))["status"].alias("last_status"),
        F.max("fetched_at").alias("last_fetched_at"))


# Reference SQL (DuckDB) over the raw tables, used by the tests.
DETAIL_FETCH_OUTCOMES_SQL = """
WITH f AS (SELECT id, fetched_at, max(status) AS status FROM article_details GROUP BY id, fetched_at)
SELECT id, count(*) AS attempts,
       count(*) FILTER (WHERE status = 200) AS ok,
       count(*) FILTER (WHERE status = 404) AS not_found,
       count(*) FILTER (WHERE status NOT IN (200, 404)) AS other,
       arg_max(status, (fetched_at, status)) AS last_status,
       max(fetched_at) AS last_fetched_at
FROM f GROUP BY id
"""

ARTICLE_DETAIL_ENRICHMENT_SQL = """
WITH ok AS (
  SELECT id, arg_max(body, fetched_at) AS body FROM article_details
  WHERE status = 200 AND body IS NOT NULL GROUP BY id)
SELECT s.id, ok.body IS NOT NULL AS found, coalesce(ok.body, '{}') AS detail
FROM stored_articles s LEFT JOIN ok ON s.id = ok.id
"""
