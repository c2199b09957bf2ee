"""Ingest of landed feed pages into an ordered delivery log.

The feed is fetched page by page.  Each landed response is a row of
``feed_pages``; this module turns the landings of each ingest run into the
run's deliveries:

* landings are resolved per ``(run_id, page)``: exact copies count once and
  the latest ``fetched_at`` wins (``row_number() = 1``, which Spark limits per
  group before the shuffle);
* a page is usable when its status is 200 and its body is a non-empty JSON
  array; the first unusable (or missing) page ends the run;
* deliveries are numbered within the run from per-page element counts, so the
  numbering needs a window over pages (one row per page), never over
  articles; the per-run cap keeps the first ``cap`` deliveries, possibly in
  the middle of a page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagweave.functions import jsonfields as J
from tagweave.session import checkpointed

DELIVERY_CAP = 5000


def resolve_landings(pages: DataFrame) -> DataFrame:
    """One landing per (run_id, page): the latest ``fetched_at``."""
    w = Window.partitionBy("run_id", "page").orderBy(F.col("fetched_at").desc())
    return pages.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def _elements(pages: DataFrame) -> DataFrame:
    """Add ``items``: the body's elements when the page is a usable 200 page."""
    arr = J.strict_array(F.col("body"))
    return pages.withColumn("items", F.when((F.col("status") == 200) & (F.size(arr) > 0), arr))


def page_table(pages: DataFrame) -> DataFrame:
    """Per resolved page: run_id, page, usable, n (element count)."""
    resolved = _elements(resolve_landings(pages))
    return resolved.select("run_id", "page", F.col("items").isNotNull().alias("usable"),
                           F.coalesce(F.size("items"), F.lit(0)).alias("n"))


def page_plan(pages: DataFrame, cap: int = DELIVERY_CAP) -> DataFrame:
    """Per used page: run_id, page, n, offset (deliveries on earlier pages), kept.

    Only pages before the run's first unusable or missing page are used.  The
    window is partitioned by run and holds one row per landed page.
    """
    return plan_pages(page_table(pages), cap)


def plan_pages(table: DataFrame, cap: int = DELIVERY_CAP) -> DataFrame:
    """:func:`page_plan` from a page table (run_id, page, usable, n)."""
    w = Window.partitionBy("run_id").orderBy("page")
    cut = (table.withColumn("_pos", F.row_number().over(w))
           .withColumn("_bad", (~F.col("usable")) | (F.col("page") != F.col("_pos")))
           .withColumn("_first_bad", F.min(F.when(F.col("_bad"), F.col("_pos")))
                       .over(Window.partitionBy("run_id"))))
    used = cut.where(F.col("_first_bad").isNull() | (F.col("_pos") < F.col("_first_bad")))
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    planned = used.withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0)).cast("long"))
    return planned.select("run_id", "page", "n", "offset",
                          F.greatest(F.lit(0), F.least(F.col("n"), F.lit(cap) - F.col("offset")))
                          .cast("long").alias("kept"))


def page_cutoff(pages: DataFrame) -> DataFrame:
    """Per run: pages landed, the first unusable page and the pages used before it."""
    table = page_table(pages)
    w = Window.partitionBy("run_id").orderBy("page")
    flagged = (table.withColumn("_pos", F.row_number().over(w))
               .withColumn("_bad_page", F.least(F.when(~F.col("usable"), F.col("page")),
                                                F.when(F.col("page") != F.col("_pos"), F.col("_pos")))))
    per_run = flagged.groupBy("run_id").agg(F.count(F.lit(1)).alias("pages_landed"),
                                            F.min("_bad_page").alias("first_bad_page"))
    return per_run.select(
        "run_id", F.col("pages_landed").cast("int").alias("pages_landed"),
        F.col("first_bad_page").cast("int").alias("first_bad_page"),
        F.coalesce(F.col("first_bad_page") - 1, F.col("pages_landed")).cast("int").alias("pages_used"))


def paged_article_scan(pages: DataFrame) -> DataFrame:
    """Every element of every readable 200 landing, without cut-off or cap."""
    distinct = pages.dropDuplicates(["run_id", "page", "fetched_at"])
    arr = J.strict_array(F.col("body"))
    readable = distinct.where(F.col("status") == 200).select("run_id", "page", "fetched_at",
                                                             arr.alias("items"))
    return readable.select("run_id", "page", "fetched_at", F.posexplode("items")).select(
        "run_id", "page", "fetched_at", F.col("pos").cast("int").alias("pos"),
        J.json_text(F.col("col")).alias("value"), J.integer_field(F.col("col"), "id").alias("id"))


def ingest_feed_run(pages: DataFrame, cap: int = DELIVERY_CAP) -> DataFrame:
    """The kept deliveries of each run in order, at most ``cap`` per run.

    Page bodies are parsed once: their elements are exploded into a
    checkpointed table (one marker row for an unusable page), the per-page
    plan is aggregated from it, and the elements are joined to the plan.
    """
    resolved = _elements(resolve_landings(pages)).select("run_id", "page", "items")
    elements = checkpointed(
        resolved.select("run_id", "page", F.posexplode_outer("items"))
        .select("run_id", "page", F.col("pos").cast("int").alias("pos"),
                J.integer_field(F.col("col"), "id").alias("id"), J.json_text(F.col("col")).alias("value")))
    table = elements.groupBy("run_id", "page").agg(F.count("pos").alias("n")).withColumn("usable", F.col("n") > 0)
    plan = plan_pages(table, cap).where(F.col("kept") > 0)
    kept = (elements.where(F.col("pos").isNotNull()).join(plan, ["run_id", "page"])
            .where(F.col("pos") < F.col("kept")))
    return kept.select(
        "run_id", "page", "pos", (F.col("offset") + F.col("pos") + 1).cast("int").alias("delivery_no"),
        "id", "value")


def rejected_pages(pages: DataFrame) -> DataFrame:
    """Resolved 200 landings whose body is not a JSON array (quarantine)."""
    resolved = resolve_landings(pages)
    return (resolved.where((F.col("status") == 200) & J.strict_array(F.col("body")).isNull())
            .select("run_id", "page", "fetched_at", "status", "body"))


def ingest_progress(pages: DataFrame, cap: int = DELIVERY_CAP) -> DataFrame:
    """Running count of kept deliveries after each contributing page of a run."""
    plan = page_plan(pages, cap).where(F.col("kept") > 0)
    return plan.select("run_id", "page", (F.col("offset") + F.col("kept")).cast("long").alias("delivered"))


def ingest_cap(pages: DataFrame, cap: int = DELIVERY_CAP) -> DataFrame:
    """Per run: deliveries offered by usable pages, delivered, cap hit, last page."""
    runs = pages.select("run_id").distinct()
    plan = page_plan(pages, cap)
    per_run = plan.groupBy("run_id").agg(
        F.sum("n").cast("long").alias("available"),
        F.max(F.when(F.col("kept") > 0, F.col("page"))).alias("last_page"))
    return (runs.join(per_run, "run_id", "left")
            .select("run_id", F.coalesce("available", F.lit(0)).cast("long").alias("available"),
                    F.least(F.coalesce("available", F.lit(0)), F.lit(cap)).cast("long").alias("delivered"),
                    (F.coalesce("available", F.lit(0)) > cap).alias("cap_hit"),
                    F.col("last_page").cast("int").alias("last_page")))


def article_message_encode(deliveries: DataFrame) -> DataFrame:
    """Deliveries as article-topic messages: no key, value the article JSON."""
    return deliveries.select("run_id", "delivery_no", F.lit(None).cast("string").alias("key"),
                             F.col("value").alias("value"))


def arriving_messages(pages: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Deliveries as article messages that arrive when their page was fetched: seq, arrived_at, value.

    ``seq`` orders deliveries by run and place in the run; a run has at most
    ``2 ** 32`` of them.
    """
    fetched = resolve_landings(pages).select("run_id", "page", F.col("fetched_at").alias("arrived_at"))
    return deliveries.join(fetched, ["run_id", "page"]).select(
        (F.shiftleft(F.col("run_id"), 32) + F.col("delivery_no")).alias("seq"), "arrived_at", "value")


def delivery_order(pages: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Add ``apply_order`` (run rank by first fetch, then run_id) to deliveries."""
    run_start = pages.groupBy("run_id").agg(F.min("fetched_at").alias("_run_start"))
    return (deliveries.join(run_start, "run_id")
            .withColumn("apply_order", F.struct("_run_start", "run_id", "delivery_no"))
            .drop("_run_start"))


# Reference SQL (DuckDB) over the raw tables, used by the tests.
PAGE_TABLE_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, page ORDER BY fetched_at DESC) AS rn FROM feed_pages),
resolved AS (SELECT * FROM ranked WHERE rn = 1)
SELECT run_id, page,
       coalesce(status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'ARRAY'
                AND json_array_length(body) > 0, false) AS usable,
       CASE WHEN status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'ARRAY'
            THEN json_array_length(body) ELSE 0 END AS n
FROM resolved
"""

PAGE_CUTOFF_SQL = f"""
WITH t AS ({PAGE_TABLE_SQL}),
pos AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY page) AS p FROM t),
flag AS (SELECT run_id, least(CASE WHEN NOT usable THEN page END, CASE WHEN page <> p THEN p END) AS bad FROM pos)
SELECT run_id, CAST(count(*) AS INTEGER) AS pages_landed, CAST(min(bad) AS INTEGER) AS first_bad_page,
       CAST(coalesce(min(bad) - 1, count(*)) AS INTEGER) AS pages_used
FROM flag GROUP BY run_id
"""

PAGE_PLAN_SQL = f"""
WITH t AS ({PAGE_TABLE_SQL}),
pos AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY page) AS p FROM t),
cut AS (SELECT *, min(CASE WHEN (NOT usable) OR page <> p THEN p END) OVER (PARTITION BY run_id) AS fb FROM pos),
used AS (SELECT * FROM cut WHERE fb IS NULL OR p < fb)
SELECT run_id, page, n,
       coalesce(sum(n) OVER (PARTITION BY run_id ORDER BY page ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
         AS off
FROM used
"""

INGEST_PROGRESS_SQL = f"""
WITH pl AS ({PAGE_PLAN_SQL})
SELECT run_id, page, CAST(least(off + n, 5000) AS BIGINT) AS delivered
FROM pl WHERE n > 0 AND off < 5000
"""

INGEST_CAP_SQL = f"""
WITH pl AS ({PAGE_PLAN_SQL}),
r AS (SELECT run_id, sum(n) AS available, max(CASE WHEN n > 0 AND off < 5000 THEN page END) AS last_page
      FROM pl GROUP BY run_id),
runs AS (SELECT DISTINCT run_id FROM feed_pages)
SELECT runs.run_id, CAST(coalesce(available, 0) AS BIGINT) AS available,
       CAST(least(coalesce(available, 0), 5000) AS BIGINT) AS delivered,
       coalesce(available, 0) > 5000 AS cap_hit, CAST(last_page AS INTEGER) AS last_page
FROM runs LEFT JOIN r ON runs.run_id = r.run_id
"""
