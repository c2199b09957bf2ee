"""URL filters: allow and block rules for hosts and paths, matched by a sort-merge range join.

A rule ``example.com/en/`` covers its host, all subdomains, and every path that
starts with its path.  Written with the host reversed (``com.example``) and the
path behind it, everything that a rule covers for one host lies in one interval
of the sorted keys.  URLs and interval ends are sorted together and swept: an
interval that begins is pushed on a stack, one that ends is popped, and a URL
takes the rule on top, which is the longest.  The stack has a column per depth.

A URL is looked up under its own host and each parent domain that rules can
name.  A domain with very many URLs is cut into parts with a copy of its rules
each, so that many tasks sweep it.  Everything runs as Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagweave.session import stored

PART_URLS = 1_000_000  # URLs of one domain that one task sweeps, about

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _reversed_labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def _intervals(rules: DataFrame) -> DataFrame:
    """Two rows per rule: where its interval begins and where it ends, with the rule on the first."""
    clean = (rules.select(F.translate("host", _UPPER, _LOWER).alias("host"), F.coalesce("path", F.lit("")).alias("path"),
                          "verdict").where(F.col("host").isNotNull() & F.col("verdict").isNotNull())
             .groupBy("host", "path").agg(F.max("verdict").alias("verdict")))
    text = F.concat("host", "path")
    path = F.col("path").cast("binary")
    rule = F.struct(F.length(text).alias("length"), F.length("host").alias("host_length"), text.alias("rule"), "verdict")
    ends = F.array(F.struct(path.alias("at"), F.lit(1).alias("step"), rule.alias("rule")),
                   F.struct(F.concat(path, F.unhex(F.lit("FF"))).alias("at"), F.lit(-1).alias("step"),
                            F.lit(None).cast(_RULE).alias("rule")))
    labels = _reversed_labels(F.col("host"))
    return clean.select(F.array_join(labels, ".").alias("domain"), F.size(labels).alias("labels"),
                        F.explode(ends).alias("end")).select("domain", "labels", "end.*")


_RULE = "struct<length:int,host_length:int,rule:string,verdict:string>"


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", id_column: str = "page_id",
               part_urls: int = PART_URLS) -> DataFrame:
    """``id_column``, ``host``, ``path``, ``rule`` and ``verdict`` of every page's ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict``; of the rules that fit, the
    longest wins, and of equally long ones the one with the longer host.  A rule
    given twice takes the greater verdict, so ``block`` wins over ``allow``.
    Pages that no rule fits get a null ``rule`` and the ``default`` verdict.  A
    URL without ``://`` has an empty host and path.  Repeated rows stay.
    A domain with more than ``part_urls`` URLs is swept in parts.
    """
    intervals = stored(_intervals(rules))
    sweep = Window.partitionBy("domain").orderBy("at", F.desc("step"))
    deepest, most_labels = (intervals.withColumn("depth", F.sum("step").over(sweep))
                            .agg(F.max("depth"), F.max("labels")).first())

    urls = pages.select(F.col(id_column).alias("_id"), url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    labels = _reversed_labels(F.col("host"))
    domains = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(most_labels or 1))),
                          lambda n: F.array_join(F.slice(labels, F.lit(1), n), "."))
    # At most one row for every ``part_urls`` lookups.
    crowded = stored(urls.select(F.explode(domains).alias("domain")).groupBy("domain").agg(F.count(F.lit(1)).alias("urls"))
                     .where(F.col("urls") > part_urls).select("domain", F.ceil(F.col("urls") / part_urls).cast("int").alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    asked = (urls.withColumn("_domains", domains)
             .select("*", F.size("_domains").alias("_asked"), F.explode("_domains").alias("domain")).drop("_domains")
             .join(crowded, "domain", "left")
             .select("domain", F.pmod(F.xxhash64("_id", "path"), parts).cast("int").alias("part"),
                     F.col("path").cast("binary").alias("at"), F.lit(0).alias("step"), F.lit(None).cast(_RULE).alias("_rule"),
                     F.struct("_id", "host", "path", "_asked").alias("_url")))
    ends = intervals.join(crowded, "domain", "left").select(
        "domain", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"), "at", "step", F.col("rule").alias("_rule"),
        F.lit(None).cast(asked.schema["_url"].dataType).alias("_url"))

    # A rule that begins where a URL lies comes first; inner intervals end before outer ones.
    sweep = Window.partitionBy("domain", "part").orderBy("at", F.desc("step")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    swept = asked.unionByName(ends).withColumn("_depth", F.sum("step").over(sweep))
    top = F.lit(None).cast(_RULE)
    for depth in range(1, (deepest or 0) + 1):
        pushed = F.when((F.col("step") == 1) & (F.col("_depth") == depth), F.col("_rule"))
        swept = swept.withColumn(f"_stack{depth}", F.last(pushed, ignorenulls=True).over(sweep))
        top = F.when(F.col("_depth") == depth, F.col(f"_stack{depth}")).otherwise(top)
    best = (swept.where(F.col("_url").isNotNull()).select("_url.*", top.alias("_rule"))
            .groupBy("_id", "host", "path", "_asked").agg(F.max("_rule").alias("_rule"), F.count(F.lit(1)).alias("_rows")))
    copies = F.sequence(F.lit(1), (F.col("_rows") / F.col("_asked")).cast("int"))
    return (best.withColumn("_copy", F.explode(copies))
            .select(F.col("_id").alias(id_column), "host", "path", F.col("_rule.rule").alias("rule"),
                    F.coalesce("_rule.verdict", F.lit(default)).alias("verdict")))
