"""Tag popularity by language, with a language identifier learned from the articles themselves.

Some authors declare the language of their article.  From those texts the
identifier learns how often each language uses each run of one to four letters,
and an article is assigned the language whose habits make its text likeliest
(naive Bayes).  Runs of letters are hashed into a fixed number of buckets, so
the size of what is learned depends on the languages and not on the articles.

One declaring article in ``HELD_OUT`` is never learned from.  Comparing declared
and found languages over those articles shows how far the result can be trusted.
"""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from tagweave.functions import jsonfields as J
from tagweave.functions import tags as TG
from tagweave.session import stored

HELD_OUT = 5  # declaring articles whose id this divides are kept for testing
LEARNED_ARTICLES = 20_000  # articles learned from for each language, at most about
BUCKETS = 1 << 16
LONGEST_RUN = 4  # letters
LANGUAGES_AT_ONCE = 128  # languages in one table of weights, 32 MB at most
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BLOCK_TEXTS = 256  # texts turned into Python objects at a time


def letter_runs(text: str | None) -> np.ndarray:
    """The bucket of every run of one to ``LONGEST_RUN`` characters; other characters than letters count as one space."""
    letters = "".join(c if unicodedata.category(c)[0] in "LM" else " " for c in unicodedata.normalize("NFC", text or "").lower())
    codes = np.frombuffer(f" {' '.join(letters.split())} ".encode("utf-32-le"), np.uint32).astype(np.uint64)
    runs, found = np.zeros(len(codes), np.uint64), []
    for length in range(1, LONGEST_RUN + 1):
        runs = (runs[:len(codes) - length + 1] + codes[length - 1:]) * _MULTIPLIER
        runs ^= runs >> np.uint64(29)
        found.append(runs % np.uint64(BUCKETS))
        if length == len(codes):
            break
    return np.concatenate(found).astype(np.int32)


def _texts(column: pa.Array):
    for start in range(0, len(column), _BLOCK_TEXTS):
        yield from column.slice(start, _BLOCK_TEXTS).to_pylist()


@F.arrow_udf(ArrayType(IntegerType()))
def _runs(texts: pa.Array) -> pa.Array:
    return pa.array([letter_runs(text) for text in _texts(texts)], pa.list_(pa.int32()))


def with_text(articles: DataFrame) -> DataFrame:
    """``id``, ``declared``, ``text`` and ``tags`` of each article with a letter in its title or description.

    ``declared`` is the trimmed, lower-case ``language``, null if empty.  A title
    or description that is no string counts as absent.
    """
    doc = J.strict_object("payload")
    declared = TG.normalise(F.col("language"))
    tags = F.filter(F.transform(TG.stored_tags("payload"), TG.normalise), lambda tag: tag != "")
    text = F.concat_ws(" ", J.string_value(J.field(doc, "title")), J.string_value(J.field(doc, "description")))
    return (articles.select("id", F.when(declared != "", declared).alias("declared"), text.alias("text"), tags.alias("tags"))
            .where(F.col("text").rlike(r"\p{L}")))


def held_out() -> Column:
    """True for articles that declare a language and are kept for testing."""
    return F.col("declared").isNotNull() & (F.col("id") % HELD_OUT == 0)


def run_counts(articles: DataFrame, most: int = LEARNED_ARTICLES) -> DataFrame:
    """``declared``, ``bucket`` and ``n``: how often each language uses each bucket, test articles left out.

    Languages with more than ``most`` articles are learned from those with the
    smallest hashed ids, about ``most`` of them.
    """
    known = articles.where(F.col("declared").isNotNull() & ~held_out()).select("id", "declared", "text")
    shares = known.groupBy("declared").agg(F.least(F.lit(1.0), most / F.count(F.lit(1))).alias("_share"))
    chosen = known.join(shares, "declared").where(F.xxhash64("id") / F.lit(2.0 ** 64) + 0.5 <= F.col("_share"))
    # An outer explode keeps Spark from testing the array first and so building it twice; it is never empty.
    return (chosen.select("declared", F.explode_outer(_runs("text")).alias("bucket"))
            .groupBy("declared", "bucket").agg(F.count(F.lit(1)).alias("n")))


def weights(counts: pa.Table, languages: list[str]) -> np.ndarray:
    """Log probability of each bucket (row) in each language (column); a bucket never seen counts as half a use."""
    place = {language: at for at, language in enumerate(languages)}
    table = np.full((BUCKETS, len(languages)), 0.5)
    columns = [place[language] for language in counts["declared"].to_pylist()]
    table[counts["bucket"].to_numpy(), columns] += counts["n"].to_numpy()
    return np.log(table / table.sum(axis=0)).astype(np.float32)


def _likeliest(table: np.ndarray, languages: list[str]):
    @F.arrow_udf("struct<score:double,language:string>")
    def likeliest(texts: pa.Array) -> pa.Array:
        totals = np.array([table[letter_runs(text)].sum(axis=0, dtype=np.float64) for text in _texts(texts)])
        totals = totals.reshape(-1, len(languages))
        return pa.StructArray.from_arrays(
            [pa.array(totals.max(axis=1)), pa.array([languages[at] for at in totals.argmax(axis=1)], pa.string())],
            names=["score", "language"])

    return likeliest


def with_language(articles: DataFrame, most: int = LEARNED_ARTICLES, at_once: int = LANGUAGES_AT_ONCE) -> DataFrame:
    """Add ``found``, the language that each article's ``text`` is written in.

    It is null only if no article to learn from declares a language.  Of equally
    likely languages the last by name is taken.
    """
    counts = stored(run_counts(articles, most))
    languages = [row.declared for row in counts.select("declared").distinct().orderBy(F.desc("declared")).toLocalIterator()]
    best = []
    for start in range(0, len(languages), at_once):
        some = languages[start:start + at_once]
        learned = weights(counts.where(F.col("declared").isin(some)).toArrow(), some)
        best.append(_likeliest(learned, some)("text"))
    found = F.greatest(*best)["language"] if len(best) > 1 else best[0]["language"] if best else F.lit(None).cast("string")
    return articles.withColumn("found", found)


def popularity_by_language(articles: DataFrame) -> DataFrame:
    """Tag mentions per language: ``language``, ``tag``, ``mentions``, ``test_declared`` and ``test_found``.

    ``mentions`` counts articles by the language found in their text.  The other
    two count only test articles, by declared and by found language.
    """
    assigned = with_language(with_text(articles)).select("found", F.when(held_out(), F.col("declared")).alias("test"), "tags")
    test = F.col("test").isNotNull().cast("bigint")
    none, one = F.lit(0).cast("bigint"), F.lit(1).cast("bigint")

    def row(language: str, mentions: Column, declared: Column, found: Column) -> Column:
        return F.struct(F.col(language).alias("language"), mentions.alias("mentions"), declared.alias("declared"), found.alias("found"))

    # Counted by both languages first, so that each mention is shuffled once at most.
    pairs = (assigned.select("found", "test", TG.explode_present("tags").alias("tag")).where(F.col("tag").isNotNull())
             .groupBy("found", "test", "tag").agg(F.count(F.lit(1)).alias("n")))
    sides = F.array(row("found", one, none, test), row("test", none, test, none))
    return (pairs.select("tag", "n", F.explode(sides).alias("side")).select("tag", "n", "side.*")
            .where((F.col("mentions") > 0) | (F.col("declared") > 0))
            .groupBy("language", "tag").agg(*[F.sum(F.col(name) * F.col("n")).alias(alias) for name, alias in (
                ("mentions", "mentions"), ("declared", "test_declared"), ("found", "test_found"))]))
