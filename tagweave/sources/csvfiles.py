"""The ``Tag,Count`` CSV file set: export and import with a declared schema.

Fields are quoted when they hold a comma, a quote, a line break or leading or
trailing space, with quotes doubled.  Spark's CSV writer does not quote edge
spaces, so lines are built by expression and written as text.  Reading uses
a declared schema so numeric-looking tags such as ``0042`` stay text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_SCHEMA = T.StructType([T.StructField("Tag", T.StringType()), T.StructField("Count", T.LongType())])


def csv_field(text: Column) -> Column:
    """A CSV field for ``text``: quoted (quotes doubled) only when needed."""
    needs_quotes = (text.rlike("[,\"\r\n]") | text.startswith(" ") | text.endswith(" ")
                    | text.startswith("\t") | text.endswith("\t"))
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(needs_quotes, quoted).otherwise(text)


def write_tag_counts_csv(ranking: DataFrame, path: str) -> None:
    """Write (tag, count) rows in rank order as a ``Tag,Count`` CSV file set.

    Lines are built by expression and written as text, so quoting follows the
    rules above exactly.  Rows are range-partitioned by rank, so part files
    follow rank order, and the header line is put in front of the first line
    of every part file, as Spark's own CSV writer does.  The sort key is
    unique, so a retried task rewrites the same lines.
    """
    line = F.concat(csv_field(F.col("tag")), F.lit(","), F.col("count").cast("string"))
    first_in_part = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    text = F.when(first_in_part, F.concat(F.lit("Tag,Count\n"), line)).otherwise(line)
    ranking.orderBy("rank").select(text.alias("value")).write.mode("errorifexists").text(path)


def read_tag_counts_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a ``Tag,Count`` CSV file set with the declared schema."""
    return (spark.read.schema(CSV_SCHEMA).option("header", True).option("multiLine", True)
            .option("quote", '"').option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("mode", "FAILFAST").csv(path))
