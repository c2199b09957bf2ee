"""Line dedup: drop long lines that many documents share, keeping one copy of each.

Every text is split into lines; a line's key is the line without white space at
its ends and with A-Z in lower case.  Long keys are hashed (128 bits), each
document counts once per hash, and hashes found in enough documents are common.
A document loses the lines whose hash is common, except the document with the
largest id among those that hold it; the rest is put together again in order.

Counting aggregates before the shuffle, so a line found everywhere is no hot
key.  The join that finds each document's common lines reads two stored tables,
which lets Spark split a skewed key.
"""

from __future__ import annotations

from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagweave.llm.texts import unused, utf8
from tagweave.session import stored

MIN_CHARS = 40  # code points of a key; shorter lines are never dropped
MIN_DOCUMENTS = 5  # documents that must hold a line before it counts as common


def line_hash(line: bytes, min_chars: int) -> bytes | None:
    """128-bit hash of a line's key, or None if the key has fewer than ``min_chars`` code points."""
    key = line.strip().lower()
    if len(key) < min_chars or len(key.decode("utf-8", "replace")) < min_chars:
        return None
    return blake2b(key, digest_size=16).digest()


def _hashes(min_chars: int):
    @F.arrow_udf("array<binary>")
    def hashes(texts: pa.Array) -> pa.Array:
        found = ({line_hash(line, min_chars) for line in text.split(b"\n")} - {None} for text in utf8(texts))
        return pa.array([sorted(each) for each in found], pa.list_(pa.binary()))

    return hashes


def _without(min_chars: int):
    @F.arrow_udf("struct<text:string,n_lines:bigint,n_dropped:bigint>")
    def without(texts: pa.Array, dropped: pa.Array) -> pa.Array:
        rows = []
        for text, hashes in zip(utf8(texts), (h.as_py() for h in dropped), strict=True):
            lines = text.split(b"\n")
            left = lines
            if hashes:
                common = set(hashes)
                left = [line for line in lines if line_hash(line, min_chars) not in common]
            rows.append((b"\n".join(left), len(lines), len(lines) - len(left)))
        kept, n_lines, n_dropped = zip(*rows, strict=True) if rows else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(n_lines, pa.int64()),
             pa.array(n_dropped, pa.int64())], names=["text", "n_lines", "n_dropped"])

    return without


def drop_common_lines(documents: DataFrame, min_chars: int = MIN_CHARS,
                      min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``documents`` with common lines taken out of ``text``, plus ``n_lines`` and ``n_dropped``.

    ``n_lines`` counts lines before dropping.  A null or empty text is one
    empty line and becomes an empty text.  Rows that share a ``doc_id`` count
    as separate documents, and the largest id keeps its lines in each of them;
    a null id counts as smaller than any other.
    """
    lines = stored(documents.select("doc_id", F.explode(_hashes(min_chars)("text")).alias("line")))
    common = stored(lines.groupBy("line").agg(F.count(F.lit(1)).alias("holders"), F.max("doc_id").alias("keeper"))
                    .where(F.col("holders") >= min_documents).select("line", "keeper"))
    documents = documents.drop("n_lines", "n_dropped")
    holder, gone, left = unused(documents, "_id", "_dropped", "_left")
    dropped = (lines.join(common, "line").where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
               .groupBy(F.col("doc_id").alias(holder)).agg(F.collect_set("line").alias(gone)))
    result = (documents.join(dropped, F.col("doc_id").eqNullSafe(F.col(holder)), "left")
              .withColumn(left, _without(min_chars)("text", gone)))
    return (result.withColumn("text", F.col(left)["text"])
            .select("*", F.col(left)["n_lines"].alias("n_lines"), F.col(left)["n_dropped"].alias("n_dropped"))
            .drop(holder, gone, left))
