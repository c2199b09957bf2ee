"""Small helpers shared by the text operators: raw bytes of a column and bounded label samples."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_ROWS = 256  # texts turned into Python objects at a time


def utf8(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text of an Arrow column; null gives ``b""``.

    ``bytes.split()`` and ``bytes.lower()`` know ASCII only, which is exactly
    the white space U+0009 to U+000D and U+0020 and the letters A-Z.
    """
    for start in range(0, len(column), SLICE_ROWS):
        for text in column.slice(start, SLICE_ROWS).cast(pa.binary()).to_pylist():
            yield text or b""


def unused(rows: DataFrame, *names: str) -> list[str]:
    """Each of ``names``, with underscores put before it until no column of ``rows`` is called so."""
    taken, free = {column.lower() for column in rows.columns}, []
    for name in names:
        while name.lower() in taken:
            name = "_" + name
        taken.add(name.lower())
        free.append(name)
    return free


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """About ``max_rows`` of the documents that ``labels`` marks, with the ``label`` column.

    All labelled documents are taken while there are no more than ``max_rows``;
    beyond that, those with the smallest hashed ids, the same ones on every
    run.  An id with several labels takes the smallest.  The chosen ids are few
    by construction, so they are broadcast and the texts are not shuffled.
    """
    marked = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
              .groupBy("doc_id").agg(F.min(label).alias(label)))
    share = min(1.0, max_rows / max(1, marked.count()))
    chosen = marked.where((F.xxhash64("doc_id") / F.lit(2.0 ** 64) + 0.5) < share) if share < 1 else marked
    return documents.drop(label).join(F.broadcast(chosen), "doc_id")
