"""Quality classifier: regularised quadratic discriminant analysis over document statistics.

Every text becomes a short vector of transformed statistics (log lengths and
variance-stabilised shares of characters, words and lines).  Each class is a
Gaussian whose covariance is shrunk towards its diagonal.  The score compares
the two log densities, each a Mahalanobis distance taken with the cached
inverse of the class's Cholesky factor, so scoring is two small matrix products
per batch of texts.

The model is fitted on a bounded sample of labelled documents; scoring reads
each text once, in place, and shuffles nothing.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from math import asin, log, sqrt
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagweave.llm.texts import labelled_sample, utf8

STATISTICS = ("words", "word_length", "line_length", "upper", "digits", "symbols", "marks",
              "vocabulary", "repeats", "repeated_lines")
KEEP_SCORE = 0.3  # documents scoring at least this are predicted to be of good quality
SAMPLE_ROWS = 20_000  # labelled documents the model is fitted on, at most about

def _byte_groups() -> np.ndarray:
    """One column per kind of byte: white space, letter, upper-case letter, digit, symbol, mark."""
    groups = np.zeros((256, 6))
    groups[list(b" \t\n\v\f\r"), 0] = 1
    groups[ord("A"):ord("Z") + 1, 1:3] = 1
    groups[ord("a"):ord("z") + 1, 1] = 1
    groups[128:, 1] = 0.5  # most letters beyond ASCII take two bytes
    groups[ord("0"):ord("9") + 1, 3] = 1
    groups[list(b"#*$%&|<>{}[]\\^~=+_@/"), 4] = 1
    groups[list(b"!?;:\"'()-"), 5] = 1
    return groups


_BYTE_GROUPS = _byte_groups()


def statistics(text: bytes) -> list[float]:
    """The transformed statistics of one UTF-8 text, in the order of ``STATISTICS``.

    Shares are smoothed by a few imagined plain units, so a text of one or two
    words stays near ordinary prose, and an empty text is defined.
    """
    space, letters, upper, digits, symbols, marks = (
        np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _BYTE_GROUPS).tolist()
    words = text.split()
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    n, n_lines = len(words), len(lines)

    def share(count: float, of: float, plain: float) -> float:
        return asin(sqrt(min(1.0, count / (of + plain))))

    return [
        log(n + 1),
        log((len(text) - space + 60) / (n + 10)),
        log((n + 40) / (n_lines + 1)),
        share(upper, letters, 60),
        share(digits, len(text), 60),
        share(symbols, len(text), 60),
        share(marks, len(text), 60),
        log((len(set(words)) + 10) / (n + 10) ** 0.8),
        share(sum(map(eq, words, words[1:])), n, 10),
        share(n_lines - len(set(lines)), n_lines, 10),
    ]


@dataclass(frozen=True)
class QualityModel:
    """Two Gaussian classes (0 poor, 1 good) with cached inverse Cholesky factors.

    ``means`` and ``log_scales`` hold a row or value per class; ``whiteners``
    hold the inverse Cholesky factors.  ``slope`` and ``offset`` turn the margin
    into a calibrated probability.  Without examples of both classes there are
    no classes, and every text scores ``prior``.
    """

    means: np.ndarray
    whiteners: np.ndarray
    log_scales: np.ndarray
    prior: float
    slope: float = 1.0
    offset: float = 0.0

    def margins(self, vectors: np.ndarray) -> np.ndarray:
        """Signed root of the difference of log densities, good minus poor."""
        poor, good = (scale - 0.5 * np.square((vectors - mean) @ whitener.T).sum(axis=1)
                      for mean, whitener, scale in zip(self.means, self.whiteners, self.log_scales, strict=True))
        return np.sign(good - poor) * np.sqrt(np.abs(good - poor))

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        """Scores in [0, 1] of a matrix of statistics, one row per text."""
        if not len(self.means):
            return np.full(len(vectors), self.prior)
        return 1.0 / (1.0 + np.exp(-np.clip(self.slope * self.margins(vectors) + self.offset, -500, 500)))


def calibrated(model: QualityModel, vectors: np.ndarray, good: np.ndarray, ridge: float = 1e-4) -> QualityModel:
    """Fit slope and offset of the scores by ridge logistic regression on the margins.

    Log densities alone are overconfident, because the statistics depend on
    each other and short texts lie far from both means.
    """
    margin = model.margins(vectors)
    spread = margin.std() or 1.0
    design = np.column_stack([margin / spread, np.ones(len(margin))])
    weights = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1.0 / (1.0 + np.exp(-np.clip(design @ weights, -30, 30)))
        gradient = design.T @ (p - good) / len(good) + ridge * weights * (1, 0)
        curvature = (design.T * (p * (1 - p))) @ design / len(good) + ridge * np.diag([1.0, 1e-3])
        step = np.linalg.solve(curvature, gradient)
        weights = weights - step / max(1.0, float(np.abs(step).max()))
        if np.abs(step).max() < 1e-9:
            break
    return replace(model, slope=max(0.0, float(weights[0])) / spread, offset=float(weights[1]))


def fit(vectors: np.ndarray, good: np.ndarray, shrinkage: float = 0.1) -> QualityModel:
    """Fit both classes; ``shrinkage`` is the weight of the diagonal target of each covariance."""
    prior = (float(good.sum()) + 1) / (len(good) + 2)
    if min(good.sum(), (~good).sum()) < 2:
        return QualityModel(np.empty((0, 0)), np.empty((0, 0, 0)), np.empty(0), prior)
    floor = 1e-3 * np.diag(vectors.var(axis=0) + 1e-3)
    means, whiteners, scales = [], [], []
    for rows, weight in ((vectors[~good], 1 - prior), (vectors[good], prior)):
        covariance = np.cov(rows, rowvar=False)
        covariance = (1 - shrinkage) * covariance + shrinkage * np.diag(np.diag(covariance)) + floor
        factor = np.linalg.cholesky(covariance)
        means.append(rows.mean(axis=0))
        whiteners.append(np.linalg.inv(factor))
        scales.append(np.log(weight) - np.log(np.diag(factor)).sum())
    model = QualityModel(np.array(means), np.array(whiteners), np.array(scales), prior)
    return calibrated(model, vectors, good)


def train(documents: DataFrame, labels: DataFrame, max_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit the model on documents that ``labels`` (doc_id, quality 0 or 1) marks.

    At most about ``max_rows`` labelled documents are read; only their
    statistics, a few numbers each, reach the driver.
    """
    @F.arrow_udf("array<double>")
    def vector(texts: pa.Array) -> pa.Array:
        return pa.array([statistics(text) for text in utf8(texts)], pa.list_(pa.float64()))

    rows = (labelled_sample(documents.select("doc_id", "text"), labels, "quality", max_rows)
            .select(vector("text").alias("vector"), (F.col("quality") == 1).alias("good")).toArrow())
    vectors = np.array(rows["vector"].to_pylist(), dtype=float).reshape(-1, len(STATISTICS))
    return fit(vectors, np.array(rows["good"].to_pylist(), dtype=bool))


def quality_score(model: QualityModel, text: Column | str) -> Column:
    """Score of a text column: 0 to 1, higher for better quality.  Null counts as empty."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        vectors = np.array([statistics(text) for text in utf8(texts)]).reshape(-1, len(STATISTICS))
        return pa.array(model.scores(vectors), pa.float64())

    return score(text)


def keep_good(documents: DataFrame, model: QualityModel, keep_score: float = KEEP_SCORE) -> DataFrame:
    """The documents the model does not reject, with their columns unchanged."""
    return documents.where(quality_score(model, F.col("text")) >= keep_score)
