"""Document quality: regularised quadratic discriminant analysis over document statistics.

A document is reduced to a dozen statistics (length, word length, letter case, symbols,
digits, punctuation, repetition, line length), each transformed to a roughly symmetric
scale. Both classes are modelled as Gaussians whose covariances are shrunk towards the
pooled one and the identity, so a statistic that is constant in one class does not rule
out a document that differs a little. The score is the probability of label 1 from the
difference of the two log densities, each a Mahalanobis distance solved with a Cholesky
factor computed once at fitting time.

The model is fitted on a bounded sample of labelled documents (``FIT_ROWS``, chosen by a
hash of the id), scoring covers every document. Null and blank texts have all statistics
zero and get the score of that point. Without labels of both classes every score is the
share of label 1, or 0.5 without any label.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from profilekit.llm.corpus import read_corpus

FIT_ROWS = 20_000
SHRINK_TO_POOLED = 0.3
SHRINK_TO_IDENTITY = 0.3
SYMBOLS = b"#*$%&|<>~^{}[]\\@_="
_UPPER = bytes(range(65, 91))
_LETTERS = bytes([*_UPPER, *range(97, 123), *range(128, 256)])
STATISTICS = 12


def _root_share(part: int, whole: int) -> float:
    return (part / whole) ** 0.5 if whole else 0.0


def statistics(text: bytes | None) -> list[float]:
    """Transformed statistics of one whole text."""
    text = text or b""
    words = text.split()
    n, size = len(words), len(text)
    if not n:
        return [0.0] * STATISTICS

    def count(chars: bytes) -> int:
        return size - len(text.translate(None, chars))

    distinct = len(set(words))
    gaps = max(n - 2, 1)
    return [
        float(np.log1p(n)),
        float(np.log(sum(map(len, words)) / n)),
        _root_share(count(_UPPER), count(_LETTERS)),
        _root_share(count(SYMBOLS), size),
        _root_share(count(b"0123456789"), size),
        _root_share(count(b".,;:?"), n),
        _root_share(text.count(b"!"), n),
        _root_share(sum(map(operator.eq, words, words[1:])), n),
        float(np.log(distinct) / np.log(n + 1)),
        _root_share(gaps - min(len(set(zip(words, words[2:]))), gaps), gaps),
        float(np.log1p(n / (text.count(b"\n") + 1))),
        _root_share(text.count(b"|"), n),
    ]


@dataclass(frozen=True)
class QualityModel:
    """Per class: mean, Cholesky factor of the shrunk covariance and log prior, on standardised statistics."""

    centre: np.ndarray
    scale: np.ndarray
    classes: tuple[tuple[np.ndarray, np.ndarray, float], ...]
    share: float

    def scores(self, stats: np.ndarray) -> np.ndarray:
        if not self.classes:
            return np.full(len(stats), self.share)
        z = (stats - self.centre) / self.scale
        densities = []
        for mean, factor, log_prior in self.classes:
            distance = np.square(np.linalg.solve(factor, (z - mean).T)).sum(axis=0)
            densities.append(log_prior - np.log(np.diag(factor)).sum() - distance / 2)
        low, high = densities
        return 1 / (1 + np.exp(np.clip(low - high, -700, 700)))


def statistics_of(text: Column) -> Column:
    """The statistics of a text column as an array of doubles."""

    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(t) for t in texts])

    return measured(text.cast("binary"))


def fit_quality(
    docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", fit_rows: int = FIT_ROWS
) -> QualityModel:
    """Fit on at most ``fit_rows`` labelled ids. ``labelled`` has ``id_col`` and ``quality`` (0 or 1)."""
    chosen = (
        labelled.where(F.col("quality").isin(0, 1) & F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("labelled_id"), F.col("quality").alias("label"))
        .distinct()
        .orderBy(F.xxhash64("labelled_id"), "labelled_id", "label")
        .limit(fit_rows)
    )
    texts = docs.select(F.col(id_col).alias("labelled_id"), F.col(text_col).alias("text"))
    stats = texts.join(F.broadcast(chosen), "labelled_id").select("label", statistics_of(F.col("text")).alias("x"))
    at = range(STATISTICS)
    cells = [(i, j) for i in at for j in at if i <= j]
    sums = stats.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*(F.sum(F.col("x")[i]) for i in at)).alias("s"),
        F.array(*(F.sum(F.col("x")[i] * F.col("x")[j]) for i, j in cells)).alias("p"),
    )
    found = {r["label"]: r for r in sums.collect()}
    total = sum(r["n"] for r in found.values())
    if len(found) < 2:
        return QualityModel(np.zeros(0), np.ones(0), (), float(next(iter(found), 0.5)))

    def moments(n: int, s: np.ndarray, p: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        square = np.zeros((STATISTICS, STATISTICS))
        for (i, j), v in zip(cells, p):
            square[i, j] = square[j, i] = v / n
        mean = s / n
        return mean, square - np.outer(mean, mean)

    parts = {k: moments(r["n"], np.array(r["s"]), np.array(r["p"])) for k, r in found.items()}
    centre, spread = moments(
        total, sum(np.array(r["s"]) for r in found.values()), sum(np.array(r["p"]) for r in found.values())
    )
    scale = np.sqrt(np.maximum(np.diag(spread), 1e-12))
    scaled = {k: ((m - centre) / scale, c / np.outer(scale, scale)) for k, (m, c) in parts.items()}
    pooled = sum(found[k]["n"] / total * c for k, (_, c) in scaled.items())
    classes = tuple(
        (
            scaled[k][0],
            np.linalg.cholesky(
                (1 - SHRINK_TO_POOLED) * scaled[k][1] + SHRINK_TO_POOLED * pooled + SHRINK_TO_IDENTITY * np.eye(STATISTICS)
            ),
            float(np.log(found[k]["n"] / total)),
        )
        for k in (0, 1)
    )
    return QualityModel(centre, scale, classes, found[1]["n"] / total)


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability that a text has label 1."""

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        stats = np.array([statistics(t) for t in texts]).reshape(len(texts), STATISTICS)
        return pd.Series(model.scores(stats))

    return scored(text.cast("binary"))


def held_out(doc_id: Column) -> Column:
    """The third of the documents that no model learns from; rows without an id are not in it."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def document_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> QualityModel:
    """The model fitted on the labelled documents outside the held-out third."""
    return fit_quality(docs, read_corpus(spark, data_dir, "labels").where(~held_out(F.col("doc_id"))))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and class of every document."""
    docs = read_corpus(spark, data_dir, "documents")
    model = document_model(spark, docs, data_dir)
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
