"""Document quality by regularised quadratic discriminant analysis.

Each text is reduced to a few statistics, transformed so that their distributions are
closer to normal. Each class gets a mean and a covariance, shrunk towards the pooled
covariance and a diagonal, which keeps it invertible when a statistic hardly varies. A
document's score is the logistic of the difference of the two log densities, whose
Mahalanobis distances use Cholesky factors computed once after fitting.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crankset.llm.storage import read

STATISTICS = ("length", "capitals", "digits", "symbols", "marks", "bars", "line_ends", "word_length", "repeats", "variety")
KEEP_SCORE = 0.3
# Shares of the pooled covariance and of the scaled identity in a class's covariance.
TO_POOLED = 0.1
TO_DIAGONAL = 0.02
SYMBOLS, MARKS, CAPITALS, DIGITS = (np.frombuffer(x, dtype=np.uint8) for x in (b"#$%&*+<=>@\\^_{}~", b"!?", bytes(range(65, 91)), b"0123456789"))


def statistics(text: str | None) -> list[float]:
    """The transformed statistics of one whole text; null counts as empty.

    Shares are taken as square roots and sizes as logarithms.
    """
    raw = (text or "").encode()
    words = raw.split()
    counts = np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256)
    n, n_words = max(1, len(raw)), max(1, len(words))
    repeats = sum(map(bytes.__eq__, words, words[1:]))
    shares = [counts[CAPITALS].sum() / n, counts[DIGITS].sum() / n, counts[SYMBOLS].sum() / n, counts[MARKS].sum() / n, counts[ord("|")] / n, counts[ord("\n")] / n]
    variety = np.log1p(len(set(words))) / np.log1p(n_words)
    return [np.log1p(len(words)), *np.sqrt(shares), np.log1p(n / n_words), np.sqrt(repeats / n_words), variety]


def with_statistics(docs: DataFrame, text_col: str, name: str) -> DataFrame:
    """``docs`` with the array column ``name``: the statistics of each text."""

    @F.arrow_udf("array<double>")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([statistics(t) for t in texts.to_pylist()], type=pa.list_(pa.float64()))

    return docs.withColumn(name, found(F.col(text_col)))


@dataclass(frozen=True)
class QualityModel:
    """Per class: mean, inverse Cholesky factor, and log prior less half the log determinant."""

    means: np.ndarray
    whitening: np.ndarray
    offsets: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row of statistics."""
        z = np.einsum("kij,knj->kni", self.whitening, x[None] - self.means[:, None])
        density = self.offsets[:, None] - 0.5 * (z**2).sum(axis=2)
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """Fit on every document that has a label of 0 or 1.

    Counts, sums and products of the statistics are aggregated per class, so two rows
    reach the driver however many documents there are. Rows with a null id or label
    teach nothing; a repeated label row counts again. With a class missing, all documents
    score as the other class.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).alias("label"))
    x = with_statistics(docs.select(id_col, text_col), text_col, "x").select(id_col, "x").join(known, id_col)
    d = len(STATISTICS)
    pairs = list(combinations_with_replacement(range(d), 2))
    sums = [F.sum(F.col("x")[i]) for i in range(d)] + [F.sum(F.col("x")[i] * F.col("x")[j]) for i, j in pairs]
    by_class = {row[0]: row for row in x.groupBy("label").agg(F.count(F.lit(1)), F.array(*sums)).collect()}
    n = np.array([by_class[c][1] if c in by_class else 0 for c in (0, 1)], dtype=float)
    means, scatter = np.zeros((2, d)), np.zeros((2, d, d))
    for c, (_, count, found) in by_class.items():
        means[c] = np.array(found[:d]) / count
        for (i, j), product in zip(pairs, found[d:], strict=True):
            scatter[c, i, j] = scatter[c, j, i] = product - count * means[c, i] * means[c, j]
    pooled = scatter.sum(axis=0) / max(1, n.sum() - 2)
    scale = np.diag(np.maximum(np.diag(pooled), 1e-6))
    factors = []
    for c in (0, 1):
        own = (1 - TO_POOLED) * scatter[c] / max(1, n[c] - 1) + TO_POOLED * pooled
        factors.append(np.linalg.cholesky((1 - TO_DIAGONAL) * own + TO_DIAGONAL * scale))
    log_det = np.array([2 * np.log(np.diag(f)).sum() for f in factors])
    with np.errstate(divide="ignore"):
        prior = np.maximum(np.log(n / max(1, n.sum())), -1e6)
    return QualityModel(means, np.stack([np.linalg.inv(f) for f in factors]), prior - 0.5 * log_det)


def with_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with the column ``name``: the probability, from 0 to 1, that the text is good."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            x = np.array([statistics(t) for t in texts.to_pylist()]).reshape(-1, len(STATISTICS))
            yield pa.array(model.scores(x))

    return docs.withColumn(name, score(F.col(text_col)))


def keep_good(docs: DataFrame, model: QualityModel, text_col: str = "text", least: float = KEEP_SCORE) -> DataFrame:
    """The rows of ``docs``, unchanged, whose text scores at least ``least``."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(text_col).alias("text"))
    return with_quality(rows, model).where(F.col("score") >= least).select("row.*")


def held_out(id_col: Column) -> Column:
    """Whether a document is kept from training: a fifth of all, by a checksum of the id."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every row of ``documents``, learnt from labels outside the held-out fifth."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    model = fit(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = with_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))
