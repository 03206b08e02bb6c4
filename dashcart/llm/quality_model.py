"""Text quality by regularised quadratic discriminant analysis over document statistics.

Each class is a Gaussian over transformed statistics of a text, with a
covariance shrunk towards a multiple of the identity. Class sums and
cross-products are aggregated by Spark over all labelled rows, so the driver
gets two rows however large the corpus is. The Cholesky factor of each covariance
is computed once and travels to the tasks, which score a document by the
difference of its two log-densities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.session import reliable_checkpoint
from .tokens import distinct_runs, word_blocks

STATISTICS = ["log_words", "word_length", "capitals", "digits", "stops", "symbols", "bars_and_exclamations", "wide_bytes", "line_breaks",
              "distinct_words", "distinct_runs"]
_GROUPS = {"capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "stops": b".,;:?", "symbols": b"#*$%&<>=_~^@\\{}[]",
           "bars_and_exclamations": b"|!", "wide_bytes": bytes(range(128, 256)), "line_breaks": b"\n"}


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``id_col`` and ``x``, the transformed statistics of each text, in the order of ``STATISTICS``; zeros for a null or empty text."""
    member = np.stack([np.isin(np.arange(256), list(chars)) for chars in _GROUPS.values()], 1).astype(float)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for row, words, counts in word_blocks(b.column(1)):
                part = b.slice(row, len(counts))
                nbytes = np.array([len(v.as_buffer() or b"") if v.is_valid else 0 for v in part.column(1)], float)
                histogram = np.stack([np.bincount(np.frombuffer(v.as_buffer(), np.uint8), minlength=256) if n else np.zeros(256)
                                      for v, n in zip(part.column(1), nbytes, strict=True)])
                some, n = np.maximum(nbytes, 1), np.maximum(counts, 1)
                spaces = histogram[:, [9, 10, 11, 12, 13, 32]].sum(1)
                single, triple = distinct_runs(words, counts, 1)[1], distinct_runs(words, counts, 3)[1]
                x = np.column_stack([np.log1p(counts), np.log1p((nbytes - spaces) / n), np.sqrt(histogram @ member / some[:, None]),
                                     single / n, triple / np.maximum(counts - 2, 1)])
                x[counts == 0] = 0
                yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(
                    pa.array(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1]), pa.array(x.reshape(-1)))], ["id", "x"])

    return docs.select(F.col(id_col).cast("long"), F.col(text)).mapInArrow(run, "id long, x array<double>") \
        .withColumnRenamed("id", id_col)


@dataclass
class QualityModel:
    """Per class: log prior, mean, inverse Cholesky factor of the covariance, and half its log-determinant."""

    classes: dict[int, tuple[float, np.ndarray, np.ndarray, float]]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1; with a single class in training, that class's label."""
        if len(self.classes) < 2:
            return np.full(len(x), float(next(iter(self.classes), 0)))
        log = {c: prior - half - 0.5 * (((x - mean) @ factor.T) ** 2).sum(1) for c, (prior, mean, factor, half) in self.classes.items()}
        return 1 / (1 + np.exp(np.clip(log[0] - log[1], -50, 50)))


def fit(statistics: DataFrame, labels: DataFrame, id_col: str = "doc_id", label: str = "quality", shrinkage: float = 0.1) -> QualityModel:
    """Fit both classes to all labelled rows: one aggregation, two rows to the driver."""
    d = len(STATISTICS)
    known = labels.where(F.col(label).isin(0, 1)).select(id_col, F.col(label).cast("int").alias("_label"))
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    rows = (statistics.join(known, id_col).groupBy("_label")
            .agg(F.count(F.lit(1)).alias("n"), F.array(*[F.sum(F.col("x")[i]) for i in range(d)]).alias("s"),
                 F.array(*[F.sum(F.col("x")[i] * F.col("x")[j]) for i, j in pairs]).alias("ss")).collect())
    total, classes = sum(r["n"] for r in rows), {}
    for r in rows:
        mean, square = np.array(r["s"]) / r["n"], np.zeros((d, d))
        for (i, j), v in zip(pairs, r["ss"], strict=True):
            square[i, j] = square[j, i] = v / r["n"]
        cov = square - np.outer(mean, mean)
        cov = (1 - shrinkage) * cov + shrinkage * np.diag(np.diag(cov)) + 1e-4 * np.eye(d) * max(1.0, np.trace(cov) / d)
        lower = np.linalg.cholesky(cov)
        classes[r["_label"]] = (float(np.log(r["n"] / total)), mean, np.linalg.inv(lower), float(np.log(np.diag(lower)).sum()))
    return QualityModel(classes)


def score_statistics(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """Append ``score``, the probability of good quality, to rows with statistics ``x``."""
    @F.pandas_udf("double")
    def scored(x):
        import pandas as pd
        return pd.Series(model.score(np.stack(x.to_numpy())) if len(x) else np.zeros(0))

    return statistics.withColumn("score", scored("x"))


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Learn from ``labels`` and score every document: ``id_col``, ``x`` and ``score``. Texts are read once."""
    statistics = reliable_checkpoint(text_statistics(docs, id_col, text))
    return score_statistics(statistics, fit(statistics, labels, id_col))
