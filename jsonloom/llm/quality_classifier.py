"""Quality scores by regularised quadratic discriminant analysis.

Each class is a normal density over transformed document statistics.  Its
covariance is shrunk towards the pooled one and towards the diagonal, so that rare classes and constant
features stay invertible.  Scores compare the two log-densities, from
Mahalanobis distances through Cholesky factors that are inverted once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jsonloom.llm.statistics import COUNTS, document_statistics, features, labelled_sample
from jsonloom.session import materialize


@dataclass
class Discriminant:
    centre: np.ndarray
    scale: np.ndarray
    means: list[np.ndarray]
    factors: list[np.ndarray]  # inverse Cholesky factors of the class covariances
    offsets: list[float]  # log prior less half the log determinant
    slope: float = 1.0
    shift: float = 0.0

    def gap(self, x: np.ndarray) -> np.ndarray:
        """Log-density of the good class less that of the other, priors included."""
        z = np.clip((x - self.centre) / self.scale, -8, 8)
        parts = [o - 0.5 * (((z - m) @ f.T) ** 2).sum(axis=1)
                 for m, f, o in zip(self.means, self.factors, self.offsets)]
        return parts[1] - parts[0]

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.gap(x) + self.shift, -500, 500)))


def fit_discriminant(x: np.ndarray, y: np.ndarray, pooled: float = 0.2,
                     diagonal: float = 0.1) -> Discriminant | None:
    """Fit both classes; None if one of them has no rows.

    The gap is calibrated on the same rows by a logistic curve of two parameters, since
    correlated statistics make the plain densities overconfident.
    """
    if not 0 < y.sum() < len(y):
        return None
    centre, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    z = np.clip((x - centre) / scale, -8, 8)
    own = [z[y == k] for k in (0, 1)]
    means = [o.mean(axis=0) for o in own]
    covariances = [(o - m).T @ (o - m) / len(o) for o, m in zip(own, means)]
    shared = sum(c * len(o) for c, o in zip(covariances, own)) / len(z)
    factors, offsets = [], []
    for o, c in zip(own, covariances):
        c = (1 - pooled) * c + pooled * shared
        c = (1 - diagonal) * c + diagonal * np.diag(np.diag(c)) + 1e-3 * np.eye(len(c))
        root = np.linalg.cholesky(c)
        factors.append(np.linalg.inv(root))
        offsets.append(float(np.log(len(o) / len(z)) - np.log(np.diag(root)).sum()))
    model = Discriminant(centre, scale, means, factors, offsets)
    gap = model.gap(x)
    unit = np.median(np.abs(gap)) + 1e-6
    inputs = np.stack([np.clip(gap / unit, -5, 5), np.ones(len(gap))], axis=1)
    w = np.zeros(2)
    for _ in range(30):  # Newton steps; the penalty keeps the slope finite for separable classes
        p = 1 / (1 + np.exp(-inputs @ w))
        bend = (inputs * (p * (1 - p))[:, None]).T @ inputs + np.eye(2)
        w = w + np.linalg.solve(bend, inputs.T @ (y - p) - w)
    model.slope, model.shift = float(max(w[0], 1e-3) / unit), float(w[1])
    return model


def held_out(doc_id: Column) -> Column:
    """Whether a document is set aside for measuring: a quarter, by the CRC of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame, least: float = 0.7,
                  max_labels: int = 50_000) -> DataFrame:
    """Score every document: ``doc_id``, ``held_out``, ``score`` and ``predicted``.

    The discriminant learns from at most ``max_labels`` labelled documents that
    are not held out.  ``score`` is the probability of label 1 and ``predicted`` 1 from
    ``least`` on.  Null and empty texts score as texts whose counts are zero.
    Without labels of both kinds every score is 0.5.
    """
    stats = materialize(document_statistics(docs))
    sample = labelled_sample(stats, labels.where(~held_out(F.col("doc_id"))), max_labels)
    model = fit_discriminant(features(sample), sample["quality"])

    @F.pandas_udf("double")
    def score(counts: pd.DataFrame) -> pd.Series:
        x = features({c: counts[c].to_numpy() for c in COUNTS})
        return pd.Series(model.score(x) if model else np.full(len(x), 0.5))

    return stats.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        score(F.struct(*COUNTS)).alias("score")).withColumn(
        "predicted", (F.col("score") >= least).cast("int"))
