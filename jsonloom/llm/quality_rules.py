"""Quality rules: fixed minimum rules, then gradient-boosted trees over document statistics.

The trees are fitted to labelled documents with monotonic constraints: more
symbols, repeated lines or repeated words never raise a score.  For scoring, all trees are
flattened into arrays of nodes, and every row steps down all trees at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jsonloom.llm.statistics import (COUNTS, FEATURES, document_statistics, features,
                                     labelled_sample)
from jsonloom.session import materialize

# The sign in which each constrained feature may move the score.
MONOTONE = {"symbol_share": -1, "repeated_line_share": -1, "repeated_word_share": -1}


@dataclass
class Trees:
    """Boosted trees as node arrays: a leaf points to itself."""

    feature: np.ndarray
    threshold: np.ndarray
    below: np.ndarray
    above: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of good quality of every row of ``x``."""
        node = np.tile(self.roots, (len(x), 1))
        rows = np.arange(len(x))[:, None]
        for _ in range(self.depth):
            node = np.where(x[rows, self.feature[node]] <= self.threshold[node],
                            self.below[node], self.above[node])
        return 1 / (1 + np.exp(-(self.base + self.value[node].sum(axis=1))))


def fit_trees(x: np.ndarray, y: np.ndarray, signs: np.ndarray, trees: int = 60, depth: int = 3,
              rate: float = 0.2, bins: int = 64, ridge: float = 5.0) -> Trees:
    """Boost ``trees`` on the logistic loss; ``signs`` constrains each feature (0: free)."""
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T] if len(x) else []
    codes = [np.searchsorted(cut, c, side="left") for cut, c in zip(cuts, x.T)]
    share = np.clip(y.mean() if len(y) else 1.0, 0.01, 0.99)
    base = float(np.log(share / (1 - share)))
    raw = np.full(len(x), base)
    nodes: list[list] = []  # feature, threshold, below, above, value
    roots = []
    for _ in range(trees if 0 < y.sum() < len(y) else 0):
        p = 1 / (1 + np.exp(-raw))
        slope, bend = y - p, p * (1 - p)
        roots.append(len(nodes))
        todo = [(np.arange(len(x)), 0, -np.inf, np.inf)]
        nodes.append([])
        places = [len(nodes) - 1]
        while todo:
            rows, level, low, high = todo.pop()
            me = places.pop()
            g, h = slope[rows].sum(), bend[rows].sum()
            value = float(np.clip(g / (h + ridge), low, high))
            best = (1e-6, None)
            for f in range(x.shape[1]) if level < depth else ():
                if not len(cuts[f]):
                    continue
                gs = np.bincount(codes[f][rows], slope[rows], len(cuts[f]) + 1).cumsum()[:-1]
                hs = np.bincount(codes[f][rows], bend[rows], len(cuts[f]) + 1).cumsum()[:-1]
                a = np.clip(gs / (hs + ridge), low, high)
                b = np.clip((g - gs) / (h - hs + ridge), low, high)
                gain = (a * gs - a * a * (hs + ridge) / 2 + b * (g - gs)
                        - b * b * (h - hs + ridge) / 2 - (value * g - value * value * (h + ridge) / 2))
                gain[(signs[f] * (b - a) < 0) | (hs < 1) | (h - hs < 1)] = -1
                k = int(gain.argmax())
                if gain[k] > best[0]:
                    best = (float(gain[k]), (f, k, float(a[k]), float(b[k])))
            if best[1] is None:
                nodes[me] = [0, np.inf, me, me, rate * value]
                raw[rows] += rate * value
                continue
            f, k, a, b = best[1]
            left = codes[f][rows] <= k
            mid = (a + b) / 2
            ends = ((low, mid), (mid, high)) if signs[f] > 0 else (
                ((mid, high), (low, mid)) if signs[f] < 0 else ((low, high), (low, high)))
            nodes[me] = [f, float(cuts[f][k]), len(nodes), len(nodes) + 1, 0.0]
            for part, (lo, hi) in zip((rows[left], rows[~left]), ends):
                places.append(len(nodes))
                nodes.append([])
                todo.append((part, level + 1, lo, hi))
    flat = list(zip(*nodes)) or [[], [], [], [], []]
    kinds = (np.int64, float, np.int64, np.int64, float)
    return Trees(*[np.array(c, k) for c, k in zip(flat, kinds)], np.array(roots, np.int64), depth, base)


def apply_rules(docs: DataFrame, labels: DataFrame, least: float = 0.5, min_words: int = 50,
                most_repeated: int = 50, max_labels: int = 20_000, carried: Sequence[str] = ()) -> DataFrame:
    """Judge every document; returns its counts, ``base_failed``, ``score`` and ``kept``.

    A document fails the base rules with fewer than ``min_words`` words or with
    more than ``most_repeated`` percent of its words in repeated three-word windows.  Others
    are kept if the trees, fitted to at most ``max_labels`` labelled documents,
    score them ``least`` or more.  Null and empty texts have no words and fail.
    Without labels of both kinds, the base rules decide alone.  A repeated row
    is judged as often as it comes.  The columns ``carried`` of ``docs`` stay on their rows.
    """
    stats = materialize(document_statistics(docs, carried))
    sample = labelled_sample(stats, labels, max_labels)
    signs = np.array([MONOTONE.get(f, 0) for f in FEATURES])
    trees = fit_trees(features(sample), sample["quality"].astype(float), signs)

    @F.pandas_udf("double")
    def score(counts: pd.DataFrame) -> pd.Series:
        return pd.Series(trees.score(features({c: counts[c].to_numpy() for c in COUNTS})))

    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return (stats.withColumn("base_failed", failed).withColumn("score", score(F.struct(*COUNTS)))
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= least)))
