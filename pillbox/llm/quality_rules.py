"""Quality rules: boosted trees over document statistics, as flat node arrays.

The trees are trained in numpy on a bounded sample of labelled documents. Chosen features
are monotonic: more of them can never raise a score. Every tree is complete, so all trees
are scored at once by stepping down the node arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pillbox.llm.statistics import COUNTS, FEATURES, document_statistics, labelled_sample
from pillbox.session import stored

#: Labelled documents that the trees are trained on, at most.
MAX_TRAINING_ROWS = 20_000
#: Features that may only lower a score as they grow.
FALLING = ("symbol_share", "dup_line_share", "repeat_share", "echo_share")
MIN_SCORE = 0.5


class Trees(NamedTuple):
    """Complete trees of one depth: per tree, inner nodes in level order, then leaf values."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    start: float


def train_trees(x: np.ndarray, y: np.ndarray, signs: np.ndarray, n_trees: int = 60, depth: int = 4,
                rate: float = 0.15, n_bins: int = 48, penalty: float = 2.0, least: float = 8.0) -> Trees:
    """Boost logistic loss; ``signs`` is -1, 0 or 1 per feature for falling, free or rising.

    A split that would break a sign, or a bound inherited from a split above it, is not
    taken. Without both labels present all scores equal the share of label 1.
    """
    share = min(max(float(y.mean()) if len(y) else 0.5, 0.01), 0.99)
    start, inner = float(np.log(share / (1 - share))), 2**depth - 1
    features, thresholds = np.zeros((n_trees, inner), np.int64), np.full((n_trees, inner), np.inf)
    leaves = np.zeros((n_trees, inner + 1))
    if len(y) < 2 * least or y.min() == y.max():
        return Trees(features, thresholds, leaves, start)
    cuts = np.quantile(x, np.linspace(0, 1, n_bins + 1)[1:-1], axis=0)
    bins = np.stack([np.searchsorted(cuts[:, f], x[:, f], side="left") for f in range(x.shape[1])])
    total = np.full(len(y), start)
    for tree in range(n_trees):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = y - chance, chance * (1 - chance)
        node, low, high = np.zeros(len(y), np.int64), np.full(1, -np.inf), np.full(1, np.inf)
        for level in range(depth):
            n_nodes = 2**level
            best = np.full(n_nodes, 1e-6)
            new_low, new_high = np.repeat(low, 2), np.repeat(high, 2)
            for f in range(x.shape[1]):
                at = node * n_bins + bins[f]
                g = np.bincount(at, slope, n_nodes * n_bins).reshape(n_nodes, n_bins).cumsum(1)
                h = np.bincount(at, curve, n_nodes * n_bins).reshape(n_nodes, n_bins).cumsum(1)
                n = np.bincount(at, minlength=n_nodes * n_bins).reshape(n_nodes, n_bins).cumsum(1)
                g_all, h_all, n_all = g[:, -1:], h[:, -1:], n[:, -1:]
                left = np.clip(g / (h + penalty), low[:, None], high[:, None])
                right = np.clip((g_all - g) / (h_all - h + penalty), low[:, None], high[:, None])
                gain = g**2 / (h + penalty) + (g_all - g)**2 / (h_all - h + penalty) - g_all**2 / (h_all + penalty)
                gain[(n < least) | (n_all - n < least) | (signs[f] * (right - left) < 0)] = 0
                cut = gain[:, :-1].argmax(1)
                for k in np.flatnonzero(gain[np.arange(n_nodes), cut] > best):
                    best[k] = gain[k, cut[k]]
                    features[tree, n_nodes - 1 + k], thresholds[tree, n_nodes - 1 + k] = f, cuts[cut[k], f]
                    middle = (left[k, cut[k]] + right[k, cut[k]]) / 2
                    new_low[2 * k:2 * k + 2], new_high[2 * k:2 * k + 2] = low[k], high[k]
                    if signs[f]:
                        (new_high if signs[f] > 0 else new_low)[2 * k] = middle
                        (new_low if signs[f] > 0 else new_high)[2 * k + 1] = middle
            low, high = new_low, new_high
            at = n_nodes - 1 + node
            node = 2 * node + (x[np.arange(len(y)), features[tree, at]] > thresholds[tree, at])
        value = np.bincount(node, slope, inner + 1) / (np.bincount(node, curve, inner + 1) + penalty)
        leaves[tree] = rate * np.clip(value, low, high)
        total += leaves[tree, node]
    return Trees(features, thresholds, leaves, start)


def score_trees(trees: Trees, x: np.ndarray) -> np.ndarray:
    """Chance of label 1 for each row of ``x``; all trees step down one level at a time."""
    n_trees, inner = trees.features.shape
    at, rows, tree = np.zeros((len(x), n_trees), np.int64), np.arange(len(x))[:, None], np.arange(n_trees)[None, :]
    while inner and at[0, 0] < inner if len(x) else False:
        at = 2 * at + 1 + (x[rows, trees.features[tree, at]] > trees.thresholds[tree, at])
    return 1 / (1 + np.exp(-(trees.start + trees.leaves[tree, at - inner].sum(1))))


def apply_rules(docs: DataFrame, labels: DataFrame, min_score: float = MIN_SCORE, min_words: int = 10,
                max_repeat_percent: int = 20, max_training_rows: int = MAX_TRAINING_ROWS,
                id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, the counts, ``base_failed``, ``kept`` and ``score``.

    ``labels`` has ``doc_id, quality`` (1: good). A document fails the base rules with fewer
    than ``min_words`` words or more than ``max_repeat_percent`` percent of its words in repeated
    windows; others are kept from ``min_score``. Null and empty texts have no words and fail.
    Repeated rows give repeated results, and an empty table gives an empty one. Without usable labels
    every score is one half, so the base rules alone decide.
    """
    measured = stored(document_statistics(docs, id_column, text_column))
    sample = labelled_sample(measured, labels, "quality", max_training_rows)
    signs = np.array([-1 if f in FALLING else 0 for f in FEATURES])
    trees = train_trees(sample[FEATURES].to_numpy(float), sample["label"].to_numpy(float), signs)

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            scored = frame[["doc_id", *COUNTS]].copy()
            scored["score"] = score_trees(trees, frame[FEATURES].to_numpy(float))
            yield scored

    base_failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    fields = f"doc_id {dict(measured.dtypes)['doc_id']}, {', '.join(f'{c} long' for c in COUNTS)}, score double"
    return (measured.mapInPandas(score, fields).withColumn("base_failed", base_failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= min_score))
            .select("doc_id", *COUNTS, "base_failed", "kept", "score"))
