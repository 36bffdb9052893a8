"""Quality classifier from preference pairs (Bradley-Terry).

A document's score is a weighted sum of its statistics. The weights make a good document
win against a bad one: logistic loss on the difference of the two documents' features, over all
pairs of a good and a bad labelled document. Pairs are not listed: a document's chance to lose depends
on the other's score alone, so every step first counts scores and then sums over single documents.
The threshold is the quantile of scores below which the share of bad labelled documents lies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pillbox.llm.statistics import FEATURES, document_statistics, labelled_rows
from pillbox.session import stored

#: Pairs that all comparisons together weigh as much as, against the penalty: 20 a document, and this at most.
MAX_WEIGHT = 60_000
#: The score that the threshold is mapped to.
THRESHOLD_SCORE = 0.3
#: Parts of one in whole-number sums, which are the same in any order.
UNIT = 1 << 20
#: Values that a half-precision number from 0 can take, and the largest feature told apart.
HALVES, LARGEST = 1 << 15, 60_000
#: Weighted sums of features are rounded to this fraction and held within this bound.
FINENESS, BOUND = 1 << 12, 30
#: Levels per unit of score at which chances of losing are known; between them they are interpolated.
LEVELS = 64
N_LEVELS = 2 * BOUND * LEVELS + 2
#: Groups of nearly equal scores for each label, which the curvature of the loss is summed by.
GROUPS = 256
#: Training ends when no weight changes by more.
LEAST_CHANGE = 1e-3


class Ranking(NamedTuple):
    """Knots per feature, the weight of each step between them, and the threshold."""

    knots: np.ndarray
    weights: np.ndarray
    threshold: float


def _halves(x: np.ndarray) -> np.ndarray:
    return np.clip(x, 0, LARGEST).astype(np.float16)


def _steps(x: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """How far each feature has come through each interval between knots, 0 to 1."""
    x, low, high = _halves(x).astype(float), knots[:-1], knots[1:]
    width = np.where(high > low, high - low, 1.0)
    inside = np.where(high > low, np.clip((x[:, None, :] - low) / width, 0, 1), x[:, None, :] > low)
    return inside.reshape(len(x), -1)


def _strengths(steps: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weighted sums of steps, as whole numbers of ``1 / FINENESS``."""
    return np.rint(np.clip(steps @ weights, -BOUND, BOUND) * FINENESS).astype(np.int64)


def _total(examples: DataFrame, size: int, measure: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all examples of the ``size`` whole numbers that ``measure`` gives for features and labels."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros(size, np.int64)
        for frame in frames:
            sums += measure(frame[FEATURES].to_numpy(float), frame["label"].to_numpy(np.int64))
        places = np.flatnonzero(sums)
        yield pd.DataFrame({"place": places, "amount": sums[places]})

    rows = (examples.select("label", *FEATURES).mapInPandas(run, "place long, amount long")
            .groupBy("place").agg(F.sum("amount").alias("amount")).toArrow())
    total = np.zeros(size, np.int64)
    total[rows["place"].to_numpy()] = rows["amount"].to_numpy()
    return total


def _quantiles(values: np.ndarray, counts: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Quantiles of sorted ``values`` that occur ``counts`` times, between neighbours in proportion."""
    reached, places = np.cumsum(counts), np.asarray(shares) * (counts.sum() - 1)
    low, high = (values[np.searchsorted(reached, whole(places), "right")] for whole in (np.floor, np.ceil))
    return low + (high - low) * (places - np.floor(places))


def _place(steps: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Level below each document's score, how far the score is on the way to the next one, and the document's group."""
    at = (np.clip(steps @ weights, -BOUND, BOUND) + BOUND) * LEVELS
    level = at.astype(np.int64)
    return level, at - level, np.minimum(level * GROUPS // (N_LEVELS - 1), GROUPS - 1)


def _chances_to_lose(counts: np.ndarray) -> np.ndarray:
    """Per label and level, the chances to lose (bad: that the other loses) against each document of the other label, summed."""
    lost = 1 / (1 + np.exp(np.arange(1 - N_LEVELS, N_LEVELS) / LEVELS))
    return np.stack([np.convolve(lost[::-1], counts[1], "valid"), np.convolve(lost, counts[0], "valid")])


def train_ranking(examples: DataFrame, n_knots: int = 9, penalty: float = 3.0, most_steps: int = 20) -> Ranking:
    """Fit the weights by Newton steps to all pairs of a good and a bad document of ``examples`` (``label`` and ``FEATURES``).

    Without documents of both kinds nothing is preferred: every score equals the threshold's.
    """
    n_features = len(FEATURES)

    def count_values(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        places = _halves(x).view(np.int16) + HALVES * np.arange(n_features)
        return np.append(np.bincount(places.ravel(), minlength=HALVES * n_features), np.bincount(y, minlength=2))

    found = _total(examples, HALVES * n_features + 2, count_values)
    bad, good = found[-2:].tolist()
    size = (n_knots - 1) * n_features
    if not bad or not good:
        return Ranking(np.zeros((n_knots, n_features)), np.zeros(size), 0.0)
    values = np.arange(HALVES, dtype=np.int16).view(np.float16).astype(float)
    knots = np.stack([_quantiles(values, counts, np.linspace(0, 1, n_knots)) for counts in found[:-2].reshape(n_features, -1)], axis=1)
    weights, weight = np.zeros(size), min(MAX_WEIGHT, 20 * (bad + good))

    middle = (np.arange(GROUPS) + 0.5) * 2 * BOUND / GROUPS
    curve = 1 / (2 + 2 * np.cosh(middle[:, None] - middle)) / (bad * good)

    for _ in range(most_steps):
        def count_places(x: np.ndarray, y: np.ndarray, weights: np.ndarray = weights) -> np.ndarray:
            level, way, group = _place(_steps(x, knots), weights)
            counts = sum(np.bincount(y * N_LEVELS + level + up, np.rint(share * UNIT), 2 * N_LEVELS) for up, share in enumerate((1 - way, way)))
            return np.append(counts, np.bincount(y * GROUPS + group, minlength=2 * GROUPS)).astype(np.int64)

        places = _total(examples, 2 * N_LEVELS + 2 * GROUPS, count_places)
        lost = _chances_to_lose(places[:2 * N_LEVELS].reshape(2, -1) / UNIT) * (bad + good) / (bad * good) * [[-1], [1]]
        in_group = places[2 * N_LEVELS:].reshape(2, -1)
        bend = np.stack([in_group[1] @ curve, curve @ in_group[0]]) * (bad + good)

        def sum_steps(x: np.ndarray, y: np.ndarray, weights: np.ndarray = weights, lost: np.ndarray = lost, bend: np.ndarray = bend) -> np.ndarray:
            steps, by_group = _steps(x, knots), np.zeros((2 * GROUPS, size))
            level, way, group = _place(steps, weights)
            slope = (lost[y, level] * (1 - way) + lost[y, level + 1] * way) @ steps
            np.add.at(by_group, y * GROUPS + group, steps)
            return np.rint(np.concatenate([slope, ((steps * bend[y, group][:, None]).T @ steps).ravel(), by_group.ravel()]) * UNIT).astype(np.int64)

        sums = _total(examples, size + size**2 + 2 * GROUPS * size, sum_steps) / UNIT
        slope, within, by_group = sums[:size], sums[size:size + size**2].reshape(size, size), sums[size + size**2:].reshape(2, GROUPS, size)
        between = by_group[1].T @ curve @ by_group[0]
        change = np.linalg.solve(weight * (within / (bad + good) - between - between.T) + penalty * np.eye(size),
                                 weight * slope / (bad + good) - penalty * weights)
        weights = weights + change
        if np.abs(change).max() < LEAST_CHANGE:
            break

    def count_strengths(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return np.bincount(_strengths(_steps(x, knots), weights) + BOUND * FINENESS, minlength=2 * BOUND * FINENESS + 1)

    counts = _total(examples, 2 * BOUND * FINENESS + 1, count_strengths)
    strengths = np.arange(len(counts)) / FINENESS - BOUND
    return Ranking(knots, weights, float(_quantiles(strengths, counts, bad / (bad + good))))


def score_ranking(ranking: Ranking, x: np.ndarray) -> np.ndarray:
    """Scores from 0 to 1; a document at the threshold has ``THRESHOLD_SCORE``."""
    above = _strengths(_steps(x, ranking.knots), ranking.weights) / FINENESS - ranking.threshold
    return 1 / (1 + np.exp(-np.clip(above, -30, 30)) * (1 - THRESHOLD_SCORE) / THRESHOLD_SCORE)


def rank_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, score`` for every row of ``docs``, learnt from all ``labels`` (``doc_id, quality``).

    Only statistics of the whole text enter a score; null and empty texts are scored like a text
    without words. Repeated rows give repeated results and an empty table an empty one.
    """
    measured = stored(document_statistics(docs, id_column, text_column).select("doc_id", *FEATURES))
    ranking = train_ranking(stored(labelled_rows(measured, labels, "quality")))

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"], "score": score_ranking(ranking, frame[FEATURES].to_numpy(float))})

    return measured.mapInPandas(score, f"doc_id {dict(measured.dtypes)['doc_id']}, score double")
