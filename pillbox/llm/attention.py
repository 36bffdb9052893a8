"""A small causal self-attention language model over subword ids, in numpy.

Attention over the window so far decides how to mix several tables of next-id chances, each
conditional on the id before. The tables and the attention are trained together: the tables by expected
counts, the rest by gradient steps. Only the most frequent ids have a row of their own; the others
share one and are told apart by their overall frequency.

Windows overlap. Every id is scored once, in the window whose last ``STEP`` places hold it, so
it sees at least ``WINDOW - STEP`` ids before it, or all since the start of its text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

WINDOW = 32
STEP = 24
OWN_ROWS = 511
N_ROWS = OWN_ROWS + 1
TABLES = 8
WIDTH = 16
#: Windows in one training step, and in one scoring step.
BATCH = 128
#: Expected counts that the plain chances after an id weigh in each table.
SMOOTH = 100
#: Parts of one expected count.
UNIT = 1 << 20

#: Arrays of the network.
SHAPES = {"embed": (N_ROWS, WIDTH), "ask": (WIDTH, WIDTH), "mix": (3 * WIDTH, WIDTH), "choose": (WIDTH, TABLES), "near": (WINDOW,), "bias": (WIDTH,)}
#: Rows of ``TABLES`` numbers that learners add to: one per pair of rows, the network's weights, and the number of windows.
N_SUMS = N_ROWS**2 + sum(int(np.prod(shape)) for shape in SHAPES.values()) // TABLES + 1

#: Both parts of an attention score, by content and by distance, are held within this, so that their exponentials stay finite.
MAX_SCORE = np.float32(40)

_places, _before = np.arange(WINDOW - STEP, WINDOW)[:, None], np.arange(WINDOW)
CAUSAL = _places >= _before
DISTANCE = np.where(CAUSAL, _places - _before, 0)
_IS_BEFORE = CAUSAL.astype(np.float32)
_EMBED_PLACES = np.arange(N_ROWS * WIDTH).reshape(N_ROWS, WIDTH)


class Model(NamedTuple):
    """``row`` of every id, log chance of an id ``within`` its row, next-row chances, and network weights."""

    row: np.ndarray
    within: np.ndarray
    tables: np.ndarray
    weights: dict[str, np.ndarray]
    end: int


class Windows(NamedTuple):
    """Where windows over texts start, and where the text of each begins and ends, all as places in the joined ids."""

    start: np.ndarray
    begin: np.ndarray
    stop: np.ndarray

    def look(self, at: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Places in the windows ``at``, and which of them exist; the others are given as place 0."""
        place = self.start[at, None] + _before
        exists = (place >= self.begin[at, None]) & (place < self.stop[at, None])
        return np.where(exists, place, 0), exists


def cut_windows(lengths: np.ndarray) -> Windows:
    """Windows over texts of these lengths that lie end to end."""
    n, stop = -(-lengths // STEP), np.cumsum(lengths)
    begin = np.repeat(stop - lengths, n)
    turn = np.arange(len(begin)) - np.repeat(np.cumsum(n) - n, n)
    return Windows(begin + STEP * turn - (WINDOW - STEP), begin, np.repeat(stop, n))


def rows_before(following: np.ndarray, lengths: np.ndarray, end_row: int) -> np.ndarray:
    """The row before each place; every text starts as if after an end."""
    before = np.roll(following, 1)
    before[(np.cumsum(lengths) - lengths)[lengths > 0]] = end_row
    return before


class _Passed(NamedTuple):
    """What a pass through the network leaves for its gradients; all but the first two are per scored place.

    ``attention`` adds up to ``total``, not to 1.
    """

    vectors: np.ndarray
    turned: np.ndarray
    asked: np.ndarray
    attention: np.ndarray
    total: np.ndarray
    attended: np.ndarray
    hidden: np.ndarray
    gate: np.ndarray


def _per_row(weights: dict[str, np.ndarray]) -> tuple[np.ndarray, ...]:
    """What depends on a row alone, or on a distance: there are far fewer of them than places, which look it up."""
    embed, (own, earlier, _) = weights["embed"], weights["mix"].reshape(3, WIDTH, WIDTH)
    near = np.exp(np.clip(weights["near"], -MAX_SCORE, MAX_SCORE))[DISTANCE] * _IS_BEFORE
    return embed @ weights["ask"], embed @ own + weights["bias"], embed @ earlier, near


def _forward(weights: dict[str, np.ndarray], per_row: tuple[np.ndarray, ...], seen: np.ndarray, exists: np.ndarray) -> _Passed:
    """Shares of the tables at every scored place."""
    ask, own, earlier, near = per_row
    vectors = weights["embed"].take(seen, axis=0)
    turned = np.ascontiguousarray(vectors.transpose(0, 2, 1))
    asked = ask.take(seen[:, -STEP:], axis=0)
    attention = asked @ turned
    if max(attention.max(), -attention.min()) > MAX_SCORE:
        np.clip(attention, -MAX_SCORE, MAX_SCORE, out=attention)
    np.exp(attention, out=attention)
    attention *= near
    partly = np.flatnonzero(~exists.all(1))
    attention[partly] *= exists[partly, None]
    total = _sums(attention)
    attended = attention @ vectors
    attended /= total
    hidden = _times(attended, weights["mix"][2 * WIDTH:])
    hidden += own.take(seen[:, -STEP:], axis=0)
    hidden += earlier.take(seen[:, -STEP - 1:-1], axis=0)
    np.maximum(hidden, 0, out=hidden)
    gate = np.exp(np.clip(_times(hidden, weights["choose"]), -30, 30))
    gate /= _sums(gate)
    return _Passed(vectors, turned, asked, attention, total, attended, hidden, gate)


def _flat(x: np.ndarray) -> np.ndarray:
    return x.reshape(-1, x.shape[-1])


def _times(x: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """``x @ matrix`` as one product instead of one per window."""
    return (_flat(x) @ matrix).reshape(*x.shape[:-1], -1)


def _sums(x: np.ndarray) -> np.ndarray:
    """Sums over the last axis, kept as an axis; a matrix product is the fastest way for short ones."""
    return _times(x, np.ones((x.shape[-1], 1), x.dtype))


def _gradients(weights: dict[str, np.ndarray], seen: np.ndarray, passed: _Passed, slope: np.ndarray) -> dict:
    """Gradients of all weights, from the ``slope`` of the loss at the gate's inputs."""
    vectors, turned, asked, attention, total, attended, hidden, _ = passed
    own, earlier, mix = weights["mix"].reshape(3, WIDTH, WIDTH)
    last, found = _flat(vectors[:, -STEP:]), {"choose": _flat(hidden).T @ _flat(slope)}
    slope = _times(slope, weights["choose"].T)
    slope *= hidden > 0
    flat = _flat(slope)
    found |= {"mix": np.concatenate([x.T @ flat for x in (last, _flat(vectors[:, -STEP - 1:-1]), _flat(attended))]),
              "bias": np.ones(len(flat), flat.dtype) @ flat}
    to_attended = _times(slope, mix.T)
    to_attended /= total
    back = attention.transpose(0, 2, 1) @ to_attended
    to_scores = to_attended @ turned
    to_scores -= _sums(to_attended * attended)
    to_scores *= attention
    back += to_scores.transpose(0, 2, 1) @ asked
    to_asked = to_scores @ vectors
    back[:, -STEP:] += _times(slope, own.T)
    back[:, -STEP:] += _times(to_asked, weights["ask"].T)
    back[:, -STEP - 1:-1] += _times(slope, earlier.T)
    return found | {"ask": last.T @ _flat(to_asked),
                    "near": np.bincount(DISTANCE[CAUSAL], to_scores.sum(0)[CAUSAL], WINDOW),
                    "embed": np.bincount(_EMBED_PLACES.take(seen, axis=0).ravel(), back.ravel(), N_ROWS * WIDTH)}


def place_ids(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``row`` and ``within`` of a model, from how often each id occurs."""
    frequent = np.argsort(-counts, kind="stable")[:OWN_ROWS]
    row, others = np.full(len(counts), OWN_ROWS), np.ones(len(counts), bool)
    row[frequent], others[frequent] = np.arange(len(frequent)), False
    return row, np.where(others, np.log((counts + 0.05) / max((counts[others] + 0.05).sum(), 0.05)), 0.0)


def count_pairs(row: np.ndarray, ids: np.ndarray, lengths: np.ndarray, end: int) -> np.ndarray:
    """How often each row follows each row, end to end; counts of several sets of texts add up."""
    following = row[ids]
    return np.bincount(rows_before(following, lengths, row[end]) * N_ROWS + following, minlength=N_ROWS**2)


def _usual_chances(pairs: np.ndarray) -> np.ndarray:
    pairs = pairs.reshape(N_ROWS, N_ROWS)
    alone = (pairs.sum(0) + 0.1) / (pairs.sum() + 0.1 * N_ROWS)
    return ((pairs + 3 * alone) / (pairs.sum(1, keepdims=True) + 3))[:, :, None]


def _fit_tables(expected: np.ndarray, usual: np.ndarray) -> np.ndarray:
    expected = expected.reshape(N_ROWS, N_ROWS, TABLES)
    return ((expected + SMOOTH * usual) / (expected.sum(1, keepdims=True) + SMOOTH)).astype(np.float32)


def start(counts: np.ndarray, pairs: np.ndarray, end: int, seed: int = 5) -> Model:
    """A model that knows how often ids and pairs of rows occur; its tables and network are random around that."""
    row, within = place_ids(counts)
    pick = np.random.default_rng(seed)
    tables = _usual_chances(pairs) * np.exp(pick.normal(0, 0.7, (N_ROWS, N_ROWS, TABLES)))
    tables = (tables / tables.sum(1, keepdims=True)).astype(np.float32)
    weights = {k: pick.normal(0, 0.5 if k == "embed" else 0.5 / np.sqrt(shape[0]), shape) if len(shape) > 1 else np.zeros(shape)
               for k, shape in SHAPES.items()}
    return Model(row, within, tables, {k: v.astype(np.float32) for k, v in weights.items()}, end)


class Learner:
    """Fits its own copy of a model's network to texts by gradient steps (Adam).

    Learners of different texts add to sums of ``N_SUMS`` rows of ``TABLES`` whole numbers, from which ``refit`` makes
    one model. Everything is added in whole ``UNIT`` parts, so that sums are exact in any order.
    """

    def __init__(self, model: Model, rate: float, seed: int = 5):
        self.model, self.rate, self.pick, self.step = model, rate, np.random.default_rng(seed), 0
        self.reached = np.concatenate([model.weights[k].ravel() for k in SHAPES])
        self.weights = _split_weights(self.reached)
        self.mean, self.spread = np.zeros_like(self.reached), np.zeros_like(self.reached)

    def learn(self, ids: np.ndarray, lengths: np.ndarray, sums: np.ndarray) -> None:
        """One pass over texts given as ids end to end.

        Adds how often each table gave each pair of rows, then the weights reached, once for every window, and the windows.
        """
        cut, following = cut_windows(lengths), self.model.row[ids]
        before, tables = rows_before(following, lengths, self.model.row[self.model.end]), self.model.tables.reshape(-1, TABLES)
        pairs = before * N_ROWS + following
        order = self.pick.permutation(len(cut.start))
        for first in range(0, len(order), BATCH):
            place, exists = cut.look(order[first:first + BATCH])
            seen, place, scored = before[place], place[:, -STEP:], exists[:, -STEP:]
            passed = _forward(self.weights, _per_row(self.weights), seen, exists)
            pair = pairs[place]
            share = passed.gate * tables.take(pair, axis=0)
            share /= _sums(share)
            np.add.at(sums, (pair[scored][:, None] * TABLES + np.arange(TABLES)).ravel(),
                      np.rint(share[scored] * UNIT).astype(np.int64).ravel())
            slope = passed.gate - share
            slope *= (scored / np.float32(scored.sum())).astype(np.float32)[:, :, None]
            self._move(_gradients(self.weights, seen, passed, slope))
        sums[N_ROWS**2 * TABLES:-TABLES] += np.rint(self.reached.astype(np.float64) * UNIT).astype(np.int64) * len(order)
        sums[-TABLES] += len(order)

    def _move(self, gradients: dict[str, np.ndarray]) -> None:
        self.step += 1
        size = self.rate * min(1, self.step / 10) / (1 - 0.9**self.step)
        found = np.concatenate([gradients[k].ravel() for k in SHAPES], dtype=np.float32)
        self.mean += 0.1 * (found - self.mean)
        self.spread += 0.01 * (found**2 - self.spread)
        self.reached -= size * self.mean / (np.sqrt(self.spread / (1 - 0.99**self.step)) + 1e-7)


def _split_weights(joined: np.ndarray) -> dict[str, np.ndarray]:
    """The arrays of the network as views of one long array."""
    parts = np.split(joined, np.cumsum([np.prod(shape) for shape in SHAPES.values()])[:-1])
    return {k: part.reshape(SHAPES[k]) for k, part in zip(SHAPES, parts)}


def refit(model: Model, pairs: np.ndarray, sums: np.ndarray) -> Model:
    """The model with the mean network of all learners, and tables from their expected counts and the pair counts of all texts."""
    expected, reached, windows = np.split(sums, [N_ROWS**2 * TABLES, len(sums) - TABLES])
    weights = model.weights
    if windows[0]:
        weights = _split_weights((reached / windows[0] / UNIT).astype(np.float32))
    return model._replace(tables=_fit_tables(expected / UNIT, _usual_chances(pairs)), weights=weights)


def train(ids: np.ndarray, lengths: np.ndarray, n_ids: int, end: int, epochs: int = 5, rate: float = 0.01) -> Model:
    """Fit a model to texts given as ids end to end; without texts every id is equally likely."""
    counts = np.bincount(ids, minlength=n_ids)
    pairs = count_pairs(place_ids(counts)[0], ids, lengths, end)
    model = start(counts, pairs, end)
    for _ in range(epochs):
        sums = np.zeros(N_SUMS * TABLES, np.int64)
        Learner(model, rate).learn(ids, lengths, sums)
        model = refit(model, pairs, sums)
    return model


def log_chances(model: Model, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Natural log of the chance of every id after those before it in its text."""
    cut, found, following = cut_windows(lengths), np.empty(len(ids)), model.row[ids]
    before, tables = rows_before(following, lengths, model.row[model.end]), model.tables.reshape(-1, TABLES)
    per_row = _per_row(model.weights)
    for first in range(0, len(cut.start), BATCH):
        place, exists = cut.look(slice(first, first + BATCH))
        seen, place, scored = before[place], place[:, -STEP:], exists[:, -STEP:]
        gate = _forward(model.weights, per_row, seen, exists).gate
        chance = _sums(gate * tables.take(seen[:, -STEP:] * len(model.tables) + following[place], axis=0))
        found[place[scored]] = np.log(chance[scored, 0])
    return found + model.within[ids]
