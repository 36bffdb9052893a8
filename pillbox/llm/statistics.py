"""Statistics of whole documents that quality rules and rankings are built on."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pillbox.llm.words import count_marks, find_words, map_texts, span_hashes, text_bytes
from pillbox.session import stored

#: Words in a window that counts as repeated when it occurs twice in a text.
WINDOW = 5

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
FEATURES = ["log_words", "word_length", "longest_word", "symbol_share", "mark_share", "upper_share", "digit_share",
            "other_share", "stop_share", "comma_share", "line_words", "dup_line_share", "repeat_share", "echo_share", "variety"]


def _among(*groups) -> np.ndarray:
    table = np.zeros(256, bool)
    for group in groups:
        table[list(group)] = True
    return table


SYMBOL = _among(b"#*$%&|<>")
MARK = _among(range(33, 48), range(58, 65), range(91, 97), range(123, 127))
UPPER, DIGIT, HIGH = _among(range(65, 91)), _among(range(48, 58)), _among(range(192, 256))
CHARACTER = ~_among(range(128, 192))
NOT_NEWLINE = ~_among([10])


def _repeats(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Marks the values that occur twice or more in their text, first ones included."""
    keys = hashes + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    repeated = np.zeros(len(keys), bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    return repeated


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values``, of the given lengths."""
    totals = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    ends = np.cumsum(counts)
    return totals[ends] - totals[ends - counts]


def _duplicate_lines(data: np.ndarray, bounds: np.ndarray, word_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text: lines with a word, and how many of them equal an earlier line."""
    lines = find_words(data, bounds, NOT_NEWLINE)
    with_word = np.searchsorted(word_starts, lines.ends) > np.searchsorted(word_starts, lines.starts)
    rows, hashes = lines.rows[with_word], span_hashes(data, lines.starts, lines.ends)[with_word]
    keys = hashes + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    n_lines = np.bincount(rows, minlength=len(bounds) - 1)
    _, firsts = np.unique(keys, return_index=True)
    return n_lines, n_lines - np.bincount(rows[firsts], minlength=len(bounds) - 1)


def measure_texts(texts: pa.Array) -> list[np.ndarray]:
    """The columns ``COUNTS`` (whole numbers) and ``FEATURES`` (doubles) of each text."""
    data, bounds = text_bytes(texts)
    words = find_words(data, bounds)
    n, rows = words.counts.astype(np.int64), words.rows
    hashes = span_hashes(data, words.starts, words.ends)
    chars = count_marks(CHARACTER[data], bounds) - count_marks(_SPACE[data], bounds)
    symbols = count_marks(SYMBOL[data], bounds)
    n_lines, dup_lines = _duplicate_lines(data, bounds, words.starts)

    covered = np.zeros(len(hashes), bool)
    if len(hashes) >= WINDOW:
        last = len(hashes) - WINDOW + 1
        windows = np.zeros(last, np.uint64)
        for k in range(WINDOW):
            windows = windows * np.uint64(0xD1342543DE82EF95) + hashes[k:last + k]
        inside = rows[:last] == rows[WINDOW - 1:]
        starts = np.flatnonzero(inside)[_repeats(windows[inside], rows[:last][inside])]
        change = np.zeros(len(hashes) + 1, np.int64)
        change[starts] += 1
        change[starts + WINDOW] -= 1
        covered = np.cumsum(change)[:-1] > 0
    repeat_words = _sums(covered, n)
    echoes = np.zeros(len(hashes), bool)
    echoes[1:] = (hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])
    final = data[words.ends - 1]
    size = np.maximum(chars, 1)
    some, lines = np.maximum(n, 1), np.maximum(n_lines, 1)
    longest = np.zeros(len(n))
    if len(hashes):
        longest[n > 0] = np.maximum.reduceat(words.ends - words.starts, (np.cumsum(n) - n)[n > 0])
    return [n, chars, symbols, dup_lines, repeat_words,
            np.log1p(n), chars / some, np.log1p(longest), symbols / size, count_marks(MARK[data], bounds) / size,
            count_marks(UPPER[data], bounds) / size, count_marks(DIGIT[data], bounds) / size, count_marks(HIGH[data], bounds) / size,
            _sums(final == 46, n) / some, _sums(final == 44, n) / some, np.log1p(n / lines), dup_lines / lines,
            repeat_words / some, _sums(echoes, n) / some, _sums(~_repeats(hashes, rows), n) / some]


_SPACE = _among([9, 10, 11, 12, 13, 32])


def document_statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` with ``COUNTS`` and ``FEATURES`` of every row's whole text; a null text counts as empty."""
    fields = ", ".join([f"{c} long" for c in COUNTS] + [f"{c} double" for c in FEATURES])
    return map_texts(docs, [id_column], text_column, measure_texts, fields).withColumnRenamed(id_column, "doc_id")


def bounded_labels(labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """``doc_id, label`` of documents labelled 0 or 1: all of them, or close to ``max_rows`` where there are more.

    Documents are chosen by a hash of ``doc_id`` below a limit that follows from their number, so
    every task filters for itself. The limit stays four standard deviations below ``max_rows``.
    """
    known = stored(labels.where(F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).cast("int").alias("label")))
    n = known.count()
    if n <= max_rows:
        return known
    share = max(max_rows - 4 * max_rows**0.5, 1) / n
    return known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) < int(share * (1 << 40)))


def labelled_rows(rows: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """``label`` and the columns of ``rows`` for every document labelled 0 or 1; rows that share an id count once, by their smallest values."""
    known = labels.where(F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    values = F.struct(*[c for c in rows.columns if c != "doc_id"])
    return rows.groupBy("doc_id").agg(F.min(values).alias("row")).join(known, "doc_id").select("label", "doc_id", "row.*")


def labelled_sample(rows: DataFrame, labels: DataFrame, label: str, max_rows: int) -> pd.DataFrame:
    """The rows of ``bounded_labels`` with their label, ordered by id: the same ones on every run.

    ``labels`` has ``doc_id`` and ``label``. Rows that share an id count once, by their smallest values,
    so no more than ``max_rows`` rows reach the driver.
    """
    chosen = rows.join(F.broadcast(bounded_labels(labels, label, max_rows)), "doc_id")
    values = F.struct(*[c for c in chosen.columns if c != "doc_id"])
    return (chosen.groupBy("doc_id").agg(F.min(values).alias("row")).select("doc_id", "row.*")
            .toPandas().sort_values("doc_id", ignore_index=True))
