"""Words of whole texts as numpy spans and hashes, one Arrow column at a time.

A word is a run of characters other than the six ASCII white-space characters
(space, tab, line feed, vertical tab, form feed, carriage return). These are single
bytes in UTF-8, so words are found on the raw bytes without decoding the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Bytes of text handled at once inside a task; a longer single text is handled alone.
SLICE_BYTES = 2_000_000

IS_WORD = np.ones(256, bool)
IS_WORD[[9, 10, 11, 12, 13, 32]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BYTE_VALUES = np.random.default_rng(20_240_229).integers(0, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers = {_BASE: np.ones(1, np.uint64), _BASE_INVERSE: np.ones(1, np.uint64)}


class Words(NamedTuple):
    """Words of several texts: their bytes, where each text starts, and each word's span."""

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes of text, or of one longer text."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(column), 0)).astype(np.int64)
    first, total = 0, 0
    for row, size in enumerate(sizes.tolist()):
        if row > first and total + size > limit:
            yield first, row
            first, total = row, 0
        total += size
    if first < len(sizes):
        yield first, len(sizes)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and the offset of each text; null is empty."""
    return binary_bytes(pc.fill_null(column.cast(pa.large_string()), ""))


def binary_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values end to end, and the offset of each; none may be null."""
    column = column.cast(pa.large_binary())
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
    return data, bounds - bounds[0]


def find_words(data: np.ndarray, bounds: np.ndarray, is_word: np.ndarray = IS_WORD) -> Words:
    """Spans of the words in texts given as bytes and offsets; no word crosses two texts."""
    inside = is_word[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    filled = bounds[1:] > bounds[:-1]
    firsts, lasts = bounds[:-1][filled], bounds[1:][filled] - 1
    begins[firsts] = inside[firsts]
    stops[lasts] = inside[lasts]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(data, bounds, starts, ends, np.diff(np.searchsorted(starts, bounds)))


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        factors = np.full(max(n, SLICE_BYTES), base, np.uint64)
        factors[0] = 1
        _powers[base] = np.multiply.accumulate(factors)
    return _powers[base][:n]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, equal for equal bytes wherever they stand."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power(_BASE, len(data)), out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _power(_BASE_INVERSE, len(data))[starts]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(29))


def map_texts(docs: DataFrame, keep: list[str], text: str, measure: Callable[[pa.Array], list], fields: str,
              kind: str = "string") -> DataFrame:
    """The ``keep`` columns of ``docs`` beside what ``measure`` returns for slices of the whole texts.

    ``measure`` gets an Arrow array of texts, or of bytes if ``kind`` is "binary", and returns one array per column named in
    the DDL string ``fields``, of the same length. Memory follows the longest text.
    """
    schema = StructType([docs.schema[c] for c in keep] + StructType.fromDDL(fields).fields)
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(len(keep))
            for first, stop in slices(texts):
                kept = [batch.column(i).slice(first, stop - first) for i in range(len(keep))]
                made = measure(texts.slice(first, stop - first))
                yield pa.RecordBatch.from_arrays(kept + [x if isinstance(x, pa.Array) else pa.array(x) for x in made], names)

    return docs.select(*keep, F.col(text).cast(kind).alias("_text")).mapInArrow(run, schema)


def count_marks(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many marked bytes each text has."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), bounds))


def count_words(texts: pa.Array) -> np.ndarray:
    return find_words(*text_bytes(texts)).counts.astype(np.int64)
