"""Pack documents into training sequences of a fixed length.

Pieces of equal length are interchangeable, so packing needs only how many pieces there
are of each length: a table no longer than a sequence, whatever the number of documents.
Dominance reduction (Martello and Toth) first fixes sets that some best packing must
contain; best fit by falling length packs the rest. Pieces then take their places
by their rank among those of equal length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pillbox.llm.subwords import encode, vocabulary_file
from pillbox.session import stored

SEQUENCE_TOKENS = 2048
#: The id put after every document.
SEPARATOR = 0


class Bins(NamedTuple):
    """``count`` equal sequences, each holding ``fill`` (length, how many) in this order."""

    count: int
    fill: tuple[tuple[int, int], ...]


def _largest(lengths: list[int], most: int) -> int:
    """The largest of the sorted ``lengths`` up to ``most``, or 0."""
    place = bisect_left(lengths, most + 1)
    return lengths[place - 1] if place else 0


def fix_dominating(counts: dict[int, int], capacity: int) -> tuple[list[Bins], dict[int, int]]:
    """Sets that dominate every other set with the same largest piece, and the pieces left.

    A piece goes alone if nothing fits beside it. With the largest piece that fits it forms a
    dominating pair if the two fill the sequence, or if no two pieces fit beside the first whose sum exceeds
    that partner. Fixing a set may make others dominate, so passes go on until none does.
    """
    left, fixed = {n: c for n, c in counts.items() if c}, []

    def take(fill: tuple[tuple[int, int], ...], times: int) -> None:
        fixed.append(Bins(times, fill))
        for length, n in fill:
            left[length] -= n * times
            if not left[length]:
                del left[length]

    changed = True
    while changed:
        changed = False
        for length in sorted(left, reverse=True):
            while left.get(length):
                lengths = sorted(left)
                if left[length] == 1:
                    lengths.remove(length)
                room = capacity - length
                partner = _largest(lengths, room)
                if not partner:
                    take(((length, 1),), left[length])
                elif partner == room or _best_pair(lengths, left, room, length) <= partner:
                    if partner == length:
                        take(((length, 2),), left[length] // 2)
                    else:
                        take(((length, 1), (partner, 1)), min(left[length], left[partner]))
                else:
                    break
                changed = True
    return fixed, left


def _best_pair(lengths: list[int], left: dict[int, int], room: int, first: int) -> int:
    """The largest sum up to ``room`` of two pieces other than one piece of length ``first``, or 0."""
    best, low, high = 0, 0, bisect_left(lengths, room) - 1
    while low <= high:
        total = lengths[low] + lengths[high]
        if low == high and left[lengths[low]] - (lengths[low] == first) < 2:
            break
        if total > room:
            high -= 1
        else:
            best, low = max(best, total), low + 1
    return best


def best_fit(counts: dict[int, int], capacity: int) -> list[Bins]:
    """Best fit by falling length, whole groups of equal sequences at a time."""
    open_bins: dict[int, list[Bins]] = defaultdict(list)
    rooms: list[int] = []

    def put(room: int, bins: Bins) -> None:
        if bins.count:
            if not open_bins[room]:
                insort(rooms, room)
            open_bins[room].append(bins)

    for length, n in sorted(counts.items(), reverse=True):
        while n:
            place = bisect_left(rooms, length)
            if place == len(rooms):
                put(capacity, Bins(n, ()))
                continue
            room = rooms[place]
            count, fill = open_bins[room].pop()
            if not open_bins[room]:
                rooms.pop(place)
            each = min(room // length, n)
            used = min(count, n // each)
            n -= used * each
            put(room - each * length, Bins(used, (*fill, (length, each))))
            put(room, Bins(count - used, fill))
    return [bins for group in open_bins.values() for bins in group if bins.fill]


def place_lengths(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Where pieces go, by ``length`` and ``rank`` of the first one in a run of equal sequences.

    ``each`` pieces lie in one sequence from ``offset``; ``sequence`` is the run's first.
    """
    fixed, rest = fix_dominating(counts, capacity)
    rows, ranks, sequence = [], defaultdict(int), 0
    for count, fill in fixed + best_fit(rest, capacity):
        offset = 0
        for length, each in fill:
            rows.append((length, ranks[length], each, sequence, offset))
            ranks[length] += each * count
            offset += each * length
        sequence += count
    return pd.DataFrame(rows, columns=["length", "rank", "each", "sequence", "offset"]).sort_values(["length", "rank"])


def cut_documents(docs: DataFrame, capacity: int = SEQUENCE_TOKENS, tokenizer_dir: str | None = None,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pieces of all documents: ``doc_id, piece, start, length, ids``, and ``part, rank``.

    ``ids`` are the piece's ids as little-endian unsigned 32-bit numbers. ``rank`` counts pieces of equal
    length within ``part``, the task that cut them.
    """
    path = vocabulary_file(tokenizer_dir)
    schema = StructType([docs.schema[id_column]]).add("text", "string")
    fields = StructType(schema.fields[:1] + StructType.fromDDL(
        "piece int, start long, length long, ids binary, part int, rank long").fields)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, part = np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()

        def table(rows: list[tuple], doc_ids: list) -> pa.RecordBatch:
            columns = [pa.array(doc_ids, kind)] + [pa.array(c, t) for c, t in zip(zip(*rows), (
                pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()))]
            return pa.RecordBatch.from_arrays(columns, fields.names)

        for batch in batches:
            kind, rows, doc_ids, held = batch.column(0).type, [], [], 0
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids = np.append(encode(text.as_py() or "", path), np.uint32(SEPARATOR)).astype("<u4")
                ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
                start = 0
                for piece, end in enumerate(ends):
                    rows.append((piece, start, end - start, ids[start:end].tobytes(), part, int(ranks[end - start])))
                    doc_ids.append(doc_id.as_py())
                    ranks[end - start] += 1
                    start = end
                held += len(ids)
                if held > 1_000_000:
                    yield table(rows, doc_ids)
                    rows, doc_ids, held = [], [], 0
            if rows:
                yield table(rows, doc_ids)

    texts = docs.select(F.col(id_column), F.col(text_column).cast("string").alias("text"))
    return texts.mapInArrow(cut, fields).withColumnRenamed(id_column, "doc_id")


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Replace ``part, rank`` of stored pieces by ``sequence_id`` and ``offset``."""
    parts = stored(pieces.groupBy("length", "part").agg(F.count("*").alias("n")))
    # At most one row per length up to the capacity.
    counts = {row.length: row.n for row in parts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = {length: rows.drop(columns="length").to_numpy(np.int64).T
              for length, rows in place_lengths(counts, capacity).groupby("length")}
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        found = np.empty((2, len(length)), np.int64)
        for size, rows in length.groupby(length).indices.items():
            first, each, sequence, offset = places[size]
            at = np.searchsorted(first, wanted := rank.to_numpy()[rows], side="right") - 1
            found[0, rows], within = np.divmod(wanted - first[at], each[at])
            found[0, rows] += sequence[at]
            found[1, rows] = offset[at] + within * size
        return pd.DataFrame({"sequence_id": found[0], "offset": found[1]})

    return (pieces.join(before, ["length", "part"]).withColumn("place", place("length", F.col("rank") + F.col("before")))
            .drop("part", "rank", "before").select("*", "place.*").drop("place"))


def pack_documents(docs: DataFrame, capacity: int = SEQUENCE_TOKENS, tokenizer_dir: str | None = None,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pieces with their place: ``doc_id, piece, start, length, ids, sequence_id, offset``.

    A document is its ids and one separator. Only one longer than ``capacity`` is cut, into full
    pieces after a first one that may be shorter. Null and empty texts are a separator alone.
    Repeated rows are packed as often as they occur; an empty table gives no pieces.
    """
    return pack_pieces(stored(cut_documents(docs, capacity, tokenizer_dir, id_column, text_column)), capacity)
