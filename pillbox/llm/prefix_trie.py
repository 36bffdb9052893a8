"""Prefix trie of conversations from sorted rows and their longest common prefixes.

Conversations that start with the same turns lie side by side once they are sorted turn by turn. A prefix of
some depth therefore belongs to an interval of rows: those around it between which no common prefix is shorter than
that depth. A sparse table answers the smallest common prefix of any range at once, so every prefix finds
the left and the right end of its interval by its own binary search.

Turns are compared by digests. Conversations are cut into chunks of at most ``CHUNK`` turns, whose rows carry a key for
all turns before them, and sorted rows are read in blocks; what the blocks find out about the same prefix is
then added up. So neither a very long conversation nor very many equal ones end up in one row or one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pillbox.operators.scan import Scan, keyed_scan
from pillbox.session import materialize, stored

#: Turns in one row.
CHUNK = 64
#: Rows whose intervals are searched together.
BLOCK = 8192
DIGEST_BYTES = 16
#: Follows the last turn of a conversation, so that in sorted order it comes after all that go on.
END = b"\xff" * (DIGEST_BYTES + 1)
KEY_PARTS = 3


def number_turns(table: DataFrame) -> DataFrame:
    """``conv_id, place, digest, bytes`` of all turns ``conv_id, turn, role, text``, with places from 1.

    Turns of equal number follow their role and then the digest of role and text; turns without a number come first.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text).cast("binary")))
    order = ["turn", "role", "digest"]
    turns = table.where("conv_id IS NOT NULL").select("conv_id", "turn", role.alias("role"), digest.alias("digest"),
                                                      F.octet_length(text).cast("long").alias("bytes"))
    ranged = stored(turns.repartitionByRange("conv_id", *order).withColumn("part", F.spark_partition_id()))
    return keyed_scan(ranged, "conv_id", "turn", [Scan("place", F.lit(1).cast("long"), "sum")], order=order,
                      bucket=F.col("part")).select("conv_id", "place", "digest", "bytes")


def lend_openings(turns: DataFrame, family: int = 5, longest: int = 8) -> DataFrame:
    """Conversations as rebuilt from a shared opening: ``conv_id, place, digest, bytes``.

    The conversation whose id is the next multiple of ``family`` below lends its first turns, as many as the CRC-32 of the id
    leaves when divided by ``longest + 1``; they replace as many of the conversation's own. One that ends up
    without turns keeps one row whose other columns are null.
    """
    sizes = turns.groupBy("conv_id").agg(F.count("*").alias("size"))
    lender = F.col("conv_id") - F.col("conv_id") % family
    wanted = F.crc32(F.col("conv_id").cast("string").cast("binary")) % (longest + 1)
    lenders = sizes.where(F.col("conv_id") % family == 0).select(F.col("conv_id").alias("lender"), F.col("size").alias("lent"))
    plan = stored(sizes.withColumn("lender", lender).withColumn("wanted", wanted).join(lenders, "lender", "left")
                  .withColumn("lent", F.least("wanted", F.coalesce("lent", F.lit(0)))))
    borrowed = (plan.where("lent > 0").select("conv_id", "lender", "lent")
                .join(turns.where(F.col("place") <= longest).withColumnRenamed("conv_id", "lender"), "lender")
                .where("place <= lent").select("conv_id", "place", "digest", "bytes"))
    # Only where the lender is too short do later turns move up.
    short = plan.where("lent < wanted AND size > wanted").select("conv_id", (F.col("wanted") - F.col("lent")).alias("gap"))
    own = (turns.where(F.col("place") > wanted).join(short, "conv_id", "left")
           .select("conv_id", (F.col("place") - F.coalesce("gap", F.lit(0))).alias("place"), "digest", "bytes"))
    nothing = plan.where("lent = 0 AND size <= wanted").selectExpr(
        "conv_id", "CAST(NULL AS long) AS place", "CAST(NULL AS binary) AS digest", "CAST(NULL AS long) AS bytes")
    return borrowed.unionByName(own).unionByName(nothing)


def cut_chunks(turns: DataFrame, chunk_turns: int = CHUNK) -> DataFrame:
    """Sorted rows ``chunk, start, digests, ended, conv_id, sizes, after, part`` of at most ``chunk_turns`` turns each.

    ``start`` and ``after`` are keys for all turns before the chunk and up to its end.
    """
    chunk = F.floor((F.coalesce("place", F.lit(1)) - 1) / chunk_turns)
    turn = F.when(F.col("place").isNotNull(), F.struct("place", F.hex("digest").alias("digest"), "bytes"))
    chunks = (turns.groupBy("conv_id", chunk.alias("chunk")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
              .select("conv_id", "chunk", F.unhex(F.array_join("turns.digest", "")).alias("digests"), F.col("turns.bytes").alias("sizes")))
    chunks = stored(chunks)
    last = chunks.groupBy("conv_id").agg(F.max("chunk").alias("last")).where("last > 0")
    # Sums of 40-bit hashes of the chunks before stand for their sequence.
    parts = [Scan(f"part{i}", F.shiftrightunsigned(F.xxhash64(F.lit(i), "chunk", "digests"), 24), "sum") for i in range(KEY_PARTS)]
    long_ones = keyed_scan(chunks.join(last, "conv_id"), "conv_id", "chunk", parts)

    def key(*sums: Column) -> Column:
        return F.unhex(F.md5(F.concat_ws(" ", *sums).cast("binary")))

    after = [F.col(f"part{i}") for i in range(KEY_PARTS)]
    before = [p - s.value for p, s in zip(after, parts)]
    root = key(*[F.lit(0)] * KEY_PARTS)
    rows = (long_ones.select("conv_id", "chunk", "digests", "sizes", key(*before).alias("start"), key(*after).alias("after"),
                             (F.col("chunk") == F.col("last")).alias("ended"))
            .unionByName(chunks.join(last, "conv_id", "left_anti").select(
                "conv_id", "chunk", "digests", "sizes", root.alias("start"), key(*[s.value for s in parts]).alias("after"), F.lit(True).alias("ended"))))
    order = ["chunk", "start", F.concat("digests", F.when(F.col("ended"), F.lit(END)).otherwise(F.lit(b""))), "conv_id"]
    return materialize(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                       .select("chunk", "start", "digests", "ended", "conv_id", "sizes", "after", F.spark_partition_id().alias("part")))


def border_prefixes(rows: DataFrame, chunk_turns: int = CHUNK) -> dict[int, int]:
    """Common turns of the first row of every part and the row before it; -1 if even their starts differ."""
    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if batch.num_rows:
                if last is None:
                    yield batch.slice(0, 1).append_column("end", pa.array([0], pa.int32()))
                last = batch.slice(batch.num_rows - 1)
        if last is not None:
            yield last.append_column("end", pa.array([1], pa.int32()))

    found = rows.select("part", "chunk", "start", "digests").mapInArrow(
        ends, "part int, chunk long, start binary, digests binary, end int")
    # Two rows for each task of the sort before.
    before = F.lag(F.struct("chunk", "start", "digests")).over(Window.orderBy("part", "end")).alias("before")
    bytes_ = F.lit(DIGEST_BYTES)
    common = F.size(F.filter(F.sequence(F.lit(1), F.lit(chunk_turns)), lambda k: (k * bytes_ <= F.length("digests"))
                             & (F.substring("digests", F.lit(1), k * bytes_) == F.substring("before.digests", F.lit(1), k * bytes_))))
    same = (F.col("before.chunk") == F.col("chunk")) & (F.col("before.start") == F.col("start"))
    return {r.part: r.shared for r in found.select("*", before).where("end = 0").select(
        "part", F.when(same, common).otherwise(-1).alias("shared")).collect()}


def sparse_table(values: np.ndarray) -> list[np.ndarray]:
    """Minima of all ranges whose length is a power of two."""
    levels = [values]
    while 2 << (len(levels) - 1) <= len(values):
        half = 1 << (len(levels) - 1)
        levels.append(np.minimum(levels[-1][:-half], levels[-1][half:]))
    return levels


def range_minimum(levels: list[np.ndarray], first: np.ndarray, last: np.ndarray) -> np.ndarray:
    level = np.frexp(last - first + 1)[1] - 1
    found = np.empty(len(first), levels[0].dtype)
    for k, values in enumerate(levels):
        at = level == k
        found[at] = np.minimum(values[first[at]], values[last[at] + 1 - (1 << k)])
    return found


def member_interval(shared: list[np.ndarray], rows: np.ndarray, depths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last row that share ``depths`` turns with ``rows``.

    ``shared`` is the sparse table of the turns that each row has in common with the one before it.
    """
    first, last, n = rows.copy(), rows.copy(), len(shared[0])
    for k in reversed(range(len(shared))):
        step = 1 << k
        inside = np.flatnonzero(last + step < n)
        inside = inside[shared[k][last[inside] + 1] >= depths[inside]]
        last[inside] += step
        inside = np.flatnonzero(first - step >= 0)
        inside = inside[shared[k][first[inside] - step + 1] >= depths[inside]]
        first[inside] -= step
    return first, last


class Block(NamedTuple):
    """Consecutive sorted rows; ``shared`` counts the turns that each has in common with the row before it."""
    rows: pa.RecordBatch
    offsets: np.ndarray
    bytes_before: np.ndarray
    shared: np.ndarray

    def prefix_bytes(self, rows: np.ndarray, depths: np.ndarray) -> np.ndarray:
        """Text bytes in the first ``depths`` turns of ``rows``."""
        start = self.offsets[rows]
        return self.bytes_before[start + np.maximum(depths, 0)] - self.bytes_before[start]

    def totals(self) -> tuple[np.ndarray, np.ndarray]:
        """Bytes that each row repeats from the row before, and whether it ends in a leaf that no row before has."""
        repeated = self.prefix_bytes(np.arange(len(self.shared)), self.shared)
        return repeated, np.asarray(self.rows["ended"]) & (self.shared < np.diff(self.offsets))


def prefix_key(start: bytes, digests: bytes, after: bytes, depth: int, chunk_turns: int) -> bytes:
    if depth == 0:
        return start
    return after if depth == chunk_turns else hashlib.md5(start + digests[:DIGEST_BYTES * depth]).digest()


def read_blocks(batches: Iterator[pa.RecordBatch], borders: dict[int, int], size: int) -> Iterator[Block]:
    """Sorted rows in blocks, with their common prefixes across blocks and parts."""
    before = None
    for batch in batches:
        for start in range(0, batch.num_rows, size):
            rows = batch.slice(start, size)
            joined = rows if before is None else pa.concat_batches([before, rows])
            digests = np.frombuffer(b"".join(joined["digests"].to_pylist()), np.uint64).reshape(-1, 2)
            offsets = np.concatenate([[0], np.cumsum([len(d) // DIGEST_BYTES for d in joined["digests"].to_pylist()])])
            lengths, starts = np.diff(offsets), np.array(joined["start"].to_pylist(), object)
            shared = np.full(len(lengths), -1)
            open_ = np.flatnonzero((starts[1:] == starts[:-1]) & (np.diff(np.asarray(joined["chunk"])) == 0)) + 1
            while len(open_):
                shared[open_] += 1
                depth = shared[open_]
                open_ = open_[(depth < lengths[open_]) & (depth < lengths[open_ - 1])]
                depth = shared[open_]
                open_ = open_[(digests[offsets[open_] + depth] == digests[offsets[open_ - 1] + depth]).all(1)]
            skip = 0 if before is None else 1
            if before is None:
                shared[0] = borders[joined["part"][0].as_py()]
            sizes = np.asarray(rows["sizes"].flatten())
            yield Block(rows, offsets[skip:] - offsets[skip], np.concatenate([[0], np.cumsum(sizes)]), shared[skip:])
            before = rows.slice(rows.num_rows - 1)


def node_parts(rows: DataFrame, borders: dict[int, int], chunk_turns: int = CHUNK, block: int = BLOCK) -> DataFrame:
    """What each block knows of its prefixes: the members in it, and what they add to the prefix' totals.

    ``ends`` lists the ids of members without further turns, in ascending order, and ``first_end`` is the first of them.
    """
    schema = ("key binary, parent binary, depth long, conv_id long, n_convs long, n_leaves long, saved_tokens long, "
              "is_new long, first_end long, ends string")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in read_blocks(batches, borders, block):
            ids, ended = np.asarray(part.rows["conv_id"]), np.asarray(part.rows["ended"])
            chunk, lengths = np.asarray(part.rows["chunk"]), np.diff(part.offsets)
            inside = part.shared.copy()
            inside[0] = -1
            # Every prefix is looked up once, from the first row of the block that has it.
            shortest = np.maximum(inside + 1, np.minimum(chunk, 1))
            counts = np.maximum(lengths - shortest + 1, 0)
            row = np.repeat(np.arange(len(ids)), counts)
            depth = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts) + shortest[row]
            first, last = member_interval(sparse_table(inside), row, depth)

            repeated, new_leaves = part.totals()
            goes_on = part.shared[first] >= depth  # from the block before
            repeated_before = np.concatenate([[0], np.cumsum(repeated)])
            saved = (repeated_before[last + 1] - repeated_before[first + 1] + goes_on * repeated[first]
                     - (last - first + goes_on) * part.prefix_bytes(row, depth - 1))
            leaves_before = np.concatenate([[0], np.cumsum(new_leaves)])

            equal = np.zeros(len(ids), bool)
            equal[1:] = (inside[1:] == lengths[1:]) & (lengths[1:] == lengths[:-1]) & ended[1:] & ended[:-1]
            run = np.maximum.accumulate(np.where(equal, 0, np.arange(len(ids))))
            has_ends = ended[last] & (lengths[last] == depth)
            ends = [",".join(map(str, ids[run[stop]:stop + 1])) if has else None for stop, has in zip(last, has_ends)]

            turns = list(zip(*(part.rows[name].to_pylist() for name in ("start", "digests", "after"))))
            keys = [prefix_key(*turns[r], d, chunk_turns) for r, d in zip(row, depth)]
            parents = [prefix_key(*turns[r], d - 1, chunk_turns) if d else None for r, d in zip(row, depth)]
            columns = [keys, pa.array(parents, pa.binary()), chunk[row] * chunk_turns + depth, range_minimum(sparse_table(ids), first, last), last - first + 1,
                       leaves_before[last + 1] - leaves_before[first], saved, (~goes_on).astype(int)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns] + [pa.array(ids[run[last]], mask=~has_ends), pa.array(ends, pa.string())],
                                             [field.split()[0] for field in schema.split(", ")])

    return rows.mapInArrow(search, schema)


def later_chunks(rows: DataFrame, borders: dict[int, int], chunk_turns: int = CHUNK, block: int = BLOCK) -> DataFrame:
    """``key, n_leaves, saved_tokens`` that the later chunks of long conversations add to each prefix in earlier ones."""
    columns = ["conv_id", "chunk", "start", "digests", "after", "ended"]

    def sum_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in read_blocks(batches, borders, block):
            repeated, leaves = part.totals()
            several = ~np.asarray(part.rows["ended"]) | (np.asarray(part.rows["chunk"]) > 0)
            whole = part.rows.select(columns).append_column("repeated", pa.array(repeated)).append_column("leaves", pa.array(leaves.astype(int)))
            yield whole.filter(pa.array(several))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(prefix_key(start, digests, after, depth, chunk_turns), leaves, saved)
                     for chunk, start, digests, after, leaves, saved in zip(*(c.to_pylist() for c in batch.columns))
                     for depth in range(min(chunk, 1), chunk_turns + 1)]
            yield pa.RecordBatch.from_pylist([dict(zip(("key", "n_leaves", "saved_tokens"), f)) for f in found],
                                             pa.schema([("key", pa.binary()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64())]))

    sums = rows.mapInArrow(sum_rows, "conv_id long, chunk long, start binary, digests binary, after binary, ended boolean, "
                                     "repeated long, leaves long").withColumn("from_end", -F.col("chunk"))
    later = keyed_scan(sums, "conv_id", "from_end", [Scan("n_leaves", "leaves", "sum", inclusive=False),
                                                     Scan("saved_tokens", "repeated", "sum", inclusive=False)])
    return (later.where("NOT ended").select("chunk", "start", "digests", "after", "n_leaves", "saved_tokens")
            .mapInArrow(spread, "key binary, n_leaves long, saved_tokens long"))


def hash_ends(parts: DataFrame) -> DataFrame:
    """``key, ends_sha256``: the hash of each prefix' ending members, read as a stream of pieces in ascending order."""
    def hash_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, hashlib.sha256()
        for batch in batches:
            keys, hashes = [], []
            for next_key, piece in zip(batch["key"].to_pylist(), batch["ends"].to_pylist()):
                if next_key == key:
                    state.update(b"," + piece.encode())
                    continue
                if key is not None:
                    keys.append(key)
                    hashes.append(state.hexdigest())
                key, state = next_key, hashlib.sha256(piece.encode())
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(hashes, pa.string())], ["key", "ends_sha256"])
        if key is not None:
            yield pa.RecordBatch.from_arrays([pa.array([key]), pa.array([state.hexdigest()])], ["key", "ends_sha256"])

    pieces = parts.where("ends IS NOT NULL").select("key", "first_end", "ends")
    return (pieces.repartition("key").sortWithinPartitions("key", "first_end").select("key", "ends")
            .mapInArrow(hash_pieces, "key binary, ends_sha256 string"))


def prefix_trie(turns: DataFrame, chunk_turns: int = CHUNK, block: int = BLOCK) -> DataFrame:
    """One row per distinct conversation prefix: ``conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves,
    saved_tokens, ends_sha256``.

    ``turns`` are those of ``number_turns`` or ``lend_openings``. A prefix is named by its depth and the smallest id among its
    members, the conversations that start with it; all start with the prefix of depth 0. ``n_leaves`` counts the prefixes below or
    at this one that nobody continues. ``saved_tokens`` is how many text bytes need not be stored again because they are
    shared: for every prefix below or at this one, its last text once for each member but the first.
    ``ends_sha256`` is the SHA-256 of the comma-joined ids, in ascending order, of members that end here.

    Empty texts are turns like any other. Repeated rows are repeated turns, and rows without a conversation id are left
    out. An empty table gives an empty result.
    """
    rows = cut_chunks(turns, chunk_turns)
    borders = border_prefixes(rows, chunk_turns)
    parts = stored(node_parts(rows, borders, chunk_turns, block))
    children = parts.where("is_new = 1 AND parent IS NOT NULL").select(F.col("parent").alias("key"), F.col("is_new").alias("n_children"))
    total = parts.unionByName(children, allowMissingColumns=True).unionByName(later_chunks(rows, borders, chunk_turns, block), allowMissingColumns=True)
    nodes = stored(total.groupBy("key").agg(
        F.max("parent").alias("parent"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]))
    above = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(above, "parent", "left").join(hash_ends(parts), "key", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
