"""SimHash fingerprints of whole texts, and near duplicates by a trie self-join.

A text's fingerprint has a bit set where more than half of its shingle hashes have it.
Distinct fingerprints form a binary trie. The join starts from pairs of subtrees whose
roots differ in no more bits than allowed and goes down both sides together, adding up
differing bits and dropping a pair of nodes as soon as it exceeds the allowance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pillbox.llm.components import connected_components, spanning_links
from pillbox.llm.words import IS_WORD, LOWER, find_words, map_texts, text_bytes
from pillbox.session import stored

HASH_SEED = 42
BITS = 64
#: Node pairs followed at once inside a task.
FRONTIER = 200_000


def text_fingerprints(texts: pa.Array, shingle: int) -> np.ndarray:
    """A 64-bit SimHash per text over its word shingles, A-Z lower-cased, repeats included.

    A text of fewer words than ``shingle`` has one shingle, all its words; one without
    words has fingerprint zero.
    """
    data, bounds = text_bytes(texts)
    data = LOWER[data]
    words = find_words(data, bounds)
    # All words end to end with one space after each: every shingle is a slice of it.
    offsets = np.concatenate([[0], np.cumsum(words.ends - words.starts + 1)])
    joined = np.full(offsets[-1], 32, np.uint8)
    is_letter = np.ones(offsets[-1], bool)
    is_letter[offsets[1:] - 1] = False
    joined[is_letter] = data[IS_WORD[data]]
    joined = joined.tobytes()

    n = words.counts
    n_shingles = np.where(n > 0, np.maximum(n - shingle + 1, 1), 0)
    rows = np.repeat(np.arange(len(n)), n_shingles)
    firsts = np.arange(len(rows)) + np.repeat(np.cumsum(n) - n - np.cumsum(n_shingles) + n_shingles, n_shingles)
    stops = np.minimum(firsts + shingle, np.repeat(np.cumsum(n), n_shingles))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in
                          zip(offsets[firsts].tolist(), (offsets[stops] - 1).tolist())), np.uint64, len(rows))
    # Count set bits byte by byte: how often each byte value occurs in a text, times its bits.
    value_bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.float64)
    ones = np.empty((len(n), BITS), np.float64)
    for k in range(8):
        values = (hashes >> np.uint64(56 - 8 * k)) & np.uint64(255)
        seen = np.bincount(rows * 256 + values.astype(np.int64), minlength=256 * len(n))
        ones[:, 8 * k:8 * k + 8] = seen.reshape(-1, 256) @ value_bits
    return np.packbits(2 * ones > n_shingles[:, None], axis=1).view(">u8").ravel().astype(np.uint64)


def fingerprints(docs: DataFrame, shingle: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every row; a null text has no words."""
    return map_texts(docs, [id_column], text_column, lambda texts: [text_fingerprints(texts, shingle).view(np.int64)],
                     "fingerprint long").withColumnRenamed(id_column, "doc_id")


def _follow(left: np.ndarray, right: np.ndarray, depth: int, budget: int, same: bool) -> Iterator[np.ndarray]:
    """Index pairs (i, j) of two sorted fingerprint arrays that differ in at most ``budget`` bits.

    A node is a range of one array whose fingerprints share their first bits. Node pairs
    are split level by level; a stack of bounded frontiers keeps memory bounded.
    """
    n_bits = np.uint64(BITS)
    start = (int(left[0] ^ right[0]) >> (BITS - depth)).bit_count() if depth else 0
    stack = [(depth, np.array([[0, len(left), 0, len(right), start]], np.int64))]
    while stack:
        level, pairs = stack.pop()
        if len(pairs) > FRONTIER:
            half = len(pairs) // 2
            stack += [(level, pairs[half:]), (level, pairs[:half])]
            continue
        if level == BITS:
            yield pairs[:, [0, 2]]
            continue
        a, a_end, b, b_end, used = pairs.T
        single = (a_end - a == 1) & (b_end - b == 1)
        if single.any():  # two leaves: the rest of their bits at once
            used_all = np.bitwise_count(left[a[single]] ^ right[b[single]])
            yield pairs[single][used_all <= budget][:, [0, 2]]
            a, a_end, b, b_end, used = pairs[~single].T
            if not len(a):
                continue
        shift = n_bits - np.uint64(level + 1)
        a_mid, b_mid = _split(left, a, a_end, shift), _split(right, b, b_end, shift)
        below = []
        for lo_a, hi_a, bit_a in ((a, a_mid, 0), (a_mid, a_end, 1)):
            for lo_b, hi_b, bit_b in ((b, b_mid, 0), (b_mid, b_end, 1)):
                cost = used + (bit_a != bit_b)
                go = (cost <= budget) & (hi_a > lo_a) & (hi_b > lo_b)
                if same:  # each unordered pair of nodes once
                    go &= lo_a <= lo_b
                below.append(np.stack([lo_a, hi_a, lo_b, hi_b, cost], axis=1)[go])
        below = np.concatenate(below)
        if len(below):
            stack.append((level + 1, below))


def _split(values: np.ndarray, first: np.ndarray, stop: np.ndarray, shift: np.uint64) -> np.ndarray:
    """Where, inside each range, the bit at ``shift`` turns from 0 to 1."""
    middle = ((values[first] >> shift) | np.uint64(1)) << shift
    # The array is sorted, so one global search finds the place in every range.
    return np.clip(np.searchsorted(values, middle), first, stop)


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id, fingerprint`` (long), ``component_id``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest id reachable, the document's own where it has no
    link. Null and empty texts share fingerprint zero and link like any other. Rows with a null id
    keep a null ``component_id`` and link nothing. Repeated rows give repeated results; an empty
    table gives an empty one.

    Equal fingerprints are one trie leaf, so thousands of copies cost one comparison. The
    trie is cut at a depth that grows with its size; each subtree meets only those whose root
    bits are within the allowance, each such meeting in one task.
    """
    marked = stored(fingerprints(docs, shingle, id_column, text_column))
    leaves = stored(marked.where("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")))
    depth = round(math.log2(max(leaves.count(), 1)) / 2)

    flips = {0}
    for _ in range(max_bits):
        flips |= {flip ^ (1 << i) for flip in flips for i in range(depth)}
    tree = F.expr(f"shiftrightunsigned(fingerprint, {BITS - depth})") if depth else F.lit(0).cast("long")
    meetings = (leaves.withColumn("tree", tree)
                .withColumn("flip", F.explode(F.lit(sorted(flips)).cast("array<long>")))
                .withColumn("partner", F.col("tree").bitwiseXOR(F.col("flip")))
                .select("doc_id", "fingerprint", "tree", F.least("tree", "partner").alias("low"),
                        F.greatest("tree", "partner").alias("high")))

    def meet(group: pd.DataFrame) -> pd.DataFrame:
        values = group["fingerprint"].to_numpy(np.int64).view(np.uint64)
        ids, order = group["doc_id"].to_numpy(np.int64), np.argsort(values, kind="stable")
        low, high = int(group["low"].iloc[0]), int(group["high"].iloc[0])
        in_low = (group["tree"].to_numpy() == low)[order]
        values, ids = values[order], ids[order]
        if low == high:
            links = spanning_links(_follow(values, values, depth, max_bits, True), ids, ids)
        elif in_low.all() or not in_low.any():
            links = np.empty((0, 2), np.int64)
        else:
            links = spanning_links(_follow(values[in_low], values[~in_low], depth, max_bits, False),
                                    ids[in_low], ids[~in_low])
        return pd.DataFrame({"a": links[:, 0], "b": links[:, 1]})

    links = meetings.groupBy("low", "high").applyInPandas(meet, "a long, b long")
    joined = connected_components(links)
    leaf_components = leaves.join(joined, leaves["doc_id"] == joined["node"], "left").select(
        "fingerprint", F.coalesce("component", "doc_id").alias("component_id"))
    return marked.join(leaf_components, "fingerprint", "left").select(
        "doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))
