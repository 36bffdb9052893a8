"""Toxicity from the nearest labelled examples by exact TF-IDF cosine.

Every term of a whole text counts. A term weighs more the fewer documents have it, and the
more its use differs between toxic and clean examples. Every text is compared with all
labelled examples: by a matrix product over the terms that many examples have, and by an
inverted index over the others. The nearest examples vote by squared cosine, and their ids
are returned as evidence.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pillbox.llm.words import LOWER, find_words, map_texts, slices, span_hashes, text_bytes
from pillbox.session import stored

#: Labelled documents used as examples, at most: half of them toxic, half clean.
MAX_EXAMPLES = 4_000
#: Log-likelihood ratio at which a term's use clearly differs between labels, and the weight of terms whose use does not.
CLEAR_EVIDENCE = 24.0
PLAIN_WEIGHT = 0.05
NEAREST = 25
#: Terms that at least one in so many examples has are compared by the matrix product.
COMMON = 16
#: Texts compared at once.
BATCH = 64
#: Decimals of a cosine that count; beyond them it depends on the order of its sum.
DECIMALS = 12
#: Votes of the overall toxic share that every decision starts from.
PRIOR_VOTES = 0.5

IS_TERM = np.zeros(256, bool)
IS_TERM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def text_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text index, hash and count of every distinct term of each text, in that order.

    Terms are runs of letters and digits, with A-Z lower-cased.
    """
    data, bounds = text_bytes(texts)
    data = LOWER[data]
    spans = find_words(data, bounds, IS_TERM)
    rows, hashes = spans.rows, span_hashes(data, spans.starts, spans.ends)
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    first = np.ones(len(rows), bool)
    first[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    places = np.flatnonzero(first)
    return rows[places], hashes[places], np.diff(np.append(places, len(rows)))


def _lists(values: np.ndarray, rows: np.ndarray, n_rows: int) -> pa.Array:
    """Consecutive values of each row as one list per row."""
    offsets = np.searchsorted(rows, np.arange(n_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def _places(vocabulary: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Place of each hash in the sorted ``vocabulary``, -1 where it is missing."""
    if not len(vocabulary):
        return np.full(len(hashes), -1)
    places = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    return np.where(vocabulary[places] == hashes, places, -1)


def _ranges(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from each start to before its stop, end to end, and the length of each range."""
    sizes = stops - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum()), sizes


def choose_examples(docs: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    """``doc_id, label, votes`` of at most ``max_examples`` labelled documents, half of them for each label.

    Where a label has more, a hash of the id chooses. ``votes`` makes up for that: the
    votes of all examples are shared between the labels as all labelled documents are.
    """
    known = stored(labels.where(F.col("toxic").isin(0, 1)).join(docs.select("doc_id"), "doc_id", "left_semi")
                   .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label")))
    totals = dict(known.groupBy("label").count().collect())
    most = max_examples // 2
    # Four standard deviations below the bound, so that chance does not cross it.
    shares = {label: 1.0 if n <= most else max(most - 4 * most**0.5, 1) / n for label, n in totals.items()}
    drawn = sum(shares[label] * n for label, n in totals.items())
    share = F.lit(1.0)
    for label, part in shares.items():
        share = F.when(F.col("label") == label, part).otherwise(share)
    return (known.withColumn("share", share).where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) < F.col("share") * (1 << 40))
            .select("doc_id", "label", (F.lit(drawn / max(sum(totals.values()), 1)) / F.col("share")).alias("votes")))


def document_frequencies(docs: DataFrame, text_column: str, vocabulary: np.ndarray) -> tuple[int, np.ndarray]:
    """Number of rows, and how many of them have each term of ``vocabulary``; every task sends its sums only."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = shared.value
        found = np.zeros(len(terms) + 1, np.int64)  # the last one counts rows
        for batch in batches:
            for first, stop in slices(batch.column(0)):
                places = _places(terms, text_terms(batch.column(0).slice(first, stop - first))[1])
                found[:-1] += np.bincount(places[places >= 0], minlength=len(terms))
                found[-1] += stop - first
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], ["term", "n"])

    sums = (docs.select(F.col(text_column).cast("string")).mapInArrow(count, "term long, n long")
            .groupBy("term").agg(F.sum("n").alias("n")).toPandas())
    totals = np.zeros(len(vocabulary) + 1, np.int64)
    totals[sums["term"].to_numpy(np.int64)] = sums["n"]
    return int(totals[-1]), totals[:-1]


def label_evidence(toxic_with: np.ndarray, clean_with: np.ndarray, toxic: int, clean: int) -> np.ndarray:
    """Log-likelihood ratio of each term: 0 where toxic and clean examples have it equally often."""
    n, both = max(toxic + clean, 1), toxic_with + clean_with

    def part(found, expected):
        return np.where(found > 0, found * np.log(np.maximum(found, 1) / np.maximum(expected, 1e-300)), 0.0)

    return np.maximum(2 * (part(toxic_with, both * toxic / n) + part(clean_with, both * clean / n)
                           + part(toxic - toxic_with, (n - both) * toxic / n) + part(clean - clean_with, (n - both) * clean / n)), 0.0)


class ExampleIndex(NamedTuple):
    """Distinct example vectors by term, with each one's votes and smallest document id.

    Term ``t`` has the row ``common[t]`` of ``matrix``, one weight per example, or where that is
    -1 the postings from ``postings[t]`` on, one per example that has it.
    """

    vocabulary: np.ndarray
    term_weights: np.ndarray
    unseen_weight: float
    common: np.ndarray
    matrix: np.ndarray
    postings: np.ndarray
    examples: np.ndarray
    weights: np.ndarray
    votes: np.ndarray
    toxic: np.ndarray
    ids: np.ndarray
    empty_share: float
    share: float


def build_index(examples: pd.DataFrame, vocabulary: np.ndarray, term_weights: np.ndarray, unseen_weight: float) -> ExampleIndex:
    """Index ``examples`` (``doc_id, label, votes, terms, counts``; terms are places in ``vocabulary``).

    Examples with equal terms and counts become one with all their votes, so copies do not crowd out other neighbours.
    """
    share = float((examples["votes"] * examples["label"]).sum() / examples["votes"].sum()) if len(examples) else 0.0
    grouped: dict[bytes, list] = {}
    for doc_id, label, votes, terms, counts in examples[["doc_id", "label", "votes", "terms", "counts"]].itertuples(index=False):
        entry = grouped.setdefault(terms.tobytes() + counts.tobytes(), [0.0, 0.0, doc_id, terms, counts])
        entry[:3] = entry[0] + votes, entry[1] + votes * label, min(entry[2], doc_id)
    empty = grouped.pop(b"", [0.0, 0.0])
    found = []
    for votes, toxic, doc_id, terms, counts in grouped.values():
        weights = (1 + np.log(counts)) * term_weights[terms]
        weights /= np.sqrt((weights**2).sum())
        top = int(np.argmax(weights))
        found.append((int(terms[top]), -float(weights[top]), int(doc_id), votes, toxic, terms, weights))
    found.sort(key=lambda f: f[:3])  # of equally near examples the first ones vote
    sizes = [len(f[5]) for f in found]
    terms = np.concatenate([np.zeros(0, np.int64), *(f[5] for f in found)]).astype(np.int64)
    weights = np.concatenate([np.zeros(0), *(f[6] for f in found)])
    rows = np.repeat(np.arange(len(found)), sizes)
    found_in = np.bincount(terms, minlength=len(vocabulary))
    is_common = found_in * COMMON >= max(len(found), 1)
    common = np.where(is_common, np.cumsum(is_common) - 1, -1)
    matrix, inside = np.zeros((is_common.sum(), len(found))), is_common[terms]
    matrix[common[terms[inside]], rows[inside]] = weights[inside]
    order = np.flatnonzero(~inside)
    order = order[np.argsort(terms[order], kind="stable")]
    return ExampleIndex(vocabulary, term_weights, unseen_weight, common, matrix,
                        np.append(0, np.cumsum(np.where(is_common, 0, found_in))), rows[order], weights[order],
                        np.array([f[3] for f in found]), np.array([f[4] for f in found]), np.array([f[2] for f in found], np.int64),
                        float((empty[1] + PRIOR_VOTES * share) / (empty[0] + PRIOR_VOTES)), share)


def compare(index: ExampleIndex, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, n_rows: int) -> np.ndarray:
    """Cosines of ``n_rows`` unit vectors, given as entries of row, term and weight, with all examples."""
    common = index.common[terms]
    inside = common >= 0
    vectors = np.zeros((n_rows, len(index.matrix)))
    vectors[rows[inside], common[inside]] = weights[inside]
    rows, terms, weights = rows[~inside], terms[~inside], weights[~inside]
    postings, sizes = _ranges(index.postings[terms], index.postings[terms + 1])
    n = len(index.ids)
    others = np.bincount(np.repeat(rows * n, sizes) + index.examples[postings], np.repeat(weights, sizes) * index.weights[postings], n_rows * n)
    return vectors @ index.matrix + others.reshape(n_rows, n)


def _nearest(cosines: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and values of the ``k`` largest cosines above 0 of each row, largest first, ties by place."""
    least = np.partition(cosines, -k, axis=1)[:, -k] if cosines.shape[1] > k else np.zeros(len(cosines))
    for row, bound in zip(cosines, np.maximum(least - 2 * 10.0**-DECIMALS, 0)):
        found = np.flatnonzero((row >= bound) & (row > 0))
        best = found[np.argsort(-np.round(row[found], DECIMALS), kind="stable")[:k]]
        yield best, row[best]


def nearest(index: ExampleIndex, terms: np.ndarray, weights: np.ndarray, k: int = NEAREST) -> tuple[np.ndarray, np.ndarray]:
    """Places and cosines of the ``k`` nearest examples to a unit vector, nearest first, ties by place."""
    return next(_nearest(compare(index, np.zeros(len(terms), np.int64), terms, weights, 1), k))


def votes(index: ExampleIndex, rows: np.ndarray, hashes: np.ndarray, counts: np.ndarray, n_rows: int) -> list[tuple[float, list[int]]]:
    """``vote`` for each of ``n_rows`` texts, given as the row, hash and count of every term."""
    terms = _places(index.vocabulary, hashes)
    known = terms >= 0
    weights = (1 + np.log(counts)) * np.where(known, index.term_weights[terms] if len(index.vocabulary) else 0.0, index.unseen_weight)
    lengths = np.sqrt(np.bincount(rows, weights**2, n_rows))
    n_terms, n_known = np.bincount(rows, minlength=n_rows), np.bincount(rows[known], minlength=n_rows)
    rows, terms, weights = rows[known], terms[known], weights[known] / lengths[rows[known]]
    results = []
    for first in range(0, n_rows, BATCH):
        size = min(BATCH, n_rows - first)
        part = slice(*np.searchsorted(rows, [first, first + size]))
        cosines = compare(index, rows[part] - first, terms[part], weights[part], size)
        for row, (places, near) in enumerate(_nearest(cosines, NEAREST), first):
            if not n_known[row]:
                results.append((index.share if n_terms[row] else index.empty_share, []))
                continue
            near = near**2
            score = ((near @ index.toxic[places]) + PRIOR_VOTES * index.share) / ((near @ index.votes[places]) + PRIOR_VOTES)
            results.append((min(float(score), 1.0), index.ids[places[:3]].tolist()))
    return results


def vote(index: ExampleIndex, hashes: np.ndarray, counts: np.ndarray) -> tuple[float, list[int]]:
    """Toxic share of the nearest examples' votes, each weighing its squared cosine, and the ids of the first three."""
    return votes(index, np.zeros(len(hashes), np.int64), hashes, counts, 1)[0]


def learn_examples(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> ExampleIndex:
    """The index of labelled examples among ``docs`` (``doc_id, text``); term frequencies come from all documents.

    Of rows that share an id the smallest text is the example.
    """
    chosen = F.broadcast(choose_examples(docs, labels, max_examples))
    texts = docs.join(chosen, "doc_id").groupBy("doc_id", "label", "votes").agg(F.min("text").alias("text"))

    def count(column: pa.Array) -> list[pa.Array]:
        rows, hashes, counts = text_terms(column)
        return [_lists(hashes.view(np.int64), rows, len(column)), _lists(counts.astype(np.int32), rows, len(column))]

    examples = (map_texts(texts, ["doc_id", "label", "votes"], "text", count, "terms array<long>, counts array<int>")
                .toArrow().sort_by("doc_id").to_pandas())
    hashes = np.concatenate([np.zeros(0, np.int64), *examples["terms"]]).astype(np.int64).view(np.uint64)
    vocabulary, places = np.unique(hashes, return_inverse=True)
    sizes = examples["terms"].map(len).to_numpy(int)
    examples["terms"] = pd.Series(np.split(places, np.cumsum(sizes)[:-1]) if len(sizes) else [], dtype=object)
    label = examples["label"].to_numpy(int)
    toxic_with = np.bincount(places, np.repeat(label, sizes), minlength=len(vocabulary))
    clean_with = np.bincount(places, minlength=len(vocabulary)) - toxic_with
    evidence = label_evidence(toxic_with, clean_with, label.sum(), (1 - label).sum())
    n, frequency = document_frequencies(docs, "text", vocabulary)
    rarity = np.log((1 + n) / (1 + frequency)) + 1
    weights = rarity * (PLAIN_WEIGHT + (1 - PLAIN_WEIGHT) * (evidence / (evidence + CLEAR_EVIDENCE))**2)
    return build_index(examples, vocabulary, weights, PLAIN_WEIGHT * (np.log((1 + n) / 2) + 1))


def score_toxicity(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, score`` (0 to 1) and ``evidence`` (ids of the nearest examples) for every row.

    ``labels`` has ``doc_id, toxic``; at most ``max_examples`` labelled rows, chosen by a hash
    of their id, serve as examples. Documents without any term, such as null and empty texts, get the
    toxic share of examples without any; documents that share no term with an example get the overall
    toxic share. A term that no example has counts as one found in a single document. Repeated rows
    give repeated results; an empty table gives an empty one, and without labels every score is 0.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(learn_examples(texts, labels, max_examples))

    def score(column: pa.Array) -> list[pa.Array]:
        results = votes(shared.value, *text_terms(column), len(column))
        return [pa.array([r[0] for r in results], pa.float64()), pa.array([r[1] for r in results], pa.list_(pa.int64()))]

    return map_texts(texts, ["doc_id"], "text", score, "score double, evidence array<long>")
