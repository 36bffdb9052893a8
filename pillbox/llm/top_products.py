"""Exact top-k search by inner product over vectors grouped by length.

Vectors of similar length form a bucket. A query knows a score that its k-th best partner reaches at least,
first from comparing it with the longest vectors. Divided by the query's length and the longest in a bucket, it is the
cosine that a partner from there needs. Buckets that would need more than 1 are not searched.
In others a high cosine allows *coordinate pruning*: a partner must resemble the query in its largest
coordinates. Below that, *length pruning* compares the bucket's vectors from the longest on, until the rest is too short.
What neither rules out is verified by its exact product.

Buckets are cut into blocks and queries into groups, so a task holds one block and one group, whatever the table's size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pillbox.llm.vectors import grid_vectors
from pillbox.session import stored

#: The shortest vector of a bucket has at least this share of the longest one's length.
SIMILAR_LENGTH = 0.9
#: Vectors in a block, and queries in a group, that meet in one task.
BLOCK = 1 << 14
GROUP = 1 << 14
#: Longest vectors that give every query its first bound.
SEEDS = 1024
#: Cosine from which a bucket is pruned by coordinates.
COORDINATE_COSINE = 0.9
FOCUS = 4
#: Queries and vectors multiplied at once.
TILE = 2048
SLACK = 1e-9
#: Products of vectors shorter than this fit into a long.
LONGEST = 2.0**31


def _matrix(column, dimension: int) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(values.flatten(), np.int64).reshape(-1, dimension)


def products(a: np.ndarray, b: np.ndarray, longest: float) -> np.ndarray:
    """Exact inner products of integer rows. Doubles hold them exactly up to 2**53 and multiply much faster."""
    if longest < 2.0**52:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a @ b.T


def best_first(places: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Order that lists the partners of each query place from the best on, cut after ``k``, and their ranks from 0."""
    order = np.lexsort([ids, -scores, places])
    rank = np.arange(len(order)) - np.searchsorted(places[order], places[order])
    return order[rank < k], rank[rank < k]


class Side(NamedTuple):
    """Vectors of one side of a comparison with their lengths; ``bounds`` are scores that a query's partners must reach."""
    ids: np.ndarray
    x: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray | None = None

    def take(self, places) -> Side:
        return Side(*[None if part is None else part[places] for part in self])


def search_by_length(queries: Side, others: Side, k: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Best partners among ``others``, sorted from the longest on, of which only those long enough are compared."""
    for first in range(0, len(queries.ids), TILE):
        tile = queries.take(slice(first, first + TILE))
        bounds, found = tile.bounds.copy(), [np.zeros(0, np.int64)] * 3
        for start in range(0, len(others.ids), TILE):
            open_ = np.flatnonzero(tile.lengths * others.lengths[start] * (1 + SLACK) >= bounds)
            if not len(open_):
                break
            part = others.take(slice(start, start + TILE))
            scores = products(tile.x[open_], part.x, tile.lengths.max() * part.lengths[0])
            near, at = np.nonzero((scores >= bounds[open_, None]) & (tile.ids[open_, None] != part.ids))
            found = [np.concatenate(pair) for pair in zip(found, (open_[near], part.ids[at], scores[near, at]))]
            order, rank = best_first(*found, k)
            found = [column[order] for column in found]
            last = rank == k - 1
            bounds[found[0][last]] = np.maximum(bounds[found[0][last]], found[2][last])
        yield tile.ids[found[0]], found[1], found[2]


def search_by_coordinates(queries: Side, others: Side, k: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Best partners among the ``others`` that lie within the allowed angle in the query's largest coordinates."""
    units = others.x / np.maximum(others.lengths, 1)[:, None]
    sorted_lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for query_id, x, length, bound in zip(*queries):
        unit = x / length
        angle = math.acos(min(bound / (length * others.lengths[0]), 1.0))
        focus = np.argsort(-np.abs(unit), kind="stable")[:FOCUS]
        own = np.arccos(np.clip(unit[focus], -1, 1))
        low, high = np.cos(np.minimum(own + angle, np.pi)) - SLACK, np.cos(np.maximum(own - angle, 0)) + SLACK
        if focus[0] not in sorted_lists:
            order = np.argsort(units[:, focus[0]], kind="stable")
            sorted_lists[focus[0]] = order, units[order, focus[0]]
        order, values = sorted_lists[focus[0]]
        rows = order[np.searchsorted(values, low[0]):np.searchsorted(values, high[0], "right")]
        rows = rows[((units[rows][:, focus[1:]] >= low[1:]) & (units[rows][:, focus[1:]] <= high[1:])).all(1)]
        scores = products(x[None], others.x[rows], length * others.lengths[0])[0]
        near = (scores >= bound) & (others.ids[rows] != query_id)
        ids, scores = others.ids[rows[near]], scores[near]
        order, _ = best_first(np.zeros(len(ids), int), ids, scores, k)
        yield np.full(len(order), query_id), ids[order], scores[order]


def top_products(table: DataFrame, queries: DataFrame, k: int = 5, id_column: str = "vec_id",
                 vector_column: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``table`` with the highest inner product for each query: ``query_id, rank, vec_id, score``.

    ``queries`` names the asking rows of ``table`` in its column ``query_id``. Components are read as ``floor(256 * c)``. Equal
    scores rank the smaller id first, and a vector is never its own partner. With fewer than ``k`` others all are returned.

    Vectors that are null or empty, hold null or non-finite components, have another length than most or a null id take
    no part, nor do those so long that a product might not fit into a long. Of rows that share an id the smallest
    vector counts, so repeated rows change nothing. Empty tables give an empty result.
    """
    vectors, dimension = grid_vectors(table, id_column, vector_column)
    length = F.sqrt(F.aggregate("x", F.lit(0.0), lambda total, c: total + c.cast("double") * c))
    bucket = F.when(F.col("length") > 0, F.floor(F.log("length") / -math.log(SIMILAR_LENGTH))).otherwise(-1).cast("long")
    rows = stored(vectors.where("vec_id IS NOT NULL").withColumn("length", length).where(F.col("length") < LONGEST)
                  .groupBy("vec_id").agg(F.min(F.struct("x", "length")).alias("row"))
                  .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("row.x").cast("array<int>").alias("x"), "row.length")
                  .withColumn("bucket", bucket))
    asking = rows.join(queries.select(F.col("query_id").alias("vec_id")).distinct(), "vec_id", "left_semi")
    # As many buckets as lengths differ by the given share, at most about 200.
    buckets = rows.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"), F.max("length").alias("longest")).collect()
    seeds = rows.orderBy(F.desc("length"), "vec_id").limit(SEEDS).select("vec_id", "x").toArrow()
    if not buckets:
        return table.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    longest = max(b.longest for b in buckets)
    seed_ids, seed_vectors = np.asarray(seeds.column(0)), _matrix(seeds.column(1), dimension)

    def first_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, asked = np.asarray(batch.column(0)), _matrix(batch.column(1), dimension)
            lengths = np.asarray(batch.column(2))
            bounds = np.full(len(ids), -np.inf)
            for start in range(0, len(ids), TILE):
                part = slice(start, start + TILE)
                found = products(asked[part], seed_vectors, lengths[part].max() * longest).astype(float)
                found[ids[part][:, None] == seed_ids] = -np.inf
                if len(seed_ids) >= k:
                    bounds[part] = np.partition(found, -k, axis=1)[:, -k]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(bounds)], ["vec_id", "x", "length", "bound"])

    bounded = stored(asking.select("vec_id", "x", "length").mapInArrow(
        first_bounds, "vec_id long, x array<int>, length double, bound double"))
    n_groups = max(math.ceil(bounded.count() / GROUP), 1)

    known = F.array(*[F.struct(F.lit(b.bucket).cast("long").alias("bucket"), F.lit(b.blocks).cast("long").alias("blocks"), F.lit(b.longest).alias("longest"))
                      for b in buckets])
    reachable = F.filter(known, lambda b: F.col("length") * b["longest"] * (1 + SLACK) >= F.col("bound"))
    asked = (bounded.withColumn("to", F.explode(reachable))
             .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("to.blocks") - 1)))
             .select("to.bucket", "block", F.pmod(F.xxhash64("vec_id"), F.lit(n_groups)).alias("group"), "vec_id", "x", "length", "bound"))
    blocks = F.create_map(*[F.lit(v).cast("long") for b in buckets for v in (b.bucket, b.blocks)])
    offered = rows.select("bucket", F.pmod(F.xxhash64(F.lit("block"), "vec_id"), blocks[F.col("bucket")]).alias("block"),
                          F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_groups - 1).cast("long"))).alias("group"),
                          "vec_id", "x", "length")

    def search(asked: pa.Table, offered: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not len(asked) or not len(offered):
            return pa.table([pa.array([], pa.int64())] * 3, names)
        queries = Side(np.asarray(asked["vec_id"]), _matrix(asked["x"], dimension), np.asarray(asked["length"]), np.asarray(asked["bound"]))
        others = Side(np.asarray(offered["vec_id"]), _matrix(offered["x"], dimension), np.asarray(offered["length"]))
        others = others.take(np.lexsort([others.ids, -others.lengths]))
        near = queries.bounds >= COORDINATE_COSINE * np.maximum(queries.lengths * others.lengths[0], SLACK)
        found = [*search_by_coordinates(queries.take(near), others, k), *search_by_length(queries.take(~near), others, k)]
        return pa.table([np.concatenate(column) for column in zip(*found)], names)

    cell = ["bucket", "block", "group"]
    found = asked.groupBy(*cell).cogroup(offered.groupBy(*cell)).applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
