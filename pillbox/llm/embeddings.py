"""Near-duplicate vectors by sorted projection passes.

In every pass each vector gets a key of concatenated random hashes: which of several random
directions it points along most. Vectors are ordered by key and each is compared with
a window of those before it. Pairs found in any pass are verified by their cosine and united.

A window is bounded, but a group of near copies is not, so the links of every vector are
then counted within its whole group. Most members of such a group lie so close to its
centre that they must all be linked to each other; only the rest is compared, in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pillbox.llm.components import connected_components, spanning_links
from pillbox.session import stored

#: Vectors before each one that it is compared with in a pass.
WINDOW = 128
#: Random directions of one hash; with their opposites they give a number of seven bits.
DIRECTIONS = 64
HASH_BITS = 7
#: Chance that all passes together miss a pair at exactly the wanted cosine.
MAX_MISS = 1e-4
#: Members of a group that are compared at once.
BLOCK = 4096
SEED = 97


def _directions(dimension: int, n: int) -> np.ndarray:
    return np.random.default_rng(SEED).standard_normal((n, dimension, DIRECTIONS))


def _hashes(unit: np.ndarray, directions: np.ndarray) -> np.ndarray:
    along = unit @ directions
    nearest = np.abs(along).argmax(1)
    return 2 * nearest + (along[np.arange(len(unit)), nearest] < 0)


def plan_passes(n_vectors: int, min_cosine: float, window: int = WINDOW, max_miss: float = MAX_MISS) -> tuple[int, int]:
    """How many passes to run and how many hashes a key needs, for ``n_vectors``.

    Two vectors meet in a pass if they share enough hashes to leave about a window of others;
    how often vectors at the wanted cosine share one is estimated by drawing some.
    """
    pick = np.random.default_rng(SEED)
    a, b = pick.standard_normal((2, 20_000, DIRECTIONS))
    b = min_cosine * a + math.sqrt(1 - min_cosine**2) * b
    same = (np.abs(a).argmax(1) == np.abs(b).argmax(1)).mean()
    shared = max(math.ceil(math.log2(max(n_vectors / window, 1)) / HASH_BITS), 1)
    return math.ceil(math.log(max_miss) / math.log(1 - same**shared)), shared + 1


def _matrix(column: pa.Array, dimension: int) -> np.ndarray:
    """Unit vectors, one per row, in double precision."""
    values = np.asarray(column.flatten(), np.float64).reshape(-1, dimension)
    values = values / np.abs(values).max(axis=1, keepdims=True, initial=1e-300)
    return values / np.sqrt((values**2).sum(axis=1, keepdims=True))


def find_links(vectors: DataFrame, dimension: int, n_vectors: int, min_cosine: float, window: int = WINDOW) -> DataFrame:
    """Links ``a, b`` that connect the near duplicates among ``id, vector`` found by all passes."""
    n_passes, n_hashes = plan_passes(n_vectors, min_cosine, window)
    keyed = StructType(StructType.fromDDL("pass int, key long, id long").fields + [vectors.schema["vector"]])

    def hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directions = _directions(dimension, n_passes * n_hashes)
        for batch in batches:
            unit = _matrix(batch.column(1), dimension)
            for k in range(n_passes):
                key = np.zeros(len(unit), np.int64)
                for h in range(k * n_hashes, (k + 1) * n_hashes):
                    key = (key << HASH_BITS) + _hashes(unit, directions[h])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(unit), k, np.int32)), pa.array(key), *batch.columns],
                                                 keyed.names)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passes, ids, units = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros((0, dimension))
        for batch in batches:
            before = len(ids)
            passes = np.concatenate([passes, np.asarray(batch.column(0))])
            ids = np.concatenate([ids, np.asarray(batch.column(1))])
            units = np.concatenate([units, _matrix(batch.column(2), dimension)])

            def pairs(passes=passes, units=units) -> Iterator[np.ndarray]:
                for start in range(before, len(units), window):
                    first, stop = max(start - window, 0), min(start + window, len(units))
                    near = units[start:stop] @ units[first:stop].T >= min_cosine
                    near &= passes[start:stop, None] == passes[first:stop]
                    near &= np.arange(start, stop)[:, None] > np.arange(first, stop)
                    yield np.argwhere(near) + [start, first]

            links = spanning_links(pairs(), ids, ids)
            yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])
            passes, ids, units = passes[-window:], ids[-window:], units[-window:]

    ordered = (vectors.mapInArrow(hash_vectors, keyed).repartitionByRange("pass", "key", "id")
               .sortWithinPartitions("pass", "key", "id").select("pass", "id", "vector"))
    return ordered.mapInArrow(compare, "a long, b long")


def count_links(members: DataFrame, dimension: int, min_cosine: float, block: int = BLOCK) -> DataFrame:
    """``id, n_links`` of vectors ``id, vector, copies, component``: linked vectors of the same component, copies counted."""
    half_angle = math.acos(min_cosine) / 2 - 1e-6
    centres = members.groupBy("component").agg(
        F.count("*").alias("size"), F.array(*[F.avg(F.col("vector")[i]) for i in range(dimension)]).alias("centre"))

    @F.pandas_udf("boolean")
    def is_inner(vector: pd.Series, centre: pd.Series) -> pd.Series:
        cosines = (_matrix(pa.array(vector), dimension) * _matrix(pa.array(centre), dimension)).sum(1)
        return pd.Series(cosines >= math.cos(half_angle))

    placed = stored(members.join(centres, "component").withColumn("inner", is_inner("vector", "centre")).drop("centre"))
    totals = placed.groupBy("component").agg(F.sum(F.when(F.col("inner"), F.col("copies")).otherwise(0)).alias("inner_copies"),
                                             F.count_if(~F.col("inner")).alias("n_outer"))
    # Small components share cells; a large one is split into blocks that meet pairwise.
    n_cells = max(placed.count() // block, 1)
    is_large = F.col("size") > block

    def blocks(n):
        return F.when(is_large, F.ceil(F.col(n) / block)).otherwise(1).cast("int")

    def own_block(n):
        return F.pmod(F.xxhash64("id"), F.col(n)).cast("int")

    compared = (placed.join(totals, "component").where("n_outer > 0")
                .withColumn("cell", F.when(is_large, F.col("component")).otherwise(-1 - F.pmod(F.xxhash64("component"), F.lit(n_cells))))
                .withColumn("n_rows", blocks("size")).withColumn("n_columns", blocks("n_outer")))
    outer = (compared.where("NOT inner").withColumn("column", own_block("n_columns"))
             .withColumn("row", F.explode(F.sequence(F.lit(0), F.col("n_rows") - 1))))
    every = (compared.withColumn("row", own_block("n_rows"))
             .withColumn("column", F.explode(F.sequence(F.lit(0), F.col("n_columns") - 1))))
    columns = ["component", "id", "copies", "inner", "vector"]

    def meet(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values("component")
        outer, every = cell[cell["asks"]], cell[~cell["asks"]]
        found, places = [np.zeros((2, 0), np.int64)], every["component"].to_numpy()
        for component, rows in outer.groupby("component"):
            others = every.iloc[slice(*np.searchsorted(places, [component, component + 1]))]
            if len(others):
                near = _matrix(pa.array(rows["vector"]), dimension) @ _matrix(pa.array(others["vector"]), dimension).T >= min_cosine
                near &= rows["id"].to_numpy()[:, None] != others["id"].to_numpy()
                inner = others["inner"].to_numpy()
                found.append([rows["id"], near @ others["copies"].to_numpy()])
                found.append([others["id"][inner], rows["copies"].to_numpy() @ near[:, inner]])
        ids, links = np.concatenate(found, axis=1)
        return pd.DataFrame({"id": ids, "links": links})

    cells = ["cell", "row", "column"]
    met = (outer.select(*cells, *columns, F.lit(True).alias("asks")).union(every.select(*cells, *columns, F.lit(False)))
           .groupBy(*cells).applyInPandas(meet, "id long, links long"))
    implied = placed.join(totals, "component").select("id", F.expr("copies - 1 + IF(inner, inner_copies - copies, 0)").alias("links"))
    return implied.union(met).groupBy("id").agg(F.sum("links").alias("n_links"))


def near_duplicate_vectors(table: DataFrame, min_cosine: float = 0.95, window: int = WINDOW,
                           id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """One row per vector: ``vec_id, n_links, component_id, kept``.

    ``n_links`` is how many other vectors have a cosine of at least ``min_cosine`` with it, in double
    precision; ``component_id`` is the smallest id reachable by links, and the vector with that id is kept.
    Vectors that are null or zero, have null or non-finite components, or another length than most,
    link with nothing, as do rows with a null id. Repeated rows count once and give repeated results; an empty
    table gives an empty one.
    """
    rows = table.select(F.col(id_column).alias("vec_id"), F.col(vector_column).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    lengths = usable.groupBy(F.size("vector").alias("dimension")).count().orderBy(F.desc("count"), "dimension").first()
    if lengths is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    # Equal vectors are compared as one.
    equal = stored(usable.where(F.size("vector") == lengths.dimension).distinct().withColumn("digest", F.xxhash64("vector")))
    distinct = stored(equal.groupBy("digest", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    vectors = distinct.select("id", "vector")
    components = stored(connected_components(find_links(vectors, lengths.dimension, distinct.count(), min_cosine, window)))
    members = distinct.join(components.withColumnRenamed("node", "id"), "id")
    linked = count_links(members.select("id", "vector", "copies", "component"), lengths.dimension, min_cosine)
    classes = (distinct.join(components.withColumnRenamed("node", "id"), "id", "left").join(linked, "id", "left")
               .select("digest", "vector", F.coalesce("component", "id").alias("component_id"),
                       F.coalesce("n_links", F.col("copies") - 1).alias("n_links")))
    found = equal.join(classes, ["digest", "vector"]).groupBy("vec_id").agg(
        F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    return (rows.select("vec_id").join(found, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
