"""Embedding whitening by shifted Cholesky QR.

Whitening needs the principal axes of the centred vectors, a matrix far too tall to factor in one
place. Its QR factors come from a few passes instead. Each pass sums the Gram matrix of the rows,
takes its Cholesky factor R on the driver, and replaces every row q by the solution of ``z R = q``. The
first Gram matrix is shifted along its diagonal, so that nearly dependent dimensions do not break
the factorisation; later passes repair what the shift changed. The product of all R factors has
the singular values and right singular vectors of the centred matrix itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pillbox.llm.vectors import grid_vectors
from pillbox.session import stored

PASSES = 3
#: Rows whose products are added up at once.
BLOCK = 8192
EPSILON = np.finfo(float).eps


def _blocks(column: pa.Array, dimension: int) -> Iterator[np.ndarray]:
    values = np.asarray(column.flatten()).reshape(-1, dimension)
    return (values[start:start + BLOCK] for start in range(0, len(values), BLOCK))


def gram_matrix(vectors: DataFrame, dimension: int, width: int, change: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of the products ``z' z`` of all rows ``z = change(x)``, which have ``width`` components."""
    upper = np.triu_indices(width)

    def add_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            for block in _blocks(batch.column(0), dimension):
                rows = change(block)
                total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(upper[0]))), pa.array(total[upper])], ["place", "value"])

    sums = vectors.select("x").mapInArrow(add_products, "place long, value double").groupBy("place").agg(F.sum("value"))
    gram = np.zeros((width, width))
    for place, value in sums.collect():
        gram[upper[0][place], upper[1][place]] = gram[upper[1][place], upper[0][place]] = value
    return gram


def triangular_factor(gram: np.ndarray, shift: float) -> np.ndarray:
    """Upper triangular R with ``R' R = gram + shift``; the shift grows while rounding makes the sum indefinite."""
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, len(gram) * EPSILON * np.trace(gram))


def solve_rows(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """Rows ``z`` with ``z @ factor = rows`` for an upper triangular factor, one column after the other."""
    solved = np.empty_like(rows)
    for k in range(rows.shape[1]):
        solved[:, k] = (rows[:, k] - solved[:, :k] @ factor[:k, k]) / factor[k, k]
    return solved


def whiten_vectors(table: DataFrame, n_components: int = 4, id_column: str = "vec_id",
                   vector_column: str = "embedding") -> DataFrame:
    """One row per vector and component: ``vec_id, component, n, deviation, whitened, explained, identity_error``.

    Components are read as ``floor(256 * c)``. Each distinct vector counts once for the ``n`` vectors that the
    axes are fitted to. ``whitened`` is the vector's place on the principal axis of that number, scaled to
    variance 1, and ``explained`` that axis' share of all variance. ``deviation`` is the squared distance from the mean,
    times ``n`` squared, as an exact integer; it is null where a long cannot hold it. ``identity_error`` says how far the
    covariance of the whitened vectors is from the identity.

    Vectors that are null or empty, hold null or non-finite components or have another length than most are dropped.
    Repeated rows give repeated results, and null ids stay null. Axes without any variance have no component, so
    a table whose vectors are all equal, like an empty one, gives no rows.
    """
    vectors, dimension = grid_vectors(table, id_column, vector_column)
    schema = (f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation long, "
              "whitened double, explained double, identity_error double")
    if not dimension:
        return table.sparkSession.createDataFrame([], schema)
    fitted = stored(vectors.select("x").distinct())
    n, *sums = fitted.agg(F.count("*"), *[F.sum(F.col("x")[i].cast("decimal(38,0)")) for i in range(dimension)]).first()
    sums = [int(s) for s in sums]
    mean = np.array([s / n for s in sums])

    factors: list[np.ndarray] = []

    def orthogonal(x: np.ndarray) -> np.ndarray:
        rows = x - mean
        for factor in factors:
            rows = solve_rows(rows, factor)
        return rows

    product = np.eye(dimension)
    for k in range(PASSES):
        gram = gram_matrix(fitted, dimension, dimension, orthogonal)
        if not gram.any():  # all vectors are equal
            return table.sparkSession.createDataFrame([], schema)
        shift = 11 * dimension * (dimension + 1) * EPSILON * np.trace(gram) if k == 0 else 0.0
        factors.append(triangular_factor(gram, shift))
        product = factors[-1] @ product
    _, lengths, axes = np.linalg.svd(product)
    explained = lengths**2 / (lengths**2).sum()
    kept = min(n_components, int((lengths > dimension * EPSILON * lengths[0]).sum()))
    scaled_axes = axes[:kept].T * (np.sqrt(n) / lengths[:kept])

    def whiten(x: np.ndarray) -> np.ndarray:
        return (x - mean) @ scaled_axes

    identity_error = float(np.abs(gram_matrix(fitted, dimension, kept, whiten) / n - np.eye(kept)).max())
    # Integers wrap around at 64 bits, which leaves every sum that fits into a long exact.
    wrapped = np.array([(s + 2**63) % 2**64 - 2**63 for s in sums], np.int64)

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for x in _blocks(batch.column(1), dimension):
                away = n * x - wrapped
                fits = n**2 * ((x - mean)**2).sum(1) < 2.0**63 * (1 - 1e-9)
                deviation = pa.array((away**2).sum(1), mask=~fits)
                places = whiten(x)
                for k in range(kept):
                    same = [pa.array(np.full(len(x), value)) for value in (explained[k], identity_error)]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0)[done:done + len(x)], pa.array(np.full(len(x), k + 1, np.int32)),
                         pa.array(np.full(len(x), n)), deviation, pa.array(places[:, k]), *same],
                        ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])
                done += len(x)

    return vectors.mapInArrow(report, schema)
