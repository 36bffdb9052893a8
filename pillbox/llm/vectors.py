"""Embedding vectors on an integer grid, so that sums and products of them are exact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Steps of the grid per unit.
GRID = 256


def grid_vectors(table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> tuple[DataFrame, int]:
    """``vec_id, x`` with every component as ``floor(256 * c)``, and the number of components.

    Vectors that are null or empty, hold null or non-finite components, or have another length than
    most, are left out. Without any vector the length is 0.
    """
    finite = F.forall("vector", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    usable = (table.select(F.col(id_column).alias("vec_id"), F.col(vector_column).alias("vector"))
              .where(finite & (F.size("vector") > 0)))
    lengths = usable.groupBy(F.size("vector").alias("dimension")).count().orderBy(F.desc("count"), "dimension").first()
    dimension = lengths.dimension if lengths else 0
    return usable.where(F.size("vector") == dimension).select(
        "vec_id", F.transform("vector", lambda c: F.floor(GRID * c.cast("double"))).alias("x")), dimension
