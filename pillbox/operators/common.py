"""Small column helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest(value: Column, *order: str | Column) -> Column:
    """Value of the row with the greatest ``order`` tuple in a group.

    An aggregate (not a window), so Spark combines it map-side before the shuffle
    and a key holding a large share of the rows never lands whole in one task.
    """
    return F.max_by(value, F.struct(*[F.col(o) if isinstance(o, str) else o for o in order]))


def earliest(value: Column, *order: str | Column) -> Column:
    return F.min_by(value, F.struct(*[F.col(o) if isinstance(o, str) else o for o in order]))


def union_all(frames: list[DataFrame], missing: bool = False) -> DataFrame:
    """All rows of ``frames``; with ``missing``, a column that a frame lacks is null there."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=missing)
    return out


def stable_id(prefix: str, *parts: Column) -> Column:
    """A deterministic UUID-shaped id from a namespace and key columns.

    Re-running a job over the same input yields the same ids, so retries and
    re-runs never create duplicates.
    """
    h = F.sha2(F.concat_ws("\u0001", F.lit(prefix), *[p.cast("string") for p in parts]), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def new_customer_id(viber_id: Column) -> Column:
    """Deterministic id of a customer first seen under ``viber_id``: a rerun gives the same id."""
    return stable_id("customer", viber_id)


def ceil_div(total: Column, limit: int) -> Column:
    return F.ceil(total / F.lit(limit)).cast("bigint")
