"""Running values per key in sequence order, without putting a key in one task.

``keyed_scan`` computes, for every row, a running aggregate over the earlier rows
of its key (ordered by ``seq``): the last non-null value, a running sum or a
running maximum. Rows are first scanned inside (key, seq bucket) partitions;
each bucket's total is then carried forward over the small table of bucket
summaries (one row per key and bucket) and combined with the in-bucket value. A
key holding a large share of the rows spreads over as many tasks as it has
buckets.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET = 1 << 16


@dataclass(frozen=True)
class Scan:
    """One running value: ``kind`` is 'last', 'sum' or 'max'; ``inclusive`` counts the row itself."""
    name: str
    value: object
    kind: str
    inclusive: bool = True


def keyed_scan(df: DataFrame, key: str, seq: str, scans: list[Scan], bucket_size: int = DEFAULT_BUCKET,
               order: list[str] | None = None, bucket=None) -> DataFrame:
    """Add one column per scan. Rows are ordered by ``order`` (default ``[seq]``); ``bucket``
    (default ``seq`` divided by ``bucket_size``) must not decrease along that order."""
    order = order or [seq]
    b = df.withColumn("_bkt", F.floor(F.col(seq) / bucket_size) if bucket is None else bucket)
    for s in scans:
        b = b.withColumn(f"_v_{s.name}", s.value if not isinstance(s.value, str) else F.col(s.value))
    w = Window.partitionBy(key, "_bkt").orderBy(*order)
    incl = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    excl = w.rowsBetween(Window.unboundedPreceding, -1)
    summary_aggs = []
    for s in scans:
        v = F.col(f"_v_{s.name}")
        frame = incl if s.inclusive else excl
        if s.kind == "last":
            # Wrap in a struct so a value that is itself null still counts as set.
            b = b.withColumn(f"_in_{s.name}", F.last(v, ignorenulls=True).over(frame))
            summary_aggs.append(F.max_by(v, F.when(v.isNotNull(), F.struct(*order))).alias(f"_sb_{s.name}"))
        elif s.kind == "sum":
            b = b.withColumn(f"_in_{s.name}", F.sum(v).over(frame))
            summary_aggs.append(F.sum(v).alias(f"_sb_{s.name}"))
        elif s.kind == "max":
            b = b.withColumn(f"_in_{s.name}", F.max(v).over(frame))
            summary_aggs.append(F.max(v).alias(f"_sb_{s.name}"))
        else:
            raise ValueError(s.kind)
    summary = b.groupBy(key, "_bkt").agg(*summary_aggs)
    earlier = Window.partitionBy(key).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = []
    for s in scans:
        sb = F.col(f"_sb_{s.name}")
        if s.kind == "last":
            carry_cols.append(F.last(sb, ignorenulls=True).over(earlier).alias(f"_c_{s.name}"))
        elif s.kind == "sum":
            carry_cols.append(F.sum(sb).over(earlier).alias(f"_c_{s.name}"))
        else:
            carry_cols.append(F.max(sb).over(earlier).alias(f"_c_{s.name}"))
    carry = summary.select(key, "_bkt", *carry_cols)
    # Only buckets after a key's first one carry anything in; for most keys there are none,
    # so the table joined back stays small and can be broadcast.
    carry = carry.where(F.greatest(*[F.col(f"_c_{s.name}").isNotNull().cast("int") for s in scans]) == 1) \
        if len(scans) > 1 else carry.where(F.col(f"_c_{scans[0].name}").isNotNull())
    j = b.join(carry, [key, "_bkt"], "left")
    out = []
    for s in scans:
        inn, c = F.col(f"_in_{s.name}"), F.col(f"_c_{s.name}")
        if s.kind == "last":
            out.append(F.coalesce(inn, c).alias(s.name))
        elif s.kind == "sum":
            out.append((F.coalesce(inn, F.lit(0)) + F.coalesce(c, F.lit(0))).alias(s.name))
        else:
            out.append(F.greatest(inn, c).alias(s.name))
    return j.select(*df.columns, *out)
