"""The per-sender sliding-window rate limiter, decided exactly for a whole log.

An event at time t is admitted when fewer than ``max_requests`` earlier
*admitted* events of its key fall in (t - window, t]. Because refused events use
no quota, each decision depends on earlier decisions, and a plain sliding count
gives wrong answers. The batch plan splits the work so that only genuinely
overloaded bursts are folded one event at a time:

1. Every event gets the number of *all* earlier events of its key inside its
   window. Keys are bucketed by window-sized time slices and each event is also
   copied into the next slice as context, so the count is a range window inside
   one (key, slice) -- a sender with a large share of the traffic is spread over
   many tasks.
2. An event with fewer than ``max_requests`` earlier events is admitted whatever
   was decided before it (admitted events are a subset of all events).
3. The remaining events are grouped into bursts: runs of them less than one
   window apart, found with the same sliced count and a keyed scan (never a
   whole key in one task). A burst's decisions depend only on its own
   events and on events less than one window before it, which step 2 already
   admitted, so each burst is folded independently with a small Python state of
   at most ``max_requests`` timestamps.
"""

from __future__ import annotations

from collections import deque

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pillbox.operators.scan import Scan, keyed_scan

MAX_REQUESTS = 100
WINDOW_SECONDS = 60


def _fold(max_requests: int, window_us: int):
    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["t", "seq"], kind="mergesort")
        kept: deque = deque()
        out = []
        for t, seq, unsafe in zip(pdf["t"].to_numpy(), pdf["seq"].to_numpy(), pdf["unsafe"].to_numpy()):
            while kept and kept[0] <= t - window_us:
                kept.popleft()
            ok = len(kept) < max_requests
            if ok:
                kept.append(t)
            if unsafe:
                out.append((int(seq), bool(ok)))
        return pd.DataFrame(out, columns=["seq", "admitted"])
    return fold


def _earlier_in_window(df: DataFrame, key: str, w_us: int) -> DataFrame:
    """Number of rows of the same key strictly before each row (by time, then seq) within one window.

    Every row is also copied into the next window-sized slice as context, so the
    count is a range window inside one (key, slice): a key's rows spread over as
    many tasks as it has slices.
    """
    base = df.withColumn("_slice", F.floor(F.col("_t") / w_us))
    own = base.select(key, "seq", "_t", "_slice", F.lit(True).alias("_own"))
    ctx = base.select(key, "seq", "_t", (F.col("_slice") + 1).alias("_slice"), F.lit(False).alias("_own"))
    w_range = Window.partitionBy(key, "_slice").orderBy("_t").rangeBetween(-(w_us - 1), 0)
    w_same = Window.partitionBy(key, "_slice", "_t").orderBy("seq").rowsBetween(1, Window.unboundedFollowing)
    return (own.unionByName(ctx)
            .withColumn("_in_window", F.count(F.lit(1)).over(w_range))
            .withColumn("_same_later", F.count(F.lit(1)).over(w_same))
            .where("_own")
            .select(key, "seq", "_t", (F.col("_in_window") - 1 - F.col("_same_later")).alias("_earlier")))


def rate_limit(events: DataFrame, key: str = "limit_key", ts: str = "received_at",
               max_requests: int = MAX_REQUESTS, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Add ``admitted`` to every event: the exact decision of the sliding-window limiter."""
    w_us = int(window_seconds * 1_000_000)
    counted = _earlier_in_window(events.select(key, "seq", F.unix_micros(F.col(ts)).alias("_t")), key, w_us)
    unsafe = counted.where(F.col("_earlier") >= max_requests).select(key, "seq", "_t")
    # A burst starts at an unsafe event with no unsafe event of its key in the window before it;
    # every unsafe event belongs to the latest burst start at or before it.
    starts = _earlier_in_window(unsafe, key, w_us).withColumn("_start", F.col("_earlier") == 0)
    tagged = keyed_scan(starts, key, "_t", [Scan("_burst", F.when(F.col("_start"), F.col("_t")), "max")],
                        order=["_t", "seq"], bucket=F.floor(F.col("_t") / (w_us * 64)))
    bursts = (tagged.groupBy(key, "_burst")
              .agg(F.max("_t").alias("_hi"))
              .select(key, (F.col("_burst") - w_us).alias("_lo"), "_hi"))
    # Every event of the key inside (first - window, last] takes part in the burst's fold.
    span_slices = bursts.withColumn("_slice", F.explode(F.sequence(
        F.floor((F.col("_lo") + 1) / w_us), F.floor(F.col("_hi") / w_us))))
    members = (counted.withColumn("_slice", F.floor(F.col("_t") / w_us))
               .join(span_slices, [key, "_slice"])
               .where((F.col("_t") > F.col("_lo")) & (F.col("_t") <= F.col("_hi")))
               .select(key, "_lo", F.col("_t").alias("t"), "seq",
                       (F.col("_earlier") >= max_requests).alias("unsafe")))
    decided = (members.groupBy(key, "_lo")
               .applyInPandas(_fold(max_requests, w_us), "seq long, admitted boolean"))
    return (events.join(decided.withColumnRenamed("admitted", "_folded"), "seq", "left")
            .withColumn("admitted", F.coalesce(F.col("_folded"), F.lit(True))).drop("_folded"))
