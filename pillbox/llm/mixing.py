"""Mix sources to target weights by weighted fair queueing.

Every source is a queue of its shuffled documents. A document's virtual finish time is
the running total of its source's words divided by the source's target, so all sources
advance in proportion to their targets. The mix takes documents in order of finish time
until the total budget is used. A source whose target exceeds its own words queues again
from its start, up to ``max_repeats`` times.

What a source gives is always a start of its queue, so the decision for all documents is
one row per source: how many whole passes, and the place reached in the last one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pillbox.llm.words import count_words, map_texts
from pillbox.operators.scan import Scan, keyed_scan
from pillbox.session import stored

#: Slices of each queue and of virtual time that running totals are computed in.
SLICES = 1024
SHUFFLE_SEED = "mix"


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.0,
                   max_repeats: int = 3) -> DataFrame:
    """``source, source_size, target`` from documents' ``source, size``.

    Sources in code-point order, null last, get ``weights`` in turn. The targets share
    ``share`` of all words by weight; one that would exceed ``max_repeats`` times its
    source's words stops there, and the excess goes to the others by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = F.asc_nulls_last("source")
    ranged = stored(sources.repartitionByRange(order).sortWithinPartitions(order)
                    .withColumn("part", F.spark_partition_id()))
    parts = ranged.groupBy("part").count().withColumn(
        "before", F.coalesce(F.sum("count").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    place = F.row_number().over(Window.partitionBy("part").orderBy(order)) + F.col("before") - 1
    weight = F.element_at(F.lit([float(w) for w in weights]), (place % len(weights) + 1).cast("int"))
    weighted = stored(ranged.join(parts, "part").select("source", "source_size", weight.alias("weight"),
                                                        (max_repeats * F.col("source_size")).alias("most")))
    # Words per unit of weight; it only grows as sources reach their limit, until none does.
    total = share * (weighted.agg(F.sum("source_size")).first()[0] or 0)
    level, capped = 0.0, -1
    while True:
        full = F.col("most") <= level * F.col("weight")
        at_limit, given, open_weight = weighted.agg(
            F.count_if(full), F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight")))).first()
        if at_limit == capped or not open_weight:
            break
        capped, level = at_limit, (total - (given or 0)) / open_weight
    return weighted.select("source", "source_size",
                           F.least(F.col("most").cast("double"), F.lit(level) * F.col("weight")).alias("target"))


def mix_plan(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``source, source_size, target, passes, reached`` per source that the mix takes from.

    A document is taken ``passes`` times, and once more if its queue place (``queue_place``)
    is at most ``reached``.
    """
    queued = sizes.where("size > 0").join(targets, sizes["source"].eqNullSafe(targets["source"])).select(
        targets["source"], "size", "source_size", "target", "place", F.xxhash64(targets["source"]).alias("key"))
    slice_of = F.floor((F.col("place") / 2.0**64 + 0.5) * SLICES)
    queued = keyed_scan(queued, "key", "place", [Scan("served", F.col("size"), "sum")], order=["place", "size"], bucket=slice_of)
    turns = queued.withColumn("turn", F.explode(F.sequence(F.lit(0), F.greatest(
        F.ceil(F.col("target") / F.col("source_size")) - 1, F.lit(0)).cast("int"))))
    timed = turns.withColumn("finish", (F.col("turn") * F.col("source_size") + F.col("served")) / F.col("target"))
    # The total budget cuts the common order of finish times.
    timed = keyed_scan(timed.withColumn("all", F.lit(0)), "all", "finish", [Scan("used", F.col("size"), "sum")],
                       order=["finish", "key", "place"], bucket=F.floor(F.col("finish") * SLICES))
    budget = targets.agg(F.sum("target").alias("budget"))
    taken = timed.crossJoin(F.broadcast(budget)).where("used <= budget")
    last = F.max(F.struct("turn", "place")).alias("last")
    return taken.groupBy("source", "source_size", "target").agg(last).select(
        "source", "source_size", "target", F.col("last.turn").alias("passes"), F.col("last.place").alias("reached"))


def queue_place(id_column: str):
    """The place of a document in its source's shuffled queue."""
    return F.xxhash64(F.lit(SHUFFLE_SEED), F.col(id_column))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.0, max_repeats: int = 3,
                id_column: str = "doc_id", source_column: str = "source", text_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id, size`` (words), ``source_size, target``, ``copies``, ``taken``.

    ``copies`` is how often the mix takes the document and ``taken`` the words that gives.
    Null and empty texts have size 0 and are not taken. Rows that share an id (a repeated
    row, or a null id) share a queue place and are taken alike. A null source is a source.
    An empty table gives an empty result.
    """
    sizes = stored(map_texts(docs, [id_column, source_column], text_column, lambda texts: [count_words(texts)], "size long")
                   .select(F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"), "size",
                           queue_place(id_column).alias("place")))
    targets = stored(source_targets(sizes, weights, share, max_repeats))
    plan = stored(mix_plan(sizes, targets)).select(F.col("source").alias("from"), "passes", "reached")
    per_source = stored(targets.join(plan, targets["source"].eqNullSafe(plan["from"]), "left")
                        .withColumnRenamed("source", "of").drop("from"))
    copies = F.when(F.col("size") > 0, F.col("passes") + F.when(F.col("place") <= F.col("reached"), 1).otherwise(0))
    return (sizes.join(per_source, sizes["source"].eqNullSafe(per_source["of"]))
            .withColumn("copies", F.coalesce(copies, F.lit(0)).cast("int"))
            .select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")))
