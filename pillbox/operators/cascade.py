"""Deletes with the foreign-key actions of the shop schema.

A deletion cascades to child rows, sets child links to null, or is refused when
a surviving row still points at a row it would remove. Every doomed row carries
the request (root) that dooms it, so a refusal withdraws exactly that request's
whole cascade. Refusals can only grow (a withdrawn cascade leaves more rows
surviving), so the doomed set shrinks to a fixpoint; each round is checkpointed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pillbox.session import checkpoint_dir

# (child table, child column, parent table, action when the parent row is deleted)
FOREIGN_KEY_ACTIONS = [
    ("shop_orders", "customer_id", "shop_customers", "set_null"),
    ("prescriptions", "customer_id", "shop_customers", "cascade"),
    ("prescriptions", "order_id", "shop_orders", "set_null"),
    ("deliveries", "order_id", "shop_orders", "cascade"),
    ("chat_messages", "customer_id", "shop_customers", "cascade"),
    ("chat_messages", "order_id", "shop_orders", "set_null"),
    ("chat_messages", "reply_to_message_id", "chat_messages", "restrict"),
    ("inventory_logs", "product_id", "products", "cascade"),
    ("inventory_logs", "order_id", "shop_orders", "restrict"),
    ("categories", "parent_id", "categories", "restrict"),
]


def _expand(tables: dict[str, DataFrame], doomed: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Add cascaded child rows (with their roots), level by level from the newly doomed rows."""
    frontier = dict(doomed)
    while True:  # cascading keys form no cycle, so some level has no child tables
        reached: dict[str, list[DataFrame]] = {}
        for child, col, parent, action in FOREIGN_KEY_ACTIONS:
            if action != "cascade" or parent not in frontier or child not in tables:
                continue
            parents = frontier[parent].select(F.col("id").alias("_pid"), "root")
            kids = (tables[child].where(F.col(col).isNotNull()).select("id", F.col(col).alias("_pid"))
                    .join(parents, "_pid").select("id", "root"))
            reached.setdefault(child, []).append(kids)
        if not reached:
            break
        frontier = {}
        for child, parts in reached.items():
            new = parts[0]
            for p in parts[1:]:
                new = new.unionByName(p)
            frontier[child] = new
            doomed[child] = new if child not in doomed else doomed[child].unionByName(new)
    return {k: v.distinct() for k, v in doomed.items()}


def cascade_delete(tables: dict[str, DataFrame], table: str, requested: DataFrame) -> dict[str, DataFrame]:
    """Delete ``requested`` rows (``id``, ``root``) of ``table`` with every foreign-key action.

    The cascade of a set of roots is the cascade of all roots restricted to that
    set, so it is expanded once. Only the restricting references that point at a
    doomed row take part in the refusal rounds, which therefore run on small
    frames. Returns the new tables, ``doomed`` (table -> removed ids with roots)
    and ``refused`` (roots whose deletion a surviving reference refused).
    """
    spark = requested.sparkSession
    checkpoint_dir(spark)
    start = requested.select("id", "root").distinct()
    full = {k: v.checkpoint() for k, v in _expand(tables, {table: start}).items()}
    # Restricting references into doomed rows: (child table, child id, referenced id, root of the parent).
    refs = []
    for child, col, parent, action in FOREIGN_KEY_ACTIONS:
        if action != "restrict" or parent not in full or child not in tables:
            continue
        parents = full[parent].select(F.col("id").alias("_pid"), "root")
        refs.append(tables[child].where(F.col(col).isNotNull())
                    .select(F.lit(child).alias("_ct"), F.col("id").alias("_cid"), F.col(col).alias("_pid"))
                    .join(parents, "_pid"))
    refused = spark.createDataFrame([], "root string")
    if refs:
        links = refs[0]
        for r in refs[1:]:
            links = links.unionByName(r)
        links = links.checkpoint()
        doomed_ids = [full[n].select(F.lit(n).alias("_ct"), F.col("id").alias("_cid"), F.col("root").alias("_croot"))
                      for n in full]
        child_doom = doomed_ids[0]
        for d in doomed_ids[1:]:
            child_doom = child_doom.unionByName(d)
        child_doom = child_doom.join(links.select("_ct", "_cid").distinct(), ["_ct", "_cid"], "left_semi").checkpoint()
        n_refused = 0
        while True:  # refusals only grow
            # A referencing row survives unless some root that is still going ahead removes it.
            removing = child_doom.join(refused.withColumnRenamed("root", "_croot"), "_croot", "left_anti")
            survivors = links.join(removing.select("_ct", "_cid").distinct(), ["_ct", "_cid"], "left_anti")
            now = survivors.select("root").unionByName(refused).distinct().checkpoint()
            n_now = now.count()
            if n_now == n_refused:
                break
            refused, n_refused = now, n_now
    doomed = {k: v.join(refused, "root", "left_anti") for k, v in full.items()}
    out = {}
    for name, df in tables.items():
        new = df
        if name in doomed:
            new = new.join(doomed[name].select("id").distinct(), "id", "left_anti")
        for child, col, parent, action in FOREIGN_KEY_ACTIONS:
            if child == name and action == "set_null" and parent in doomed:
                gone = doomed[parent].select(F.col("id").alias("_gone")).distinct()
                new = (new.join(gone, new[col] == gone["_gone"], "left")
                       .withColumn(col, F.when(F.col("_gone").isNotNull(), F.lit(None).cast("string"))
                                   .otherwise(F.col(col))).drop("_gone"))
        out[name] = new
    return {"tables": out, "doomed": doomed, "refused": refused}
