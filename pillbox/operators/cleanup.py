"""Clean-up of the stored tables: merging duplicate customers and purging cancelled orders.

Each operator returns a report and the tables as they are afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pillbox.operators.common import union_all


def _count_rows(owners: DataFrame, key: str, owned: dict[str, DataFrame], owner_column: str) -> DataFrame:
    """``owners`` with one count per table of ``owned``: rows whose ``owner_column`` names the owner's ``key``."""
    ids = owners.select(F.col(key).alias("owner"))
    rows = union_all([table.select(F.lit(name).alias("kind"), F.col(owner_column).alias("owner"), "id").join(ids, "owner", "left_semi")
                      for name, table in owned.items()])
    counts = rows.groupBy("owner").agg(*[F.count_if(F.col("kind") == name).alias(name) for name in owned])
    return (owners.join(counts.withColumnRenamed("owner", key), key, "left").fillna(0, list(owned)))


def _join_by(table: DataFrame, key: str, other: DataFrame, how: str) -> DataFrame:
    """``table`` joined to ``other`` by ``key``. Rows without a key find no partner, so their own ids deal them out over all tasks."""
    named = other.withColumnRenamed(key, "named_key")
    return table.join(named, (F.col(key) == F.col("named_key")) & (F.coalesce(key, "id") == F.col("named_key")), how).drop("named_key")


def merge_duplicate_customers(tables: dict[str, DataFrame]) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Merge customers that share a chat id into the one created first, with everything that names them.

    ``tables`` are the customers and all tables with a ``customer_id``, without repeated rows. The kept customer
    keeps its own values.
    """
    customers = tables["shop_customers"]
    # A customer without a creation time comes last; ties go to the smallest id.
    age = F.struct(F.col("created_at").isNull(), F.col("created_at"), F.col("id"))
    groups = (customers.where("viber_id IS NOT NULL").groupBy("viber_id")
              .agg(F.min_by("id", age).alias("kept_id"), F.count("*").alias("n")).where("n > 1").drop("n"))
    merged = (customers.select(F.col("id").alias("removed_id"), "viber_id").join(groups, "viber_id")
              .where("removed_id != kept_id").select("removed_id", "kept_id", "viber_id"))
    moved = {"orders_moved": "shop_orders", "prescriptions_moved": "prescriptions", "messages_moved": "chat_messages",
             "addresses_moved": "customer_addresses", "redemptions_moved": "promotion_usage"}
    report = _count_rows(merged, "removed_id", {k: tables[name] for k, name in moved.items()}, "customer_id")

    renamed = merged.select(F.col("removed_id").alias("customer_id"), "kept_id")
    after = {"shop_customers": customers.join(merged, customers["id"] == merged["removed_id"], "left_anti")}
    for name in moved.values():
        table = tables[name]
        after[name] = _join_by(table, "customer_id", renamed, "left").withColumn(
            "customer_id", F.coalesce("kept_id", "customer_id")).select(*table.columns)
    return report.select("removed_id", "kept_id", "viber_id", *moved), after


def purge_cancelled_orders(tables: dict[str, DataFrame]) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Delete cancelled orders with what belongs to them, unless a stock movement still names the order.

    Deliveries and redemptions go with their order; prescriptions and messages stay without one. The
    customer's counters fall by the deleted orders, never below zero.
    """
    orders, customers = tables["shop_orders"], tables["shop_customers"]
    held = tables["inventory_logs"].select(F.col("order_id").alias("id"), F.lit(True).alias("held")).where("id IS NOT NULL").distinct()
    cancelled = orders.where("status = 'cancelled'").join(held, "id", "left").select(
        F.col("id").alias("order_id"), F.col("held").isNull().alias("deleted"), "customer_id", "final_amount")
    gone = cancelled.where("deleted")
    counted = {"deliveries_deleted": "deliveries", "redemptions_deleted": "promotion_usage",
               "prescriptions_unlinked": "prescriptions", "messages_unlinked": "chat_messages"}
    counts = _count_rows(gone.select("order_id"), "order_id", {k: tables[name] for k, name in counted.items()}, "order_id")
    report = cancelled.select("order_id", "deleted").join(counts, "order_id", "left").fillna(0, list(counted))

    after = {"shop_orders": orders.join(gone, orders["id"] == gone["order_id"], "left_anti")}
    for name in ("deliveries", "promotion_usage"):
        after[name] = _join_by(tables[name], "order_id", gone.select("order_id"), "left_anti").select(*tables[name].columns)
    ids = gone.select("order_id", F.lit(True).alias("is_gone"))
    for name in ("prescriptions", "chat_messages"):
        after[name] = _join_by(tables[name], "order_id", ids, "left").withColumn(
            "order_id", F.when(F.col("is_gone").isNull(), F.col("order_id"))).select(*tables[name].columns)
    less = gone.where("customer_id IS NOT NULL").groupBy(F.col("customer_id").alias("id")).agg(
        F.count("*").alias("n"), F.sum(F.coalesce("final_amount", F.lit(0))).alias("spent"))
    lowered = {"total_orders": "n", "total_spent": "spent"}
    after["shop_customers"] = customers.join(less, "id", "left").select(*[
        F.when(F.col("n").isNull(), F.col(c))
        .otherwise(F.greatest(F.coalesce(c, F.lit(0)) - F.col(lowered[c]), F.lit(0)))
        .cast(customers.schema[c].dataType).alias(c) if c in lowered else F.col(c) for c in customers.columns])
    return report, after
