"""State that the shop database derives with triggers, recomputed over change logs.

* Customer counters: count and spend of inserted orders, floored at zero after
  every step, and last activity.
* Product stock: the ``new_stock`` of each product's latest ledger row.
* Customer last activity from customer-sent chat messages.
* A change feed between two snapshots of a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pillbox.operators.common import latest


def floored_state(events: DataFrame, key: str, ts: str, tie: str, amount: str) -> DataFrame:
    """Per key: ``s`` = sum of ``amount`` and ``low`` = min(0, lowest prefix sum) in (ts, tie) order.

    The final value of ``x = max(0, x + amount)`` started at 0 is ``s - low``. The
    pair combines associatively -- (s1, low1) then (s2, low2) gives
    (s1 + s2, min(low1, s1 + low2)) -- so each key's events are reduced per calendar
    month first (a window bounded by one month of one key) and the months are then
    combined in order over the much smaller per-month table. A key with a large
    share of the events is spread over many tasks, and later events can be folded
    onto a saved state without revisiting earlier ones.
    """
    month = F.coalesce(F.date_trunc("month", F.col(ts)), F.lit("9999-12-01").cast("timestamp"))  # undated events come last
    e = events.withColumn("_bucket", month)
    w_in = (Window.partitionBy(key, "_bucket").orderBy(F.col(ts).asc_nulls_last(), F.col(tie).asc())
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    per_row = e.withColumn("_run", F.sum(amount).over(w_in))
    buckets = per_row.groupBy(key, "_bucket").agg(F.sum(amount).alias("_s"), F.min("_run").alias("_low"))
    w_b = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    combined = buckets.withColumn("_before", F.coalesce(F.sum("_s").over(w_b), F.lit(0)))
    return combined.groupBy(key).agg(
        F.sum("_s").alias("s"), F.least(F.lit(0), F.min(F.col("_before") + F.col("_low"))).alias("low"))


def floored_running_total(events: DataFrame, key: str, ts: str, tie: str, amount: str) -> DataFrame:
    """Final value of ``x = max(0, x + amount)`` applied in (ts, tie) order per ``key``, starting at 0."""
    return floored_state(events, key, ts, tie, amount).select(
        key, (F.col("s") - F.col("low")).alias("floored_total"))


def order_stats_state(orders: DataFrame, status_updates: DataFrame) -> DataFrame:
    """Saved state of the customer counters: order count, spend pair (s, low) and last activity.

    Every stored order is an insert at its creation time (one order, plus its
    final amount); an accepted status update into 'delivered' only stamps
    activity. Cancellations change nothing.
    """
    inserts = orders.where(F.col("customer_id").isNotNull()).select(
        "customer_id", "created_at", "id", F.coalesce("final_amount", F.lit(0)).cast("decimal(20,2)").alias("amount"))
    spend = floored_state(inserts, "customer_id", "created_at", "id", "amount")
    counts = inserts.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"), F.max("created_at").alias("last_insert"))
    delivered = (status_updates.where(F.col("accepted") & (F.col("new_status") == "delivered")
                                      & F.col("order_customer_id").isNotNull())
                 .groupBy(F.col("order_customer_id").alias("customer_id"))
                 .agg(F.max("received_at").alias("last_delivered")))
    out = counts.join(spend, "customer_id").join(delivered, "customer_id", "full")
    return out.select("customer_id", F.coalesce("n", F.lit(0)).alias("n"),
                      F.coalesce("s", F.lit(0)).cast("decimal(20,2)").alias("s"),
                      F.coalesce("low", F.lit(0)).cast("decimal(20,2)").alias("low"),
                      F.greatest("last_insert", "last_delivered").alias("last_active"))


def combine_order_stats(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Fold the state of a later change log onto the state of an earlier one."""
    a = earlier.select("customer_id", *[F.col(c).alias(f"a_{c}") for c in ("n", "s", "low", "last_active")])
    b = later.select("customer_id", *[F.col(c).alias(f"b_{c}") for c in ("n", "s", "low", "last_active")])
    j = a.join(b, "customer_id", "full")
    zero = F.lit(0).cast("decimal(20,2)")
    sa, sb = F.coalesce("a_s", zero), F.coalesce("b_s", zero)
    return j.select("customer_id", (F.coalesce("a_n", F.lit(0)) + F.coalesce("b_n", F.lit(0))).alias("n"),
                    (sa + sb).cast("decimal(20,2)").alias("s"),
                    F.least(F.coalesce("a_low", zero), sa + F.coalesce("b_low", zero)).cast("decimal(20,2)").alias("low"),
                    F.greatest("a_last_active", "b_last_active").alias("last_active"))


def order_stats_result(state: DataFrame) -> DataFrame:
    """Counters from a saved state."""
    return state.select("customer_id", F.col("n").cast("int").alias("total_orders"),
                        (F.col("s") - F.col("low")).cast("decimal(20,2)").alias("total_spent"),
                        "last_active")


def customer_order_stats(orders: DataFrame, status_updates: DataFrame) -> DataFrame:
    """Order counters per customer as the order triggers would keep them."""
    return order_stats_result(order_stats_state(orders, status_updates))


def update_order_stats(stored: DataFrame, later: DataFrame) -> DataFrame:
    """Stored counters (as ``order_stats_result`` gives them) after a later change log, given as its saved state.

    ``first_orders`` and ``first_spent`` are the counters before it.
    """
    zero = F.lit(0).cast("decimal(20,2)")
    j = (stored.withColumnsRenamed({"total_orders": "first_orders", "total_spent": "first_spent", "last_active": "first_active"})
         .join(later, "customer_id", "full").fillna(0, ["first_orders", "first_spent", "n", "s", "low"]))
    spent = F.col("first_spent") + F.col("s") - F.least(zero, F.col("first_spent") + F.col("low"))
    return j.select("customer_id", "first_orders", "first_spent", (F.col("first_orders") + F.col("n")).cast("int").alias("total_orders"),
                    spent.cast("decimal(20,2)").alias("total_spent"), F.greatest("first_active", "last_active").alias("last_active"))


def write_order_stats(customers: DataFrame, stats: DataFrame) -> DataFrame:
    """The customer snapshot with recomputed counters (customers without events keep theirs)."""
    s = stats.select(F.col("customer_id").alias("id"), F.col("total_orders").alias("_n"),
                     F.col("total_spent").alias("_s"), F.col("last_active").alias("_l"), F.lit(True).alias("_hit"))
    j = customers.join(s, "id", "left")
    cols = []
    for c in customers.columns:
        if c == "total_orders":
            cols.append(F.when(F.col("_hit"), F.col("_n")).otherwise(F.col(c)).alias(c))
        elif c == "total_spent":
            cols.append(F.when(F.col("_hit"), F.col("_s")).otherwise(F.col(c)).alias(c))
        elif c == "last_active":
            cols.append(F.when(F.col("_hit") & F.col("_l").isNotNull(), F.col("_l")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols)


def count_new_orders(customers: DataFrame, created: DataFrame) -> DataFrame:
    """The customer snapshot after accepted new orders: one order more and its amount each, and the time of the last one."""
    new = created.where("accepted").groupBy(F.col("customer_id").alias("id")).agg(
        F.count("*").alias("n"), F.sum("final_amount").alias("amount"), F.max_by("received_at", "seq").alias("seen"))
    counted = {"total_orders": (F.coalesce("total_orders", F.lit(0)) + F.col("n")).cast("int"), "last_active": F.col("seen"),
               "total_spent": F.greatest(F.coalesce("total_spent", F.lit(0)) + F.col("amount"), F.lit(0)).cast("decimal(20,2)")}
    return customers.join(new, "id", "left").select(*[
        F.when(F.col("n").isNull(), F.col(c)).otherwise(counted[c]).alias(c) if c in counted else F.col(c) for c in customers.columns])


def product_stock_from_ledger(products: DataFrame, logs: DataFrame) -> DataFrame:
    """Each product's stock becomes the ``new_stock`` of its latest ledger row (by time, then id)."""
    last = (logs.where(F.col("product_id").isNotNull()).groupBy("product_id")
            .agg(latest(F.col("new_stock"), "created_at", "id").alias("ledger_stock")))
    return (products.select("id", "stock").join(last.withColumnRenamed("product_id", "id"), "id", "left")
            .select("id", F.when(F.col("ledger_stock").isNotNull(), F.col("ledger_stock"))
                    .otherwise(F.col("stock")).cast("int").alias("stock"),
                    F.col("ledger_stock").isNotNull().alias("from_ledger")))


PRODUCT_STOCK_FROM_LEDGER_SQL = """
WITH l AS (SELECT DISTINCT * FROM inventory_logs),
last AS (SELECT product_id, new_stock,
                ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY created_at DESC NULLS LAST, id DESC) AS rn
         FROM l WHERE product_id IS NOT NULL)
SELECT p.id, CAST(CASE WHEN last.product_id IS NULL THEN p.stock ELSE last.new_stock END AS INTEGER) AS stock,
       last.product_id IS NOT NULL AS from_ledger
FROM products p LEFT JOIN last ON last.product_id = p.id AND last.rn = 1
"""


def customer_last_active(customers: DataFrame, messages: DataFrame) -> DataFrame:
    """Each customer's last activity: the time of their last customer-sent message, else as stored."""
    last = (messages.where((F.col("sender_type") == "customer") & F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(latest(F.col("created_at"), "created_at", "id").alias("msg_time"), F.lit(True).alias("has_msg")))
    out = customers.select("id", F.col("last_active").alias("stored")).join(
        last.withColumnRenamed("customer_id", "id"), "id", "left")
    value = F.when(F.col("has_msg").isNotNull(), F.col("msg_time")).otherwise(F.col("stored"))
    return out.select("id", value.alias("last_active"), (~value.eqNullSafe(F.col("stored"))).alias("changed"))


CUSTOMER_LAST_ACTIVE_SQL = """
WITH m AS (SELECT DISTINCT * FROM chat_messages WHERE sender_type = 'customer' AND customer_id IS NOT NULL),
last AS (SELECT customer_id, created_at,
                ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY created_at DESC NULLS LAST, id DESC) AS rn FROM m),
c AS (SELECT DISTINCT id, last_active FROM shop_customers)
SELECT c.id, CASE WHEN last.customer_id IS NULL THEN c.last_active ELSE last.created_at END AS last_active,
       (CASE WHEN last.customer_id IS NULL THEN c.last_active ELSE last.created_at END) IS DISTINCT FROM c.last_active
         AS changed
FROM c LEFT JOIN last ON last.customer_id = c.id AND last.rn = 1
"""


def table_changes(before: DataFrame, after: DataFrame, table: str, key: str = "id") -> DataFrame:
    """Insert, update and delete rows between two snapshots, with old and new row images as JSON.

    One full outer join on the key; a row counts as updated when any column
    differs (nulls compare equal).
    """
    cols = [c for c in before.columns]
    b = before.select(F.col(key).alias("_k"), F.struct(*cols).alias("old"))
    a = after.select(F.col(key).alias("_k"), F.struct(*cols).alias("new"))
    j = b.join(a, "_k", "full")
    op = (F.when(F.col("old").isNull(), F.lit("insert")).when(F.col("new").isNull(), F.lit("delete"))
          .when(~F.col("old").eqNullSafe(F.col("new")), F.lit("update")))
    return j.select(F.lit(table).alias("table_name"), op.alias("op"), F.col("_k").alias("id"),
                    F.to_json("old").alias("before"), F.to_json("new").alias("after")).where(F.col("op").isNotNull())
