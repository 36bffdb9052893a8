"""Reporting views and table functions over the shop snapshots.

Each view aggregates its child tables by key first (partial aggregation happens
map-side, so a customer or product that owns a large share of the rows never
concentrates in one task) and only then joins the small per-key results back to
the parent table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pillbox.operators.common import latest

AS_OF = dt.datetime(2026, 7, 1, 0, 0, 0)


def _ts(value: dt.datetime) -> F.Column:
    return F.lit(value).cast("timestamp")


def daily_sales_summary(orders: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per calendar day of order creation (in ``tz``): counts, revenue and mean of final amounts."""
    day = F.to_date(F.from_utc_timestamp("created_at", tz)) if tz != "UTC" else F.to_date("created_at")
    return (orders.groupBy(day.alias("sale_date"))
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 F.sum("final_amount").cast("decimal(20,2)").alias("total_revenue"),
                 F.avg("final_amount").cast("decimal(14,6)").alias("avg_order_value"),
                 F.count_if(F.col("status") == "delivered").alias("delivered_orders"),
                 F.count_if(F.col("status") == "cancelled").alias("cancelled_orders"),
                 F.count("prescription_image").alias("prescription_orders")))


DAILY_SALES_SUMMARY_SQL = """
SELECT CAST(created_at AS DATE) AS sale_date,
       COUNT(*) AS total_orders,
       CAST(SUM(final_amount) AS DECIMAL(20,2)) AS total_revenue,
       CAST(ROUND(AVG(final_amount), 6) AS DECIMAL(14,6)) AS avg_order_value,
       COUNT(*) FILTER (WHERE status = 'delivered') AS delivered_orders,
       COUNT(*) FILTER (WHERE status = 'cancelled') AS cancelled_orders,
       COUNT(prescription_image) AS prescription_orders
FROM (SELECT DISTINCT * FROM shop_orders)
GROUP BY 1
"""


def customer_summary(customers: DataFrame, orders: DataFrame, prescriptions: DataFrame,
                     messages: DataFrame) -> DataFrame:
    """Per customer: orders and revenue, prescriptions, customer-sent messages, last message, last order status."""
    o = (orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
         .agg(F.count(F.lit(1)).alias("order_count"),
              F.sum("final_amount").alias("revenue"),
              latest(F.col("status"), "created_at", "id").alias("last_order_status")))
    p = (prescriptions.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
         .agg(F.count(F.lit(1)).alias("prescription_count")))
    m = (messages.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
         .agg(F.count_if(F.col("sender_type") == "customer").alias("message_count"),
              F.max("created_at").alias("last_message_date")))
    c = customers.select("id", "viber_id", "name")
    return (c.join(o.withColumnRenamed("customer_id", "id"), "id", "left")
            .join(p.withColumnRenamed("customer_id", "id"), "id", "left")
            .join(m.withColumnRenamed("customer_id", "id"), "id", "left")
            .select("id", "viber_id", "name",
                    F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
                    F.coalesce("revenue", F.lit(0)).cast("decimal(20,2)").alias("total_revenue"),
                    F.coalesce("prescription_count", F.lit(0)).cast("bigint").alias("prescription_count"),
                    F.coalesce("message_count", F.lit(0)).cast("bigint").alias("message_count"),
                    "last_message_date", "last_order_status"))


CUSTOMER_SUMMARY_SQL = """
WITH c AS (SELECT DISTINCT id, viber_id, name FROM shop_customers),
     o AS (SELECT DISTINCT * FROM shop_orders),
     m AS (SELECT DISTINCT * FROM chat_messages)
SELECT c.id, c.viber_id, c.name,
  (SELECT COUNT(*) FROM o WHERE o.customer_id = c.id) AS order_count,
  CAST(COALESCE((SELECT SUM(final_amount) FROM o WHERE o.customer_id = c.id), 0) AS DECIMAL(20,2)) AS total_revenue,
  (SELECT COUNT(*) FROM prescriptions p WHERE p.customer_id = c.id) AS prescription_count,
  (SELECT COUNT(*) FROM m WHERE m.customer_id = c.id AND m.sender_type = 'customer') AS message_count,
  (SELECT MAX(created_at) FROM m WHERE m.customer_id = c.id) AS last_message_date,
  (SELECT status FROM o WHERE o.customer_id = c.id
    ORDER BY created_at DESC NULLS LAST, id DESC LIMIT 1) AS last_order_status
FROM c
"""


def order_summary(orders: DataFrame, customers: DataFrame, prescriptions: DataFrame,
                  deliveries: DataFrame) -> DataFrame:
    """Orders with customer contact, prescription count and one row per delivery."""
    pc = (prescriptions.where(F.col("order_id").isNotNull()).groupBy("order_id")
          .agg(F.count(F.lit(1)).alias("prescription_count")))
    cust = customers.select(F.col("id").alias("customer_id"), F.col("name").alias("customer_name"),
                            F.col("phone").alias("customer_phone"),
                            F.col("viber_id").alias("customer_viber_id"))
    dl = deliveries.where(F.col("order_id").isNotNull()).select(
        "order_id", F.col("id").alias("delivery_id"), F.col("status").alias("delivery_status"),
        "driver_name", F.col("estimated_delivery").alias("delivery_estimate"))
    o = orders.select(F.col("id").alias("order_id"), "order_number", "status", "final_amount",
                      "customer_id")
    return (o.join(cust, "customer_id", "left")
            .join(pc, "order_id", "left")
            .join(dl, "order_id", "left")
            .select("order_id", "order_number", "status", "final_amount", "delivery_id",
                    "customer_name", "customer_phone", "customer_viber_id",
                    F.coalesce("prescription_count", F.lit(0)).cast("bigint").alias("prescription_count"),
                    "delivery_status", "driver_name", "delivery_estimate"))


ORDER_SUMMARY_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders),
     c AS (SELECT DISTINCT * FROM shop_customers)
SELECT o.id AS order_id, o.order_number, o.status, o.final_amount, d.id AS delivery_id,
       c.name AS customer_name, c.phone AS customer_phone, c.viber_id AS customer_viber_id,
       (SELECT COUNT(*) FROM prescriptions p WHERE p.order_id = o.id) AS prescription_count,
       d.status AS delivery_status, d.driver_name, d.estimated_delivery AS delivery_estimate
FROM o LEFT JOIN c ON c.id = o.customer_id
       LEFT JOIN deliveries d ON d.order_id = o.id
"""


def recent_customer_activity(customers: DataFrame, messages: DataFrame, orders: DataFrame) -> DataFrame:
    """Per customer: last activity, latest message from any sender and latest order; most recently active first."""
    m = (messages.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
         .agg(latest(F.struct(F.col("message_text").alias("last_message"),
                              F.col("created_at").alias("last_message_time"),
                              F.col("sender_type").alias("last_sender")),
                     "created_at", "id").alias("lm")))
    o = (orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
         .agg(latest(F.struct(F.col("status").alias("last_order_status"),
                              F.col("created_at").alias("last_order_date")),
                     "created_at", "id").alias("lo")))
    return (customers.select("id", "name", "viber_id", "last_active")
            .join(m.withColumnRenamed("customer_id", "id"), "id", "left")
            .join(o.withColumnRenamed("customer_id", "id"), "id", "left")
            .select("id", "name", "viber_id", "last_active", "lm.last_message",
                    "lm.last_message_time", "lm.last_sender", "lo.last_order_status",
                    "lo.last_order_date")
            .orderBy(F.desc_nulls_first("last_active"), "id"))


RECENT_CUSTOMER_ACTIVITY_SQL = """
WITH c AS (SELECT DISTINCT id, name, viber_id, last_active FROM shop_customers),
     m AS (SELECT DISTINCT * FROM chat_messages),
     o AS (SELECT DISTINCT * FROM shop_orders),
     lm AS (SELECT customer_id, message_text, created_at, sender_type,
                   ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY created_at DESC NULLS LAST, id DESC) AS rn
            FROM m WHERE customer_id IS NOT NULL),
     lo AS (SELECT customer_id, status, created_at,
                   ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY created_at DESC NULLS LAST, id DESC) AS rn
            FROM o WHERE customer_id IS NOT NULL)
SELECT c.id, c.name, c.viber_id, c.last_active,
       lm.message_text AS last_message, lm.created_at AS last_message_time, lm.sender_type AS last_sender,
       lo.status AS last_order_status, lo.created_at AS last_order_date
FROM c LEFT JOIN lm ON lm.customer_id = c.id AND lm.rn = 1
       LEFT JOIN lo ON lo.customer_id = c.id AND lo.rn = 1
"""


def product_inventory_status(products: DataFrame, categories: DataFrame, logs: DataFrame,
                             as_of: dt.datetime = AS_OF) -> DataFrame:
    """Per product and matching category: stock status, signed 30-day sales, last stock movement."""
    since = _ts(as_of) - F.expr("INTERVAL 30 DAYS")
    agg = (logs.where(F.col("product_id").isNotNull()).groupBy("product_id")
           .agg(F.sum(F.when((F.col("type") == "sale") & (F.col("created_at") >= since),
                             F.col("quantity_change"))).cast("bigint").alias("sales_last_30_days"),
                F.max("created_at").alias("last_inventory_update")))
    cat = categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name"))
    status = (F.when(F.col("stock") <= 0, "out_of_stock")
              .when(F.col("stock") <= F.col("min_stock_level"), "low_stock")
              .otherwise("in_stock"))
    return (products.select("id", "name", "category", "stock", "min_stock_level")
            .join(cat, F.col("category") == F.col("category_name"), "left")
            .join(agg.withColumnRenamed("product_id", "id"), "id", "left")
            .select("id", "name", "category", "category_id", "category_name", "stock",
                    "min_stock_level", status.alias("inventory_status"), "sales_last_30_days",
                    "last_inventory_update"))


PRODUCT_INVENTORY_STATUS_SQL = """
WITH l AS (SELECT DISTINCT * FROM inventory_logs)
SELECT p.id, p.name, p.category, c.id AS category_id, c.name AS category_name, p.stock, p.min_stock_level,
  CASE WHEN p.stock <= 0 THEN 'out_of_stock' WHEN p.stock <= p.min_stock_level THEN 'low_stock'
       ELSE 'in_stock' END AS inventory_status,
  (SELECT CAST(SUM(quantity_change) AS BIGINT) FROM l WHERE l.product_id = p.id AND l.type = 'sale'
     AND l.created_at >= TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 30 DAY) AS sales_last_30_days,
  (SELECT MAX(created_at) FROM l WHERE l.product_id = p.id) AS last_inventory_update
FROM products p LEFT JOIN categories c ON c.name = p.category
"""


def low_stock_products(products: DataFrame, threshold: int | None = None) -> DataFrame:
    """Active products at or below ``threshold`` (or their own minimum), lowest stock first."""
    limit = F.col("min_stock_level") if threshold is None else F.lit(threshold)
    return (products.where((F.col("status") == "active") & (F.col("stock") <= limit))
            .select(F.col("id").alias("product_id"), F.col("name").alias("product_name"),
                    F.col("stock").alias("current_stock"), "min_stock_level", "category")
            .orderBy("current_stock", "product_id"))


LOW_STOCK_PRODUCTS_SQL = """
SELECT id AS product_id, name AS product_name, stock AS current_stock, min_stock_level, category
FROM products WHERE status = 'active' AND stock <= min_stock_level
"""


def customer_order_history(orders: DataFrame, limit_count: int = 10) -> DataFrame:
    """Each customer's newest ``limit_count`` orders (final amount shown as ``total_amount``).

    ``row_number() <= n`` is planned as a window group limit, which also trims each
    partition before the shuffle, so a customer with very many orders ships at most
    ``n`` rows per map task.
    """
    w = Window.partitionBy("customer_id").orderBy(F.col("created_at").desc(), F.col("id").desc())
    return (orders.where(F.col("customer_id").isNotNull())
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= limit_count)
            .select("customer_id", F.col("rank").cast("int"), F.col("id").alias("order_id"),
                    "order_number", F.col("final_amount").alias("total_amount"), "status",
                    "created_at", F.size("items").cast("int").alias("items_count")))


CUSTOMER_ORDER_HISTORY_SQL = """
SELECT * FROM (
  SELECT customer_id,
         CAST(ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY created_at DESC NULLS LAST, id DESC) AS INTEGER) AS rank,
         id AS order_id, order_number, final_amount AS total_amount, status, created_at,
         CAST(len(items) AS INTEGER) AS items_count
  FROM (SELECT DISTINCT * FROM shop_orders) WHERE customer_id IS NOT NULL)
WHERE rank <= 10
"""


def product_categories(products: DataFrame) -> DataFrame:
    """Distinct non-empty categories of active products."""
    return (products.where((F.col("status") == "active") & F.col("category").isNotNull()
                           & (F.col("category") != ""))
            .select("category").distinct())


PRODUCT_CATEGORIES_SQL = """
SELECT DISTINCT category FROM products
WHERE status = 'active' AND category IS NOT NULL AND category <> ''
"""


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Exact stored row count and distinct id count per table (a health probe)."""
    frames = []
    for name, df in tables.items():
        per_id = df.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
        frames.append(per_id.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"),
                                 F.count("id").cast("bigint").alias("distinct_ids"))
                      .select(F.lit(name).alias("table_name"), "row_count", "distinct_ids"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


TABLE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS row_count, COUNT(DISTINCT id) AS distinct_ids FROM {t}"
    for t in ["shop_customers", "products", "categories", "shop_orders", "prescriptions",
              "deliveries", "chat_messages", "inventory_logs"])


# ---------------------------------------------------------------- dashboard

PERIOD_DAYS = {"24h": 1, "7d": 7, "30d": 30}
DEFAULT_PERIODS = ("24h", "7d", "30d")


def period_days(period: str) -> int:
    """Length of a dashboard period in days; any unknown period means seven days."""
    return PERIOD_DAYS.get(period, 7)


def _periodised(orders: DataFrame, as_of: dt.datetime, periods) -> DataFrame:
    """Each order once per requested period whose window it falls in (at most one copy per period)."""
    periods = list(dict.fromkeys(periods))
    widest = max(period_days(p) for p in periods)
    lo = _ts(as_of - dt.timedelta(days=widest))
    tagged = F.array_compact(F.array(*[
        F.when(F.col("created_at") >= _ts(as_of - dt.timedelta(days=period_days(p))), F.lit(p))
        for p in periods]))
    return orders.where(F.col("created_at") >= lo).withColumn("period", F.explode(tagged))


def _periods_frame(orders: DataFrame, periods) -> DataFrame:
    spark = orders.sparkSession
    return spark.createDataFrame([(p,) for p in dict.fromkeys(periods)], "period string")


def dashboard_totals(orders: DataFrame, as_of: dt.datetime = AS_OF, periods=DEFAULT_PERIODS) -> DataFrame:
    """Order count, revenue and mean amount since the start of each period, also as currency text."""
    from pillbox.functions.text import format_mmk
    agg = (_periodised(orders, as_of, periods).groupBy("period")
           .agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("rev")))
    out = (_periods_frame(orders, periods).join(F.broadcast(agg), "period", "left")
           .select("period",
                   F.coalesce("n", F.lit(0)).cast("bigint").alias("total_orders"),
                   F.coalesce("rev", F.lit(0)).cast("decimal(20,2)").alias("total_revenue")))
    avg = F.when(F.col("total_orders") > 0,
                 F.round(F.col("total_revenue") / F.col("total_orders"), 2)).otherwise(F.lit(0))
    return (out.withColumn("avg_order_value", avg.cast("decimal(20,2)"))
            .withColumn("revenue_text", format_mmk(F.col("total_revenue")))
            .withColumn("avg_text", format_mmk(F.col("avg_order_value"))))


def dashboard_by_status(orders: DataFrame, as_of: dt.datetime = AS_OF, periods=DEFAULT_PERIODS) -> DataFrame:
    """Orders per exact status value in each dashboard period."""
    return (_periodised(orders, as_of, periods).groupBy("period", "status")
            .agg(F.count(F.lit(1)).alias("orders")))


def dashboard_by_day(orders: DataFrame, as_of: dt.datetime = AS_OF, periods=DEFAULT_PERIODS) -> DataFrame:
    """Orders and revenue per UTC day within each dashboard period."""
    return (_periodised(orders, as_of, periods)
            .groupBy("period", F.to_date("created_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("total_amount").cast("decimal(20,2)").alias("revenue")))


def order_dashboard(orders: DataFrame, as_of: dt.datetime = AS_OF, periods=DEFAULT_PERIODS) -> DataFrame:
    """The whole dashboard in one row per period: totals, status counts and the daily series."""
    totals = dashboard_totals(orders, as_of, periods).select(
        "period", "total_orders", "total_revenue", "avg_order_value")
    by_status = (dashboard_by_status(orders, as_of, periods).where(F.col("status").isNotNull())
                 .groupBy("period")
                 .agg(F.map_from_entries(F.collect_list(F.struct("status", "orders")))
                      .alias("status_breakdown")))
    by_day = (dashboard_by_day(orders, as_of, periods).groupBy("period")
              .agg(F.sort_array(F.collect_list(F.struct("day", "orders", "revenue"))).alias("daily")))
    empty_map = F.create_map().cast("map<string,bigint>")
    empty_days = F.array().cast("array<struct<day:date,orders:bigint,revenue:decimal(20,2)>>")
    return (totals.join(by_status, "period", "left").join(by_day, "period", "left")
            .select("period", "total_orders", "total_revenue", "avg_order_value",
                    F.coalesce("status_breakdown", empty_map).alias("status_breakdown"),
                    F.coalesce("daily", empty_days).alias("daily")))


def orders_last_24h(orders: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Orders and revenue of the trailing 24 hours, no upper bound."""
    since = _ts(as_of - dt.timedelta(hours=24))
    return (orders.where(F.col("created_at") >= since)
            .agg(F.count(F.lit(1)).cast("bigint").alias("orders_today"),
                 F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(20,2)").alias("revenue_today")))


def _period_union_sql(body: str) -> str:
    parts = []
    for p, d in PERIOD_DAYS.items():
        parts.append(body.replace("{P}", p).replace("{D}", str(d)))
    return " UNION ALL ".join(parts)


DASHBOARD_TOTALS_SQL = "SELECT *, " + ", ".join(
    f"rtrim(rtrim(format('{{:,.3f}}', {c}), '0'), '.') || ' MMK' AS {n}"
    for c, n in [("total_revenue", "revenue_text"), ("avg_order_value", "avg_text")]) + " FROM (" + _period_union_sql("""
SELECT '{P}' AS period, COUNT(*) AS total_orders,
       CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(20,2)) AS total_revenue,
       CAST(CASE WHEN COUNT(*) = 0 THEN 0 ELSE ROUND(SUM(total_amount) / COUNT(*), 2) END AS DECIMAL(20,2)) AS avg_order_value
FROM (SELECT DISTINCT * FROM shop_orders)
WHERE created_at >= TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL {D} DAY""") + ")"

DASHBOARD_BY_STATUS_SQL = _period_union_sql("""
SELECT '{P}' AS period, status, COUNT(*) AS orders FROM (SELECT DISTINCT * FROM shop_orders)
WHERE created_at >= TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL {D} DAY GROUP BY status""")

DASHBOARD_BY_DAY_SQL = _period_union_sql("""
SELECT '{P}' AS period, CAST(created_at AS DATE) AS day, COUNT(*) AS orders,
       CAST(SUM(total_amount) AS DECIMAL(20,2)) AS revenue
FROM (SELECT DISTINCT * FROM shop_orders)
WHERE created_at >= TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL {D} DAY GROUP BY 2""")

ORDERS_LAST_24H_SQL = """
SELECT COUNT(*) AS orders_today, CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(20,2)) AS revenue_today
FROM (SELECT DISTINCT * FROM shop_orders)
WHERE created_at >= TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 24 HOUR
"""


def monthly_product_sales(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, units and revenue of every product per UTC month, over the lines of all orders.

    An order's first line of a product is marked inside the row, so different orders are counted by a
    plain sum and lines are combined before the shuffle.
    """
    def mark(line, place):
        again = F.exists(F.slice("items", 1, place), lambda x: x.isNotNull() & x["product_id"].eqNullSafe(line["product_id"]))
        return F.when(line.isNotNull(), F.struct(line["product_id"].alias("product_id"), (~again).cast("int").alias("first"),
                                                 line["quantity"].alias("quantity"), line["price"].alias("price")))

    lines = (orders.select(F.trunc("created_at", "month").alias("month"), F.explode(F.transform("items", mark)).alias("line"))
             .where("line IS NOT NULL").select("month", "line.*"))
    sales = lines.groupBy("product_id", "month").agg(
        F.sum("first").alias("orders"), F.sum(F.coalesce("quantity", F.lit(0))).cast("bigint").alias("units"),
        F.coalesce(F.sum(F.col("price") * F.col("quantity")), F.lit(0)).cast("decimal(30,2)").alias("revenue"))
    names = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    return sales.join(names, "product_id", "left").select("product_id", "month", "product_name", "orders", "units", "revenue")


MONTHLY_PRODUCT_SALES_SQL = """
WITH o AS (SELECT DISTINCT id, created_at, items FROM shop_orders),
l AS (SELECT id, CAST(DATE_TRUNC('month', created_at) AS DATE) AS month, UNNEST(items) AS line FROM o)
SELECT line.product_id AS product_id, month, ANY_VALUE(p.name) AS product_name, COUNT(DISTINCT l.id) AS orders,
       CAST(SUM(COALESCE(line.quantity, 0)) AS BIGINT) AS units,
       CAST(COALESCE(SUM(line.price * line.quantity), 0) AS DECIMAL(30,2)) AS revenue
FROM l LEFT JOIN products p ON p.id = line.product_id WHERE line IS NOT NULL GROUP BY 1, 2
"""
