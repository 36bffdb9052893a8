"""Register the reporting views and table functions so SQL clients can call them by name.

The snapshots become temporary views under their table names, the five reports
become temporary views, and SQL table functions are defined over them:
``get_low_stock_products(threshold)``, ``get_customer_order_history(customer_uuid, limit_count)`` for one
customer and ``get_order_histories(limit_count)`` for all, to be joined with any table of customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pillbox.operators import reports
from pillbox.sources.tables import SNAPSHOT_TABLES, Tables

REPORT_VIEWS = ["daily_sales_summary", "customer_summary", "order_summary", "recent_customer_activity",
                "product_inventory_status"]

LOW_STOCK_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION get_low_stock_products(threshold INT DEFAULT NULL)
RETURNS TABLE (product_id STRING, product_name STRING, current_stock INT, min_stock_level INT, category STRING)
RETURN SELECT id, name, stock, min_stock_level, category FROM products
       WHERE status = 'active' AND stock <= coalesce(threshold, min_stock_level)
"""

ORDER_HISTORY_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION get_customer_order_history(customer_uuid STRING, limit_count INT DEFAULT 10)
RETURNS TABLE (order_id STRING, order_number STRING, total_amount DECIMAL(10,2), status STRING,
               created_at TIMESTAMP, items_count INT)
RETURN SELECT id, order_number, final_amount, status, created_at, items_count FROM (
         SELECT id, order_number, final_amount, status, created_at, CAST(size(items) AS INT) AS items_count,
                row_number() OVER (ORDER BY created_at DESC, id DESC) AS rn
         FROM shop_orders WHERE customer_id = customer_uuid)
       WHERE rn <= limit_count
"""

# One row number per customer, cut at the limit before anything is sent, so no customer is too busy for it.
ORDER_HISTORIES_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION get_order_histories(limit_count INT DEFAULT 10)
RETURNS TABLE (customer_id STRING, rank INT, order_id STRING, order_number STRING, total_amount DECIMAL(10,2), status STRING,
               created_at TIMESTAMP, items_count INT)
RETURN SELECT customer_id, rn, id, order_number, final_amount, status, created_at, CAST(size(items) AS INT) FROM (
         SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY created_at DESC, id DESC) AS rn
         FROM shop_orders WHERE customer_id IS NOT NULL)
       WHERE rn <= limit_count
"""


def refresh_report_tables(spark: SparkSession, t: Tables) -> DataFrame:
    """Register snapshots, reports and table functions; returns each report with its row count.

    ``get_customer_order_history`` takes one customer id; it is registered here and
    called by clients per customer.
    """
    for name in SNAPSHOT_TABLES:
        getattr(t, name).createOrReplaceTempView(name)
    views = {
        "daily_sales_summary": reports.daily_sales_summary(t.shop_orders),
        "customer_summary": reports.customer_summary(t.shop_customers, t.shop_orders, t.prescriptions,
                                                     t.chat_messages),
        "order_summary": reports.order_summary(t.shop_orders, t.shop_customers, t.prescriptions, t.deliveries),
        "recent_customer_activity": reports.recent_customer_activity(t.shop_customers, t.chat_messages,
                                                                     t.shop_orders),
        "product_inventory_status": reports.product_inventory_status(t.products, t.categories, t.inventory_logs),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    spark.sql(LOW_STOCK_FUNCTION)
    spark.sql(ORDER_HISTORY_FUNCTION)
    spark.sql(ORDER_HISTORIES_FUNCTION)
    counts = [spark.sql(f"SELECT '{n}' AS name, 'view' AS kind, COUNT(*) AS row_count FROM {n}")
              for n in REPORT_VIEWS]
    counts.append(spark.sql("SELECT 'get_low_stock_products' AS name, 'function' AS kind, COUNT(*) AS row_count "
                            "FROM get_low_stock_products()"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.withColumn("row_count", F.col("row_count").cast("bigint"))
