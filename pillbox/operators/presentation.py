"""Column-level rewrites of stored values for display: phones, message text, money, local times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pillbox.functions.text import (clean_text as clean_expr, format_local_time, format_mmk,
                                    normalize_phone, truncate_text)


def normalize_phones(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Every stored phone (customer phone, order delivery phone) in the +95 form by the shop's rules."""
    c = customers.select(F.lit("shop_customers").alias("table_name"), "id", "phone")
    o = orders.select(F.lit("shop_orders").alias("table_name"), "id", F.col("delivery_phone").alias("phone"))
    return c.unionByName(o).withColumn("normalized", normalize_phone(F.col("phone")))


NORMALIZE_PHONES_SQL = r"""
WITH p AS (
  SELECT DISTINCT 'shop_customers' AS table_name, id, phone FROM shop_customers
  UNION ALL SELECT DISTINCT 'shop_orders', id, delivery_phone FROM shop_orders),
d AS (SELECT *, regexp_replace(phone, '[^0-9]', '', 'g') AS dg FROM p)
SELECT table_name, id, phone,
  CASE WHEN phone IS NULL THEN ''
       WHEN starts_with(dg, '95') THEN '+' || dg
       WHEN starts_with(dg, '09') THEN '+95' || substr(dg, 2)
       WHEN starts_with(dg, '9') AND length(dg) = 10 THEN '+95' || dg
       ELSE phone END AS normalized
FROM d
"""


def clean_text(messages: DataFrame, max_length: int = 100) -> DataFrame:
    """Collapsed-white-space text and a length-limited preview of every chat message."""
    return messages.select("id", clean_expr(F.col("message_text")).alias("clean"),
                           truncate_text(F.col("message_text"), max_length).alias("preview"))


def format_amounts(orders: DataFrame) -> DataFrame:
    """Order total and final amount as local currency text."""
    return orders.select("id", format_mmk(F.col("total_amount")).alias("total_text"),
                         format_mmk(F.col("final_amount")).alias("final_text"))


def format_local_times(orders: DataFrame) -> DataFrame:
    """Order creation time as a long English date and 12-hour time in Yangon."""
    return orders.select("id", "created_at", format_local_time(F.col("created_at")).alias("local_text"))
