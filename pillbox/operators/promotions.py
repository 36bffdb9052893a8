"""Audit of promotion redemptions against the terms of their promotion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pillbox.operators.scan import Scan, keyed_scan

#: Redemptions of one promotion are counted in slices of this many seconds.
SLICE_SECONDS = 7 * 86_400


def audit_promotion_usage(usage: DataFrame, promotions: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per redemption with the terms that it breaks, ``[]`` if none.

    Limits count all earlier redemptions, by time and id, those that broke a term included. They are counted
    by time slice and carried forward, so a promotion may hold any share of all redemptions.
    """
    terms = promotions.select(F.col("id").alias("promotion_id"), F.lit(True).alias("known"), "start_date", "end_date",
                              "minimum_order_amount", "maximum_discount_amount", "usage_limit", "per_customer_limit")
    amounts = orders.select(F.col("id").alias("order_id"), "total_amount")
    order = ["used_at", "id"]
    time_slice = F.floor(F.coalesce(F.unix_seconds("used_at"), F.lit(-1 << 40)) / SLICE_SECONDS)
    used = usage.withColumn("buyer", F.struct("promotion_id", "customer_id"))
    for key, name in (("promotion_id", "n_before"), ("buyer", "n_before_by_customer")):
        used = keyed_scan(used, key, "used_at", [Scan(name, F.lit(1), "sum", inclusive=False)], order=order, bucket=time_slice)
    used = used.join(terms, "promotion_id", "left").join(amounts, "order_id", "left")

    broken = F.array_compact(F.array(
        F.when((F.col("used_at") < F.col("start_date")) | (F.col("used_at") > F.col("end_date")), "outside_period"),
        F.when(F.col("total_amount") < F.col("minimum_order_amount"), "below_minimum"),
        F.when(F.col("discount_amount") > F.col("maximum_discount_amount"), "discount_too_high"),
        F.when(F.col("n_before") >= F.col("usage_limit"), "usage_limit"),
        F.when(F.col("customer_id").isNotNull() & (F.col("n_before_by_customer") >= F.col("per_customer_limit")),
               "customer_limit")))
    return used.select(F.col("id").alias("usage_id"), "promotion_id",
                       F.when(F.col("known"), broken).otherwise(F.array(F.lit("unknown_promotion"))).alias("violations"))


AUDIT_PROMOTION_USAGE_SQL = """
WITH u AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY promotion_id ORDER BY used_at, id) - 1 AS n_before,
         ROW_NUMBER() OVER (PARTITION BY promotion_id, customer_id ORDER BY used_at, id) - 1 AS n_before_by_customer
  FROM promotion_usage),
o AS (SELECT DISTINCT id, total_amount FROM shop_orders)
SELECT u.id AS usage_id, u.promotion_id,
       CASE WHEN p.id IS NULL THEN ['unknown_promotion'] ELSE list_filter([
         CASE WHEN u.used_at < p.start_date OR u.used_at > p.end_date THEN 'outside_period' END,
         CASE WHEN o.total_amount < p.minimum_order_amount THEN 'below_minimum' END,
         CASE WHEN u.discount_amount > p.maximum_discount_amount THEN 'discount_too_high' END,
         CASE WHEN u.n_before >= p.usage_limit THEN 'usage_limit' END,
         CASE WHEN u.customer_id IS NOT NULL AND u.n_before_by_customer >= p.per_customer_limit THEN 'customer_limit' END
       ], lambda x: x IS NOT NULL) END AS violations
FROM u LEFT JOIN promotions p ON p.id = u.promotion_id LEFT JOIN o ON o.id = u.order_id
"""
