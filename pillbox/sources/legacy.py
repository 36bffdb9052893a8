"""Import from the older four-table layout (integer keys, JSON text items,
free-text statuses) into the current tables.

Rules: integer keys become text ids; column defaults of the current tables are
filled in; an order without a number gets one from the global sequence; a
prescription takes its customer from its order; verification columns become
review columns; legacy statuses are mapped as below.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pillbox.operators.orders import assign_order_numbers
from pillbox.sources.tables import ITEM_TYPE

# Legacy prescription statuses and their current names.
PRESCRIPTION_STATUS_MAP = {
    "pending_review": "pending",
    "verified": "approved",
    "verified_approved": "approved",
    "verified_rejected": "rejected",
}

LEGACY_SCHEMAS = {
    "products": ("id bigint, name string, category string, price decimal(10,2), stock int, image_url string, "
                 "description string, status string, created_at timestamp, updated_at timestamp"),
    "customers": ("id bigint, viber_id string, name string, phone string, address string, first_seen timestamp, "
                  "last_active timestamp, created_at timestamp"),
    "orders": ("id bigint, customer_id bigint, items string, total_amount decimal(10,2), delivery_address string, "
               "status string, prescription_image string, notes string, created_at timestamp, updated_at timestamp"),
    "prescriptions": ("id bigint, order_id bigint, image_url string, status string, notes string, "
                      "verified_by string, verification_notes string, created_at timestamp, verified_at timestamp"),
}


def _map(col: str, mapping: dict[str, str]) -> F.Column:
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.element_at(lookup, F.col(col)), F.col(col))


def import_legacy(products: DataFrame, customers: DataFrame, orders: DataFrame,
                  prescriptions: DataFrame) -> dict[str, DataFrame]:
    """The four legacy tables as rows of ``products``, ``shop_customers``, ``shop_orders`` and ``prescriptions``."""
    zero = F.lit(0).cast("decimal(10,2)")
    p = products.select(
        F.col("id").cast("string").alias("id"), "name", "category", "price",
        F.coalesce("stock", F.lit(0)).alias("stock"), F.lit(5).alias("min_stock_level"), "image_url", "description",
        F.coalesce("status", F.lit("active")).alias("status"), F.lit(False).alias("requires_prescription"),
        "created_at", "updated_at")
    c = customers.select(
        F.col("id").cast("string").alias("id"), "viber_id", "name", "phone", "address", "first_seen", "last_active",
        F.lit(0).alias("total_orders"), zero.alias("total_spent"), F.lit("myanmar").alias("preferred_language"),
        F.lit("active").alias("status"), "created_at", F.col("created_at").alias("updated_at"))
    items = F.transform(F.from_json("items", "array<map<string,string>>"), lambda it: F.struct(
        it["product_id"].alias("product_id"), it["name"].alias("name"),
        F.trim(it["quantity"]).try_cast("decimal(38,10)").try_cast("int").alias("quantity"),
        F.trim(it["price"]).try_cast("decimal(10,2)").alias("price")))
    o = orders.select(
        F.col("id").cast("string").alias("id"), F.lit(None).cast("string").alias("order_number"),
        F.col("customer_id").cast("string").alias("customer_id"),
        F.coalesce(items, F.array().cast(f"array<{ITEM_TYPE}>")).alias("items"),
        "total_amount", zero.alias("discount_amount"), zero.alias("delivery_fee"),
        F.col("total_amount").alias("final_amount"), "delivery_address", "prescription_image",
        F.lit("cash_on_delivery").alias("payment_method"), F.lit("pending").alias("payment_status"),
        F.coalesce("status", F.lit("pending")).alias("status"), F.lit("normal").alias("priority"),
        F.lit("viber").alias("source"), "notes", "created_at", "updated_at")
    numbers = assign_order_numbers(o).select(F.col("order_id").alias("id"), F.col("order_number").alias("assigned"))
    o = (o.join(numbers, "id", "left")
         .withColumn("order_number", F.coalesce("order_number", "assigned")).drop("assigned"))
    owner = orders.select(F.col("id").alias("order_id"), F.col("customer_id").cast("string").alias("customer_id"))
    rx = prescriptions.join(owner, "order_id", "left").select(
        F.col("id").cast("string").alias("id"), "customer_id", F.col("order_id").cast("string").alias("order_id"),
        "image_url", _map("status", PRESCRIPTION_STATUS_MAP).alias("status"),
        F.concat_ws("\n", "notes", "verification_notes").alias("notes"),
        F.col("verified_by").alias("reviewed_by"), F.col("verified_at").alias("reviewed_at"),
        F.lit("checking").alias("availability_status"), "created_at",
        F.coalesce("verified_at", "created_at").alias("updated_at"))
    return {"products": p, "shop_customers": c, "shop_orders": o, "prescriptions": rx}
