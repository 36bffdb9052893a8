"""Declared schemas of the shop's stored tables and the snapshot reader.

Each table is read with its declared schema, so a file whose columns cannot be
read as declared fails the job instead of silently changing types. Snapshots may
hold exact repeated rows; :func:`snapshot` keeps one copy of each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ITEM_TYPE = "struct<product_id:string,name:string,quantity:int,price:decimal(10,2)>"

# Declared column types of every stored table, in stored column order.
SCHEMAS: dict[str, str] = {
    "categories": (
        "id string, name string, name_myanmar string, description string, parent_id string, "
        "sort_order int, status string, created_at timestamp, updated_at timestamp"),
    "shop_customers": (
        "id string, viber_id string, name string, phone string, address string, "
        "first_seen timestamp, last_active timestamp, total_orders int, total_spent decimal(10,2), "
        "preferred_language string, status string, notes string, created_at timestamp, "
        "updated_at timestamp"),
    "products": (
        "id string, name string, name_myanmar string, category string, subcategory string, "
        "price decimal(10,2), discount_price decimal(10,2), stock int, min_stock_level int, "
        "image_url string, description string, requires_prescription boolean, "
        "manufacturer string, batch_number string, expiry_date date, barcode string, sku string, "
        "weight decimal(8,3), status string, featured boolean, tags array<string>, "
        "created_at timestamp, updated_at timestamp"),
    "shop_orders": (
        f"id string, order_number string, customer_id string, items array<{ITEM_TYPE}>, "
        "total_amount decimal(10,2), discount_amount decimal(10,2), delivery_fee decimal(10,2), "
        "final_amount decimal(10,2), delivery_address string, delivery_phone string, "
        "prescription_image string, payment_method string, payment_status string, status string, "
        "priority string, source string, notes string, created_at timestamp, "
        "updated_at timestamp, delivered_at timestamp"),
    "prescriptions": (
        "id string, customer_id string, order_id string, image_url string, patient_name string, "
        "patient_age int, doctor_name string, hospital_name string, prescription_date date, "
        "notes string, status string, reviewed_by string, reviewed_at timestamp, "
        "estimated_cost decimal(10,2), availability_status string, created_at timestamp, "
        "updated_at timestamp"),
    "deliveries": (
        "id string, order_id string, driver_name string, driver_phone string, "
        "pickup_time timestamp, estimated_delivery timestamp, actual_delivery timestamp, "
        "status string, tracking_updates string, recipient_name string, notes string, "
        "created_at timestamp, updated_at timestamp"),
    "chat_messages": (
        "id string, customer_id string, order_id string, conversation_id string, "
        "sender_type string, message_type string, message_text string, media_url string, "
        "viber_message_id string, reply_to_message_id string, is_read boolean, "
        "read_at timestamp, metadata string, created_at timestamp"),
    "inventory_logs": (
        "id string, product_id string, type string, quantity_change int, previous_stock int, "
        "new_stock int, unit_cost decimal(10,2), total_cost decimal(10,2), supplier string, "
        "batch_number string, expiry_date date, notes string, performed_by string, "
        "order_id string, created_at timestamp"),
    "webhook_events": (
        "seq bigint, received_at timestamp, content_type string, body string"),
    "api_requests": (
        "seq bigint, received_at timestamp, method string, path string, "
        "principal struct<uid:string,role:string,user_role:string>, body string"),
    "service_telemetry": (
        "seq bigint, ts timestamp, kind string, duration_ms bigint, heap_bytes bigint, "
        "status_code int"),
    "prescription_uploads": (
        "upload_id string, path string, original_name string, mimetype string, "
        "size_bytes bigint, customer_id string, notes string, uploaded_at timestamp, "
        "head_bytes binary"),
    "customer_addresses": (
        "id string, customer_id string, label string, address_line_1 string, address_line_2 string, township string, "
        "city string, postal_code string, landmark string, phone string, is_default boolean, "
        "delivery_instructions string, coordinates struct<x:double,y:double>, created_at timestamp, updated_at timestamp"),
    "promotions": (
        "id string, code string, name string, description string, type string, value decimal(10,2), "
        "minimum_order_amount decimal(10,2), maximum_discount_amount decimal(10,2), applicable_products array<string>, "
        "applicable_categories array<string>, start_date timestamp, end_date timestamp, usage_limit int, usage_count int, "
        "per_customer_limit int, status string, created_at timestamp, updated_at timestamp"),
    "promotion_usage": (
        "id string, customer_id string, promotion_id string, order_id string, discount_amount decimal(10,2), "
        "used_at timestamp"),
    "send_results": "source_seq bigint, sent_at timestamp, success boolean, error string",
}

# Tables whose repeated rows are exact copies sharing one key value: de-duplicating
# on that key is the same as de-duplicating on the whole row, and only hashes the key.
REPEAT_KEYS: dict[str, str] = {
    "shop_customers": "id",
    "shop_orders": "id",
    "chat_messages": "id",
    "inventory_logs": "id",
    "webhook_events": "seq",
}

# The eight snapshot tables of the shop database, in the order reports list them.
SNAPSHOT_TABLES = [
    "shop_customers", "products", "categories", "shop_orders", "prescriptions",
    "deliveries", "chat_messages", "inventory_logs",
]


# Column defaults of the shop tables, applied to columns a new row leaves out ("now" is the insert time).
DEFAULTS: dict[str, dict[str, object]] = {
    "shop_customers": {"first_seen": "now", "last_active": "now", "total_orders": 0, "total_spent": 0,
                       "preferred_language": "myanmar", "status": "active", "created_at": "now", "updated_at": "now"},
    "products": {"stock": 0, "min_stock_level": 5, "requires_prescription": False, "status": "active",
                 "featured": False, "created_at": "now", "updated_at": "now"},
    "shop_orders": {"discount_amount": 0, "delivery_fee": 0, "payment_method": "cash_on_delivery",
                    "payment_status": "pending", "status": "pending", "priority": "normal", "source": "viber",
                    "created_at": "now", "updated_at": "now"},
    "prescriptions": {"status": "pending", "availability_status": "checking", "created_at": "now",
                      "updated_at": "now"},
    "chat_messages": {"message_type": "text", "is_read": False, "created_at": "now"},
    "inventory_logs": {"created_at": "now"},
    "categories": {"sort_order": 0, "status": "active", "created_at": "now", "updated_at": "now"},
    "deliveries": {"status": "assigned", "created_at": "now", "updated_at": "now"},
}


def with_defaults(rows: DataFrame, table: str, now) -> DataFrame:
    """New rows of ``table`` in its declared layout: left-out columns take their defaults, else null.

    ``now`` is a column or value giving the insert time of each row.
    """
    schema = rows.sparkSession.createDataFrame([], SCHEMAS[table]).schema
    now_col = now if isinstance(now, F.Column) else F.lit(now)
    cols = []
    for field in schema.fields:
        if field.name in rows.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
            continue
        default = DEFAULTS.get(table, {}).get(field.name)
        value = now_col if default == "now" else F.lit(default)
        cols.append(value.cast(field.dataType).alias(field.name))
    return rows.select(*cols)


def insert_rows(snapshot: DataFrame, rows: DataFrame, table: str, now) -> DataFrame:
    """Append new rows to a snapshot, filling defaults; rows must carry their ``id``."""
    if "id" not in rows.columns:
        raise ValueError("new rows need an id")
    return snapshot.unionByName(with_defaults(rows, table, now).select(*snapshot.columns))


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema (repeats included)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def dedupe(df: DataFrame, name: str) -> DataFrame:
    """Keep one copy of each exactly repeated row of table ``name``."""
    key = REPEAT_KEYS.get(name)
    if key is None:
        return df
    return df.dropDuplicates([key])


def snapshot(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a table and drop its exact repeats."""
    return dedupe(read_table(spark, base_dir, name), name)


class Tables:
    """Lazy access to the de-duplicated tables of one folder.

    ``tables.shop_orders`` reads and de-duplicates on first use; the plan is
    only built, nothing runs until an action.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = snapshot(self.spark, self.base_dir, name)
        return self._cache[name]


def check_schema(spark: SparkSession, base_dir: str, name: str) -> None:
    """Fail if a declared column of a stored table is missing or has another type."""
    found = {f.name: f.dataType.simpleString() for f in spark.read.parquet(table_path(base_dir, name)).schema}
    wrong = [f"{f.name}: {f.dataType.simpleString()} declared, {found.get(f.name, 'nothing')} found"
             for f in StructType.fromDDL(SCHEMAS[name]) if found.get(f.name) != f.dataType.simpleString()]
    if wrong:
        raise ValueError(f"table {name} cannot be read as declared ({'; '.join(wrong)})")


def load_snapshots(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Publish every snapshot table as declared, without exact repeats, below the new folder ``out_dir``.

    Returns one row per table with ``rows_read``, ``rows_written`` and ``repeats``. Copies are
    sorted within files by their key so later key lookups can skip row groups.
    """
    rows = []
    for name in SNAPSHOT_TABLES:
        check_schema(spark, base_dir, name)
        raw = read_table(spark, base_dir, name)
        dedupe(raw, name).sortWithinPartitions(REPEAT_KEYS.get(name) or "id").write.parquet(table_path(out_dir, name))
        named, none = F.lit(name).alias("table_name"), F.lit(0).cast("bigint")
        rows.append(raw.agg(named, F.count("*").alias("rows_read"), none.alias("rows_written")))
        rows.append(read_table(spark, out_dir, name).agg(named, none.alias("rows_read"), F.count("*").alias("rows_written")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    out = out.groupBy("table_name").agg(F.sum("rows_read").alias("rows_read"), F.sum("rows_written").alias("rows_written"))
    return out.withColumn("repeats", F.col("rows_read") - F.col("rows_written"))


LOAD_SNAPSHOTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS rows_read, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) "
    f"AS rows_written, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS repeats FROM {t}"
    for t in SNAPSHOT_TABLES)
