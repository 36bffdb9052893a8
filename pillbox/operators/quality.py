"""Data-quality checks: required values, allowed values, numeric size, keys,
references, write policies and the request validators.

Each check computes its findings on the raw rows, keeps only flagged rows, and
de-duplicates that (usually small) result instead of the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pillbox.functions.text import is_blank, phone_is_valid
from pillbox.sources.requests import BODY

# Required (NOT NULL) columns per stored table.
REQUIRED: dict[str, list[str]] = {
    "shop_customers": ["viber_id"],
    "products": ["name", "price"],
    "shop_orders": ["order_number", "items", "total_amount", "final_amount", "delivery_address"],
    "prescriptions": ["image_url"],
    "chat_messages": ["sender_type", "message_text"],
    "inventory_logs": ["type", "quantity_change", "previous_stock", "new_stock"],
    "categories": ["name"],
    "deliveries": [],
}

# Allowed values of the enumerated columns, as the table definitions list them.
ALLOWED: dict[str, dict[str, list[str]]] = {
    "shop_customers": {
        "preferred_language": ["myanmar", "english", "both"],
        "status": ["active", "inactive", "blocked"],
    },
    "products": {"status": ["active", "inactive", "out_of_stock", "discontinued"]},
    "shop_orders": {
        "payment_method": ["cash_on_delivery", "bank_transfer", "mobile_payment"],
        "payment_status": ["pending", "paid", "failed", "refunded"],
        "status": ["pending", "confirmed", "preparing", "ready", "out_for_delivery", "delivered",
                   "cancelled", "returned"],
        "priority": ["low", "normal", "high", "urgent"],
        "source": ["viber", "website", "phone", "walk_in"],
    },
    "prescriptions": {
        "status": ["pending", "reviewing", "approved", "rejected", "fulfilled", "expired"],
        "availability_status": ["checking", "available", "partially_available", "unavailable"],
    },
    "deliveries": {"status": ["assigned", "picked_up", "in_transit", "delivered", "failed", "returned"]},
    "chat_messages": {
        "sender_type": ["customer", "admin", "system", "bot"],
        "message_type": ["text", "image", "file", "location", "contact", "sticker", "system"],
    },
    "inventory_logs": {"type": ["restock", "sale", "adjustment", "expired", "damaged", "returned"]},
    "categories": {"status": ["active", "inactive"]},
}

# Money columns declared as decimal(10,2).
MONEY: dict[str, list[str]] = {
    "shop_customers": ["total_spent"],
    "products": ["price", "discount_price"],
    "shop_orders": ["total_amount", "discount_amount", "delivery_fee", "final_amount"],
    "prescriptions": ["estimated_cost"],
    "inventory_logs": ["unit_cost", "total_cost"],
    "categories": [],
    "deliveries": [],
    "chat_messages": [],
}
MONEY_LIMIT = "99999999.99"


def column_errors(df: DataFrame, table: str) -> Column:
    """Array of 'column:rule' findings for one row of ``table`` (empty when clean)."""
    checks = []
    for c in REQUIRED.get(table, []):
        checks.append(F.when(F.col(c).isNull(), F.lit(f"{c}:required")))
    for c, values in ALLOWED.get(table, {}).items():
        checks.append(F.when(~F.col(c).isin(values), F.lit(f"{c}:not_allowed")))
    for c in MONEY.get(table, []):
        checks.append(F.when(F.abs(F.col(c).cast("decimal(38,2)")) > F.lit(MONEY_LIMIT).cast("decimal(38,2)"),
                             F.lit(f"{c}:overflow")))
    if not checks:
        return F.array().cast("array<string>")
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*checks))))


def split_valid(df: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """Split a table into rows that pass every column rule and quarantined rows with their errors."""
    flagged = df.withColumn("errors", column_errors(df, table))
    return (flagged.where(F.size("errors") == 0).drop("errors"),
            flagged.where(F.size("errors") > 0))


def check_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, id) breaking a required, allowed-value or size rule."""
    frames = []
    for name, df in tables.items():
        frames.append(df.select(F.lit(name).alias("table_name"), "id",
                                column_errors(df, name).alias("errors"))
                      .where(F.size("errors") > 0))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.dropDuplicates(["table_name", "id"])


# Unique keys checked per table (the primary key first).
UNIQUE_KEYS: dict[str, list[str]] = {
    "shop_customers": ["id", "viber_id"],
    "products": ["id", "sku"],
    "shop_orders": ["id", "order_number"],
}


def _first_order(*cols: str) -> Column:
    # Earliest creation wins; a row without a creation time sorts after dated rows.
    return F.struct(F.col("created_at").isNull(), F.col("created_at"), *[F.col(c) for c in cols])


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows whose key value already belongs to an earlier row (first by created_at, then id, wins).

    The winner per value is an aggregate (combined map-side), joined back to the
    rows; a value shared by very many rows is split by adaptive skew-join handling.
    """
    frames = []
    for name, keys in UNIQUE_KEYS.items():
        df = tables[name]
        for key in keys:
            rows = df.where(F.col(key).isNotNull()).select(
                F.col(key).alias("value"), "id", "created_at")
            if key == "id":
                # Exact copies are already folded away, so an id still held by two
                # rows marks rows that disagree; the id itself is reported once.
                dup = rows.groupBy("value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
                frames.append(dup.select(F.lit(name).alias("table_name"), F.lit(key).alias("key_column"),
                                         F.col("value").alias("id"), "value",
                                         F.col("value").alias("winner_id")))
                continue
            winners = (rows.groupBy("value")
                       .agg(F.min_by(F.col("id"), _first_order("id")).alias("winner_id"),
                            F.count(F.lit(1)).alias("n"))
                       .where("n > 1"))
            losers = rows.join(winners, "value").where(F.col("id") != F.col("winner_id"))
            frames.append(losers.select(F.lit(name).alias("table_name"), F.lit(key).alias("key_column"),
                                        "id", "value", "winner_id"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


CHECK_UNIQUE_SQL = " UNION ALL ".join(f"""
SELECT '{t}' AS table_name, '{k}' AS key_column, id, value, winner_id FROM (
  SELECT id, {k} AS value,
         FIRST_VALUE(id) OVER (PARTITION BY {k} ORDER BY created_at ASC NULLS LAST, id) AS winner_id,
         ROW_NUMBER() OVER (PARTITION BY {k} ORDER BY created_at ASC NULLS LAST, id) AS rn
  FROM (SELECT DISTINCT * FROM {t}) WHERE {k} IS NOT NULL) WHERE rn > 1"""
    for t, keys in UNIQUE_KEYS.items() for k in keys if k != "id")

# Foreign keys: (child table, column, parent table).
FOREIGN_KEYS = [
    ("shop_orders", "customer_id", "shop_customers"),
    ("prescriptions", "customer_id", "shop_customers"),
    ("prescriptions", "order_id", "shop_orders"),
    ("deliveries", "order_id", "shop_orders"),
    ("chat_messages", "customer_id", "shop_customers"),
    ("chat_messages", "order_id", "shop_orders"),
    ("chat_messages", "reply_to_message_id", "chat_messages"),
    ("inventory_logs", "product_id", "products"),
    ("inventory_logs", "order_id", "shop_orders"),
    ("categories", "parent_id", "categories"),
]


def check_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Non-null foreign keys with no parent row: one anti join per key."""
    frames = []
    for child, col, parent in FOREIGN_KEYS:
        parents = tables[parent].select(F.col("id").alias("missing_value"))
        kids = tables[child].where(F.col(col).isNotNull()).select(
            F.lit(child).alias("table_name"), F.lit(col).alias("column_name"), "id",
            F.col(col).alias("missing_value"))
        frames.append(kids.join(parents, "missing_value", "left_anti"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.dropDuplicates(["table_name", "column_name", "id"]).select(
        "table_name", "column_name", "id", "missing_value")


CHECK_REFERENCES_SQL = " UNION ALL ".join(f"""
SELECT DISTINCT '{c}' AS table_name, '{col}' AS column_name, id, {col} AS missing_value
FROM {c} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT id FROM {p})"""
    for c, col, p in FOREIGN_KEYS)


def check_columns_sql() -> str:
    parts = []
    for t in REQUIRED:
        checks = [f"CASE WHEN {c} IS NULL THEN '{c}:required' END" for c in REQUIRED[t]]
        for c, vals in ALLOWED.get(t, {}).items():
            lst = ", ".join(f"'{v}'" for v in vals)
            checks.append(f"CASE WHEN {c} NOT IN ({lst}) THEN '{c}:not_allowed' END")
        for c in MONEY.get(t, []):
            checks.append(f"CASE WHEN abs({c}) > {MONEY_LIMIT} THEN '{c}:overflow' END")
        arr = "list_sort(list_distinct(list_filter([" + ", ".join(checks) + "], lambda x: x IS NOT NULL)))"
        parts.append(f"SELECT DISTINCT '{t}' AS table_name, id, {arr} AS errors FROM {t}")
    return "SELECT * FROM (" + " UNION ALL ".join(parts) + ") WHERE len(errors) > 0"


CHECK_COLUMNS_SQL = check_columns_sql()


# ------------------------------------------------------------ write policy

def request_target(path: Column) -> Column:
    """Table a REST path writes to."""
    seg = F.regexp_extract(path, "^/api/([a-z_]+)", 1)
    return F.when(seg.isin("customers", "products", "orders", "prescriptions", "messages"), seg)


def request_op(method: Column, table: Column) -> Column:
    """What a request does to its table; orders and products are cancelled or deactivated, never removed."""
    return (F.when(method == "POST", "insert")
            .when(method.isin("PUT", "PATCH") | table.isin("orders", "products"), "update")
            .when(method == "DELETE", "delete"))


def check_write_policy(requests: DataFrame) -> DataFrame:
    """Whether the row-level write policies would let each request's principal write."""
    role = F.col("principal.role")
    user_role = F.col("principal.user_role")
    uid = F.col("principal.uid")
    body_customer = F.from_json("body", BODY)["customer_id"]
    path_id = F.regexp_extract("path", "^/api/[a-z_]+/([^/]+)", 1)
    admin = F.coalesce(user_role == "admin", F.lit(False))
    owner = F.coalesce((role == "authenticated") & (uid == body_customer), F.lit(False))
    itself = F.coalesce((uid == path_id) & (path_id != ""), F.lit(False))
    t, op = F.col("target_table"), F.col("op")
    allowed = (F.when(role == "service_role", True)
               .when((t == "customers") & (op == "insert"), role.isin("authenticated", "anon"))
               .when((t == "customers") & (op == "update"), F.coalesce(role == "authenticated", F.lit(False)) | itself)
               .when(t == "products", admin)
               .when(t.isin("orders", "prescriptions", "messages") & (op == "insert"), admin | owner)
               .when(t.isin("orders", "prescriptions") & (op == "update"), admin)
               .otherwise(False))
    return (requests.withColumn("target_table", request_target(F.col("path")))
            .withColumn("op", request_op(F.col("method"), F.col("target_table")))
            .select("seq", "target_table", "op", F.coalesce(allowed, F.lit(False)).alias("allowed")))


# ------------------------------------------------------------ validators

def order_errors(items: Column, total: Column, address: Column) -> Column:
    """The order validator's findings, in its order; line checks only when the header passes."""
    line_bad = F.exists(items, lambda it: (
        it["product_id"].isNull() | (it["product_id"] == "") | it["name"].isNull() | (it["name"] == "")
        | it["quantity"].isNull() | (it["quantity"] == 0) | it["price"].isNull() | (it["price"] == 0)))
    head = F.array_compact(F.array(
        F.when(items.isNull() | (F.size(items) == 0), F.lit("items_required")),
        F.when(total.isNull() | (total <= 0), F.lit("total_invalid")),
        F.when(is_blank(address), F.lit("address_required"))))
    return F.when(F.size(head) > 0, head).otherwise(
        F.when(F.coalesce(line_bad, F.lit(False)), F.array(F.lit("item_incomplete")))
        .otherwise(F.array().cast("array<string>")))


def validate_orders(orders: DataFrame) -> DataFrame:
    errs = order_errors(F.col("items"), F.col("total_amount"), F.col("delivery_address"))
    return orders.select("id", (F.size(errs) == 0).alias("valid"), errs.alias("errors"))


def validate_customers(customers: DataFrame) -> DataFrame:
    phone = F.col("phone")
    errs = F.array_compact(F.array(
        F.when(F.col("viber_id").isNull() | (F.col("viber_id") == ""), F.lit("viber_id_required")),
        F.when(phone.isNotNull() & (phone != "") & ~phone_is_valid(phone), F.lit("phone_invalid"))))
    return customers.select("id", (F.size(errs) == 0).alias("valid"), errs.alias("errors"))


VALIDATE_CUSTOMERS_SQL = r"""
SELECT id, len(e) = 0 AS valid, e AS errors FROM (
  SELECT id, list_filter([
    CASE WHEN viber_id IS NULL OR viber_id = '' THEN 'viber_id_required' END,
    CASE WHEN phone IS NOT NULL AND phone <> '' AND NOT regexp_full_match(phone, '(\+95|95|0)?9[0-9]{8,9}')
         THEN 'phone_invalid' END], lambda x: x IS NOT NULL) AS e
  FROM (SELECT DISTINCT * FROM shop_customers))
"""
