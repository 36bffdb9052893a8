"""Paged searches, lookups by id and nested detail views.

A page is planned as a top-k (``orderBy(...).offset(o).limit(n)``), so no full
sort of the matches happens; the total number of matches is a scalar subquery.
Children are embedded after paging, only for the rows on the page.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pillbox.operators.common import ceil_div

ORDER_CHILD = "struct<id:string,total_amount:decimal(10,2),status:string,created_at:timestamp>"


def like_pattern(text: str) -> str:
    """Substring pattern for ``ilike``: % and _ in the text stay wildcards, backslashes are literal."""
    return "%" + text.replace("\\", "\\\\") + "%"


def sort_columns(sort_by: str, sort_order: str) -> list[Column]:
    """'asc' in any letter case ascends with nulls last; anything else descends with nulls first.

    Ties are broken by ``id`` in the same direction, so pages never overlap.
    """
    if (sort_order or "").lower() == "asc":
        return [F.col(sort_by).asc_nulls_last(), F.col("id").asc_nulls_last()]
    return [F.col(sort_by).desc_nulls_first(), F.col("id").desc_nulls_first()]


def paginate(df: DataFrame, order: list[Column], page: int, limit: int) -> DataFrame:
    """Rows ``(page-1)*limit+1 .. page*limit`` of ``df`` in ``order``."""
    page = max(int(page), 1)
    return df.orderBy(*order).offset((page - 1) * limit).limit(limit)


def count_of(df: DataFrame) -> Column:
    """Number of rows of ``df`` as a scalar-subquery column."""
    return df.select(F.count(F.lit(1))).scalar()


def _ts_param(value) -> Column | None:
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        return F.lit(value).cast("timestamp")
    if isinstance(value, dt.date):
        return F.lit(dt.datetime(value.year, value.month, value.day)).cast("timestamp")
    return F.to_timestamp(F.lit(str(value)))


def _customer_struct(customers: DataFrame, fields: list[str]) -> DataFrame:
    return customers.select(F.col("id").alias("customer_id"),
                            F.struct(*fields).alias("customer"))


def order_filter(status=None, customer_id=None, date_from=None, date_to=None, min_amount=None,
                 max_amount=None, search: str | None = None) -> Column:
    """The stored-column part of an order search (everything but the text search)."""
    cond = F.lit(True)
    if status is not None:
        cond &= F.col("status") == status
    if customer_id is not None:
        cond &= F.col("customer_id") == customer_id
    if date_from is not None:
        cond &= F.col("created_at") >= _ts_param(date_from)
    if date_to is not None:
        cond &= F.col("created_at") <= _ts_param(date_to)
    if min_amount is not None:
        cond &= F.col("total_amount") >= F.lit(min_amount)
    if max_amount is not None:
        cond &= F.col("total_amount") <= F.lit(max_amount)
    return cond


def order_matches(orders: DataFrame, customers: DataFrame, status=None, customer_id=None,
                  date_from=None, date_to=None, min_amount=None, max_amount=None,
                  search: str | None = None) -> DataFrame:
    """Orders matching every given filter, each with its customer embedded (null when none)."""
    cond = order_filter(status, customer_id, date_from, date_to, min_amount, max_amount)
    matched = orders.where(cond).join(
        _customer_struct(customers, ["id", "name", "phone", "address", "viber_id"]), "customer_id", "left")
    if search:
        pat = like_pattern(search)
        matched = matched.where(F.coalesce(F.col("notes").ilike(pat), F.lit(False))
                                | F.coalesce(F.col("customer.name").ilike(pat), F.lit(False)))
    return matched


def search_orders(orders: DataFrame, customers: DataFrame, sort_by: str = "created_at",
                  sort_order: str = "desc", page: int = 1, limit: int = 20, **filters) -> DataFrame:
    """One page of matching orders with the customer embedded, the true total and page count.

    Without a text search the customer is not needed to choose the page, so the
    page is taken from the orders alone and customers are joined to its rows only.
    """
    if filters.get("search"):
        matched = order_matches(orders, customers, **filters)
        total = count_of(matched)
        rows = paginate(matched, sort_columns(sort_by, sort_order), page, limit)
    else:
        matched = orders.where(order_filter(**{k: v for k, v in filters.items() if k != "search"}))
        total = count_of(matched)
        rows = paginate(matched, sort_columns(sort_by, sort_order), page, limit).join(
            _customer_struct(customers, ["id", "name", "phone", "address", "viber_id"]), "customer_id", "left")
    # The page holds at most ``limit`` rows; sorting it again keeps its order after the join.
    return rows.orderBy(*sort_columns(sort_by, sort_order)).select(
        "id", "order_number", "status", "total_amount", "created_at", "customer",
        total.alias("total"), ceil_div(total, limit).alias("total_pages"))


SEARCH_ORDERS_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders), c AS (SELECT DISTINCT * FROM shop_customers),
m AS (SELECT o.*, CASE WHEN c.id IS NULL THEN NULL ELSE
        {'id': c.id, 'name': c.name, 'phone': c.phone, 'address': c.address, 'viber_id': c.viber_id} END AS customer
      FROM o LEFT JOIN c ON c.id = o.customer_id)
SELECT id, order_number, status, total_amount, created_at, customer,
       (SELECT COUNT(*) FROM m) AS total, CAST(ceil((SELECT COUNT(*) FROM m) / 20.0) AS BIGINT) AS total_pages
FROM m ORDER BY created_at DESC NULLS FIRST, id DESC NULLS FIRST LIMIT 20
"""


def order_page_summary(orders: DataFrame, customers: DataFrame, sort_by: str = "created_at",
                       sort_order: str = "desc", page: int = 1, limit: int = 20, **filters) -> DataFrame:
    """Counts and amount of the orders on one returned page, per status present on the page."""
    source = order_matches(orders, customers, **filters) if filters.get("search") else \
        orders.where(order_filter(**{k: v for k, v in filters.items() if k != "search"}))
    rows = paginate(source, sort_columns(sort_by, sort_order), page, limit).select("status", "total_amount")
    page_orders = count_of(rows)
    page_amount = rows.select(F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(20,2)")).scalar()
    return (rows.groupBy("status").agg(F.count(F.lit(1)).alias("status_orders"))
            .select("status", "status_orders", page_orders.alias("page_orders"),
                    page_amount.alias("page_amount")))


ORDER_PAGE_SUMMARY_SQL = """
WITH p AS (SELECT status, total_amount FROM (SELECT DISTINCT * FROM shop_orders)
           ORDER BY created_at DESC NULLS FIRST, id DESC NULLS FIRST LIMIT 20)
SELECT status, COUNT(*) AS status_orders, (SELECT COUNT(*) FROM p) AS page_orders,
       (SELECT CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(20,2)) FROM p) AS page_amount
FROM p GROUP BY status
"""


def search_products(products: DataFrame, category: str | None = None, search: str | None = None,
                    in_stock: str | None = None, page: int = 1, limit: int = 50) -> DataFrame:
    """One page of active products by category and name substring, ordered by name."""
    cond = F.col("status") == "active"
    if category is not None:
        cond &= F.col("category") == category
    if search:
        cond &= F.coalesce(F.col("name").ilike(like_pattern(search)), F.lit(False))
    if in_stock == "true":
        cond &= F.col("stock") > 0
    matched = products.where(cond)
    total = count_of(matched)
    order = [F.col("name").asc_nulls_last(), F.col("id").asc_nulls_last()]
    return (paginate(matched, order, page, limit)
            .select("id", "name", "category", "price", "stock", total.alias("total"),
                    ceil_div(total, limit).alias("total_pages")))


SEARCH_PRODUCTS_SQL = """
WITH m AS (SELECT * FROM products WHERE status = 'active')
SELECT id, name, category, price, stock, (SELECT COUNT(*) FROM m) AS total,
       CAST(ceil((SELECT COUNT(*) FROM m) / 50.0) AS BIGINT) AS total_pages
FROM m ORDER BY name ASC NULLS LAST, id ASC LIMIT 50
"""


def sorted_children(df: DataFrame, key: str, fields: list[str], alias: str,
                    order: tuple[str, str] = ("created_at", "id")) -> DataFrame:
    """Children of each ``key`` as an array of structs, sorted by ``order`` with nulls last."""
    sort_key = F.struct(F.col(order[0]).isNull().alias("_n0"), F.col(order[0]).alias("_k0"),
                        F.col(order[1]).alias("_k1"), F.struct(*fields).alias("v"))
    return (df.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.transform(F.sort_array(F.collect_list(sort_key)), lambda s: s["v"]).alias(alias)))


def embed_orders(parents: DataFrame, orders: DataFrame, key: str = "id") -> DataFrame:
    """Attach each customer's orders (id, total, status, time), empty when none."""
    wanted = orders.join(parents.select(F.col(key).alias("customer_id")).distinct(), "customer_id", "left_semi")
    kids = sorted_children(wanted, "customer_id", ["id", "total_amount", "status", "created_at"], "orders")
    return (parents.join(kids.withColumnRenamed("customer_id", key), key, "left")
            .withColumn("orders", F.coalesce("orders", F.array().cast(f"array<{ORDER_CHILD}>"))))


def search_customers(customers: DataFrame, orders: DataFrame, search: str | None = None,
                     page: int = 1, limit: int = 50) -> DataFrame:
    """One page of customers matching a name or phone substring, most recently active first."""
    matched = customers
    if search:
        pat = like_pattern(search)
        matched = matched.where(F.coalesce(F.col("name").ilike(pat), F.lit(False))
                                | F.coalesce(F.col("phone").ilike(pat), F.lit(False)))
    total = count_of(matched)
    order = [F.col("last_active").desc_nulls_first(), F.col("id").desc_nulls_first()]
    page_rows = paginate(matched, order, page, limit).select("id", "name", "phone", "last_active")
    return embed_orders(page_rows, orders).orderBy(*order).select("id", "name", "phone", "last_active", "orders",
                                                                  total.alias("total"))


SEARCH_CUSTOMERS_SQL = """
WITH c AS (SELECT DISTINCT * FROM shop_customers), o AS (SELECT DISTINCT * FROM shop_orders),
p AS (SELECT id, name, phone, last_active FROM c ORDER BY last_active DESC NULLS FIRST, id DESC LIMIT 50)
SELECT p.id, p.name, p.phone, p.last_active,
  COALESCE((SELECT list({'id': o.id, 'total_amount': o.total_amount, 'status': o.status, 'created_at': o.created_at}
                        ORDER BY o.created_at ASC NULLS LAST, o.id) FROM o WHERE o.customer_id = p.id), []) AS orders,
  (SELECT COUNT(*) FROM c) AS total
FROM p
"""


def prescription_queue(prescriptions: DataFrame, customers: DataFrame, status: str | None = None,
                       page: int = 1, limit: int = 20) -> DataFrame:
    """One page of prescriptions (of a status), newest first, with customer name and phone."""
    matched = prescriptions if status is None else prescriptions.where(F.col("status") == status)
    total = count_of(matched)
    order = [F.col("created_at").desc_nulls_first(), F.col("id").desc_nulls_first()]
    page_rows = paginate(matched, order, page, limit)
    return (page_rows.join(_customer_struct(customers, ["name", "phone"]), "customer_id", "left")
            .orderBy(*order)
            .select("id", "status", "image_url", "created_at", "customer", total.alias("total")))


PRESCRIPTION_QUEUE_SQL = """
WITH c AS (SELECT DISTINCT * FROM shop_customers),
p AS (SELECT * FROM prescriptions ORDER BY created_at DESC NULLS FIRST, id DESC LIMIT 20)
SELECT p.id, p.status, p.image_url, p.created_at,
       CASE WHEN c.id IS NULL THEN NULL ELSE {'name': c.name, 'phone': c.phone} END AS customer,
       (SELECT COUNT(*) FROM prescriptions) AS total
FROM p LEFT JOIN c ON c.id = p.customer_id
"""


def message_history(messages: DataFrame, page: int = 1, limit: int = 50) -> DataFrame:
    """For every customer, one page of their messages, oldest first.

    The ``row_number`` bound is planned as a window group limit, which trims each
    map partition to ``page*limit`` rows per customer before the shuffle.
    """
    page = max(int(page), 1)
    lo, hi = (page - 1) * limit, page * limit
    w = Window.partitionBy("customer_id").orderBy(F.col("created_at").asc_nulls_last(), F.col("id").asc())
    return (messages.where(F.col("customer_id").isNotNull())
            .withColumn("position", F.row_number().over(w))
            .where((F.col("position") > lo) & (F.col("position") <= hi))
            .select("customer_id", F.col("position").cast("int"), "id", "sender_type", "message_text",
                    "created_at"))


MESSAGE_HISTORY_SQL = """
SELECT * FROM (
  SELECT customer_id,
         CAST(ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY created_at ASC NULLS LAST, id) AS INTEGER) AS position,
         id, sender_type, message_text, created_at
  FROM (SELECT DISTINCT * FROM chat_messages) WHERE customer_id IS NOT NULL)
WHERE position <= 50
"""


def path_ids(requests: DataFrame, pattern: str, methods: list[str] | None = None) -> DataFrame:
    """Distinct ids captured by ``pattern`` from request paths."""
    r = requests if methods is None else requests.where(F.col("method").isin(methods))
    return (r.select(F.regexp_extract("path", pattern, 1).alias("id"))
            .where(F.col("id") != "").distinct())


def lookup_products(products: DataFrame, requests: DataFrame) -> DataFrame:
    """Products named in product change requests, whatever their status."""
    ids = path_ids(requests, "^/api/products/([^/]+)$", ["PUT", "DELETE"])
    return (products.join(ids, "id", "left_semi")
            .select("id", "name", "category", "price", "stock", "status"))


LOOKUP_PRODUCTS_SQL = r"""
SELECT id, name, category, price, stock, status FROM products
WHERE id IN (SELECT regexp_extract(path, '^/api/products/([^/]+)$', 1) FROM api_requests
             WHERE method IN ('PUT', 'DELETE'))
"""


def lookup_prescriptions(prescriptions: DataFrame, customers: DataFrame, requests: DataFrame) -> DataFrame:
    """Prescriptions named in prescription requests, with their customer's name and phone."""
    ids = path_ids(requests, "^/api/prescriptions/([^/]+)(?:/status)?$")
    return (prescriptions.join(ids, "id", "left_semi")
            .join(_customer_struct(customers, ["name", "phone"]), "customer_id", "left")
            .select("id", "status", "image_url", "customer_id", "customer"))


LOOKUP_PRESCRIPTIONS_SQL = r"""
WITH c AS (SELECT DISTINCT * FROM shop_customers)
SELECT p.id, p.status, p.image_url, p.customer_id,
       CASE WHEN c.id IS NULL THEN NULL ELSE {'name': c.name, 'phone': c.phone} END AS customer
FROM prescriptions p LEFT JOIN c ON c.id = p.customer_id
WHERE p.id IN (SELECT regexp_extract(path, '^/api/prescriptions/([^/]+)(/status)?$', 1) FROM api_requests)
"""


def lookup_customers(customers: DataFrame, orders: DataFrame, requests: DataFrame) -> DataFrame:
    """Customers whose chat id was sent in customer creation requests, with all their orders."""
    body = F.from_json("body", "map<string,string>")
    ids = (requests.where((F.col("method") == "POST") & (F.col("path") == "/api/customers"))
           .select(body["viber_id"].alias("viber_id")).where(F.col("viber_id").isNotNull()).distinct())
    found = customers.join(ids, "viber_id", "left_semi").select("id", "viber_id", "name")
    return embed_orders(found, orders).select("id", "viber_id", "name", "orders")


def visible_rows(requests: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of each table that each principal's read policies let it see.

    Owner-scoped tables are counted per customer once; principals (a small,
    distinct set) are then matched to those counts by uid.
    """
    principals = requests.select("principal.uid", "principal.role", "principal.user_role").distinct()
    admin = (F.col("role") == "authenticated") & (F.col("user_role") == "admin")
    everyone = F.col("role") == "service_role"
    frames = []
    for name in ("customers", "products"):
        total = count_of(tables[name])
        frames.append(principals.select("uid", "role", "user_role", F.lit(name).alias("target_table"),
                                        total.alias("visible")))
    for name in ("orders", "prescriptions", "messages"):
        df = tables[name]
        total = count_of(df)
        per_owner = (df.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
                     .agg(F.count(F.lit(1)).alias("owned")))
        joined = principals.join(per_owner, principals["uid"] == per_owner["customer_id"], "left")
        visible = (F.when(admin | everyone, total)
                   .when(F.col("role") == "authenticated", F.coalesce("owned", F.lit(0)))
                   .otherwise(F.lit(0)))
        frames.append(joined.select("uid", "role", "user_role", F.lit(name).alias("target_table"),
                                    visible.cast("bigint").alias("visible")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def order_detail(orders: DataFrame, customers: DataFrame, prescriptions: DataFrame) -> DataFrame:
    """Every order with its customer, its prescriptions and the customer's five newest other orders.

    The history is built from each customer's six newest orders (a window group
    limit), so it never pairs an order with all of its customer's orders.
    """
    cust = customers.select(F.col("id").alias("customer_id"),
                            F.struct("id", "name", "phone", "address", "viber_id", "first_seen",
                                     "last_active").alias("customer"))
    rx = sorted_children(prescriptions.where(F.col("order_id").isNotNull()), "order_id",
                         ["id", "image_url", "status", "notes", "created_at"], "prescriptions")
    w = Window.partitionBy("customer_id").orderBy(F.col("created_at").desc(), F.col("id").desc())
    top = (orders.where(F.col("customer_id").isNotNull())
           .withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= 6)
           .groupBy("customer_id")
           .agg(F.transform(F.sort_array(F.collect_list(F.struct(
               "rn", F.struct("id", "total_amount", "status", "created_at").alias("v")))),
               lambda s: s["v"]).alias("top6")))
    history = F.slice(F.filter(F.coalesce("top6", F.array().cast(f"array<{ORDER_CHILD}>")),
                               lambda s: s["id"] != F.col("id")), 1, 5)
    return (orders.select("id", "customer_id")
            .join(cust, "customer_id", "left")
            .join(rx.withColumnRenamed("order_id", "id"), "id", "left")
            .join(top, "customer_id", "left")
            .select("id", "customer",
                    F.coalesce("prescriptions", F.array().cast(
                        "array<struct<id:string,image_url:string,status:string,notes:string,created_at:timestamp>>"))
                    .alias("prescriptions"),
                    history.alias("history")))


ORDER_DETAIL_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders), c AS (SELECT DISTINCT * FROM shop_customers)
SELECT o.id,
  CASE WHEN c.id IS NULL THEN NULL ELSE {'id': c.id, 'name': c.name, 'phone': c.phone, 'address': c.address,
       'viber_id': c.viber_id, 'first_seen': c.first_seen, 'last_active': c.last_active} END AS customer,
  COALESCE((SELECT list({'id': p.id, 'image_url': p.image_url, 'status': p.status, 'notes': p.notes,
                         'created_at': p.created_at} ORDER BY p.created_at ASC NULLS LAST, p.id)
            FROM prescriptions p WHERE p.order_id = o.id), []) AS prescriptions,
  COALESCE((SELECT list(x.s ORDER BY x.created_at DESC NULLS LAST, x.id DESC) FROM (
     SELECT {'id': h.id, 'total_amount': h.total_amount, 'status': h.status, 'created_at': h.created_at} AS s,
            h.created_at, h.id FROM o h WHERE h.customer_id = o.customer_id AND h.id <> o.id
     ORDER BY h.created_at DESC NULLS LAST, h.id DESC LIMIT 5) x), []) AS history
FROM o LEFT JOIN c ON c.id = o.customer_id
"""


def resolve_customers(requests: DataFrame, customers: DataFrame) -> DataFrame:
    """Order-creation requests with their customer checked: unknown customers become guests."""
    body = F.from_json("body", "map<string,string>")
    reqs = (requests.where((F.col("method") == "POST") & (F.col("path") == "/api/orders"))
            .select("seq", body.alias("b")).where(F.col("b").isNotNull())
            .select("seq", F.col("b")["customer_id"].alias("requested_customer_id")))
    known = customers.select(F.col("id").alias("requested_customer_id"), F.col("id").alias("customer_id")).distinct()
    return (reqs.join(known, "requested_customer_id", "left")
            .select("seq", "requested_customer_id", "customer_id",
                    F.col("customer_id").isNull().alias("guest")))
