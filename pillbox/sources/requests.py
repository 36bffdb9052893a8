"""The REST change-request log as typed requests.

Every request gets its route (which handler would serve it), the id named in
its path and its body parsed as a JSON object of raw values. A key that is
absent from the body means "keep"; a key present with a null value means
"clear" -- ``has(key)`` tells the two apart. A body that is not a JSON object
(cut off, an array, a bare value, nothing) is ``malformed``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BODY = "map<string,string>"
LINE = "array<map<string,string>>"

# (method, path pattern, route name); the first capture group is the target id.
ROUTES = [
    ("POST", r"^/api/orders$", "orders.create"),
    ("PATCH", r"^/api/orders/([^/]+)/status$", "orders.status"),
    ("PATCH", r"^/api/orders/([^/]+)/items$", "orders.items"),
    ("DELETE", r"^/api/orders/([^/]+)$", "orders.cancel"),
    ("POST", r"^/api/products$", "products.create"),
    ("PUT", r"^/api/products/([^/]+)$", "products.update"),
    ("DELETE", r"^/api/products/([^/]+)$", "products.delete"),
    ("POST", r"^/api/customers$", "customers.create"),
    ("PUT", r"^/api/customers/([^/]+)$", "customers.update"),
    ("DELETE", r"^/api/customers/([^/]+)$", "customers.delete"),
    ("PATCH", r"^/api/prescriptions/([^/]+)/status$", "prescriptions.status"),
    ("DELETE", r"^/api/prescriptions/([^/]+)$", "prescriptions.delete"),
    ("POST", r"^/api/messages$", "messages.create"),
]


def with_route(requests: DataFrame) -> DataFrame:
    """Add ``route``, ``target_id``, parsed body ``b`` and ``malformed`` (once; routed input is kept)."""
    if {"route", "target_id", "b", "malformed"} <= set(requests.columns):
        return requests
    route = F.lit(None).cast("string")
    target = F.lit(None).cast("string")
    for method, pattern, name in reversed(ROUTES):
        hit = (F.col("method") == method) & F.col("path").rlike(pattern)
        route = F.when(hit, F.lit(name)).otherwise(route)
        if "(" in pattern:
            target = F.when(hit, F.regexp_extract("path", pattern, 1)).otherwise(target)
    return (requests.withColumn("route", route).withColumn("target_id", target)
            .withColumn("b", F.from_json("body", BODY))
            .withColumn("malformed", F.col("b").isNull()))


def routed(requests: DataFrame, name: str) -> DataFrame:
    """Requests served by one route, with parsed bodies."""
    return with_route(requests).where(F.col("route") == name)


def field(key: str) -> Column:
    """Raw text of a body field (JSON null and absent both give null)."""
    return F.col("b")[key]


def has(key: str) -> Column:
    """True when the body carries ``key``, even with a null value."""
    return F.coalesce(F.map_contains_key(F.col("b"), key), F.lit(False))


def number(text: Column) -> Column:
    """A JSON number or numeric text as an exact decimal; anything else is null."""
    return F.trim(text).try_cast("decimal(38,10)")


def flag(text: Column, default: bool) -> Column:
    """A JSON boolean; absent, null or any other value gives ``default``."""
    return (F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False))
            .otherwise(F.lit(default)))


def nonempty(text: Column) -> Column:
    return text.isNotNull() & (text != "")


def lines(text: Column) -> Column:
    """A JSON array of item objects as maps of raw values (null when not an array)."""
    return F.from_json(text, LINE)
