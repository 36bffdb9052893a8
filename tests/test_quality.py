"""Data-quality checks and display rewrites: DuckDB restatements, plain-Python models, edge vectors."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import Decimal

import pytest

from pillbox.functions.text import WHITESPACE_CHARS
from pillbox.operators import presentation, quality
from pillbox.plans import jobs
from tests.oracle import assert_same, duck

SQL_CASES = [
    (jobs.check_unique, quality.CHECK_UNIQUE_SQL),
    (jobs.check_references, quality.CHECK_REFERENCES_SQL),
    (jobs.check_columns, quality.CHECK_COLUMNS_SQL),
    (jobs.validate_customers, quality.VALIDATE_CUSTOMERS_SQL),
    (jobs.normalize_phones, presentation.NORMALIZE_PHONES_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_sql(spark, data_dirs, job, sql):
    for d in data_dirs:
        assert_same(job(spark, d), sql, d)


def _py_clean(s):
    if s is None:
        return ""
    ws = "[" + re.escape(WHITESPACE_CHARS) + "]+"
    return re.sub(ws, " ", re.sub(f"^{ws}|{ws}$", "", s))


def _py_preview(s, n=100):
    if s is None:
        return ""
    return s if len(s) <= n else s[: n - 3] + "..."


def test_clean_text_matches_python(spark, odd_dir):
    got = {r.id: (r.clean, r.preview) for r in jobs.clean_text(spark, odd_dir).collect()}
    texts = dict(duck(odd_dir).execute("SELECT DISTINCT id, message_text FROM chat_messages").fetchall())
    assert set(got) == set(texts)
    for i, t in texts.items():
        assert got[i] == (_py_clean(t), _py_preview(t)), (i, t)


def test_clean_text_vectors(spark):
    df = spark.createDataFrame([("a", "abcdefghijk"), ("b", "abcdefghij"), ("c", None),
                                ("d", "  x\t\ty 　")], "id string, message_text string")
    got = {r.id: (r.clean, r.preview) for r in presentation.clean_text(df, 10).collect()}
    assert got["a"][1] == "abcdefg..." and got["b"][1] == "abcdefghij"
    assert got["c"] == ("", "")
    assert got["d"][0] == "x y"


def _py_policy(method, path, principal, body):
    target = path.split("/")[2]
    op = {"POST": "insert", "PUT": "update", "PATCH": "update",
          "DELETE": "update" if target in ("orders", "products") else "delete"}[method]
    uid, role, user_role = principal
    admin = user_role == "admin"
    try:
        parsed = json.loads(body) if body is not None else None
    except ValueError:
        parsed = None
    cust = parsed.get("customer_id") if isinstance(parsed, dict) else None
    if role == "service_role":
        return True
    if target == "customers":
        return (op == "insert" and role in ("authenticated", "anon")) or (
            op == "update" and (role == "authenticated" or uid == path.split("/")[3]))
    if target == "products":
        return admin
    if target in ("orders", "prescriptions", "messages") and op == "insert":
        return admin or (role == "authenticated" and uid is not None and uid == cust)
    if target in ("orders", "prescriptions") and op == "update":
        return admin
    return False


def test_write_policy_matches_python(spark, data_dirs):
    for d in data_dirs:
        got = {r.seq: r.allowed for r in jobs.check_write_policy(spark, d).collect()}
        rows = duck(d).execute(
            "SELECT seq, method, path, principal.uid, principal.role, principal.user_role, body FROM api_requests"
        ).fetchall()
        for seq, m, p, uid, role, ur, body in rows:
            assert got[seq] == _py_policy(m, p, (uid, role, ur), body), seq


def test_validate_orders_vectors(spark):
    item = "struct<product_id:string,name:string,quantity:int,price:decimal(10,2)>"
    df = spark.createDataFrame([
        ("a", [], Decimal(0), "  "),
        ("b", [("p", "n", 0, Decimal("1.00"))], Decimal("5.00"), "addr"),
        ("c", [("p", "n", -1, Decimal("1.00"))], Decimal("5.00"), "addr"),
        ("d", [("p", "n", 1, None)], None, "addr"),
    ], f"id string, items array<{item}>, total_amount decimal(10,2), delivery_address string")
    got = {r.id: (r.valid, r.errors) for r in quality.validate_orders(df).collect()}
    assert got["a"] == (False, ["items_required", "total_invalid", "address_required"])
    assert got["b"] == (False, ["item_incomplete"])
    assert got["c"] == (True, [])
    assert got["d"] == (False, ["total_invalid"])


def test_validate_customers_vectors(spark):
    df = spark.createDataFrame([("a", "v", "0912345678"), ("b", "v", "+95912345678"), ("c", "v", "09-1234-5678"),
                                ("d", "v", None), ("e", "", "0912345678\n")], "id string, viber_id string, phone string")
    got = {r.id: r.errors for r in quality.validate_customers(df).collect()}
    assert got == {"a": [], "b": [], "c": ["phone_invalid"], "d": [], "e": ["viber_id_required", "phone_invalid"]}


def test_phone_vectors(spark):
    df = spark.createDataFrame([("1", "09-1234-5678"), ("2", "9123456789"), ("3", "9512345678"), ("4", "912345678"),
                                ("5", None)], "id string, phone string")
    orders = spark.createDataFrame([], "id string, delivery_phone string")
    got = {r.id: r.normalized for r in presentation.normalize_phones(df, orders).collect()}
    assert got == {"1": "+95912345678", "2": "+959123456789", "3": "+9512345678", "4": "912345678", "5": ""}


def test_money_and_time_vectors(spark):
    df = spark.createDataFrame([("a", Decimal("25000.00"), Decimal("1234.50"), dt.datetime(2024, 1, 5, 18, 0)),
                                ("b", Decimal("-1234567.25"), None, None)],
                               "id string, total_amount decimal(10,2), final_amount decimal(10,2), created_at timestamp")
    got = {r.id: (r.total_text, r.final_text) for r in presentation.format_amounts(df).collect()}
    assert got == {"a": ("25,000 MMK", "1,234.5 MMK"), "b": ("-1,234,567.25 MMK", None)}
    times = {r.id: r.local_text for r in presentation.format_local_times(df).collect()}
    assert times == {"a": "January 6, 2024 at 12:30 AM", "b": None}
