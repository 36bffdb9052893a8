"""Paged searches, lookups and nested views against DuckDB restatements and hand-made rows."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from pillbox.operators import search
from pillbox.plans import jobs
from tests.oracle import assert_same, duck

SQL_CASES = [
    (jobs.search_orders, search.SEARCH_ORDERS_SQL),
    (jobs.order_page_summary, search.ORDER_PAGE_SUMMARY_SQL),
    (jobs.search_products, search.SEARCH_PRODUCTS_SQL),
    (jobs.search_customers, search.SEARCH_CUSTOMERS_SQL),
    (jobs.prescription_queue, search.PRESCRIPTION_QUEUE_SQL),
    (jobs.message_history, search.MESSAGE_HISTORY_SQL),
    (jobs.lookup_products, search.LOOKUP_PRODUCTS_SQL),
    (jobs.lookup_prescriptions, search.LOOKUP_PRESCRIPTIONS_SQL),
    (jobs.order_detail, search.ORDER_DETAIL_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_sql(spark, data_dirs, job, sql):
    for d in data_dirs:
        assert_same(job(spark, d), sql, d)


def _orders(spark, rows):
    return spark.createDataFrame(rows, "id string, customer_id string, created_at timestamp, "
                                       "total_amount decimal(10,2), status string, notes string, "
                                       "order_number string")


def test_pages_partition_the_matches(spark, small_dir):
    first = jobs.search_orders(spark, small_dir, limit=7).collect()
    total = first[0].total
    seen = []
    for p in range(1, first[0].total_pages + 1):
        seen += [r.id for r in jobs.search_orders(spark, small_dir, page=p, limit=7).collect()]
    assert len(seen) == total == len(set(seen))


def test_search_filters_and_wildcards(spark):
    t = dt.datetime(2024, 1, 1)
    orders = _orders(spark, [
        ("a", "c1", t, Decimal("10.00"), "pending", "call 50% off", "n1"),
        ("b", "c1", t + dt.timedelta(days=1), Decimal("20.00"), "pending", None, "n2"),
        ("c", None, t + dt.timedelta(days=2), None, "ready", "x_y", "n3"),
    ])
    customers = spark.createDataFrame([("c1", "Aung", "09", "addr", "v1")],
                                      "id string, name string, phone string, address string, viber_id string")
    got = search.search_orders(orders, customers, search="AUNG", sort_order="ASC").collect()
    assert [r.id for r in got] == ["a", "b"] and got[0].customer.name == "Aung"
    assert [r.id for r in search.search_orders(orders, customers, search="x%y").collect()] == ["c"]
    got = search.search_orders(orders, customers, date_from=dt.date(2024, 1, 2), date_to="2024-01-03").collect()
    assert [r.id for r in got] == ["c", "b"]
    got = search.search_orders(orders, customers, min_amount=10, max_amount=10).collect()
    assert [r.id for r in got] == ["a"] and got[0].total == 1 and got[0].total_pages == 1
    # descending puts null amounts first
    assert search.search_orders(orders, customers, sort_by="total_amount").first().id == "c"


def test_history_excludes_self_and_includes_later(spark):
    t = dt.datetime(2024, 1, 1)
    orders = _orders(spark, [(str(i), "c1", t + dt.timedelta(days=i), Decimal(i), "pending", None, None)
                             for i in range(1, 8)])
    customers = spark.createDataFrame([("c1", "n", "p", "a", "v", t, t)],
                                      "id string, name string, phone string, address string, viber_id string, "
                                      "first_seen timestamp, last_active timestamp")
    rx = spark.createDataFrame([], "id string, order_id string, image_url string, status string, notes string, "
                                   "created_at timestamp")
    got = {r.id: [h.id for h in r.history] for r in search.order_detail(orders, customers, rx).collect()}
    assert got["1"] == ["7", "6", "5", "4", "3"]
    assert got["7"] == ["6", "5", "4", "3", "2"]


def test_lookup_customers_by_chat_id(spark, data_dirs):
    for d in data_dirs:
        con = duck(d)
        bodies = [r[0] for r in con.execute(
            "SELECT body FROM api_requests WHERE method = 'POST' AND path = '/api/customers'").fetchall()]
        ids = set()
        for b in bodies:
            try:
                v = json.loads(b) if b is not None else None
            except ValueError:
                continue
            if isinstance(v, dict) and v.get("viber_id") is not None:
                ids.add(str(v["viber_id"]))
        stored = con.execute("SELECT DISTINCT id, viber_id FROM shop_customers").fetchall()
        want = sorted(i for i, v in stored if v in ids)
        got = jobs.lookup_customers(spark, d).collect()
        assert sorted(r.id for r in got) == want
        counts = dict(con.execute(
            "SELECT customer_id, COUNT(*) FROM (SELECT DISTINCT * FROM shop_orders) GROUP BY 1").fetchall())
        for r in got:
            assert len(r.orders) == counts.get(r.id, 0)


def test_visible_rows(spark, data_dirs):
    for d in data_dirs:
        _check_visible(spark, d)


def _check_visible(spark, small_dir):
    rows = jobs.visible_rows(spark, small_dir).collect()
    con = duck(small_dir)
    n_orders = con.execute("SELECT COUNT(DISTINCT id) FROM shop_orders").fetchone()[0]
    for r in rows:
        if r.target_table == "orders":
            if r.role == "service_role" or (r.role == "authenticated" and r.user_role == "admin"):
                assert r.visible == n_orders
            elif r.role == "authenticated":
                want = con.execute("SELECT COUNT(DISTINCT id) FROM shop_orders WHERE customer_id = ?",
                                   [r.uid]).fetchone()[0]
                assert r.visible == want
            else:
                assert r.visible == 0


def test_resolve_customers(spark, data_dirs):
    for d in data_dirs:
        rows = jobs.resolve_customers(spark, d).collect()
        ids = {r[0] for r in duck(d).execute("SELECT id FROM shop_customers").fetchall()}
        assert len({r.seq for r in rows}) == len(rows)
        for r in rows:
            assert r.customer_id == (r.requested_customer_id if r.requested_customer_id in ids else None)
            assert r.guest == (r.customer_id is None)


def test_pages_come_back_in_order(spark, odd_dir):
    rows = jobs.prescription_queue(spark, odd_dir).collect()
    # newest first, rows without a time before all others, ties by id descending
    nulls = sorted([r.id for r in rows if r.created_at is None], reverse=True)
    dated = [r.id for r in sorted([r for r in rows if r.created_at is not None],
                                  key=lambda r: (r.created_at, r.id), reverse=True)]
    assert [r.id for r in rows] == nulls + dated
    rows = jobs.search_customers(spark, odd_dir).collect()
    keys = [(r.last_active is None, r.last_active, r.id) for r in rows]
    nulls = [k for k in keys if k[0]]
    assert keys[:len(nulls)] == nulls
