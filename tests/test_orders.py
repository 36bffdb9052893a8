"""Order requests applied as whole logs in Spark, against a one-request-at-a-time model."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pillbox.operators import orders
from pillbox.plans import jobs
from tests import models
from tests.oracle import norm


def _n(v):
    return norm(v)


def test_update_order_status_matches_model(spark, data_dirs):
    for d in data_dirs:
        want = models.model_update_order_status(models.load(d))
        got = jobs.update_order_status(spark, d).collect()
        assert len(got) == len(want)
        for r in got:
            w = want[r.seq]
            if not w[0]:
                assert (r.accepted, r.error, r.previous_status, r.notification_sent) == w, r
            else:
                assert (r.accepted, r.error, r.previous_status, r.notes, r.notification_sent) == w, r


def test_cancel_orders_matches_model(spark, data_dirs):
    for d in data_dirs:
        want = models.model_cancel_orders(models.load(d))
        got = jobs.cancel_orders(spark, d).collect()
        assert len(got) == len(want)
        for r in got:
            assert (r.accepted, r.error, r.previous_status, r.notes, r.notification_sent) == want[r.seq], r


def test_append_order_items_matches_model(spark, data_dirs):
    for d in data_dirs:
        want = models.model_append_order_items(models.load(d))
        got = jobs.append_order_items(spark, d).collect()
        assert len(got) == len(want)
        for r in got:
            w = want[r.seq]
            assert (r.accepted, r.error, r.total_items, _n(r.total_amount), _n(r.final_amount)) == \
                (w[0], w[1], w[2], _n(w[3]), _n(w[4])), r


def _requests(spark, rows):
    return spark.createDataFrame(
        [(i + 1, dt.datetime(2024, 1, 5, 10, i), m, p, ("u", "anon", None), b) for i, (m, p, b) in enumerate(rows)],
        "seq bigint, received_at timestamp, method string, path string, "
        "principal struct<uid:string,role:string,user_role:string>, body string")


ITEM = "struct<product_id:string,name:string,quantity:int,price:decimal(10,2)>"


def test_append_example(spark):
    order = spark.createDataFrame(
        [("o1", [("p", "n", 2, Decimal("10.00"))], Decimal("20.00"), Decimal("20.00"), None, None)],
        f"id string, items array<{ITEM}>, total_amount decimal(10,2), final_amount decimal(10,2), "
        "discount_amount decimal(10,2), delivery_fee decimal(10,2)")
    reqs = _requests(spark, [("PATCH", "/api/orders/o1/items",
                              json.dumps({"items": [{"product_id": "q", "name": "m", "quantity": 3, "price": "1.50"}]})),
                             ("PATCH", "/api/orders/o1/items",
                              json.dumps({"items": [{"product_id": "q", "name": "m", "quantity": "x", "price": 1}],
                                          "recalculate_total": False})),
                             ("PATCH", "/api/orders/o1/items",
                              json.dumps({"items": [{"product_id": "q", "name": "m", "quantity": 1, "price": 1}]}))])
    got = orders.append_order_items(reqs, order).orderBy("seq").collect()
    assert (got[0].total_items, got[0].total_amount) == (2, Decimal("24.50"))
    assert (got[1].accepted, got[1].total_items, got[1].total_amount) == (True, 3, Decimal("24.50"))
    assert (got[2].accepted, got[2].error) == (False, "unparsable_line")


def test_create_orders_checks_and_numbers(spark):
    customers = spark.createDataFrame([("c1",)], "id string")
    stored = spark.createDataFrame([("ORD-20240101-0041",), (None,)], "order_number string")
    good = {"customer_id": "c1", "items": [{"product_id": "p", "name": "n", "quantity": "2.9", "price": "3"}],
            "total_amount": "6", "delivery_address": "here"}
    reqs = _requests(spark, [
        ("POST", "/api/orders", "[1]"),
        ("POST", "/api/orders", json.dumps({"items": [], "total_amount": 0, "delivery_address": "  "})),
        ("POST", "/api/orders", json.dumps(good)),
        ("POST", "/api/orders", json.dumps({**good, "items": [{"product_id": "p", "name": "n", "quantity": 0.5,
                                                               "price": 1}]})),
        ("POST", "/api/orders", json.dumps({**good, "customer_id": "nobody"})),
    ])
    got = orders.create_orders(reqs, customers, stored).orderBy("seq").collect()
    assert got[0].errors == ["malformed_body"]
    assert got[1].errors == ["items_required", "total_invalid", "address_required"]
    assert got[2].accepted and got[2].customer_id == "c1" and got[2].order_number == "ORD-20240105-0042"
    assert got[3].errors == ["item_incomplete"]
    assert got[4].accepted and got[4].customer_id is None and got[4].order_number == "ORD-20240105-0043"


def test_assign_order_numbers_pads_without_cutting(spark):
    df = spark.createDataFrame([("a", "ORD-20240101-9998", dt.datetime(2024, 1, 1)),
                                ("b", None, dt.datetime(2024, 1, 5)), ("c", None, dt.datetime(2024, 1, 5, 1)),
                                ("d", None, dt.datetime(2024, 1, 4))],
                               "id string, order_number string, created_at timestamp")
    got = {r.order_id: r.order_number for r in orders.assign_order_numbers(df).collect()}
    assert got == {"d": "ORD-20240104-9999", "b": "ORD-20240105-10000", "c": "ORD-20240105-10001"}


def test_status_changes_skip_unchanged(spark, data_dirs):
    for d in data_dirs:
        rows = jobs.order_status_changes(spark, d).collect()
        for r in rows:
            assert r.old_status != r.new_status
            p = json.loads(r.payload)
            assert set(p) == {"order_id", "customer_id", "old_status", "new_status", "order_number"}


def test_notices_and_feed(spark, small_dir):
    notices = jobs.order_status_notices(spark, small_dir).collect()
    sent = [r for r in jobs.update_order_status(spark, small_dir).collect() if r.notification_sent]
    assert len(notices) == len(sent)
    for n in notices:
        assert n.template_status in ("confirmed", "preparing", "ready", "delivered", "cancelled")
        if n.language not in ("myanmar", "english"):
            assert "\n\n" in n.text
    feed = jobs.order_activity_feed(spark, small_dir).collect()
    assert {r.event for r in feed} <= {"new_order", "order_created", "order_updated", "order_status_changed",
                                       "order_items_updated", "order_cancelled"}
    keys = [(r.seq, r.event) for r in feed]
    assert len(keys) == len(set(keys))
