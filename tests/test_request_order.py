"""Applied requests end in the state that applying them one after another gives."""

from __future__ import annotations

import datetime
import json

from pyspark.sql import functions as F

from pillbox.operators import catalog, orders
from pillbox.plans import apply_requests
from pillbox.sources.tables import with_defaults
from tests.models import Shop

START = datetime.datetime(2025, 5, 1)


def log(spark, *calls):
    """A request log made up for the tests, from (method, path, body) in receipt order."""
    rows = [(i, START + datetime.timedelta(minutes=i), method, f"/api/{path}", json.dumps(body))
            for i, (method, path, body) in enumerate(calls)]
    return spark.createDataFrame(rows, "seq long, received_at timestamp, method string, path string, body string")


def table(spark, name, columns, *rows):
    return with_defaults(spark.createDataFrame(rows, columns), name, F.lit(START))


def shop(spark):
    return (table(spark, "shop_orders", "id string, items array<struct<product_id string, name string, quantity int, price decimal(10,2)>>, "
                  "total_amount int, notes string, status string", ("o", [], 1, "stored", "pending")),
            table(spark, "shop_customers", "id string, viber_id string, name string, phone string",
                  ("a", "chat", "Ann", "1"), ("b", "chat", "Bob", "2")))


def applied_orders(spark, requests):
    stored, people = shop(spark)
    return apply_requests.new_orders_snapshot(
        stored, orders.create_orders(requests, people, stored), orders.update_order_status(requests, stored, people),
        orders.append_order_items(requests, stored), orders.cancel_orders(requests, stored, people), people.limit(0).select(F.col("id").alias("cid")))


def test_status_change_without_notes_keeps_the_cancellation_note(spark):
    row = applied_orders(spark, log(spark, ("DELETE", "orders/o", {"reason": "late"}),
                                    ("PATCH", "orders/o/status", {"status": "ready"}))).first()
    assert (row.status, row.notes) == ("ready", "Cancelled: late")


def test_rejected_product_patch_leaves_no_status(spark):
    stored = table(spark, "products", "id string, name string, price int, status string", ("p", "Pill", 1, "active"))
    requests = log(spark, ("PUT", "products/p", {"name": "Pills"}), ("PUT", "products/p", {"status": "no such"}))
    row = apply_requests.new_products_snapshot(
        stored, catalog.create_products(requests), catalog.update_products(requests, stored),
        catalog.deactivate_products(requests, stored), requests, catalog.product_update_rejects(requests, stored)).first()
    assert (row.name, row.status) == ("Pills", "active")


def everything(spark):
    stored, people = shop(spark)
    empty = {name: with_defaults(spark.createDataFrame([], "id string"), name, F.lit(START)) for name in apply_requests.APPLIED_TABLES}
    return empty | {"shop_orders": stored, "shop_customers": people}


def test_last_request_that_sets_a_customer_field_wins(spark):
    requests = log(spark, ("PUT", "customers/a", {"phone": "9", "name": "Old"}),
                   ("POST", "customers", {"viber_id": "chat", "address": "Road"}),
                   ("POST", "customers", {"viber_id": "chat", "name": "New"}), ("PUT", "customers/b", {"name": "Bo"}))
    found = apply_requests.apply_in_order(everything(spark), requests)["changed"]["shop_customers"]
    assert {r.id: (r.name, r.phone, r.address) for r in found.collect()} == {"a": ("New", "9", "Road"), "b": ("Bo", "2", "Road")}


def apply_calls(spark, tables, *calls):
    """Tables after the calls and the error of each, with the same from the one-at-a-time model."""
    requests = log(spark, *calls)
    done = apply_requests.apply_in_order(tables, requests)
    names = {"shop_customers": "customers", "products": "products", "shop_orders": "orders", "prescriptions": "prescriptions", "chat_messages": "messages"}
    model = Shop({names[n]: {r.id: r.asDict(recursive=True) for r in t.collect()} for n, t in tables.items()})
    for r in requests.orderBy("seq").collect():
        model.apply(r.asDict())
    errors = {r.seq: r.error for r in done["decisions"].collect()}
    assert errors == model.errors
    found = {(n, r.created_by or r.id) for n, rows in done["changed"].items() for r in rows.collect()}
    assert found == set(model.touched)
    people = {r.created_by or r.id: (r.viber_id, r.name, r.last_active) for r in done["changed"]["shop_customers"].where("NOT removed").collect()}
    assert people == {k: (row["viber_id"], row["name"], row["last_active"]) for (n, k), row in model.touched.items() if n == "shop_customers" and row}
    return errors


def test_requests_meet_in_their_customers(spark):
    tables = everything(spark)
    tables["shop_customers"] = table(spark, "shop_customers", "id string, viber_id string, name string", *[(c, f"chat-{c}", c) for c in "abcdefuvwxyz"])
    # v replies to u, w to v, x to itself, y and z to each other.
    tables["chat_messages"] = table(spark, "chat_messages", "id string, customer_id string, reply_to_message_id string", *[
        ("1", "u", None), ("2", "v", "1"), ("3", "w", "2"), ("4", "x", None), ("5", "x", "4"), ("6", "y", "7"), ("7", "z", "6")])
    tables["prescriptions"] = table(spark, "prescriptions", "id string, customer_id string", ("r", "u"), ("s", "x"))
    chat_ids = [("PUT", "customers/b", {"viber_id": "chat-a"}), ("PUT", "customers/a", {"viber_id": "new"}), ("PUT", "customers/b", {"viber_id": "chat-a"}),
                ("PUT", "customers/c", {"viber_id": "chat-b"}), ("POST", "customers", {"viber_id": "chat-c", "name": "Cy"}),
                ("PUT", "customers/c", {"viber_id": "chat-c"}), ("DELETE", "customers/d", None), ("PUT", "customers/e", {"viber_id": "chat-d"}),
                ("PUT", "customers/d", {"name": "late"}), ("POST", "customers", {"viber_id": "chat-e"}), ("POST", "customers", {"viber_id": "chat-a", "name": "Bo"}),
                ("PUT", "customers/f", {"viber_id": "chat-f"}), ("PUT", "customers/e", {"viber_id": "chat-e"}), ("POST", "customers", {"viber_id": "chat-d", "name": "E"})]
    deletes = [("DELETE", f"customers/{c}", None) for c in "uvwvu" + "xyz" + "wu"]
    deletes += [("PATCH", "prescriptions/r/status", {"status": "pending"}), ("POST", "messages", {"customer_id": "u", "sender_type": "bot", "message_text": "x"})]
    errors = apply_calls(spark, tables, *chat_ids, *deletes)
    assert {i: errors[i] for i in range(14) if errors[i]} == {0: "viber_id_taken", 5: "viber_id_taken", 8: "not_found", 12: "viber_id_taken"}
    assert [errors[i] for i in range(14, 26)] == ["reply_refused", "reply_refused", None, None, None, None, "reply_refused", "reply_refused",
                                                  "not_found", "not_found", "not_found", "unknown_customer"]


def test_feed_names_the_status_that_a_cancellation_left(spark):
    stored, people = shop(spark)
    requests = log(spark, ("DELETE", "orders/o", {}), ("PATCH", "orders/o/status", {"status": "ready"}))
    feed = orders.order_activity_feed(orders.create_orders(requests, people, stored), orders.update_order_status(requests, stored, people),
                                      orders.append_order_items(requests, stored), orders.cancel_orders(requests, stored, people), people)
    change = json.loads(feed.where("event = 'order_status_changed'").first().payload)
    assert (change["old_status"], change["new_status"]) == ("cancelled", "ready")


def test_huge_and_zero_numbers_decide_only_their_own_request(spark):
    def order(**line):
        item = {"product_id": "p", "name": "Pill", "quantity": 1, "price": 2} | line
        return "POST", "orders", {"items": [item], "total_amount": 2, "delivery_address": "Road"}
    requests = log(spark, order(), order(quantity=10**19), order(quantity=3 * 10**9), order(product_id=0), order(name=""),
                   ("PATCH", "orders/o/items", {"items": [{"product_id": "p", "name": "x", "quantity": 10**19, "price": 1}]}))
    stored, people = shop(spark)
    created = {r.seq: r.accepted for r in orders.create_orders(requests, people, stored).collect()}
    assert created == {0: True, 1: True, 2: True, 3: False, 4: False}
    assert [r.error for r in orders.append_order_items(requests, stored).collect()] == ["unparsable_line"]
    assert applied_orders(spark, requests).count() == 4
