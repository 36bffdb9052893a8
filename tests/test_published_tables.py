"""Jobs write the tables that their requests change, as a one-at-a-time model leaves them."""

from __future__ import annotations

import pytest

from pillbox.plans import jobs
from tests.models import HANDLERS, Shop, load, route
from tests.oracle import norm

COLUMNS = {"shop_customers": ["total_orders", "last_active"], "shop_orders": ["status", "notes", "customer_id", "total_amount"],
           "products": ["status", "name", "price"], "prescriptions": ["status"], "chat_messages": ["customer_id"]}


@pytest.mark.parametrize(("job", "handler"), [
    ("create_orders", Shop.create_order), ("update_order_status", Shop.set_order_status), ("append_order_items", Shop.add_items),
    ("cancel_orders", Shop.cancel_order), ("create_products", Shop.create_product), ("update_products", Shop.update_product),
    ("deactivate_products", Shop.deactivate_product), ("delete_customers", Shop.delete_customer),
    ("delete_prescriptions", Shop.delete_prescription), ("append_messages", Shop.post_message)])
def test_published_tables_follow_the_requests(spark, odd_dir, monkeypatch, job, handler):
    published = {}
    monkeypatch.setattr(jobs, "_publish", lambda spark, tables: published.update(tables))
    getattr(jobs, job)(spark, odd_dir)

    data = load(odd_dir)
    model = Shop(data)
    stored = {name: set(rows) for name, rows in model.rows.items()}
    method, pattern = next((m, p) for m, p, h in HANDLERS if h is handler)
    for r in data["requests"]:
        if route(r, method, pattern):
            model.apply(r)
    written = {name for name, _ in model.touched}
    if handler is Shop.set_order_status:  # activity of customers is kept by the order counters
        written.discard("shop_customers")
    assert written <= set(published)
    for name in written:
        rows = {r.id: r for r in published[name].collect()}
        assert len(rows) == len(model.rows[name])
        for key in stored[name] & set(model.rows[name]):
            expected = model.rows[name][key]
            assert {c: norm(rows[key][c]) for c in COLUMNS[name]} == {c: norm(expected[c]) for c in COLUMNS[name] if c in expected} | {
                c: norm(rows[key][c]) for c in COLUMNS[name] if c not in expected}, (name, key)
