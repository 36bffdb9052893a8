"""Product, customer, prescription and message requests against one-at-a-time models."""

from __future__ import annotations

import datetime as dt
import hashlib
import json

from pyspark.sql import functions as F

from pillbox.operators import catalog, customers, prescriptions
from pillbox.plans import jobs
from pillbox.sources.images import store_images
from tests import models
from tests.oracle import duck, norm


def test_create_products_matches_model(spark, data_dirs):
    for d in data_dirs:
        want = models.model_create_products(models.load(d))
        got = jobs.create_products(spark, d).collect()
        assert len(got) == len(want)
        for r in got:
            assert (r.accepted, r.error, norm(r.price), r.stock) == tuple(norm(x) for x in want[r.seq]), r
            if r.accepted:
                assert r.status == "active"


def test_update_products_matches_model(spark, data_dirs):
    for d in data_dirs:
        want = models.model_update_products(models.load(d))
        got = {r.id: r for r in jobs.update_products(spark, d).collect()}
        assert set(got) == set(want)
        for pid, w in want.items():
            g = got[pid]
            for f in ("name", "category", "price", "stock", "status", "image_url", "description", "updated_at"):
                assert norm(getattr(g, f)) == norm(w[f]), (pid, f)


def test_deactivate_products(spark, data_dirs):
    for d in data_dirs:
        data = models.load(d)
        status = {i: p["status"] for i, p in data["products"].items()}
        got = {r.seq: r for r in jobs.deactivate_products(spark, d).collect()}
        for r in data["requests"]:
            m = models.route(r, "DELETE", r"^/api/products/([^/]+)$")
            if not m:
                continue
            g = got[r["seq"]]
            if m.group(1) in status:
                assert g.accepted and g.previous_status == status[m.group(1)]
                status[m.group(1)] = "inactive"
            else:
                assert not g.accepted and g.error == "not_found"


def test_upsert_customers_matches_model(spark, data_dirs):
    for d in data_dirs:
        want = models.model_upsert_customers(models.load(d))
        got = {r.viber_id: r for r in jobs.upsert_customers(spark, d).collect()}
        assert set(got) == set(want)
        for v, w in want.items():
            g = got[v]
            assert (g.name, g.phone, g.address, norm(g.first_seen), norm(g.last_active), g.is_new) == \
                (w["name"], w["phone"], w["address"], norm(w["first_seen"]), norm(w["last_active"]), w["is_new"]), v


def test_update_customers_matches_model(spark, data_dirs):
    for d in data_dirs:
        want = models.model_update_customers(models.load(d))
        got = jobs.update_customers(spark, d).collect()
        assert len(got) == len(want)
        for r in got:
            assert (r.accepted, r.error, r.name, r.phone, r.address, r.viber_id, norm(r.last_active)) == \
                tuple(norm(x) for x in want[r.seq]), r


def _reqs(spark, rows):
    return spark.createDataFrame(
        [(i + 1, dt.datetime(2024, 1, 5, 10, i), m, p, ("u", "anon", None), b) for i, (m, p, b) in enumerate(rows)],
        "seq bigint, received_at timestamp, method string, path string, "
        "principal struct<uid:string,role:string,user_role:string>, body string")


def test_chat_id_swap_chain(spark):
    cust = spark.createDataFrame([("a", "va", "A", None, None, None), ("b", "vb", "B", None, None, None)],
                                 "id string, viber_id string, name string, phone string, address string, "
                                 "last_active timestamp")
    reqs = _reqs(spark, [("PUT", "/api/customers/a", json.dumps({"viber_id": "vb"})),   # taken by b
                         ("PUT", "/api/customers/b", json.dumps({"viber_id": "vc"})),   # frees vb
                         ("PUT", "/api/customers/a", json.dumps({"viber_id": "vb"})),   # now free
                         ("PUT", "/api/customers/b", json.dumps({"viber_id": "va"})),   # a left va: free
                         ("PUT", "/api/customers/b", json.dumps({"viber_id": None}))])
    got = [(r.accepted, r.error, r.viber_id) for r in customers.update_customers(reqs, cust).orderBy("seq").collect()]
    assert got == [(False, "viber_id_taken", "va"), (True, None, "vc"), (True, None, "vb"), (True, None, "va"),
                   (False, "viber_id_required", "va")]


def test_delete_customers_cascade_and_refusal(spark):
    cust = spark.createDataFrame([("a",), ("b",), ("c",)], "id string")
    orders = spark.createDataFrame([("o1", "a"), ("o2", "c")], "id string, customer_id string")
    rx = spark.createDataFrame([("p1", "a"), ("p2", "b")], "id string, customer_id string")
    msgs = spark.createDataFrame([("m1", "a", None), ("m2", "b", None), ("m3", "c", "m2"), ("m4", "a", "m1")],
                                 "id string, customer_id string, reply_to_message_id string")
    reqs = _reqs(spark, [("DELETE", "/api/customers/a", None), ("DELETE", "/api/customers/b", None),
                         ("DELETE", "/api/customers/zz", None)])
    out = customers.delete_customers(reqs, cust, orders, rx, msgs)
    summary = {(r.target_table, r.action): r.rows for r in out["summary"].collect()}
    # b is refused: its message m2 has a reply from c, who stays; a's self-reply does not refuse.
    assert summary == {("shop_customers", "deleted"): 1, ("prescriptions", "deleted"): 1,
                       ("chat_messages", "deleted"): 2, ("shop_orders", "set_null"): 1,
                       ("api_requests", "rejected"): 2}
    left = {r.id: r.customer_id for r in out["shop_orders"].collect()}
    assert left == {"o1": None, "o2": "c"}


def test_delete_customers_leaves_no_orphans(spark, small_dir):
    from pillbox.sources.tables import Tables
    t = Tables(spark, small_dir)
    out = customers.delete_customers(t.api_requests, t.shop_customers, t.shop_orders, t.prescriptions,
                                     t.chat_messages)
    gone = out["deleted"].withColumnRenamed("cid", "customer_id")
    for name in ("shop_orders", "prescriptions", "chat_messages"):
        assert out[name].join(gone, "customer_id", "left_semi").count() == 0


def test_update_prescription_status_matches_model(spark, data_dirs):
    for d in data_dirs:
        want = models.model_update_prescription_status(models.load(d))
        got = jobs.update_prescription_status(spark, d).collect()
        assert len(got) == len(want)
        for r in got:
            assert (r.accepted, r.error, r.previous_status, r.stored_status, r.notes) == want[r.seq], r


def test_delete_prescriptions(spark, data_dirs):
    for d in data_dirs:
        data = models.load(d)
        alive = set(data["prescriptions"])
        got = {r.seq: r for r in jobs.delete_prescriptions(spark, d).collect()}
        for r in data["requests"]:
            m = models.route(r, "DELETE", r"^/api/prescriptions/([^/]+)$")
            if m:
                ok = m.group(1) in alive
                alive.discard(m.group(1))
                assert got[r["seq"]].deleted == ok


def test_append_messages_matches_model(spark, data_dirs):
    for d in data_dirs:
        want = models.model_append_messages(models.load(d))
        got = jobs.append_messages(spark, d).collect()
        assert {r.seq: r.errors for r in got} == want


def test_uploads_and_prescriptions(spark, data_dirs):
    for d in data_dirs:
        rows = duck(d).execute("SELECT upload_id, mimetype, size_bytes, original_name FROM prescription_uploads"
                               ).fetchall()
        got = {r.upload_id: r for r in jobs.ingest_prescription_uploads(spark, d).collect()}
        names = set()
        for uid, mime, size, orig in rows:
            g = got[uid]
            ok_type = mime in ("image/jpeg", "image/png", "image/jpg")
            assert g.admitted == (ok_type and size <= 5242880)
            assert g.reason == (None if g.admitted else "bad_type" if not ok_type else "too_large")
            if g.admitted:
                assert g.image_url.startswith("/uploads/")
                if "." in orig:
                    assert g.image_url.endswith(orig[orig.rindex("."):])
                names.add(g.image_url)
        assert len(names) == sum(1 for g in got.values() if g.admitted)
        created = jobs.create_prescriptions(spark, d).collect()
        assert len(created) == len(names)


def test_upload_edge_vectors(spark):
    df = spark.createDataFrame([(u, n, m, s, "/tmp/in/" + u, None, None, None)
                                for u, n, m, s in [("a", "x.png", "image/png", 1024),
                                                   ("b", "x.pdf", "application/pdf", 1024),
                                                   ("c", "x.png", "image/png", 6 * 1024 * 1024),
                                                   ("d", "x.JPG", "image/jpeg", 5242880)]],
                               "upload_id string, original_name string, mimetype string, size_bytes bigint, "
                               "path string, customer_id string, notes string, uploaded_at timestamp")
    got = {r.upload_id: (r.admitted, r.reason) for r in prescriptions.ingest_prescription_uploads(df).collect()}
    assert got == {"a": (True, None), "b": (False, "bad_type"), "c": (False, "too_large"), "d": (True, None)}


def test_seed_twice_adds_nothing(spark, small_dir):
    first = jobs.seed_reference_rows(spark, small_dir)
    cats = duck(small_dir).execute("SELECT name FROM categories").fetchall()
    stored = {c[0] for c in cats}
    assert {r.name for r in first.collect()} == {s[0] for s in catalog.SEED_CATEGORIES} - stored
    again = catalog.seed_reference_rows(first.select("name"))
    assert again.count() == 0


def test_generic_cascade(spark):
    from pillbox.operators.cascade import cascade_delete
    orders = spark.createDataFrame([("o1", "c1"), ("o2", "c1")], "id string, customer_id string")
    deliveries = spark.createDataFrame([("d1", "o1"), ("d2", "o2")], "id string, order_id string")
    logs = spark.createDataFrame([("l1", "p1", "o2")], "id string, product_id string, order_id string")
    rx = spark.createDataFrame([("r1", "c1", "o1")], "id string, customer_id string, order_id string")
    msgs = spark.createDataFrame([("m1", "c1", "o1", None)],
                                 "id string, customer_id string, order_id string, reply_to_message_id string")
    products = spark.createDataFrame([("p1",)], "id string")
    tables = {"shop_orders": orders, "deliveries": deliveries, "inventory_logs": logs, "prescriptions": rx,
              "chat_messages": msgs, "products": products}
    ask = spark.createDataFrame([("o1", "o1"), ("o2", "o2")], "id string, root string")
    res = cascade_delete(tables, "shop_orders", ask)
    # o2 is refused: a stock movement still points at it; o1 goes with its delivery.
    assert {r.root for r in res["refused"].collect()} == {"o2"}
    out = res["tables"]
    assert {r.id for r in out["shop_orders"].collect()} == {"o2"}
    assert {r.id for r in out["deliveries"].collect()} == {"d2"}
    assert [r.order_id for r in out["prescriptions"].collect()] == [None]
    assert [r.order_id for r in out["chat_messages"].collect()] == [None]
    # deleting the product drops its stock movements
    res = cascade_delete(tables, "products", spark.createDataFrame([("p1", "p1")], "id string, root string"))
    assert res["tables"]["inventory_logs"].count() == 0


def test_image_store_holds_each_admitted_file_once(spark, tmp_path):
    # Made-up uploads for the test: equal contents, an empty file, one over the size limit and a document.
    uploads = [("u1", "a.png", "image/png", 15, b"image"), ("u2", "a.png", "image/png", 15, b"image"), ("u3", "no extension", "image/jpg", 0, b""),
               ("u4", "b.png", "image/png", 6 << 20, b"large"), ("u5", "c.pdf", "application/pdf", 18, b"%PDF")]
    for name, *_, data in uploads:
        (tmp_path / name).write_bytes(data)
    manifest = spark.createDataFrame([(*u[:4], "same path", None, None, None) for u in uploads],
                                     "upload_id string, original_name string, mimetype string, size_bytes bigint, path string, "
                                     "customer_id string, notes string, uploaded_at timestamp")
    admitted = prescriptions.ingest_prescription_uploads(manifest).withColumn("file", F.concat(F.lit(f"{tmp_path}/"), "upload_id"))
    before = None
    for _ in range(2):  # a second run finds everything in place
        found = {r.upload_id: r for r in store_images(admitted, f"{tmp_path}/store").collect()}
        files = {f.name: (f.read_bytes(), f.stat().st_mtime_ns) for f in (tmp_path / "store").iterdir()}
        assert before in (None, files)
        before = files
    assert {i: files[r.image_url.removeprefix("/uploads/")][0] for i, r in found.items()} == {"u1": b"image", "u2": b"image", "u3": b""}
    assert len(files) == 3 and found["u1"].image_url.endswith(".png")
    assert found["u1"].sha256 == hashlib.sha256(b"image").hexdigest() and found["u1"].bytes_stored == 5
    assert all((tmp_path / name).exists() for name, *_ in uploads) and not list((tmp_path / "store.incoming").iterdir())


def test_insert_rows_fills_defaults(spark):
    import datetime as dt

    from pillbox.sources.tables import SCHEMAS, insert_rows
    now = dt.datetime(2024, 1, 5, 10, 0)
    snap = spark.createDataFrame([], SCHEMAS["products"])
    rows = spark.createDataFrame([("p1", "Cough syrup", None)], "id string, name string, stock int")
    out = insert_rows(snap, rows, "products", now).collect()
    assert len(out) == 1
    r = out[0]
    # an explicit null is kept; left-out columns take the table defaults
    assert r.stock is None and r.min_stock_level == 5 and r.status == "active" and r.featured is False
    assert r.created_at == now and r.updated_at == now and r.price is None
