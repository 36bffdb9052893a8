"""Plain-Python models of the request handlers, applied one request at a time.

They read the same Parquet tables through DuckDB and follow the rules literally,
so the Spark plans (which apply whole request logs at once) can be checked
against a sequential run.
"""

from __future__ import annotations

import decimal
import json
import re
from decimal import Decimal

from tests.oracle import duck

WS = re.compile("^[\t\n\x0b\f\r    -     　﻿]*$")


def body_of(text):
    if text is None:
        return None
    try:
        v = json.loads(text, parse_float=Decimal, parse_int=Decimal)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def raw(v):
    """The text a JSON value reads as (what a map<string,string> holds)."""
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v)
    return str(v)


def num(v):
    t = raw(v)
    if t is None or isinstance(v, (dict, list)) or isinstance(v, bool):
        return None
    try:
        d = Decimal(t.strip())
    except (decimal.InvalidOperation, ValueError):
        return None
    return d if d.is_finite() else None


def flag(v, default):
    t = raw(v)
    return True if t == "true" else False if t == "false" else default


def dedup(rows):
    seen = {}
    for r in rows:
        seen.setdefault(r["id"], r)
    return seen


def fetch(con, sql):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def load(base_dir):
    con = duck(base_dir)
    return {
        "requests": fetch(con, "SELECT * FROM api_requests ORDER BY seq"),
        "orders": dedup(fetch(con, "SELECT * FROM shop_orders")),
        "customers": dedup(fetch(con, "SELECT * FROM shop_customers")),
        "products": dedup(fetch(con, "SELECT * FROM products")),
        "prescriptions": dedup(fetch(con, "SELECT * FROM prescriptions")),
        "messages": dedup(fetch(con, "SELECT id, customer_id, reply_to_message_id FROM chat_messages")),
    }


def route(req, method, pattern):
    if req["method"] != method:
        return None
    m = re.match(pattern, req["path"])
    return m


def q2(d):
    return None if d is None else d.quantize(Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)


def model_update_order_status(data):
    status = {i: o["status"] for i, o in data["orders"].items()}
    notes = {i: o["notes"] for i, o in data["orders"].items()}
    out = {}
    for r in data["requests"]:
        m = route(r, "PATCH", r"^/api/orders/([^/]+)/status$")
        if not m:
            continue
        oid = m.group(1)
        b = body_of(r["body"])
        if b is None:
            out[r["seq"]] = (False, "malformed_body", None, None)
            continue
        s = raw(b.get("status"))
        if s not in ("pending", "confirmed", "preparing", "ready", "delivered", "cancelled"):
            out[r["seq"]] = (False, "invalid_status", None, None)
            continue
        if oid not in status:
            out[r["seq"]] = (False, "not_found", None, None)
            continue
        prev = status[oid]
        status[oid] = s
        if "notes" in b:
            notes[oid] = raw(b["notes"])
        cust = data["customers"].get(data["orders"][oid]["customer_id"])
        reach = cust is not None and cust["viber_id"] not in (None, "")
        out[r["seq"]] = (True, None, prev, notes[oid], flag(b.get("notify_customer"), True) and reach)
    return out


def model_cancel_orders(data):
    status = {i: o["status"] for i, o in data["orders"].items()}
    out = {}
    for r in data["requests"]:
        m = route(r, "DELETE", r"^/api/orders/([^/]+)$")
        if not m:
            continue
        oid = m.group(1)
        if oid not in status:
            out[r["seq"]] = (False, "not_found", None, None, None)
            continue
        b = body_of(r["body"]) or {}
        reason = raw(b.get("reason"))
        prev = status[oid]
        status[oid] = "cancelled"
        note = f"Cancelled: {reason}" if reason not in (None, "") else "Order cancelled"
        cust = data["customers"].get(data["orders"][oid]["customer_id"])
        reach = cust is not None and cust["viber_id"] not in (None, "")
        out[r["seq"]] = (True, None, prev, note, flag(b.get("notify_customer"), True) and reach)
    return out


def model_append_order_items(data):
    state = {}
    for i, o in data["orders"].items():
        state[i] = {"lines": [(it["price"], it["quantity"]) for it in o["items"]],
                    "total": o["total_amount"], "final": o["final_amount"],
                    "disc": o["discount_amount"] or 0, "fee": o["delivery_fee"] or 0}
    out = {}
    for r in data["requests"]:
        m = route(r, "PATCH", r"^/api/orders/([^/]+)/items$")
        if not m:
            continue
        oid = m.group(1)
        b = body_of(r["body"])
        if b is None:
            out[r["seq"]] = (False, "malformed_body", None, None, None)
            continue
        items = b.get("items")
        if not isinstance(items, list) or not items or not all(isinstance(x, dict) for x in items):
            out[r["seq"]] = (False, "items_required", None, None, None)
            continue
        if oid not in state:
            out[r["seq"]] = (False, "not_found", None, None, None)
            continue
        st = state[oid]
        new = [(num(it.get("price")), num(it.get("quantity"))) for it in items]
        if flag(b.get("recalculate_total"), True):
            every = st["lines"] + new
            if any(p is None or q is None for p, q in every):
                out[r["seq"]] = (False, "unparsable_line", None, None, None)
                continue
            total = sum((Decimal(p) * int(q) for p, q in every), Decimal(0))
            st["total"] = q2(total)
            st["final"] = q2(st["total"] - st["disc"] + st["fee"])
        st["lines"] = st["lines"] + new
        out[r["seq"]] = (True, None, len(st["lines"]), st["total"], st["final"])
    return out


PRODUCT_STATUSES = ("active", "inactive", "out_of_stock", "discontinued")


def model_create_products(data):
    out = {}
    for r in data["requests"]:
        if not route(r, "POST", r"^/api/products$"):
            continue
        b = body_of(r["body"])
        if b is None:
            out[r["seq"]] = (False, "malformed_body", None, None)
            continue
        name, price = raw(b.get("name")), num(b.get("price"))
        if name in (None, "") or price is None or price == 0:
            out[r["seq"]] = (False, "name_and_price_required", None, None)
            continue
        stock = num(b.get("stock"))
        out[r["seq"]] = (True, None, q2(price), int(stock) if stock not in (None, 0) else 0)
    return out


def model_update_products(data):
    state = {i: dict(p) for i, p in data["products"].items()}
    touched = {}
    for r in data["requests"]:
        m = route(r, "PUT", r"^/api/products/([^/]+)$")
        if not m:
            continue
        pid = m.group(1)
        b = body_of(r["body"])
        if b is None or pid not in state:
            continue
        if "status" in b and raw(b["status"]) not in PRODUCT_STATUSES:
            continue
        for f in ("name", "category", "price", "stock", "status", "image_url", "description"):
            if f in b:
                v = b[f]
                if f == "price":
                    v = q2(num(v))
                elif f == "stock":
                    n = num(v)
                    v = None if n is None else int(n)
                else:
                    v = raw(v)
                state[pid][f] = v
        state[pid]["updated_at"] = r["received_at"]
        touched[pid] = True
    return {pid: state[pid] for pid in touched}


def model_upsert_customers(data):
    by_vid = {}
    for c in sorted(data["customers"].values(), key=lambda c: c["id"]):
        if c["viber_id"] is not None:
            e = by_vid.setdefault(c["viber_id"], {"name": c["name"], "phone": c["phone"], "address": c["address"],
                                                  "first_seen": c["first_seen"], "is_new": False})
            if c["first_seen"] is not None and (e["first_seen"] is None or c["first_seen"] < e["first_seen"]):
                e["first_seen"] = c["first_seen"]
    out = {}
    for r in data["requests"]:
        if not route(r, "POST", r"^/api/customers$"):
            continue
        b = body_of(r["body"])
        if b is None or raw(b.get("viber_id")) in (None, ""):
            continue
        vid = raw(b["viber_id"])
        e = by_vid.get(vid)
        if e is None:
            e = by_vid[vid] = {"name": None, "phone": None, "address": None, "first_seen": r["received_at"],
                               "is_new": True}
        for f in ("name", "phone", "address"):
            if f in b:
                e[f] = raw(b[f])
        e["last_active"] = r["received_at"]
        out[vid] = e
    return out


def model_update_customers(data):
    state = {i: dict(c) for i, c in data["customers"].items()}
    out = {}
    for r in data["requests"]:
        m = route(r, "PUT", r"^/api/customers/([^/]+)$")
        if not m:
            continue
        cid = m.group(1)
        b = body_of(r["body"])
        if b is None:
            err = "malformed_body"
        elif cid not in state:
            err = "not_found"
        elif "viber_id" in b and b["viber_id"] is None:
            err = "viber_id_required"
        elif "viber_id" in b and any(k != cid and c["viber_id"] == raw(b["viber_id"]) for k, c in state.items()):
            err = "viber_id_taken"
        else:
            err = None
        if err is None:
            for f in ("name", "phone", "address", "viber_id"):
                if f in b:
                    state[cid][f] = raw(b[f])
            state[cid]["last_active"] = r["received_at"]
        c = state.get(cid)
        out[r["seq"]] = (err is None, err) + ((c["name"], c["phone"], c["address"], c["viber_id"], c["last_active"])
                                              if c else (None,) * 5)
    return out


def model_update_prescription_status(data):
    state = {i: dict(p) for i, p in data["prescriptions"].items()}
    out = {}
    for r in data["requests"]:
        m = route(r, "PATCH", r"^/api/prescriptions/([^/]+)/status$")
        if not m:
            continue
        pid = m.group(1)
        b = body_of(r["body"])
        if b is None:
            out[r["seq"]] = (False, "malformed_body", None, None, None)
            continue
        s = raw(b.get("status"))
        if s not in ("pending", "reviewed", "rejected", "fulfilled"):
            out[r["seq"]] = (False, "invalid_status", None, None, None)
            continue
        if pid not in state:
            out[r["seq"]] = (False, "not_found", None, None, None)
            continue
        prev = state[pid]["status"]
        state[pid]["status"] = "approved" if s == "reviewed" else s
        if "notes" in b:
            state[pid]["notes"] = raw(b["notes"])
        out[r["seq"]] = (True, None, prev, state[pid]["status"], state[pid]["notes"])
    return out


def model_append_messages(data):
    out = {}
    ids = set(data["customers"])
    for r in data["requests"]:
        if not route(r, "POST", r"^/api/messages$"):
            continue
        b = body_of(r["body"])
        if b is None:
            out[r["seq"]] = ["malformed_body"]
            continue
        c, s, t = raw(b.get("customer_id")), raw(b.get("sender_type")), raw(b.get("message_text"))
        errs = []
        if c in (None, "") or s in (None, "") or t in (None, ""):
            errs.append("fields_required")
        if s not in ("customer", "admin", "system", "bot"):
            errs.append("invalid_sender_type")
        if c not in ids:
            errs.append("unknown_customer")
        out[r["seq"]] = errs
    return out


class Shop:
    """All five tables, changed by one request after another; ``touched`` holds the rows that requests wrote."""

    def __init__(self, data):
        self.rows = {name: {i: dict(r) for i, r in data[key].items()} for name, key in {
            "shop_customers": "customers", "products": "products", "shop_orders": "orders",
            "prescriptions": "prescriptions", "chat_messages": "messages"}.items()}
        self.touched = {}
        self.errors = {}

    def write(self, table, key, **values):
        row = self.rows[table].setdefault(key, {})
        row.update(values)
        self.touched[table, key] = row

    def remove(self, table, key):
        del self.rows[table][key]
        self.touched[table, key] = None

    def apply(self, r):
        for method, pattern, handler in HANDLERS:
            m = route(r, method, pattern)
            if m:
                b = body_of(r["body"])
                target = m.group(1) if m.groups() else None
                error = "malformed_body" if b is None and handler is not None and method != "DELETE" else handler(self, r, b or {}, target)
                self.errors[r["seq"]] = error
                return

    def see(self, customer, at):
        if customer in self.rows["shop_customers"]:
            self.write("shop_customers", customer, last_active=at)

    def create_order(self, r, b, _):
        items, total = b.get("items"), num(b.get("total_amount"))
        errors = []
        if not isinstance(items, list) or not items or not all(isinstance(i, dict) for i in items):
            errors.append("items_required")
        if total is None or total <= 0:
            errors.append("total_invalid")
        if b.get("delivery_address") is None or WS.match(raw(b["delivery_address"])):
            errors.append("address_required")
        if not errors and any(raw(i.get(k)) in (None, "") or num(i.get(k)) == 0 or (k == "quantity" and num(i[k]) is not None and int(num(i[k])) == 0)
                              for i in items for k in ("product_id", "name", "quantity", "price")):
            errors.append("item_incomplete")
        if errors:
            return ",".join(errors)
        owner = raw(b.get("customer_id"))
        owner = owner if owner in self.rows["shop_customers"] else None
        self.write("shop_orders", str(r["seq"]), customer_id=owner, status="pending", notes=raw(b.get("notes")), total_amount=q2(total),
                   items=None)
        if owner is not None:
            self.see(owner, r["received_at"])
            self.write("shop_customers", owner, total_orders=(self.rows["shop_customers"][owner]["total_orders"] or 0) + 1)

    def set_order_status(self, r, b, order):
        status = raw(b.get("status"))
        if status not in ("pending", "confirmed", "preparing", "ready", "delivered", "cancelled"):
            return "invalid_status"
        if order not in self.rows["shop_orders"]:
            return "not_found"
        before = self.rows["shop_orders"][order]
        if status == "delivered" != before["status"]:
            self.see(before["customer_id"], r["received_at"])
        self.write("shop_orders", order, status=status, **({"notes": raw(b["notes"])} if "notes" in b else {}))

    def add_items(self, r, b, order):
        items = b.get("items")
        if not isinstance(items, list) or not items or not all(isinstance(x, dict) for x in items):
            return "items_required"
        if order not in self.rows["shop_orders"]:
            return "not_found"
        row = self.rows["shop_orders"][order]
        lines = [*row["items"], *[{"price": num(i.get("price")), "quantity": num(i.get("quantity"))} for i in items]]
        if flag(b.get("recalculate_total"), True):
            if any(i["price"] is None or i["quantity"] is None for i in lines):
                return "unparsable_line"
            self.write("shop_orders", order, total_amount=q2(sum((Decimal(i["price"]) * int(i["quantity"]) for i in lines), Decimal(0))))
        self.write("shop_orders", order, items=lines)

    def cancel_order(self, r, b, order):
        if order not in self.rows["shop_orders"]:
            return "not_found"
        reason = raw(b.get("reason"))
        self.write("shop_orders", order, status="cancelled", notes=f"Cancelled: {reason}" if reason else "Order cancelled")

    def create_product(self, r, b, _):
        name, price = raw(b.get("name")), num(b.get("price"))
        if name in (None, "") or not price:
            return "name_and_price_required"
        self.write("products", str(r["seq"]), name=name, price=q2(price), status="active")

    def update_product(self, r, b, product):
        if product not in self.rows["products"]:
            return "not_found"
        if "status" in b and raw(b["status"]) not in PRODUCT_STATUSES:
            return "invalid_status"
        self.write("products", product, **{f: q2(num(b[f])) if f == "price" else raw(b[f]) for f in ("name", "price", "status") if f in b})

    def deactivate_product(self, r, b, product):
        if product not in self.rows["products"]:
            return "not_found"
        self.write("products", product, status="inactive")

    def upsert_customer(self, r, b, _):
        chat_id = raw(b.get("viber_id"))
        if chat_id in (None, ""):
            return "viber_id_required"
        holders = [k for k, c in self.rows["shop_customers"].items() if c["viber_id"] == chat_id]
        if not holders:
            holders = [str(r["seq"])]
            self.write("shop_customers", holders[0], viber_id=chat_id, name=None, status="active", notes=None, total_orders=0)
        for k in holders:
            self.write("shop_customers", k, last_active=r["received_at"], **({"name": raw(b["name"])} if "name" in b else {}))

    def update_customer(self, r, b, customer):
        people = self.rows["shop_customers"]
        if customer not in people:
            return "not_found"
        if "viber_id" in b:
            if b["viber_id"] is None:
                return "viber_id_required"
            if any(k != customer and c["viber_id"] == raw(b["viber_id"]) for k, c in people.items()):
                return "viber_id_taken"
        self.write("shop_customers", customer, last_active=r["received_at"], **{f: raw(b[f]) for f in ("name", "viber_id") if f in b})

    def delete_customer(self, r, b, customer):
        if customer not in self.rows["shop_customers"]:
            return "not_found"
        sent = self.rows["chat_messages"]
        own = {k for k, m in sent.items() if m["customer_id"] == customer}
        if any(m.get("reply_to_message_id") in own for k, m in sent.items() if k not in own):
            return "reply_refused"
        for table in ("prescriptions", "chat_messages"):
            for k in [k for k, row in self.rows[table].items() if row["customer_id"] == customer]:
                self.remove(table, k)
        for k in [k for k, o in self.rows["shop_orders"].items() if o["customer_id"] == customer]:
            self.write("shop_orders", k, customer_id=None)
        self.remove("shop_customers", customer)

    def set_prescription_status(self, r, b, prescription):
        status = raw(b.get("status"))
        if status not in ("pending", "reviewed", "rejected", "fulfilled"):
            return "invalid_status"
        if prescription not in self.rows["prescriptions"]:
            return "not_found"
        self.write("prescriptions", prescription, status="approved" if status == "reviewed" else status,
                   **({"notes": raw(b["notes"])} if "notes" in b else {}))

    def delete_prescription(self, r, b, prescription):
        if prescription not in self.rows["prescriptions"]:
            return "not_found"
        self.remove("prescriptions", prescription)

    def post_message(self, r, b, _):
        customer, sender, text = raw(b.get("customer_id")), raw(b.get("sender_type")), raw(b.get("message_text"))
        errors = ["fields_required"] * ("" in (customer or "", sender or "", text or ""))
        errors += ["invalid_sender_type"] * (sender not in ("customer", "admin", "system", "bot"))
        errors += ["unknown_customer"] * (customer not in self.rows["shop_customers"])
        if errors:
            return ",".join(errors)
        self.write("chat_messages", str(r["seq"]), customer_id=customer)
        if sender == "customer":
            self.see(customer, r["received_at"])

    def changed_rows(self):
        """Rows as ``applied_rows`` reports them."""
        amount = {"shop_orders": "total_amount", "products": "price"}
        columns = ("customer_id", "viber_id", "name", "status", "notes", "amount", "total_orders", "last_active")
        found = {}
        for (table, key), row in self.touched.items():
            row = row or {}
            lacks = {"products": ["notes"], "chat_messages": ["status", "notes"]}.get(table, [])
            found[table, key] = (not row, *[None if c in lacks else row.get(amount.get(table) if c == "amount" else c) for c in columns])
        return found


HANDLERS = [
    ("POST", r"^/api/orders$", Shop.create_order), ("PATCH", r"^/api/orders/([^/]+)/status$", Shop.set_order_status),
    ("PATCH", r"^/api/orders/([^/]+)/items$", Shop.add_items), ("DELETE", r"^/api/orders/([^/]+)$", Shop.cancel_order),
    ("POST", r"^/api/products$", Shop.create_product), ("PUT", r"^/api/products/([^/]+)$", Shop.update_product),
    ("DELETE", r"^/api/products/([^/]+)$", Shop.deactivate_product), ("POST", r"^/api/customers$", Shop.upsert_customer),
    ("PUT", r"^/api/customers/([^/]+)$", Shop.update_customer), ("DELETE", r"^/api/customers/([^/]+)$", Shop.delete_customer),
    ("PATCH", r"^/api/prescriptions/([^/]+)/status$", Shop.set_prescription_status),
    ("DELETE", r"^/api/prescriptions/([^/]+)$", Shop.delete_prescription), ("POST", r"^/api/messages$", Shop.post_message)]
