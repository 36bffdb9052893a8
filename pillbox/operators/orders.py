"""Order changes from the REST request log: creation, status updates, added
lines, cancellations, numbering, and the notices and feed events they raise.

Requests are applied in ``seq`` order. Whether a request is accepted depends
only on its own body and on rows that these routes never remove, so acceptance
is computed row by row; values that do depend on earlier requests (previous
status, running line totals) are windows over one order's accepted requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pillbox.functions.templates import (fill, language_of, order_notice_case, template_text)
from pillbox.functions.text import format_grouped, format_mmk, is_blank
from pillbox.operators.common import stable_id
from pillbox.operators.scan import Scan, keyed_scan
from pillbox.sources.requests import field, flag, has, lines, nonempty, number, routed

ORDER_ROUTE_STATUSES = ["pending", "confirmed", "preparing", "ready", "delivered", "cancelled"]
SEQ_BUCKET = 1 << 20


def _order_state(orders: DataFrame) -> DataFrame:
    return orders.select(F.col("id").alias("target_id"), F.lit(True).alias("found"),
                         F.col("status").alias("stored_status"), F.col("notes").alias("stored_notes"),
                         F.col("customer_id").alias("order_customer_id"),
                         F.col("order_number").alias("stored_order_number"))


def _chat_ids(customers: DataFrame) -> DataFrame:
    """Customers that can be messaged: id -> chat id, name and language."""
    return customers.select(F.col("id").alias("order_customer_id"),
                            F.col("viber_id").alias("customer_viber_id"),
                            F.col("name").alias("customer_name"),
                            F.col("preferred_language").alias("customer_language"))


def global_rank(df: DataFrame, bucket: Column, order: list[Column]) -> DataFrame:
    """Dense 1-based rank of every row in ``order`` across the whole frame.

    Rows are ranked inside buckets that follow the same order (one task per
    bucket), and bucket offsets come from a cumulative sum over the small table
    of bucket counts, so no single task ever sees all rows.
    """
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_bucket", (F.sum("_n").over(
        Window.orderBy(F.col("_bucket").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    within = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order))
    return (b.withColumn("_within", within)
            .join(offsets, b["_bucket"].eqNullSafe(offsets["_bucket"]), "left")
            .select(*[b[c] for c in df.columns],
                    (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_within")).alias("rank")))


def order_number_high_mark(orders: DataFrame) -> Column:
    """Largest integer suffix after the last '-' among existing order numbers (0 if none)."""
    suffix = F.substring_index(F.col("order_number"), "-", -1).try_cast("bigint")
    return orders.where(F.col("order_number").isNotNull()).select(
        F.coalesce(F.max(suffix), F.lit(0))).scalar()


def format_order_number(day: Column, n: Column) -> Column:
    """'ORD-yyyyMMdd-N' with N zero-padded to at least four digits and never cut."""
    return F.concat(F.lit("ORD-"), F.date_format(day, "yyyyMMdd"), F.lit("-"), F.format_string("%04d", n))


def assign_order_numbers(orders: DataFrame) -> DataFrame:
    """Numbers for orders without one, continuing the single global sequence by creation time."""
    need = orders.where(F.col("order_number").isNull()).select("id", "created_at")
    high = order_number_high_mark(orders)
    ranked = global_rank(need, F.coalesce(F.to_date("created_at"), F.lit("9999-12-31").cast("date")),
                         [F.col("created_at").asc_nulls_last(), F.col("id").asc()])
    return ranked.select(F.col("id").alias("order_id"), "created_at",
                         format_order_number(F.col("created_at"), high + F.col("rank")).alias("order_number"))


# ------------------------------------------------------------------ creation

def _line_incomplete(it: Column) -> Column:
    def missing(v: Column) -> Column:
        return v.isNull() | (v == "")

    def zero(v: Column) -> Column:
        return F.coalesce(v == 0, F.lit(False))
    return (missing(it["product_id"]) | zero(number(it["product_id"])) | missing(it["name"]) | zero(number(it["name"]))
            | missing(it["quantity"]) | zero(number(it["quantity"]).try_cast("bigint"))
            | missing(it["price"]) | zero(number(it["price"])))


def create_orders(requests: DataFrame, customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Validate, resolve, number and insert order-creation requests (one row per request).

    Besides the published columns the result carries ``order_id``, ``received_at``
    and the parsed request fields used to build the new order rows.
    """
    r = routed(requests, "orders.create")
    items = lines(field("items"))
    total = number(field("total_amount"))
    head = F.array_compact(F.array(
        F.when(items.isNull() | (F.size(items) == 0), F.lit("items_required")),
        F.when(total.isNull() | (total <= 0), F.lit("total_invalid")),
        F.when(is_blank(field("delivery_address")), F.lit("address_required"))))
    errors = (F.when(F.col("malformed"), F.array(F.lit("malformed_body")))
              .when(F.size(head) > 0, head)
              .when(F.exists(items, _line_incomplete), F.array(F.lit("item_incomplete")))
              .otherwise(F.array().cast("array<string>")))
    parsed = r.select("seq", "received_at", errors.alias("errors"),
                      field("customer_id").alias("requested_customer_id"),
                      total.alias("total"), items.alias("lines"),
                      field("delivery_address").alias("delivery_address"),
                      field("phone").alias("phone"), field("notes").alias("notes"),
                      field("prescription_image").alias("prescription_image"))
    known = customers.select(F.col("id").alias("requested_customer_id"),
                             F.col("id").alias("known_customer_id")).distinct()
    parsed = parsed.join(known, "requested_customer_id", "left").withColumn(
        "accepted", F.size("errors") == 0)
    high = order_number_high_mark(orders)
    ranked = global_rank(parsed.where("accepted").select("seq"), F.floor(F.col("seq") / SEQ_BUCKET),
                         [F.col("seq").asc()])
    out = parsed.join(ranked, "seq", "left")
    acc = F.col("accepted")
    amount = F.col("total").try_cast("decimal(10,2)")
    return out.select(
        "seq", "accepted", "errors",
        F.when(acc, F.col("known_customer_id")).alias("customer_id"),
        F.when(acc, amount).alias("total_amount"),
        F.when(acc, amount).alias("final_amount"),
        F.when(acc, F.lit("pending")).alias("status"),
        F.when(acc, format_order_number(F.col("received_at"), high + F.col("rank"))).alias("order_number"),
        F.when(acc, stable_id("order", F.col("seq"))).alias("order_id"),
        "received_at", "lines", "delivery_address", "phone", "notes", "prescription_image")


CREATE_ORDER_COLUMNS = ["seq", "accepted", "errors", "customer_id", "total_amount", "final_amount",
                        "status", "order_number"]


def created_order_rows(created: DataFrame) -> DataFrame:
    """New order rows (snapshot layout) for accepted creation requests."""
    item = F.transform("lines", lambda it: F.struct(
        it["product_id"].alias("product_id"), it["name"].alias("name"),
        number(it["quantity"]).try_cast("bigint").try_cast("int").alias("quantity"),
        number(it["price"]).try_cast("decimal(10,2)").alias("price")))
    return created.where("accepted").select(
        F.col("order_id").alias("id"), "order_number", "customer_id", item.alias("items"),
        "total_amount", F.lit(0).cast("decimal(10,2)").alias("discount_amount"),
        F.lit(0).cast("decimal(10,2)").alias("delivery_fee"), "final_amount", "delivery_address",
        F.col("phone").alias("delivery_phone"), "prescription_image",
        F.lit("cash_on_delivery").alias("payment_method"), F.lit("pending").alias("payment_status"),
        "status", F.lit("normal").alias("priority"), F.lit("viber").alias("source"), "notes",
        F.col("received_at").alias("created_at"), F.col("received_at").alias("updated_at"),
        F.lit(None).cast("timestamp").alias("delivered_at"))


# ------------------------------------------------------------------ status updates

def update_order_status(requests: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Status changes in request order, with the previous status and whether a notice goes out."""
    r = routed(requests, "orders.status").join(_order_state(orders), "target_id", "left")
    status = field("status")
    error = (F.when(F.col("malformed"), F.lit("malformed_body"))
             .when(~F.coalesce(status.isin(*ORDER_ROUTE_STATUSES), F.lit(False)), F.lit("invalid_status"))
             .when(F.col("found").isNull(), F.lit("not_found")))
    r = r.select("seq", "received_at", F.col("target_id").alias("order_id"), error.alias("error"),
                 status.alias("new_status"), has("notes").alias("sets_notes"), field("notes").alias("req_notes"),
                 flag(field("notify_customer"), True).alias("notify"), "stored_status", "stored_notes",
                 "order_customer_id")
    r = r.withColumn("accepted", F.col("error").isNull())
    acc = F.col("accepted")
    r = keyed_scan(r, "order_id", "seq", [
        Scan("_prev", F.when(acc, F.col("new_status")), "last", inclusive=False),
        Scan("_notes", F.when(acc & F.col("sets_notes"), F.struct(F.col("req_notes").alias("v"))), "last")])
    prev = F.coalesce(F.col("_prev"), F.col("stored_status"))
    notes = F.when(F.col("_notes").isNull(), F.col("stored_notes")).otherwise(F.col("_notes.v"))
    cust = _chat_ids(customers)
    reachable = F.coalesce(nonempty(F.col("customer_viber_id")), F.lit(False))
    return (r.withColumn("previous_status", F.when(acc, prev)).withColumn("notes_after", F.when(acc, notes))
            .join(cust, "order_customer_id", "left")
            .select("seq", "order_id", "accepted", "error", "previous_status",
                    F.col("new_status"), F.col("notes_after").alias("notes"),
                    F.when(acc, F.col("notify") & reachable).alias("notification_sent"),
                    "sets_notes", "received_at", "order_customer_id", "customer_viber_id", "customer_name",
                    "customer_language"))


UPDATE_ORDER_STATUS_COLUMNS = ["seq", "order_id", "accepted", "error", "previous_status", "new_status",
                               "notes", "notification_sent"]


# ------------------------------------------------------------------ added lines

def append_order_items(requests: DataFrame, orders: DataFrame) -> DataFrame:
    """Append requested lines in request order and, unless told not to, recompute the totals.

    A recomputation fails ('unparsable_line') when any line of the order -- stored,
    appended earlier or sent now -- has a price or quantity that is not a number.
    Lines appended without recomputation are never checked, so the only way an
    earlier request can spoil a later one is an accepted non-recomputing append of
    a bad line: that closes the recursion and keeps this a pair of windows.
    """
    state = orders.select(
        F.col("id").alias("target_id"), F.lit(True).alias("found"),
        F.size("items").alias("stored_lines"),
        F.exists("items", lambda it: it["price"].isNull() | it["quantity"].isNull()).alias("stored_bad"),
        F.aggregate("items", F.lit(0).cast("decimal(38,10)"),
                    lambda acc, it: (acc + F.coalesce(it["price"] * it["quantity"], F.lit(0))).cast("decimal(38,10)")
                    ).alias("stored_sum"),
        F.col("total_amount").alias("stored_total"), F.col("final_amount").alias("stored_final"),
        "discount_amount", "delivery_fee")
    new = lines(field("items"))
    r = routed(requests, "orders.items").join(state, "target_id", "left")
    error = (F.when(F.col("malformed"), F.lit("malformed_body"))
             .when(new.isNull() | (F.size(new) == 0), F.lit("items_required"))
             .when(F.col("found").isNull(), F.lit("not_found")))
    line_bad = F.exists(new, lambda it: number(it["price"]).isNull() | number(it["quantity"]).try_cast("bigint").isNull())
    line_sum = F.aggregate(new, F.lit(0).cast("decimal(38,10)"),
                           lambda acc, it: F.try_add(acc, F.try_multiply(
                               number(it["price"]), number(it["quantity"]).try_cast("bigint"))).try_cast("decimal(38,10)"))
    r = r.select("seq", "received_at", F.col("target_id").alias("order_id"), error.alias("pre_error"),
                 flag(field("recalculate_total"), True).alias("recalc"),
                 (F.coalesce(line_bad, F.lit(False)) | line_sum.isNull()).alias("own_bad"), line_sum.alias("own_sum"),
                 F.size(new).alias("own_lines"), new.alias("new_lines"),
                 "stored_lines", "stored_bad", "stored_sum", "stored_total", "stored_final",
                 "discount_amount", "delivery_fee")
    cand = F.col("pre_error").isNull()
    r = keyed_scan(r, "order_id", "seq", [
        Scan("_spoiled", F.when(cand & ~F.col("recalc") & F.col("own_bad"), F.lit(1)), "max", inclusive=False)])
    r = r.withColumn("bad_before", F.col("stored_bad") | F.coalesce(F.col("_spoiled") == 1, F.lit(False)))
    ok = cand & (~F.col("recalc") | (~F.col("bad_before") & ~F.col("own_bad")))
    r = r.withColumn("accepted", ok).withColumn(
        "error", F.when(cand & ~ok, F.lit("unparsable_line")).otherwise(F.col("pre_error")))
    acc = F.col("accepted")
    r = keyed_scan(r, "order_id", "seq", [
        Scan("_lines", F.when(acc, F.col("own_lines")).otherwise(0), "sum"),
        Scan("_sum", F.when(acc, F.col("own_sum")).otherwise(F.lit(0).cast("decimal(38,10)")), "sum")])
    total_lines = F.col("stored_lines") + F.col("_lines")
    recalced_total = (F.col("stored_sum") + F.col("_sum")).try_cast("decimal(10,2)")
    recalced_final = (recalced_total - F.coalesce("discount_amount", F.lit(0))
                      + F.coalesce("delivery_fee", F.lit(0))).try_cast("decimal(10,2)")
    r = r.withColumn("r_total", F.when(acc & F.col("recalc"), recalced_total)).withColumn(
        "r_final", F.when(acc & F.col("recalc"), recalced_final))
    r = keyed_scan(r, "order_id", "seq", [
        Scan("lr", F.when(acc & F.col("recalc"), F.struct(F.col("r_total").alias("t"), F.col("r_final").alias("f"))),
             "last")])
    r = r.withColumn("total_lines", total_lines)
    return r.select(
        "seq", "order_id", "accepted", "error",
        F.when(acc, F.col("total_lines")).cast("int").alias("total_items"),
        F.when(acc, F.when(F.col("lr").isNull(), F.col("stored_total")).otherwise(F.col("lr.t"))).alias("total_amount"),
        F.when(acc, F.when(F.col("lr").isNull(), F.col("stored_final")).otherwise(F.col("lr.f"))).alias("final_amount"),
        "received_at", "new_lines")


APPEND_ORDER_ITEMS_COLUMNS = ["seq", "order_id", "accepted", "error", "total_items", "total_amount",
                              "final_amount"]


# ------------------------------------------------------------------ cancellations

def cancel_orders(requests: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Cancel orders from any status; notes become the reason or 'Order cancelled'."""
    r = routed(requests, "orders.cancel").join(_order_state(orders), "target_id", "left")
    reason = field("reason")
    r = r.select("seq", "received_at", F.col("target_id").alias("order_id"),
                 F.when(F.col("found").isNull(), F.lit("not_found")).alias("error"),
                 F.when(nonempty(reason), reason).alias("reason"),
                 flag(field("notify_customer"), True).alias("notify"), "stored_status", "order_customer_id")
    r = r.withColumn("accepted", F.col("error").isNull())
    acc = F.col("accepted")
    r = keyed_scan(r, "order_id", "seq", [Scan("_before", F.when(acc, F.lit(1)), "max", inclusive=False)])
    prev = F.when(F.col("_before").isNull(), F.col("stored_status")).otherwise(F.lit("cancelled"))
    notes = F.when(F.col("reason").isNotNull(), F.concat(F.lit("Cancelled: "), F.col("reason"))).otherwise(
        F.lit("Order cancelled"))
    reachable = F.coalesce(nonempty(F.col("customer_viber_id")), F.lit(False))
    return (r.withColumn("previous_status", F.when(acc, prev))
            .join(_chat_ids(customers), "order_customer_id", "left")
            .select("seq", "order_id", "accepted", "error", "previous_status",
                    F.when(acc, notes).alias("notes"),
                    F.when(acc, F.col("notify") & reachable).alias("notification_sent"),
                    "received_at", "reason", "order_customer_id", "customer_viber_id", "customer_name",
                    "customer_language"))


CANCEL_ORDERS_COLUMNS = ["seq", "order_id", "accepted", "error", "previous_status", "notes",
                         "notification_sent"]


# ------------------------------------------------------------------ change events

def order_status_changes(status_updates: DataFrame, cancels: DataFrame, orders: DataFrame) -> DataFrame:
    """One event per accepted status update or cancellation that really changes the status."""
    moves = (status_updates.where("accepted").select("seq", "order_id", "new_status")
             .unionByName(cancels.where("accepted").select("seq", "order_id",
                                                           F.lit("cancelled").alias("new_status"))))
    state = orders.select(F.col("id").alias("order_id"), F.col("status").alias("stored_status"),
                          "customer_id", "order_number")
    scanned = keyed_scan(moves.join(state, "order_id"), "order_id", "seq",
                         [Scan("_prev", F.col("new_status"), "last", inclusive=False)])
    changed = scanned.withColumn("old_status", F.coalesce(F.col("_prev"), F.col("stored_status"))).where(
        ~F.col("new_status").eqNullSafe(F.col("old_status")))
    payload = F.to_json(F.struct("order_id", "customer_id", "old_status", "new_status", "order_number"),
                        {"ignoreNullFields": "false"})
    return changed.select("seq", "order_id", "customer_id", "old_status", "new_status", "order_number",
                          payload.alias("payload"))


def order_status_notices(status_updates: DataFrame) -> DataFrame:
    """The status notice of every notified status change, queued for the customer's chat id."""
    sent = status_updates.where(F.col("notification_sent"))
    case = order_notice_case(F.col("new_status"))
    # The stored preference is reported as is; anything but the two languages renders both texts.
    text = fill(template_text("order_status", case, language_of(F.col("customer_language"))),
                order_id=F.col("order_id"))
    return sent.select("seq", F.col("customer_viber_id").alias("receiver"), case.alias("template_status"),
                       F.col("customer_language").alias("language"), F.lit("text").alias("type"), text.alias("text"))


def order_activity_feed(created: DataFrame, status_updates: DataFrame, item_appends: DataFrame,
                        cancels: DataFrame, customers: DataFrame) -> DataFrame:
    """Feed events raised by accepted order requests (append-only)."""
    names = customers.select(F.col("id").alias("customer_id"), F.col("name").alias("cname"),
                             F.col("phone").alias("cphone"))

    def event(df, name, audience, customer_name, payload):
        return df.select("seq", F.lit(name).alias("event"), F.lit(audience).alias("audience"),
                         F.col("received_at").alias("ts"), "order_id", customer_name.alias("customer_name"),
                         F.to_json(payload).alias("payload"))

    c = created.where("accepted").join(names, "customer_id", "left")
    walk_in = F.coalesce(F.col("cname"), F.lit("Walk-in Customer"))
    phone = F.coalesce(F.col("phone"), F.col("cphone"), F.lit("No phone"))
    frames = [
        event(c, "new_order", "all", walk_in, F.struct(
            "order_id", "order_number", "customer_id", walk_in.alias("customer_name"), phone.alias("phone"),
            "total_amount", format_mmk(F.col("total_amount")).alias("formatted_amount"), "status")),
        event(c, "order_created", "admin", F.col("cname"), F.struct(
            "order_id", "order_number", "customer_id", "total_amount", "status",
            F.struct(F.col("customer_id").alias("id"), F.col("cname").alias("name")).alias("customer"))),
    ]
    # A cancellation in between is a change too.
    moves = (status_updates.where("accepted").withColumn("to", F.col("new_status"))
             .unionByName(cancels.where("accepted").select("seq", "order_id", F.lit("cancelled").alias("to")), allowMissingColumns=True))
    s = (keyed_scan(moves, "order_id", "seq", [Scan("from", "to", "last", inclusive=False)]).where("accepted")
         .withColumn("previous_status", F.coalesce("from", "previous_status")))
    frames += [
        event(s, "order_updated", "all", F.col("customer_name"), F.struct(
            "order_id", F.col("new_status").alias("status"), "previous_status", "notes")),
        event(s, "order_status_changed", "admin", F.coalesce("customer_name", F.lit("Unknown")), F.struct(
            "order_id", F.col("previous_status").alias("old_status"), "new_status",
            F.coalesce("customer_name", F.lit("Unknown")).alias("customer_name"))),
    ]
    i = item_appends.where("accepted")
    frames.append(event(i, "order_items_updated", "admin", F.lit(None).cast("string"), F.struct(
        "order_id", F.col("new_lines").alias("new_items"), F.col("total_items"),
        F.col("total_amount").alias("new_total"))))
    k = cancels.where("accepted")
    frames.append(event(k, "order_cancelled", "admin", F.coalesce("customer_name", F.lit("Unknown")), F.struct(
        "order_id", F.coalesce("customer_name", F.lit("Unknown")).alias("customer_name"),
        F.coalesce("reason", F.lit("No reason provided")).alias("reason"))))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def render_order_confirmations(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Confirmation text of every stored order in its customer's language."""
    lang_of = customers.select(F.col("id").alias("customer_id"), F.col("preferred_language").alias("pl"))
    o = orders.join(lang_of, "customer_id", "left")
    lang = language_of(F.col("pl"))
    text = fill(template_text("order_confirmation", F.lit("new"), lang), order_id=F.col("id"),
                total=format_grouped(F.col("total_amount")), address=F.col("delivery_address"))
    return o.select(F.col("id").alias("order_id"), lang.alias("language"), text.alias("text"))
