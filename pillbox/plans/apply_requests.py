"""Apply the whole REST change-request log to the table snapshots, as if one request came after the other.

A request is judged on what all earlier ones left, whatever their routes: a message to a customer deleted before is refused,
and a chat id that was given up can be taken. The result is the decision for every request and the changed rows of
five tables, from which follow new snapshots, change rows, customer notices and feed events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pillbox.operators import catalog, customers, derived, messages, notices, orders, prescriptions
from pillbox.operators.chat_ids import ChatIds, hold_chat_ids, last_posted
from pillbox.operators.common import new_customer_id, union_all
from pillbox.operators.deletions import deletion_times
from pillbox.operators.scan import Scan, keyed_scan
from pillbox.session import stored, stored_all
from pillbox.sources.requests import field, has, nonempty, with_route
from pillbox.sources.tables import Tables, snapshot, with_defaults

APPLIED_TABLES = ["shop_customers", "products", "shop_orders", "prescriptions", "chat_messages"]
CHANGE_TABLES = ["shop_customers", "shop_orders", "chat_messages", "prescriptions"]


def _latest(df: DataFrame, key: str, value: F.Column, alias: str) -> DataFrame:
    return df.groupBy(key).agg(F.max_by(F.struct(value.alias("v")), F.col("seq")).alias(alias))


def new_orders_snapshot(before: DataFrame, created: DataFrame, status: DataFrame, items: DataFrame,
                        cancels: DataFrame, gone_customers: DataFrame) -> DataFrame:
    """Orders after creation, status updates, cancellations, added lines and customer deletions."""
    moves = (status.where("accepted").select("order_id", "seq", F.col("new_status").alias("st"), "received_at")
             .unionByName(cancels.where("accepted").select("order_id", "seq", F.lit("cancelled").alias("st"),
                                                           "received_at")))
    last_status = moves.groupBy("order_id").agg(F.max_by("st", "seq").alias("n_status"),
                                                F.max("received_at").alias("n_updated"))
    notes = (status.where("accepted AND sets_notes").select("order_id", "seq", F.col("notes").alias("nt"))
             .unionByName(cancels.where("accepted").select("order_id", "seq", F.col("notes").alias("nt"))))
    last_notes = _latest(notes, "order_id", F.col("nt"), "n_notes")
    typed = F.transform("new_lines", lambda it: F.struct(
        it["product_id"].alias("product_id"), it["name"].alias("name"),
        F.trim(it["quantity"]).try_cast("decimal(38,10)").try_cast("int").alias("quantity"),
        F.trim(it["price"]).try_cast("decimal(10,2)").alias("price")))
    appended = (items.where("accepted").groupBy("order_id")
                .agg(F.sort_array(F.collect_list(F.struct(F.col("seq"), typed.alias("lines")))).alias("batches"),
                     F.max_by(F.struct("total_amount", "final_amount"), "seq").alias("n_tot"),
                     F.max("received_at").alias("i_updated")))
    new_lines = F.flatten(F.transform("batches", lambda b: b["lines"]))
    base = before.unionByName(orders.created_order_rows(created))
    gone = gone_customers.select(F.col("cid").alias("customer_id"), F.lit(True).alias("_gone"))
    j = (base.join(last_status.withColumnRenamed("order_id", "id"), "id", "left")
         .join(last_notes.withColumnRenamed("order_id", "id"), "id", "left")
         .join(appended.withColumnRenamed("order_id", "id"), "id", "left")
         .join(gone, "customer_id", "left"))
    cols = []
    for c in before.columns:
        if c == "status":
            cols.append(F.coalesce("n_status", "status").alias(c))
        elif c == "notes":
            cols.append(F.when(F.col("n_notes").isNull(), F.col("notes")).otherwise(F.col("n_notes.v")).alias(c))
        elif c == "items":
            cols.append(F.when(F.col("batches").isNull(), F.col("items"))
                        .otherwise(F.concat(F.col("items"), new_lines)).alias(c))
        elif c in ("total_amount", "final_amount"):
            cols.append(F.coalesce(F.col(f"n_tot.{c}"), F.col(c)).alias(c))
        elif c == "updated_at":
            cols.append(F.greatest("updated_at", "n_updated", "i_updated").alias(c))
        elif c == "customer_id":
            cols.append(F.when(F.col("_gone"), F.lit(None).cast("string")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols)


def new_products_snapshot(before: DataFrame, created: DataFrame, updated: DataFrame,
                          deactivated: DataFrame, requests: DataFrame, rejects: DataFrame) -> DataFrame:
    """Products after creation, field patches and soft deletes (status: the last request setting it wins)."""
    routed = with_route(requests)
    sets_status = (routed.where((F.col("route") == "products.update") & has("status"))
                   .select(F.col("target_id").alias("id"), "seq", F.col("b")["status"].alias("st"))
                   .join(updated.select("id"), "id", "left_semi").join(rejects.select("seq"), "seq", "left_anti")
                   .select("id", "seq", "st"))
    offs = deactivated.where("accepted").select(F.col("product_id").alias("id"), "seq", F.lit("inactive").alias("st"))
    status = sets_status.unionByName(offs).groupBy("id").agg(F.max_by("st", "seq").alias("n_status"))
    touched = (updated.select("id", "updated_at")
               .unionByName(deactivated.where("accepted").select(F.col("product_id").alias("id"),
                                                                 F.col("received_at").alias("updated_at")))
               .groupBy("id").agg(F.max("updated_at").alias("n_updated")))
    fields = [f for f in catalog.PRODUCT_FIELDS if f != "status"]
    patched = updated.select("id", F.lit(True).alias("_patched"), *[F.col(f).alias(f"n_{f}") for f in fields])
    new_rows = created.where("accepted").select(
        F.col("product_id").alias("id"), "name", "category", "price", "stock", "status", "image_url", "description",
        "received_at")
    base = before.unionByName(with_defaults(new_rows, "products", F.col("received_at")).select(*before.columns))
    j = (base.join(patched, "id", "left").join(status, "id", "left").join(touched, "id", "left"))
    cols = []
    for c in before.columns:
        if c in fields:
            # A patched product carries its final field values, explicit nulls included.
            cols.append(F.when(F.col("_patched"), F.col(f"n_{c}")).otherwise(F.col(c)).alias(c))
        elif c == "status":
            cols.append(F.coalesce("n_status", "status").alias(c))
        elif c == "updated_at":
            cols.append(F.greatest("updated_at", "n_updated").alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols)

def _without_gone(df: DataFrame, gone: DataFrame, owner: str) -> DataFrame:
    """``df`` with ``late``: whether the customer in column ``owner`` was deleted by an earlier request."""
    return (df.join(gone.select(F.col("id").alias(owner), "gone_at"), owner, "left")
            .withColumn("late", F.coalesce(F.col("gone_at") < F.col("seq"), F.lit(False))).drop("gone_at"))


def _refuse_late(df: DataFrame, error: str, accepted: str = "accepted") -> DataFrame:
    return (df.withColumn("error", F.when(F.col("late") & F.col(accepted), F.lit(error)).otherwise(F.col("error")))
            .withColumn(accepted, F.col(accepted) & ~F.col("late")))


def deliveries_reached(status: DataFrame, cancels: DataFrame, orders_before: DataFrame) -> DataFrame:
    """``order_id, seq, received_at`` of accepted requests that move an order from another status into 'delivered'."""
    moves = (status.where("accepted").select("order_id", "seq", "received_at", F.col("new_status").alias("to"))
             .unionByName(cancels.where("accepted").select("order_id", "seq", "received_at", F.lit("cancelled").alias("to"))))
    moves = keyed_scan(moves, "order_id", "seq", [Scan("from", "to", "last", inclusive=False)])
    stored_status = orders_before.select(F.col("id").alias("order_id"), F.col("status").alias("stored_status"))
    return (moves.where("to = 'delivered'").join(stored_status, "order_id")
            .where(~F.coalesce("from", "stored_status").eqNullSafe(F.lit("delivered"))).select("order_id", "seq", "received_at"))


def changed_customers(before: DataFrame, chat_ids: ChatIds, posts: DataFrame, patches: DataFrame, spent: DataFrame,
                      seen: DataFrame) -> DataFrame:
    """Customers that requests created or wrote, as they are after all of them, with ``created_by``.

    For every field the last request that set it wins, whether it named the customer (``patches``) or its chat id (``posts``).
    ``spent`` (id, seq, final_amount) are new orders and ``seen`` (id, seq, received_at) the other signs of activity.
    """
    def setting(f: str) -> F.Column:
        return F.when(has(f), F.struct("seq", field(f).alias("v")))

    activity = F.struct("seq", F.col("received_at").alias("v"))
    fields = [*customers.CUSTOMER_FIELDS, "viber_id"]
    posted = last_posted(chat_ids.held, posts, {f: setting(f) for f in customers.CUSTOMER_FIELDS} | {"last_active": activity})
    patched = patches.groupBy("id").agg(*[F.max(setting(f)).alias(f) for f in fields], F.max(activity).alias("last_active"))
    others = seen.groupBy("id").agg(F.max(activity).alias("last_active"))
    counted = spent.groupBy("id").agg(F.count("*").alias("n_orders"), F.sum("final_amount").alias("amount"))
    sets = (union_all([posted, patched, others, counted], missing=True).groupBy("id").agg(
        *[F.max(f).alias(f"set_{f}") for f in [*fields, "last_active"]], F.max("n_orders").alias("n_orders"), F.max("amount").alias("amount")))
    arrived = posts.join(chat_ids.created.select("seq"), "seq").select(
        new_customer_id(F.col("chat_id")).alias("id"), F.col("chat_id").alias("viber_id"), "received_at", F.col("seq").cast("string").alias("created_by"))
    fresh = with_defaults(arrived, "shop_customers", F.col("received_at")).join(arrived.select("id", "created_by"), "id")
    rows = before.unionByName(fresh, allowMissingColumns=True).join(sets, "id")
    now = {f: F.when(F.col(f"set_{f}").isNull(), F.col(f)).otherwise(F.col(f"set_{f}")["v"]) for f in [*fields, "last_active"]}
    now["updated_at"] = F.coalesce("set_last_active.v", "updated_at")
    now["total_orders"] = F.when(F.col("n_orders").isNull(), F.col("total_orders")).otherwise(
        F.coalesce("total_orders", F.lit(0)) + F.col("n_orders")).cast("int")
    now["total_spent"] = F.when(F.col("amount").isNull(), F.col("total_spent")).otherwise(
        F.greatest(F.coalesce("total_spent", F.lit(0)) + F.col("amount"), F.lit(0))).cast("decimal(20,2)")
    return rows.select(*[now.get(c, F.col(c)).alias(c) for c in before.columns], "created_by")


def apply_in_order(before: dict[str, DataFrame], requests: DataFrame) -> dict:
    """Apply ``requests`` one after another, in ``seq`` order and across all routes, to the tables ``before``.

    Returns ``decisions`` (seq, route, accepted, error), ``changed`` with the rows of every table that requests created, wrote or
    removed (``removed`` rows hold nothing but their id; ``created_by`` is the request that made a new row), and the order results.

    No request is replayed alone. Routes meet only in the customers they refer to, so two things are settled first: when
    each customer is deleted, and who holds which chat id when. After that every route folds its own requests in order.
    """
    reqs = stored(with_route(requests).select("seq", "received_at", "route", "target_id", "b", "malformed"))
    people, all_orders, prescribed = before["shop_customers"], before["shop_orders"], before["prescriptions"]
    deletes = reqs.where("route = 'customers.delete'").select("seq", F.col("target_id").alias("id"))
    gone = deletion_times(deletes, people, before["chat_messages"])

    created = (_without_gone(orders.create_orders(reqs, people, all_orders), gone, "customer_id")
               .withColumn("customer_id", F.when(~F.col("late"), F.col("customer_id"))))
    status, cancels = [_without_gone(df, gone, "order_customer_id").withColumn("notification_sent", F.col("notification_sent") & ~F.col("late"))
                       for df in (orders.update_order_status(reqs, all_orders, people), orders.cancel_orders(reqs, all_orders, people))]
    posted = _without_gone(messages.append_messages(reqs, people), gone, "customer_id")
    posted = posted.withColumn("errors", F.when(F.col("late") & F.col("accepted"), F.array(F.lit("unknown_customer")))
                               .when(F.col("late") & (F.get("errors", F.lit(0)) != "malformed_body"), F.array_append("errors", F.lit("unknown_customer")))
                               .otherwise(F.col("errors"))).withColumn("accepted", F.size("errors") == 0)

    # A prescription goes with its own deletion or its customer's, whichever comes first.
    owners = prescribed.select(F.col("id").alias("prescription_id"), "customer_id")
    rx_deleted = _refuse_late(_without_gone(
        prescriptions.delete_prescriptions(reqs, prescribed).join(owners, "prescription_id", "left"), gone, "customer_id"), "not_found", "deleted")
    created, status, cancels, items, posted, rx_deleted = stored_all(
        [created, status, cancels, orders.append_order_items(reqs, all_orders), posted, rx_deleted])
    rx_gone = rx_deleted.where("deleted").select(F.col("prescription_id").alias("id"), F.col("seq").alias("gone_at")).unionByName(
        prescribed.select("id", "customer_id").join(gone.withColumnRenamed("id", "customer_id"), "customer_id").select("id", "gone_at"))
    rx_gone = stored(rx_gone.groupBy("id").agg(F.min("gone_at").alias("gone_at")))
    rx_status = stored(_refuse_late(_without_gone(
        prescriptions.update_prescription_status(reqs, prescribed), rx_gone, "prescription_id"), "not_found"))

    # Customers by id and by chat id.
    known = people.select("id", F.lit(True).alias("known"))
    patches = _without_gone(reqs.where("route = 'customers.update'").withColumnRenamed("target_id", "id").join(known, "id", "left"), gone, "id")
    patches = patches.withColumn("error", F.when(F.col("malformed"), F.lit("malformed_body"))
                                 .when(F.col("known").isNull() | F.col("late"), F.lit("not_found"))
                                 .when(has("viber_id") & field("viber_id").isNull(), F.lit("viber_id_required")))
    posts = reqs.where((F.col("route") == "customers.create") & ~F.col("malformed") & nonempty(field("viber_id"))).withColumn("chat_id", field("viber_id"))
    chat_ids = hold_chat_ids(people.select("id", F.col("viber_id").alias("chat_id")),
                             patches.where(F.col("error").isNull() & has("viber_id")).select("seq", "id", field("viber_id").alias("chat_id")),
                             posts.select("seq", "chat_id"), gone)
    patches = stored(patches.join(chat_ids.claims.where("NOT accepted").select("seq", F.lit("viber_id_taken").alias("taken")), "seq", "left")
                     .withColumn("error", F.coalesce("error", "taken")).withColumn("accepted", F.col("error").isNull()))
    delivered = deliveries_reached(status, cancels, all_orders).join(
        all_orders.select(F.col("id").alias("order_id"), F.col("customer_id").alias("id")), "order_id").select("id", "seq", "received_at")
    bought = created.where("accepted AND customer_id IS NOT NULL").select(F.col("customer_id").alias("id"), "seq", "received_at", "final_amount")
    wrote = posted.where("accepted AND sender_type = 'customer'").select(F.col("customer_id").alias("id"), "seq", F.col("created_at").alias("received_at"))
    changed = {"shop_customers": changed_customers(people, chat_ids, posts, patches.where("accepted"), bought,
                                                   union_all([delivered, wrote, bought.drop("final_amount")])).join(gone, "id", "left_anti")}

    p_created, p_off = catalog.create_products(reqs), catalog.deactivate_products(reqs, before["products"])
    p_updated, p_refused = catalog.update_products(reqs, before["products"]), catalog.product_update_rejects(reqs, before["products"])
    touched = union_all([p_updated.select("id"), p_off.where("accepted").select(F.col("product_id").alias("id"))]).distinct()
    changed["products"] = new_products_snapshot(before["products"].join(touched, "id", "left_semi"), p_created, p_updated, p_off, reqs, p_refused).join(
        p_created.where("accepted").select(F.col("product_id").alias("id"), F.col("seq").cast("string").alias("created_by")), "id", "left")

    left_by = gone.select(F.col("id").alias("customer_id"))
    touched = union_all([*[df.where("accepted").select(F.col("order_id").alias("id")) for df in (status, cancels, items)],
                         all_orders.join(left_by, "customer_id", "left_semi").select("id")]).distinct()
    changed["shop_orders"] = new_orders_snapshot(
        all_orders.join(touched, "id", "left_semi"), created, status, items, cancels, gone.select(F.col("id").alias("cid"))).join(
        created.where("accepted").select(F.col("order_id").alias("id"), F.col("seq").cast("string").alias("created_by")), "id", "left")

    moved = rx_status.where("accepted").groupBy(F.col("prescription_id").alias("id")).agg(F.max_by(F.struct(
        F.col("stored_status").alias("status"), "notes", F.col("received_at").alias("updated_at")), "seq").alias("now"))
    changed["prescriptions"] = prescribed.join(moved, "id").join(rx_gone, "id", "left_anti").select(
        *[F.col(f"now.{c}").alias(c) if c in ("status", "notes", "updated_at") else F.col(c) for c in prescribed.columns],
        F.lit(None).cast("string").alias("created_by"))

    sent = messages.appended_message_rows(posted).join(
        posted.where("accepted").select(F.col("message_id").alias("id"), F.col("seq").cast("string").alias("created_by")), "id")
    changed["chat_messages"] = sent.join(left_by, "customer_id", "left_anti")
    removed = {"shop_customers": gone.select("id"), "prescriptions": rx_gone.select("id"),
               "chat_messages": before["chat_messages"].select("id", "customer_id").unionByName(
                   sent.select("id", "customer_id", "created_by"), allowMissingColumns=True).join(left_by, "customer_id", "left_semi").drop("customer_id")}
    whole = [rows.withColumn("removed", F.lit(False)).unionByName(
        removed.get(name, rows.select("id").limit(0)).withColumn("removed", F.lit(True)), allowMissingColumns=True) for name, rows in changed.items()]

    def outcome(df: DataFrame, route: str, accepted: str = "accepted", error: F.Column | str = "error") -> DataFrame:
        return df.select("seq", F.lit(route).alias("route"), F.col(accepted).alias("accepted"),
                         (F.nullif(F.array_join("errors", ","), F.lit("")) if error == "errors" else F.col(error)).alias("error"))

    def of_rejects(route: str, rejects: DataFrame) -> DataFrame:
        return outcome(reqs.where(F.col("route") == route).select("seq").join(rejects.select("seq", "error"), "seq", "left")
                       .withColumn("accepted", F.col("error").isNull()), route)

    first = deletes.join(gone, "id", "left").withColumn("accepted", F.coalesce(F.col("seq") == F.col("gone_at"), F.lit(False))).join(known, "id", "left")
    refused = F.when(F.col("accepted"), F.lit(None)).when(F.col("known").isNull() | (F.col("seq") > F.col("gone_at")), F.lit("not_found")).otherwise("reply_refused")
    decisions = union_all([
        outcome(created, "orders.create", error="errors"), outcome(status, "orders.status"), outcome(items, "orders.items"),
        outcome(cancels, "orders.cancel"), outcome(p_created, "products.create"), outcome(p_off, "products.delete"),
        of_rejects("products.update", p_refused), outcome(rx_status, "prescriptions.status"), outcome(rx_deleted, "prescriptions.delete", "deleted"),
        outcome(posted, "messages.create", error="errors"), outcome(patches, "customers.update"),
        of_rejects("customers.create", customers.upsert_rejects(reqs)), outcome(first.withColumn("error", refused), "customers.delete")])
    *rows, decisions = stored_all([*whole, decisions])
    return {"decisions": decisions, "changed": dict(zip(changed, rows)), "created": created, "status": status, "items": items, "cancels": cancels}


def read_applied(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A stored table as requests change it: customers' spend is kept in full, beyond the stored column's range."""
    table = snapshot(spark, base_dir, name)
    return table.withColumn("total_spent", F.col("total_spent").cast("decimal(20,2)")) if name == "shop_customers" else table


def next_snapshot(before: DataFrame, changed: DataFrame) -> DataFrame:
    """A table with its changed rows exchanged."""
    kept = before.join(changed.select("id"), "id", "left_anti")
    return kept.unionByName(changed.where("NOT removed"), allowMissingColumns=True).select(*before.columns)


def apply_api_requests(t: Tables) -> dict[str, DataFrame]:
    """Apply the whole request log: decisions, new snapshots, changes, customer notices and feed events."""
    before = {name: read_applied(t.spark, t.base_dir, name) for name in APPLIED_TABLES}
    done = apply_in_order(before, t.api_requests)
    snapshots = {name: next_snapshot(before[name], rows) for name, rows in done["changed"].items()}

    def touched(df: DataFrame, name: str) -> DataFrame:
        return df.join(done["changed"][name].select("id"), "id", "left_semi")

    # Rows that no request touched cannot differ.
    changes = union_all([derived.table_changes(touched(before[n], n), touched(snapshots[n], n), n) for n in CHANGE_TABLES])
    sent = ["seq", "receiver", "language", "type", "text"]
    queued = union_all([x.select(*sent) for x in (
        orders.order_status_notices(done["status"]), notices.cancel_notices(done["cancels"], t.shop_customers),
        notices.order_confirmations(done["created"], t.shop_customers))])
    feed = orders.order_activity_feed(done["created"], done["status"], done["items"], done["cancels"], t.shop_customers)
    summary = (done["decisions"].groupBy("route")
               .agg(F.count(F.lit(1)).alias("requests"), F.count_if("accepted").alias("accepted"))
               .withColumn("rejected", F.col("requests") - F.col("accepted")))
    return {"summary": summary, "decisions": done["decisions"], "snapshots": snapshots, "changes": changes,
            "notices": queued, "feed": feed}
