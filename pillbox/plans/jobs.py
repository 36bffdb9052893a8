"""One job per published query: ``job(spark, base_dir) -> DataFrame``.

``base_dir`` is the folder holding one Parquet file per table. Jobs only build
plans; nothing runs until the caller acts on the returned DataFrame. Where an
operator filters on a column that exact repeats share, the filter is applied
before de-duplication so Parquet can skip row groups and less data is shuffled.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pillbox.operators import (catalog, chat, cleanup, customers, derived, limiter, messages, notices, orders,
                              prescriptions, presentation, promotions, quality, reports, search, telemetry)
from pillbox.plans import apply_requests, sql_views
from pillbox.session import checkpoint_dir, ensure_utc, materialize, stored
from pillbox.sources import tables as T
from pillbox.sources import webhooks
from pillbox.sources.requests import with_route
from pillbox.streaming import requests_stream


def _tables(spark: SparkSession, base_dir: str) -> T.Tables:
    ensure_utc(spark)
    return T.Tables(spark, base_dir)


def _publish(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Write tables below a new folder of the shared checkpoint folder."""
    folder = f"{checkpoint_dir(spark)}/published-{uuid.uuid4().hex}"
    for name, table in tables.items():
        table.write.parquet(T.table_path(folder, name))


def _queue(spark: SparkSession, name: str, queued: DataFrame, key: str = "seq") -> DataFrame:
    """Notices that are computed once, after their send payloads have been written."""
    queued = stored(queued)
    payloads = queued.select(F.col(key).alias("source_seq"), "receiver", F.col("text").alias("content"))
    _publish(spark, {name: chat.build_outbox({name: payloads})["outbox"]})
    return queued


# ------------------------------------------------------------------ reports

def daily_sales_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return reports.daily_sales_summary(t.shop_orders)


def customer_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return reports.customer_summary(t.shop_customers, t.shop_orders, t.prescriptions, t.chat_messages)


def order_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return reports.order_summary(t.shop_orders, t.shop_customers, t.prescriptions, t.deliveries)


def recent_customer_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return reports.recent_customer_activity(t.shop_customers, t.chat_messages, t.shop_orders)


def product_inventory_status(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return reports.product_inventory_status(t.products, t.categories, t.inventory_logs)


def low_stock_products(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return reports.low_stock_products(t.products)


def customer_order_history(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    with_owner = T.dedupe(t.raw("shop_orders").where(F.col("customer_id").isNotNull()), "shop_orders")
    return reports.customer_order_history(with_owner)


def product_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return reports.product_categories(t.products)


def table_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return reports.table_counts({name: t.raw(name) for name in T.SNAPSHOT_TABLES})


def load_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    ensure_utc(spark)
    return T.load_snapshots(spark, base_dir, f"{checkpoint_dir(spark)}/snapshots-{uuid.uuid4().hex}")


def _recent_orders(t: T.Tables, days: int = 30) -> DataFrame:
    """Orders of the widest dashboard window, filtered before de-duplication."""
    lo = F.lit(reports.AS_OF).cast("timestamp") - F.expr(f"INTERVAL {days} DAYS")
    return T.dedupe(t.raw("shop_orders").where(F.col("created_at") >= lo), "shop_orders")


def dashboard_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.dashboard_totals(_recent_orders(_tables(spark, base_dir)))


def dashboard_by_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.dashboard_by_status(_recent_orders(_tables(spark, base_dir)))


def dashboard_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.dashboard_by_day(_recent_orders(_tables(spark, base_dir)))


def order_dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.order_dashboard(_recent_orders(_tables(spark, base_dir)))


def orders_last_24h(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.orders_last_24h(_recent_orders(_tables(spark, base_dir), days=1))


def monthly_product_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return reports.monthly_product_sales(t.shop_orders, t.products)


def chat_response_times(spark: SparkSession, base_dir: str) -> DataFrame:
    return messages.chat_response_times(_tables(spark, base_dir).chat_messages)


# ------------------------------------------------------------------ quality and presentation

def _snapshots(t: T.Tables) -> dict[str, DataFrame]:
    return {name: getattr(t, name) for name in T.SNAPSHOT_TABLES}


def _raw_snapshots(t: T.Tables) -> dict[str, DataFrame]:
    return {name: t.raw(name) for name in T.SNAPSHOT_TABLES}


def check_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.check_columns(_raw_snapshots(_tables(spark, base_dir)))


def check_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.check_unique(_snapshots(_tables(spark, base_dir)))


def check_references(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.check_references(_raw_snapshots(_tables(spark, base_dir)))


def check_write_policy(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.check_write_policy(_tables(spark, base_dir).api_requests)


def audit_promotion_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return promotions.audit_promotion_usage(t.promotion_usage, t.promotions, t.shop_orders)


def validate_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.validate_orders(_tables(spark, base_dir).shop_orders)


def validate_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.validate_customers(_tables(spark, base_dir).shop_customers)


def normalize_phones(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return presentation.normalize_phones(t.shop_customers, t.shop_orders)


def clean_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return presentation.clean_text(_tables(spark, base_dir).chat_messages)


def format_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return presentation.format_amounts(_tables(spark, base_dir).shop_orders)


def format_local_times(spark: SparkSession, base_dir: str) -> DataFrame:
    return presentation.format_local_times(_tables(spark, base_dir).shop_orders)


# ------------------------------------------------------------------ searches and lookups

_ORDER_FILTERS = ("status", "customer_id", "date_from", "date_to", "min_amount", "max_amount")


def _filtered_orders(t: T.Tables, params: dict) -> DataFrame:
    """Orders narrowed by the stored-column filters before de-duplication, so the scan skips row groups."""
    cond = search.order_filter(**{k: v for k, v in params.items() if k in _ORDER_FILTERS})
    return T.dedupe(t.raw("shop_orders").where(cond), "shop_orders")


def search_orders(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    t = _tables(spark, base_dir)
    return search.search_orders(_filtered_orders(t, params), t.shop_customers, **params)


def order_page_summary(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    t = _tables(spark, base_dir)
    return search.order_page_summary(_filtered_orders(t, params), t.shop_customers, **params)


def search_products(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    return search.search_products(_tables(spark, base_dir).products, **params)


def search_customers(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    t = _tables(spark, base_dir)
    return search.search_customers(t.shop_customers, t.shop_orders, **params)


def prescription_queue(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    t = _tables(spark, base_dir)
    return search.prescription_queue(t.prescriptions, t.shop_customers, **params)


def message_history(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    t = _tables(spark, base_dir)
    with_owner = T.dedupe(t.raw("chat_messages").where(F.col("customer_id").isNotNull()), "chat_messages")
    return search.message_history(with_owner, **params)


def lookup_products(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return search.lookup_products(t.products, t.api_requests)


def lookup_prescriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return search.lookup_prescriptions(t.prescriptions, t.shop_customers, t.api_requests)


def lookup_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return search.lookup_customers(t.shop_customers, t.shop_orders, t.api_requests)


def visible_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return search.visible_rows(t.api_requests, {
        "customers": t.shop_customers, "products": t.products, "orders": t.shop_orders,
        "prescriptions": t.prescriptions, "messages": t.chat_messages})


def order_detail(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return search.order_detail(t.shop_orders, t.shop_customers, t.prescriptions)


def resolve_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return search.resolve_customers(t.api_requests, t.shop_customers)


# ------------------------------------------------------------------ order requests

def _order_requests(t: T.Tables):
    """The four order handlers' results (identical sub-plans are shared through exchange reuse)."""
    created = orders.create_orders(t.api_requests, t.shop_customers, t.shop_orders)
    status = orders.update_order_status(t.api_requests, t.shop_orders, t.shop_customers)
    items = orders.append_order_items(t.api_requests, t.shop_orders)
    cancels = orders.cancel_orders(t.api_requests, t.shop_orders, t.shop_customers)
    return created, status, items, cancels


def _publish_orders(t: T.Tables, **results: DataFrame) -> None:
    """Write the orders as the given route results leave them, and the refused requests."""
    nothing = t.api_requests.where(F.lit(False))
    created = results.get("created", orders.create_orders(nothing, t.shop_customers, t.shop_orders))
    status = results.get("status", orders.update_order_status(nothing, t.shop_orders, t.shop_customers))
    items = results.get("items", orders.append_order_items(nothing, t.shop_orders))
    cancels = results.get("cancels", orders.cancel_orders(nothing, t.shop_orders, t.shop_customers))
    after = apply_requests.new_orders_snapshot(t.shop_orders, created, status, items, cancels, t.shop_customers.limit(0).select(F.col("id").alias("cid")))
    rejects = {"rejected_requests": result.where("NOT accepted") for result in results.values()}
    _publish(t.spark, {"shop_orders": after} | rejects)


def create_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    created = stored(orders.create_orders(t.api_requests, t.shop_customers, t.shop_orders))
    _publish_orders(t, created=created)
    _publish(spark, {"shop_customers": derived.count_new_orders(t.shop_customers, created)})
    return created.select(*orders.CREATE_ORDER_COLUMNS)


def update_order_status(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    status = stored(orders.update_order_status(t.api_requests, t.shop_orders, t.shop_customers))
    _publish_orders(t, status=status)
    return status.select(*orders.UPDATE_ORDER_STATUS_COLUMNS)


def append_order_items(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    items = stored(orders.append_order_items(t.api_requests, t.shop_orders))
    _publish_orders(t, items=items)
    return items.select(*orders.APPEND_ORDER_ITEMS_COLUMNS)


def cancel_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    cancels = stored(orders.cancel_orders(t.api_requests, t.shop_orders, t.shop_customers))
    _publish_orders(t, cancels=cancels)
    return cancels.select(*orders.CANCEL_ORDERS_COLUMNS)


def assign_order_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    return orders.assign_order_numbers(_tables(spark, base_dir).shop_orders)


def order_status_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    status = orders.update_order_status(t.api_requests, t.shop_orders, t.shop_customers)
    cancels = orders.cancel_orders(t.api_requests, t.shop_orders, t.shop_customers)
    return orders.order_status_changes(status, cancels, t.shop_orders)


def order_status_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return orders.order_status_notices(orders.update_order_status(t.api_requests, t.shop_orders, t.shop_customers))


def order_activity_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    created, status, items, cancels = _order_requests(t)
    feed = stored(orders.order_activity_feed(created, status, items, cancels, t.shop_customers))
    _publish(spark, {"activity_feed": feed})
    return feed


def render_order_confirmations(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return orders.render_order_confirmations(t.shop_orders, t.shop_customers)


def order_confirmations(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    created = orders.create_orders(t.api_requests, t.shop_customers, t.shop_orders)
    return _queue(spark, "order_confirmations", notices.order_confirmations(created, t.shop_customers))


def cancel_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    cancels = orders.cancel_orders(t.api_requests, t.shop_orders, t.shop_customers)
    return _queue(spark, "cancel_notices", notices.cancel_notices(cancels, t.shop_customers))


def prescription_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    created = prescriptions.create_prescriptions(
        prescriptions.ingest_prescription_uploads(t.prescription_uploads), t.shop_customers)
    changed = prescriptions.update_prescription_status(t.api_requests, t.prescriptions)
    return _queue(spark, "prescription_notices", notices.prescription_notices(created, changed, t.shop_customers), "source_key")


# ------------------------------------------------------------------ products, customers, prescriptions, messages

def _publish_products(t: T.Tables, route: str) -> None:
    """Write the products as the requests of one route leave them, and that route's refused updates."""
    reqs = with_route(t.api_requests).where(F.col("route") == route)
    refused = catalog.product_update_rejects(reqs, t.products)
    after = apply_requests.new_products_snapshot(t.products, catalog.create_products(reqs), catalog.update_products(reqs, t.products),
                                                 catalog.deactivate_products(reqs, t.products), reqs, refused)
    _publish(t.spark, {"products": after, "rejected_requests": refused})


def create_products(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    _publish_products(t, "products.create")
    return catalog.create_products(t.api_requests).select(*catalog.CREATE_PRODUCTS_COLUMNS)


def update_products(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    _publish_products(t, "products.update")
    return catalog.update_products(t.api_requests, t.products)


def deactivate_products(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    _publish_products(t, "products.delete")
    return catalog.deactivate_products(t.api_requests, t.products).select(*catalog.DEACTIVATE_PRODUCTS_COLUMNS)


def seed_reference_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.seed_reference_rows(_tables(spark, base_dir).categories)


def upsert_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return customers.upsert_customers(t.api_requests, t.shop_customers)


def update_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return customers.update_customers(t.api_requests, t.shop_customers)


def delete_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    done = customers.delete_customers(t.api_requests, t.shop_customers, t.shop_orders, t.prescriptions, t.chat_messages)
    _publish(spark, {name: done[name] for name in ("shop_customers", "shop_orders", "prescriptions", "chat_messages")})
    return done["summary"]


def update_prescription_status(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return prescriptions.update_prescription_status(t.api_requests, t.prescriptions).select(
        *prescriptions.UPDATE_PRESCRIPTION_STATUS_COLUMNS)


def delete_prescriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    deleted = stored(prescriptions.delete_prescriptions(t.api_requests, t.prescriptions))
    gone = deleted.where("deleted").select(F.col("prescription_id").alias("id"))
    _publish(spark, {"prescriptions": t.prescriptions.join(gone, "id", "left_anti")})
    return deleted


def ingest_prescription_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    return prescriptions.ingest_prescription_uploads(_tables(spark, base_dir).prescription_uploads).select(
        *prescriptions.INGEST_COLUMNS)


def create_prescriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    created = stored(prescriptions.create_prescriptions(
        prescriptions.ingest_prescription_uploads(t.prescription_uploads), t.shop_customers))
    rows = created.where("accepted").withColumn("id", F.col("prescription_id"))
    _publish(spark, {"prescriptions": T.insert_rows(t.prescriptions, rows, "prescriptions", F.col("created_at"))})
    return created.select(*prescriptions.CREATE_PRESCRIPTIONS_COLUMNS)


def append_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    posted = stored(messages.append_messages(t.api_requests, t.shop_customers))
    after = t.chat_messages.unionByName(messages.appended_message_rows(posted))
    active = posted.where("accepted AND sender_type = 'customer'").groupBy(F.col("customer_id").alias("id")).agg(
        F.max_by("created_at", "seq").alias("seen"))
    people = t.shop_customers.join(active, "id", "left").withColumn("last_active", F.coalesce("seen", "last_active"))
    _publish(spark, {"chat_messages": after, "shop_customers": people.select(*t.shop_customers.columns)})
    return posted.select(*messages.APPEND_MESSAGES_COLUMNS)


# ------------------------------------------------------------------ derived state

def customer_order_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    status = orders.update_order_status(t.api_requests, t.shop_orders, t.shop_customers)
    stats = stored(derived.customer_order_stats(t.shop_orders, status))
    _publish(spark, {"shop_customers": derived.write_order_stats(t.shop_customers, stats)})
    return stats


def customer_order_stats_incremental(spark: SparkSession, base_dir: str, split: str = "2026-01-01") -> DataFrame:
    """Counters stored after the changes before ``split`` and brought up to date from the later ones alone."""
    t = _tables(spark, base_dir)
    status = orders.update_order_status(t.api_requests, t.shop_orders, t.shop_customers)
    at = F.lit(split).cast("timestamp")
    first = stored(derived.customer_order_stats(t.shop_orders.where(F.col("created_at") < at), status.where(F.col("received_at") < at)))
    later = derived.order_stats_state(t.shop_orders.where(F.col("created_at").isNull() | (F.col("created_at") >= at)),
                                      status.where(F.col("received_at") >= at))
    return derived.update_order_stats(first, later)


def product_stock_from_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    stock = stored(derived.product_stock_from_ledger(t.products, t.inventory_logs))
    _publish(spark, {"products": t.products.drop("stock").join(stock.select("id", "stock"), "id").select(*t.products.columns)})
    return stock


def customer_last_active(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return derived.customer_last_active(t.shop_customers, t.chat_messages)


# ------------------------------------------------------------------ chat webhook log

def _parsed_events(t: T.Tables) -> DataFrame:
    events, _ = webhooks.parse_webhook_events(t.webhook_events)
    return events


def _admitted(t: T.Tables) -> DataFrame:
    """Parsed events with the limiter's decision, computed once and checkpointed for the handlers.

    The parsed log is checkpointed first: the limiter reads it on several branches
    (window counts, burst members, the final decision join), and parsing JSON once
    is cheaper than once per branch.
    """
    return materialize(limiter.rate_limit(materialize(_parsed_events(t))))


def _routed(t: T.Tables) -> DataFrame:
    return chat.route_webhook_events(_admitted(t))


def parse_webhook_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return _parsed_events(_tables(spark, base_dir)).select(*webhooks.EVENT_COLUMNS)


def webhook_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    _, bad = webhooks.parse_webhook_events(_tables(spark, base_dir).webhook_events)
    return bad


def rate_limit_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return _admitted(_tables(spark, base_dir)).select("seq", "limit_key", "received_at", "admitted")


def route_webhook_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return _routed(_tables(spark, base_dir)).select(*chat.ROUTE_COLUMNS)


def chat_customer_upserts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return chat.chat_customer_upserts(_routed(t), t.shop_customers).select(*chat.UPSERT_COLUMNS)


def store_incoming_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return chat.store_incoming_messages(_routed(t), t.shop_customers).select(*chat.STORED_MESSAGE_COLUMNS)


def auto_reply_outbox(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    stored = chat.store_incoming_messages(_routed(t), t.shop_customers)
    return chat.auto_reply_outbox(stored).select(*chat.AUTO_REPLY_COLUMNS)


def conversation_welcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    routed = _routed(t)
    return chat.conversation_welcomes(routed, chat.chat_customer_upserts(routed, t.shop_customers)).select(
        *chat.WELCOME_COLUMNS)


def chat_activity_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    routed = _routed(t)
    stored = chat.store_incoming_messages(routed, t.shop_customers)
    return chat.chat_activity_feed(routed, stored, chat.chat_customer_upserts(routed, t.shop_customers))


def log_sent_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log accepted bot messages; their new message rows and the failed sends are published."""
    t = _tables(spark, base_dir)
    routed = _routed(t)
    replies = chat.auto_reply_outbox(chat.store_incoming_messages(routed, t.shop_customers))
    welcomes = chat.conversation_welcomes(routed, chat.chat_customer_upserts(routed, t.shop_customers))
    logged, failed = chat.log_sent_messages(replies, welcomes, t.send_results)
    logged = stored(logged)
    _publish(spark, {"chat_messages": chat.logged_message_rows(logged), "failed_sends": failed})
    return logged


def webhook_event_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return chat.webhook_event_log(_parsed_events(_tables(spark, base_dir)))


def dedupe_webhook_retries(spark: SparkSession, base_dir: str) -> DataFrame:
    return chat.dedupe_webhook_retries(_parsed_events(_tables(spark, base_dir)))


def service_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return telemetry.service_metrics(_tables(spark, base_dir).service_telemetry)


def render_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    return chat.render_notices(_tables(spark, base_dir).shop_customers)


def render_prescription_status(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return chat.render_prescription_status(t.prescriptions, t.shop_customers)


def build_outbox(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    routed = _routed(t)
    upserts = chat.chat_customer_upserts(routed, t.shop_customers)
    replies = chat.auto_reply_outbox(chat.store_incoming_messages(routed, t.shop_customers))
    welcomes = chat.conversation_welcomes(routed, upserts)
    notices = orders.order_status_notices(orders.update_order_status(t.api_requests, t.shop_orders, t.shop_customers))
    built = chat.build_outbox({
        "auto_reply_outbox": replies.select("source_seq", "receiver", F.col("reply_text").alias("content")),
        "conversation_welcomes": welcomes.select("source_seq", "receiver", F.col("text").alias("content"),
                                                 "keyboard"),
        "order_status_notices": notices.select(F.col("seq").alias("source_seq"), "receiver",
                                               F.col("type").alias("content_type"),
                                               F.col("text").alias("content_text")),
    })
    built = {name: stored(rows) for name, rows in built.items()}
    _publish(spark, built)
    return built["outbox"]


# ------------------------------------------------------------------ clean-up

def _clean_up(spark: SparkSession, base_dir: str, operator, names: list[str]) -> DataFrame:
    """Run a clean-up operator over tables without repeated rows, publish the new tables and return its report."""
    t = _tables(spark, base_dir)
    report, after = operator({name: T.dedupe(t.raw(name), name) if name in T.REPEAT_KEYS else t.raw(name).distinct()
                              for name in names})
    _publish(spark, after)
    return report


def merge_duplicate_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return _clean_up(spark, base_dir, cleanup.merge_duplicate_customers, [
        "shop_customers", "shop_orders", "prescriptions", "chat_messages", "customer_addresses", "promotion_usage"])


def purge_cancelled_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return _clean_up(spark, base_dir, cleanup.purge_cancelled_orders, [
        "shop_orders", "shop_customers", "deliveries", "promotion_usage", "prescriptions", "chat_messages", "inventory_logs"])


# ------------------------------------------------------------------ whole-log application and SQL access

def apply_api_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply the whole request log, publish all that follows from it and count the requests of every route."""
    done = apply_requests.apply_api_requests(_tables(spark, base_dir))
    _publish(spark, done["snapshots"] | {"rejected_requests": done["decisions"].where("NOT accepted"), "outbox": done["notices"],
                                         "activity_feed": done["feed"]})
    return done["summary"]


def apply_api_requests_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The request log applied as a stream; publishes the new tables and the rejected requests.

    One row per table row that requests created, wrote or removed.
    """
    folder = f"{checkpoint_dir(spark)}/requests-{uuid.uuid4().hex}"
    state = f"{folder}/state"
    _tables(spark, base_dir).api_requests.write.parquet(f"{folder}/log")  # a stream reads folders only
    requests_stream.start_request_stream(spark, f"{folder}/log", base_dir, state, f"{folder}/progress").awaitTermination()
    _publish(spark, requests_stream.current_tables(spark, base_dir, state) | {"rejected_requests": requests_stream.rejected_requests(spark, state)})
    return requests_stream.applied_rows(spark, state)


def table_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return apply_requests.apply_api_requests(_tables(spark, base_dir))["changes"]


def refresh_report_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return sql_views.refresh_report_tables(spark, _tables(spark, base_dir))
