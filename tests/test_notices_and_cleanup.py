"""Notices, message log, promotion audit, sales and response times, and clean-up of the stored tables."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from pillbox.operators import cleanup, messages, promotions, reports
from pillbox.plans import jobs
from pillbox.session import checkpoint_dir
from tests.oracle import assert_same, duck, norm


@pytest.mark.parametrize("job, sql", [
    (jobs.monthly_product_sales, reports.MONTHLY_PRODUCT_SALES_SQL),
    (jobs.chat_response_times, messages.CHAT_RESPONSE_TIMES_SQL),
    (jobs.audit_promotion_usage, promotions.AUDIT_PROMOTION_USAGE_SQL)])
def test_matches_its_statement(spark, small_dir, job, sql):
    assert_same(job(spark, small_dir), sql, small_dir)


def _published(spark, run):
    """The result of a job and the folder in which it published its tables."""
    before = _folders(spark)
    result = run()
    [folder] = _folders(spark) - before
    return result, folder


def _folders(spark) -> set[str]:
    return set(glob.glob(os.path.join(checkpoint_dir(spark).removeprefix("file:"), "published-*")))


def test_confirmations_reach_customers_with_a_chat_id(spark, data_dirs):
    for folder in data_dirs:
        rows, out = _published(spark, lambda: jobs.order_confirmations(spark, folder))
        rows = rows.collect()
        reachable = dict(duck(folder).execute("SELECT DISTINCT id, viber_id FROM shop_customers WHERE viber_id != ''").fetchall())
        accepted = {r.seq: reachable[r.customer_id] for r in jobs.create_orders(spark, folder).where("accepted").collect()
                    if r.customer_id in reachable}
        assert {r.seq: r.receiver for r in rows} == accepted and len(rows) == len(accepted)
        assert len({(r.language, r.text.replace(r.order_id, "")) for r in rows}) == len({r.language for r in rows})
        assert spark.read.parquet(f"{out}/order_confirmations.parquet").count() == len(rows)


def test_cancel_notices_end_with_the_reason(spark, data_dirs):
    for folder in data_dirs:
        rows = jobs.cancel_notices(spark, folder).collect()
        sent = jobs.cancel_orders(spark, folder).where("notification_sent").collect()
        assert sorted(r.seq for r in rows) == sorted(r.seq for r in sent)
        notes = {r.seq: r.notes for r in sent}
        for r in rows:
            assert r.order_id in r.text and r.text.endswith(r.reason or "")
            assert notes[r.seq] == (f"Cancelled: {r.reason}" if r.reason else "Order cancelled")


def test_prescription_notices_cover_uploads_and_changes(spark, small_dir):
    rows = jobs.prescription_notices(spark, small_dir).collect()
    templates = {"create_prescriptions": {"received"}, "update_prescription_status": {"reviewed", "rejected", "fulfilled"}}
    assert {r.source for r in rows} == set(templates)
    assert all(r.template in templates[r.source] and r.receiver for r in rows)
    assert len({(r.template, r.language) for r in rows}) == len({(r.template, r.language, r.text) for r in rows})
    assert len({(r.source, r.source_key) for r in rows}) == len(rows)


def test_sent_and_failed_messages_are_the_queued_ones(spark, small_dir):
    logged, out = _published(spark, lambda: jobs.log_sent_messages(spark, small_dir))
    replies = {r.source_seq: r.reply_text for r in jobs.auto_reply_outbox(spark, small_dir).collect()}
    welcomes = {r.source_seq: r.text for r in jobs.conversation_welcomes(spark, small_dir).collect()}
    results = dict(duck(small_dir).execute("SELECT source_seq, success FROM send_results").fetchall())
    queued = replies | welcomes
    assert {r.source_seq: r.message_text for r in logged.collect()} == {k: v for k, v in queued.items() if results.get(k)}
    failed = {r.source_seq for r in spark.read.parquet(f"{out}/failed_sends.parquet").collect()}
    assert failed == {k for k in queued if not results.get(k)}
    assert spark.read.parquet(f"{out}/chat_messages.parquet").select("id").distinct().count() == logged.count()


@pytest.mark.parametrize("split", ["2026-01-01", "2025-03-01"])
def test_incremental_counters_equal_a_full_run(spark, data_dirs, split):
    for folder in data_dirs:
        some = jobs.customer_order_stats_incremental(spark, folder, split)
        columns = ["customer_id", "total_orders", "total_spent", "last_active"]
        assert sorted(norm(tuple(r)) for r in some.select(*columns).collect()) == \
            sorted(norm(tuple(r)) for r in jobs.customer_order_stats(spark, folder).select(*columns).collect())


def test_merged_customers_leave_nothing_behind(spark, data_dirs):
    for folder in data_dirs:
        report, out = _published(spark, lambda: jobs.merge_duplicate_customers(spark, folder))
        merged = {r.removed_id: r for r in report.collect()}
        con, after = duck(folder), duck(out)
        assert after.execute("SELECT COUNT(viber_id) - COUNT(DISTINCT viber_id) FROM read_parquet($1)",
                             [f"{out}/shop_customers.parquet/*.parquet"]).fetchone() == (0,)
        for name, column in (("shop_orders", "orders_moved"), ("chat_messages", "messages_moved"),
                             ("customer_addresses", "addresses_moved"), ("promotion_usage", "redemptions_moved")):
            owners = con.execute(f"SELECT DISTINCT id, customer_id FROM {name}").fetchall()
            kept = after.execute("SELECT id, customer_id FROM read_parquet($1)", [f"{out}/{name}.parquet/*.parquet"]).fetchall()
            assert len(kept) == len(owners) and not {c for _, c in kept} & set(merged)
            for removed, row in merged.items():
                assert row[column] == sum(c == removed for _, c in owners)


def test_purged_orders_leave_nothing_behind(spark, small_dir):
    report, out = _published(spark, lambda: jobs.purge_cancelled_orders(spark, small_dir))
    rows, con = report.collect(), duck(small_dir)
    held = {x for x, in con.execute("SELECT DISTINCT order_id FROM inventory_logs").fetchall()}
    cancelled = {x for x, in con.execute("SELECT DISTINCT id FROM shop_orders WHERE status = 'cancelled'").fetchall()}
    assert {r.order_id: r.deleted for r in rows} == {x: x not in held for x in cancelled}
    gone = {r.order_id for r in rows if r.deleted}
    for name, column in (("deliveries", "deliveries_deleted"), ("promotion_usage", "redemptions_deleted"),
                         ("prescriptions", "prescriptions_unlinked"), ("chat_messages", "messages_unlinked")):
        named = [x for _, x in con.execute(f"SELECT DISTINCT id, order_id FROM {name}").fetchall()]
        assert sum(r[column] for r in rows) == sum(x in gone for x in named)
        assert not {r.order_id for r in spark.read.parquet(f"{out}/{name}.parquet").select("order_id").collect()} & gone
    low = spark.read.parquet(f"{out}/shop_customers.parquet").where("total_orders < 0 OR total_spent < 0")
    assert low.count() == con.execute("SELECT COUNT(DISTINCT id) FROM shop_customers WHERE total_orders < 0 OR total_spent < 0").fetchone()[0]


def test_rows_without_an_order_are_dealt_out(spark):
    """Messages that name no order do not meet in one task."""
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    owned = spark.range(2000).selectExpr("CAST(id AS string) AS id", "IF(id < 4, CAST(id AS string), NULL) AS order_id")
    orders = spark.range(4).selectExpr("CAST(id AS string) AS id", "'c' AS customer_id", "IF(id < 2, 'cancelled', 'new') AS status", "1.0D AS final_amount")
    tables = {name: owned for name in ("deliveries", "promotion_usage", "prescriptions", "chat_messages")} | {
        "shop_orders": orders, "inventory_logs": owned.where("id = '1'"),
        "shop_customers": spark.sql("SELECT 'c' AS id, 4L AS total_orders, 4.0D AS total_spent")}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        _, after = cleanup.purge_cancelled_orders(tables)
        for name, kept in (("deliveries", 1999), ("promotion_usage", 1999), ("prescriptions", 2000), ("chat_messages", 2000)):
            sizes = [r["count"] for r in after[name].groupBy(F.spark_partition_id()).count().collect()]
            assert sum(sizes) == kept and max(sizes) < kept / 2
            assert {r.order_id for r in after[name].where("order_id IS NOT NULL").collect()} == {"1", "2", "3"}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
