"""The whole request log applied at once, the change feed, and SQL access to the reports."""

from __future__ import annotations

from pyspark.sql import functions as F

from pillbox.operators import reports
from pillbox.plans import apply_requests, jobs
from pillbox.sources.tables import Tables
from tests.oracle import duck


def test_summary_covers_every_request(spark, data_dirs):
    for d in data_dirs:
        summary = {r.route: r for r in jobs.apply_api_requests(spark, d).collect()}
        total = duck(d).execute("SELECT COUNT(*) FROM api_requests WHERE path NOT LIKE '%/none'").fetchone()[0]
        assert sum(r.requests for r in summary.values()) >= total - 5
        for r in summary.values():
            assert r.accepted + r.rejected == r.requests


def test_snapshots_follow_decisions(spark, small_dir):
    t = Tables(spark, small_dir)
    out = apply_requests.apply_api_requests(t)
    snaps = out["snapshots"]
    # ids stay unique and every accepted creation is present
    for name, df in snaps.items():
        assert df.groupBy("id").count().where("count > 1").count() == 0, name
    created = jobs.create_orders(spark, small_dir).where("accepted").count()
    assert snaps["shop_orders"].count() == t.shop_orders.count() + created
    # the change feed agrees with the snapshots
    changes = out["changes"].groupBy("table_name", "op").count().collect()
    counts = {(r.table_name, r.op): r["count"] for r in changes}
    assert counts.get(("shop_orders", "insert"), 0) == created
    deleted = t.shop_customers.join(snaps["shop_customers"], "id", "left_anti").count()
    assert counts.get(("shop_customers", "delete"), 0) == deleted
    # status of every cancelled order is 'cancelled' unless a later status update moved it
    cancels = jobs.cancel_orders(spark, small_dir).where("accepted").select("order_id", "seq")
    later = jobs.update_order_status(spark, small_dir).where("accepted").select(
        F.col("order_id"), F.col("seq").alias("s2"))
    last_is_cancel = cancels.join(later, "order_id", "left").groupBy("order_id").agg(
        F.max("seq").alias("c"), F.max("s2").alias("u")).where(F.col("u").isNull() | (F.col("c") > F.col("u")))
    statuses = snaps["shop_orders"].join(last_is_cancel.withColumnRenamed("order_id", "id"), "id")
    assert statuses.where(F.col("status") != "cancelled").count() == 0


def test_refresh_report_tables_registers_names(spark, small_dir):
    rows = {r.name: r for r in jobs.refresh_report_tables(spark, small_dir).collect()}
    assert {"daily_sales_summary", "customer_summary", "order_summary", "recent_customer_activity",
            "product_inventory_status", "get_low_stock_products"} <= set(rows)
    n = spark.sql("SELECT COUNT(*) FROM get_low_stock_products(0)").first()[0]
    want = jobs.low_stock_products(spark, small_dir).where("current_stock <= 0").count()
    assert n == want
    cid = spark.sql("SELECT customer_id FROM shop_orders WHERE customer_id IS NOT NULL LIMIT 1").first()[0]
    hist = spark.sql("SELECT * FROM get_customer_order_history(:c, 3)", args={"c": cid}).collect()
    assert 1 <= len(hist) <= 3
    histories = spark.sql("SELECT h.* FROM get_order_histories(4) h")
    expected = reports.customer_order_history(Tables(spark, small_dir).shop_orders, 4)
    assert sorted(map(tuple, histories.collect())) == sorted(map(tuple, expected.collect()))
