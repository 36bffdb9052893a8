"""Reporting views and table functions against DuckDB restatements of the same rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pillbox.operators import reports
from pillbox.plans import jobs
from pillbox.sources import tables
from tests.oracle import assert_same

CASES = [
    (jobs.daily_sales_summary, reports.DAILY_SALES_SUMMARY_SQL),
    (jobs.customer_summary, reports.CUSTOMER_SUMMARY_SQL),
    (jobs.order_summary, reports.ORDER_SUMMARY_SQL),
    (jobs.recent_customer_activity, reports.RECENT_CUSTOMER_ACTIVITY_SQL),
    (jobs.product_inventory_status, reports.PRODUCT_INVENTORY_STATUS_SQL),
    (jobs.low_stock_products, reports.LOW_STOCK_PRODUCTS_SQL),
    (jobs.customer_order_history, reports.CUSTOMER_ORDER_HISTORY_SQL),
    (jobs.product_categories, reports.PRODUCT_CATEGORIES_SQL),
    (jobs.table_counts, reports.TABLE_COUNTS_SQL),
    (jobs.dashboard_totals, reports.DASHBOARD_TOTALS_SQL),
    (jobs.dashboard_by_status, reports.DASHBOARD_BY_STATUS_SQL),
    (jobs.dashboard_by_day, reports.DASHBOARD_BY_DAY_SQL),
    (jobs.orders_last_24h, reports.ORDERS_LAST_24H_SQL),
    (jobs.load_snapshots, tables.LOAD_SNAPSHOTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dirs, job, sql):
    for d in data_dirs:
        assert_same(job(spark, d), sql, d)


def test_daily_sales_zone(spark):
    orders = spark.createDataFrame(
        [("a", dt.datetime(2024, 1, 5, 18, 0), Decimal("10.00"), "delivered", None)],
        "id string, created_at timestamp, final_amount decimal(10,2), status string, prescription_image string")
    assert reports.daily_sales_summary(orders).first().sale_date == dt.date(2024, 1, 5)
    assert reports.daily_sales_summary(orders, "Asia/Yangon").first().sale_date == dt.date(2024, 1, 6)


def test_inventory_status_thresholds(spark):
    products = spark.createDataFrame(
        [(str(i), "p", "c", s, 5) for i, s in enumerate([-1, 0, 5, 6, None])],
        "id string, name string, category string, stock int, min_stock_level int")
    cats = spark.createDataFrame([], "id string, name string")
    logs = spark.createDataFrame([], "product_id string, type string, quantity_change int, created_at timestamp")
    got = {r.id: r.inventory_status for r in reports.product_inventory_status(products, cats, logs).collect()}
    assert [got[str(i)] for i in range(5)] == ["out_of_stock", "out_of_stock", "low_stock", "in_stock", "in_stock"]


def test_low_stock_threshold_zero(spark):
    products = spark.createDataFrame(
        [("a", "x", 0, 5, "active", "c"), ("b", "y", 1, 5, "active", "c"), ("c", "z", None, 5, "active", "c")],
        "id string, name string, stock int, min_stock_level int, status string, category string")
    assert [r.product_id for r in reports.low_stock_products(products, 0).collect()] == ["a"]


def test_dashboard_empty_and_unknown_period(spark):
    orders = spark.createDataFrame([], "id string, created_at timestamp, total_amount decimal(10,2), status string")
    rows = reports.dashboard_totals(orders, periods=["90d"]).collect()
    assert len(rows) == 1 and rows[0].total_orders == 0 and rows[0].total_revenue == 0
    assert rows[0].revenue_text == "0 MMK"


def test_order_dashboard_equals_parts(spark, small_dir):
    dash = {r.period: r for r in jobs.order_dashboard(spark, small_dir).collect()}
    status = jobs.dashboard_by_status(spark, small_dir).where(F.col("status").isNotNull()).collect()
    for r in status:
        assert dash[r.period].status_breakdown[r.status] == r.orders
    days = jobs.dashboard_by_day(spark, small_dir).collect()
    assert sum(len(r.daily) for r in dash.values()) == len(days)


def test_load_snapshots_publishes_clean_copies(spark, odd_dir):
    import tempfile

    out = tempfile.mkdtemp(prefix="pillbox-snapshots-")
    summary = {r.table_name: r for r in tables.load_snapshots(spark, odd_dir, out).collect()}
    for name in tables.SNAPSHOT_TABLES:
        copy = tables.read_table(spark, out, name)
        key = tables.REPEAT_KEYS.get(name, "id")
        assert copy.count() == summary[name].rows_written == copy.select(key).distinct().count(), name
