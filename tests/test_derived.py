"""Trigger-maintained state recomputed in Spark against sequential models and SQL."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pillbox.operators import derived
from pillbox.plans import jobs
from tests import models
from tests.oracle import assert_same, norm


def test_product_stock_matches_sql(spark, data_dirs):
    for d in data_dirs:
        assert_same(jobs.product_stock_from_ledger(spark, d), derived.PRODUCT_STOCK_FROM_LEDGER_SQL, d)


def test_customer_last_active_matches_sql(spark, data_dirs):
    for d in data_dirs:
        assert_same(jobs.customer_last_active(spark, d), derived.CUSTOMER_LAST_ACTIVE_SQL, d)


def _model_stats(data):
    events = []
    for o in data["orders"].values():
        if o["customer_id"] is not None:
            t = o["created_at"]
            events.append((o["customer_id"], (t is None, t or dt.datetime.min.replace(tzinfo=dt.timezone.utc)),
                           0, o["id"], "insert", o["final_amount"] or Decimal(0), t))
    status = models.model_update_order_status(data)
    by_seq = {r["seq"]: r for r in data["requests"]}
    for seq, res in status.items():
        r = by_seq[seq]
        if res[0] and models.body_of(r["body"])["status"] == "delivered":
            oid = r["path"].split("/")[3]
            cid = data["orders"][oid]["customer_id"]
            if cid is not None:
                events.append((cid, (False, r["received_at"]), 1, seq, "delivered", Decimal(0), r["received_at"]))
    out = {}
    for cid, when, kind, tie, what, amount, ts in sorted(events, key=lambda e: (e[0], e[1], e[2], e[3])):
        s = out.setdefault(cid, {"n": 0, "spent": Decimal(0), "last": None})
        if what == "insert":
            s["n"] += 1
            s["spent"] = max(Decimal(0), s["spent"] + amount)
        if ts is not None and (s["last"] is None or ts > s["last"]):
            s["last"] = ts
    return out


def test_customer_order_stats_matches_model(spark, data_dirs):
    for d in data_dirs:
        want = _model_stats(models.load(d))
        got = {r.customer_id: r for r in jobs.customer_order_stats(spark, d).collect()}
        assert set(got) == set(want)
        for cid, w in want.items():
            g = got[cid]
            assert (g.total_orders, norm(g.total_spent), norm(g.last_active)) == \
                (w["n"], norm(w["spent"]), norm(w["last"])), cid


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 400), st.integers(-50, 50)), min_size=1, max_size=25))
def test_floored_total_equals_sequential_fold(spark, steps):
    base = dt.datetime(2024, 1, 1)
    rows = [("k", base + dt.timedelta(days=day), f"{i:03d}", Decimal(a)) for i, (day, a) in enumerate(steps)]
    df = spark.createDataFrame(rows, "k string, ts timestamp, tie string, amount decimal(10,2)")
    x = Decimal(0)
    for _, _, _, a in sorted(rows, key=lambda r: (r[1], r[2])):
        x = max(Decimal(0), x + a)
    assert derived.floored_running_total(df, "k", "ts", "tie", "amount").first().floored_total == x


def test_floor_example(spark):
    base = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([("k", base + dt.timedelta(days=i), str(i), Decimal(a))
                                for i, a in enumerate([5, -9, 4, -1])],
                               "k string, ts timestamp, tie string, amount decimal(10,2)")
    assert derived.floored_running_total(df, "k", "ts", "tie", "amount").first().floored_total == 3


def test_table_changes(spark):
    before = spark.createDataFrame([("a", 1), ("b", 2), ("c", None)], "id string, v int")
    after = spark.createDataFrame([("a", 1), ("b", 3), ("d", 4), ("c", None)], "id string, v int")
    got = {(r.op, r.id) for r in derived.table_changes(before, after, "t").collect()}
    assert got == {("update", "b"), ("insert", "d")}


def test_incremental_counters_equal_full_recomputation(spark, data_dirs):
    from pyspark.sql import functions as F

    from pillbox.operators import orders
    from pillbox.sources.tables import Tables
    for d in data_dirs:
        t = Tables(spark, d)
        status = orders.update_order_status(t.api_requests, t.shop_orders, t.shop_customers)
        cut = F.lit("2025-10-01").cast("timestamp")
        early = t.shop_orders.where(F.col("created_at").isNull() | (F.col("created_at") < cut))
        late = t.shop_orders.where(F.col("created_at") >= cut)
        st_early = status.where(F.col("received_at") < cut)
        st_late = status.where(F.col("received_at") >= cut)
        combined = derived.combine_order_stats(derived.order_stats_state(early, st_early),
                                               derived.order_stats_state(late, st_late))
        got = {r.customer_id: tuple(r[1:]) for r in derived.order_stats_result(combined).collect()}
        full = {r.customer_id: tuple(r[1:]) for r in derived.customer_order_stats(t.shop_orders, status).collect()}
        assert got == full


def test_counters_written_into_snapshot(spark, small_dir):
    from pillbox.sources.tables import Tables
    t = Tables(spark, small_dir)
    stats = jobs.customer_order_stats(spark, small_dir)
    snap = derived.write_order_stats(t.shop_customers, stats)
    assert snap.count() == t.shop_customers.count()
    rows = {r.id: r for r in snap.collect()}
    for s in stats.collect():
        if s.customer_id in rows:
            assert rows[s.customer_id].total_orders == s.total_orders


def test_undated_orders_count_last_in_full_and_incremental_runs(spark):
    orders = spark.createDataFrame([("a", "x", 100, "2025-01-01"), ("b", "x", -50, None)], "id string, customer_id string, final_amount int, day string")
    orders = orders.withColumn("created_at", F.col("day").cast("timestamp"))
    none = spark.createDataFrame([], "accepted boolean, new_status string, order_customer_id string, received_at timestamp")
    full = derived.customer_order_stats(orders, none).first()
    first = derived.customer_order_stats(orders.where("created_at IS NOT NULL"), none)
    later = derived.update_order_stats(first, derived.order_stats_state(orders.where("created_at IS NULL"), none)).first()
    assert full.total_spent == later.total_spent == 50 and full.total_orders == later.total_orders == 2
