"""The chat and telemetry streams give the batch results, over several micro-batches and a restart."""

from __future__ import annotations

import json
import os
import tempfile
import time

from pyspark.sql import functions as F

from pillbox.plans import jobs
from pillbox.sources import tables as T
from pillbox.sources import webhooks
from pillbox.streaming.chat_stream import handle_batch, read_webhook_log, start_chat_stream, typed_stream
from pillbox.streaming.activity_stream import current_activity, start_customer_activity
from pillbox.streaming.counters_stream import current_counters, start_order_counters
from pillbox.streaming.telemetry_stream import start_service_metrics


def _write_in_parts(df, key, parts, folder):
    """Append ``df`` to ``folder`` as ``parts`` files in key order, oldest first (a file stream's order)."""
    bounds = df.approxQuantile(key, [i / parts for i in range(1, parts)], 0.0)
    edges = [None] + bounds + [None]
    for i in range(parts):
        part = df
        if edges[i] is not None:
            part = part.where(F.col(key) > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col(key) <= edges[i + 1])
        part.coalesce(1).write.mode("append").parquet(folder)
        time.sleep(1.1)


def test_chat_stream_equals_batch(spark, small_dir):
    work = tempfile.mkdtemp(prefix="pillbox-stream-")
    src, out, ckpt = (os.path.join(work, x) for x in ("in", "out", "ckpt"))
    log = T.read_table(spark, small_dir, "webhook_events")
    seqs = sorted(r.seq for r in log.select("seq").distinct().collect())
    cut = seqs[len(seqs) // 2]
    _write_in_parts(log.where(F.col("seq") <= cut), "seq", 2, src)
    for q in start_chat_stream(spark, src, out, ckpt, small_dir, max_files_per_trigger=1):
        q.awaitTermination()
    # The rest of the log arrives; the stream restarts from its checkpoint.
    _write_in_parts(log.where(F.col("seq") > cut), "seq", 2, src)
    for q in start_chat_stream(spark, src, out, ckpt, small_dir, max_files_per_trigger=1):
        q.awaitTermination()

    decided = {}
    for r in spark.read.parquet(out + "/rate_limit_events").collect():
        assert r.seq not in decided, "a decision was repeated"
        decided[r.seq] = r.admitted
    batch_rows = jobs.rate_limit_events(spark, small_dir).collect()
    batch = {r.seq: r.admitted for r in batch_rows}
    assert decided and all(batch[s] == a for s, a in decided.items())
    # Everything but the last two minutes of the log (still ahead of the watermark) is decided.
    last = max(r.received_at for r in batch_rows)
    settled = {r.seq for r in batch_rows if (last - r.received_at).total_seconds() > 120}
    assert settled <= set(decided)
    typed = [r.seq for r in spark.read.parquet(out + "/events").collect()]
    assert len(typed) == len(set(typed))
    assert set(typed) == {r.seq for r in jobs.parse_webhook_events(spark, small_dir).collect()}
    quarantined = {r.seq for r in spark.read.parquet(out + "/quarantine").collect()}
    assert quarantined == {r.seq for r in jobs.webhook_quarantine(spark, small_dir).collect()}
    routed = {r.seq for r in spark.read.parquet(out + "/route_webhook_events").collect()}
    assert routed == {s for s, a in decided.items() if a}
    # The customer fold done batch by batch equals the fold over the whole log, for every chat id
    # none of whose events is still waiting for the watermark.
    waiting = {r.actor_id for r in jobs._routed(jobs._tables(spark, small_dir)).collect()
               if r.seq not in decided and r.actor_id is not None}
    streamed = {}
    for r in sorted(spark.read.parquet(out + "/chat_customer_upserts").collect(), key=lambda r: r.batch):
        streamed[r.viber_id] = (r.name, r.first_seen, r.last_active, r.is_new)
    whole = {r.viber_id: (r.name, r.first_seen, r.last_active, r.is_new)
             for r in jobs.chat_customer_upserts(spark, small_dir).collect()}
    for vid, w in whole.items():
        if vid not in waiting:
            assert streamed.get(vid) == w, vid


def test_telemetry_stream_equals_batch(spark, small_dir):
    work = tempfile.mkdtemp(prefix="pillbox-telemetry-")
    _write_in_parts(T.read_table(spark, small_dir, "service_telemetry"), "seq", 3, work + "/in")
    q = start_service_metrics(spark, work + "/in", work + "/out", work + "/ckpt", max_files_per_trigger=1)
    q.awaitTermination()
    got = spark.read.parquet(work + "/out").first().asDict()
    want = jobs.service_metrics(spark, small_dir).first().asDict()
    assert got == want


def test_activity_stream_equals_batch(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="pillbox-activity-")
    messages = T.read_table(spark, odd_dir, "chat_messages").withColumn("_part", F.abs(F.xxhash64("id")))
    _write_in_parts(messages, "_part", 3, work + "/in")
    q = start_customer_activity(spark, work + "/in", work + "/out", work + "/ckpt", max_files_per_trigger=1)
    q.awaitTermination()
    got = {r.customer_id: r.last_active for r in current_activity(spark, work + "/out").collect()}
    batch = {r.id: r.last_active for r in jobs.customer_last_active(spark, odd_dir).collect()}
    messaged = {r.customer_id for r in T.read_table(spark, odd_dir, "chat_messages")
                .where("sender_type = 'customer' AND customer_id IS NOT NULL").select("customer_id").distinct()
                .collect()}
    for cid in messaged:
        if cid in batch:
            assert got[cid] == batch[cid], cid


def test_counter_stream_equals_full_recomputation(spark, small_dir):
    from pillbox.operators import derived
    work = tempfile.mkdtemp(prefix="pillbox-counters-")
    orders = T.read_table(spark, small_dir, "shop_orders").where("created_at IS NOT NULL")
    # Orders arrive in creation order, in three files.
    _write_in_parts(orders.withColumn("_t", F.unix_micros("created_at")), "_t", 3, work + "/in")
    q = start_order_counters(spark, work + "/in", work + "/out", work + "/ckpt", max_files_per_trigger=1)
    q.awaitTermination()
    got = {r.customer_id: tuple(r[1:]) for r in current_counters(spark, work + "/out").collect()}
    none = spark.createDataFrame([], "accepted boolean, new_status string, order_customer_id string, "
                                     "received_at timestamp")
    full = {r.customer_id: tuple(r[1:]) for r in
            derived.customer_order_stats(T.dedupe(orders, "shop_orders"), none).collect()}
    assert got == full


def test_counter_stream_counts_late_orders_once(spark):
    work = tempfile.mkdtemp(prefix="pillbox-late-")
    for day, rows in (("2025-06-01", [("a", 5)]), ("2025-03-01", [("b", 7), ("a", 5)]), ("2025-07-01", [("c", 1), ("b", 7)])):
        orders = spark.createDataFrame(rows, "id string, final_amount int").withColumn("customer_id", F.lit("x"))
        orders = orders.withColumn("created_at", F.lit(day).cast("timestamp")).withColumn("total_amount", F.col("final_amount"))
        T.with_defaults(orders, "shop_orders", F.col("created_at")).coalesce(1).write.mode("append").parquet(work + "/in")
        start_order_counters(spark, work + "/in", work + "/out", work + "/ckpt").awaitTermination()
    row = current_counters(spark, work + "/out").first()
    assert row[1:3] == (3, 13)


def test_late_chat_events_are_parsed_once(spark):
    work = tempfile.mkdtemp(prefix="pillbox-late-events-")
    for rows in ([(5, "2025-06-03")], [(1, "2025-06-01"), (5, "2025-06-03")], [(7, "2025-06-05"), (1, "2025-06-01")]):
        log = spark.createDataFrame(rows, "seq long, day string").select(
            "seq", F.col("day").cast("timestamp").alias("received_at"), F.lit("application/json").alias("content_type"),
            F.lit('{"event": "webhook", "timestamp": 1}').alias("body"))
        log.coalesce(1).write.mode("append").parquet(work + "/in")
        (typed_stream(read_webhook_log(spark, work + "/in")).select("seq").writeStream.format("parquet")
         .option("path", work + "/out").option("checkpointLocation", work + "/ckpt").trigger(availableNow=True)
         .start().awaitTermination())
    assert sorted(r.seq for r in spark.read.parquet(work + "/out").collect()) == [1, 5, 7]


def test_returning_new_customer_is_stored_once(spark, tmp_path):
    base = T.with_defaults(spark.createDataFrame([], "id string"), "shop_customers", F.lit(None))
    base.write.parquet(T.table_path(str(tmp_path), "shop_customers"))
    handle = handle_batch(spark, f"{tmp_path}/out", str(tmp_path))
    # Made-up messages of one new sender in two micro-batches.
    for batch, (day, name) in enumerate([("2025-06-01", "Old"), ("2025-06-02", "New")]):
        typed = webhooks.typed_events(webhooks.parse_body(spark.createDataFrame([(batch, day, json.dumps(
            {"event": "message", "timestamp": 1, "message_token": batch, "sender": {"id": "s", "name": name}, "message": {"type": "text", "text": "hi"}}))],
            "seq long, day string, body string").select("seq", F.col("day").cast("timestamp").alias("received_at"),
                                                        F.lit("application/json").alias("content_type"), "body")))
        handle(typed.withColumn("admitted", F.lit(True)), batch)
        rows = spark.read.parquet(f"{tmp_path}/out/customer_changes/batch={batch}").collect()
        assert [(r.viber_id, r.name) for r in rows] == [("s", name)]
    assert rows[0].first_seen.day == 1 and rows[0].last_active.day == 2
