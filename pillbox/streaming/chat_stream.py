"""The chat webhook log as a stream: parse, de-duplicate copies, rate-limit, and
hand each micro-batch to the same batch handlers.

The limiter keeps, per key, the admitted timestamps still inside the window and
the events not yet decided. Events are decided only once the watermark has
passed them, i.e. when no earlier event of the log can still arrive, and then in
(received_at, seq) order -- so the stream makes exactly the decisions of the
batch fold, whatever the micro-batch boundaries and restarts. Idle keys time
out and drop their state.

Every micro-batch writes its outputs under ``batch=<id>`` folders, so a retried
batch rewrites the same files instead of appending twice.
"""

from __future__ import annotations

import json
from collections import deque

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from pillbox.operators import chat
from pillbox.operators.limiter import MAX_REQUESTS, WINDOW_SECONDS
from pillbox.sources import tables as T
from pillbox.sources import webhooks

DECIDED_SCHEMA = (
    "seq long, received_at timestamp, event string, event_time timestamp, message_token string, "
    "sender_id string, sender_name string, user_id string, user_name string, message_type string, "
    "message_text string, user_object_id string, limit_key string, admitted boolean")
STATE_SCHEMA = "admitted array<long>, pending array<string>"
_FIELDS = ["seq", "t", "event", "event_time_ms", "message_token", "sender_id", "sender_name", "user_id", "user_name",
           "message_type", "message_text", "user_object_id", "limit_key"]


def read_webhook_log(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(T.SCHEMAS["webhook_events"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _plain(v):
    """A pandas cell as a JSON-ready Python value."""
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and pd.isna(v):
        return None
    if hasattr(v, "item"):
        return v.item()
    return v


def _records(pdf: pd.DataFrame) -> list[dict]:
    cols = [pdf[f].tolist() for f in _FIELDS]
    return [{f: _plain(v) for f, v in zip(_FIELDS, vals)} for vals in zip(*cols)]


def limiter_state_function(max_requests: int = MAX_REQUESTS, window_seconds: int = WINDOW_SECONDS):
    """Per-key state step for ``applyInPandasWithState`` (see the module notes)."""
    w_us = window_seconds * 1_000_000

    def step(key, batches, state):
        if state.exists:
            admitted_ts, pending_json = state.get
            kept = deque(admitted_ts or [])
            pending = [json.loads(p) for p in (pending_json or [])]
        else:
            kept, pending = deque(), []
        if not state.hasTimedOut:
            for pdf in batches:
                pending += _records(pdf)
        watermark_us = state.getCurrentWatermarkMs() * 1000
        pending.sort(key=lambda r: (r["t"], r["seq"]))
        ready = [r for r in pending if r["t"] < watermark_us]
        waiting = [r for r in pending if r["t"] >= watermark_us]
        decided = []
        for r in ready:
            while kept and kept[0] <= r["t"] - w_us:
                kept.popleft()
            ok = len(kept) < max_requests
            if ok:
                kept.append(r["t"])
            decided.append({**r, "admitted": ok})
        if waiting:
            state.update((list(kept), [json.dumps(r) for r in waiting]))
            state.setTimeoutTimestamp(waiting[0]["t"] // 1000 + 1)
        elif kept and kept[-1] // 1000 + window_seconds * 1000 > state.getCurrentWatermarkMs():
            state.update((list(kept), []))
            state.setTimeoutTimestamp(kept[-1] // 1000 + window_seconds * 1000)
        else:
            # Idle for a whole window: nothing kept can affect a later event.
            state.remove()
        if decided:
            pdf = pd.DataFrame(decided)
            yield pd.DataFrame({
                "seq": pdf["seq"].astype("int64"),
                "received_at": pd.to_datetime(pdf["t"], unit="us", utc=True),
                "event": pdf["event"],
                "event_time": pd.to_datetime(pdf["event_time_ms"], unit="ms", utc=True),
                "message_token": pdf["message_token"],
                "sender_id": pdf["sender_id"], "sender_name": pdf["sender_name"],
                "user_id": pdf["user_id"], "user_name": pdf["user_name"],
                "message_type": pdf["message_type"], "message_text": pdf["message_text"],
                "user_object_id": pdf["user_object_id"], "limit_key": pdf["limit_key"],
                "admitted": pdf["admitted"].astype(bool)})

    return step


def typed_stream(raw: DataFrame, delay: str = "1 minute", drop_retries: bool = False,
                 retry_window: str = "10 minutes") -> DataFrame:
    """Typed events of the log, each ``seq`` once, however late it arrives.

    With ``drop_retries`` a message event whose token was already seen within
    ``retry_window`` is dropped; that state expires with the window. Events
    without a token always pass.
    """
    # Copies are told by seq with no time limit: a watermark before this step would drop late events.
    deduped = raw.dropDuplicates(["seq"]).withWatermark("received_at", delay)
    typed = webhooks.typed_events(webhooks.parse_body(deduped))
    if drop_retries:
        with_token = (typed.where(F.col("message_token").isNotNull())
                      .withWatermark("received_at", retry_window)
                      .dropDuplicatesWithinWatermark(["message_token"]))
        typed = with_token.unionByName(typed.where(F.col("message_token").isNull()))
    return typed


def limited_events(raw: DataFrame, delay: str = "1 minute", max_requests: int = MAX_REQUESTS,
                   window_seconds: int = WINDOW_SECONDS, drop_retries: bool = False) -> DataFrame:
    """Typed, de-duplicated, rate-limited events of a streaming (or static) webhook log."""
    typed = typed_stream(raw, delay, drop_retries)
    slim = typed.select("seq", F.unix_micros("received_at").alias("t"), "event",
                        F.unix_millis("event_time").alias("event_time_ms"),
                        F.col("message_token").cast("string").alias("message_token"), "sender_id", "sender_name",
                        "user_id", "user_name", "message_type", "message_text", "user_object_id", "limit_key",
                        "received_at")
    decided = (slim.groupBy("limit_key")
               .applyInPandasWithState(limiter_state_function(max_requests, window_seconds),
                                       outputStructType=DECIDED_SCHEMA, stateStructType=STATE_SCHEMA,
                                       outputMode="append", timeoutConf=GroupStateTimeout.EventTimeTimeout))
    return decided.withColumn("message_token", F.col("message_token").cast("bigint"))


def quarantined_events(raw: DataFrame) -> DataFrame:
    return webhooks.quarantine(webhooks.parse_body(raw))


def handle_batch(spark: SparkSession, out_dir: str, base_customers_dir: str):
    """``foreachBatch`` handler: route the decided events and write every chat output of the batch."""
    base = T.read_table(spark, base_customers_dir, "shop_customers")

    def run(batch: DataFrame, batch_id: int) -> None:
        decided = batch.persist()
        routed = chat.route_webhook_events(decided)
        customers = _current_customers(spark, out_dir, base, batch_id)
        now = chat.chat_customer_upserts(routed, customers)
        # Reported as new are customers unknown when the stream began; only those unknown now get a new row.
        known = base.select(F.col("viber_id"), F.lit(True).alias("_stored")).where("viber_id is not null").distinct()
        upserts = now.join(known, "viber_id", "left").withColumn("is_new", F.col("_stored").isNull()).drop(
            "_stored")
        stored = chat.store_incoming_messages(routed, customers)
        outputs = {
            "rate_limit_events": decided.select("seq", "limit_key", "received_at", "admitted"),
            "route_webhook_events": routed.select(*chat.ROUTE_COLUMNS),
            "chat_customer_upserts": upserts,
            "store_incoming_messages": stored.select(*chat.STORED_MESSAGE_COLUMNS),
            "auto_reply_outbox": chat.auto_reply_outbox(stored).select(*chat.AUTO_REPLY_COLUMNS),
            "conversation_welcomes": chat.conversation_welcomes(routed, upserts).select(*chat.WELCOME_COLUMNS),
            "chat_activity_feed": chat.chat_activity_feed(routed, stored, upserts),
        }
        for name, df in outputs.items():
            df.write.mode("overwrite").parquet(f"{out_dir}/{name}/batch={batch_id}")
        # Only the customers this batch touched are written; the current table is the
        # stored one overlaid with the latest written row of each customer.
        touched = upserts.select("viber_id").distinct()
        changed = chat.upserted_customer_rows(now, customers).join(touched, "viber_id", "left_semi")
        changed.write.mode("overwrite").parquet(f"{out_dir}/customer_changes/batch={batch_id}")
        decided.unpersist()

    return run


def _current_customers(spark: SparkSession, out_dir: str, base: DataFrame, batch_id: int) -> DataFrame:
    """Customers as of the start of ``batch_id``: the stored rows overlaid with each customer's
    latest changed row from earlier micro-batches."""
    from pyspark.errors import AnalysisException
    folder = f"{out_dir}/customer_changes"
    try:
        changes = (spark.read.schema(T.SCHEMAS["shop_customers"] + ", batch int").parquet(folder)
                   .where(F.col("batch") < batch_id))
        changes.schema  # resolves the folder; absent before the first batch
    except AnalysisException:
        return base
    cols = [c for c in base.columns]
    latest = (changes.groupBy("id").agg(F.max_by(F.struct(*cols), F.col("batch")).alias("r"))
              .select("r.*"))
    return base.join(latest.select("id"), "id", "left_anti").unionByName(latest.select(*cols))


def start_chat_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str, base_dir: str,
                      available_now: bool = True, max_files_per_trigger: int | None = None,
                      delay: str = "1 minute", drop_retries: bool = False):
    """Start the chat stream over the webhook log folder.

    Returns three running queries: the handlers, the quarantine, and the typed
    events appended to ``out_dir/events`` (each seq once, across restarts).
    """
    raw = read_webhook_log(spark, source_dir, max_files_per_trigger)
    decided = limited_events(raw, delay, drop_retries=drop_retries)
    events = (typed_stream(raw, delay).select(*webhooks.EVENT_COLUMNS).writeStream.format("parquet")
              .option("checkpointLocation", f"{checkpoint}/events").option("path", f"{out_dir}/events"))
    writer = decided.writeStream.foreachBatch(handle_batch(spark, out_dir, base_dir)).option(
        "checkpointLocation", f"{checkpoint}/chat")
    bad = quarantined_events(raw).writeStream.format("parquet").option(
        "checkpointLocation", f"{checkpoint}/quarantine").option("path", f"{out_dir}/quarantine")
    if available_now:
        writer, bad = writer.trigger(availableNow=True), bad.trigger(availableNow=True)
        events = events.trigger(availableNow=True)
    return writer.start(), bad.start(), events.start()
