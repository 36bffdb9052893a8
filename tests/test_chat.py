"""The chat webhook chain in Spark against plain-Python models of each step."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pillbox.operators import chat, limiter, telemetry
from pillbox.plans import jobs
from tests import chat_models as cm
from tests import models
from tests.oracle import assert_same, norm


def test_parse_matches_python(spark, data_dirs):
    for d in data_dirs:
        want, bad = cm.parse(d)
        got = {r.seq: r for r in jobs.parse_webhook_events(spark, d).collect()}
        assert set(got) == set(want)
        for seq, w in want.items():
            g = got[seq]
            for f in ("event", "message_token", "sender_id", "sender_name", "user_id", "user_name", "message_type",
                      "message_text"):
                assert getattr(g, f) == w[f], (seq, f)
            assert norm(g.event_time) == norm(w["event_time"]), seq
        assert {r.seq for r in jobs.webhook_quarantine(spark, d).collect()} == bad


def test_limiter_matches_sequential_fold(spark, data_dirs):
    for d in data_dirs:
        events, _ = cm.parse(d)
        want = cm.limit(events)
        got = {r.seq: r.admitted for r in jobs.rate_limit_events(spark, d).collect()}
        assert got == want


def test_limiter_small_window_on_real_log(spark, small_dir):
    # A tight limit makes many keys overloaded, exercising the burst fold broadly.
    events, _ = cm.parse(small_dir)
    want = cm.limit(events, max_requests=2, window=dt.timedelta(hours=6))
    parsed = jobs._parsed_events(jobs._tables(spark, small_dir))
    got = {r.seq: r.admitted for r in limiter.rate_limit(parsed, max_requests=2, window_seconds=6 * 3600).collect()}
    assert got == want


def test_limiter_vector(spark):
    base = dt.datetime(2024, 1, 1)
    rows = [(i, base + dt.timedelta(seconds=s), "k") for i, s in enumerate([0, 10, 20, 60, 65, 70])]
    df = spark.createDataFrame(rows, "seq long, received_at timestamp, limit_key string")
    got = [r.admitted for r in limiter.rate_limit(df, max_requests=2).orderBy("seq").collect()]
    assert got == [True, True, False, True, False, True]


def test_route_and_upserts_match_model(spark, data_dirs):
    for d in data_dirs:
        events, _ = cm.parse(d)
        routed = cm.route(events, cm.limit(events))
        got = {r.seq: r for r in jobs.route_webhook_events(spark, d).collect()}
        assert set(got) == set(routed)
        for seq, w in routed.items():
            assert (got[seq].kind, got[seq].actor_id, got[seq].actor_name) == (w["kind"], w["actor_id"],
                                                                               w["actor_name"]), seq
        want = cm.upserts(routed, models.load(d)["customers"])
        ups = {r.viber_id: r for r in jobs.chat_customer_upserts(spark, d).collect()}
        assert set(ups) == set(want)
        for v, w in want.items():
            g = ups[v]
            assert (g.name, norm(g.first_seen), norm(g.last_active), g.is_new) == \
                (w["name"], norm(w["first_seen"]), norm(w["last_active"]), w["new"]), v


def test_stored_messages_replies_and_feed(spark, small_dir):
    stored = jobs.store_incoming_messages(spark, small_dir).collect()
    routed = {r.seq: r for r in jobs.route_webhook_events(spark, small_dir).collect()}
    msgs = [r for r in routed.values() if r.kind == "message" and r.actor_id is not None]
    assert len(stored) == len(msgs)
    for s in stored:
        assert s.message_text != "" and s.sender_type == "customer" and s.message_type == "text"
    replies = jobs.auto_reply_outbox(spark, small_dir).collect()
    by_seq = {s.source_seq: s for s in stored}
    for r in replies:
        text = by_seq[r.source_seq].message_text
        assert r.intent == (text if text in ("1_SEARCH_MEDICINES", "2_PLACE_ORDER", "3_UPLOAD_PRESCRIPTION",
                                             "4_NEED_HELP") else "default")
    feed = jobs.chat_activity_feed(spark, small_dir).collect()
    unsub = [r for r in routed.values() if r.kind == "unsubscribed"]
    assert sum(1 for f in feed if f.event == "user_unsubscribed") == len(unsub)
    assert all(f.customer_name for f in feed if f.event == "user_unsubscribed")
    welcomes = jobs.conversation_welcomes(spark, small_dir).collect()
    assert all(w.customer_id is not None and "\n\n" in w.text for w in welcomes)


def test_non_text_placeholder(spark):
    routed = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), "message", "v1", "A", None, None, None),
                                    (2, dt.datetime(2024, 1, 1), "message", "v1", "A", "", 7, None)],
                                   "seq long, received_at timestamp, kind string, actor_id string, actor_name string, "
                                   "message_text string, message_token long, message_type string")
    customers = spark.createDataFrame([], "id string, viber_id string, name string, preferred_language string, "
                                          "first_seen timestamp")
    rows = chat.store_incoming_messages(routed, customers).collect()
    assert {r.message_text for r in rows} == {"[Non-text message]"}
    replies = chat.auto_reply_outbox(chat.store_incoming_messages(routed, customers)).collect()
    assert {r.intent for r in replies} == {"default"}


def test_dedupe_retries_matches_python(spark, data_dirs):
    for d in data_dirs:
        events, _ = cm.parse(d)
        last = {}
        want = {}
        for e in sorted(events.values(), key=lambda e: (e["received_at"], e["seq"])):
            tok = e["message_token"]
            prev = last.get(tok)
            want[e["seq"]] = not (tok is not None and prev is not None
                                  and e["received_at"] - prev <= dt.timedelta(minutes=10))
            if tok is not None:
                last[tok] = e["received_at"]
        got = {r.seq: r.kept for r in jobs.dedupe_webhook_retries(spark, d).collect()}
        assert got == want


def test_event_log_preview(spark, small_dir):
    events, _ = cm.parse(small_dir)
    for r in jobs.webhook_event_log(spark, small_dir).collect():
        t = events[r.seq]["message_text"]
        assert r.preview == (None if t is None else t if len(t) <= 50 else t[:50] + "...")
        assert r.message_type == (events[r.seq]["message_type"] or "N/A")


def test_service_metrics(spark, data_dirs):
    for d in data_dirs:
        assert_same(jobs.service_metrics(spark, d), telemetry.SERVICE_METRICS_SQL_WITH_TEXT, d)


def test_readable_vectors(spark):
    from pillbox.functions.text import readable_bytes, readable_duration
    df = spark.createDataFrame([(90061000, 1536), (0, 0), (59000, 1073741824 * 3)], "ms long, b long")
    got = df.select(readable_duration(F.col("ms")).alias("d"), readable_bytes(F.col("b")).alias("s")).collect()
    assert [(r.d, r.s) for r in got] == [("1d 1h 1m", "1.5 KB"), ("0m 0s", "0 Bytes"), ("0m 59s", "3 GB")]


def test_outbox_payloads(spark, small_dir):
    import json
    rows = jobs.build_outbox(spark, small_dir).collect()
    for r in rows:
        p = json.loads(r.payload)
        assert p["receiver"] == r.receiver and p["type"] == r.type and isinstance(p["text"], str)
        if r.source == "conversation_welcomes":
            assert [b["ActionBody"] for b in p["keyboard"]["Buttons"]] == [
                "1_SEARCH_MEDICINES", "2_PLACE_ORDER", "3_UPLOAD_PRESCRIPTION", "4_NEED_HELP"]
        else:
            assert "keyboard" not in p


def test_outbox_rejects_bad_content(spark):
    df = spark.createDataFrame([(1, "r", None, None), (2, "r", "text", None), (3, "r", "text", "hi")],
                               "source_seq long, receiver string, content_type string, content_text string")
    out = chat.build_outbox({"x": df})
    assert [r.source_seq for r in out["outbox"].collect()] == [3]
    assert sorted(r.source_seq for r in out["rejects"].collect()) == [1, 2]
