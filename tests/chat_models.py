"""Plain-Python models of the webhook parser, limiter and chat handlers."""

from __future__ import annotations

import datetime as dt
import json
from collections import deque

from tests.models import fetch, raw
from tests.oracle import duck


def _obj(v):
    return v if isinstance(v, dict) else None


def parse(base_dir):
    con = duck(base_dir)
    rows = fetch(con, "SELECT DISTINCT seq, received_at, body FROM webhook_events ORDER BY seq")
    events, bad = {}, set()
    for r in rows:
        try:
            d = json.loads(r["body"]) if r["body"] is not None else None
        except ValueError:
            d = None
        if not isinstance(d, dict):
            bad.add(r["seq"])
            continue
        sender, user, msg = _obj(d.get("sender")), _obj(d.get("user")), _obj(d.get("message"))
        tok = raw(d.get("message_token"))
        try:
            token = int(tok.strip()) if tok is not None else None
        except ValueError:
            token = None
        ts = raw(d.get("timestamp"))
        try:
            et = dt.datetime.fromtimestamp(int(float(ts)) / 1000, dt.timezone.utc) if ts is not None else None
        except ValueError:
            et = None
        e = {
            "seq": r["seq"], "received_at": r["received_at"], "event": raw(d.get("event")), "event_time": et,
            "message_token": token,
            "sender_id": raw(sender.get("id")) if sender else None,
            "sender_name": raw(sender.get("name")) if sender else None,
            "user_object_id": raw(user.get("id")) if user else None,
            "user_name": raw(user.get("name")) if user else None,
            "message_type": raw(msg.get("type")) if msg else None,
            "message_text": raw(msg.get("text")) if msg else None,
        }
        e["user_id"] = e["user_object_id"] if e["user_object_id"] is not None else raw(d.get("user_id"))
        e["limit_key"] = e["sender_id"] or e["user_object_id"] or "unknown"
        events[r["seq"]] = e
    return events, bad


def limit(events, max_requests=100, window=dt.timedelta(seconds=60)):
    by_key = {}
    for e in sorted(events.values(), key=lambda e: (e["received_at"], e["seq"])):
        by_key.setdefault(e["limit_key"], []).append(e)
    out = {}
    for evs in by_key.values():
        kept = deque()
        for e in evs:
            t = e["received_at"]
            while kept and kept[0] <= t - window:
                kept.popleft()
            ok = len(kept) < max_requests
            if ok:
                kept.append(t)
            out[e["seq"]] = ok
    return out


def route(events, admitted):
    out = {}
    for seq, e in events.items():
        if not admitted[seq]:
            continue
        ev = e["event"]
        kind = ev if ev in ("conversation_started", "message", "subscribed", "unsubscribed") else "unhandled"
        if kind == "unhandled":
            aid = name = None
        elif kind == "conversation_started":
            aid, name = e["user_object_id"] or None, e["user_name"] or None
        else:
            aid, name = e["sender_id"] or None, e["sender_name"] or None
        out[seq] = {**e, "kind": kind, "actor_id": aid, "actor_name": name}
    return out


def upserts(routed, customers):
    by_vid = {}
    for c in sorted(customers.values(), key=lambda c: c["id"]):
        if c["viber_id"] is not None:
            e = by_vid.setdefault(c["viber_id"], {"name": c["name"], "first_seen": c["first_seen"], "new": False})
            if c["first_seen"] is not None and (e["first_seen"] is None or c["first_seen"] < e["first_seen"]):
                e["first_seen"] = c["first_seen"]
    touched = {}
    for r in sorted(routed.values(), key=lambda r: (r["received_at"], r["seq"])):
        vid = r["actor_id"]
        if vid is None or r["kind"] == "unhandled":
            continue
        e = by_vid.get(vid)
        if r["kind"] == "unsubscribed":
            if e is None:
                continue
        elif e is None:
            e = by_vid[vid] = {"name": None, "first_seen": r["received_at"], "new": True}
        if r["kind"] != "unsubscribed" and r["actor_name"] is not None:
            e["name"] = r["actor_name"]
        e["last_active"] = r["received_at"]
        touched[vid] = e
    return touched
