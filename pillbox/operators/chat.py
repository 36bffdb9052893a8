"""Handlers for admitted chat webhook events, as batch jobs over the event log.

The chat stream runs the same functions on every micro-batch (see
``pillbox.streaming``), so a replay of the log and the live stream agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pillbox.functions.templates import (BILINGUAL_SEPARATOR, TEMPLATES, language_of, menu_keyboard,
                                         reply_intent, template_text)
from pillbox.functions.text import preview_text
from pillbox.operators.common import stable_id
from pillbox.operators.common import new_customer_id
from pillbox.sources.tables import with_defaults

HANDLED = ["conversation_started", "message", "subscribed", "unsubscribed"]
UPSERT_KINDS = ["conversation_started", "message", "subscribed"]
NON_TEXT = "[Non-text message]"


def _nonempty(c: Column) -> Column:
    return F.when(c != "", c)


def route_webhook_events(admitted: DataFrame) -> DataFrame:
    """Kind of every admitted event and the chat id (and name) its handler acts for.

    Conversation starts read the ``user`` object; messages and (un)subscriptions
    read ``sender``. Empty ids and names count as missing.
    """
    ev = F.col("event")
    kind = F.when(ev.isin(*HANDLED), ev).otherwise(F.lit("unhandled"))
    from_user = kind == "conversation_started"
    actor_id = (F.when(kind == "unhandled", F.lit(None).cast("string"))
                .when(from_user, _nonempty(F.col("user_object_id"))).otherwise(_nonempty(F.col("sender_id"))))
    actor_name = (F.when(kind == "unhandled", F.lit(None).cast("string"))
                  .when(from_user, _nonempty(F.col("user_name"))).otherwise(_nonempty(F.col("sender_name"))))
    return admitted.where("admitted").select("seq", "received_at", kind.alias("kind"), actor_id.alias("actor_id"),
                                             actor_name.alias("actor_name"), "message_text", "message_token",
                                             "message_type")


ROUTE_COLUMNS = ["seq", "received_at", "kind", "actor_id", "actor_name"]


def _stored_by_chat_id(customers: DataFrame) -> DataFrame:
    """Per chat id: the smallest customer id, its name and language, earliest first-seen."""
    return (customers.where(F.col("viber_id").isNotNull()).groupBy(F.col("viber_id").alias("actor_id"))
            .agg(F.min_by(F.struct(F.col("id"), F.col("name"), F.col("preferred_language")), F.col("id")).alias("s"),
                 F.min("first_seen").alias("stored_first_seen")))


def chat_customer_upserts(routed: DataFrame, customers: DataFrame) -> DataFrame:
    """Fold routed events into customers by chat id: create or refresh, keep first-seen, stamp activity.

    Per chat id the events reduce to a few aggregates (first upsert, last event,
    last name carried by an upsert), so even the busiest sender folds map-side.
    Unsubscriptions only touch customers that exist.
    """
    acting = routed.where(F.col("actor_id").isNotNull() & F.col("kind").isin(*HANDLED))
    upsert = F.col("kind").isin(*UPSERT_KINDS)
    order = F.struct("received_at", "seq")
    folded = acting.groupBy("actor_id").agg(
        F.min(F.when(upsert, order)).alias("first_upsert"),
        F.max(order).alias("last_event"),
        F.max_by(F.when(upsert & F.col("actor_name").isNotNull(), F.col("actor_name")),
                 F.when(upsert & F.col("actor_name").isNotNull(), order)).alias("last_name"))
    stored = _stored_by_chat_id(customers).withColumn("exists", F.lit(True))
    j = folded.join(stored, "actor_id", "left")
    is_new = F.col("exists").isNull()
    out = j.where(~is_new | F.col("first_upsert").isNotNull())
    return out.select(
        F.col("actor_id").alias("viber_id"),
        F.coalesce(F.col("last_name"), F.when(~is_new, F.col("s.name"))).alias("name"),
        F.when(is_new, F.col("first_upsert.received_at")).otherwise(F.col("stored_first_seen")).alias("first_seen"),
        F.col("last_event.received_at").alias("last_active"), is_new.alias("is_new"),
        F.when(is_new, new_customer_id(F.col("actor_id"))).otherwise(F.col("s.id")).alias("customer_id"),
        F.when(is_new, F.lit("myanmar")).otherwise(F.col("s.preferred_language")).alias("preferred_language"),
        F.col("last_name").alias("event_name"))


UPSERT_COLUMNS = ["viber_id", "name", "first_seen", "last_active", "is_new"]


def upserted_customer_rows(upserts: DataFrame, customers: DataFrame) -> DataFrame:
    """The customer snapshot after the chat fold: touched rows refreshed, new customers appended."""
    touched = upserts.select("viber_id", "event_name", F.col("last_active").alias("u_last"),
                             F.col("first_seen").alias("u_first"), "is_new", "customer_id", "name")
    old = customers.join(touched.where(~F.col("is_new")).drop("is_new", "customer_id", "name", "u_first"),
                         "viber_id", "left")
    cols = []
    for c in customers.columns:
        if c == "name":
            cols.append(F.coalesce(F.col("event_name"), F.col("name")).alias("name"))
        elif c in ("last_active", "updated_at"):
            cols.append(F.coalesce(F.col("u_last"), F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    kept = old.select(*cols)
    new = touched.where("is_new").select(
        F.col("customer_id").alias("id"), "viber_id", "name",
        F.lit(None).cast("string").alias("phone"), F.lit(None).cast("string").alias("address"),
        F.col("u_first").alias("first_seen"), F.col("u_last").alias("last_active"),
        F.lit(0).alias("total_orders"), F.lit(0).cast("decimal(10,2)").alias("total_spent"),
        F.lit("myanmar").alias("preferred_language"), F.lit("active").alias("status"),
        F.lit(None).cast("string").alias("notes"), F.col("u_first").alias("created_at"),
        F.col("u_last").alias("updated_at"))
    return kept.unionByName(new.select(*customers.columns))


def store_incoming_messages(routed: DataFrame, customers: DataFrame) -> DataFrame:
    """Every admitted message event with an actor as a customer message row."""
    msgs = routed.where((F.col("kind") == "message") & F.col("actor_id").isNotNull())
    ids = _stored_by_chat_id(customers).select("actor_id", F.col("s.id").alias("known_id"),
                                               F.col("s.preferred_language").alias("language"))
    m = msgs.join(ids, "actor_id", "left")
    text = F.when(F.col("message_text").isNotNull() & (F.col("message_text") != ""),
                  F.col("message_text")).otherwise(F.lit(NON_TEXT))
    return m.select(F.col("seq").alias("source_seq"),
                    F.coalesce("known_id", new_customer_id(F.col("actor_id"))).alias("customer_id"),
                    F.lit("customer").alias("sender_type"), F.lit("text").alias("message_type"),
                    text.alias("message_text"), F.col("message_token").cast("string").alias("viber_message_id"),
                    F.col("received_at").alias("created_at"), "actor_id", "actor_name",
                    F.coalesce("language", F.lit("myanmar")).alias("language"))


STORED_MESSAGE_COLUMNS = ["source_seq", "customer_id", "sender_type", "message_type", "message_text",
                          "viber_message_id", "created_at"]


def auto_reply_outbox(stored: DataFrame) -> DataFrame:
    """The bot's reply to every stored incoming message, by exact menu-command match."""
    intent = reply_intent(F.col("message_text"))
    lang = language_of(F.col("language"))
    return stored.select("source_seq", F.col("actor_id").alias("receiver"), intent.alias("intent"),
                         F.lit("text").alias("type"), template_text("reply", intent, lang).alias("reply_text"),
                         "customer_id", "created_at")


AUTO_REPLY_COLUMNS = ["source_seq", "receiver", "intent", "type", "reply_text"]


def welcome_text() -> str:
    mm, en = TEMPLATES[("notice", "welcome")]
    return mm + BILINGUAL_SEPARATOR + en


def conversation_welcomes(routed: DataFrame, upserts: DataFrame) -> DataFrame:
    """The bilingual welcome with the menu for every conversation start and subscription with an actor."""
    starts = routed.where(F.col("kind").isin("conversation_started", "subscribed") & F.col("actor_id").isNotNull())
    ids = upserts.select(F.col("viber_id").alias("actor_id"), "customer_id")
    return starts.join(ids, "actor_id", "left").select(
        F.col("seq").alias("source_seq"), "kind", F.col("actor_id").alias("receiver"), "customer_id",
        F.lit(welcome_text()).alias("text"), F.lit(menu_keyboard()).alias("keyboard"), "received_at")


WELCOME_COLUMNS = ["source_seq", "kind", "receiver", "customer_id", "text", "keyboard"]


def log_sent_messages(replies: DataFrame, welcomes: DataFrame, results: DataFrame) -> tuple[DataFrame, DataFrame]:
    """System messages for the queued replies and welcomes that the platform accepted, and the rest with its error.

    ``results`` has ``source_seq, sent_at, success, error``. A queued message without a result counts as not sent.
    """
    queued = (replies.select("source_seq", F.lit("auto_reply_outbox").alias("source"), "receiver", "customer_id",
                             F.col("reply_text").alias("message_text"))
              .unionByName(welcomes.select("source_seq", F.lit("conversation_welcomes").alias("source"), "receiver",
                                           "customer_id", F.col("text").alias("message_text"))))
    answered = queued.join(results, "source_seq", "left").withColumn("success", F.coalesce("success", F.lit(False)))
    logged = answered.where("success").select("source_seq", "source", "receiver", "customer_id",
                                              F.lit("system").alias("sender_type"), "message_text",
                                              F.col("sent_at").alias("created_at"))
    return logged, answered.where("NOT success").select("source_seq", "source", "receiver", "sent_at", "error")


def logged_message_rows(logged: DataFrame) -> DataFrame:
    """New rows of the messages table for logged system messages."""
    rows = logged.select(stable_id("message", F.col("source"), F.col("source_seq")).alias("id"), "customer_id", "sender_type",
                         "message_text", "created_at")
    return with_defaults(rows, "chat_messages", F.col("created_at"))


def chat_activity_feed(routed: DataFrame, stored: DataFrame, upserts: DataFrame) -> DataFrame:
    """Admin feed events of the chat stream: new messages, new subscribers, unsubscriptions."""
    empty = F.lit(None).cast("string")
    msg = stored.select("source_seq", F.lit("new_customer_message").alias("event"), F.lit("admin").alias("audience"),
                        F.col("created_at").alias("ts"), "customer_id", F.col("actor_name").alias("customer_name"),
                        F.col("actor_id").alias("viber_id"), F.col("message_text").alias("message"))
    ids = upserts.select(F.col("viber_id").alias("actor_id"), "customer_id")
    sub = (routed.where((F.col("kind") == "subscribed") & F.col("actor_id").isNotNull())
           .join(ids, "actor_id", "left")
           .select(F.col("seq").alias("source_seq"), F.lit("new_subscriber").alias("event"),
                   F.lit("admin").alias("audience"), F.col("received_at").alias("ts"), "customer_id",
                   F.col("actor_name").alias("customer_name"), F.col("actor_id").alias("viber_id"),
                   empty.alias("message")))
    unsub = routed.where(F.col("kind") == "unsubscribed").select(
        F.col("seq").alias("source_seq"), F.lit("user_unsubscribed").alias("event"), F.lit("admin").alias("audience"),
        F.col("received_at").alias("ts"), empty.alias("customer_id"),
        F.coalesce("actor_name", F.lit("Unknown User")).alias("customer_name"), F.col("actor_id").alias("viber_id"),
        empty.alias("message"))
    return msg.unionByName(sub).unionByName(unsub)


def webhook_event_log(events: DataFrame) -> DataFrame:
    """One log line per parsed webhook: time, type, actor, 50-character preview and message type."""
    return events.select("seq", F.col("received_at").alias("ts"), "event",
                         F.coalesce("sender_id", "user_id").alias("actor_id"),
                         F.coalesce("sender_name", "user_name").alias("actor_name"),
                         preview_text(F.col("message_text"), 50).alias("preview"),
                         F.coalesce("message_type", F.lit("N/A")).alias("message_type"))


def dedupe_webhook_retries(events: DataFrame, window_minutes: int = 10) -> DataFrame:
    """Mark platform retries: an event whose token was already received at most ``window`` before.

    Only events with a token are compared (per token, a handful of events); events
    without one are always kept and never gathered into one partition.
    """
    with_token = events.where(F.col("message_token").isNotNull())
    w = Window.partitionBy("message_token").orderBy("received_at", "seq")
    prev = F.lag("received_at").over(w)
    dup = prev.isNotNull() & (F.col("received_at") - prev <= F.expr(f"INTERVAL {window_minutes} MINUTES"))
    marked = with_token.select("seq", "message_token", (~F.coalesce(dup, F.lit(False))).alias("kept"))
    no_token = events.where(F.col("message_token").isNull()).select("seq", "message_token", F.lit(True).alias("kept"))
    return marked.unionByName(no_token)


def admin_message_outbox(admin_messages: DataFrame, customers: DataFrame) -> dict[str, DataFrame]:
    """Admin chat messages: outbound message, admin chat row and feed event; incomplete ones give errors.

    ``admin_messages`` has ``request_id``, ``customer_id``, ``customer_viber_id``,
    ``message_text`` and ``sent_at``.
    """
    complete = (F.col("customer_id").isNotNull() & (F.col("customer_id") != "")
                & F.col("customer_viber_id").isNotNull() & (F.col("customer_viber_id") != "")
                & F.col("message_text").isNotNull() & (F.col("message_text") != ""))
    tagged = admin_messages.withColumn("complete", complete)
    ok = tagged.where("complete")
    outbox = ok.select("request_id", F.col("customer_viber_id").alias("receiver"), F.lit("text").alias("type"),
                       F.col("message_text").alias("text"))
    rows = ok.select(stable_id("message", F.lit("admin"), F.col("request_id")).alias("id"), "customer_id",
                     F.lit("admin").alias("sender_type"), F.lit("text").alias("message_type"), "message_text",
                     F.col("sent_at").alias("created_at"))
    feed = ok.select("request_id", F.lit("new_admin_message").alias("event"), F.lit("admin").alias("audience"),
                     F.col("sent_at").alias("ts"), "customer_id", F.col("customer_viber_id").alias("viber_id"),
                     F.col("message_text").alias("message"))
    errors = tagged.where(~F.col("complete")).select(
        "request_id", F.lit("customer_viber_id, customer_id and message_text are required").alias("error"))
    result = tagged.select("request_id", F.col("complete").alias("sent"),
                           F.when(F.col("complete"), F.col("customer_viber_id")).alias("receiver"),
                           F.when(F.col("complete"), F.col("message_text")).alias("text"),
                           F.when(~F.col("complete"), F.lit("customer_viber_id, customer_id and message_text are "
                                                            "required")).alias("error"))
    return {"outbox": outbox, "messages": rows, "feed": feed, "errors": errors, "result": result}


def render_notices(customers: DataFrame) -> DataFrame:
    """Welcome, help and prescription-received notices per customer in their language."""
    kinds = F.explode(F.array(*[F.lit(k) for k in ("welcome", "help", "prescription_received")]))
    c = customers.select(F.col("id").alias("customer_id"), language_of(F.col("preferred_language")).alias("language"),
                         kinds.alias("kind"))
    return c.select("customer_id", "kind", "language", template_text("notice", F.col("kind"), F.col("language"))
                    .alias("text"))


def render_prescription_status(prescriptions: DataFrame, customers: DataFrame) -> DataFrame:
    """Status notice text of every prescription; statuses without a template use the reviewed text."""
    from pillbox.functions.templates import prescription_notice_case
    lang = customers.select(F.col("id").alias("customer_id"), F.col("preferred_language").alias("pl"))
    p = prescriptions.join(lang, "customer_id", "left")
    case = prescription_notice_case(F.col("status"))
    language = language_of(F.col("pl"))
    return p.select(F.col("id").alias("prescription_id"), case.alias("template_status"), language.alias("language"),
                    template_text("prescription_status", case, language).alias("text"))


def build_outbox(sources: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Chat-platform send payloads from queued contents, with rejects.

    Each source frame has ``source_seq``, ``receiver``, ``content`` (plain text)
    or ``content_type``/``content_text``, and an optional ``keyboard`` (JSON text).
    A plain text becomes a 'text' message; an object needs both a type and a text;
    anything else is rejected as 'bad_content'.
    """
    frames = []
    for name, df in sources.items():
        cols = df.columns
        ctype = F.col("content_type") if "content_type" in cols else F.lit(None).cast("string")
        ctext = F.col("content_text") if "content_text" in cols else F.lit(None).cast("string")
        plain = F.col("content") if "content" in cols else F.lit(None).cast("string")
        keyboard = F.col("keyboard") if "keyboard" in cols else F.lit(None).cast("string")
        frames.append(df.select(F.lit(name).alias("source"), "source_seq", "receiver", plain.alias("plain"),
                                ctype.alias("ctype"), ctext.alias("ctext"), keyboard.alias("keyboard")))
    allq = frames[0]
    for f in frames[1:]:
        allq = allq.unionByName(f)
    mtype = F.when(F.col("plain").isNotNull(), F.lit("text")).otherwise(F.col("ctype"))
    text = F.coalesce(F.col("plain"), F.col("ctext"))
    good = F.col("plain").isNotNull() | (F.col("ctype").isNotNull() & F.col("ctext").isNotNull())
    # A null keyboard is left out of the payload; a present one stays JSON, not quoted text.
    payload = F.to_json(F.struct(F.col("receiver"), mtype.alias("type"), text.alias("text"),
                                 F.try_parse_json(F.col("keyboard")).alias("keyboard")))
    tagged = allq.withColumn("good", good)
    out = tagged.where("good").select("source", "source_seq", "receiver", mtype.alias("type"), payload.alias("payload"))
    rejects = tagged.where(~F.col("good")).select("source", "source_seq", F.lit("bad_content").alias("reason"))
    return {"outbox": out, "rejects": rejects}
