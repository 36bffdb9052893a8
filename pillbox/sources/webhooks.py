"""The raw chat webhook log as typed events.

Bodies are parsed by a declared schema. A body that is not a JSON object (cut
off, an array, a bare value) goes to a quarantine with its ``seq`` and a reason
instead of the event output. The same transform serves batch reads and
streaming reads of the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Declared shape of a webhook body: top-level fields as raw JSON text, nested
# objects parsed by their own schemas below.
BODY_SCHEMA = "map<string,string>"
ACTOR_SCHEMA = "struct<id:string,name:string,avatar:string,language:string,country:string,api_version:string>"
MESSAGE_SCHEMA = "struct<type:string,text:string,media:string>"

EVENT_COLUMNS = ["seq", "received_at", "event", "event_time", "message_token", "sender_id", "sender_name",
                 "user_id", "user_name", "message_type", "message_text"]


def _millis(text: Column) -> Column:
    n = F.trim(text).try_cast("decimal(38,6)").try_cast("bigint")
    return F.timestamp_millis(n)


def _nonempty(c: Column) -> Column:
    return F.when(c != "", c)


def parse_body(events: DataFrame) -> DataFrame:
    """Add the parsed body ``m`` (null when the body is not a JSON object)."""
    return events.withColumn("m", F.from_json("body", BODY_SCHEMA))


def typed_events(parsed: DataFrame) -> DataFrame:
    """Event columns from parsed bodies, plus the rate-limiter key ``limit_key``.

    The limiter key is the sender id, else the id of the ``user`` object, else
    'unknown'; the top-level ``user_id`` of receipts does not count.
    """
    m = F.col("m")
    sender = F.from_json(m["sender"], ACTOR_SCHEMA)
    user = F.from_json(m["user"], ACTOR_SCHEMA)
    message = F.from_json(m["message"], MESSAGE_SCHEMA)
    out = parsed.where(m.isNotNull()).select(
        "seq", "received_at", m["event"].alias("event"), _millis(m["timestamp"]).alias("event_time"),
        F.trim(m["message_token"]).try_cast("bigint").alias("message_token"),
        sender["id"].alias("sender_id"), sender["name"].alias("sender_name"),
        F.coalesce(user["id"], m["user_id"]).alias("user_id"), user["name"].alias("user_name"),
        message["type"].alias("message_type"), message["text"].alias("message_text"),
        user["id"].alias("user_object_id"))
    key = F.coalesce(_nonempty(F.col("sender_id")), _nonempty(F.col("user_object_id")), F.lit("unknown"))
    return out.withColumn("limit_key", key)


def quarantine(parsed: DataFrame) -> DataFrame:
    """Bodies that are not JSON objects, with the reason."""
    reason = F.when(F.col("body").isNull() | (F.trim("body") == ""), F.lit("empty_body")).otherwise(
        F.lit("not_a_json_object"))
    return parsed.where(F.col("m").isNull()).select("seq", "received_at", reason.alias("reason"), "body")


def parse_webhook_events(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed events, quarantine) of a de-duplicated webhook log."""
    parsed = parse_body(events)
    return typed_events(parsed), quarantine(parsed)
