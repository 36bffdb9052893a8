"""Chat messages posted through the REST route."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pillbox.operators.common import stable_id
from pillbox.operators.scan import Scan, keyed_scan
from pillbox.sources.requests import field, nonempty, routed

SENDER_TYPES = ["customer", "admin", "system", "bot"]


def append_messages(requests: DataFrame, customers: DataFrame) -> DataFrame:
    """Messages posted to the REST route, checked for fields, sender type and customer."""
    r = routed(requests, "messages.create")
    known = customers.select(F.col("id").alias("customer_id"), F.lit(True).alias("known")).distinct()
    r = r.select("seq", "received_at", "malformed", field("customer_id").alias("customer_id"),
                 field("sender_type").alias("sender_type"), field("message_text").alias("message_text")
                 ).join(known, "customer_id", "left")
    checks = F.array_compact(F.array(
        F.when(~(nonempty(F.col("customer_id")) & nonempty(F.col("sender_type")) & nonempty(F.col("message_text"))),
               F.lit("fields_required")),
        F.when(~F.coalesce(F.col("sender_type").isin(*SENDER_TYPES), F.lit(False)), F.lit("invalid_sender_type")),
        F.when(F.col("known").isNull(), F.lit("unknown_customer"))))
    errors = F.when(F.col("malformed"), F.array(F.lit("malformed_body"))).otherwise(checks)
    r = r.withColumn("errors", errors).withColumn("accepted", F.size("errors") == 0)
    acc = F.col("accepted")
    return r.select("seq", "accepted", "errors", "customer_id", "sender_type", "message_text",
                    F.when(acc, F.col("received_at")).alias("created_at"),
                    F.when(acc, stable_id("message", F.lit("rest"), F.col("seq"))).alias("message_id"))


APPEND_MESSAGES_COLUMNS = ["seq", "accepted", "errors", "customer_id", "sender_type", "message_text", "created_at"]


def appended_message_rows(appended: DataFrame) -> DataFrame:
    """Accepted REST messages as chat-message rows (snapshot layout)."""
    return appended.where("accepted").select(
        F.col("message_id").alias("id"), "customer_id", F.lit(None).cast("string").alias("order_id"),
        F.lit(None).cast("string").alias("conversation_id"), "sender_type", F.lit("text").alias("message_type"),
        "message_text", F.lit(None).cast("string").alias("media_url"),
        F.lit(None).cast("string").alias("viber_message_id"), F.lit(None).cast("string").alias("reply_to_message_id"),
        F.lit(False).alias("is_read"), F.lit(None).cast("timestamp").alias("read_at"),
        F.lit(None).cast("string").alias("metadata"), "created_at")


#: Messages of one customer are scanned in slices of this many seconds.
SLICE_SECONDS = 30 * 86_400


def chat_response_times(messages: DataFrame) -> DataFrame:
    """One row per wait of a customer for staff: from their first unanswered message to the next admin message.

    All messages after the same admin message, up to and including the next one, belong together,
    so each wait is one group, however long the customer's history is.
    """
    is_customer, moment = F.col("sender_type") == "customer", F.struct("created_at", "id")
    taken = messages.where(F.col("customer_id").isNotNull() & F.col("created_at").isNotNull()
                           & F.col("sender_type").isin("customer", "admin"))
    taken = keyed_scan(taken.select("id", "customer_id", "created_at", "sender_type"), "customer_id", "created_at",
                       [Scan("last_answer", F.when(~is_customer, moment), "last", inclusive=False)],
                       order=["created_at", "id"], bucket=F.floor(F.unix_seconds("created_at") / SLICE_SECONDS))
    waits = taken.groupBy("customer_id", "last_answer").agg(
        F.min(F.when(is_customer, moment)).alias("first"), F.count_if(is_customer).alias("message_count"),
        F.min(F.when(~is_customer, F.col("created_at"))).alias("answered_at")).where("message_count > 0")
    seconds = F.floor((F.unix_micros("answered_at") - F.unix_micros("first.created_at")) / 1_000_000)
    return waits.select(F.col("first.id").alias("first_message_id"), "customer_id",
                        F.col("first.created_at").alias("waiting_since"), "message_count", "answered_at",
                        seconds.cast("bigint").alias("wait_seconds"))


CHAT_RESPONSE_TIMES_SQL = """
WITH m AS (SELECT DISTINCT id, customer_id, created_at, sender_type FROM chat_messages
           WHERE customer_id IS NOT NULL AND created_at IS NOT NULL AND sender_type IN ('customer', 'admin')),
n AS (SELECT *, COUNT(*) FILTER (sender_type = 'admin') OVER (
        PARTITION BY customer_id ORDER BY created_at, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS answers FROM m),
w AS (SELECT customer_id, ARG_MIN(id, (created_at, id)) FILTER (sender_type = 'customer') AS first_message_id,
             MIN(created_at) FILTER (sender_type = 'customer') AS waiting_since,
             COUNT(*) FILTER (sender_type = 'customer') AS message_count,
             MIN(created_at) FILTER (sender_type = 'admin') AS answered_at
      FROM n GROUP BY customer_id, answers)
SELECT first_message_id, customer_id, waiting_since, message_count, answered_at,
       CAST(FLOOR((EPOCH_US(answered_at) - EPOCH_US(waiting_since)) / 1000000) AS BIGINT) AS wait_seconds
FROM w WHERE message_count > 0
"""
