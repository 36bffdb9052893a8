"""When each customer is deleted, if requests are taken one after another.

Deleting a customer removes their messages, which is refused while another customer's message replies to one
of them. So a customer can go only after everyone who replied to them has gone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pillbox.session import stored


def deletion_times(deletes: DataFrame, customers: DataFrame, messages: DataFrame) -> DataFrame:
    """``id, gone_at``: the request of ``deletes`` (seq, id) that removes a customer; others are refused or too late.

    Each round settles the customers whose repliers are settled, so there are as many rounds as such
    customers replied to each other in a row.
    """
    wanted = stored(deletes.join(customers.select("id").distinct(), "id", "left_semi"))
    removable = messages.join(wanted.select(F.col("id").alias("customer_id")), "customer_id", "left_semi").select(
        F.col("id").alias("reply_to_message_id"), F.col("customer_id").alias("id"))
    replies = messages.where("reply_to_message_id IS NOT NULL").select("reply_to_message_id", F.col("customer_id").alias("replier")).distinct()
    # Nobody can delete the message of an unknown sender.
    waits = stored(removable.join(replies, "reply_to_message_id").where(~F.col("id").eqNullSafe(F.col("replier")))
                   .select("id", F.coalesce("replier", F.lit("")).alias("replier")).distinct())
    gone, settled = wanted.limit(0).select("id", F.col("seq").alias("gone_at")), -1
    while True:
        free_from = waits.join(gone.withColumnRenamed("id", "replier"), "replier", "left").groupBy("id").agg(
            F.when(F.count_if(F.col("gone_at").isNull()) == 0, F.max("gone_at")).alias("free_from"), F.lit(True).alias("waits"))
        gone = stored(wanted.join(free_from, "id", "left").where("waits IS NULL OR seq > free_from")
                      .groupBy("id").agg(F.min("seq").alias("gone_at")))
        now = gone.count()
        if now == settled:
            return gone
        settled = now
