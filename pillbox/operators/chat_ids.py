"""Who holds a chat id when, over a log of requests that set, claim and release chat ids.

A request may give a customer another chat id only while nobody else holds it, and a request that
names a chat id reaches everyone who holds it at that moment, or creates a customer if nobody does. Both
questions are answered by one sweep per chat id: the holders at any request are the claims before it less the
releases before it. The sweep is a running sum over slices of the log, so a chat id may be named by
any share of all requests.

Whether a claim succeeds depends on earlier claims. All are first taken to succeed, and the sweep is repeated with what it
found until nothing changes. A decision is final once all earlier ones are, so the result is that of a
one-by-one run; it takes as many rounds as claims depend on each other in a row.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pillbox.operators.common import new_customer_id
from pillbox.operators.scan import Scan, keyed_scan
from pillbox.session import stored

NEVER = 1 << 62


class ChatIds(NamedTuple):
    """``claims`` (seq, accepted), ``created`` (chat_id, seq) and ``held`` (id, chat_id, since, until)."""
    claims: DataFrame
    created: DataFrame
    held: DataFrame


def _held(customers: DataFrame, claims: DataFrame, gone: DataFrame) -> DataFrame:
    """Every stretch of the log for which a customer holds a chat id."""
    starts = (customers.select("id", "chat_id", F.lit(-1).cast("long").alias("since"))
              .unionByName(claims.where("accepted").select("id", "chat_id", F.col("seq").alias("since")))
              .withColumn("back", -F.col("since")))
    ended = keyed_scan(starts, "id", "back", [Scan("next", "since", "last", inclusive=False)])
    return (ended.where("chat_id IS NOT NULL").join(gone, "id", "left")
            .select("id", "chat_id", "since", F.least(F.coalesce("next", F.lit(NEVER)), F.coalesce("gone_at", F.lit(NEVER))).alias("until")))


def hold_chat_ids(customers: DataFrame, claims: DataFrame, posts: DataFrame, gone: DataFrame) -> ChatIds:
    """Decide all ``claims`` (seq, id, chat_id) of customers and find who holds every chat id when.

    ``customers`` (id, chat_id) are the stored ones, ``posts`` (seq, chat_id) the requests that name a chat id, and
    ``gone`` (id, gone_at) says which request deleted a customer. Claims must come from customers that exist at that moment.
    """
    named = claims.select("chat_id").unionByName(posts.select("chat_id")).distinct()
    customers = stored(customers.join(named, "chat_id", "left_semi")
                       .unionByName(customers.join(claims, "id", "left_semi"), allowMissingColumns=True).distinct())
    own = customers.select("id", F.col("chat_id").alias("stored_chat_id"))
    claims = stored(claims.join(own, "id", "left").withColumn("accepted", F.lit(True)))
    before = None
    while True:
        held = _held(customers, claims, gone)
        changes = (held.select("chat_id", F.col("since").alias("seq"), F.lit(1).alias("change"))
                   .unionByName(held.where(F.col("until") < NEVER).select("chat_id", F.col("until").alias("seq"), F.lit(-1).alias("change"))))
        asked = (claims.select("chat_id", "seq", F.lit("claim").alias("kind"))
                 .unionByName(posts.select("chat_id", "seq", F.lit("post").alias("kind"))).withColumn("change", F.lit(0)))
        # A request sees the holders that earlier requests left, so it comes before its own change.
        counted = keyed_scan(asked.unionByName(changes, allowMissingColumns=True).withColumn("is_change", F.col("kind").isNull()),
                             "chat_id", "seq", [Scan("holders", "change", "sum")], order=["seq", "is_change"])
        counted = stored(counted.where("kind IS NOT NULL").select("chat_id", "seq", "kind", "holders"))
        created = counted.where("kind = 'post' AND holders = 0").groupBy("chat_id").agg(F.min("seq").alias("created_at"))
        prior = keyed_scan(claims, "id", "seq", [Scan("prior", F.when(F.col("accepted"), F.col("chat_id")), "last", inclusive=False)])
        others = (F.col("holders") + F.coalesce(F.col("created_at") < F.col("seq"), F.lit(False)).cast("int")
                  - F.coalesce(F.coalesce("prior", "stored_chat_id") == F.col("chat_id"), F.lit(False)).cast("int"))
        claims = stored(prior.join(counted.where("kind = 'claim'").select("seq", "holders"), "seq").join(created, "chat_id", "left")
                        .withColumn("accepted", others <= 0).select(*claims.columns))
        now = claims.agg(F.count("*"), F.bit_xor(F.when(F.col("accepted"), F.xxhash64("seq")))).first()
        if now == before:
            break
        before = now
    fresh = created.select(new_customer_id(F.col("chat_id")).alias("id"), "chat_id", (F.col("created_at") - 1).alias("since"),
                           F.lit(NEVER).alias("until"))
    return ChatIds(claims.select("seq", "accepted"), stored(created.withColumnRenamed("created_at", "seq")),
                   stored(_held(customers, claims, gone).unionByName(fresh)))


def last_posted(held: DataFrame, posts: DataFrame, values: dict[str, F.Column]) -> DataFrame:
    """Per customer ``id`` what the requests naming its chat id set last: one struct ``(seq, v)`` for each of ``values``.

    A value is a struct ``(seq, v)``, or null where a request does not set it. Each stretch of holding looks up the last one before its end,
    instead of being paired with all requests in it.
    """
    rows = posts.select("chat_id", "seq", *[v.alias(f"posted_{name}") for name, v in values.items()])
    ends = held.join(posts.select("chat_id"), "chat_id", "left_semi").select("chat_id", F.col("until").alias("seq"), "id", "since")
    found = keyed_scan(rows.unionByName(ends, allowMissingColumns=True), "chat_id", "seq",
                       [Scan(name, f"posted_{name}", "last") for name in values]).where("id IS NOT NULL")
    return found.groupBy("id").agg(*[F.max(F.when(F.col(name)["seq"] > F.col("since"), F.col(name))).alias(name) for name in values])
