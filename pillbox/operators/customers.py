"""Customer changes: upserts by chat id, patches by id, and hard deletes with
their foreign-key actions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pillbox.operators.chat_ids import hold_chat_ids
from pillbox.operators.scan import Scan, keyed_scan
from pillbox.sources.requests import field, has, nonempty, routed

CUSTOMER_FIELDS = ["name", "phone", "address"]


def upsert_customers(requests: DataFrame, customers: DataFrame) -> DataFrame:
    """Create or update customers by chat id; the last request setting a field wins.

    Existing customers keep their first-seen time; every accepted request stamps
    ``last_active``. Requests and stored rows are each folded per chat id with
    aggregates, then matched with one join.
    """
    r = routed(requests, "customers.create")
    vid = field("viber_id")
    acc = r.where(~F.col("malformed") & nonempty(vid))
    aggs = [F.max_by(F.when(has(f), F.struct(field(f).alias("v"))), F.when(has(f), F.col("seq"))).alias(f"set_{f}")
            for f in CUSTOMER_FIELDS]
    folded = acc.groupBy(vid.alias("viber_id")).agg(
        *aggs, F.min_by("received_at", "seq").alias("first_request"),
        F.max_by("received_at", "seq").alias("last_active"))
    stored = (customers.where(F.col("viber_id").isNotNull()).groupBy("viber_id")
              .agg(F.min_by(F.struct(*CUSTOMER_FIELDS), F.col("id")).alias("s"),
                   F.min("first_seen").alias("stored_first_seen"), F.lit(True).alias("exists")))
    out = folded.join(stored, "viber_id", "left")
    is_new = F.col("exists").isNull()
    return out.select("viber_id",
                      *[F.when(F.col(f"set_{f}").isNull(), F.col(f"s.{f}")).otherwise(F.col(f"set_{f}.v")).alias(f)
                        for f in CUSTOMER_FIELDS],
                      F.when(is_new, F.col("first_request")).otherwise(F.col("stored_first_seen")).alias("first_seen"),
                      "last_active", is_new.alias("is_new"))


def upsert_rejects(requests: DataFrame) -> DataFrame:
    r = routed(requests, "customers.create")
    error = (F.when(F.col("malformed"), F.lit("malformed_body"))
             .when(~nonempty(field("viber_id")), F.lit("viber_id_required")))
    return r.select("seq", error.alias("error")).where(F.col("error").isNotNull())


def update_customers(requests: DataFrame, customers: DataFrame) -> DataFrame:
    """Patch customers by id in request order; a chat id held by another customer is refused.

    Whether a chat-id change is accepted depends on earlier accepted changes of any customer (``chat_ids``).
    """
    state = customers.select(F.col("id").alias("target_id"), F.lit(True).alias("found"))
    r = routed(requests, "customers.update").join(state, "target_id", "left")
    pre = (F.when(F.col("malformed"), F.lit("malformed_body"))
           .when(F.col("found").isNull(), F.lit("not_found"))
           .when(has("viber_id") & field("viber_id").isNull(), F.lit("viber_id_required")))
    r = r.withColumn("pre_error", pre)
    cands = r.where(F.col("pre_error").isNull() & has("viber_id")).select(
        "seq", F.col("target_id").alias("id"), field("viber_id").alias("chat_id"))
    held = hold_chat_ids(customers.select("id", F.col("viber_id").alias("chat_id")), cands, cands.limit(0),
                         cands.select("id", F.col("seq").alias("gone_at")).limit(0))
    r = r.join(held.claims.where("NOT accepted").select("seq", F.lit(True).alias("taken")), "seq", "left")
    error = F.coalesce(F.col("pre_error"), F.when(F.col("taken"), F.lit("viber_id_taken")))
    r = r.withColumn("error", error).withColumn("accepted", F.col("error").isNull())
    stored = customers.select(F.col("id").alias("target_id"), *[F.col(f).alias(f"stored_{f}") for f in
                                                                CUSTOMER_FIELDS + ["viber_id", "last_active"]])
    acc = F.col("accepted")
    scans = [Scan(f"_last_{f}", F.when(acc & has(f), F.struct(field(f).alias("v"))), "last")
             for f in CUSTOMER_FIELDS + ["viber_id"]]
    scans.append(Scan("_last_seen", F.when(acc, F.col("received_at")), "last"))
    r = keyed_scan(r, "target_id", "seq", scans)
    cols = []
    for f in CUSTOMER_FIELDS + ["viber_id"]:
        last = F.col(f"_last_{f}")
        cols.append(F.when(F.col("found").isNull(), F.lit(None).cast("string"))
                    .when(last.isNull(), F.col(f"stored_{f}")).otherwise(last["v"]).alias(f))
    cols.append(F.when(F.col("found").isNull(), F.lit(None).cast("timestamp"))
                .otherwise(F.coalesce(F.col("_last_seen"), F.col("stored_last_active"))).alias("last_active"))
    return (r.join(stored, "target_id", "left")
            .select("seq", F.col("target_id").alias("customer_id"), "accepted", "error", *cols))


def delete_customers(requests: DataFrame, customers: DataFrame, orders: DataFrame, prescriptions: DataFrame,
                     messages: DataFrame) -> dict[str, DataFrame]:
    """Hard deletes with the foreign-key actions; returns the new snapshots and a summary.

    Prescriptions and chat messages of a deleted customer go with it; their
    orders stay as guest orders. A removed message that a surviving message
    replies to refuses that customer's deletion (see ``cascade_delete``).
    """
    from pillbox.operators.cascade import cascade_delete
    r = routed(requests, "customers.delete")
    ids = customers.select(F.col("id").alias("target_id")).distinct()
    wanted = r.join(ids, "target_id", "left_semi").select(F.col("target_id").alias("id"),
                                                          F.col("target_id").alias("root"))
    tables = {"shop_customers": customers, "shop_orders": orders, "prescriptions": prescriptions,
              "chat_messages": messages}
    res = cascade_delete(tables, "shop_customers", wanted)
    doomed = res["doomed"]
    deleted = doomed["shop_customers"].select(F.col("id").alias("cid")).distinct()
    gone = deleted.select(F.col("cid").alias("customer_id"))
    rejected = r.join(deleted.select(F.col("cid").alias("target_id")), "target_id", "left_anti")

    def count(df, table, action):
        return df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
            F.lit(table).alias("target_table"), F.lit(action).alias("action"), "rows")

    def removed(name):
        return doomed[name].select("id").distinct() if name in doomed else customers.limit(0).select("id")

    summary = (count(removed("shop_customers"), "shop_customers", "deleted")
               .unionByName(count(removed("prescriptions"), "prescriptions", "deleted"))
               .unionByName(count(removed("chat_messages"), "chat_messages", "deleted"))
               .unionByName(count(orders.join(gone, "customer_id", "left_semi"), "shop_orders", "set_null"))
               .unionByName(count(rejected, "api_requests", "rejected")))
    new = res["tables"]
    return {"summary": summary, "shop_customers": new["shop_customers"], "prescriptions": new["prescriptions"],
            "chat_messages": new["chat_messages"], "shop_orders": new["shop_orders"], "deleted": deleted,
            "rejected": rejected.select("seq", "target_id")}
