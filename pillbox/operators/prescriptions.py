"""Prescription uploads, creation, status changes and deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pillbox.operators.common import stable_id
from pillbox.operators.scan import Scan, keyed_scan
from pillbox.sources.requests import field, has, routed

ROUTE_STATUSES = ["pending", "reviewed", "rejected", "fulfilled"]
# The route still accepts the retired 'reviewed'; the table stores it as 'approved'.
STORED_AS = {"reviewed": "approved"}
IMAGE_TYPES = ["image/jpeg", "image/png", "image/jpg"]
MAX_UPLOAD_BYTES = 5 * 1024 * 1024


def ingest_prescription_uploads(uploads: DataFrame, allowed_types=IMAGE_TYPES,
                                max_bytes: int = MAX_UPLOAD_BYTES) -> DataFrame:
    """Admit uploads by declared type and size; admitted files get a stored name and public path.

    The stored name is a hash of the upload id plus the original extension, so it
    is unique per upload and the same on every run.
    """
    type_ok = F.coalesce(F.col("mimetype").isin(*allowed_types), F.lit(False))
    size_ok = F.col("size_bytes") <= max_bytes
    admitted = type_ok & F.coalesce(size_ok, F.lit(False))
    reason = F.when(~type_ok, F.lit("bad_type")).when(~admitted, F.lit("too_large"))
    ext = F.regexp_extract("original_name", r"(\.[^./\\]+)$", 1)
    name = F.concat(F.substring(F.sha2(F.col("upload_id"), 256), 1, 32), ext)
    return uploads.select("upload_id", admitted.alias("admitted"), reason.alias("reason"),
                          F.when(admitted, F.concat(F.lit("/uploads/"), name)).alias("image_url"),
                          "path", "customer_id", "notes", "uploaded_at", "size_bytes", "mimetype")


INGEST_COLUMNS = ["upload_id", "admitted", "reason", "image_url"]


def create_prescriptions(admitted: DataFrame, customers: DataFrame) -> DataFrame:
    """A pending prescription for every admitted upload whose customer exists."""
    known = customers.select(F.col("id").alias("customer_id"), F.lit(True).alias("known")).distinct()
    a = admitted.where("admitted").join(known, "customer_id", "left")
    ok = F.col("known").isNotNull()
    return a.select("upload_id", ok.alias("accepted"),
                    F.when(~ok, F.lit("unknown_customer")).alias("error"), "customer_id",
                    F.when(ok, F.lit("pending")).alias("status"), "notes",
                    F.when(ok, F.col("uploaded_at")).alias("created_at"), "image_url",
                    F.when(ok, stable_id("prescription", F.col("upload_id"))).alias("prescription_id"))


CREATE_PRESCRIPTIONS_COLUMNS = ["upload_id", "accepted", "error", "customer_id", "status", "notes", "created_at"]


def update_prescription_status(requests: DataFrame, prescriptions: DataFrame) -> DataFrame:
    """Status changes in request order; 'reviewed' is stored as 'approved'; notes patched when sent."""
    state = prescriptions.select(F.col("id").alias("target_id"), F.lit(True).alias("found"),
                                 F.col("status").alias("stored_status"), F.col("notes").alias("stored_notes"),
                                 "customer_id")
    r = routed(requests, "prescriptions.status").join(state, "target_id", "left")
    status = field("status")
    error = (F.when(F.col("malformed"), F.lit("malformed_body"))
             .when(~F.coalesce(status.isin(*ROUTE_STATUSES), F.lit(False)), F.lit("invalid_status"))
             .when(F.col("found").isNull(), F.lit("not_found")))
    stored_as = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for kv in STORED_AS.items() for x in kv]), status),
                           status)
    r = r.select("seq", "received_at", F.col("target_id").alias("prescription_id"), error.alias("error"),
                 status.alias("asked_status"), stored_as.alias("new_status"), has("notes").alias("sets_notes"),
                 field("notes").alias("req_notes"), "stored_status", "stored_notes", "customer_id")
    r = r.withColumn("accepted", F.col("error").isNull())
    acc = F.col("accepted")
    r = keyed_scan(r, "prescription_id", "seq", [
        Scan("_prev", F.when(acc, F.col("new_status")), "last", inclusive=False),
        Scan("_notes", F.when(acc & F.col("sets_notes"), F.struct(F.col("req_notes").alias("v"))), "last")])
    prev = F.coalesce(F.col("_prev"), F.col("stored_status"))
    last_notes = F.col("_notes")
    return r.select("seq", "prescription_id", "accepted", "error", F.when(acc, prev).alias("previous_status"),
                    F.when(acc, F.col("new_status")).alias("stored_status"),
                    F.when(acc, F.when(last_notes.isNull(), F.col("stored_notes")).otherwise(last_notes["v"]))
                    .alias("notes"), "asked_status", "received_at", "customer_id")


UPDATE_PRESCRIPTION_STATUS_COLUMNS = ["seq", "prescription_id", "accepted", "error", "previous_status",
                                      "stored_status", "notes"]


def delete_prescriptions(requests: DataFrame, prescriptions: DataFrame) -> DataFrame:
    """Hard deletes in request order: the first request for an existing id deletes it."""
    state = prescriptions.select(F.col("id").alias("target_id"), F.lit(True).alias("found"), "image_url")
    r = routed(requests, "prescriptions.delete").join(state, "target_id", "left")
    firsts = r.groupBy("target_id").agg(F.min("seq").alias("_first"))
    r = r.join(firsts, "target_id")
    first = F.col("seq") == F.col("_first")
    deleted = F.col("found").isNotNull() & first
    return r.select("seq", F.col("target_id").alias("prescription_id"), deleted.alias("deleted"),
                    F.when(~deleted, F.lit("not_found")).alias("error"),
                    F.when(deleted, F.col("image_url")).alias("image_url"))
