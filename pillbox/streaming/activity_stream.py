"""Customer last activity kept current from a stream of chat messages.

Each customer's latest customer-sent message (by time, then id) is a streaming
aggregate in update mode; every micro-batch writes the customers whose value
moved under ``batch=<id>``, so the current value of a customer is the one from
its latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pillbox.operators.common import latest
from pillbox.sources import tables as T


def start_customer_activity(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                            available_now: bool = True, max_files_per_trigger: int | None = None):
    reader = spark.readStream.schema(T.SCHEMAS["chat_messages"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    messages = reader.parquet(source_dir)
    latest_per_customer = (messages.where((F.col("sender_type") == "customer") & F.col("customer_id").isNotNull())
                           .groupBy("customer_id")
                           .agg(latest(F.col("created_at"), "created_at", "id").alias("last_active")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    writer = latest_per_customer.writeStream.outputMode("update").foreachBatch(publish).option(
        "checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_activity(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest published value per customer."""
    updates = spark.read.parquet(out_dir)
    return (updates.groupBy("customer_id")
            .agg(F.max_by("last_active", "batch").alias("last_active")))
