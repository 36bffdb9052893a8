"""Running service summary over a telemetry stream (complete mode, one row)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pillbox.operators.telemetry import finish_metrics, metric_columns
from pillbox.sources import tables as T


def start_service_metrics(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                          available_now: bool = True, max_files_per_trigger: int | None = None):
    """Keep the service summary current: every micro-batch rewrites the one-row result."""
    reader = spark.readStream.schema(T.SCHEMAS["service_telemetry"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    running = reader.parquet(source_dir).agg(*metric_columns())

    def publish(batch: DataFrame, batch_id: int) -> None:
        finish_metrics(batch).write.mode("overwrite").parquet(out_dir)

    writer = running.writeStream.outputMode("complete").foreachBatch(publish).option(
        "checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
