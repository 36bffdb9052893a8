"""Service telemetry summary: webhook timings, sends, errors, memory and uptime."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pillbox.functions.text import readable_bytes, readable_duration


def metric_columns():
    kind = F.col("kind")
    return [
        F.count_if(kind == "webhook").alias("webhooks"),
        F.sum(F.when(kind == "webhook", F.col("duration_ms"))).alias("total_ms_raw"),
        F.count_if(kind == "message_sent").alias("messages_sent"),
        F.count_if(kind == "database_error").alias("database_errors"),
        F.count_if(kind == "chat_api_error").alias("chat_api_errors"),
        F.max("heap_bytes").alias("peak_heap_bytes"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
    ]


def finish_metrics(agg: DataFrame) -> DataFrame:
    total = F.coalesce(F.col("total_ms_raw"), F.lit(0)).cast("bigint")
    elapsed = (F.unix_millis(F.col("last_ts")) - F.unix_millis(F.col("first_ts"))).cast("bigint")
    return agg.select(
        F.col("webhooks").cast("bigint").alias("webhooks"), total.alias("total_ms"),
        F.when(F.col("webhooks") > 0, total / F.col("webhooks")).otherwise(F.lit(0.0)).cast("double").alias("mean_ms"),
        F.col("messages_sent").cast("bigint").alias("messages_sent"),
        F.col("database_errors").cast("bigint").alias("database_errors"),
        F.col("chat_api_errors").cast("bigint").alias("chat_api_errors"),
        F.col("peak_heap_bytes").cast("bigint").alias("peak_heap_bytes"),
        readable_bytes(F.col("peak_heap_bytes")).alias("peak_heap_text"),
        F.coalesce(elapsed, F.lit(0)).alias("elapsed_ms"),
        readable_duration(F.coalesce(elapsed, F.lit(0))).alias("elapsed_text"))


def service_metrics(telemetry: DataFrame) -> DataFrame:
    """One summary row over the whole telemetry log (also usable on a stream in complete mode)."""
    return finish_metrics(telemetry.agg(*metric_columns()))


SERVICE_METRICS_SQL = """
SELECT COUNT(*) FILTER (WHERE kind = 'webhook') AS webhooks,
       CAST(COALESCE(SUM(duration_ms) FILTER (WHERE kind = 'webhook'), 0) AS BIGINT) AS total_ms,
       CASE WHEN COUNT(*) FILTER (WHERE kind = 'webhook') = 0 THEN 0.0
            ELSE COALESCE(SUM(duration_ms) FILTER (WHERE kind = 'webhook'), 0) * 1.0
                 / COUNT(*) FILTER (WHERE kind = 'webhook') END AS mean_ms,
       COUNT(*) FILTER (WHERE kind = 'message_sent') AS messages_sent,
       COUNT(*) FILTER (WHERE kind = 'database_error') AS database_errors,
       COUNT(*) FILTER (WHERE kind = 'chat_api_error') AS chat_api_errors,
       MAX(heap_bytes) AS peak_heap_bytes,
       CAST(epoch_ms(MAX(ts)) - epoch_ms(MIN(ts)) AS BIGINT) AS elapsed_ms
FROM service_telemetry
"""


SERVICE_METRICS_SQL_WITH_TEXT = """
WITH m AS (""" + SERVICE_METRICS_SQL + """)
SELECT webhooks, total_ms, mean_ms, messages_sent, database_errors, chat_api_errors, peak_heap_bytes,
  CASE WHEN peak_heap_bytes IS NULL THEN NULL WHEN peak_heap_bytes <= 0 THEN '0 Bytes'
       ELSE CAST(ROUND(peak_heap_bytes / pow(1024, LEAST(FLOOR(LOG(peak_heap_bytes) / LOG(1024)), 3)), 2) AS DOUBLE)::VARCHAR
            || ' ' || ['Bytes', 'KB', 'MB', 'GB'][CAST(LEAST(FLOOR(LOG(peak_heap_bytes) / LOG(1024)), 3) AS INT) + 1]
  END AS peak_heap_text,
  elapsed_ms,
  CASE WHEN elapsed_ms // 86400000 > 0 THEN (elapsed_ms // 86400000)::VARCHAR || 'd ' || (elapsed_ms // 3600000 % 24)::VARCHAR
            || 'h ' || (elapsed_ms // 60000 % 60)::VARCHAR || 'm'
       WHEN elapsed_ms // 3600000 > 0 THEN (elapsed_ms // 3600000)::VARCHAR || 'h ' || (elapsed_ms // 60000 % 60)::VARCHAR || 'm'
       ELSE (elapsed_ms // 60000)::VARCHAR || 'm ' || (elapsed_ms // 1000 % 60)::VARCHAR || 's' END AS elapsed_text
FROM m
"""
