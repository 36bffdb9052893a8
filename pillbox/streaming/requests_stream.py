"""The REST change-request log applied as a stream to the stored tables.

New requests arrive as Parquet files, later requests in later files. Each micro-batch is applied in order to the
tables as the batches before it left them. What changed since the start is kept under ``<table>/batch=<id>`` of
the state folder: one row per table row that requests created, wrote or removed. A batch reads only the state of the one
before and writes its own, so a batch that is repeated after a failure gives the same files, and a restarted stream goes on
from the last finished one. The stored tables themselves are never changed; ``current_tables`` shows them with all changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pillbox.operators.common import union_all
from pillbox.plans.apply_requests import APPLIED_TABLES, apply_in_order, next_snapshot, read_applied
from pillbox.session import stored_all
from pillbox.sources import tables as T

STATE_SCHEMAS = {name: f"{T.SCHEMAS[name]}, row_key string, removed boolean".replace("total_spent decimal(10,2)", "total_spent decimal(20,2)")
                 for name in APPLIED_TABLES}
REJECTED_SCHEMA = "seq long, route string, error string"
#: Columns of ``applied_rows``, and where each table keeps the amount.
REPORTED = {"customer_id": "string", "viber_id": "string", "name": "string", "status": "string", "notes": "string",
            "amount": "decimal(20,2)", "total_orders": "int", "last_active": "timestamp"}
AMOUNT = {"shop_orders": "total_amount", "products": "price"}


def _state(spark: SparkSession, state_dir: str, name: str, batch_id: int) -> DataFrame:
    """Rows of table ``name`` changed up to the batch; none before the first one."""
    if batch_id < 0:
        return spark.createDataFrame([], STATE_SCHEMAS[name])
    return spark.read.schema(STATE_SCHEMAS[name]).parquet(f"{state_dir}/{name}/batch={batch_id}")


def start_request_stream(spark: SparkSession, log_dir: str, base_dir: str, state_dir: str, checkpoint: str,
                         available_now: bool = True, max_files_per_trigger: int | None = None):
    """Apply requests arriving in ``log_dir`` to the tables of ``base_dir``; returns the running query."""
    reader = spark.readStream.schema(T.SCHEMAS["api_requests"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def step(batch: DataFrame, batch_id: int) -> None:
        before = {name: _state(spark, state_dir, name, batch_id - 1) for name in APPLIED_TABLES}
        current = stored_all([next_snapshot(read_applied(spark, base_dir, name), before[name]) for name in APPLIED_TABLES])
        done = apply_in_order(dict(zip(APPLIED_TABLES, current)), batch)
        for name, changed in done["changed"].items():
            keys = before[name].select("id", F.col("row_key").alias("known_key"))
            rows = changed.join(keys, "id", "left").withColumn("row_key", F.coalesce("known_key", "created_by", "id"))
            kept = before[name].join(changed.select("id"), "id", "left_anti")
            (kept.unionByName(rows.select(*kept.columns)).write.mode("overwrite").parquet(f"{state_dir}/{name}/batch={batch_id}"))
        rejected = done["decisions"].where("NOT accepted").select("seq", "route", "error")
        rejected.write.mode("overwrite").parquet(f"{state_dir}/rejected/batch={batch_id}")
        # Written last: readers take the state of the last batch named here.
        spark.range(1).write.mode("overwrite").parquet(f"{state_dir}/finished/batch={batch_id}")

    writer = reader.parquet(log_dir).writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def rejected_requests(spark: SparkSession, state_dir: str) -> DataFrame:
    """``seq, route, error, batch`` of every request that was refused."""
    return spark.read.schema(f"{REJECTED_SCHEMA}, batch int").parquet(f"{state_dir}/rejected")


def _last_batch(spark: SparkSession, state_dir: str) -> int:
    return spark.read.parquet(f"{state_dir}/finished").agg(F.max("batch")).first()[0]


def current_tables(spark: SparkSession, base_dir: str, state_dir: str) -> dict[str, DataFrame]:
    """All five tables with every change up to the last finished batch."""
    last = _last_batch(spark, state_dir)
    return {name: next_snapshot(read_applied(spark, base_dir, name), _state(spark, state_dir, name, last)) for name in APPLIED_TABLES}


def applied_rows(spark: SparkSession, state_dir: str) -> DataFrame:
    """One row per table row that requests created, wrote or removed, with its final values.

    ``row_key`` is the stored id, or the creating request's ``seq`` for new rows. Removed rows hold nothing else.
    """
    last = _last_batch(spark, state_dir)

    def report(name: str) -> DataFrame:
        rows = _state(spark, state_dir, name, last)
        source = {c: AMOUNT.get(name) if c == "amount" else c for c in REPORTED}
        return rows.select(F.lit(name).alias("table_name"), "row_key", "removed", *[
            (F.col(source[c]) if source[c] in rows.columns else F.lit(None)).cast(kind).alias(c) for c, kind in REPORTED.items()])

    return union_all([report(name) for name in APPLIED_TABLES])
