"""Customer order counters kept current from a stream of inserted orders.

Each micro-batch reduces its orders to the combinable counter state (order count,
spend sum, lowest spend prefix, last activity), folds that onto the state left by
earlier batches for the customers it touches, and writes only those customers
under ``batch=<id>``. Copies of an order are dropped whenever they arrive, for which the
stream keeps the id of every order. A late order counts like any other; the spend floor is
applied in the order of arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pillbox.operators import derived
from pillbox.sources import tables as T

STATE_SCHEMA = "customer_id string, n bigint, s decimal(20,2), low decimal(20,2), last_active timestamp, batch int"
NO_UPDATES = "accepted boolean, new_status string, order_customer_id string, received_at timestamp"


def _state_before(spark: SparkSession, folder: str, batch_id: int) -> DataFrame | None:
    from pyspark.errors import AnalysisException
    try:
        written = spark.read.schema(STATE_SCHEMA).parquet(folder).where(F.col("batch") < batch_id)
        written.schema
    except AnalysisException:
        return None
    return (written.groupBy("customer_id")
            .agg(F.max_by(F.struct("n", "s", "low", "last_active"), "batch").alias("r"))
            .select("customer_id", "r.*"))


def start_order_counters(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                         available_now: bool = True, max_files_per_trigger: int | None = None):
    reader = spark.readStream.schema(T.SCHEMAS["shop_orders"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Repeats are told by id with no time limit, so an order counts once however late it arrives.
    orders = reader.parquet(source_dir).dropDuplicates(["id"])

    def step(batch: DataFrame, batch_id: int) -> None:
        no_updates = spark.createDataFrame([], NO_UPDATES)
        fresh = derived.order_stats_state(batch, no_updates)
        before = _state_before(spark, f"{out_dir}/state", batch_id)
        if before is not None:
            touched = before.join(fresh.select("customer_id"), "customer_id", "left_semi")
            fresh = derived.combine_order_stats(touched, fresh)
        fresh.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{out_dir}/state/batch={batch_id}")

    writer = orders.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_counters(spark: SparkSession, out_dir: str) -> DataFrame:
    """Counters per customer from the latest written state."""
    state = (spark.read.schema(STATE_SCHEMA).parquet(f"{out_dir}/state").groupBy("customer_id")
             .agg(F.max_by(F.struct("n", "s", "low", "last_active"), "batch").alias("r"))
             .select("customer_id", "r.*"))
    return derived.order_stats_result(state)
