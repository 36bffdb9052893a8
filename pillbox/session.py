"""Session helpers shared by the command line, the jobs and the tests."""

from __future__ import annotations

import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"


def build_session(master: str | None = None, app_name: str = "pillbox",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect.

    On a cluster the master, executor sizes and ``spark.checkpoint.dir`` come from
    the submit command; here only the settings the jobs rely on are fixed.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", UTC)
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Day boundaries and text times in the jobs are UTC unless a job says otherwise."""
    spark.conf.set("spark.sql.session.timeZone", UTC)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    A folder already set on the context is kept; else ``spark.checkpoint.dir`` names
    it. Only a local run may go without: it gets a fresh local folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir():
        return context.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError("spark.checkpoint.dir must name a folder that the driver and all executors share")
        folder = tempfile.mkdtemp(prefix="pillbox-ckpt-")
    context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and continue from that copy.

    Used where several consumers read one expensive intermediate result: it is
    computed once, and a lost executor re-reads the checkpoint instead of
    replaying the whole lineage.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    Like ``materialize``, but columnar: later reads skip columns they do not need, and
    the last stage runs once instead of twice. Row order within a file is kept.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_all(frames: list[DataFrame]) -> list[DataFrame]:
    """``stored`` for several frames that do not need each other, run side by side."""
    checkpoint_dir(frames[0].sparkSession)
    with ThreadPoolExecutor(len(frames)) as pool:
        return list(pool.map(stored, frames))
