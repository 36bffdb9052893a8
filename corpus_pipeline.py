"""Corpus pipeline: from raw documents to packed training sequences.

Every stage takes all documents that the one before it kept and is written as Parquet before the
next one reads it. The first four stages return the columns of ``documents``; the last returns the packed pieces.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pillbox.llm import jobs, mixing, packing, quality_ranking, simhash, toxicity
from pillbox.session import checkpoint_dir, stored


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``row_key``, a hash of all columns: ids may be null or shared, and only equal rows share a key."""
    return docs.withColumn("row_key", F.xxhash64(*docs.columns, *[F.isnull(c) for c in docs.columns]))


def _labels(spark: SparkSession, keyed: DataFrame, sf_dir: str) -> DataFrame:
    """The labels of documents, with row keys as their ``doc_id``."""
    labels = jobs.read(spark, sf_dir, "labels")
    return labels.join(keyed.select("doc_id", "row_key"), "doc_id").drop("doc_id").withColumnRenamed("row_key", "doc_id")


def _keep(keyed: DataFrame, keys: DataFrame) -> DataFrame:
    """Documents whose row key is among the ``doc_id`` of ``keys``."""
    return keyed.join(keys.select(F.col("doc_id").alias("row_key")).distinct(), "row_key", "left_semi")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold."""
    keyed = _keyed(docs)
    scored = toxicity.score_toxicity(keyed, _labels(spark, keyed, sf_dir), id_column="row_key")
    return _keep(keyed, scored.where(F.col("score") < jobs.PREDICTED_FROM)).select(docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score reaches the threshold."""
    keyed = _keyed(docs)
    scored = quality_ranking.rank_quality(keyed, _labels(spark, keyed, sf_dir), id_column="row_key")
    return _keep(keyed, scored.where(F.col("score") >= jobs.PREDICTED_FROM)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every near-duplicate group, the one with the smallest id; repeated rows stay once."""
    keyed = _keyed(docs)
    found = (simhash.near_duplicates(keyed, shingle=3, max_bits=2, id_column="row_key").groupBy(F.col("doc_id").alias("row_key"))
             .agg(F.min("component_id").alias("component_id"), F.count("*").alias("copies")))
    ids = keyed.select("row_key", "doc_id").distinct()
    first = F.min(F.struct(F.isnull("doc_id"), "doc_id", "row_key", "copies")).alias("first")
    firsts = stored(found.join(ids, "row_key").groupBy("component_id").agg(first)
                    .select(F.col("first.row_key").alias("doc_id"), "first.copies"))
    repeated = _keep(keyed, firsts.where("copies > 1")).dropDuplicates(["row_key"])
    return _keep(keyed, firsts.where("copies = 1")).unionByName(repeated).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the source mix takes them."""
    keyed = _keyed(docs)
    taken = (mixing.mix_sources(keyed, id_column="row_key").where("copies > 0").groupBy(F.col("doc_id").alias("row_key"))
             .agg(F.max("copies").alias("taken_copies")))
    joined = keyed.join(taken, "row_key")
    return joined.withColumn("turn", F.explode(F.sequence(F.lit(1), "taken_copies"))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Document pieces with their token ids and places in sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality classifier", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir`` and return the packed pieces."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = jobs.read(spark, sf_dir, "documents")
    for place, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{place}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
