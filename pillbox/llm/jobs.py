"""Corpus jobs of ``(spark, sf_dir)`` over a folder of Parquet tables, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pillbox.llm import (embeddings, language_model, licences, mixing, packing, prefix_trie, quality_ranking, quality_rules, simhash,
                         top_products, toxicity, warc, whitening)

#: Scores from here on count as label 1.
PREDICTED_FROM = 0.3


def read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def held_out(parts: int, part: int):
    """Whether a document is kept out of training: its id's CRC-32 leaves ``part`` when divided by ``parts``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def _predictions(scored: DataFrame, is_held_out) -> DataFrame:
    return scored.select("doc_id", is_held_out.alias("held_out"), "score",
                         (F.col("score") >= PREDICTED_FROM).cast("int").alias("predicted"),
                         *[c for c in scored.columns if c not in ("doc_id", "score")])


def apply_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts of every document and whether the quality rules keep it."""
    return quality_rules.apply_rules(read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels"))


def classify_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learnt from four fifths of the labels."""
    is_held_out = held_out(5, 0)
    labels = read(spark, sf_dir, "labels").where(~is_held_out)
    return _predictions(quality_ranking.rank_quality(read(spark, sf_dir, "documents"), labels), is_held_out)


def classify_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document with its nearest examples, learnt from three quarters of the labels."""
    is_held_out = held_out(4, 2)
    labels = read(spark, sf_dir, "labels").where(~is_held_out)
    return _predictions(toxicity.score_toxicity(read(spark, sf_dir, "documents"), labels), is_held_out)


def mix_document_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document the source mix takes."""
    return mixing.mix_sources(read(spark, sf_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")


def simhash_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read(spark, sf_dir, "documents"), shingle=3, max_bits=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def archive_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages and report every record as read back."""
    archives = warc.write_archives(read(spark, sf_dir, "pages"))
    return warc.archive_index(warc.read_archives(archives, with_data=False))


def scan_document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences found in every document."""
    return licences.scan_licences(read(spark, sf_dir, "documents"))


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of links and near-duplicate group of every embedding."""
    return embeddings.near_duplicate_vectors(read(spark, sf_dir, "embeddings"))


def pack_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place of every document piece in sequences of 2,048 tokens, with a checksum of its ids."""
    return packing.pack_documents(read(spark, sf_dir, "documents")).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def score_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language-model score of every document, learnt from four fifths of them."""
    docs, is_held_out = read(spark, sf_dir, "documents"), held_out(5, 1)
    scored = language_model.score_texts(docs, ~is_held_out)
    return scored.select("doc_id", is_held_out.alias("held_out"), *scored.columns[1:])


def whiten_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place of every embedding on the four strongest principal axes, scaled to variance 1."""
    return whitening.whiten_vectors(read(spark, sf_dir, "embeddings"))


def conversation_prefixes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Prefix trie of all conversations, rebuilt with openings that five neighbours share."""
    turns = prefix_trie.number_turns(read(spark, sf_dir, "conversations"))
    return prefix_trie.prefix_trie(prefix_trie.lend_openings(turns))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best partners by inner product for every fiftieth embedding."""
    table = read(spark, sf_dir, "embeddings")
    return top_products.top_products(table, table.where("vec_id % 50 = 0").select(F.col("vec_id").alias("query_id")))
