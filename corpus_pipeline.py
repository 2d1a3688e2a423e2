"""Turns raw documents into clean, distinct and encoded training texts.

Every stage takes (spark, docs, folder of tables) and works on all documents
that the stage before it kept. Its result is written to a table in the shared
folder and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roofatlas.llm import bpe, decontaminate, quality, secrets, simhash, tables
from roofatlas.session import scratch_path


def good_texts(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Without the documents that the quality classifier rejects."""
    return quality.good_texts(docs)


def distinct_texts(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    return simhash.keep_one_each(docs)


def unseen_texts(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Without the documents that hold a benchmark item."""
    return decontaminate.clean(docs, tables.read(spark, base, "benchmark"))


def safe_texts(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents, live-looking secrets masked; n_chars follows the text."""
    return secrets.redacted(docs).withColumn("n_chars", F.length("text").cast("long"))


def encoded_texts(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents with their token ids and the text that these decode to."""
    return docs.withColumn("tokens", bpe.encode_and_decode(F.col("text")))


STAGES = [
    ("quality classifier", good_texts),
    ("near-duplicates", distinct_texts),
    ("benchmark decontamination", unseen_texts),
    ("secret scans", safe_texts),
    ("BPE encoding", encoded_texts),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the table ``documents`` of the folder ``base``."""
    docs = tables.read(spark, base, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "_"))
        stage(spark, docs, base).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
