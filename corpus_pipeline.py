"""Prepare a text corpus for training: from raw documents to piece ids.

Each stage takes the session, the documents that the stage before it kept, and
the folder with the corpus's other tables.  All but the last return the columns
of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow import session
from tripflow.llm import contamination, quality, sentencepiece, simhash, substrings


def accepted_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop what the quality classifier rejects."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return quality.classify(docs, labels).filter("accepted").select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return simhash.keep_one_of_each(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut out passages that an earlier document, or place, already has."""
    kept = substrings.remove_repeats(docs)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(docs.columns)


def uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    tests = spark.read.parquet(f"{folder}/benchmark.parquet")
    return contamination.find_contamination(docs, tests).filter("not contaminated").select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The piece ids of what is left, checked by decoding them."""
    return sentencepiece.encoded_documents(docs)


STAGES = [
    ("quality classifier", accepted_documents),
    ("SimHash near-dedup", one_of_each_group),
    ("substring dedup", without_repeats),
    ("benchmark decontamination", uncontaminated),
    ("SentencePiece encoding and decoding", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored before the next stage."""
    docs, root = spark.read.parquet(f"{folder}/documents.parquet"), session.run_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{root}/{k}")
        docs = spark.read.parquet(f"{root}/{k}")
    return docs
