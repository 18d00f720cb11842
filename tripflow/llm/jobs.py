"""Jobs over the tables of a text corpus: each takes a session and the folder
that holds ``<table>.parquet`` and returns its whole result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.llm import audits, centroids, contamination, licenses, minhash, quality, scoring, sentencepiece, simhash, substrings, urls


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the 20-word passages that start earlier in the corpus."""
    return substrings.repeats_report(_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items."""
    return contamination.contamination_report(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near duplicates it is in."""
    return simhash.near_duplicate_report(_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return urls.filter_urls(_table(spark, folder, "pages"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that each document names or quotes."""
    return licenses.find_licenses(_table(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SentencePiece ids, and whether they decode to its text."""
    return sentencepiece.encoded_documents(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's perplexity under a model of trusted text, and whether it is accepted."""
    return quality.quality_report(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability under models of six sevenths of the documents."""
    return scoring.held_out_scores(_table(spark, folder, "documents"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of each complete embedding, and how tight the clusters are."""
    return centroids.cluster_vectors(_table(spark, folder, "embeddings"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with similar sets of word pairs, and which one to keep."""
    return minhash.near_duplicates(_table(spark, folder, "documents"))


def filter_order_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five filters removes in each order that they could run in, by source."""
    return audits.audit_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
