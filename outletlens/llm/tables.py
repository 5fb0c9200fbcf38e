"""Readers of the corpus tables: documents, web pages, benchmark items and embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from outletlens import session
from outletlens.sources.tables import read_table


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus: doc_id, text, lang, source, n_chars."""
    return _read(spark, data_dir, "documents")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw web pages: page_id, url, html."""
    return _read(spark, data_dir, "pages")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluation items that training data must not hold: item_id, text."""
    return _read(spark, data_dir, "benchmark")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors of texts: vec_id, embedding, label."""
    return _read(spark, data_dir, "embeddings")


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    session.ship_package(spark)
    return read_table(spark, data_dir, name)
