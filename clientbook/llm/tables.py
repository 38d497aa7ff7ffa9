"""Readers for the corpus tables in a data directory, each stored as `<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clientbook.sources.tables import repartition_if_small, table_path


def _read(spark: SparkSession, data_dir: str, name: str, id_col: str) -> DataFrame:
    path = table_path(data_dir, name)
    return repartition_if_small(spark.read.parquet(path), path, [id_col])


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return _read(spark, data_dir, "documents", "doc_id")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw web pages: `page_id`, `url` and `html`."""
    return _read(spark, data_dir, "pages", "page_id")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the binary (0/1) labels for a subset of documents: `doc_id`, `quality` and `toxic`."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embedding vectors: `vec_id`, `embedding` and `label`."""
    return spark.read.parquet(table_path(data_dir, "embeddings"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation set: `item_id` and `text`."""
    return spark.read.parquet(table_path(data_dir, "benchmark"))
