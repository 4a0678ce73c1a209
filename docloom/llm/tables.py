"""Readers for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from docloom.llm.corpus import held_out
from docloom.sources.datasets import repartition_if_small


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table (`doc_id`, `text`, `lang`, `source`, `n_chars`)."""
    return repartition_if_small(spark.read.parquet(f"{data_dir}/documents.parquet"))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels (`doc_id`, `quality`), excluding held-out documents."""
    return spark.read.parquet(f"{data_dir}/labels.parquet").filter(~held_out())


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items (`item_id`, `text`) that must not leak into the training data."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")
