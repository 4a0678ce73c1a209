"""Queries that scan the archived files in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from docloom.functions.json_values import Json
from docloom.operators.shred import split
from docloom.sources.archive import (
    read_archive,
    unpack_to_new_folder,
    unpacked_id,
    unpacked_kind,
)
from docloom.sources.datasets import create_scratch_warehouse
from docloom.sources.json_files import read_json_files, scan_files


def scan_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which files are readable UTF-16LE JSON and how many documents each contains."""
    files_df = read_json_files(
        spark, unpack_to_new_folder(read_archive(spark, data_dir))
    )
    return scan_files(files_df, create_scratch_warehouse(spark, data_dir)).select(
        unpacked_id(col("file_path")).alias("file_id"),
        unpacked_kind(col("file_path")).alias("file_kind"),
        "byte_count",
        "has_bom",
        "readable",
        "document_count",
    )


def file_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document in the readable files as a JSON string, with its file ID and position."""
    files_df = read_json_files(
        spark, unpack_to_new_folder(read_archive(spark, data_dir))
    )
    document = Json(col("element")).serialized().alias("document")
    file_id = unpacked_id(col("file_path")).alias("file_id")
    return split(files_df).select(file_id, "doc_position", document)
