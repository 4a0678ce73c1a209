"""Read and write folders of UTF-16LE files, each containing one JSON collection.

A file is identified by its path relative to the folder. Jobs that depend on file order take a
`FileOrder`, a function that maps that path to a sort key. Ties are broken by the path itself.
"""

import math
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    collect_list,
    concat,
    decode,
    encode,
    length,
    lit,
    pmod,
    regexp_replace,
    struct,
    substr,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from docloom.operators.shred import typed_documents
from docloom.plans.tables import BIGINT, STRING, Field, Table
from docloom.runtime.filesystem import FileSystem
from docloom.runtime.scratch import materialize, new_folder
from docloom.sources.literals import literal_rows
from docloom.sources.warehouse import Warehouse

FileOrder = Callable[[Column], Column]

UNREADABLE_FILES = Table(
    "unreadable_files",
    (Field("file_path", STRING), Field("byte_count", BIGINT)),
    "The files of the last scan that aren't a JSON array or object in UTF-16LE.",
)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_SCHEME_AND_HOST = r"^[\w+.-]+:(//[^/]*)?"
_DIGITS_PER_NUMBER = 20
_BYTE_ORDER_MARK = "\ufeff"

# Matched against bytes decoded as Latin-1. Valid input is non-surrogates and high-low surrogate pairs.
_SURROGATE_BYTE = r"[\xD8-\xDF]"
_VALID_UTF16LE = r"(?s)\A(?:.[^\xD8-\xDF]|.[\xD8-\xDB].[\xDC-\xDF])*+\z"


def natural_order(file_path: Column) -> Column:
    """Return a natural sort key for the path: part-9 precedes part-10, and ISO dates ascend."""
    padded = regexp_replace(file_path, r"\d+", "0" * _DIGITS_PER_NUMBER + "$0")
    return regexp_replace(padded, rf"0*(\d{{{_DIGITS_PER_NUMBER},}})", "$1")


def text_order(file_path: Column) -> Column:
    """Return the path as its own sort key, for lexicographic order by code point."""
    return file_path


def file_sort_key(file_order: FileOrder, file_path: str = "file_path") -> Column:
    """Return a unique sort key per file, ordering by `file_order` and then by path."""
    return struct(
        file_order(col(file_path)).alias("rank"), col(file_path).alias("path")
    )


def has_byte_order_mark(content: Column) -> Column:
    return substring(content, 1, 2) == lit(_BYTE_ORDER_MARK.encode("utf-16-le"))


def decode_utf16le(content: Column) -> Column:
    """Decode UTF-16LE bytes, stripping one leading byte order mark. Invalid input returns null.

    Spark's `decode` fails the whole job on malformed input, so the bytes are validated first.
    """
    latin1_text = decode(content, "ISO-8859-1")
    is_valid = (length(content) % 2 == 0) & (
        ~latin1_text.rlike(_SURROGATE_BYTE) | latin1_text.rlike(_VALID_UTF16LE)
    )
    body = when(has_byte_order_mark(content), substr(content, lit(3))).otherwise(
        content
    )
    return decode(when(is_valid, body), "UTF-16LE")


def read_json_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file under `folder` as a row, with its text in `payload` (null if undecodable)."""
    checkpoint_dir = new_folder(spark, "listing")
    listing_writer = (
        _load_binary_files(_reader_without_age_limit(spark), folder)
        .filter("false")
        .writeStream.format("noop")
    )
    listing_writer.trigger(availableNow=True).start(
        checkpointLocation=checkpoint_dir
    ).awaitTermination()
    files_df = _to_file_rows(_load_binary_files(spark.read, folder), folder)
    return files_df.unionByName(
        find_empty_files(files_df, folder, checkpoint_dir, batch_number=0)
    )


def stream_json_files(
    spark: SparkSession, folder: str, max_batch_bytes: int
) -> DataFrame:
    """Stream files like `read_json_files`, skipping empty ones. Files must land atomically."""
    reader = _reader_without_age_limit(spark).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    return _to_file_rows(_load_binary_files(reader, folder), folder)


def find_empty_files(
    non_empty_df: DataFrame, folder: str, checkpoint_dir: str, batch_number: int
) -> DataFrame:
    """Return a zero-byte row for each file in the micro-batch that is missing from `non_empty_df`.

    Spark emits no row for an empty file, but a stream logs every file of each micro-batch in
    `checkpoint_dir`. Reading that log as a DataFrame avoids a second file listing or a collect.
    """
    spark = non_empty_df.sparkSession
    log_path = f"{checkpoint_dir}/sources/0/{batch_number}"
    log_files = [
        path
        for path in (log_path, f"{log_path}.compact")
        if FileSystem(spark, path).exists(path)
    ]
    log_schema = "path string, batchId bigint"
    log_df = (
        spark.read.json(log_files, log_schema)
        if log_files
        else literal_rows(spark, [], log_schema)
    )
    batch_files_df = log_df.filter(col("batchId") == batch_number).selectExpr(
        "url_decode(replace(path, '+', '%2B')) AS path",
        "0L AS length",
        "X'' AS content",
    )
    return _to_file_rows(batch_files_df, folder).join(
        non_empty_df.select("file_path"), "file_path", "left_anti"
    )


def scan_files(files_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Report whether each file is readable and how many documents it contains.

    Overwrites the warehouse's `unreadable_files` table with the files that could not be read.
    """
    document_count = array_size(typed_documents(())).cast("bigint")
    report_df = materialize(
        files_df.withColumn("document_count", document_count).drop("payload")
    )
    report_df = report_df.withColumn("readable", col("document_count").isNotNull())
    unreadable_df = UNREADABLE_FILES.complete(report_df.filter("NOT readable"))
    warehouse.open(UNREADABLE_FILES).replace(unreadable_df)
    return report_df


def write_json_arrays(
    documents_df: DataFrame, column: str, folder: str, file_bytes: int = 16 * 2**20
) -> None:
    """Write documents to a new folder as UTF-16LE files of about `file_bytes`, one JSON array each.

    `documents_df` is evaluated twice. Rows are hash-partitioned into files, so they should be
    distinct to avoid skew.
    """
    total_chars = documents_df.agg(F.sum(length(column))).first()[0] or 0
    file_count = max(1, math.ceil(2 * total_chars / file_bytes))
    json_array = concat(
        lit(f"{_BYTE_ORDER_MARK}["), array_join(collect_list(column), ",\n"), lit("]")
    )
    files_df = documents_df.groupBy(
        pmod(xxhash64(*documents_df.columns), lit(file_count))
    ).agg(encode(json_array, "UTF-16LE").alias("content"))
    # The text writer copies a string's bytes unchanged and encodes only the line separator.
    writer = files_df.select(col("content").cast("string")).write
    writer.options(encoding="UTF-16LE", lineSep="\n", maxRecordsPerFile=1).text(folder)


def _load_binary_files(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    reader = reader.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    return reader.option("recursiveFileLookup", True).load(folder)


def _reader_without_age_limit(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader with `maxFileAge` high enough that old files are never skipped."""
    return spark.readStream.option("maxFileAge", "36500d")


def _to_file_rows(files_df: DataFrame, folder: str) -> DataFrame:
    root = re.sub(
        _SCHEME_AND_HOST, "", FileSystem(files_df.sparkSession, folder).qualify(folder)
    )
    path = regexp_replace("path", _SCHEME_AND_HOST, "")
    return files_df.select(
        substr(path, lit(len(root) + 2)).alias("file_path"),
        col("length").alias("byte_count"),
        has_byte_order_mark(col("content")).alias("has_bom"),
        decode_utf16le(col("content")).alias("payload"),
    )
