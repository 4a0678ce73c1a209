"""The archive table of raw input files, with helpers to extract them for reprocessing."""

import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract, url_decode, url_encode

from docloom.plans.tables import BIGINT, BINARY, STRING, TIMESTAMP, Field, Table
from docloom.runtime.scratch import new_folder
from docloom.sources.datasets import read_payloads, table_path

JSON_FILES = Table(
    "json_files",
    (
        Field("file_id", BIGINT, "The file's place in arrival order.", required=True),
        Field("file_path", STRING, "Where the file first landed.", required=True),
        Field("file_kind", STRING, "'words' or 'customers'.", required=True),
        Field("received_at", TIMESTAMP, "When it landed.", required=True),
        Field("file_bytes", BINARY, "Its content, byte for byte.", required=True),
    ),
    "One delivered file per row.",
    key=("file_id",),
)


def read_archive(
    spark: SparkSession, data_dir: str, file_kind: str | None = None
) -> DataFrame:
    """Read the archived files in `data_dir`, optionally filtered by `file_kind`."""
    files_df = read_payloads(spark, table_path(data_dir, JSON_FILES), JSON_FILES)
    return (
        files_df
        if file_kind is None
        else files_df.filter(col("file_kind") == file_kind)
    )


def unpack(files_df: DataFrame, folder: str) -> None:
    """Write each archived file to `kind-<file_kind>/<file_id>.json` under the URI `folder`.

    Spark has no writer for raw bytes, so tasks write the files directly. Each file is renamed into
    place only once it is fully written, and task retries are idempotent.
    """
    uri = quote(folder.replace("s3a://", "s3://", 1), safe=":/@")
    file_system, root = pyarrow.fs.FileSystem.from_uri(uri)
    file_system.create_dir(root)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for kind in batch["kind"].unique().to_pylist():
                file_system.create_dir(f"{root}/kind-{kind}")
            for file in batch.to_pylist():
                parent_dir = f"{root}/kind-{file['kind']}"
                temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
                with file_system.open_output_stream(temp_path) as stream:
                    stream.write(file["file_bytes"])
                file_system.move(temp_path, f"{parent_dir}/{file['file_id']}.json")
            yield batch.select(["file_id"])

    output_df = files_df.select(
        "file_id", url_encode("file_kind").alias("kind"), "file_bytes"
    )
    output_df.mapInArrow(write_batches, "file_id bigint").write.format("noop").mode(
        "append"
    ).save()


def unpack_to_new_folder(files_df: DataFrame) -> str:
    """Unpack the files into a new subfolder of the shared folder and return its path."""
    folder = new_folder(files_df.sparkSession, "inbox")
    unpack(files_df, folder)
    return folder


def unpacked_kind(file_path: Column) -> Column:
    """Extract `file_kind` from the relative path of an unpacked file."""
    return url_decode(regexp_extract(file_path, "^kind-([^/]*)/", 1))


def unpacked_id(file_path: Column) -> Column:
    """Extract `file_id` from an unpacked file's path. As a `FileOrder`, this sorts by arrival."""
    return regexp_extract(file_path, r"(-?\d+)\.json$", 1).cast("bigint")
