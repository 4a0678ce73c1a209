"""Persist intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from docloom.runtime.filesystem import FileSystem, NewFolder


def shared_folder(spark: SparkSession) -> str:
    """This application's folder below `spark.checkpoint.dir`, which all executors can reach."""
    root = _checkpoint_root(spark)
    return f"{FileSystem(spark, root).qualify(root)}/docloom-{spark.sparkContext.applicationId}"


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def write_and_read(rows: DataFrame, folder: str) -> DataFrame:
    """Write rows to a new Parquet folder and read them back."""
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize rows as Parquet for reuse, with column pruning and accurate size estimates."""
    return write_and_read(rows, new_folder(rows.sparkSession, "rows"))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint rows, preserving partitioning and the row order within each partition."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_checkpoint_root(rows.sparkSession))
    return rows.checkpoint()


class Scratch:
    """A context manager that materializes DataFrames in a temporary folder, deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._folder = NewFolder(spark, f"{shared_folder(spark)}/temporary-")

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self._folder.remove()

    def materialize(self, rows: DataFrame) -> DataFrame:
        return write_and_read(rows, f"{self._folder.path}/{uuid.uuid4().hex}")


def _checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _local_folder()


@cache
def _local_folder() -> str:
    return tempfile.mkdtemp(prefix="docloom-")
