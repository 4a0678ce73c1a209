"""Replay historical data through a streaming job, for backfills or testing.

The data is written to a landing folder in chunks, in arrival order. The job runs to completion
once per chunk, so every run after the first resumes from the checkpoint.
"""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from docloom.runtime.scratch import new_folder
from docloom.sources.archive import unpack
from docloom.streaming.micro_batches import stream_parquet

# Small row groups let many tasks parse a single input file in parallel.
_ROW_GROUP_BYTES = 4 * 2**20


def instalments(rows: DataFrame, order: str, count: int) -> list[DataFrame]:
    """Split the rows into at most `count` consecutive ranges of `order`, of roughly equal size."""
    quantiles = [i / count for i in range(1, count)]
    boundaries = (
        rows.agg(percentile_approx(order, quantiles)).first()[0] if quantiles else None
    )
    chunks = []
    for low, high in pairwise([None, *sorted(set(boundaries or ())), None]):
        chunk_df = rows if low is None else rows.filter(col(order) > low)
        chunks.append(chunk_df if high is None else chunk_df.filter(col(order) <= high))
    return chunks


def replay_rows(
    rows: DataFrame,
    order: str,
    start_job: Callable[[DataFrame], StreamingQuery],
    count: int = 2,
) -> None:
    """Write each chunk to a Parquet landing folder, and run `start_job` on that folder's stream."""
    spark = rows.sparkSession
    folder = new_folder(spark, "landing")
    for chunk_df in instalments(rows, order, count):
        chunk_df.write.mode("append").option(
            "parquet.block.size", _ROW_GROUP_BYTES
        ).parquet(folder)
        start_job(stream_parquet(spark, folder, rows.schema)).awaitTermination()


def replay_files(
    archive_df: DataFrame, start_job: Callable[[str], StreamingQuery], count: int = 2
) -> None:
    """Unpack each chunk of archived files into a landing folder, and run `start_job` on it."""
    folder = new_folder(archive_df.sparkSession, "landing")
    for chunk_df in instalments(archive_df, "file_id", count):
        unpack(chunk_df, folder)
        start_job(folder).awaitTermination()
