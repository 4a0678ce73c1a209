"""Run a batch job on each micro-batch of a stream, with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from docloom.sources.warehouse import ProgressMarkers, Warehouse

# Maximum input bytes per micro-batch, so that a backlog is processed in checkpointed steps.
BATCH_BYTES = 8 * 2**30


def stream_parquet(
    spark: SparkSession, folder: str, schema: StructType, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream the Parquet files that land in a folder, oldest file first."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(folder)
    )


def checkpoint_folder(warehouse: Warehouse, name: str) -> str:
    """Return the checkpoint location of the named stream."""
    return f"{warehouse.root}/_streams/{name}"


def start(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    batch_handler: Callable[[DataFrame, ProgressMarkers], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Start the stream, or resume it from the progress that the warehouse keeps under `name`.

    With an `interval` such as '5 minutes' it runs until it is stopped; without one it works off
    what has arrived and ends. Spark repeats a micro-batch after a failure, so `handle` gets marks
    that identify it. A table that has reached them ignores the repeat.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_handler(batch_df, {f"stream {query_id}": batch_id})

    writer = stream_df.writeStream.outputMode("update").foreachBatch(handle_batch)
    writer = writer.option("checkpointLocation", checkpoint_folder(warehouse, name))
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.trigger(**trigger).start()
