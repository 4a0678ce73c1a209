"""Streaming upserts into the word table.

Each row records the source of its word, and only a later source can overwrite it. The result is
therefore independent of arrival order, and the streams need neither state nor a watermark.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from docloom.plans.tables import BIGINT, STRING, TIMESTAMP, Field
from docloom.plans.writes import merge_into
from docloom.runtime.scratch import Scratch
from docloom.sources import json_files
from docloom.sources.warehouse import ProgressMarkers, Warehouse
from docloom.streaming.micro_batches import BATCH_BYTES, checkpoint_folder, start
from docloom.words.batches import (
    accepted_words,
    files_as_batches,
    offered_words,
    quarantine_rejected,
    validate_batches,
    clear_accepted_payloads,
)
from docloom.words.merges import get_latest_words_from_files
from docloom.words.model import WORDS

_FILE_STREAM = "word_files"

WORDS_WITH_BATCH = WORDS.with_fields(
    Field("batch_id", BIGINT, "The batch that gave the word; null if none has."),
    Field("batch_time", TIMESTAMP, "When that batch was sent, or else received."),
)

WORDS_WITH_FILE = WORDS.with_fields(
    Field("file_path", STRING, "The file that gave the word; null if none has."),
    Field("file_count", BIGINT, "How many accepted files have a word for this key."),
)


def start_batch_merge(
    batches_df: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Upsert the most recently sent word for each key, breaking ties by highest batch id."""
    is_newer = expr(
        "old.batch_time IS NULL OR (new.batch_time, new.batch_id) > (old.batch_time, old.batch_id)"
    )

    def upsert_batch(micro_batch_df: DataFrame, markers: ProgressMarkers) -> None:
        timestamped_df = micro_batch_df.withColumn(
            "batch_time", coalesce("sent_at", "received_at")
        )
        with offered_words(timestamped_df, warehouse, "batch_time") as incoming_df:
            latest = F.max(struct("batch_time", "batch_id", "word")).alias("latest")
            source_df = (
                incoming_df.groupBy(*WORDS.key)
                .agg(latest)
                .select(*WORDS.key, "latest.*")
            )
            merge_into(
                warehouse.open(WORDS_WITH_BATCH), source_df, markers, update_if=is_newer
            )

    return start(batches_df, warehouse, "word_batches", upsert_batch, interval)


def start_file_merge(
    folder: str,
    warehouse: Warehouse,
    interval: str | None = None,
    order: json_files.FileOrder = json_files.natural_order,
    batch_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Watch a folder for nested UTF-16LE JSON files, and merge each exactly once.

    For each key, the last file in `order` takes precedence. Rejected files, including empty ones,
    are quarantined.
    """
    old_rank, new_rank = (
        json_files.file_sort_key(order, f"{side}.file_path") for side in ("old", "new")
    )
    update_exprs = {
        name: when(old_rank > new_rank, col("old")[name]).otherwise(col("new")[name])
        for name in ("word", "file_path")
    }
    update_exprs["file_count"] = expr("coalesce(old.file_count, 0) + new.file_count")
    checkpoint_path = checkpoint_folder(warehouse, _FILE_STREAM)

    def upsert_files(files_df: DataFrame, markers: ProgressMarkers) -> None:
        (micro_batch_id,) = markers.values()
        with Scratch(warehouse.spark) as scratch:
            validated_df = clear_accepted_payloads(
                validate_batches(files_as_batches(files_df))
            )
            validated_df = scratch.materialize(validated_df)
            empty_files_df = json_files.find_empty_files(
                validated_df, folder, checkpoint_path, micro_batch_id
            )
            empty_files_df = files_as_batches(empty_files_df).withColumn(
                "verdict", lit("unreadable")
            )
            quarantine_rejected(
                validated_df.unionByName(empty_files_df, allowMissingColumns=True),
                warehouse,
            )
            source_df = get_latest_words_from_files(
                accepted_words(validated_df, "file_path"), order
            )
            merge_into(
                warehouse.open(WORDS_WITH_FILE),
                source_df,
                markers,
                combine=update_exprs,
            )

    stream_df = json_files.stream_json_files(warehouse.spark, folder, batch_bytes)
    return start(stream_df, warehouse, _FILE_STREAM, upsert_files, interval)
