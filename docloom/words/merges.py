"""Merge batches into the word table.

Each batch is accepted or rejected as a whole. Merging accepted batches sequentially leaves each key
with its latest non-null word, so any number of batches can be applied with one aggregation and one
merge.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, octet_length, pmod, struct, xxhash64

from docloom.functions.text import normalize_for_comparison
from docloom.operators.constraints import enforce, find_violations
from docloom.operators.merge import select_rows_to_insert, upsert
from docloom.operators.render import to_json_collections
from docloom.operators.reshape import to_json
from docloom.plans.tables import BIGINT, Field
from docloom.plans.writes import merge_into
from docloom.sources.json_files import (
    FileOrder,
    natural_order,
    file_sort_key,
    read_json_files,
)
from docloom.sources.literals import literal_rows
from docloom.sources.warehouse import Warehouse
from docloom.words.batches import (
    accepted_words,
    files_as_batches,
    offered_together,
    offered_words,
    validate_batches,
)
from docloom.words.model import WORDS

TRACKED_WORDS = WORDS.with_fields(
    Field(
        "last_batch_id",
        BIGINT,
        "The last accepted batch that offered a word for this key.",
    )
)
_BACKLOG_MARKER = "backlog_batch_id"


def get_latest_words(incoming_df: DataFrame) -> DataFrame:
    """Return the latest word for each key, with its batch ID in `last_batch_id`."""
    latest_df = incoming_df.groupBy(*WORDS.key).agg(
        F.max(struct("batch_id", "word")).alias("last")
    )
    return latest_df.select(
        *WORDS.key, "last.word", col("last.batch_id").alias("last_batch_id")
    )


def get_latest_words_from_files(incoming_df: DataFrame, order: FileOrder) -> DataFrame:
    """Return each key's word from the last file containing it, with `file_path` and `file_count`."""
    latest = F.max(struct(file_sort_key(order), "word", "file_path")).alias("last")
    latest_df = incoming_df.groupBy(*WORDS.key).agg(
        latest, count("*").alias("file_count")
    )
    return latest_df.select(*WORDS.key, "last.word", "last.file_path", "file_count")


def merge_batches(batches_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert flat and nested batches in `batch_id` order; return the table with each row's `action`."""
    with offered_words(batches_df, warehouse) as incoming_df:
        return merge_into(warehouse.open(WORDS), get_latest_words(incoming_df))


def preview_merge(batches_df: DataFrame, words: DataFrame) -> DataFrame:
    """Return the result of `merge_batches` as a dry run, without writing anything."""
    return upsert(
        words, get_latest_words(accepted_words(validate_batches(batches_df))), WORDS.key
    )


def insert_new_words(batches_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Insert the earliest word for each key missing from the table and return the inserted rows.

    This is the fastest load when updates aren't needed, as it rewrites no existing files.
    """
    target = warehouse.open(WORDS)
    with offered_words(batches_df, warehouse) as incoming_df:
        return target.append(
            select_rows_to_insert(incoming_df, target.read(), WORDS.key, ["batch_id"])
        )


def merge_json(
    payload: str, warehouse: Warehouse, region: str | None = None
) -> DataFrame:
    """Run `merge_batches` on one JSON payload: flat if `region` is given, otherwise nested."""
    payload_df = literal_rows(warehouse.spark, [(payload,)], "payload string")
    return merge_batches(_as_batches(payload_df, region), warehouse)


def merge_rows(
    df: DataFrame, region: str, warehouse: Warehouse, collection_bytes: int = 2**20
) -> DataFrame:
    """Upsert `number` and `word` rows as one flat collection, accepted or rejected as a whole.

    If the JSON exceeds `collection_bytes`, the rows are deduplicated and split into chunks of about
    that size, which are parsed in parallel. All chunks share one validation result, and rejected
    input is quarantined as those chunks.
    """
    df = df.select("number", "word")
    total_bytes = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    if total_bytes <= collection_bytes:
        return merge_batches(_as_batches(to_json_collections(df), region), warehouse)
    chunk_id = pmod(
        xxhash64("number", "word"), lit(math.ceil(total_bytes / collection_bytes))
    )
    chunks_df = to_json_collections(
        df.distinct().withColumn("part", chunk_id), ["part"]
    ).drop("part")
    with offered_together(_as_batches(chunks_df, region), warehouse) as incoming_df:
        return merge_into(warehouse.open(WORDS), get_latest_words(incoming_df))


def _as_batches(payloads_df: DataFrame, region: str | None) -> DataFrame:
    shape = "nested" if region is None else "flat"
    metadata_cols = {"shape": lit(shape), "region": lit(region).cast("string")}
    return payloads_df.withColumns(metadata_cols).withColumn(
        "batch_id", xxhash64("region", "payload")
    )


def merge_backlog(
    batches_df: DataFrame, warehouse: Warehouse, through: int | None = None
) -> None:
    """Incrementally merge unprocessed batches, up to and including batch ID `through`.

    The high-water mark is committed with the table, so a run can be interrupted at any point, and
    the next run skips processed batches without parsing them.
    """
    target = warehouse.open(TRACKED_WORDS)
    if _BACKLOG_MARKER in target.marks:
        batches_df = batches_df.filter(col("batch_id") > target.marks[_BACKLOG_MARKER])
    if through is not None:
        batches_df = batches_df.filter(col("batch_id") <= through)
    max_batch_id = batches_df.agg(F.max("batch_id")).first()[0]
    if max_batch_id is not None:
        with offered_words(batches_df, warehouse) as incoming_df:
            merge_into(
                target, get_latest_words(incoming_df), {_BACKLOG_MARKER: max_batch_id}
            )


def merge_ignoring_case(batches_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Merge like `merge_batches`, ignoring case and trailing spaces in comparisons.

    Existing keys that collide after normalization are deduplicated, keeping the row whose region
    sorts first. A stored spelling only changes when the normalized word does. The result includes
    the normalized values as `region_key` and `word_key`.
    """
    target = warehouse.open(WORDS)
    merge_key = ["number", "region_key"]

    def deduplicate_by_key(
        df: DataFrame, agg_func: Callable, order_col: str
    ) -> DataFrame:
        other_cols = [name for name in df.columns if name not in ("number", order_col)]
        grouped = df.groupBy(
            "number", normalize_for_comparison(col("region")).alias("region_key")
        )
        return grouped.agg(
            agg_func(struct(order_col, *other_cols)).alias("row")
        ).select(*merge_key, "row.*")

    with offered_words(batches_df, warehouse, ignore_case=True) as incoming_df:
        merged_df = upsert(
            deduplicate_by_key(target.read(), F.min, "region"),
            deduplicate_by_key(incoming_df, F.max, "batch_id").drop("batch_id"),
            merge_key,
            update_if=normalize_for_comparison(col("new.word"))
            != normalize_for_comparison(col("old.word")),
            combine={"region": col("old.region")},
        )
        staged_paths = target.draft(merged_df)
    staged_df = warehouse.spark.read.schema(merged_df.schema).parquet(*staged_paths)
    enforce(
        find_violations(
            [WORDS], {WORDS.name: staged_df.filter("action <> 'unchanged'")}
        )
    )
    target.publish(staged_paths)
    word_key = normalize_for_comparison(col("word")).alias("word_key")
    return staged_df.select(*merge_key, word_key, "region", "word", "action")


def reload(batches_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Truncate the word table, reload it from the batches, and return the stored result.

    The new rows are staged and validated first, so a failed reload leaves the existing rows intact.
    """
    with offered_words(batches_df, warehouse) as incoming_df:
        return _refill(get_latest_words(incoming_df), warehouse)


def reload_files(
    folder: str, warehouse: Warehouse, order: FileOrder = natural_order
) -> DataFrame:
    """Reload from a folder of nested UTF-16LE files; later files in `order` take precedence."""
    batches_df = files_as_batches(read_json_files(warehouse.spark, folder))
    with offered_words(batches_df, warehouse, "file_path") as incoming_df:
        return _refill(get_latest_words_from_files(incoming_df, order), warehouse)


def _refill(words: DataFrame, warehouse: Warehouse) -> DataFrame:
    target = warehouse.open(WORDS)
    staged_paths = target.draft(WORDS.complete(words))
    enforce(find_violations([WORDS], {WORDS.name: target.scan(staged_paths)}))
    target.truncate(refill=staged_paths)
    return warehouse.read(WORDS)
