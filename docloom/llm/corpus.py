"""Shared Spark helpers for corpus operators: row identity, holdout splits and materialization."""

from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    broadcast,
    coalesce,
    col,
    crc32,
    expr,
    lit,
    struct,
)

from docloom.llm.memory import releasing_memory
from docloom.llm.vectors import chunk_texts
from docloom.operators.joins import salted_join
from docloom.runtime.scratch import Scratch
from docloom.runtime.session import changed_settings, expose_package
from docloom.runtime.sizes import fits_broadcast

NULL_ID = 2**63 - 1
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000
_FILTER_WORDS = 2**20
_KEYS_PER_FILTER_WORD = 32
_LOW_DISK_USAGE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def text_bytes() -> Column:
    """Return `text` as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("binary"), lit(b""))


def id_with_nulls_last() -> Column:
    """Return `doc_id` as a bigint, replacing null with `NULL_ID`."""
    return coalesce(col("doc_id").cast("bigint"), lit(NULL_ID))


def held_out() -> Column:
    """Return whether the document is in the one-third holdout split. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def configure_workers(spark: SparkSession) -> None:
    """Make this package importable on workers and cap the Arrow batch size unless already set.

    Each batch is copied several times off-heap, so with full texts as rows Spark's default size
    costs an executor hundreds of megabytes. The setting is not restored because evaluation is lazy.
    """
    expose_package(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def map_texts(
    documents: DataFrame,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int,
) -> Column:
    """Return a column that applies `func` to whole texts, in chunks of about `chunk_bytes`."""
    configure_workers(documents.sparkSession)

    @arrow_udf(return_type)
    @releasing_memory
    def map_chunks(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(func, chunk_texts(texts, chunk_bytes))

    return map_chunks(text_bytes())


def with_fields(documents: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns."""
    packed_df = documents.select(pack_row(), struct_col.alias("result"))
    field_names = packed_df.schema["result"].dataType.names
    return unpack_row(packed_df, {name: col("result")[name] for name in field_names})


def pack_row(*columns: str | Column) -> Column:
    """Pack columns (all by default) into a `row` struct to avoid clashes with temporary columns."""
    return struct(*(columns or ["*"])).alias("row")


def unpack_row(
    packed_df: DataFrame, new_columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Undo `pack_row`. Each new column replaces the column of the same name, or is appended."""
    new_columns = new_columns or {}
    # Use two projections: in a single one, a new column could resolve against an unpacked column.
    computed_df = packed_df.select(
        "row", *(column.alias(name) for name, column in new_columns.items())
    )
    pending = {name: col(name) for name in new_columns}
    columns = [
        pending.pop(name.lower(), col("row")[name]).alias(name)
        for name in packed_df.schema["row"].dataType.names
    ]
    return computed_df.select(*columns, *pending.values())


def sparse_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str,
    nulls_match: Collection[str] = (),
) -> DataFrame:
    """Inner or left join a large DataFrame to a materialized one that matches only some rows.

    A fixed-size bitmap filter of the right side's join keys is broadcast, and only the left rows
    that pass it are shuffled. The filter is skipped if the right side is small enough to broadcast
    or large enough to saturate the bitmap.
    """
    if (
        fits_broadcast(right_df)
        or right_df.count() > _KEYS_PER_FILTER_WORD * _FILTER_WORDS
    ):
        return salted_join(left_df, right_df, keys, how, nulls_match)
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = expr(f"pmod(shiftright({key_hash}, 6), {_FILTER_WORDS})")
    bit_mask = expr(f"shiftleft(1L, int({key_hash} & 63))")
    bitmap_df = broadcast(
        right_df.groupBy(word_index.alias("_word")).agg(bit_or(bit_mask).alias("_bits"))
    )
    is_set = (word_index == col("_word")) & (bit_mask.bitwiseAND(col("_bits")) != 0)
    candidates_df = left_df.join(bitmap_df, is_set, "left_semi")
    joined_df = salted_join(
        candidates_df, right_df, keys, how, nulls_match, like=left_df
    )
    if how == "inner":
        return joined_df
    return joined_df.unionByName(
        left_df.join(bitmap_df, is_set, "left_anti"), allowMissingColumns=True
    )


@contextmanager
def stored_steps(spark: SparkSession) -> Iterator[Scratch]:
    """Provide scratch space for a job that materializes each step to shared storage.

    A materialized step survives executor loss, so its shuffle files are cleaned up immediately.
    """
    configure_workers(spark)
    with changed_settings(spark, _LOW_DISK_USAGE_CONF), Scratch(spark) as scratch:
        yield scratch
