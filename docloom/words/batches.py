"""Parse and validate word batches before they are merged."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    exists,
    expr,
    get,
    inline,
    length,
    lit,
    size,
    struct,
    transform,
    when,
)

from docloom.functions.arrays import flat_map, let, sorted_distinct
from docloom.functions.text import normalize_for_comparison
from docloom.operators import shred
from docloom.plans.writes import insert_missing
from docloom.runtime.scratch import Scratch, materialize
from docloom.runtime.sizes import fits_broadcast
from docloom.sources.warehouse import Warehouse
from docloom.words.model import (
    FLAT_ENTRY,
    NESTED_DOCUMENT,
    REJECTED_BATCHES,
    SEQUENCE,
    WORDS,
)

_REJECTION_REASONS = ("unreadable", "bad_region", "no_number", "conflict")


def files_as_batches(files_df: DataFrame) -> DataFrame:
    """Convert each JSON file to a nested batch, identified by a hash of its `file_path`."""
    id_exprs = "xxhash64(file_path) AS batch_id", "file_path"
    return files_df.selectExpr(
        *id_exprs, "'nested' AS shape", "string(NULL) AS region", "payload"
    )


def deduplicate_batches(batches_df: DataFrame) -> DataFrame:
    """Deduplicate by `batch_id`. Redelivered batches are identical, so any copy can be kept.

    Duplicates are detected from the ids alone. If the duplicate ids are small enough to broadcast,
    only the payloads of those batches are shuffled.
    """
    duplicate_ids_df = materialize(
        batches_df.groupBy("batch_id").count().filter("count > 1").drop("count")
    )
    if not fits_broadcast(duplicate_ids_df):
        return batches_df.dropDuplicates(["batch_id"])
    duplicates_df = batches_df.join(
        broadcast(duplicate_ids_df), "batch_id", "left_semi"
    )
    unique_df = batches_df.join(broadcast(duplicate_ids_df), "batch_id", "left_anti")
    return unique_df.unionByName(duplicates_df.dropDuplicates(["batch_id"]))


def flat_entries(batches_df: DataFrame) -> DataFrame:
    """Parse the flat batches into one typed row per entry, with the batch's region."""
    flat_df = deduplicate_batches(batches_df.filter(col("shape") == "flat"))
    entries_df = shred.shred(flat_df, FLAT_ENTRY, position="entry_position")
    return entries_df.select("batch_id", "entry_position", "region", "number", "word")


def nested_entries(batches_df: DataFrame) -> DataFrame:
    """Return the distinct entries of the nested batches, with nulls for a region that has none."""
    nested_df = batches_df.filter(col("shape") == "nested").select(
        "batch_id", "payload"
    )
    entries_df = shred.unnest(
        shred.shred(nested_df, NESTED_DOCUMENT), SEQUENCE, outer=True
    )
    return entries_df.select("batch_id", "region", "number", "word").distinct()


def validate_batches(batches_df: DataFrame, ignore_case: bool = False) -> DataFrame:
    """Add each batch's `row_count`, distinct `entries` and `verdict`, without a shuffle.

    The verdict is the first of 'unreadable', 'bad_region', 'no_number' and 'conflict' (two words
    for the same key) that applies, otherwise 'accepted'. Batches of unknown shape are dropped.
    """
    entries = col("entries")
    max_region_length = WORDS["region"].width

    def has_invalid_region(entry: Column) -> Column:
        return entry["region"].isNull() | (length(entry["region"]) > max_region_length)

    verdict = (
        when(entries.isNull(), "unreadable")
        .when(exists(entries, has_invalid_region), "bad_region")
        .when(exists(entries, lambda entry: entry["number"].isNull()), "no_number")
        .when(_has_conflict(entries, ignore_case), "conflict")
        .otherwise("accepted")
    )
    return (
        batches_df.filter(col("shape").isin("flat", "nested"))
        .withColumn("entries", _all_entries())
        .withColumn("row_count", _entry_count())
        .withColumn("entries", sorted_distinct(entries))
        .withColumn("verdict", verdict)
    )


def accepted_entries(validated_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per distinct entry of each accepted batch, including null words."""
    # A filter on the verdict would be pushed down and re-parse the payload for every reference.
    entries = when(col("verdict") == "accepted", col("entries"))
    return validated_df.select("batch_id", *extra_cols, inline(entries))


def accepted_words(validated_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the accepted entries with a non-null word. Null words never insert or update."""
    return accepted_entries(validated_df, *extra_cols).filter(col("word").isNotNull())


def quarantine_rejected(validated_df: DataFrame, warehouse: Warehouse) -> None:
    """Insert rejected batches into the quarantine table, skipping those already recorded."""
    rejected_df = REJECTED_BATCHES.complete(
        validated_df.filter(col("verdict") != "accepted")
    )
    insert_missing(warehouse.open(REJECTED_BATCHES), rejected_df.distinct())


def report_verdicts(batches_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Quarantine rejected batches, and return each batch's row counts and verdict."""
    validated_df = clear_accepted_payloads(validate_batches(batches_df))
    validated_df = validated_df.withColumn("distinct_rows", _entry_count())
    validated_df = materialize(validated_df.drop("entries"))
    quarantine_rejected(validated_df, warehouse)
    return validated_df.select(
        "batch_id", "shape", "row_count", "distinct_rows", "verdict"
    ).distinct()


@contextmanager
def offered_words(
    batches_df: DataFrame,
    warehouse: Warehouse,
    *extra_cols: str,
    ignore_case: bool = False,
) -> Iterator[DataFrame]:
    """Parse the batches once, quarantine rejected ones, and yield the accepted non-null words.

    The result has `batch_id`, `extra_cols`, `region`, `number` and `word`. It can be read
    repeatedly until the context exits.
    """
    validated_df = clear_accepted_payloads(validate_batches(batches_df, ignore_case))
    with Scratch(warehouse.spark) as scratch:
        validated_df = scratch.materialize(validated_df)
        quarantine_rejected(validated_df, warehouse)
        yield accepted_words(validated_df, *extra_cols)


@contextmanager
def offered_together(parts_df: DataFrame, warehouse: Warehouse) -> Iterator[DataFrame]:
    """Like `offered_words`, but accept or reject all parts of one logical batch atomically."""
    with Scratch(warehouse.spark) as scratch:
        validated_df = scratch.materialize(validate_batches(parts_df))
        validated_df = validated_df.withColumn(
            "verdict", lit(_combine_verdicts(validated_df))
        )
        quarantine_rejected(validated_df, warehouse)
        yield accepted_words(validated_df)


def clear_accepted_payloads(validated_df: DataFrame) -> DataFrame:
    """Set accepted payloads to null. After parsing, only the quarantine needs the raw payload."""
    return validated_df.withColumn(
        "payload", when(col("verdict") != "accepted", col("payload"))
    )


def _combine_verdicts(validated_df: DataFrame) -> str:
    """Return the verdict that these batches would get if validated as a single batch."""
    verdicts = {
        verdict for (verdict,) in validated_df.select("verdict").distinct().collect()
    }
    if rejection_reasons := verdicts - {"accepted"}:
        return min(rejection_reasons, key=_REJECTION_REASONS.index)
    words_differ = (F.min("word") != F.max("word")).alias("differs")
    conflicts_df = (
        accepted_words(validated_df)
        .groupBy(*WORDS.key)
        .agg(words_differ)
        .filter("differs")
    )
    return "accepted" if conflicts_df.isEmpty() else "conflict"


def _entry_count() -> Column:
    return expr("coalesce(array_size(entries), 0L)")


def _entry_struct(region: Column, number: Column, word: Column) -> Column:
    return struct(region.alias("region"), number.alias("number"), word.alias("word"))


def _all_entries() -> Column:
    """Parse a readable batch's entries.

    A nested document without entries produces one entry with a null number and word.
    """

    def add_region(region: Column, entries: Column) -> Column:
        return transform(
            entries, lambda entry: _entry_struct(region, entry["number"], entry["word"])
        )

    def extract_entries(document: Column) -> Column:
        sequence = document[SEQUENCE.column]
        padded = when(size(sequence) > 0, sequence).otherwise(array(lit(None)))
        return add_region(document["region"], padded)

    flat = add_region(col("region"), shred.typed_documents(FLAT_ENTRY))
    nested = flat_map(shred.typed_documents(NESTED_DOCUMENT), extract_entries)
    return when(col("shape") == "flat", flat).otherwise(nested)


def _has_conflict(entries: Column, ignore_case: bool) -> Column:
    """Check whether any key has more than one non-null word.

    `entries` must be sorted and distinct, so that conflicting entries are adjacent.
    """
    words = F.filter(entries, lambda entry: entry["word"].isNotNull())
    if ignore_case:
        words = sorted_distinct(
            transform(
                words,
                lambda e: _entry_struct(
                    normalize_for_comparison(e["region"]),
                    e["number"],
                    normalize_for_comparison(e["word"]),
                ),
            )
        )

    def has_duplicate_keys(sorted_entries: Column) -> Column:
        def matches_previous_key(entry: Column, i: Column) -> Column:
            previous = get(sorted_entries, i - 1)
            return (entry["number"] == previous["number"]) & (
                entry["region"] == previous["region"]
            )

        return size(F.filter(sorted_entries, matches_previous_key)) > 0

    return let(words, has_duplicate_keys)
