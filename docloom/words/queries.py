"""Entry points for the word jobs, each of which runs against a data directory.

The data directory is read-only. Jobs that write use a new warehouse in the shared directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from docloom.runtime.scratch import materialize, new_folder
from docloom.sources.archive import read_archive, unpack_to_new_folder, unpacked_id
from docloom.sources.datasets import (
    read_payloads,
    read_table,
    table_path,
    create_scratch_warehouse,
)
from docloom.sources.json_lines import write_json_lines
from docloom.words import batches, export, history, merges, reports
from docloom.words.model import BATCHES, WORDS

MERGE_COLUMNS = ("number", "region", "word", "action")


def read_batches(
    spark: SparkSession, data_dir: str, shape: str | None = None
) -> DataFrame:
    """Read the input batches, optionally filtered by `shape`."""
    batches_df = read_payloads(spark, table_path(data_dir, BATCHES), BATCHES)
    return batches_df if shape is None else batches_df.filter(col("shape") == shape)


def shred_flat_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the entries of the flat batches into typed rows."""
    return batches.flat_entries(read_batches(spark, data_dir))


def shred_nested_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the distinct entries of the nested batches into typed rows."""
    return batches.nested_entries(read_batches(spark, data_dir))


def batch_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's validation result and quarantine the rejected batches."""
    return batches.report_verdicts(
        read_batches(spark, data_dir), create_scratch_warehouse(spark, data_dir)
    )


def disputed_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words from accepted batches that conflict with a stored word."""
    validated_df = batches.validate_batches(
        batches.deduplicate_batches(read_batches(spark, data_dir))
    )
    incoming_df = batches.accepted_words(materialize(validated_df.drop("payload")))
    return reports.find_conflicting_words(
        incoming_df, read_table(spark, data_dir, WORDS)
    )


def preview_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word table that merging all batches would produce, without writing anything."""
    words_df = read_table(spark, data_dir, WORDS)
    return merges.preview_merge(read_batches(spark, data_dir), words_df).select(
        *MERGE_COLUMNS
    )


def insert_new_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an insert-only load of all batches and return the inserted rows."""
    warehouse = create_scratch_warehouse(spark, data_dir, WORDS)
    return merges.insert_new_words(read_batches(spark, data_dir), warehouse)


def merge_flat_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the flat batches and return the word table with each row's merge action."""
    warehouse = create_scratch_warehouse(spark, data_dir, WORDS)
    merged_df = merges.merge_batches(read_batches(spark, data_dir, "flat"), warehouse)
    return merged_df.select(*MERGE_COLUMNS)


def merge_nested_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the nested batches and return the word table with each row's merge action."""
    warehouse = create_scratch_warehouse(spark, data_dir, WORDS)
    merged_df = merges.merge_batches(read_batches(spark, data_dir, "nested"), warehouse)
    return merged_df.select(*MERGE_COLUMNS)


def merge_words_ignore_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all batches, ignoring case and trailing spaces, and return the word table."""
    warehouse = create_scratch_warehouse(spark, data_dir, WORDS)
    return merges.merge_ignoring_case(read_batches(spark, data_dir), warehouse)


def merge_words_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge half of the backlog, resume in a second run, and return the word table."""
    warehouse = create_scratch_warehouse(spark, data_dir, WORDS)
    backlog_df = read_batches(spark, data_dir)
    midpoint_id = backlog_df.selectExpr(
        "(min(batch_id) + max(batch_id)) div 2"
    ).first()[0]
    merges.merge_backlog(backlog_df, warehouse, through=midpoint_id)
    merges.merge_backlog(backlog_df, warehouse)
    return warehouse.read(merges.TRACKED_WORDS).select(
        "number", "region", "word", "last_batch_id"
    )


def word_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's history of inserts and updates from merging the batches."""
    warehouse = create_scratch_warehouse(spark, data_dir, WORDS)
    return history.write_change_log(read_batches(spark, data_dir), warehouse)


def replay_word_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the batches and return their outcomes; a null word for a new key fails its batch."""
    return history.replay_batches(
        read_batches(spark, data_dir), create_scratch_warehouse(spark, data_dir, WORDS)
    )


def reload_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the table from the nested batches and count removed and changed rows per region."""
    warehouse = create_scratch_warehouse(spark, data_dir, WORDS)
    before_df = warehouse.read(WORDS)
    after_df = merges.reload(read_batches(spark, data_dir, "nested"), warehouse)
    return reports.compare_by_region(before_df, after_df)


def reload_and_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the word table from the word files only and return its standard cross-tab."""
    folder = unpack_to_new_folder(read_archive(spark, data_dir, "words"))
    words_df = merges.reload_files(
        folder, create_scratch_warehouse(spark, data_dir), unpacked_id
    )
    return reports.cross_tab(words_df)


def pivot_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard cross-tab of the stored words."""
    return reports.cross_tab(read_table(spark, data_dir, WORDS))


def pivot_words_ignore_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard cross-tab, ignoring case and trailing spaces in region names."""
    return reports.cross_tab_ignoring_case(read_table(spark, data_dir, WORDS))


def region_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which standard cross-tab columns are empty and which regions have no column."""
    return reports.report_coverage(read_table(spark, data_dir, WORDS))


def pivot_discovered_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cross-tab with one column per large region found in the table."""
    words_df = read_table(spark, data_dir, WORDS)
    return reports.cross_tab(words_df, reports.find_large_regions(words_df))


def word_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of numbers for which a region has no word."""
    return reports.find_gaps(read_table(spark, data_dir, WORDS))


def export_flat_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the table as JSON Lines, with one flat collection of up to 100 numbers per line."""
    collections_df = export.flat_collections(read_table(spark, data_dir, WORDS))
    return write_json_lines(collections_df, "payload", new_folder(spark, "flat-words"))


def export_nested_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the table to UTF-16LE files as nested documents of up to 1,000 numbers."""
    return export.export_files(
        read_table(spark, data_dir, WORDS), new_folder(spark, "word-files")
    )
