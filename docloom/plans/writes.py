"""Atomic, idempotent insert, merge and delete operations on stored tables."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StringType, StructField

from docloom.operators.constraints import enforce, row_rules, find_violations
from docloom.operators.joins import join_on
from docloom.operators.merge import find_missing_rows, prefilter_if_small, upsert
from docloom.plans.tables import Table
from docloom.runtime.parallel import run_parallel
from docloom.runtime.scratch import Scratch
from docloom.runtime.sizes import fits_broadcast
from docloom.sources.warehouse import ProgressMarkers, StoredTable

_ACTION_FIELD = StructField("action", StringType())


def insert_missing(
    target: StoredTable, rows: DataFrame, match_on: Sequence[str] | None = None
) -> None:
    """Append rows with no match on the primary key or `match_on`. Existing rows are never updated."""
    table, existing_df = target.table, target.read()
    rows = table.complete(rows)
    join_keys = match_on or table.key
    with Scratch(target.spark) as scratch:
        if target.paths and not fits_broadcast(existing_df):
            rows = scratch.materialize(rows)
            existing_df = prefilter_if_small(existing_df, rows, join_keys)
        target.append(find_missing_rows(rows, existing_df, join_keys))


def merge_into(
    target: StoredTable,
    source: DataFrame,
    marks: ProgressMarkers | None = None,
    **upsert_options,
) -> DataFrame:
    """Upsert `source` by primary key and return the table with an `action` column for each row.

    `upsert_options` are passed to `upsert`. Changes are computed first, and only files containing
    updated rows are rewritten. New files are range-partitioned by key, so later updates to nearby
    keys touch few files. Nothing is committed if the source has duplicate keys or a changed row
    violates a row-level constraint; the caller must check foreign keys. The merge is skipped if the
    table has already reached the progress markers in `marks`.
    """
    table, spark = target.table, target.spark
    if target.has_reached(marks):
        return _mark_unchanged(target.read())
    with Scratch(spark) as scratch:
        source = scratch.materialize(source)
        _, changes_df = run_parallel(
            spark,
            lambda: _check_source(table, source),
            lambda: scratch.materialize(
                _compute_changes(target, source, upsert_options)
            ),
        )
        _, file_paths = run_parallel(
            spark,
            lambda: _check_changed_rows(table, changes_df),
            lambda: _collect_file_paths(changes_df),
        )
        touched_files, staged_paths = [file for file in file_paths if file], []
        if file_paths:
            rows = changes_df.drop("_file").unionByName(
                _mark_unchanged(_read_retained_rows(target, touched_files, changes_df))
            )
            staged_paths = target.draft(rows.repartitionByRange(*table.key))
    untouched_df = target.read(without=touched_files)
    if staged_paths or marks or not target.version:
        target.publish(target.paths + staged_paths, marks, touched_files)
    return target.scan(staged_paths, _ACTION_FIELD).unionByName(
        _mark_unchanged(untouched_df)
    )


def delete_rows(target: StoredTable, keys_df: DataFrame) -> None:
    """Delete rows by key, rewriting only the affected files. `keys_df` is evaluated repeatedly."""
    table = target.table
    candidates_df = _find_candidate_rows(target, keys_df)
    null_safe_keys = table.optional(table.key)
    matched_df = join_on(candidates_df, keys_df, table.key, "left_semi", null_safe_keys)
    if touched_files := _collect_file_paths(matched_df):
        staged_paths = target.draft_if_any(
            _read_retained_rows(target, touched_files, table.complete(keys_df))
        )
        target.publish(target.paths + staged_paths, None, touched_files)


def _find_candidate_rows(target: StoredTable, keys_df: DataFrame) -> DataFrame:
    """Return the target rows that may match `keys_df`, with their file path in `_file`."""
    file_path = col("_metadata.file_path") if target.paths else lit(None).cast("string")
    rows = target.read().withColumn("_file", file_path)
    return prefilter_if_small(rows, target.table.complete(keys_df), target.table.key)


def _compute_changes(
    target: StoredTable, source: DataFrame, upsert_options: Mapping
) -> DataFrame:
    table = target.table
    candidates_df = _find_candidate_rows(target, source)
    null_safe_keys = table.optional(table.key)
    merged_df = upsert(
        candidates_df, source, table.key, nulls_match=null_safe_keys, **upsert_options
    )
    return table.with_computed(merged_df.filter("action <> 'unchanged'"))


def _collect_file_paths(rows: DataFrame) -> list[str | None]:
    return [file for (file,) in rows.select("_file").distinct().collect()]


def _read_retained_rows(
    target: StoredTable, files: Sequence[str], keys_df: DataFrame
) -> DataFrame:
    return find_missing_rows(
        target.scan([unquote(file) for file in files]), keys_df, target.table.key
    )


def _mark_unchanged(rows: DataFrame) -> DataFrame:
    return rows.withColumn("action", lit("unchanged"))


def _check_source(table: Table, source: DataFrame) -> None:
    """Validate only the primary key and column widths, since source rows may be partial."""
    relaxed_table = replace(
        table.with_each_field(required=False, parent=None), unique=(), checks={}
    )
    enforce(find_violations([relaxed_table], {table.name: table.complete(source)}))


def _check_changed_rows(table: Table, changes_df: DataFrame) -> None:
    """Enforce row-level constraints. The common case of no violations takes a single scan."""
    relaxed_table = table.with_each_field(width=None, parent=None)
    is_valid = " AND ".join(
        f"({predicate})" for predicate in ["true", *row_rules(relaxed_table).values()]
    )
    invalid_df = changes_df.filter(f"NOT ({is_valid})")
    if not invalid_df.isEmpty():
        enforce(find_violations([relaxed_table], {table.name: invalid_df}))
