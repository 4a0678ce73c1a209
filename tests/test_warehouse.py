"""Tests for warehouse tables: atomic commits, snapshot isolation and minimal file rewrites."""

from collections import Counter
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, lit

from docloom.operators.constraints import ConstraintError
from docloom.plans.tables import STRING, Field
from docloom.plans.writes import delete_rows, insert_missing, merge_into
from docloom.runtime.scratch import Scratch, shared_folder
from docloom.sources.literals import literal_rows
from docloom.sources.warehouse import ConcurrentChangeError
from docloom.words.model import WORDS
from tests.support import rows


def words(spark, *entries):
    return literal_rows(
        spark, [(*entry, "R") for entry in entries], WORDS.schema
    ).coalesce(1)


def read_sorted_words(warehouse):
    return sorted(rows(warehouse.read(WORDS), "number", "word").elements())


@pytest.fixture
def stored(spark, warehouse):
    """Return a words table with three rows across two data files."""
    table = warehouse.open(WORDS)
    table.append(words(spark, (1, "a"), (2, "b")))
    table.append(words(spark, (3, "c")))
    return table


def test_unwritten_or_truncated_table_preserves_schema(warehouse):
    assert warehouse.read(WORDS).columns == WORDS.columns
    warehouse.open(WORDS).truncate()
    assert warehouse.read(WORDS.name).schema == WORDS.schema
    with pytest.raises(LookupError):
        warehouse.read("never_written")


def test_merge_preserves_columns_added_by_another_job(spark, warehouse):
    extended_table = WORDS.with_fields(Field("source", STRING))
    warehouse.open(extended_table).append(
        words(spark, (1, "a")).withColumn("source", lit("north"))
    )
    merge_into(warehouse.open(WORDS), words(spark, (1, "b")))
    assert rows(warehouse.read(extended_table)) == {(1, "b", "R", "north"): 1}


def test_readers_have_snapshot_isolation(spark, warehouse, stored):
    snapshot_df = warehouse.read(WORDS)
    stored.replace(snapshot_df.filter("number = 1"))
    assert read_sorted_words(warehouse) == [(1, "a")]
    stored.truncate()
    assert read_sorted_words(warehouse) == []
    assert snapshot_df.count() == 3


def test_open_resolves_latest_version(warehouse):
    for version in range(1, 20):
        warehouse.open(WORDS).publish([], {"step": version})
        assert (
            warehouse.open(WORDS).version
            == warehouse.open(WORDS).marks["step"]
            == version
        )


def test_concurrent_write_is_rejected(spark, warehouse, stored):
    stale_writer = warehouse.open(WORDS)
    stored.append(words(spark, (4, "d")))
    with pytest.raises(ConcurrentChangeError):
        stale_writer.truncate()
    assert len(read_sorted_words(warehouse)) == 4


def test_read_since_flags_appended_rows_as_new(spark, warehouse, stored):
    warehouse.open(WORDS).append(words(spark, (4, "d")))
    is_new_by_number = dict(
        warehouse.read_since(stored).select("number", "is_new").collect()
    )
    assert is_new_by_number == {1: False, 2: False, 3: False, 4: True}


def test_draft_split_handles_no_unmatched_rows(spark, stored):
    matched_paths, unmatched_paths = stored.draft_split(
        stored.read(), col("number") > 0
    )
    assert (stored.scan(matched_paths).count(), unmatched_paths) == (3, [])


def test_compaction_preserves_rows_and_watermarks(warehouse, stored):
    stored.publish(stored.paths, {"step": 1})
    stored.compact()
    assert len(warehouse.read(WORDS).inputFiles()) == 1
    assert (len(read_sorted_words(warehouse)), warehouse.open(WORDS).marks) == (
        3,
        {"step": 1},
    )


def test_insert_missing_does_not_update_existing_rows(spark, warehouse, stored):
    for _ in range(2):
        insert_missing(stored, words(spark, (1, "x"), (4, "d")))
    assert read_sorted_words(warehouse) == [(1, "a"), (2, "b"), (3, "c"), (4, "d")]


def test_merge_and_delete_rewrite_only_files_with_matching_keys(
    spark, warehouse, stored
):
    unaffected_files = set(stored.scan(stored.paths[1:]).inputFiles())
    merged_df = merge_into(stored, words(spark, (1, "x"), (4, "d")))
    assert rows(merged_df, "number", "action") == Counter(
        [(1, "updated"), (2, "unchanged"), (3, "unchanged"), (4, "inserted")]
    )
    delete_rows(stored, words(spark, (2, None)))
    assert read_sorted_words(warehouse) == [(1, "x"), (3, "c"), (4, "d")]
    assert unaffected_files < set(warehouse.read(WORDS).inputFiles())


def test_repeated_merge_or_insert_writes_no_files(spark, warehouse, stored):
    def list_warehouse_paths():
        return set(Path(urlparse(warehouse.root).path).rglob("*"))

    source_df = words(spark, (1, "x"), (4, "d"))
    merge_into(stored, source_df)
    paths_before = list_warehouse_paths()
    assert rows(merge_into(stored, source_df), "action") == {("unchanged",): 4}
    insert_missing(stored, source_df)
    assert list_warehouse_paths() == paths_before


def test_merge_with_one_updated_row_rewrites_one_file(spark, warehouse):
    table = warehouse.open(WORDS)
    table.append(
        spark.range(0, 80, 1, 8).selectExpr("id AS number", "'w' word", "'R' region")
    )
    merge_into(
        table, words(spark, *((n, "new" if n == 35 else "w") for n in range(81)))
    )
    assert len(table.rewritten) == 1
    assert table.scan(table.paths[1:]).count() == 11
    assert read_sorted_words(warehouse) == [
        (n, "new" if n == 35 else "w") for n in range(81)
    ]
    table.compact()
    assert (table.rewritten, len(read_sorted_words(warehouse))) == ([], 81)


@pytest.mark.parametrize(
    "entries",
    [[(1, "a"), (1, "x")], [(9, None)], [(None, "x")], [(1, "w" * 41)]],
    ids=str,
)
def test_merge_violating_constraint_leaves_table_unchanged(
    spark, warehouse, stored, entries
):
    with pytest.raises(ConstraintError):
        merge_into(stored, words(spark, (2, "fine"), *entries))
    assert read_sorted_words(warehouse) == [(1, "a"), (2, "b"), (3, "c")]


def test_merge_at_or_below_committed_watermark_is_skipped(spark, warehouse, stored):
    for watermark, word in [(0, "first"), (0, "repeat"), (1, "second"), (0, "stale")]:
        merge_into(
            warehouse.open(WORDS), words(spark, (watermark, word)), {"job": watermark}
        )
    assert read_sorted_words(warehouse)[:2] == [(0, "first"), (1, "second")]


def test_scratch_files_are_written_to_shared_folder_and_deleted_on_exit(spark):
    with Scratch(spark) as scratch:
        file_path = Path(
            urlparse(scratch.materialize(spark.range(1)).inputFiles()[0]).path
        )
        assert file_path.exists()
        assert file_path.is_relative_to(urlparse(shared_folder(spark)).path)
    assert not file_path.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
