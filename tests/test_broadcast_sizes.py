"""Tests that tables which are small on disk but large in memory are not broadcast."""

import pytest
from pyspark.sql.functions import get

from docloom.customers import tables as t
from docloom.customers.model import CUSTOMERS
from docloom.operators.constraints import find_violations
from docloom.operators.merge import resolve_keys
from docloom.operators.skew import MIN_ROWS_SETTING
from docloom.plans.tables import BIGINT, Field, Table
from docloom.runtime.scratch import materialize
from docloom.runtime.session import changed_settings
from docloom.runtime.sizes import fits_broadcast
from tests.support import get_physical_plan, rows

# A synthetic, highly compressible note of about 900 characters.
LONG_NOTE_EXPR = "concat(id, repeat('x', 900)) AS note"


@pytest.fixture(autouse=True)
def low_threshold(spark):
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "200k"}):
        yield


@pytest.fixture
def notes(spark):
    notes_df = materialize(
        spark.range(1_000).selectExpr("id AS note_id", LONG_NOTE_EXPR)
    )
    assert fits_broadcast(notes_df)
    return notes_df


def has_broadcast_exchange(df) -> bool:
    return "BroadcastExchange" in get_physical_plan(df)


@pytest.mark.parametrize("hot_from", ["5000", "2"])
def test_highly_compressed_lookup_is_not_broadcast(spark, notes, hot_from):
    incoming_df = (
        spark.range(990, 1_010)
        .selectExpr("greatest(id, 998) AS id")
        .selectExpr(LONG_NOTE_EXPR)
    )
    with changed_settings(spark, {MIN_ROWS_SETTING: hot_from}):
        resolved_df = resolve_keys(incoming_df, notes, "note", "note_id")
    assert not has_broadcast_exchange(resolved_df)
    assert rows(resolved_df, "note_id") == {(998,): 9, (999,): 1}


def test_small_lookup_is_broadcast(spark, notes):
    incoming_df = spark.range(8, 12).selectExpr(LONG_NOTE_EXPR)
    resolved_df = resolve_keys(
        incoming_df, notes.filter("note_id < 10"), "note", "note_id"
    )
    assert has_broadcast_exchange(resolved_df)
    assert rows(resolved_df, "note_id") == {(8,): 1, (9,): 1}


def test_long_notes_are_compared_without_broadcast(spark, notes):
    (note_load,) = (load for load in CUSTOMERS.loads if load.table is t.NOTE)
    skipped_df = note_load.passed_over(
        spark.range(999, 1_001).selectExpr("id", LONG_NOTE_EXPR), notes
    )
    assert not has_broadcast_exchange(skipped_df)
    assert rows(skipped_df, "id", "reason") == {(1_000, "start_taken"): 1}


def test_uniqueness_check_does_not_broadcast_large_key_set(spark):
    table = Table("item", (Field("id", BIGINT, required=True),), key=("id",))
    existing_df = materialize(spark.range(100_000))
    new_df = materialize(spark.range(99_999, 120_000))
    assert fits_broadcast(new_df) and not fits_broadcast(existing_df)
    violations_df = find_violations([table], {"item": new_df}, {"item": existing_df})
    assert not has_broadcast_exchange(violations_df)
    assert rows(violations_df, "rule", get("key", 0), "row_count") == {
        ("item.unique(id)", "99999", 2): 1
    }
