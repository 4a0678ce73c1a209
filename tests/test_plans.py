"""Tests for the physical plan properties that determine how the jobs scale."""

import re

import pytest

from docloom.customers import export, profiling, staging, validation
from docloom.customers.documents import COLLECTIONS
from docloom.customers.model import CARD_FEED, CUSTOMERS
from docloom.customers.tables import SOURCE_TABLES
from docloom.operators.merge import KeepPolicy, select_rows_to_insert
from docloom.plans.loader import stage
from docloom.sources.datasets import read_table, read_tables
from docloom.streaming.customers import daily_counts
from docloom.words import batches
from docloom.words.model import BATCHES
from tests.support import get_physical_plan


def count_shuffles(df) -> int:
    return len(re.findall(r"\bExchange ", get_physical_plan(df)))


def assert_parses_once_in_the_jvm(df):
    """Assert that one plan node processes the payload, no filter parses JSON and no Python runs."""
    plan_nodes = re.split(r"\n *\+- ", get_physical_plan(df))
    assert sum("replace(payload" in node for node in plan_nodes) == 1
    assert not any(
        re.match(r"(\*\(\d+\) )?Filter", node) and "from_json" in node
        for node in plan_nodes
    )
    assert not re.search("Python|InArrow|InPandas", "".join(plan_nodes))


@pytest.mark.parametrize(
    ("job", "shuffle_count"),
    [
        (CUSTOMERS.screen, 0),
        (staging.split_elements, 0),
        (staging.document_properties, 0),
        (staging.address_periods, 0),
        (staging.unusable_documents, 0),
        (validation.missing_values, 0),
        (validation.over_wide_values, 0),
        (validation.repeated_keys, 0),
        (profiling.coercion_audit, 1),
        (profiling.length_percentiles, 2),
        (profiling.distinct_key_estimates, 1),
        (profiling.standard_notes, 2),
        (daily_counts, 1),
    ],
)
def test_collections_are_parsed_once(spark, data_dir, job, shuffle_count):
    result_df = job(read_table(spark, data_dir, COLLECTIONS))
    assert_parses_once_in_the_jvm(result_df)
    assert count_shuffles(result_df) == shuffle_count


def test_batches_are_parsed_once_and_validated_without_shuffle(spark, data_dir):
    accepted_df = batches.accepted_words(
        batches.validate_batches(read_table(spark, data_dir, BATCHES))
    )
    assert_parses_once_in_the_jvm(accepted_df)
    assert count_shuffles(accepted_df) == 0


def test_first_row_policy_shuffles_once_after_partial_window_group_limit(spark):
    source_df = spark.range(100).selectExpr(
        "id % 2 AS key", "id % 7 AS batch", "id AS value"
    )
    inserts_df = select_rows_to_insert(
        source_df, spark.range(1).toDF("key"), ["key"], ["batch"], KeepPolicy.FIRST_ROW
    )
    assert count_shuffles(inserts_df) == 1
    assert re.search(
        r"Exchange .*\n.*WindowGroupLimit .*Partial", get_physical_plan(inserts_df)
    )


def test_load_prunes_unused_staging_columns(spark, dirty_dir, warehouse):
    validated_df = CUSTOMERS.screen(read_table(spark, dirty_dir, COLLECTIONS))
    staged = stage(CUSTOMERS, validated_df, warehouse)
    cards_df = CARD_FEED.accepted(staged).select("card_number")
    assert "ReadSchema: struct<cards:array<" in get_physical_plan(cards_df)


def test_export_does_not_shuffle_assembled_documents(spark, data_dir, as_if_large):
    tables = read_tables(spark, data_dir, *SOURCE_TABLES)
    plan = get_physical_plan(export.build_customer_documents(tables))
    person_id_shuffles = re.findall(
        r"Exchange hashpartitioning\(person_id#\d+L, \d+\)", plan
    )
    assert len(person_id_shuffles) == 6
