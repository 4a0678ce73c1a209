"""Tests that each query with a DuckDB SQL definition returns the same rows as that definition."""

import json
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from inspect import getmembers, isfunction

import pytest

from docloom.customers import load_queries
from docloom.customers import queries as customer_queries
from docloom.definitions import DEFINITION_NAMES, build_definition_sql
from docloom.runtime.session import changed_settings
from docloom.streaming import queries as stream_queries
from docloom.words import queries as word_queries
from tests.support import LARGE_DATA_CONF, run_duckdb_query

QUERIES = {
    name: function
    for module in (customer_queries, load_queries, word_queries, stream_queries)
    for name, function in getmembers(module, isfunction)
    if name in DEFINITION_NAMES and function.__module__ == module.__name__
}

# JSON string columns, normalized before comparison because their formatting may differ.
JSON_COLUMNS = {
    "split_collections": {"document"},
    "document_properties": {"value"},
    "altered_values": {"delivered"},
    "stage_documents": {
        "name",
        "addresses",
        "cards",
        "email_addresses",
        "notes",
        "phones",
    },
}


@pytest.fixture(
    scope="module",
    params=[("data_dir", {}), ("dirty_dir", LARGE_DATA_CONF)],
    ids=["sample_data", "dirty_data_as_if_large"],
)
def finished(request, spark):
    """Run the selected queries concurrently and return the input directory and their futures."""
    input_dir, settings = request.param
    input_dir = request.getfixturevalue(input_dir)
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    query_names = dict.fromkeys(test.callspec.params["name"] for test in selected_tests)

    def run_query(name):
        return QUERIES[name](spark, input_dir).toArrow().to_pylist()

    with changed_settings(spark, settings), ThreadPoolExecutor(4) as pool:
        return input_dir, {name: pool.submit(run_query, name) for name in query_names}


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_duckdb_definition(finished, name):
    input_dir, futures = finished
    columns, expected = run_duckdb_query(input_dir, build_definition_sql(name))

    def normalize_row(row):
        return tuple(
            (
                json.dumps(json.loads(value), sort_keys=True)
                if value is not None and column in JSON_COLUMNS.get(name, ())
                else value
            )
            for column, value in zip(columns, row, strict=True)
        )

    actual = ([row[column] for column in columns] for row in futures[name].result())
    assert expected, "the input must give the query something to return"
    assert Counter(map(normalize_row, actual)) == Counter(map(normalize_row, expected))
