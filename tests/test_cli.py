"""End-to-end tests for the CLI commands, from input files to output files."""

import json

import pyarrow.parquet as pq
import pytest

from docloom.cli import main
from docloom.definitions import build_definition_sql
from docloom.words.model import WORDS
from tests.samples import make_customer_document
from tests.support import rows, run_duckdb_query


@pytest.fixture
def run(warehouse):
    def run_command(command, *options):
        main([command, "--warehouse", warehouse.root, *map(str, options)])

    return run_command


def test_customer_import_export_round_trip(run, tmp_path):
    (tmp_path / "in").mkdir()
    document = make_customer_document(
        Notes=[{"Text": "Paid", "Date": "2025-02-03T04:05:06"}]
    )
    (tmp_path / "in" / "customers.json").write_text(
        json.dumps([document]), encoding="utf-16-le"
    )
    run(
        "import-customer-files",
        "--input",
        tmp_path / "in",
        "--load-time",
        "2025-02-03T04:05:06",
    )
    run("export-customers", "--output", tmp_path / "out")
    (line,) = "".join(
        file.read_text() for file in (tmp_path / "out").glob("part-*")
    ).splitlines()
    empty_arrays = dict.fromkeys(["Addresses", "Cards", "EmailAddresses", "Phones"], [])
    assert json.loads(line)["document"] == {**document, **empty_arrays}


def test_words_are_bootstrapped_merged_and_pivoted(run, warehouse, dirty_dir, tmp_path):
    for _ in range(2):
        run("adopt-words", "--input", dirty_dir)
    run("merge-words", "--input", f"{dirty_dir}/word_batches.parquet")
    run(
        "pivot-words",
        "--output",
        tmp_path / "report",
        "--regions",
        "Île",
        "N.E. Thessock",
    )
    _, expected = run_duckdb_query(dirty_dir, build_definition_sql("preview_merge"))
    actual = rows(warehouse.read(WORDS), "number", "region", "word")
    assert sorted(actual.elements()) == sorted(row[:3] for row in expected)
    assert pq.read_table(tmp_path / "report").column_names == [
        "number",
        "ile",
        "ne_thessock",
    ]


def test_clean_customers_is_idempotent(run, warehouse, dirty_dir, dirty_tables):
    def take_snapshot():
        return {
            name: rows(warehouse.read(name)) for name in ("address", "abode", "phone")
        }

    run("adopt-customers", "--input", dirty_dir)
    run("clean-customers")
    cleaned = take_snapshot()
    assert all(0 < len(cleaned[name]) < len(dirty_tables[name]) for name in cleaned)
    removed_ids = {row["address_id"] for row in dirty_tables["address"]}
    removed_ids -= {address_id for address_id, *_ in cleaned["address"]}
    assert not removed_ids & {address_id for _, _, address_id, *_ in cleaned["abode"]}
    run("compact", "--table", "abode")
    run("clean-customers")
    assert take_snapshot() == cleaned
