"""Tests that streaming output is unaffected by out-of-order arrival and micro-batch retries."""

from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from docloom.customers.documents import COLLECTIONS
from docloom.definitions import build_definition_sql
from docloom.runtime.session import changed_settings
from docloom.streaming import customers, micro_batches, queries, replay, words
from docloom.words.model import REJECTED_BATCHES
from tests import by_hand
from tests.samples import collection, make_customer_document
from tests.support import read_records, rows, run_duckdb_query, create_table_df


@pytest.fixture
def newest_first(monkeypatch):
    original_fn = replay.instalments
    monkeypatch.setattr(replay, "instalments", lambda *args: original_fn(*args)[::-1])


@pytest.fixture
def first_batch_repeated(monkeypatch):
    """Force a retry by failing each stream after its first micro-batch writes, before it commits."""

    def start_after_crash(stream, warehouse, name, handle, interval):
        def handle_and_crash(batch_df, marks):
            handle(batch_df, marks)
            raise OSError("the job was killed")

        if not warehouse.files.exists(f"{warehouse.root}/_streams"):
            with pytest.raises(StreamingQueryException, match="killed"):
                micro_batches.start(
                    stream, warehouse, name, handle_and_crash
                ).awaitTermination()
        return micro_batches.start(stream, warehouse, name, handle, interval)

    for module in (customers, words):
        monkeypatch.setattr(module, "start", start_after_crash)


def compute_expected_word_rows(files):
    records_by_key = by_hand.collect_words_from_files(files)
    return Counter(
        (*key, records[-1][1], records[-1][0], len(records))
        for key, records in records_by_key.items()
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.stream_stage_documents,
        queries.stream_new_contacts,
        queries.stream_delivery_monitor,
        queries.stream_merge_words,
    ],
)
def test_streams_are_order_independent_and_idempotent(
    spark, dirty_dir, newest_first, first_batch_repeated, query
):
    _, expected = run_duckdb_query(dirty_dir, build_definition_sql(query.__name__))
    assert rows(query(spark, dirty_dir)) == Counter(expected)


def test_retried_micro_batch_does_not_import_duplicates(
    spark, dirty_dir, first_batch_repeated
):
    _, expected = run_duckdb_query(
        dirty_dir, build_definition_sql("stream_import_customers")
    )
    assert rows(queries.stream_import_customers(spark, dirty_dir)) == Counter(expected)


def test_sample_word_files_are_merged_exactly_once(spark, data_dir):
    expected = compute_expected_word_rows(read_records(data_dir, "json_files"))
    assert rows(queries.stream_word_files(spark, data_dir)) == expected


def test_out_of_order_word_files_are_merged_exactly_once(
    spark, dirty_dir, dirty_tables, newest_first, first_batch_repeated
):
    expected = compute_expected_word_rows(dirty_tables["json_files"])
    assert rows(queries.stream_word_files(spark, dirty_dir)) == expected


def test_running_stream_quarantines_corrupt_and_empty_files(spark, warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    # Synthetic files: one valid, two truncated and one empty.
    valid_json = (
        '{"region": "East", "sequence": {"number": 1, "word": "a", "word": "b"}}'
    )
    file_contents = {"good": valid_json, "north": "[{", "south": "[[", "void": ""}
    for name, text in file_contents.items():
        (landing_dir / name).write_text(text, encoding="utf-16-le")
    with changed_settings(
        spark, {"spark.sql.streaming.fileSource.log.compactInterval": "2"}
    ):
        query = words.start_file_merge(
            str(landing_dir), warehouse, "100 milliseconds", batch_bytes=5
        )
    query.processAllAvailable()
    query.stop()
    assert max(warehouse.open(words.WORDS_WITH_FILE).marks.values()) >= 2
    assert rows(warehouse.read(words.WORDS_WITH_FILE)) == {
        (1, "b", "East", "good", 1): 1
    }
    assert rows(warehouse.read(REJECTED_BATCHES), "file_path", "verdict") == Counter(
        (name, "unreadable") for name in ("north", "south", "void")
    )


def test_staging_stream_quarantines_rejected_records(
    spark, warehouse, first_batch_repeated
):
    records = [
        collection(
            1, 10, [make_customer_document(), make_customer_document(last=None)]
        ),
        collection(2, 0, "not a list"),
    ]
    collections_df = create_table_df(spark, COLLECTIONS, records)
    replay.replay_rows(
        collections_df,
        "collection_id",
        lambda stream_df: customers.start_staging(stream_df, warehouse),
    )
    assert rows(warehouse.read(customers.ARRIVALS), "person_id") == {(10,): 1}
    assert rows(
        warehouse.read("customer_quarantine"), "document_id", "reason"
    ) == Counter([("11", "no_last_name"), (None, "malformed")])
