"""Tests for estimate error bounds, prediction accuracy on held-out rows, exports and search."""

import json
import os
import re
from collections import Counter, defaultdict

import pytest

from docloom.customers import directory, export, matching, queries, suggestions
from docloom.customers import tables as t
from docloom.definitions import build_definition_sql
from docloom.operators import render
from docloom.runtime.session import changed_settings
from docloom.sources.datasets import read_tables
from tests import by_hand
from tests.support import (
    LARGE_DATA_CONF,
    get_physical_plan,
    read_records,
    rows,
    run_duckdb_query,
    create_table_df,
)


@pytest.fixture(params=["sf0.01", "sf0.1"])
def data_dir(request):
    """Run at both scale factors, since sketches only lose precision on the larger dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_distinct_key_estimates_are_within_five_percent(spark, data_dir):
    _, exact_rows = run_duckdb_query(
        data_dir, build_definition_sql("distinct_key_counts")
    )
    exact_counts = {name: counts for name, *counts in exact_rows}
    estimates = queries.approx_distinct_keys(spark, data_dir).collect()
    assert len(estimates) == len(exact_counts) == 7
    for name, occurrences, estimate in estimates:
        assert occurrences == exact_counts[name][0]
        assert estimate == pytest.approx(exact_counts[name][1], rel=0.05)


def test_frequent_notes_are_found_with_counts_within_tolerance(spark, data_dir):
    exact_counts = dict(
        run_duckdb_query(data_dir, build_definition_sql("note_counts"))[1]
    )
    total = sum(exact_counts.values())
    estimates = queries.approx_standard_notes(spark, data_dir).collect()
    assert {row.note for row in estimates} >= {
        note for note in exact_counts if exact_counts[note] >= total / 100
    }
    for note, estimate, total_notes in estimates:
        assert total_notes == total
        assert exact_counts[note] >= total / 200
        assert abs(estimate - exact_counts[note]) <= total / 1000


def test_length_percentiles_are_within_rank_error_bound(spark, data_dir):
    exact_lengths = dict(
        run_duckdb_query(data_dir, build_definition_sql("value_lengths"))[1]
    )
    estimates = queries.approx_value_lengths(spark, data_dir).collect()
    assert len(estimates) == 10
    for name, occurrences, max_length, *percentiles in estimates:
        lengths = exact_lengths[name]
        assert (occurrences, max_length) == (len(lengths), max(lengths))
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            assert value in lengths
            assert sum(length < value for length in lengths) <= (
                quantile + 0.005
            ) * len(lengths)
            assert sum(length <= value for length in lengths) >= (
                quantile - 0.005
            ) * len(lengths)


def first_four_digits(number):
    return re.sub(r"\D", "", number)[:4]


def last_word_but_one(address):
    return tuple(address.lower().split()[-2:-1])


@pytest.mark.parametrize(
    ("query", "table", "column", "simple_clue"),
    [
        (queries.learn_phone_type, t.PHONE, "dialling_number", first_four_digits),
        (queries.learn_address_county, t.ADDRESS, "full_address", last_word_but_one),
    ],
)
def test_predictions_are_as_accurate_as_single_feature_baseline(
    spark, data_dir, query, table, column, simple_clue
):
    records = read_records(data_dir, table.name)
    text_by_id = {
        row[table.id_column]: row[column] for row in records if row[column] is not None
    }
    predictions = query(spark, data_dir).collect()
    assert sorted(row[0] for row in predictions) == sorted(text_by_id)
    label_counts = Counter()
    counts_by_feature = defaultdict(Counter)
    for row_id, label, role, _ in sorted(predictions, key=lambda row: row[1] or ""):
        if role == "train":
            label_counts[label] += 1
            counts_by_feature[simple_clue(text_by_id[row_id])][label] += 1
    held_out = [row for row in predictions if row.role == "test"]
    baseline_correct = sum(
        counts_by_feature.get(
            simple_clue(text_by_id[row_id]), label_counts
        ).most_common(1)[0][0]
        == label
        for row_id, label, _, _ in held_out
    )
    model_correct = sum(label == prediction for _, label, _, prediction in held_out)
    assert len(held_out) > 100
    assert model_correct >= baseline_correct - 0.02 * len(held_out)
    assert {row[3] for row in predictions} <= set(label_counts)


def test_held_out_labels_do_not_leak_into_training(spark):
    phones = [
        {
            "phone_id": 1,
            "person_id": 5,
            "type_of_phone": "Secret",
            "dialling_number": "111",
        },
        {"phone_id": 2, "person_id": 5, "dialling_number": "no digits"},
        {"phone_id": 3, "type_of_phone": "Home", "dialling_number": "222"},
    ]
    predictions_df = suggestions.suggest_phone_types(
        create_table_df(spark, t.PHONE, phones)
    )
    assert sorted(rows(predictions_df, "phone_id", "role", "predicted_type")) == [
        (1, "test", "Home"),
        (2, "unlabelled", "Home"),
        (3, "train", "Home"),
    ]
    untrained_df = suggestions.suggest_phone_types(
        create_table_df(spark, t.PHONE, phones[:2])
    )
    assert rows(untrained_df, "predicted_type") == {(None,): 2}


def test_clustering_ignores_contacts_shared_by_more_than_fifty_stored_people(spark):
    # Synthetic numbers. Person 999 is not in the person table, so doesn't count towards the limit.
    contacts = [(person_id, "+999 1") for person_id in [*range(50), 0, 999]]
    contacts += [(person_id, "+999 0") for person_id in range(49, 100)]
    phones = [
        {"person_id": person_id, "dialling_number": number}
        for person_id, number in contacts
    ]
    tables = {
        "person": spark.range(100).toDF("person_id"),
        "phone": create_table_df(spark, t.PHONE, phones),
        "credit_card": create_table_df(spark, t.CREDIT_CARD, []),
        "email_address": create_table_df(spark, t.EMAIL_ADDRESS, []),
    }
    assert rows(matching.cluster_by_shared_contacts(tables), "cluster_size") == {
        (50,): 50,
        (1,): 50,
    }


def test_exported_documents_contain_stored_rows_in_order(
    spark, dirty_dir, dirty_tables
):
    addresses_by_id = {row["address_id"]: row for row in dirty_tables["address"]}
    notes_by_id = {row["note_id"]: row["note"] for row in dirty_tables["note"]}
    exported = queries.export_customer_documents(spark, dirty_dir).collect()
    documents = {row.person_id: json.loads(row.document) for row in exported}
    assert not any("null" in row.document for row in exported)

    for person in dirty_tables["person"]:
        document = documents[person["person_id"]]
        person_rows = {
            name: [
                row for row in records if row.get("person_id") == person["person_id"]
            ]
            for name, records in dirty_tables.items()
        }
        assert document["Name"].get("Title") == person["title"]
        assert document["Full Name"].endswith(
            f"{person['first_name']} {person['last_name']}"
        )
        assert [
            (
                entry.get("Full Address"),
                by_hand.parse_timestamp(entry["Dates"][0], "Moved In"),
            )
            for entry in document["Addresses"]
        ] == [
            (addresses_by_id[row["address_id"]]["full_address"], row["start_date"])
            for row in person_rows["abode"]
            if row["address_id"] in addresses_by_id
        ]
        assert [
            (note.get("Text"), by_hand.parse_timestamp(note, "Date"))
            for note in document["Notes"]
        ] == [
            (notes_by_id[row["note_id"]], row["insertion_date"])
            for row in sorted(
                person_rows["note_person"], key=lambda row: row["note_customer_id"]
            )
            if row["note_id"] in notes_by_id
        ]
        assert [
            (entry["CardNumber"], entry["ValidTo"]) for entry in document["Cards"]
        ] == [
            (row["card_number"], row["valid_to"].isoformat())
            for row in sorted(
                person_rows["credit_card"], key=lambda row: row["credit_card_id"]
            )
        ]
        assert len(document["EmailAddresses"]) == len(person_rows["email_address"])
        start_dates_by_phone = defaultdict(list)
        for row in person_rows["phone"]:
            start_dates_by_phone[row["type_of_phone"], row["dialling_number"]].append(
                row["start_date"]
            )
        assert list(start_dates_by_phone.items()) == [
            (
                (entry.get("TypeOfPhone"), entry.get("DiallingNumber")),
                [by_hand.parse_timestamp(period, "From") for period in entry["Dates"]],
            )
            for entry in document["Phones"]
        ]


def test_skewed_person_is_aggregated_in_chunks_into_one_document(
    spark, dirty_dir, monkeypatch
):
    tables = read_tables(spark, dirty_dir, *t.SOURCE_TABLES)
    expected = rows(export.build_customer_documents(tables))
    monkeypatch.setattr(render, "_ID_BITS_PER_CHUNK", 2)
    with changed_settings(spark, LARGE_DATA_CONF):
        chunked_df = export.build_customer_documents(tables)
        assert "shiftright" in get_physical_plan(chunked_df)
        assert (
            rows(chunked_df) == expected and len(expected) == tables["person"].count()
        )
        monkeypatch.setattr(export, "MAX_DOCUMENT_BYTES", 100)
        with pytest.raises(ValueError, match=r"person \d+ needs"):
            export.build_customer_documents(tables)


def test_name_search_prunes_partitions_by_initial(spark, tmp_path):
    names = [
        ("Lee", "Ann"),
        ("Lee", "Bo"),
        ("lee", "Ann"),
        ("", "Ann"),
        ("𠀋ee", "Ann"),
    ]
    people = [
        {"person_id": index, "last_name": last, "first_name": first}
        for index, (last, first) in enumerate(names)
    ]
    output_dir = tmp_path / "directory"
    directory.write_directory(create_table_df(spark, t.PERSON, people), str(output_dir))
    for file in (output_dir / f"initial={ord('l')}").glob("*.parquet"):
        file.write_bytes(b"corrupted for the test, so that opening it would fail")

    def search(*name):
        return directory.search_directory(spark, str(output_dir), *name).select(
            "person_id"
        )

    assert set(rows(search("Lee"))) == {(0,), (1,)}
    assert [set(rows(search(*name))) for name in (names[1], *names[3:])] == [
        {(1,)},
        {(3,)},
        {(4,)},
    ]
    assert "EqualTo(last_name,Lee)" in get_physical_plan(search("Lee"))
