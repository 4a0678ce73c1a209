"""Tests for the customer import: parity with a Python reference, reruns, crashes and bad data."""

import json
from collections import Counter
from dataclasses import replace

import pytest

from docloom.customers import imports, staging, validation
from docloom.customers import tables as t
from docloom.customers.documents import COLLECTIONS
from docloom.customers.load_queries import (
    LOAD_TIME,
    NAMESPACE,
    create_customer_database,
    import_customer_files,
)
from docloom.customers.model import ADDRESS_FEED, CUSTOMERS
from docloom.operators.constraints import ConstraintError
from docloom.plans import loader
from docloom.plans.loader import import_collections
from docloom.plans.quarantine import quarantine_table
from docloom.sources.catalog import create_database
from docloom.sources.json_lines import write_json_lines
from docloom.sources.warehouse import StoredTable
from tests import by_hand
from tests.samples import LONG_NOTE_PREFIX, collection, make_customer_document
from tests.support import count_records, rows, create_table_df

# Synthetic card and address data.
CARD = {
    "CardNumber": "0001",
    "ValidFrom": "2020-01-01",
    "ValidTo": "2023-01-01",
    "CVC": "007",
}
ADDRESS_DATES = {"Moved In": "2015-03-01"}
HOME_ADDRESS = {
    "type": "Home",
    "Full Address": "1 Test Lane",
    "County": "A",
    "Dates": ADDRESS_DATES,
}


def snapshot_tables(warehouse) -> dict[str, list[dict]]:
    return {
        table.name: warehouse.read(table).toArrow().to_pylist() for table in t.TABLES
    }


def normalize_generated_values(tables) -> dict[str, Counter]:
    """Replace address and note IDs with their text and drop generated columns for comparison."""
    addresses_by_id = {
        row["address_id"]: (row["full_address"], row["county"])
        for row in tables["address"]
    }
    notes_by_id = {row["note_id"]: row["note"] for row in tables["note"]}
    normalized = {}
    for table in t.TABLES:
        records = [
            {
                **row,
                "address_id": addresses_by_id.get(row.get("address_id")),
                "note_id": notes_by_id.get(row.get("note_id")),
            }
            for row in tables[table.name]
        ]
        surrogate_key = (
            table.id_column if table.generated_key and table != t.PERSON else None
        )
        columns = [
            field.name
            for field in table.fields
            if not (field.stamped or field.computed)
        ]
        normalized[table.name] = count_records(
            records, *(name for name in columns if name != surrogate_key)
        )
    return normalized


def assert_matches_full_import(warehouse, dirty_tables):
    expected = by_hand.CustomerDatabase(dirty_tables)
    for record in dirty_tables["customer_collections"]:
        expected.load(record["first_person_id"], record["payload"])
    actual = snapshot_tables(warehouse)
    assert normalize_generated_values(actual) == normalize_generated_values(
        expected.tables
    )
    for table in t.SOURCE_TABLES:
        before, after = dirty_tables[table.name], actual[table.name]
        columns = [field.name for field in table.fields if not field.computed]
        assert count_records(before, *columns) <= count_records(after, *columns)
        assert len(count_records(after, table.id_column)) == len(after)
        used_ids = [
            row[table.id_column]
            for source_table in t.SOURCE_TABLES
            for row in dirty_tables[source_table.name]
            if row.get(table.id_column) is not None
        ]
        new_ids = [
            row[table.id_column] for row in after if row["modified_date"] == LOAD_TIME
        ]
        assert len(new_ids) == len(after) - len(before) > 0
        assert table == t.PERSON or min(new_ids) > max(used_ids)


@pytest.fixture
def backlog(spark, warehouse, dirty_dir, dirty_tables):
    """The dirty collections, with the dirty tables in the warehouse."""
    imports.bootstrap_tables(warehouse, dirty_dir)
    return create_table_df(
        spark, COLLECTIONS, dirty_tables["customer_collections"][::-1]
    )


def test_incremental_import_matches_sequential_reference(
    backlog, warehouse, dirty_tables, monkeypatch
):
    import_collections(
        CUSTOMERS, backlog.filter("collection_id < 70"), warehouse, LOAD_TIME
    )
    # Force the second import to use the plan for a small batch and large target tables.
    monkeypatch.setattr(loader, "fits_broadcast", lambda df: "raw" in df.columns)
    import_collections(
        CUSTOMERS, backlog.filter("collection_id >= 70"), warehouse, LOAD_TIME
    )
    assert_matches_full_import(warehouse, dirty_tables)


def test_crash_between_parent_and_child_commits_causes_no_data_loss_or_duplicates(
    backlog, warehouse, dirty_tables, monkeypatch
):
    original_publish = StoredTable.publish
    crash_before = ["note_person", "abode", "phone"]

    def publish_or_crash(stored_table, *args):
        if stored_table.table.name in crash_before:
            crash_before.remove(stored_table.table.name)
            raise OSError("the job was killed")
        original_publish(stored_table, *args)

    monkeypatch.setattr(StoredTable, "publish", publish_or_crash)
    snapshots = []
    while crash_before:
        with pytest.raises(OSError, match="killed"):
            import_collections(CUSTOMERS, backlog, warehouse, LOAD_TIME)
        snapshots.append(snapshot_tables(warehouse))
    import_collections(CUSTOMERS, backlog, warehouse, LOAD_TIME)
    assert_matches_full_import(warehouse, dirty_tables)
    final = snapshot_tables(warehouse)
    assert all(
        row in final[name]
        for snapshot in snapshots
        for name in snapshot
        for row in snapshot[name]
    )
    assert max(rows(warehouse.read(quarantine_table(CUSTOMERS))).values()) == 1


def test_all_rejected_records_are_quarantined(spark, warehouse):
    invalid_document = make_customer_document(
        Cards=[{**CARD, "CVC": None}, CARD, CARD],
        Addresses=[
            {**HOME_ADDRESS, "County": "c" * 31},
            {**HOME_ADDRESS, "Dates": [ADDRESS_DATES, {}]},
        ],
        Notes=[
            {"Text": LONG_NOTE_PREFIX + "a"},
            {"Text": LONG_NOTE_PREFIX + "b"},
            {"Text": "n" * 4001},
            {},
        ],
        EmailAddresses={"EmailAddress": "a@example.test"},
        Phones={"Dates": {}},
    )
    records = [
        collection(1, 10, [7, make_customer_document(last=None), invalid_document]),
        collection(2, 0, "not a list"),
    ]
    import_collections(
        CUSTOMERS, create_table_df(spark, COLLECTIONS, records), warehouse
    )
    quarantine_df = warehouse.read(quarantine_table(CUSTOMERS))
    assert sorted(
        rows(quarantine_df, "location", "reason", "document_id").elements()
    ) == [
        ("", "malformed", None),
        ("/0", "not_an_object", "10"),
        ("/1", "no_last_name", "11"),
        ("/2/addresses/0/periods/0", "county_too_long", "12"),
        ("/2/addresses/1/periods/1", "no_start_date", "12"),
        ("/2/cards/0", "no_cvc", "12"),
        ("/2/cards/2", "repeated_card", "12"),
        ("/2/emails/0", "no_start_date", "12"),
        ("/2/notes/1", "start_taken", "12"),
        ("/2/notes/2", "too_long", "12"),
        ("/2/notes/3", "no_note", "12"),
        ("/2/phones/0/periods/0", "no_type_of_phone", "12"),
    ]
    raw_by_location = dict(quarantine_df.select("location", "raw").collect())
    assert (raw_by_location[""], raw_by_location["/0"]) == ('"not a list"', "7")
    assert by_hand.parse_json(raw_by_location["/1"]) == make_customer_document(
        last=None
    )


def test_constraint_violation_leaves_all_tables_unchanged(spark, warehouse):
    unvalidated_feed = replace(ADDRESS_FEED, rejects={})
    model = CUSTOMERS.only(t.PERSON, t.ADDRESS)
    model = replace(
        model, loads=(model.loads[0], replace(model.loads[1], feed=unvalidated_feed))
    )
    record = collection(
        1, 0, [make_customer_document(Addresses=[{**HOME_ADDRESS, "County": "c" * 31}])]
    )
    with pytest.raises(ConstraintError, match=r"address\.width\(county\)"):
        import_collections(
            model, create_table_df(spark, COLLECTIONS, [record]), warehouse
        )
    assert all(warehouse.open(table).version == 0 for table in t.TABLES)


def test_model_must_load_parent_tables_first():
    with pytest.raises(ValueError, match="must be loaded after"):
        replace(CUSTOMERS, loads=CUSTOMERS.loads[::-1])


def test_person_id_sequence_continues_across_files(
    spark, dirty_dir, dirty_tables, as_if_large
):
    database, first_id = by_hand.CustomerDatabase(), 0
    for file in dirty_tables["json_files"]:
        if file["file_kind"] == "customers":
            text = by_hand.decode_file(file["file_bytes"])
            database.load(first_id, text)
            first_id += len(by_hand.elements(text) or [])
    child_tables = ("note_person", "abode", "credit_card", "email_address", "phone")
    child_counts = [
        count_records(database.tables[name], "person_id") for name in child_tables
    ]
    expected = Counter(
        (
            person["person_id"],
            " ".join(person[part] for part in t.NAME_PARTS if person[part] is not None),
            *(counts[person["person_id"],] for counts in child_counts),
        )
        for person in database.tables["person"]
    )
    assert expected
    assert rows(import_customer_files(spark, dirty_dir)) == expected


def test_unnumbered_files_load_in_filename_order(warehouse, tmp_path):
    (tmp_path / "in").mkdir()
    contents = {
        "south": [make_customer_document(last="C")],
        "north": [
            make_customer_document(last="A"),
            7,
            make_customer_document(last="B"),
        ],
    }
    contents = {name: json.dumps(documents) for name, documents in contents.items()}
    for name, text in {**contents, "none": "[]", "cut": "[{", "void": ""}.items():
        (tmp_path / "in" / name).write_text(text, encoding="utf-16-le")
    person_df = imports.import_files(str(tmp_path / "in"), warehouse)["person"]
    assert rows(person_df, "person_id", "last_name") == Counter(
        [(0, "A"), (2, "B"), (3, "C")]
    )
    assert rows(warehouse.read("unreadable_files")) == Counter(
        [("cut", 4), ("void", 0)]
    )


def test_json_lines_import_matches_collection_import(
    backlog, warehouse, dirty_tables, tmp_path
):
    lines_df = staging.split_elements(backlog).repartition(5)
    write_json_lines(lines_df, "document", str(tmp_path / "lines"))
    imports.import_lines(str(tmp_path / "lines"), warehouse, LOAD_TIME)
    assert_matches_full_import(warehouse, dirty_tables)


def test_deeply_nested_document_and_its_sibling_are_imported(spark, warehouse):
    record = collection(
        1,
        0,
        [
            make_customer_document(Cards=[{**CARD, "x": "deep"}], y="deep"),
            make_customer_document(),
        ],
    )
    record["payload"] = record["payload"].replace('"deep"', "[" * 1500 + "]" * 1500)
    model = CUSTOMERS.only(t.PERSON, t.CREDIT_CARD)
    inserted = import_collections(
        model, create_table_df(spark, COLLECTIONS, [record]), warehouse
    )
    assert (inserted["person"].count(), inserted["credit_card"].count()) == (2, 1)


def test_validation_routes_collections_to_ready_or_refused_table(spark, warehouse):
    records = [
        collection(1, 0, [make_customer_document()]),
        collection(2, 1, [make_customer_document(last=None)]),
    ]
    validation.validate_and_route_collections(
        create_table_df(spark, COLLECTIONS, records), warehouse
    )
    for name, record in zip(("ready_collections", "refused_collections"), records):
        assert rows(warehouse.read(name), "payload") == {(record["payload"],): 1}


def test_fragment_staging_quarantines_rejected_records(spark, warehouse):
    records = [
        collection(1, 0, [make_customer_document(), {"Full Name": "A B"}, 7]),
        collection(2, 9, "text"),
    ]
    staged_df = staging.stage_fragments(
        create_table_df(spark, COLLECTIONS, records), warehouse
    )
    assert rows(staged_df, "document_id") == {(0,): 1}
    assert rows(
        warehouse.read(quarantine_table(CUSTOMERS)), "document_id", "reason"
    ) == Counter([("1", "no_name"), ("2", "not_an_object"), (None, "malformed")])


def test_catalog_lists_every_column_and_can_be_recreated(
    spark, dirty_dir, dirty_tables
):
    catalog_rows = rows(create_customer_database(spark, dirty_dir))
    recreated_df = create_customer_database(spark, dirty_dir)
    assert rows(recreated_df) == catalog_rows
    expected_tables = by_hand.CustomerDatabase(dirty_tables).tables
    derived_from = {"full_name": "last_name", "note_start": "note"}
    assert len(catalog_rows) == sum(len(table.fields) for table in t.TABLES)
    for (
        table_name,
        name,
        _,
        required,
        row_count,
        null_count,
        description,
    ) in catalog_rows:
        values = [
            row.get(derived_from.get(name, name)) for row in expected_tables[table_name]
        ]
        assert (row_count, null_count) == (
            len(values),
            0 if required else values.count(None),
        )
        assert description
    assert ("credit_card", "valid_to", "date", True) in {
        column[:4] for column in catalog_rows
    }
    assert spark.catalog.getTable(f"{NAMESPACE}.note").description == t.NOTE.description
    properties = dict(spark.sql(f"SHOW TBLPROPERTIES {NAMESPACE}.note").collect())
    assert properties["docloom.unique"] == '[["note_start"]]'
    assert (
        spark.table(f"{NAMESPACE}.abode").schema["address_id"].metadata["parent"]
        == "address"
    )


def test_managed_table_is_never_replaced(spark, tmp_path):
    spark.range(3).write.saveAsTable("default.person")
    with pytest.raises(ValueError, match="external"):
        create_database(spark, "default", str(tmp_path), [t.PERSON], {})
    assert spark.table("default.person").count() == 3
