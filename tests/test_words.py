"""Tests for word merges, replays and exports, using examples and a pure-Python reference.

All words are synthetic.
"""

import json
from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id

from docloom.runtime.scratch import Scratch
from docloom.runtime.session import changed_settings
from docloom.sources.json_files import text_order
from docloom.sources.literals import literal_rows
from docloom.words import export, failures, history, merges, queries, reports
from docloom.words.model import BATCHES, REJECTED_BATCHES, WORDS
from tests import by_hand
from tests.samples import make_flat_batch
from tests.support import count_records, read_records, rows, create_table_df


def make_nested_batch(batch_id, *documents):
    payload = [
        {
            "region": region,
            "sequence": [{"number": n, "word": word} for n, word in words],
        }
        for region, words in documents
    ]
    return {
        **make_flat_batch(batch_id, None, []),
        "shape": "nested",
        "payload": json.dumps(payload),
    }


def read_stored_words(warehouse):
    return {
        (row.number, row.region): row.word for row in warehouse.read(WORDS).collect()
    }


def test_merge_batches_handles_out_of_order_and_duplicate_entries(spark, warehouse):
    entries = [(number, f"word {number}") for number in range(1, 21)]
    north = ("North", entries[:2])
    south = ("South", entries[:2])
    steps = [
        (make_flat_batch(1, "East", entries[10:]), {"inserted": 10}),
        (make_flat_batch(2, "East", entries[:12]), {"inserted": 10, "unchanged": 10}),
        (make_nested_batch(3, north, north, south), {"inserted": 4, "unchanged": 20}),
        (
            make_nested_batch(4, ("North", [(1, ""), (2, None)])),
            {"updated": 1, "unchanged": 23},
        ),
    ]
    for batch, expected_counts in steps:
        merged_df = merges.merge_batches(
            create_table_df(spark, BATCHES, [batch]), warehouse
        )
        assert dict(merged_df.groupBy("action").count().collect()) == expected_counts


def test_multi_region_batch_reloads_and_pivots(spark, warehouse):
    regions = reports.LISTED_REGIONS[:26] + ("Unlisted",)
    documents = [
        (region, [(n, f"{region} {n}") for n in range(1, 21)]) for region in regions
    ]
    words_df = merges.reload(
        create_table_df(spark, BATCHES, [make_nested_batch(1, *documents)]), warehouse
    )
    assert words_df.count() == 27 * 20
    assert [tuple(row) for row in reports.cross_tab(words_df).collect()] == [
        (n, *(f"{region} {n}" for region in regions[:26]), *[""] * 7)
        for n in range(1, 21)
    ]


def test_merge_rows_truncates_words_to_flat_json_max_length(spark, warehouse):
    entries = [(1, "w" * 25), (500, ""), (500, "")]
    corrections_df = literal_rows(spark, entries, "number long, word string")
    merges.merge_rows(corrections_df, "East", warehouse)
    assert read_stored_words(warehouse) == {(1, "East"): "w" * 20, (500, "East"): ""}


def test_conflicting_corrections_reject_entire_batch(spark, warehouse):
    entries = [(1, "a"), (1, "b"), (2, "c"), (100, "d")]
    merges.merge_rows(
        literal_rows(spark, entries, "number long, word string"), "East", warehouse
    )
    assert read_stored_words(warehouse) == {}
    assert rows(warehouse.read(REJECTED_BATCHES), "verdict") == {("conflict",): 1}


def test_large_input_is_merged_in_chunks(spark, warehouse):
    entries = [
        *((n, f"word {n}") for n in range(100)),
        (1, "word 1"),
        (2, None),
        (100, "w" * 25),
    ]
    corrections_df = literal_rows(
        spark, [*entries, (100, "w" * 21)], "number long, word string"
    )
    merges.merge_rows(corrections_df, "East", warehouse, collection_bytes=200)
    expected = {(n, "East"): word[:20] for n, word in entries if word is not None}
    assert read_stored_words(warehouse) == expected


@pytest.mark.parametrize(
    "fault, verdict", [((1, "b"), "conflict"), ((None, "b"), "no_number")]
)
def test_one_invalid_row_rejects_all_chunks(spark, warehouse, fault, verdict):
    entries = [*((n, "a") for n in range(100)), fault]
    corrections_df = literal_rows(spark, entries, "number long, word string")
    merges.merge_rows(corrections_df, "East", warehouse, collection_bytes=200)
    assert read_stored_words(warehouse) == {}
    rejected_rows = warehouse.read(REJECTED_BATCHES).collect()
    assert {row.verdict for row in rejected_rows} == {verdict}
    chunks = [
        [(e.get("number"), e["word"]) for e in json.loads(row.payload)]
        for row in rejected_rows
    ]
    assert Counter(entry for chunk in chunks for entry in chunk) == Counter(entries)
    assert all(
        len(chunk) < 30 and not {fault, (1, "a")} <= set(chunk) for chunk in chunks
    )


def test_merge_json_accepts_flat_and_nested_payloads(warehouse):
    merges.merge_json('[{"number": 1, "word": "a"}]', warehouse, region="East")
    merges.merge_json(make_nested_batch(0, ("West", [(1, "b")]))["payload"], warehouse)
    assert read_stored_words(warehouse) == {(1, "East"): "a", (1, "West"): "b"}


def test_failed_reload_preserves_existing_rows(spark, warehouse, monkeypatch):
    warehouse.open(WORDS).append(
        literal_rows(spark, [(1, "old", "East")], WORDS.schema)
    )
    monkeypatch.setattr(merges, "enforce", lambda _: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        merges.reload(
            create_table_df(spark, BATCHES, [make_flat_batch(1, "East", [(2, "b")])]),
            warehouse,
        )
    assert read_stored_words(warehouse) == {(1, "East"): "old"}


def test_reload_files_respects_file_sort_order(warehouse, tmp_path):
    number_by_file = {
        "w-2024-10-31": 1,
        "w-2024-11-01": 1,
        "north": 2,
        "south": 2,
        "p9": 3,
        "p10": 3,
    }
    (tmp_path / "in").mkdir()
    for name, number in number_by_file.items():
        payload = make_nested_batch(0, ("East", [(number, name)]))["payload"]
        (tmp_path / "in" / f"{name}.json").write_text(payload, encoding="utf-16-le")
    merges.reload_files(str(tmp_path / "in"), warehouse)
    assert set(read_stored_words(warehouse).values()) == {
        "w-2024-11-01",
        "south",
        "p10",
    }
    merges.reload_files(str(tmp_path / "in"), warehouse, text_order)
    assert read_stored_words(warehouse)[3, "East"] == "p9"


def test_merge_backlog_resumes_after_failure_without_duplicate_rejections(
    spark, warehouse, dirty_tables, monkeypatch
):
    batches = dirty_tables["word_batches"]
    backlog_df = create_table_df(spark, BATCHES, batches)
    merges.merge_backlog(backlog_df, warehouse, through=100)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(merges, "merge_into", lambda *_: 1 / 0)
        merges.merge_backlog(backlog_df, warehouse)
    merges.merge_backlog(backlog_df, warehouse)
    version = warehouse.open(WORDS).version
    merges.merge_backlog(backlog_df, warehouse)

    assert warehouse.open(WORDS).version == version
    entries_by_batch = {
        batch["batch_id"]: by_hand.accepted_entries(batch) for batch in batches
    }
    assert read_stored_words(warehouse) == {
        (number, region): word
        for batch_id in sorted(entries_by_batch)
        for number, region, word in entries_by_batch[batch_id] or ()
        if word is not None
    }
    expected_rejections = Counter(
        (batch_id,) for batch_id, entries in entries_by_batch.items() if entries is None
    )
    assert rows(warehouse.read(REJECTED_BATCHES), "batch_id") == expected_rejections


def test_case_insensitive_merge_preserves_existing_spelling_unless_word_changes(
    spark, warehouse
):
    existing_rows = [(1, "Ulo", "East"), (2, "Tevi", "East"), (2, "lost", "east ")]
    warehouse.open(WORDS).append(literal_rows(spark, existing_rows, WORDS.schema))
    batch = make_flat_batch(1, "EAST", [(1, "ULO "), (1, "ulo"), (2, "Tévi")])
    merges.merge_ignoring_case(create_table_df(spark, BATCHES, [batch]), warehouse)
    assert read_stored_words(warehouse) == {(1, "East"): "Ulo", (2, "East"): "Tévi"}


def test_replay_of_sample_batches_matches_reference(spark, data_dir):
    inputs = (
        read_records(data_dir, name) for name in ("word_batches", "counting_words")
    )
    expected_outcomes, _ = by_hand.replay(*inputs)
    assert rows(queries.replay_word_batches(spark, data_dir)) == Counter(
        expected_outcomes
    )


def test_replay_resolves_long_dependency_chains_across_ranges(
    spark, warehouse, dirty_tables, as_if_large
):
    def make_batch_chain(region, first_id):
        return [
            make_flat_batch(first_id + 3 * n, region, [(n, None), (n + 1, "w")])
            for n in range(150)
        ]

    batches = (
        dirty_tables["word_batches"]
        + make_batch_chain("Rooted", 1)
        + make_batch_chain("Rootless", 2)
    )
    existing_records = [
        *dirty_tables["counting_words"],
        {"number": 0, "region": "Rooted", "word": "root"},
    ]
    warehouse.open(WORDS).append(create_table_df(spark, WORDS, existing_records))
    expected_outcomes, expected_words = by_hand.replay(batches, existing_records)
    outcomes_df = history.replay_batches(
        create_table_df(spark, BATCHES, batches), warehouse
    )
    assert rows(outcomes_df) == Counter(expected_outcomes)
    assert read_stored_words(warehouse) == expected_words
    expected_rejections = Counter(
        (batch_id,)
        for batch_id, outcome, _, _ in expected_outcomes
        if outcome != "applied"
    )
    assert rows(warehouse.read(REJECTED_BATCHES), "batch_id") == expected_rejections


def create_chained_entries_df(spark, num_chains, chain_length):
    """Build one dependency chain per region: its nth batch requires number n and writes n + 1."""
    return spark.range(2 * num_chains * chain_length).selectExpr(
        "id div 2 AS batch_id",
        f"id div {2 * num_chains} + id % 2 AS number",
        f"string(id div 2 % {num_chains}) AS region",
        "if(id % 2 = 1, 'w', NULL) AS word",
    )


@pytest.mark.parametrize("partitions", ["2", "16"])
def test_dependency_chain_resolves_in_two_steps_regardless_of_partition_count(
    spark, as_if_large, monkeypatch, partitions
):
    calls, original_settle = [], failures._settle
    monkeypatch.setattr(
        failures, "_settle", lambda *args: calls.append(1) or original_settle(*args)
    )
    root_df = literal_rows(spark, [(0, "root", "0")], WORDS.schema)
    with changed_settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        failed_df = failures.find_failing_batches(
            create_chained_entries_df(spark, 2, 60), root_df
        )
    assert rows(failed_df) == Counter(zip(range(1, 120, 2)))
    assert len(calls) == 2


def test_independent_chains_are_distributed_across_partitions(spark, as_if_large):
    events_df = create_chained_entries_df(spark, 40, 3).withColumn(
        "gives", col("word").isNotNull()
    )
    with Scratch(spark) as scratch:
        region_partitions = rows(
            failures.chains(events_df, scratch), "region", spark_partition_id()
        )
    assert len(region_partitions) == 40
    assert max(Counter(partition for _, partition in region_partitions).values()) < 20


def test_chains_sharing_an_unresolved_key_are_processed_separately(spark, monkeypatch):
    batches = [
        ([(0, "hub")], (1, "hub")),
        ([(1, "hub")], (2, "hub")),
        ([(2, "hub")], (3, "hub")),
    ]
    for step in range(8):
        batches += [
            ([(3, "hub"), (step, region)], (step + 1, region)) for region in "abcdef"
        ]
    entries = [
        (n, *key, None)
        for n, (required_keys, _) in enumerate(batches)
        for key in required_keys
    ]
    entries += [(n, *key, "w") for n, (_, key) in enumerate(batches)]
    entries = literal_rows(
        spark, entries, "batch_id long, number long, region string, word string"
    )
    roots_df = literal_rows(
        spark, [(0, "root", region) for region in ("hub", *"abcde")], WORDS.schema
    )
    chain_sizes, original_chains = [], failures.chains

    def record_chain_sizes(*args):
        chains_df = original_chains(*args)
        chain_sizes.extend(rows(chains_df, "chain").values())
        return chains_df

    monkeypatch.setattr(failures, "chains", record_chain_sizes)
    failed_df = failures.find_failing_batches(entries, roots_df, task_entries=12)
    assert rows(failed_df) == Counter(zip(range(8, 51, 6)))
    assert len(chain_sizes) > 1 and max(chain_sizes) <= 14


@pytest.mark.parametrize("folder", ["data_dir", "dirty_dir"])
def test_reload_and_pivot_returns_latest_words_sorted_by_number(spark, request, folder):
    folder = request.getfixturevalue(folder)
    candidates_by_key = by_hand.collect_words_from_files(
        read_records(folder, "json_files")
    )
    latest_words = {
        key: candidates[-1][1] for key, candidates in candidates_by_key.items()
    }
    assert [
        tuple(row) for row in queries.reload_and_pivot(spark, folder).collect()
    ] == [
        (
            number,
            *(
                latest_words.get((number, region), "")
                for region in reports.LISTED_REGIONS
            ),
        )
        for number in sorted({number for number, _ in latest_words})
    ]


def test_export_and_reload_round_trip(spark, warehouse, dirty_tables, tmp_path):
    records = dirty_tables["counting_words"]
    export.export_files(create_table_df(spark, WORDS, records), str(tmp_path / "files"))
    warehouse.open(WORDS).append(
        literal_rows(spark, [(1, "stale", "Gone")], WORDS.schema)
    )
    reloaded_df = merges.reload_files(str(tmp_path / "files"), warehouse)
    assert rows(reloaded_df) == count_records(records, *WORDS.columns)


def test_dynamic_pivot_includes_only_regions_with_over_twenty_words(spark, data_dir):
    records = read_records(data_dir, "counting_words")
    words = {(row["number"], row["region"]): row["word"] for row in records}
    region_counts = Counter(region for _, region in words)
    large_regions = sorted(
        region for region, count in region_counts.items() if count > 20
    )
    pivot_df = queries.pivot_discovered_regions(spark, data_dir)
    assert 30 < len(large_regions) < len(region_counts)
    assert [tuple(row) for row in pivot_df.collect()] == [
        (number, *(words.get((number, region), "") for region in large_regions))
        for number in sorted({number for number, _ in words})
    ]


def test_pivot_includes_all_large_regions_or_raises_above_max_columns(spark):
    columns = "id div 501 AS number", "'w' AS word", "string(id % 501) AS region"
    words_df = spark.range(501 * 21).selectExpr(*columns)
    assert (
        len(reports.cross_tab(words_df, reports.find_large_regions(words_df)).columns)
        == 1 + 501
    )
    with pytest.raises(ValueError, match="over 500 regions"):
        reports.find_large_regions(words_df, max_columns=500)


def test_region_column_names_are_normalized_and_unique():
    regions = ["N.E. Thessock", "Île (upper)", "Kelvath", "KELVATH\xa0", "Number", "?"]
    expected = [
        "ne_thessock",
        "ile_upper",
        "kelvath",
        "kelvath_2",
        "number_2",
        "region",
    ]
    assert reports.region_column_names(regions) == dict(
        zip(expected, regions, strict=True)
    )
