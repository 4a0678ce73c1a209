"""Tests for shredding nested JSON into rows, rendering it back, and array column functions."""

import json
from collections import Counter

from pyspark.sql.functions import col

from docloom.functions.arrays import sorted_distinct, value_counts
from docloom.operators import shred
from docloom.operators.render import render_json
from docloom.plans.shapes import (
    Array,
    Date,
    Integer,
    Object,
    Text,
    Timestamp,
    prune_shape,
)
from docloom.sources.literals import literal_rows
from tests.support import rows

PLAYS = Array(
    "Plays", "plays", (Timestamp("At", "played_at"),), position="play_position"
)
TRACKS = Array("Tracks", "tracks", (Integer("Seconds", "seconds"), PLAYS))
PLAYLIST = (Text("Title", "title"), Object("Owner", (Date("Born", "born"),)), TRACKS)


def shred_playlists(spark, *documents):
    payload_df = literal_rows(spark, [(json.dumps(documents),)], "payload string")
    return shred.shred(payload_df, PLAYLIST)


def test_unnest_treats_object_as_single_entry_and_scalars_as_empty(spark):
    mixed_entries = [None, "x", [{"Seconds": 9}], {"Seconds": 2}]
    tracks = [{"Seconds": 1}, mixed_entries, '[{"Seconds": 3}]', 7, []]
    entries_df = shred.unnest(
        shred_playlists(spark, *({"Tracks": value} for value in tracks)), TRACKS
    )
    assert rows(entries_df, "doc_position", "entry_position", "seconds") == Counter(
        [(0, 0, 1), (1, 0, None), (1, 1, None), (1, 2, None), (1, 3, 2)]
    )


def test_outer_unnest_keeps_parents_without_entries(spark):
    documents_df = shred_playlists(
        spark, {}, {"Tracks": [{"Seconds": 1}, {"Plays": [{}]}]}
    )
    position_columns = ("doc_position", "entry_position", "play_position")
    assert rows(shred.unnest(documents_df, TRACKS, PLAYS), *position_columns) == {
        (1, 1, 0): 1
    }
    assert rows(
        shred.unnest(documents_df, TRACKS, PLAYS, outer=True), *position_columns
    ) == Counter([(0, None, None), (1, 0, None), (1, 1, 0)])


def test_shred_and_render_round_trip(spark):
    plays = [{"At": "2020-01-01T00:00:00"}, {"At": "2020-01-01T10:00:00.25"}, {}]
    document = {
        "Title": 'é "x"\n',
        "Owner": {"Born": "1999-12-31"},
        "Tracks": [{"Seconds": 1, "Plays": plays}, {"Plays": []}],
    }
    assert (
        json.loads(
            shred_playlists(spark, document).select(render_json(PLAYLIST)).first()[0]
        )
        == document
    )


def test_prune_shape_keeps_only_paths_to_requested_columns():
    assert prune_shape(PLAYLIST, ["title", "tracks"]) == (PLAYLIST[0], TRACKS)
    assert prune_shape(PLAYLIST, ["played_at"]) == (
        Array("Tracks", "tracks", (PLAYS,)),
    )


def test_value_counts_and_sorted_distinct_ignore_nulls(spark):
    arrays = [[], [None], ["b", None, "a", "b", "", None, "b"]]
    df = literal_rows(spark, [(array,) for array in arrays], "items array<string>")
    result_df = df.select(
        "items", value_counts(col("items")), sorted_distinct(col("items"))
    )
    for items, counts, distinct in result_df.collect():
        expected = Counter(item for item in items if item is not None)
        assert dict(counts) == expected
        assert distinct == sorted(expected)
