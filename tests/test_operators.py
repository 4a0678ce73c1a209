"""Tests for the merge, numbering, pivot, connected components and fuzzy matching operators."""

import random
from collections import Counter
from itertools import accumulate, combinations, product

import pytest
from pyspark.sql.functions import collect_list, lit, sort_array

from docloom.operators.components import connected_components
from docloom.operators.merge import (
    KeepPolicy,
    find_missing_rows,
    select_rows_to_insert,
    prefilter_by_key_hash,
    resolve_keys,
    upsert,
)
from docloom.operators.near_matches import find_one_edit_pairs
from docloom.operators.numbering import (
    next_ids,
    number_rows,
    running_offsets,
    with_unique_ids,
)
from docloom.operators.reshape import pivot
from docloom.sources.literals import literal_rows
from tests.support import rows


@pytest.mark.parametrize(
    ("keep", "values"),
    [
        (KeepPolicy.FIRST_ROW, "z"),
        (KeepPolicy.FIRST_BATCH, "zyy"),
        (KeepPolicy.FIRST_BATCH_DISTINCT, "zy"),
    ],
)
def test_select_rows_to_insert_uses_first_batch_of_each_new_key(spark, keep, values):
    base_rows = [(2, 0, "a"), (1, 0, "z"), (1, 1, "y"), (1, 2, "y")]
    source_rows = [(*row, key) for row in base_rows for key in ("new", "known", None)]
    source_df = literal_rows(
        spark, source_rows, "batch int, position int, value string, key string"
    )
    target_df = literal_rows(spark, [("known",), ("known",), (None,)], "key string")
    inserts_df = select_rows_to_insert(
        source_df, target_df, ["key"], ["batch", "position"], keep
    )
    assert rows(inserts_df) == Counter((value, "new") for value in values)


def test_find_missing_rows_is_null_safe_and_keeps_duplicates(spark):
    source_df = literal_rows(
        spark, [(1, None), (None, 1), (None, 1), (2, 2)], "a int, b int"
    )
    target_df = literal_rows(spark, [(1, None), (2, 2), (3, 3)], "a int, b int")
    assert rows(find_missing_rows(source_df, target_df, ["a", "b"])) == {(None, 1): 2}
    assert set(rows(prefilter_by_key_hash(target_df, source_df, ["a", "b"]))) == {
        (1, None),
        (2, 2),
    }


def test_resolve_keys_returns_all_matches_and_keeps_null_keys(spark):
    source_df = literal_rows(spark, [("a",), ("unknown",), (None,)], "name string")
    lookup_df = literal_rows(
        spark, [("a", 1), ("a", 2), (None, 3)], "name string, id int"
    )
    resolved_df = resolve_keys(source_df, lookup_df, "name", "id")
    assert rows(resolved_df) == Counter([("a", 1), ("a", 2), (None, None)])


def test_upsert_inserts_updates_and_never_overwrites_with_null(spark):
    target_rows = [(key, "old", 0) for key in (1, 2, 3, 4, 5)]
    target_df = literal_rows(spark, target_rows, "key int, word string, stamp int")
    source_rows = [(1, "new"), (2, ""), (3, None), (4, "old"), (6, "new")]
    source_df = literal_rows(spark, source_rows, "key int, word string")
    merged_df = upsert(
        target_df,
        source_df,
        ["key"],
        on_insert={"stamp": lit(1)},
        on_update={"stamp": lit(2)},
    )
    assert sorted(rows(merged_df).elements()) == [
        (1, "new", 2, "updated"),
        (2, "", 2, "updated"),
        (3, "old", 0, "unchanged"),
        (4, "old", 0, "unchanged"),
        (5, "old", 0, "unchanged"),
        (6, "new", 1, "inserted"),
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_number_rows_orders_by_code_point_regardless_of_partitioning(
    spark, as_if_large, partitions
):
    texts = ["".join(letters) for letters in product("aZé\uffee😀 ", repeat=3)]
    df = literal_rows(spark, [(text,) for text in texts], "text string").repartition(
        partitions
    )
    numbered_df = number_rows(df, "id", ["text"], start=10)
    assert rows(numbered_df, "id", "text") == Counter(enumerate(sorted(texts), 10))


def test_running_offsets_sums_all_preceding_rows(spark, as_if_large):
    sizes_df = spark.range(100).selectExpr("id", "id % 3 AS size").repartition(5)
    offsets_df = running_offsets(sizes_df, "start", "size", ["id"]).orderBy("id")
    assert [row.start for row in offsets_df.collect()] == [
        0,
        *accumulate(i % 3 for i in range(99)),
    ]


@pytest.mark.parametrize("partitions", [1, 3, 50])
def test_generated_ids_are_unique_and_begin_at_start_value(spark, partitions):
    ids = rows(with_unique_ids(spark.range(0, 500, 1, partitions), "key", 2**40), "key")
    assert len(ids) == 500
    assert min(ids) == (2**40,)


def test_next_ids_exceed_max_id_across_all_columns(spark):
    null_ids_df = spark.range(2).selectExpr("CAST(NULL AS BIGINT) AS id")
    used_ids = {
        "some": [spark.range(5), spark.range(9), null_ids_df],
        "none": [spark.range(0), null_ids_df],
    }
    assert next_ids(used_ids) == {"some": 9, "none": 1}


def test_pivot_fills_missing_cells_and_keeps_rows_with_unlisted_values(spark):
    df = literal_rows(
        spark, [(1, "a.b", "x"), (2, "A.B", "y")], "n int, kind string, v string"
    )
    pivoted_df = pivot(df, "n", "kind", "v", {"ab": "a.b", "unused": "c"}, fill="zzz")
    assert set(rows(pivoted_df, "n", "ab", "unused")) == {
        (1, "x", "zzz"),
        (2, "zzz", "zzz"),
    }


def test_connected_components_on_chain_star_and_cycle_graphs(spark):
    chain = random.Random(1).sample(range(1000), 300)
    edges = list(zip(chain, chain[1:]))
    edges += [(5000, leaf) for leaf in range(2000, 2100)] * 2
    edges += [(-1, -2), (-2, -3), (-3, -1), (7000, 7000)]
    components_df = connected_components(
        literal_rows(spark, edges, "one bigint, other bigint")
    )
    components = (
        components_df.groupBy("component")
        .agg(sort_array(collect_list("node")))
        .collect()
    )
    assert sorted(nodes for _, nodes in components) == [
        [-3, -2, -1],
        sorted(chain),
        [*range(2000, 2100), 5000],
    ]
    assert all(component_id in nodes for component_id, nodes in components)


def test_find_one_edit_pairs_matches_brute_force_levenshtein(spark):
    def edit_distance(left, right):
        if not left or not right:
            return len(left + right)
        substitution_cost = edit_distance(left[1:], right[1:]) + (left[0] != right[0])
        return min(
            substitution_cost,
            edit_distance(left[1:], right) + 1,
            edit_distance(left, right[1:]) + 1,
        )

    texts = [
        "".join(letters)
        for length in range(4)
        for letters in product("ab😀", repeat=length)
    ]
    df = literal_rows(spark, [(2, "aaaa"), *product([1], texts)], "block int, t string")
    actual = rows(find_one_edit_pairs(df, ["block"], "t"), "t", "other_t").elements()
    expected = (pair for pair in combinations(texts, 2) if edit_distance(*pair) == 1)
    assert Counter(map(frozenset, actual)) == Counter(map(frozenset, expected))
