"""Test that incremental token counts match a full re-encode while encoding only edited regions."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docloom.llm.token_counts import (
    PreTokenCountCache,
    TokenTree,
    apply_edits,
    attach_edits,
    count_tokens,
)
from docloom.sources.literals import literal_rows
from tests.llm.samples import (
    collect_checked,
    document,
    create_documents_df,
    generate_text,
)

EDITS_SCHEMA = "doc_id bigint, start int, end int, replacement string"
FRAGMENT = st.sampled_from([*" \n'.1ls", "re", "  ", "the", "é", "😀"])
TEXT = st.lists(FRAGMENT, max_size=40).map("".join)
EDIT = st.tuples(st.integers(0, 60), st.integers(0, 8), TEXT)


@pytest.fixture(scope="module")
def count(vocabulary):
    return PreTokenCountCache(vocabulary).__getitem__


@settings(max_examples=600, deadline=None)
@given(
    text=TEXT, edits=st.lists(EDIT, max_size=5), leaf_size=st.sampled_from([1, 2, 8])
)
def test_token_tree_stays_consistent_after_edits(
    count, token_ids, text, edits, leaf_size
):
    tree = TokenTree.of(text, count, leaf_size)
    for start, length, replacement in edits:
        tree.edit([(start, start + length, replacement)], count, leaf_size)
        text = text[:start] + replacement + text[start + length :]
        assert (tree.text, tree.n_tokens) == (text, len(token_ids(text)))
    sums = tree.sums
    assert sums[0, 1] == len(text)
    assert np.array_equal(
        sums[:, 1 : sums.shape[1] // 2], sums[:, 2::2] + sums[:, 3::2]
    )


def test_edit_of_long_text_reencodes_only_nearby_text(count):
    tree = TokenTree.of(generate_text(0, 50_000), count, 8)
    assert tree.edit([(100_000, 100_004, "new words")], count, 8) < 200


def test_counts_and_edits_edge_case_documents(
    spark, odd, odd_documents, vocabulary, token_ids
):
    counted_df = count_tokens(odd, vocabulary)
    assert all(
        row.n_tokens == len(token_ids(row.text)) for row in collect_checked(counted_df)
    )
    edits_df = literal_rows(
        spark, [(doc.doc_id, 2, 9, " 'll") for doc in odd_documents], EDITS_SCHEMA
    )
    edited_rows = collect_checked(
        apply_edits(attach_edits(counted_df, edits_df), vocabulary)
    )

    def get_expected_text(doc):
        text = doc.text or ""
        return doc.text if doc.doc_id is None else f"{text[:2]} 'll{text[9:]}"

    assert Counter(row.text for row in edited_rows) == Counter(
        map(get_expected_text, odd_documents)
    )
    assert all(row.n_tokens == len(token_ids(row.text)) for row in edited_rows)


def test_handles_overlapping_duplicate_out_of_range_and_null_edits(spark, vocabulary):
    edits = [
        *((1, 4, 8, "B"), (1, 2, 6, "A"), (1, 2, 6, "A")),
        *((1, -5, 1, None), (1, 99, 3, "Z"), (1, None, 3, "?"), (None, 0, 9, "?")),
    ]
    counted_df = count_tokens(
        create_documents_df(spark, [document(1, "0123456789")]), vocabulary
    )
    edited_df = apply_edits(
        attach_edits(counted_df, literal_rows(spark, edits, EDITS_SCHEMA)), vocabulary
    )
    assert edited_df.first().text == "1AB89Z"


def test_empty_input(spark, empty, vocabulary):
    counted_df = attach_edits(
        count_tokens(empty, vocabulary), literal_rows(spark, [], EDITS_SCHEMA)
    )
    assert collect_checked(apply_edits(counted_df, vocabulary)) == []
