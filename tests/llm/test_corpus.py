"""Tests for the helpers shared by all corpus operators."""

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from docloom.llm import corpus
from docloom.llm.vectors import Words, chunk_texts
from docloom.operators.joins import join_on
from docloom.runtime.scratch import materialize
from tests.support import get_physical_plan, rows

FRAGMENT = st.sampled_from([b" ", b"\n", b"a", b"\x00", b"abcdefgh", "é".encode()])
TEXT_LISTS = st.lists(st.lists(FRAGMENT, max_size=12).map(b"".join), min_size=1)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_sparse_join_matches_regular_join(spark, as_if_large, monkeypatch, how):
    monkeypatch.setattr(corpus, "_FILTER_WORDS", 2)
    documents_df = spark.range(500).selectExpr("id", "nullif(id % 300, 0) AS key")
    sparse_df = materialize(
        spark.range(0, 300, 10).selectExpr("nullif(id, 0) key", "id found")
    )
    joined_df = corpus.sparse_join(documents_df, sparse_df, ["key"], how, ["key"])
    assert "LeftSemi" in get_physical_plan(joined_df)
    assert rows(joined_df) == rows(
        join_on(documents_df, sparse_df, ["key"], how, ["key"])
    )


def test_unpack_row_overwrites_columns_case_insensitively(spark):
    packed_df = (
        spark.range(1).selectExpr("1 AS Score", "2 AS row").select(corpus.pack_row())
    )
    unpacked_df = corpus.unpack_row(packed_df, {"added": lit(4), "score": lit(3)})
    assert unpacked_df.first().asDict() == {"Score": 3, "row": 2, "added": 4}


@given(TEXT_LISTS)
def test_words_respect_text_boundaries_and_hash_without_collisions(texts):
    words = Words.of(pa.array([b"sliced off", *texts])[1:])
    expected = [word for text in texts for word in text.split()]
    assert (words.offsets[1:] - words.offsets[:-1]).tolist() == [
        len(t.split()) for t in texts
    ]
    hashes = words.hashes().tolist()
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )


@given(TEXT_LISTS)
def test_chunk_texts_never_splits_a_text(texts):
    chunks = [chunk.to_pylist() for chunk in chunk_texts([pa.array(texts)], 20)]
    assert sum(chunks, []) == texts
    assert all(len(chunk) == 1 or len(b"".join(chunk)) <= 20 for chunk in chunks)
