"""Tests that BPE encoding matches a reference encoder and that decoding restores the input."""

import random
import struct
import sys
import unicodedata
from collections import Counter

import pytest
import regex

from docloom.llm import bpe, queries
from docloom.llm.token_counts import count_tokens
from docloom.llm.vocabulary import Vocabulary
from docloom.sources.literals import literal_rows
from tests.llm.brute_force import sha256, utf8
from tests.llm.samples import collect_checked
from tests.support import get_physical_plan, rows

FRAGMENTS = [
    *" \n\t'.,1aAs",
    "ll",
    "re",
    "  ",
    "é",
    "ß",
    "\xa0",
    " ",
    "\x85",
    "漢",
    "😀",
    "٣",
]


def test_sample_documents_match_reference_encoder(
    spark, data_dir, sample_documents, token_ids
):
    expected = Counter()
    for doc in sample_documents:
        ids = token_ids(doc.text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        expected[doc.doc_id, len(ids), sha256(packed), sha256(utf8(doc.text))] += 1
    assert rows(queries.byte_pair_round_trip(spark, data_dir)) == expected


def test_edge_case_documents_round_trip_without_shuffle(
    odd, odd_documents, vocabulary, token_ids
):
    result_df = bpe.decode(bpe.encode(odd, vocabulary), vocabulary)
    assert "Exchange" not in get_physical_plan(result_df)
    result_rows = collect_checked(result_df)
    assert len(result_rows) == len(odd_documents)
    for row in result_rows:
        assert row.token_ids == token_ids(row.text)
        assert (row.n_tokens, row.decoded) == (len(row.token_ids), utf8(row.text))


def test_token_boundary_edge_cases_and_long_words_round_trip(
    spark, vocabulary, token_ids
):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 30))) for _ in range(3000)]
    texts += [
        "".join(rng.choices("aethn", k=length)) for length in (511, 512, 513, 20_000)
    ]
    texts += [" " * 3_000, "=" * 100_000]
    documents_df = literal_rows(spark, zip(texts), "text string").coalesce(1)
    for row in bpe.round_trip(documents_df, vocabulary).collect():
        assert (row.token_ids, row.decoded) == (token_ids(row.text), utf8(row.text))


def test_encodes_recently_assigned_unicode_letters_and_digits(
    spark, vocabulary, token_ids
):
    assigned_chars = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    recent_chars = [
        char for char in assigned_chars if unicodedata.category(char) == "Cn"
    ]
    texts = [
        " ".join(f"a{char}'s {char}'ll 1{char}" for char in recent_chars[n::50])
        for n in range(50)
    ]
    documents_df = literal_rows(spark, zip(texts), "text string").coalesce(1)
    for row in count_tokens(bpe.encode(documents_df, vocabulary), vocabulary).collect():
        assert (row.token_ids, row.n_tokens) == (
            token_ids(row.text),
            len(row.token_ids),
        )


def test_merges_leftmost_lowest_rank_pair_first(spark):
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"bc": 256,
        b"aa": 257,
        b"ab": 258,
    }
    documents_df = literal_rows(spark, zip(["aaa", "abc"]), "text string").coalesce(1)
    encoded_rows = bpe.encode(documents_df, Vocabulary(ranks)).collect()
    assert [row.token_ids for row in encoded_rows] == [[257, 97], [97, 256]]


def test_decode_handles_null_and_unknown_token_ids(spark, vocabulary):
    valid_id = vocabulary.ranks[b"a"]
    id_lists = [None, [], [valid_id, 10**6, -5, None, len(vocabulary.ranks), valid_id]]
    encoded_df = literal_rows(spark, zip(id_lists), "token_ids array<int>").coalesce(1)
    texts = [
        row.decoded.decode() for row in bpe.decode(encoded_df, vocabulary).collect()
    ]
    assert texts == ["", "", "a" + 4 * "�" + "a"]


def test_empty_input_returns_no_rows(empty, vocabulary):
    assert collect_checked(bpe.round_trip(empty, vocabulary)) == []


def test_vocabulary_requires_all_single_byte_tokens():
    with pytest.raises(ValueError, match="single byte"):
        Vocabulary({b"a": 0})
