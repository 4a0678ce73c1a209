"""Test passage deduplication against a brute-force index, across window lengths and block sizes."""

import random
from collections import Counter

from docloom.definitions import build_definition_sql
from docloom.llm import queries
from docloom.llm.substring_dedup import doubling_window_lengths, find_repeated_passages
from tests.llm.brute_force import repeated_words, sha256, utf8
from tests.llm.samples import collect_checked, document, create_documents_df
from tests.support import rows, run_duckdb_query


def assert_matches_reference(result_df, documents, window_words):
    actual = collect_checked(result_df)
    assert Counter(row[:5] for row in actual) == Counter(documents)
    expected = repeated_words(actual, window_words)
    assert [(utf8(row.kept).split(), row.n_removed) for row in actual] == expected
    assert all(row.kept == row.text for row in actual if not row.n_removed)


def test_sample_documents(spark, data_dir, sample_documents):
    expected = Counter(
        (
            doc.doc_id,
            len(kept_words) + n_removed,
            n_removed,
            sha256(b" ".join(kept_words)),
        )
        for doc, (kept_words, n_removed) in zip(
            sample_documents, repeated_words(sample_documents)
        )
    )
    _, duckdb_rows = run_duckdb_query(
        data_dir, build_definition_sql("repeated_passages")
    )
    assert (
        rows(queries.repeated_passages(spark, data_dir))
        == expected
        == Counter(duckdb_rows)
    )


def test_edge_case_documents(odd, odd_documents):
    assert_matches_reference(
        find_repeated_passages(odd, block_bytes=20_000), odd_documents, 13
    )


def test_windows_that_repeat_at_short_lengths_only(spark):
    rng = random.Random(0)
    words = ["a", "A", "a-word-of-many-bytes", "a-word-of-many-bytez"]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 40))) for _ in range(200)]
    documents = [document(rng.randint(-50, 50), text) for text in texts]
    result_df = find_repeated_passages(
        create_documents_df(spark, documents), 7, first_length=1, block_bytes=3_000
    )
    assert_matches_reference(result_df, documents, 7)


def test_preserves_whitespace_around_removed_passages(spark):
    documents_df = create_documents_df(
        spark, [document(1, "a b"), document(2, " x\ta\nb  y\na b ")]
    )
    result_df = find_repeated_passages(documents_df, window_words=2)
    assert rows(result_df, "kept", "n_removed") == Counter([("a b", 0), (" x\ty\n", 4)])


def test_window_lengths_double_up_to_target_length():
    assert doubling_window_lengths(1, 13) == [1, 2, 4, 8, 13]
    assert doubling_window_lengths(4, 3) == [3]


def test_empty_input_or_no_candidates(spark, empty):
    assert collect_checked(find_repeated_passages(empty)) == []
    unique_documents = [document(1, " ".join(map(str, range(30))))]
    assert_matches_reference(
        find_repeated_passages(create_documents_df(spark, unique_documents)),
        unique_documents,
        13,
    )
