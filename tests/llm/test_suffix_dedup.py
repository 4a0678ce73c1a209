"""Test byte span deduplication against brute-force window counts, regardless of sharding."""

import random
from collections import Counter

from docloom.llm import queries
from docloom.llm.suffix_dedup import cut_repeated_spans, find_repeated_spans
from tests.llm.brute_force import (
    repeated_bytes,
    repeated_words,
    find_true_runs,
    sha256,
    utf8,
    drop_masked,
)
from tests.llm.samples import collect_checked, document, create_documents_df
from tests.support import rows


def assert_matches_reference(result_df, documents, min_length):
    actual = collect_checked(result_df)
    assert Counter(row[:5] for row in actual) == Counter(documents)
    for row, removed_mask in zip(actual, repeated_bytes(actual, min_length)):
        assert (row.spans, row.n_removed) == (
            find_true_runs(removed_mask),
            sum(removed_mask),
        )
        assert row.kept == bytes(drop_masked(utf8(row.text), removed_mask))


def test_sample_documents(spark, data_dir, sample_documents):
    expected = Counter()
    removed_masks = repeated_bytes(sample_documents, 400)
    passage_results = repeated_words(sample_documents, 50)
    for doc, mask, (_, n_passage_words) in zip(
        sample_documents, removed_masks, passage_results
    ):
        digest = sha256(bytes(drop_masked(utf8(doc.text), mask)))
        expected[
            doc.doc_id,
            len(mask),
            sum(mask),
            len(find_true_runs(mask)),
            digest,
            n_passage_words,
        ] += 1
    assert rows(queries.repeated_byte_spans(spark, data_dir)) == expected


def test_reports_repeated_passages_below_byte_threshold(spark, tmp_path):
    def generate_words(prefix, count):
        return " ".join(f"{prefix}{i}" for i in range(count))

    few_words = generate_words("f", 49)
    short_text = generate_words("s", 55)
    long_text = generate_words("lengthy", 60)
    assert len(short_text) < 400 < len(long_text)
    texts = [
        few_words,
        few_words,
        short_text,
        f"before {short_text} after",
        long_text,
        long_text,
        None,
    ]
    create_documents_df(
        spark, [document(*pair) for pair in enumerate(texts)]
    ).write.parquet(str(tmp_path / "documents.parquet"))
    actual = sorted(queries.repeated_byte_spans(spark, str(tmp_path)).collect())
    expected_texts = [*texts[:4], "", "", ""]
    assert [row.kept_sha256 for row in actual] == [
        sha256(utf8(text)) for text in expected_texts
    ]
    assert [row.n_removed for row in actual] == [
        0,
        0,
        0,
        0,
        len(long_text),
        len(long_text),
        0,
    ]
    assert [row.n_passage_words for row in actual] == [0, 0, 0, 55, 0, 60, 0]


def test_edge_case_documents(odd, odd_documents, as_if_large):
    assert_matches_reference(find_repeated_spans(odd), odd_documents, 400)


def test_skewed_anchors_are_split_further(spark):
    rng = random.Random(0)

    def generate_random_text(length):
        return "".join(rng.choices("abc", k=length))

    passage = generate_random_text(70)
    texts = [
        generate_random_text(60)
        + passage[: rng.randint(50, 70)]
        + generate_random_text(60)
        for _ in range(300)
    ]
    texts += [
        generate_random_text(period) * (length // period)
        for period in (1, 7)
        for length in range(58, 72)
    ]
    documents = [document(*pair) for pair in enumerate(texts)]
    result_df = find_repeated_spans(
        create_documents_df(spark, documents), min_length=60, shard_bytes=8_000
    )
    assert_matches_reference(result_df, documents, 60)


def test_span_removal_drops_partial_utf8_characters(spark):
    texts = ["1é shared 😀a", "2ĩ shared 😁b", "other", None]
    documents_df = create_documents_df(
        spark, [document(*pair) for pair in enumerate(texts)]
    )
    actual = collect_checked(cut_repeated_spans(documents_df, min_length=8))
    assert [row.text for row in sorted(actual)] == ["1a", "2b", "other", None]


def test_empty_input(empty):
    assert collect_checked(find_repeated_spans(empty)) == []
