"""Test that the quality classifier is accurate on held-out labels and scores only the text."""

import zlib
from collections import Counter

import numpy as np
import pytest

from docloom.llm import queries
from docloom.llm.quality import drop_low_quality, fit_quality_model, score_quality
from docloom.sources.literals import literal_rows
from tests.llm.samples import (
    collect_checked,
    document,
    create_documents_df,
    generate_text,
)
from tests.support import read_records

LABELS_SCHEMA = "doc_id bigint, quality int"


def generate_junk_text(seed) -> str:
    """Generate synthetic low-quality text."""
    return generate_text(seed, 60).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def examples():
    return [
        document(n, generate_text(n, 60) if n % 2 else generate_junk_text(n))
        for n in range(40)
    ]


def fit(spark, documents, labels, **options):
    labels_df = literal_rows(spark, labels, LABELS_SCHEMA)
    return fit_quality_model(
        create_documents_df(spark, documents), labels_df, steps=400, **options
    )


@pytest.fixture(scope="module")
def model(spark, examples):
    return fit(spark, examples, [(n, n % 2) for n in range(40)])


def test_held_out_accuracy_on_sample_documents(spark, data_dir, sample_documents):
    labels = {
        record["doc_id"]: record["quality"]
        for record in read_records(data_dir, "labels")
    }
    predictions = queries.quality_scores(spark, data_dir).collect()
    assert len(predictions) == len(sample_documents)
    confusion_matrix = Counter()
    for row in predictions:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        confusion_matrix[labels.get(row.doc_id), row.predicted] += row.held_out
    assert (
        confusion_matrix[1, 1] >= 50 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] >= 9 * confusion_matrix[0, 1]
    )


def test_score_depends_only_on_full_text(spark, odd, odd_documents, model):
    scored_rows = collect_checked(score_quality(odd, model))
    assert len(scored_rows) == len(odd_documents)
    texts = list({doc.text or "" for doc in odd_documents})
    texts += [generate_text(1, 60), generate_text(1, 60) + 50 * generate_junk_text(2)]
    text_only_rows = score_quality(
        literal_rows(spark, zip(texts), "text string"), model
    ).collect()
    scores = {row.text: row.score for row in text_only_rows}
    assert all(
        row.score == pytest.approx(scores[row.text or ""]) for row in scored_rows
    )
    assert [row.predicted for row in text_only_rows[-2:]] == [1, 0]


def test_drops_low_quality_documents(spark, model):
    held_out_df = create_documents_df(
        spark,
        [document(None, generate_text(99, 80)), document(2, generate_junk_text(98))],
    )
    assert [
        row.doc_id for row in collect_checked(drop_low_quality(held_out_df, model))
    ] == [None]


def test_training_ignores_invalid_labels_and_duplicate_rows(spark, examples, model):
    labels = 2 * [(n, n % 2) for n in range(40)] + [
        (50, 0),
        (50, 1),
        (51, None),
        (None, 0),
    ]
    extra_documents = [
        document(doc_id, generate_text(7, 50)) for doc_id in (50, 51, None)
    ]
    retrained_model = fit(spark, extra_documents + 2 * examples[::-1], labels)
    assert np.array_equal(retrained_model.embeddings, model.embeddings)


def test_training_sample_respects_size_limits(spark, examples, model):
    labels = [(n, n % 2) for n in range(41)]
    oversized_doc = document(40, generate_text(0, 9_000, "east"))
    single_example_model = fit(spark, examples, labels, max_examples=1)
    byte_limited_model = fit(spark, [oversized_doc, *examples], labels, max_bytes=5_000)
    nonzero_counts = [
        np.count_nonzero(m.embeddings)
        for m in (single_example_model, byte_limited_model, model)
    ]
    assert 0 < nonzero_counts[0] < nonzero_counts[1] < nonzero_counts[2]


def test_untrained_model_accepts_all_documents(spark, odd, empty):
    untrained_model = fit(spark, [], [])
    assert {
        (row.score, row.predicted)
        for row in score_quality(odd, untrained_model).collect()
    } == {(0.5, 1)}
    assert collect_checked(score_quality(empty, untrained_model)) == []
