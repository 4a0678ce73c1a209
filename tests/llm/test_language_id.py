"""Test language model normalization, held-out accuracy and rejection of unknown languages."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from docloom.llm import queries
from docloom.llm.language_id import (
    KneserNey,
    extract_character_ngrams,
    fit_language_models,
    identify_language,
    compute_ngram_probabilities,
)
from tests.llm.samples import (
    collect_checked,
    document,
    create_documents_df,
    generate_text,
)
from tests.support import rows

TRAINED_LANGUAGES = ("north", "south")


@pytest.fixture(scope="module")
def training(spark):
    documents = [
        document(n, generate_text(n, 40, lang), lang)
        for n in range(400)
        for lang in TRAINED_LANGUAGES
    ]
    edge_cases = [
        document(1, None, "silent"),
        document(2, "12", "silent"),
        document(3, "words", None),
    ]
    return create_documents_df(spark, documents + edge_cases)


@pytest.fixture(scope="module")
def languages(training):
    return fit_language_models(training)


@pytest.fixture(scope="module")
def bounded(training):
    return fit_language_models(training, max_ngrams=100)


def extract_ngrams(text):
    return extract_character_ngrams(pa.array([text.encode()]))[0]


def test_held_out_accuracy_on_sample_documents(spark, data_dir, sample_documents):
    labels = {doc.doc_id: doc.lang for doc in sample_documents}
    predictions = queries.predicted_languages(spark, data_dir).collect()
    assert len(predictions) == len(labels) and all(
        0 <= row.score <= 1 for row in predictions
    )
    held_out = [row for row in predictions if row.held_out]
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.98 * len(
        held_out
    )
    assert sum(row.rejected for row in held_out) <= 0.05 * len(held_out)


def test_probabilities_sum_to_one_for_each_context():
    model = KneserNey.fit(
        *np.unique(extract_ngrams(generate_text(0, 500)), return_counts=True)
    )
    for context in extract_ngrams("thing zzz") >> 16 << 16:
        all_continuations = context + np.arange(2**16, dtype=np.uint64)
        assert compute_ngram_probabilities(
            [model], all_continuations
        ).sum() == pytest.approx(1, abs=1e-5)


def test_lower_orders_use_continuation_counts():
    model = KneserNey.fit(
        *np.unique(extract_ngrams("abcx " * 50 + "ay by cy"), return_counts=True)
    )
    unseen_context_ngrams = np.array(
        [extract_ngrams("qqqx")[3], extract_ngrams("qqqy")[3]]
    )
    frequent_prob, many_contexts_prob = compute_ngram_probabilities(
        [model], unseen_context_ngrams
    )[0]
    assert many_contexts_prob > frequent_prob


def test_rejects_unknown_language(spark, languages):
    assert (
        tuple(languages.models) == tuple(sorted(languages.limits)) == TRAINED_LANGUAGES
    )
    held_out = [
        document(0, generate_text(999, 300, lang), lang)
        for lang in (*TRAINED_LANGUAGES, "east")
    ]
    north, south, east = identify_language(
        create_documents_df(spark, held_out), languages
    ).collect()
    for row in (north, south):
        assert row.lang_pred == row.lang and row.score > 0.99 and not row.rejected
    assert east.lang_pred in TRAINED_LANGUAGES and east.score < 0.01 and east.rejected


def test_edge_case_documents(odd, odd_documents, languages):
    predictions = collect_checked(identify_language(odd, languages))
    assert len(predictions) == len(odd_documents)
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            row.lang_pred in (TRAINED_LANGUAGES if has_letter else ["und"])
            and 0 <= row.score <= 1
        )


def test_small_max_ngrams_does_not_change_predictions(odd, languages, bounded):
    predictions = collect_checked(identify_language(odd, bounded))
    assert Counter(predictions) == Counter(identify_language(odd, languages).collect())
    assert bounded.limits == languages.limits


def test_rare_symbols_and_ties_without_broadcast(spark):
    texts = {
        "north": "abab abc 한국어 𝐀",
        "twin": "abab abc 한국어 𝐀",
        "south": "ña ña ñaq 語語",
    }
    train_df = create_documents_df(
        spark, [document(0, text, lang) for lang, text in texts.items()]
    )
    test_df = create_documents_df(
        spark, [document(0, text) for text in ("한국", "語", "abc q", "ж", "𝐀", None)]
    )
    join_rows = identify_language(
        test_df, fit_language_models(train_df, max_ngrams=0)
    ).collect()
    broadcast_rows = identify_language(test_df, fit_language_models(train_df)).collect()
    assert Counter(join_rows) == Counter(broadcast_rows)
    assert {row.lang_pred for row in join_rows} == {"north", "south", "und"}


def test_broadcast_size_respects_max_ngrams(bounded):
    assert tuple(bounded.models) == TRAINED_LANGUAGES
    assert all(40 < len(costs) <= 50 for costs in bounded.models.common_costs)


def test_empty_input_with_stored_models(empty, bounded):
    assert collect_checked(identify_language(empty, bounded)) == []


def test_empty_input_or_training_set(odd, odd_documents, empty, languages):
    assert collect_checked(identify_language(empty, languages)) == []
    predictions_df = identify_language(odd, fit_language_models(empty))
    assert rows(predictions_df, "lang_pred", "score") == {
        ("und", 0): len(odd_documents)
    }
