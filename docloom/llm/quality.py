"""A supervised quality classifier over hashed subword embeddings.

Each document is represented by the mean embedding of its words, word bigrams and character n-grams.
A softmax layer classifies that vector as high or low quality, and the embeddings and the layer are
trained jointly by stochastic gradient descent. See Joulin et al., "Bag of tricks for efficient text
classification" (EACL 2017).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, xxhash64

from docloom.llm.corpus import map_texts, text_bytes, with_fields
from docloom.llm.vectors import (
    GOLDEN_RATIO_64,
    Words,
    code_points,
    decoded,
    segment_sums,
)
from docloom.operators.joins import salted_join

_BUCKET_BITS = 18
_NO_FEATURE = 2**_BUCKET_BITS
_CHARACTER_NGRAM_SIZES = (2, 3, 4)
_CHUNK_BYTES = 2**18
_ACCEPT_THRESHOLD = 0.5
_MAX_EXAMPLE_SHARE = 1 / 8


@dataclass(frozen=True)
class QualityModel:
    """One embedding per hash bucket, plus the weights and biases of the two-class output layer."""

    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 6_000,
    max_bytes: int = 2**24,
    dimensions: int = 8,
    steps: int = 15_000,
    learning_rate: float = 0.1,
) -> QualityModel:
    """Train on the documents labelled 0 or 1 in `labels` (`doc_id`, `quality`).

    Sampling is deterministic: examples are taken in hash order, up to `max_examples` rows or
    `max_bytes` of untruncated text. Texts larger than an eighth of `max_bytes` are skipped.
    Null labels, null ids and ids with conflicting labels are ignored, and rows are deduplicated.
    With no training examples, the model scores every text 0.5.
    """
    sample = _sample_training_data(documents, labels, max_examples, max_bytes)
    texts = sample["text"].combine_chunks()
    feature_bags = [_bag_of_features(texts[i : i + 1]) for i in range(len(texts))]
    return _train_sgd(
        feature_bags, sample["quality"].to_pylist(), dimensions, steps, learning_rate
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score`, the probability of high quality, and `predicted`, 1 if `score` >= 0.5, else 0.

    Only the `text` column affects the score. Null text is treated as empty.
    """
    return with_fields(documents, _predict_quality(documents, model))


def drop_low_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Keep only the documents that `score_quality` predicts to be high quality, unchanged."""
    return documents.filter(_predict_quality(documents, model)["predicted"] == 1)


def _predict_quality(documents: DataFrame, model: QualityModel) -> Column:
    """Return a struct column with `score` and `predicted`.

    Averaging commutes with the linear output layer, so each embedding is reduced to log-odds first.
    """
    log_odds = np.append(
        model.embeddings @ (model.weights[1] - model.weights[0]), np.float32(0)
    )
    broadcast_log_odds = documents.sparkSession.sparkContext.broadcast(log_odds)
    bias = float(model.biases[1] - model.biases[0])

    def classify(texts: pa.Array) -> pa.Array:
        log_odds_sum, feature_count = np.zeros((2, len(texts)))
        for buckets, offsets in _extract_features(texts):
            log_odds_sum += segment_sums(
                broadcast_log_odds.value.take(buckets), offsets
            )
            feature_count += segment_sums(buckets != _NO_FEATURE, offsets, np.int64)
        score = 0.5 + 0.5 * np.tanh((log_odds_sum / feature_count + bias) / 2)
        predicted = (score >= _ACCEPT_THRESHOLD).astype(np.int32)
        return pa.StructArray.from_arrays([score, predicted], ["score", "predicted"])

    return map_texts(documents, classify, "score double, predicted int", _CHUNK_BYTES)


def _extract_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hash buckets of all texts and the per-text offsets, once per feature type."""
    words = Words.of(texts)
    hashes = words.hashes()
    yield _buckets(hashes, words.offsets, 1), words.offsets
    # Hash bigrams by difference so that all repeated-word bigrams ("the the") share one bucket.
    yield _buckets(hashes - np.roll(hashes, 1), words.offsets, 2), words.offsets
    codepoints, offsets = code_points([f" {text} " for text in decoded(texts)])
    hashes = codepoints.astype(np.uint64)
    for ngram_size in range(2, max(_CHARACTER_NGRAM_SIZES) + 1):
        hashes = np.roll(hashes, 1) * GOLDEN_RATIO_64 + codepoints
        if ngram_size in _CHARACTER_NGRAM_SIZES:
            yield _buckets(hashes, offsets, ngram_size), offsets


def _buckets(hashes: np.ndarray, offsets: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return the bucket of the n-gram ending at each position, masking any that span texts."""
    buckets = (hashes * GOLDEN_RATIO_64 >> (64 - _BUCKET_BITS)).view(np.int64)
    boundary_indices = (offsets[:-1, None] + np.arange(ngram_size - 1)).ravel()
    buckets[boundary_indices[boundary_indices < len(buckets)]] = _NO_FEATURE
    return buckets


def _bag_of_features(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct feature buckets of a single text and their relative frequencies."""
    buckets = np.concatenate([buckets for buckets, _ in _extract_features(text)])
    distinct_buckets, counts = np.unique(
        buckets[buckets != _NO_FEATURE], return_counts=True
    )
    return distinct_buckets.astype(np.int32), (counts / counts.sum()).astype(np.float32)


def _sample_training_data(
    documents: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> pa.Table:
    """Sample examples using ids, hashes and sizes, so only the selected texts are shuffled."""
    consistent_labels_df = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("highest"))
        .filter("quality = highest")
    )
    texts_df = documents.select(
        "doc_id", text_bytes().alias("text"), xxhash64("doc_id", "text").alias("draw")
    )
    sizes_df = texts_df.select("doc_id", "draw", length("text").alias("size"))
    consistent_labels_df = consistent_labels_df.select(
        col("doc_id").cast(sizes_df.schema["doc_id"].dataType), "quality"
    )
    selected_df = (
        salted_join(sizes_df, consistent_labels_df, ["doc_id"])
        .filter(col("size") <= max_bytes * _MAX_EXAMPLE_SHARE)
        .distinct()
        .orderBy("draw")
        .limit(max_examples)
        .withColumn("bytes_so_far", F.sum("size").over(Window.orderBy("draw")))
        .filter(col("bytes_so_far") <= max_bytes)
    )
    sample_df = texts_df.join(broadcast(selected_df), ["doc_id", "draw"]).select(
        "draw", "text", "quality"
    )
    return sample_df.distinct().toArrow().sort_by("draw")


def _train_sgd(
    feature_bags: Sequence[tuple[np.ndarray, np.ndarray]],
    labels: Sequence[int],
    dimensions: int,
    steps: int,
    learning_rate: float,
) -> QualityModel:
    """Minimise cross-entropy with single-example SGD and linear learning rate decay."""
    rng = np.random.default_rng(0)
    embeddings = np.zeros((_NO_FEATURE, dimensions), np.float32)
    weights = rng.normal(0, dimensions**-0.5, (2, dimensions)).astype(np.float32)
    biases = np.zeros(2, np.float32)
    if not feature_bags:
        return QualityModel(embeddings, weights, biases)
    # Scale up embedding updates, since averaging over many features dilutes each gradient step.
    gradient_scale = 1 / float(
        np.median([frequencies @ frequencies for _, frequencies in feature_bags])
    )
    for step, example_index in enumerate(rng.integers(len(feature_bags), size=steps)):
        buckets, frequencies = feature_bags[example_index]
        vectors = embeddings.take(buckets, axis=0)
        hidden = frequencies @ vectors
        logits = weights @ hidden + biases
        error = np.exp(logits - logits.max())
        error /= error.sum()
        error[labels[example_index]] -= 1
        error *= learning_rate * (1 - step / steps)
        embeddings[buckets] = vectors - np.outer(
            frequencies, gradient_scale * (error @ weights)
        )
        weights -= np.outer(error, hidden)
        biases -= error
    return QualityModel(embeddings, weights, biases)
