"""Language identification using interpolated Kneser-Ney character models.

Texts are normalised to lower-case letters and single spaces. Spark counts the character 4-grams of
all training documents, and each language's model is stored as sorted arrays of hashes. A text is
assigned the language with the lowest cross-entropy per character. Documents held out from an
initial fit calibrate a cross-entropy threshold for each language, and texts above that threshold
are marked as rejected.

Models that are too large to broadcast are fitted in Spark and stored in a table. In that case, the
costs (scaled negative log probabilities) of the most frequent 4-grams are broadcast, and the rest
are scored with a join. Costs are integers, so sums and predictions don't depend on summation order.
"""

import sys
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    rint,
    sha2,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from docloom.llm.corpus import (
    map_texts,
    pack_row,
    stored_steps,
    text_bytes,
    unpack_row,
    with_fields,
)
from docloom.llm.vectors import (
    chunk_batches,
    code_points,
    decoded,
    list_array,
    mix64,
    lengths_to_offsets,
    segment_sums,
)
from docloom.operators.joins import salted_join
from docloom.operators.reshape import union_all
from docloom.runtime.scratch import Scratch, materialize

UNDETERMINED = "und"
# An n-gram is packed into one integer, 16 bits per symbol, with the last symbol in the lowest bits.
_NGRAM_ORDER = 4
_SYMBOL_BITS = 16
_SPACE = ord(" ")
_CALIBRATION_FOLDS = 10
_MIN_CALIBRATION_TEXTS = 20
_CHUNK_BYTES = 2**21
_COUNTS_PER_FLUSH = 2**21
_COST_PER_BIT = 2**24
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, cross_entropy double, rejected boolean"
)


@dataclass(frozen=True)
class _HashedValues:
    """A lookup table from n-grams to floats, stored as parallel arrays sorted by hash."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, ngrams: np.ndarray, values: np.ndarray) -> "_HashedValues":
        hashes = mix64(ngrams)
        sort_order = hashes.argsort()
        return cls(hashes[sort_order], values[sort_order].astype(np.float32))

    def get(self, ngrams: np.ndarray, default: float) -> np.ndarray:
        hashes = mix64(ngrams)
        indices = self.hashes.searchsorted(hashes).clip(max=len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


@dataclass(frozen=True)
class KneserNey:
    """A Kneser-Ney model for one language and n-gram order, backing off to the next lower order.

    An n-gram's probability is its discounted probability given its context (`shares`), plus the
    context's backoff weight (`left_over`) times the lower-order probability. Lower orders use
    continuation counts: the number of distinct symbols seen before the n-gram.
    """

    order: int
    shares: _HashedValues
    left_over: _HashedValues
    lower: "KneserNey | None"

    @classmethod
    def fit(
        cls, ngrams: np.ndarray, counts: np.ndarray, order: int = _NGRAM_ORDER
    ) -> "KneserNey":
        n1 = np.count_nonzero(counts == 1)
        n2 = np.count_nonzero(counts == 2)
        discount = n1 / (n1 + 2 * n2) if n1 and n2 else 0.5
        contexts, context_indices = np.unique(
            ngrams >> _SYMBOL_BITS, return_inverse=True
        )
        totals = np.bincount(context_indices, counts)
        num_successors = np.bincount(context_indices)
        lower_model = None
        if order > 1:
            lower_model = cls.fit(
                *np.unique(_ngram_contexts(ngrams, order), return_counts=True),
                order - 1,
            )
        discounted_probs = _HashedValues.of(
            ngrams, (counts - discount) / totals[context_indices]
        )
        return cls(
            order,
            discounted_probs,
            _HashedValues.of(contexts, discount * num_successors / totals),
            lower_model,
        )


def compute_ngram_probabilities(
    models: list[KneserNey], ngrams: np.ndarray
) -> np.ndarray:
    """Return the probability of each n-gram's last symbol given its context, one row per model."""
    order = models[0].order
    lower_probs = 2.0**-_SYMBOL_BITS
    if order > 1:
        suffixes, inverse = np.unique(
            _ngram_contexts(ngrams, order), return_inverse=True
        )
        lower_probs = compute_ngram_probabilities(
            [model.lower for model in models], suffixes
        )[:, inverse]
    contexts, inverse = np.unique(ngrams >> _SYMBOL_BITS, return_inverse=True)
    backoff_weights = np.array(
        [model.left_over.get(contexts, 1.0) for model in models], np.float64
    )
    return (
        np.array([model.shares.get(ngrams, 0.0) for model in models])
        + backoff_weights[:, inverse] * lower_probs
    )


@dataclass(frozen=True)
class StoredModels:
    """The `KneserNey` weights for all languages, stored in a table of arbitrary size.

    `common` is a sorted array of the most frequent 4-grams, and `common_costs` holds their costs,
    one row per language. Iteration yields the language names, as with a dictionary of models.
    """

    names: list[str]
    weights: DataFrame
    common: np.ndarray
    common_costs: np.ndarray

    @classmethod
    def fit(
        cls,
        counts_df: DataFrame,
        max_ngrams: int,
        materialize_fn: Callable[[DataFrame], DataFrame],
    ) -> "StoredModels":
        """Fit from the count `n` per `lang` and `gram`, writing the table with `materialize_fn`."""
        names = sorted(
            name for (name,) in counts_df.select("lang").distinct().collect()
        )
        with Scratch(counts_df.sparkSession) as scratch:
            weights_df = materialize_fn(_compute_weights(counts_df, scratch))
            common_df = scratch.materialize(
                _most_frequent_ngrams(counts_df, max_ngrams // len(names))
            )
            cost_table = _compute_ngram_costs(common_df, weights_df).toArrow()
        ngrams = cost_table["gram"].to_numpy().view(np.uint64)
        costs = _to_cost_matrix(cost_table["costs"].combine_chunks(), len(names))
        sort_order = ngrams.argsort()
        return cls(names, weights_df, ngrams[sort_order], costs[:, sort_order])

    def __iter__(self) -> Iterator[str]:
        return iter(self.names)


@dataclass(frozen=True)
class LanguageModels:
    """Per-language models and the cross-entropy thresholds above which texts are rejected."""

    models: dict[str, KneserNey] | StoredModels
    limits: dict[str, float]


def fit_language_models(
    documents: DataFrame, reject_rate: float = 0.01, max_ngrams: int = 2_000_000
) -> LanguageModels:
    """Train on all rows with a non-null `lang` and at least one letter in `text`.

    Thresholds are calibrated to reject about `reject_rate` of a language's unseen texts; languages
    with too few calibration texts get no threshold. `max_ngrams` caps the number of 4-grams
    broadcast across all languages. Models keep every 4-gram, so it doesn't affect cross-entropy.
    """
    is_calibration = pmod(xxhash64("text"), lit(_CALIBRATION_FOLDS)) == 0
    labelled_df = documents.filter("lang IS NOT NULL").select(
        col("lang").cast("string"),
        is_calibration.alias("calibrating"),
        text_bytes().alias("text"),
    )
    with stored_steps(documents.sparkSession) as scratch:
        counts_df = scratch.materialize(
            labelled_df.mapInArrow(
                _count_ngrams, "lang string, calibrating boolean, gram bigint, n bigint"
            )
            .groupBy("lang", "gram")
            .agg(
                expr("sum(n) AS total"), expr("sum(if(calibrating, 0, n)) AS first_fit")
            )
        )
        initial_models = _fit_models(
            counts_df, "first_fit", max_ngrams, scratch.materialize
        )
        calibration_df = identify_language(
            labelled_df.filter("calibrating"), LanguageModels(initial_models, {})
        )
        entropy_if_correct = when(col("lang") == col("lang_pred"), col("cross_entropy"))
        quantile = approx_percentile(entropy_if_correct, 1 - reject_rate)
        threshold = when(count(entropy_if_correct) >= _MIN_CALIBRATION_TEXTS, quantile)
        thresholds = dict(
            calibration_df.groupBy("lang")
            .agg(threshold.alias("limit"))
            .dropna()
            .collect()
        )
        return LanguageModels(
            _fit_models(counts_df, "total", max_ngrams, materialize), thresholds
        )


def identify_language(
    documents: DataFrame, language_models: LanguageModels
) -> DataFrame:
    """Add language prediction columns to each document.

    - `lang_pred`: the language with the lowest cross-entropy, with ties broken by name;
    - `cross_entropy`: that cross-entropy, in bits per character;
    - `rejected`: whether it exceeds the language's threshold, suggesting a different language;
    - `score`: the language's posterior probability, penalised by any excess over the threshold.

    Null texts and texts without letters are labelled `und` and rejected, with score 0 and null
    cross-entropy. The same applies to all texts if no language was trained.
    """
    if isinstance(language_models.models, StoredModels):
        return _identify_by_join(
            documents, language_models.models, language_models.limits
        )
    broadcast_models = documents.sparkSession.sparkContext.broadcast(language_models)
    prediction = map_texts(
        documents,
        lambda texts: _classify(texts, broadcast_models.value),
        _PREDICTION_SCHEMA,
        _CHUNK_BYTES,
    )
    return with_fields(documents, prediction)


def extract_character_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each symbol of each text, and the per-text offsets.

    Texts are padded with leading spaces and one trailing space. Texts without letters yield no
    n-grams.
    """
    symbol_table, is_letter = _build_symbol_table()
    codepoints, offsets = code_points(
        [f"{' ' * (_NGRAM_ORDER - 1)}{text} " for text in decoded(texts)]
    )
    symbols = symbol_table.take(codepoints)
    has_letter = segment_sums(is_letter.take(codepoints), offsets, np.int64) > 0
    scored_mask = (symbols != _SPACE) | (np.roll(symbols, 1) != _SPACE)
    scored_mask &= has_letter.repeat(np.diff(offsets))
    context_mask = scored_mask.copy()
    context_mask[offsets[:-1, None] + np.arange(_NGRAM_ORDER - 1)] = True
    symbols = symbols[context_mask].astype(np.uint64)
    ngrams = symbols.copy()
    for lag in range(1, _NGRAM_ORDER):
        ngrams[lag:] |= symbols[:-lag] << (lag * _SYMBOL_BITS)
    return ngrams[scored_mask[context_mask]], lengths_to_offsets(
        segment_sums(scored_mask, offsets, np.int64)
    )


@cache
def _build_symbol_table() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup arrays that give each code point's symbol and whether it is a letter.

    Letters and marks map to lower case. The few that exceed 16 bits share the surrogate range.
    """
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    major_categories = np.fromiter(categories, "S1", sys.maxunicode + 1)
    letters_and_marks = np.flatnonzero(
        (major_categories == b"L") | (major_categories == b"M")
    )
    lowercase = np.array(
        [ord(chr(codepoint).lower()[0]) for codepoint in letters_and_marks.tolist()]
    )
    symbols = np.full(len(major_categories), _SPACE, np.uint16)
    symbols[letters_and_marks] = np.where(
        lowercase < 2**_SYMBOL_BITS, lowercase, 0xD800 + lowercase % 0x800
    )
    return symbols, major_categories == b"L"


def _ngram_contexts(ngrams: np.ndarray, order: int) -> np.ndarray:
    return ngrams & np.uint64(2 ** (_SYMBOL_BITS * (order - 1)) - 1)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the n-grams in a partition, pre-aggregating before the shuffle."""

    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        keys = ["lang", "calibrating", "gram"]
        table = (
            pa.concat_tables(tables)
            .group_by(keys, use_threads=False)
            .aggregate([("n", "sum")])
        )
        return table.select([*keys, "n_sum"]).rename_columns([*keys, "n"]).to_batches()

    partial_counts = []
    for batch in chunk_batches(batches, _CHUNK_BYTES):
        indexed_table = pa.table(batch).append_column(
            "row", pa.array(np.arange(len(batch)))
        )
        groups = indexed_table.group_by(["lang", "calibrating"], use_threads=False)
        for group in groups.aggregate([("row", "list")]).to_pylist():
            ngrams, _ = extract_character_ngrams(
                batch["text"].take(group.pop("row_list"))
            )
            ngrams, counts = np.unique(ngrams, return_counts=True)
            key_columns = {
                name: pa.repeat(value, len(ngrams)) for name, value in group.items()
            }
            partial_counts.append(
                pa.table({**key_columns, "gram": ngrams.view(np.int64), "n": counts})
            )
        if sum(map(len, partial_counts)) >= _COUNTS_PER_FLUSH:
            yield from merge_counts(partial_counts)
            partial_counts = []
    if partial_counts:
        yield from merge_counts(partial_counts)


def _fit_models(
    counts_df: DataFrame,
    count_col: str,
    max_ngrams: int,
    materialize_fn: Callable[[DataFrame], DataFrame],
) -> dict[str, KneserNey] | StoredModels:
    observed_df = counts_df.select("lang", "gram", col(count_col).alias("n")).filter(
        "n > 0"
    )
    if observed_df.count() > max_ngrams:
        return StoredModels.fit(observed_df, max_ngrams, materialize_fn)
    table, models = observed_df.toArrow(), {}
    for language in sorted(table["lang"].unique().to_pylist()):
        language_counts = table.filter(pc.field("lang") == language)
        ngrams = language_counts["gram"].to_numpy().view(np.uint64)
        models[language] = KneserNey.fit(ngrams, language_counts["n"].to_numpy())
    return models


def _ngram_suffix_sql(order: int) -> str:
    """Return a SQL expression for the last `order` symbols of `gram`."""
    return (
        "gram" if order == _NGRAM_ORDER else f"gram & {2 ** (_SYMBOL_BITS * order) - 1}"
    )


def _compute_weights(counts_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Compute a `weight` per `lang`, `slot` and `key`; the Spark equivalent of `KneserNey.fit`.

    `slot` is the n-gram order for discounted probabilities, and the negated order for the backoff
    weights of their contexts.
    """
    count_dfs = [counts_df.withColumn("slot", lit(_NGRAM_ORDER))]
    for order in range(_NGRAM_ORDER - 1, 0, -1):
        by_suffix = count_dfs[-1].groupBy(
            "lang", expr(_ngram_suffix_sql(order)).alias("gram")
        )
        continuations_df = by_suffix.agg(count("*").alias("n")).withColumn(
            "slot", lit(order)
        )
        count_dfs.append(scratch.materialize(continuations_df))
    ngrams_df = union_all(count_dfs).withColumn(
        "context", shiftrightunsigned("gram", _SYMBOL_BITS)
    )
    n1 = count_if(col("n") == 1)
    n2 = count_if(col("n") == 2)
    discount = when((n1 > 0) & (n2 > 0), n1 / (n1 + 2 * n2)).otherwise(0.5)
    discounts_df = ngrams_df.groupBy("lang", "slot").agg(discount.alias("discount"))
    contexts_df = scratch.materialize(
        ngrams_df.groupBy("lang", "slot", "context")
        .agg(F.sum("n").alias("total"), count("*").alias("followers"))
        .join(broadcast(discounts_df), ["lang", "slot"])
    )
    discounted_probs_df = ngrams_df.join(
        contexts_df, ["lang", "slot", "context"]
    ).selectExpr(
        "lang", "slot", "gram AS key", "float((n - discount) / total) AS weight"
    )
    backoff_weights_df = contexts_df.selectExpr(
        "lang",
        "-slot AS slot",
        "context AS key",
        "float(discount * followers / total) AS weight",
    )
    return discounted_probs_df.unionByName(backoff_weights_df)


def _most_frequent_ngrams(counts_df: DataFrame, limit: int) -> DataFrame:
    """Return at most `limit` top n-grams, using a count histogram that is always small."""
    totals_df = counts_df.groupBy("gram").agg(F.sum("n").alias("n"))
    for frequency, num_ngrams in sorted(
        totals_df.groupBy("n").count().collect(), reverse=True
    ):
        limit -= num_ngrams
        if limit < 0:
            return totals_df.filter(col("n") > frequency).select("gram")
    return totals_df.select("gram")


def _compute_ngram_costs(ngrams_df: DataFrame, weights_df: DataFrame) -> DataFrame:
    """Compute `costs`, ordered by language name, for each distinct `gram`, including unseen ones.

    Every language has a weight for the empty context, so the inner join never drops a language.
    """
    key_exprs = []
    probability = lit(2.0**-_SYMBOL_BITS)
    for order in range(1, _NGRAM_ORDER + 1):
        context_sql = f"shiftrightunsigned({_ngram_suffix_sql(order)}, {_SYMBOL_BITS})"
        key_exprs += [
            f"{order}, {_ngram_suffix_sql(order)}",
            f"{-order}, {context_sql}",
        ]
        discounted_prob = expr(
            f"coalesce(double(max(weight) FILTER (WHERE slot = {order})), 0D)"
        )
        backoff_weight = expr(
            f"coalesce(double(max(weight) FILTER (WHERE slot = {-order})), 1D)"
        )
        probability = discounted_prob + backoff_weight * probability
    lookup_keys_df = ngrams_df.selectExpr(
        "gram", f"stack({len(key_exprs)}, {', '.join(key_exprs)}) AS (slot, key)"
    )
    return (
        salted_join(lookup_keys_df, weights_df, ["slot", "key"])
        .groupBy("gram", "lang")
        .agg(rint(-log2(probability) * _COST_PER_BIT).cast("bigint").alias("cost"))
        .groupBy("gram")
        .agg(sort_array(collect_list(struct("lang", "cost")))["cost"].alias("costs"))
    )


def _to_cost_matrix(costs: pa.Array, num_languages: int) -> np.ndarray:
    """Convert lists of per-language costs to a matrix with one row per language."""
    return costs.flatten().to_numpy().reshape(-1, num_languages).T


def _identify_by_join(
    documents: DataFrame, models: StoredModels, thresholds: dict[str, float]
) -> DataFrame:
    languages = models.names

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict(costs: pa.Array, lengths: pa.Array) -> pa.Array:
        return _predict_from_costs(
            _to_cost_matrix(costs, len(languages)),
            lengths.to_numpy(),
            languages,
            thresholds,
        )

    packed_df = documents.select(pack_row(), sha2(text_bytes(), 256).alias("digest"))
    with stored_steps(documents.sparkSession) as scratch:
        costs_df = _compute_text_costs(
            packed_df.select("digest", "row.text"), models, scratch
        )
        predictions_df = materialize(
            costs_df.select("digest", predict("costs", "length").alias("verdict"))
        )
    new_columns = {
        name: col("verdict")[name]
        for name in predictions_df.schema["verdict"].dataType.names
    }
    return unpack_row(
        salted_join(packed_df, predictions_df, ["digest"], "left"), new_columns
    )


def _compute_text_costs(
    texts_df: DataFrame, models: StoredModels, scratch: Scratch
) -> DataFrame:
    """Compute the n-gram count (`length`) and per-language total `costs` per distinct `digest`."""
    broadcast_costs = texts_df.sparkSession.sparkContext.broadcast(
        (models.common, models.common_costs)
    )
    schema = "length bigint, common_costs array<bigint>, rare array<bigint>"
    partial_costs = map_texts(
        texts_df,
        lambda chunk: _split_common_and_rare_ngrams(chunk, *broadcast_costs.value),
        schema,
        _CHUNK_BYTES,
    )
    partial_costs_df = scratch.materialize(
        texts_df.select("digest", partial_costs.alias("part"))
        .dropDuplicates(["digest"])
        .select("digest", "part.*", monotonically_increasing_id().alias("id"))
    )
    rare_ngrams_df = partial_costs_df.select("id", explode("rare").alias("gram"))
    ngram_costs_df = scratch.materialize(
        _compute_ngram_costs(
            scratch.materialize(rare_ngrams_df.select("gram").distinct()),
            models.weights,
        )
    )
    cost_sums = array(*(F.sum(col("costs")[i]) for i in range(len(models.names))))
    rare_costs_df = (
        salted_join(rare_ngrams_df, ngram_costs_df, ["gram"])
        .groupBy("id")
        .agg(cost_sums.alias("rare_costs"))
    )
    total_costs = coalesce(
        zip_with("common_costs", "rare_costs", lambda a, b: a + b), "common_costs"
    )
    return partial_costs_df.join(rare_costs_df, "id", "left").select(
        "digest", "length", total_costs.alias("costs")
    )


def _extract_distinct_ngrams(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Dictionary-encode `extract_character_ngrams` as distinct n-grams, indices and offsets."""
    ngrams, offsets = extract_character_ngrams(texts)
    encoded = pc.dictionary_encode(pa.array(ngrams))
    return (
        encoded.dictionary.to_numpy(),
        encoded.indices.to_numpy().astype(np.int64),
        offsets,
    )


def _sum_costs_per_text(
    costs: np.ndarray, indices: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    return np.array(
        [
            segment_sums(language_costs.take(indices), offsets, np.int64)
            for language_costs in costs
        ]
    )


def _split_common_and_rare_ngrams(
    texts: pa.Array, common_ngrams: np.ndarray, common_costs: np.ndarray
) -> pa.Array:
    """Return each text's n-gram count, the total costs of its common n-grams, and its rare ones."""
    ngrams, indices, offsets = _extract_distinct_ngrams(texts)
    common_indices = common_ngrams.searchsorted(ngrams)
    is_common = common_ngrams.searchsorted(ngrams, "right") > common_indices
    costs = np.zeros((len(common_costs), len(ngrams)), np.int64)
    costs[:, is_common] = common_costs[:, common_indices[is_common]]
    cost_sums = _sum_costs_per_text(costs, indices, offsets)
    is_rare = ~is_common.take(indices)
    rare_offsets = lengths_to_offsets(segment_sums(is_rare, offsets, np.int64))
    columns = {
        "length": np.diff(offsets),
        "common_costs": list_array(
            cost_sums.T.ravel(), np.arange(len(offsets)) * len(cost_sums)
        ),
        "rare": list_array(ngrams[indices[is_rare]].view(np.int64), rare_offsets),
    }
    return pa.record_batch(columns).to_struct_array()


def _classify(texts: pa.Array, language_models: LanguageModels) -> pa.Array:
    if not language_models.models:
        return _predict_from_costs(
            np.zeros((1, len(texts))), np.zeros(len(texts)), [UNDETERMINED], {}
        )
    ngrams, indices, offsets = _extract_distinct_ngrams(texts)
    probabilities = compute_ngram_probabilities(
        list(language_models.models.values()), ngrams
    )
    costs = _sum_costs_per_text(
        np.rint(-np.log2(probabilities) * _COST_PER_BIT).astype(np.int64),
        indices,
        offsets,
    )
    return _predict_from_costs(
        costs, np.diff(offsets), list(language_models.models), language_models.limits
    )


def _predict_from_costs(
    costs: np.ndarray,
    lengths: np.ndarray,
    languages: list[str],
    thresholds: dict[str, float],
) -> pa.Array:
    """Predict languages from a (language, text) cost matrix and each text's n-gram count."""
    bits = costs / _COST_PER_BIT
    best_indices = bits.argmin(axis=0)
    min_bits = bits.min(axis=0)
    is_undetermined = lengths == 0
    cross_entropy = min_bits / lengths.clip(min=1)
    max_cross_entropy = np.array(
        [thresholds.get(language, np.inf) for language in languages]
    )
    excess = (cross_entropy - max_cross_entropy[best_indices]).clip(min=0)
    score = np.exp2(-excess) / sum(np.exp2(min_bits - bits))
    predictions = {
        "lang_pred": np.where(
            is_undetermined, UNDETERMINED, np.array(languages)[best_indices]
        ),
        "score": np.where(is_undetermined, 0.0, score),
        "cross_entropy": pa.array(cross_entropy, mask=is_undetermined),
        "rejected": is_undetermined | (excess > 0),
    }
    return pa.record_batch(predictions).to_struct_array()
