"""A decision-list classifier that stores its model in a DataFrame so it scales with the data.

Each text maps to an array of features (`clue`). A feature's position in the array is its `slot`,
such as "second-to-last word". Each feature seen in training becomes a rule that predicts its most
frequent label, and the matching rule with the highest confidence (`trust`) wins. The accuracy of a
rule with few examples is smoothed towards the overall accuracy of its slot.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    broadcast,
    col,
    count,
    expr,
    least,
    lit,
    posexplode,
    sqrt,
)

from docloom.operators.joins import salted_join
from docloom.runtime.scratch import materialize

FeatureExtractor = Callable[[Column], Column]

# Features beyond this position share the last slot, which bounds the size of the slot table.
_LAST_SLOT = 31
# Smoothing strength: the slot's prior accuracy counts as this many examples of the rule itself.
_SLOT_WEIGHT = 20.0
_FEATURE_KEY = ["clue", "slot"]


def learn_rules(examples: DataFrame, extractor: FeatureExtractor) -> DataFrame:
    """Learn rules (`clue`, `slot`, `prediction`, `trust`) from rows of `text` and `label`.

    One example is excluded from each rule's counts, since it would trivially agree with the rule.
    `trust` is the estimated accuracy minus its standard error.
    """
    weighted = examples.groupBy("text", "label").agg(count("*").alias("votes"))
    votes = (
        _explode_features(weighted, extractor)
        .groupBy(*_FEATURE_KEY, "label")
        .agg(F.sum("votes").alias("votes"))
    )
    rules = materialize(
        votes.groupBy(*_FEATURE_KEY).agg(
            expr("min_by(label, (-votes, label)) AS prediction"),
            expr("max(votes) - 1 AS hits"),
            expr("sum(votes) - 1 AS trials"),
        )
    )
    slot_priors = rules.groupBy("slot").agg(
        expr("sum(hits) / (sum(trials) + 2) AS record")
    )
    smoothed_trials = col("trials") + _SLOT_WEIGHT
    accuracy = (col("hits") + _SLOT_WEIGHT * col("record")) / smoothed_trials
    confidence = accuracy - sqrt(accuracy * (1 - accuracy) / smoothed_trials)
    return rules.join(broadcast(slot_priors), "slot").select(
        *_FEATURE_KEY, "prediction", confidence.alias("trust")
    )


def predict(df: DataFrame, rules: DataFrame, extractor: FeatureExtractor) -> DataFrame:
    """Add a `prediction` for each row's `text`. It is null only if there are no rules."""
    texts = df.select("text").distinct()
    matched = salted_join(
        _explode_features(texts, extractor),
        rules,
        _FEATURE_KEY,
        like=_explode_features(df, extractor),
    )
    predictions = matched.groupBy("text").agg(
        expr("min_by(prediction, (-trust, prediction)) AS prediction")
    )
    return salted_join(df, predictions, ["text"], "left")


def _explode_features(df: DataFrame, extractor: FeatureExtractor) -> DataFrame:
    """Explode each text into one row per feature.

    Slot 0 is a constant feature, so its rule always matches and predicts the majority label.
    """
    features = posexplode(array_prepend(extractor(col("text")), "")).alias(
        "slot", "clue"
    )
    return df.select("*", features).withColumn("slot", least("slot", lit(_LAST_SLOT)))
