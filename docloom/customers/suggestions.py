"""Predict required values that incoming data omits, using models trained on the stored rows.

Each row is assigned a `role`. A fifth of the labelled rows are held out as 'test' rows, so
comparing their labels with the predictions estimates the accuracy on 'unlabelled' rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    lower,
    regexp_replace,
    reverse,
    split,
    when,
)

from docloom.operators.decision_list import FeatureExtractor, learn_rules, predict

_TEST_SPLIT_MODULUS = 5
# Maximum combined length of a phone number's country and network codes.
_CODE_DIGITS = 7


def suggest_phone_types(phone: DataFrame) -> DataFrame:
    """Predict each number's phone type, using the full number and its prefixes as features.

    The train/test split is by person to avoid leakage, since a person's periods repeat the same
    number.
    """

    def extract_prefixes(digits: Column) -> Column:
        return array(digits, *(digits.substr(1, i + 1) for i in range(_CODE_DIGITS)))

    normalized_number = regexp_replace("dialling_number", r"\D", "").alias("text")
    numbers = phone.filter(col("dialling_number").isNotNull()).select(
        "phone_id",
        "type_of_phone",
        _assign_split("type_of_phone", "person_id"),
        normalized_number,
    )
    return _predict_labels(numbers, "type_of_phone", extract_prefixes, "predicted_type")


def suggest_address_counties(address: DataFrame) -> DataFrame:
    """Predict each address's county, using its tokens in reverse order as features."""

    def extract_reversed_tokens(text: Column) -> Column:
        return reverse(array_remove(split(text, " "), ""))

    addresses = address.filter(col("full_address").isNotNull()).select(
        "address_id",
        "county",
        _assign_split("county", "address_id"),
        lower("full_address").alias("text"),
    )
    return _predict_labels(
        addresses, "county", extract_reversed_tokens, "predicted_county"
    )


def _assign_split(label_col: str, split_col: str) -> Column:
    return (
        when(col(label_col).isNull(), "unlabelled")
        .when(col(split_col) % _TEST_SPLIT_MODULUS == 0, "test")
        .otherwise("train")
        .alias("role")
    )


def _predict_labels(
    df: DataFrame,
    label_col: str,
    extract_features: FeatureExtractor,
    prediction_col: str,
) -> DataFrame:
    training_rows = df.filter(col("role") == "train").select(
        "text", col(label_col).alias("label")
    )
    predictions = predict(
        df, learn_rules(training_rows, extract_features), extract_features
    )
    return predictions.drop("text").withColumnRenamed("prediction", prediction_col)
