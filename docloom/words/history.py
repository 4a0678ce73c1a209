"""Compute the change history of the word table when batches are applied sequentially."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit, struct

from docloom.operators.sequences import (
    SkewAwareWindow,
    max_before,
    min_after,
    sum_before,
)
from docloom.plans.writes import merge_into
from docloom.runtime.parallel import run_parallel
from docloom.runtime.scratch import materialize
from docloom.sources.warehouse import Warehouse
from docloom.words.batches import (
    accepted_entries,
    accepted_words,
    offered_words,
    deduplicate_batches,
    quarantine_rejected,
    validate_batches,
)
from docloom.words.failures import find_failing_batches
from docloom.words.merges import get_latest_words
from docloom.words.model import WORDS

_KEY = list(WORDS.key)


def compute_changes(incoming_df: DataFrame, words_df: DataFrame) -> DataFrame:
    """Return every insert and update that `incoming_df` makes to `words_df`.

    `incoming_df` must have at most one row per batch and key.
    """
    window = SkewAwareWindow(incoming_df, _KEY, "batch_id")
    stored_df = words_df.join(incoming_df.select(*_KEY).distinct(), _KEY, "left_semi")
    # Stored words have a null batch id, so they sort before all incoming rows.
    history_df = incoming_df.unionByName(stored_df, allowMissingColumns=True)
    with_previous_df = window.annotate(
        history_df, previous=max_before(struct("batch_id", "word"))
    )
    changes_df = with_previous_df.filter(
        "batch_id IS NOT NULL AND NOT (word <=> previous.word)"
    )
    versioned_df = window.annotate(
        changes_df, earlier=sum_before(lit(1)), next_batch_id=min_after(col("batch_id"))
    )
    return versioned_df.selectExpr(
        *_KEY,
        "batch_id",
        "if(previous IS NULL, 'insert', 'update') AS action",
        "previous.word AS old_word",
        "word AS new_word",
        "CAST(coalesce(earlier, 0) + 1 AS INT) AS version",
        "next_batch_id",
    )


def write_change_log(batches_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite `word_change_log` with the changes that the batches would make, and return it."""
    with offered_words(deduplicate_batches(batches_df), warehouse) as incoming_df:
        return warehouse.save(
            "word_change_log", compute_changes(incoming_df, warehouse.read(WORDS))
        )


def replay_batches(batches_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Merge batches as a database with a NOT NULL constraint would, and return their outcomes.

    A null word for a key that doesn't exist yet fails the whole batch. Its other keys are then not
    inserted either, so the failure can cascade to later batches. Failed batches are quarantined.
    """
    target_table = warehouse.open(WORDS)
    initial_words_df = warehouse.read(WORDS)
    validated_df = materialize(validate_batches(deduplicate_batches(batches_df)))
    failed_df = find_failing_batches(accepted_entries(validated_df), initial_words_df)
    validated_df = validated_df.join(
        failed_df.withColumn("failure", lit("null_word")), "batch_id", "left"
    )
    validated_df = validated_df.withColumn("verdict", coalesce("failure", "verdict"))
    incoming_df = materialize(accepted_words(validated_df))
    change_log_df, *_ = run_parallel(
        warehouse.spark,
        lambda: compute_changes(incoming_df, initial_words_df),
        lambda: quarantine_rejected(validated_df, warehouse),
        lambda: merge_into(target_table, get_latest_words(incoming_df)),
    )
    counts_df = change_log_df.groupBy("batch_id").agg(
        count_if(col("action") == "insert").alias("inserted"),
        count_if(col("action") == "update").alias("updated"),
    )
    outcomes_df = validated_df.selectExpr(
        "batch_id",
        "if(verdict = 'accepted', 'applied', coalesce(failure, 'invalid')) AS outcome",
    )
    return outcomes_df.join(counts_df, "batch_id", "left").fillna(
        0, ["inserted", "updated"]
    )
