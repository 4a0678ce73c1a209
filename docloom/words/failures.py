"""Find the batches that fail when a null word is only allowed for a key that already exists.

An entry with a word *provides* its key (the `gives` column), and an entry without one *requires*
it. A batch fails if it requires a key that is neither stored nor provided by an earlier successful
batch, so failures can cascade through dependency chains of any length.

Parallel passes resolve most batches, including all that depend on a single hot key. They stop once
a pass no longer halves the unresolved entries, because only dependency chains remain at that point.
These are split into connected components, each simulated sequentially by one task. Only batches
that provide an unresolved key are simulated; those that merely depend on them are resolved by one
more parallel pass.

If a component is too large for one task, only its earliest batches are simulated, since they can't
depend on later ones. The rest go through the parallel passes again and are regrouped, so chains
connected only by an unresolved hot key separate as soon as that key is resolved.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from docloom.operators.components import connected_components
from docloom.operators.joins import salted_join
from docloom.operators.numbering import number_rows
from docloom.operators.reshape import union_all
from docloom.runtime.scratch import Scratch, materialize
from docloom.runtime.session import expose_package
from docloom.words.model import WORDS

_KEY = list(WORDS.key)
_ENTRIES_PER_TASK = 500_000


def find_failing_batches(
    entries: DataFrame, words: DataFrame, task_entries: int = _ENTRIES_PER_TASK
) -> DataFrame:
    """Return the ids of the failing batches, given their distinct entries and the stored `words`.

    `task_entries` limits how many entries of a component one task simulates, rounded up to whole
    batches. It does not affect the result.
    """
    entries = entries.select("batch_id", *_KEY, col("word").isNotNull().alias("gives"))
    missing_keys_df = (
        entries.filter("NOT gives")
        .select(*_KEY)
        .distinct()
        .join(words, _KEY, "left_anti")
    )
    with Scratch(entries.sparkSession) as scratch:
        pending_df = scratch.materialize(
            salted_join(entries, missing_keys_df, _KEY, "left_semi")
        )
        failed_dfs, pending_count = [
            pending_df.select("batch_id").limit(0)
        ], pending_df.count()
        while pending_count:
            failed_df, pending_df = _settle(pending_df, scratch)
            failed_dfs.append(failed_df)
            previous_count, pending_count = pending_count, pending_df.count()
            if 2 * pending_count > previous_count:
                failed_df, pending_df = _simulate_components(
                    pending_df, scratch, task_entries
                )
                failed_dfs.append(failed_df)
        return materialize(union_all(failed_dfs))


def _settle(pending_df: DataFrame, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """Run one parallel pass, returning the unsatisfiable batches and the unresolved entries.

    A batch that requires no keys always succeeds, so any key it provides is resolved for all later
    batches.
    """
    dependents_df = (
        pending_df.filter("NOT gives")
        .selectExpr("batch_id", "true AS in_doubt")
        .distinct()
    )
    key_stats_df = (
        pending_df.join(dependents_df, "batch_id", "left")
        .groupBy(*_KEY)
        .agg(
            expr("min(batch_id) FILTER (WHERE gives) AS first_gift"),
            expr(
                "min(batch_id) FILTER (WHERE gives AND in_doubt IS NULL) AS first_sure_gift"
            ),
            expr("max(batch_id) FILTER (WHERE NOT gives) AS last_need"),
        )
    )
    joined_df = scratch.materialize(salted_join(pending_df, key_stats_df, _KEY))
    unsatisfied_df = joined_df.filter(
        "NOT gives AND (first_gift IS NULL OR first_gift >= batch_id)"
    )
    failed_df = unsatisfied_df.select("batch_id").distinct()
    unresolved_df = joined_df.filter(
        "first_sure_gift IS NULL OR batch_id < first_sure_gift"
    )
    remaining_df = unresolved_df.filter("NOT gives OR batch_id < last_need").select(
        *pending_df.columns
    )
    return failed_df, scratch.materialize(
        remaining_df.join(failed_df, "batch_id", "left_anti")
    )


def chains(
    pending_df: DataFrame, scratch: Scratch, task_entries: int = _ENTRIES_PER_TASK
) -> DataFrame:
    """Return the entries of batches that provide a key, partitioned by `chain` and in batch order.

    A `chain` is a connected component of batches that share keys. Batches that start after its
    first `task_entries` entries are deferred to a later iteration.
    """
    providers_df = pending_df.filter("gives").select("batch_id").distinct()
    entries_df = scratch.materialize(
        pending_df.join(providers_df, "batch_id", "left_semi")
    )
    first_batch_df = entries_df.groupBy(*_KEY).agg(F.min("batch_id").alias("earliest"))
    edges_df = salted_join(entries_df, first_batch_df, _KEY).select(
        "batch_id", "earliest"
    )
    components_df = connected_components(edges_df).toDF("batch_id", "chain")
    labelled_df = entries_df.join(components_df, "batch_id", "left")
    labelled_df = scratch.materialize(
        labelled_df.withColumn("chain", coalesce("chain", "batch_id"))
    )
    scheduled_df = _earliest_batches(labelled_df, task_entries)
    return scheduled_df.repartition("chain").sortWithinPartitions("chain", "batch_id")


def _earliest_batches(labelled_df: DataFrame, task_entries: int) -> DataFrame:
    large_chains_df = (
        labelled_df.groupBy("chain")
        .count()
        .filter(col("count") > task_entries)
        .select("chain")
    )
    if large_chains_df.isEmpty():
        return labelled_df
    entries_df = salted_join(
        labelled_df.select("chain", "batch_id"), large_chains_df, ["chain"], "left_semi"
    )
    numbered_df = number_rows(entries_df, "place", ["chain", "batch_id"])
    cutoff_rows_df = numbered_df.groupBy("chain").agg(
        (F.min("place") + task_entries - 1).alias("place")
    )
    cutoffs_df = numbered_df.join(cutoff_rows_df, ["chain", "place"]).selectExpr(
        "chain", "batch_id AS last_due"
    )
    joined_df = salted_join(labelled_df, cutoffs_df, ["chain"], "left")
    return joined_df.filter("last_due IS NULL OR batch_id <= last_due").drop("last_due")


def _simulate_components(
    pending_df: DataFrame, scratch: Scratch, task_entries: int
) -> tuple[DataFrame, DataFrame]:
    """Simulate each component, returning the failed batches and the remaining entries.

    A successful batch has had its requirements met, so only its entries that provide a key remain.
    """
    expose_package(pending_df.sparkSession)
    scheduled_df = chains(pending_df, scratch, task_entries)
    results_df = scratch.materialize(
        scheduled_df.mapInArrow(_simulate_batches, "batch_id bigint, fails boolean")
    )
    remaining_df = pending_df.join(results_df, "batch_id", "left").filter(
        "fails IS NULL OR (gives AND NOT fails)"
    )
    return results_df.filter("fails").select("batch_id"), scratch.materialize(
        remaining_df.drop("fails")
    )


def _simulate_batches(
    record_batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = (row for record_batch in record_batches for row in record_batch.to_pylist())
    batch_ids, failure_flags = [], []
    for _, chain_rows in groupby(rows, itemgetter("chain")):
        available_keys = set()
        for batch_id, batch_rows in groupby(chain_rows, itemgetter("batch_id")):
            required_keys, provided_keys = set(), set()
            for row in batch_rows:
                (provided_keys if row["gives"] else required_keys).add(
                    (row["number"], row["region"])
                )
            batch_ids.append(batch_id)
            failure_flags.append(not required_keys <= available_keys)
            if not failure_flags[-1]:
                available_keys |= provided_keys
    yield pa.record_batch(
        {
            "batch_id": pa.array(batch_ids, pa.int64()),
            "fails": pa.array(failure_flags, pa.bool_()),
        }
    )
