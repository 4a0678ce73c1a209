"""Merge operators that determine which rows a load inserts and which it updates."""

from collections.abc import Collection, Mapping, Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from docloom.operators.joins import (
    join_on,
    is_size_underestimated,
    add_salt,
    salted_join,
)
from docloom.operators.skew import find_hot_keys
from docloom.runtime.sizes import fits_broadcast, fits_broadcast_in_memory


class KeepPolicy(Enum):
    """Deduplication policy for source rows that share a key."""

    FIRST_ROW = "the first row"
    FIRST_BATCH = "all rows of the first batch, repeats included"
    FIRST_BATCH_DISTINCT = "the different rows of the first batch"


def select_rows_to_insert(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    keep: KeepPolicy = KeepPolicy.FIRST_ROW,
) -> DataFrame:
    """Return the rows added by inserting the source batches in order, skipping existing keys.

    Key comparison is null-safe. `order_by` is the batch id followed by the position columns within
    a batch; these are dropped from the result unless they are keys.

    Target keys are unioned with the source and ranked ahead of every batch, so a single shuffle
    both excludes existing keys and finds the first row per key. Each task shuffles one row per key,
    regardless of skew. When the policy keeps a whole batch, that shuffle only identifies the batch,
    and a salted join fetches its rows.
    """
    output_cols = [
        name for name in source.columns if name in keys or name not in order_by
    ]
    value_cols = [name for name in output_cols if name not in keys]
    existing_keys = target.select(*keys, lit(True).alias("_stored"))
    candidates = source.unionByName(existing_keys, allowMissingColumns=True)
    if value_cols and keep is KeepPolicy.FIRST_ROW:
        window = Window.partitionBy(*keys).orderBy(
            asc_nulls_last("_stored"), *order_by, *value_cols
        )
        first_seen = candidates.withColumn("_rank", row_number().over(window))
        return first_seen.filter("_rank = 1 AND _stored IS NULL").select(*output_cols)
    batch_col = order_by[0]
    first_seen = (
        candidates.groupBy(*keys)
        .agg(F.min(batch_col).alias("_batch"), F.max("_stored").alias("_stored"))
        .filter("_stored IS NULL")
    )
    if not value_cols and keep is not KeepPolicy.FIRST_BATCH:
        return first_seen.select(*output_cols)
    batched = source.withColumn("_batch", col(batch_col))
    inserts = salted_join(
        batched, first_seen, [*keys, "_batch"], "left_semi", keys
    ).select(*output_cols)
    return inserts.distinct() if keep is KeepPolicy.FIRST_BATCH_DISTINCT else inserts


def find_missing_rows(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the source rows whose key is not in the target, using a null-safe anti join.

    The key columns must have the same types on both sides. Source duplicates are preserved.
    """
    # Struct equality is null-safe on fields. Also joining on the hash gives a numeric sort key.
    key_hash, key = xxhash64(*keys), struct(*keys)
    target_keys = target.select(key_hash.alias("_hash"), key.alias("_key")).distinct()
    return source.join(
        target_keys, [key_hash == col("_hash"), key == col("_key")], "left_anti"
    )


def prefilter_by_key_hash(
    target: DataFrame, small_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the target rows that may share a key with `small_df`, without shuffling the target.

    The key hashes of `small_df` are broadcast, so the caller must check its size first.
    """
    hashes = broadcast(small_df.select(xxhash64(*keys).alias("_hash")).distinct())
    return target.join(hashes, xxhash64(*keys) == col("_hash"), "left_semi")


def hashes_fit_broadcast(df: DataFrame) -> bool:
    """Check by row count whether `prefilter_by_key_hash` can broadcast one hash per row."""
    return fits_broadcast_in_memory(df.selectExpr("0L AS _hash"))


def prefilter_if_small(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply `prefilter_by_key_hash` if the batch is small and the target is large.

    Otherwise return the target unchanged. The batch should already be materialised.
    """
    if fits_broadcast(batch) and not fits_broadcast(target):
        return prefilter_by_key_hash(target, batch, keys)
    return target


def resolve_keys(
    df: DataFrame, lookup: DataFrame, on: str, id_column: str
) -> DataFrame:
    """Add the surrogate key of every lookup row that matches on the `on` column.

    A null value gets a null key, and rows with an unmatched value are dropped. Either side may be
    salted: many rows reference the same lookup row by design, and a dirty lookup may contain
    duplicate values. The lookup is broadcast only if its measured size is small enough.
    """
    mapping = lookup.select(on, id_column).dropna(subset=on)
    keys = [on]
    shuffle = is_size_underestimated(mapping)
    if (shuffle or not fits_broadcast(mapping)) and (
        hot_keys := find_hot_keys(mapping, [on])
    ):
        mapping, df = add_salt(mapping, df, hot_keys, "_tile")
        keys.append("_tile")
    resolved = salted_join(df, mapping, keys, "left", shuffle=shuffle).drop("_tile")
    return resolved.filter(col(id_column).isNotNull() | col(on).isNull())


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    *,
    update_if: Column | None = None,
    combine: Mapping[str, Column] | None = None,
    on_insert: Mapping[str, Column] | None = None,
    on_update: Mapping[str, Column] | None = None,
    nulls_match: Collection[str] = (),
) -> DataFrame:
    """Merge the source into the target, adding an `action`: 'inserted', 'updated' or 'unchanged'.

    Both sides must have one row per key; the source may omit columns. New keys are inserted and
    nothing is deleted. In a matched row, a source null never overwrites an existing value.

    The expressions can reference the `old` and `new` structs. `update_if` restricts which matched
    rows may be updated, and `combine` overrides the merge rule per column. `on_insert` and
    `on_update` set additional columns, such as an audit date, on rows that are inserted or actually
    changed.
    """
    combine, on_insert, on_update = combine or {}, on_insert or {}, on_update or {}
    value_cols = [name for name in target.columns if name not in keys]
    aligned_source = target.limit(0).unionByName(source, allowMissingColumns=True)
    joined = join_on(
        target.select(*keys, struct(*value_cols).alias("old")),
        aligned_source.select(*keys, struct(*value_cols).alias("new")),
        keys,
        "full",
        nulls_match,
    )
    old, new = col("old"), col("new")
    merged = {
        name: combine.get(name, coalesce(new[name], old[name])) for name in value_cols
    }
    has_changes = struct(*(value.alias(name) for name, value in merged.items())) != old
    can_update = new.isNotNull() if update_if is None else new.isNotNull() & update_if
    action = (
        when(old.isNull(), "inserted")
        .when(can_update & has_changes, "updated")
        .otherwise("unchanged")
    )
    final_values = {
        name: when(col("action") == "inserted", on_insert.get(name, new[name]))
        .when(col("action") == "updated", on_update.get(name, merged[name]))
        .otherwise(old[name])
        for name in value_cols
    }
    return (
        joined.withColumn("action", action)
        .withColumns(final_values)
        .select(*target.columns, "action")
    )
