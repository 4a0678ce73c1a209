"""Equi-joins with null-safe key matching and salting for skewed keys."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from docloom.operators.skew import HotKeys, estimate_hot_keys, find_hot_keys
from docloom.runtime.scratch import materialize
from docloom.runtime.sizes import (
    fits_broadcast,
    fits_broadcast_in_memory,
    shuffle_partitions,
)

_SALTABLE_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nulls_match: Collection[str] = (),
) -> DataFrame:
    """Join on same-named columns, using null-safe equality for those in `nulls_match`."""
    if not nulls_match:
        return left.join(right, list(keys), how)
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"`{key}` {'<=>' if key in nulls_match else '='} `{right_keys[key]}`"
        for key in keys
    )
    joined = left.join(right.withColumnsRenamed(right_keys), expr(condition), how)
    if how in ("right", "full"):
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in right_keys.items()}
        )
    return joined.drop(*right_keys.values())


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nulls_match: Collection[str] = (),
    like: DataFrame | None = None,
    shuffle: bool = False,
) -> DataFrame:
    """Join like `join_on`, salting the hot keys of a skewed left side.

    Skew is harmless if Spark will broadcast the right side, so no salt is added. Otherwise each hot
    key's left rows are split into salt buckets and its right rows are replicated to every bucket;
    other keys join as usual.

    Detecting hot keys evaluates `left`. If that is expensive, pass a cheaper DataFrame with a
    similar key distribution as `like`. `shuffle` forces a sort-merge join regardless of Spark's
    size estimate.
    """
    if how not in _SALTABLE_JOIN_TYPES:
        raise ValueError(f"a salted join is one of {_SALTABLE_JOIN_TYPES}, not {how!r}")
    is_broadcast = not shuffle and fits_broadcast(right)
    hot_keys = (
        None if is_broadcast else find_hot_keys(left if like is None else like, keys)
    )
    if hot_keys:
        left, right = add_salt(left, right, hot_keys)
        keys = [*keys, "_salt"]
    joined = join_on(
        left, right.hint("merge") if shuffle else right, keys, how, nulls_match
    )
    return joined.drop("_salt") if hot_keys else joined


def is_size_underestimated(df: DataFrame) -> bool:
    """Return whether Spark's size estimate would trigger a broadcast although `df` is too large."""
    return fits_broadcast(df) and not fits_broadcast_in_memory(df)


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int
) -> DataFrame:
    """Inner join for many-to-many keys whose output is much larger than their input.

    Each hot key's left rows are split into tiles of about `tile_rows` rows. Tile counts are kept in
    a DataFrame, so there is no limit on the number of hot keys. The partition count is fixed because
    adaptive query execution would otherwise coalesce the small inputs back into one task.
    """
    tile_counts = materialize(estimate_hot_keys(left, keys, tile_rows))
    if tile_counts.isEmpty():
        return join_on(left, right, keys)
    left, right = (
        salted_join(side, tile_counts, keys, "left") for side in (left, right)
    )
    num_tiles = coalesce("_pieces", lit(1))
    tile_keys = [*keys, "_tile"]
    tiled = left.withColumn("_tile", pmod(xxhash64("*"), num_tiles))
    replicated = right.withColumn(
        "_tile", explode(sequence(lit(0).cast("bigint"), num_tiles - 1))
    )
    partitioned = tiled.drop("_pieces").repartition(
        shuffle_partitions(left.sparkSession), *tile_keys
    )
    return partitioned.join(replicated.drop("_pieces").hint("merge"), tile_keys).drop(
        "_tile"
    )


def add_salt(
    skewed_df: DataFrame,
    replicated_df: DataFrame,
    hot_keys: HotKeys,
    salt_col: str = "_salt",
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot keys of `skewed_df` and replicate their `replicated_df` rows for every salt.

    The salt is a hash of the whole row, so it is deterministic across task retries. `skewed_df`
    should therefore have an id or position column that distinguishes otherwise identical rows.
    """
    if (
        skewed_df.select(*hot_keys.keys).dtypes
        != replicated_df.select(*hot_keys.keys).dtypes
    ):
        raise TypeError(
            f"the keys {list(hot_keys.keys)} must have the same types on both sides"
        )
    num_buckets = hot_keys.piece_count()
    salt = when(hot_keys.contains_row(), pmod(xxhash64("*"), num_buckets)).otherwise(0)
    all_salts = explode(sequence(lit(0).cast("bigint"), num_buckets - 1))
    return skewed_df.withColumn(salt_col, salt), replicated_df.withColumn(
        salt_col, all_salts
    )
