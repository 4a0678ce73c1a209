"""Detect data skew: hot keys with too many rows for a single task.

Sampling only affects how work is partitioned. Every row is still processed, and the results do not
depend on which keys the sample finds.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, desc, map_from_arrays, when, xxhash64

from docloom.functions.arrays import bigint_array
from docloom.runtime.sizes import shuffle_partitions

MIN_ROWS_SETTING = "spark.docloom.hotKey.minRows"
_DEFAULT_MIN_ROWS = 5_000
_SAMPLED_ROWS_PER_PIECE = 50
_PIECES_PER_PARTITION = 4
# Any key outside the top 1,000 holds under 0.1% of the rows and is not split.
_MAX_HOT_KEYS = 1_000


@dataclass(frozen=True)
class HotKeys:
    """Maps the hash of each hot key to the number of pieces to split its rows into."""

    keys: Sequence[str]
    pieces: Mapping[int, int]
    sample_fraction: float

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def contains_row(self) -> Column:
        return xxhash64(*self.keys).isin(list(self.pieces))

    def piece_count(self) -> Column:
        """Return the number of pieces for the row's key, which is 1 unless the key is hot."""
        by_hash = map_from_arrays(
            bigint_array(self.pieces), bigint_array(self.pieces.values())
        )
        return when(self.contains_row(), by_hash[xxhash64(*self.keys)]).otherwise(1)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Estimate which keys exceed the target piece size, in a single scan of the key columns.

    The target is a quarter of an average shuffle partition, so keys are split more finely as the
    cluster grows, but it is never below `spark.docloom.hotKey.minRows`.
    """
    spark = df.sparkSession
    min_rows = int(spark.conf.get(MIN_ROWS_SETTING, str(_DEFAULT_MIN_ROWS)))
    fraction = min(1.0, _SAMPLED_ROWS_PER_PIECE / min_rows)
    top_keys_df = (
        df.select(xxhash64(*keys).alias("key_hash"))
        .sample(fraction, seed=0)
        .rollup("key_hash")
        .count()
        .filter(col("count") > min_rows * fraction)
        .orderBy(desc("count"))
        .limit(_MAX_HOT_KEYS + 1)
    )
    counts = dict(top_keys_df.collect())
    sampled_total = counts.pop(None, 0)
    piece_size = max(
        min_rows * fraction,
        sampled_total / (shuffle_partitions(spark) * _PIECES_PER_PARTITION),
    )
    pieces = {
        key: math.ceil(count / piece_size)
        for key, count in counts.items()
        if count > piece_size
    }
    return HotKeys(keys, pieces, fraction)


def estimate_hot_keys(
    df: DataFrame, keys: Sequence[str], rows_per_piece: int
) -> DataFrame:
    """Return the keys estimated to exceed `rows_per_piece` rows, with their `_pieces` counts."""
    fraction = min(1.0, _SAMPLED_ROWS_PER_PIECE / rows_per_piece)
    piece_count = ceil(F.count("*") / (rows_per_piece * fraction)).alias("_pieces")
    sampled_df = df.select(*keys).sample(fraction, seed=0)
    return sampled_df.groupBy(*keys).agg(piece_count).filter("_pieces > 1")
