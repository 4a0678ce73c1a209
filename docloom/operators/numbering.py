"""Generate surrogate keys and row numbers without a single-partition window."""

from collections.abc import Hashable, Iterable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, lit, spark_partition_id

from docloom.functions.arrays import bigint_array
from docloom.operators.reshape import union_all
from docloom.runtime.scratch import checkpoint
from docloom.runtime.sizes import shuffle_partitions

# The lower 33 bits of `monotonically_increasing_id` hold the row index within the partition.
_ROW_IN_PARTITION = f"monotonically_increasing_id() & {2**33 - 1}"


def next_ids(id_columns: Mapping[Hashable, Iterable[DataFrame]]) -> dict[Hashable, int]:
    """For each name, return max(id) + 1 over its single-column DataFrames, or 1 if there are no ids.

    Pass the foreign key columns that reference a table along with its own id column, so that a new
    row never becomes the parent of a dangling foreign key.
    """
    tagged_dfs = [
        df.selectExpr(f"{index} AS owner", f"`{df.columns[0]}` AS id")
        for index, dfs in enumerate(id_columns.values())
        for df in dfs
    ]
    if not tagged_dfs:
        return dict.fromkeys(id_columns, 1)
    max_ids = dict(union_all(tagged_dfs).dropna().groupBy("owner").max("id").collect())
    return {name: max_ids.get(index, 0) + 1 for index, name in enumerate(id_columns)}


def with_unique_ids(df: DataFrame, column: str, start: int) -> DataFrame:
    """Assign unique ids from `start` upwards, without a shuffle or a counting pass.

    Each of n partitions takes every n-th id, so uneven partitions leave gaps. The ids are
    non-deterministic until written, so write the result and read it back before using them.
    """
    stride = shuffle_partitions(df.sparkSession)
    new_id = expr(
        f"{start:d}L + ({_ROW_IN_PARTITION}) * {stride} + spark_partition_id()"
    )
    return df.coalesce(stride).withColumn(column, new_id)


def number_rows(
    df: DataFrame, column: str, order_by: Sequence[str], start: int = 1
) -> DataFrame:
    """Assign consecutive row numbers in a total order, regardless of input partitioning.

    The sorted rows are numbered within each partition and checkpointed. Per-partition row counts
    then give each partition's starting offset.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position_cols = {
        "_partition": spark_partition_id(),
        column: expr(_ROW_IN_PARTITION),
    }
    checkpointed = checkpoint(sorted_df.withColumns(position_cols))
    offset = _partition_offset(checkpointed, lit(1), start)
    return checkpointed.withColumn(column, offset + col(column)).drop("_partition")


def running_offsets(
    df: DataFrame, column: str, size_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Add the cumulative sum of `size_col` over all preceding rows in a total order."""
    partitioned = df.repartitionByRange(*order_by)
    checkpointed = checkpoint(
        partitioned.withColumn("_partition", spark_partition_id())
    )
    running_sum = F.sum(size_col).over(
        Window.partitionBy("_partition").orderBy(*order_by)
    )
    offset = _partition_offset(checkpointed, col(size_col), 0)
    return checkpointed.withColumn(column, offset + running_sum - col(size_col)).drop(
        "_partition"
    )


def _partition_offset(df: DataFrame, size: Column, start: int) -> Column:
    totals = dict(df.groupBy("_partition").agg(F.sum(size)).collect())
    ordered_totals = (
        totals.get(partition, 0) for partition in range(max(totals, default=0))
    )
    return get(
        bigint_array(accumulate(ordered_totals, initial=start)), col("_partition")
    )
