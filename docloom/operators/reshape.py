"""Reshape DataFrames by unioning, pivoting and nesting."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    sort_array,
    struct,
    when,
)

from docloom.sources.literals import literal_rows


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name.

    The unions form a balanced tree, because Spark re-analyses the whole plan at each step.
    """
    dfs = list(dfs)
    if len(dfs) <= 2:
        return reduce(lambda left, right: left.unionByName(right), dfs)
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).unionByName(union_all(dfs[mid:]))


def pivot(
    df: DataFrame,
    index: str,
    column: str,
    value: str,
    pivot_values: Mapping[str, str],
    fill="",
) -> DataFrame:
    """Pivot `column` into one row per `index`, with cells from `value` or `fill` if missing.

    Rows must be unique on (`index`, `column`). `pivot_values` maps each output column name to a
    value of `column`. Rows with other values add no column, but their index still gets a row. Only
    populated cells are collected, at most one per output column, which is much cheaper than testing
    every row against every pivot value.
    """
    cell = when(col(column).isin(list(pivot_values.values())), struct(column, value))
    grouped = df.groupBy(index).agg(
        map_from_entries(collect_list(cell)).alias("_cells")
    )
    cells, default = col("_cells"), lit(fill)
    return grouped.select(
        index,
        *(
            coalesce(cells[key], default).alias(name)
            for name, key in pivot_values.items()
        ),
    )


def nest(entry: Column, order_by: Column | str) -> Column:
    """Collect a group's entries into an array sorted by `order_by`, then by value.

    The array is built as a single value in one task, so each group should correspond to a single
    document.
    """
    sortable_entry = struct(struct(order_by).alias("place"), entry.alias("entry"))
    return sort_array(collect_list(sortable_entry))["entry"]


def to_json(value: Column) -> Column:
    """Serialise to compact JSON, omitting null fields regardless of the session configuration."""
    return F.to_json(value, {"ignoreNullFields": "true"})


def group_by_with_empty_groups(
    df: DataFrame, column: str, group_names: Iterable[str]
) -> GroupedData:
    """Group by a string column, including a group for each of `group_names` even if it has no rows.

    Each name is padded with one extra row of nulls, so count a column rather than `*`.
    """
    padding = literal_rows(
        df.sparkSession, [(name,) for name in group_names], f"`{column}` string"
    )
    return df.unionByName(padding, allowMissingColumns=True).groupBy(column)
