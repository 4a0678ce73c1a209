"""Serialise rows to JSON, the inverse of shredding."""

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    shiftright,
    struct,
    transform,
    when,
)

from docloom.operators.reshape import nest, to_json
from docloom.operators.skew import HotKeys
from docloom.plans.shapes import Array, Object, Shape

_ID_BITS_PER_CHUNK = 12


def to_json_collections(
    df: DataFrame, group_by: Sequence[str] = (), order_by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate each group into a `payload`: a JSON array with one object per row.

    Objects contain the non-grouping columns and are sorted by `order_by`, then by value. Without
    `group_by`, all rows go into one array, so they must fit in a single column value.
    """
    entry = struct(*(f"`{name}`" for name in df.columns if name not in group_by))
    entries = nest(entry, struct(*order_by))
    return df.groupBy(*group_by).agg(to_json(entries).alias("payload"))


def render_json(shape: Shape) -> Column:
    """Serialise a row as a compact JSON object. Strings aren't truncated and nulls are omitted."""
    return to_json(_to_json_struct(shape, col))


def render_json_array(shape: Shape, entries: Column) -> Column:
    """Serialise an array of structs containing the shape's columns as a JSON array."""
    return to_json(_to_json_structs(shape, entries))


def render_with_json_arrays(shape: Shape, entries: Mapping[Array, Column]) -> Column:
    """Serialise like `render_json`, taking the given arrays as comma-separated JSON entries."""
    base_json = render_json(tuple(member for member in shape if member not in entries))
    properties = [nullif(regexp_extract(base_json, r"(?s)\A.(.*).\z", 1), lit(""))]
    for array, entries_json in entries.items():
        prefix = lit(f"{json.dumps(array.name)}:[")
        properties.append(concat_ws("", prefix, entries_json, lit("]")))
    return concat(lit("{"), concat_ws(",", *properties), lit("}"))


def concat_json_entries(
    df: DataFrame, keys: Sequence[str], hot_keys: HotKeys
) -> DataFrame:
    """Concatenate each key's `json` strings with commas, ordered by their unique `id`.

    The minimum id is kept and all other columns are summed. Hot keys are first aggregated in chunks
    of adjacent ids, so the final task only has to concatenate the sorted chunks.
    """
    totals = [
        F.sum(name).alias(name)
        for name in df.columns
        if name not in (*keys, "id", "json")
    ]
    concatenated = array_join(nest(col("json"), "id"), ",")
    aggregates = [F.min("id").alias("id"), concatenated.alias("json"), *totals]
    if hot_keys:
        chunk = when(hot_keys.contains_row(), shiftright("id", _ID_BITS_PER_CHUNK))
        df = df.groupBy(*keys, chunk.alias("chunk")).agg(*aggregates)
    return df.groupBy(*keys).agg(*aggregates)


def _to_json_struct(shape: Shape, get_column: Callable[[str], Column]) -> Column:
    properties = []
    for member in shape:
        if isinstance(member, Object):
            value = _to_json_struct(member.members, get_column)
        elif isinstance(member, Array):
            value = _to_json_structs(member.members, get_column(member.column))
        else:
            value = member.write(get_column(member.column))
        properties.append(value.alias(member.name))
    return struct(*properties)


def _to_json_structs(shape: Shape, entries: Column) -> Column:
    return transform(entries, lambda entry: _to_json_struct(shape, entry.getField))
