"""Column expressions that operate on arrays within a row.

These evaluate document-level and collection-level rules without a shuffle. Duplicates are detected
by sorting, because `array_distinct` takes quadratic time on structs.
"""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    expr,
    flatten,
    from_json,
    get,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once however often `func` references it."""
    return transform(array(value), lambda bound: func(bound))[0]


def flat_map(items: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to each item and flatten the resulting arrays."""
    return flatten(transform(items, lambda item: func(item)))


def sum_over(items: Column, func: Callable[[Column], Column]) -> Column:
    """Return the sum of `func` over the items, as a bigint."""
    return aggregate(items, lit(0).cast("bigint"), lambda acc, item: acc + func(item))


def sorted_distinct(items: Column) -> Column:
    """Return the distinct non-null items in ascending order."""
    return let(
        sort_array(items),
        lambda sorted_items: F.filter(
            sorted_items, lambda item, i: ~item.eqNullSafe(get(sorted_items, i - 1))
        ),
    )


def value_counts(items: Column) -> Column:
    """Return one (value, occurrences) struct per distinct non-null item."""

    def run_length_encode(sorted_items: Column) -> Column:
        def run_start_index(item: Column, i: Column) -> Column:
            return when(~item.eqNullSafe(get(sorted_items, i - 1)), i)

        def encode_run(start: Column, next_start: Column) -> Column:
            length = coalesce(next_start, size(sorted_items)) - start
            return struct(
                get(sorted_items, start).alias("value"),
                length.cast("bigint").alias("occurrences"),
            )

        return let(
            array_compact(transform(sorted_items, run_start_index)),
            lambda starts: transform(
                starts, lambda start, i: encode_run(start, get(starts, i + 1))
            ),
        )

    return let(sort_array(items), run_length_encode)


def repeats(items: Column) -> Column:
    """Return the `value_counts` entries for items that occur more than once."""
    return F.filter(value_counts(items), lambda entry: entry["occurrences"] > 1)


def bigint_array(values: Iterable[int]) -> Column:
    """Build a bigint array literal without making one JVM call per value."""
    return expr(f"array({', '.join(f'{value:d}L' for value in values)})").cast(
        "array<bigint>"
    )


def string_array(values: Iterable[str]) -> Column:
    """Build a string array literal without making one JVM call per value."""
    return from_json(lit(json.dumps(list(values))), "array<string>")
