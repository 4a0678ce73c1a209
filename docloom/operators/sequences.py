"""Skew-aware running aggregates that split each hot key's window across multiple tasks."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    get,
    greatest,
    least,
    lit,
    percentile_approx,
    when,
)

from docloom.functions.arrays import bigint_array
from docloom.operators.joins import join_on
from docloom.operators.skew import find_hot_keys


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over preceding or following rows, with a function to combine partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    looks_ahead: bool = False

    def over(self, value: Column, partition_by: Sequence[str], order: str) -> Column:
        sort_order = desc(order) if self.looks_ahead else asc(order)
        window = Window.partitionBy(*partition_by).orderBy(sort_order)
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def max_before(value: Column) -> RunningAggregate:
    """Return the maximum over preceding rows.

    To get the previous row, pass a struct whose first field is the order column.
    """
    return RunningAggregate(value, F.max, greatest)


def min_after(value: Column) -> RunningAggregate:
    """Return the minimum over following rows."""
    return RunningAggregate(value, F.min, least, looks_ahead=True)


def sum_before(value: Column) -> RunningAggregate:
    """Return the sum over preceding rows, which is null for the first row."""
    return RunningAggregate(
        value, F.sum, lambda left, right: coalesce(left + right, left, right)
    )


class SkewAwareWindow:
    """A window partitioned by non-null keys and ordered by an integer column unique within each key.

    A hot key's rows are split into segments at quantiles of the order column. Each segment gets its
    own window, and a second window over the per-segment totals carries values across segment
    boundaries. `like` is scanned to choose the boundaries, so it should be cheap to evaluate.
    """

    def __init__(self, like: DataFrame, keys: Sequence[str], order: str):
        self._keys = list(keys)
        self._order = order
        self._hot = find_hot_keys(like, keys)
        self._cuts = self._choose_cuts(like) if self._hot else []

    def annotate(self, df: DataFrame, **aggs: RunningAggregate) -> DataFrame:
        """Add one column per running aggregate."""
        if not self._cuts:
            return self._within(df, self._keys, aggs)
        segment_keys = [*self._keys, "_segment"]
        segmented = df.withColumn("_segment", self._segment())
        segment_totals = (
            segmented.filter(self._hot.contains_row())
            .groupBy(*segment_keys)
            .agg(
                *(
                    agg.aggregate(agg.value).alias(f"_total_{name}")
                    for name, agg in aggs.items()
                )
            )
        )
        carry_cols = {
            f"_carried_{name}": agg.over(col(f"_total_{name}"), self._keys, "_segment")
            for name, agg in aggs.items()
        }
        combined_cols = {
            name: agg.combine(col(name), col(f"_carried_{name}"))
            for name, agg in aggs.items()
        }
        joined = join_on(
            self._within(segmented, segment_keys, aggs),
            segment_totals.withColumns(carry_cols).select(*segment_keys, *carry_cols),
            segment_keys,
            "left",
        )
        return joined.withColumns(combined_cols).select(*df.columns, *aggs)

    def _within(
        self,
        df: DataFrame,
        partition_by: Sequence[str],
        aggs: dict[str, RunningAggregate],
    ) -> DataFrame:
        return df.withColumns(
            {
                name: agg.over(agg.value, partition_by, self._order)
                for name, agg in aggs.items()
            }
        )

    def _choose_cuts(self, like: DataFrame) -> list[int]:
        num_segments = sum(self._hot.pieces.values())
        sample = like.filter(self._hot.contains_row()).sample(
            self._hot.sample_fraction, seed=0
        )
        probabilities = [i / num_segments for i in range(1, num_segments)]
        quantiles = percentile_approx(self._order, probabilities, 10 * num_segments)
        return sorted(set(sample.agg(quantiles).first()[0] or ()))

    def _segment(self) -> Column:
        """Return the row's segment index, or 0 if its key isn't hot.

        The index is the number of boundaries at or below the order value, found by binary search.
        """
        boundaries = bigint_array(self._cuts)
        strides = bigint_array(
            2**bit for bit in reversed(range(len(self._cuts).bit_length()))
        )

        def search_step(index: Column, stride: Column) -> Column:
            probe = (index + stride).cast("int")
            return when(
                get(boundaries, probe - 1) <= col(self._order), probe
            ).otherwise(index)

        segment_index = F.aggregate(strides, lit(0), search_step)
        return when(self._hot.contains_row(), segment_index).otherwise(0)
