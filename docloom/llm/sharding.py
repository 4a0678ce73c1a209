"""Shards of near-equal bytes that are cells of a k-d tree over metadata, with built-ins only.

Each cell is split along the dimension in which it is widest, at the weighted median, until the
leaves have the target size. Similar documents so share a shard, and a reader who wants one source
or one range of lengths can skip most shards. All cells of a level are split together. Their medians
are found by refining weighted histograms, so only bin sums are shuffled and nothing is sorted. A
cut may fall among equal values, which lets it divide a source that holds much of the corpus.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    floor,
    get,
    length,
    lit,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from docloom.functions.arrays import bigint_array
from docloom.llm.corpus import pack_row, stored_steps, text_bytes, unpack_row
from docloom.operators.joins import salted_join
from docloom.operators.numbering import number_rows

# A point's key in a dimension is its coordinate, followed by a hash that breaks ties.
_COORDINATE_BITS = 24
_TIEBREAK_BITS = 36
_BITS_PER_PASS = 15
_MAX_GROUP_SHARE = 0.25


def assign_shards(
    documents: DataFrame,
    dimensions: Sequence[str | Column],
    shards: int | None = None,
    target_bytes: int | None = None,
    columns: Sequence[str | Column] = ("*",),
) -> DataFrame:
    """The `columns` of each row with its `shard` and its `slot` there, both counted from 0.

    Give either the number of shards or the bytes to aim for. A row weighs its text's UTF-8 bytes
    plus one. Numeric dimensions keep their order; the values of others are placed by a hash, and
    nulls come first. Equal texts are one point, placed by the metadata of their smallest id, and
    share a shard unless they would fill over a quarter of it. Repeated rows always share one. Slots
    follow `doc_id`. With fewer points than shards, some shards stay empty.
    """
    if (shards is None) == (target_bytes is None):
        raise ValueError("give either shards or target_bytes")
    with stored_steps(documents.sparkSession) as scratch:
        rows = scratch.materialize(_measure_documents(documents, dimensions, columns))
        axes = range(len(dimensions))
        extremes = [
            extreme(col("place")[axis]) for axis in axes for extreme in (F.min, F.max)
        ]
        total, *bounds = rows.agg(coalesce(F.sum("weight"), lit(0)), *extremes).first()
        shards = shards or max(1, math.ceil(total / target_bytes))
        grouped = _colocate_duplicates(rows, _MAX_GROUP_SHARE * total / shards)
        points = scratch.materialize(
            grouped.withColumn("place", _scale_to_grid(bounds))
        )
        levels = []
        cells = [range(shards)]
        while any(len(cell) > 1 for cell in cells):
            levels.append(
                _split_cells(_assign_cells(points, levels), cells, len(dimensions))
            )
            cells = [half for cell in cells for half in _bisect_shards(cell)]
        shard = _lookup_by_cell([cell.start for cell in cells]).cast("int")
        return _assign_slots(
            _assign_cells(points, levels).withColumn("shard", shard), shards
        )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one Parquet folder per shard, whose files in name order hold the slots in order."""
    in_order = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    in_order.write.partitionBy("shard").parquet(path)


@dataclass(frozen=True)
class _SplitLevel:
    """For each cell, the dimension it is split along and the lowest key of its upper half."""

    axes: list[int]
    cuts: list[int]


def _bisect_shards(shards: range) -> tuple[range, range]:
    return shards[: len(shards) // 2], shards[len(shards) // 2 :]


def _lookup_by_cell(values: Sequence[int]) -> Column:
    return get(bigint_array(values), col("cell"))


def _split_key(axes: Sequence[int]) -> Column:
    return shiftleft(
        get("place", _lookup_by_cell(axes).cast("int")), _TIEBREAK_BITS
    ) + col("tie")


def _assign_cells(points: DataFrame, levels: Sequence[_SplitLevel]) -> DataFrame:
    placed = points.withColumn("cell", lit(0))
    for level in levels:
        upper = _split_key(level.axes) >= _lookup_by_cell(level.cuts)
        placed = placed.withColumn("cell", 2 * col("cell") + upper.cast("int"))
    return placed


def _split_cells(
    points: DataFrame, cells: Sequence[range], dimensions: int
) -> _SplitLevel:
    """Cut each cell so that its halves weigh in proportion to the shards they will become."""
    place = col("place")
    widths = [F.max(place[axis]) - F.min(place[axis]) for axis in range(dimensions)]
    axes, wanted = [0] * len(cells), [0] * len(cells)
    for cell, weight, *width in (
        points.groupBy("cell").agg(F.sum("weight"), *widths).collect()
    ):
        axes[cell] = width.index(max(width))
        wanted[cell] = weight * len(_bisect_shards(cells[cell])[0]) // len(cells[cell])
    keyed = points.select("cell", "weight", _split_key(axes).alias("key"))
    return _SplitLevel(axes, _weighted_quantiles(keyed, wanted))


def _weighted_quantiles(keyed: DataFrame, wanted: Sequence[int]) -> list[int]:
    """For each cell, the cut below which the weight comes closest to what is wanted.

    Each pass finds the next bits of the key that the quantile falls on, and returns one row a cell.
    """
    wanted, prefixes, cuts = list(wanted), [0] * len(wanted), [0] * len(wanted)
    below = F.sum("weight").over(Window.partitionBy("cell").orderBy("bin")) - col(
        "weight"
    )
    for unknown in range(_COORDINATE_BITS + _TIEBREAK_BITS, 0, -_BITS_PER_PASS):
        crossing = (
            keyed.filter(shiftright("key", unknown) == _lookup_by_cell(prefixes))
            .groupBy("cell", shiftright("key", unknown - _BITS_PER_PASS).alias("bin"))
            .agg(F.sum("weight").alias("weight"), F.min("key"), F.max("key"))
            .withColumn("missing", _lookup_by_cell(wanted) - below)
            .filter("missing >= 0 AND missing < weight")
        )
        settled = True
        for cell, prefix, weight, lowest, highest, missing in crossing.collect():
            prefixes[cell], wanted[cell] = prefix, missing
            cuts[cell] = lowest + (2 * missing > weight)
            settled &= lowest == highest
        if settled:
            break
    return cuts


def _measure_documents(
    documents: DataFrame,
    dimensions: Sequence[str | Column],
    columns: Sequence[str | Column],
) -> DataFrame:
    coordinates = []
    for dimension, field in zip(dimensions, documents.select(*dimensions).schema):
        value = col(dimension) if isinstance(dimension, str) else dimension
        if isinstance(field.dataType, NumericType):
            coordinates.append(when(F.abs(value.cast("double")) < math.inf, value))
        else:
            coordinates.append(when(value.isNotNull(), xxhash64(value)))
    return documents.select(
        pack_row(*columns),
        "doc_id",
        (length(text_bytes()).cast("bigint") + 1).alias("weight"),
        xxhash64(text_bytes()).alias("text_hash"),
        array(*(coordinate.cast("double") for coordinate in coordinates)).alias(
            "place"
        ),
    )


def _colocate_duplicates(rows: DataFrame, heaviest: float) -> DataFrame:
    """Add `tie`. The rows of a group of equal texts that is light enough become the same point."""
    groups = (
        rows.groupBy("text_hash")
        .agg(
            F.min(struct("doc_id", "place"))["place"].alias("shared_place"),
            ((count("*") > 1) & (F.sum("weight") <= heaviest)).alias("together"),
        )
        .filter("together")
    )
    tie = xxhash64("text_hash", when(col("together").isNull(), col("doc_id")))
    return salted_join(rows, groups, ["text_hash"], "left").select(
        "row",
        "doc_id",
        "weight",
        coalesce("shared_place", "place").alias("place"),
        shiftrightunsigned(tie, 64 - _TIEBREAK_BITS).alias("tie"),
    )


def _scale_to_grid(bounds: Sequence[float | None]) -> Column:
    """Scale every dimension to the same integers, which makes their widths comparable."""
    steps = []
    for axis, (low, high) in enumerate(zip(bounds[::2], bounds[1::2])):
        share = try_divide(col("place")[axis] - lit(low), lit((high or 0) - (low or 0)))
        steps.append(coalesce(1 + floor(share * (2**_COORDINATE_BITS - 2)), lit(0)))
    return array(*steps)


def _assign_slots(placed: DataFrame, shards: int) -> DataFrame:
    """Number all rows at once, so that no shard has to pass through a single task."""
    order = ["shard", "doc_id", "tie"]
    numbered = number_rows(placed.select("row", *order), "number", order)
    counts = dict(numbered.groupBy("shard").count().collect())
    firsts = accumulate((counts.get(shard, 0) for shard in range(shards)), initial=1)
    slot = col("number") - get(bigint_array(firsts), col("shard"))
    return unpack_row(numbered, {"shard": col("shard"), "slot": slot})
