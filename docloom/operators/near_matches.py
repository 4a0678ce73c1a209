"""Find strings at edit distance 1 without an all-pairs comparison."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    concat,
    inline,
    length,
    lit,
    struct,
    substr,
    transform,
)


def find_one_edit_pairs(df: DataFrame, block: Sequence[str], column: str) -> DataFrame:
    """Return each pair of strings in a block that differ by one insertion or substitution, once.

    `df` must have distinct rows; the matching string is returned in `other_<column>`. Two such
    strings have the same prefix and suffix after deleting one character from one and at most one
    from the other. Joining on that prefix and suffix finds exactly the matches, and spreads a large
    block over as many join keys as it has strings.
    """
    other_col = f"other_{column}"
    keys = [*block, "_before", "_after"]
    left = df.select(*block, column, inline(_deletion_variants(col(column), 1)))
    right = df.select(
        *block,
        col(column).alias(other_col),
        inline(
            concat(
                _deletion_variants(col(column), 1), _deletion_variants(col(column), 0)
            )
        ),
    )
    is_canonical_order = (length(column) > length(other_col)) | (
        col(column) < col(other_col)
    )
    return (
        left.join(right, keys)
        .filter(is_canonical_order)
        .select(*block, column, other_col)
        .distinct()
    )


def _deletion_variants(text: Column, width: int) -> Column:
    """Return the prefix and suffix left by each deletion of `width` consecutive characters."""
    positions = array_repeat(lit(0), length(text) - width + 1)
    return transform(
        positions,
        lambda _, pos: struct(
            F.left(text, pos).alias("_before"),
            substr(text, pos + width + 1).alias("_after"),
        ),
    )
