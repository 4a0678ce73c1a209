"""Near-duplicate detection with 64-bit SimHash fingerprints.

A fingerprint is embedded as the bit counts of its 32 two-bit segments. Flipping a bit changes one
count by one, so the Manhattan distance between two embeddings is a lower bound on their Hamming
distance. Each distinct fingerprint is exploded to the grid cells within half the maximum distance,
so any two fingerprints within that maximum share a cell. Joining on the cell yields candidate
pairs, which are then verified by exact Hamming distance.

Short segments keep cells sparse: two random fingerprints embed to the same cell with a probability
of 2^-45, compared with 2^-19 for eight-bit segments.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, xxhash64

from docloom.llm.corpus import (
    map_texts,
    pack_row,
    sparse_join,
    stored_steps,
    unpack_row,
)
from docloom.operators.components import connected_components
from docloom.operators.joins import salted_join, tiled_join
from docloom.runtime.scratch import materialize

_SEED = 42
_NUM_SEGMENTS = 32
_SEGMENT_LOW_BIT_MASK = 0x5555555555555555
_FINGERPRINTS_PER_TILE = 2_000
_CHUNK_BYTES = 2**22


def compute_fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Return the SimHash fingerprint of `text` as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on
    ASCII whitespace, with A-Z lowercased. A text with fewer than `shingle_words` words forms a
    single shingle, and a text without words has fingerprint 0.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group near duplicates, returning only `doc_id`, `fingerprint` and `component_id` per row.

    Fingerprints within a Hamming distance of `max_distance` are linked, and `component_id` is the
    smallest id in the connected component. Null and blank texts share fingerprint 0 and therefore
    form a group. Null ids are ignored, so `component_id` is null only if all ids in the group are.
    """
    with stored_steps(documents.sparkSession):
        fingerprints_df = materialize(
            documents.select("doc_id", _compute_fingerprints(documents, shingle_words))
        )
        groups_df = _find_duplicate_groups(fingerprints_df, max_distance)
    return salted_join(fingerprints_df, groups_df, ["fingerprint"], "left").select(
        "doc_id",
        "fingerprint",
        coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row, the one with the smallest id, per `find_near_duplicate_groups` group.

    If several rows have that id, or all ids are null, the text hash breaks the tie.
    """
    packed_df = documents.select(
        pack_row(), "doc_id", "text", xxhash64("text").alias("text_hash")
    )
    key_columns = ["doc_id", "text_hash"]
    with stored_steps(documents.sparkSession) as scratch:
        fingerprints_df = scratch.materialize(
            packed_df.select(
                *key_columns, _compute_fingerprints(packed_df, shingle_words)
            )
        )
        grouped_df = salted_join(
            fingerprints_df,
            _find_duplicate_groups(fingerprints_df, max_distance),
            ["fingerprint"],
        )
        members_df = scratch.materialize(
            grouped_df.groupBy("group", "component_id", *key_columns).count()
        )
        has_min_id = col("doc_id").eqNullSafe(col("component_id"))
        canonical_df = (
            members_df.filter(has_min_id)
            .groupBy("group")
            .agg(F.min("text_hash").alias("winner"))
        )
        is_canonical = has_min_id & (col("text_hash") == col("winner"))
        duplicate_keys_df = materialize(
            salted_join(members_df, canonical_df, ["group"])
            .filter(~is_canonical | (col("count") > 1))
            .select(*key_columns, is_canonical.alias("stays_once"))
        )
    flagged_df = sparse_join(
        packed_df.drop("text"),
        duplicate_keys_df,
        key_columns,
        "left",
        nulls_match=["doc_id"],
    )
    deduped_df = flagged_df.filter("stays_once IS NULL")
    if not duplicate_keys_df.filter("stays_once").isEmpty():
        deduped_df = deduped_df.unionByName(
            flagged_df.filter("stays_once").dropDuplicates(key_columns)
        )
    return unpack_row(deduped_df)


def find_near_duplicate_pairs(
    fingerprints_df: DataFrame, max_distance: int
) -> DataFrame:
    """Return all pairs (`one`, `other`) of distinct `fingerprint` values within `max_distance` bits."""
    left_df = _explode_neighbor_cells(
        fingerprints_df, (max_distance + 1) // 2
    ).withColumnRenamed("fingerprint", "one")
    right_df = _explode_neighbor_cells(
        fingerprints_df, max_distance // 2
    ).withColumnRenamed("fingerprint", "other")
    # Hint a sort-merge join: Spark's size estimate ignores the explode and may trigger a broadcast.
    candidates_df = tiled_join(
        left_df.hint("merge"), right_df, ["cell"], _FINGERPRINTS_PER_TILE
    )
    verified_df = candidates_df.filter(
        f"one < other AND bit_count(one ^ other) <= {max_distance:d}"
    )
    return verified_df.select("one", "other").distinct()


def _compute_fingerprints(documents: DataFrame, shingle_words: int) -> Column:
    def compute_batch(texts: pa.Array) -> pa.Array:
        fingerprints = [
            compute_fingerprint(text, shingle_words) for text in texts.to_pylist()
        ]
        return pa.array(fingerprints, pa.int64())

    return map_texts(documents, compute_batch, "bigint", _CHUNK_BYTES).alias(
        "fingerprint"
    )


def _explode_neighbor_cells(fingerprints_df: DataFrame, radius: int) -> DataFrame:
    """Pair each fingerprint with every cell within Manhattan distance `radius` of its embedding.

    A cell is encoded as a bigint that stores each segment's bit count in that segment's two bits.
    """
    low_bits = f"(fingerprint & {_SEGMENT_LOW_BIT_MASK})"
    high_bits = f"(shiftrightunsigned(fingerprint, 1) & {_SEGMENT_LOW_BIT_MASK})"
    segment_counts = (
        f"({low_bits} ^ {high_bits}) | shiftleft({low_bits} & {high_bits}, 1)"
    )
    cells_df = fingerprints_df.selectExpr("fingerprint", f"{segment_counts} AS cell")
    deltas = [
        (0, 0),
        *((2 * segment, step) for segment in range(_NUM_SEGMENTS) for step in (-1, 1)),
    ]
    explode_deltas = f"inline(array({', '.join(f'struct{delta}' for delta in deltas)})) AS (shift, step)"
    for iteration in range(radius):
        cells_df = (
            cells_df.selectExpr("*", explode_deltas)
            .selectExpr("*", "shiftrightunsigned(cell, shift) & 3 AS bits")
            .filter("bits + step BETWEEN 0 AND 2")
            .selectExpr(
                "fingerprint", "cell ^ shiftleft(bits ^ (bits + step), shift) AS cell"
            )
        )
        if iteration:
            cells_df = cells_df.distinct()
    return cells_df


def _find_duplicate_groups(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Return (`fingerprint`, `group`, `component_id`) for groups with more than one row."""
    with stored_steps(fingerprints_df.sparkSession) as scratch:
        nodes_df = scratch.materialize(
            fingerprints_df.groupBy("fingerprint").agg(
                F.min("doc_id").alias("first_id"), count("*").alias("copies")
            )
        )
        components_df = connected_components(
            find_near_duplicate_pairs(nodes_df, max_distance)
        ).toDF("fingerprint", "root")
        members_df = scratch.materialize(
            nodes_df.join(components_df, "fingerprint", "left")
            .filter("copies > 1 OR root IS NOT NULL")
            .select(
                "fingerprint",
                "first_id",
                coalesce("root", "fingerprint").alias("group"),
            )
        )
        component_ids_df = members_df.groupBy("group").agg(
            F.min("first_id").alias("component_id")
        )
        return materialize(
            salted_join(members_df.drop("first_id"), component_ids_df, ["group"])
        )
