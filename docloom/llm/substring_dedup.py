"""Remove passages that occur in an earlier document, doubling the window length at each level.

A window of words can only be a duplicate if every shorter window inside it is too. The first level
finds the short windows that occur more than once in the corpus. Windows of twice the length are
checked only where all the shorter ones are duplicates, and so on, until the full length is reached
or no candidates remain. Documents without candidates are pruned, so later levels read only a
fraction of the corpus.

Each level is one request/response exchange. A block of documents packs its distinct window hashes
and shuffles them to buckets by hash range. Each bucket replies with the hashes that duplicate those
of another block. A passage therefore adds at most one entry per block to its bucket, however
frequent it is. Full-length windows are compared by 128-bit hash. Shorter windows use 32 bits within
their bucket, since a collision only produces a false-positive candidate.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    shiftleft,
    spark_partition_id,
)

from docloom.llm.corpus import (
    id_with_nulls_last,
    pack_row,
    sparse_join,
    stored_steps,
    text_bytes,
    unpack_row,
)
from docloom.llm.vectors import (
    GOLDEN_RATIO_64,
    Words,
    binary_array,
    flatten,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    segment_sums,
)
from docloom.runtime.scratch import Scratch, materialize

# `live` is a mask with one byte per word, set if the full-length window starting there is a candidate.
_CANDIDATE_SCHEMA = (
    "block bigint, row_id bigint, owner bigint, size int, text binary, live binary"
)
_PACKET_SCHEMA = "bucket bigint, block bigint, entries binary"
_CHANGED_ROW_SCHEMA = "row_id bigint, kept binary, n_removed bigint"
_HASH, _CHECK, _OWNER = range(3)


def find_repeated_passages(
    documents: DataFrame,
    window_words: int = 13,
    first_length: int = 4,
    block_bytes: int = 2**22,
) -> DataFrame:
    """Add `kept`, the deduplicated text, and `n_removed`, the number of words removed.

    Words are split on ASCII whitespace and compared exactly. A word and its trailing whitespace are
    removed if it lies within `window_words` consecutive words that also occur in a document with a
    smaller id. Rows with equal ids are not deduplicated against each other, and null ids sort last.
    Null text stays null. `first_length` (the window length of the first level) and `block_bytes`
    (the amount of text a task processes at once) only affect performance.
    """
    spark = documents.sparkSession
    with stored_steps(spark), ExitStack() as level_cleanup:
        corpus_df = materialize(_assign_blocks(documents, block_bytes))
        candidates_df = corpus_df.select(
            "block", "row_id", "owner", "size", "row.text"
        ).withColumns({"text": text_bytes(), "live": lit(None).cast("binary")})
        for length in doubling_window_lengths(first_length, window_words):
            total_bytes = candidates_df.agg(F.sum("size")).first()[0] or 0
            num_buckets = math.ceil(total_bytes / block_bytes)
            if length == window_words or not total_bytes:
                break
            # Delete the previous level's candidates as soon as this level's are materialized.
            with level_cleanup.pop_all():
                materialize_fn = level_cleanup.enter_context(Scratch(spark)).materialize
                candidates_df = _WindowLevel(length, window_words, num_buckets).run(
                    candidates_df, materialize_fn
                )
        changed_df = _WindowLevel(window_words, window_words, num_buckets).run(
            candidates_df, materialize
        )
    output_columns = {
        "kept": coalesce(col("kept").cast("string"), col("row.text")),
        "n_removed": coalesce("n_removed", lit(0)),
    }
    return unpack_row(
        sparse_join(corpus_df, changed_df, ["row_id"], "left"), output_columns
    )


def doubling_window_lengths(first: int, last: int) -> list[int]:
    """Return the window length for each level, doubling from `first` up to `last`, e.g. 4, 8, 13."""
    return (
        [last] if first >= last else [first, *doubling_window_lengths(2 * first, last)]
    )


def _assign_blocks(documents: DataFrame, block_bytes: int) -> DataFrame:
    """Assign row ids and group adjacent rows into blocks. Both are stable only once materialized."""

    @arrow_udf("bigint")
    def assign_local_block_ids(size_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cumulative_bytes = 0
        for sizes in size_batches:
            offsets = cumulative_bytes + lengths_to_offsets(sizes.to_numpy())
            yield pa.array(offsets[:-1] // block_bytes)
            cumulative_bytes = offsets[-1]

    text_size = F.length(text_bytes())
    partition_prefix = shiftleft(spark_partition_id().cast("bigint"), 32)
    return documents.select(
        pack_row(),
        (partition_prefix + assign_local_block_ids(text_size)).alias("block"),
        monotonically_increasing_id().alias("row_id"),
        id_with_nulls_last().alias("owner"),
        text_size.alias("size"),
    )


@dataclass(frozen=True)
class _WindowLevel:
    """A duplicate-detection pass for one window length.

    Each window is represented by an entry holding its hash. At full length, the entry also holds
    a secondary hash and the id of the document (`owner`).
    """

    length: int
    window_words: int
    buckets: int

    @property
    def is_last(self) -> bool:
        return self.length == self.window_words

    def run(
        self, candidates_df: DataFrame, materialize_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return the documents that still have candidates; at full length, remove those passages."""

        def find_bucket_duplicates(packets: pa.Table) -> pa.Table:
            return self._answer(packets)

        def apply_replies(rows: pa.Table, replies: pa.Table) -> pa.Table:
            words, candidate_mask = self._narrow(rows, replies)
            if self.is_last:
                rows = _remove_words(
                    rows, words, _dilate_flags(candidate_mask, self.window_words)
                )
            else:
                packed_mask = binary_array(candidate_mask.view(np.uint8), words.offsets)
                rows = rows.drop_columns("live").append_column("live", packed_mask)
            return rows.filter(
                segment_sums(candidate_mask, words.offsets, np.int64) > 0
            )

        packets_df = candidates_df.mapInArrow(self._send, _PACKET_SCHEMA)
        with Scratch(candidates_df.sparkSession) as scratch:
            replies_df = scratch.materialize(
                packets_df.groupBy("bucket").applyInArrow(
                    find_bucket_duplicates, _PACKET_SCHEMA
                )
            )
            cogrouped = candidates_df.groupBy("block").cogroup(
                replies_df.groupBy("block")
            )
            return materialize_fn(
                cogrouped.applyInArrow(
                    apply_replies,
                    _CHANGED_ROW_SCHEMA if self.is_last else _CANDIDATE_SCHEMA,
                )
            )

    def _send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block_ids = batch["block"].to_numpy()
            for start, stop in pairwise([*run_starts(block_ids), len(block_ids)]):
                *_, entries = self._windows(pa.table(batch[start:stop]))
                distinct_entries = self._distinct(entries)
                bucket_ids = self._buckets(distinct_entries[:, _HASH])
                bucket_starts = run_starts(bucket_ids)
                source_block_ids = np.full(len(bucket_starts), block_ids[start])
                offsets = np.append(bucket_starts, len(distinct_entries))
                yield self._pack(
                    bucket_ids[bucket_starts],
                    source_block_ids,
                    distinct_entries,
                    offsets,
                )

    def _answer(self, packets: pa.Table) -> pa.Table:
        entries, offsets = self._unpack(packets)
        canonical_entries, is_duplicate = self._compare(entries)
        duplicate_indices = np.flatnonzero(is_duplicate)
        routing_keys = packets["bucket"].to_numpy(), packets["block"].to_numpy()
        return pa.table(
            self._pack(
                *routing_keys,
                canonical_entries[duplicate_indices],
                duplicate_indices.searchsorted(offsets)
            )
        )

    def _narrow(self, rows: pa.Table, replies: pa.Table) -> tuple[Words, np.ndarray]:
        """Return the words and a mask of the candidates whose windows are all duplicates.

        A window may be duplicated within this block or in another one.
        """
        words, candidate_mask, starts, entries = self._windows(rows)
        _, is_duplicate = self._compare(
            np.concatenate((entries, self._unpack(replies)[0]))
        )
        is_unique = np.zeros(len(candidate_mask), bool)
        is_unique[starts] = ~is_duplicate[: len(entries)]
        return (
            words,
            candidate_mask
            & ~_dilate_flags(is_unique[::-1], self.window_words - self.length + 1)[
                ::-1
            ],
        )

    def _windows(
        self, rows: pa.Table
    ) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
        """Return the words, the candidate mask, and the start and entry of each window in a candidate."""
        words = Words.of(rows["text"].combine_chunks())
        if rows["live"].null_count:
            doc_ends = words.offsets[1:].repeat(np.diff(words.offsets))
            candidate_mask = np.arange(len(doc_ends)) + self.window_words <= doc_ends
        else:
            candidate_mask = flatten(rows["live"].combine_chunks())[0].view(bool)
        starts = np.flatnonzero(
            _dilate_flags(candidate_mask, self.window_words - self.length + 1)
        )
        hashes = words.hashes()
        columns = [self._window_hashes(hashes, starts)]
        if self.is_last:
            doc_ids = rows["owner"].to_numpy().repeat(np.diff(words.offsets))
            columns += [self._window_hashes(mix64(hashes), starts), doc_ids[starts]]
        return words, candidate_mask, starts, np.column_stack(columns)

    def _window_hashes(self, word_hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        hashes = word_hashes.copy()
        for shift in range(1, self.length):
            hashes *= GOLDEN_RATIO_64
            hashes[:-shift] += word_hashes[shift:]
        hashes = mix64(hashes[starts]).view(np.int64)
        return hashes if self.is_last else hashes % (self.buckets << 32)

    def _buckets(self, hashes: np.ndarray) -> np.ndarray:
        """Map hashes to bucket ids.

        For short windows, the upper 32 bits are the bucket id and can be omitted from the payload.
        """
        upper_bits = hashes >> 32
        return (upper_bits + 2**31) * self.buckets >> 32 if self.is_last else upper_bits

    def _distinct(self, entries: np.ndarray) -> np.ndarray:
        """Return one entry per window, sorted by hash; at full length, keep the smallest document id."""
        if not self.is_last:
            hashes = np.sort(entries[:, _HASH])
            return hashes[run_starts(hashes), None]
        order, starts = self._runs(entries)
        distinct_entries = entries[order[starts]]
        distinct_entries[:, _OWNER] = np.minimum.reduceat(
            entries[order, _OWNER], starts
        )
        return distinct_entries

    def _compare(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each entry, the canonical entry of its window and whether it is a duplicate.

        A short window is a duplicate if any other entry matches it. A full-length window is a
        duplicate only if a matching entry has a smaller document id.
        """
        order, starts = self._runs(entries)
        counts = np.diff(starts, append=len(order))
        if not self.is_last:
            is_duplicate = np.empty(len(order), bool)
            is_duplicate[order] = (counts > 1).repeat(counts)
            return entries, is_duplicate
        canonical_entries = entries.copy()
        canonical_entries[order, _OWNER] = np.minimum.reduceat(
            entries[order, _OWNER], starts
        ).repeat(counts)
        return canonical_entries, canonical_entries[:, _OWNER] < entries[:, _OWNER]

    def _runs(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sort order that groups equal windows and the start index of each group."""
        hashes = entries[:, _HASH].copy()
        order = hashes.argsort()
        starts = run_starts(hashes[order])
        if self.is_last and not np.array_equal(
            starts, run_starts(entries[order, _CHECK])
        ):
            order = np.lexsort((entries[:, _CHECK], hashes))
            starts = run_starts(hashes[order], entries[order, _CHECK])
        return order, starts

    def _pack(
        self,
        bucket_ids: np.ndarray,
        block_ids: np.ndarray,
        entries: np.ndarray,
        offsets: np.ndarray,
    ) -> pa.RecordBatch:
        payload = entries if self.is_last else entries.astype(np.uint32)
        packed = binary_array(
            payload.ravel(), offsets * payload.itemsize * payload.shape[1]
        )
        packets = pa.record_batch(
            {"bucket": bucket_ids, "block": block_ids, "entries": packed}
        )
        return packets.filter(np.diff(offsets) > 0)

    def _unpack(self, packets: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten(packets["entries"].combine_chunks())
        if self.is_last:
            return data.view(np.int64).reshape(-1, 3), offsets // 24
        upper_bits = (packets["bucket"].to_numpy() << 32).repeat(np.diff(offsets) // 4)
        return (upper_bits | data.view(np.uint32))[:, None], offsets // 4


def _dilate_flags(flags: np.ndarray, width: int) -> np.ndarray:
    """Extend each set flag to cover `width` positions, starting at its own index."""
    dilated = flags.copy()
    for shift in range(1, width):
        dilated[shift:] |= flags[:-shift]
    return dilated


def _remove_words(rows: pa.Table, words: Words, remove_mask: np.ndarray) -> pa.Table:
    offsets = lengths_to_offsets(rows["size"].to_numpy())
    text_ends = offsets[1:].repeat(np.diff(words.offsets))
    word_ends = np.minimum(np.append(words.starts[1:], offsets[-1]), text_ends)
    removed_bytes = np.where(remove_mask, word_ends - words.starts, 0)
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[concat_ranges(words.starts[remove_mask], removed_bytes[remove_mask])] = (
        False
    )
    deduped_texts = binary_array(
        words.data[keep_mask],
        offsets - lengths_to_offsets(removed_bytes)[words.offsets],
    )
    n_removed = segment_sums(remove_mask, words.offsets, np.int64)
    return pa.table(
        {"row_id": rows["row_id"], "kept": deduped_texts, "n_removed": n_removed}
    )
