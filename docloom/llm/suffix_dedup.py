"""Exact substring deduplication using suffix arrays over shards of the corpus.

A window is `min_length` consecutive bytes of one document. Its anchor (a minimizer) is the minimum
hash of its substrings of a shorter, fixed length, so equal windows have equal anchors. Consecutive
windows with the same anchor form a segment. Segments are partitioned by anchor, which puts all
occurrences of a window in the same shard, where they are adjacent in the suffix array.

Two prefilters on metadata-only rows keep the shards small. First, a segment whose anchor occurs
once has no repeated window. Second, segments with equal 64-bit digests are treated as duplicates
and removed by digest alone: their bytes are never compared, so a hash collision would remove text
that isn't repeated. One representative is sorted only if its anchor also has a unique segment. As
a result, exact duplicates and the interiors of shared passages normally skip the suffix array.

If an anchor is still skewed, with too many distinct segments (as at the edges of a very common
passage), those segments are split again using longer anchors that distinguish them.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    first,
    inline,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from docloom.llm.corpus import (
    pack_row,
    sparse_join,
    stored_steps,
    text_bytes,
    unpack_row,
)
from docloom.llm.memory import releasing_memory
from docloom.llm.suffix_sort import SpillAllocator, sort_suffixes
from docloom.llm.vectors import (
    GOLDEN_RATIO_64,
    chunk_batches,
    flatten,
    mix64,
    lengths_to_offsets,
    run_starts,
)
from docloom.operators.joins import salted_join
from docloom.operators.reshape import union_all
from docloom.runtime.scratch import Scratch, materialize

_ROW_KEY = ["id", "row_hash"]
_SOURCE_KEY = [*_ROW_KEY, "offset"]
_SEGMENT_SCHEMA = (
    "id bigint, row_hash bigint, offset int, copies bigint,"
    " start int, length int, anchor bigint, anchor_recurs boolean, digest bigint"
)
_SPAN_SCHEMA = "id bigint, row_hash bigint, start int, end int"
_BYTE_HASHES = mix64(np.arange(1, 257, dtype=np.uint64))
_TERMINATOR, _SEPARATOR, _FIRST_BYTE = 0, 1, 2
_WINDOWS_PER_BATCH = 2**15
_CHUNK_BYTES = 2**21
_PREFILTER_RATIO = 16
_ANCHORS_PER_SHARD = 4


def find_repeated_spans(
    documents: DataFrame, min_length: int = 400, shard_bytes: int = 2**22
) -> DataFrame:
    """Add `spans`, `n_removed` and `kept` (the UTF-8 bytes left after removing repeated spans).

    A byte is removed if it is part of a `min_length`-byte substring that also occurs at another
    position in any row, including its own. Every occurrence is removed, so duplicate texts and
    duplicate rows of at least that length end up empty. `spans` holds the maximal removed ranges
    [`start`, `end`). `shard_bytes` sets how much data one task sorts and doesn't affect the result.
    """
    spans_df = _with_spans(documents, min_length, shard_bytes)
    n_removed = expr(
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start)"
    )
    kept_bytes = _remove_spans(col("spans")).cast("binary")
    return unpack_row(
        spans_df, {"spans": col("spans"), "n_removed": n_removed, "kept": kept_bytes}
    )


def cut_repeated_spans(
    documents: DataFrame, min_length: int = 400, shard_bytes: int = 2**22
) -> DataFrame:
    """Remove the spans of `find_repeated_spans` from `text`, widened to UTF-8 character boundaries.

    No rows are dropped. Null texts and texts without repeated spans are unchanged.
    """
    spans_df = _with_spans(documents, min_length, shard_bytes)
    aligned_spans = transform(
        "spans",
        lambda span: struct(
            _nearest_char_boundary(span["start"], -1).alias("start"),
            _nearest_char_boundary(span["end"], 1).alias("end"),
        ),
    )
    text = when(size("spans") > 0, _remove_spans(aligned_spans)).otherwise(
        col("row.text")
    )
    return unpack_row(spans_df, {"text": text})


def _remove_spans(spans: Column) -> Column:
    gaps = zip_with(
        array_prepend(spans["end"], 0),
        array_append(spans["start"], F.length("bytes")),
        lambda start, end: substring("bytes", start + 1, end - start).cast("string"),
    )
    return array_join(gaps, "")


def _nearest_char_boundary(position: Column, direction: int) -> Column:
    """Return the nearest UTF-8 character boundary from `position` in the given direction."""
    boundary = position + 3 * direction
    for distance in (2, 1, 0):
        candidate = position + distance * direction
        is_continuation = substring("bytes", candidate + 1, 1).between(
            lit(b"\x80"), lit(b"\xbf")
        )
        boundary = when(is_continuation, boundary).otherwise(candidate)
    return boundary


def _with_spans(documents: DataFrame, min_length: int, shard_bytes: int) -> DataFrame:
    """Return the packed rows with `bytes` and `spans` columns added."""
    packed_df = documents.select(
        pack_row(),
        coalesce(col("doc_id").cast("bigint"), lit(0)).alias("id"),
        xxhash64("doc_id", "text").alias("row_hash"),
    )
    texts = packed_df.select(*_ROW_KEY, "row.text").filter(
        octet_length("text") >= min_length
    )
    sources = texts.withColumns(
        {"text": text_bytes(), "offset": lit(0), "copies": expr("1L")}
    )
    with stored_steps(documents.sparkSession) as scratch:
        finder = _RepeatedSpanFinder(min_length, shard_bytes, scratch)
        span_dfs = finder.repeats(sources, choices=min_length - min_length // 3)
        spans = materialize(_merged(union_all(list(span_dfs))))
    joined = sparse_join(packed_df, spans, _ROW_KEY, "left").select(
        "row", "row.text", "spans"
    )
    return joined.withColumns(
        {"bytes": text_bytes(), "spans": coalesce("spans", array())}
    )


def _merged(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into one sorted array per document."""
    window_spec = Window.partitionBy(*_ROW_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_spans = (
        spans.distinct()
        .withColumn("apart", col("start") > prev_max_end)
        .withColumn("run", count_if("apart").over(window_spec))
        .groupBy(*_ROW_KEY, "run")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
    )
    return merged_spans.groupBy(*_ROW_KEY).agg(
        sort_array(collect_list("span")).alias("spans")
    )


@dataclass(frozen=True)
class _RepeatedSpanFinder:
    min_length: int
    shard_bytes: int
    scratch: Scratch

    def repeats(self, sources: DataFrame, choices: int) -> Iterator[DataFrame]:
        """Yield DataFrames of spans that together cover all repeated windows in `sources`.

        Each source row holds the `text` at an `offset` of a document and represents `copies`
        occurrences. A window's anchor is selected from `choices` candidate substrings; when
        `choices` is 1, the anchor is the hash of the whole window.
        """
        checkpoint = self.scratch.materialize
        split_segments = partial(
            _split_into_segments, min_length=self.min_length, choices=choices
        )
        with Scratch(sources.sparkSession) as temp_scratch:
            texts = sources.select(*_SOURCE_KEY, "copies", "text")
            segments = temp_scratch.materialize(
                texts.mapInArrow(split_segments, _SEGMENT_SCHEMA)
            )
            yield checkpoint(_segments_to_spans(segments.filter("anchor IS NULL")))
            candidates = checkpoint(
                _filter_shared_anchors(
                    segments.filter("anchor IS NOT NULL"), temp_scratch
                )
            )
        location_aggs = [
            first(name).alias(name) for name in (*_SOURCE_KEY, "start", "length")
        ]
        distinct_segments = checkpoint(
            candidates.groupBy("anchor", "digest").agg(
                F.sum("copies").alias("copies"), *location_aggs
            )
        )
        duplicate_keys = distinct_segments.filter("copies > 1").select(
            "anchor", "digest"
        )
        yield checkpoint(
            _segments_to_spans(
                salted_join(
                    candidates, duplicate_keys, ["anchor", "digest"], "left_semi"
                )
            )
        )

        pieces = checkpoint(self._unsettled_pieces(sources, distinct_segments))
        is_skewed = (col("load") > self.shard_bytes // _ANCHORS_PER_SHARD) & lit(
            choices > 1
        )
        bytes_by_skew = dict(pieces.groupBy(is_skewed).agg(F.sum("length")).collect())
        if False in bytes_by_skew:
            n_shards = math.ceil(bytes_by_skew[False] / self.shard_bytes)
            find_repeats = partial(_find_repeats_in_shard, min_length=self.min_length)
            sharded_df = pieces.filter(~is_skewed).repartition(n_shards, "anchor")
            yield checkpoint(
                sharded_df.select(*_SOURCE_KEY, "length", "text").mapInArrow(
                    find_repeats, _SPAN_SCHEMA
                )
            )
        if True in bytes_by_skew:
            yield from self.repeats(
                pieces.filter(is_skewed), max(1, choices // _PREFILTER_RATIO)
            )

    def _unsettled_pieces(
        self, sources: DataFrame, distinct_segments: DataFrame
    ) -> DataFrame:
        """Fetch the bytes of every distinct segment whose anchor has at least one unique segment."""
        anchor_stats = (
            distinct_segments.groupBy("anchor")
            .agg(F.sum("length").alias("load"), F.min("copies").alias("fewest"))
            .filter("fewest = 1")
        )
        unresolved_df = salted_join(distinct_segments, anchor_stats, ["anchor"])
        parts = collect_list(struct("anchor", "load", "copies", "start", "length"))
        parts_by_source = self.scratch.materialize(
            unresolved_df.groupBy(*_SOURCE_KEY).agg(parts.alias("parts"))
        )
        return (
            sparse_join(
                sources.select(*_SOURCE_KEY, "text"),
                parts_by_source,
                _SOURCE_KEY,
                "inner",
            )
            .dropDuplicates(_SOURCE_KEY)
            .select(*_SOURCE_KEY, "text", inline("parts"))
            .withColumn("text", expr("substring(text, start + 1, length)"))
            .withColumn("offset", expr("offset + start"))
            .drop("start")
        )


def _filter_shared_anchors(segments: DataFrame, scratch: Scratch) -> DataFrame:
    """Keep the segments whose anchor occurs more than once.

    A segment that shares its anchor with no other can still repeat internally, but only if the
    anchor recurs within it.
    """
    is_repeated = (F.sum("copies") > 1) | bool_or("anchor_recurs")
    anchors = (
        segments.groupBy("anchor").agg(is_repeated.alias("repeats")).filter("repeats")
    )
    return sparse_join(
        segments, scratch.materialize(anchors.drop("repeats")), ["anchor"], "inner"
    )


def _segments_to_spans(segments: DataFrame) -> DataFrame:
    return segments.selectExpr(
        *_ROW_KEY, "offset + start AS start", "offset + start + length AS end"
    )


@releasing_memory
def _split_into_segments(
    batches: Iterator[pa.RecordBatch], min_length: int, choices: int
) -> Iterator[pa.RecordBatch]:
    """Yield one metadata row per distinct segment in each chunk, summing `copies` over duplicates.

    Duplicate segments are already known to repeat, so each consecutive run of them is also emitted
    as an extra row with a null anchor.
    """
    for batch in chunk_batches(batches, _CHUNK_BYTES):
        row_indices, segments = _build_segments(batch, min_length, choices)
        starts = segments["start"].to_numpy()
        lengths = segments["length"].to_numpy()
        _, first_indices, group_ids = np.unique(
            segments["digest"], return_index=True, return_inverse=True
        )
        copies = np.bincount(group_ids, segments["copies"]).astype(np.int64)
        yield _replace_columns(segments.take(first_indices), copies=copies)

        duplicates = np.flatnonzero(copies[group_ids] > 1)
        run_offsets = run_starts(
            duplicates - np.arange(len(duplicates)), row_indices[duplicates]
        )
        ends = np.maximum.reduceat((starts + lengths)[duplicates], run_offsets)
        first_indices = duplicates[run_offsets]
        null_anchors = pa.nulls(len(run_offsets), pa.int64())
        yield _replace_columns(
            segments.take(first_indices),
            length=ends - starts[first_indices],
            anchor=null_anchors,
        )


def _replace_columns(batch: pa.RecordBatch, **columns) -> pa.RecordBatch:
    return pa.record_batch(
        {name: columns.get(name, batch[name]) for name in batch.column_names}
    )


def _build_segments(
    sources: pa.RecordBatch, min_length: int, choices: int
) -> tuple[np.ndarray, pa.RecordBatch]:
    """Return each segment's source row index and the segments themselves, in text order."""
    data, offsets = flatten(sources["text"])
    anchors, anchor_positions = _find_anchors(data, min_length, choices)
    window_stops = offsets[1:] - min_length + 1
    boundaries = np.unique(
        np.concatenate((run_starts(anchors), offsets[:-1], window_stops))
    )
    row_indices = offsets.searchsorted(boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < window_stops[row_indices]
    row_indices, first_windows, last_windows = (
        row_indices[in_bounds],
        boundaries[:-1][in_bounds],
        boundaries[1:][in_bounds] - 1,
    )
    view = memoryview(data)
    byte_ranges = zip(first_windows.tolist(), (last_windows + min_length).tolist())
    digests = [xxhash.xxh3_64_intdigest(view[start:end]) for start, end in byte_ranges]
    return row_indices, pa.record_batch(
        {
            **{
                name: sources[name].take(row_indices)
                for name in (*_SOURCE_KEY, "copies")
            },
            "start": (first_windows - offsets[row_indices]).astype(np.int32),
            "length": (last_windows + min_length - first_windows).astype(np.int32),
            "anchor": anchors[first_windows].view(np.int64),
            "anchor_recurs": anchor_positions.searchsorted(last_windows)
            > anchor_positions.searchsorted(first_windows),
            "digest": np.array(digests, np.uint64).view(np.int64),
        }
    )


def _find_anchors(
    data: np.ndarray, min_length: int, choices: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return every window's anchor and the indices of the windows that start with their anchor."""
    anchors = np.empty(len(data) - min_length + 1, np.uint64)
    starts_with_anchor = np.empty(len(anchors), bool)
    for start in range(0, len(anchors), _WINDOWS_PER_BATCH):
        stop = min(start + _WINDOWS_PER_BATCH, len(anchors))
        hashes = _rolling_hashes(
            data[start : stop + min_length - 1], min_length - choices + 1
        )
        anchors[start:stop] = _rolling_minima(hashes, choices)
        starts_with_anchor[start:stop] = anchors[start:stop] == hashes[: stop - start]
    return anchors, np.flatnonzero(starts_with_anchor)


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Compute a polynomial hash of every substring of `length` bytes by repeated doubling."""
    byte_hashes = _BYTE_HASHES.take(data)
    hashes, width = byte_hashes, 1
    for bit in f"{length:b}"[1:]:
        hashes = (
            hashes[:-width] * np.uint64(pow(int(GOLDEN_RATIO_64), width, 2**64))
            + hashes[width:]
        )
        width *= 2
        if bit == "1":
            hashes = hashes[:-1] * GOLDEN_RATIO_64 + byte_hashes[width:]
            width += 1
    return hashes


def _rolling_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        values = np.minimum(values[:-step], values[step:])
        width = width + step
    return values


@releasing_memory
def _find_repeats_in_shard(
    batches: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    """Build the shard's suffix array and yield spans for windows that match an adjacent suffix."""
    allocator = SpillAllocator()
    with allocator.spill_file() as metadata_file:
        text = allocator.concatenate(_spill_pieces(batches, metadata_file), np.uint16)
        suffix_array, lcp = sort_suffixes(
            text, _FIRST_BYTE + 256, min_length, allocator
        )
        is_repeated = allocator.zeros(len(text), bool)
        for block in allocator.blocks(len(text)):
            is_match = lcp[block.start : block.stop + 1] == min_length
            is_repeated[suffix_array[block][is_match[:-1] | is_match[1:]]] = True
        metadata_file.seek(0)
        position = 0
        while position < len(text) - 1:
            pieces = pa.ipc.open_stream(metadata_file).read_all().to_batches()[0]
            offsets = lengths_to_offsets(pieces["length"].to_numpy() + 1)
            yield _windows_to_spans(
                pieces,
                offsets,
                is_repeated[position : position + offsets[-1]],
                min_length,
            )
            position += offsets[-1]


def _spill_pieces(
    batches: Iterator[pa.RecordBatch], metadata_file
) -> Iterator[np.ndarray]:
    """Yield the shard's text as symbols, writing each piece's location to `metadata_file`."""
    for batch in chunk_batches(batches, _CHUNK_BYTES):
        metadata = batch.drop_columns("text")
        with pa.ipc.new_stream(metadata_file, metadata.schema) as stream:
            stream.write(metadata)
        data, offsets = flatten(batch["text"])
        yield np.insert(data + np.uint16(_FIRST_BYTE), offsets[1:], _SEPARATOR)
    yield np.array([_TERMINATOR])


def _windows_to_spans(
    pieces: pa.RecordBatch,
    offsets: np.ndarray,
    is_repeated: np.ndarray,
    min_length: int,
) -> pa.RecordBatch:
    """Convert runs of repeated windows to document spans, skipping windows that overrun a piece."""
    windows = np.flatnonzero(is_repeated)
    row_indices = offsets.searchsorted(windows, "right") - 1
    in_bounds = windows + min_length < offsets[row_indices + 1]
    windows, row_indices = windows[in_bounds], row_indices[in_bounds]
    run_offsets = run_starts(windows - np.arange(len(windows)), row_indices)
    row_indices, run_lengths = row_indices[run_offsets], np.diff(
        run_offsets, append=len(windows)
    )
    starts = (
        windows[run_offsets]
        - offsets[row_indices]
        + pieces["offset"].to_numpy()[row_indices]
    )
    ends = starts + run_lengths + min_length - 1
    key_columns = {name: pieces[name].take(row_indices) for name in _ROW_KEY}
    return pa.record_batch(
        {**key_columns, "start": starts.astype(np.int32), "end": ends.astype(np.int32)}
    )
