"""Vectorized executor-side helpers that process a batch of texts as one flat buffer with offsets."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Constants from the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

NOT_WHITESPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, with the total length as the last element."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all ranges [start, start + length)."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices where any column differs from the previous row, including index 0."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype=np.float64
) -> np.ndarray:
    """Sum each segment of `values`. `offsets` must start at 0 and end at `len(values)`."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def flatten(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a binary array, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a data buffer and offsets; the inverse of `flatten`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def chunk_slices(offsets: np.ndarray, chunk_size: int) -> Iterator[slice]:
    """Yield row slices spanning at most `chunk_size` units. An oversized row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + chunk_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def chunk_texts(arrays: Iterable[pa.Array], chunk_bytes: int) -> Iterator[pa.Array]:
    """Split binary arrays into chunks of about `chunk_bytes` to bound a task's working memory."""
    for texts in arrays:
        yield from (
            texts[rows] for rows in chunk_slices(flatten(texts)[1], chunk_bytes)
        )


def chunk_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Like `chunk_texts`, but for record batches with a binary `text` column."""
    for batch in batches:
        yield from (
            batch[rows] for rows in chunk_slices(flatten(batch["text"])[1], chunk_bytes)
        )


def decoded(texts: pa.Array) -> list[str]:
    """Decode binary texts as UTF-8, replacing invalid bytes with U+FFFD."""
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Like `flatten`, but return Unicode code points and character offsets."""
    points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    return points, lengths_to_offsets(
        np.fromiter(map(len, texts), np.int64, len(texts))
    )


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts as byte ranges of `data`. `offsets` delimits each text's words."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: np.ndarray = NOT_WHITESPACE) -> "Words":
        """Split texts into words: maximal runs of bytes flagged in the `word_bytes` lookup table."""
        data, text_offsets = flatten(texts)
        in_word = np.concatenate(([False], word_bytes.take(data), [False]))
        is_boundary = in_word[1:] != in_word[:-1]
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(is_boundary & in_word[1:])
        ends = np.flatnonzero(is_boundary & in_word[:-1])
        return cls(data, starts, ends - starts, np.searchsorted(starts, text_offsets))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word, computed in 8-byte blocks."""
        padded = np.concatenate((self.data, np.zeros(8, np.uint8)))
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        hashes = mix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        )
        long_words = np.flatnonzero(self.lengths > 8)
        n_tail_blocks = (self.lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_tail_blocks)
        block_offsets = 8 * concat_ranges(np.ones_like(n_tail_blocks), n_tail_blocks)
        block_lengths = np.minimum(self.lengths[word_indices] - block_offsets, 8)
        tail_blocks = (
            uint64_view[self.starts[word_indices] + block_offsets]
            & _LOW_BYTE_MASKS[block_lengths]
        )
        tail_blocks = mix64(
            tail_blocks + GOLDEN_RATIO_64 * block_offsets.astype(np.uint64)
        )
        hashes[long_words] += segment_sums(
            tail_blocks, lengths_to_offsets(n_tail_blocks), np.uint64
        )
        return hashes + GOLDEN_RATIO_64 * self.lengths.astype(np.uint64)
