"""Suffix array and longest common prefix (LCP) array of one shard, by external induced sorting.

A suffix is *S-type* (small) if it sorts before the next suffix in the text, and *L-type* (large)
otherwise. An *LMS* (leftmost S-type) suffix, or seed, is an S-type suffix that directly follows an
L-type one. Given the sorted LMS suffixes, one pass over a priority queue induces the order of the
L-type suffixes and a second pass that of the S-type ones. The LMS suffixes are sorted by recursing
on a text of at most half the length. Each queue entry carries its LCP with its predecessor, which
is induced along with the order. See Bingmann, Fischer and Osipov, "Inducing suffix and LCP arrays
in external memory" (ALENEX 2013).

The queues and all other arrays that grow with the text are memory-mapped files processed block by
block, so a task's own memory usage depends on the block size rather than the shard size.
"""

import mmap
import os
import tempfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import IO

import numpy as np

from docloom.llm.vectors import run_starts

_LARGE, _SMALL = 0, 1
_EMPTY_SLOT = -1


@dataclass(frozen=True)
class SpillAllocator:
    """Allocator that backs arrays longer than one block with anonymous spill files.

    The files are created alongside Spark's own spill files. Each is private to one task and is
    deleted when its array is released.
    """

    block: int = 2**16

    def spill_file(self) -> IO[bytes]:
        spill_dir = os.environ.get("SPARK_LOCAL_DIRS", "").partition(",")[0]
        return tempfile.TemporaryFile(dir=spill_dir or None)

    def zeros(self, length: int, dtype) -> np.ndarray:
        if length <= self.block:
            return np.zeros(length, dtype)
        with self.spill_file() as file:
            file.truncate(length * np.dtype(dtype).itemsize)
            return np.frombuffer(mmap.mmap(file.fileno(), 0), dtype)

    def concatenate(self, chunks: Iterable[np.ndarray], dtype) -> np.ndarray:
        with self.spill_file() as file:
            bytes_written = sum(
                file.write(np.ascontiguousarray(chunk, dtype)) for chunk in chunks
            )
            file.flush()
            return np.frombuffer(
                mmap.mmap(file.fileno(), 0) if bytes_written else b"", dtype
            )

    def blocks(self, stop: int, start: int = 0) -> Iterator[slice]:
        return (
            slice(i, min(i + self.block, stop)) for i in range(start, stop, self.block)
        )


def sort_suffixes(
    text: np.ndarray, alphabet_size: int, max_lcp: int, allocator: SpillAllocator
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the LCP array of `text`, with LCP values capped at `max_lcp`.

    All symbols must be less than `alphabet_size`, and the text must end with a unique 0 sentinel.
    LCP entry i compares sorted suffixes i - 1 and i. The LCP array is one longer than the text and
    has 0 at both ends.
    """
    suffix_array, lcp = _RecursionLevel(text, alphabet_size, max_lcp, allocator).sort()
    # Induction compares symbols together with their type, which can end a match one run early.
    for block in allocator.blocks(len(text), 1):
        previous = suffix_array[block.start - 1 : block.stop - 1]
        lcp[block] = _match_lengths(
            text, previous, suffix_array[block], lcp[block], max_lcp
        )
    return suffix_array, lcp


class _BucketQueue:
    """A stable priority queue of (suffix, LCP) entries, pushed and popped in bulk.

    Bucket sizes are known in advance, so each key gets a contiguous range of the backing arrays.
    Popped entries stay in place and form the sorted output. If `lcp_dtype` is None, the LCP array
    `common` is not stored.
    """

    def __init__(
        self,
        bucket_sizes: np.ndarray,
        direction: int,
        lcp_dtype,
        allocator: SpillAllocator,
    ):
        self._tails = allocator.zeros(len(bucket_sizes), bucket_sizes.dtype)
        tails = self._tails[::direction]
        bucket_sizes = bucket_sizes[::direction]
        total = 0
        for block in allocator.blocks(len(bucket_sizes)):
            ends = total + np.cumsum(bucket_sizes[block])
            tails[block], total = ends - bucket_sizes[block], int(ends[-1])
        self.suffixes = allocator.zeros(total, bucket_sizes.dtype)
        self.suffixes.fill(_EMPTY_SLOT)
        self.common = (
            None if lcp_dtype is None else allocator.zeros(total + 1, lcp_dtype)
        )

    def push(
        self, keys: np.ndarray, suffixes: np.ndarray, lcp: np.ndarray | None
    ) -> None:
        """Append entries to their buckets. Equal keys must be adjacent in the input."""
        run_offsets = run_starts(keys)
        distinct_keys = keys[run_offsets]
        counts = np.concatenate((run_offsets[1:], [len(keys)])) - run_offsets
        slots = (self._tails[distinct_keys] - run_offsets).repeat(counts) + np.arange(
            len(keys)
        )
        self._tails[distinct_keys] += counts
        self.suffixes[slots] = suffixes
        if self.common is not None:
            self.common[slots] = lcp

    def settled_until(self, head: int, max_entries: int) -> int:
        """Return the end of the filled slots from `head`, which no later push can precede."""
        is_empty = self.suffixes[head : head + max_entries] == _EMPTY_SLOT
        return head + (int(is_empty.argmax()) or len(is_empty))


class _RangeMinima:
    """Range minimum queries over the LCP values popped so far.

    Earlier batches are reduced to a monotonic stack: only values smaller than all later ones are
    retained, so there is at most one entry per value.
    """

    def __init__(self, dtype):
        self._slots = np.zeros(0, np.int64)
        self._values = np.zeros(0, dtype)

    def extend(self, head: int, lcp: np.ndarray, low: np.ndarray, high: np.ndarray):
        """Append the batch starting at slot `head` and return the minima over slots [low, high]."""
        values = np.concatenate((self._values, lcp))
        shift = len(self._slots) - head
        cross_batch = (low < head).nonzero()[0]
        first, last = low + shift, high + shift
        first[cross_batch] = self._slots.searchsorted(low[cross_batch])
        sparse_table = np.empty((len(values).bit_length(), len(values)), values.dtype)
        sparse_table[0] = values
        for level in range(1, len(sparse_table)):
            half = 1 << (level - 1)
            prev_level = sparse_table[level - 1]
            np.minimum(
                prev_level[:-half], prev_level[half:], out=sparse_table[level, :-half]
            )
        level = np.frexp(last - first + 1)[1] - 1
        row_offset = level * len(values)
        minima = np.minimum(
            sparse_table.take(row_offset + first),
            sparse_table.take(row_offset + last + 1 - (1 << level)),
        )
        suffix_minima = np.minimum.accumulate(values[::-1])[::-1]
        retained = np.concatenate(
            ((values[:-1] < suffix_minima[1:]).nonzero()[0], [len(values) - 1])
        )
        n_old = retained.searchsorted(len(self._slots))
        self._slots = np.concatenate(
            (self._slots[retained[:n_old]], retained[n_old:] - shift)
        )
        self._values = values[retained]
        return minima


class _RecursionLevel:
    """One recursion level of the induced sort. Each position's key is `2 * symbol + type`."""

    def __init__(
        self,
        text: np.ndarray,
        alphabet_size: int,
        max_lcp: int,
        allocator: SpillAllocator,
    ):
        self.space, self.limit = allocator, max_lcp
        self.index_type = np.int32 if len(text) < 2**30 else np.int64
        self.common_type = np.min_scalar_type(max_lcp + 1)
        self.keys = self._classify(text, alphabet_size)
        all_positions = (
            np.arange(block.start, block.stop) for block in allocator.blocks(len(text))
        )
        self.seeds = self._seeds_among(all_positions)
        self.sizes = allocator.zeros(2 * alphabet_size, self.index_type)
        self.sizes_with_seeds_only = allocator.zeros(2 * alphabet_size, self.index_type)
        for block in allocator.blocks(len(text)):
            np.add.at(self.sizes, self.keys[block], self.index_type(1))
        for block in allocator.blocks(len(self.seeds)):
            np.add.at(
                self.sizes_with_seeds_only,
                self.keys[self.seeds[block]],
                self.index_type(1),
            )
        self.sizes_with_seeds_only[_LARGE::2] = self.sizes[_LARGE::2]

    def sort(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the same arrays as `sort_suffixes`, but with LCPs computed over the keys."""
        allocator, lms = self.space, self.seeds
        if not len(lms):
            return np.zeros(1, self.index_type), np.zeros(2, self.common_type)
        lms_order, names, n_names = self._name_seeds()
        if n_names < len(lms):
            lms_order, lcp = _RecursionLevel(
                names, n_names, self.limit, allocator
            ).sort()
        else:
            lcp = allocator.zeros(len(lms) + 1, self.common_type)
        chunks = (lms[lms_order[block]] for block in allocator.blocks(len(lms)))
        sorted_lms = allocator.concatenate(chunks, self.index_type)
        for block in allocator.blocks(len(lms), 1):
            previous = sorted_lms[block.start - 1 : block.stop - 1]
            current = sorted_lms[block]
            lcp_lower_bound = lms[lms_order[block] + lcp[block]] - current
            lcp[block] = _match_lengths(
                self.keys, previous, current, lcp_lower_bound, self.limit
            )
        return self._induce(sorted_lms, lcp)

    def _classify(self, text: np.ndarray, alphabet_size: int) -> np.ndarray:
        """Classify each position as L-type or S-type and return the keys.

        Scans right to left because a run of equal symbols takes its type from the symbol after it.
        """
        keys = self.space.zeros(len(text), np.min_scalar_type(2 * alphabet_size))
        keys[-1] = _SMALL
        for block in reversed(list(self.space.blocks(len(text) - 1))):
            symbols = text[block]
            next_symbols = text[block.start + 1 : block.stop + 1]
            starts = run_starts(symbols)
            ends = np.append(starts[1:], len(symbols))
            is_s_type = symbols[ends - 1] < next_symbols[ends - 1]
            if symbols[-1] == next_symbols[-1]:
                is_s_type[-1] = keys[block.stop] & 1
            keys[block] = 2 * symbols.astype(keys.dtype) + is_s_type.repeat(
                ends - starts
            )
        return keys

    def _seeds_among(self, position_chunks: Iterable[np.ndarray]) -> np.ndarray:
        lms = (
            pos[(self.keys[pos] & 1) > (self.keys[pos - 1] & 1)]
            for pos in position_chunks
        )
        return self.space.concatenate(lms, self.index_type)

    def _name_seeds(self) -> tuple[np.ndarray, np.ndarray, int]:
        """Sort the LMS substrings and name each by its rank, so equal substrings share a name.

        Returns the LMS indices in sorted order, their names in text order, and the number of
        distinct names.
        """
        allocator, lms = self.space, self.seeds
        order, _ = self._induce(lms, None)
        lms_order = self._seeds_among(
            order[block] for block in allocator.blocks(len(order))
        )
        del order
        lms_indices = allocator.zeros(len(self.keys) // 2 + 1, self.index_type)
        for block in allocator.blocks(len(lms)):
            lms_indices[lms[block] // 2] = np.arange(block.start, block.stop)
        for block in allocator.blocks(len(lms)):
            lms_order[block] = lms_indices[lms_order[block] // 2]
        names = allocator.zeros(len(lms), self.index_type)
        max_name = 0
        for block in allocator.blocks(len(lms), 1):
            previous = lms[lms_order[block.start - 1 : block.stop - 1]]
            current = lms[lms_order[block]]
            length = lms[lms_order[block] + 1] - current + 1
            block_names = max_name + np.cumsum(
                _match_lengths(self.keys, previous, current, 0, length) < length
            )
            names[lms_order[block]], max_name = block_names, int(block_names[-1])
        return lms_order, names, max_name + 1

    def _induce(self, lms: np.ndarray, lcp: np.ndarray | None):
        """Induce the order of all suffixes from the LMS suffixes, and their LCPs if `lcp` is given."""
        allocator = self.space
        keys = self.keys
        has_lcp = lcp is not None
        lcp_dtype = self.common_type if has_lcp else None
        asc_queue = _BucketQueue(self.sizes_with_seeds_only, 1, lcp_dtype, allocator)
        for block in allocator.blocks(len(lms)):
            grouped_lms = lms[block][keys[lms[block]].argsort(kind="stable")]
            asc_queue.push(
                keys[grouped_lms], grouped_lms, lcp[block] if has_lcp else None
            )
        self._sweep(asc_queue, _LARGE)
        desc_queue = _BucketQueue(self.sizes, -1, lcp_dtype, allocator)
        desc_queue.suffixes[-1] = len(keys) - 1
        for block in allocator.blocks(len(asc_queue.suffixes)):
            suffixes = asc_queue.suffixes[::-1][block]
            suffix_keys = keys[suffixes]
            is_l_type = suffix_keys & 1 == _LARGE
            block_lcp = asc_queue.common[::-1][block][is_l_type] if has_lcp else None
            desc_queue.push(suffix_keys[is_l_type], suffixes[is_l_type], block_lcp)
        del asc_queue
        self._sweep(desc_queue, _SMALL)
        return desc_queue.suffixes[::-1], desc_queue.common[::-1] if has_lcp else None

    def _sweep(self, queue: _BucketQueue, target_type: int) -> None:
        """Pop every suffix and push its predecessor in the text if that has `target_type`.

        The LCP of two suffixes pushed consecutively to one bucket is one more than the LCP of the
        suffixes that induced them, which is the minimum of the LCP values popped between those two.
        """
        range_minima = _RangeMinima(self.common_type)
        next_range_start = self.space.zeros(len(self.sizes), self.index_type)
        head = 0
        while head < len(queue.suffixes):
            stop = self._past_runs(
                queue, head, queue.settled_until(head, self.space.block)
            )
            predecessors = queue.suffixes[head:stop] - np.int64(1)
            keys = self.keys[predecessors]
            inducers = ((keys & 1 == target_type) & (predecessors >= 0)).nonzero()[0]
            inducers = inducers[keys[inducers].argsort(kind="stable")]
            keys, lcp = keys[inducers], None
            if queue.common is not None:
                run_offsets = run_starts(keys)
                high = head + inducers
                low = np.empty_like(high)
                low[1:] = high[:-1] + 1
                low[run_offsets] = next_range_start[keys[run_offsets]]
                next_range_start[keys[run_offsets - 1]] = high[run_offsets - 1] + 1
                lcp = range_minima.extend(head, queue.common[head:stop], low, high)
                lcp = np.minimum(lcp + (low > 0), self.limit)
            queue.push(keys, predecessors[inducers], lcp)
            head = stop

    def _past_runs(self, queue: _BucketQueue, head: int, stop: int) -> int:
        """Extend a batch whose suffixes all lie inside runs of one key, and return its new end.

        Each suffix would only induce its left neighbour, costing one small batch per symbol. Until
        the shortest run ends, those batches are shifted copies of this one, so they are written
        ahead and popped together with it.
        """
        keys = self.keys
        suffixes = queue.suffixes[head:stop]
        key = keys[suffixes[0]]
        if keys[suffixes[-1]] != key or (keys[suffixes - 1] != key).any():
            return stop
        if stop == len(queue.suffixes) or queue.suffixes[stop] != _EMPTY_SLOT:
            return stop
        max_depth = min(int(suffixes.min()), self.space.block // len(suffixes))
        depth = int(
            _match_lengths(
                keys, suffixes, suffixes - 1, 0, max_depth, direction=-1
            ).min()
        )
        shifts = np.arange(depth)[:, None]
        extra_slots = slice(stop, stop + depth * len(suffixes))
        queue.suffixes[extra_slots] = (suffixes - 1 - shifts).ravel()
        if queue.common is not None:
            lcp = queue.common[head:stop] + np.int64(1)
            lcp[:1] = _match_lengths(
                keys, suffixes[-1:], suffixes[:1] - 1, 0, self.limit
            )
            queue.common[extra_slots] = np.minimum(lcp + shifts, self.limit).ravel()
        return extra_slots.stop


def _match_lengths(
    text: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    known_length,
    max_length,
    direction: int = 1,
) -> np.ndarray:
    """Return the match length at each pair of positions, capped at `max_length`.

    The first `known_length` symbols are assumed to match and are not compared.
    """
    lengths = np.zeros(len(left), np.int64) + known_length
    max_length = np.broadcast_to(max_length, lengths.shape)
    active, width = (lengths < max_length).nonzero()[0], 1
    while len(active):
        offsets = direction * (lengths[active] + np.arange(width)[:, None])
        left_symbols, right_symbols = (
            text.take(pos[active] + offsets, mode="clip") for pos in (left, right)
        )
        is_equal = left_symbols == right_symbols
        n_matched = (
            is_equal[0]
            if width == 1
            else np.logical_and.accumulate(is_equal).sum(axis=0)
        )
        lengths[active] += n_matched
        active = active[(n_matched == width) & (lengths[active] < max_length[active])]
        width = max(1, min(4 * width, 2**12 // (len(active) + 1)))
    return np.minimum(lengths, max_length)
