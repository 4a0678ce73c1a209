"""Inverted index shards and block-max WAND search.

WAND scores a document only if the sum of its terms' upper bounds reaches the score threshold. The
block-max variant uses per-block bounds, which are much tighter than bounds over a whole posting
list. See Ding and Suel, "Faster top-k document retrieval using block-max indexes" (SIGIR 2011).
This implementation uses arrays instead of cursors. The short posting lists of rare terms (leading
lists) contribute exact scores. Long (lagging) lists contribute their block maxima and are read
only at the pivots, the documents whose combined upper bound reaches the threshold.
"""

from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from docloom.llm.vectors import concat_ranges, run_starts

# Weights and impacts are quantised to multiples of 1 / SCORE_SCALE. Their sums are then exact in
# any order, so identical documents tie and results don't depend on how the corpus is sharded.
SCORE_SCALE = 2.0**18
_BLOCK_DOCUMENTS = 16
_LAGGING_MIN_SHARE = 0.2
_ARRAY_DTYPES = np.int64, np.int32, np.int64, np.int32, np.int32, np.int32


@dataclass(frozen=True)
class Shard:
    """One shard of the inverted index, with documents sorted by length to keep block maxima tight.

    `terms` holds sorted term hashes. The postings of term t begin at offset `starts[t]` in `places`
    (document indices) and `frequencies` (term frequencies).
    """

    doc_ids: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray
    starts: np.ndarray
    places: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def build(
        cls, doc_ids: np.ndarray, lengths: np.ndarray, word_hashes: np.ndarray
    ) -> "Shard":
        """Build an inverted index from the concatenated word hashes of the documents."""
        length_order = lengths.argsort(kind="stable")
        encoded = pc.dictionary_encode(pa.array(word_hashes))
        terms, term_indices = np.unique(
            encoded.dictionary.to_numpy(), return_inverse=True
        )
        term_doc_pairs = (term_indices << 32).take(encoded.indices.to_numpy())
        term_doc_pairs |= length_order.argsort().repeat(lengths)
        term_doc_pairs.sort()
        run_offsets = run_starts(term_doc_pairs)
        frequencies = np.diff(run_offsets, append=len(term_doc_pairs))
        term_doc_pairs = term_doc_pairs[run_offsets]
        starts = np.append(run_starts(term_doc_pairs >> 32), len(term_doc_pairs))
        doc_indices = term_doc_pairs & (2**32 - 1)
        return cls(
            doc_ids[length_order],
            lengths[length_order],
            terms,
            starts,
            doc_indices,
            frequencies,
        )

    def to_bytes(self) -> list[bytes]:
        arrays = (getattr(self, field.name) for field in fields(self))
        return [
            array.astype(dtype).tobytes() for array, dtype in zip(arrays, _ARRAY_DTYPES)
        ]

    @classmethod
    def from_bytes(cls, buffers: list[bytes]) -> "Shard":
        return cls(*map(np.frombuffer, buffers, _ARRAY_DTYPES))

    def lists_of(self, terms: np.ndarray) -> np.ndarray:
        """Return the index of each term's posting list, or -1 if the term is not in this shard."""
        list_indices = self.terms.searchsorted(terms)
        return np.where(
            self.terms.take(list_indices, mode="clip") == terms, list_indices, -1
        )


class BlockMaxWand:
    """BM25 top-k search over a shard, using corpus-wide term `weights` and mean document length."""

    def __init__(
        self, shard: Shard, weights: np.ndarray, mean_length: float, k1: float, b: float
    ):
        self.evaluated = 0
        self._shard = shard
        list_sizes = np.diff(shard.starts)
        doc_indices = shard.places.astype(np.int64)
        saturation = k1 * (1 - b + b * shard.lengths / mean_length)
        impacts = (
            shard.frequencies * (k1 + 1) / (shard.frequencies + saturation[doc_indices])
        )
        term_scores = np.ceil(SCORE_SCALE * impacts) * weights.repeat(list_sizes)
        self._places = memoryview(doc_indices)
        self._gains = memoryview(term_scores)

        lagging_lists = np.flatnonzero(
            list_sizes > _LAGGING_MIN_SHARE * len(shard.doc_ids)
        )
        self._columns = np.full(len(list_sizes), -1, np.int32)
        self._columns[lagging_lists] = np.arange(len(lagging_lists))
        num_blocks = -(-len(shard.doc_ids) // _BLOCK_DOCUMENTS)
        self._lagging = np.zeros((num_blocks * _BLOCK_DOCUMENTS, len(lagging_lists)))
        posting_indices = concat_ranges(
            shard.starts[lagging_lists], list_sizes[lagging_lists]
        )
        columns = self._columns[lagging_lists].repeat(list_sizes[lagging_lists])
        self._lagging[doc_indices[posting_indices], columns] = term_scores[
            posting_indices
        ]
        self._block_maxima = self._lagging.reshape(
            num_blocks, _BLOCK_DOCUMENTS, len(lagging_lists)
        ).max(1)

    def search(
        self, list_indices: np.ndarray, k: int, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and scores for a superset of the shard's top k that reach `threshold`."""
        columns = self._columns[list_indices]
        starts = self._shard.starts
        query_mask = np.zeros(self._lagging.shape[1])
        query_mask[columns[columns >= 0]] = 1
        leading_lists = list_indices[columns < 0]
        posting_slices = list(
            map(
                slice,
                starts[leading_lists].tolist(),
                starts[leading_lists + 1].tolist(),
            )
        )
        doc_indices, term_scores = (
            _gather_slices(view, posting_slices) for view in (self._places, self._gains)
        )
        leading_scores = np.zeros(len(self._lagging))
        np.add.at(leading_scores, doc_indices, term_scores)

        def evaluate(pivots: np.ndarray) -> np.ndarray:
            self.evaluated += len(pivots)
            return (
                leading_scores[pivots] + self._lagging.take(pivots, axis=0) @ query_mask
            )

        if not threshold and len(leading_scores) > k:
            threshold = evaluate(leading_scores.argpartition(-k)[-k:]).min()
        threshold = max(threshold, 1.0)
        upper_bounds = leading_scores + (self._block_maxima @ query_mask).repeat(
            _BLOCK_DOCUMENTS
        )
        pivots = (upper_bounds >= threshold).nonzero()[0]
        scores = evaluate(pivots)
        meets_threshold = scores >= threshold
        return self._shard.doc_ids[pivots[meets_threshold]], scores[meets_threshold]


def _gather_slices(values: memoryview, slices: list[slice]) -> np.ndarray:
    """Concatenate contiguous slices, which is several times faster than indexing each element."""
    return np.frombuffer(b"".join(map(values.__getitem__, slices)), values.format)
