"""Token counts that are updated incrementally on edits, without re-encoding whole documents.

BPE encodes each pre-token (one match of the split pattern) independently, so a text's token count
is a sum over its pre-tokens. Each document stores a segment tree over its pre-tokens, in which each
node holds the character and token counts of its subtree. An edit locates the affected leaves by
character offset, re-encodes until the pre-token boundaries realign with the old leaf boundaries,
and updates the ancestors' sums.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, collect_set, expr, struct

from docloom.llm.corpus import (
    pack_row,
    configure_workers,
    text_bytes,
    unpack_row,
    with_fields,
)
from docloom.llm.vectors import (
    decoded,
    flatten,
    list_array,
    lengths_to_offsets,
    chunk_slices,
    chunk_texts,
)
from docloom.llm.vocabulary import LOOKAHEAD, Vocabulary, pre_tokenizer
from docloom.operators.joins import salted_join

_TREE_SCHEMA = "struct<chars: array<int>, tokens: array<int>>"
_CHUNK_BYTES = 2**22
_MAX_CACHED_PRE_TOKENS = 500_000
_MAX_GROWTH_FACTOR = 4


def count_tokens(
    documents: DataFrame, vocabulary: Vocabulary, leaf_size: int = 8
) -> DataFrame:
    """Add `n_tokens` (0 for a null text) and the `token_tree` column required by `apply_edits`.

    Each leaf spans `leaf_size` pre-tokens. Larger leaves give smaller trees but costlier edits.
    """
    configure_workers(documents.sparkSession)
    broadcast_vocab = documents.sparkSession.sparkContext.broadcast(vocabulary)

    @arrow_udf(f"n_tokens bigint, token_tree {_TREE_SCHEMA}")
    def build_trees(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count_fn = PreTokenCountCache(broadcast_vocab.value).__getitem__
        for chunk in chunk_texts(texts, _CHUNK_BYTES):
            trees = [TokenTree.of(text, count_fn, leaf_size) for text in decoded(chunk)]
            yield pa.record_batch(_trees_to_columns(trees)).to_struct_array()

    return with_fields(documents, build_trees(text_bytes()))


def apply_edits(
    documents: DataFrame, vocabulary: Vocabulary, leaf_size: int = 8
) -> DataFrame:
    """Apply the array column `edits`, updating `text`, `n_tokens` and `token_tree`.

    An edit (`start`, `end`, `replacement`) replaces the zero-based character range [start, end) of
    the text as it was before this call. Edits are applied sorted by those three fields, and an edit
    that overlaps an earlier one starts where the earlier one ends. Positions are clamped to the
    text, a null replacement is a deletion, and edits with a null position are ignored. A null text
    stays null unless it is edited. Also adds `n_reencoded`, the number of characters re-encoded.
    """
    configure_workers(documents.sparkSession)
    broadcast_vocab = documents.sparkSession.sparkContext.broadcast(vocabulary)

    @arrow_udf(
        f"text string, n_reencoded bigint, n_tokens bigint, token_tree {_TREE_SCHEMA}"
    )
    def edit_trees(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count_fn = PreTokenCountCache(broadcast_vocab.value).__getitem__
        for batch in batches:
            for row_slice in chunk_slices(
                flatten(batch.field("text"))[1], _CHUNK_BYTES
            ):
                yield _apply_edits_to_chunk(batch[row_slice], count_fn, leaf_size)

    edits = expr(
        "sort_array(transform(filter(edits, e -> e.start IS NOT NULL AND e.end IS NOT NULL),"
        " e -> struct(e.start AS start, e.end AS end, coalesce(e.replacement, '') AS replacement)))"
    )
    text = col("text").cast("binary").alias("text")
    return with_fields(
        documents, edit_trees(struct(text, "token_tree.*", edits.alias("edits")))
    )


def attach_edits(documents: DataFrame, edits: DataFrame) -> DataFrame:
    """Join edits (`doc_id`, `start`, `end`, `replacement`) as the `edits` column for `apply_edits`.

    Edits are deduplicated, and every row with a given id gets all edits for that id. Null ids never
    match.
    """
    edit = struct("start", "end", "replacement")
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    edits_by_doc = edits.groupBy(doc_id).agg(collect_set(edit).alias("edits"))
    joined = salted_join(
        documents.select(pack_row(), doc_id), edits_by_doc, ["doc_id"], "left"
    )
    return unpack_row(joined, {"edits": col("edits")})


class PreTokenCountCache(dict):
    """A bounded cache of token counts per pre-token, computed on first access."""

    def __init__(self, vocabulary: Vocabulary):
        self._encode = tiktoken.Encoding(
            "unsplit",
            pat_str="(?s).+",
            mergeable_ranks=vocabulary.ranks,
            special_tokens={},
        ).encode_ordinary

    def __missing__(self, pre_token: str) -> int:
        if len(self) >= _MAX_CACHED_PRE_TOKENS:
            self.clear()
        self[pre_token] = count = len(self._encode(pre_token))
        return count


@dataclass
class TokenTree:
    """A text and its segment tree. Row 0 of `sums` holds character counts and row 1 token counts.

    Node 1 is the root, node n has children 2n and 2n + 1, and the second half of the nodes are the
    leaves. Each leaf covers whole pre-tokens or is empty.
    """

    text: str
    sums: np.ndarray

    @classmethod
    def of(
        cls, text: str, count_fn: Callable[[str], int], leaf_size: int
    ) -> "TokenTree":
        return cls(
            text,
            _build_sum_tree(
                _build_leaves(pre_tokenizer().findall(text), count_fn, leaf_size)
            ),
        )

    @property
    def n_tokens(self) -> int:
        return int(self.sums[1, 1])

    def edit(
        self,
        edits: Iterable[tuple[int, int, str]],
        count_fn: Callable[[str], int],
        leaf_size: int,
    ) -> int:
        """Apply sorted edits and return the number of characters re-encoded.

        All positions refer to the text as it was before this call.
        """
        original_length = len(self.text)
        last_end = 0
        n_reencoded = 0
        for start, end, replacement in edits:
            start = min(max(start, last_end), original_length)
            last_end = min(max(end, start), original_length)
            shift = len(self.text) - original_length
            stale_leaves, pre_tokens = self._splice(
                start + shift, last_end + shift, replacement
            )
            self._refill(stale_leaves, pre_tokens, count_fn, leaf_size)
            n_reencoded += sum(map(len, pre_tokens))
        return n_reencoded

    def _splice(
        self, start: int, end: int, replacement: str
    ) -> tuple[range, list[str]]:
        """Replace text[start:end] and return the stale leaves and the pre-tokens replacing them."""
        first_leaf, leaf_start = self._leaf_at(max(start - LOOKAHEAD, 0))
        self.text = self.text[:start] + replacement + self.text[end:]
        length_delta = len(replacement) - (end - start)
        char_counts, pre_tokens = self.sums[0], []
        stop_leaf, old_boundary = first_leaf, leaf_start
        for match in pre_tokenizer().finditer(self.text, leaf_start):
            pre_tokens.append(match[0])
            old_position = match.end() - length_delta
            if old_position >= end:
                while old_boundary < old_position:
                    stop_leaf, old_boundary = stop_leaf + 1, old_boundary + int(
                        char_counts[stop_leaf]
                    )
                if old_boundary == old_position:
                    return range(first_leaf, stop_leaf), pre_tokens
        return range(first_leaf, len(char_counts)), pre_tokens

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the leaf containing the character at `position` and that leaf's start offset."""
        char_counts, node, node_start = self.sums[0], 1, 0
        while 2 * node < len(char_counts):
            node *= 2
            if node_start + char_counts[node] <= position:
                node, node_start = node + 1, node_start + int(char_counts[node])
        return node, node_start

    def _refill(
        self,
        leaves: range,
        pre_tokens: list[str],
        count_fn: Callable[[str], int],
        leaf_size: int,
    ) -> None:
        """Distribute pre-tokens over `leaves`, rebuilding the tree if they exceed the growth limit."""
        sums = self.sums
        low = leaves.start
        high = leaves.stop
        if len(pre_tokens) > _MAX_GROWTH_FACTOR * leaf_size * len(leaves):
            left_leaves = sums[:, sums.shape[1] // 2 : low]
            right_leaves = sums[:, high:]
            all_leaves = np.hstack(
                (
                    left_leaves,
                    _build_leaves(pre_tokens, count_fn, leaf_size),
                    right_leaves,
                )
            )
            self.sums = _build_sum_tree(all_leaves[:, all_leaves[0] > 0])
            return
        new_leaves = _build_leaves(
            pre_tokens, count_fn, max(1, -(-len(pre_tokens) // len(leaves)))
        )
        sums[:, low:high] = 0
        sums[:, low : low + new_leaves.shape[1]] = new_leaves
        _update_ancestors(sums, low, high)


def _build_leaves(
    pre_tokens: list[str], count_fn: Callable[[str], int], leaf_size: int
) -> np.ndarray:
    counts = [
        np.fromiter(map(f, pre_tokens), np.int32, len(pre_tokens))
        for f in (len, count_fn)
    ]
    return np.add.reduceat(counts, np.arange(0, len(pre_tokens), leaf_size), axis=1)


def _build_sum_tree(leaves: np.ndarray) -> np.ndarray:
    n_leaves = leaves.shape[1]
    capacity = 1 << max(n_leaves - 1, 0).bit_length()
    sums = np.zeros((2, 2 * capacity), np.int32)
    sums[:, capacity : capacity + n_leaves] = leaves
    _update_ancestors(sums, capacity, capacity + n_leaves)
    return sums


def _update_ancestors(sums: np.ndarray, low: int, high: int) -> None:
    while low > 1:
        low, high = low // 2, (high + 1) // 2
        sums[:, low:high] = (
            sums[:, 2 * low : 2 * high : 2] + sums[:, 2 * low + 1 : 2 * high : 2]
        )


def _apply_edits_to_chunk(
    rows: pa.StructArray, count_fn: Callable[[str], int], leaf_size: int
) -> pa.Array:
    texts, char_counts, token_counts, edits = rows.flatten()
    trees, new_texts, n_reencoded = [], [], []
    for text, *sums, doc_edits in zip(
        texts.to_pylist(), char_counts, token_counts, edits.to_pylist()
    ):
        sums = np.array([row.values.to_numpy() for row in sums])
        tree = TokenTree((text or b"").decode(errors="replace"), sums)
        n_reencoded.append(
            tree.edit((edit.values() for edit in doc_edits or ()), count_fn, leaf_size)
        )
        new_texts.append(None if text is None and not doc_edits else tree.text)
        trees.append(tree)
    updated_columns = {
        "text": pa.array(new_texts, pa.string()),
        "n_reencoded": n_reencoded,
    }
    return pa.record_batch(
        {**updated_columns, **_trees_to_columns(trees)}
    ).to_struct_array()


def _trees_to_columns(trees: list[TokenTree]) -> dict[str, pa.Array]:
    offsets = lengths_to_offsets([tree.sums.shape[1] for tree in trees])
    field_arrays = [
        list_array(row, offsets) for row in np.hstack([tree.sums for tree in trees])
    ]
    return {
        "n_tokens": pa.array([tree.n_tokens for tree in trees], pa.int64()),
        "token_tree": pa.StructArray.from_arrays(field_arrays, ["chars", "tokens"]),
    }
