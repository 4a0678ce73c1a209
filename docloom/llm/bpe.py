"""Byte-level BPE encoding and decoding, run as DuckDB queries inside each Spark task.

A word (one match of the pre-tokenizer pattern) starts as one row per byte. A recursive query joins
the rows with the merge table and merges each word's leftmost lowest-ranked pair, until no mergeable
pair is left. Decoding joins ids with the vocabulary and concatenates their bytes in order. Most
words in a corpus are duplicates, so a task queries each distinct word once. No shuffle is needed.
"""

import heapq
from collections.abc import Callable, Iterator
from functools import cached_property

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col

from docloom.llm.corpus import configure_workers, text_bytes, with_fields
from docloom.llm.memory import releasing_memory
from docloom.llm.vectors import (
    binary_array,
    flatten,
    list_array,
    lengths_to_offsets,
    chunk_slices,
    concat_ranges,
)
from docloom.llm.vocabulary import Vocabulary, pre_tokenizer

# Each row holds a token spanning bytes [start, stop) of its word, plus the next token (`follower`).
# The best pair is the minimum of one bit-packed integer: its rank, its start offset and the
# boundary between its two tokens (`seam`).
MERGE_PAIRS_SQL = """
WITH RECURSIVE symbols (word, start, stop, token, follower, settled) AS (
    SELECT word, start, start + 1, token, follower, false FROM single_bytes
    UNION ALL (
        WITH winners AS (
            SELECT word, min(merged::BIGINT << 24 | (start << 12 | stop)) AS winner
            FROM symbols JOIN merges USING (token, follower)
            WHERE NOT settled
            GROUP BY word
        ), pairs AS (
            SELECT word, (winner >> 24)::INT AS merged,
                   (winner >> 12 & 4095)::INT AS pair_start, (winner & 4095)::INT AS seam
            FROM winners
        )
        SELECT word,
               CASE WHEN start = seam THEN pair_start ELSE start END,
               stop,
               CASE WHEN start = seam THEN merged ELSE token END,
               CASE WHEN stop = pair_start THEN merged ELSE follower END,
               merged IS NULL
        FROM symbols LEFT JOIN pairs USING (word)
        WHERE NOT settled AND start IS DISTINCT FROM pair_start
    )
)
SELECT word, start, token FROM symbols WHERE settled
"""

CONCAT_BYTES_SQL = """
SELECT unhex(string_agg(hex, '' ORDER BY place)) AS bytes FROM ids JOIN vocabulary USING (token)
"""

_MAX_SQL_WORD_LENGTH = 512
_ROWS_PER_QUERY = 2**16
_CHUNK_BYTES = 2**20
_CACHE_BYTES = 2**25
_NO_TOKEN = -1
_PLAIN_WORD_PATTERN = r"\A ?\pL+\z"
_TOKEN_ID_DTYPE = np.dtype("<i4")


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `token_ids` and their count `n_tokens`, with no special tokens. Null text has no ids."""

    def compute_fields(codec: _Codec, texts: pa.Array) -> dict[str, pa.Array]:
        return _build_id_fields(codec.encode(texts), packed=False)

    return_type = "token_ids array<int>, n_tokens bigint"
    return _apply_tokenizer(
        documents, vocabulary, text_bytes(), compute_fields, return_type
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column.

    A null array decodes to empty bytes, and an unknown id to U+FFFD.
    """

    def compute_fields(codec: _Codec, ids: pa.Array) -> dict[str, pa.Array]:
        return {"decoded": codec.decode(ids)}

    ids = coalesce(col("token_ids").cast("array<int>"), array())
    return _apply_tokenizer(
        encoded_df, vocabulary, ids, compute_fields, "decoded binary"
    )


def round_trip(
    documents: DataFrame, vocabulary: Vocabulary, packed: bool = False
) -> DataFrame:
    """Run `encode` and then `decode` in a single pass.

    With `packed`, `token_ids` is binary: little-endian 32-bit integers, the format trainers read.
    """

    def compute_fields(codec: _Codec, texts: pa.Array) -> dict[str, pa.Array]:
        ids = codec.encode(texts)
        return {**_build_id_fields(ids, packed), "decoded": codec.decode(ids)}

    return_type = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens bigint, decoded binary"
    return _apply_tokenizer(
        documents, vocabulary, text_bytes(), compute_fields, return_type
    )


def _apply_tokenizer(
    df: DataFrame,
    vocabulary: Vocabulary,
    column: Column,
    compute_fields: Callable[["_Codec", pa.Array], dict[str, pa.Array]],
    return_type: str,
) -> DataFrame:
    spark = df.sparkSession
    configure_workers(spark)
    broadcast_tables = spark.sparkContext.broadcast(_tables(vocabulary))

    @arrow_udf(return_type)
    @releasing_memory
    def bpe_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with duckdb.connect(config={"threads": 1, "temp_directory": ""}) as connection:
            codec = _Codec(connection, *broadcast_tables.value)
            for batch in batches:
                values = _pack(batch) if pa.types.is_nested(batch.type) else batch
                for chunk in chunk_slices(flatten(values)[1], _CHUNK_BYTES):
                    yield pa.record_batch(
                        compute_fields(codec, values[chunk])
                    ).to_struct_array()

    return with_fields(df, bpe_udf(column))


def _tables(vocabulary: Vocabulary) -> tuple[pa.Table, pa.Table]:
    """Build the token table, including a fallback token for unknown ids, and the merge table."""
    ids = pa.array([*vocabulary.ranks.values(), _NO_TOKEN], pa.int32())
    tokens = pa.table({"token": ids, "bytes": [*vocabulary.ranks, "\ufffd".encode()]})
    merges = np.array(vocabulary.merges(), np.int32).reshape(-1, 3)
    return tokens, pa.table(list(merges.T), ["token", "follower", "merged"])


def _pack(ids: pa.Array) -> pa.Array:
    values = ids.flatten().fill_null(_NO_TOKEN).to_numpy()
    return _pack_ids(values, lengths_to_offsets(ids.value_lengths().to_numpy()))


def _pack_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return binary_array(
        ids.astype(_TOKEN_ID_DTYPE, copy=False), offsets * _TOKEN_ID_DTYPE.itemsize
    )


def _unpack_ids(ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten(ids)
    return data.view(_TOKEN_ID_DTYPE), offsets // _TOKEN_ID_DTYPE.itemsize


def _build_id_fields(ids: pa.Array, packed: bool) -> dict[str, pa.Array]:
    values, offsets = _unpack_ids(ids)
    token_ids = ids if packed else list_array(values, offsets)
    return {"token_ids": token_ids, "n_tokens": pa.array(np.diff(offsets))}


class _BoundedCache:
    """Size-bounded memoization cache for a function from byte strings to byte strings."""

    def __init__(self):
        self._arguments = self._results = pa.array([], pa.binary())

    def joined(
        self, func: Callable[[pa.Array], pa.Array], parts: pa.Array, bounds: np.ndarray
    ) -> pa.Array:
        """Apply `func` to uncached parts and concatenate all results between consecutive bounds."""
        if self._arguments.nbytes + self._results.nbytes > _CACHE_BYTES:
            self._arguments = self._results = pa.array([], pa.binary())
        num_cached = len(self._arguments)
        dict_encoded = pc.dictionary_encode(pa.concat_arrays([self._arguments, parts]))
        misses = dict_encoded.dictionary[num_cached:]
        computed = [
            func(misses[chunk])
            for chunk in chunk_slices(flatten(misses)[1], _ROWS_PER_QUERY)
        ]
        self._arguments = dict_encoded.dictionary
        self._results = pa.concat_arrays([self._results, *computed])
        data, offsets = flatten(self._results.take(dict_encoded.indices[num_cached:]))
        return binary_array(data, offsets[bounds])


class _Codec:
    """Per-task BPE codec backed by DuckDB. Ids are packed so both directions map bytes to bytes."""

    def __init__(
        self, connection: duckdb.DuckDBPyConnection, tokens: pa.Table, merges: pa.Table
    ):
        self._database, self._merges = connection, merges
        connection.from_arrow(merges).create("merges")
        connection.from_arrow(tokens).project("token, hex(bytes) AS hex").create(
            "vocabulary"
        )
        ids = tokens["token"].to_numpy()
        lengths = pc.binary_length(tokens["bytes"]).to_numpy()
        self._byte_tokens = (
            tokens.filter(lengths == 1).sort_by("bytes")["token"].to_numpy()
        )
        self._lengths = np.zeros(ids.max() + 2, np.int32)
        self._lengths[ids] = lengths
        self._opens_run = np.zeros(ids.max() + 2, bool)
        self._opens_run[ids] = pc.match_substring_regex(
            tokens["bytes"], r"\A[\x00-\x40]"
        )
        self._stretches = _BoundedCache()
        self._runs = _BoundedCache()

    def encode(self, texts: pa.Array) -> pa.Array:
        data, offsets = flatten(texts)
        split_points, bounds = _cuts(_find_safe_word_boundaries(data), offsets)
        return self._stretches.joined(
            self._encode_stretches, binary_array(data, split_points), bounds
        )

    def decode(self, packed: pa.Array) -> pa.Array:
        """Decode packed token ids to bytes.

        Ids can be split anywhere; splitting before spaces and punctuation yields runs that recur
        and so hit the cache.
        """
        ids, offsets = _unpack_ids(packed)
        split_points, bounds = _cuts(
            np.flatnonzero(self._opens_run.take(ids, mode="clip")), offsets
        )
        return self._runs.joined(
            self._decode_runs, _pack_ids(ids, split_points), bounds
        )

    def _encode_stretches(self, segments: pa.Array) -> pa.Array:
        """Encode text segments. Most are one plain word; the pre-tokenizer splits the rest."""
        data, offsets = flatten(segments)
        is_plain_word = pc.match_substring_regex(
            segments.view(pa.string()), _PLAIN_WORD_PATTERN
        )
        indices_to_split = np.flatnonzero(~is_plain_word.to_numpy(zero_copy_only=False))
        word_ends = []
        for end, segment in zip(
            offsets[indices_to_split].tolist(),
            segments.take(indices_to_split).to_pylist(),
        ):
            for word in pre_tokenizer().findall(
                segment.decode(errors="surrogateescape")
            ):
                end += len(word.encode(errors="surrogateescape"))
                word_ends.append(end)
        split_points, bounds = _cuts(np.array(word_ends, np.int64), offsets)
        return _BoundedCache().joined(
            self._encode_words, binary_array(data, split_points), bounds
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, offsets = flatten(words)
        byte_tokens = self._byte_tokens.take(data)
        lengths = np.diff(offsets)
        next_tokens = np.roll(byte_tokens, -1)
        next_tokens[offsets[1:] - 1] = _NO_TOKEN
        word_index = np.arange(len(words), dtype=np.int32).repeat(lengths)
        start = concat_ranges(np.zeros_like(lengths), lengths).astype(np.int32)
        rows = pa.table(
            {
                "word": word_index,
                "start": start,
                "token": byte_tokens,
                "follower": next_tokens,
            }
        )
        is_short = lengths <= _MAX_SQL_WORD_LENGTH
        result = self._query(
            MERGE_PAIRS_SQL, "single_bytes", rows.filter(is_short[word_index])
        )
        ids = np.full(len(data), _NO_TOKEN, _TOKEN_ID_DTYPE)
        ids[offsets[result["word"].to_numpy()] + result["start"].to_numpy()] = result[
            "token"
        ]
        for start, stop in zip(offsets[:-1][~is_short], offsets[1:][~is_short]):
            ids[start:stop] = _merge_long_word(
                byte_tokens[start:stop].tolist(), self._merged
            )
        token_starts = np.flatnonzero(ids != _NO_TOKEN)
        return _pack_ids(ids[token_starts], token_starts.searchsorted(offsets))

    def _decode_runs(self, runs: pa.Array) -> pa.Array:
        """Decode all runs in one aggregation, then split the result using the token lengths."""
        ids, offsets = _unpack_ids(runs)
        in_range = (ids >= 0) & (ids < len(self._lengths) - 1)
        ids = np.where(
            in_range & (self._lengths.take(ids, mode="clip") > 0), ids, _NO_TOKEN
        )
        rows = pa.table({"place": np.arange(len(ids), dtype=np.int32), "token": ids})
        data, _ = flatten(
            self._query(CONCAT_BYTES_SQL, "ids", rows)["bytes"].combine_chunks()
        )
        return binary_array(data, lengths_to_offsets(self._lengths[ids])[offsets])

    def _query(self, sql: str, table_name: str, rows: pa.Table) -> pa.Table:
        """Load `rows` as a table, whose statistics let DuckDB use direct addressing; run `sql`."""
        self._database.execute(f"DROP TABLE IF EXISTS {table_name}")
        self._database.from_arrow(rows).create(table_name)
        return self._database.sql(sql).to_arrow_table()

    @cached_property
    def _merged(self) -> dict[tuple[int, int], int]:
        left, right, merged = (column.to_pylist() for column in self._merges.columns)
        return dict(zip(zip(left, right), merged))


def _find_safe_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return byte offsets that no pre-tokenizer match can span, regardless of context.

    A boundary is either a space after a visible one- or two-byte character, or an ASCII non-letter
    after an ASCII letter.
    """
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_visible = (data > ord(" ")) & (data < 0x80)
    is_visible[1:] |= data[:-1] > 0xC2
    after_visible = is_visible[:-1] & (data[1:] == ord(" "))
    after_letter = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    return 1 + np.flatnonzero(after_visible | after_letter)


def _cuts(boundaries: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted union of `boundaries` and `offsets`, and each offset's index in it."""
    is_split_point = np.zeros(offsets[-1] + 1, bool)
    is_split_point[boundaries] = is_split_point[offsets] = True
    split_points = np.flatnonzero(is_split_point)
    return split_points, split_points.searchsorted(offsets)


def _merge_long_word(
    tokens: list[int], merges: dict[tuple[int, int], int]
) -> list[int]:
    """Apply the merge rule of `MERGE_PAIRS_SQL` using a heap.

    Used for very long words, where one pass per merge could take hours. Each token stays at the
    index of its first byte; all other positions are set to `_NO_TOKEN`.
    """
    end = len(tokens)
    tokens = [*tokens, _NO_TOKEN]
    next_index = list(range(1, end + 2))
    prev_index = list(range(-1, end))

    def get_rank(start: int) -> int | None:
        return (
            merges.get((tokens[start], tokens[next_index[start]]))
            if start >= 0
            else None
        )

    heap = sorted(
        (get_rank(start), start) for start in range(end) if get_rank(start) is not None
    )
    while heap:
        token, start = heapq.heappop(heap)
        if get_rank(start) != token:
            continue
        right = next_index[start]
        tokens[start], tokens[right] = token, _NO_TOKEN
        next_index[start], prev_index[next_index[right]] = next_index[right], start
        for pair_start in (prev_index[start], start):
            if (new_rank := get_rank(pair_start)) is not None:
                heapq.heappush(heap, (new_rank, pair_start))
    return tokens[:end]
