"""Exact BM25 top-k search over an inverted index that is sharded by document.

Each task indexes the documents it reads, so no text is shuffled. Document frequencies and the mean
document length are aggregated over all shards, which makes scores comparable across shards, and
the per-task top-k results are merged. Shards are searched in waves of increasing size. The current
k-th best score is the pruning threshold for the next wave, so most shards prune against a
near-final threshold and return no hits.

A term is a lowercased run of ASCII letters, digits and non-ASCII characters, stored as a 64-bit
hash. A document's score is the sum over the distinct terms of the query of
ln(1 + (N - df + 0.5) / (df + 0.5)) * tf * (k1 + 1) / (tf + k1 * (1 - b + b * length / mean)).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    collect_list,
    desc,
    inline,
    lit,
    log1p,
    lower,
    monotonically_increasing_id,
    nullif,
    pmod,
    row_number,
    size,
    spark_partition_id,
    struct,
    xxhash64,
)

from docloom.llm.corpus import NULL_ID, id_with_nulls_last, stored_steps, text_bytes
from docloom.llm.postings import SCORE_SCALE, BlockMaxWand, Shard
from docloom.llm.vectors import Words, chunk_batches, list_array, lengths_to_offsets
from docloom.operators.joins import salted_join
from docloom.operators.reshape import union_all
from docloom.runtime.scratch import Scratch, materialize
from docloom.sources.literals import literal_rows

_IS_TERM_BYTE = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])
_SHARD_SCHEMA = (
    "documents bigint, words bigint,"
    " term array<bigint>, holders array<bigint>, arrays array<binary>"
)
_HIT_SCHEMA = "query bigint, doc_id bigint, score double"
_CHUNK_BYTES = 2**20
_WAVE_GROWTH_FACTOR = 8


@dataclass(frozen=True)
class SearchIndex:
    """Index shards (one row each), per-term document frequencies (`holders`) and corpus totals."""

    shards: DataFrame
    terms: DataFrame
    documents: int
    words: int
    tasks: int


def build_index(documents: DataFrame, shard_bytes: int = 3 * 2**23) -> SearchIndex:
    """Build an inverted index over all rows and materialize it in the shared directory.

    Null or blank texts count toward the document total but never match a query.
    """
    with stored_steps(documents.sparkSession):
        texts_df = _lowercase_text(
            documents.select(id_with_nulls_last().alias("doc_id"), "text")
        )
        indexed_df = texts_df.mapInArrow(
            partial(_build_shards, shard_bytes=shard_bytes), _SHARD_SCHEMA
        )
        shards_df = materialize(indexed_df.withColumn("task", spark_partition_id()))
        shard_terms_df = shards_df.select(inline(arrays_zip("term", "holders")))
        terms_df = materialize(
            shard_terms_df.groupBy("term").agg(F.sum("holders").alias("holders"))
        )
    totals = shards_df.agg(
        F.sum("documents"), F.sum("words"), F.max("task") + 1
    ).first()
    return SearchIndex(
        shards_df.filter("words > 0"), terms_df, *(total or 0 for total in totals)
    )


def search(
    index: SearchIndex,
    queries: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
    broadcast_terms: int = 2**21,
) -> DataFrame:
    """Return the top `k` hits (`rank`, `doc_id`, `score`) for each query (`query_id`, `text`).

    Ranks start at 1, and ties are broken by ascending id, nulls last. Only documents that share a
    term with the query are returned, so a query without terms produces no rows. Each query row is
    evaluated independently, regardless of its id. Queries are broadcast in blocks of about
    `broadcast_terms` terms, and each block requires one scan of the index.
    """
    with stored_steps(queries.sparkSession) as scratch:
        queries_df = _lowercase_text(queries.select("query_id", "text"))
        queries_df = scratch.materialize(
            queries_df.withColumn("query", monotonically_increasing_id())
        )
        weighted_df = scratch.materialize(
            _weight_query_terms(index, queries_df, scratch)
        )
        total_terms = weighted_df.agg(F.sum(size("terms"))).first()[0] or 1
        num_blocks = math.ceil(total_terms / broadcast_terms)
        query_block_id = pmod(xxhash64("query"), lit(num_blocks))
        ranking = _RankingParams(k, k1, b, index.words / max(index.documents, 1))
        hits_df = union_all(
            [
                _search_in_waves(
                    index,
                    weighted_df.filter(query_block_id == block_id),
                    ranking,
                    scratch,
                )
                for block_id in range(num_blocks)
            ]
        )
        return materialize(
            hits_df.join(queries_df, "query").select(
                "query_id",
                "rank",
                nullif("doc_id", lit(NULL_ID)).alias("doc_id"),
                (col("score") / SCORE_SCALE**2).alias("score"),
            )
        )


@dataclass(frozen=True)
class _RankingParams:
    k: int
    k1: float
    b: float
    mean_length: float


@dataclass(frozen=True)
class _QueryBlock:
    """A block of queries in compressed sparse row (CSR) layout.

    For query q, `uses[offsets[q]:offsets[q + 1]]` holds its indices into `terms` and `weights`.
    """

    numbers: np.ndarray
    offsets: np.ndarray
    uses: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, queries: pa.Table) -> "_QueryBlock":
        term_lists = queries["terms"].combine_chunks()
        terms, weights = (
            column.to_numpy() for column in term_lists.flatten().flatten()
        )
        terms, first_indices, term_indices = np.unique(
            terms, return_index=True, return_inverse=True
        )
        offsets = lengths_to_offsets(term_lists.value_lengths().to_numpy())
        query_keys = queries["query"].to_numpy()
        return cls(
            query_keys,
            offsets,
            term_indices.astype(np.int32),
            terms,
            weights[first_indices],
        )


def _lowercase_text(df: DataFrame) -> DataFrame:
    return df.withColumn("text", lower("text")).withColumn("text", text_bytes())


def _weight_query_terms(
    index: SearchIndex, queries_df: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return each query's distinct indexed terms, weighted by inverse document frequency."""
    texts_df = queries_df.select("query", "text")
    terms_df = scratch.materialize(
        texts_df.mapInArrow(_extract_distinct_terms, "query bigint, term bigint")
    )
    idf = log1p((index.documents - col("holders") + 0.5) / (col("holders") + 0.5))
    weighted_term = struct(
        "term", ceil(SCORE_SCALE * idf).cast("double").alias("weight")
    )
    matched_df = salted_join(terms_df, index.terms, ["term"])
    return matched_df.groupBy("query").agg(collect_list(weighted_term).alias("terms"))


def _search_in_waves(
    index: SearchIndex, queries: DataFrame, ranking: _RankingParams, scratch: Scratch
) -> DataFrame:
    spark = queries.sparkSession
    block = spark.sparkContext.broadcast(_QueryBlock.of(queries.toArrow()))
    rank = row_number().over(
        Window.partitionBy("query").orderBy(desc("score"), "doc_id")
    )
    top_k_df = literal_rows(spark, [], f"{_HIT_SCHEMA}, rank int")
    next_task = 0
    wave_size = spark.sparkContext.defaultParallelism
    while next_task < index.tasks:
        thresholds = dict(
            top_k_df.filter(col("rank") == ranking.k).select("query", "score").collect()
        )
        search_fn = partial(
            _search_shards, block=block, to_beat=thresholds, ranking=ranking
        )
        shards_df = index.shards.filter(
            col("task").between(next_task, next_task + wave_size - 1)
        )
        hits_df = (
            shards_df.select("arrays")
            .mapInArrow(search_fn, _HIT_SCHEMA)
            .union(top_k_df.drop("rank"))
        )
        top_k_df = scratch.materialize(
            hits_df.withColumn("rank", rank).filter(f"rank <= {ranking.k:d}")
        )
        next_task = next_task + wave_size
        wave_size = wave_size * _WAVE_GROWTH_FACTOR
    block.destroy()
    return top_k_df


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(texts, _IS_TERM_BYTE)
    return words.hashes().view(np.int64), words.offsets


def _extract_distinct_terms(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches, _CHUNK_BYTES):
        hashes, offsets = _hash_words(batch["text"])
        pairs = {
            "query": batch["query"].to_numpy().repeat(np.diff(offsets)),
            "term": hashes,
        }
        distinct_pairs = (
            pa.table(pairs).group_by(list(pairs), use_threads=False).aggregate([])
        )
        yield from distinct_pairs.to_batches()


def _build_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    chunks, buffered_bytes = [], 0
    for batch in chunk_batches(batches, min(_CHUNK_BYTES, shard_bytes)):
        hashes, offsets = _hash_words(batch["text"])
        chunks.append((batch["doc_id"].to_numpy().copy(), np.diff(offsets), hashes))
        buffered_bytes += batch.nbytes
        if buffered_bytes >= shard_bytes:
            yield _build_shard_row(chunks)
            chunks, buffered_bytes = [], 0
    if chunks:
        yield _build_shard_row(chunks)


def _build_shard_row(chunks: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    shard = Shard.build(*map(np.concatenate, zip(*chunks)))
    row_offsets = np.array([0, len(shard.terms)])
    return pa.record_batch(
        {
            "documents": [len(shard.doc_ids)],
            "words": [int(shard.lengths.sum())],
            "term": list_array(shard.terms, row_offsets),
            "holders": list_array(np.diff(shard.starts), row_offsets),
            "arrays": [shard.to_bytes()],
        }
    )


def _search_shards(
    batches: Iterator[pa.RecordBatch],
    block: Broadcast,
    to_beat: dict[int, float],
    ranking: _RankingParams,
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top-k hits across all shards in the partition.

    Pruning thresholds start from `to_beat` and are raised as each shard is searched.
    """
    queries, k = block.value, ranking.k
    thresholds = [to_beat.get(query_key, 0.0) for query_key in queries.numbers.tolist()]
    top_ids = np.zeros((len(thresholds), k), np.int64)
    top_scores = np.zeros((len(thresholds), k))
    for shard_arrays in (arrays for batch in batches for arrays in batch["arrays"]):
        shard = Shard.from_bytes([array.as_buffer() for array in shard_arrays.values])
        posting_list_ids = shard.lists_of(queries.terms)
        weights = np.zeros(len(shard.terms))
        weights[posting_list_ids[posting_list_ids >= 0]] = queries.weights[
            posting_list_ids >= 0
        ]
        wand = BlockMaxWand(shard, weights, ranking.mean_length, ranking.k1, ranking.b)
        block_list_ids = posting_list_ids.astype(np.int32).take(queries.uses)
        for query_idx, (start, stop) in enumerate(pairwise(queries.offsets.tolist())):
            query_list_ids = block_list_ids[start:stop]
            ids, scores = wand.search(
                query_list_ids[query_list_ids >= 0], k, thresholds[query_idx]
            )
            if len(ids):
                ids = np.append(top_ids[query_idx], ids)
                scores = np.append(top_scores[query_idx], scores)
                top_indices = np.lexsort((ids, -scores))[:k]
                top_ids[query_idx], top_scores[query_idx] = (
                    ids[top_indices],
                    scores[top_indices],
                )
                thresholds[query_idx] = max(
                    thresholds[query_idx], top_scores[query_idx, -1]
                )
    hit_mask = top_scores > 0
    query_keys = queries.numbers[hit_mask.nonzero()[0]]
    hits = {
        "query": query_keys,
        "doc_id": top_ids[hit_mask],
        "score": top_scores[hit_mask],
    }
    yield pa.record_batch(hits)
