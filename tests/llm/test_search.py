"""Test that pruned search over a sharded index matches exhaustive BM25 scoring."""

from collections import defaultdict

import numpy as np
import pytest

from docloom.llm import queries
from docloom.llm.postings import SCORE_SCALE, BlockMaxWand, Shard
from docloom.llm.search import build_index, search
from docloom.sources.literals import literal_rows
from tests.llm.brute_force import bm25_ranking
from tests.llm.samples import document, create_documents_df, generate_text
from tests.support import rows

QUERIES_SCHEMA = "query_id bigint, text string"


def assert_matches_reference(result_df, documents, search_queries, k):
    hits_by_query = defaultdict(list)
    rank_documents = bm25_ranking(documents)
    for row in result_df.orderBy("rank").collect():
        hits_by_query[row.query_id].append(row)
    for query_id, text in search_queries:
        expected, hits = rank_documents(text)[:k], hits_by_query.pop(query_id, [])
        assert [(row.rank, row.doc_id) for row in hits] == [
            (rank, doc_id) for rank, (_, doc_id) in enumerate(expected, 1)
        ]
        expected_scores = [score for score, _ in expected]
        assert [row.score for row in hits] == pytest.approx(expected_scores, rel=1e-4)
    assert not hits_by_query


def test_sample_documents(spark, data_dir, sample_documents):
    search_queries = [doc[:2] for doc in sample_documents if doc.doc_id % 50 == 0]
    assert_matches_reference(
        queries.most_similar_documents(spark, data_dir),
        sample_documents,
        search_queries,
        10,
    )


def test_edge_case_documents_across_shards_task_waves_and_blocks(
    spark, odd, odd_documents
):
    texts = [
        generate_text("base", 40),
        generate_text("passage", 30, "south"),
        "ONE two",
        "unheard",
        "",
        None,
    ]
    search_queries = [
        *enumerate(texts),
        (None, generate_text("nameless", 20)),
        (9, generate_text("repeated", 20)),
    ]
    num_partitions = spark.sparkContext.defaultParallelism + 3
    index = build_index(odd.repartition(num_partitions), shard_bytes=2_000)
    result_df = search(
        index,
        literal_rows(spark, search_queries, QUERIES_SCHEMA),
        k=3,
        broadcast_terms=60,
    )
    assert_matches_reference(result_df, odd_documents, search_queries, 3)


def test_duplicate_queries_each_return_results(spark):
    index = build_index(
        create_documents_df(spark, [document(1, "a b"), document(2, "c")])
    )
    queries_df = literal_rows(spark, [(7, "a"), (7, "a"), (7, "c")], QUERIES_SCHEMA)
    assert rows(search(index, queries_df), "query_id", "rank", "doc_id") == {
        (7, 1, 1): 2,
        (7, 1, 2): 1,
    }
    assert search(index, literal_rows(spark, [], QUERIES_SCHEMA)).collect() == []


def test_block_max_pruning_skips_most_evaluations():
    rng = np.random.default_rng(0)
    doc_lengths = rng.integers(20, 200, 3_000)
    shard = Shard.build(np.arange(3_000), doc_lengths, rng.zipf(1.2, doc_lengths.sum()))
    posting_lists = shard.lists_of(np.array([1, 2, 3, 5, 8, 90, 200, 450]))
    weights = np.ceil(SCORE_SCALE * np.log1p(3_000 / np.diff(shard.starts)))
    pruned, exhaustive = (
        BlockMaxWand(shard, weights, doc_lengths.mean(), 1.2, 0.75) for _ in range(2)
    )

    def get_top_hits(wand, k):
        doc_ids, scores = wand.search(posting_lists, k, 0.0)
        return sorted(zip(-scores, doc_ids))[:10]

    assert get_top_hits(pruned, 10) == get_top_hits(exhaustive, 10_000)
    assert pruned.evaluated < exhaustive.evaluated / 10


def test_empty_input(spark, empty):
    assert (
        search(
            build_index(empty), literal_rows(spark, [(1, "a")], QUERIES_SCHEMA)
        ).collect()
        == []
    )
