"""Test that documents are partitioned by metadata into balanced shards with contiguous slots."""

import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from docloom.llm import queries
from docloom.llm.sharding import assign_shards, write_shards
from tests.llm.brute_force import utf8
from tests.llm.samples import collect_checked, document, create_documents_df
from tests.support import rows


def assert_contiguous_positions(sharded_rows):
    slots_by_shard = defaultdict(list)
    for row in sharded_rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_sample_documents(spark, data_dir, sample_documents):
    texts = {doc.doc_id: utf8(doc.text) for doc in sample_documents}
    actual = queries.balanced_shards(spark, data_dir).collect()
    assert sorted(row[:4] for row in actual) == [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes")
        for doc_id, text in sorted(texts.items())
    ]
    assert_contiguous_positions(actual)
    shard_bytes, text_bytes = Counter(), Counter()
    for row in actual:
        shard_bytes[row.shard] += row.size
        text_bytes[texts[row.doc_id]] += row.size
    assert sorted(shard_bytes) == list(range(16))
    assert max(shard_bytes.values()) - min(shard_bytes.values()) <= max(
        text_bytes.values()
    )
    shards_per_text = Counter(
        text for text, _ in {(texts[row.doc_id], row.shard) for row in actual}
    )
    multi_shard_texts = [text for text, count in shards_per_text.items() if count > 1]
    assert all(
        text_bytes[text] > shard_bytes.total() / 16 / 4 for text in multi_shard_texts
    )


def test_edge_case_documents_are_preserved_and_written_in_slot_order(
    odd, odd_documents, tmp_path
):
    sharded_df = assign_shards(odd, ["lang", "n_chars"], shards=3)
    actual = collect_checked(sharded_df)
    assert Counter(row[:5] for row in actual) == Counter(odd_documents)
    assert_contiguous_positions(actual)
    write_shards(
        sharded_df.select("doc_id", "text", "shard", "slot"), str(tmp_path / "out")
    )
    for shard, count in Counter(row.shard for row in actual).items():
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(count))


def test_splits_skewed_source_and_large_duplicate_group(spark):
    documents_df = spark.range(3000).selectExpr(
        "id AS doc_id",
        "if(id % 3 = 0, 'same text', lpad(id, 9, '0')) AS text",
        "if(id % 3 < 2, 'hot', string(id % 7)) AS source",
    )
    sharded_df = assign_shards(documents_df, ["source"], target_bytes=6_000)
    assert dict(sharded_df.groupBy("shard").count().collect()) == dict.fromkeys(
        range(5), 600
    )


def test_splits_cells_along_widest_dimension(spark):
    columns = "id AS doc_id", "lpad(id, 2, '0') AS text", "id % 8 AS x", "id div 8 AS y"
    grid_df = spark.range(64).selectExpr(*columns)
    sharded_df = assign_shards(grid_df, ["x", 1000 * col("y")], shards=4)
    quadrants_df = sharded_df.selectExpr("shard", "x div 4", "y div 4")
    assert rows(quadrants_df.toDF("shard", "x", "y")) == {
        (2 * x + y, x, y): 16 for x in range(2) for y in range(2)
    }


def test_fewer_documents_than_shards(spark, empty):
    assert collect_checked(assign_shards(empty, ["source", "n_chars"], shards=2)) == []
    (row,) = assign_shards(
        create_documents_df(spark, [document(1, "a")]), ["source"], shards=2
    ).collect()
    assert row.shard in (0, 1) and row.slot == 0
    with pytest.raises(ValueError, match="either"):
        assign_shards(empty, ["source"])
