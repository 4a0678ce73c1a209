"""Predefined reports over a data directory with the `documents`, `labels` and `benchmark` tables.

Each report applies one operator to all documents. Large outputs are returned as SHA-256 digests,
so that two runs can be compared without storing another copy of the corpus.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    crc32,
    length,
    lit,
    log1p,
    lower,
    lpad,
    sha2,
    size,
    split,
    struct,
)

from docloom.llm.bpe import round_trip
from docloom.llm.corpus import held_out, text_bytes
from docloom.llm.decontamination import mark_contamination
from docloom.llm.language_id import fit_language_models, identify_language
from docloom.llm.quality import fit_quality_model, score_quality
from docloom.llm.search import build_index, search
from docloom.llm.sharding import assign_shards
from docloom.llm.simhash import find_near_duplicate_groups
from docloom.llm.substring_dedup import find_repeated_passages
from docloom.llm.suffix_dedup import find_repeated_spans
from docloom.llm.tables import read_benchmark, read_documents, read_training_labels
from docloom.llm.vocabulary import Vocabulary

NUM_SHARDS = 16
SEARCH_SAMPLE_INTERVAL = 50


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    encoded_df = round_trip(
        read_documents(spark, data_dir), Vocabulary.load(), packed=True
    )
    return encoded_df.select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a manifest of 16 shards of near-equal byte size, split by source, language and length.

    `law` names the balancing metric. `grown_shard` is null because adding a shard would move every
    split point.
    """
    manifest_columns = [
        "doc_id",
        (length(text_bytes()).cast("bigint") + 1).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        lit("bytes").alias("law"),
    ]
    dimensions = ["source", "lang", log1p("n_chars")]
    sharded_df = assign_shards(
        read_documents(spark, data_dir),
        dimensions,
        NUM_SHARDS,
        columns=manifest_columns,
    )
    return sharded_df.withColumn("grown_shard", lit(None).cast("int"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained without the held-out labels."""
    documents = read_documents(spark, data_dir)
    model = fit_quality_model(documents, read_training_labels(spark, data_dir))
    scored_df = score_quality(documents, model)
    return scored_df.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, matched items and contamination flag."""
    flagged_df = mark_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    return flagged_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_byte_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 400-byte substrings that occur more than once.

    Repeated 50-word passages are often shorter than 400 bytes and are not removed.
    `n_passage_words` therefore counts the input words, removed or not, in 50-word windows that
    also occur in a document with a smaller id.
    """
    deduped_df = find_repeated_spans(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    span_metrics = struct(
        length(text_bytes()).cast("bigint").alias("n_bytes"),
        "n_removed",
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
    report_df = deduped_df.select("doc_id", "text", span_metrics.alias("figures"))
    passages_df = find_repeated_passages(report_df, window_words=50, first_length=25)
    return passages_df.select(
        "doc_id", "figures.*", col("n_removed").alias("n_passage_words")
    )


def most_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches, using the full text of every 50th document as a query."""
    documents = read_documents(spark, data_dir)
    queries = documents.filter(col("doc_id") % SEARCH_SAMPLE_INTERVAL == 0)
    return search(
        build_index(documents), queries.selectExpr("doc_id AS query_id", "text")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 13-word windows that occur in an earlier document."""
    deduped_df = find_repeated_passages(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    words = array_remove(split(coalesce("kept", lit("")), r"\s+"), "")
    return deduped_df.withColumn("words", words).select(
        "doc_id",
        (size("words") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(array_join("words", " "), 256).alias("kept_sha256"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with models trained without the held-out documents."""
    documents = read_documents(spark, data_dir)
    predictions_df = identify_language(
        documents, fit_language_models(documents.filter(~held_out()))
    )
    prediction_columns = "lang_pred", "score", "cross_entropy", "rejected"
    return predictions_df.select(
        "doc_id", held_out().alias("held_out"), *prediction_columns
    )
