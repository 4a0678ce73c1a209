"""Pipeline that filters, deduplicates, decontaminates and tokenizes raw documents for training.

Each stage takes `(spark, docs, sf_dir)`: the output of the previous stage, and the data directory
containing the `labels` and `benchmark` tables. Every stage except the last preserves the input
columns. Null text is treated as empty, rows with null or duplicate ids are processed normally, and
empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from docloom.llm.bpe import round_trip
from docloom.llm.corpus import stored_steps, text_bytes
from docloom.llm.decontamination import drop_contaminated
from docloom.llm.quality import drop_low_quality, fit_quality_model
from docloom.llm.simhash import drop_near_duplicates
from docloom.llm.substring_dedup import find_repeated_passages
from docloom.llm.suffix_dedup import cut_repeated_spans
from docloom.llm.tables import read_benchmark, read_documents, read_training_labels
from docloom.llm.vocabulary import Vocabulary
from docloom.runtime.scratch import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a classifier trained on the labels. Keep all if there are no labels."""
    return drop_low_quality(
        docs, fit_quality_model(docs, read_training_labels(spark, sf_dir))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of similar SimHash fingerprints."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_repeated_spans(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate text spans and recompute `n_chars`. No rows are dropped.

    The first pass removes every repeated 400-byte substring. Fifty words are often shorter than
    that, so a second pass removes 50-word sequences that also occur in a document with a lower id.
    """
    span_deduped_df = cut_repeated_spans(docs, min_length=400)
    passages_df = find_repeated_passages(
        span_deduped_df, window_words=50, first_length=25
    )
    deduped_df = passages_df.withColumn("text", col("kept")).drop("kept", "n_removed")
    return deduped_df.withColumn("n_chars", length("text").cast("bigint"))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark text."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids` and `n_tokens`; `round_trips` flags lossless decoding."""
    encoded_df = round_trip(docs, Vocabulary.load())
    verified_df = encoded_df.withColumn("round_trips", col("decoded") == text_bytes())
    return verified_df.drop("text", "decoded")


STAGES = [
    ("quality_filter", filter_by_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("suffix_array_dedup", remove_repeated_spans),
    ("decontamination", remove_contaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet."""
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    with stored_steps(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.materialize(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
