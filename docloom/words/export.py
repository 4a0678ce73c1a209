"""Export the word table as JSON collections that the merge jobs can read.

Each region is split into fixed-size blocks of numbers. Keys are unique, so a collection never has
more entries than the block size, however large the region is.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, struct

from docloom.operators.render import render_json, render_json_array
from docloom.operators.reshape import nest
from docloom.runtime.scratch import materialize
from docloom.sources.json_files import write_json_arrays
from docloom.words.model import FLAT_ENTRY, NESTED_DOCUMENT, SEQUENCE


def flat_collections(words_df: DataFrame, block_size: int = 100) -> DataFrame:
    """Return one flat JSON `payload` per region and block."""
    payload = render_json_array(FLAT_ENTRY, col(SEQUENCE.column))
    return (
        _group_into_blocks(words_df, block_size)
        .withColumn("payload", payload)
        .drop(SEQUENCE.column)
    )


def nested_documents(words_df: DataFrame, block_size: int = 1000) -> DataFrame:
    """Return one nested JSON `document` per region and block."""
    document = render_json(NESTED_DOCUMENT)
    return (
        _group_into_blocks(words_df, block_size)
        .withColumn("document", document)
        .drop(SEQUENCE.column)
    )


def export_files(words_df: DataFrame, folder: str) -> DataFrame:
    """Write the nested documents to a new folder as UTF-16LE files, and return the documents."""
    documents_df = materialize(nested_documents(words_df))
    write_json_arrays(documents_df, "document", folder)
    return documents_df


def _group_into_blocks(words_df: DataFrame, block_size: int) -> DataFrame:
    block = expr(f"number div {block_size:d} - if(number % {block_size:d} < 0, 1, 0)")
    return words_df.groupBy("region", block.alias("block")).agg(
        count("*").alias("entry_count"),
        nest(struct("number", "word"), "number").alias(SEQUENCE.column),
    )
