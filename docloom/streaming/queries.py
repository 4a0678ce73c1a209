"""Entry points that run each streaming job on a data directory.

The input data is replayed as a stream that is stopped and resumed from its checkpoint along the
way. Each function returns the final state of the job's output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from docloom.customers import imports
from docloom.customers.load_queries import LOAD_TIME, create_customer_warehouse
from docloom.customers.queries import CONTACT_TABLES, read_collections
from docloom.customers.tables import TABLES
from docloom.sources.archive import read_archive, unpacked_id
from docloom.sources.datasets import read_tables, create_scratch_warehouse
from docloom.streaming import customers, words
from docloom.streaming.replay import replay_files, replay_rows
from docloom.words.model import WORDS
from docloom.words.queries import read_batches


def stream_stage_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every complete document exactly once, and return the staging table."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    replay_rows(
        read_collections(spark, data_dir),
        "collection_id",
        lambda stream_df: customers.start_staging(stream_df, warehouse),
    )
    return warehouse.read(customers.ARRIVALS)


def stream_import_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the import in three micro-batches, and count the inserted rows per person."""
    warehouse = create_customer_warehouse(spark, data_dir, *TABLES)
    snapshots = [warehouse.open(table) for table in TABLES]
    replay_rows(
        read_collections(spark, data_dir),
        "collection_id",
        lambda stream_df: customers.start_import(stream_df, warehouse, LOAD_TIME),
        count=3,
    )
    inserted = {
        old.table.name: warehouse.read_since(old).filter("is_new") for old in snapshots
    }
    return imports.count_rows_per_person(inserted).withColumnRenamed(
        "in_person", "is_new"
    )


def stream_new_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct incoming cards, emails and phones not yet stored for their person."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    tables = read_tables(spark, data_dir, *CONTACT_TABLES)
    replay_rows(
        read_collections(spark, data_dir),
        "collection_id",
        lambda stream_df: customers.start_contact_alerts(stream_df, tables, warehouse),
    )
    return warehouse.read(customers.NEW_CONTACTS)


def stream_delivery_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries, documents and data quality issues per sender and send date."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    replay_rows(
        read_collections(spark, data_dir),
        "collection_id",
        lambda stream_df: customers.start_delivery_monitor(stream_df, warehouse),
    )
    return warehouse.read(customers.DAILY_DELIVERIES)


def stream_merge_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the most recently sent word for each key, and return the word table."""
    warehouse = create_scratch_warehouse(spark, data_dir, WORDS)
    replay_rows(
        read_batches(spark, data_dir),
        "batch_id",
        lambda stream_df: words.start_batch_merge(stream_df, warehouse),
    )
    return warehouse.read(words.WORDS_WITH_BATCH).select(
        *WORDS.key, "word", "batch_id", "batch_time"
    )


def stream_word_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each word file exactly once into an initially empty word table, and return it."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    archive_df = read_archive(spark, data_dir, "words")
    replay_files(
        archive_df,
        lambda folder: words.start_file_merge(folder, warehouse, order=unpacked_id),
    )
    file_id = unpacked_id(col("file_path")).alias("file_id")
    return warehouse.read(words.WORDS_WITH_FILE).select(
        *WORDS.key, "word", file_id, "file_count"
    )
