"""Streaming jobs for customer collections. None uses a watermark, so late data is never dropped."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    exists,
    expr,
    isnull,
    lit,
)
from pyspark.sql.streaming import StreamingQuery

from docloom.customers import documents as doc
from docloom.customers.contacts import (
    parse_documents_with_contacts,
    explode_contacts,
    get_stored_contacts,
)
from docloom.customers.model import CUSTOMERS
from docloom.operators import shred
from docloom.operators.merge import find_missing_rows, prefilter_if_small
from docloom.plans.loader import import_collections
from docloom.plans.shapes import EntryCount, required_scalars
from docloom.plans.staging import stage_and_quarantine
from docloom.plans.tables import BIGINT, DATE, INT, STRING, TIMESTAMP, Field, Table
from docloom.plans.writes import insert_missing, merge_into
from docloom.runtime.scratch import Scratch
from docloom.runtime.session import changed_settings
from docloom.sources.warehouse import ProgressMarkers, Warehouse
from docloom.streaming.micro_batches import start

_MAX_STATE_PARTITIONS = 32

ARRIVALS = Table(
    "customer_arrivals",
    (
        Field("collection_id", BIGINT, required=True),
        Field("person_id", BIGINT, required=True),
        Field("received_at", TIMESTAMP, required=True),
        *(
            Field(name, STRING, required=True)
            for name in ("full_name", "first_name", "last_name")
        ),
        *(
            Field(array.column, INT, f"Entries in {array.name}.")
            for array in doc.ARRAYS
        ),
    ),
    "One row per complete document that has arrived.",
    key=("collection_id", "person_id"),
)

NEW_CONTACTS = Table(
    "new_contacts",
    (
        Field("person_id", BIGINT, required=True),
        Field("kind", STRING, "'card', 'email' or 'phone'.", required=True),
        Field("contact", STRING, required=True),
    ),
    "Delivered contacts that their person didn't have, each once.",
    key=("person_id", "kind", "contact"),
)

DAILY_DELIVERIES = Table(
    "daily_deliveries",
    (
        Field("sender", STRING),
        Field(
            "sent_day", DATE, "The day of sending, or else of arrival.", required=True
        ),
        Field("collections", BIGINT),
        Field("unreadable", BIGINT, "Collections that aren't a JSON array or object."),
        Field("late", BIGINT, "Collections that took more than 24 hours."),
        Field("documents", BIGINT),
        Field("incomplete", BIGINT, "Documents that lack a required name."),
    ),
    "What each office has sent, by day.",
    key=("sender", "sent_day"),
)


def start_import(
    collections: DataFrame,
    warehouse: Warehouse,
    load_time: datetime | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Stream collections into the ten customer tables.

    The import is idempotent, so it needs no progress markers.
    """

    def import_batch(batch_df: DataFrame, _markers: ProgressMarkers) -> None:
        import_collections(CUSTOMERS, batch_df, warehouse, load_time)

    return start(collections, warehouse, "customer_import", import_batch, interval)


def start_staging(
    collections: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append each complete document to `ARRIVALS` exactly once, and quarantine the rest."""
    entry_counts = tuple(EntryCount(array.name, array.column) for array in doc.ARRAYS)
    model = replace(CUSTOMERS, shape=CUSTOMERS.reading().shape + entry_counts, loads=())

    def stage_batch(batch_df: DataFrame, markers: ProgressMarkers) -> None:
        validated_df = model.screen(batch_df)
        stage_and_quarantine(
            model, validated_df, warehouse, ARRIVALS.name, ARRIVALS.columns, markers
        )

    return start(collections, warehouse, ARRIVALS.name, stage_batch, interval)


def start_contact_alerts(
    collections: DataFrame,
    tables: Mapping[str, DataFrame],
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each card, email and phone that is missing from `tables` to `NEW_CONTACTS`.

    Alerts are deduplicated against the output table, which avoids the unbounded executor state of
    a streaming `dropDuplicates`. For a small micro-batch, the output and stored tables are
    prefiltered by its keys, so only matching rows are shuffled.
    """
    stored_df = get_stored_contacts(tables, doc.PERSONAL_CONTACTS)

    def insert_new_contacts(batch_df: DataFrame, _markers: ProgressMarkers) -> None:
        incoming_df = parse_documents_with_contacts(
            batch_df, doc.PERSONAL_CONTACTS
        ).select("person_id", explode_contacts(col("contacts"), doc.PERSONAL_CONTACTS))
        with Scratch(warehouse.spark) as scratch:
            incoming_df = scratch.materialize(incoming_df.distinct())
            prefiltered_df = prefilter_if_small(
                stored_df, incoming_df, NEW_CONTACTS.key
            )
            new_contacts_df = find_missing_rows(
                incoming_df, prefiltered_df, NEW_CONTACTS.key
            )
            insert_missing(warehouse.open(NEW_CONTACTS), new_contacts_df)

    return start(
        collections, warehouse, NEW_CONTACTS.name, insert_new_contacts, interval
    )


def daily_counts(collections: DataFrame) -> DataFrame:
    """Aggregate a streaming or batch DataFrame into `DAILY_DELIVERIES` rows."""
    shape = CUSTOMERS.reading().shape

    def is_incomplete(document: Column) -> Column:
        required_values = F.array(
            *(document[field.column] for field in required_scalars(shape))
        )
        return exists(required_values, isnull)

    def sum_array_sizes(array: Column) -> Column:
        return F.sum(coalesce(array_size(array), lit(0)))

    return (
        collections.withColumn("typed", shred.typed_documents(shape))
        .groupBy(
            "sender", coalesce("sent_at", "received_at").cast("date").alias("sent_day")
        )
        .agg(
            count("*").alias("collections"),
            count_if(col("typed").isNull()).alias("unreadable"),
            count_if(expr("received_at > sent_at + INTERVAL 24 HOURS")).alias("late"),
            sum_array_sizes(col("typed")).alias("documents"),
            sum_array_sizes(F.filter("typed", is_incomplete)).alias("incomplete"),
        )
    )


def start_delivery_monitor(
    collections: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Upsert the results of a stateful aggregation into `DAILY_DELIVERIES`.

    The state has one row per sender and day. The partition count is capped because each state
    partition writes a file per micro-batch, and adaptive query execution can't coalesce them.
    """

    def upsert_counts(updates_df: DataFrame, _markers: ProgressMarkers) -> None:
        merge_into(warehouse.open(DAILY_DELIVERIES), updates_df)

    spark = collections.sparkSession
    num_partitions = min(_MAX_STATE_PARTITIONS, spark.sparkContext.defaultParallelism)
    with changed_settings(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
        return start(
            daily_counts(collections),
            warehouse,
            DAILY_DELIVERIES.name,
            upsert_counts,
            interval,
        )
