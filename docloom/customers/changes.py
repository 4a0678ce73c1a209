"""Change detection between incoming collections, and against the stored tables.

The import is insert-only and identifies people by position. These jobs find the changes it misses.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    bool_and,
    bool_or,
    count,
    expr,
    length,
    lit,
    max_by,
    size,
    struct,
    when,
)

from docloom.customers import documents as doc
from docloom.customers import tables as t
from docloom.customers.contacts import (
    parse_documents_with_contacts,
    explode_contacts,
    get_stored_contacts,
    get_stored_contact_rows,
)
from docloom.customers.model import (
    CARD_FEED,
    CUSTOMERS,
    EMAIL_FEED,
    NOTE_FEED,
    PHONE_FEED,
)
from docloom.operators.joins import salted_join
from docloom.operators.merge import find_missing_rows, select_rows_to_insert
from docloom.operators.reshape import union_all
from docloom.operators.sequences import SkewAwareWindow, max_before, min_after
from docloom.plans.writes import merge_into
from docloom.runtime.scratch import materialize
from docloom.sources.warehouse import Warehouse

# (kind, feed, date columns) for contacts with a validity period. Feed and table share column names.
_DATED_CONTACTS = (
    (doc.CARD_CONTACT, CARD_FEED, ("valid_from", "valid_to")),
    (doc.EMAIL_CONTACT, EMAIL_FEED, ("start_date", "end_date")),
    (doc.PHONE_CONTACT, PHONE_FEED, ("start_date", "end_date")),
)
_CONTACT_KEY = ["person_id", "kind", "contact"]
_NAME_COLUMNS = ["first_name", "last_name"]


def upsert_names(
    collections_df: DataFrame, warehouse: Warehouse, load_time: datetime | None = None
) -> DataFrame:
    """Upsert people, setting each name column to its latest non-null incoming value.

    Returns the person table with each row's merge `action`.
    """
    documents_df = CUSTOMERS.reading(*t.NAME_PARTS).complete_documents(collections_df)
    latest_df = documents_df.groupBy("person_id").agg(
        *(
            max_by(part, when(F.col(part).isNotNull(), F.col("collection_id"))).alias(
                part
            )
            for part in t.NAME_PARTS
        )
    )
    audit_cols = {
        "modified_date": expr(t.PERSON["modified_date"].default_sql(load_time))
    }
    return merge_into(
        warehouse.open(t.PERSON), latest_df, on_insert=audit_cols, on_update=audit_cols
    )


def find_misaligned_documents(
    collections_df: DataFrame, person_df: DataFrame
) -> DataFrame:
    """Find documents whose position maps to a stored person with a different name.

    This suggests reordered input. `likely_person_id` is the nearest stored id with the same name.
    """
    documents_df = CUSTOMERS.reading().complete_documents(collections_df)
    documents_df = materialize(
        documents_df.select("collection_id", "person_id", *_NAME_COLUMNS)
    )
    stored_df = person_df.select(
        "person_id", *(F.col(part).alias(f"stored_{part}") for part in _NAME_COLUMNS)
    )
    misaligned_df = materialize(
        salted_join(documents_df, stored_df, ["person_id"]).filter(
            "first_name <> stored_first_name OR last_name <> stored_last_name"
        )
    )
    join_keys = [*_NAME_COLUMNS, "person_id"]
    nearest_df = _find_nearest_name_matches(
        misaligned_df.select(*join_keys).distinct(), person_df
    )
    return salted_join(misaligned_df, nearest_df, join_keys).select(
        *documents_df.columns,
        "stored_first_name",
        "stored_last_name",
        "likely_person_id",
    )


def _find_nearest_name_matches(lookup_df: DataFrame, person_df: DataFrame) -> DataFrame:
    """Find the nearest stored id with the same name, using a window to avoid a pairwise join."""
    candidates_df = person_df.select(
        *_NAME_COLUMNS, "person_id", F.col("person_id").alias("candidate")
    )
    combined_df = lookup_df.unionByName(candidates_df, allowMissingColumns=True)
    neighbors_df = SkewAwareWindow(combined_df, _NAME_COLUMNS, "person_id").annotate(
        combined_df,
        lower=max_before(F.col("candidate")),
        higher=min_after(F.col("candidate")),
    )
    higher_is_nearer = "lower IS NULL OR higher - person_id < person_id - lower"
    return neighbors_df.filter("candidate IS NULL").selectExpr(
        *lookup_df.columns, f"if({higher_is_nearer}, higher, lower) AS likely_person_id"
    )


def diff_redelivered_documents(collections_df: DataFrame) -> DataFrame:
    """Compare each redelivered document's name and contacts with the person's previous version."""
    documents_df = materialize(
        parse_documents_with_contacts(collections_df, doc.ALL_CONTACTS, *t.NAME_PARTS)
    )
    name = struct(*t.NAME_PARTS)
    version = struct("collection_id", name.alias("name"), "contacts")
    with_previous_df = SkewAwareWindow(
        documents_df, ["person_id"], "collection_id"
    ).annotate(documents_df, previous=max_before(version))

    def count_contacts(set_op, left: str, right: str) -> Column:
        sizes = (
            size(set_op(f"{left}.{k.name}", f"{right}.{k.name}"))
            for k in doc.ALL_CONTACTS
        )
        return sum(sizes).cast("bigint")

    return with_previous_df.filter(F.col("previous").isNotNull()).select(
        "person_id",
        "collection_id",
        F.col("previous.collection_id").alias("previous_collection_id"),
        (name != F.col("previous.name")).alias("name_changed"),
        count_contacts(array_except, "contacts", "previous.contacts").alias("added"),
        count_contacts(array_except, "previous.contacts", "contacts").alias("removed"),
        count_contacts(array_intersect, "contacts", "previous.contacts").alias("kept"),
    )


def find_unmatched_contacts(
    collections_df: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Find contacts in either a person's latest document or the stored tables, but not both."""
    latest_df = materialize(
        parse_documents_with_contacts(collections_df, doc.ALL_CONTACTS)
        .groupBy("person_id")
        .agg(
            F.max("collection_id").alias("collection_id"),
            max_by("contacts", "collection_id").alias("contacts"),
        )
    )
    incoming_df = latest_df.select(
        "person_id",
        "collection_id",
        explode_contacts(F.col("contacts"), doc.ALL_CONTACTS),
    )
    stored_df = materialize(get_stored_contacts(tables, doc.ALL_CONTACTS).distinct())
    stored_df = salted_join(stored_df, latest_df.drop("contacts"), ["person_id"])
    combined_df = incoming_df.withColumn("in_document", lit(True)).unionByName(
        stored_df.withColumn("in_document", lit(False))
    )
    side = when(bool_and("in_document"), "only_document").when(
        ~bool_or("in_document"), "only_stored"
    )
    diff_df = combined_df.groupBy(*_CONTACT_KEY).agg(
        side.alias("side"), F.max("collection_id").alias("collection_id")
    )
    return diff_df.filter(F.col("side").isNotNull())


def find_ignored_period_changes(
    collections_df: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Find new validity periods for existing cards, emails and phones, which imports ignore."""
    array_cols = [kind.array.column for kind, _, _ in _DATED_CONTACTS]
    documents_df = CUSTOMERS.reading(*array_cols).complete_documents(collections_df)
    documents_df = materialize(
        documents_df.select("collection_id", "person_id", *array_cols)
    )
    period_cols = ["start_date", "end_date"]

    def select_periods(
        df: DataFrame, kind: doc.ContactKind, date_cols: tuple, *extra_cols: str
    ) -> DataFrame:
        dates = (
            F.col(col).cast("date").alias(name)
            for col, name in zip(date_cols, period_cols, strict=True)
        )
        contact = F.col(kind.column).alias("contact")
        return df.select(
            lit(kind.name).alias("kind"), "person_id", contact, *dates, *extra_cols
        )

    incoming_df = union_all(
        select_periods(feed.accepted(documents_df), kind, date_cols, "collection_id")
        for kind, feed, date_cols in _DATED_CONTACTS
    ).filter(F.col("contact").isNotNull())
    stored_df = union_all(
        select_periods(get_stored_contact_rows(tables, kind), kind, date_cols)
        for kind, _, date_cols in _DATED_CONTACTS
    )
    matched_df = salted_join(
        incoming_df,
        stored_df.select(*_CONTACT_KEY).distinct(),
        _CONTACT_KEY,
        "left_semi",
    )
    first_seen_df = matched_df.groupBy(*_CONTACT_KEY, *period_cols).agg(
        F.min("collection_id").alias("first_collection_id")
    )
    ignored_df = find_missing_rows(
        first_seen_df, stored_df, [*_CONTACT_KEY, *period_cols]
    )
    return ignored_df.select(
        "kind", "person_id", "contact", *period_cols, "first_collection_id"
    )


def find_dropped_notes(collections_df: DataFrame, note_df: DataFrame) -> DataFrame:
    """Find notes that an import neither stores nor links, due to length or a prefix collision.

    Notes shorter than the prefix length are always matched or inserted, so they are excluded first.
    """
    is_long = length("note") >= t.NOTE_PREFIX_LENGTH
    entries_df = NOTE_FEED.rows(
        CUSTOMERS.reading("note").complete_documents(collections_df)
    )
    order_cols = ["collection_id", *NOTE_FEED.positions]
    entries_df = materialize(
        entries_df.filter(is_long).select(*order_cols, "person_id", "note", "reason")
    )
    stored_df = note_df.filter(is_long).select("note", "note_start")

    candidates_df = t.NOTE.with_computed(
        entries_df.filter(F.col("reason").isNull()).select(*order_cols, "note")
    )
    all_notes_df = stored_df.unionByName(
        select_rows_to_insert(candidates_df, stored_df, ["note_start"], order_cols)
    )
    person_notes_df = entries_df.groupBy("person_id", "note", "reason").agg(
        F.min("collection_id").alias("first_collection_id"),
        count("*").alias("occurrences"),
    )
    dropped_df = salted_join(
        person_notes_df, all_notes_df, ["note"], "left_anti", like=entries_df
    )
    return dropped_df.select(*person_notes_df.columns).fillna("start_taken", ["reason"])
