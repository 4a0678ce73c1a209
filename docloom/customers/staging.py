"""Staging tables for other teams' jobs: untyped elements, JSON fragments and typed entries."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, inline, when

from docloom.customers import documents as doc
from docloom.customers.model import (
    ADDRESS_FEED,
    CARD_FEED,
    CUSTOMERS,
    EMAIL_FEED,
    NOTE_FEED,
    PHONE_FEED,
)
from docloom.customers.tables import NAME_PARTS
from docloom.functions.json_values import Json
from docloom.operators import shred
from docloom.plans.models import Feed
from docloom.plans.shapes import EntryCount, Fragment
from docloom.plans.staging import stage_and_quarantine
from docloom.sources.warehouse import Warehouse

_FRAGMENTS = (
    Fragment("Name", "name"),
    Fragment("Addresses", "addresses"),
    Fragment("Cards", "cards"),
    Fragment("EmailAddresses", "email_addresses"),
    Fragment("Notes", "notes"),
    Fragment("Phones", "phones"),
)
_ENTRY_COUNTS = tuple(
    EntryCount(array.name, f"{array.column}_count") for array in doc.ARRAYS
)
_FRAGMENT_MODEL = replace(
    CUSTOMERS, shape=(doc.FULL_NAME, *_FRAGMENTS, *_ENTRY_COUNTS), loads=()
)


def split_elements(collections: DataFrame) -> DataFrame:
    """Return every element of the parseable collections as JSON text, regardless of its type."""
    element = Json(col("element"))
    return shred.split(collections).select(
        "collection_id",
        "first_person_id",
        "doc_position",
        element.json_type().alias("json_type"),
        array_size(element.properties()).alias("property_count"),
        element.serialized().alias("document"),
    )


def document_properties(collections: DataFrame) -> DataFrame:
    """Explode each document's top-level properties into untyped rows of key and JSON value."""
    document_key = ["collection_id", "doc_position"]
    members = inline(Json(col("element")).properties()).alias("key", "member")
    member = Json(col("member"))
    return (
        shred.split(collections)
        .select(*document_key, members)
        .withColumns({"value": member.serialized(), "json_type": member.json_type()})
        .drop("member")
    )


def stage_fragments(collections: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite `customer_fragments` with one row per document and its six fragments as JSON text.

    Fragments preserve undeclared properties and untruncated values. A document needs a full name
    and a `Name` object to be staged; other documents and unparseable collections are quarantined.
    """
    has_name = Json(col("name")).is_object()
    validated = _FRAGMENT_MODEL.screen(collections, problem=when(~has_name, "no_name"))
    validated = validated.withColumns(
        {
            "document_id": col("person_id"),
            "entry_count": sum(
                col(count.column).cast("bigint") for count in _ENTRY_COUNTS
            ),
        }
    )
    fragment_cols = [fragment.column for fragment in _FRAGMENTS]
    columns = [
        "collection_id",
        "document_id",
        "full_name",
        *fragment_cols,
        "entry_count",
    ]
    return stage_and_quarantine(
        CUSTOMERS, validated, warehouse, "customer_fragments", columns
    )


def unusable_documents(collections: DataFrame) -> DataFrame:
    """Return unparseable collections and incomplete documents, with a reason and the raw JSON."""
    rejected = CUSTOMERS.reading().screen(collections).filter(col("reason").isNotNull())
    return rejected.select(
        "collection_id", "sender", "doc_position", "person_id", "reason", "raw"
    )


def extract_notes(collections: DataFrame) -> DataFrame:
    """Extract non-null notes from complete documents, regardless of length."""
    return (
        _extract_typed_entries(collections, NOTE_FEED)
        .filter("note IS NOT NULL")
        .drop("loadable")
    )


def extract_names(collections: DataFrame) -> DataFrame:
    """Extract the nested name fields from each complete document."""
    documents = CUSTOMERS.reading(*NAME_PARTS).complete_documents(collections)
    return documents.select("collection_id", "person_id", *NAME_PARTS)


def extract_cards(collections: DataFrame) -> DataFrame:
    """Extract cards from complete documents, flagged `loadable` if valid for import."""
    return _extract_typed_entries(collections, CARD_FEED)


def extract_emails(collections: DataFrame) -> DataFrame:
    """Extract email addresses from complete documents, flagged `loadable` if valid for import."""
    return _extract_typed_entries(collections, EMAIL_FEED)


def address_periods(collections: DataFrame) -> DataFrame:
    """Extract address periods from complete documents, flagged `loadable` if valid for import."""
    return _extract_typed_entries(collections, ADDRESS_FEED)


def extract_phone_periods(collections: DataFrame) -> DataFrame:
    """Extract phone periods from complete documents, including those missing a type or number."""
    return _extract_typed_entries(collections, PHONE_FEED).drop("loadable")


def build_phone_coverage(collections: DataFrame) -> DataFrame:
    """Extend `extract_phone_periods` with null rows for undated phones and people without phones.

    An import silently skips both cases, since neither has a period to load or reject.
    """
    documents = CUSTOMERS.reading(doc.PHONES.column).complete_documents(collections)
    return shred.unnest(documents, *PHONE_FEED.path, outer=True).select(
        *_columns(PHONE_FEED)
    )


def _extract_typed_entries(collections: DataFrame, feed: Feed) -> DataFrame:
    documents = CUSTOMERS.reading(feed.path[0].column).complete_documents(collections)
    return feed.rows(documents).selectExpr(
        *_columns(feed), "reason IS NULL AS loadable"
    )


def _columns(feed: Feed) -> list[str]:
    return [
        "collection_id",
        "person_id",
        *(array.position for array in feed.path),
        *feed.values,
    ]
