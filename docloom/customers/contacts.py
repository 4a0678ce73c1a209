"""Extract contacts from documents or stored tables as (`person_id`, `kind`, `contact`) rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, inline, lit, struct, transform

from docloom.customers import documents as doc
from docloom.customers.documents import ContactKind
from docloom.customers.model import CUSTOMERS
from docloom.operators.joins import salted_join
from docloom.operators.reshape import union_all

_TABLE_BY_KIND = {"card": "credit_card", "email": "email_address", "phone": "phone"}


def parse_documents_with_contacts(
    collections_df: DataFrame, kinds: Sequence[ContactKind], *columns: str
) -> DataFrame:
    """Return complete documents with a `contacts` struct holding one array of values per kind."""
    model = CUSTOMERS.reading(*columns, *(kind.column for kind in kinds))
    contacts = struct(*(kind.values().alias(kind.name) for kind in kinds))
    return model.complete_documents(collections_df).select(
        "collection_id", "person_id", *columns, contacts.alias("contacts")
    )


def explode_contacts(contacts: Column, kinds: Sequence[ContactKind]) -> Column:
    """Explode a `contacts` struct into (`kind`, `contact`) rows."""

    def tag_with_kind(kind: ContactKind) -> Column:
        kind_col = lit(kind.name).alias("kind")
        return transform(
            contacts[kind.name], lambda x: struct(kind_col, x.alias("contact"))
        )

    return inline(concat(*map(tag_with_kind, kinds)))


def get_stored_contact_rows(
    tables: Mapping[str, DataFrame], kind: ContactKind
) -> DataFrame:
    """Return the stored rows that link people to contacts of the given kind."""
    if kind is doc.ADDRESS_CONTACT:
        abode_df = tables["abode"].select("abode_id", "person_id", "address_id")
        return salted_join(abode_df, tables["address"], ["address_id"])
    return tables[_TABLE_BY_KIND[kind.name]]


def get_stored_contacts(
    tables: Mapping[str, DataFrame], kinds: Sequence[ContactKind]
) -> DataFrame:
    """Return all stored contacts with a non-null person id and value, including duplicates."""
    contacts_df = union_all(
        get_stored_contact_rows(tables, kind).select(
            "person_id", lit(kind.name).alias("kind"), col(kind.column).alias("contact")
        )
        for kind in kinds
    )
    return contacts_df.filter("person_id IS NOT NULL AND contact IS NOT NULL")
