"""Pre-load validation of incoming collections against the table constraints.

Every rule applies to a single document or collection, so it is evaluated within that row. The
reports and `validate_and_route_collections` share the same expressions, and none of them shuffles.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    expr,
    flatten,
    inline,
    length,
    lit,
    size,
    struct,
    substring,
    transform,
    when,
)

from docloom.customers import documents as doc
from docloom.customers import tables as t
from docloom.customers.model import CUSTOMERS
from docloom.functions.arrays import flat_map, repeats, sum_over, value_counts
from docloom.operators import shred
from docloom.plans.shapes import Array, Shape, required_scalars
from docloom.plans.tables import Field, Table
from docloom.sources.warehouse import Warehouse

# Strings whose parsed width can exceed their column width: (property, source array, target column).
_TABLE_WIDTH_LIMITS = (
    ("County", doc.ADDRESSES, t.ADDRESS["county"]),
    ("Text", doc.NOTES, t.NOTE["note"]),
)


def missing_values(collections: DataFrame) -> DataFrame:
    """Count missing or unconvertible values per document and required property."""
    documents = CUSTOMERS.reading("addresses", "cards", "emails").documents(collections)
    missing_counts = value_counts(_missing_required_properties(struct("*")))
    return documents.select(
        "collection_id",
        "person_id",
        inline(missing_counts).alias("property", "violations"),
    )


def over_wide_values(collections: DataFrame) -> DataFrame:
    """Report counties and notes that pass shredding but exceed their target column's width."""
    documents = CUSTOMERS.reading("county", "note").documents(collections)
    return documents.select(
        "collection_id", "person_id", inline(_width_violations(struct("*")))
    )


def repeated_keys(collections: DataFrame) -> DataFrame:
    """Report duplicate cards, note links and note prefixes within each collection."""
    parsed_df = _with_parsed_documents(
        collections, CUSTOMERS.reading("card_number", "note").shape
    )
    return parsed_df.select("collection_id", inline(_duplicate_keys(col("typed"))))


def find_inconsistent_names(collections: DataFrame) -> DataFrame:
    """Return documents whose `Full Name` differs from the person table's computed `full_name`.

    Imports discard the source full name, so a mismatch indicates data loss.
    """
    documents = CUSTOMERS.reading(*t.NAME_PARTS).complete_documents(collections)
    names_df = t.PERSON.with_computed(
        documents.withColumnRenamed("full_name", "delivered_name")
    )
    mismatched_df = names_df.filter(
        f"delivered_name <> left(full_name, {doc.FULL_NAME.width})"
    )
    return mismatched_df.select(
        "collection_id", "person_id", "delivered_name", "full_name"
    )


def validate_and_route_collections(
    collections: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Route collections by whether they pass every rule, and return each one's validation result.

    A single write populates both `ready_collections`, which an import can read, and
    `refused_collections`.
    """
    documents = col("typed")
    counts = {
        "documents": size(documents).cast("bigint"),
        "null_violations": sum_over(
            documents, lambda x: size(_missing_required_properties(x))
        ),
        "width_violations": sum_over(documents, lambda x: size(_width_violations(x))),
        "unique_violations": size(_duplicate_keys(documents)).cast("bigint"),
    }
    is_valid = expr(
        "readable AND null_violations + width_violations + unique_violations = 0"
    )
    projected_model = CUSTOMERS.reading("addresses", "cards", "emails", "note")
    validated_df = (
        _with_parsed_documents(collections, projected_model.shape)
        .withColumns(counts)
        .withColumn("passed", is_valid)
        .drop("typed")
    )
    ready_table = warehouse.open(Table.like("ready_collections", validated_df))
    refused_table = warehouse.open(Table.like("refused_collections", validated_df))
    passed_paths, failed_paths = ready_table.draft_split(validated_df, col("passed"))
    refused_table.publish(failed_paths)
    ready_table.publish(passed_paths)
    results_df = ready_table.read().unionByName(refused_table.read())
    return results_df.select("collection_id", "readable", *counts, "passed")


def _with_parsed_documents(collections: DataFrame, shape: Shape) -> DataFrame:
    parsed_df = collections.withColumn("typed", shred.typed_documents(shape))
    parsed_df = parsed_df.withColumn("readable", col("typed").isNotNull())
    return parsed_df.withColumn("typed", coalesce("typed", F.array()))


def _missing_required_properties(document: Column) -> Column:
    """Return the names of a document's missing required properties, one element per violation."""

    def missing_scalars(shape: Shape, values: Column) -> Column:
        scalars = required_scalars(shape)
        return F.array(
            *(when(values[scalar.column].isNull(), scalar.name) for scalar in scalars)
        )

    def missing_in_entries(array: Array) -> Column:
        return flat_map(
            document[array.column], lambda entry: missing_scalars(array.members, entry)
        )

    def missing_in_periods(address: Column) -> Column:
        return flat_map(
            address[doc.ADDRESS_PERIODS.column],
            lambda period: concat(
                missing_scalars(doc.ADDRESSES.members, address),
                missing_scalars(doc.ADDRESS_PERIODS.members, period),
            ),
        )

    return array_compact(
        concat(
            missing_scalars(doc.CUSTOMER, document),
            flat_map(document[doc.ADDRESSES.column], missing_in_periods),
            missing_in_entries(doc.CARDS),
            missing_in_entries(doc.EMAILS),
        )
    )


def _width_violations(document: Column) -> Column:
    def measure_lengths(property_name: str, array: Array, column: Field) -> Column:
        return transform(
            document[array.column][column.name],
            lambda text, position: struct(
                lit(property_name).alias("property"),
                position.alias("entry_position"),
                length(text).alias("char_count"),
                lit(column.width).alias("width"),
            ),
        )

    lengths = concat(*(measure_lengths(*limit) for limit in _TABLE_WIDTH_LIMITS))
    return F.filter(lengths, lambda entry: entry["char_count"] > entry["width"])


def _duplicate_keys(documents: Column) -> Column:
    """Return keys duplicated within a document, and prefixes shared by distinct notes."""

    def unique_violations(rule_name: str, person_id: Column, keys: Column) -> Column:
        return transform(
            repeats(keys),
            lambda duplicate: struct(
                lit(rule_name).alias("rule_name"),
                person_id.alias("person_id"),
                duplicate["value"].alias("key_value"),
                duplicate["occurrences"].alias("occurrences"),
            ),
        )

    def document_violations(document: Column, position: Column) -> Column:
        person_id = col("first_person_id") + position
        return concat(
            unique_violations(
                "credit_card", person_id, document["cards"]["card_number"]
            ),
            unique_violations("note_person", person_id, document["notes"]["note"]),
        )

    notes = flat_map(documents, lambda document: document["notes"]["note"])
    long_notes = F.filter(notes, lambda note: length(note) >= t.NOTE_PREFIX_LENGTH)
    prefixes = transform(
        array_distinct(long_notes),
        lambda note: substring(note, 1, t.NOTE_PREFIX_LENGTH),
    )
    return concat(
        flatten(transform(documents, document_violations)),
        unique_violations("note", lit(None).cast("bigint"), prefixes),
    )
