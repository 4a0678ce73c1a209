"""Entry points that inspect, stage, clean and export the customer data in a data directory.

The data directory is read-only; jobs that write use a new warehouse in shared storage.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from docloom.customers import (
    changes,
    cleanup,
    directory,
    export,
    imports,
    integrity,
    matching,
    profiling,
    reports,
    staging,
    suggestions,
    validation,
)
from docloom.customers import tables as t
from docloom.customers.documents import COLLECTIONS
from docloom.operators import shred, tree
from docloom.runtime.scratch import new_folder
from docloom.sources.datasets import (
    read_payloads,
    read_table,
    read_tables,
    table_path,
    create_scratch_warehouse,
)
from docloom.sources.json_lines import write_json_lines

CONTACT_SHEET_AS_OF = datetime(2024, 6, 30)
CONTACT_TABLES = (t.CREDIT_CARD, t.EMAIL_ADDRESS, t.PHONE)


def read_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the incoming collections, each a page of customer documents."""
    return read_payloads(spark, table_path(data_dir, COLLECTIONS), COLLECTIONS)


def split_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the collection elements as JSON Lines and return them with their positions."""
    elements = staging.split_elements(read_collections(spark, data_dir))
    written = write_json_lines(elements, "document", new_folder(spark, "elements"))
    return written.drop("first_person_id")


def document_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each document's top-level properties into rows of key and JSON value."""
    return staging.document_properties(read_collections(spark, data_dir))


def stage_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each document's six JSON fragments to a staging table and return it."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    return staging.stage_fragments(read_collections(spark, data_dir), warehouse)


def stage_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write parsed names to a staging table and return it."""
    names = staging.extract_names(read_collections(spark, data_dir))
    return create_scratch_warehouse(spark, data_dir).save("staged_names", names)


def stage_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write parsed cards to a staging table and return it."""
    cards = staging.extract_cards(read_collections(spark, data_dir))
    return create_scratch_warehouse(spark, data_dir).save("staged_cards", cards)


def stage_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write parsed email addresses to a staging table and return it."""
    emails = staging.extract_emails(read_collections(spark, data_dir))
    return create_scratch_warehouse(spark, data_dir).save("staged_emails", emails)


def stage_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write parsed notes to a staging table and return it."""
    notes = staging.extract_notes(read_collections(spark, data_dir))
    return create_scratch_warehouse(spark, data_dir).save("staged_notes", notes)


def stage_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write parsed address periods to a staging table and return it."""
    periods = staging.address_periods(read_collections(spark, data_dir))
    return create_scratch_warehouse(spark, data_dir).save("staged_addresses", periods)


def stage_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write parsed phone periods to a staging table and return it."""
    periods = staging.extract_phone_periods(read_collections(spark, data_dir))
    return create_scratch_warehouse(spark, data_dir).save("staged_phones", periods)


def phone_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming phone periods, plus rows for phones and people that have no periods."""
    return staging.build_phone_coverage(read_collections(spark, data_dir))


def untyped_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming phone periods that have a number but are dropped for a missing type."""
    periods = staging.extract_phone_periods(read_collections(spark, data_dir))
    untyped = periods.filter("type_of_phone IS NULL AND dialling_number IS NOT NULL")
    return untyped.drop("type_of_phone")


def quarantine_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid collections and documents, with their senders, to a quarantine table."""
    invalid_documents = staging.unusable_documents(read_collections(spark, data_dir))
    return create_scratch_warehouse(spark, data_dir).save(
        "unusable_documents", invalid_documents
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report required values that are missing from incoming documents."""
    return validation.missing_values(read_collections(spark, data_dir))


def check_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report incoming strings that exceed their target column width."""
    return validation.over_wide_values(read_collections(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys within each collection."""
    return validation.repeated_keys(read_collections(spark, data_dir))


def inconsistent_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents whose full name does not match the individual name parts."""
    return validation.find_inconsistent_names(read_collections(spark, data_dir))


def gate_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each collection passes validation; write valid and rejected ones separately."""
    return validation.validate_and_route_collections(
        read_collections(spark, data_dir), create_scratch_warehouse(spark, data_dir)
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned rows that reference a nonexistent person, address or note."""
    return integrity.find_orphaned_rows(read_tables(spark, data_dir, *t.SOURCE_TABLES))


def check_address_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored addresses that have no location data, and their dependent rows."""
    return integrity.find_addresses_without_location(
        **read_tables(spark, data_dir, t.ADDRESS, t.ABODE)
    )


def broken_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report constraint violations in the stored tables, by offending key."""
    tables = {
        table.name: imports.read_customer_table(spark, data_dir, table)
        for table in t.TABLES
    }
    return integrity.find_constraint_violations(tables)


def odd_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored periods that have no start date or end on or before it."""
    return integrity.find_invalid_periods(
        read_tables(spark, data_dir, *t.PERIOD_TABLES)
    )


def flatten_json_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every document into one row per JSON value, at any depth."""
    collections = read_collections(spark, data_dir).select("collection_id", "payload")
    return tree.flatten(shred.split(collections))


def profile_json_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every JSON path and value type to reveal misspelled keys and schema drift."""
    return profiling.profile_paths(read_collections(spark, data_dir))


def audit_coercion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that shredding preserves, truncates or nulls, per property."""
    return profiling.coercion_audit(read_collections(spark, data_dir))


def altered_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the individual values that the coercion audit counts as truncated or nulled."""
    return profiling.altered_values(read_collections(spark, data_dir))


def approx_value_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute length percentiles of incoming text before truncation."""
    return profiling.length_percentiles(read_collections(spark, data_dir))


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct people, addresses, notes and contacts in the backlog."""
    return profiling.distinct_key_estimates(read_collections(spark, data_dir))


def approx_standard_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find note texts that occur frequently across incoming documents."""
    return profiling.standard_notes(read_collections(spark, data_dir))


def position_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents whose position maps to a stored person with a different name."""
    person = read_table(spark, data_dir, t.PERSON)
    return changes.find_misaligned_documents(read_collections(spark, data_dir), person)


def document_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each redelivered document against its previous version."""
    return changes.diff_redelivered_documents(read_collections(spark, data_dir))


def reconcile_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contacts present in either a person's latest document or the tables, but not both."""
    tables = read_tables(spark, data_dir, t.ADDRESS, t.ABODE, *CONTACT_TABLES)
    return changes.find_unmatched_contacts(read_collections(spark, data_dir), tables)


def ignored_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date changes to existing cards, emails and phones that the import ignores."""
    tables = read_tables(spark, data_dir, *CONTACT_TABLES)
    return changes.find_ignored_period_changes(
        read_collections(spark, data_dir), tables
    )


def unlinked_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find notes that the import neither stores nor links."""
    note = read_table(spark, data_dir, t.NOTE)
    return changes.find_dropped_notes(read_collections(spark, data_dir), note)


def merge_duplicate_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate stored addresses and map each address to its surviving record."""
    return cleanup.deduplicate_addresses(
        create_scratch_warehouse(spark, data_dir, t.ADDRESS, t.ABODE)
    )


def remove_repeated_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete duplicate abode, phone and email rows and return the deleted rows."""
    return cleanup.remove_duplicate_rows(
        create_scratch_warehouse(spark, data_dir, *t.PERIOD_TABLES)
    )


def cluster_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each person to a cluster of people connected through shared contacts."""
    return matching.cluster_by_shared_contacts(
        read_tables(spark, data_dir, t.PERSON, *CONTACT_TABLES)
    )


def match_similar_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of people at the same address by fuzzy matching their names."""
    return matching.find_similar_people(
        **read_tables(spark, data_dir, t.PERSON, t.ABODE)
    )


def learn_phone_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a phone type for each stored phone number."""
    return suggestions.suggest_phone_types(read_table(spark, data_dir, t.PHONE))


def learn_address_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a county for each stored address."""
    return suggestions.suggest_address_counties(read_table(spark, data_dir, t.ADDRESS))


def customer_contact_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's address, phone, email and card count as of `CONTACT_SHEET_AS_OF`."""
    tables = read_tables(spark, data_dir, t.PERSON, t.ADDRESS, t.ABODE, *CONTACT_TABLES)
    return reports.build_contact_sheet(tables, CONTACT_SHEET_AS_OF)


def address_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a label for each stored address from whichever columns are populated."""
    return reports.build_address_labels(read_table(spark, data_dir, t.ADDRESS))


def note_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the links and distinct people for each stored note."""
    return reports.summarize_note_usage(
        **read_tables(spark, data_dir, t.NOTE, t.NOTE_PERSON)
    )


def person_name_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a new search directory of people ranked by name and read it back."""
    folder = new_folder(spark, "directory")
    directory.write_directory(read_table(spark, data_dir, t.PERSON), folder)
    return directory.read_directory(spark, folder)


def export_customer_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one nested document per stored person as JSON Lines."""
    documents = export.build_customer_documents(
        read_tables(spark, data_dir, *t.SOURCE_TABLES)
    )
    return write_json_lines(documents, "document", new_folder(spark, "customers"))
