"""Entry points that run the customer loads against a data directory.

Each load runs in a new warehouse in shared storage, with the data directory's tables attached.
The load timestamp is fixed so that results are comparable across runs.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from docloom.customers import changes, imports
from docloom.customers import tables as t
from docloom.customers.model import CUSTOMERS
from docloom.customers.queries import read_collections
from docloom.operators.joins import salted_join
from docloom.plans.loader import import_collections
from docloom.plans.tables import Table
from docloom.runtime.scratch import new_folder
from docloom.sources import catalog
from docloom.sources.archive import read_archive, unpack_to_new_folder, unpacked_id
from docloom.sources.datasets import read_tables, create_scratch_warehouse
from docloom.sources.warehouse import StoredTable, Warehouse

LOAD_TIME = datetime(2025, 1, 1)
NAMESPACE = "docloom_customer"


def create_customer_warehouse(
    spark: SparkSession, data_dir: str, *tables: Table
) -> Warehouse:
    """Create a warehouse seeded with the given tables from the data directory."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    imports.bootstrap_tables(warehouse, data_dir, tables, LOAD_TIME)
    return warehouse


def load_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert people whose IDs are not in the person table and return the inserted rows."""
    return _load_tables(
        create_customer_warehouse(spark, data_dir, t.PERSON), data_dir, t.PERSON
    )["person"]


def upsert_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new people, update changed names and return the resulting person table."""
    warehouse = create_customer_warehouse(spark, data_dir, t.PERSON)
    merged = changes.upsert_names(
        read_collections(spark, data_dir), warehouse, LOAD_TIME
    )
    return merged.select("person_id", *t.NAME_PARTS, "action", "modified_date")


def load_note(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert notes whose prefix matches no existing note and return the inserted rows."""
    warehouse = create_customer_warehouse(spark, data_dir, t.NOTE, t.NOTE_PERSON)
    notes = _load_tables(warehouse, data_dir, t.NOTE)["note"]
    return notes.select(
        "note_id", "note_start", "note", "insertion_date", "modified_date"
    )


def load_note_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new person-note links and return them joined to the note text."""
    warehouse = create_customer_warehouse(spark, data_dir, t.NOTE, t.NOTE_PERSON)
    initial_snapshot = warehouse.open(t.NOTE)
    inserted = _load_tables(warehouse, data_dir, t.NOTE, t.NOTE_PERSON)["note_person"]
    notes = warehouse.read_since(initial_snapshot).selectExpr(
        "note_id", "note", "is_new AS note_is_new"
    )
    links = salted_join(inserted, notes, ["note_id"])
    return links.select(
        "note_customer_id",
        "person_id",
        "note_id",
        "note",
        "note_is_new",
        "insertion_date",
    )


def load_address_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new address types and return the full lookup table."""
    return _load_type_lookup(spark, data_dir, t.ADDRESS_TYPE)


def load_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert addresses with a new `full_address` and return the inserted rows."""
    warehouse = create_customer_warehouse(spark, data_dir, t.ADDRESS, t.ABODE)
    addresses = _load_tables(warehouse, data_dir, t.ADDRESS)["address"]
    return addresses.select("address_id", "full_address", "county", "modified_date")


def load_abode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new person-address periods and return them with the full address and county."""
    tables = (t.ADDRESS_TYPE, t.ADDRESS, t.ABODE)
    warehouse = create_customer_warehouse(spark, data_dir, *tables)
    abodes = _load_tables(warehouse, data_dir, *tables)["abode"]
    addresses = warehouse.read(t.ADDRESS).select("address_id", "full_address", "county")
    return salted_join(abodes, addresses, ["address_id"]).select(
        "abode_id",
        "person_id",
        *addresses.columns,
        "type_of_address",
        "start_date",
        "end_date"
    )


def load_credit_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert cards that are new for each person and return the inserted rows."""
    warehouse = create_customer_warehouse(spark, data_dir, t.CREDIT_CARD)
    return _load_tables(warehouse, data_dir, t.CREDIT_CARD)["credit_card"]


def load_email_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert email addresses that are new for each person and return the inserted rows."""
    warehouse = create_customer_warehouse(spark, data_dir, t.EMAIL_ADDRESS)
    return _load_tables(warehouse, data_dir, t.EMAIL_ADDRESS)["email_address"]


def load_phone_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new phone types and return the full lookup table."""
    return _load_type_lookup(spark, data_dir, t.PHONE_TYPE)


def load_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert and return periods for numbers that have a phone type and are new for each person."""
    tables = (t.PHONE_TYPE, t.PHONE)
    return _load_tables(
        create_customer_warehouse(spark, data_dir, *tables), data_dir, *tables
    )["phone"]


def assign_address_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an existing or new deterministic key for each incoming address, without loading."""
    existing_tables = read_tables(spark, data_dir, t.ADDRESS, t.ABODE)
    return imports.resolve_address_keys(
        read_collections(spark, data_dir), **existing_tables
    )


def import_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the incremental import; report before/after row counts and affected people per table."""
    warehouse = create_customer_warehouse(spark, data_dir, *t.TABLES)
    initial_snapshots = [warehouse.open(table) for table in t.TABLES]
    _load_tables(warehouse, data_dir, *t.TABLES)
    return imports.summarize_table_growth(initial_snapshots, warehouse)


def import_customers_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt an import halfway, restart it, then run it a third time to show idempotency."""
    warehouse = create_customer_warehouse(spark, data_dir, *t.TABLES)

    def run_import(stop_after: int | None = None) -> list[StoredTable]:
        collections = read_collections(spark, data_dir)
        reopened = Warehouse(spark, warehouse.root)
        import_collections(CUSTOMERS, collections, reopened, LOAD_TIME, stop_after)
        return [reopened.open(table) for table in t.TABLES]

    initial_snapshots = [warehouse.open(table) for table in t.TABLES]
    run_import(stop_after=len(t.TABLES) // 2)
    recovered_snapshots = run_import()
    rerun_snapshots = run_import()
    tables = {
        final.table.name: final.read().select(
            col(final.table.id_column).cast("string").alias("id"),
            final.appended_since(initial).alias("is_new"),
            final.appended_since(recovered).alias("is_from_rerun"),
        )
        for initial, recovered, final in zip(
            initial_snapshots, recovered_snapshots, rerun_snapshots, strict=True
        )
    }
    return imports.aggregate_by_table(
        tables,
        rows_before="count_if(NOT is_new)",
        rows_after="count_if(NOT is_from_rerun)",
        distinct_ids="count(DISTINCT if(is_from_rerun, NULL, id))",
        added_by_rerun="count_if(is_from_rerun)",
    )


def import_customer_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial load from the customer files and return child-table row counts per person."""
    folder = unpack_to_new_folder(read_archive(spark, data_dir, "customers"))
    loaded_tables = imports.import_files(
        folder, create_scratch_warehouse(spark, data_dir), LOAD_TIME, unpacked_id
    )
    counts = imports.count_rows_per_person(loaded_tables).drop("in_person")
    return (
        loaded_tables["person"]
        .select("person_id", "full_name")
        .join(counts, "person_id")
    )


def create_customer_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ten tables in `NAMESPACE` and return their columns as listed in the catalog."""
    table_dfs = {
        table.name: imports.read_customer_table(spark, data_dir, table, LOAD_TIME)
        for table in t.TABLES
    }
    catalog.create_database(
        spark, NAMESPACE, new_folder(spark, "database"), t.TABLES, table_dfs
    )
    return catalog.list_columns(spark, NAMESPACE, table_dfs)


def _load_tables(
    warehouse: Warehouse, data_dir: str, *tables: Table
) -> dict[str, DataFrame]:
    collections = read_collections(warehouse.spark, data_dir)
    return import_collections(
        CUSTOMERS.only(*tables), collections, warehouse, LOAD_TIME
    )


def _load_type_lookup(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    warehouse = create_customer_warehouse(spark, data_dir, table)
    initial_snapshot = warehouse.open(table)
    _load_tables(warehouse, data_dir, table)
    return warehouse.read_since(initial_snapshot).select(table.id_column, "is_new")
