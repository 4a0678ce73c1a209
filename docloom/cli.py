"""Command-line interface for running load and export jobs from a scheduler or spark-submit."""

import argparse
from collections.abc import Callable, Sequence
from datetime import datetime

from docloom.customers import cleanup, directory, imports, staging
from docloom.customers.documents import COLLECTIONS
from docloom.customers.export import build_customer_documents
from docloom.customers.model import CUSTOMERS
from docloom.customers.tables import PERSON, TABLES
from docloom.plans.loader import import_collections
from docloom.runtime.session import build_session
from docloom.sources.catalog import create_database
from docloom.sources.datasets import read_payloads, table_path
from docloom.sources.json_files import natural_order, text_order
from docloom.sources.json_lines import write_json_lines
from docloom.sources.warehouse import Warehouse
from docloom.streaming.customers import start_import
from docloom.streaming.micro_batches import BATCH_BYTES, stream_parquet
from docloom.streaming.words import start_batch_merge, start_file_merge
from docloom.words import merges
from docloom.words.export import export_files
from docloom.words.model import BATCHES, WORDS
from docloom.words.reports import LISTED_REGIONS, cross_tab

Arguments = argparse.Namespace
_FILE_SORT_ORDERS = {"natural": natural_order, "text": text_order}


def adopt_customers(warehouse: Warehouse, args: Arguments) -> None:
    """Bootstrap the customer tables from Parquet tables in a data directory without copying."""
    imports.bootstrap_tables(warehouse, args.input, load_time=args.load_time)


def import_customers(warehouse: Warehouse, args: Arguments) -> None:
    """Import a Parquet table of customer collections."""
    snapshots = [warehouse.open(table) for table in TABLES]
    collections_df = read_payloads(warehouse.spark, args.input, COLLECTIONS)
    import_collections(CUSTOMERS, collections_df, warehouse, args.load_time)
    imports.summarize_table_growth(snapshots, warehouse).orderBy("table_name").show()


def import_customer_files(warehouse: Warehouse, args: Arguments) -> None:
    """Import a directory of UTF-16LE customer files."""
    snapshots = [warehouse.open(table) for table in TABLES]
    imports.import_files(
        args.input, warehouse, args.load_time, _FILE_SORT_ORDERS[args.order]
    )
    imports.summarize_table_growth(snapshots, warehouse).orderBy("table_name").show()


def split_customers(warehouse: Warehouse, args: Arguments) -> None:
    """Convert a Parquet table of customer collections to JSON Lines, one document per line."""
    collections_df = read_payloads(warehouse.spark, args.input, COLLECTIONS)
    write_json_lines(staging.split_elements(collections_df), "document", args.output)


def import_customer_lines(warehouse: Warehouse, args: Arguments) -> None:
    """Import the output of split-customers, parallelizing large collections across tasks."""
    snapshots = [warehouse.open(table) for table in TABLES]
    imports.import_lines(args.input, warehouse, args.load_time)
    imports.summarize_table_growth(snapshots, warehouse).orderBy("table_name").show()


def stream_customers(warehouse: Warehouse, args: Arguments) -> None:
    """Import Parquet files of customer collections as they arrive in a directory."""
    stream_df = stream_parquet(
        warehouse.spark, args.input, COLLECTIONS.schema, args.batch_bytes
    )
    start_import(stream_df, warehouse, interval=args.interval).awaitTermination()


def clean_customers(warehouse: Warehouse, _args: Arguments) -> None:
    """Deduplicate addresses, then remove duplicate rows from the period tables."""
    cleanup.deduplicate_addresses(warehouse)
    cleanup.remove_duplicate_rows(warehouse).groupBy("table_name").count().orderBy(
        "table_name"
    ).show()


def write_directory(warehouse: Warehouse, args: Arguments) -> None:
    """Write the person table sorted by name for fast name lookups."""
    directory.write_directory(warehouse.read(PERSON), args.output)


def export_customers(warehouse: Warehouse, args: Arguments) -> None:
    """Write one JSON document per stored person."""
    tables = {table.name: warehouse.read(table) for table in TABLES}
    write_json_lines(build_customer_documents(tables), "document", args.output)


def publish_customers(warehouse: Warehouse, args: Arguments) -> None:
    """Copy the customer tables and their descriptions into a catalog namespace."""
    tables = {table.name: warehouse.read(table) for table in TABLES}
    create_database(warehouse.spark, args.namespace, args.output, TABLES, tables)


def adopt_words(warehouse: Warehouse, args: Arguments) -> None:
    """Bootstrap the word table from a data directory without copying."""
    stored_table = warehouse.open(WORDS)
    if not stored_table.version:
        stored_table.attach(table_path(args.input, WORDS))


def merge_words(warehouse: Warehouse, args: Arguments) -> None:
    """Upsert a Parquet table of flat and nested word batches."""
    merged_df = merges.merge_batches(
        read_payloads(warehouse.spark, args.input, BATCHES), warehouse
    )
    merged_df.groupBy("action").count().orderBy("action").show()


def reload_words(warehouse: Warehouse, args: Arguments) -> None:
    """Truncate the word table and reload it from a directory of UTF-16LE files."""
    merges.reload_files(args.input, warehouse, _FILE_SORT_ORDERS[args.order])


def stream_words(warehouse: Warehouse, args: Arguments) -> None:
    """Upsert Parquet files of word batches as they arrive in a directory."""
    stream_df = stream_parquet(
        warehouse.spark, args.input, BATCHES.schema, args.batch_bytes
    )
    start_batch_merge(stream_df, warehouse, args.interval).awaitTermination()


def stream_word_files(warehouse: Warehouse, args: Arguments) -> None:
    """Merge UTF-16LE word files as they arrive in a directory."""
    file_order = _FILE_SORT_ORDERS[args.order]
    query = start_file_merge(
        args.input, warehouse, args.interval, file_order, args.batch_bytes
    )
    query.awaitTermination()


def pivot_words(warehouse: Warehouse, args: Arguments) -> None:
    """Pivot the word table by number and region, and write the result as Parquet."""
    cross_tab(warehouse.read(WORDS), args.regions).write.parquet(args.output)


def export_words(warehouse: Warehouse, args: Arguments) -> None:
    """Write the word table as UTF-16LE files of nested documents."""
    export_files(warehouse.read(WORDS), args.output)


def compact(warehouse: Warehouse, args: Arguments) -> None:
    """Compact a table that small loads have fragmented across many directories."""
    warehouse.find(args.table).compact()


_OPTIONS = {
    "--warehouse": {"required": True, "help": "root folder of the stored tables"},
    "--input": {"required": True, "help": "file or folder to read"},
    "--output": {"required": True, "help": "new folder to write"},
    "--namespace": {"required": True, "help": "catalog database"},
    "--table": {"required": True, "help": "name of a stored table"},
    "--load-time": {
        "type": datetime.fromisoformat,
        "help": "for the audit columns; default: now",
    },
    "--interval": {
        "help": "keep running, as in '5 minutes'; default: end when caught up"
    },
    "--batch-bytes": {
        "type": int,
        "default": BATCH_BYTES,
        "help": "input per micro-batch",
    },
    "--order": {
        "choices": _FILE_SORT_ORDERS,
        "default": "natural",
        "help": "how file paths are sorted",
    },
    "--regions": {"nargs": "+", "default": LISTED_REGIONS, "help": "one per column"},
}

_COMMANDS: dict[Callable[[Warehouse, Arguments], None], tuple[str, ...]] = {
    adopt_customers: ("--input", "--load-time"),
    import_customers: ("--input", "--load-time"),
    import_customer_files: ("--input", "--load-time", "--order"),
    split_customers: ("--input", "--output"),
    import_customer_lines: ("--input", "--load-time"),
    stream_customers: ("--input", "--interval", "--batch-bytes"),
    clean_customers: (),
    write_directory: ("--output",),
    export_customers: ("--output",),
    publish_customers: ("--namespace", "--output"),
    adopt_words: ("--input",),
    merge_words: ("--input",),
    reload_words: ("--input", "--order"),
    stream_words: ("--input", "--interval", "--batch-bytes"),
    stream_word_files: ("--input", "--interval", "--batch-bytes", "--order"),
    pivot_words: ("--output", "--regions"),
    export_words: ("--output",),
    compact: ("--table",),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="docloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"), help=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in ("--warehouse", *options):
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    args.run(Warehouse(build_session(), args.warehouse), args)
