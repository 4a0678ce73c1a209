"""Bootstrap a customer warehouse, load it from files, and summarize load results."""

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, explode, lit, when

from docloom.customers import tables as t
from docloom.customers.documents import ADDRESS_CONTACT
from docloom.customers.model import CUSTOMERS
from docloom.operators.joins import salted_join
from docloom.operators.numbering import next_ids, number_rows, running_offsets
from docloom.operators.reshape import group_by_with_empty_groups, union_all
from docloom.plans.loader import import_screened
from docloom.plans.tables import BIGINT, STRING, Field, Table
from docloom.runtime.parallel import map_parallel, run_parallel
from docloom.runtime.scratch import Scratch, materialize
from docloom.sources.datasets import read_table, table_path
from docloom.sources.json_files import (
    UNREADABLE_FILES,
    FileOrder,
    natural_order,
    read_json_files,
)
from docloom.sources.json_lines import read_json_lines
from docloom.sources.warehouse import StoredTable, Warehouse

_FILE_POSITIONS = Table(
    "customer_file_positions",
    (
        Field("file_path", STRING),
        Field("document_count", BIGINT),
        Field("first_person_id", BIGINT),
    ),
    "The person ids that each file of the last file import covers.",
    key=("file_path",),
)


def read_customer_table(
    spark: SparkSession, data_dir: str, table: Table, load_time: datetime | None = None
) -> DataFrame:
    """Read a customer table from `data_dir`. Type lookups are derived from the types in use."""
    for lookup_table, referencing_table in t.TYPE_LOOKUPS:
        if table == lookup_table:
            types_df = (
                read_table(spark, data_dir, referencing_table)
                .select(table.id_column)
                .dropna()
                .distinct()
            )
            return table.complete(types_df, load_time)
    return read_table(spark, data_dir, table)


def bootstrap_tables(
    warehouse: Warehouse,
    data_dir: str,
    tables: Iterable[Table] = t.TABLES,
    load_time: datetime | None = None,
) -> None:
    """Start the tables that the warehouse doesn't have yet from a data folder, without a copy."""

    def bootstrap_table(table: Table) -> None:
        stored_table = warehouse.open(table)
        if stored_table.version:
            return
        if table in t.SOURCE_TABLES:
            stored_table.attach(table_path(data_dir, table))
        else:
            stored_table.append(
                read_customer_table(warehouse.spark, data_dir, table, load_time)
            )

    map_parallel(warehouse.spark, bootstrap_table, tables)


def resolve_address_keys(
    collections_df: DataFrame, address: DataFrame, abode: DataFrame
) -> DataFrame:
    """Resolve each incoming address to its lowest stored id, or assign a new surrogate key.

    New keys are consecutive in `full_address` order, regardless of input order or partitioning.
    """
    documents_df = CUSTOMERS.reading("full_address").complete_documents(collections_df)
    incoming_df = documents_df.select(
        explode(ADDRESS_CONTACT.values()).alias("full_address")
    )
    existing_df = address.groupBy("full_address").agg(
        F.min("address_id").alias("address_id")
    )
    resolved_df = materialize(
        incoming_df.distinct().join(existing_df, "full_address", "left")
    )
    resolved_df = resolved_df.withColumn("is_new", col("address_id").isNull())
    start_ids = next_ids(
        {"address": [address.select("address_id"), abode.select("address_id")]}
    )
    new_df = number_rows(
        resolved_df.filter("is_new"),
        "address_id",
        ["full_address"],
        start_ids["address"],
    )
    return resolved_df.filter("NOT is_new").unionByName(new_df)


def import_files(
    input_dir: str,
    warehouse: Warehouse,
    load_time: datetime | None = None,
    file_order: FileOrder = natural_order,
) -> dict[str, DataFrame]:
    """Import a customer list split across UTF-16LE files, and return the inserted rows.

    A person's id is the document's position across all readable files, sorted by `file_order`.
    Each file is read and parsed once, and its starting id is computed from the parsed documents.
    The starting id is also the file's `collection_id`. Missing tables are created empty.
    """
    warehouse.create(t.TABLES)
    files_df = read_json_files(warehouse.spark, input_dir).withColumn(
        "first_person_id", lit(0)
    )
    with Scratch(warehouse.spark) as scratch:
        validated_df = scratch.materialize(
            CUSTOMERS.screen(files_df).drop("first_person_id")
        )
        documents_df = validated_df.filter("doc_position IS NOT NULL")
        unreadable_df = UNREADABLE_FILES.complete(
            validated_df.filter("doc_position IS NULL")
        )
        offsets_df, _ = run_parallel(
            warehouse.spark,
            lambda: warehouse.open(_FILE_POSITIONS).replace(
                _compute_file_positions(documents_df, file_order)
            ),
            lambda: warehouse.open(UNREADABLE_FILES).replace(unreadable_df),
        )
        start_id = col("first_person_id")
        with_ids_df = salted_join(documents_df, offsets_df, ["file_path"]).withColumns(
            {"collection_id": start_id, "person_id": start_id + col("doc_position")}
        )
        return import_screened(CUSTOMERS, with_ids_df, warehouse, load_time)


def import_lines(
    input_dir: str, warehouse: Warehouse, load_time: datetime | None = None
) -> dict[str, DataFrame]:
    """Import collections that were split into JSON Lines, one document per line.

    The result matches importing whole collections, but the lines can be partitioned arbitrarily.
    """
    envelope_schema = "collection_id bigint, first_person_id bigint, doc_position int"
    documents_df = read_json_lines(
        warehouse.spark, input_dir, envelope_schema, "document"
    )
    return import_screened(
        CUSTOMERS, CUSTOMERS.screen_documents(documents_df), warehouse, load_time
    )


def _compute_file_positions(
    documents_df: DataFrame, file_order: FileOrder
) -> DataFrame:
    counts_df = documents_df.groupBy("file_path").agg(
        count("*").alias("document_count")
    )
    ranked_df = counts_df.withColumn("rank", file_order(col("file_path")))
    offsets_df = running_offsets(
        ranked_df, "first_person_id", "document_count", ["rank", "file_path"]
    )
    return _FILE_POSITIONS.complete(offsets_df)


def count_rows_per_person(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count each person's rows per detail table; `in_person` flags ids in the person table."""
    tagged_df = union_all(
        tables[table.name].select("person_id", lit(table.name).alias("table_name"))
        for table in (t.PERSON, *t.DETAIL_TABLES.values())
    )
    source = col("table_name")
    return tagged_df.groupBy("person_id").agg(
        bool_or(source == t.PERSON.name).alias("in_person"),
        *(
            count_if(source == table.name).alias(name)
            for name, table in t.DETAIL_TABLES.items()
        ),
    )


def aggregate_by_table(tables: Mapping[str, DataFrame], **agg_exprs: str) -> DataFrame:
    """Compute SQL aggregates by `table_name` over same-schema DataFrames, including empty ones."""
    combined_df = union_all(
        tables[name].withColumn("table_name", lit(name)) for name in tables
    )
    grouped = group_by_with_empty_groups(combined_df, "table_name", tables)
    return grouped.agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items())
    )


def summarize_table_growth(
    snapshots: Iterable[StoredTable], warehouse: Warehouse
) -> DataFrame:
    """Report each table's row counts at its snapshot and now, and how many people gained rows."""
    snapshots_by_name = {snapshot.table.name: snapshot for snapshot in snapshots}
    without_person_id = [
        name
        for name, snapshot in snapshots_by_name.items()
        if "person_id" not in snapshot.table.columns
    ]

    def read_with_new_flag(name: str) -> DataFrame:
        person_id_expr = (
            "NULL AS person_id" if name in without_person_id else "person_id"
        )
        return warehouse.read_since(snapshots_by_name[name]).selectExpr(
            "is_new", person_id_expr
        )

    counts_df = aggregate_by_table(
        dict(
            zip(
                snapshots_by_name,
                map_parallel(warehouse.spark, read_with_new_flag, snapshots_by_name),
                strict=True,
            )
        ),
        rows_before="count_if(NOT is_new)",
        inserted="count_if(is_new)",
        rows_after="count(is_new)",
        people="count(DISTINCT if(is_new, person_id, NULL))",
    )
    has_person_id = ~col("table_name").isin(without_person_id)
    return counts_df.withColumn("people", when(has_person_id, col("people")))
