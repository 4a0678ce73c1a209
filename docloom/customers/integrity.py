"""Integrity checks for constraints that earlier bulk loads did not enforce."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, count, count_distinct, expr, when

from docloom.customers import tables as t
from docloom.operators.constraints import find_violations
from docloom.operators.joins import salted_join
from docloom.operators.reshape import union_all


def find_orphaned_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per foreign key reference to a missing person, address or note.

    All foreign keys are checked in a single anti join, so each table is scanned once.
    """
    source_tables = {table.name: table for table in t.SOURCE_TABLES}
    reference_dfs, parent_id_cols = [], {}
    for table in source_tables.values():
        foreign_keys = [fk for fk in table.foreign_keys if fk.parent in source_tables]
        parent_id_cols |= {
            fk.parent: source_tables[fk.parent].id_column for fk in foreign_keys
        }
        if foreign_keys:
            stack_args = ", ".join(
                f"'{fk.name}', '{fk.parent}', {fk.name}" for fk in foreign_keys
            )
            reference_dfs.append(
                tables[table.name].selectExpr(
                    f"'{table.name}' AS table_name",
                    f"{table.id_column} AS row_id",
                    f"stack({len(foreign_keys)}, {stack_args}) AS (column_name, parent, missing_id)",
                )
            )
    parent_keys_df = union_all(
        tables[name].selectExpr(f"'{name}' AS parent", f"{id_column} AS missing_id")
        for name, id_column in parent_id_cols.items()
    )
    child_keys_df = union_all(reference_dfs).filter(col("missing_id").isNotNull())
    orphaned_df = salted_join(
        child_keys_df, parent_keys_df, ["parent", "missing_id"], "left_anti"
    )
    return orphaned_df.select("table_name", "column_name", "row_id", "missing_id")


def find_addresses_without_location(address: DataFrame, abode: DataFrame) -> DataFrame:
    """Find addresses that fail `has_location`, with counts of referencing abodes and people."""
    invalid_df = address.filter(~expr(t.ADDRESS.checks["has_location"]))
    reference_counts_df = (
        salted_join(abode, invalid_df.select("address_id"), ["address_id"], "left_semi")
        .groupBy("address_id")
        .agg(count("*").alias("abodes"), count_distinct("person_id").alias("people"))
    )
    report_df = invalid_df.select("address_id", "county").join(
        reference_counts_df, "address_id", "left"
    )
    return report_df.fillna(0, ["abodes", "people"])


def find_constraint_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find constraint violations in all ten tables, one per offending key or missing parent."""
    violations_df = find_violations(t.TABLES, tables)
    return violations_df.withColumn("key", array_join("key", ", ", "null"))


def find_invalid_periods(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find abode, phone and email rows with an invalid period, and give the reason in `fault`."""
    periods_df = union_all(
        tables[table.name].selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.id_column} AS row_id",
            "start_date",
            "end_date",
        )
        for table in t.PERIOD_TABLES
    )
    start = col("start_date")
    end = col("end_date")
    reason = (
        when(start.isNull(), "no_start")
        .when(end < start, "ends_before_start")
        .when(end == start, "no_duration")
    )
    return periods_df.select("table_name", "row_id", reason.alias("fault")).filter(
        "fault IS NOT NULL"
    )
