"""Remove duplicates left in the stored tables by earlier loads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from docloom.customers import tables as t
from docloom.functions.text import normalize_words
from docloom.operators.joins import salted_join
from docloom.operators.reshape import union_all
from docloom.plans.tables import Table
from docloom.plans.writes import delete_rows, merge_into
from docloom.runtime.parallel import map_parallel
from docloom.runtime.scratch import materialize
from docloom.sources.warehouse import Warehouse


def deduplicate_addresses(warehouse: Warehouse) -> DataFrame:
    """Deduplicate addresses, ignoring county, case, commas and whitespace.

    Abodes are updated before addresses are deleted, so a failure in between leaves no orphans.
    Returns every original address with its `survivor_id` and its abode counts before and after.
    """
    address_table = warehouse.open(t.ADDRESS)
    abode_table = warehouse.open(t.ABODE)
    address_df = address_table.read()
    abodes_before_df = abode_table.read()
    normalized_df = address_df.select(
        "address_id", normalize_words(col("full_address")).alias("text")
    )
    duplicates_df = _find_duplicate_rows(
        normalized_df.filter(col("text") != ""), "address_id", ["text"]
    )
    duplicates_df = materialize(duplicates_df.select("address_id", "kept_id"))

    updates_df = salted_join(
        abodes_before_df.select("abode_id", "address_id"), duplicates_df, ["address_id"]
    )
    merge_into(
        abode_table, updates_df.select("abode_id", col("kept_id").alias("address_id"))
    )
    delete_rows(address_table, duplicates_df)

    def count_abodes(abode_df: DataFrame, count_col: str) -> DataFrame:
        return abode_df.groupBy("address_id").agg(count("*").alias(count_col))

    return (
        address_df.join(duplicates_df, "address_id", "left")
        .select("address_id", coalesce("kept_id", "address_id").alias("survivor_id"))
        .join(count_abodes(abodes_before_df, "abodes_before"), "address_id", "left")
        .join(count_abodes(abode_table.read(), "abodes_after"), "address_id", "left")
        .fillna(0, ["abodes_before", "abodes_after"])
    )


def remove_duplicate_rows(
    warehouse: Warehouse, tables: Sequence[Table] = t.PERIOD_TABLES
) -> DataFrame:
    """Deduplicate each person's rows on all columns except the id and modified date.

    Returns each deleted row with `kept_id`, the lowest id in its duplicate group.
    """

    def deduplicate_table(table: Table) -> DataFrame:
        stored_table = warehouse.open(table)
        df = (
            stored_table.read()
            .filter(col("person_id").isNotNull())
            .drop("modified_date")
        )
        dedup_cols = [name for name in df.columns if name != table.id_column]
        duplicates_df = _find_duplicate_rows(df, table.id_column, dedup_cols)
        duplicates_df = materialize(
            duplicates_df.select(table.id_column, "kept_id", "person_id")
        )
        delete_rows(stored_table, duplicates_df)
        return duplicates_df.selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.id_column} AS row_id",
            "kept_id",
            "person_id",
        )

    return union_all(map_parallel(warehouse.spark, deduplicate_table, tables))


def _find_duplicate_rows(
    df: DataFrame, id_column: str, dedup_cols: Sequence[str]
) -> DataFrame:
    """Return rows that match a lower-id row on `dedup_cols`, with the lowest id as `kept_id`."""
    groups_df = df.groupBy(*dedup_cols).agg(
        F.min(id_column).alias("kept_id"), count("*").alias("copies")
    )
    duplicate_groups_df = groups_df.filter("copies > 1").drop("copies")
    matched_df = salted_join(
        df, duplicate_groups_df, dedup_cols, nulls_match=dedup_cols
    )
    return matched_df.filter(col(id_column) != col("kept_id"))
