"""Register tables in the Spark catalog with their descriptions and constraints."""

import json
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, expr, inline, lit, struct
from pyspark.sql.types import StructField

from docloom.operators.reshape import union_all
from docloom.plans.tables import Table
from docloom.runtime.parallel import map_parallel


def create_database(
    spark: SparkSession,
    namespace: str,
    location: str,
    tables: Iterable[Table],
    table_dfs: Mapping[str, DataFrame],
) -> None:
    """Create the namespace if it doesn't exist, and create or replace its tables from `table_dfs`.

    Each table is external and written to a new folder under `location`, so replacing it deletes no
    files. A managed table with the same name raises an error, as dropping it would delete its data.
    """
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(namespace)} LOCATION {_string_literal(location)}"
    )

    def replace_table(table: Table) -> None:
        name = _qualified_name(namespace, table.name)
        if (
            spark.catalog.tableExists(name)
            and spark.catalog.getTable(name).tableType != "EXTERNAL"
        ):
            raise ValueError(
                f"{name} isn't an external table; drop it yourself to replace it"
            )
        folder = f"{location}/{table.name}-{uuid.uuid4().hex}"
        table_dfs[table.name].select(*table.columns).write.parquet(folder)
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        schema = table.described_schema
        spark.catalog.createTable(name, folder, "parquet", schema, table.description)
        constraints = {
            "key": table.key,
            "unique": table.unique,
            "checks": dict(table.checks),
        }
        properties = ", ".join(
            f"'docloom.{kind}' = {_string_literal(json.dumps(definition))}"
            for kind, definition in constraints.items()
        )
        spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({properties})")

    map_parallel(spark, replace_table, tables)


def list_columns(
    spark: SparkSession, namespace: str, table_names: Iterable[str]
) -> DataFrame:
    """Return one row per table column with its catalog metadata, row count and null count."""

    def profile_column(column: StructField) -> Column:
        return struct(
            lit(column.name).alias("column_name"),
            lit(column.dataType.simpleString()).alias("data_type"),
            lit(column.metadata.get("required", False)).alias("required"),
            expr("count(*) AS row_count"),
            expr(f"count(*) - count({_quote_identifier(column.name)}) AS null_count"),
            lit(column.metadata.get("comment", "")).alias("description"),
        )

    def profile_table(name: str) -> DataFrame:
        df = spark.table(_qualified_name(namespace, name))
        profiles_df = df.agg(array(*map(profile_column, df.schema)).alias("profiles"))
        return profiles_df.select(lit(name).alias("table_name"), inline("profiles"))

    return union_all(map(profile_table, table_names))


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _qualified_name(namespace: str, name: str) -> str:
    return f"{_quote_identifier(namespace)}.{_quote_identifier(name)}"


def _string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
