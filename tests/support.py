"""Helpers for building and comparing small tables."""

import io
from collections import Counter
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from docloom.operators.skew import MIN_ROWS_SETTING
from docloom.sources.literals import literal_rows

# Force large-data query plans on small inputs: salting, shuffle joins and many partitions.
LARGE_DATA_CONF = {
    MIN_ROWS_SETTING: "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def rows(df, *columns) -> Counter:
    """Collect a DataFrame's rows as a multiset of tuples."""
    return Counter(map(tuple, df.select(*(columns or df.columns)).collect()))


def count_records(records, *columns) -> Counter:
    """Convert a list of dicts to a multiset of tuples, treating missing keys as null."""
    return Counter(tuple(record.get(name) for name in columns) for record in records)


def create_table_df(spark, table, records):
    """Create a DataFrame with the table's schema from a list of dicts."""
    values = [[record.get(name) for name in table.columns] for record in records]
    return table.with_computed(literal_rows(spark, values, table.schema))


def read_records(data_dir, table_name) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_duckdb_query(data_dir, sql) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet files in a directory and return its columns and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def get_physical_plan(df) -> str:
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()
