"""Read a data directory with one Parquet file or folder per table, named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from docloom.plans.tables import Table
from docloom.runtime.scratch import new_folder
from docloom.runtime.sizes import estimated_bytes
from docloom.sources.warehouse import Warehouse

_SMALL_BYTES_PER_CORE = 8 * 2**20
_MIN_BYTES_PER_TASK = 2**18


def table_path(data_dir: str, table: Table) -> str:
    return f"{data_dir}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table with its declared schema and add its computed columns."""
    return table.with_computed(
        spark.read.schema(table.schema).parquet(table_path(data_dir, table))
    )


def read_tables(
    spark: SparkSession, data_dir: str, *tables: Table
) -> dict[str, DataFrame]:
    return {table.name: read_table(spark, data_dir, table) for table in tables}


def read_payloads(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a Parquet table of JSON payloads, repartitioning small inputs for parsing."""
    return repartition_if_small(spark.read.schema(table.schema).parquet(path))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input ahead of CPU-intensive work, such as parsing.

    A small file may have fewer row groups than the cluster has cores, which limits parallelism.
    Large inputs are never shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(df)
    num_tasks = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_tasks)
        if num_tasks > 1 and size_bytes < num_cores * _SMALL_BYTES_PER_CORE
        else df
    )


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, *tables: Table
) -> Warehouse:
    """Create a warehouse in the shared folder and attach the given tables from `data_dir`.

    Jobs can safely modify these tables, since `data_dir` itself is never written to.
    """
    warehouse = Warehouse(spark, new_folder(spark, "warehouse"))
    for table in tables:
        warehouse.open(table).attach(table_path(data_dir, table))
    return warehouse
