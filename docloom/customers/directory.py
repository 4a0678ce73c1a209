"""A sorted copy of the person table that acts as an index on last and first name.

Searches are pruned to the partition for the last name's initial. Files within a partition hold
non-overlapping name ranges, so Parquet min/max statistics can skip the irrelevant ones.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from docloom.operators.numbering import number_rows

_SORT_COLUMNS = ("last_name", "first_name", "person_id")
_SCHEMA = (
    "person_id bigint, last_name string, first_name string, full_name string, "
    "name_rank bigint, initial int"
)


def write_directory(person_df: DataFrame, path: str) -> None:
    """Write people to a new path, sorted by name in code point order and ranked from 1."""
    names_df = person_df.select("person_id", "last_name", "first_name", "full_name")
    ranked_df = number_rows(names_df, "name_rank", _SORT_COLUMNS)
    output_df = ranked_df.withColumn("initial", _initial_code_point(col("last_name")))
    output_df.sortWithinPartitions("initial", "name_rank").write.partitionBy(
        "initial"
    ).parquet(path)


def read_directory(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SCHEMA).parquet(path).drop("initial")


def search_directory(
    spark: SparkSession, path: str, last_name: str, first_name: str | None = None
) -> DataFrame:
    """Return people who exactly match `last_name` and, if given, `first_name`."""
    predicate = (col("initial") == _initial_code_point(lit(last_name))) & (
        col("last_name") == last_name
    )
    if first_name is not None:
        predicate &= col("first_name") == first_name
    return spark.read.schema(_SCHEMA).parquet(path).filter(predicate).drop("initial")


def _initial_code_point(last_name: Column) -> Column:
    """Return the first code point as an integer, a path-safe partition value for any script."""
    return F.ascii(last_name)
