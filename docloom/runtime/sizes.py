"""Estimate and measure DataFrame sizes to choose between equivalent query plans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, zeroifnull

_WORD_BYTES = 8


def estimated_bytes(rows: DataFrame) -> int:
    """Return Catalyst's size estimate, as in `explain("cost")`. For scans, this is the file size."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the rows are within `spark.sql.autoBroadcastJoinThreshold`."""
    return (
        estimated_bytes(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def fits_broadcast_in_memory(rows: DataFrame) -> bool:
    """Return whether flat rows fit within the broadcast threshold in memory. Triggers a scan.

    Each row counts as one word, plus one word per field, plus its string and binary data.
    Catalyst's estimate can be far lower, as it starts from compressed file sizes and assumes that
    all strings have the same length.
    """
    var_length_columns = [
        name for name, dtype in rows.dtypes if dtype in ("string", "binary")
    ]
    fixed_bytes = lit(_WORD_BYTES * (1 + len(rows.columns))).cast("bigint")
    row_bytes = sum(
        (zeroifnull(octet_length(f"`{name}`")) for name in var_length_columns),
        fixed_bytes,
    )
    total_bytes = rows.agg(F.sum(row_bytes)).first()[0] or 0
    return total_bytes <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive execution coalesces them."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
