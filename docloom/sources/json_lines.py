"""Read and write JSON Lines, a splittable format with one JSON value per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    lit,
    octet_length,
    rtrim,
    struct,
    substr,
    substring_index,
    to_json,
)
from pyspark.sql.types import StructType


def write_json_lines(df: DataFrame, document_col: str, folder: str) -> DataFrame:
    """Write one JSON object per row to a new folder and read the rows back.

    `document_col` holds single-line JSON, which is embedded verbatim as the last property.
    The other columns are scalar identifiers or metadata and form the envelope.
    """
    envelope_schema = StructType([f for f in df.schema if f.name != document_col])
    prefix = rtrim(
        to_json(struct(*envelope_schema.names), {"ignoreNullFields": "false"}), lit("}")
    )
    df.select(
        concat(prefix, lit(f',"{document_col}":'), document_col, lit("}"))
    ).write.text(folder)
    return read_json_lines(
        df.sparkSession, folder, envelope_schema, document_col
    ).select(*df.columns)


def read_json_lines(
    spark: SparkSession,
    folder: str,
    envelope_schema: StructType | str,
    document_col: str,
) -> DataFrame:
    """Read the `envelope_schema` columns and the unparsed document from `write_json_lines` output."""
    separator = f',"{document_col}":'
    lines_df = spark.read.text(folder, lineSep="\n")
    lines_df = lines_df.withColumn("head", substring_index("value", separator, 1))
    # Use byte offsets: byte length takes constant time, while character length scans the document.
    start = octet_length("head") + len(separator.encode()) + 1
    body = substr(col("value").cast("binary"), start, octet_length("value") - start)
    parsed_df = lines_df.select(
        from_json(concat("head", lit("}")), envelope_schema).alias("envelope"),
        body.cast("string").alias(document_col),
    )
    return parsed_df.select("envelope.*", document_col)
