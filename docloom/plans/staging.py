"""Route validated documents to a staging table or to quarantine, parsing them only once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from docloom.plans import quarantine
from docloom.plans.models import DocumentModel
from docloom.plans.tables import Table
from docloom.sources.warehouse import ProgressMarkers, Warehouse


def stage_and_quarantine(
    model: DocumentModel,
    validated_df: DataFrame,
    warehouse: Warehouse,
    table_name: str,
    columns: Sequence[str],
    markers: ProgressMarkers | None = None,
) -> DataFrame:
    """Write `columns` of the valid documents to `table_name` and quarantine the rest.

    Overwrites the table, or appends idempotently if `markers` is given. Returns the table contents.
    """
    staging = warehouse.open(Table.like(table_name, validated_df.select(*columns)))
    if not staging.has_reached(markers):
        valid_paths, invalid_paths = staging.draft_split(
            validated_df, col("reason").isNull()
        )
        if invalid_paths:
            rejected_df = warehouse.spark.read.schema(validated_df.schema).parquet(
                *invalid_paths
            )
            quarantine.write_quarantine(
                model, warehouse, quarantine.rejected_documents(model, rejected_df)
            )
        staging.publish(
            staging.paths + valid_paths if markers else valid_paths, markers
        )
    return staging.read()
