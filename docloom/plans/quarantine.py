"""The quarantine (dead-letter) table for records rejected by an import."""

from pyspark.sql import DataFrame

from docloom.plans.models import DocumentModel, Feed
from docloom.plans.tables import BIGINT, STRING, Field, Table
from docloom.plans.writes import insert_missing
from docloom.sources.warehouse import Warehouse


def quarantine_table(model: DocumentModel) -> Table:
    return Table(
        f"{model.name}_quarantine",
        (
            Field("collection_id", BIGINT, "The collection it came in.", required=True),
            Field(
                "document_id", STRING, "Its document's id; null for a whole collection."
            ),
            Field(
                "location", STRING, "Its place there, as in /3/cards/0.", required=True
            ),
            Field("reason", STRING, "The first rule that it breaks.", required=True),
            Field(
                "raw",
                STRING,
                "The payload, the document, or an entry's values as read.",
            ),
        ),
        "Unreadable collections, and the documents and entries that imports left out.",
    )


def write_quarantine(
    model: DocumentModel, warehouse: Warehouse, rejected_df: DataFrame
) -> None:
    """Append rows to the model's quarantine table, skipping those recorded by an earlier run."""
    match_on = ("collection_id", "document_id", "location", "reason")
    insert_missing(
        warehouse.open(quarantine_table(model)), rejected_df.hint("rebalance"), match_on
    )


def rejected_documents(model: DocumentModel, screened_df: DataFrame) -> DataFrame:
    """Build quarantine rows for collections and documents rejected by `DocumentModel.screen`."""
    return _to_quarantine_rows(model, Feed(), screened_df, "raw")


def rejected_entries(model: DocumentModel, feed: Feed, df: DataFrame) -> DataFrame:
    """Build quarantine rows for the feed rows that have a rejection `reason`."""
    columns_sql = ", ".join(
        f"`{column}`" for column in feed.values or model.document_columns
    )
    return _to_quarantine_rows(model, feed, df, f"to_json(struct({columns_sql}))")


def _to_quarantine_rows(
    model: DocumentModel, feed: Feed, df: DataFrame, raw_sql: str
) -> DataFrame:
    path_sql = "".join(f", '{array.column}', `{array.position}`" for array in feed.path)
    return df.filter("reason IS NOT NULL").selectExpr(
        "collection_id",
        f"CAST(`{model.document_id}` AS STRING) AS document_id",
        f"concat_ws('/', '', doc_position{path_sql}) AS location",
        "reason",
        f"{raw_sql} AS raw",
    )
