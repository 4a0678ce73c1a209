"""Declarative mappings from documents of a given shape to relational tables."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, expr, lit, when

from docloom.functions.json_values import Json
from docloom.operators import shred
from docloom.operators.merge import KeepPolicy
from docloom.plans.shapes import (
    Array,
    Shape,
    prune_shape,
    required_scalars,
    row_members,
)
from docloom.plans.tables import Table


@dataclass(frozen=True)
class Feed:
    """The source rows for a load: documents, or the entries of the nested arrays along `path`.

    A row is rejected if it is missing a required value or matches one of the SQL conditions in
    `rejects`, which are keyed by rejection reason. Rows that fail `where` are filtered out of the
    feed and aren't quarantined.
    """

    path: tuple[Array, ...] = ()
    rejects: Mapping[str, str] = field(default_factory=dict, hash=False)
    where: str = "true"

    @property
    def positions(self) -> list[str]:
        return ["doc_position", *(array.position for array in self.path)]

    @property
    def values(self) -> list[str]:
        """The scalar column names of the array entries along the path."""
        members = (
            member for array in self.path for member in row_members(array.members)
        )
        return [member.column for member in members if not isinstance(member, Array)]

    def rows(self, documents: DataFrame) -> DataFrame:
        """Return all rows of the feed, with a rejection `reason` that is null for valid rows."""
        reason = coalesce(
            shred.missing_required_reason(*(array.members for array in self.path)),
            *(when(expr(condition), name) for name, condition in self.rejects.items()),
        )
        return (
            shred.unnest(documents, *self.path)
            .filter(self.where)
            .withColumn("reason", reason)
        )

    def accepted(self, documents: DataFrame) -> DataFrame:
        return self.rows(documents).filter(col("reason").isNull()).drop("reason")


@dataclass(frozen=True)
class Lookup:
    """Replaces the natural key in column `on` with the surrogate key of the matching `table` row.

    With `ignore_case`, matching ignores case and trailing spaces.
    """

    table: Table
    on: str
    ignore_case: bool = False


@dataclass(frozen=True)
class Load:
    """Inserts a feed's rows into a table by column name, skipping keys that already exist.

    `match_on` is the key, compared null-safely; `keep` chooses among source rows with the same key.
    The optional `passed_over` callback returns accepted rows that still end up in no table, with a
    quarantine `reason`. It receives the accepted rows and the table's post-import contents. With
    `ignore_case`, key matching ignores case and trailing spaces; stored values are left unchanged.
    """

    table: Table
    feed: Feed
    match_on: tuple[str, ...]
    keep: KeepPolicy = KeepPolicy.FIRST_ROW
    lookups: tuple[Lookup, ...] = ()
    passed_over: Callable[[DataFrame, DataFrame], DataFrame] | None = None
    ignore_case: bool = False


@dataclass(frozen=True)
class DocumentModel:
    """A document shape with its target tables and their loads, ordered parents before children.

    Collections are rows with a `payload`, ordered by `collection_id`. `document_id` names the
    column that identifies a document. Its value is either read by the shape, or computed by adding
    the document's position to the collection column named by `first_id`.
    """

    name: str
    shape: Shape
    document_id: str
    tables: tuple[Table, ...]
    loads: tuple[Load, ...]
    first_id: str | None = None

    def __post_init__(self):
        pending = [load.table.name for load in self.loads]
        for load in self.loads:
            pending.remove(load.table.name)
            pending_parents = [
                fk.parent for fk in load.table.foreign_keys if fk.parent in pending
            ]
            if pending_parents:
                raise ValueError(
                    f"{load.table.name} must be loaded after {', '.join(pending_parents)}"
                )

    @property
    def document_columns(self) -> list[str]:
        """The names of a document's identifier and value columns."""
        value_cols = (member.column for member in row_members(self.shape))
        return list(
            dict.fromkeys(
                ["collection_id", "doc_position", self.document_id, *value_cols]
            )
        )

    def tables_in_use(self) -> list[Table]:
        """Return the target tables, lookup tables, and tables with a foreign key to a target."""
        targets = {load.table.name for load in self.loads}
        used = targets | {
            lookup.table.name for load in self.loads for lookup in load.lookups
        }
        return [
            table
            for table in self.tables
            if table.name in used
            or any(fk.parent in targets for fk in table.foreign_keys)
        ]

    def only(self, *tables: Table) -> "DocumentModel":
        """Return a copy restricted to the loads of the given tables and the arrays they read."""
        loads = tuple(load for load in self.loads if load.table in tables)
        used_arrays = {load.feed.path[0] for load in loads if load.feed.path}
        shape = tuple(
            member
            for member in self.shape
            if not isinstance(member, Array) or member in used_arrays
        )
        return replace(self, shape=shape, loads=loads)

    def reading(self, *columns: str) -> "DocumentModel":
        """Return a copy for reporting, pruned to `columns`, the id and the required columns."""
        required = (scalar.column for scalar in required_scalars(self.shape))
        shape = prune_shape(self.shape, {self.document_id, *required, *columns})
        return replace(self, shape=shape, loads=())

    def screen(
        self, collections: DataFrame, problem: Column | None = None
    ) -> DataFrame:
        """Parse and validate into one typed row per document and one per unparseable collection.

        Invalid rows have a rejection `reason` and their JSON in `raw`; valid rows have neither.
        `problem` can supply additional rejection reasons, computed from the typed columns.
        """
        parsed_df = shred.with_elements(collections).withColumns(
            {
                "_readable": expr("elements IS NOT NULL"),
                "_unread": expr("if(elements IS NULL, payload, NULL)"),
                "_typed": shred.typed_elements(self.shape),
            }
        )
        df = shred.explode_structs(parsed_df, "_typed", "doc_position", outer=True)
        df = self._identified(df.filter("doc_position IS NOT NULL OR NOT _readable"))
        element = Json(col("element"))
        missing_reason = shred.missing_required_reason(self.shape)
        reason = (
            when(col("_unread") != "", "malformed")
            .when(~col("_readable"), "no_payload")
            .when(~element.is_object(), "not_an_object")
            .otherwise(
                missing_reason if problem is None else coalesce(missing_reason, problem)
            )
        )
        raw = when(~col("_readable"), col("_unread")).when(
            col("reason").isNotNull(), element.serialized()
        )
        screened_df = df.withColumn("reason", reason).withColumn("raw", raw)
        return screened_df.drop(
            "payload", "elements", "element", "_readable", "_unread"
        )

    def screen_documents(self, documents: DataFrame) -> DataFrame:
        """Like `screen`, but for collections already split into `doc_position` and `document` rows.

        This lets any number of tasks process one large collection in parallel.
        """
        wrapped_df = documents.withColumnRenamed(
            "doc_position", "_position"
        ).withColumn("payload", concat(lit("["), "document", lit("]")))
        screened_df = self.screen(wrapped_df.drop("document")).drop("doc_position")
        return self._identified(
            screened_df.withColumnRenamed("_position", "doc_position")
        )

    def documents(self, collections: DataFrame) -> DataFrame:
        """Return one typed row per element of each parseable collection, even if incomplete."""
        return self._identified(shred.shred(collections, self.shape))

    def complete_documents(self, collections: DataFrame) -> DataFrame:
        """Return the documents that have all their required values."""
        return self.documents(collections).filter(
            shred.missing_required_reason(self.shape).isNull()
        )

    def _identified(self, documents: DataFrame) -> DataFrame:
        if self.first_id is None:
            return documents
        return documents.withColumn(
            self.document_id, col(self.first_id) + col("doc_position")
        )
