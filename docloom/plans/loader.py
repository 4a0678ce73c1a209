"""Import JSON collections into the tables of a document model, via a staging table.

1. Collections are parsed once into a staging table of typed, nested columns. Each load then reads
   only the columns it needs.
2. Each load writes its new rows, with their ids, as an unpublished draft. All collections are
   processed together, with the same result as loading them sequentially in `collection_id` order.
3. The drafts are validated against all constraints before any target table is modified.
4. The drafts are appended, parents before children. Existing files are never rewritten.

An interruption at any point leaves every table readable and no inserted row orphaned. The import
is idempotent: a rerun completes an interrupted import, and adds nothing to a finished one.
"""

from collections.abc import Sequence
from datetime import datetime
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from docloom.functions.text import normalize_for_comparison
from docloom.operators.constraints import enforce, find_violations
from docloom.operators.joins import is_size_underestimated
from docloom.operators.merge import (
    select_rows_to_insert,
    prefilter_by_key_hash,
    resolve_keys,
)
from docloom.operators.numbering import with_unique_ids
from docloom.operators.reshape import union_all
from docloom.plans import quarantine
from docloom.plans.free_ids import IdBounds
from docloom.plans.models import DocumentModel, Load
from docloom.plans.tables import STRING, Table
from docloom.runtime.parallel import map_parallel, run_parallel
from docloom.runtime.sizes import fits_broadcast
from docloom.sources.warehouse import StoredTable, Warehouse


def import_collections(
    model: DocumentModel,
    collections: DataFrame,
    warehouse: Warehouse,
    load_time: datetime | None = None,
    stop_after: int | None = None,
) -> dict[str, DataFrame]:
    """Import the collections, and return each table's inserted rows, read back from storage.

    `load_time` populates the audit columns and defaults to now. `stop_after` publishes only that
    many tables and leaves the rest to the next run. Foreign keys are checked only if the model also
    loads the parent table. If a `ConstraintError` is raised, none of the model's tables is changed.
    """
    return import_screened(
        model, model.screen(collections), warehouse, load_time, stop_after
    )


def import_screened(
    model: DocumentModel,
    screened_df: DataFrame,
    warehouse: Warehouse,
    load_time: datetime | None = None,
    stop_after: int | None = None,
) -> dict[str, DataFrame]:
    """Like `import_collections`, but for rows already typed by `DocumentModel.screen`."""
    run = _ImportRun(model, screened_df, warehouse, load_time or datetime.now())
    run.draft_new_rows()
    run_parallel(
        warehouse.spark, run.check_drafts, run.quarantine_rejects, run.note_new_ids
    )
    return {load.table.name: run.append(load) for load in model.loads[:stop_after]}


def stage(
    model: DocumentModel, screened_df: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Overwrite the model's staging table with the screened documents, and return it."""
    staged_df = screened_df.select(*model.document_columns, "reason", "raw")
    return warehouse.save(f"{model.name}_staging", staged_df)


def _comparison_keys(
    table: Table, keys: Sequence[str], ignore_case: bool
) -> tuple[list[str], list[Column]]:
    """Return the join key names, and the normalized columns that must be added before joining."""
    string_keys = [
        key for key in keys if ignore_case and table[key].data_type == STRING
    ]
    names = [f"_folded_{key}" if key in string_keys else key for key in keys]
    return names, [
        normalize_for_comparison(col(key)).alias(f"_folded_{key}")
        for key in string_keys
    ]


class _ImportRun:
    """A single import run, pinned to the table versions that were current when it started."""

    def __init__(
        self,
        model: DocumentModel,
        screened_df: DataFrame,
        warehouse: Warehouse,
        load_time: datetime,
    ):
        self._model = model
        self._warehouse = warehouse
        self._load_time = load_time
        self._loaded = {load.table.name: load.table for load in model.loads}
        self._tables: dict[str, StoredTable] = {}
        self._stored: dict[str, DataFrame] = {}
        self._drafts: dict[str, list[str]] = {}
        self._new: dict[str, DataFrame] = {}
        self._unstored_keys: set[tuple[str, tuple[str, ...]]] = set()
        self._staged, self._free_ids = run_parallel(
            warehouse.spark,
            lambda: stage(model, screened_df, warehouse),
            self._open_tables,
        )
        self._is_small_batch = fits_broadcast(self._staged)
        documents = self._staged.filter("reason IS NULL").drop("reason", "raw")
        feeds = list(dict.fromkeys(load.feed for load in model.loads))
        feed_dfs = map_parallel(
            warehouse.spark, lambda feed: feed.rows(documents), feeds
        )
        self._feeds = dict(zip(feeds, feed_dfs, strict=True))

    def draft_new_rows(self) -> None:
        """Run the loads in parallel, each after the loads of its lookup tables."""
        loads = {load.table.name: load for load in self._model.loads}
        sorter = TopologicalSorter(
            {
                name: [lookup.table.name for lookup in load.lookups]
                for name, load in loads.items()
            }
        )
        sorter.prepare()
        while ready := sorter.get_ready():
            ready_loads = [loads[name] for name in ready if name in loads]
            map_parallel(self._warehouse.spark, self._draft, ready_loads)
            sorter.done(*ready)

    def check_drafts(self) -> None:
        if self._new:
            new_dfs = {
                name: self._new[name] for name in self._loaded if name in self._new
            }
            stored_dfs = {name: self._stored[name] for name in self._loaded}
            enforce(
                find_violations(
                    self._loaded.values(), new_dfs, stored_dfs, self._unstored_keys
                )
            )

    def quarantine_rejects(self) -> None:
        model = self._model
        rejected = [quarantine.rejected_documents(model, self._staged)]
        rejected += [
            quarantine.rejected_entries(model, *item) for item in self._feeds.items()
        ]
        for load in model.loads:
            if load.passed_over:
                skipped_df = load.passed_over(
                    self._accepted(load), self._after(load.table.name)
                )
                rejected.append(
                    quarantine.rejected_entries(model, load.feed, skipped_df)
                )
        quarantine.write_quarantine(model, self._warehouse, union_all(rejected))

    def note_new_ids(self) -> None:
        self._free_ids.take_in(self._new)

    def append(self, load: Load) -> DataFrame:
        """Publish a load's draft, and return the inserted rows."""
        name = load.table.name
        target = self._tables[name]
        draft_paths = self._drafts.get(name, [])
        if draft_paths or name in self._free_ids.scanned:
            target.publish(target.paths + draft_paths, self._free_ids.marks(name))
        return self._new[name] if draft_paths else target.scan([])

    def _draft(self, load: Load) -> None:
        table = load.table
        order = ["collection_id", *load.feed.positions]
        keys, normalized_cols = _comparison_keys(table, load.match_on, load.ignore_case)
        source_df = self._offers(load, order).select("*", *normalized_cols)
        stored_df = self._relevant(
            self._stored[table.name].select("*", *normalized_cols), source_df, keys
        )
        new_df = select_rows_to_insert(
            self._resolved(load, source_df), stored_df, keys, order, load.keep
        )
        unstored_keys = [
            key for key in table.all_keys if set(load.match_on) <= set(key)
        ]
        if table.generated_key and table.id_column not in new_df.columns:
            new_df = with_unique_ids(
                new_df, table.id_column, self._free_ids.first(table.name)
            )
            unstored_keys.append(table.key)
        self._unstored_keys.update([(table.name, key) for key in unstored_keys])
        target = self._tables[table.name]
        if draft_paths := target.draft_if_any(table.complete(new_df, self._load_time)):
            self._drafts[table.name], self._new[table.name] = draft_paths, target.scan(
                draft_paths
            )

    def _offers(self, load: Load, order: list[str]) -> DataFrame:
        """Project the feed's accepted rows to the ordering, lookup and target table columns."""
        accepted_df = self._accepted(load)
        source_cols = set(accepted_df.columns)
        field_exprs = {
            field.name: field.typed_sql(field.computed or f"`{field.name}`")
            for field in load.table.fields
            if field.name in (load.match_on if field.computed else source_cols)
        }
        extra_exprs = {
            name: f"`{name}`" for name in order + [lookup.on for lookup in load.lookups]
        }
        return accepted_df.selectExpr(*(extra_exprs | field_exprs).values())

    def _resolved(self, load: Load, source_df: DataFrame) -> DataFrame:
        """Replace natural keys in the source rows with surrogate keys from the lookup tables."""
        resolved_df = source_df
        for lookup in load.lookups:
            (join_key,), normalized_cols = _comparison_keys(
                lookup.table, [lookup.on], lookup.ignore_case
            )
            lookup_df = self._after(lookup.table.name).select("*", *normalized_cols)
            keys_df = source_df.select(lookup.on, *normalized_cols)
            id_column = lookup.table.id_column
            if self._is_small_batch and (
                not fits_broadcast(lookup_df)
                or is_size_underestimated(lookup_df.select(join_key, id_column))
            ):
                lookup_df = prefilter_by_key_hash(lookup_df, keys_df, [join_key])
            keyed_df = (
                resolved_df
                if join_key in resolved_df.columns
                else resolved_df.select("*", *normalized_cols)
            )
            resolved_df = resolve_keys(keyed_df, lookup_df, join_key, id_column)
        natural_keys = {lookup.on for lookup in load.lookups}
        return resolved_df.drop(*natural_keys.difference(load.table.columns))

    def _relevant(
        self, stored_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Prefilter stored rows to possible matches if the batch is small and the table large."""
        keys = [key for key in keys if key in source_df.columns]
        if keys and self._is_small_batch and not fits_broadcast(stored_df):
            return prefilter_by_key_hash(stored_df, source_df, keys)
        return stored_df

    def _open_tables(self) -> IdBounds:
        """Pin the table versions for this run, and find the next id for each generated key."""
        for table in self._model.tables_in_use():
            self._tables[table.name] = self._warehouse.open(table)
            self._stored[table.name] = self._tables[table.name].read()
        surrogate_tables = [
            name
            for name, table in self._loaded.items()
            if table.generated_key and table.id_column != self._model.document_id
        ]
        return IdBounds(self._tables, surrogate_tables)

    def _accepted(self, load: Load) -> DataFrame:
        return self._feeds[load.feed].filter("reason IS NULL")

    def _after(self, name: str) -> DataFrame:
        stored_df = self._stored[name]
        return (
            stored_df.unionByName(self._new[name]) if name in self._new else stored_df
        )
