"""Track each table's next available surrogate id without scanning the tables on every import.

A new id must exceed the table's existing ids and every foreign key that references the table, or a
new row could become the parent of an orphaned row. An import publishes these bounds in each table's
`marks` metadata. They are only valid for that version, so a table modified by any other writer is
rescanned.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame

from docloom.operators.numbering import next_ids
from docloom.sources.warehouse import StoredTable


class IdBounds:
    """Tracks the next free id for every column in `tables` that holds ids of `surrogate_tables`."""

    def __init__(
        self, tables: Mapping[str, StoredTable], surrogate_tables: Collection[str]
    ):
        self._tables = tables
        self._owners = {
            (name, tables[name].table.id_column): name for name in surrogate_tables
        }
        for name, stored in tables.items():
            for column in stored.table.foreign_keys:
                if column.parent in surrogate_tables:
                    self._owners[name, column.name] = column.parent
        self._bounds = {col_ref: self._recorded(*col_ref) for col_ref in self._owners}
        self.scanned = {
            name for (name, _), bound in self._bounds.items() if bound is None
        }
        self._bounds |= self._scan({name: tables[name].read() for name in self.scanned})

    def first(self, table: str) -> int:
        return max(
            self._bounds[col_ref]
            for col_ref, owner in self._owners.items()
            if owner == table
        )

    def take_in(self, new_dfs: Mapping[str, DataFrame]) -> None:
        """Raise the bounds above the ids in the rows to be inserted, keyed by table name."""
        for col_ref, bound in self._scan(new_dfs).items():
            self._bounds[col_ref] = max(self._bounds[col_ref], bound)

    def marks(self, table: str) -> dict[str, int]:
        """Return the id bounds to record as metadata on the table's next version."""
        marks = {}
        for (name, column), bound in self._bounds.items():
            if name == table:
                marks[f"free {column}"] = bound
                marks[f"free {column} at version"] = self._tables[table].version + 1
        return marks

    def _recorded(self, table: str, column: str) -> int | None:
        stored = self._tables[table]
        if not stored.paths:
            return 1
        is_current = stored.marks.get(f"free {column} at version") == stored.version
        return stored.marks[f"free {column}"] if is_current else None

    def _scan(self, dfs: Mapping[str, DataFrame]) -> dict[tuple[str, str], int]:
        col_refs = [col_ref for col_ref in self._owners if col_ref[0] in dfs]
        return next_ids(
            {(name, column): [dfs[name].select(column)] for name, column in col_refs}
        )
