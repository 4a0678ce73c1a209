"""Versioned tables stored as immutable Parquet folders, with a JSON manifest per version.

Spark can't safely overwrite a Parquet table that it is reading, and a failed append may leave
partial output behind. Rows are therefore staged in a new folder, and only become part of the
table when a manifest that references that folder is committed::

    <root>/<table>/data/<random>/part-*.parquet
    <root>/<table>/versions/1.json, 2.json, ...

A manifest also lists the files in those folders that have been superseded by a rewrite. Committed
files are never overwritten or deleted, so readers always see a consistent snapshot.
"""

import json
import re
from bisect import bisect_left
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructField, StructType

from docloom.plans.tables import Field, Table
from docloom.runtime.filesystem import FileSystem, NewFolder
from docloom.sources.literals import empty_dataframe

ProgressMarkers = Mapping[str, int]


class ConcurrentChangeError(RuntimeError):
    """Raised when another writer has committed a version of the table since it was opened."""


class Warehouse:
    """A collection of tables under one root folder, on any file system that Spark supports."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.files = FileSystem(spark, root)
        self.root = self.files.qualify(root)

    def create(self, tables: Iterable[Table]) -> None:
        """Commit an empty first version, with its schema, for each table that doesn't exist."""
        for stored_table in map(self.open, tables):
            if not stored_table.version:
                stored_table.publish([])

    def open(self, table: Table) -> "StoredTable":
        """Open the latest version of a table. A table that was never written is empty."""
        return StoredTable(self, table)

    def find(self, name: str) -> "StoredTable":
        """Open an existing table by name, using its stored schema."""
        stored_table = self.open(Table(name, ()))
        if not stored_table.version:
            raise LookupError(f"{self.root} has no table {name}")
        return stored_table

    def read(self, table: Table | str) -> DataFrame:
        """Read a table, given its definition or its name."""
        if isinstance(table, str):
            return self.find(table).read()
        return self.open(table).read().select(*table.columns)

    def read_since(self, snapshot: "StoredTable") -> DataFrame:
        """Read the latest version, flagging rows appended after `snapshot` with `is_new`."""
        current = self.open(snapshot.table)
        return current.read().withColumn("is_new", current.appended_since(snapshot))

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table that has no constraints with `df`, and return the stored rows."""
        stored_table = self.open(Table(name, ()))
        stored_table.table = Table.like(name, df)
        return stored_table.replace(df)


class StoredTable:
    """A snapshot of a table, on top of which the next version can be committed.

    `marks` holds progress markers, which are committed atomically with the rows they cover, so a
    restarted job knows exactly what has been written. Stored columns missing from the table
    definition are added to it, so that rewriting a file never drops another job's columns.
    """

    def __init__(self, warehouse: Warehouse, table: Table):
        self.table = table
        self.spark = warehouse.spark
        self._files = warehouse.files
        self._folder = f"{warehouse.root}/{table.name}"
        self.version = self._newest_version()
        self.paths: list[str] = []
        self.marks: dict[str, int] = {}
        self.rewritten: list[str] = []
        if self.version:
            manifest = json.loads(
                self._files.read_text(self._version_file(self.version))
            )
            self.paths = manifest["paths"]
            self.marks = manifest["marks"]
            self.rewritten = manifest.get("rewritten", [])
            self.table = table.with_fields(
                *(
                    Field(
                        column.name,
                        column.dataType,
                        computed=column.metadata.get("computed"),
                    )
                    for column in StructType.fromJson(manifest["schema"])
                    if column.name not in table.columns
                )
            )

    def read(self, without: Sequence[str] = ()) -> DataFrame:
        """Read the table, excluding the files in `without` (`_metadata.file_path` values)."""
        df = self.scan(self.paths)
        excluded = [*self.rewritten, *without]
        return df.filter(~col("_metadata.file_path").isin(excluded)) if excluded else df

    def scan(self, paths: Sequence[str], *extra_fields: StructField) -> DataFrame:
        """Read the given files or folders, committed or not, with this table's schema."""
        schema = StructType([*self.table.schema, *extra_fields])
        if not paths:
            return empty_dataframe(self.spark, schema)
        return self.table.with_computed(self.spark.read.schema(schema).parquet(*paths))

    def appended_since(self, snapshot: "StoredTable") -> Column:
        """Return a predicate that matches the rows of `read()` appended after `snapshot`.

        It only tests the file path, so filtering on it prunes the older files entirely.
        """
        old_paths = set(snapshot.paths)
        folders = [
            path.removeprefix(self._folder)
            for path in self.paths
            if path not in old_paths
        ]
        if not folders:
            return lit(False)
        return col("_metadata.file_path").rlike("|".join(map(re.escape, folders)))

    def draft(self, df: DataFrame) -> list[str]:
        """Stage rows without committing them, and return the staged paths."""
        folder = self._new_data_folder().path
        df.write.parquet(folder)
        return [folder]

    def draft_if_any(self, df: DataFrame) -> list[str]:
        """Like `draft`, but remove the folder and return no paths if `df` is empty."""
        folder = self._new_data_folder()
        df.write.parquet(folder.path)
        if self.scan([folder.path]).isEmpty():
            folder.remove()
            return []
        return [folder.path]

    def draft_split(
        self, df: DataFrame, condition: Column
    ) -> tuple[list[str], list[str]]:
        """Stage rows in one pass, partitioned by a non-null condition.

        Return the paths of the matching rows and the paths of the remaining rows.
        """
        folder = self._new_data_folder().path
        df.withColumn("selected", condition).write.partitionBy("selected").parquet(
            folder
        )

        def get_partition_paths(value: str) -> list[str]:
            path = f"{folder}/selected={value}"
            return [path] if self._files.exists(path) else []

        return get_partition_paths("true"), get_partition_paths("false")

    def publish(
        self,
        paths: Sequence[str],
        markers: ProgressMarkers | None = None,
        rewritten: Sequence[str] = (),
    ) -> None:
        """Commit a new version consisting of `paths`, excluding all files rewritten so far."""
        is_incremental = not set(paths).isdisjoint(self.paths)
        manifest = {
            "schema": self.table.described_schema.jsonValue(),
            "paths": list(paths),
            "rewritten": [*self.rewritten, *rewritten] if is_incremental else [],
            "marks": {**self.marks, **(markers or {})},
        }
        try:
            self._files.create_text(
                self._version_file(self.version + 1), json.dumps(manifest)
            )
        except FileExistsError:
            raise ConcurrentChangeError(
                f"{self.table.name} was changed by another job"
            ) from None
        self.version += 1
        self.paths, self.rewritten, self.marks = (
            manifest["paths"],
            manifest["rewritten"],
            manifest["marks"],
        )

    def has_reached(self, markers: ProgressMarkers | None) -> bool:
        """Return whether the work identified by these progress markers is already committed."""
        return bool(markers) and all(
            name in self.marks and self.marks[name] >= value
            for name, value in markers.items()
        )

    def append(self, df: DataFrame) -> DataFrame:
        """Append rows and return them as stored. An empty append to an existing table is a no-op."""
        new_paths = self.draft_if_any(df)
        if new_paths or not self.version:
            self.publish(self.paths + new_paths)
        return self.scan(new_paths)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df`, and return the stored rows."""
        self.publish(self.draft(df))
        return self.read()

    def truncate(self, refill: Sequence[str] = ()) -> None:
        """Remove all rows and progress markers, keeping the schema.

        Any staged paths in `refill` are added in the same commit.
        """
        self.marks = {}
        self.publish(refill)

    def attach(self, path: str) -> None:
        """Add an existing Parquet file or unpartitioned folder to the table without copying it."""
        self.publish([*self.paths, self._files.qualify(path)])

    def compact(self) -> None:
        """Compact the many small folders left by frequent loads into one."""
        self.replace(self.read().hint("rebalance"))

    def _new_data_folder(self) -> NewFolder:
        return NewFolder(self.spark, f"{self._folder}/data/")

    def _version_file(self, version: int) -> str:
        return f"{self._folder}/versions/{version}.json"

    def _newest_version(self) -> int:
        """Find the latest version by exponential search, avoiding a long directory listing.

        This relies on versions being numbered from 1 without gaps.
        """

        def is_missing(version: int) -> bool:
            return not self._files.exists(self._version_file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
