"""Relational table definitions: columns, keys, defaults and constraints."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


def timestamp_sql(timestamp: datetime) -> str:
    """Format a wall-clock time as a SQL literal independent of session and system time zones."""
    return f"TIMESTAMP_NTZ '{timestamp.replace(tzinfo=None).isoformat()}'"


@dataclass(frozen=True)
class Field:
    """A column definition.

    `stamped` columns default to the load time. `default` and `computed` are SQL expressions:
    `default` applies when an insert omits the column, and `computed` derives it from other columns.
    `parent` makes the column a foreign key to the named table.
    """

    name: str
    data_type: DataType
    description: str = ""
    required: bool = False
    width: int | None = None
    stamped: bool = False
    default: str | None = None
    computed: str | None = None
    parent: str | None = None

    def default_sql(self, load_time: datetime | None = None) -> str:
        """Return the SQL default used when an insert omits the column. `load_time` defaults to now."""
        if self.stamped:
            return timestamp_sql(load_time) if load_time else "localtimestamp()"
        return self.default or "NULL"

    def described(self) -> StructField:
        """Return a StructField with the definition as metadata, since file columns are all nullable."""
        metadata = {
            "comment": self.description,
            "required": self.required,
            "width": self.width,
            "insert_default": self.default_sql(),
            "computed": self.computed,
            "parent": self.parent,
        }
        non_null_metadata = {
            name: value for name, value in metadata.items() if value is not None
        }
        return StructField(self.name, self.data_type, metadata=non_null_metadata)

    def typed_sql(self, expression: str) -> str:
        """Return SQL that casts `expression` to this column's type and aliases it to its name."""
        return f"CAST({expression} AS {self.data_type.simpleString()}) AS `{self.name}`"


@dataclass(frozen=True)
class Table:
    """A table definition with a primary `key`, additional `unique` keys and named SQL `checks`.

    With `generated_key`, rows loaded without the key column are assigned a surrogate key.
    """

    name: str
    fields: tuple[Field, ...]
    description: str = ""
    key: tuple[str, ...] = ()
    generated_key: bool = False
    unique: tuple[tuple[str, ...], ...] = ()
    checks: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        unknown_columns = {name for key in self.all_keys for name in key} - set(
            self.columns
        )
        if unknown_columns:
            raise ValueError(
                f"{self.name} has keys on undeclared columns: {sorted(unknown_columns)}"
            )
        if self.generated_key and len(self.key) != 1:
            raise ValueError(f"{self.name} needs a key of one column to generate it")

    @classmethod
    def like(cls, name: str, df: DataFrame) -> "Table":
        """Create a table definition from the schema of `df`, without constraints."""
        return cls(
            name, tuple(Field(column.name, column.dataType) for column in df.schema)
        )

    def __getitem__(self, name: str) -> Field:
        return {f.name: f for f in self.fields}[name]

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def id_column(self) -> str:
        """The single primary key column that foreign keys reference."""
        (column,) = self.key
        return column

    @property
    def all_keys(self) -> list[tuple[str, ...]]:
        return [key for key in (self.key, *self.unique) if key]

    @property
    def foreign_keys(self) -> list[Field]:
        return [f for f in self.fields if f.parent]

    @property
    def schema(self) -> StructType:
        return StructType([StructField(f.name, f.data_type) for f in self.fields])

    @property
    def described_schema(self) -> StructType:
        return StructType([f.described() for f in self.fields])

    def optional(self, columns: Iterable[str]) -> list[str]:
        """Return the nullable columns among `columns`."""
        return [name for name in columns if not self[name].required]

    def with_fields(self, *fields: Field) -> "Table":
        """Return a copy with additional columns, which read as null from files that lack them."""
        return replace(self, fields=self.fields + fields)

    def with_each_field(self, **overrides) -> "Table":
        """Return a copy with `overrides`, such as `required=False`, applied to every field."""
        return replace(self, fields=tuple(replace(f, **overrides) for f in self.fields))

    def with_computed(self, df: DataFrame) -> DataFrame:
        """Add the computed columns to `df`."""
        computed = {f.name: expr(f.computed) for f in self.fields if f.computed}
        return df.withColumns(computed) if computed else df

    def complete(self, df: DataFrame, load_time: datetime | None = None) -> DataFrame:
        """Conform `df` to this table's schema.

        As in a SQL insert, defaults apply only to omitted columns; explicit nulls are preserved.
        """
        input_columns = set(df.columns)
        select_exprs = []
        for f in self.fields:
            expression = (
                f"`{f.name}`" if f.name in input_columns else f.default_sql(load_time)
            )
            select_exprs.append(f.typed_sql(expression))
        return self.with_computed(df.selectExpr(*select_exprs))
