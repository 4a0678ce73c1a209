"""Schema definitions that map JSON properties to typed columns.

A shape is a tuple of members. Each maps a JSON property, matched by exact name, to a column::

    PLAYLIST = (
        Text("Title", "title", width=40, required=True),
        Array("Tracks", "tracks", (Integer("Seconds", "seconds"), Date("Released", "released"))),
    )
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass, field, replace
from typing import ClassVar

from pyspark.sql import Column
from pyspark.sql.functions import rpad, substring
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from docloom.functions.json_values import Json
from docloom.functions.text import format_iso_date, format_iso_timestamp


@dataclass(frozen=True)
class Scalar:
    """A JSON property mapped to a single column, which defaults to the property name.

    Missing values and values that cannot be converted are read as null.
    """

    name: str
    column: str = ""
    required: bool = field(default=False, kw_only=True)
    data_type: ClassVar[DataType]

    def __post_init__(self):
        object.__setattr__(self, "column", self.column or self.name)

    def read(self, value: Json) -> Column:
        raise NotImplementedError

    def write(self, column: Column) -> Column:
        """Format the column for JSON serialization."""
        return column


@dataclass(frozen=True)
class Text(Scalar):
    """A string, truncated to `width` characters if set. Whitespace is never trimmed."""

    width: int | None = None
    data_type = StringType()

    def read(self, value: Json) -> Column:
        return (
            value.text()
            if self.width is None
            else substring(value.text(), 1, self.width)
        )


class PaddedText(Text):
    """A fixed-length string of `width` characters, right-padded with spaces."""

    def read(self, value: Json) -> Column:
        return rpad(value.text(), self.width, " ")


class Integer(Scalar):
    """A 64-bit integer."""

    data_type = LongType()

    def read(self, value: Json) -> Column:
        return value.integer()


class Timestamp(Scalar):
    """A timestamp without a time zone."""

    data_type = TimestampNTZType()

    def read(self, value: Json) -> Column:
        return value.timestamp()

    def write(self, column: Column) -> Column:
        return format_iso_timestamp(column)


class Date(Scalar):
    """A date. Any time component is dropped."""

    data_type = DateType()

    def read(self, value: Json) -> Column:
        return value.timestamp().cast("date")

    def write(self, column: Column) -> Column:
        return format_iso_date(column)


class Fragment(Scalar):
    """An object or array, kept as a JSON string for later shredding."""

    data_type = StringType()

    def read(self, value: Json) -> Column:
        return value.fragment()


class EntryCount(Scalar):
    """The length of an array, computed without converting its elements."""

    data_type = IntegerType()

    def read(self, value: Json) -> Column:
        return value.entry_count()


@dataclass(frozen=True)
class Object:
    """A nested object whose members are flattened into the parent row."""

    name: str
    members: "Shape"


@dataclass(frozen=True)
class Array:
    """A nested array of objects. `position` names the index column added when it is exploded."""

    name: str
    column: str
    members: "Shape"
    position: str = "entry_position"

    @property
    def data_type(self) -> DataType:
        fields = [StructField(m.column, m.data_type) for m in row_members(self.members)]
        return ArrayType(StructType(fields))


Shape = tuple[Scalar | Object | Array, ...]


def row_members(shape: Shape) -> Iterator[Scalar | Array]:
    """Yield the members that map to a row's columns, flattening nested objects."""
    for member in shape:
        if isinstance(member, Object):
            yield from row_members(member.members)
        else:
            yield member


def required_scalars(shape: Shape) -> list[Scalar]:
    """Return the required scalar members of a row of this shape."""
    return [m for m in row_members(shape) if isinstance(m, Scalar) and m.required]


def all_scalars(shape: Shape) -> Iterator[Scalar]:
    """Recursively yield the scalar members at every nesting level."""
    for member in shape:
        if isinstance(member, Scalar):
            yield member
        else:
            yield from all_scalars(member.members)


def prune_shape(shape: Shape, columns: Collection[str]) -> Shape:
    """Prune a shape to the members needed for `columns`, so that nothing else is converted."""
    selected = []
    for member in shape:
        if not isinstance(member, Object) and member.column in columns:
            selected.append(member)
        elif not isinstance(member, Scalar) and (
            children := prune_shape(member.members, columns)
        ):
            selected.append(replace(member, members=children))
    return tuple(selected)
