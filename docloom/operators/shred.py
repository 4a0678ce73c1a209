"""Shred JSON collections into typed rows.

Each collection is split and typed by the task that reads it. These operators never shuffle, so they
also work on streams. Documents are typed before they are exploded into rows, because Catalyst can't
push a filter below that point, where it would re-parse them for every column in the predicate.
"""

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    flatten,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructType

from docloom.functions.arrays import let
from docloom.functions.json_values import (
    Json,
    build_struct_schema,
    get_nested_member,
    parse_collection,
    parse_documents,
    get_member,
)
from docloom.plans.shapes import Array, Object, Scalar, Shape, required_scalars

# The shape members that become a row's columns, each paired with its JSON value.
MemberValues = list[tuple[Scalar | Array, Json]]


def with_elements(collections: DataFrame) -> DataFrame:
    """Add an `elements` array parsed from `payload`, or null if the payload can't be parsed."""
    return collections.withColumn("elements", _parsed_payload())


def explode_with_position(
    df: DataFrame, array_col: str, position: str, item_col: str, outer: bool = False
) -> DataFrame:
    """Explode an array column into one row per item. `outer` keeps rows with no items.

    Plain `posexplode` makes Catalyst infer a filter on the array, which evaluates a computed
    array three times. Using `posexplode_outer` and filtering on the position evaluates it once.
    """
    exploded = df.selectExpr(
        "*", f"posexplode_outer(`{array_col}`) AS (`{position}`, `{item_col}`)"
    )
    exploded = exploded.drop(array_col)
    return exploded if outer else exploded.filter(f"`{position}` IS NOT NULL")


def explode_structs(
    df: DataFrame, array_col: str, position: str, outer: bool = False
) -> DataFrame:
    """Explode an array of structs with positions, and expand the struct fields into columns."""
    exploded = explode_with_position(df, array_col, position, "_entry", outer)
    return exploded.selectExpr("* EXCEPT (_entry)", "_entry.*")


def split(collections: DataFrame) -> DataFrame:
    """Explode each parseable `payload` into one row per `element`, to be read with `Json`."""
    parsed = with_elements(collections).drop("payload")
    return explode_with_position(parsed, "elements", "doc_position", "element")


def shred(
    collections: DataFrame, shape: Shape, position: str = "doc_position"
) -> DataFrame:
    """Explode each parseable `payload` into one row per element, with the shape's typed columns."""
    typed_df = collections.withColumn("_documents", typed_documents(shape)).drop(
        "payload"
    )
    return explode_structs(typed_df, "_documents", position)


def unnest(df: DataFrame, *path: Array, outer: bool = False) -> DataFrame:
    """Explode the nested typed arrays along `path` into one row per innermost entry.

    Entries keep their positions and their parents' columns. A parent without entries is
    dropped, unless `outer` is set, in which case it is kept with nulls.
    """
    for array in path:
        df = explode_structs(df, array.column, array.position, outer)
    return df


@cache
def typed_documents(shape: Shape) -> Column:
    """Parse `payload` into an array of structs with the shape's columns, or null on failure."""
    documents = parse_documents(col("payload"), _property_names(shape))
    return transform(
        documents, lambda members: _with_member_values(shape, members, _typed_struct)
    )


@cache
def typed_elements(shape: Shape) -> Column:
    """Convert `elements` into typed structs, keeping each raw `element` as an extra field.

    A document whose objects and arrays match the shape is parsed in a single pass.
    """
    schema = (
        None
        if all(isinstance(member, Scalar) for member in shape)
        else _parse_schema(shape)
    )

    def parse_element(element: Column) -> Column:
        raw = element.alias("element")
        per_level = _parse_object(
            shape, Json(element), lambda values: _typed_struct(values, raw)
        )
        if schema is None:
            return per_level
        single_pass = let(
            Json(element).regular(schema),
            lambda members: when(
                members.isNotNull(), struct(*_read_typed_columns(shape, members), raw)
            ),
        )
        return coalesce(single_pass, per_level)

    return transform("elements", parse_element)


def map_scalars(
    shape: Shape, value: Json, func: Callable[[Scalar, Json], Column]
) -> Column:
    """Apply `func` wherever the shape declares a scalar, and return the results as a flat array."""

    def visit(values: MemberValues) -> Column:
        return concat(
            *(
                (
                    flatten(_map_entries(member, member_value, visit))
                    if isinstance(member, Array)
                    else F.array(func(member, member_value))
                )
                for member, member_value in values
            )
        )

    return _parse_object(shape, value, visit)


def missing_required_reason(*shapes: Shape) -> Column:
    """Return 'no_<column>' for the first required column that is null, or null if there is none."""
    columns = [scalar.column for shape in shapes for scalar in required_scalars(shape)]
    null_checks = "".join(
        f"if(`{column}` IS NULL, 'no_{column}', NULL), " for column in columns
    )
    return expr(f"coalesce({null_checks}CAST(NULL AS STRING))")


@cache
def _parsed_payload() -> Column:
    return parse_collection(col("payload"))


def _parse_schema(shape: Shape) -> StructType | None:
    """Build the schema for `Json.regular`, or return None if a property has conflicting types.

    It stops at the entries of the outermost arrays, as inner arrays often arrive as single objects.
    """
    field_types = {}
    for member in shape:
        dtype = StringType()
        if isinstance(member, Object):
            dtype = _parse_schema(member.members)
        elif isinstance(member, Array):
            dtype = ArrayType(
                build_struct_schema(
                    dict.fromkeys(_property_names(member.members), dtype)
                )
            )
        if dtype is None or field_types.setdefault(member.name, dtype) != dtype:
            return None
    return build_struct_schema(field_types)


def _read_typed_columns(shape: Shape, members: Column) -> list[Column]:
    """Return the typed columns of an object parsed by `Json.regular`."""

    def read_entries(array: Array) -> Column:
        entries = coalesce(get_nested_member(members, array.name), F.array())
        return transform(
            entries,
            lambda entry: _with_member_values(array.members, entry, _typed_struct),
        )

    columns = []
    for member in shape:
        if isinstance(member, Object):
            columns += _read_typed_columns(
                member.members, get_nested_member(members, member.name)
            )
        elif isinstance(member, Array):
            columns.append(read_entries(member).alias(member.column))
        else:
            columns.append(
                member.read(get_member(members, member.name)).alias(member.column)
            )
    return columns


def _typed_struct(values: MemberValues, *extra: Column) -> Column:
    def read(member: Scalar | Array, value: Json) -> Column:
        if isinstance(member, Array):
            return _map_entries(member, value, _typed_struct)
        return member.read(value)

    return struct(
        *(read(member, value).alias(member.column) for member, value in values), *extra
    )


def _parse_object(
    shape: Shape, value: Json, func: Callable[[MemberValues], Column]
) -> Column:
    return let(
        value.members(_property_names(shape)),
        lambda members: _with_member_values(shape, members, func),
    )


def _map_entries(
    array: Array, value: Json, func: Callable[[MemberValues], Column]
) -> Column:
    entries = value.entries(_property_names(array.members))
    return transform(
        entries, lambda members: _with_member_values(array.members, members, func)
    )


def _with_member_values(
    shape: Shape, members: Column, func: Callable[[MemberValues], Column]
) -> Column:
    """Apply `func` to a parsed object's member values, parsing each nested object only once."""
    if not shape:
        return func([])
    member = shape[0]
    value = get_member(members, shape[0].name)

    def process_remaining(head: MemberValues) -> Column:
        return _with_member_values(shape[1:], members, lambda tail: func(head + tail))

    if isinstance(member, Object):
        return _parse_object(member.members, value, process_remaining)
    return process_remaining([(member, value)])


def _property_names(shape: Shape) -> list[str]:
    return list(dict.fromkeys(member.name for member in shape))
