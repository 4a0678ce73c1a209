"""Strict JSON parsing and lenient type conversion, built on `from_json`.

Input is either valid JSON (RFC 8259) or rejected as a whole. Reading valid JSON never fails: a
value that doesn't match the requested type is null. There is no limit on depth or length. An
unpaired surrogate, which UTF-8 can't encode, is read as '?'.

Documents are parsed one level at a time, with every value read as a string. Spark supports this
for any type by returning the value's JSON text. To distinguish "7" from 7 and "[]" from [], a space
is inserted after each string's opening quote before parsing, so a value's first character marks
its type. If Spark would reformat a number, all numbers in that collection are quoted too::

    in the payload    "7"   "[]"   7    true    []    1.50     null
    as parsed         ' 7'  ' []'  '7'  'true'  '[]'  '#1.50'  NULL

Spark rejects very long property names and can't return the text of very deeply nested values. A
rejected collection is therefore retried with those masked as strings, which `Json` later unmasks::

    in the payload    {"very long name": 1}               [[[ ... ]]], deeper than level 900
    as parsed         {"<": "very long name", ">": 1}     "!W1tbIC4uLiBdXV0="

Spark's VARIANT type would also preserve types, but in 4.1 it corrupts all non-ASCII text on a JVM
whose default charset isn't UTF-8.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_size,
    base64,
    btrim,
    coalesce,
    concat,
    from_json,
    get,
    length,
    lit,
    ltrim,
    map_entries,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substr,
    substring_index,
    to_json,
    transform,
    translate,
    unbase64,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from docloom.functions.arrays import let

_STRICT_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
    "maxNestingDepth": str(2**31 - 1),
    "columnNameOfCorruptRecord": "error",
}
_WHITESPACE = " \t\r\n"
_STRING_MARKER = " "
_NUMBER_MARKER = "#"
_SENTINEL = "seal"
_SENTINEL_OBJECT_SCHEMA = f"{_SENTINEL} int, error string"
_DEEP_VALUE_MARKER = "!"
_LONG_NAME, _ITS_VALUE = "<", ">"
_MAX_SAFE_DEPTH = 900
_MAX_SAFE_NAME_LENGTH = 20_000
_NEXT_BRACKET_PATTERN = r'(?:[^"\[\]{}]++|"[^"]*+"?)*+[\[\]{}]?'

# Match an integer, and a date with an optional time.
_INTEGER_PATTERN = rf"\A[{_STRING_MARKER}{_NUMBER_MARKER}]?(-?(?:0|[1-9]\d*))\z"
_TIMESTAMP_PATTERN = r"\A (?!0000)\d{4}-\d\d-\d\d(T\d\d:\d\d:\d\d(\.\d+)?)?\z"

# Match a complete JSON number, and cheaply detect one Spark would reformat (e.g. 1.50, 1e3 or -0).
_NUMBER_PATTERN = r"(?<![\w.+-])-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?"
_END_OF_VALUE_PATTERN = r"(?=\s*+[,\]}])"
_LOSSY_NUMBER_PATTERN = (
    rf"[-.eE][-+0-9](?<=\d[.eE].|[\s:,\[]-0)[-+\deE]*+{_END_OF_VALUE_PATTERN}"
)


def parse_collection(text: Column) -> Column:
    """Parse a JSON array into elements that `Json` can read.

    A single object is treated as a one-element array. Any other input returns null.
    """

    def parse_elements(marked: Column) -> Column:
        return _parse_with_sentinel(
            marked, StringType(), f'"{_SENTINEL}"', lambda last: last == _SENTINEL
        )

    def parse_with_fallback(marked: Column) -> Column:
        masked = let(_mask_long_names(marked), _mask_deep_values)
        return coalesce(parse_elements(marked), let(masked, parse_elements))

    return let(_add_type_markers(text), parse_with_fallback)


def parse_documents(text: Column, names: Sequence[str]) -> Column:
    """Return the `Json.members` of each element of `parse_collection`.

    If all elements are objects, this takes a single pass that skips properties not in `names`.
    """
    schema = _string_struct_schema(names).add(_SENTINEL, StringType())
    sentinel = f'{{"{_SENTINEL}": 1}}'
    single_pass = let(
        _add_type_markers(text),
        lambda marked: _parse_with_sentinel(
            marked, schema, sentinel, lambda last: last[_SENTINEL].isNotNull()
        ),
    )
    per_element = transform(
        parse_collection(text), lambda element: _parse_object(element, schema)
    )
    return coalesce(single_pass, per_element)


class Json:
    """Typed accessors for an element from `parse_collection`, or for a value nested inside one.

    Most methods reference the column several times, so it should be a field or a bound variable.
    """

    def __init__(self, value: Column):
        self._value = value

    def is_present(self) -> Column:
        """Return false for a missing value or JSON null, and true otherwise."""
        return self._value.isNotNull()

    def is_object(self) -> Column:
        return self._value.startswith("{").eqNullSafe(True)

    def json_type(self) -> Column:
        """Return 'object', 'array', 'string', 'number', 'boolean' or 'null'."""
        value = self._value
        return (
            when(value.startswith(_STRING_MARKER), "string")
            .when(value.startswith("{"), "object")
            .when(value.startswith("["), "array")
            .when(value.isin("true", "false"), "boolean")
            .when(value.isNull(), "null")
            .otherwise("number")
        )

    def text(self) -> Column:
        """Return a string's content, or the original text of a number or boolean."""
        value = self._value
        is_marked = value.startswith(_STRING_MARKER) | value.startswith(_NUMBER_MARKER)
        return when(is_marked, substr(value, lit(2))).when(~self._is_container(), value)

    def integer(self) -> Column:
        """Parse a 64-bit integer from a number, or from a string containing only an integer."""
        return regexp_extract(self._value, _INTEGER_PATTERN, 1).try_cast("bigint")

    def timestamp(self) -> Column:
        """Parse a valid ISO 8601 date whose time defaults to midnight. Offsets aren't accepted."""
        return when(
            self._value.rlike(_TIMESTAMP_PATTERN), self._value.try_cast("timestamp_ntz")
        )

    def fragment(self) -> Column:
        """Return an object or array as JSON text."""

        def unquote_numbers(text: Column) -> Column:
            unquoted = regexp_replace(
                text, f'"{_NUMBER_MARKER}({_NUMBER_PATTERN})"', "$1"
            )
            return when(text.contains(_NUMBER_MARKER), unquoted).otherwise(text)

        marked = let(_unmask(_normalize_escaped_quotes(self._value)), unquote_numbers)
        return when(self._is_container(), _replace(marked, f'"{_STRING_MARKER}', '"'))

    def serialized(self) -> Column:
        """Serialize any value as single-line JSON."""
        quoted = btrim(to_json(array(self.text())), lit("[]"))
        scalar = when(self._value.startswith(_STRING_MARKER), quoted).otherwise(
            self.text()
        )
        return coalesce(self.fragment(), scalar, lit("null"))

    def properties(self) -> Column:
        """Return an object's properties as (key, value) structs, or null for a non-object."""

        def restore_keys(entries: Column) -> Column:
            def restore_key(entry: Column, index: Column) -> Column:
                name = when(
                    entry["key"] == _ITS_VALUE, get(entries, index - 1)["value"]
                )
                return entry.withField(
                    "key", substr(name.otherwise(entry["key"]), lit(2))
                )

            restored = transform(entries, restore_key)
            return F.filter(
                restored, lambda _, index: entries[index]["key"] != _LONG_NAME
            )

        return let(
            map_entries(_parse_object(self._value, "map<string,string>")), restore_keys
        )

    def regular(self, schema: StructType) -> Column:
        """Parse the `members`, including nested objects and arrays, in a single pass.

        `schema` comes from `build_struct_schema`. The result is null unless every value conforms
        to it, so only non-conforming documents need to be parsed level by level.
        """
        parsed = _parse_object(
            self._value, StructType(list(schema)).add("error", "string")
        )
        return let(parsed, lambda members: when(members["error"].isNull(), members))

    def members(self, names: Sequence[str]) -> Column:
        """Extract properties by exact name, for use with `get_member`; null for a non-object."""
        return _parse_object(self._value, _string_struct_schema(names))

    def entries(self, names: Sequence[str]) -> Column:
        """Return the `members` of each entry of an array.

        A single object counts as one entry and any other value has none. Spark rejects the whole
        array if any entry isn't an object, so only those arrays fall back to per-entry parsing.
        """
        container = when(self._is_container(), self._value)
        single_pass = _parse(container, ArrayType(_string_struct_schema(names)))
        elements = _parse(container, "array<string>")
        per_element = transform(elements, lambda entry: Json(entry).members(names))
        return coalesce(single_pass, per_element, array())

    def entry_count(self) -> Column:
        elements = _parse(
            when(self._value.startswith("["), self._value), "array<string>"
        )
        return coalesce(array_size(elements), self.is_object().cast("int"))

    def _is_container(self) -> Column:
        return self._value.startswith("{") | self._value.startswith("[")


def get_member(members: Column, name: str) -> Json:
    """Return the named property from `Json.members` or from an item of `Json.entries`."""
    return Json(members[_STRING_MARKER + name])


def build_struct_schema(members: Mapping[str, DataType]) -> StructType:
    """Build the schema for a JSON object.

    Each member is a string (read with `get_member`), a nested schema or an array of nested schemas.
    """
    return StructType(
        [StructField(_STRING_MARKER + name, members[name]) for name in members]
    )


def get_nested_member(members: Column, name: str) -> Column:
    """Return a nested object or array from the result of `Json.regular`."""
    return members[_STRING_MARKER + name]


def _string_struct_schema(names: Sequence[str]) -> StructType:
    return build_struct_schema(dict.fromkeys(names, StringType()))


def _parse(text: Column, schema: DataType | str) -> Column:
    return from_json(text, schema, _STRICT_PARSER_OPTIONS)


def _parse_object(value: Column, schema: DataType | str) -> Column:
    return _parse(when(value.startswith("{"), value), schema)


def _parse_with_sentinel(
    text: Column,
    element_type: DataType,
    sentinel: str,
    is_sentinel: Callable[[Column], Column],
) -> Column:
    """Parse a type-marked collection into an array of `element_type`, or null if it is invalid.

    Spark's parser ignores anything after the first value, so the collection is wrapped as
    `[collection, [sentinel]]`. The sentinel comes second only if the text was exactly one value,
    and no input can spoof it, because it contains an unmarked string. The parser may also continue
    after a syntax error, which is only detectable through its corrupt-record field.
    """
    is_object = ltrim(text, lit(_WHITESPACE)).startswith("{")
    prefix = when(is_object, "[").otherwise("")
    suffix = when(is_object, "]").otherwise("")
    wrapped = concat(
        lit('{"frame": ['), prefix, text, suffix, lit(f", [{sentinel}]]}}")
    )
    schema = (
        StructType()
        .add("frame", ArrayType(ArrayType(element_type)))
        .add("error", "string")
    )

    def unwrap(parsed: Column) -> Column:
        elements = get(parsed["frame"], 0)
        trailer = get(parsed["frame"], 1)
        is_valid = parsed["error"].isNull() & is_sentinel(get(trailer, 0))
        return when(is_valid & (~is_object | (size(elements) == 1)), elements)

    return let(_parse(wrapped, schema), unwrap)


def _add_type_markers(text: Column) -> Column:
    """Add type markers to strings, and to numbers if needed. Invalid JSON remains invalid."""

    def quote_numbers(segment: Column, index: Column) -> Column:
        is_outside_strings = index % 2 == 0
        quoted = regexp_replace(
            segment, _NUMBER_PATTERN + _END_OF_VALUE_PATTERN, f'"{_NUMBER_MARKER}$0"'
        )
        return when(is_outside_strings, quoted).otherwise(segment)

    strings_marked = _replace(
        _normalize_escaped_quotes(text), '"', f'"{_STRING_MARKER}'
    )
    all_marked = array_join(transform(split(strings_marked, '"'), quote_numbers), '"')
    return when(text.rlike(_LOSSY_NUMBER_PATTERN), all_marked).otherwise(strings_marked)


def _mask_long_names(marked: Column) -> Column:
    def mask_segments(segments: Column) -> Column:
        def mask_if_long_name(segment: Column, index: Column) -> Column:
            is_long = (index % 2 == 1) & (length(segment) > _MAX_SAFE_NAME_LENGTH)
            is_name = ltrim(get(segments, index + 1), lit(_WHITESPACE)).startswith(":")
            masked = concat(lit(f'{_LONG_NAME}":"'), segment, lit(f'","{_ITS_VALUE}'))
            return when(is_long & is_name, masked).otherwise(segment)

        return array_join(transform(segments, mask_if_long_name), '"')

    return let(split(marked, '"'), mask_segments)


def _mask_deep_values(marked: Column) -> Column:
    """Replace values nested deeper than `_MAX_SAFE_DEPTH` with base64 strings.

    The values are located by counting brackets, and masked only if Spark parses them as valid.
    """

    def make_state(offset: Column, depth: Column, split_points: Column) -> Column:
        return struct(
            offset.alias("offset"), depth.alias("depth"), split_points.alias("cuts")
        )

    def update_state(state: Column, segment: Column) -> Column:
        offset = state["offset"] + octet_length(segment)
        depth = state["depth"]
        split_points = state["cuts"]
        is_open = segment.rlike(r"[\[{]\z")
        is_close = segment.rlike(r"[\]}]\z")
        updated = when(
            is_open & (depth == _MAX_SAFE_DEPTH), array_append(split_points, offset - 1)
        )
        updated = updated.when(
            is_close & (depth == _MAX_SAFE_DEPTH + 1),
            array_append(split_points, offset),
        )
        depth = depth + is_open.cast("int") - is_close.cast("int")
        return make_state(offset, depth, updated.otherwise(split_points))

    def split_at(split_points: Column) -> Column:
        data = marked.cast("binary")
        bounds = array_prepend(split_points, 0), array_append(
            split_points, length(data)
        )
        return zip_with(
            *bounds, lambda start, end: substr(data, start + 1, end - start)
        )

    def mask_segment(segment: Column, index: Column) -> Column:
        text = segment.cast("string")
        probe = _parse(
            concat(lit('{"":'), text, lit(f',"{_SENTINEL}":1}}')),
            _SENTINEL_OBJECT_SCHEMA,
        )
        is_valid = let(
            probe, lambda parsed: parsed["error"].isNull() & (parsed[_SENTINEL] == 1)
        )
        encoded = translate(
            base64(translate(text, "\r\n", "").cast("binary")), "\r\n", ""
        )
        quoted = concat(lit(f'"{_DEEP_VALUE_MARKER}'), encoded, lit('"'))
        return when((index % 2 == 1) & is_valid, quoted).otherwise(text)

    initial_state = make_state(lit(0), lit(0), array().cast("array<int>"))
    final_state = aggregate(
        regexp_extract_all(marked, lit(_NEXT_BRACKET_PATTERN), 0),
        initial_state,
        update_state,
    )
    return array_join(transform(let(final_state["cuts"], split_at), mask_segment), "")


def _unmask(marked: Column) -> Column:
    """Restore masked deep values and long names. No other string starts with their markers."""

    def decode_segment(segment: Column, index: Column) -> Column:
        encoded = substring_index(segment, '"', 1)
        decoded = concat(
            unbase64(encoded).cast("string"), substr(segment, length(encoded) + 2)
        )
        return when(index > 0, decoded).otherwise(segment)

    def restore(text: Column) -> Column:
        values_restored = array_join(
            transform(split(text, f'"{_DEEP_VALUE_MARKER}'), decode_segment), ""
        )
        all_restored = regexp_replace(
            values_restored, f'"{_LONG_NAME}":("[^"]*+"),"{_ITS_VALUE}"', "$1"
        )
        has_markers = text.contains(f'"{_DEEP_VALUE_MARKER}') | text.contains(
            f'"{_LONG_NAME}'
        )
        return when(has_markers, all_restored).otherwise(text)

    return let(marked, restore)


def _normalize_escaped_quotes(text: Column) -> Column:
    """Rewrite escaped quotes as Unicode escapes, so every remaining quote delimits a string."""
    normalized = _replace(_replace(text, "\\\\", "\\u005c"), '\\"', "\\u0022")
    return when(text.contains('\\"'), normalized).otherwise(text)


def _replace(text: Column, old: str, new: str) -> Column:
    return replace(text, lit(old), lit(new))
