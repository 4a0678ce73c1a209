"""Flatten and profile arbitrarily nested JSON without a schema.

Built-in functions only reach a fixed depth per pass over the data, so each document is traversed
in Python, on Arrow batches. Spark validates and splits the collections beforehand, and does all
grouping afterwards.
"""

import json
import sys
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from docloom.functions.json_values import Json

# Pickle the helpers by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ROWS_PER_BATCH = 50_000

# Numbers are decoded as the bytes of their source text to preserve their original formatting.
_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bytes: "number",
    bool: "boolean",
    type(None): "null",
}


def flatten(elements: DataFrame) -> DataFrame:
    """Flatten each `element` into one row per JSON value, with its RFC 6901 pointer."""
    passthrough_schema = elements.drop("element").schema
    value_schema = DataType.fromDDL(
        "pointer string, depth int, json_type string, scalar_text string, child_count int"
    )
    arrow_schema = to_arrow_schema(value_schema)

    def flatten_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source_indices, rows = [], []
            for index, text in enumerate(batch["element"].to_pylist()):
                value_rows = _values(_decode_json(text))
                rows += value_rows
                source_indices += [index] * len(value_rows)
                if len(rows) >= _ROWS_PER_BATCH or index == len(batch) - 1:
                    passthrough_cols = (
                        batch.drop_columns(["element"]).take(source_indices).columns
                    )
                    columns = passthrough_cols + _to_arrow(rows, arrow_schema)
                    yield pa.record_batch(
                        columns, passthrough_schema.names + value_schema.names
                    )
                    source_indices, rows = [], []

    return _serialize_elements(elements).mapInArrow(
        flatten_batches, StructType(passthrough_schema.fields + value_schema.fields)
    )


def count_paths(elements: DataFrame, time_col: str) -> DataFrame:
    """Count `occurrences` and `documents` for each path (such as `$.a[].b`) and JSON type.

    `first` and `last` are the minimum and maximum of `time_col` over those documents.
    """
    ddl = "path string, json_type string, occurrences bigint, documents bigint"
    time_type = elements.schema[time_col].dataType
    output_schema = DataType.fromDDL(ddl).add("first", time_type).add("last", time_type)
    arrow_schema = to_arrow_schema(output_schema)

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by(time_col, null_placement="at_start")
            occurrences, documents, first, last = Counter(), Counter(), {}, {}
            for text, timestamp in zip(
                batch["element"].to_pylist(), batch[time_col].to_pylist()
            ):
                typed_paths = _extract_paths(_decode_json(text))
                seen = dict.fromkeys(typed_paths, timestamp)
                occurrences.update(typed_paths)
                documents.update(seen.keys())
                last.update(seen)
                if timestamp is not None:
                    first.update((key, timestamp) for key in seen if key not in first)
            rows = [
                (*key, occurrences[key], documents[key], first.get(key), last[key])
                for key in last
            ]
            yield pa.record_batch(_to_arrow(rows, arrow_schema), output_schema.names)

    partial_counts = _serialize_elements(
        elements.select(time_col, "element")
    ).mapInArrow(count_per_batch, output_schema)
    return partial_counts.groupBy("path", "json_type").agg(
        F.sum("occurrences").alias("occurrences"),
        F.sum("documents").alias("documents"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )


def _serialize_elements(elements: DataFrame) -> DataFrame:
    return elements.withColumn("element", Json(col("element")).serialized())


def _decode_json(text: str):
    """Decode JSON, falling back to the pure-Python scanner for deeply nested input.

    The C scanner has a fixed depth limit, whereas the Python scanner's limit can be raised.
    """
    decoder = json.JSONDecoder(parse_int=str.encode, parse_float=str.encode)
    try:
        return decoder.decode(text)
    except RecursionError:
        sys.setrecursionlimit(max(sys.getrecursionlimit(), 2 * len(text)))
        decoder.scan_once = json.scanner.py_make_scanner(decoder)
        return decoder.decode(text)


def _values(root) -> list[tuple]:
    rows, stack = [], [("", 0, root)]
    while stack:
        pointer, depth, value = stack.pop()
        json_type = _JSON_TYPES[type(value)]
        text = child_count = None
        if json_type == "string":
            text = value
        elif json_type == "object":
            child_count = len(value)
            for name, child in value.items():
                escaped_name = name.replace("~", "~0").replace("/", "~1")
                stack.append((f"{pointer}/{escaped_name}", depth + 1, child))
        elif json_type == "array":
            child_count = len(value)
            stack += [
                (f"{pointer}/{i}", depth + 1, child) for i, child in enumerate(value)
            ]
        elif json_type == "number":
            text = value.decode()
        elif json_type == "boolean":
            text = "true" if value else "false"
        rows.append((pointer, depth, json_type, text, child_count))
    return rows


def _extract_paths(root) -> list[tuple]:
    typed_paths, stack = [], [("$", root)]
    while stack:
        path, value = stack.pop()
        json_type = _JSON_TYPES[type(value)]
        typed_paths.append((path, json_type))
        if json_type == "object":
            stack += [(f"{path}.{name}", child) for name, child in value.items()]
        elif json_type == "array":
            stack += [(f"{path}[]", child) for child in value]
    return typed_paths


def _to_arrow(rows: list[tuple], schema: pa.Schema) -> list[pa.Array]:
    """Convert rows to Arrow columns. As in Spark, an unpaired surrogate becomes '?'."""
    columns = []
    for field, values in zip(schema, zip(*rows, strict=True), strict=True):
        try:
            columns.append(pa.array(values, field.type))
        except UnicodeEncodeError:
            encoded = [text and text.encode(errors="replace") for text in values]
            columns.append(pa.array(encoded, field.type))
    return columns
