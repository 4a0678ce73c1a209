"""Data profiling of a collection backlog, for sizing a load and choosing its schema.

Each profile scans the JSON once and shuffles only partial aggregates or sketches.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    length,
    lit,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)

from docloom.customers import documents as doc
from docloom.customers.model import CUSTOMERS
from docloom.customers.tables import NOTE_PREFIX_LENGTH
from docloom.functions.arrays import let
from docloom.functions.json_values import Json
from docloom.operators import shred, tree
from docloom.operators.reshape import group_by_with_empty_groups
from docloom.plans.shapes import Array, Scalar, Text, all_scalars, prune_shape

# Free-text properties in the schema, whose lengths determine the column widths.
MEASURED_COLUMNS = (
    "full_name",
    "title",
    "first_name",
    "last_name",
    "type_of_address",
    "full_address",
    "county",
    "email_address",
    "dialling_number",
    "note",
)

_HLL_BITS = 14
_MAX_TRACKED_NOTES = 4_000
_SKETCH_MERGE_PARTITIONS = 512


def profile_paths(collections: DataFrame) -> DataFrame:
    """Count each JSON path and type, declared or not, with its first and last received times."""
    path_counts = tree.count_paths(shred.split(collections), "received_at")
    return path_counts.withColumnsRenamed(
        {"first": "first_received", "last": "last_received"}
    )


def altered_values(collections: DataFrame) -> DataFrame:
    """Return each value that shredding truncates or coerces to null, with its original JSON."""

    def describe_alteration(scalar: Scalar, value: Json) -> Column:
        def build_row_if_altered(outcome: Column) -> Column:
            name = lit(scalar.name).alias("property")
            source_json = value.serialized()
            row = struct(name, outcome.alias("outcome"), source_json.alias("delivered"))
            return when(outcome != "kept", row)

        return let(_coercion_outcome(scalar, value), build_row_if_altered)

    alterations = shred.map_scalars(
        doc.CUSTOMER, Json(col("element")), describe_alteration
    )
    altered_rows = inline(array_compact(alterations))
    return shred.split(collections).select(
        "collection_id", "doc_position", altered_rows
    )


def coercion_audit(collections: DataFrame) -> DataFrame:
    """Count the values that shredding preserves, truncates or nulls, per declared property."""

    def describe_outcome(scalar: Scalar, value: Json) -> Column:
        outcome = _coercion_outcome(scalar, value).alias("outcome")
        return struct(lit(scalar.name).alias("property"), outcome)

    outcome_array = shred.map_scalars(
        doc.CUSTOMER, Json(col("element")), describe_outcome
    )
    outcomes = shred.split(collections).select(inline(outcome_array))
    declared_properties = [scalar.name for scalar in all_scalars(doc.CUSTOMER)]
    return group_by_with_empty_groups(outcomes, "property", declared_properties).agg(
        count("outcome").alias("occurrences"),
        *(
            count_if(col("outcome") == label).alias(label)
            for label in ("lost", "cut", "kept")
        ),
    )


def length_percentiles(collections: DataFrame) -> DataFrame:
    """Compute length percentiles of the free-text properties before truncation.

    Percentiles come from a histogram with one bin per length. It is as compact as a quantile
    sketch, cheaper to build, and exact.
    """

    def measure_length(scalar: Scalar, value: Json) -> Column:
        char_count = when(value.json_type() == "string", length(value.text()))
        return struct(lit(scalar.name).alias("property"), char_count.alias("length"))

    shape = prune_shape(doc.CUSTOMER, MEASURED_COLUMNS)
    histogram = (
        shred.split(collections)
        .select(inline(shred.map_scalars(shape, Json(col("element")), measure_length)))
        .filter(col("length").isNotNull())
        .groupBy("property", "length")
        .count()
    )
    property_window = Window.partitionBy("property")
    cumulative_share = F.sum("count").over(property_window.orderBy("length")) / F.sum(
        "count"
    ).over(property_window)
    percentiles = (
        F.min(when(col("share") >= percent / 100, col("length"))).alias(f"p{percent}")
        for percent in (50, 90, 99)
    )
    return (
        histogram.withColumn("share", cumulative_share)
        .groupBy("property")
        .agg(
            F.sum("count").alias("occurrences"),
            F.max("length").alias("max_length"),
            *percentiles,
        )
    )


def distinct_key_estimates(collections: DataFrame) -> DataFrame:
    """Estimate the distinct key count per table with HyperLogLog (standard error under 1%)."""

    def hash_key(name: str, *key_cols: Column | str) -> Column:
        return struct(
            lit(name).alias("key_name"), xxhash64(*key_cols).alias("key_hash")
        )

    def hash_entries(
        array: Array, column: str, key_fn: Callable[[Column], Column]
    ) -> Column:
        return transform(array_compact(col(array.column)[column]), key_fn)

    def hash_person_entries(name: str, array: Array, column: str) -> Column:
        return hash_entries(
            array, column, lambda value: hash_key(name, "person_id", value)
        )

    def hash_note_prefix(text: Column) -> Column:
        return hash_key("note", text.substr(1, NOTE_PREFIX_LENGTH))

    keys_by_table = {
        "person": F.array(hash_key("person", "person_id")),
        "address": hash_entries(
            doc.ADDRESSES, "full_address", lambda address: hash_key("address", address)
        ),
        "note": hash_entries(doc.NOTES, "note", hash_note_prefix),
        "note_person": hash_person_entries("note_person", doc.NOTES, "note"),
        "credit_card": hash_person_entries("credit_card", doc.CARDS, "card_number"),
        "email_address": hash_person_entries(
            "email_address", doc.EMAILS, "email_address"
        ),
        "phone": hash_person_entries("phone", doc.PHONES, "dialling_number"),
    }
    model = CUSTOMERS.reading(
        "note", *(contact_type.column for contact_type in doc.ALL_CONTACTS)
    )
    hashes = model.complete_documents(collections).select(
        inline(concat(*keys_by_table.values()))
    )
    return group_by_with_empty_groups(hashes, "key_name", keys_by_table).agg(
        count("key_hash").alias("occurrences"),
        hll_sketch_estimate(hll_sketch_agg("key_hash", _HLL_BITS)).alias(
            "distinct_estimate"
        ),
    )


def standard_notes(collections: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Find texts that make up at least `min_share` of all notes, using a frequent-items sketch.

    The count error is under 0.1% of all notes, so the default threshold includes every text with
    a 1% share and excludes any with 0.5%. Per-task sketches are merged in two stages so that no
    single task has to merge them all.
    """
    documents = CUSTOMERS.reading("note").complete_documents(collections)
    notes = documents.select(explode(array_compact("notes.note")).alias("note"))
    partial_sketches = (
        notes.withColumn("merger", spark_partition_id() % _SKETCH_MERGE_PARTITIONS)
        .groupBy("merger")
        .agg(
            expr(f"approx_top_k_accumulate(note, {_MAX_TRACKED_NOTES})").alias(
                "sketch"
            ),
            count("*").alias("notes"),
        )
    )
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_NOTES})").alias("sketch"),
        F.sum("notes").alias("total_notes"),
    )
    top_notes = expr(f"approx_top_k_estimate(sketch, {_MAX_TRACKED_NOTES})")
    return merged_sketch.select(
        inline(top_notes).alias("note", "estimated_count"), "total_notes"
    ).filter(col("estimated_count") >= min_share * col("total_notes"))


def _coercion_outcome(scalar: Scalar, value: Json) -> Column:
    """Classify a value as 'kept', 'cut' (truncated) or 'lost' (coerced to null).

    The result is null if the value is missing or JSON null.
    """
    if isinstance(scalar, Text) and scalar.width:
        is_truncated = length(value.text()) > scalar.width
        parsed_outcome = get(lit(["kept", "cut"]), is_truncated.cast("int"))
    else:
        parsed_outcome = when(scalar.read(value).isNotNull(), "kept")
    return coalesce(parsed_outcome, when(value.is_present(), "lost"))
