"""Denormalize the relational tables into one JSON document per person."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, struct

from docloom.customers import documents as doc
from docloom.customers.tables import DETAIL_TABLES
from docloom.operators.joins import salted_join
from docloom.operators.render import (
    concat_json_entries,
    render_json,
    render_with_json_arrays,
)
from docloom.operators.reshape import union_all
from docloom.operators.skew import HotKeys, find_hot_keys
from docloom.plans.shapes import Array

# Spark's size limit for a single value.
MAX_DOCUMENT_BYTES = 2**31 - 2**20
_PERSON_KEY = ["person_id"]
_PHONE_KEY = ["type_of_phone", "dialling_number"]


def build_customer_documents(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Build one importable JSON `document` per person, with entry counts for its arrays.

    Values are not truncated, and entries are ordered by row id. Rows without a stored person and
    references to missing addresses or notes are excluded. Entries are serialized before they are
    aggregated, and all arrays are grouped by the same key, so the final joins need no extra
    shuffle. Raises `ValueError` if a document would exceed Spark's size limit for a single value.
    """
    table_names = [table.name for table in DETAIL_TABLES.values()]
    detail_dfs = {
        name: tables[name].filter("person_id IS NOT NULL") for name in table_names
    }
    hot_keys = find_hot_keys(
        union_all(df.select(_PERSON_KEY) for df in detail_dfs.values()), _PERSON_KEY
    )
    address_df = tables["address"].select("address_id", "full_address", "county")
    abode_df = salted_join(detail_dfs["abode"], address_df, ["address_id"])
    abode_df = abode_df.withColumn("periods", F.array(struct("start_date", "end_date")))
    note_links_df = detail_dfs["note_person"].withColumnRenamed(
        "insertion_date", "note_date"
    )
    notes_df = salted_join(
        note_links_df, tables["note"].select("note_id", "note"), ["note_id"]
    )
    entries = {
        doc.ADDRESSES: _render_entries(abode_df, doc.ADDRESSES, "abode_id"),
        doc.CARDS: _render_entries(
            detail_dfs["credit_card"], doc.CARDS, "credit_card_id"
        ),
        doc.EMAILS: _render_entries(
            detail_dfs["email_address"], doc.EMAILS, "email_id"
        ),
        doc.NOTES: _render_entries(notes_df, doc.NOTES, "note_customer_id"),
    }
    phone_periods_df = _render_entries(
        detail_dfs["phone"], doc.PHONE_PERIODS, "phone_id", *_PHONE_KEY
    )
    if hot_keys:
        _check_sizes([*entries.values(), phone_periods_df], hot_keys)
    entries[doc.PHONES] = concat_json_entries(
        phone_periods_df, _PERSON_KEY + _PHONE_KEY, hot_keys
    ).select(
        *_PERSON_KEY,
        "id",
        render_with_json_arrays(
            doc.PHONES.members, {doc.PHONE_PERIODS: col("json")}
        ).alias("json"),
        lit(1).alias(doc.PHONES.column),
        col(doc.PHONE_PERIODS.column).alias("phone_periods"),
    )

    person_df, json_cols = tables["person"], {}
    for array, df in entries.items():
        aggregated_df = concat_json_entries(df, _PERSON_KEY, hot_keys).drop("id")
        person_df, json_cols[array] = (
            person_df.join(aggregated_df, _PERSON_KEY, "left"),
            aggregated_df["json"],
        )
    count_cols = [*(array.column for array in entries), "phone_periods"]
    document = render_with_json_arrays(doc.CUSTOMER, json_cols).alias("document")
    return person_df.select(*_PERSON_KEY, document, *count_cols).fillna(0, count_cols)


def _render_entries(
    df: DataFrame, array: Array, id_column: str, *extra_cols: str
) -> DataFrame:
    return df.select(
        *_PERSON_KEY,
        *extra_cols,
        col(id_column).alias("id"),
        render_json(array.members).alias("json"),
        lit(1).alias(array.column),
    )


def _check_sizes(entries: Iterable[DataFrame], hot_keys: HotKeys) -> None:
    json_df = union_all(
        df.filter(hot_keys.contains_row()).select(*_PERSON_KEY, "json")
        for df in entries
    )
    sizes_df = json_df.groupBy(_PERSON_KEY).agg(
        F.sum(octet_length("json") + 1).alias("size")
    )
    if oversized := sizes_df.filter(col("size") > MAX_DOCUMENT_BYTES).first():
        raise ValueError(
            f"person {oversized.person_id} needs a document of {oversized.size} bytes"
        )
