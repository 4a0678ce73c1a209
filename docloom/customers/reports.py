"""Reports on the stored customer tables."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    expr,
    lit,
    nullif,
    struct,
)

from docloom.customers import tables as t
from docloom.operators.joins import salted_join
from docloom.plans.tables import Table, timestamp_sql


def build_contact_sheet(tables: Mapping[str, DataFrame], as_of: datetime) -> DataFrame:
    """Return each person's address, phone, email and valid card count at a point in time.

    If several periods are active at `as_of`, use the one with the latest start date, breaking
    ties by highest ID.
    """
    as_of_ts = expr(timestamp_sql(as_of))
    is_active = (col("start_date") <= as_of_ts) & (
        col("end_date").isNull() | (col("end_date") > as_of_ts)
    )

    def get_active_value(table: Table, value_col: str) -> DataFrame:
        active_rows = tables[table.name].filter(
            is_active & col("person_id").isNotNull()
        )
        latest = F.max(struct("start_date", table.id_column, value_col))
        return active_rows.groupBy("person_id").agg(latest[value_col].alias(value_col))

    addresses = salted_join(
        get_active_value(t.ABODE, "address_id"),
        tables["address"].select("address_id", "full_address"),
        ["address_id"],
        like=tables["abode"].filter(is_active),
    )
    card_counts = (
        tables["credit_card"]
        .filter(as_of_ts.cast("date").between(col("valid_from"), col("valid_to")))
        .groupBy("person_id")
        .agg(count("*").alias("valid_cards"))
    )
    return (
        tables["person"]
        .select("person_id", "full_name")
        .join(addresses.drop("address_id"), "person_id", "left")
        .join(get_active_value(t.PHONE, "dialling_number"), "person_id", "left")
        .join(get_active_value(t.EMAIL_ADDRESS, "email_address"), "person_id", "left")
        .join(card_counts, "person_id", "left")
        .fillna(0, ["valid_cards"])
    )


def summarize_note_usage(note: DataFrame, note_person: DataFrame) -> DataFrame:
    """Return each note's link count, distinct person count, and first and last link dates.

    For the distinct count, Spark aggregates by note and person first, which mitigates skew from
    heavily shared notes.
    """
    usage = note_person.groupBy("note_id").agg(
        count("*").alias("links"),
        count_distinct("person_id").alias("people"),
        F.min("insertion_date").alias("first_linked"),
        F.max("insertion_date").alias("last_linked"),
    )
    report = note.select("note_id", "note_start").join(usage, "note_id", "left")
    return report.fillna(0, ["links", "people"])


def build_address_labels(address: DataFrame) -> DataFrame:
    """Label each address with `full_address`, falling back to its concatenated parts, then null."""
    joined_parts = concat_ws(
        ", ", "address_line1", "address_line2", "city", "post_code"
    )
    label = coalesce("full_address", nullif(joined_parts, lit("")))
    return address.select("address_id", label.alias("label"), "county")
