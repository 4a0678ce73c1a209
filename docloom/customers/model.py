"""Mapping from customer documents to the ten relational tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import length, lit, row_number, when

from docloom.customers import documents as doc
from docloom.customers import tables as t
from docloom.operators.joins import is_size_underestimated, salted_join
from docloom.operators.merge import KeepPolicy
from docloom.plans.models import DocumentModel, Feed, Load, Lookup

NOTE_FEED = Feed(
    (doc.NOTES,),
    {"no_note": "note IS NULL", "too_long": f"length(note) > {t.NOTE['note'].width}"},
)
ADDRESS_FEED = Feed(
    (doc.ADDRESSES, doc.ADDRESS_PERIODS),
    {"county_too_long": f"length(county) > {t.ADDRESS['county'].width}"},
)
CARD_FEED = Feed((doc.CARDS,))
EMAIL_FEED = Feed((doc.EMAILS,))
PHONE_FEED = Feed(
    (doc.PHONES, doc.PHONE_PERIODS), {"no_type_of_phone": "type_of_phone IS NULL"}
)


def _flag_note_prefix_conflicts(incoming: DataFrame, notes: DataFrame) -> DataFrame:
    """Flag incoming notes that were skipped because a different note has the same prefix.

    A note shorter than the prefix length equals its own prefix, so only long notes can conflict.
    """
    is_long = length("note") >= t.NOTE_PREFIX_LENGTH
    incoming = incoming.filter(is_long)
    existing = notes.filter(is_long).select("note")
    conflicts = salted_join(
        incoming,
        existing,
        ["note"],
        "left_anti",
        shuffle=is_size_underestimated(existing),
    )
    return conflicts.withColumn("reason", lit("start_taken"))


def _flag_duplicate_cards(incoming: DataFrame, _cards: DataFrame) -> DataFrame:
    card_window = Window.partitionBy("collection_id", "doc_position", "card_number")
    is_duplicate = row_number().over(card_window.orderBy("entry_position")) > 1
    return incoming.withColumn("reason", when(is_duplicate, "repeated_card"))


CUSTOMERS = DocumentModel(
    name="customer",
    shape=doc.CUSTOMER,
    document_id="person_id",
    first_id="first_person_id",
    tables=t.TABLES,
    loads=(
        Load(t.PERSON, Feed(), match_on=("person_id",)),
        Load(
            t.NOTE,
            NOTE_FEED,
            match_on=("note_start",),
            passed_over=_flag_note_prefix_conflicts,
        ),
        Load(
            t.NOTE_PERSON,
            NOTE_FEED,
            match_on=("person_id", "note_id"),
            lookups=(Lookup(t.NOTE, on="note"),),
        ),
        Load(t.ADDRESS_TYPE, ADDRESS_FEED, match_on=("type_of_address",)),
        Load(
            t.ADDRESS,
            ADDRESS_FEED,
            match_on=("full_address",),
            keep=KeepPolicy.FIRST_BATCH_DISTINCT,
        ),
        Load(
            t.ABODE,
            ADDRESS_FEED,
            match_on=("person_id", "address_id"),
            keep=KeepPolicy.FIRST_BATCH,
            lookups=(Lookup(t.ADDRESS, on="full_address"),),
        ),
        Load(
            t.CREDIT_CARD,
            CARD_FEED,
            match_on=("person_id", "card_number"),
            passed_over=_flag_duplicate_cards,
        ),
        Load(
            t.EMAIL_ADDRESS,
            EMAIL_FEED,
            match_on=("person_id", "email_address"),
            keep=KeepPolicy.FIRST_BATCH,
        ),
        Load(t.PHONE_TYPE, PHONE_FEED, match_on=("type_of_phone",)),
        Load(
            t.PHONE,
            PHONE_FEED,
            match_on=("person_id", "dialling_number"),
            keep=KeepPolicy.FIRST_BATCH,
        ),
    ),
)
