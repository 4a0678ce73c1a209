"""Schema definitions for incoming customer documents."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import array_compact, array_distinct, col

from docloom.plans.shapes import Array, Date, Object, PaddedText, Text, Timestamp
from docloom.plans.tables import BIGINT, STRING, TIMESTAMP, Field, Table

COLLECTIONS = Table(
    "customer_collections",
    (
        Field(
            "collection_id", BIGINT, "The page's place in arrival order.", required=True
        ),
        Field("sender", STRING, "The office that exported it."),
        Field("sent_at", TIMESTAMP, "When it was sent."),
        Field("received_at", TIMESTAMP, "When it arrived.", required=True),
        Field(
            "first_person_id",
            BIGINT,
            "The id of the document at position 0.",
            required=True,
        ),
        Field("payload", STRING, "A JSON array of customer documents."),
    ),
    "One delivered page of the customer list per row.",
    key=("collection_id",),
)

FULL_NAME = Text("Full Name", "full_name", 30, required=True)

NAME = Object(
    "Name",
    (
        Text("Title", "title", 8),
        Text("First Name", "first_name", 40, required=True),
        Text("Middle Name", "middle_name", 40),
        Text("Last Name", "last_name", 40, required=True),
        Text("Suffix", "suffix", 10),
    ),
)

ADDRESS_PERIODS = Array(
    "Dates",
    "periods",
    (
        Timestamp("Moved In", "start_date", required=True),
        Timestamp("Moved Out", "end_date"),
    ),
    position="period_position",
)

ADDRESSES = Array(
    "Addresses",
    "addresses",
    (
        Text("type", "type_of_address", 8, required=True),
        Text("Full Address", "full_address", 200, required=True),
        Text("County", "county", 40, required=True),
        ADDRESS_PERIODS,
    ),
)

CARDS = Array(
    "Cards",
    "cards",
    (
        Text("CardNumber", "card_number", 20, required=True),
        Date("ValidFrom", "valid_from", required=True),
        Date("ValidTo", "valid_to", required=True),
        PaddedText("CVC", "cvc", 3, required=True),
    ),
)

EMAILS = Array(
    "EmailAddresses",
    "emails",
    (
        Text("EmailAddress", "email_address", 40, required=True),
        Date("StartDate", "start_date", required=True),
        Date("EndDate", "end_date"),
    ),
)

NOTES = Array("Notes", "notes", (Text("Text", "note"), Timestamp("Date", "note_date")))

PHONE_PERIODS = Array(
    "Dates",
    "periods",
    (Date("From", "start_date"), Date("To", "end_date")),
    position="period_position",
)

PHONES = Array(
    "Phones",
    "phones",
    (
        Text("TypeOfPhone", "type_of_phone", 40),
        Text("DiallingNumber", "dialling_number", 20),
        PHONE_PERIODS,
    ),
)

ARRAYS = (ADDRESSES, CARDS, EMAILS, NOTES, PHONES)
CUSTOMER = (FULL_NAME, NAME, *ARRAYS)


@dataclass(frozen=True)
class ContactKind:
    """A type of contact or billing detail, read from `column` in each element of `array`."""

    name: str
    array: Array
    column: str

    def values(self) -> Column:
        """Return the distinct non-null values of this kind in a parsed document."""
        return array_distinct(array_compact(col(self.array.column)[self.column]))


ADDRESS_CONTACT = ContactKind("address", ADDRESSES, "full_address")
CARD_CONTACT = ContactKind("card", CARDS, "card_number")
EMAIL_CONTACT = ContactKind("email", EMAILS, "email_address")
PHONE_CONTACT = ContactKind("phone", PHONES, "dialling_number")

PERSONAL_CONTACTS = (CARD_CONTACT, EMAIL_CONTACT, PHONE_CONTACT)
ALL_CONTACTS = (ADDRESS_CONTACT, *PERSONAL_CONTACTS)
