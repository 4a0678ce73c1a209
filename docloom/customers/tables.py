"""Definitions of the ten customer tables."""

from docloom.plans.tables import BIGINT, DATE, STRING, TIMESTAMP, Field, Table

# Notes are considered duplicates if they share a prefix of this many characters.
NOTE_PREFIX_LENGTH = 850
NAME_PARTS = ("title", "first_name", "middle_name", "last_name", "suffix")


def _id_field(name: str, entity: str) -> Field:
    return Field(
        name,
        BIGINT,
        f"Identifies the {entity}; never changes once given.",
        required=True,
    )


def _audit_timestamp_field(name: str, description: str) -> Field:
    return Field(name, TIMESTAMP, description, required=True, stamped=True)


_MODIFIED_DATE = _audit_timestamp_field(
    "modified_date", "Time of the load that last wrote the row."
)
_PERSON_FK = Field(
    "person_id", BIGINT, "The customer whose row this is.", parent="person"
)

PERSON = Table(
    "person",
    (
        _id_field("person_id", "customer"),
        Field("title", STRING, "Form of address, such as Dr.", width=8),
        Field("first_name", STRING, "Given name.", required=True, width=40),
        Field("middle_name", STRING, "Further given names or initials.", width=40),
        Field("last_name", STRING, "Family name.", required=True, width=40),
        Field("suffix", STRING, "What follows the name, such as PhD.", width=10),
        Field(
            "full_name",
            STRING,
            "The parts of the name that aren't null, joined by spaces.",
            computed=f"concat_ws(' ', {', '.join(NAME_PARTS)})",
        ),
        _MODIFIED_DATE,
    ),
    "One row per customer.",
    key=("person_id",),
    generated_key=True,
)

NOTE = Table(
    "note",
    (
        _id_field("note_id", "note"),
        Field("note", STRING, "The whole text.", width=4000),
        Field(
            "note_start",
            STRING,
            f"The first {NOTE_PREFIX_LENGTH} characters, which no other note has.",
            computed=f"left(note, {NOTE_PREFIX_LENGTH})",
        ),
        _audit_timestamp_field(
            "insertion_date", "Time of the load that brought the text."
        ),
        _MODIFIED_DATE,
    ),
    "Texts about customers. A standard text is stored once and shared by many.",
    key=("note_id",),
    generated_key=True,
    unique=(("note_start",),),
)

NOTE_PERSON = Table(
    "note_person",
    (
        _id_field("note_customer_id", "link"),
        _PERSON_FK,
        Field(
            "note_id", BIGINT, "The note that applies to the customer.", parent="note"
        ),
        _audit_timestamp_field(
            "insertion_date", "Time of the load that made the link."
        ),
        _MODIFIED_DATE,
    ),
    "Which notes apply to which customers.",
    key=("note_customer_id",),
    generated_key=True,
    unique=(("person_id", "note_id", "insertion_date"),),
)

ADDRESS_TYPE = Table(
    "address_type",
    (
        Field(
            "type_of_address", STRING, "A use, such as Home.", required=True, width=40
        ),
        _MODIFIED_DATE,
    ),
    "What a customer can use a place for.",
    key=("type_of_address",),
)

ADDRESS = Table(
    "address",
    (
        _id_field("address_id", "place"),
        Field(
            "address_line1", STRING, "House and street, where known apart.", width=60
        ),
        Field(
            "address_line2", STRING, "Flat or district, where known apart.", width=60
        ),
        Field("city", STRING, "Town, where known apart.", width=30),
        Field(
            "county",
            STRING,
            "County; too wide an area to locate a place alone.",
            width=30,
        ),
        Field("post_code", STRING, "Post code, where known apart.", width=15),
        Field(
            "full_address",
            STRING,
            "The address as one text, which loads match on.",
            width=200,
        ),
        _MODIFIED_DATE,
    ),
    "Places, whoever uses them.",
    key=("address_id",),
    generated_key=True,
    checks={
        "has_location": (
            "coalesce(address_line1, address_line2, city, post_code, full_address) IS NOT NULL"
        )
    },
)

ABODE = Table(
    "abode",
    (
        _id_field("abode_id", "period"),
        _PERSON_FK,
        Field("address_id", BIGINT, "The place.", parent="address"),
        Field(
            "type_of_address",
            STRING,
            "What it is used for.",
            width=40,
            parent="address_type",
        ),
        Field("start_date", TIMESTAMP, "When the customer moved in."),
        Field(
            "end_date",
            TIMESTAMP,
            "When the customer moved out; null while still there.",
        ),
        _MODIFIED_DATE,
    ),
    "A customer's periods at places.",
    key=("abode_id",),
    generated_key=True,
)

CREDIT_CARD = Table(
    "credit_card",
    (
        _id_field("credit_card_id", "customer's card"),
        _PERSON_FK,
        Field(
            "card_number",
            STRING,
            "As text, to keep leading zeros.",
            required=True,
            width=20,
        ),
        Field(
            "valid_from",
            DATE,
            "First day on which the card can be used.",
            required=True,
        ),
        Field(
            "valid_to", DATE, "Last day on which the card can be used.", required=True
        ),
        Field(
            "cvc",
            STRING,
            "Verification code, padded with spaces.",
            required=True,
            width=3,
        ),
        _MODIFIED_DATE,
    ),
    "Payment cards. Several customers may hold the same number.",
    key=("credit_card_id",),
    generated_key=True,
    unique=(("person_id", "card_number"),),
)

EMAIL_ADDRESS = Table(
    "email_address",
    (
        _id_field("email_id", "customer's mailbox"),
        _PERSON_FK,
        Field(
            "email_address",
            STRING,
            "As delivered, form unchecked.",
            required=True,
            width=40,
        ),
        Field("start_date", DATE, "First day of use.", required=True),
        Field("end_date", DATE, "The day its use ended; null while still in use."),
        _MODIFIED_DATE,
    ),
    "Where customers can be reached by email.",
    key=("email_id",),
    generated_key=True,
)

PHONE_TYPE = Table(
    "phone_type",
    (
        Field("type_of_phone", STRING, "A kind, such as Fax.", required=True, width=40),
        _MODIFIED_DATE,
    ),
    "The kinds of phone line.",
    key=("type_of_phone",),
)

PHONE = Table(
    "phone",
    (
        _id_field("phone_id", "period"),
        _PERSON_FK,
        Field(
            "type_of_phone", STRING, "The kind of line.", width=40, parent="phone_type"
        ),
        Field(
            "dialling_number",
            STRING,
            "As delivered, with any spaces and signs.",
            width=20,
        ),
        Field("start_date", TIMESTAMP, "When the customer got the number."),
        Field(
            "end_date",
            TIMESTAMP,
            "When the customer gave it up; null while still in use.",
        ),
        _MODIFIED_DATE,
    ),
    "A customer's periods with phone numbers.",
    key=("phone_id",),
    generated_key=True,
)

# In dependency order: parent tables come before their children.
TABLES = (
    PERSON,
    NOTE,
    NOTE_PERSON,
    ADDRESS_TYPE,
    ADDRESS,
    ABODE,
    CREDIT_CARD,
    EMAIL_ADDRESS,
    PHONE_TYPE,
    PHONE,
)
PERIOD_TABLES = (ABODE, PHONE, EMAIL_ADDRESS)

# Child tables of `person`, keyed by the name of their count column in reports.
DETAIL_TABLES = {
    "notes": NOTE_PERSON,
    "abodes": ABODE,
    "cards": CREDIT_CARD,
    "emails": EMAIL_ADDRESS,
    "phones": PHONE,
}

# Data folders don't include the lookup tables; each is derived from the table that references it.
TYPE_LOOKUPS = ((ADDRESS_TYPE, ABODE), (PHONE_TYPE, PHONE))
SOURCE_TABLES = tuple(
    table for table in TABLES if table not in (ADDRESS_TYPE, PHONE_TYPE)
)
