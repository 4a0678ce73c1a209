"""Schemas for the word table, its input batches, and their flat and nested JSON payloads."""

from docloom.plans.shapes import Array, Integer, Text
from docloom.plans.tables import BIGINT, STRING, TIMESTAMP, Field, Table

WORDS = Table(
    "counting_words",
    (
        Field("number", BIGINT, "The number that is named.", required=True),
        Field("word", STRING, "Its name there; may be empty.", required=True, width=40),
        Field("region", STRING, "Where the name is used.", required=True, width=40),
    ),
    "What each region calls each number.",
    key=("number", "region"),
)

BATCHES = Table(
    "word_batches",
    (
        Field(
            "batch_id",
            BIGINT,
            "Arrival order. Rows with one id are copies.",
            required=True,
        ),
        Field("shape", STRING, "'flat' or 'nested'.", required=True),
        Field("region", STRING, "The region of a flat batch's words."),
        Field("sent_at", TIMESTAMP, "When it was sent."),
        Field("received_at", TIMESTAMP, "When it arrived.", required=True),
        Field("payload", STRING, "A JSON collection of that shape."),
    ),
    "One request to merge words per row.",
)

REJECTED_BATCHES = Table(
    "refused_word_batches",
    (
        BATCHES["batch_id"],
        BATCHES["shape"],
        BATCHES["region"],
        Field("verdict", STRING, "Why it was refused.", required=True),
        BATCHES["payload"],
        Field(
            "file_path",
            STRING,
            "If it came as a file, its path. Its id is a hash of that.",
        ),
    ),
    "The batches and files that were refused whole, each once.",
    key=("batch_id",),
)

# Flat payload: [{"number": 1, "word": "Ulo"}, ...]. The region is supplied separately.
FLAT_ENTRY = (Integer("number"), Text("word", width=20))

# Nested payload: [{"region": "Elsmoth", "sequence": [{"number": 1, "word": "Ulo"}, ...]}, ...].
SEQUENCE = Array("sequence", "sequence", (Integer("number"), Text("word", width=30)))
NESTED_DOCUMENT = (Text("region", width=30), SEQUENCE)
