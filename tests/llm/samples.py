"""A small synthetic corpus covering every edge case that the operators specify."""

import random
from collections import namedtuple

from pyspark.sql.functions import lit

from docloom.sources.literals import literal_rows

Document = namedtuple("Document", "doc_id text lang source n_chars")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

# Names that the operators use for intermediate columns.
COLLIDING_COLUMNS = (
    "row result id row_hash text_hash hash words pieces start end length offset copies bytes block"
    " owner size live group cell place tie weight number draw quality query term calibrating a.b"
).split()

SYLLABLES = {
    "north": "th wh ing er st and ou ght".split(),
    "south": "ció ña es lla que do ar í".split(),
    "east": "ши на ков ст ель мо ра ж".split(),
}


def generate_text(seed, num_words, lang="north") -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(words)


def document(doc_id, text, lang="north", source="web") -> Document:
    return Document(doc_id, text, lang, source, None if text is None else len(text))


def edge_case_documents() -> list[Document]:
    passage = generate_text("passage", 90, "south")
    base = generate_text("base", 1500)
    texts = [
        *(
            generate_text(seed, 5 + 17 * seed, lang)
            for seed in range(8)
            for lang in SYLLABLES
        ),
        *(
            f"{generate_text(seed, 30)}\n{passage} {generate_text(-seed - 1, 30)}"
            for seed in range(100, 106)
        ),
        *(
            base,
            base,
            base.upper(),
            f"{base} more",
            f"less {base}",
            base.replace(" ", "\t "),
        ),
        *(
            None,
            None,
            "",
            " \n\t\x0b\x0c\r ",
            "one",
            "Two Words",
            "12 34 !?",
            "😀" * 300,
        ),
        "It's  they'll\n\n  we'VE 'd ''s a\xa0 b  c\x1c d\x85 é É İ ΟΔΟΣ 漢字。3.14\x00  ",
        "echo " * 400,
        "x" * 5_000,
        generate_text("long", 60_000, "east"),
    ]
    documents = [document(3 * index - 7, text) for index, text in enumerate(texts)]
    duplicate_doc = document(500, generate_text("repeated", 120))
    return [
        *documents,
        *(duplicate_doc, duplicate_doc, document(500, passage)),
        *(document(None, passage), document(None, generate_text("nameless", 80))),
        Document(None, None, None, None, None),
        Document(2**62, "no metadata", None, None, None),
    ]


def create_documents_df(spark, documents):
    """Create a three-partition DataFrame of the documents, with `COLLIDING_COLUMNS` added."""
    df = literal_rows(spark, documents, SCHEMA).coalesce(3)
    return df.select("*", *(lit(name).alias(name) for name in COLLIDING_COLUMNS))


def collect_checked(result_df) -> list:
    """Collect the result, asserting that every colliding column was passed through unchanged."""
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert result_df.columns[: 5 + len(COLLIDING_COLUMNS)] == [
        *Document._fields,
        *COLLIDING_COLUMNS,
    ]
    rows = result_df.collect()
    assert all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)
    return rows
