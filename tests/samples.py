"""Small test datasets with many data quality problems.

All names, card numbers and addresses are synthetic, and payloads and files are corrupted on
purpose. Values are drawn from small pools to make key collisions frequent.
"""

import json
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from docloom.customers.documents import COLLECTIONS
from docloom.customers.tables import SOURCE_TABLES
from docloom.sources.archive import JSON_FILES
from docloom.words.model import BATCHES, WORDS

ARRIVAL_TIME = datetime(2024, 11, 3, 1, 30)
LONG_NOTE_PREFIX = "s" * 849 + "😀"

FIRST_NAMES = ["Ann", "ANN", "Émile", ""]
LAST_NAMES = ["Lee", "Le", "Lea", "lee", "𠀋ee", "Leee", "", "Long" * 11]
ADDRESSES = [
    "1 Test Lane",
    "1 test lane,",
    "2 Ørn Row",
    "3 Mill Way",
    "4 Far Road " * 20,
    "",
]
COUNTIES = ["Ashire", "Bshire", "c" * 30, "c" * 31]
NOTES = [
    "Paid",
    "paid",
    "",
    '["a"]',
    "Two\nlines",
    LONG_NOTE_PREFIX,
    LONG_NOTE_PREFIX + "a",
    LONG_NOTE_PREFIX + "b",
]
NOTES += ["t" * 850, "t" * 4000, "t" * 4001, "u" * 4001, "u" * 900]
CARD_NUMBERS = ["0001", "0002", "0003", "0" * 21, ""]
EMAILS = ["a@example.test", "A@example.test", "b@example.test", "c" * 45]
PHONE_NUMBERS = ["+999 1", "+999 2", "+999 3" * 5]
VALID_DATES = [
    "2020-02-29",
    "2024-03-10T02:30:00",
    "2024-06-30",
    "2024-07-01T10:00:00.25",
]
INVALID_DATES = [
    "2021-02-29",
    "",
    "31/12/2019",
    "2020-01-01 10:00:00",
    "2020-01-01T10:00:00Z",
]
REGIONS = ["Ambrelow", "AMBRELOW", "Ambrelow ", "Kelvath\xa0", "N.E. Thessock", "Île"]
WORD_POOL = ["Ulo", "ULO ", "Tevi", "", " ", 'q"\\\n', "😀" * 25]


def make_customer_document(first="Ann", last="Lee", **arrays) -> dict:
    """Build a customer document with all required fields."""
    name = {"First Name": first, "Last Name": last}
    return {"Full Name": f"{first} {last}", "Name": name, **arrays}


def collection(collection_id, first_person_id, documents) -> dict:
    return {
        "collection_id": collection_id,
        "received_at": ARRIVAL_TIME,
        "first_person_id": first_person_id,
        "payload": json.dumps(documents),
    }


def make_flat_batch(batch_id, region, words, sent_at=None) -> dict:
    """Build a flat batch record from (number, word) pairs."""
    payload = json.dumps([{"number": number, "word": word} for number, word in words])
    return {
        "batch_id": batch_id,
        "shape": "flat",
        "region": region,
        "sent_at": sent_at,
        "received_at": ARRIVAL_TIME,
        "payload": payload,
    }


def generate_dirty_tables(seed: int = 7) -> dict[str, list[dict]]:
    return _DirtyDataGenerator(seed).tables()


def write_data_folder(data_dir, tables) -> str:
    """Write each table's records to a Parquet file. Omitted tables are written empty."""
    for table in (COLLECTIONS, BATCHES, JSON_FILES, WORDS, *SOURCE_TABLES):
        arrow_table = pa.Table.from_pylist(
            tables.get(table.name, []), to_arrow_schema(table.schema)
        )
        stored_columns = [field.name for field in table.fields if not field.computed]
        pq.write_table(
            arrow_table.select(stored_columns), data_dir / f"{table.name}.parquet"
        )
    return str(data_dir)


class _DirtyDataGenerator(random.Random):
    def tables(self) -> dict[str, list[dict]]:
        batches = [self.batch(3 * index) for index in range(150)]
        keys = sorted({(self.randint(-2, 14), self.choice(REGIONS)) for _ in range(30)})
        keys += [(-100, "Île"), (-101, "Île"), (999, "Île"), (2**53 + 1, "Île")]
        return {
            "customer_collections": [self.collection(7 * index) for index in range(50)],
            "word_batches": batches + self.sample(batches, 20),
            "json_files": [self.file(index) for index in range(40)],
            "counting_words": [
                {"number": number, "region": region, "word": self.choice(WORD_POOL)}
                for number, region in keys
            ],
            **self.stored_customers(),
        }

    def damaged(self, properties: dict) -> dict:
        """Randomly drop properties, swap the case of their names or change their value types."""
        result = {}
        for name, value in properties.items():
            roll = self.random()
            if roll < 0.03:
                result[name] = self.choice([None, ["x"], {"y": 1}, 7, True, "[{}]"])
            elif roll < 0.04:
                result[name.swapcase()] = value
            elif roll > 0.05:
                result[name] = value
        return result

    def entries(self, factory, max_count=3):
        items = [self.damaged(factory()) for _ in range(self.randint(0, max_count))]
        if items and self.random() < 0.15:
            return items[0]
        if self.random() < 0.08:
            items.insert(0, self.choice([None, 0, "text", [factory()]]))
        return items + items[: self.randint(0, 1)]

    def day(self) -> str:
        return self.choice(INVALID_DATES if self.random() < 0.1 else VALID_DATES)

    def document(self) -> dict:
        name = {
            "Title": self.choice([None, "Dr", "", "Professor Dr"]),
            "First Name": self.choice(FIRST_NAMES),
            "Middle Name": self.choice([None, "M"]),
            "Last Name": self.choice(LAST_NAMES),
            "Suffix": self.choice([None, "Jr"]),
        }

        def make_address():
            return {
                "type": self.choice(["Home", "Residential", "Residents", ""]),
                "Full Address": self.choice(ADDRESSES),
                "County": self.choice(COUNTIES),
                "Dates": self.entries(
                    lambda: {"Moved In": self.day(), "Moved Out": self.day()}
                ),
            }

        def make_card():
            return {
                "ValidFrom": self.day(),
                "ValidTo": self.day(),
                "CardNumber": self.choice(CARD_NUMBERS),
                "CVC": self.choice(["007", 7, "1234"]),
            }

        def make_email():
            return {
                "EmailAddress": self.choice(EMAILS),
                "StartDate": self.day(),
                "EndDate": None,
            }

        def make_phone():
            return {
                "TypeOfPhone": self.choice(["Home", "home", "", None]),
                "DiallingNumber": self.choice([*PHONE_NUMBERS, None]),
                "Dates": self.entries(
                    lambda: {"From": self.day(), "To": self.day()}, 2
                ),
            }

        return {
            "Full Name": "Ann Lee " * self.randint(1, 5),
            "Name": self.damaged(name),
            "Addresses": self.entries(make_address),
            "Cards": self.entries(make_card),
            "EmailAddresses": self.entries(make_email),
            "Notes": self.entries(
                lambda: {"Text": self.choice(NOTES), "Date": self.day()}
            ),
            "Phones": self.entries(make_phone),
            "a/b~c": {"": [[], {}, [False, 7.5]]},
        }

    def payload(self, value) -> str | None:
        text = json.dumps(
            value, ensure_ascii=self.random() < 0.5, indent=self.choice([None, 1])
        )
        malformed = [None, "", " ", "7", "<html>", text[:-1], text + "]", f"['{text}']"]
        return self.choice(malformed) if self.random() < 0.12 else text

    def times(self) -> dict:
        sent_at = ARRIVAL_TIME - timedelta(hours=self.choice([0, 24, 25, 500]))
        return {
            "sent_at": self.choice([None, sent_at, sent_at]),
            "received_at": ARRIVAL_TIME,
        }

    def collection(self, collection_id: int) -> dict:
        return {
            "collection_id": collection_id,
            "sender": self.choice([None, "north", "North"]),
            "first_person_id": self.choice([0, 0, 1, 4, 9, 13, 20]),
            "payload": self.payload(self.entries(self.document, 6)),
            **self.times(),
        }

    def word(self) -> dict:
        number = self.randint(0, 12)
        word = self.choice([*WORD_POOL, None])
        return {"number": self.choice([number, str(number)]), "word": word}

    def region_document(self) -> dict:
        return {"region": self.choice(REGIONS), "sequence": self.entries(self.word, 4)}

    def batch(self, batch_id: int) -> dict:
        shape = self.choice(["flat", "nested"])
        content = self.entries(self.word if shape == "flat" else self.region_document)
        return {
            "batch_id": batch_id,
            "shape": shape,
            "region": self.choice([*REGIONS, *REGIONS, None, "r" * 40, "r" * 41]),
            "payload": self.payload(content),
            **self.times(),
        }

    def file(self, file_id: int) -> dict:
        kind = self.choice(["words", "words", "customers"])
        content = self.entries(
            self.region_document if kind == "words" else self.document
        )
        text = self.choice(["", "\ufeff"]) + json.dumps(content, ensure_ascii=False)
        encoded = text.encode("utf-16-le")
        corrupted = [
            b"",
            encoded[:-1],
            encoded[:-2],
            text.encode(),
            text.encode("utf-16-be"),
        ]
        return {
            "file_id": file_id,
            "file_path": "inbox/export.json",
            "file_kind": kind,
            "received_at": ARRIVAL_TIME,
            "file_bytes": (
                corrupted[file_id // 7 % len(corrupted)]
                if file_id % 7 == 0
                else encoded
            ),
        }

    def stored_customers(self) -> dict[str, list[dict]]:
        timestamps = [
            None,
            datetime(2020, 2, 29),
            datetime(2024, 6, 30),
            datetime(2024, 3, 10, 2, 30),
        ]
        dates = [date(2020, 2, 29), date(2024, 6, 30)]
        person_ids = [None, *range(12), 0, 0, 0, 0, 21]
        addresses = [*ADDRESSES[:2], ADDRESSES[0], " ,", None, "9 Old Street"]

        def make_records(id_column: str, count: int, **pools) -> list[dict]:
            sampled = (
                {name: self.choice(pools[name]) for name in pools} for _ in range(count)
            )
            audit_fields = {"modified_date": datetime(2020, 1, 1)}
            return [
                {id_column: index, **audit_fields, **values}
                for index, values in enumerate(sampled)
            ]

        def deduplicate(records: list[dict], *key: str) -> list[dict]:
            return list(
                {
                    tuple(record[name] for name in key): record for record in records
                }.values()
            )

        period = {
            "person_id": person_ids,
            "start_date": timestamps,
            "end_date": [None, *timestamps[:3]],
        }
        names = {
            "first_name": FIRST_NAMES[:2],
            "last_name": LAST_NAMES[:-1],
            "title": [None, ""],
        }
        notes = ["Paid", "Unused", LONG_NOTE_PREFIX + "a", None]
        card = {
            "card_number": CARD_NUMBERS[:2] + [""],
            "valid_from": dates,
            "valid_to": dates,
        }
        abode = {"address_id": [None, 0, 0, 1, 2, 4, 30], "type_of_address": ["Home"]}
        phone = {
            "type_of_phone": ["Home", None],
            "dialling_number": [None] * 6 + PHONE_NUMBERS[:1],
        }
        note_person = {
            "person_id": person_ids,
            "note_id": [None, *range(14)],
            "insertion_date": timestamps[1:],
        }
        return {
            "person": make_records("person_id", 11, **names),
            "address": [
                {
                    **record,
                    "full_address": addresses[record["address_id"] % len(addresses)],
                }
                for record in make_records(
                    "address_id", 9, county=[None, *COUNTIES[:2]]
                )
            ],
            "abode": make_records("abode_id", 90, **abode, **period),
            "phone": make_records("phone_id", 40, **phone, **period),
            "note": deduplicate(
                make_records("note_id", 12, note=notes, insertion_date=timestamps[1:]),
                "note",
            ),
            "note_person": deduplicate(
                make_records("note_customer_id", 50, **note_person), *note_person
            ),
            "credit_card": deduplicate(
                make_records(
                    "credit_card_id", 8, person_id=person_ids, **card, cvc=["007"]
                ),
                "person_id",
                "card_number",
            ),
            "email_address": make_records(
                "email_id",
                6,
                person_id=person_ids,
                email_address=EMAILS[:3],
                start_date=dates,
            ),
        }
