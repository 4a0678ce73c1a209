"""Row-by-row Python reference implementations of the loads, used to verify the Spark results."""

import json
import re
from collections import defaultdict
from datetime import datetime


class Number(str):
    """A JSON number that preserves its source text."""


def parse_json(payload):
    def reject_constant(constant):
        raise ValueError(constant)

    return json.loads(
        payload, parse_int=Number, parse_float=Number, parse_constant=reject_constant
    )


def elements(payload) -> list | None:
    """Return the elements of a JSON collection, or None if it is malformed."""
    try:
        value = parse_json(payload)
    except (TypeError, ValueError):
        return None
    return entries(value) if isinstance(value, list | dict) else None


def decode_file(content: bytes) -> str | None:
    try:
        return content.decode("utf-16-le").removeprefix("\ufeff")
    except UnicodeDecodeError:
        return None


def entries(value) -> list:
    return (
        value if isinstance(value, list) else [value] if isinstance(value, dict) else []
    )


def get(value, name):
    return value.get(name) if isinstance(value, dict) else None


def text(parent, name, width=None) -> str | None:
    value = get(parent, name)
    if isinstance(value, bool):
        value = json.dumps(value)
    return str(value)[:width] if isinstance(value, str) else None


def integer(parent, name) -> int | None:
    value = text(parent, name) or ""
    is_integer = (
        re.fullmatch(r"-?(0|[1-9][0-9]*)", value) and -(2**63) <= int(value) < 2**63
    )
    return int(value) if is_integer else None


def parse_timestamp(parent, name) -> datetime | None:
    value = text(parent, name) or ""
    if not re.fullmatch(r"\d{4}-\d\d-\d\d(T\d\d:\d\d:\d\d(\.\d+)?)?", value):
        return None
    try:
        return datetime.fromisoformat(value)
    except ValueError:
        return None


def parse_day_start(parent, name) -> datetime | None:
    value = parse_timestamp(parent, name)
    return value and datetime(value.year, value.month, value.day)


def day(parent, name):
    value = parse_timestamp(parent, name)
    return value and value.date()


class CustomerDatabase:
    """The ten customer tables as lists of dicts. New addresses and notes get unique surrogate keys."""

    def __init__(self, initial_tables=None):
        self.tables = defaultdict(
            list, {name: list(rows) for name, rows in (initial_tables or {}).items()}
        )
        for name, referencing_table, column in [
            ("address_type", "abode", "type_of_address"),
            ("phone_type", "phone", "type_of_phone"),
        ]:
            referenced_values = {
                row[column] for row in self.tables[referencing_table]
            } - {None}
            self.tables[name] = [{column: value} for value in referenced_values]

    def load(self, first_person_id: int, payload: str | None) -> None:
        people = [
            (first_person_id + position, document)
            for position, document in enumerate(elements(payload) or [])
            if text(document, "Full Name") is not None
            and text(get(document, "Name"), "First Name") is not None
            and text(get(document, "Name"), "Last Name") is not None
        ]
        for person_id, document in people:
            self._load_name(person_id, document["Name"])
            self._load_notes(person_id, entries(document.get("Notes")))
            self._load_cards(person_id, entries(document.get("Cards")))
            self._load_emails(person_id, entries(document.get("EmailAddresses")))
            self._load_phones(person_id, entries(document.get("Phones")))
        self._load_addresses(people)

    def _insert(self, table_name: str, rows: list[dict], *key_cols: str) -> None:
        """Insert rows with new keys. As in a single INSERT, duplicates within `rows` are kept."""
        existing_keys = {
            tuple(row.get(column) for column in key_cols)
            for row in self.tables[table_name]
        }
        self.tables[table_name] += [
            row for row in rows if tuple(map(row.get, key_cols)) not in existing_keys
        ]

    def _load_name(self, person_id, name):
        row = {
            "person_id": person_id,
            "title": text(name, "Title", 8),
            "first_name": text(name, "First Name", 40),
            "middle_name": text(name, "Middle Name", 40),
            "last_name": text(name, "Last Name", 40),
            "suffix": text(name, "Suffix", 10),
        }
        self._insert("person", [row], "person_id")

    def _load_notes(self, person_id, note_entries):
        notes = self.tables["note"]
        for note in (text(entry, "Text") for entry in note_entries):
            if note is None or len(note) > 4000:
                continue
            if note[:850] not in {
                row["note"][:850] for row in notes if row["note"] is not None
            }:
                notes.append({"note_id": object(), "note": note})
            note_ids = [row["note_id"] for row in notes if row["note"] == note]
            links = [
                {"person_id": person_id, "note_id": note_id} for note_id in note_ids
            ]
            self._insert("note_person", links, "person_id", "note_id")

    def _load_cards(self, person_id, card_entries):
        for entry in card_entries:
            card = {
                "person_id": person_id,
                "card_number": text(entry, "CardNumber", 20),
                "valid_from": day(entry, "ValidFrom"),
                "valid_to": day(entry, "ValidTo"),
                "cvc": text(entry, "CVC", 3),
            }
            if None not in card.values():
                card["cvc"] = card["cvc"].ljust(3)
                self._insert("credit_card", [card], "person_id", "card_number")

    def _load_emails(self, person_id, email_entries):
        emails = [
            {
                "person_id": person_id,
                "email_address": text(entry, "EmailAddress", 40),
                "start_date": day(entry, "StartDate"),
                "end_date": day(entry, "EndDate"),
            }
            for entry in email_entries
            if text(entry, "EmailAddress") is not None and day(entry, "StartDate")
        ]
        self._insert("email_address", emails, "person_id", "email_address")

    def _load_phones(self, person_id, phone_entries):
        periods = [
            {
                "person_id": person_id,
                "type_of_phone": text(entry, "TypeOfPhone", 40),
                "dialling_number": text(entry, "DiallingNumber", 20),
                "start_date": parse_day_start(dates, "From"),
                "end_date": parse_day_start(dates, "To"),
            }
            for entry in phone_entries
            for dates in entries(get(entry, "Dates"))
            if text(entry, "TypeOfPhone") is not None
        ]
        for period in periods:
            self._insert("phone_type", [period], "type_of_phone")
        self._insert("phone", periods, "person_id", "dialling_number")

    def _load_addresses(self, people):
        periods = []
        for person_id, document in people:
            for entry in entries(document.get("Addresses")):
                for dates in entries(get(entry, "Dates")):
                    period = {
                        "person_id": person_id,
                        "type_of_address": text(entry, "type", 8),
                        "full_address": text(entry, "Full Address", 200),
                        "county": text(entry, "County", 40),
                        "start_date": parse_timestamp(dates, "Moved In"),
                    }
                    if None not in period.values() and len(period["county"]) <= 30:
                        periods.append(
                            {**period, "end_date": parse_timestamp(dates, "Moved Out")}
                        )
        for period in periods:
            self._insert("address_type", [period], "type_of_address")
        addresses = [
            {"address_id": object(), "full_address": full_address, "county": county}
            for full_address, county in {
                (row["full_address"], row["county"]) for row in periods
            }
        ]
        self._insert("address", addresses, "full_address")
        abodes = [
            {**period, "address_id": address["address_id"]}
            for period in periods
            for address in self.tables["address"]
            if address["full_address"] == period["full_address"]
        ]
        self._insert("abode", abodes, "person_id", "address_id")


def accepted_entries(batch: dict) -> set[tuple] | None:
    """Return a batch's distinct (number, region, word) tuples, or None if it is rejected."""
    documents = elements(batch["payload"])
    if documents is None:
        return None
    if batch["shape"] == "flat":
        records = {
            (integer(e, "number"), batch["region"], text(e, "word", 20))
            for e in documents
        }
    else:
        records = {
            (
                integer(entry, "number"),
                text(document, "region", 30),
                text(entry, "word", 30),
            )
            for document in documents
            for entry in entries(get(document, "sequence")) or [None]
        }
    if any(
        number is None or region is None or len(region) > 40
        for number, region, _ in records
    ):
        return None
    keys = [(number, region) for number, region, word in records if word is not None]
    return records if len(keys) == len(set(keys)) else None


def collect_words_from_files(files: list[dict]) -> dict[tuple, list[tuple]]:
    """Map each (number, region) to its (file_id, word) pairs from accepted files, in file order."""
    words_by_key = defaultdict(list)
    for file in sorted(files, key=lambda f: f["file_id"]):
        batch = {"shape": "nested", "payload": decode_file(file["file_bytes"])}
        if file["file_kind"] == "words":
            for number, region, word in accepted_entries(batch) or ():
                if word is not None:
                    words_by_key[number, region].append((file["file_id"], word))
    return words_by_key


def replay(batches: list[dict], existing_rows: list[dict]) -> tuple[list[tuple], dict]:
    """Return (batch_id, outcome, inserted, updated) for each batch, and the final words by key."""
    words = {(row["number"], row["region"]): row["word"] for row in existing_rows}
    outcomes = []
    for batch_id, batch in sorted({b["batch_id"]: b for b in batches}.items()):
        records = accepted_entries(batch)
        if records is None:
            outcomes.append((batch_id, "invalid", 0, 0))
        elif any(
            word is None and (number, region) not in words
            for number, region, word in records
        ):
            outcomes.append((batch_id, "null_word", 0, 0))
        else:
            incoming = {
                (number, region): word
                for number, region, word in records
                if word is not None
            }
            inserted = sum(key not in words for key in incoming)
            updated = sum(
                words.get(key, word) != word for key, word in incoming.items()
            )
            outcomes.append((batch_id, "applied", inserted, updated))
            words |= incoming
    return outcomes, words
