"""Tests for reading and writing directories of JSON files. The corrupt files are synthetic."""

import json
from collections import Counter

from docloom.sources.json_files import (
    UNREADABLE_FILES,
    natural_order,
    file_sort_key,
    read_json_files,
    scan_files,
    write_json_arrays,
)
from docloom.sources.json_lines import write_json_lines
from docloom.sources.literals import literal_rows
from docloom.sources.queries import file_documents, scan_json_files
from tests import by_hand
from tests.support import read_records, rows

VALID_JSON_BYTES = '["é", "😀", "Ø"]'.encode("utf-16-le")
UTF16_LE_BOM = b"\xff\xfe"

# (file content, expected document count); the count is None for unreadable files.
FILE_CASES = [
    (VALID_JSON_BYTES, 3),
    (UTF16_LE_BOM + VALID_JSON_BYTES, 3),
    ("{}".encode("utf-16-le"), 1),
    (b"", None),
    (UTF16_LE_BOM, None),
    (UTF16_LE_BOM + UTF16_LE_BOM + VALID_JSON_BYTES, None),
    (VALID_JSON_BYTES + b" ", None),
    (VALID_JSON_BYTES[:-2], None),
    (b"[1] ", None),
    ("[1]".encode("utf-16-be"), None),
    ("\ufeff[1]".encode("utf-16-be"), None),
    ('["\ud83d"]'.encode("utf-16-le", "surrogatepass"), None),
    ('["\ude00\ud83d"]'.encode("utf-16-le", "surrogatepass"), None),
]


def test_scan_reports_corrupt_files_without_failing(spark, warehouse, tmp_path):
    input_dir = tmp_path / "in box" / "2024 é%+"
    input_dir.mkdir(parents=True)
    for index, (content, _) in enumerate(FILE_CASES):
        (input_dir / f"export v2-{index:03}.json").write_bytes(content)
    report_df = scan_files(read_json_files(spark, str(input_dir.parent)), warehouse)
    assert rows(
        report_df, "file_path", "byte_count", "has_bom", "document_count"
    ) == Counter(
        (
            f"2024 é%+/export v2-{index:03}.json",
            len(content),
            content.startswith(UTF16_LE_BOM),
            count,
        )
        for index, (content, count) in enumerate(FILE_CASES)
    )
    assert rows(warehouse.read(UNREADABLE_FILES), "file_path") == Counter(
        (f"2024 é%+/export v2-{index:03}.json",) for index in range(3, len(FILE_CASES))
    )


def test_natural_order_compares_digits_as_numbers(spark):
    names = [
        "2024-10-31",
        "2024-11-01",
        "north",
        "part-09",
        "part-9",
        "part-10",
        "south",
    ]
    paths_df = literal_rows(spark, zip(reversed(names)), "file_path string")
    assert [
        path for (path,) in paths_df.orderBy(file_sort_key(natural_order)).collect()
    ] == names


def test_scan_of_sample_files_matches_reference(spark, data_dir):
    expected = Counter()
    for file in read_records(data_dir, "json_files"):
        content = file["file_bytes"]
        documents = by_hand.elements(by_hand.decode_file(content))
        metadata = (
            len(content),
            content.startswith(UTF16_LE_BOM),
            documents is not None,
        )
        count = None if documents is None else len(documents)
        expected[file["file_id"], file["file_kind"], *metadata, count] += 1
    assert rows(scan_json_files(spark, data_dir)) == expected


def test_file_documents_preserves_values_and_positions(spark, dirty_dir, dirty_tables):
    files = dirty_tables["json_files"]
    text_by_file_id = {
        file["file_id"]: by_hand.decode_file(file["file_bytes"]) for file in files
    }
    actual = file_documents(spark, dirty_dir).collect()
    assert {
        (file_id, position): by_hand.parse_json(text)
        for file_id, position, text in actual
    } == {
        (file_id, position): document
        for file_id, text in text_by_file_id.items()
        for position, document in enumerate(by_hand.elements(text) or [])
    }


def test_write_json_arrays_writes_one_utf16_array_per_file(spark, tmp_path):
    documents = [{"n": index, "text": "é😀\n"} for index in range(60)]
    records = [(json.dumps(doc, ensure_ascii=False),) for doc in documents]
    output_dir = tmp_path / "out"
    write_json_arrays(
        literal_rows(spark, records, "doc string"),
        "doc",
        str(output_dir),
        file_bytes=400,
    )
    arrays = [
        json.loads(by_hand.decode_file(file.read_bytes()))
        for file in output_dir.glob("part-*")
    ]
    assert len(arrays) > 4
    assert sorted(sum(arrays, []), key=lambda doc: doc["n"]) == documents


def test_write_json_lines_embeds_documents_and_round_trips(spark, tmp_path):
    records = [('é,"doc":}', '{"doc":"😀\u2028","b":1.50}'), (None, "null")]
    output_dir = tmp_path / "out"
    df = literal_rows(spark, records, "key string, doc string")
    written_df = write_json_lines(df, "doc", str(output_dir))
    assert rows(written_df) == Counter(records)
    lines = [
        line
        for file in output_dir.glob("part-*")
        for line in file.read_bytes().splitlines()
    ]
    assert {json.loads(line)["key"]: json.loads(line)["doc"] for line in lines} == {
        key: json.loads(text) for key, text in records
    }
