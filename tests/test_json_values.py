"""Tests for JSON validation and typed value parsing. All malformed input is synthetic."""

import json
from collections import Counter
from datetime import date, datetime

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array_size, col

from docloom.functions.json_values import Json
from docloom.operators import shred, tree
from docloom.plans.shapes import (
    Array,
    Date,
    Fragment,
    Integer,
    Object,
    PaddedText,
    Text,
    Timestamp,
)
from docloom.sources.literals import literal_rows
from tests import by_hand
from tests.support import rows

ELEMENT_COUNTS = {
    "[]": 0,
    "{}": 1,
    ' \t\r\n{"a": 1} \n': 1,
    '[null, 1, "a", [], {}]': 5,
    '[{"a": 1, "a": 2}]': 1,
    "[1e400, -0, 123456789012345678901234567890123456789012345]": 3,
    "[" * 500 + "]" * 500: 1,
    "[" * 1500 + "]" * 1499 + ", {}]": 2,
    '{"' + "n" * 60_000 + '": 1}': 1,
}
INVALID_PAYLOADS = [
    *("[" * 1500 + inner + "]" * 1500 for inner in ("1,", "[", "}{", '"a\nb"', '"')),
    *(None, "", " ", "null", "7", '"[1]"', "true", "<html></html>"),
    *(
        "[1",
        "[[1]",
        '[{"a": 1}, {"a":',
        "[1]]",
        "[1] x",
        "[1],[2]",
        "[1],[0]]",
        "{},{}",
        "{}{}",
    ),
    *('[1],["seal"]]', '[{}],[{"seal": 1}]]', '{"seal": [}]}', '["cut', '["cut\\'),
    *("[01.5]", "[1., 1.5]", "[+1.5]", "[--1.5]", "[1.5.5]", "[1 1.5]", '["a"1.5]'),
    *("[1,]", "['a']", "[NaN]", "[01]", "{1.5: 2.5}", "{a: 1}", "[/**/1]"),
    *('["a\tb"]', '["\\x"]', "\ufeff[1]", "\x0c[1]", "[1]\x00"),
]


def create_payload_df(spark, payloads):
    return literal_rows(spark, enumerate(payloads), "id int, payload string")


def test_only_well_formed_arrays_and_objects_are_parsed(spark):
    expected = {**ELEMENT_COUNTS, **dict.fromkeys(INVALID_PAYLOADS)}
    parsed_df = shred.with_elements(create_payload_df(spark, expected))
    for elements in (col("elements"), shred.typed_documents((Text("seal"),))):
        assert (
            dict(parsed_df.select("payload", array_size(elements)).collect())
            == expected
        )


FIELD_PARSING_CASES = [
    (
        Text("v", "v", 4),
        {
            '" a "': " a ",
            '""': "",
            '"😀é😀é😀"': "😀é😀é",
            '"\\ud83d\\ude00\\ud83d"': "😀?",
            '"{}"': "{}",
            '"\\u005b1]"': "[1]",
            '"\\"["': '"[',
            '"null"': "null",
            "1.50": "1.50",
            "1E3": "1E3",
            "-0": "-0",
            "123456": "1234",
            "true": "true",
            **dict.fromkeys(["null", "{}", "[]", '["a"]', '{"a": 1}']),
        },
    ),
    (
        PaddedText("v", "v", 3),
        {'"007"': "007", "7": "7  ", '"1234"': "123", "null": None},
    ),
    (
        Integer("v", "v"),
        {
            "7": 7,
            '"7"': 7,
            '"-7"': -7,
            "9223372036854775807": 2**63 - 1,
            "-9223372036854775808": -(2**63),
            **dict.fromkeys(
                ["9223372036854775808", "7.0", "7.5", "1e2", "true", "[7]", '""']
            ),
            **dict.fromkeys(['" 7"', '"7\\n"', '"+7"', '"7 8"', '"٧"', '"twelve"']),
        },
    ),
    (
        Timestamp("v", "v"),
        {
            '"2020-02-29"': datetime(2020, 2, 29),
            '"2024-03-10T02:30:00"': datetime(2024, 3, 10, 2, 30),
            '"2020-01-01T10:00:00.123456789"': datetime(2020, 1, 1, 10, 0, 0, 123456),
            **dict.fromkeys(
                ['"2021-02-29"', '"0000-01-01"', '"2020-1-1"', '"2020"', "2020"]
            ),
            **dict.fromkeys(
                ['"2020-01-01T24:00:00"', '"2020-01-01T10:00:00Z"', '"2020-01-01T"']
            ),
        },
    ),
    (
        Date("v", "v"),
        {'"2020-01-01T23:59:59"': date(2020, 1, 1), '"2020-01-01T25:00:00"': None},
    ),
    (
        Fragment("v", "v"),
        {'{"a": [1.50]}': '{"a":[1.50]}', "[]": "[]", '"[]"': None, "1": None},
    ),
]


@pytest.mark.parametrize(("scalar", "expected"), FIELD_PARSING_CASES)
def test_fields_parse_to_declared_type(spark, scalar, expected):
    payload_df = create_payload_df(
        spark, [f'{{"v": {value}, "V": 1}}' for value in expected]
    )
    actual = dict(shred.shred(payload_df, (scalar,)).select("id", "v").collect())
    assert {value: actual[index] for index, value in enumerate(expected)} == expected


def test_fractional_number_does_not_affect_other_values_in_collection(spark):
    parsed_df = shred.shred(
        create_payload_df(spark, ['[{"v": 7}, {"v": 7.5}, {"v": "#7"}]']),
        (Integer("v"),),
    )
    assert [row.v for row in parsed_df.collect()] == [7, None, None]


def test_property_names_support_special_characters(spark):
    names = ["a b", "a.b", 'say "a"', "it's", "a[0]", "why?", "é"]
    shape = tuple(Integer(name, f"c{index}") for index, name in enumerate(names))
    document = json.dumps({name: index for index, name in enumerate(names)})
    parsed_df = shred.shred(create_payload_df(spark, [document]), shape).drop(
        "id", "doc_position"
    )
    assert tuple(parsed_df.first()) == tuple(range(len(names)))


def test_json_type_distinguishes_quoted_from_unquoted_values(spark):
    payload = '[7, "7", 1.5, "1.5", true, "true", null, "{}", [], {}]'
    elements_df = shred.split(create_payload_df(spark, [payload]))
    types = [
        row[0] for row in elements_df.select(Json(col("element")).json_type()).collect()
    ]
    assert (
        " ".join(types)
        == "number string number string boolean string null string array object"
    )


def replace_lone_surrogates(text):
    return text and text.encode(errors="replace").decode()


def spelt(value) -> str:
    """Serialize a value canonically, keeping number literals distinct from strings.

    Lone surrogates are replaced because UTF-8 cannot encode them.
    """
    if isinstance(value, by_hand.Number):
        return str(value)
    if isinstance(value, str):
        return repr(replace_lone_surrogates(value))
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(sorted(f"{spelt(name)}:{spelt(value[name])}" for name in value))
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(spelt, value)) + "]"
    return repr(value)


JSON_NUMBERS = st.from_regex(
    r"-?(0|[1-9][0-9]{0,40})(\.[0-9]{1,25})?([eE][-+]?[0-9]{1,3})?", fullmatch=True
)
JSON_STRINGS = st.text('a"\\/~1.5e,[{]} \n\x00é😀', max_size=8).map(json.dumps)
JSON_TEXT = st.recursive(
    JSON_NUMBERS | JSON_STRINGS | st.sampled_from(["true", "false", "null"]),
    lambda children: st.lists(children, max_size=4).map(
        lambda items: f"[{' , '.join(items)}]"
    )
    | st.dictionaries(JSON_STRINGS, children, max_size=4).map(
        lambda members: "{"
        + ",".join(f"{name}:\n{text}" for name, text in members.items())
        + "}"
    ),
    max_leaves=8,
)
MUTATED_JSON = st.tuples(
    JSON_TEXT, st.integers(0, 30), st.sampled_from(["", *'[]{}",:.e-0 '])
).map(lambda case: f"[{case[0]}]"[: case[1]] + case[2] + f"[{case[0]}]"[case[1] + 1 :])
BULK_HYPOTHESIS_SETTINGS = settings(
    max_examples=15,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)


@BULK_HYPOTHESIS_SETTINGS
@given(st.lists(JSON_TEXT | MUTATED_JSON, min_size=40, max_size=60))
def test_split_matches_strict_parser_and_preserves_values(spark, payloads):
    elements_df = shred.split(create_payload_df(spark, payloads))
    actual = elements_df.select(
        "id", "doc_position", Json(col("element")).serialized()
    ).collect()
    assert {
        (id_, position): spelt(by_hand.parse_json(text))
        for id_, position, text in actual
    } == {
        (id_, position): spelt(value)
        for id_, text in enumerate(payloads)
        for position, value in enumerate(by_hand.elements(text) or [])
    }


@BULK_HYPOTHESIS_SETTINGS
@given(st.lists(JSON_TEXT | MUTATED_JSON, min_size=40, max_size=60))
def test_typed_parsing_matches_strict_parser(spark, values):
    payloads = [
        f'[{{"v": {v}, "list": {v}}}, {{"list": {{"v": {v}}}}}]' for v in values
    ]
    shape = (Text("v"), Integer("v", "n"), Array("list", "list", (Text("v"),)))
    actual = shred.shred(create_payload_df(spark, payloads), shape).collect()
    assert {
        (id_, position): (v, n, [e.v for e in entries])
        for id_, position, v, n, entries in actual
    } == {
        (id_, position): (
            replace_lone_surrogates(by_hand.text(doc, "v")),
            by_hand.integer(doc, "v"),
            [
                replace_lone_surrogates(by_hand.text(e, "v"))
                for e in by_hand.entries(by_hand.get(doc, "list"))
            ],
        )
        for id_, text in enumerate(payloads)
        for position, doc in enumerate(by_hand.elements(text) or [])
    }


def test_flatten_handles_deep_nesting_and_escapes_json_pointers(spark):
    nested_json = '{"a":' * 1500 + "1.50" + "}" * 1500
    flattened_df = tree.flatten(
        shred.split(
            create_payload_df(spark, [nested_json, '{"a/b~": [null, "x\\ud83d"]}'])
        )
    )
    columns = ("pointer", "json_type", "scalar_text", "child_count")
    deepest_df = flattened_df.filter("depth = 1500")
    assert rows(deepest_df, *columns) == {("/a" * 1500, "number", "1.50", None): 1}
    assert rows(flattened_df.filter("id = 1"), *columns) == Counter(
        [
            ("", "object", None, 1),
            ("/a~1b~0", "array", None, 2),
            ("/a~1b~0/0", "null", None, None),
            ("/a~1b~0/1", "string", "x?", None),
        ]
    )


def test_count_paths_handles_deep_nesting(spark):
    nested_json = "[" * 1502 + "]" * 1502
    counts_df = tree.count_paths(
        shred.split(create_payload_df(spark, ["[1, [[], []]]", nested_json])), "id"
    )
    path_stats = {row[:2]: row[2:] for row in counts_df.collect()}
    assert path_stats["$[]", "array"] == (3, 2, 0, 1)
    assert path_stats["$" + "[]" * 1500, "array"] == (1, 1, 1, 1)


def test_deeply_nested_values_and_long_keys_round_trip(spark):
    long_key = "é" * 60_000
    inner_json = f'{{"{long_key}":[1.50,"!]\\\\","<"]}}'
    nested_json = '{"k":[' * 6000 + inner_json + "]}" * 6000
    document = f'{{"a":{nested_json},"{long_key}":"{long_key}","z":{nested_json}}}'
    element = Json(col("element"))
    elements_df = shred.split(
        create_payload_df(spark, ["[" + document.replace(",", ",\n") + "]"])
    )
    text, keys = elements_df.select(
        element.serialized(), element.properties()["key"]
    ).first()
    assert text.replace("\\u005c", "\\\\") == document and keys == ["a", long_key, "z"]
    assert len(tree._decode_json(text)) == 3


@BULK_HYPOTHESIS_SETTINGS
@given(st.lists(JSON_TEXT, min_size=40, max_size=60))
def test_single_pass_parsing_matches_level_by_level_parsing(spark, values):
    templates = (
        '{"list": %s}',
        '{"list": [%s, {"v": 1}]}',
        '{"in": %s}',
        '{"list": [{"deeper": %s}]}',
    )
    payloads = [
        template % fragment
        for template in templates
        for v in values
        for fragment in (v, f'{{"v": {v}}}')
    ]
    nested_array = Array("deeper", "deeper", (Text("v"),))
    shape = (
        Object("in", (Text("v"),)),
        Array("list", "list", (Text("v"), nested_array)),
    )
    comparison_df = shred.with_elements(create_payload_df(spark, payloads)).select(
        shred.typed_elements(shape)[0].dropFields("element"),
        shred.typed_documents(shape)[0],
    )
    assert all(left == right for left, right in comparison_df.collect())
