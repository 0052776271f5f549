"""Tests for strict JSON parsing and numeric coercion. The malformed inputs are synthetic."""

import json

import pytest
from pyspark.sql.functions import concat, lit, parse_json, struct

from gameshelf.functions import json_text, numbers
from gameshelf.functions.records import (
    description_or_default,
    narrow_record,
    parse_record,
)
from gameshelf.plans.harvesting.details import response_schema_drift
from gameshelf.schemas import RECORD
from tests.awkward import FULL_RECORD, EDGE_CASE_NAMES
from tests.helpers import (
    make_detail_response,
    evaluate_column_function,
    collect_sorted_rows,
    write_tables,
)

JSON_OBJECTS = [
    "{}",
    ' {"id": 1}\n',
    '{"id": 1, "id": 2}',
    '{"genres": 7, "name": {"a": 1, "a": 2}}',
]
JSON_OBJECTS += [
    '{"metacritic": {"a": 1, "a": 2}}',
    '{"description": [{"a": 1, "a": 2}], "id": 1e400}',
]
NON_OBJECT_JSON = ["[]", '[{"id": 1}]', "null", "7", '"{}"', '""', "true"]
INVALID_JSON = [
    "",
    " ",
    "<html></html>",
    '{"id": 1',
    '{"id": 1,}',
    '{"id": 01}',
    '{"id": NaN}',
    "{'id': 1}",
    '{"id": 1} x',
    '{"id": 1}}',
    '{"id": 1}]',
    '{"id": 1}, {"id": 2}',
    '{"id": 1}, null',
    '{"id": 1}], "more": [1',
    '{"id": 1},null],"closed":true} junk',
    '{"id": 1},null],"seal":"guessed"} junk',
    '{"id": 01e5}',
    '{"id": 1.e5}',
    '{"id": 1e5x}',
    '{"other": "\\q", "id": 1}',
    '{"name": "raw\ttab"}',
    '{"name": "cut\t, "id": 1}',
]

# Maps JSON text to (integer value, double value, reason the integer conversion fails).
NUMBERS = {
    "0e38": (0, 0.0, None),
    '"-0.00E+999"': (0, 0.0, None),
    "92": (92, 92.0, None),
    "92.0": (92, 92.0, None),
    "90.00": (90, 90.0, None),
    '"92"': (92, 92.0, None),
    '"92.0"': (92, 92.0, None),
    "9.2e1": (92, 92.0, None),
    '"9200E-2"': (92, 92.0, None),
    "-0.0": (0, 0.0, None),
    '"0e-9"': (0, 0.0, None),
    "9223372036854775807": (2**63 - 1, 2.0**63, None),
    "9223372036854775807.0": (2**63 - 1, 2.0**63, None),
    '"-9223372036854775808"': (-(2**63), -(2.0**63), None),
    "9223372036854775808": (None, 2.0**63, "too_large"),
    "1e40": (None, 1e40, "too_large"),
    "9.007199254740993e15": (2**53 + 1, 2.0**53, None),
    "1e-400": (None, 0.0, "fraction"),
    "1e400": (None, float("inf"), "too_large"),
    f"5.{'0' * 40}1": (None, 5.0, "fraction"),
    '{"a": 1, "a": 2}': (None, None, "not_number"),
    "92.5": (None, 92.5, "fraction"),
    '"1e-30"': (None, 1e-30, "fraction"),
    "5.0000000000000000000001": (None, 5.0, "fraction"),
    '"n/a"': (None, None, "not_number"),
    '"4,5"': (None, None, "not_number"),
    '""': (None, None, "not_number"),
    '" 92"': (None, None, "not_number"),
    '"92\\n"': (None, None, "not_number"),
    '"12d"': (None, None, "not_number"),
    '"NaN"': (None, None, "not_number"),
    "true": (None, None, "not_number"),
    "[92]": (None, None, "not_number"),
    "null": (None, None, None),
}


def test_parse_record_accepts_only_a_single_valid_object(spark):
    texts = JSON_OBJECTS + NON_OBJECT_JSON + INVALID_JSON + [None]
    parsed = evaluate_column_function(
        spark, lambda text: parse_record(text).isNotNull(), texts
    )
    assert [text for text, is_record in zip(texts, parsed) if is_record] == JSON_OBJECTS


def test_is_json_accepts_any_single_value(spark):
    texts = JSON_OBJECTS + NON_OBJECT_JSON + INVALID_JSON
    valid = evaluate_column_function(spark, json_text.is_json, texts)
    assert [
        text for text, is_json in zip(texts, valid) if is_json
    ] == JSON_OBJECTS + NON_OBJECT_JSON


@pytest.mark.parametrize("beside", ['"name": "\\": 1e5"', '"rating": {"a": 1, "a": 2}'])
def test_numeric_coercion_uses_exact_digits(spark, beside):
    def parse_number(text):
        value = parse_record(concat(lit(f'{{{beside}, "id": '), text, lit("}")))["id"]
        return struct(
            numbers.to_integer(value),
            numbers.to_double(value),
            numbers.misfit_reason(value, integer=True),
        )

    results = [
        tuple(result.values())
        for result in evaluate_column_function(spark, parse_number, NUMBERS)
    ]
    assert dict(zip(NUMBERS, results)) == NUMBERS


def test_json_integer_rejects_quoted_and_decimal_values(spark):
    texts = ["7", "-7", "7.0", "7e0", '"7"', "null", "true", str(2**63)]
    actual = evaluate_column_function(
        spark, lambda text: numbers.json_integer(parse_json(text)), texts
    )
    assert actual == [7, -7, None, None, None, None, None, None]


def test_description_defaults_only_when_key_is_missing(spark):
    texts = [
        "{}",
        '{"description": null}',
        '{"description": ""}',
        '{"Description": "x"}',
    ]
    texts.append('{"description": "first", "description": "last"}')
    actual = evaluate_column_function(
        spark, lambda text: description_or_default(parse_record(text)), texts
    )
    assert actual == [
        "No description available",
        None,
        "",
        "No description available",
        "last",
    ]


def test_member_types_reports_json_like_strings_as_strings(spark):
    values = [None, True, -1.5, [], {}, "null", "true", "7", "[]", "{}", "", '"']
    text = json.dumps({f'key "{index}"': value for index, value in enumerate(values)})
    expected = ["null", "boolean", "number", "array", "object"] + ["string"] * 7
    assert evaluate_column_function(spark, json_text.member_types, [text, "[]"]) == [
        expected,
        None,
    ]


def test_schema_drift_uses_last_value_of_duplicate_key(spark, tmp_path):
    body = '{"a": 1, "A": {"x": 1, "x": 2}, "a": "one"}'
    data_dir = write_tables(
        tmp_path, detail_responses=[make_detail_response(1, 1, body)]
    )
    drift = collect_sorted_rows(
        response_schema_drift(spark, data_dir), "field", "json_type", "responses"
    )
    assert drift == [("A", "object", 1), ("a", "string", 1)]


def test_replacing_a_member_preserves_other_members(spark):
    other_members = {
        "a": 0.0,
        "b": None,
        "c": "[1]",
        "d": {"x": 1},
        'e"': "null",
        "f": 2**70,
    }
    texts = [
        json.dumps(value)
        for value in ({}, {"x": 1}, other_members, {"x": [1]} | other_members)
    ]

    def replace_member(text):
        return json_text.add_members(json_text.drop_member(text, "x"), x=lit("2"))

    members = [
        list(json.loads(text).items())
        for text in evaluate_column_function(spark, replace_member, texts)
    ]
    assert repr(members) == repr(
        [[("x", 2)]] * 2 + [[*other_members.items(), ("x", 2)]] * 2
    )


def test_quoted_text_round_trips(spark):
    texts = [*EDGE_CASE_NAMES, "[bracketed]"]
    assert [
        json.loads(text)
        for text in evaluate_column_function(spark, json_text.quote, texts)
    ] == texts


def test_narrow_record_has_all_schema_fields_and_only_valid_arrays(spark):
    bodies = [
        FULL_RECORD | {"extra": 1},
        {},
        {"genres": "[1] oops", "parent_platforms": 7},
    ]
    texts = evaluate_column_function(
        spark, lambda body: narrow_record(parse_record(body)), map(json.dumps, bodies)
    )
    full, empty, mistyped = map(json.loads, texts)
    assert full == FULL_RECORD | {"description": "No description available"}
    assert (
        empty
        == mistyped
        == dict.fromkeys(RECORD) | {"description": "No description available"}
    )
