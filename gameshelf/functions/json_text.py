"""Strict parsing and lightweight editing of JSON strings."""

import json
import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    concat,
    concat_ws,
    from_json,
    get,
    isnull,
    length,
    lit,
    map_entries,
    map_values,
    regexp_replace,
    replace,
    size,
    struct,
    substr,
    to_json,
    transform,
    when,
    zip_with,
)

from gameshelf.functions.evaluation import column_or_name, let

UNLIMITED_STRING_OPTIONS = {"maxStringLen": str(2**31 - 1)}

_STRICT_JSON_OPTIONS = UNLIMITED_STRING_OPTIONS | {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
# Marks the end of the parsing envelope. It is random so that input cannot forge the ending.
_SENTINEL_TOKEN = secrets.token_hex(16)

# Digits of precision preserved when parsing as a double and as a decimal.
DOUBLE_DIGITS = 15
DECIMAL_DIGITS = 38
# A Unicode noncharacter, reserved for internal use by applications.
_NUMBER_MARKER = "\ufdd0"


@column_or_name
def parse_strictly(text: Column, kind: str) -> Column:
    """Parse ``text`` as exactly one value of the Spark type ``kind``, or return null.

    On its own, ``from_json`` returns partial results for truncated input and ignores trailing
    content. Wrapping the input in an envelope that must be fully parsed makes both errors.
    STRING fields accept any value, and duplicate keys resolve to the last value.
    """
    wrapped = concat(
        lit('{"items":['), text, lit(f',null],"seal":"{_SENTINEL_TOKEN}"}}')
    )
    envelope = from_json(
        wrapped, f"items ARRAY<{kind}>, seal STRING, error STRING", _STRICT_JSON_OPTIONS
    )

    def extract_single_item(parsed: Column) -> Column:
        items = parsed["items"]
        is_valid = parsed["error"].isNull() & (parsed["seal"] == _SENTINEL_TOKEN)
        return when(
            is_valid & (size(items) == 2) & isnull(get(items, 1)), get(items, 0)
        )

    return let(envelope, extract_single_item)


@column_or_name
def is_json(text: Column) -> Column:
    """Check whether ``text`` is exactly one valid JSON value of any type."""
    return parse_strictly(text, "STRING").isNotNull() | text.rlike(
        r"^[ \t\r\n]*null[ \t\r\n]*\z"
    )


def quote_long_numbers(text: Column, max_digits: int, marker: str = "") -> Column:
    """Quote numeric member values that have an exponent or are longer than ``max_digits``.

    Spark would round them to doubles, whereas strings keep full precision. Quoting does not
    change whether the JSON is valid.
    """
    long_number = rf"-?(?=[\d.]{{{max_digits + 1}}}|[\d.]++[eE])(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
    if max_digits == DOUBLE_DIGITS:
        # Spark preserves integers of any length when it copies a value as text.
        long_number = rf"(?=-?\d++[.eE]){long_number}"
    colon = r":[ \t\r\n]*+"
    prefix = rf"""(?:[^":]++|"(?:[^"\\]++|\\.)*+"|{colon}(?!{long_number}))*+"""
    quoted = regexp_replace(
        text, rf"\G({prefix}{colon})({long_number})", f'$1"{marker}$2"'
    )
    return when(text.rlike(colon + long_number), quoted).otherwise(text)


def protect_numbers(text: Column) -> Column:
    """Quote and mark long numbers so text extraction won't round them; see ``restore_numbers``."""
    return quote_long_numbers(text, DOUBLE_DIGITS, _NUMBER_MARKER)


def restore_numbers(text: Column) -> Column:
    """Restore the original numeric literals in a fragment of ``protect_numbers`` output."""
    restored = regexp_replace(text, f'"{_NUMBER_MARKER}(-?[0-9][-+.0-9eE]*)"', "$1")
    return when(text.contains(_NUMBER_MARKER), restored).otherwise(text)


@column_or_name
def member_types(text: Column) -> Column:
    """Return the JSON types of an object's top-level values, in order; null for non-objects."""
    values = map_values(parse_strictly(mark_strings(text), "MAP<STRING, STRING>"))

    def infer_type(value: Column) -> Column:
        return (
            when(value.isNull(), "null")
            .when(value.startswith(" "), "string")
            .when(value.startswith("["), "array")
            .when(value.startswith("{"), "object")
            .when(value.isin("true", "false"), "boolean")
            .otherwise("number")
        )

    return transform(values, infer_type)


@column_or_name
def typed_members(text: Column) -> Column:
    """Return the ``key``, JSON ``type`` and ``text`` of each object member; null for non-objects.

    Strings are decoded, and numbers keep full precision.
    """
    members = map_entries(parse_strictly(protect_numbers(text), "MAP<STRING, STRING>"))

    def to_typed_member(member: Column, kind: Column) -> Column:
        value = member["value"]
        value_text = (
            when(kind == "string", value)
            .when(kind == "number", btrim(value, lit(_NUMBER_MARKER)))
            .otherwise(restore_numbers(value))
        )
        return struct(
            member["key"].alias("key"), kind.alias("type"), value_text.alias("text")
        )

    return zip_with(members, member_types(text), to_typed_member)


@column_or_name
def member_items(text: Column, key: str) -> Column:
    """Return the JSON text of each element of the array at ``key`` in a valid JSON object."""

    def parse_array(source: Column, name: str) -> Column:
        return from_json(source, f"`{name}` ARRAY<STRING>", UNLIMITED_STRING_OPTIONS)[
            name
        ]

    def serialize_item(item: Column, marked: Column) -> Column:
        return when(~marked.startswith(" "), item).otherwise(quote(item))

    return zip_with(
        parse_array(text, key),
        parse_array(mark_strings(text), f" {key}"),
        serialize_item,
    )


def mark_strings(text: Column) -> Column:
    """Prefix the content of every JSON string and key with a space.

    This distinguishes "7" from 7, which are otherwise identical when parsed as STRING.
    """
    return replace(text, lit('"'), lit('" '))


def to_json_object(*members: Column | str) -> Column:
    """Serialize named columns as a JSON object, including null fields."""
    return to_json(struct(*members), {"ignoreNullFields": "false"})


def quote(text: Column) -> Column:
    """Encode ``text`` as a JSON string literal, or as JSON null if it is null."""
    return btrim(to_json(array(text)), lit("[]"))


def add_members(target: Column, **members: Column) -> Column:
    """Append members to the compact JSON object ``target``. Values must be JSON-encoded."""
    new_members = [
        concat(lit(f"{json.dumps(key)}:"), value) for key, value in members.items()
    ]

    def append_members(obj: Column) -> Column:
        existing_members = when(obj != "{}", substr(obj, lit(2), length(obj) - 2))
        return concat(
            lit("{"), concat_ws(",", existing_members, *new_members), lit("}")
        )

    return let(target, append_members)


@column_or_name
def drop_member(target: Column, key: str) -> Column:
    """Remove the top-level member ``key`` from the compact JSON object ``target``."""
    members = map_entries(
        from_json(target, "MAP<STRING, STRING>", UNLIMITED_STRING_OPTIONS)
    )

    def serialize_member(member: Column, kind: Column) -> Column:
        name, value = member["key"], member["value"]
        value_json = when(kind.isin("string", "null"), quote(value)).otherwise(value)
        return when(name != key, concat(quote(name), lit(":"), value_json))

    remaining = array_join(
        zip_with(members, member_types(target), serialize_member), ","
    )
    rebuilt = concat(lit("{"), remaining, lit("}"))
    return when(target.contains(json.dumps(key)), rebuilt).otherwise(target)
