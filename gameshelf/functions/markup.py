"""Convert HTML to plain text using only native Spark expressions."""

import html
import html.entities
import json
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    conv,
    from_json,
    length,
    lit,
    lpad,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    trim,
    try_element_at,
    unhex,
    when,
)

from gameshelf.functions.evaluation import column_or_name, let

# Matches the body of a tag, where quoted attribute values may contain ">". Possessive
# quantifiers prevent backtracking and stack overflows on long input.
_TAG_BODY = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"|'[^']*+')?+[^>=]*+)*+"""
_MARKUP = "(?is)<(?:{})".format(
    "|".join(
        [
            r"!--(?:-?>|.*?(?:-->|\z))",
            rf"(script|style)(?=[\s/>]){_TAG_BODY}(?<!/)>.*?(?:</\1(?=[\s/>])[^>]*+>?|\z)",
            rf"[a-z/!?]{_TAG_BODY}>",
            # Unclosed tags are preserved. Matching them avoids a rescan from each later "<".
            rf"[a-z/!?](?<=(?<start>..))(?<rest>{_TAG_BODY})",
        ]
    )
)

# Entity patterns that follow "&". Some legacy names need no semicolon; the longest match is used.
_NUMERIC_ENTITY = r"^#(?:[0-9]+|[xX][0-9a-fA-F]+);?"
_NAMED_ENTITY = r"^[A-Za-z0-9]+;"
_BARE_NAMES = {name for name in html.entities.html5 if not name.endswith(";")}
_BARE_ENTITY = "^(?:{})".format("|".join(sorted(_BARE_NAMES, reverse=True)))

# Spark map lookups are linear scans, so the common legacy names come first.
_NAMED_CHARACTERS = dict(
    sorted(
        html.entities.html5.items(),
        key=lambda item: item[0].rstrip(";") not in _BARE_NAMES,
    )
)
# HTML interprets numeric entities 128 to 159 as Windows-1252.
_WINDOWS_1252_CHARACTERS = {
    str(code): html.unescape(f"&#{code};") for code in range(128, 160)
}
_BYTE_ORDER_MARK = "0000FEFF"

REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"

# Unicode White_Space other than the ASCII space, plus the separators U+001C to U+001F.
_SPECIAL_WHITESPACE = r"\t-\r\x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"


@column_or_name
def clean_text(markup: Column) -> Column:
    """Convert an HTML description to a single line of plain text, preserving nulls."""
    return collapse_whitespace(drop_replacement_characters(html_to_text(markup)))


def html_to_text(markup: Column) -> Column:
    """Extract text from HTML. Tags are stripped before decoding so escaped tags remain as text."""
    return decode_entities(strip_markup(markup))


def strip_markup(markup: Column) -> Column:
    """Remove tags, comments, doctypes, scripts and styles without inserting a separator."""
    return regexp_replace(markup, _MARKUP, "${start}${rest}")


def decode_entities(text: Column) -> Column:
    """Decode named and numeric HTML5 entities in a single pass."""

    def decode_segment(segment: Column, index: Column) -> Column:
        decoded = coalesce(
            _decode_leading_entity(segment, _NUMERIC_ENTITY, _decode_numeric_entity),
            _decode_leading_entity(segment, _NAMED_ENTITY, _decode_named_entity),
            _decode_leading_entity(segment, _BARE_ENTITY, _decode_bare_entity),
            concat(lit("&"), segment),
        )
        return when(index == 0, segment).otherwise(decoded)

    return array_join(transform(split(text, "&"), decode_segment), "")


def drop_replacement_characters(text: Column) -> Column:
    """Remove the U+FFFD replacement characters left by upstream decoding errors."""
    return replace(text, lit(REPLACEMENT_CHARACTER))


def collapse_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace into a single space and trim both ends."""
    # Skip printable ASCII, since testing every character against the large class is slow.
    normalized = regexp_replace(text, f"[^ -~](?<=[{_SPECIAL_WHITESPACE}])", " ")
    return trim(regexp_replace(normalized, "  +", " "))


def _decode_leading_entity(
    segment: Column, pattern: str, decode: Callable[[Column], Column]
) -> Column:
    """Return ``segment`` with its leading entity decoded, or null if it doesn't start with one."""
    return let(
        regexp_extract(segment, pattern, 0),
        lambda entity: when(
            entity != "", concat(decode(entity), substr(segment, length(entity) + 1))
        ),
    )


def _decode_named_entity(name: Column) -> Column:
    return _look_up(_NAMED_CHARACTERS, name)


def _decode_bare_entity(name: Column) -> Column:
    return _look_up(
        {bare: html.entities.html5[bare] for bare in sorted(_BARE_NAMES)}, name
    )


def _decode_numeric_entity(entity: Column) -> Column:
    digits = regexp_extract(entity, r"^#[xX]?0*(\w+)", 1)
    hex_value = when(length(digits) <= 6, conv(digits, 16, 10))
    code_point = when(entity.rlike("[xX]"), hex_value).otherwise(digits).try_cast("int")

    def to_character(code: Column) -> Column:
        encoded = unhex(concat(lit(_BYTE_ORDER_MARK), lpad(F.hex(code), 8, "0")))
        return (
            when(
                code.between(128, 159),
                _look_up(_WINDOWS_1252_CHARACTERS, code.cast("string")),
            )
            .when(code.between(0xD800, 0xDFFF), REPLACEMENT_CHARACTER)
            .when(code.between(1, 0x10FFFF), F.decode(encoded, "UTF-32"))
            .otherwise(REPLACEMENT_CHARACTER)
        )

    return let(code_point, to_character)


def _look_up(mapping: Mapping[str, str], key: Column) -> Column:
    return try_element_at(
        from_json(lit(json.dumps(mapping)), "MAP<STRING, STRING>"), key
    )
