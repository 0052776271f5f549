"""Tests for HTML-to-text conversion. The malformed markup is synthetic."""

import html
import html.entities
import random
import sys
from html.parser import HTMLParser

from gameshelf.functions.markup import clean_text, collapse_whitespace, decode_entities
from tests.helpers import evaluate_column_function

CLEANING_CASES = {
    None: None,
    "": "",
    "<p> </p>": "",
    "<p>One</p><p>Two<br/>Three</p>": "OneTwoThree",
    "<p>One</p>\n<p>Two</p>": "One Two",
    "&lt;b&gt;x&lt;/b&gt;": "<b>x</b>",
    "&amp;lt;": "&lt;",
    "it&#39;s &#x41; &apos;b&apos;": "it's A 'b'",
    "a &amp<br> b": "a & b",
    "&&& R&D &; &# &#x;": "&&& R&D &; &# &#x;",
    "&nbsp;a \x1fb\t": "a b",
    "a \N{REPLACEMENT CHARACTER} b&#65533;": "a b",
    "a\N{ZERO WIDTH SPACE}b": "a\N{ZERO WIDTH SPACE}b",
    "1 < 2 and 3 > 2, <3 <é>": "1 < 2 and 3 > 2, <3 <é>",
    "<a title=\"x>y\" alt='>'>z</a>": "z",
    "<p class=it's>it's</p>": "it's",
    '<STYLE>p{}</Style ><script>t="</p>";</script><!-- <p>c</p> -->x': "x",
    "<!DOCTYPE html><?xml version='1'?><!-->x": "x",
    "<scripted>kept</scripted><style-guide>too</style-guide>": "kepttoo",
    '<script src="a"/>kept<script>gone</script>': "kept",
    "x <y and $1 \\ more": "x <y and $1 \\ more",
}

FRAGMENTS = [
    *("<p>", "</P>", "<br/>", '<a href="?a=1&b=2" title="a>b">', "<!-- x > y -->"),
    *(
        "<script>if (a<b) x('&amp;')</script>",
        "<style>p > b {}</style>",
        "< ",
        "<3",
        ">",
    ),
    *("&amp;", "&amp ", "&lt;", "&notin;", "&#128640;", "&#x9;", "&#150;", "& "),
    *(
        " ",
        "\n",
        "\xa0",
        "\N{EM SPACE}",
        "\N{REPLACEMENT CHARACTER}",
        "word",
        "É",
        '"',
        "'",
        ";",
    ),
]


class _TextCollector(HTMLParser):
    def __init__(self):
        super().__init__()
        self.text = ""

    def handle_data(self, data):
        if self.cdata_elem is None:
            self.text += data


def _extract_reference_text(markup):
    collector = _TextCollector()
    collector.feed(markup)
    collector.close()
    return " ".join(collector.text.replace("\N{REPLACEMENT CHARACTER}", "").split())


def test_clean_text_known_cases(spark):
    assert (
        dict(
            zip(
                CLEANING_CASES,
                evaluate_column_function(spark, clean_text, CLEANING_CASES),
            )
        )
        == CLEANING_CASES
    )


def test_clean_text_matches_html_parser(spark):
    rng = random.Random(1)
    documents = [
        "".join(rng.choices(FRAGMENTS, k=length % 25)) for length in range(5000)
    ]
    for document, cleaned in zip(
        documents, evaluate_column_function(spark, clean_text, documents)
    ):
        assert cleaned == _extract_reference_text(document), document


def test_every_entity_is_decoded(spark):
    code_points = [
        0,
        9,
        38,
        *range(128, 161),
        0xD7FF,
        0xD800,
        0xDFFF,
        0xFEFF,
        0x1F680,
        0x110000,
        10**30,
    ]
    texts = [f"a&{name}z;" for name in html.entities.html5]
    texts += [f"&#{code};&#000{code}z&#x{code:x};&#X{code:X}z" for code in code_points]
    assert evaluate_column_function(spark, decode_entities, texts) == [
        html.unescape(text) for text in texts
    ]


def test_collapse_whitespace_matches_str_split_for_all_code_points(spark):
    code_points = (
        code for code in range(sys.maxunicode + 1) if not 0xD800 <= code <= 0xDFFF
    )
    text = "x".join(map(chr, code_points))
    assert evaluate_column_function(spark, collapse_whitespace, [text]) == [
        " ".join(text.split())
    ]


def test_long_texts_are_cleaned_without_truncation(spark):
    many_attributes = "<a " + 'x="1" ' * 100_000 + ">end"
    unclosed_tags = "<a x='>' " * 100_000 + "end"
    prose = "<p>word &amp;</p> " * 100_000 + "end"
    cleaned = evaluate_column_function(
        spark, clean_text, [many_attributes, unclosed_tags, prose]
    )
    assert cleaned == ["end", unclosed_tags, "word & " * 100_000 + "end"]
