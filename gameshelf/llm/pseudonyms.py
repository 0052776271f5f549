"""Replace PII with keyed, format-preserving pseudonyms.

A model trained on the output still sees realistic addresses, card numbers and dates, and an
analyst can still tell when two documents mention the same value. Pseudonyms are derived from the
key and the value, so no lookup table or shuffle is needed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size

from gameshelf.llm.arrays import to_numpy
from gameshelf.llm.documents import unwrap_with_text, whole_text, wrap_document
from gameshelf.llm.feistel import KeyedCycle
from gameshelf.llm.private_formats import PII_PREFILTER_PATTERN, PII_FORMATS, PiiFormat
from gameshelf.llm.tasks import Columns, chunked_arrow_udf

_RESULT_SCHEMA = (
    "text STRING, replaced ARRAY<STRUCT<kind: STRING, start: INT, end: INT>>"
)


def pseudonymise(docs: DataFrame, key: bytes, report: bool = True) -> DataFrame:
    """Pseudonymise PII in ``text``. If ``report`` is set, add ``n_replaced`` and ``replaced``.

    ``replaced`` holds the ``kind``, ``start`` and ``end`` of each pseudonym, with offsets in code
    points of the new text. See ``private_formats`` for the supported formats. Invalid values, such
    as a card number with a wrong check digit or 30 February, are left unchanged. Equal values get
    equal pseudonyms regardless of case and separators, and distinct values never collide.

    Rows are processed independently, so duplicates are preserved and empty input returns no rows.
    Null, empty and PII-free texts are unchanged. Each text is scanned in full and needs several
    times its size in worker memory. Existing report columns are overwritten and ``n_chars`` is
    recomputed. Anyone with the key can recover the original values, so keep it secret.
    """
    return _rewrite_documents(docs, KeyedCycle(key), report)


def restore(docs: DataFrame, key: bytes) -> DataFrame:
    """Restore the original values from their pseudonyms.

    Dates written without leading zeros may come back zero-padded. A grouped number directly
    adjacent to other digit groups may occasionally match with different boundaries than before.
    """
    return _rewrite_documents(docs, KeyedCycle(key, -1), report=False)


def rewrite_texts(texts: pa.Array, cycle: KeyedCycle) -> Columns:
    """Return the rewritten texts (null if unchanged) and the spans of their pseudonyms."""
    rewritten: list[str | None] = [None] * len(texts)
    spans: list[list[tuple[str, int, int]]] = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(
        to_numpy(pc.match_substring_regex(texts, PII_PREFILTER_PATTERN))
    ):
        text = texts[row].as_py()
        parts = []
        prev_end = 0
        shift = 0
        for start, end, kind, pseudonym in _find_replacements(text, cycle):
            parts += text[prev_end:start], pseudonym
            spans[row].append((kind, start + shift, start + shift + len(pseudonym)))
            prev_end = end
            shift = shift + len(pseudonym) - (end - start)
        if parts:
            rewritten[row] = "".join(parts) + text[prev_end:]
    return {"text": rewritten, "replaced": spans}


def _rewrite_documents(docs: DataFrame, cycle: KeyedCycle, report: bool) -> DataFrame:
    if not cycle.key:
        raise ValueError("pseudonyms need a key")
    rewrite_udf = chunked_arrow_udf(
        lambda texts: rewrite_texts(texts, cycle), _RESULT_SCHEMA
    )
    wrapped = wrap_document(docs, new=rewrite_udf(whole_text()))
    report_columns = {
        "n_replaced": size("new.replaced"),
        "replaced": col("new.replaced"),
    }
    return unwrap_with_text(
        wrapped, col("new.text"), **(report_columns if report else {})
    )


def _find_replacements(
    text: str, cycle: KeyedCycle
) -> Iterator[tuple[int, int, str, str]]:
    """Yield (start, end, kind, pseudonym) per valid match, in order. Matches never span lines."""
    lines, line_start = text.split("\n"), 0
    for line, is_candidate in zip(
        lines, pc.match_substring_regex(lines, PII_PREFILTER_PATTERN).to_pylist()
    ):
        if is_candidate:
            for start, end, kind, pseudonym in sorted(
                _find_replacements_in_line(line, cycle)
            ):
                yield line_start + start, line_start + end, kind, pseudonym
        line_start += len(line) + 1


def _find_replacements_in_line(
    line: str, cycle: KeyedCycle
) -> list[tuple[int, int, str, str]]:
    """Find the replacements in a line, masking each match so later formats can't overlap it."""
    replacements = []
    for pii_format in PII_FORMATS:
        # Rescan, since masking a match can expose the start of an adjacent one.
        while matches := list(_find_valid_matches(line, pii_format, cycle)):
            parts, prev_end = [], 0
            for start, end, pseudonym in matches:
                replacements.append((start, end, pii_format.kind, pseudonym))
                parts += line[prev_end:start], "\n" * (end - start)
                prev_end = end
            line = "".join(parts) + line[prev_end:]
    return replacements


def _find_valid_matches(
    line: str, pii_format: PiiFormat, cycle: KeyedCycle
) -> Iterator[tuple[int, int, str]]:
    """Yield (start, end, pseudonym) for each match that passes validation.

    An invalid match may overlap a valid one that ends earlier or starts later, so both are tried.
    """
    position = 0
    while match := pii_format.pattern.search(line, position):
        start, position = match.start(), match.start() + 1
        while match and (pseudonym := pii_format.pseudonym(match, cycle)) is None:
            match = pii_format.pattern.match(
                line, start, max(line.rfind(" ", *match.span()), start)
            )
        if match:
            yield start, (position := match.end()), pseudonym
