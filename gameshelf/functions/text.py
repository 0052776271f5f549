"""Literal substring search that is case-insensitive for ASCII letters only."""

import re
import string

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count, translate


def contains_term(text: Column, term: str) -> Column:
    """Check whether ``text`` contains ``term``; null for null input."""
    return text.rlike(_term_pattern(term))


def count_term(text: Column, term: str) -> Column:
    """Count non-overlapping occurrences of ``term`` in ``text``; 0 for null input."""
    return coalesce(regexp_count(text, lit(_term_pattern(term))), lit(0)).cast("bigint")


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _term_pattern(term: str) -> str:
    # Java's (?i) case-folds only ASCII unless (?u) is also set.
    return f"(?i){re.escape(term)}"
