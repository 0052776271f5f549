"""Rule-based document quality filtering, backed by a quality report that is computed once.

The report holds each document's metrics and a bitmask of its failed rules. Policies are masks over
those bits, so changing a policy, comparing policies or ablating a rule never rereads the text.
Most rules follow Rae et al., "Scaling Language Models" (2021), with thresholds that suit any
language with space-delimited words.
"""

from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from gameshelf.llm.arrays import (
    counts_to_bounds,
    dense_ranks,
    counts_to_row_indices,
    sums,
    to_numpy,
)
from gameshelf.llm.documents import unwrap_document, whole_text, wrap_document
from gameshelf.llm.tasks import Columns, chunked_arrow_udf
from gameshelf.llm.word_lists import ABUSIVE_WORDS, normalize_words, is_listed
from gameshelf.llm.words import Words

METRICS = {
    "n_words": "runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in 5-word windows that the text has more than once",
    "n_lines": "lines with a word",
    "n_bullet_lines": "lines that begin with a bullet",
    "n_ellipsis_lines": "lines that end in an ellipsis",
    "n_letter_words": "words with a letter",
    "n_capital_words": "words of two or more characters whose letters are all capitals",
    "n_top_word": "occurrences of the commonest word",
    "n_garbled_words": "words with a control or replacement character",
    "n_abusive_words": "words in ABUSIVE_WORDS, whatever their case and punctuation",
    "n_toxic_words": "the same for the list of toxic words that the ledger was built with",
}

# The failure condition of each rule. Order determines the bit position, so append new rules.
RULES = {
    "too_short": "n_words < 10",
    "repeats_itself": "100 * n_repeat_words > 20 * n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
    "many_symbols": "100 * n_symbols > 25 * n_words",
    "duplicate_lines": "n_dup_lines > 1 AND 100 * n_dup_lines > 30 * n_lines",
    "only_bullets": "n_bullet_lines > 2 AND 100 * n_bullet_lines > 90 * n_lines",
    "trails_off": "n_ellipsis_lines > 2 AND 100 * n_ellipsis_lines > 30 * n_lines",
    "few_letters": "100 * n_letter_words < 60 * n_words",
    "shouting": "100 * n_capital_words > 50 * n_words",
    "one_word_dominates": "n_top_word > 9 AND 100 * n_top_word > 30 * n_words",
    "garbled": "100 * n_garbled_words > 5 * n_words",
    "abusive": "n_abusive_words > 1 AND 200 * n_abusive_words > n_words",
    "toxic": "n_toxic_words > 1 AND 200 * n_toxic_words > n_words",
}
RULE_BITS = {name: 1 << position for position, name in enumerate(RULES)}

# The rules enforced by each policy version. A version is immutable once it is in use.
# The word list for the "toxic" rule belongs to the quality report and is saved with it.
POLICIES = {1: ("too_short", "repeats_itself")}
POLICIES[2] = POLICIES[1] + (
    "odd_word_length",
    "many_symbols",
    "duplicate_lines",
    "only_bullets",
    "trails_off",
    "few_letters",
    "shouting",
    "one_word_dominates",
    "garbled",
)
POLICIES[3] = POLICIES[2] + ("abusive",)
POLICIES[4] = POLICIES[3] + ("toxic",)
BASE_POLICY = min(POLICIES)
LATEST_POLICY = max(POLICIES)

_REPEAT_WIDTH = 5


def build_quality_report(docs: DataFrame, toxic_words: Sequence[str] = ()) -> DataFrame:
    """Return ``doc_id``, the ``METRICS`` and the ``failures`` bitmask for every row.

    Each row is evaluated on its own text, so null and duplicate ids have no effect. A null or empty
    text scores 0 on every metric and fails ``too_short``. Empty input gives an empty report. Texts
    are processed whole, so a worker needs tens of times a text's size in memory. No shuffle occurs.

    ``toxic_words`` is a corpus-specific list, e.g. from ``word_lists.learn_toxic_words``. Without
    it, no row fails the ``toxic`` rule.
    """
    return _evaluate_rules(docs, toxic_words).select(
        "document.doc_id", *METRICS, "failures"
    )


def apply_policy(report: DataFrame, version: int = LATEST_POLICY) -> DataFrame:
    """Add the ``policy`` version, a ``kept`` flag and the failed rules as ``reasons``."""
    failed_rules = (
        when(_fails_any_rule(RULE_BITS[name]), lit(name))
        for name in _get_policy_rules(version)
    )
    return report.withColumns(
        {
            "kept": passes_policy(version),
            "policy": lit(version),
            "reasons": array_compact(array(*failed_rules)),
        }
    )


def filter_by_quality(
    docs: DataFrame, version: int = LATEST_POLICY, toxic_words: Sequence[str] = ()
) -> DataFrame:
    """Return the rows of ``docs`` that pass a policy, with all their columns unchanged.

    As in ``build_quality_report``, null and empty texts fail and duplicate rows are preserved.
    """
    return unwrap_document(
        _evaluate_rules(docs, toxic_words).filter(passes_policy(version))
    )


def passes_policy(version: int) -> Column:
    """Return a predicate for the quality report rows that pass all of a policy's rules."""
    return ~_fails_any_rule(_get_policy_mask(version))


def ablate(report: DataFrame, version: int = LATEST_POLICY) -> DataFrame:
    """Measure the impact of a policy's rules, with one row per ``rule`` that any document fails.

    ``n_failed`` counts the documents that fail it. ``n_regained`` and ``words_regained`` count the
    documents and words that would be kept without it. ``always_with`` and ``ever_with`` are
    bitmasks of the other rules failed by all, or by any, of the failing documents.
    """
    rules = (
        struct(
            lit(name).alias("rule"), lit(RULE_BITS[name]).cast("bigint").alias("bit")
        )
        for name in _get_policy_rules(version)
    )
    return (
        report.groupBy(
            col("failures").bitwiseAND(_get_policy_mask(version)).alias("failures")
        )
        .agg(count("*").alias("n"), F.sum("n_words").alias("n_words"))
        .select("*", inline(array(*rules)))
        .filter("failures & bit != 0")
        .groupBy("rule", "bit")
        .agg(
            F.sum("n").alias("n_failed"),
            expr("sum(if(failures = bit, n, 0)) AS n_regained"),
            expr("sum(if(failures = bit, n_words, 0)) AS words_regained"),
            expr("bit_and(failures ^ bit) AS always_with"),
            expr("bit_or(failures ^ bit) AS ever_with"),
        )
    )


def compare_policies(report: DataFrame) -> DataFrame:
    """Count the documents and words kept by each ``policy`` version."""
    totals = (
        struct(
            lit(version).alias("policy"),
            count_if(passes_policy(version)).alias("n_kept"),
            zeroifnull(F.sum(when(passes_policy(version), col("n_words")))).alias(
                "words_kept"
            ),
        )
        for version in POLICIES
    )
    return report.agg(array(*totals).alias("totals")).select(inline("totals"))


def _get_policy_rules(version: int) -> tuple[str, ...]:
    if version not in POLICIES:
        raise ValueError(
            f"no policy has version {version}; there are {sorted(POLICIES)}"
        )
    return POLICIES[version]


def _get_policy_mask(version: int) -> int:
    return sum(RULE_BITS[name] for name in _get_policy_rules(version))


def _fails_any_rule(mask: int) -> Column:
    return col("failures").bitwiseAND(mask) != 0


def _evaluate_rules(docs: DataFrame, toxic_words: Sequence[str]) -> DataFrame:
    schema = ", ".join(f"{name} BIGINT" for name in METRICS)
    metrics_udf = chunked_arrow_udf(
        partial(_compute_metrics, toxic_words=toxic_words), schema
    )
    failure_bits = (
        expr(f"if({condition}, {RULE_BITS[name]}L, 0L)")
        for name, condition in RULES.items()
    )
    return (
        wrap_document(docs, measured=metrics_udf(whole_text()))
        .select("document", "measured.*")
        .withColumn(
            "failures", reduce(lambda acc, bit: acc.bitwiseOR(bit), failure_bits)
        )
    )


def _compute_metrics(texts: pa.Array, toxic_words: Sequence[str]) -> Columns:
    words = Words.of(texts)
    return (
        _compute_word_metrics(words, toxic_words)
        | _compute_repetition_metrics(words)
        | _compute_line_metrics(texts)
    )


def _compute_word_metrics(
    words: Words, toxic_words: Sequence[str]
) -> dict[str, np.ndarray]:
    """Compute the metrics once per distinct word, then sum them per text."""
    vocabulary = words.vocabulary
    lengths = pc.utf8_length(vocabulary)
    normalized_words = normalize_words(vocabulary)
    abusive_words = [word + suffix for word in ABUSIVE_WORDS for suffix in ("", "s")]
    per_word = {
        "word_chars": lengths,
        "n_symbols": pc.count_substring_regex(vocabulary, "[#*$%&|<>]"),
        "n_letter_words": pc.match_substring_regex(vocabulary, r"\pL"),
        "n_capital_words": pc.and_(
            pc.utf8_is_upper(vocabulary), pc.greater(lengths, 1)
        ),
        "n_garbled_words": pc.match_substring_regex(vocabulary, r"[\p{Cc}\x{FFFD}]"),
        "n_abusive_words": is_listed(normalized_words, abusive_words),
        "n_toxic_words": is_listed(normalized_words, toxic_words),
    }
    return {"n_words": words.counts} | {
        name: sums(to_numpy(values)[words.ids], words.bounds)
        for name, values in per_word.items()
    }


def _compute_repetition_metrics(words: Words) -> dict[str, np.ndarray]:
    text_keys = counts_to_row_indices(words.counts) << 32
    starts = words.window_starts(_REPEAT_WIDTH)
    window_ids = dense_ranks(
        text_keys[starts] | words.window_classes(_REPEAT_WIDTH)[starts]
    )
    repeated_starts = starts[np.bincount(window_ids)[window_ids] > 1]
    is_repeated = np.zeros(len(words.ids), bool)
    for offset in range(_REPEAT_WIDTH):
        is_repeated[repeated_starts + offset] = True

    text_word_keys, occurrences = np.unique(text_keys | words.ids, return_counts=True)
    top_word_counts = np.zeros(len(words.counts), np.int64)
    np.maximum.at(top_word_counts, text_word_keys >> 32, occurrences)
    return {
        "n_repeat_words": sums(is_repeated, words.bounds),
        "n_top_word": top_word_counts,
    }


def _compute_line_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    counts = to_numpy(pc.list_value_length(lines_per_text))
    trimmed = pc.ascii_trim_whitespace(lines)
    has_word = to_numpy(pc.not_equal(trimmed, ""))
    line_keys = (
        counts_to_row_indices(counts) << 32
        | lines.dictionary_encode().indices.to_numpy()
    )
    is_duplicate = has_word.copy()
    is_duplicate[np.unique(line_keys, return_index=True)[1]] = False
    per_line = {
        "n_lines": has_word,
        "n_dup_lines": is_duplicate,
        "n_bullet_lines": to_numpy(
            pc.match_substring_regex(trimmed, "^(?:[•‣◦▪]|[-*] )")
        ),
        "n_ellipsis_lines": to_numpy(
            pc.match_substring_regex(trimmed, r"(?:\.\.\.|…)$")
        ),
    }
    return {
        name: sums(flags, counts_to_bounds(counts)) for name, flags in per_line.items()
    }
