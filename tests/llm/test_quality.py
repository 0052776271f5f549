import re
from collections import Counter

import pytest

from gameshelf.llm import jobs, quality
from gameshelf.llm.quality import (
    ablate,
    apply_policy,
    build_quality_report,
    compare_policies,
    filter_by_quality,
)
from tests.helpers import (
    assert_matches_statement,
    get_executed_plan,
    collect_sorted_rows,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    with_doc_ids,
    generate_text,
    read_sample_rows,
    table,
    split_words,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
CLEAN_TEXT = generate_text(1, 100)
CLEAN_WORDS = CLEAN_TEXT.split()

# Synthetic low-quality texts, each designed to fail exactly one rule.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 9),
    "repeats_itself": f"{CLEAN_TEXT} {generate_text(1, 12)}",
    "odd_word_length": " ".join(word * 7 for word in CLEAN_WORDS),
    "many_symbols": " ".join(f"#{word}" for word in CLEAN_WORDS),
    "duplicate_lines": f"{CLEAN_TEXT}\nread more\nread more\nlog in\nread more",
    "only_bullets": "\n".join(f"• {generate_text(seed, 9)}" for seed in range(9)),
    "trails_off": "\n".join(f"{generate_text(seed, 9)}..." for seed in range(9)),
    "few_letters": " ".join(
        f"{word} {index + 100}" for index, word in enumerate(CLEAN_WORDS)
    ),
    "shouting": CLEAN_TEXT.upper(),
    "one_word_dominates": " buy ".join(CLEAN_WORDS),
    "garbled": CLEAN_TEXT.replace("a", "�"),
    "abusive": f"Idiots! {CLEAN_TEXT} (moron)",
    "toxic": f"¡GRÖMPF! {CLEAN_TEXT} grömpf",
}


def reference_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
    )


def test_sample_metrics_match_reference(spark, sample_dir):
    result_df = jobs.judge_quality(spark, sample_dir).select(
        *BASE_COLUMNS, "base_failed"
    )
    assert_matches_statement(result_df, "base_measurements", sample_dir)
    expected_metrics = sorted(
        reference_metrics(r["doc_id"], r["text"]) for r in read_sample_rows(sample_dir)
    )
    assert collect_sorted_rows(result_df) == [
        (*row, row[1] < 10 or 5 * row[5] > row[1]) for row in expected_metrics
    ]


def test_sample_keeps_clean_and_rejects_low_quality_documents(spark, sample_dir):
    kept_by_id = dict(
        collect_sorted_rows(
            jobs.judge_quality(spark, sample_dir).filter("NOT base_failed"),
            "doc_id",
            "kept",
        )
    )
    labels = [
        row
        for row in read_sample_rows(sample_dir, "labels")
        if row["doc_id"] in kept_by_id
    ]
    clean_kept = [
        kept_by_id[row["doc_id"]]
        for row in labels
        if row["quality"] and not row["toxic"]
    ]
    low_quality_kept = [
        kept_by_id[row["doc_id"]] for row in labels if not row["quality"]
    ]
    assert sum(clean_kept) >= 0.98 * len(clean_kept) and sum(
        low_quality_kept
    ) <= 0.1 * len(low_quality_kept)


def test_edge_case_metrics_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\na\na\r\n \n \n\n\na ",
        "x " * 5,
        "x " * 6,
        "a b c d",
        "e a b c d e",
    ]
    rows = with_doc_ids(
        [*texts, *LOW_QUALITY_TEXTS.values(), generate_text(1, 600_000, vocabulary=20)]
    )
    rows += [(None, CLEAN_TEXT), (1, CLEAN_TEXT), (1, CLEAN_TEXT)]
    report_df = build_quality_report(
        table(spark, rows, [*CONFLICTING_COLUMNS, "n_words"])
    )
    assert Counter(collect_sorted_rows(report_df, *BASE_COLUMNS)) == Counter(
        reference_metrics(*row) for row in rows
    )


def test_each_rule_sets_a_distinct_failure_bit(spark):
    docs_df = table(spark, with_doc_ids([*LOW_QUALITY_TEXTS.values(), CLEAN_TEXT]))
    result_df = apply_policy(build_quality_report(docs_df, toxic_words=["Grömpf"]))
    expected = [
        (bit, 1 << bit, False, [name]) for bit, name in enumerate(quality.RULES)
    ]
    expected.append((len(LOW_QUALITY_TEXTS), 0, True, []))
    assert (
        collect_sorted_rows(result_df, "doc_id", "failures", "kept", "reasons")
        == expected
    )


def test_policies_and_ablations_are_computed_from_failure_bitmask(spark):
    texts = [
        CLEAN_TEXT,
        CLEAN_TEXT.upper(),
        LOW_QUALITY_TEXTS["many_symbols"].upper(),
        LOW_QUALITY_TEXTS["abusive"],
        None,
    ]
    report_df = build_quality_report(table(spark, with_doc_ids(texts))).select(
        "failures", "n_words"
    )
    symbols_bit = quality.RULE_BITS["many_symbols"]
    shouting_bit = quality.RULE_BITS["shouting"]
    assert collect_sorted_rows(compare_policies(report_df)) == [
        (1, 4, 402),
        (2, 2, 202),
        (3, 1, 100),
        (4, 1, 100),
    ]
    assert collect_sorted_rows(ablate(report_df, version=2).drop("bit")) == [
        ("many_symbols", 1, 0, 0, shouting_bit, shouting_bit),
        ("shouting", 2, 1, 100, 0, symbols_bit),
        ("too_short", 1, 1, 0, 0, 0),
    ]
    with pytest.raises(ValueError, match="no policy"):
        apply_policy(report_df, 99)


def test_filter_computes_metrics_once_and_preserves_columns(spark):
    filtered_df = filter_by_quality(
        table(spark, with_doc_ids([CLEAN_TEXT, *EDGE_CASE_TEXTS]), CONFLICTING_COLUMNS)
    )
    assert collect_sorted_rows(filtered_df) == [(0, CLEAN_TEXT, *CONFLICTING_COLUMNS)]
    assert get_executed_plan(filtered_df).count("ArrowEvalPython") == 1


def test_empty_input_returns_empty_report(spark):
    report_df = build_quality_report(table(spark, []))
    assert report_df.isEmpty() and ablate(report_df).isEmpty()
