from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from gameshelf.llm import jobs
from gameshelf.llm.fingerprints import (
    FINGERPRINT_SIZE,
    fingerprint,
    fingerprints,
    estimate_jaccard,
    build_phrase_sets,
)
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    mutate_text,
    with_doc_ids,
    generate_text,
    read_sample_rows,
    table,
)


def phrases_by_trie(text):
    trie, start, phrases = {}, 0, set()
    node = trie
    for index, character in enumerate(text or ""):
        if character not in node:
            node[character] = {}
            phrases.add(text[start : index + 1])
            node, start = trie, index + 1
        else:
            node = node[character]
    return phrases


def hash_by_hand(phrase):
    """Return the top 31 bits of the summed SplitMix64 hashes of a phrase's 8-byte blocks."""
    encoded, total = phrase.encode(), 0
    for start in range(0, len(encoded), 8):
        value = int.from_bytes(encoded[start : start + 8].rjust(8, b"\0"), "little")
        value = (value + (len(encoded) - start + 1) * 0x9E3779B97F4A7C15) % 2**64
        value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
        value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
        total += value ^ value >> 31
    return total % 2**64 >> 33


def reference_fingerprint(text):
    return sorted(set(map(hash_by_hand, phrases_by_trie(text))))[:FINGERPRINT_SIZE]


def reference_similarity(left, right):
    sample = set(sorted({*left, *right})[:FINGERPRINT_SIZE])
    return len(sample.intersection(left, right)) / len(sample) if sample else 1.0


def jaccard(left, right):
    left = phrases_by_trie(left)
    right = phrases_by_trie(right)
    return len(left & right) / len(left | right) if left | right else 1.0


def compute_similarities(spark, text, other_texts):
    fingerprints_col = fingerprints({"one": lit(text), "other": "text"})
    df = table(spark, with_doc_ids(other_texts), CONFLICTING_COLUMNS).withColumn(
        "of", fingerprints_col
    )
    return [
        similarity
        for _, similarity in collect_sorted_rows(
            df.select("doc_id", estimate_jaccard("of.one", "of.other"))
        )
    ]


def test_splits_text_into_shortest_unseen_phrases():
    assert list(build_phrase_sets(["aababcabcdé😀ab"])) == [
        {"a", "ab", "abc", "abcd", "é", "😀"}
    ]


@given(st.lists(st.text("ab", max_size=12), max_size=30))
def test_shared_prefix_reuse_does_not_change_phrases(texts):
    for batch in (texts, sorted(texts)):
        assert list(build_phrase_sets(batch)) == list(map(phrases_by_trie, batch))


def test_sample_fingerprints_match_reference(spark, sample_dir):
    expected = {
        row["doc_id"]: reference_fingerprint(row["text"])
        for row in read_sample_rows(sample_dir)
    }
    assert (
        dict(collect_sorted_rows(jobs.fingerprint_documents(spark, sample_dir)))
        == expected
    )


def test_similarity_is_exact_for_short_and_edge_case_texts(spark):
    for text in ("", "one two"):
        assert compute_similarities(spark, text, EDGE_CASE_TEXTS) == [
            jaccard(text, other) for other in EDGE_CASE_TEXTS
        ]


def test_similarity_approximates_jaccard_of_phrase_sets(spark):
    text = generate_text(0, 2_000)
    other_texts = [
        text,
        *(mutate_text(text, n, 10 * n) for n in range(1, 20)),
        generate_text(1, 2_000),
        text.upper(),
    ]
    estimates = compute_similarities(spark, text, other_texts)
    errors = [
        abs(estimate - jaccard(text, other))
        for estimate, other in zip(estimates, other_texts)
    ]
    assert errors[0] == 0 and max(errors) < 0.15 and sum(errors) / len(errors) < 0.06


def test_fingerprint_does_not_truncate_long_text(spark):
    text = generate_text(0, 300_000)
    rows = [(None, text), (1, text), (1, text), (2, f"{text} {text.upper()}")]
    actual = [
        hashes
        for _, hashes in collect_sorted_rows(
            table(spark, rows).select("doc_id", fingerprint("text"))
        )
    ]
    assert actual[0] == actual[1] == actual[2] != actual[3]
    assert all(
        hashes == sorted(set(hashes)) and len(hashes) == FINGERPRINT_SIZE
        for hashes in actual
    )


def test_duplicate_sample_texts_have_identical_fingerprints(spark, sample_dir):
    fingerprints_by_id = dict(
        collect_sorted_rows(jobs.fingerprint_documents(spark, sample_dir))
    )
    pairs = {
        (row["text"], tuple(fingerprints_by_id[row["doc_id"]]))
        for row in read_sample_rows(sample_dir)
    }
    assert len(pairs) == len(dict(pairs)) < len(fingerprints_by_id)


def test_empty_input_returns_no_fingerprints(spark):
    assert table(spark, []).select(fingerprint("text")).isEmpty()
