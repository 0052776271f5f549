import random

import corpus_pipeline
from gameshelf.llm import jobs
from gameshelf.llm.word_lists import learn_toxic_words
from gameshelf.sources.tables import table_path
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    with_doc_ids,
    generate_text,
    table,
)

# The toxic words are synthetic test data. Documents with IDs below 20 are labelled toxic.
TOXIC_TEXTS = [
    f"¡Grömpf! {generate_text(seed, 40)} {'blarg,' if seed % 4 else 'grömpf'}"
    for seed in range(20)
]
ROWS = with_doc_ids(
    [*TOXIC_TEXTS, *(generate_text(seed, 40) for seed in range(20, 200))]
)
LABELS = [(doc_id, int(doc_id < 20)) for doc_id, _ in ROWS]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id BIGINT, toxic INT").coalesce(1)


def test_learns_only_discriminative_words_despite_edge_cases_and_duplicates(spark):
    duplicated_text = f"innocent {generate_text(999, 400)}"
    extra_texts = [
        *EDGE_CASE_TEXTS,
        *(f"{duplicated_text} x{n % 50}" for n in range(100)),
        generate_text(7, 300_000),
    ]
    rows = [*ROWS, *ROWS[:30], (None, TOXIC_TEXTS[0]), *enumerate(extra_texts, 200)]
    label_rows = [*LABELS, *((200 + n, 1) for n in range(len(extra_texts)))]
    label_rows += [(None, 1), (30, None), (1, 0), (9_999, 1)]
    docs_df = table(spark, rows, [*CONFLICTING_COLUMNS, "toxic", "family", "word"])
    assert learn_toxic_words(docs_df, labels(spark, label_rows)) == ["grömpf", "blarg"]


def test_sample_size_is_capped_but_word_list_is_not(spark):
    vocabulary = [f"w{n}" for n in range(6_000)]
    toxic_texts = [
        " ".join(random.Random(n).sample(vocabulary, len(vocabulary)))
        for n in range(40)
    ]
    rows = with_doc_ids([*toxic_texts, *(generate_text(n, 6_000) for n in range(80))])
    docs_df = table(spark, rows)
    labels_df = labels(spark, [(n, int(n < 40)) for n in range(120)])
    assert sorted(learn_toxic_words(docs_df, labels_df)) == sorted(vocabulary)
    assert learn_toxic_words(docs_df, labels_df, examples_per_class=2) == []


def test_learns_no_words_without_both_classes(spark):
    assert learn_toxic_words(table(spark, ROWS), labels(spark, LABELS[:20])) == []
    assert learn_toxic_words(table(spark, ROWS), labels(spark, [])) == []
    assert learn_toxic_words(table(spark, []), labels(spark, LABELS)) == []


def test_unlabelled_documents_are_filtered_using_labels_from_the_same_dataset(
    spark, tmp_path
):
    unlabelled_rows = [
        (200, f"BLARG {generate_text(200, 60)} grömpf."),
        (201, f"{generate_text(201, 60)} blarg"),
    ]
    docs_df = table(spark, [*ROWS, *unlabelled_rows])
    data_dir = str(tmp_path)
    docs_df.write.parquet(table_path(data_dir, "documents"))
    assert jobs.derive_toxic_words(docs_df, data_dir) == []

    labels(spark, LABELS).write.parquet(table_path(data_dir, "labels"))
    rejected_df = jobs.judge_quality(spark, data_dir, f"{data_dir}/out").filter(
        "NOT kept"
    )
    assert collect_sorted_rows(rejected_df, "doc_id", "reasons") == [
        (n, ["toxic"]) for n in (*range(20), 200)
    ]
    assert (tmp_path / "out/toxic_words/words.txt").read_text().split() == [
        "grömpf",
        "blarg",
    ]
    assert collect_sorted_rows(
        jobs.ablate_rules(spark, f"{data_dir}/out"), "rule", "n_failed"
    ) == [("toxic", 21)]
    assert collect_sorted_rows(
        jobs.compare_policies(spark, f"{data_dir}/out"), "n_kept"
    )[:2] == [(181,), (202,)]
    filtered_df = corpus_pipeline.filter_quality(spark, docs_df, data_dir)
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (n,) for n in (*range(20, 200), 201)
    ]
