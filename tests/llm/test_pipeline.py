from pathlib import Path

import pytest

import corpus_pipeline
from gameshelf.llm import jobs
from gameshelf.scratch import stage
from gameshelf.sources.tables import table_path
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS, generate_text, table

EXTRA_COLUMNS = [*CONFLICTING_COLUMNS, "n_words", "n_removed", "replaced", "length"]


def test_stages_produce_expected_rows_and_preserve_columns(spark, tmp_path):
    base_text = generate_text(1, 200)
    unique_text = generate_text(2, 100)
    long_text = generate_text(3, 300_000)
    prefix_text = generate_text(1, 100)
    # The email address is synthetic test data.
    pii_text = f"{generate_text(4, 30)} someone@example.org"
    rows = [
        (None, unique_text),
        (1, base_text),
        (1, base_text),
        (2, f"{base_text} again"),
        (3, f"{unique_text}\n{prefix_text}"),
    ]
    rows += [
        (4, prefix_text),
        (5, pii_text),
        (6, long_text),
        (7, unique_text.upper()),
        *enumerate(EDGE_CASE_TEXTS, 8),
    ]
    docs_df = source_df = table(spark, rows, EXTRA_COLUMNS)
    doc_ids_by_stage = []
    for _, transform in corpus_pipeline.STAGES[:-1]:
        docs_df = stage(transform(spark, docs_df, str(tmp_path)))
        assert docs_df.dtypes == source_df.dtypes
        assert collect_sorted_rows(docs_df.select(*EXTRA_COLUMNS).distinct()) == [
            tuple(EXTRA_COLUMNS)
        ]
        doc_ids_by_stage.append(
            [doc_id for doc_id, in collect_sorted_rows(docs_df, "doc_id")]
        )
    assert doc_ids_by_stage == [
        [None, 1, 1, 2, 3, 4, 5, 6],
        [None, 1, 3, 4, 5, 6],
        *[[None, 1, 3, 5, 6]] * 2,
    ]
    texts = dict(collect_sorted_rows(docs_df, "doc_id", "text"))
    assert "someone" not in texts[5] and len(texts.pop(5)) == len(pii_text)
    assert texts == {
        None: unique_text,
        1: base_text,
        3: f"{unique_text}\n",
        6: long_text,
    }

    source_df.write.parquet(table_path(tmp_path, "documents"))
    pieces_df = jobs.build_training_pieces(docs_df)
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert collect_sorted_rows(packed_df, *pieces_df.columns) == collect_sorted_rows(
        pieces_df
    )
    next_offsets = {}
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert (
            offset == next_offsets.get(sequence_id, 0)
            and offset + length <= jobs.SEQUENCE_TOKENS
        )
        next_offsets[sequence_id] = offset + length


def test_each_stage_handles_null_empty_and_duplicate_rows(spark, tmp_path):
    docs_df = table(
        spark,
        [
            (None, None),
            (1, None),
            (2, ""),
            (3, generate_text(1, 60)),
            (3, generate_text(1, 60)),
        ],
    )
    doc_ids_by_stage = {
        name: [
            doc_id
            for (doc_id,) in collect_sorted_rows(
                transform(spark, docs_df, str(tmp_path)), "doc_id"
            )
        ]
        for name, transform in corpus_pipeline.STAGES
    }
    assert doc_ids_by_stage == {
        "quality_rules": [3, 3],
        "jaccard_join": [None, 1, 2, 3],
        "substring_dedup": [3, 3],
        "pii_pseudonyms": [None, 1, 2, 3, 3],
        "best_fit_packing": [None, 1, 2, 3, 3],
    }


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, out_dir, monkeypatch
):
    table(spark, [(1, "a"), (2, "b"), (3, "c")]).write.parquet(
        table_path(tmp_path, "documents")
    )
    input_counts = []

    def drop_first_row(spark, docs_df, sf_dir):
        input_counts.append(docs_df.count())
        if input_counts == [3, 2]:
            Path(out_dir, "second", "0-cut-short").mkdir(parents=True)
            raise InterruptedError
        return docs_df.orderBy("doc_id").offset(1)

    stages = [
        ("first", drop_first_row),
        ("second", drop_first_row),
        ("last", lambda *args: args[1]),
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, str(tmp_path), out_dir)
    for _ in range(2):
        assert collect_sorted_rows(
            corpus_pipeline.run(spark, str(tmp_path), out_dir)
        ) == [(3, "c")]
        assert input_counts == [3, 2, 2]

    with monkeypatch.context() as patch, pytest.raises(
        ValueError, match="other documents"
    ):
        patch.setenv(jobs.KEY_ENV_VAR, "another key, made up for the test")
        corpus_pipeline.run(spark, str(tmp_path), out_dir)
    table(spark, [(4, "d")]).write.parquet(table_path(tmp_path, "documents"), "append")
    with pytest.raises(ValueError, match="other documents"):
        corpus_pipeline.run(spark, str(tmp_path), out_dir)


def test_empty_input_returns_no_pieces(spark, tmp_path):
    table(spark, []).write.parquet(table_path(tmp_path, "documents"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
