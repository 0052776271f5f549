import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gameshelf.llm import jobs
from gameshelf.llm.byte_cnn import ByteNetwork, NetworkConfig, init_network
from gameshelf.llm.language_id import identify_languages, train_language_model
from gameshelf.sources.tables import table_path
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    with_doc_ids,
    generate_text,
    read_sample_rows,
    table,
)

FAST_CONFIG = NetworkConfig(steps=60)


def greek(text):
    """Map lowercase Latin letters to Greek letters to create a synthetic language."""
    return text.translate(
        {ord("a") + offset: ord("α") + offset for offset in range(26)}
    )


def make_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "text STRING, lang STRING")


@pytest.fixture(scope="module")
def model(spark):
    rows = [(generate_text(n, 60), "xx") for n in range(3_000)]
    rows += [(greek(generate_text(n, 60)), "yy") for n in range(9)]
    rows += [(None, "zz"), ("123", "zz"), ("unlabelled", None)]
    return train_language_model(
        make_labelled_df(spark, rows), max_documents=30, design=FAST_CONFIG
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs = read_sample_rows(sample_dir)
    held_out_labels = {
        row["doc_id"]: row["lang"]
        for row in docs
        if zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2
    }
    predictions = collect_sorted_rows(
        jobs.detect_languages(spark, sample_dir), "doc_id", "held_out", "lang_pred"
    )
    assert {
        doc_id for doc_id, held_out, _ in predictions if held_out
    } == held_out_labels.keys()
    assert sum(
        held_out_labels.get(doc_id) == language for doc_id, _, language in predictions
    ) >= 0.97 * len(held_out_labels)

    mislabelled_docs = [
        row | {"lang": "wrong"} if row["doc_id"] in held_out_labels else row
        for row in docs[::-1]
    ]
    pq.write_table(
        pa.Table.from_pylist(mislabelled_docs), table_path(tmp_path, "documents")
    )
    rerun_df = jobs.detect_languages(spark, str(tmp_path))
    assert (
        collect_sorted_rows(rerun_df, "doc_id", "held_out", "lang_pred") == predictions
    )


def test_small_training_sample_includes_rare_language(model):
    assert model.languages == ("xx", "yy")


def test_learns_languages_from_duplicated_or_mostly_numeric_texts(spark):
    def to_cyrillic(text):
        return text.translate(
            {ord("a") + offset: ord("а") + offset for offset in range(26)}
        )

    rows = [(generate_text(n, 60), "xx") for n in range(500)]
    rows += [(greek(generate_text(n % 5, 60)), "yy") for n in range(10_000)]
    rows += [
        (f"{'7 ' * 999 * n}{to_cyrillic(generate_text(n, 30))}{' 12' * 30_000}", "zz")
        for n in range(20)
    ]
    model = train_language_model(
        make_labelled_df(spark, rows), max_documents=200, design=FAST_CONFIG
    )
    texts = pa.array(
        [convert(generate_text(99, 40)) for convert in (str, greek, to_cyrillic)]
    )
    assert model.identify(texts)["lang_pred"].to_pylist() == ["xx", "yy", "zz"]


def test_handles_edge_case_rows_and_does_not_truncate_long_text(spark, model):
    mixed_text = f"{generate_text(1, 200_000)} {greek(generate_text(2, 300_000))}"
    rows = with_doc_ids([None, "", " 12 ?", "😀 — €", mixed_text])
    rows += [(None, generate_text(3, 9))] + [(5, greek("abc de"))] * 2
    result_df = identify_languages(
        table(spark, rows, [*CONFLICTING_COLUMNS, "score"]), model
    )
    predictions = collect_sorted_rows(
        result_df, "doc_id", "lang_pred", "score", "found"
    )
    assert [row[1] for row in predictions] == [
        "xx",
        "und",
        "und",
        "und",
        "und",
        "yy",
        "yy",
        "yy",
    ]
    assert [row[2] for row in predictions[1:6]] == [
        0,
        0,
        0,
        0,
        pytest.approx(0.75, abs=0.02),
    ]
    assert all(0 <= score <= 1 and extra == "found" for *_, score, extra in predictions)


def test_handles_empty_inference_and_training_data(spark, model):
    assert identify_languages(table(spark, []), model).isEmpty()
    result_df = identify_languages(
        table(spark, [(1, "words")]), train_language_model(make_labelled_df(spark, []))
    )
    assert collect_sorted_rows(result_df, "lang_pred", "score") == [("und", 0)]


def test_forward_pass_matches_loop_based_reference():
    config = NetworkConfig(window=12)
    window = np.random.default_rng(2).integers(257, size=12)
    network, features = init_network(config, 3), []
    for filter_index, width in enumerate(
        np.repeat(config.widths, config.filters_per_width)
    ):
        kernel = network.filters[:, filter_index].reshape(-1, config.embedding)
        responses = [
            sum(
                kernel[offset] @ network.embedding[window[start + offset]]
                for offset in range(width)
            )
            for start in range(12 - max(config.widths) + 1)
        ]
        features.append(max(max(responses) + network.filter_biases[filter_index], 0))
    exp_logits = np.exp(features @ network.output + network.output_biases)
    assert network.probabilities(window[None])[0] == pytest.approx(
        exp_logits / exp_logits.sum(), abs=1e-6
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    windows = rng.integers(9, size=(6, 12))
    labels = rng.integers(3, size=6)
    network = ByteNetwork(
        *(w.astype(float) for w in vars(init_network(NetworkConfig(), 3)).values())
    )

    def compute_loss(net):
        return -np.log(net.probabilities(windows)[np.arange(6), labels]).mean()

    for name, gradient in vars(network.gradients(windows, labels)).items():
        weights = getattr(network, name)
        perturbation = (
            1e-7 * rng.normal(size=weights.shape) * (name != "filters" or weights != 0)
        )
        loss_delta = compute_loss(
            replace(network, **{name: weights + perturbation})
        ) - compute_loss(network)
        assert loss_delta == pytest.approx((gradient * perturbation).sum(), rel=1e-3)
