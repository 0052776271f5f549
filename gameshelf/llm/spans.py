"""Merge and remove word spans: zero-based, half-open ``[start, end)`` ranges within a text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from gameshelf.llm.arrays import dense_ranks, to_numpy
from gameshelf.llm.documents import unwrap_with_text, whole_text, wrap_document
from gameshelf.llm.tasks import Columns, chunked_arrow_udf, materialize
from gameshelf.llm.words import split_words, word_offsets

SPAN_SCHEMA = "doc_id BIGINT, version BIGINT, start INT, end INT"
MAX_SPANS_PER_TASK = 1_000_000

_TEXT_KEYS = ["doc_id", "version"]


def text_version() -> Column:
    """Return a content hash that distinguishes texts with the same ``doc_id``."""
    return xxhash64(whole_text())


def merge_spans(spans: Columns) -> dict[str, np.ndarray]:
    """Merge overlapping or adjacent spans within an in-memory batch."""
    doc_ids, versions, starts, ends = (
        np.asarray(spans[name]) for name in (*_TEXT_KEYS, "start", "end")
    )
    text_keys = dense_ranks(doc_ids, versions) << 32
    order = np.argsort(text_keys + starts)
    running_max_end = np.maximum.accumulate((text_keys + ends)[order])
    is_group_start = (text_keys + starts)[order] > np.append(-1, running_max_end)[:-1]
    first_indices = order[is_group_start]
    return {
        "doc_id": doc_ids[first_indices],
        "version": versions[first_indices],
        "start": starts[first_indices],
        "end": running_max_end[np.roll(is_group_start, -1)] - text_keys[first_indices],
    }


def remove_spans(docs: DataFrame, spans: DataFrame, report: bool) -> DataFrame:
    """Remove the words in ``spans``, along with their trailing whitespace, from ``docs``.

    All other text is preserved, and a null text stays null. If ``report`` is true, also add
    ``n_words`` (before removal), ``n_removed`` and ``removed`` (the sorted, merged spans).
    """
    wrapped_df = wrap_document(
        docs, doc_id=col("doc_id").cast("bigint"), version=text_version()
    )
    strip_spans_udf = chunked_arrow_udf(_strip_spans, "text STRING, n_words BIGINT")
    stripped_df = (
        wrapped_df.join(
            _prepare_hash_join_side(materialize(_collect_spans_per_text(spans))),
            _TEXT_KEYS,
            "left",
        )
        .withColumn("removed", coalesce("removed", array()))
        .withColumn("cut", strip_spans_udf(whole_text("document.text"), "removed"))
    )
    report_columns = {
        "n_words": col("cut.n_words"),
        "n_removed": expr(
            "aggregate(removed, 0L, (sum, span) -> sum + span.end - span.start)"
        ),
        "removed": col("removed"),
    }
    return unwrap_with_text(
        stripped_df, col("cut.text"), **(report_columns if report else {})
    )


def _prepare_hash_join_side(per_text: DataFrame) -> DataFrame:
    """Prepare the spans as the build side of a shuffle hash join, to avoid sorting the texts.

    Spans grow with the corpus, so they are never broadcast. The hash table can't spill, so they
    are repartitioned beyond the session's shuffle partition count when necessary.
    """
    (n_spans,) = per_text.agg(zeroifnull(F.sum(size("removed")))).first()
    n_partitions = n_spans // MAX_SPANS_PER_TASK + 1
    if n_partitions > int(
        per_text.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ):
        per_text = per_text.repartition(n_partitions, *_TEXT_KEYS)
    return per_text.hint("shuffle_hash")


def _collect_spans_per_text(spans: DataFrame) -> DataFrame:
    """Collect each text's merged spans into one array, whose size is bounded by the text length."""
    window = Window.partitionBy(*_TEXT_KEYS).orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("opens", col("start") > coalesce(prev_max_end, lit(-1)))
        .withColumn("start", F.max(when(col("opens"), col("start"))).over(window))
        .groupBy(*_TEXT_KEYS, "start")
        .agg(F.max("end").alias("end"))
        .groupBy(*_TEXT_KEYS)
        .agg(sort_array(collect_list(struct("start", "end"))).alias("removed"))
    )


def _strip_spans(texts: pa.Array, removed: pa.Array) -> Columns:
    """Return the stripped texts (null for texts without spans) and the original word counts."""
    stripped: list[bytes | None] = [None] * len(texts)
    for row in np.flatnonzero(to_numpy(pc.list_value_length(removed))):
        text = texts[row].as_buffer().to_pybytes()
        offsets, spans = word_offsets(text), removed[row].values
        starts, ends = (
            offsets[spans.field(name).to_numpy()].tolist() for name in ("start", "end")
        )
        stripped[row] = b"".join(
            text[a:b] for a, b in zip([0, *ends], [*starts, len(text)])
        )
    return {
        "text": stripped,
        "n_words": to_numpy(pc.list_value_length(split_words(texts))),
    }
