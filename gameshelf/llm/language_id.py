"""Train a language identification model on labelled documents and apply it to any text."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, shiftrightunsigned, xxhash64

from gameshelf.llm.arrays import (
    from_blobs,
    splitmix64,
    counts_to_row_indices,
    concat_ranges,
    to_blobs,
    to_numpy,
)
from gameshelf.llm.byte_cnn import PADDING, ByteNetwork, NetworkConfig, train
from gameshelf.llm.documents import unwrap_document, whole_text, wrap_document
from gameshelf.llm.tasks import Columns, chunked_arrow_udf, map_chunks
from gameshelf.operators.joins import join_aggregate
from gameshelf.operators.ordering import with_row_number
from gameshelf.operators.picking import keep_first
from gameshelf.scratch import stage, stage_with_metrics

UNDETERMINED = "und"

_WINDOWS_PER_BATCH = 512


@dataclass(frozen=True)
class LanguageModel:
    """A trained network of a few KB, and the language label of each of its classes."""

    languages: tuple[str, ...]
    network: ByteNetwork | None
    design: NetworkConfig

    def identify(self, texts: pa.Array) -> Columns:
        """Return each text's most likely language and its mean probability over all windows."""
        totals = np.zeros((len(texts), len(self.languages) + 1))
        if self.languages:
            windows, row_indices, letter_counts = _split_into_windows(
                texts, self.design
            )
            for start in range(0, len(windows), _WINDOWS_PER_BATCH):
                batch = slice(start, start + _WINDOWS_PER_BATCH)
                weighted_probs = (
                    self.network.probabilities(windows[batch])
                    * letter_counts[batch, None]
                )
                np.add.at(totals[:, 1:], row_indices[batch], weighted_probs)
            totals[~to_numpy(pc.match_substring_regex(texts, r"\pL"))] = 0
        return {
            "lang_pred": pa.array([UNDETERMINED, *self.languages]).take(
                totals.argmax(axis=1)
            ),
            "score": (totals.max(axis=1) / totals.sum(axis=1).clip(min=1e-9)).round(5),
        }


def train_language_model(
    labelled: DataFrame,
    max_documents: int = 4_000,
    design: NetworkConfig = NetworkConfig(),
) -> LanguageModel:
    """Train on ``text`` and ``lang`` only, skipping rows that lack either or contain no letters.

    The sample holds at most ``max_documents`` distinct texts, balanced across languages as far as
    the data allows. Duplicates count once. Training windows are sampled from the full length of
    these texts. Both sampling steps are hash-based, so row order doesn't matter.
    """
    sample, sample_size = _stratified_sample(labelled, max_documents)
    per_text = math.ceil(design.steps * design.batch / max(sample_size, 1))
    window_sampler = partial(_sample_windows, design=design, per_text=per_text)
    examples = map_chunks(
        sample, window_sampler, "lang STRING, window BINARY"
    ).toArrow()
    examples = examples.sort_by([("lang", "ascending"), ("window", "ascending")])
    windows = from_blobs(examples["window"].combine_chunks(), "<i2")[0].reshape(
        -1, design.window
    )
    languages, labels = np.unique(examples["lang"].to_numpy(), return_inverse=True)
    network = train(windows, labels, design) if len(languages) else None
    return LanguageModel(tuple(languages), network, design)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1, predicted from the full text alone.

    Windows are weighted by letter count, so in a mixed-language text the score approximates the
    language's share. The result is ``und`` with score 0 if the text is null or has no letters, or
    if the model had no training data. Ties go to the language that sorts first by name.

    Duplicate rows are kept, empty input returns no rows, and existing columns with the two new
    names are replaced. A text needs worker memory of tens of times its size.
    """
    identify_udf = chunked_arrow_udf(model.identify, "lang_pred STRING, score DOUBLE")
    rows = wrap_document(docs, found=identify_udf(whole_text()))
    return unwrap_document(
        rows, lang_pred=col("found.lang_pred"), score=col("found.score")
    )


def _stratified_sample(
    labelled: DataFrame, max_documents: int
) -> tuple[DataFrame, int]:
    """Return the texts with the smallest hashes, round-robin across languages, and their count."""
    key_cols = ["lang", "draw"]
    rows = (
        labelled.select(col("lang").cast("string"), whole_text().alias("text"))
        .filter("lang IS NOT NULL")
        .withColumn("draw", shiftrightunsigned(xxhash64("text"), 1))
    )
    hashes = stage(rows.filter(col("text").rlike(r"\p{L}")).select(key_cols).distinct())
    # Hashes are uniform, so a language's text count gives a cutoff for pruning before ranking.
    candidates = join_aggregate(hashes, hashes.groupBy("lang").count(), "lang").filter(
        col("draw") / 2.0**63 * col("count") < 2 * max_documents + 100
    )
    ranked = with_row_number(stage(candidates), "place", ["draw"], ["lang"]).orderBy(
        "place", "lang"
    )
    sampled_keys, metrics = stage_with_metrics(
        ranked.limit(max_documents).select(key_cols), texts=count("*")
    )
    return (
        keep_first(rows.join(broadcast(sampled_keys), key_cols), key_cols, ["text"]),
        metrics["texts"],
    )


def _sample_windows(
    sample: pa.RecordBatch, design: NetworkConfig, per_text: int
) -> Iterator[Columns]:
    windows, row_indices, _ = _split_into_windows(sample["text"], design)
    positions = concat_ranges(0, np.bincount(row_indices))
    shuffled = np.lexsort(
        (
            splitmix64(
                splitmix64(sample["draw"].to_numpy())[row_indices]
                + splitmix64(positions)
            ),
            row_indices,
        )
    )
    selected = shuffled[positions < per_text]
    offsets = np.arange(len(selected) + 1) * design.window
    blobs = to_blobs(windows[selected].astype("<i2").ravel(), offsets)
    yield {"lang": sample["lang"].take(row_indices[selected]), "window": blobs}


def _split_into_windows(
    texts: pa.Array, design: NetworkConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split lowercased texts into byte windows that overlap by the widest filter's width minus one.

    Returns the windows that may contain a letter, the row index of each, and each one's count of
    bytes that may belong to a letter.
    """
    content, offsets = from_blobs(pc.utf8_lower(texts))
    stride = design.window - max(design.widths) + 1
    window_counts = -(-np.diff(offsets) // stride)
    row_indices = counts_to_row_indices(window_counts)
    starts = offsets[row_indices] + stride * concat_ranges(0, window_counts)
    padded = np.append(content.astype(np.int16), np.zeros(design.window, np.int16))
    windows = np.lib.stride_tricks.sliding_window_view(padded, design.window)[starts]
    is_padding = (
        np.arange(design.window) >= (offsets[row_indices + 1] - starts)[:, None]
    )
    is_letter = (windows >= 0x80) | ((windows >= ord("a")) & (windows <= ord("z")))
    letter_counts = (is_letter & ~is_padding).sum(axis=1)
    windows[is_padding] = PADDING
    return (
        windows[letter_counts > 0],
        row_indices[letter_counts > 0],
        letter_counts[letter_counts > 0],
    )
