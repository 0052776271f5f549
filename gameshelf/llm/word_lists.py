"""Word lists for the abusive-language quality rules: one static and one learned from labels.

No static list covers every language in a corpus. When some documents are labelled as toxic, the
words that distinguish them form a second list, which can be reviewed and edited like the first.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, log, xxhash64, zeroifnull

from gameshelf.llm.arrays import counts_to_row_indices, to_numpy
from gameshelf.llm.documents import select_id_and_text
from gameshelf.llm.shingles import SimilarityConfig
from gameshelf.llm.tasks import Columns, chunked_arrow_udf, map_chunks
from gameshelf.llm.words import Words
from gameshelf.operators.picking import keep_first
from gameshelf.scratch import stage

# English insults and derogatory terms; each also matches with a trailing "s".
ABUSIVE_WORDS = """
    asshole bastard bitch clown cretin cunt dickhead disgusting dumbass fucker idiot imbecile
    jackass loser moron motherfucker pathetic scum scumbag slut stupid trash wanker whore worthless
""".split()

EXAMPLES_PER_CLASS = 5_000
# A learned word must be this many times more frequent in toxic examples, and rare in clean ones.
MIN_LIFT = 20
MAX_CLEAN_SHARE = 0.002

_PUNCTUATION = "!\"#$%&'()*,.:;<>?[]|¡¿«»“”„‘’…"


def normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words and strip surrounding punctuation."""
    return pc.utf8_lower(pc.utf8_trim(words, _PUNCTUATION))


def is_listed(normalized_words: pa.Array, word_list: Sequence[str]) -> pa.Array:
    """Flag the normalized words that appear in ``word_list``, normalizing the list first."""
    return pc.is_in(normalized_words, normalize_words(pa.array(word_list, pa.string())))


def learn_toxic_words(
    docs: DataFrame, labels: DataFrame, examples_per_class: int = EXAMPLES_PER_CLASS
) -> list[str]:
    """Return the words associated with toxic documents, by descending log-likelihood ratio.

    ``labels`` has columns ``doc_id`` and ``toxic``. Up to ``examples_per_class`` ids per class are
    sampled by hash, and their full texts are read. Exact duplicates and most near-duplicates count
    as one example. The significance threshold allows about one false positive across the whole
    vocabulary.

    Labels with a null in either column are ignored, and an id with conflicting labels is toxic.
    Returns an empty list if either class has no words.
    """
    chunk_counts = map_chunks(
        _sample_examples(docs, labels, examples_per_class),
        _count_examples,
        "word STRING, toxic BIGINT, clean BIGINT",
    )
    sums = (F.sum(name).alias(name) for name in ("toxic", "clean"))
    counts = stage(chunk_counts.groupBy("word").agg(*sums))
    vocab_size, toxic_total, clean_total, num_clean_examples = counts.selectExpr(
        "count(word)",
        "sum(toxic) FILTER (WHERE word IS NOT NULL)",
        "sum(clean) FILTER (WHERE word IS NOT NULL)",
        "sum(clean) FILTER (WHERE word IS NULL)",
    ).first()
    if not toxic_total or not clean_total:
        return []
    score = _log_likelihood_ratio(toxic_total / (toxic_total + clean_total))
    toxic_words_df = (
        counts.filter(col("word").isNotNull() & (score >= math.log(vocab_size)))
        .filter(col("toxic") / toxic_total >= MIN_LIFT * col("clean") / clean_total)
        .filter(col("clean") <= MAX_CLEAN_SHARE * num_clean_examples)
    )
    return [row.word for row in toxic_words_df.orderBy(score.desc(), "word").collect()]


def _sample_examples(
    docs: DataFrame, labels: DataFrame, examples_per_class: int
) -> DataFrame:
    """Sample documents from each class and deduplicate by label and MinHash, keeping the first."""
    doc_labels = (
        labels.filter("doc_id IS NOT NULL")
        .groupBy(col("doc_id").cast("bigint").alias("doc_id"))
        .agg(bool_or(col("toxic").cast("boolean")).alias("toxic"))
    )
    toxic_df, clean_df = (
        doc_labels.filter(condition)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(examples_per_class)
        for condition in ("toxic", "NOT toxic")
    )
    sampled_df = select_id_and_text(docs).join(
        broadcast(toxic_df.union(clean_df)), "doc_id"
    )
    hashed_df = sampled_df.withColumn(
        "family", chunked_arrow_udf(_smallest_shingle, "BIGINT")("text")
    )
    return keep_first(hashed_df, ["family", "toxic"], order=["doc_id", "text"])


def _smallest_shingle(texts: pa.Array) -> pa.Array:
    hashes, sizes = SimilarityConfig().hashed_sets(texts)
    min_hashes = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(min_hashes, counts_to_row_indices(sizes), hashes.view(np.int64))
    return pa.array(min_hashes)


def _count_examples(examples: pa.RecordBatch) -> Iterator[Columns]:
    """Yield each word's document frequency per class, and the class sizes under a null word."""
    words = Words.of(examples["text"])
    is_toxic = to_numpy(examples["toxic"]).astype(bool)
    encoded = normalize_words(words.vocabulary).dictionary_encode()
    pairs = np.unique(
        counts_to_row_indices(words.counts) << 32
        | encoded.indices.to_numpy()[words.ids]
    )
    word_ids = pairs & 0xFFFFFFFF
    in_toxic = is_toxic[pairs >> 32]
    has_letter = np.flatnonzero(
        to_numpy(pc.match_substring_regex(encoded.dictionary, r"\pL"))
    )
    yield {
        "word": encoded.dictionary.take(has_letter),
        "toxic": np.bincount(word_ids[in_toxic], minlength=len(encoded.dictionary))[
            has_letter
        ],
        "clean": np.bincount(word_ids[~in_toxic], minlength=len(encoded.dictionary))[
            has_letter
        ],
    }
    yield {"word": [None], "toxic": [is_toxic.sum()], "clean": [(~is_toxic).sum()]}


def _log_likelihood_ratio(toxic_share: float) -> Column:
    """Score how far a word's counts deviate from the expected ``toxic_share`` (Dunning, 1993).

    A score of x occurs by chance with a probability of about e^-x.
    """
    total = col("toxic") + col("clean")
    toxic_term, clean_term = (
        zeroifnull(count * log(count / (total * share)))
        for count, share in (
            (col("toxic"), toxic_share),
            (col("clean"), 1 - toxic_share),
        )
    )
    return toxic_term + clean_term
