"""Small corpora. All texts here are made up for the tests."""

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq

from gameshelf.sources.tables import table_path

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "One two",
    "a b c \x1c \x00",
    "😀 日本語 é" * 3,
]

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = [
    "document",
    "version",
    "size",
    "number",
    "_slice",
    "cut",
    "new",
    "found",
    "failures",
]


def table(spark, rows, extra_columns=()):
    """Build a multi-partition DataFrame from (doc_id, text) pairs, with constant extra columns."""
    ids, texts = zip(*rows) if rows else ((), ())
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    columns |= {
        name: pa.array([name] * len(rows), pa.string()) for name in extra_columns
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3, "doc_id")


def with_doc_ids(texts):
    return list(enumerate(texts))


def generate_text(seed, num_words, vocabulary=5_000):
    rng = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyz"
    word_ids = (rng.randrange(vocabulary) for _ in range(num_words))
    return " ".join(
        "".join(letters[word_id // 26**pos % 26] for pos in range(3))
        for word_id in word_ids
    )


def mutate_text(text, seed, num_edits):
    """Return ``text`` with random word substitutions, deletions and insertions."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = [f"x{rng.randrange(99)}"] * rng.randrange(
            2
        )
    return " ".join(words)


def split_words(text):
    return [word.decode() for word in (text or "").encode().split()]


def read_sample_rows(sample_dir, name="documents"):
    return pq.read_table(table_path(sample_dir, name)).to_pylist()


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
