"""Pack tokenised documents into as few training sequences as possible, splitting only long ones.

Bin packing is solved globally rather than per partition. Spark counts the pieces of each length,
``bin_plans`` builds a packing plan from those counts, and each piece is joined to the plan by
its rank among pieces of the same length.
"""

import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    crc32,
    expr,
    sort_array,
    struct,
    when,
)
from tokenizers import Tokenizer

from gameshelf.llm.arrays import (
    counts_to_bounds,
    counts_to_row_indices,
    concat_ranges,
    to_blobs,
    to_numpy,
)
from gameshelf.llm.bin_plans import Placement, plan_bins
from gameshelf.llm.documents import select_id_and_text, unwrap_document, wrap_document
from gameshelf.llm.piece_cache import ID_LIST_TYPE, PieceCache
from gameshelf.llm.tasks import Columns, map_chunks
from gameshelf.llm.words import Words
from gameshelf.operators.ordering import with_row_number
from gameshelf.scratch import stage

PIECE_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"

_TEXTS_PER_CALL = 5_000


def tokenise_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    eos_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenise each text, append ``eos_id``, and split into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, the ``piece`` index, its ``start`` token offset in the document, its
    ``length``, its ``ids`` as little-endian unsigned 32-bit integers, and their ``ids_crc32``.
    Null or empty text yields one piece containing only ``eos_id``. Rows are processed
    independently, so duplicates are preserved and empty input returns no rows. Worker memory must
    be tens of times the size of the largest text.

    ``tokenizer_path`` is a JSON file for the tokenizers library and is read on the driver.
    Set ``by_word`` if the tokenizer splits on whitespace and discards it: each worker then encodes
    each distinct word only once, which is several times faster.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_bytes()
    )

    def tokenise_chunk(chunk: pa.RecordBatch) -> Iterator[Columns]:
        ids, bounds = _tokenise(definition.value, chunk["text"], by_word)
        ids = np.insert(ids, bounds[1:], eos_id).astype("<u4")
        token_counts = np.diff(bounds) + 1
        piece_counts = -(-token_counts // capacity)
        row_indices = counts_to_row_indices(piece_counts)
        piece_indices = concat_ranges(0, piece_counts)
        lengths = np.minimum(
            token_counts[row_indices] - piece_indices * capacity, capacity
        )
        yield {
            "doc_id": chunk["doc_id"].take(row_indices),
            "piece": piece_indices,
            "start": piece_indices * capacity,
            "length": lengths,
            "ids": to_blobs(ids, counts_to_bounds(lengths)),
        }

    return map_chunks(
        select_id_and_text(docs), tokenise_chunk, PIECE_SCHEMA
    ).withColumn("ids_crc32", crc32("ids"))


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each piece from ``tokenise_into_pieces``.

    Sequences are numbered from 0 and filled contiguously. ``dominant`` flags those that the
    reduction proved to be part of an optimal packing. All columns are preserved, so drop ``ids``
    first if only the layout is needed. Ties in length are broken by id, piece and checksum, and
    duplicate rows are placed separately. Empty input returns no rows, and existing columns with
    the output names are overwritten. Raises ValueError if a length is null or outside 1..capacity.
    """
    sort_key = struct("doc_id", "piece", "ids_crc32")
    wrapped = wrap_document(stage(pieces), size=col("length"), order=sort_key)
    plan = _plan_placements(wrapped, capacity)
    relative_rank = col("rank") - 1 - col("first_rank")
    in_placement = (relative_rank >= 0) & (relative_rank < col("bins") * col("per_bin"))
    packed_pieces = (
        with_row_number(wrapped, "rank", order=["order"], within=["size"])
        .join(broadcast(plan), (col("size") == col("length")) & in_placement)
        .withColumn("nth", relative_rank)
    )
    return unwrap_document(
        packed_pieces,
        sequence_id=expr("first_bin + nth div per_bin"),
        offset=expr("first_offset + nth % per_bin * length"),
        dominant=col("dominant"),
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with ``length``, ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "length",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _plan_placements(pieces: DataFrame, capacity: int) -> DataFrame:
    """Build the packing plan. ``capacity`` bounds the number of collected counts and placements."""
    valid_size = when(col("size").between(1, capacity), col("size"))
    counts = dict(pieces.groupBy(valid_size).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    arrow_types = {int: pa.int64(), bool: pa.bool_()}
    schema = pa.schema(
        {
            name: arrow_types[py_type]
            for name, py_type in Placement.__annotations__.items()
        }
    )
    placements = [placement._asdict() for placement in plan_bins(counts, capacity)]
    return pieces.sparkSession.createDataFrame(pa.Table.from_pylist(placements, schema))


def _tokenise(
    definition: bytes, texts: pa.Array, by_word: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token ids of all texts and the bounds of each text."""
    if by_word:
        words = Words.of(texts)
        id_lists = (
            _get_piece_cache(definition)
            .ids_of(words.vocabulary.cast(pa.binary()))
            .take(words.ids)
        )
        text_bounds = words.bounds
    else:
        id_lists = _encode(definition, texts)
        text_bounds = np.arange(len(texts) + 1)
    bounds = counts_to_bounds(to_numpy(pc.list_value_length(id_lists)))
    return id_lists.flatten().to_numpy(), bounds[text_bounds]


def _encode(definition: bytes, texts: pa.Array) -> pa.ListArray:
    encode = _load_tokenizer(definition).encode_batch_fast
    id_lists = []
    for start in range(0, len(texts), _TEXTS_PER_CALL):
        batch = texts[start : start + _TEXTS_PER_CALL].cast(pa.string()).to_pylist()
        encodings = encode(batch, add_special_tokens=False)
        id_lists.append(
            pa.array([encoding.ids for encoding in encodings], ID_LIST_TYPE)
        )
    return pa.concat_arrays(id_lists)


@lru_cache(maxsize=1)
def _load_tokenizer(definition: bytes) -> Tokenizer:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=1)
def _get_piece_cache(definition: bytes) -> PieceCache:
    return PieceCache(lambda words: _encode(definition, words))
