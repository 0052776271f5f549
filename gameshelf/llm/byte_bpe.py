"""Encode texts as byte-level BPE tokens, and decode them again.

Ids and offsets are stored as binary values of little-endian unsigned 32-bit integers, which
``numpy.frombuffer(value, "<u4")`` reads without copying.
"""

import base64
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gameshelf.llm.arrays import counts_to_bounds, from_blobs, to_blobs, to_numpy
from gameshelf.llm.documents import unwrap_document, whole_text, wrap_document
from gameshelf.llm.pair_merging import PairMerger
from gameshelf.llm.piece_cache import PieceCache
from gameshelf.llm.pretokens import split_pieces
from gameshelf.llm.tasks import Columns, chunked_arrow_udf
from gameshelf.schemas import to_ddl

ENCODED_FIELDS = {"n_tokens": "BIGINT", "ids": "BINARY", "offsets": "BINARY"}


def encode_texts(
    docs: DataFrame, ranks_path: str, round_trip: bool = False
) -> DataFrame:
    """Tokenize ``text``, adding ``n_tokens``, ``ids`` and ``offsets`` (each token's start byte).

    ``ranks_path`` is a file with one base64-encoded token and its rank per line, and only needs to
    exist on the driver. The ids match tiktoken's with GPT-2's split pattern and no special tokens.
    Rows are encoded independently; a null or empty text has no tokens. Duplicate rows are kept,
    empty input gives empty output, and existing columns with the output names are overwritten.
    A text is never split across chunks, and needs tens of times its size in worker memory.

    ``round_trip`` also adds the output of ``decode_ids``, without a second worker per task.
    """
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(_read_ranks(ranks_path))
    output_fields = ENCODED_FIELDS | ({"decoded": "BINARY"} if round_trip else {})

    def encode(texts: pa.Array) -> Columns:
        encoded = encode_chunk(broadcast_ranks.value, texts)
        if round_trip:
            return encoded | {
                "decoded": decode_chunk(broadcast_ranks.value, encoded["ids"])
            }
        return encoded

    df = wrap_document(
        docs, encoded=chunked_arrow_udf(encode, to_ddl(output_fields))(whole_text())
    )
    return unwrap_document(df, **{name: df["encoded"][name] for name in output_fields})


def decode_ids(df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode the token ``ids`` into a binary ``decoded`` column.

    The column is binary because a partial sequence may end mid-character. Null ids decode to empty
    bytes, and an out-of-vocabulary id raises an error.
    """
    broadcast_ranks = df.sparkSession.sparkContext.broadcast(_read_ranks(ranks_path))
    decode_udf = chunked_arrow_udf(
        lambda ids: decode_chunk(broadcast_ranks.value, ids), "BINARY"
    )
    return df.withColumn("decoded", decode_udf("ids"))


def encode_chunk(ranks_file: bytes, texts: pa.Array) -> Columns:
    """Encode a chunk of texts, given the contents of a ranks file."""
    pieces, piece_bounds = split_pieces(texts)
    dict_array = pieces.dictionary_encode()
    piece_ids = (
        _get_piece_cache(ranks_file)
        .ids_of(dict_array.dictionary)
        .take(dict_array.indices)
    )
    ids = piece_ids.flatten().to_numpy()
    bounds = counts_to_bounds(to_numpy(pc.list_value_length(piece_ids)))[piece_bounds]
    byte_bounds = counts_to_bounds(
        to_numpy(pc.binary_length(_tokens_by_id(ranks_file))).take(ids)
    )
    offsets = byte_bounds[:-1] - np.repeat(byte_bounds[bounds[:-1]], np.diff(bounds))
    return {
        "n_tokens": np.diff(bounds),
        "ids": to_blobs(ids.astype("<u4"), bounds),
        "offsets": to_blobs(offsets.astype("<u4"), bounds),
    }


def decode_chunk(ranks_file: bytes, sequences: pa.Array) -> pa.Array:
    """Decode a chunk of token id sequences, given the contents of a ranks file."""
    ids, bounds = from_blobs(sequences, "<u4")
    vocabulary = _tokens_by_id(ranks_file)
    if (
        ids.max(initial=0) >= len(vocabulary)
        or (tokens := vocabulary.take(ids)).null_count
    ):
        raise ValueError("some ids are not in the vocabulary")
    content, offsets = from_blobs(tokens)
    return to_blobs(content, offsets[bounds])


def _read_ranks(path: str) -> bytes:
    content = Path(path).read_bytes()
    if sum(len(token) == 1 for token in _parse_ranks(content)) < 256:
        raise ValueError(f"{path} lacks a token for some single bytes")
    return content


def _parse_ranks(ranks_file: bytes) -> dict[bytes, int]:
    fields = ranks_file.split()
    return {
        base64.b64decode(token): int(rank)
        for token, rank in zip(fields[::2], fields[1::2])
    }


@lru_cache(maxsize=1)
def _get_piece_cache(ranks_file: bytes) -> PieceCache:
    return PieceCache(PairMerger(_parse_ranks(ranks_file)).encode)


@lru_cache(maxsize=1)
def _tokens_by_id(ranks_file: bytes) -> pa.Array:
    tokens = {rank: token for token, rank in _parse_ranks(ranks_file).items()}
    return pa.array([tokens.get(rank) for rank in range(max(tokens) + 1)], pa.binary())
