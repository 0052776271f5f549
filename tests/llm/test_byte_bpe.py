import base64
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from gameshelf.llm import jobs, piece_cache
from gameshelf.llm.byte_bpe import decode_chunk, decode_ids, encode_chunk, encode_texts
from gameshelf.llm.pretokens import split_pieces
from tests.helpers import sort_rows, collect_sorted_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    with_doc_ids,
    generate_text,
    read_sample_rows,
    table,
    tokenizer_path,
)

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.text("   '''strevmldS1½!.\n\t\xa0\x1cé日😀́", max_size=14), max_size=5
)


def load_reference_tokenizer(name):
    content = Path(tokenizer_path(name)).read_bytes()
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    return content, tiktoken.Encoding(
        name, pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def library():
    return load_reference_tokenizer("byte_bpe_50k.tiktoken")[1]


def to_uint32_bytes(values):
    return np.array(values, "<u4").tobytes()


@settings(max_examples=2_000, deadline=None)
@given(EDGE_CASE_TEXT_STRATEGY)
def test_split_pieces_matches_pretokenizer_regex(texts):
    pieces, bounds = split_pieces(pa.array(texts, pa.string()))
    actual = [
        pieces[start:end].cast(pa.string()).to_pylist()
        for start, end in zip(bounds, bounds[1:])
    ]
    assert actual == [regex.findall(PRETOKENIZER_PATTERN, text) for text in texts]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken_for_unicode_and_long_pieces(name):
    ranks_bytes, reference_tokenizer = load_reference_tokenizer(name)
    chars = [
        chr(code_point) for code_point in (*range(0xD800), *range(0xE000, 0x20000))
    ]
    texts = ["".join(f"{char}'s " for char in chars[start::50]) for start in range(50)]
    texts += [
        char * length for char in "a= \n0" for length in (2, 3, 95, 96, 97, 1_000)
    ]
    texts += [generate_text(1, 3_000).replace(" ", ""), "<|endoftext|>"]
    ids = encode_chunk(ranks_bytes, pa.array(texts))["ids"]
    assert ids.to_pylist() == [
        to_uint32_bytes(reference_tokenizer.encode_ordinary(text)) for text in texts
    ]
    assert decode_chunk(ranks_bytes, ids).to_pylist() == [
        text.encode() for text in texts
    ]


def test_sample_documents_match_tiktoken_and_round_trip(spark, sample_dir, library):
    def build_expected_row(doc_id, text):
        ids = library.encode_ordinary(text)
        digests = (
            sha256(content).hexdigest()
            for content in (to_uint32_bytes(ids), text.encode())
        )
        return doc_id, len(ids), *digests

    expected = [
        build_expected_row(row["doc_id"], row["text"])
        for row in read_sample_rows(sample_dir)
    ]
    assert collect_sorted_rows(jobs.encode_documents(spark, sample_dir)) == sort_rows(
        expected
    )


def test_encodes_ids_and_offsets_for_edge_case_rows(spark, library):
    def build_expected_row(doc_id, text):
        ids = library.encode_ordinary(text or "")
        offsets = np.cumsum([0, *map(len, library.decode_tokens_bytes(ids))])[:-1]
        return (
            doc_id,
            to_uint32_bytes(ids),
            to_uint32_bytes(offsets),
            (text or "").encode(),
            "document",
        )

    ranks_path = tokenizer_path("byte_bpe_50k.tiktoken")
    rows = with_doc_ids([*EDGE_CASE_TEXTS, generate_text(1, 600_000)]) + [
        (None, "it's"),
        (1, "a"),
        (1, "a"),
    ]
    result_df = decode_ids(
        encode_texts(table(spark, rows, [*CONFLICTING_COLUMNS, "ids"]), ranks_path),
        ranks_path,
    )
    actual = collect_sorted_rows(
        result_df, "doc_id", "ids", "offsets", "decoded", "document"
    )
    assert actual == sort_rows(build_expected_row(*row) for row in rows)
    assert decode_ids(encode_texts(table(spark, []), ranks_path), ranks_path).isEmpty()


def test_decode_returns_empty_bytes_for_null_and_rejects_unknown_ids():
    ranks_bytes = Path(tokenizer_path("byte_bpe_50k.tiktoken")).read_bytes()
    assert decode_chunk(
        ranks_bytes, pa.array([None, to_uint32_bytes([64])])
    ).to_pylist() == [b"", b"a"]
    with pytest.raises(ValueError, match="not in the vocabulary"):
        decode_chunk(ranks_bytes, pa.array([to_uint32_bytes([50_256])]))


@pytest.mark.parametrize(
    "max_bytes, collide, calls", [(10_000, False, 3), (1, False, 6), (10_000, True, 5)]
)
def test_cache_returns_correct_ids_when_full_or_hashes_collide(
    monkeypatch, max_bytes, collide, calls
):
    encoded_pieces = []

    def encode(pieces):
        encoded_pieces.extend(pieces)
        return pa.array(
            [list(piece) for piece in pieces.to_pylist()], piece_cache.ID_LIST_TYPE
        )

    if collide:
        monkeypatch.setattr(
            piece_cache,
            "hash_strings",
            lambda strings: np.zeros(len(strings), np.uint64),
        )
    cache = piece_cache.PieceCache(encode, max_bytes)
    for pieces in ([b"a", b"bc"], [b"d", b"a"], [b"bc", b"a"]):
        assert cache.ids_of(pa.array(pieces)).to_pylist() == [
            list(piece) for piece in pieces
        ]
    assert len(encoded_pieces) == calls
