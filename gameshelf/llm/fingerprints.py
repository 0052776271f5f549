"""Text fingerprints for estimating compression-based similarity.

Texts are parsed with LZ78: each phrase is the shortest one not yet in the dictionary. The smallest
phrase hashes form a bottom-k MinHash signature, which estimates the Jaccard similarity of two
phrase sets (Raff and Nicholas, "An Alternative to NCD for Large Sequences, Lempel-Ziv Jaccard
Distance", 2017). Unrelated texts in the same language share their short phrases, and typically
score 0.2 to 0.4.
"""

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    coalesce,
    lit,
    sort_array,
    try_divide,
)

from gameshelf.llm.arrays import (
    counts_to_bounds,
    flag_changes,
    hash_strings,
    counts_to_row_indices,
    concat_ranges,
)
from gameshelf.llm.documents import whole_text
from gameshelf.llm.tasks import Columns, chunked_arrow_udf

FINGERPRINT_SIZE = 128


def fingerprint(text: Column | str, size: int = FINGERPRINT_SIZE) -> Column:
    """Return the ``size`` smallest 31-bit hashes of a text's phrases, in ascending order.

    The result depends only on the text. A text with fewer phrases has a shorter fingerprint, and a
    null or empty text gives an empty array. A text is parsed whole regardless of length, and needs
    tens of times its size in worker memory.
    """
    return fingerprints({"only": text}, size)["only"]


def fingerprints(
    texts: dict[str, Column | str], size: int = FINGERPRINT_SIZE
) -> Column:
    """Return a struct with the fingerprint of each named column.

    Common prefixes within a chunk are parsed only once, even across columns, which makes it cheap
    to compare versions of a text.
    """
    names = list(texts)

    def fingerprint_chunk(*columns: pa.Array) -> Columns:
        all_texts = pa.concat_arrays(columns)
        n_rows = len(columns[0])
        distinct = all_texts.unique().sort()
        signatures = _compute_signatures(distinct, size).take(
            pc.index_in(all_texts, distinct)
        )
        return {
            name: signatures.slice(i * n_rows, n_rows) for i, name in enumerate(names)
        }

    schema = ", ".join(f"`{name}` ARRAY<INT>" for name in names)
    return chunked_arrow_udf(fingerprint_chunk, schema)(
        *map(whole_text, texts.values())
    )


def estimate_jaccard(
    left: Column | str, right: Column | str, size: int = FINGERPRINT_SIZE
) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two phrase sets from their fingerprints.

    The smallest hashes in the union of the fingerprints are a random sample of all their phrases,
    so the standard error is at most ``0.5 / sqrt(size)``. Two empty texts have similarity 1.
    """
    sample = F.slice(sort_array(array_union(left, right)), 1, size)
    common = array_intersect(sample, array_intersect(left, right))
    return coalesce(try_divide(F.size(common), F.size(sample)), lit(1.0))


def build_phrase_sets(texts: list[str]) -> Iterator[set[str]]:
    """Yield each text's LZ78 dictionary, resuming from the previous text's prefix if possible."""
    start, phrases, phrase = 0, set(), ""
    for text, next_text in zip(texts, [*texts[1:], ""]):
        next_state = 0, set(), ""
        if (prefix_length := _common_prefix_length(text, next_text)) >= start:
            phrase = _parse_phrases(text[start:prefix_length], phrases, phrase)
            start = prefix_length
            next_state = start, phrases.copy(), phrase
        _parse_phrases(text[start:], phrases, phrase)
        yield phrases
        start, phrases, phrase = next_state


def _parse_phrases(text: str, phrases: set[str], phrase: str) -> str:
    """Parse ``text`` into ``phrases``, resuming a partial ``phrase``, and return the remainder."""
    for character in text:
        phrase += character
        if phrase not in phrases:
            phrases.add(phrase)
            phrase = ""
    return phrase


def _common_prefix_length(left: str, right: str) -> int:
    return bisect_left(
        range(len(left)), True, key=lambda i: not right.startswith(left[: i + 1])
    )


def _compute_signatures(texts: pa.Array, size: int) -> pa.ListArray:
    phrase_sets = [
        pa.array(list(phrases), pa.string())
        for phrases in build_phrase_sets(texts.to_pylist())
    ]
    hashes = (hash_strings(pa.concat_arrays(phrase_sets)) >> np.uint64(33)).view(
        np.int64
    )
    keys = np.sort(
        counts_to_row_indices([len(phrases) for phrases in phrase_sets]) << 32 | hashes
    )
    keys = keys[flag_changes(keys)]
    bounds = np.searchsorted(keys, np.arange(len(texts) + 1) << 32)
    counts = np.minimum(np.diff(bounds), size)
    min_hashes = keys[concat_ranges(bounds[:-1], counts)].astype(np.int32)
    return pa.ListArray.from_arrays(
        counts_to_bounds(counts).astype(np.int32), min_hashes
    )
