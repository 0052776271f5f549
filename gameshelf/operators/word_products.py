"""Top-k neighbour search over the texts of one task, using blocked matrix multiplication."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Sums agree to this many decimals regardless of summation order, so rounding preserves ties.
DECIMALS = 10
# Bounds are relaxed by this much so that rounding error never prunes a valid pair.
ROUNDING_TOLERANCE = 1e-9

# Dense multiplication is cheaper for a term shared by at least this fraction of two blocks' pairs.
_DENSITY_THRESHOLD = 1 / 1024
_WORD_BATCH_SIZE = 1024
_CANDIDATE_DTYPE = np.dtype(
    [("row", np.int64), ("partner", np.int64), ("cosine", np.float64)]
)


class _Block(NamedTuple):
    """Inverted index from ``terms`` to indices into ``rows`` (``places``) and normalized weights."""

    rows: np.ndarray
    terms: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    places: np.ndarray
    weights: np.ndarray


def find_top_neighbours(
    texts: pa.Table, min_cosine: float, count: int, block_size: int
) -> pa.Table:
    """Return each text's top ``count`` neighbours that reach ``min_cosine``, with dot products.

    Probe rows (``hosting``) are compared with the remaining target rows. A ``host`` text can be on
    both sides, so it collects neighbours only on the probe side to avoid duplicates.
    """
    ids, norms, suffix_norms, is_probe_text, is_probe_row = (
        texts[name].to_numpy() for name in ("id", "norm", "rest", "host", "hosting")
    )

    def build_blocks(mask: np.ndarray) -> list[_Block]:
        rows = np.flatnonzero(mask)[np.argsort(-suffix_norms[mask])]
        return [
            _build_block(texts, rows[n : n + block_size])
            for n in range(0, len(rows), block_size)
        ]

    def merge_top_k(batches: list[np.ndarray]) -> np.ndarray:
        pairs = np.concatenate(batches)
        scores = (pairs["cosine"] * norms[pairs["row"]]).round(DECIMALS)
        pairs = pairs[np.lexsort((ids[pairs["partner"]], -scores, pairs["row"]))]
        return pairs[
            np.arange(len(pairs)) - pairs["row"].searchsorted(pairs["row"]) < count
        ]

    top_k = np.empty(0, _CANDIDATE_DTYPE)
    target_blocks = build_blocks(~is_probe_row)
    for probe in build_blocks(is_probe_row):
        candidates = [top_k]
        for target in target_blocks:
            if suffix_norms[probe.rows[0]] * suffix_norms[target.rows[0]] < min_cosine:
                break
            cosines = _dot_products(probe, target)
            cosines[ids[probe.rows, None] == ids[target.rows]] = -1
            probe_pairs = _select_candidates(
                cosines, probe.rows, target.rows, min_cosine, count
            )
            target_pairs = _select_candidates(
                cosines.T, target.rows, probe.rows, min_cosine, count
            )
            candidates.append(
                merge_top_k(
                    [probe_pairs, target_pairs[~is_probe_text[target_pairs["row"]]]]
                )
            )
        top_k = merge_top_k(candidates)
    rows, neighbours = top_k["row"], top_k["partner"]
    return pa.table(
        {
            "profile": texts["profile"].take(rows),
            "other": texts["profile"].take(neighbours),
            "product": top_k["cosine"] * norms[rows] * norms[neighbours],
        }
    )


def _build_block(texts: pa.Table, rows: np.ndarray) -> _Block:
    vectors = texts.select(["terms", "weights", "norm"]).take(rows)
    row_indices = np.repeat(
        np.arange(len(rows)), pc.list_value_length(vectors["terms"]).to_numpy()
    )
    terms = pc.list_flatten(vectors["terms"]).to_numpy()
    weights = (
        pc.list_flatten(vectors["weights"]).to_numpy()
        / vectors["norm"].to_numpy()[row_indices]
    )
    order = np.argsort(terms)
    term_runs = np.unique(terms[order], return_index=True, return_counts=True)
    return _Block(rows, *term_runs, row_indices[order], weights[order])


def _select_candidates(
    cosines: np.ndarray,
    rows: np.ndarray,
    neighbours: np.ndarray,
    min_cosine: float,
    count: int,
) -> np.ndarray:
    """Select each row's top ``count`` entries that reach ``min_cosine``, including ties."""
    matched_rows = np.flatnonzero(cosines.max(axis=1) >= min_cosine)
    cosines = cosines[matched_rows]
    kth = max(len(neighbours) - count, 0)
    cutoffs = np.maximum(
        np.partition(cosines, kth, axis=1)[:, kth] - ROUNDING_TOLERANCE, min_cosine
    )
    x, y = np.nonzero(cosines >= cutoffs[:, None])
    return np.rec.fromarrays(
        [rows[matched_rows[x]], neighbours[y], cosines[x, y]], dtype=_CANDIDATE_DTYPE
    )


def _dot_products(left: _Block, right: _Block) -> np.ndarray:
    _, *shared = np.intersect1d(
        left.terms, right.terms, assume_unique=True, return_indices=True
    )
    products = np.zeros((len(left.rows), len(right.rows)))
    for start in range(0, len(shared[0]), _WORD_BATCH_SIZE):
        left_terms, right_terms = (
            indices[start : start + _WORD_BATCH_SIZE] for indices in shared
        )
        dense = (
            left.sizes[left_terms] * right.sizes[right_terms]
            >= _DENSITY_THRESHOLD * products.size
        )
        products += (
            _to_dense_matrix(left, left_terms[dense])
            @ _to_dense_matrix(right, right_terms[dense]).T
        )
        term_idx, x = _get_postings(left, left_terms[~dense])
        posting_idx, y = _get_postings(right, right_terms[~dense][term_idx])
        flat_idx = left.places[x[posting_idx]] * len(right.rows) + right.places[y]
        np.add.at(
            products.reshape(-1),
            flat_idx,
            left.weights[x[posting_idx]] * right.weights[y],
        )
    return products


def _get_postings(
    block: _Block, term_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each matching posting's index into ``term_indices`` and its position in the block."""
    sizes = block.sizes[term_indices]
    input_indices = np.repeat(np.arange(len(term_indices)), sizes)
    offsets = block.starts[term_indices] + sizes - sizes.cumsum()
    return input_indices, np.arange(len(input_indices)) + offsets[input_indices]


def _to_dense_matrix(block: _Block, term_indices: np.ndarray) -> np.ndarray:
    columns, positions = _get_postings(block, term_indices)
    matrix = np.zeros((len(block.rows), len(term_indices)))
    matrix[block.places[positions], columns] = block.weights[positions]
    return matrix
