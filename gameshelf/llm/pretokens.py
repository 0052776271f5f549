r"""Pre-tokenise texts by GPT-2's split pattern, using vectorised operations instead of a regex.

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point is assigned a class that encodes the pattern's limited lookahead. Each class
defines a transition function of a small finite automaton. Function composition is associative,
so the states at all positions can be computed with a log-depth prefix scan (Ladner and
Fischer, "Parallel Prefix Computation", 1980).
"""

from enum import IntEnum
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gameshelf.llm.arrays import from_blobs, to_blobs, to_numpy

# The code points with Unicode's White_Space property.
WHITE_SPACE = (
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)
# Suffixes that form a single piece with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# LAST_* is whitespace followed by non-whitespace. QUOTE_* is an apostrophe starting a contraction.
Kind = IntEnum(
    "Kind", "LETTER NUMBER OTHER BLANK LAST_SPACE LAST_BLANK QUOTE_1 QUOTE_2", start=0
)
State = IntEnum(
    "State", "CLOSED LETTERS NUMBERS OTHERS BLANKS SPACED OWES_1 OWES_2", start=0
)

_STATE_AFTER = {
    Kind.LETTER: State.LETTERS,
    Kind.NUMBER: State.NUMBERS,
    Kind.OTHER: State.OTHERS,
    Kind.BLANK: State.BLANKS,
    Kind.LAST_SPACE: State.SPACED,
    Kind.LAST_BLANK: State.CLOSED,
    Kind.QUOTE_1: State.OWES_1,
    Kind.QUOTE_2: State.OWES_2,
}
_CONTINUED_BY = {
    State.CLOSED: (),
    State.LETTERS: (Kind.LETTER,),
    State.NUMBERS: (Kind.NUMBER,),
    State.OTHERS: (Kind.OTHER, Kind.QUOTE_1, Kind.QUOTE_2),
    State.BLANKS: (Kind.BLANK,),
    State.SPACED: tuple(Kind),
    State.OWES_1: tuple(Kind),
    State.OWES_2: tuple(Kind),
}
_OPENS_PIECE = np.array(
    [[kind not in _CONTINUED_BY[state] for kind in Kind] for state in State]
)


def split_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the pieces of all texts as byte slices, and each text's bounds in that array."""
    content, byte_bounds = from_blobs(texts)
    code_points = np.frombuffer(content.tobytes().decode().encode("utf-32-le"), "<u4")
    byte_offsets = np.flatnonzero(content & 0xC0 != 0x80)
    is_text_end = np.zeros(len(code_points), bool)
    is_text_end[np.searchsorted(byte_offsets, byte_bounds[byte_bounds > 0]) - 1] = True

    kinds = _classify(code_points, is_text_end)
    starts = byte_offsets[
        _OPENS_PIECE.take(_states_before(kinds, is_text_end) * len(Kind) + kinds)
    ]
    pieces = to_blobs(content, np.append(starts, len(content)))
    return pieces, np.searchsorted(starts, byte_bounds)


def _classify(code_points: np.ndarray, is_text_end: np.ndarray) -> np.ndarray:
    kinds = _base_kinds().take(code_points)
    is_blank = kinds == Kind.BLANK.value
    last_blanks = np.flatnonzero(is_blank[:-1] & ~is_blank[1:] & ~is_text_end[:-1])
    kinds[last_blanks] = np.where(
        code_points[last_blanks] == ord(" "), Kind.LAST_SPACE, Kind.LAST_BLANK
    )

    apostrophes = np.flatnonzero(code_points == ord("'"))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix):
            matches = matches[~is_text_end[matches + offset]]
            matches = matches[code_points[matches + offset + 1] == ord(letter)]
        kinds[matches] = Kind.QUOTE_1 if len(suffix) == 1 else Kind.QUOTE_2
    return kinds


@cache
def _base_kinds() -> np.ndarray:
    """Build a lookup table from code point to ``Kind``, ignoring context."""
    code_points = np.r_[0:0xD800, 0xE000:0x110000].astype("<u4")
    content = np.frombuffer(
        code_points.tobytes().decode("utf-32-le").encode(), np.uint8
    )
    bounds = np.append(np.flatnonzero(content & 0xC0 != 0x80), len(content))
    characters = to_blobs(content, bounds).cast(pa.string())
    kinds = np.full(0x110000, Kind.OTHER, np.uint8)
    kinds[code_points[to_numpy(pc.utf8_is_numeric(characters))]] = Kind.NUMBER
    kinds[code_points[to_numpy(pc.utf8_is_alpha(characters))]] = Kind.LETTER
    kinds[list(WHITE_SPACE)] = Kind.BLANK
    return kinds


def _next_state(state: State, kind: Kind) -> State:
    if state == State.OWES_2:
        return State.OWES_1
    if state == State.OWES_1:
        return State.CLOSED
    if state in (State.OTHERS, State.SPACED) and kind in (Kind.QUOTE_1, Kind.QUOTE_2):
        return State.OTHERS
    return _STATE_AFTER[kind]


@cache
def _transition_functions() -> tuple[np.ndarray, np.ndarray]:
    """Enumerate the transition functions of all code point sequences and their compositions.

    The per-``Kind`` functions come first, followed by the end-of-text reset. Returns each
    function's result for ``State.CLOSED``, and a table where ``[f, g]`` indexes "f, then g".
    """
    functions = [tuple(_next_state(state, kind) for state in State) for kind in Kind]
    functions.append((State.CLOSED,) * len(State))
    single_steps = list(functions)

    def compose(first: tuple, second: tuple) -> tuple:
        return tuple(second[state] for state in first)

    for function in functions:
        functions += sorted(
            {compose(function, step) for step in single_steps} - set(functions)
        )
    table = [[functions.index(compose(f, g)) for g in functions] for f in functions]
    return np.array(functions, np.uint8)[:, State.CLOSED], np.array(table, np.uint16)


def _states_before(kinds: np.ndarray, is_text_end: np.ndarray) -> np.ndarray:
    end_states, table = _transition_functions()
    functions = kinds.astype(np.uint16)
    functions[is_text_end] = len(Kind)
    # The last code point always ends a text, so the roll makes CLOSED the initial state.
    return np.roll(end_states.take(_prefix_scan(functions, table)), 1)


def _prefix_scan(functions: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Compose every prefix: combine adjacent pairs, scan them recursively, then fill the gaps."""
    if len(functions) < 2:
        return functions
    prefixes = functions.copy()
    prefixes[1::2] = _prefix_scan(
        table.take(functions[:-1:2] * len(table) + functions[1::2]), table
    )
    prefixes[2::2] = table.take(prefixes[1:-1:2] * len(table) + functions[2::2])
    return prefixes
