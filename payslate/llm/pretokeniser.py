r"""Regex-free pre-tokenisation: split text into the pieces (pre-tokens) within which byte-level BPE applies merges.

The pieces are the matches of the standard split pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point is assigned a character class that also encodes the pattern's limited lookahead. Each class defines a
transition function of a small finite automaton. Function composition is associative, so a prefix scan of table lookups
gives the state before every code point. The state and class together determine whether a piece starts there.
"""

import sys
from itertools import product

import numpy as np
import pyarrow.compute as pc

from payslate.llm.arrays import to_binary_array

# Character classes. _SHORT_APOSTROPHE precedes s, t, m or d, and _LONG_APOSTROPHE precedes re, ve or ll. _LAST_SPACE
# and _LAST_WHITE are whitespace characters followed by non-whitespace.
(
    _LETTER,
    _NUMBER,
    _OTHER,
    _WHITE,
    _SHORT_APOSTROPHE,
    _LONG_APOSTROPHE,
    _LAST_SPACE,
    _LAST_WHITE,
) = _CLASSES = range(8)
# Automaton states. The first four correspond to runs of the first four character classes.
(
    _IN_LETTERS,
    _IN_NUMBERS,
    _IN_OTHERS,
    _IN_WHITE,
    _ONE_TO_GO,
    _TWO_TO_GO,
    _AFTER_SPACE,
    _CLOSED,
) = _STATES = range(8)

# Suffixes that form a contraction when preceded by an apostrophe.
_CONTRACTION_SUFFIXES = ("s", "t", "re", "ve", "m", "ll", "d")
_MAX_CONTRACTION_LENGTH = 1 + max(map(len, _CONTRACTION_SUFFIXES))
# The code points with the Unicode property White_Space.
_WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


class Pretokeniser:
    """Table-driven pre-tokeniser. The automaton's lookup tables are built once and serialised with the tasks."""

    def __init__(self):
        self._classes = _code_point_classes()
        self._begins = np.array(
            [
                [_transition(state, char_class)[1] for char_class in _CLASSES]
                for state in _STATES
            ]
        )

        # The first code point of a text resets the state, so its transition function is constant.
        transitions = [
            tuple(_transition(state, char_class)[0] for state in _STATES)
            for char_class in _CLASSES
        ]
        initial_transitions = [(func[_CLOSED],) * len(_STATES) for func in transitions]
        func_ids = {
            func: index
            for index, func in enumerate(_closure(transitions + initial_transitions))
        }
        self._within = np.array([func_ids[func] for func in transitions], np.int32)
        self._opening = np.array(
            [func_ids[func] for func in initial_transitions], np.int32
        )
        self._composed = np.array(
            [func_ids[_compose(*pair)] for pair in product(func_ids, repeat=2)],
            np.int32,
        )
        self._reached = np.array([func[_CLOSED] for func in func_ids], np.uint8)

    def piece_offsets(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of the pieces in UTF-8 texts. Pieces never cross text boundaries."""
        if not len(data):
            return np.zeros(1, np.int64)
        byte_offsets = _character_starts(data)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        text_starts = np.searchsorted(
            byte_offsets, text_offsets[text_offsets < len(data)]
        )
        classes = self._classify(code_points, text_starts)

        # Skip consecutive repeats of a class: they only affect the state while consuming a contraction.
        scan_mask = np.ones(len(classes) + _MAX_CONTRACTION_LENGTH, bool)
        scan_mask[1 : len(classes)] = classes[1:] != classes[:-1]
        scan_mask[text_starts] = True
        scan_mask[
            np.flatnonzero(code_points == ord("'"))[:, None]
            + np.arange(1, _MAX_CONTRACTION_LENGTH + 1)
        ] = True
        scan_indices = np.flatnonzero(scan_mask[: len(classes)])
        classes = classes.take(scan_indices)
        text_starts = scan_indices.searchsorted(text_starts)

        func_ids = self._within.take(classes)
        func_ids[text_starts] = self._opening[classes[text_starts]]
        prev_states = np.roll(self._reached.take(self._scan(func_ids)), 1)
        prev_states[text_starts] = _CLOSED
        piece_starts = np.flatnonzero(
            self._begins.take(prev_states * len(_CLASSES) + classes)
        )
        return np.append(byte_offsets.take(scan_indices.take(piece_starts)), len(data))

    def _classify(self, code_points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        classes = self._classes.take(code_points)
        text_ends = np.append(text_starts[1:], len(classes))

        is_whitespace = classes == _WHITE
        is_last_whitespace = is_whitespace & ~np.roll(is_whitespace, -1)
        is_last_whitespace[text_ends - 1] = False
        last_indices = np.flatnonzero(is_last_whitespace)
        classes[last_indices] = np.where(
            code_points[last_indices] == ord(" "), _LAST_SPACE, _LAST_WHITE
        )

        apostrophes = np.flatnonzero(code_points == ord("'"))
        n_remaining = (
            text_ends[np.searchsorted(text_ends, apostrophes, "right")]
            - apostrophes
            - 1
        )
        for suffix in _CONTRACTION_SUFFIXES:
            matches = apostrophes[n_remaining >= len(suffix)]
            for offset, letter in enumerate(suffix, 1):
                matches = matches[code_points[matches + offset] == ord(letter)]
            classes[matches] = (
                _SHORT_APOSTROPHE if len(suffix) == 1 else _LONG_APOSTROPHE
            )
        return classes

    def _scan(self, func_ids: np.ndarray) -> np.ndarray:
        """Compute an inclusive prefix scan: compose adjacent functions, recurse, then fill in the even indices."""
        if len(func_ids) < 2:
            return func_ids
        n_funcs = len(self._reached)
        prefixes = func_ids.copy()
        prefixes[1::2] = self._scan(
            self._composed.take(func_ids[:-1:2] * n_funcs + func_ids[1::2])
        )
        prefixes[2::2] = self._composed.take(
            prefixes[1:-1:2] * n_funcs + func_ids[2::2]
        )
        return prefixes


def _transition(state: int, char_class: int) -> tuple[int, bool]:
    """Return the state after a code point of class ``char_class``, and whether that code point starts a piece."""
    if state in (_ONE_TO_GO, _TWO_TO_GO):
        return (_CLOSED if state == _ONE_TO_GO else _ONE_TO_GO), False
    if char_class in (_SHORT_APOSTROPHE, _LONG_APOSTROPHE):
        if state in (_IN_OTHERS, _AFTER_SPACE):
            return _IN_OTHERS, False
        return (_ONE_TO_GO if char_class == _SHORT_APOSTROPHE else _TWO_TO_GO), True
    if char_class in (_LAST_SPACE, _LAST_WHITE):
        return (_AFTER_SPACE if char_class == _LAST_SPACE else _CLOSED), True
    return char_class, state not in (char_class, _AFTER_SPACE)


def _compose(first: tuple[int, ...], second: tuple[int, ...]) -> tuple[int, ...]:
    return tuple(second[state] for state in first)


def _closure(generators: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """Return the closure of ``generators`` under function composition."""
    seen = set(generators)
    while new_funcs := {_compose(*pair) for pair in product(seen, generators)} - seen:
        seen |= new_funcs
    return sorted(seen)


def _character_starts(data: np.ndarray) -> np.ndarray:
    return np.flatnonzero(data & 0xC0 != 0x80)


def _code_point_classes() -> np.ndarray:
    """Classify every code point using Arrow's Unicode tables, which are newer than Python's."""
    all_characters = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "replace")
    )
    data = np.frombuffer(all_characters.encode(), np.uint8)
    characters = to_binary_array(
        data, np.append(_character_starts(data), len(data))
    ).cast("large_string")
    classes = np.full(len(characters), _OTHER, np.uint8)
    classes[np.asarray(pc.utf8_is_alpha(characters))] = _LETTER
    classes[np.asarray(pc.utf8_is_numeric(characters))] = _NUMBER
    classes[[ord(character) for character in _WHITE_SPACE]] = _WHITE
    return classes
