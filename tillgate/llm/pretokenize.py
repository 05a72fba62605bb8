"""Regex-free pre-tokenization: split texts into the pieces that byte-level BPE merges separately.

A piece (pre-token) is an English contraction ('s 't 're 've 'm 'll 'd); a run of letters, numbers
or other symbols, each with one optional leading space; or a run of whitespace, whose last character
is split off if more text follows.

A ten-state finite automaton recognises the pieces. Each character maps to a state transition
function, and function composition is associative, so a vectorized prefix scan yields the state at
every position. The previous, current and next states determine whether a character starts a piece.
"""

import sys
from enum import IntEnum
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The code points with the Unicode property White_Space.
_WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B)]
_WHITE_SPACE += [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

# Classes from LETTER onward are all letters, distinguished only to match contractions.
_CharClass = IntEnum(
    "_Kind", "SIGN QUOTE NUMBER SPACE WHITE LETTER S_T_M_D R_V E L", start=0
)
# EDGE is the sentinel state before and after a text. WANTS_E follows 'r and 'v; WANTS_L follows 'l.
_State = IntEnum(
    "_State",
    "EDGE SPACE WHITE LETTERS NUMBERS SIGNS QUOTE WANTS_E WANTS_L CONTRACTED",
    start=0,
)


class PreTokenizer:
    """Pre-tokenizer backed by precomputed lookup tables. Build it once and share it across tasks."""

    def __init__(self) -> None:
        char_transitions = [
            tuple(_next_state(state, char_class) for state in _State)
            for char_class in _CharClass
        ]
        # Constant transitions come first, so that each one's id equals its target state.
        transitions = [(state,) * len(_State) for state in _State]
        transitions = list(dict.fromkeys([*transitions, *char_transitions]))
        for transition in transitions:
            candidates = dict.fromkeys(
                _compose_transitions(transition, step) for step in char_transitions
            )
            transitions.extend(
                candidate for candidate in candidates if candidate not in transitions
            )
        transition_to_id = {
            transition: index for index, transition in enumerate(transitions)
        }

        composed = [
            transition_to_id[_compose_transitions(*pair)]
            for pair in product(transitions, repeat=2)
        ]
        self._composed = np.array(composed, np.uint8).reshape(len(transitions), -1)
        self._function_of = np.array(
            [transition_to_id[step] for step in char_transitions], np.uint8
        )[_build_char_class_table()]
        self._begins = np.array(
            [_is_token_boundary(*states) for states in product(_State, repeat=3)]
        )

    def piece_starts(self, data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
        """Return each piece's starting byte offset in ``data``, a buffer of concatenated UTF-8 texts."""
        char_starts = np.flatnonzero((data & 0xC0) != 0x80)
        code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
        text_starts = np.searchsorted(char_starts, text_bounds[text_bounds < len(data)])

        states = self._scan(self._function_of.take(code_points), text_starts)
        prev_states = np.roll(states, 1)
        next_states = np.roll(states, -1)
        prev_states[text_starts] = next_states[text_starts - 1] = _State.EDGE
        context_ids = (prev_states.astype(np.uint16) * len(_State) + states) * len(
            _State
        ) + next_states
        return char_starts.compress(self._begins.take(context_ids))

    def _scan(self, transitions: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        """Compose the transitions with an in-place prefix scan, doubling the stride at each step.

        A position is resolved once its transition is constant, since earlier input cannot change it.
        """
        transitions[text_starts] = self._composed[_State.EDGE, transitions[text_starts]]
        unresolved = np.flatnonzero(transitions >= len(_State))
        stride = 1
        while len(unresolved):
            composed = self._composed[
                transitions[unresolved - stride], transitions[unresolved]
            ]
            transitions[unresolved] = composed
            unresolved = unresolved[composed >= len(_State)]
            stride = 2 * stride
        return transitions


def _build_char_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class, using Arrow's Unicode data."""
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1]
    characters = pa.array(list(map(chr, code_points.tolist())), pa.string())
    char_classes = np.full(sys.maxunicode + 1, _CharClass.SIGN, np.uint8)
    for predicate, char_class in (
        (pc.utf8_is_numeric, _CharClass.NUMBER),
        (pc.utf8_is_alpha, _CharClass.LETTER),
    ):
        char_classes[
            code_points[predicate(characters).to_numpy(zero_copy_only=False)]
        ] = char_class
    char_classes[_WHITE_SPACE] = _CharClass.WHITE
    overrides = {
        " ": _CharClass.SPACE,
        "'": _CharClass.QUOTE,
        "stmd": _CharClass.S_T_M_D,
        "rv": _CharClass.R_V,
        "e": _CharClass.E,
        "l": _CharClass.L,
    }
    for chars, char_class in overrides.items():
        char_classes[list(map(ord, chars))] = char_class
    return char_classes


def _next_state(state: _State, char_class: _CharClass) -> _State:
    match state, char_class:
        case (
            (_State.QUOTE, _CharClass.S_T_M_D)
            | (_State.WANTS_E, _CharClass.E)
            | (_State.WANTS_L, _CharClass.L)
        ):
            return _State.CONTRACTED
        case _State.QUOTE, _CharClass.R_V:
            return _State.WANTS_E
        case _State.QUOTE, _CharClass.L:
            return _State.WANTS_L
        case (_State.SPACE | _State.SIGNS | _State.QUOTE, _CharClass.QUOTE) | (
            _,
            _CharClass.SIGN,
        ):
            return _State.SIGNS
        case _, _CharClass.QUOTE:
            return _State.QUOTE
        case _, _CharClass.NUMBER:
            return _State.NUMBERS
        case _, _CharClass.SPACE:
            return _State.SPACE
        case _, _CharClass.WHITE:
            return _State.WHITE
    return _State.LETTERS


def _is_token_boundary(prev_state: _State, state: _State, next_state: _State) -> bool:
    whitespace = (_State.SPACE, _State.WHITE)
    partial_contractions = (_State.WANTS_E, _State.WANTS_L)
    if state in whitespace:
        return prev_state not in whitespace or next_state not in (
            *whitespace,
            _State.EDGE,
        )
    if state in partial_contractions:
        return next_state != _State.CONTRACTED
    if state == _State.CONTRACTED or prev_state in (_State.SPACE, state):
        return False
    if state == _State.LETTERS:
        return prev_state not in partial_contractions
    return (prev_state, state) != (_State.QUOTE, _State.SIGNS)


def _compose_transitions(first: tuple, second: tuple) -> tuple:
    return tuple(second[state] for state in first)
