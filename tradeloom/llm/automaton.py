"""Compile regular expressions into minimal byte-level DFAs backed by transition tables.

Supports literals, character classes, groups, alternation, greedy quantifiers and ``(?i:...)``. Patterns match
bytes, so case folding and classes such as ``\\w`` are ASCII-only. Unsupported syntax raises ``ValueError``.
"""

from collections.abc import Iterable, Iterator, Sequence
from re import _compiler, _parser
from typing import NamedTuple

import numpy as np

# Safe delimiter between texts: this byte never occurs in UTF-8 and no pattern matches it.
SEPARATOR = 0xFF

_MAX_STATES = 2**16 - 1
_LANE_BYTES = 256


class Automaton:
    """A DFA with start state 0, next state ``transitions[state, byte_classes[byte]]`` and accept bitmasks ``marks``."""

    def __init__(self, byte_classes: bytes, transitions: np.ndarray, marks: np.ndarray):
        self.byte_classes = byte_classes
        self.transitions = transitions
        self.marks = marks
        self._rows = transitions.tolist()
        self._marks = marks.tolist()
        self._dead = {
            state
            for state, row in enumerate(self._rows)
            if set(row) == {state} and not marks[state]
        }

    def run(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Scan the input and return the byte offsets that reach an accepting state, with their accept bitmasks.

        The input is split into lanes that advance in lockstep, with one vectorised lookup per step. Each lane
        starts speculatively in state 0. Its leading states are then corrected from the previous lane's final state.
        """
        classes = data.translate(self.byte_classes) + bytes(-len(data) % _LANE_BYTES)
        lanes = np.frombuffer(classes, np.uint8).reshape(-1, _LANE_BYTES)
        lane_states = np.zeros((_LANE_BYTES + 1, len(lanes)), np.uint16)
        for step, column in enumerate(np.ascontiguousarray(lanes.T)):
            lane_states[step + 1] = self.transitions[lane_states[step], column]

        states = lane_states[1:].T.ravel()[: len(data)]
        state_view = memoryview(states)
        for pos in range(_LANE_BYTES, len(data), _LANE_BYTES):
            while pos < len(data) and state_view[pos] != (
                state := self._rows[state_view[pos - 1]][classes[pos]]
            ):
                state_view[pos] = state
                pos += 1
        match_offsets = np.flatnonzero((self.marks > 0).take(states))
        return match_offsets, self.marks[states[match_offsets]]

    def walk(self, data: bytes, start: int) -> Iterator[tuple[int, int]]:
        """Scan from ``start`` until a dead state, yielding each match's exclusive end offset and accept bitmask."""
        state = 0
        for end, byte in enumerate(memoryview(data)[start:], start + 1):
            state = self._rows[state][self.byte_classes[byte]]
            if state in self._dead:
                return
            if self._marks[state]:
                yield end, self._marks[state]


def build_start_finder(patterns: Sequence[str]) -> Automaton:
    """Build a multi-pattern DFA for scanning in reverse. Bit n is set at bytes where a match of pattern n starts."""
    nfa = _GlushkovNfa(backwards=True)
    fragments = [nfa.add(pattern) for pattern in patterns]
    nfa.connect(_START, _START | _union(fragment.first for fragment in fragments))
    return _minimise(*_determinise(nfa, [fragment.last for fragment in fragments]))


def build_sequence_matcher(patterns: Sequence[str]) -> Automaton:
    """Build a DFA for the concatenated patterns. Bit n is set at each byte where pattern n can end."""
    nfa = _GlushkovNfa(backwards=False)
    prefix = _Fragment(False, _START, _START)
    accept_sets = []
    for pattern in patterns:
        prefix = nfa.then(prefix, nfa.add(pattern))
        accept_sets.append(prefix.last)
    return _minimise(*_determinise(nfa, accept_sets))


class _Fragment(NamedTuple):
    """An NFA fragment: whether it matches the empty string, and its first and last position sets."""

    optional: bool
    first: int
    last: int


_EMPTY_FRAGMENT = _Fragment(True, 0, 0)
_START = 1


class _GlushkovNfa:
    """A Glushkov NFA with one position per literal or character class. Position sets are stored as bitmasks."""

    def __init__(self, backwards: bool):
        self._direction = -1 if backwards else 1
        self.accepts: list[set[int]] = [set(range(256))]
        self.follows = [0]

    def add(self, pattern: str) -> _Fragment:
        tree = _parser.parse(pattern.encode())
        return self._sequence(tree, tree.state.flags)

    def connect(self, sources: int, targets: int) -> None:
        for position in _iter_set_bits(sources):
            self.follows[position] |= targets

    def then(self, left: _Fragment, right: _Fragment) -> _Fragment:
        self.connect(left.last, right.first)
        first = left.first | (right.first if left.optional else 0)
        return _Fragment(
            left.optional and right.optional,
            first,
            right.last | (left.last if right.optional else 0),
        )

    def _sequence(self, nodes: Iterable[tuple], flags: int) -> _Fragment:
        fragment = _EMPTY_FRAGMENT
        for node in list(nodes)[:: self._direction]:
            fragment = self.then(fragment, self._node(node, flags))
        return fragment

    def _node(self, node: tuple, flags: int) -> _Fragment:
        match node:
            case (_parser.LITERAL | _parser.NOT_LITERAL | _parser.IN | _parser.ANY, _):
                byte_regex = _compiler.compile(
                    _parser.SubPattern(_parser.State(), [node]), flags
                )
                self.accepts.append(
                    {
                        matched[0]
                        for matched in byte_regex.findall(bytes(range(SEPARATOR)))
                    }
                )
                self.follows.append(0)
                return _Fragment(
                    False, 1 << len(self.follows) - 1, 1 << len(self.follows) - 1
                )
            case (_parser.SUBPATTERN, (_, added_flags, removed_flags, subpattern)):
                return self._sequence(
                    subpattern, (flags | added_flags) & ~removed_flags
                )
            case (_parser.BRANCH, (_, branches)):
                optional, first, last = zip(
                    *(self._sequence(branch, flags) for branch in branches)
                )
                return _Fragment(any(optional), _union(first), _union(last))
            case (_parser.MAX_REPEAT, (min_count, max_count, subpattern)):
                return self._repeat(subpattern, min_count, max_count, flags)
        raise ValueError(f"an automaton cannot express {node[0]}")

    def _repeat(
        self, subpattern: Iterable[tuple], min_count: int, max_count: int, flags: int
    ) -> _Fragment:
        fragment = repetition = _EMPTY_FRAGMENT
        for count in range(
            max(min_count, 1) if max_count == _parser.MAXREPEAT else max_count
        ):
            repetition = self._sequence(subpattern, flags)
            fragment = self.then(
                fragment,
                repetition if count < min_count else repetition._replace(optional=True),
            )
        if max_count == _parser.MAXREPEAT:
            self.connect(repetition.last, repetition.first)
        return fragment


def _iter_set_bits(mask: int) -> Iterator[int]:
    while mask:
        yield (highest_bit := mask.bit_length() - 1)
        mask ^= 1 << highest_bit


def _union(masks: Iterable[int]) -> int:
    result = 0
    for mask in masks:
        result |= mask
    return result


def _determinise(
    nfa: _GlushkovNfa, accept_sets: list[int]
) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Convert the NFA to a DFA by subset construction. Equivalent bytes share a transition table column."""
    if len(accept_sets) > 63:
        raise ValueError("one automaton takes at most 63 patterns")
    byte_masks = [
        sum(1 << pos for pos, accepted in enumerate(nfa.accepts) if byte in accepted)
        for byte in range(256)
    ]
    class_masks = list(dict.fromkeys(byte_masks))
    states = [_START]
    state_ids = {_START: 0}
    transitions = []
    for state in states:
        reachable = _union(nfa.follows[position] for position in _iter_set_bits(state))
        for target in (reachable & class_mask for class_mask in class_masks):
            if state_ids.setdefault(target, len(states)) == len(states):
                states.append(target)
        transitions.append(
            [state_ids[reachable & class_mask] for class_mask in class_masks]
        )
        if len(states) > _MAX_STATES:
            raise ValueError(
                "the patterns need too many states; use fewer counted repeats"
            )
    marks = [
        sum(
            1 << bit for bit, accept_set in enumerate(accept_sets) if state & accept_set
        )
        for state in states
    ]
    return (
        bytes(map(class_masks.index, byte_masks)),
        np.array(transitions),
        np.array(marks, np.int64),
    )


def _minimise(
    byte_classes: bytes, transitions: np.ndarray, marks: np.ndarray
) -> Automaton:
    """Minimise the DFA with Moore's algorithm, refining state groups by accept bitmask and successor groups."""
    groups, n_groups = marks, 0
    while n_groups < (n_groups := len(np.unique(groups))):
        signatures = np.column_stack([groups, groups[transitions]])
        _, first_indices, inverse = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
        groups = first_indices[inverse.ravel()]
    representatives, state_ids = np.unique(groups, return_inverse=True)
    return Automaton(
        byte_classes,
        state_ids[transitions[representatives]].astype(np.uint16),
        marks[representatives],
    )
