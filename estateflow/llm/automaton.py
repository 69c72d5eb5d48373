"""Compile multiple regular expressions into one minimal deterministic finite automaton (DFA) over bytes.

Patterns use Python's syntax for literals, character classes, groups, alternation, greedy quantifiers and ``(?i)``.
Anchors, lookarounds, backreferences and lazy quantifiers cannot be represented in this automaton and are rejected.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from operator import or_
from re import _parser as syntax
from typing import NamedTuple

import numpy as np

# This byte never occurs in UTF-8 and no pattern matches it, so it is a safe delimiter between texts.
SEPARATOR = 0xFF
MAX_STATES = 2**16
MAX_PATTERNS = 63

_LANE_BYTES = 512
_ANY_BYTE = frozenset(range(SEPARATOR))
_CATEGORIES = {
    syntax.CATEGORY_DIGIT: rb"\d",
    syntax.CATEGORY_SPACE: rb"\s",
    syntax.CATEGORY_WORD: rb"\w",
}


class Automaton(NamedTuple):
    """DFA starting in state 0. ``transitions[state, byte]`` is the next state; ``accepts`` has one bit per pattern."""

    transitions: np.ndarray
    accepts: np.ndarray

    def run(self, data: np.ndarray) -> np.ndarray:
        """Return the state after each byte.

        The input is split into lanes that run in lockstep, each speculatively starting in state 0. Each lane is then
        recomputed from the previous lane's final state until the speculative and actual states converge.
        """
        lanes = (
            np.pad(data, (0, -len(data) % _LANE_BYTES))
            .reshape(-1, _LANE_BYTES)
            .T.copy()
        )
        table = self.transitions.reshape(-1)
        lane_states = np.empty(lanes.shape, np.uint16)
        state = np.zeros(lanes.shape[1], np.uint16)
        for step_bytes, step_states in zip(lanes, lane_states):
            state = step_states[:] = table.take(state.astype(np.intp) << 8 | step_bytes)
        states = lane_states.T.ravel()[: len(data)]

        state_view = memoryview(states)
        table_view = memoryview(table)
        data_view = memoryview(data)
        pos = 0
        for lane_start in range(_LANE_BYTES, len(data), _LANE_BYTES):
            pos = max(pos, lane_start)
            while (
                pos < len(data_view)
                and (actual := table_view[state_view[pos - 1] << 8 | data_view[pos]])
                != state_view[pos]
            ):
                state_view[pos] = actual
                pos += 1
        return states

    def prospects(self) -> np.ndarray:
        """Return a bitmask per state of the patterns accepted in that state or any state reachable from it."""
        reachable = self.accepts
        while not np.array_equal(
            reachable,
            expanded := reachable
            | np.bitwise_or.reduce(reachable[self.transitions], axis=1),
        ):
            reachable = expanded
        return reachable


def matcher(patterns: Sequence[str]) -> Automaton:
    """Build a DFA that accepts a pattern when the entire input consumed so far matches it."""
    return _minimise(
        *_determinise(_GlushkovNfa(patterns, backwards=False), restart=False)
    )


def build_reverse_automaton(patterns: Sequence[str]) -> Automaton:
    """Build a DFA that scans text backwards and accepts a pattern at each byte where a match starts."""
    return _minimise(
        *_determinise(_GlushkovNfa(patterns, backwards=True), restart=True)
    )


class _Fragment(NamedTuple):
    """A subexpression's first and last position sets, as bitmasks, and whether it matches the empty string."""

    first: int = 0
    last: int = 0
    optional: bool = True


class _GlushkovNfa:
    """Glushkov NFA with start state 0 and one state for each byte set in the patterns."""

    def __init__(self, patterns: Sequence[str], backwards: bool) -> None:
        if not 0 < len(patterns) <= MAX_PATTERNS:
            raise ValueError(f"an automaton takes 1 to {MAX_PATTERNS} patterns")
        self._backwards = backwards
        self.reads: list[frozenset[int]] = [frozenset()]
        self.follows, self.finals = [0], []
        for pattern in patterns:
            parsed = syntax.parse(pattern.encode())
            fragment = self._sequence(parsed, parsed.state.flags)
            if fragment.optional:
                raise ValueError(f"{pattern!r} matches the empty text")
            self.follows[0] |= fragment.first
            self.finals.append(fragment.last)

    def _sequence(self, items: Iterable[tuple], flags: int) -> _Fragment:
        fragments = [self._item(opcode, argument, flags) for opcode, argument in items]
        return reduce(
            self._join,
            reversed(fragments) if self._backwards else fragments,
            _Fragment(),
        )

    def _join(self, head: _Fragment, tail: _Fragment) -> _Fragment:
        for position in _iter_set_bits(head.last):
            self.follows[position] |= tail.first
        first = head.first | tail.first * head.optional
        last = tail.last | head.last * tail.optional
        return _Fragment(first, last, head.optional and tail.optional)

    def _item(self, opcode: int, argument: object, flags: int) -> _Fragment:
        match opcode, argument:
            case syntax.SUBPATTERN, (_, added_flags, removed_flags, items):
                return self._sequence(items, (flags | added_flags) & ~removed_flags)
            case syntax.BRANCH, (_, alternatives):
                fragments = [self._sequence(items, flags) for items in alternatives]
                return _Fragment(*(reduce(or_, field) for field in zip(*fragments)))
            case syntax.MAX_REPEAT, (min_count, max_count, items):
                is_unbounded = max_count == syntax.MAXREPEAT
                copies = [
                    self._sequence(items, flags)
                    for _ in range(max(min_count, 1) if is_unbounded else max_count)
                ]
                if is_unbounded:
                    self._join(copies[-1], copies[-1])
                copies[min_count:] = [
                    copy._replace(optional=True) for copy in copies[min_count:]
                ]
                return reduce(self._join, copies, _Fragment())
        self.reads.append(_byte_set(opcode, argument, flags))
        self.follows.append(0)
        return _Fragment(1 << len(self.reads) - 1, 1 << len(self.reads) - 1, False)


def _byte_set(opcode: int, argument: object, flags: int) -> frozenset[int]:
    match opcode, argument:
        case syntax.LITERAL, byte:
            return (
                frozenset(
                    (
                        byte,
                        bytes([byte]).swapcase()[0] if flags & re.IGNORECASE else byte,
                    )
                )
                & _ANY_BYTE
            )
        case syntax.NOT_LITERAL, byte:
            return _ANY_BYTE - _byte_set(syntax.LITERAL, byte, flags)
        case syntax.ANY, _:
            return _ANY_BYTE if flags & re.DOTALL else _ANY_BYTE - set(b"\n")
        case syntax.RANGE, (low, high):
            return _byte_set(
                syntax.IN,
                [(syntax.LITERAL, byte) for byte in range(low, high + 1)],
                flags,
            )
        case syntax.CATEGORY, category if category in _CATEGORIES:
            return frozenset(
                b"".join(re.findall(_CATEGORIES[category], bytes(_ANY_BYTE)))
            )
        case syntax.IN, [(syntax.NEGATE, _), *items]:
            return _ANY_BYTE - _byte_set(syntax.IN, items, flags)
        case syntax.IN, items:
            return frozenset().union(*(_byte_set(*item, flags) for item in items))
    raise ValueError(f"an automaton cannot match {opcode} {argument}")


def _iter_set_bits(bits: int) -> Iterator[int]:
    while bits:
        yield (highest := bits.bit_length() - 1)
        bits ^= 1 << highest


def _determinise(
    nfa: _GlushkovNfa, restart: bool
) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Convert the NFA to a DFA by subset construction over byte equivalence classes.

    Returns the transitions by class, the accepted patterns by state, and each byte's class. With ``restart`` the
    start state is in every subset, so that a match may begin anywhere.
    """
    byte_masks = [
        sum(1 << i for i, byte_set in enumerate(nfa.reads) if byte in byte_set)
        for byte in range(256)
    ]
    class_masks = list(dict.fromkeys(byte_masks))
    subsets, state_ids, transitions = [1], {1: 0}, []
    for subset in subsets:
        successors = reduce(
            or_, (nfa.follows[position] for position in _iter_set_bits(subset)), 0
        )
        targets = [successors & mask | restart for mask in class_masks]
        for target in targets:
            if state_ids.setdefault(target, len(subsets)) == len(subsets):
                subsets.append(target)
        if len(subsets) > MAX_STATES:
            raise ValueError(
                f"the patterns need over {MAX_STATES} states; check lengths outside the patterns"
            )
        transitions.append([state_ids[target] for target in targets])
    accepts = [
        sum(1 << i for i, final_mask in enumerate(nfa.finals) if subset & final_mask)
        for subset in subsets
    ]
    return (
        np.array(transitions),
        np.array(accepts, np.int64),
        [class_masks.index(mask) for mask in byte_masks],
    )


def _minimise(
    transitions: np.ndarray, accepts: np.ndarray, byte_classes: list[int]
) -> Automaton:
    """Minimise the DFA with Moore's algorithm: split state groups until each contains only equivalent states."""
    groups, num_groups = accepts, 0
    while True:
        group_ids: dict[bytes, int] = {}
        signatures = np.column_stack((groups, groups[transitions]))
        groups = np.array(
            [group_ids.setdefault(row.tobytes(), len(group_ids)) for row in signatures]
        )
        if len(group_ids) == num_groups:
            break
        num_groups = len(group_ids)
    _, representatives = np.unique(groups, return_index=True)
    table = groups[transitions[representatives]][:, byte_classes]
    return Automaton(np.ascontiguousarray(table, np.uint16), accepts[representatives])
