"""Secret scanning with all rules compiled into a single automaton.

One reverse pass over the bytes finds every offset where a match of any rule starts. From those few offsets, a
forward automaton finds the end of the longest match. Adding rules grows the transition tables but adds no passes.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from estateflow.llm.automaton import (
    SEPARATOR,
    Automaton,
    matcher,
    build_reverse_automaton,
)
from estateflow.llm.batches import (
    to_flat_bytes,
    to_list_array,
    to_struct_array,
    apply_scalar_kernel,
)


@dataclass(frozen=True)
class Rule:
    """Detection rule for one secret type.

    The part extracted by ``secret`` (the whole match by default) must be at least ``min_length`` bytes long.
    """

    kind: str
    pattern: str
    min_length: int = 1
    secret: Callable[[bytes], bytes] = bytes


def _extract_assigned_value(match: bytes) -> bytes:
    return re.split(b"[:=]", match, maxsplit=1)[1].lstrip(b" \"'")


# Generic secrets first, then the documented formats of common tokens.
RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?[a-z0-9+/_.=-]+""",
        min_length=6,
        secret=_extract_assigned_value,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    Rule("jwt", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+", 36),
    Rule("bearer", r"Bearer [\w.~+/-]+=*", 27),
    Rule(
        "url_password",
        r"(amqp|ftp|https?|mongodb|mysql|postgres(ql)?|redis)://[\w.%-]*:[^\s/@]+@",
    ),
    Rule("github", r"(gh[oprsu]|github_pat)_\w+", 40),
    Rule("google", r"AIza[\w-]+", 39),
    Rule("slack", r"xox[abprs]-[\w-]+", 20),
    Rule("stripe", r"[rs]k_live_\w+", 32),
)


def find_secrets(text: Column | str, rules: Sequence[Rule] = RULES) -> Column:
    """Return the secret spans ``(kind, start, end)`` in the full text, ordered by start and then by rule.

    Matches of the same rule are leftmost-longest and non-overlapping; a match that is too short is dropped without a
    retry. Different rules may overlap. Null and empty texts have no spans. Rows are processed independently, so
    duplicate rows get identical spans, other columns are ignored, and an empty input produces no rows.
    """
    patterns = [rule.pattern for rule in rules]
    forward_automaton = matcher(patterns)
    scanner = _Scanner(
        rules,
        build_reverse_automaton(patterns),
        forward_automaton,
        forward_automaton.prospects().tolist(),
    )
    return apply_scalar_kernel(
        text, scanner.scan, "array<struct<kind: string, start: int, end: int>>"
    )


@dataclass(frozen=True)
class _Scanner:
    """Compiled rules that are serialized and sent to the executors."""

    rules: Sequence[Rule]
    backwards: Automaton
    forwards: Automaton
    prospects: list[int]

    def scan(self, texts: pa.Array) -> pa.Array:
        data, offsets = to_flat_bytes(texts)
        data = np.insert(data, offsets[1:], SEPARATOR)
        offsets = offsets + np.arange(len(offsets))
        starts, rule_indices, ends = (
            np.array(sorted(self._matches(data)), np.int64).reshape(-1, 3).T
        )
        row_starts = offsets[np.searchsorted(offsets, starts, "right") - 1]
        continuation_offsets = np.flatnonzero(data & 0xC0 == 0x80)
        row_start, start, end = (
            (positions - np.searchsorted(continuation_offsets, positions)).astype(
                np.int32
            )
            for positions in (row_starts, starts, ends)
        )
        kinds = pa.array([rule.kind for rule in self.rules]).take(rule_indices)
        return to_list_array(
            to_struct_array(kind=kinds, start=start - row_start, end=end - row_start),
            np.searchsorted(starts, offsets),
        )

    def _matches(self, data: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield ``(start, rule_index, end)`` for every match, using byte offsets."""
        states = self.backwards.run(data[::-1].copy())[::-1]
        candidate_starts = np.flatnonzero((self.backwards.accepts != 0)[states])
        rule_masks = self.backwards.accepts[states[candidate_starts]]
        content = memoryview(data)
        for rule_index, rule in enumerate(self.rules):
            starts = candidate_starts[rule_masks >> rule_index & 1 == 1]
            end = 0
            while (next_index := starts.searchsorted(end)) < len(starts):
                start = int(starts[next_index])
                end = start + self._longest_match(content[start:], rule_index)
                if len(rule.secret(bytes(content[start:end]))) >= rule.min_length:
                    yield start, rule_index, end

    def _longest_match(self, content: memoryview, rule_index: int) -> int:
        transitions = memoryview(self.forwards.transitions)
        accepts = memoryview(self.forwards.accepts)
        state = longest = 0
        for length, byte in enumerate(content, 1):
            state = transitions[state, byte]
            if not self.prospects[state] >> rule_index & 1:
                break
            if accepts[state] >> rule_index & 1:
                longest = length
        return longest
