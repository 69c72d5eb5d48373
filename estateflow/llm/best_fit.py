"""Best-fit decreasing bin packing on a histogram of lengths (based on Ding et al., 2024).

Pieces of equal length are interchangeable, as are identically filled windows. Both are processed as ranges, so
runtime and plan size depend on the window size, not on the number of pieces. Each length opens at most two
new ranges of windows, and each range holds fewer than ``sqrt(2 * window)`` distinct lengths.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """Assignment of equal-length pieces ``first <= n < stop`` to consecutive windows, ``each`` pieces per window."""

    length: int
    first: int
    stop: int
    each: int
    first_window: int
    used: int


class _OpenWindows:
    """Segment tree of window ranges indexed by remaining capacity; each node stores its subtree's maximum capacity."""

    def __init__(self, window: int) -> None:
        self._leaves = 1 << window.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._runs: list[list[range]] = [[] for _ in range(window + 1)]

    def add(self, capacity: int, windows: range) -> None:
        if capacity and windows:
            self._runs[capacity].append(windows)
            self._refresh(capacity)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop a range of windows with the smallest remaining capacity that fits ``length``."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        capacity = node - self._leaves
        windows = self._runs[capacity].pop()
        self._refresh(capacity)
        return capacity, windows

    def _refresh(self, capacity: int) -> None:
        node = self._leaves + capacity
        self._largest[node] = capacity if self._runs[capacity] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def plan_placements(counts: Mapping[int, int], window: int) -> Iterator[Placement]:
    """Assign ``counts[length]`` pieces of each length to their best-fit windows, longest first."""
    open_windows, num_opened = _OpenWindows(window), 0
    for length, count in sorted(counts.items(), reverse=True):
        num_placed = 0
        while remaining := count - num_placed:
            capacity, windows = open_windows.take_tightest(length) or (window, None)
            # The window that received the last piece remains the best fit for as long as another piece fits.
            per_window = min(capacity // length, remaining)
            if windows is None:
                windows = range(num_opened, num_opened + remaining // per_window)
                num_opened = windows.stop
            filled = windows[: remaining // per_window]
            yield Placement(
                length,
                num_placed,
                num_placed + per_window * len(filled),
                per_window,
                filled.start,
                window - capacity,
            )
            num_placed += per_window * len(filled)
            open_windows.add(capacity, windows[len(filled) :])
            open_windows.add(capacity - per_window * length, filled)
