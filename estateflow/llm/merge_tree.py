"""Byte-pair encoding (BPE) merges backed by a segment tree.

A piece starts as one token per byte. Leaf ``i`` of its tree stores the merge rank of the token starting at byte ``i``
and the next remaining token, with ``i`` packed into the low bits. Each internal node stores the minimum of its
children, so the root identifies the leftmost pair with the lowest rank. A merge updates three leaves: those of the
merged token, the removed token and the left neighbour. A piece of ``n`` bytes therefore takes ``O(n log n)`` steps.
"""

from collections.abc import Mapping

import numpy as np

REMOVED_TOKEN = -1

_NO_MERGE = 2**31 - 1
_SHIFT = 32
# Below this many pieces, NumPy's per-call overhead outweighs the gain from vectorization.
_MIN_LOCKSTEP_PIECES = 16


class MergeTable:
    """Maps each token pair whose concatenation is in the vocabulary to the rank of the merged token."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._ranks = {
            ranks[token[:split]] << _SHIFT | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        pairs = [*sorted(self._ranks.items()), (np.iinfo(np.int64).max, _NO_MERGE)]
        self._pairs, self._pair_ranks = np.array(pairs, np.int64).T.copy()

    def merge(self, ids: np.ndarray) -> np.ndarray:
        """Apply all possible merges to each row of ids. Rows must be padded with ``REMOVED_TOKEN`` to a power of two.

        In the result, each token is at the position of its first byte and all other positions are ``REMOVED_TOKEN``.
        """
        n_pieces, width = ids.shape
        ids = np.pad(
            ids.astype(np.int64), ((0, 0), (0, 1)), constant_values=REMOVED_TOKEN
        )
        trees = np.zeros((n_pieces, 2 * width), np.int64)
        trees[:, width:] = self._rank_of(ids[:, :-1], ids[:, 1:]) << _SHIFT | np.arange(
            width
        )
        level_size = width
        while level_size := level_size // 2:
            children = trees[:, 2 * level_size : 4 * level_size]
            trees[:, level_size : 2 * level_size] = np.minimum(
                children[:, 0::2], children[:, 1::2]
            )
        if n_pieces >= _MIN_LOCKSTEP_PIECES:
            return self._merge_in_lockstep(ids, trees)
        return np.array(
            [
                self._merge_alone(row.tolist(), tree.tolist())
                for row, tree in zip(ids, trees)
            ]
        )

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << _SHIFT | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[indices] == pairs, self._pair_ranks[indices], _NO_MERGE
        )

    def _merge_alone(self, ids: list[int], tree: list[int]) -> list[int]:
        width = len(tree) // 2
        prev_pos = list(range(-1, width))
        next_pos = list(range(1, width + 2))

        def update_leaf(pos: int, left_id: int, right_id: int) -> None:
            node = width + pos
            min_key = (
                self._ranks.get(left_id << _SHIFT | right_id, _NO_MERGE) << _SHIFT | pos
            )
            while node and tree[node] != min_key:
                tree[node] = min_key
                min_key = min(min_key, tree[node ^ 1])
                node >>= 1

        while tree[1] >> _SHIFT != _NO_MERGE:
            rank, pos = divmod(tree[1], 1 << _SHIFT)
            left, removed_pos = prev_pos[pos], next_pos[pos]
            right = next_pos[pos] = next_pos[removed_pos]
            ids[pos], ids[removed_pos], prev_pos[right] = rank, REMOVED_TOKEN, pos
            update_leaf(max(left, 0), ids[left], rank)
            update_leaf(removed_pos, REMOVED_TOKEN, REMOVED_TOKEN)
            update_leaf(pos, rank, ids[right])
        return ids

    def _merge_in_lockstep(self, ids: np.ndarray, trees: np.ndarray) -> np.ndarray:
        """Vectorized ``_merge_alone``: each iteration applies one merge to every unfinished piece."""
        n_pieces, width = len(trees), trees.shape[1] // 2
        prev_pos = np.tile(np.arange(-1, width), (n_pieces, 1))
        next_pos, nodes = prev_pos + 2, trees.reshape(-1)

        def update_leaves(
            rows: np.ndarray, pos: np.ndarray, rank: np.ndarray | int
        ) -> None:
            tree_offset = rows * 2 * width
            node = width + pos
            min_key = rank << _SHIFT | pos
            for _ in range(width.bit_length()):
                flat_index = tree_offset + node
                nodes[flat_index] = min_key
                min_key = np.minimum(min_key, nodes[flat_index ^ 1])
                node >>= 1

        rows = np.arange(n_pieces)
        while len(rows := rows[trees[rows, 1] >> _SHIFT != _NO_MERGE]):
            rank, pos = np.divmod(trees[rows, 1], 1 << _SHIFT)
            left = prev_pos[rows, pos]
            removed_pos = next_pos[rows, pos]
            right = next_pos[rows, pos] = next_pos[rows, removed_pos]
            ids[rows, pos], ids[rows, removed_pos], prev_pos[rows, right] = (
                rank,
                REMOVED_TOKEN,
                pos,
            )
            update_leaves(
                rows, np.maximum(left, 0), self._rank_of(ids[rows, left], rank)
            )
            update_leaves(rows, removed_pos, _NO_MERGE)
            update_leaves(rows, pos, self._rank_of(rank, ids[rows, right]))
        return ids
