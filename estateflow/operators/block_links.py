"""NumPy kernel for the similarity join, run by each task on a bundle of complete blocks."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def link_blocks(bundle: pa.Table, threshold: Fraction) -> pa.Table:
    """Return a spanning forest of each block's Jaccard matches, as ``(id_a, id_b, block)`` edges.

    Input rows are ``(id, block, block_number, words)``, with at least one word. Pairs that are already connected are
    not compared.
    """
    blocks = bundle["block_number"].to_numpy()
    bundle = bundle.take(np.lexsort((blocks, -np.bincount(blocks)[blocks])))
    word_ids = (
        pc.list_flatten(bundle["words"])
        .combine_chunks()
        .dictionary_encode("encode")
        .indices.to_numpy()
    )
    offsets = np.append(0, np.cumsum(pc.list_value_length(bundle["words"]).to_numpy()))
    numerator, denominator = threshold.as_integer_ratio()

    def is_match(*pair: int) -> bool:
        words_a, words_b = (
            set(word_ids[offsets[row] : offsets[row + 1]].tolist()) for row in pair
        )
        return (
            len(words_a & words_b) * denominator >= len(words_a | words_b) * numerator
        )

    labels = np.arange(len(bundle))
    members = {}
    edges = []
    for left_rows, right_rows in _screen(
        bundle["block_number"].to_numpy(), word_ids, offsets, threshold
    ):
        disconnected = labels[left_rows] != labels[right_rows]
        for left, right in zip(
            left_rows[disconnected].tolist(), right_rows[disconnected].tolist()
        ):
            if labels[left] != labels[right] and is_match(left, right):
                smaller, larger = sorted(
                    (members.pop(labels[row], [row]) for row in (left, right)), key=len
                )
                labels[smaller] = label = labels[larger[0]]
                larger.extend(smaller)
                members[label] = larger
                edges.append((left, right))
    left_rows, right_rows = np.array(edges, np.int64).reshape(-1, 2).T
    endpoints = bundle["id"].take(left_rows), bundle["id"].take(right_rows)
    return pa.table(
        [*endpoints, bundle["block"].take(left_rows)], ["id_a", "id_b", "block"]
    )


def _screen(
    blocks: np.ndarray, word_ids: np.ndarray, offsets: np.ndarray, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate row pairs in order of increasing index gap. Rows must be sorted by block, largest first.

    A word unique to one set always counts as a difference. Every other word flips one bit of its set's signature.
    """
    is_singleton = np.bincount(word_ids)[word_ids] == 1
    signatures = np.bitwise_xor.reduceat(
        (~is_singleton).astype(np.uint64) << (word_ids % 64).astype(np.uint64),
        offsets[:-1],
    )
    singletons = np.add.reduceat(is_singleton, offsets[:-1], dtype=np.int64)
    slack = (
        np.diff(offsets)
        * (threshold.denominator - threshold.numerator)
        // threshold.numerator
        - singletons
    )
    slack_bits = np.clip(slack, 0, 64).astype(np.uint8)
    block_sizes = np.bincount(blocks)[blocks]
    gaps = np.arange(1, block_sizes[0])
    for gap, end in zip(gaps.tolist(), np.searchsorted(-block_sizes, -gaps).tolist()):
        hamming = np.bitwise_count(signatures[: end - gap] ^ signatures[gap:end])
        left_rows = np.flatnonzero(hamming <= slack_bits[: end - gap])
        right_rows = left_rows + gap
        max_hamming = np.minimum(
            slack[left_rows] - singletons[right_rows],
            slack[right_rows] - singletons[left_rows],
        )
        is_candidate = (blocks[left_rows] == blocks[right_rows]) & (
            hamming[left_rows] <= max_hamming
        )
        yield left_rows[is_candidate], right_rows[is_candidate]
