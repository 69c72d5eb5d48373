"""Vectorised word splitting, and a cache that runs expensive kernels once per distinct word."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from estateflow.llm.batches import (
    Kernel,
    from_flat_bytes,
    to_flat_bytes,
    lengths_to_offsets,
    iter_slices,
)

WORD_CACHE_BYTES = 32 * 2**20
_SMALL_CHUNK_BYTES = 2**16
# The last two UTF-8 bytes of every non-ASCII whitespace character.
_WIDE_SPACE_ENDS = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts wherever ASCII whitespace follows a non-whitespace character.

    Returns a flat array of words and each text's offsets into it. Words keep their leading whitespace,
    so concatenating them restores the text. An empty text has no words.
    """
    data, offsets = to_flat_bytes(texts)
    is_space = (data == 32) | ((data >= 9) & (data <= 13))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    suffixes = (
        data[after_multibyte - 2].astype(np.int32) << 8 | data[after_multibyte - 1]
    )
    is_boundary[after_multibyte[np.isin(suffixes, _WIDE_SPACE_ENDS)]] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return from_flat_bytes(data, boundaries, pa.string()), np.searchsorted(
        boundaries, offsets
    )


def extract_words_by_mask(
    data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the maximal runs of ``in_word`` bytes as a flat array of words, and each text's offsets into it.

    ``data`` and ``offsets`` are the texts as returned by ``to_flat_bytes``.
    """
    continues = np.zeros(len(data) + 1, bool)
    continues[1:-1] = in_word[1:] & in_word[:-1]
    continues[offsets] = False
    starts = np.flatnonzero(in_word & ~continues[:-1])
    ends = np.flatnonzero(in_word & ~continues[1:])
    return from_flat_bytes(
        data[in_word], lengths_to_offsets(ends - starts + 1), pa.string()
    ), np.searchsorted(starts, offsets)


class WordCache:
    """Caches a kernel's per-word results up to ``max_bytes``. There is no eviction, as frequent words appear early."""

    def __init__(
        self,
        kernel: Kernel,
        return_type: pa.DataType,
        max_bytes: int = WORD_CACHE_BYTES,
    ) -> None:
        self._kernel, self._max_bytes = kernel, max_bytes
        self._words = pa.chunked_array([[]], pa.string())
        self._results = pa.chunked_array([[]], return_type)

    def __call__(self, words: pa.Array) -> pa.Array:
        encoded = words.dictionary_encode()
        return self._results_of(encoded.dictionary).take(encoded.indices)

    def _results_of(self, unique_words: pa.Array) -> pa.Array:
        positions = pc.index_in(self._words, unique_words)
        hit_indices = positions.drop_null().to_numpy()
        is_miss = np.ones(len(unique_words), bool)
        is_miss[hit_indices] = False
        misses = unique_words.filter(is_miss)
        cached = self._results.filter(positions.is_valid())
        computed = [
            self._kernel(part) for part in iter_slices(misses, _SMALL_CHUNK_BYTES)
        ]
        if (
            sum(part.nbytes for part in (self._words, self._results, misses, *computed))
            <= self._max_bytes
        ):
            self._words = _append_chunks(self._words, [misses])
            self._results = _append_chunks(self._results, computed)
        order = np.argsort(np.concatenate((hit_indices, np.flatnonzero(is_miss))))
        return (
            pa.chunked_array([*cached.chunks, *computed], cached.type)
            .combine_chunks()
            .take(order)
        )


def _append_chunks(
    array: pa.ChunkedArray, new_chunks: list[pa.Array]
) -> pa.ChunkedArray:
    """Append chunks without copying existing data, except that a small last chunk is merged with the new ones."""
    *head, last = array.chunks
    tail = (
        [pa.concat_arrays([last, *new_chunks])]
        if last.nbytes < _SMALL_CHUNK_BYTES
        else [last, *new_chunks]
    )
    return pa.chunked_array([*head, *tail])
