"""Word shingling and min-max hash signatures (based on Ji et al., 2013, "Min-Max Hash for Jaccard Similarity").

Under a random permutation, the probability that two sets have the same minimum equals their Jaccard similarity, and
the same holds for the maximum. Keeping both doubles the signature length for the same number of permutations.
The estimator is unbiased and has slightly lower variance because one element cannot be both minimum and maximum.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from estateflow.llm.batches import (
    apply_iterator_kernel,
    to_list_array,
    lengths_to_offsets,
    to_struct_array,
    apply_scalar_kernel,
)

_SHINGLE_BATCH_SIZE = 1024
_PARITY_BITS_PER_SHINGLE = 4
_PARITY_BITS = 2**10, 2**17


@dataclass(frozen=True)
class Similarity:
    """Jaccard similarity threshold and locality-sensitive hashing (LSH) settings for near-duplicate detection.

    Two texts are near-duplicates if their sets of ``words``-word shingles have a Jaccard similarity of at least
    ``percent``. Texts are split on ASCII whitespace and A-Z is lowercased. A text with fewer than ``words`` words
    yields a single shingle, and a text with no words yields none. Shingles are represented by 64-bit hashes.

    A pair exactly at the threshold collides in none of the ``bands`` with probability at most ``max_miss``.
    """

    percent: int = 80
    words: int = 5
    bands: int = 40
    max_miss: float = 1e-5
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.miss_probability(1) > self.max_miss:
            raise ValueError(
                f"{self.bands} bands cannot find texts that are {self.percent} percent alike"
            )

    def miss_probability(self, permutations_per_band: int) -> float:
        return (1 - (self.percent / 100) ** (2 * permutations_per_band)) ** self.bands

    @property
    def permutations_per_band(self) -> int:
        """The largest permutation count that satisfies ``max_miss``, since wider bands give fewer false positives."""
        return max(
            count
            for count in range(1, 9)
            if self.miss_probability(count) <= self.max_miss
        )

    def suffices[T](self, shared: T, total_size: T) -> T:
        """Check the Jaccard threshold for two sets, given their intersection size and the sum of their sizes."""
        return 100 * shared >= self.percent * (total_size - shared)

    def shingles(self, text: Column | str) -> Column:
        """Return the text's full set of shingle hashes as ``array<bigint>``."""

        def compute_shingles(texts: pa.Array) -> pa.Array:
            return _to_int64_list_array(list(shingle_sets(texts, self.words)))

        return apply_iterator_kernel(text, compute_shingles, "array<bigint>")

    def sign(self, text: Column | str) -> Column:
        """Return a signature struct of ``n_shingles``, a 128-bit ``digest``, LSH ``buckets`` and a ``parity`` sketch."""

        def compute_signatures(texts: pa.Array) -> pa.Array:
            rng = np.random.default_rng(self.seed)
            perms_per_band = self.permutations_per_band
            permutations = (
                rng.integers(
                    2**32, size=(2, self.bands * perms_per_band, 1), dtype=np.uint32
                )
                | 1
            )
            band_weights = (
                rng.integers(
                    2**64, size=(self.bands, 2 * perms_per_band), dtype=np.uint64
                )
                | 1
            )
            hash_sets = list(shingle_sets(texts, self.words))
            bands = (
                min_max_signature(hashes, *permutations).reshape(band_weights.shape)
                for hashes in hash_sets
            )
            return to_struct_array(
                n_shingles=pa.array(map(len, hash_sets), pa.int64()),
                digest=pa.array(
                    [xxhash.xxh3_128_digest(hashes.tobytes()) for hashes in hash_sets]
                ),
                buckets=_to_int64_list_array(
                    [(values * band_weights).sum(axis=1) for values in bands]
                ),
                parity=pa.array(map(parity_sketch, hash_sets), pa.binary()),
            )

        return_type = "struct<n_shingles: bigint, digest: binary, buckets: array<bigint>, parity: binary>"
        return apply_scalar_kernel(text, compute_signatures, return_type)


def _to_int64_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    return to_list_array(
        np.concatenate(arrays).view(np.int64),
        lengths_to_offsets([len(array) for array in arrays]),
    )


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    word_offsets = lengths_to_offsets(is_word)[tokens.offsets.to_numpy()].tolist()
    encoded = tokens.values.cast(pa.binary()).dictionary_encode()
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
    )
    word_hashes = vocab_hashes[encoded.indices.to_numpy()[is_word]]
    weights = np.array(
        [xxhash.xxh3_64_intdigest(b"", position) | 1 for position in range(size)],
        np.uint64,
    )
    for start, stop in zip(word_offsets, word_offsets[1:]):
        if start == stop:
            yield word_hashes[:0]
        else:
            shingles = np.sort(
                np.correlate(word_hashes[start:stop], weights[: stop - start])
            )
            yield shingles[np.append(True, shingles[1:] != shingles[:-1])]


def min_max_signature(
    shingles: np.ndarray, factors: np.ndarray, shifts: np.ndarray
) -> np.ndarray:
    """Return the set's minimum and maximum under each 32-bit permutation ``x * factor + shift``, one row each."""
    min_hashes = np.full(len(factors), 2**32 - 1, np.uint32)
    max_hashes = np.zeros(len(factors), np.uint32)
    for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
        permuted = factors * (
            shingles[start : start + _SHINGLE_BATCH_SIZE] >> 32
        ).astype(np.uint32)
        permuted += shifts
        min_hashes = np.minimum(min_hashes, permuted.min(axis=1))
        max_hashes = np.maximum(max_hashes, permuted.max(axis=1))
    return np.column_stack((min_hashes, max_hashes))


def parity_sketch(shingles: np.ndarray) -> bytes:
    """Build a power-of-two-sized bitmap with one bit per hash bucket, set if the bucket's shingle count is odd.

    The Hamming distance between two sketches is a lower bound on the size of the sets' symmetric difference, so
    sketches can prune candidate pairs without false negatives (Sandes et al., 2020, "Bitmap filter").
    """
    min_bits, max_bits = _PARITY_BITS
    n_bits = min(
        max(1 << (_PARITY_BITS_PER_SHINGLE * len(shingles)).bit_length(), min_bits),
        max_bits,
    )
    counts = np.bincount((shingles >> 8 & n_bits - 1).astype(np.intp), minlength=n_bits)
    return np.packbits(counts.astype(np.uint8) & 1).tobytes()


def fold_sketch(sketch: bytes, size: int) -> np.ndarray:
    """XOR-fold a sketch into the equivalent ``size``-byte sketch of the same set, returned as 64-bit words."""
    return np.bitwise_xor.reduce(
        np.frombuffer(sketch, np.uint64).reshape(-1, size // 8)
    )
