"""Document fingerprinting with content-defined chunking (based on Xia et al., 2016, "FastCDC").

A rolling gear hash of the last 16 bytes determines chunk boundaries, so an insertion changes only nearby chunks and
the rest keep their digests even if they shift. A fingerprint is the sorted set of a text's chunks, each packed into
a ``bigint`` with the digest in the high 48 bits and the length in the low 16.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    coalesce,
    lit,
    size,
    try_divide,
)

from estateflow.llm.batches import to_flat_bytes, apply_scalar_kernel

GEAR_BITS = 16
GEAR = np.array(
    [xxhash.xxh3_64_intdigest(bytes([byte])) % 2**GEAR_BITS for byte in range(256)],
    np.uint16,
)
LENGTH_MASK = 2**16 - 1

_BLOCK_BYTES = 2**17


@dataclass(frozen=True)
class Chunking:
    """Minimum, normal and maximum chunk sizes in bytes. The defaults give chunks of about seven words.

    Chunking is normalized: a boundary is four times as likely beyond the ``normal`` size as up to it.
    """

    least: int = 16
    normal: int = 32
    most: int = 256

    def __post_init__(self) -> None:
        if not GEAR_BITS <= self.least <= self.normal <= self.most <= LENGTH_MASK:
            raise ValueError(
                f"chunk sizes must rise from at least {GEAR_BITS} to at most {LENGTH_MASK}"
            )


def fingerprint(text: Column | str, chunking: Chunking = Chunking()) -> Column:
    """Return the distinct chunk hashes of the full text as ``array<bigint>``.

    The result depends only on the text, so equal texts have equal fingerprints regardless of other columns. Null or
    empty text yields an empty array, and an empty table yields no rows.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        data, offsets = to_flat_bytes(texts)
        strict, loose = _boundary_flags(data, chunking.normal)
        content, bounds = data.tobytes(), offsets.tolist()

        def hash_chunks(start: int, stop: int) -> Iterator[int]:
            min_size = chunking.least
            normal_size = chunking.normal
            max_size = chunking.most
            digest = xxhash.xxh3_64_intdigest
            while start < stop:
                end = (
                    strict.find(1, start + min_size - 1, start + normal_size) + 1
                    or loose.find(1, start + normal_size, start + max_size) + 1
                    or start + max_size
                )
                end = end if end < stop else stop
                yield (digest(content[start:end]) & ~LENGTH_MASK | end - start) - 2**63
                start = end

        return pa.array(
            [sorted(set(hash_chunks(*span))) for span in zip(bounds, bounds[1:])],
            pa.list_(pa.int64()),
        )

    return apply_scalar_kernel(text, compute_fingerprints, "array<bigint>")


def _boundary_flags(data: np.ndarray, normal_size: int) -> tuple[bytes, bytes]:
    """Return per-byte flags for whether the rolling gear hash meets the strict and loose boundary thresholds.

    ``hash = 2 * hash + GEAR[byte]`` shifts a byte out after 16 steps, so doubling the window four times computes the
    hash at every position. The minimum chunk size covers that window, so boundaries never depend on the previous text.
    """
    strict, loose = np.empty((2, len(data)), bool)
    for start in range(0, len(data), _BLOCK_BYTES):
        overlap = min(start, GEAR_BITS)
        stop = start + _BLOCK_BYTES
        hashes = GEAR.take(data[start - overlap : stop])
        for shift in (1, 2, 4, 8):
            hashes[shift:] += hashes[:-shift] << shift
        strict[start:stop] = hashes[overlap:] < 2**GEAR_BITS // (2 * normal_size)
        loose[start:stop] = hashes[overlap:] < 2**GEAR_BITS * 2 // normal_size
    return strict.tobytes(), loose.tobytes()


def covered_bytes(chunks: Column | str) -> Column:
    """Return the total byte length of a fingerprint's chunks. Chunks repeated in the text are counted once."""
    return aggregate(
        chunks,
        lit(0).cast("bigint"),
        lambda acc, chunk: acc + chunk.bitwiseAND(LENGTH_MASK),
    )


def containment(query: Column | str, reference: Column | str) -> Column:
    """Return the length-weighted fraction of ``query`` chunks that also appear in ``reference``, from 0 to 1.

    An empty fingerprint scores 1 against another empty fingerprint and 0 otherwise.
    """
    ratio = try_divide(
        covered_bytes(array_intersect(query, reference)), covered_bytes(query)
    )
    return coalesce(ratio, (size(query) == size(reference)).cast("double"))
