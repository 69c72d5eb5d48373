"""Extract within-word character n-grams and count them over a corpus."""

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estateflow.llm.batches import (
    limit_arrow_batch_size,
    lengths_to_offsets,
    iter_slices,
    sanitize_text,
)

WORD_END = 0

_BLOCK_CHARS = 2**16
_MAX_HISTORY = 8

# Maps a stream of code points to a feature matrix with one row per feature and one column per position.
Features = Callable[[np.ndarray], np.ndarray]


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def matches_class(codes: np.ndarray, pattern: str) -> np.ndarray:
    """Return a mask of the code points that match a character class, testing each distinct code point once."""
    lookup = np.zeros(sys.maxunicode + 1, bool)
    lookup[codes] = True
    unique_codes = np.flatnonzero(lookup[: codes.max(initial=0) + 1])
    lookup[unique_codes] = [
        bool(match)
        for match in map(regex.compile(pattern).match, map(chr, unique_codes.tolist()))
    ]
    return lookup.take(codes)


def is_word_character(codes: np.ndarray) -> np.ndarray:
    """Return a mask of letters and combining marks, which many scripts use within words."""
    return matches_class(codes, r"[\p{L}\p{M}]")


def previous(values: np.ndarray, stream: np.ndarray) -> np.ndarray:
    """Lag ``values`` by one position, using 0 at the start of each word so n-grams never cross word boundaries."""
    shifted = np.zeros_like(values)
    np.multiply(values[:-1], stream[:-1] != WORD_END, out=shifted[1:])
    return shifted


def feature_blocks(
    texts: pa.Array, extract_features: Features
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the texts' features in bounded-size blocks, each with its per-text column offsets.

    Features are extracted from the lowercased words, each terminated by ``WORD_END``. Other characters are dropped.
    """
    lowercased = pc.utf8_lower(texts).to_pylist()
    codes = code_points(" ".join([*lowercased, ""]))
    in_word = is_word_character(codes)
    keep_mask = in_word.copy()
    keep_mask[1:] |= in_word[:-1]
    stream = (codes * in_word)[keep_mask]
    text_starts = lengths_to_offsets([len(text) + 1 for text in lowercased])[:-1]
    offsets = lengths_to_offsets(
        np.add.reduceat(keep_mask, text_starts, dtype=np.int32)
    )
    for start in range(0, len(stream), _BLOCK_CHARS):
        overlap = min(start, _MAX_HISTORY)
        block = extract_features(stream[start - overlap : start + _BLOCK_CHARS])[
            :, overlap:
        ]
        yield block, np.clip(offsets - start, 0, block.shape[1])


def count_features(
    texts: DataFrame, extract_features: Features, shape: tuple[int, int]
) -> np.ndarray:
    """Aggregate ``(group, text)`` rows into a group-by-feature count matrix.

    Counts are pre-aggregated per partition, so the shuffle and the result are bounded by ``shape``.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            offset = 0
            for text_slice in iter_slices(batch["text"]):
                groups = batch["group"][offset : offset + len(text_slice)].to_numpy()
                offset += len(text_slice)
                for group in np.unique(groups):
                    for block, _ in feature_blocks(
                        text_slice.filter(groups == group), extract_features
                    ):
                        np.add.at(counts[group], block.ravel(), 1)
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "n": counts.ravel()[cells]})

    limit_arrow_batch_size()
    partials = texts.select("group", sanitize_text("text").alias("text")).mapInArrow(
        count_partition, "cell bigint, n bigint"
    )
    totals = partials.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(shape, np.int64)
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    return counts
