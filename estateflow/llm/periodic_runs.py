"""Detect and collapse periodic runs (tandem repeats) in text, such as the output of a looping generator or scraper.

Each pass searches for periods from ``b`` to ``2b - 1``, for ``b`` = 1, 2, 4 and so on. Blocks of ``b`` words are
sampled densely enough that every such run contains a block and its repetition. Convolution finds each block's matches
in the window that follows it, and each match is extended in both directions for as long as its period holds.
A text of ``n`` words takes O(n log^2 n) time regardless of how repetitive it is. No shuffle is required.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import isnotnull, when

from estateflow.llm.batches import (
    apply_iterator_kernel,
    from_flat_bytes,
    to_flat_bytes,
    to_list_array,
    lengths_to_offsets,
    to_struct_array,
)
from estateflow.llm.convolution import occurrences
from estateflow.llm.words import extract_words_by_mask

_RUN_SCHEMA = "struct<start: bigint, length: bigint, period: bigint>"
_RESULT_SCHEMA = (
    f"struct<n_words: bigint, runs: array<{_RUN_SCHEMA}>, collapsed: string>"
)
_CUT_SCHEMA = "struct<text: string, spans: array<struct<start: bigint, end: bigint>>>"
# Number of words per convolution batch, chosen so the transforms fit in the CPU cache.
_WORD_BATCH_SIZE = 2**14


def find_runs(text: Column | str, min_length: int = 6, min_repeats: int = 4) -> Column:
    """Return a struct of the text's total ``n_words``, its periodic ``runs`` and the ``collapsed`` text.

    Words are split on ASCII whitespace, indexed from 0 and compared exactly. A run is a maximal periodic span of at
    least ``min_length`` words that contains its smallest period at least ``min_repeats`` times. Runs may overlap
    and nest; each has a ``start``, ``length`` and ``period``, and they are sorted by start and then period.
    Collapsing drops every word that falls inside a run after that run's first period, and joins the remaining
    words with single spaces.

    Null, empty and blank texts have no words or runs and collapse to ''. Rows are processed independently, so
    duplicate rows get identical results, other columns are ignored, and empty input returns no rows.
    """
    return apply_iterator_kernel(
        text, RunFinder(min_length, min_repeats).analyse, _RESULT_SCHEMA
    )


def collapse_runs(
    text: Column | str, min_length: int = 6, min_repeats: int = 4
) -> Column:
    """Remove the repetitions detected by ``find_runs`` and join the remaining words with single spaces."""
    return find_runs(text, min_length, min_repeats)["collapsed"]


def cut_runs(text: Column | str, min_length: int = 6, min_repeats: int = 4) -> Column:
    """Return a struct of the ``text`` without the words that ``collapse_runs`` drops, and the removed ``spans``.

    Only those words and their preceding whitespace are removed, so lines and paragraphs are preserved and a text
    without runs is unchanged. Spans are code point offsets into the original, with an exclusive ``end``; they are
    sorted and never overlap or touch. A null text stays null and has no spans. See ``find_runs`` for other edge cases.
    """
    result = apply_iterator_kernel(
        text, RunFinder(min_length, min_repeats).cut, _CUT_SCHEMA
    )
    return result.withField("text", when(isnotnull(text), result["text"]))


@dataclass(frozen=True)
class RunFinder:
    """Arrow kernels that find runs in a batch of texts, concatenated into one stream with unique sentinel tokens."""

    min_length: int
    min_repeats: int

    def __post_init__(self) -> None:
        if self.min_repeats < 3:
            raise ValueError("a run has to span its period at least three times")

    def analyse(self, texts: pa.Array) -> pa.Array:
        data, byte_offsets = to_flat_bytes(texts)
        words, word_offsets = extract_words_by_mask(
            data, byte_offsets, _is_word_byte(data)
        )
        runs, keep_mask = self._judge(words, word_offsets)
        keep_indices = np.flatnonzero(keep_mask)
        collapsed = pc.binary_join(
            to_list_array(
                words.take(keep_indices), np.searchsorted(keep_indices, word_offsets)
            ),
            " ",
        )
        return to_struct_array(
            n_words=np.diff(word_offsets), runs=runs, collapsed=collapsed
        )

    def cut(self, texts: pa.Array) -> pa.Array:
        data, byte_offsets = to_flat_bytes(texts)
        words, word_offsets = extract_words_by_mask(
            data, byte_offsets, in_word := _is_word_byte(data)
        )
        _, keep_mask = self._judge(words, word_offsets)
        # A text's first word is always kept, so removed spans alternately start and end at each mask transition.
        transitions = np.flatnonzero(np.diff(keep_mask, append=True))
        edges = (
            np.flatnonzero(in_word)[to_flat_bytes(words)[1][transitions + 1] - 1] + 1
        )
        starts, ends = edges[::2], edges[1::2]
        span_offsets = np.searchsorted(starts, byte_offsets)

        byte_mask = np.repeat(
            np.arange(len(edges) + 1) % 2 == 0,
            np.diff(edges, prepend=0, append=len(data)),
        )
        cleaned = from_flat_bytes(
            data[byte_mask],
            byte_offsets - lengths_to_offsets(ends - starts)[span_offsets],
            pa.string(),
        )
        utf8_continuations = np.flatnonzero(data & 0xC0 == 0x80)
        starts, ends, text_starts = (
            pos - np.searchsorted(utf8_continuations, pos)
            for pos in (starts, ends, byte_offsets)
        )
        text_starts = np.repeat(text_starts[:-1], np.diff(span_offsets))
        return to_struct_array(
            text=cleaned,
            spans=to_list_array(
                to_struct_array(start=starts - text_starts, end=ends - text_starts),
                span_offsets,
            ),
        )

    def _judge(
        self, words: pa.Array, word_offsets: np.ndarray
    ) -> tuple[pa.ListArray, np.ndarray]:
        """Return each text's runs and a keep mask that excludes the words after the first period of each run."""
        encoded = words.dictionary_encode()
        text_indices = np.arange(len(word_offsets))
        stream = np.insert(
            encoded.indices.to_numpy(),
            word_offsets,
            len(encoded.dictionary) + text_indices,
        )
        positions, lengths, periods = self._runs(
            stream, dividers=word_offsets + text_indices
        )

        run_text_indices = np.searchsorted(word_offsets + text_indices, positions) - 1
        run_starts = positions - run_text_indices - 1
        start_counts, end_counts = (
            np.bincount(run_starts + offset, minlength=len(words) + 1)
            for offset in (periods, lengths)
        )
        runs = to_struct_array(
            start=run_starts - word_offsets[run_text_indices],
            length=lengths,
            period=periods,
        )
        return (
            to_list_array(runs, np.searchsorted(run_text_indices, text_indices)),
            np.cumsum(start_counts - end_counts)[:-1] == 0,
        )

    def _runs(self, stream: np.ndarray, dividers: np.ndarray) -> np.ndarray:
        """Return the start, length and period of every run as a three-row array."""
        runs = np.hstack(
            [np.empty((3, 0), np.int64), *self._stretches(stream, dividers)]
        )
        runs = runs[
            :, runs[1] >= np.maximum(self.min_length, self.min_repeats * runs[2])
        ]
        # A long run is also detected at multiples of its period with the same span, so keep the smallest period.
        runs = runs[:, np.lexsort((runs[2], runs[0]))]
        _, unique_indices = np.unique(
            runs[0] * len(stream) + runs[1], return_index=True
        )
        return runs.take(np.sort(unique_indices), axis=1)

    def _stretches(
        self, stream: np.ndarray, dividers: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield maximal periodic spans, which are a superset of the runs."""
        text_lengths, block = np.diff(dividers) - 1, 1
        while len(
            text_indices := np.flatnonzero(
                text_lengths >= max(self.min_length, self.min_repeats * block)
            )
        ):
            # Any run at this block size has at least this many consecutive words that repeat one period later.
            min_match_length = max(
                (self.min_repeats - 1) * block, self.min_length - (2 * block - 1)
            )
            stride = min_match_length - block + 1
            block_counts = (text_lengths[text_indices] - 2 * block + 1) // stride
            base_offsets = (
                dividers[text_indices] - stride * lengths_to_offsets(block_counts)[:-1]
            )
            positions = np.repeat(base_offsets, block_counts) + stride * np.arange(
                1, block_counts.sum() + 1
            )
            batch_size = max(_WORD_BATCH_SIZE // block, 1)
            seeds = [
                _find_seeds(stream, positions[i : i + batch_size], block)
                for i in range(0, len(positions), batch_size)
            ]
            yield _extend_seeds(stream, *np.hstack(seeds), stride)
            block *= 2


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != 32) & ((data < 9) | (data > 13))


def _find_seeds(stream: np.ndarray, places: np.ndarray, block: int) -> np.ndarray:
    """Return block positions and their candidate periods as a two-row array, with at most two seeds per block."""
    windows = stream.take(places + np.arange(3 * block)[:, None], mode="clip")
    matches = occurrences(windows[:block], windows[block:])
    if len(periodic_blocks := np.flatnonzero(matches.sum(axis=0) > 2)):
        matches[:, periodic_blocks] &= _aligned_shifts(
            stream, places[periodic_blocks], matches[:, periodic_blocks]
        )
    shifts, block_indices = np.nonzero(matches)
    return np.array([places[block_indices], block + shifts])


def _aligned_shifts(
    stream: np.ndarray, places: np.ndarray, matches: np.ndarray
) -> np.ndarray:
    """Return a mask of the shifts worth extending, for blocks with three or more matches.

    Such a block has its own short period, equal to the spacing of its matches. A run with a longer period must
    break the short one, at the same offset before or after both the block and its repetition.
    """
    block = len(matches)
    first = matches.argmax(axis=0)
    last = block - 1 - matches[::-1].argmax(axis=0)
    short_period = (last - first) // (matches.sum(axis=0) - 1)

    def is_aligned(direction: int) -> np.ndarray:
        block_extent, match_extent = (
            _reach(stream, start, short_period, direction, 3 * block)
            for start in (places, places + block + first)
        )
        return np.arange(block)[:, None] == first + direction * (
            match_extent - block_extent
        )

    return is_aligned(1) | is_aligned(-1)


def _extend_seeds(
    stream: np.ndarray, places: np.ndarray, periods: np.ndarray, stride: int
) -> np.ndarray:
    """Extend seeds into maximal periodic spans, skipping those already covered by the previous block."""
    left_extent = _reach(stream, places - 1, periods, -1, stride)
    places, periods, left_extent = (
        values[left_extent < stride] for values in (places, periods, left_extent)
    )
    return np.array(
        [
            places - left_extent,
            left_extent + _reach(stream, places, periods, 1, len(stream)) + periods,
            periods,
        ]
    )


def _reach(
    stream: np.ndarray,
    places: np.ndarray,
    periods: np.ndarray,
    direction: int,
    limit: int,
) -> np.ndarray:
    """Count consecutive words that repeat one period later, from each position in ``direction``, up to ``limit``."""
    match_lengths = np.full(len(places), limit)
    active = np.arange(len(places))
    n_scanned = 0
    while len(active) and n_scanned < limit:
        steps = np.arange(n_scanned, min(2 * n_scanned + 4, limit))
        positions = places[active, None] + direction * steps
        mismatches = stream.take(positions, mode="clip") != stream.take(
            positions + periods[active, None], mode="clip"
        )
        has_mismatch = mismatches.any(axis=1)
        match_lengths[active[has_mismatch]] = n_scanned + mismatches[
            has_mismatch
        ].argmax(axis=1)
        active = active[~has_mismatch]
        n_scanned = n_scanned + len(steps)
    return match_lengths
