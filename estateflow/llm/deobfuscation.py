"""Deobfuscate words with a noisy-channel model.

Each input character has a few candidate decodings: itself, a lookalike letter (``1d10t``), or a deletion
(``i.d.i.o.t``, ``idiooot``). These candidates form a lattice. Viterbi decoding finds the path that minimizes the sum
of two surprisals: the channel cost of the obfuscations, and the cost of the decoded letters under a character n-gram
model trained on the corpus.
"""

import unicodedata
from string import ascii_lowercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from estateflow.llm.batches import (
    apply_iterator_kernel,
    from_flat_bytes,
    to_flat_bytes,
    lengths_to_offsets,
    broadcast_lazy_singleton,
)
from estateflow.llm.letters import (
    WORD_END,
    code_points,
    count_features,
    is_word_character,
    previous,
)
from estateflow.llm.words import WordCache, split_words

# Maps digits and symbols to the letters they are substituted for.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "+": "t",
    "@": "a",
    "|": "il",
}
# Surprisal, in nats, of a candidate decoding with and without support from the surrounding characters.
LIKELY, UNLIKELY = 0.5, 5.0

# The model's alphabet is an end-of-word marker, a to z (ignoring accents), and one symbol for all other letters.
ORDER, SYMBOLS = 4, 28

_STATES = SYMBOLS ** (ORDER - 1)
_EMPTY_SYMBOL = -1
_PRIOR_WEIGHT = 8.0
_LATIN_END = 0x1F00
_MIN_SPACED_RUN = 3


class Deobfuscator:
    """Deobfuscate text with a character model trained on the full ``text`` of ``documents`` (uniform if empty)."""

    def __init__(self, documents: DataFrame) -> None:
        symbols = _symbol_table()

        def encode_ngrams(stream: np.ndarray) -> np.ndarray:
            unigrams = ngrams = symbols.take(stream, mode="clip")
            for _ in range(ORDER - 1):
                ngrams = previous(ngrams, stream) * SYMBOLS + unigrams
            return ngrams[None]

        counts = count_features(
            documents.select(lit(0).alias("group"), "text"),
            encode_ngrams,
            (1, SYMBOLS**ORDER),
        )
        surprisals = _surprisals(counts.reshape([SYMBOLS] * ORDER))
        self.decoder = broadcast_lazy_singleton(
            documents.sparkSession, lambda: Decoder(symbols, surprisals)
        )

    def restore(self, text: Column | str) -> Column:
        """Decode the full text to its most likely lowercase words, each followed by a space. Null yields no words."""
        decoder = self.decoder
        return apply_iterator_kernel(
            text, lambda texts: decoder().restore(texts), "string"
        )


def _symbol_table() -> np.ndarray:
    base_chars = (
        unicodedata.normalize("NFD", chr(code))[0] for code in range(1, _LATIN_END + 1)
    )
    return np.array(
        [
            WORD_END,
            *(ascii_lowercase.find(char) + 1 or SYMBOLS - 1 for char in base_chars),
        ],
        np.int32,
    )


def _surprisals(counts: np.ndarray) -> np.ndarray:
    """Compute -log P(symbol | preceding symbols), smoothing each n-gram order toward the next lower one."""
    probabilities = np.full(SYMBOLS, 1 / SYMBOLS)
    for order in range(1, ORDER + 1):
        ngram_counts = counts.sum(axis=tuple(range(ORDER - order)))
        probabilities = (ngram_counts + _PRIOR_WEIGHT * probabilities) / (
            ngram_counts.sum(axis=-1, keepdims=True) + _PRIOR_WEIGHT
        )
    surprisals = -np.log(probabilities).ravel()
    # Ending an empty word emits nothing, so it has no cost.
    surprisals[WORD_END] = 0
    return surprisals.astype(np.float32)


class Lattice(NamedTuple):
    """Candidate decodings with their mid-word and word-initial costs, one row per input character."""

    readings: np.ndarray
    costs: np.ndarray
    opening_costs: np.ndarray


class Decoder:
    """Worker-side Viterbi decoder for the character model."""

    def __init__(self, symbols: np.ndarray, surprisals: np.ndarray) -> None:
        self._symbols = symbols
        self._surprisals = surprisals
        self._restored = WordCache(self._restore_units, pa.string())

    def restore(self, texts: pa.Array) -> pa.Array:
        units, offsets = _split_units(texts)
        data, byte_offsets = to_flat_bytes(self._restored(units))
        return from_flat_bytes(data, byte_offsets[offsets], pa.string())

    def _restore_units(self, units: pa.Array) -> pa.Array:
        normalized = [
            unicodedata.normalize("NFKC", unit).lower().strip() + " "
            for unit in units.to_pylist()
        ]
        codes = code_points("".join(normalized)).astype(np.int32)
        offsets = lengths_to_offsets([len(unit) for unit in normalized])
        lattice = build_lattice(codes, offsets)
        decoded = lattice.readings[np.arange(len(codes)), self.viterbi(lattice)]

        output_positions = np.flatnonzero(decoded != _EMPTY_SYMBOL)
        is_letter = decoded[output_positions] != WORD_END
        output_positions = output_positions[is_letter | np.roll(is_letter, 1)]
        text = (
            np.maximum(decoded[output_positions], ord(" "))
            .astype("<u4")
            .tobytes()
            .decode("utf-32-le")
        )
        bounds = np.searchsorted(output_positions, offsets).tolist()
        return pa.array(
            [text[start:stop] for start, stop in zip(bounds, bounds[1:])], pa.string()
        )

    def _stretches(self, lattice: Lattice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start position and initial state of each ambiguous segment, and a mask of segment ends.

        All paths converge to one state after an unambiguous word end or ``ORDER - 1`` unambiguous letters. The best
        path must pass through that state, so the segments between such positions can be decoded independently.
        """
        is_unambiguous = ~np.isfinite(lattice.costs[:, 1:]).any(axis=1)
        symbols = self._symbols.take(lattice.readings[:, 0], mode="clip").astype(
            np.int64
        )
        is_state_known = np.logical_and.reduce(
            [
                np.roll(is_unambiguous & (symbols != WORD_END), lag)
                for lag in range(ORDER - 1)
            ]
        )
        is_segment_end = is_state_known | (is_unambiguous & (symbols == WORD_END))
        states = is_state_known * sum(
            np.roll(symbols, lag) * SYMBOLS**lag for lag in range(ORDER - 1)
        )
        starts = np.flatnonzero(np.roll(is_segment_end, 1))
        starts = starts[~np.logical_and.reduceat(is_unambiguous, starts)]
        return starts, states[starts - 1], is_segment_end

    def viterbi(self, lattice: Lattice) -> np.ndarray:
        """Return the best path's candidate index at each position, vectorized over segments of any length.

        A path's state is its last ``ORDER - 1`` symbols. Each step extends the paths with every candidate for their
        next character and keeps the lowest-cost path for each position and state.
        """
        candidates, costs, initial_costs = lattice
        pos, state, is_segment_end = self._stretches(lattice)
        cost = np.zeros(len(pos))
        active = np.arange(len(pos))
        backpointers = []
        while len(pos):
            parent, candidate = np.nonzero(np.isfinite(costs[pos]))
            pos, state = pos[parent], state[parent]
            code = candidates[pos, candidate]
            ngram = state * SYMBOLS + self._symbols.take(code, mode="clip")
            channel_cost = np.where(
                state == 0, initial_costs[pos, candidate], costs[pos, candidate]
            )
            cost = (
                cost[parent]
                + channel_cost
                + self._surprisals[ngram] * (code != _EMPTY_SYMBOL)
            )
            state = np.where(code == _EMPTY_SYMBOL, state, ngram % _STATES) * (
                code != WORD_END
            )
            node_id = pos * _STATES + state
            order = np.lexsort((cost, node_id))
            best = order[np.diff(node_id[order], prepend=-1) != 0]
            backpointers.append(
                np.array([pos[best], candidate[best], active[parent[best]]], np.int32)
            )
            active = np.flatnonzero(~is_segment_end[pos[best]])
            pos = pos[best[active]] + 1
            state = state[best[active]]
            cost = cost[best[active]]

        choices = np.zeros(len(candidates), np.int64)
        paths = np.empty(0, np.int64)
        for pos, candidate, parent in reversed(backpointers):
            paths = np.append(paths, np.flatnonzero(is_segment_end[pos]))
            choices[pos[paths]], paths = candidate[paths], parent[paths]
        return choices


def _split_units(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split like ``split_words``, but keep a run of single-character words, such as ``l o s e r!``, as one unit."""
    words, offsets = split_words(texts)
    data, byte_offsets = to_flat_bytes(words)
    # Count only ASCII letters and digits, and the leading byte of each non-ASCII character.
    char_mask = np.array(
        [bytes([byte]).isalnum() or byte >= 0xC0 for byte in range(256)]
    ).take(data)
    is_single_char = np.append(
        np.add.reduceat(char_mask, byte_offsets[:-1], dtype=np.int32) <= 1, False
    )
    is_boundary = ~(is_single_char & np.roll(is_single_char, 1))
    is_boundary[offsets] = True
    run_lengths = np.diff(np.flatnonzero(is_boundary))
    is_boundary[:-1] |= np.repeat(run_lengths < _MIN_SPACED_RUN, run_lengths)
    boundaries = np.flatnonzero(is_boundary)
    return from_flat_bytes(
        data, byte_offsets[boundaries], pa.string()
    ), np.searchsorted(boundaries, offsets)


def build_lattice(codes: np.ndarray, offsets: np.ndarray) -> Lattice:
    """Build four candidates per character, with costs: the literal, a deletion, and up to two letter substitutions.

    A literal non-letter ends the word. Unavailable candidates have infinite cost. To avoid decoding plain numbers as
    words, a substitution can start a word only if a letter follows. Each unit must end in a space.
    """
    lookalikes = np.full((128, 2), _EMPTY_SYMBOL, np.int32)
    for char, letters in LOOKALIKES.items():
        lookalikes[ord(char), : len(letters)] = code_points(letters)
    positions = np.arange(len(codes))
    lengths = np.diff(offsets)
    unit_start = np.repeat(offsets[:-1], lengths)
    unit_end = np.repeat(offsets[1:] - 1, lengths)

    def find_nearest(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the previous and next true index (inclusive) for each position, defaulting to the unit's bounds."""
        prev_pos = np.maximum.accumulate(np.where(mask, positions, unit_start))
        return (
            prev_pos,
            np.minimum.accumulate(np.where(mask, positions, unit_end)[::-1])[::-1],
        )

    is_letter = is_word_character(codes)
    substitutes = lookalikes.take(codes, axis=0, mode="clip")
    has_letter_before, has_letter_after = (
        is_letter[indices] for indices in find_nearest(is_letter)
    )
    is_lookalike = (substitutes[:, 0] != _EMPTY_SYMBOL) & (
        has_letter_before | has_letter_after
    )
    is_letter_like = is_letter | is_lookalike
    is_isolated = is_letter_like & ~np.roll(is_letter, 1) & ~np.roll(is_letter, -1)
    prev_pos, next_pos = find_nearest(is_letter_like)
    is_separator = ~is_letter_like & is_letter_like[prev_pos] & is_letter_like[next_pos]
    is_spacing = is_separator & is_isolated[prev_pos] & is_isolated[next_pos]
    is_repeat = is_letter_like & (codes == np.roll(codes, 1))
    is_elongated = is_repeat & (np.roll(is_repeat, 1) | np.roll(is_repeat, -1))
    is_trailing_punctuation = ~has_letter_after & (
        (codes < ord("0")) | (codes > ord("9"))
    )
    is_likely_substitution = is_lookalike & ~is_trailing_punctuation

    literal_cost = np.where(is_likely_substitution | is_spacing, UNLIKELY, 0)
    deletion_cost = np.select(
        [is_spacing | is_elongated, is_separator | is_repeat],
        [LIKELY, UNLIKELY],
        np.inf,
    )
    substitution_cost = np.where(
        is_lookalike[:, None] & (substitutes != _EMPTY_SYMBOL), LIKELY, np.inf
    )
    candidates = np.column_stack(
        (codes * is_letter, np.full_like(codes, _EMPTY_SYMBOL), substitutes)
    )
    initial_substitution_cost = np.where(
        has_letter_after[:, None], substitution_cost, np.inf
    )
    costs = (
        np.column_stack((literal_cost, deletion_cost, cost))
        for cost in (substitution_cost, initial_substitution_cost)
    )
    return Lattice(candidates, *costs)
