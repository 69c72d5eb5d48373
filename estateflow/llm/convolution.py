"""Exact pattern matching of integer blocks within windows using convolution.

A block matches its window at any offset where the sum of squared differences is zero. That sum expands into two sums
of squares and a cross-correlation, which the number-theoretic transform (NTT) computes for all offsets at once
without rounding error. Each array column is processed independently.
"""

import numpy as np

# NTT primes (p - 1 is divisible by a large power of two) and their primitive roots.
# The product of two residues fits in 64 bits.
PRIMES = {3 * 2**30 + 1: 5, 13 * 2**28 + 1: 3, 15 * 2**27 + 1: 31}
MAX_WINDOW = 2**27


def occurrences(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets at which each block matches its window, for offsets below the block length.

    The block length must be a power of two, windows twice as long, and values between 0 and 2**31. A sum is zero if
    it is zero modulo primes whose product exceeds it, so additional primes are used only for unconfirmed matches.
    """
    if len(windows) > MAX_WINDOW:
        raise ValueError(f"windows of {len(windows)} numbers are too long to transform")
    max_sum = len(blocks) * int(max(blocks.max(), windows.max())) ** 2
    matches, modulus = np.ones(blocks.shape, bool), 1
    for prime in PRIMES:
        candidate_cols = np.flatnonzero(matches.any(axis=0))
        if modulus > max_sum or not len(candidate_cols):
            break
        matches[:, candidate_cols] &= (
            squared_differences(
                blocks.take(candidate_cols, 1), windows.take(candidate_cols, 1), prime
            )
            == 0
        )
        modulus *= prime
    return matches


def squared_differences(
    blocks: np.ndarray, windows: np.ndarray, prime: int
) -> np.ndarray:
    """Return the sum of squared differences between each block and its window at each offset, modulo ``prime``."""
    length = len(blocks)
    blocks, windows = (
        _reduce_mod(values.astype(np.uint64, order="C"), prime)
        for values in (blocks, windows)
    )
    squares = _reduce_mod(windows * windows, prime)
    prefix_sums = squares.cumsum(axis=0) - squares
    sum_of_squares = (
        prefix_sums[length:]
        - prefix_sums[:length]
        + _reduce_mod(blocks * blocks, prime).sum(axis=0)
    )

    reversed_blocks = np.concatenate((blocks[::-1], np.zeros_like(blocks)))
    spectrum = _reduce_mod(_ntt(reversed_blocks, prime) * _ntt(windows, prime), prime)
    correlation = _inverse_ntt(spectrum, prime)[length - 1 : -1]
    return _reduce_mod(
        sum_of_squares + correlation * (-2 * pow(2 * length, -1, prime) % prime), prime
    )


def _ntt(values: np.ndarray, prime: int) -> np.ndarray:
    """Compute the NTT of each column in place, with output in bit-reversed order."""
    for level in reversed(range(len(values).bit_length() - 1)):
        low, high = _butterfly_halves(values, level)
        difference = _reduce_mod_once(low + prime - high, prime)
        low[:] = _reduce_mod_once(low + high, prime)
        high[:] = _reduce_mod(difference * _twiddle_factors(prime, level, 1), prime)
    return values


def _inverse_ntt(values: np.ndarray, prime: int) -> np.ndarray:
    """Invert ``_ntt`` without normalizing, so the result is scaled by the column length."""
    for level in range(len(values).bit_length() - 1):
        low, high = _butterfly_halves(values, level)
        twiddled = _reduce_mod(high * _twiddle_factors(prime, level, -1), prime)
        high[:] = _reduce_mod_once(low + prime - twiddled, prime)
        low[:] = _reduce_mod_once(low + twiddled, prime)
    return values


def _butterfly_halves(values: np.ndarray, level: int) -> np.ndarray:
    """Return views of the first and second halves of each group of ``2 ** (level + 1)`` rows."""
    return values.reshape(-1, 2, 2**level, values.shape[1]).swapaxes(0, 1)


def _twiddle_factors(prime: int, level: int, direction: int) -> np.ndarray:
    """Return a column vector of the first ``2 ** level`` powers of a root of unity of order ``2 ** (level + 1)``."""
    root = pow(PRIMES[prime], direction * (prime - 1 >> level + 1), prime)
    powers = np.ones((2**level, 1), np.uint64)
    for n_computed in (2**step for step in range(level)):
        powers[n_computed : 2 * n_computed] = (
            powers[:n_computed] * pow(root, n_computed, prime) % prime
        )
    return powers


def _reduce_mod(values: np.ndarray, prime: int) -> np.ndarray:
    """Reduce values modulo ``prime``. In NumPy, division by a constant is several times faster than ``%``."""
    return values - values // prime * prime


def _reduce_mod_once(values: np.ndarray, prime: int) -> np.ndarray:
    """Like ``_reduce_mod``, for values below ``2 * prime``. Relies on unsigned wraparound for those below ``prime``."""
    return np.minimum(values, values - prime)
