"""64-bit fingerprints of words and n-grams. They depend only on content, never on the machine or batch."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

from paysieve.llm.arrays import find_runs

# The odd constants of the SplitMix64 generator: its increment and the two multipliers of its finalizer.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
LOW_32_MASK = np.uint64(0xFFFFFFFF)


def mix64(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Apply a pseudorandom permutation of the 64-bit integers, selected by ``salt``."""
    mixed = values.view(np.uint64) + np.uint64((salt + 1) * GOLDEN_GAMMA % 2**64)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def hash_words(text: bytes) -> np.ndarray:
    """Return one hash per word, after lowercasing ASCII letters and splitting on ASCII whitespace."""
    words = text.lower().split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_ngrams(symbols: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of every ``width`` consecutive symbol hashes, in about log2(width) passes."""
    if len(symbols) < width:
        return symbols[:0]
    hashes, covered = symbols, 1
    for bit in bin(width)[3:]:
        doubled = hashes[:-covered] * np.uint64(pow(GOLDEN_GAMMA, covered, 2**64))
        doubled += hashes[covered:]
        hashes, covered = doubled, 2 * covered
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(GOLDEN_GAMMA) + symbols[covered:]
            covered = covered + 1
    return hashes


def sliding_minimum(values: np.ndarray, window: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window`` values."""
    covered = 1
    while covered < window:
        step = min(covered, window - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def find_minimizers(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimizer positions (the leftmost minimum of each window) and how many windows select each.

    Selection depends only on window contents, so identical windows select the same hash at the same offset.
    """
    packed = hashes & ~LOW_32_MASK
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed = sliding_minimum(packed, window)
    starts, n_windows = find_runs(packed)
    return (packed[starts] & LOW_32_MASK).view(np.int64), n_windows
