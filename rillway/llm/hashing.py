"""64-bit hashes of words, n-grams and word spans."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# The odd number nearest to 2**64 divided by the golden ratio, as used in Fibonacci hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_GOLDEN_RATIO_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def ngram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash each n-gram of ``size`` word hashes. Intended for small sizes."""
    count = max(len(words) - size + 1, 0)
    hashes = words[:count]
    for offset in range(1, size):
        hashes = hashes * GOLDEN_RATIO_64 + words[offset : offset + count]
    return hashes


def odd_multipliers(
    rng: np.random.Generator, shape: int | tuple[int, ...]
) -> np.ndarray:
    """Sample random odd multipliers for multiply-shift hashing."""
    return rng.integers(2**64, size=shape, dtype=np.uint64) | np.uint64(1)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return index 0 and each index where any column differs from the previous row."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


class SpanHashes:
    """Polynomial prefix sums for hashing any span of words in constant time."""

    def __init__(self, words: np.ndarray):
        self._sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(
            words * np.cumprod(np.full(len(words), GOLDEN_RATIO_64)), out=self._sums[1:]
        )
        self._inverse_powers = np.cumprod(np.full(len(words), _GOLDEN_RATIO_INVERSE))

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return (
            self._sums[starts + lengths] - self._sums[starts]
        ) * self._inverse_powers[starts]
