"""Karp-Rabin rolling hashes of word n-grams. All arithmetic wraps around at 64 bits."""

from collections.abc import Iterable

import numpy as np
import xxhash

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 2**64)


def hash_words(words: Iterable[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer that maps similar inputs to dissimilar outputs."""
    values = (values ^ (values >> 32)) * np.uint64(_BASE)
    return values ^ (values >> 29)


class RollingHash:
    """Prefix hashes, computed in one pass, that give any n-gram's hash in constant time."""

    def __init__(self, tokens: np.ndarray):
        powers = np.cumprod(np.full(len(tokens), _BASE, np.uint64))
        self._inverse_powers = np.cumprod(
            np.full(len(tokens), _INVERSE_BASE, np.uint64)
        )
        self._prefixes = np.cumulative_sum(tokens * powers, include_initial=True)

    def runs(self, length: int) -> np.ndarray:
        """Return the hash of every full sliding window of ``length`` tokens."""
        window_sums = self._prefixes[length:] - self._prefixes[:-length]
        return window_sums * self._inverse_powers[: len(window_sums)]
