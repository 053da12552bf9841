"""Hashes of runs of words, computed for many words at once."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from xxhash import xxh64_intdigest

_MIX = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(words: Iterable[bytes]) -> np.ndarray:
    """A 64-bit hash of every word."""
    return np.array(list(map(xxh64_intdigest, words)), dtype=np.uint64)


def run_hashes(words: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` words, given the hashes of the words."""
    count = max(0, len(words) - length + 1)
    hashes = np.full(count, seed, dtype=np.uint64)
    for k in range(length):
        hashes = (hashes ^ words[k : k + count]) * _MIX
        hashes ^= hashes >> np.uint64(29)
    return hashes
