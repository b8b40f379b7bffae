"""Hashes of words and of runs of words, computed on a text's bytes at once."""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
#: A random value for every byte; white space counts nothing.
_BYTES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTES[[9, 10, 11, 12, 13, 32]] = 0
_powers = {base: np.ones(1, np.uint64) for base in (_BASE, _INVERSE)}


def _powers_of(base: np.uint64, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        factors = np.full(max(n, 1 << 16), base)
        factors[0] = 1
        _powers[base] = np.multiply.accumulate(factors)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str) -> np.ndarray:
    """One 64-bit hash for each word, in order; words lie between ASCII white space."""
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    values = _BYTES[raw]
    inside = values != 0
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    if not len(starts):
        return np.empty(0, np.uint64)
    sums = np.add.reduceat(values * _powers_of(_BASE, len(raw)), starts)
    return mix(sums * _powers_of(_INVERSE, len(raw))[starts])


def shingles(text: str, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` words; a shorter text is one run."""
    words = word_hashes(text)
    n = max(len(words) - length + 1, min(len(words), 1))
    total = np.zeros(n, np.uint64)
    for k in range(min(length, len(words))):
        total = (total + words[k : k + n]) * _BASE
    return mix(total)
