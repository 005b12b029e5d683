"""Word shingles of a text as sorted 64-bit hashes, and MinHash signatures of such sets.

Words are runs of anything but ASCII white space, with A-Z lower-cased.  A
shingle is five consecutive words; a shorter text counts as one shingle.
"""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE_WORDS = 5
_BLOCK = 4096


def _odd_numbers(seed: int, n: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(1, 2**63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


_WEIGHTS = _odd_numbers(5, SHINGLE_WORDS)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def window_hashes(words: list[bytes], size: int) -> np.ndarray:
    """One hash for each run of ``size`` consecutive words, in text order."""
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = max(0, len(h) - size + 1)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total += h[k : k + n] * _WEIGHTS[k]
    return _mix(total)


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct shingle hashes; empty for a text without words."""
    words = text.encode().lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    if len(words) < SHINGLE_WORDS:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), len(words))], np.uint64)
    return np.unique(window_hashes(words, SHINGLE_WORDS))


def minhash(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """For each multiplier, the top 32 bits of the smallest multiplied hash."""
    low = np.full(len(multipliers), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), _BLOCK):
        block = shingles[at : at + _BLOCK]
        np.minimum(low, (multipliers[:, None] * block[None, :]).min(axis=1), out=low)
    return (low >> np.uint64(32)).astype(np.uint32)


def hash_multipliers(n: int, seed: int = 1) -> np.ndarray:
    """``n`` fixed odd multipliers, one per hash function."""
    return _odd_numbers(seed, n)
