"""Word shingles of whole texts as sorted arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: bytes | None, size: int) -> np.ndarray:
    """Distinct shingles of ``size`` words, each as a 64-bit hash, in ascending order.

    A-Z are lower-cased and words are split at ASCII white space. A text with
    fewer words than ``size`` has its whole word sequence as one shingle; a text
    without words, or null, has none.
    """
    words = text.lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    hashed = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    count = len(words) - size + 1
    out = np.full(count, size, np.uint64)
    for i in range(size):
        out ^= hashed[i:i + count]
        out *= _MIX
        out ^= out >> np.uint64(29)
    return np.unique(out)


class MinHash:
    """Minima of ``bands * rows`` universal hash functions over a shingle set."""

    def __init__(self, bands: int, rows: int, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.bands, self.rows = bands, rows
        # Odd factors make x -> factor * x + shift a permutation of 32-bit values.
        self._factor = (rng.integers(0, 2**32, bands * rows, dtype=np.uint32) | np.uint32(1))[:, None]
        self._shift = rng.integers(0, 2**32, bands * rows, dtype=np.uint32)[:, None]
        self._weights = rng.integers(0, 2**63, rows, dtype=np.uint64) | np.uint64(1)
        self._salt = rng.integers(0, 2**63, bands, dtype=np.uint64)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        x = (shingles >> np.uint64(32)).astype(np.uint32)
        low = np.full(len(self._factor), 0xFFFFFFFF, np.uint32)
        for start in range(0, len(x), 1024):  # blocks that stay in the processor's cache
            block = self._factor * x[None, start:start + 1024]
            block += self._shift
            np.minimum(low, block.min(axis=1), out=low)
        return low

    def band_keys(self, signature: np.ndarray) -> np.ndarray:
        """One 64-bit key per band; equal rows of a band give equal keys."""
        rows = signature.astype(np.uint64).reshape(self.bands, self.rows)
        keys = (rows * self._weights).sum(axis=1, dtype=np.uint64) ^ self._salt
        keys ^= keys >> np.uint64(31)
        return (keys * _MIX).view(np.int64)
