"""Hashed byte n-grams of whole texts."""

from __future__ import annotations

import numpy as np


def hashed_ngrams(text: bytes, sizes: tuple[int, ...], bits: int) -> np.ndarray:
    """The bucket, out of ``2 ** bits``, of every byte n-gram of the text, repeats included."""
    data = np.frombuffer(text, np.uint8).astype(np.uint32)
    found = []
    for size in sizes:
        count = len(data) - size + 1
        if count > 0:
            mixed = np.full(count, size, np.uint32)
            for i in range(size):
                mixed *= np.uint32(0x01000193)
                mixed ^= data[i:i + count]
            mixed *= np.uint32(0x9E3779B1)
            found.append(mixed >> np.uint32(32 - bits))
    return np.concatenate(found) if found else np.empty(0, np.uint32)
