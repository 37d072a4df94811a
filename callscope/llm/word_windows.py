"""Hashes of runs of words, for operators that compare texts inside Spark tasks."""

from __future__ import annotations

import numpy as np
import xxhash

# Odd 64-bit multipliers, the same in every process.
ODD = np.random.default_rng(7).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def words(text: str | None) -> list[bytes]:
    """The words of ``text`` in UTF-8: runs of characters other than ASCII white space.  None for NULL."""
    return (text or "").encode("utf-8", "replace").split()


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def window_hashes(tokens: list[bytes], size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` words, in order; empty if there are fewer words."""
    count = len(tokens) - size + 1
    if count < 1:
        return np.empty(0, np.uint64)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    total = np.full(count, size, np.uint64)
    for i in range(size):
        total += mixed(hashed[i : i + count] + ODD[i]) * ODD[i + 1]
    return mixed(total)
