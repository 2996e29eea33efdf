"""Minimal perfect hashing of 64-bit keys.

Keys are hashed into a bit table; those that fall alone keep their place, the
others go on to a smaller table with another seed until none is left. The rank
of a key's bit over all tables numbers ``n`` keys from 0 to ``n - 1``, at about
three bits a key and without storing the keys.
"""

from __future__ import annotations

import numpy as np

SPREAD = 1.5  # places per key in each table
_LIMIT = 1 << 32


def mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of each key; the multipliers are those of the SplitMix64 finalizer."""
    x = keys.astype(np.uint64) + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def fingerprints(keys: np.ndarray) -> np.ndarray:
    """32 bits of each key, stored to tell absent keys apart."""
    return (mix(keys, _LIMIT) >> np.uint64(32)).astype(np.uint32)


class PerfectHash:
    """Numbers the distinct keys it was built from; other keys get any number or -1."""

    def __init__(self, sizes: np.ndarray, bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        self.taken = np.unpackbits(bits)[: int(sizes.sum())].astype(bool)
        self.rank = np.cumsum(self.taken) - 1

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        sizes, tables = [], []
        while len(keys):
            size = max(16, int(SPREAD * len(keys)))
            places = (mix(keys, len(sizes)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(places, minlength=size) == 1
            sizes.append(size)
            tables.append(alone)
            keys = keys[~alone[places]]
        return cls(np.array(sizes, dtype=np.int64), np.packbits(np.concatenate([*tables, np.zeros(0, dtype=bool)])))

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        found, left, before = np.full(len(keys), -1, dtype=np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes.tolist()):
            places = (mix(keys[left], level) % np.uint64(size)).astype(np.int64) + before
            here = self.taken[places]
            found[left[here]] = self.rank[places[here]]
            left, before = left[~here], before + size
        return found
