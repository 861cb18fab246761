"""A hash table of 64-bit keys that is searched for whole arrays."""

from __future__ import annotations

import numpy as np

_MIX = np.uint64(0x9E3779B97F4A7C15)


class HashRows:
    """Row numbers by key for many look-ups at once. Keys are distinct and not 0."""

    def __init__(self, keys: np.ndarray):
        bits = max(4, int(len(keys) * 3).bit_length())
        self.shift = np.uint64(64 - bits)
        self.keys = np.zeros(1 << bits, np.uint64)
        self.rows = np.zeros(1 << bits, np.int32)
        left = np.arange(len(keys))
        slot = self._slot(keys)
        while len(left):
            free = self.keys[slot] == 0
            self.keys[slot[free]] = keys[left[free]]
            placed = free & (self.keys[slot] == keys[left])
            self.rows[slot[placed]] = left[placed]
            left, slot = left[~placed], slot[~placed] + 1 & len(self.keys) - 1

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * _MIX >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Row of each key, or -1."""
        slot = self._slot(keys)
        found = self.keys[slot]
        rows = np.where(found == keys, self.rows[slot], -1)
        left = np.flatnonzero((found != keys) & (found != 0))
        slot = slot[left]
        while len(left):
            slot = slot + 1 & len(self.keys) - 1
            found = self.keys[slot]
            hit = found == keys[left]
            rows[left[hit]] = self.rows[slot[hit]]
            on = ~hit & (found != 0)
            left, slot = left[on], slot[on]
        return rows
