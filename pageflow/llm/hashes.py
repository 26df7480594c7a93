"""Sorted arrays of 64-bit hashes: compact lookup tables that tasks can share."""

from __future__ import annotations

import numpy as np

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit integers over their whole range, one to one."""
    values = values.astype(np.uint64)
    values = (values ^ (values >> np.uint64(32))) * _ODD
    values = (values ^ (values >> np.uint64(29))) * _ODD
    return values ^ (values >> np.uint64(32))


class SortedHashes:
    """Positions of keys in a sorted array of well-mixed, distinct 64-bit hashes.

    The top bits of a key name a short run of the array, so a lookup takes a few steps.
    `starts` says where the runs start, if that is known from the same keys before.
    """

    def __init__(self, keys: np.ndarray, starts: np.ndarray | None = None):
        self.keys = keys
        self.bits = max(int(np.ceil(np.log2(len(keys) + 1))), 1)
        if starts is not None:
            self.starts = starts
            return
        tops = (keys >> np.uint64(64 - self.bits)).astype(np.int64)
        self.starts = np.searchsorted(tops, np.arange((1 << self.bits) + 1)).astype(np.int32)

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """For each wanted key its position, or -1."""
        found = np.full(len(wanted), -1, dtype=np.int32)
        if not len(self.keys) or not len(wanted):
            return found
        top = (wanted >> np.uint64(64 - self.bits)).astype(np.int64)
        at, end = self.starts[top], self.starts[top + 1]
        # The first step settles most keys; the rest go on alone.
        hit = self.keys[np.minimum(at, len(self.keys) - 1)] == wanted
        hit &= at < end
        found[hit] = at[hit]
        left = np.flatnonzero(~hit & (at + 1 < end))
        while len(left):
            at[left] += 1
            hit = self.keys[at[left]] == wanted[left]
            found[left[hit]] = at[left[hit]]
            left = left[~hit]
            left = left[at[left] + 1 < end[left]]
        return found
