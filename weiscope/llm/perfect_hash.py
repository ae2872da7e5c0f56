"""A minimal perfect hash for 64-bit keys, built and probed with numpy.

Each level has a bit per slot, set where exactly one of the level's keys falls; keys
that collide move on to the next level.  A key's number is the count of set bits before
its own, over all levels, so n keys get the numbers 0 to n - 1 in about four bits each.
"""

import numpy as np

_SLOTS_PER_KEY = 2
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = (keys ^ np.uint64(level * 0xD6E8FEB8 + 1)) * _MULTIPLIER
    mixed = (mixed ^ (mixed >> np.uint64(32))) * _MULTIPLIER
    return ((mixed >> np.uint64(32)) * np.uint64(size)) >> np.uint64(32)


class PerfectHash:
    def __init__(self, keys: np.ndarray):
        """`keys` must be distinct and of type uint64."""
        self.levels: list[tuple[int, np.ndarray, np.ndarray]] = []
        self.size, before = len(keys), 0
        while len(keys):
            size = max(64, _SLOTS_PER_KEY * len(keys))
            slots = _slots(keys, len(self.levels), size)
            alone = np.bincount(slots.astype(np.int64), minlength=size) == 1
            words = np.packbits(np.pad(alone, (0, -size % 64)), bitorder="little").view("<u8")
            counts = np.bitwise_count(words).astype(np.int64)
            self.levels.append((size, words, (before + np.cumsum(counts) - counts).astype(np.int64)))
            before += int(counts.sum())
            keys = keys[~alone[slots.astype(np.int64)]]

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; other keys get any number, or -1."""
        out = np.full(len(keys), -1, dtype=np.int64)
        open_ = np.arange(len(keys))
        for level, (size, words, ranks) in enumerate(self.levels):
            slots = _slots(keys[open_], level, size)
            at, bit = (slots >> np.uint64(6)).astype(np.int64), slots & np.uint64(63)
            word = words[at]
            hit = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            out[open_[hit]] = (ranks[at] + below)[hit]
            open_ = open_[~hit]
        return out
