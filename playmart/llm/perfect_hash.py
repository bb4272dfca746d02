"""A minimal perfect hash built and queried with whole-array NumPy operations."""

from __future__ import annotations

import numpy as np

SLOTS_PER_KEY = 2
MULTIPLIER = 0x9E3779B97F4A7C15


def _spread(keys: np.ndarray, level: int, slots: int) -> np.ndarray:
    """A slot of each key, different for each level."""
    factor = np.uint64(MULTIPLIER)
    x = (keys ^ np.uint64((level + 1) * MULTIPLIER % (1 << 64))) * factor
    x = (x ^ x >> np.uint64(32)) * factor
    return ((x ^ x >> np.uint64(29)) % np.uint64(slots)).astype(np.int64)


class PerfectHash:
    """Maps n distinct 64-bit keys to 0 .. n-1 in about three bits a key, plus an index over them.

    Each level has a bit for each of its slots.  Keys that are alone in their slot set its bit;
    the others go on to the next, smaller level.  A key's number is the count of bits set before
    its own.
    """

    def __init__(self, slots: np.ndarray, bits: np.ndarray) -> None:
        self.slots, self.bits = slots, bits
        self.starts = np.cumsum(slots) - slots
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])

    @staticmethod
    def build(keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            slots = -(-SLOTS_PER_KEY * len(keys) // 64) * 64
            at = _spread(keys, len(levels), slots)
            alone = np.bincount(at, minlength=slots) == 1
            levels.append(alone)
            keys = keys[~alone[at]]
        bits = np.concatenate(levels) if levels else np.zeros(0, bool)
        return PerfectHash(np.array([len(x) for x in levels], np.int64), np.packbits(bits, bitorder="little").view(np.uint64))

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; a key that is not in the set gets any number, or -1."""
        found = np.full(len(keys), -1, np.int64)
        todo = np.arange(len(keys))
        for level, (slots, start) in enumerate(zip(self.slots, self.starts, strict=True)):
            at = start + _spread(keys[todo], level, int(slots))
            word, bit = at >> 6, (at & 63).astype(np.uint64)
            here = (self.bits[word] >> bit & np.uint64(1)).astype(bool)
            below = np.bitwise_count(self.bits[word] & ((np.uint64(1) << bit) - np.uint64(1)))
            found[todo[here]] = (self.before[word] + below)[here]
            todo = todo[~here]
        return found
