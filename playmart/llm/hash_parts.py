"""Hashes of pieces of text, dealt out in parts of the hash range, and bitmaps of those that matter.

A 64-bit hash belongs to one of 2^bits parts by its first bits; within the part, its next 32 bits
identify it.  Each part answers with its share of one bitmap, whose size does not depend on the data.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Row

BITMAP_BITS = 28
ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2^64."""
    inverse = np.uint64(pow(int(ODD), -1, 1 << 64))
    return tuple(np.cumprod(np.append(np.uint64(1), np.full(size, base)), dtype=np.uint64) for base in (ODD, inverse))


class SpanHashes:
    """Hashes of any spans of a byte string, from running sums."""

    def __init__(self, raw: np.ndarray) -> None:
        up, self.down = _powers(1 << len(raw).bit_length())
        self.total = np.append(np.uint64(0), np.cumsum((raw + np.uint64(1)) * up[: len(raw)], dtype=np.uint64))

    def __call__(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return mix((self.total[end] - self.total[start]) * self.down[: len(self.total)][start])


def short(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The bits of a hash that count: its part and its key in the part."""
    return hashes >> np.uint64(32 - bits)


def deal(hashes: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """One row for each part in the sorted, shortened ``hashes``: part, keys and the columns, as bytes."""
    part = (hashes >> np.uint64(32)).astype(np.int32)
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    spans = list(zip(starts, np.append(starts[1:], len(part)), strict=False))
    columns = {"keys": hashes.astype(np.uint32), **columns}
    return pa.RecordBatch.from_arrays([pa.array(part[starts]), *(pa.array([x[a:b].tobytes() for a, b in spans], pa.binary()) for x in columns.values())], names=["part", *columns])


def share_of_bitmap(keys: np.ndarray, bits: int) -> bytes:
    """A part's share of the bitmap, with the given keys set."""
    held = np.zeros(1 << (BITMAP_BITS - bits), bool)
    held[keys >> np.uint32(32 - BITMAP_BITS + bits)] = True
    return np.packbits(held).tobytes()


def bitmap_of(shares: Iterable[Row], bits: int) -> np.ndarray:
    """The whole bitmap from the rows (part, held) of all parts."""
    held = np.zeros((1 << BITMAP_BITS) // 8, np.uint8)
    size = len(held) >> bits
    for r in shares:
        held[r.part * size : (r.part + 1) * size] = np.frombuffer(r.held, np.uint8)
    return held


def is_set(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes >> np.uint64(64 - BITMAP_BITS)
    return (bitmap[place >> np.uint64(3)] >> (7 - (place & np.uint64(7))).astype(np.uint8)) & 1 == 1
