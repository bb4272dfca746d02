"""Adaptive range coding of token ids in independent blocks.

Each block starts from nothing and can be read alone.  Inside a block, ids are
numbered in order of first appearance and three predictions are mixed into one
distribution for the next id:

* order 2: the id that last followed the two ids before,
* order 1: the id that last followed the id before,
* order 0: how often ids of each magnitude of that numbering came up, with
  an escape for ids that the block has not used yet.

The share given to each prediction adapts after every id, separately for the
cases that both, one or neither of the higher orders has a candidate.  A
carry-free range coder turns the distribution into 16-bit words.

Python code per id would be slow, so blocks are coded side by side: every NumPy
operation takes one step in all blocks at once.
"""

from __future__ import annotations

import numpy as np

BLOCK_IDS = 8192
MAX_ID_BITS = 20
#: Symbols: order-2 hit, order-1 hit, new id, then one for each magnitude of known numbers.
HIT2, HIT1, NEW, KNOWN = 0, 1, 2, 3
SYMBOLS = KNOWN + BLOCK_IDS.bit_length()
TOTAL_BITS, RATE, LEAST = 16, 5, 64
SLOT_BITS = 13
NONE = np.uint16(0xFFFF)
TOP, LOW_RANGE, WORD = np.uint64(1 << 48), np.uint64(1 << 32), np.uint64(16)
TOTAL_SHIFT = np.uint64(TOTAL_BITS)


def _targets() -> np.ndarray:
    """For each symbol, the cumulative distribution that shares move towards once it was seen."""
    edge = np.arange(SYMBOLS + 1)
    low = edge * LEAST
    high = (1 << TOTAL_BITS) - (SYMBOLS - edge) * LEAST
    return np.where(edge[None, :] > np.arange(SYMBOLS)[:, None], high, low).astype(np.int32)


TARGETS = _targets()
EVEN = (np.arange(SYMBOLS + 1) * ((1 << TOTAL_BITS) // SYMBOLS)).astype(np.int32)
EVEN[-1] = 1 << TOTAL_BITS
MAGNITUDE = np.array([n.bit_length() for n in range(BLOCK_IDS + 2)], np.uint8)


def _slot(before: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Order-2 table slot of the numbers of the two ids before."""
    return (before.astype(np.uint32) * np.uint32(40503) + last.astype(np.uint32) * np.uint32(30011)) >> np.uint32(3) & np.uint32((1 << SLOT_BITS) - 1)


def _followed(key: np.ndarray, number: np.ndarray) -> np.ndarray:
    """For each position, the number that stood where the same key stood last; NONE if it is new."""
    order = np.argsort(key, kind="stable")
    again = np.flatnonzero(key[order[1:]] == key[order[:-1]])
    found = np.full(len(key), NONE, np.uint16)
    found[order[again + 1]] = number[order[again]]
    return found


def _symbols(ids: np.ndarray, id_bits: int, first_seen: np.ndarray) -> tuple[np.ndarray, ...]:
    """Symbol, context, literal bits and literal value of each id of one block."""
    n = len(ids)
    at = np.arange(n)
    first_seen[ids[::-1]] = at[::-1]
    first = first_seen[ids]
    new = first == at
    number = (np.cumsum(new) - 1)[first].astype(np.uint16)
    last = np.concatenate([[0], number[:-1]]).astype(np.uint16)
    before = np.concatenate([[0], last[:-1]]).astype(np.uint16)
    order1, order2 = _followed(last, number), _followed(_slot(before, last).astype(np.uint16), number)
    context = (order1 != NONE).astype(np.uint8) + (order2 != NONE)
    size = MAGNITUDE[number.astype(np.int32) + 1] - 1
    symbol = np.where(new, NEW, KNOWN + size)
    symbol = np.where(order1 == number, HIT1, symbol)
    symbol = np.where(order2 == number, HIT2, symbol)
    bits = np.where(symbol == NEW, id_bits, np.where(symbol < NEW, 0, size))
    value = np.where(symbol == NEW, ids, np.where(symbol < NEW, 0, number.astype(np.int64) + 1 - (1 << size.astype(np.int64))))
    return symbol, context, bits, value


def encode(blocks: list[np.ndarray], id_bits: int) -> list[bytes]:
    """Coded bytes of each block of at most BLOCK_IDS ids below 2**id_bits."""
    if not blocks:
        return []
    if id_bits > MAX_ID_BITS or max(int(b.max(initial=0)) for b in blocks) >> id_bits:
        raise ValueError(f"token ids must be below 2**{min(id_bits, MAX_ID_BITS)}")
    sizes = np.array([len(b) for b in blocks])
    order = np.argsort(-sizes, kind="stable")
    lanes, steps = len(blocks), int(sizes.max())
    symbol, context, bits = (np.zeros((steps, lanes), np.uint8) for _ in range(3))
    value = np.zeros((steps, lanes), np.uint32)
    first_seen = np.zeros(1 << id_bits, np.int32)
    for lane, i in enumerate(order):
        part = slice(0, len(blocks[i])), lane
        symbol[part], context[part], bits[part], value[part] = _symbols(blocks[i].astype(np.int64), id_bits, first_seen)
    shares = np.tile(EVEN, (lanes * 3, 1))
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, ~np.uint64(0))
    words = np.zeros((lanes, 4 * steps + 8), np.uint16)
    flat, width = words.reshape(-1), words.shape[1]
    end = np.arange(lanes) * width
    active = np.searchsorted(-sizes[order], -np.arange(steps), side="left")  # lanes longer than each step
    every = np.arange(lanes)
    for t in range(steps):
        k = active[t]
        s, lo, sp = symbol[t, :k], low[:k], span[:k]
        row = every[:k] * 3 + context[t, :k]
        share = shares[row]
        start = share[every[:k], s]
        sp >>= TOTAL_SHIFT
        lo += start.astype(np.uint64) * sp
        sp *= (share[every[:k], s + 1] - start).astype(np.uint64)
        shares[row] = share + ((TARGETS[s] - share) >> RATE)
        sp >>= bits[t, :k].astype(np.uint64)
        lo += value[t, :k] * sp
        todo = every[:k]
        while True:
            a, b = lo[todo], sp[todo]
            split = (a ^ (a + b)) >= TOP
            need = ~split | (b < LOW_RANGE)
            if not need.any():
                break
            todo, a, b, split = todo[need], a[need], b[need], split[need]
            b = np.where(split, (~a + np.uint64(1)) & (LOW_RANGE - np.uint64(1)), b)
            flat[end[todo]] = a >> TOP_SHIFT
            end[todo] += 1
            lo[todo], sp[todo] = a << WORD, b << WORD
    for _ in range(4):
        flat[end] = low >> TOP_SHIFT
        end += 1
        low <<= WORD
    coded: list[bytes] = [b""] * lanes
    for lane, i in enumerate(order):
        coded[i] = flat[lane * width : end[lane]].astype("<u2").tobytes()
    return coded


TOP_SHIFT = np.uint64(48)


def decode(coded: list[bytes], sizes: list[int], id_bits: int) -> list[np.ndarray]:
    """The ids of each block, given how many it holds."""
    if not coded:
        return []
    size = np.array(sizes)
    order = np.argsort(-size, kind="stable")
    lanes, steps = len(coded), int(size.max())
    width = max(map(len, coded)) // 2 + 4
    words = np.zeros((lanes, width), np.uint64)
    for lane, i in enumerate(order):
        words[lane, : len(coded[i]) // 2] = np.frombuffer(coded[i], "<u2")
    flat = words.reshape(-1)
    every = np.arange(lanes)
    end = every * width
    code = np.zeros(lanes, np.uint64)
    for _ in range(4):
        code = code << WORD | flat[end]
        end += 1
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, ~np.uint64(0))
    shares = np.tile(EVEN, (lanes * 3, 1))
    known = np.zeros((lanes, steps + 1), np.uint32)
    ids = np.zeros((steps, lanes), np.uint32)
    order1 = np.full(lanes * (steps + 1), NONE)
    order2 = np.full(lanes << SLOT_BITS, NONE)
    count, last, before = np.zeros(lanes, np.int64), np.zeros(lanes, np.uint16), np.zeros(lanes, np.uint16)
    active = np.searchsorted(-size[order], -np.arange(steps), side="left")
    for t in range(steps):
        k = active[t]
        lane, lo, sp, co = every[:k], low[:k], span[:k], code[:k]
        slot1 = lane * (steps + 1) + last[:k]
        slot2 = (lane << SLOT_BITS) + _slot(before[:k], last[:k])
        guess1, guess2 = order1[slot1], order2[slot2]
        row = lane * 3 + (guess1 != NONE) + (guess2 != NONE)
        share = shares[row]
        sp >>= TOTAL_SHIFT
        at = ((co - lo) // sp).astype(np.int32)
        s = (share[:, 1:-1] <= at[:, None]).sum(1)
        start = share[lane, s]
        lo += start.astype(np.uint64) * sp
        sp *= (share[lane, s + 1] - start).astype(np.uint64)
        shares[row] = share + ((TARGETS[s] - share) >> RATE)
        new = s == NEW
        bits = np.where(new, id_bits, np.maximum(s - KNOWN, 0))
        sp >>= bits.astype(np.uint64)
        value = (co - lo) // sp
        value[s < NEW] = 0
        lo += value * sp
        value = value.astype(np.int64)
        number = np.where(new, count[:k], value + (1 << bits) - 1)
        number = np.where(s == HIT1, guess1, np.where(s == HIT2, guess2, number))
        fresh = np.flatnonzero(new)
        known[fresh, number[fresh]] = value[fresh]
        count[:k] += new
        ids[t, :k] = known[lane, number]
        order1[slot1] = order2[slot2] = number
        before[:k] = last[:k]
        last[:k] = number
        todo = lane
        while True:
            a, b = lo[todo], sp[todo]
            split = (a ^ (a + b)) >= TOP
            need = ~split | (b < LOW_RANGE)
            if not need.any():
                break
            todo, a, b, split = todo[need], a[need], b[need], split[need]
            b = np.where(split, (~a + np.uint64(1)) & (LOW_RANGE - np.uint64(1)), b)
            co[todo] = co[todo] << WORD | flat[end[todo]]
            end[todo] += 1
            lo[todo], sp[todo] = a << WORD, b << WORD
    found: list[np.ndarray] = [np.zeros(0, np.uint32)] * lanes
    for lane, i in enumerate(order):
        found[i] = ids[: sizes[i], lane].copy()
    return found
