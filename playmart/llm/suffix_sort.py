"""Sorting the suffixes of a byte string that may be far larger than memory.

The order of a few suffixes induces that of all others: whoever is preceded by a larger symbol
than its own is sorted first, and each suffix taken from a priority queue puts the one that
starts a symbol earlier back into it.  The queue's values carry the length that a suffix has in common with the one
before it, so the common prefixes of neighbours come out with the order.  Sorting the first
suffixes is the same problem on a text less than half as long, until that fits in memory.  Queues keep sorted runs in
anonymous files once they outgrow their room, as Spark does when it spills.
"""

from __future__ import annotations

import tempfile

import numpy as np

ROOM = 1 << 22
AT_ONCE = 1 << 16
#: A value is the start of a suffix and, in its low bits, the length that it shares with the one before.
LOW = 16
MOST_SHARED = (1 << LOW) - 1


class Spool:
    """An array that grows: in memory, or above ``room`` elements in a file that ends with its last user."""

    def __init__(self, kind: type, room: int) -> None:
        self.kind, self.room, self.size = kind, room, 0
        self.parts: list[np.ndarray] = []
        self.file = None

    def add(self, part: np.ndarray) -> None:
        self.parts.append(part.astype(self.kind, copy=False))
        self.size += len(part)
        if self.size > self.room:
            self.file = self.file or tempfile.TemporaryFile()
            for part in self.parts:
                part.tofile(self.file)
            self.parts = []

    def array(self) -> np.ndarray:
        if not self.file:
            return np.concatenate([np.zeros(0, self.kind), *self.parts])
        self.file.flush()
        return np.memmap(self.file, self.kind, "r", shape=self.size)


def stored(column: np.ndarray) -> np.ndarray:
    """The same values, in a file."""
    spool = Spool(column.dtype, 0)
    spool.add(column)
    return spool.array()


def scratch(size: int, room: int) -> np.ndarray:
    """An array to fill: in memory, or above ``room`` elements in a file that ends with its last user."""
    if size <= room:
        return np.zeros(size, np.int64)
    with tempfile.TemporaryFile() as file:
        file.truncate(8 * size)
        return np.memmap(file, np.int64, "r+", shape=size)


class ValueQueue:
    """A priority queue of values by key; those with equal keys leave in the order they came."""

    RUNS = 8

    def __init__(self, room: int) -> None:
        self.room = room
        self.on_disk: list[tuple[np.ndarray, np.ndarray]] = []
        self.runs: list[tuple[np.ndarray, np.ndarray]] = []
        self.source = np.zeros(0, np.int64)

    @staticmethod
    def _sorted(runs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        keys, values = (np.concatenate(column) for column in zip(*runs, strict=True))
        order = np.argsort(keys, kind="stable")
        return keys[order], values[order]

    def push(self, keys: np.ndarray, values: np.ndarray) -> None:
        self.runs.append(self._sorted([(keys, values)]))
        if sum(len(keys) for keys, _ in self.runs) > self.room:
            self.on_disk.append(tuple(map(stored, self._sorted(self.runs))))
            self.runs = []
        while len(self.runs) >= self.RUNS and len(self.runs[-self.RUNS][0]) < self.RUNS * len(self.runs[-1][0]):
            self.runs[-self.RUNS :] = [self._sorted(self.runs[-self.RUNS :])]

    def first(self, most: int) -> tuple[np.ndarray, np.ndarray]:
        """The next keys and values, at most ``most``; they stay until ``drop``."""
        runs = self.on_disk + self.runs
        if not runs:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        # Up to this key there are few enough, unless very many are equal.
        last = min(keys[min(most // len(runs), len(keys) - 1)] for keys, _ in runs)
        sizes = [min(most, int(np.searchsorted(keys, last, side="right"))) for keys, _ in runs]
        keys, values = (np.concatenate([column[:n] for column, n in zip(columns, sizes, strict=True)]) for columns in zip(*runs, strict=True))
        order = np.argsort(keys, kind="stable")[:most]
        self.source = np.repeat(np.arange(len(runs)), sizes)[order]
        return keys[order], values[order]

    def drop(self, n: int) -> None:
        """Take out the first ``n`` values seen last."""
        cut = len(self.on_disk)
        taken = np.bincount(self.source[:n], minlength=cut + len(self.runs))
        left = [(keys[k:], values[k:]) for (keys, values), k in zip(self.on_disk + self.runs, taken, strict=True)]
        self.on_disk, self.runs = ([run for run in part if len(run[0])] for part in (left[:cut], left[cut:]))


def common_prefix(text: np.ndarray, a: np.ndarray, b: np.ndarray, limit: int | np.ndarray) -> np.ndarray:
    """How many symbols the suffixes at ``a`` and ``b`` share, up to ``limit``; the text's last symbol occurs once."""
    found = np.zeros(len(a), np.int64)
    limit = np.broadcast_to(limit, a.shape)
    live = np.flatnonzero((a != b) & (limit > 0))
    while len(live):
        live = live[text[a[live] + found[live]] == text[b[live] + found[live]]]
        found[live] += 1
        live = live[found[live] < limit[live]]
    return found


class _LeastSince:
    """For each symbol, the shortest common prefix of the rows since the last one it preceded."""

    def __init__(self, symbols: int, limit: int) -> None:
        self.least = np.full(symbols, -1, np.int64)
        self.limit = limit

    def __call__(self, common: np.ndarray, at: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """What the suffixes before the rows ``at``, starting with ``symbol``, share with the last such suffix."""
        levels = [common]  # minima over 1, 2, 4, ... rows from each on
        while 2 << (len(levels) - 1) <= len(common):
            half = 1 << (len(levels) - 1)
            levels.append(np.minimum(levels[-1][:-half], levels[-1][half:]))

        def least(start: np.ndarray, stop: np.ndarray) -> np.ndarray:
            found = np.full(len(start), self.limit, np.int64)
            size = np.maximum(stop - start, 1)
            level = np.frexp(size)[1] - 1
            for i in np.unique(level[stop > start]):
                on = (level == i) & (stop > start)
                found[on] = np.minimum(levels[i][start[on]], levels[i][stop[on] - (1 << i)])
            return found

        order = np.argsort(symbol, kind="stable")
        rows, symbols = at[order], symbol[order]
        opening = np.append(True, symbols[1:] != symbols[:-1])[: len(rows)]
        shared = least(np.where(opening, 0, np.append(-1, rows[:-1])[: len(rows)] + 1), rows + 1)
        shared[opening] = np.minimum(shared[opening], self.least[symbols[opening]])
        closing = np.append(opening[1:], True)[: len(rows)]
        np.minimum(self.least, common.min(initial=self.limit), out=self.least)
        self.least[symbols[closing]] = least(rows[closing] + 1, np.full(closing.sum(), len(common)))
        found = np.empty(len(rows), np.int64)
        found[order] = np.minimum(shared + 1, self.limit)
        return found


def _induce(text: np.ndarray, flip: int, seeds: np.ndarray, limit: int, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the ``seeds`` (values, sorted already) together with all suffixes that they induce.

    Returns the values in order, and which of them are seeds.  With ``flip`` the largest symbol comes
    first.  Shared lengths count up to ``limit``; with 0 they are left out.
    """
    top = flip or int(text.max(initial=0))
    kind = np.uint16 if 2 * top + 1 < 1 << 16 else np.int64  # short keys are sorted faster

    def symbol(at: np.ndarray) -> np.ndarray:
        return np.abs(flip - text[at].astype(np.int64))

    queue = ValueQueue(room)
    for i in range(0, len(seeds), room):
        queue.push((2 * symbol(seeds[i : i + room] >> LOW) + 1).astype(kind), seeds[i : i + room])
    since = _LeastSince(top + 1, limit) if limit else None
    done, seeded, last_key, last_at, step = Spool(np.int64, room), Spool(bool, room), -1, 0, AT_ONCE
    while True:
        key, value = queue.first(step)
        if not len(key):
            break
        key, at = key.astype(np.int64), value >> LOW
        before = symbol(np.maximum(at - 1, 0))
        induces = (at > 0) & (2 * before + 1 > key)
        # A suffix may go once none before it induces one that belongs in front of it.
        ahead = np.minimum.accumulate(np.where(induces, 2 * before, np.iinfo(np.int64).max))
        late = np.flatnonzero(key[1:] > ahead[:-1])
        n = int(late[0]) + 1 if len(late) else len(key)
        key, at, value, before = key[:n], at[:n], value[:n], before[:n]
        induces = np.flatnonzero(induces[:n])
        queue.drop(n)
        new = (at[induces] - 1) << LOW
        if since:
            shared = value & MOST_SHARED
            previous = np.append(last_key, key[:-1])
            shared[previous >> 1 != key >> 1] = 0
            seam = np.flatnonzero((previous >> 1 == key >> 1) & (previous != key))
            shared[seam] = common_prefix(text, np.append(last_at, at[:-1])[seam], at[seam], limit)
            value = at << LOW | shared
            new |= since(shared, induces, before[induces])
        if len(new):
            queue.push((2 * before[induces]).astype(kind), new)
        done.add(value)
        seeded.add(key & 1 == 1)
        last_key, last_at, step = key[-1], at[-1], min(AT_ONCE, max(256, 2 * n))
    return done.array(), seeded.array()


def _sort_all(text: np.ndarray, firsts: np.ndarray, limit: int, room: int) -> np.ndarray:
    """Values of all suffixes from the largest to the smallest, given those of the sorted ``firsts``."""
    values, seeds = _induce(text, 0, firsts, limit, room)
    larger = values[~seeds][::-1]
    # In this direction, a suffix shares with the one before what that one shared with it.
    larger = larger & ~MOST_SHARED | np.append(0, larger[:-1] & MOST_SHARED)[: len(larger)]
    return _induce(text, int(text.max(initial=0)), larger, limit, room)[0]


def _firsts(text: np.ndarray) -> np.ndarray:
    """Positions of suffixes smaller than the next one and preceded by a larger symbol; the last one counts."""
    change = np.flatnonzero(text[1:] != text[:-1])  # last positions of runs of one symbol
    rises = text[change] < text[change + 1]
    start = np.append(0, change + 1)[:-1]
    found = start[1:][rises[1:] & ~rises[:-1]]
    return np.append(found, len(text) - 1)


def _sorted_firsts(text: np.ndarray, room: int) -> np.ndarray:
    """The positions of ``_firsts`` in the order of their suffixes."""
    firsts = _firsts(text)
    if len(firsts) == 1:
        return firsts
    by_symbol = firsts[np.argsort(text[firsts], kind="stable")]
    is_first = np.zeros(len(text), bool)
    is_first[firsts] = True
    order = _sort_all(text, by_symbol << LOW, 0, room)[::-1] >> LOW
    order = np.append(len(text) - 1, order[is_first[order]])
    # Suffixes equal up to the next of ``firsts`` get one name; the names make the shorter text.
    size = np.append(np.diff(firsts), 0)[np.searchsorted(firsts, order)] + 1
    same = np.append(False, (size[1:] == size[:-1]) & (common_prefix(text, order[:-1], order[1:], np.minimum(size[1:], size[:-1])) == size[1:]))
    name = np.cumsum(~same) - 1
    if name[-1] == len(firsts) - 1:
        return order
    shorter = np.empty(len(firsts), np.int64)
    shorter[np.searchsorted(firsts, order)] = name
    return firsts[_order_in_memory(shorter) if len(shorter) <= room else suffix_order(shorter, room)]


def _order_in_memory(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by ranks of twice the length in each round."""
    rank, length = text, 1
    while True:
        ahead = np.append(rank[length:] + 1, np.zeros(min(length, len(rank)), np.int64))
        key = rank * (len(text) + 2) + ahead
        order = np.argsort(key, kind="stable")
        number = np.cumsum(np.diff(key[order], prepend=key[order[:1]]) != 0)
        if number[-1] == len(text) - 1:
            return order
        rank = np.empty(len(text), np.int64)
        rank[order] = number
        length *= 2


def suffix_order(text: np.ndarray, room: int = ROOM) -> np.ndarray:
    """Start positions of all suffixes in order; the last symbol must be the smallest and occur once."""
    return np.append(len(text) - 1, _sort_all(text, _sorted_firsts(text, room) << LOW, 0, room)[::-1] >> LOW)


def suffix_neighbours(text: np.ndarray, limit: int, room: int = ROOM) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes from the largest to the smallest but the last symbol's own, each with the length it shares with the one before.

    ``text`` holds bytes, with a last 0 that occurs once.  Lengths count up to ``limit``.
    """
    firsts = _sorted_firsts(text, room)
    shared = np.append(0, common_prefix(text, firsts[:-1], firsts[1:], limit))
    values = _sort_all(text, firsts << LOW | shared, limit, room)
    return values >> LOW, values & MOST_SHARED
