"""Sorting the suffixes of a long text by induction, with their common prefixes.

Only the suffixes at the start of a rising stretch are sorted directly. Every other suffix
gets its place from the suffix that begins one symbol later: scanning sorted suffixes
from small to large orders the falling ones, and scanning back orders the rising ones. Each
symbol has a queue of the suffixes that begin with it and wait for their turn. Queues hold a
suffix's position and the length that it shares with the one before, and go to disk beyond
a few megabytes. The directly sorted suffixes form a shorter text, which is sorted in the same way.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from starloom.llm.text import span_hashes

#: Suffixes that are read from a queue at a time, and bytes of a queue that stay in memory.
BLOCK, IN_MEMORY = 1 << 17, 1 << 20
#: Up to so many different names, the shorter text is sorted by induction too.
_SYMBOLS = 250
_ENTRY = np.dtype([("at", "<i8"), ("shared", "u1")])


class SuffixQueue:
    """Suffixes (position, shared length) in the order in which they were added, on disk if many."""

    def __init__(self):
        self.file, self.added, self.taken = tempfile.SpooledTemporaryFile(IN_MEMORY), 0, 0

    def add(self, at: np.ndarray, shared: np.ndarray) -> None:
        entries = np.empty(len(at), _ENTRY)
        entries["at"], entries["shared"] = at, shared
        self.file.seek(self.added * _ENTRY.itemsize)
        self.file.write(entries.tobytes())
        self.added += len(at)

    def _read(self, first: int, last: int) -> np.ndarray:
        self.file.seek(first * _ENTRY.itemsize)
        return np.frombuffer(self.file.read((last - first) * _ENTRY.itemsize), _ENTRY)

    def take(self, stop: int) -> np.ndarray:
        """The next entries that have not been taken, of the first ``stop``."""
        first, self.taken = self.taken, min(self.taken + BLOCK, stop)
        return self._read(first, self.taken)

    def waiting(self) -> Iterator[np.ndarray]:
        """The entries that have not been taken, and stay so."""
        stop = self.added
        for first in range(self.taken, stop, BLOCK):
            yield self._read(first, min(first + BLOCK, stop))

    def backwards(self) -> Iterator[np.ndarray]:
        for last in range(self.added, 0, -BLOCK):
            yield self._read(max(last - BLOCK, 0), last)[::-1]


def _rising(text: np.ndarray) -> np.ndarray:
    """True for each suffix that is smaller than the next one; the last one counts as such."""
    out = np.ones(len(text), dtype=bool)
    for stop in range(len(text) - 1, 0, -BLOCK):
        start = max(stop - BLOCK, 0)
        here, after = text[start:stop], text[start + 1:stop + 1]
        decided = np.where(here != after, np.arange(stop - start), stop - start)
        decided = np.minimum.accumulate(decided[::-1])[::-1]
        out[start:stop] = np.append(here < after, out[stop])[decided]
    return out


def _range_minimum(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The smallest of the values from first to last, for each pair of them."""
    levels, width = [values], 1
    while width * 2 <= len(values):
        levels.append(np.minimum(levels[-1][:-width], levels[-1][width:]))
        width *= 2
    level = (np.frexp((last - first + 1).astype(np.float32))[1] - 1).astype(np.uint8)
    out = np.empty(len(first), values.dtype)
    for i in np.flatnonzero(np.bincount(level)):
        own = level == i
        out[own] = np.minimum(levels[i][first[own]], levels[i][last[own] - (1 << i) + 1])
    return out


def _shared_length(text: np.ndarray, a: np.ndarray, b: np.ndarray, depth: int) -> np.ndarray:
    """How many symbols the suffixes at a and b share, up to depth; the text goes on for depth symbols."""
    windows, out = sliding_window_view(text, depth), np.empty(len(a), np.uint8)
    for at in range(0, len(a), BLOCK):
        part = slice(at, at + BLOCK)
        differs = windows[a[part]] != windows[b[part]]
        out[part] = np.where(differs.any(axis=1), differs.argmax(axis=1), depth)
    return out


class _Scan:
    """One pass over sorted suffixes that queues those one symbol before, if they rise (or fall).

    Without ``measured``, shared lengths are not kept up.
    """

    def __init__(self, text: np.ndarray, rising: np.ndarray, wanted: bool, depth: int, measured: bool):
        self.text, self.rising, self.wanted, self.depth, self.measured = text, rising, wanted, depth, measured
        self.queues: dict[int, SuffixQueue] = {}
        self.least = np.zeros(256, np.uint8)  # shared by all that was read since a symbol's last entry
        self.last = self.whole_runs = None

    def read(self, at: np.ndarray, shared: np.ndarray) -> None:
        """``shared`` is the length that each suffix has in common with the one read before it."""
        if not len(at):
            return
        self.last = at[-1]
        from_here = np.append(np.minimum.accumulate(shared[::-1])[::-1], 255).astype(np.uint8)
        least, self.least = self.least, np.minimum(self.least, from_here[0])
        index = np.flatnonzero((at > 0) & (self.rising[at - 1] == self.wanted))
        symbols = self.text[at[index] - 1]
        if self.whole_runs is not None:
            index, symbols = index[symbols != self.whole_runs], symbols[symbols != self.whole_runs]
        order = np.argsort(symbols, kind="stable")
        index, symbols = index[order], symbols[order]
        starts = np.flatnonzero(np.diff(symbols.astype(np.int16), prepend=-1))
        common = np.zeros(len(index), np.int64)
        if self.measured:
            first = np.append(0, index[:-1] + 1)
            first[starts] = 0
            common = _range_minimum(shared, first, index).astype(np.int64) + 1
        for a, b in zip(starts, np.append(starts[1:], len(index))):
            symbol = int(symbols[a])
            if symbol in self.queues:
                common[a] = min(common[a], int(least[symbol]) + 1)
            else:
                self.queues[symbol], common[a] = SuffixQueue(), 0
            self.queues[symbol].add(at[index[a:b]] - 1, np.minimum(common[a:b], self.depth))
            self.least[symbol] = from_here[index[b - 1] + 1]

    def own(self, symbol: int) -> Iterator[np.ndarray]:
        """Read and return the suffixes queued for a symbol, also those that are added meanwhile."""
        self.last, rounds = None, 0
        queue = self.queues.get(symbol)
        while queue and queue.taken < queue.added:
            if rounds == self.depth:
                self._add_runs(queue, symbol)
            stop = queue.added
            while queue.taken < stop:
                entries = queue.take(stop)
                yield entries
                self.read(entries["at"], entries["shared"])
            rounds += 1
        self.whole_runs = None

    def _add_runs(self, queue: SuffixQueue, symbol: int) -> None:
        """Add all that is left of long runs of one symbol; those suffixes are alike as far as ``depth``."""
        other = np.append(-1, np.flatnonzero(self.text != symbol))
        self.whole_runs = symbol
        for at in (entries["at"] for entries in queue.waiting()):
            start = other[np.searchsorted(other, at) - 1] + 1
            for a, b in zip(start.tolist(), at.tolist()):
                queue.add(np.arange(b - 1, a - 1, -1), np.full(b - a, self.depth))


def _sorted(text: np.ndarray, rising: np.ndarray, seeds: np.ndarray, shared: np.ndarray, depth: int,
            measured: bool = True) -> Iterator[np.ndarray]:
    """All suffixes but the last one in falling order, each with the length shared with the one before.

    ``seeds`` are the suffixes at the start of rising stretches, in order, with their shared lengths.
    """
    falling, cuts = _Scan(text, rising, False, depth, measured), np.append(0, np.cumsum(np.bincount(text[seeds], minlength=256)))
    for symbol in range(int(text.max()) + 1):
        for _ in falling.own(symbol):
            pass
        a, b = cuts[symbol:symbol + 2]
        if a < b:
            own = shared[a:b].copy()
            own[0] = 0 if falling.last is None else _shared_length(text, seeds[a:a + 1], np.array([falling.last]), depth)[0]
            falling.read(seeds[a:b], own)
    back = _Scan(text, rising, True, depth, measured)
    for symbol in range(int(text.max()), 0, -1):
        yield from back.own(symbol)
        if symbol in falling.queues:
            link = None
            for entries in falling.queues[symbol].backwards():
                own = np.append(0, entries["shared"][:-1]).astype(np.uint8)
                if link is not None:
                    own[0] = link
                elif back.last is not None:
                    own[0] = _shared_length(text, entries["at"][:1], np.array([back.last]), depth)[0]
                link, out = entries["shared"][-1], np.empty(len(entries), _ENTRY)
                out["at"], out["shared"] = entries["at"], own
                yield out
                back.read(out["at"], own)


def _seed_order(text: np.ndarray, rising: np.ndarray, seeds: np.ndarray, depth: int) -> np.ndarray:
    """The seeds, given in text order, sorted by their first ``depth`` symbols."""
    flat = seeds[np.argsort(text[seeds], kind="stable")]
    is_seed = np.zeros(len(text), dtype=bool)
    is_seed[seeds] = True
    found = [entries["at"][is_seed[entries["at"]]]
             for entries in _sorted(text, rising, flat, np.zeros(len(flat), np.uint8), depth, measured=False)]
    by_stretch = np.concatenate([*found, seeds[-1:]])[::-1]
    # Stretches with equal symbols get one name. The names in text order form the shorter text.
    place = np.cumsum(is_seed)[by_stretch] - 1
    hashes = np.zeros(len(seeds), np.uint64)
    for a in range(0, len(seeds) - 1, BLOCK):
        own = seeds[a:a + BLOCK + 1]
        hashes[a:a + len(own) - 1] = span_hashes(text[own[0]:own[-1] + 1], own[:-1] - own[0], own[1:] - own[0] + 1)
    sorted_hashes = hashes[place]
    names = np.empty(len(seeds), np.int64)
    names[place] = np.cumsum(np.append(False, sorted_hashes[1:] != sorted_hashes[:-1]))
    if names.max() + 1 == len(names):
        return by_stretch
    if names.max() < _SYMBOLS:
        shorter = np.append(names, np.zeros(depth)).astype(np.uint8)
        return seeds[_suffix_order(shorter, len(names), depth)]
    rank, step = names, 1
    while 2 * step < depth and rank.max() + 1 < len(rank):
        after = np.append(rank[step:] + 1, np.zeros(step, np.int64))[:len(rank)]
        rank = np.unique(rank * (len(rank) + 1) + after, return_inverse=True)[1]
        step *= 2
    return seeds[np.argsort(rank, kind="stable")]


def _seeds(rising: np.ndarray) -> np.ndarray:
    return np.flatnonzero(rising[1:] & ~rising[:-1]) + 1


def _suffix_order(padded: np.ndarray, n: int, depth: int) -> np.ndarray:
    """All suffixes of a short text in rising order."""
    return np.concatenate([[n - 1], *[e["at"][::-1] for e in [*sorted_suffixes(padded, n, depth)][::-1]]])


def sorted_suffixes(padded: np.ndarray, n: int, depth: int) -> Iterator[np.ndarray]:
    """The suffixes of a text in falling order by their first ``depth`` symbols, as (at, shared) arrays.

    ``shared`` is the length that a suffix has in common with the one before it, up to ``depth``.
    The text is the first ``n`` bytes of ``padded``, which has ``depth`` more. It ends with the
    only 0; this last suffix is left out.
    """
    text = padded[:n]
    rising = _rising(text)
    seeds = _seeds(rising)
    if not len(seeds):
        return
    order = _seed_order(padded, rising, seeds, depth) if len(seeds) > 1 else seeds
    shared = np.append(0, _shared_length(padded, order[:-1], order[1:], depth)).astype(np.uint8)
    yield from _sorted(padded, rising, order, shared, depth)
