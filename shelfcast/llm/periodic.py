"""Find stretches of words that repeat with a fixed period, and cut them to one period.

Words are appended one by one to a text. Every completed block of 1, 2, 4, ...
words has a catcher: it compares the text's last words with its block for as
long as the distance between the two can be a period of its size. A square (the
same words twice in a row) holds a whole block in its first half, so some
catcher sees it. Squares that go on merge into runs. Comparisons go by hashes of
blocks; what they catch is then compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.llm.words import mix, row_slices

_U = np.uint64


class SquareCatcher:
    """The runs of a growing sequence: periods that repeat ``exponent`` times over ``shortest`` items or more.

    Appending a sequence in pieces of any length gives the same runs. Periods
    above ``longest`` are not looked for.
    """

    def __init__(self, exponent: int = 4, shortest: int = 6, longest: int | None = None):
        self.exponent, self.shortest, self.longest = exponent, shortest, longest
        self.size = 0
        self.items = np.zeros(0, np.int64)
        self.suffixes: list[np.ndarray] = []  # for each level, the hash of the block that ends at each item
        self.seen: list[int] = []  # items that each level's catchers have looked at
        self.known = [(0, 0, 1)]  # (start, end, period) of what squares have merged into; the first stands for none
        self.inside = np.zeros(0, np.int32)  # the last known run that holds each item
        self.open: list[int] = []  # known runs that reach the last item

    def append(self, items: np.ndarray) -> None:
        self.size += len(items)
        self.items, self.inside = _grown(self.items, self.size), _grown(self.inside, self.size)
        self.items[self.size - len(items): self.size] = items
        self.open = [run for run in self.open if self._advance(run)]
        level = 0
        while (shortest := (2 << level) - 1) <= min(self.size // self.exponent, self.longest or self.size):
            if level == len(self.seen):
                self.suffixes.append(np.zeros(0, _U))
                self.seen.append(0)
            for end, period in self._catch(level, shortest):
                self._merge(end, period, 1 << level)
            level += 1

    def _catch(self, level: int, shortest: int) -> Iterable[tuple[int, int]]:
        """(last item, period) of new squares, as seen by the catchers of blocks of ``2 ** level`` items."""
        block, begin, size = 1 << level, self.seen[level], self.size
        hashes = self.suffixes[level] = _grown(self.suffixes[level], size)
        if level == 0:
            hashes[begin:size] = mix(self.items[begin:size].astype(_U) + _U(1))
        else:
            half, low = self.suffixes[level - 1], max(begin, block - 1)
            hashes[low:size] = half[low - block // 2: size - block // 2] * _U(0x9E3779B97F4A7C15 + 4 * level) + half[low:size]
        self.seen[level] = size
        # a square with this many repeats holds so many blocks in a row that recur at its period
        chain = self.exponent - 1
        caught = []
        for far in (0, block):  # the two nearest blocks that are a period of this level away
            low = max(begin, chain * block + shortest - 1 + far)
            own = (np.arange(low, size) + 2) // block * block - 2 * block - 1 - far
            hit = np.flatnonzero(hashes[low:size] == hashes[own])
            end, own = hit + low, own[hit]
            for step in range(block, chain * block, block):
                same = hashes[end - step] == hashes[own - step]
                end, own = end[same], own[same]
            # later blocks of the same run need no second report
            before = own - chain * block
            new = (before < block - 1) | (hashes[end - chain * block] != hashes[before])
            caught += zip((end - own)[new].tolist(), end[new].tolist())
        return [(end, period) for period, end in sorted(caught)]

    def _merge(self, end: int, period: int, block: int) -> None:
        """Extend a square to its run, unless it belongs to a known run of a shorter period."""
        start, _, known = self.known[self.inside[end]]
        own = end - period
        if self.inside[end] and start <= own + 1 - (self.exponent - 1) * block and period % known == 0:
            return
        start = own + 1 - _equal(self.items[period: end + 1][::-1], self.items[: own + 1][::-1])
        self.known.append((start, end + 1, period))
        self.inside[start: end + 1] = len(self.known) - 1
        if self._advance(len(self.known) - 1):
            self.open.append(len(self.known) - 1)

    def _advance(self, run: int) -> bool:
        """Let a run go on over appended items; whether it reaches the last one."""
        start, end, period = self.known[run]
        more = _equal(self.items[end: self.size], self.items[end - period: self.size - period])
        self.known[run] = (start, end + more, period)
        self.inside[end: end + more] = run
        return end + more == self.size

    def runs(self) -> list[tuple[int, int, int]]:
        """(start, length, period) of all runs so far, by start and period; no neighbour extends a run."""
        shortest: dict[tuple[int, int], int] = {}
        for start, end, period in self.known:
            if end - start >= max(self.shortest, self.exponent * period):
                shortest[start, end] = min(period, shortest.get((start, end), period))
        return sorted(((start, end - start, period) for (start, end), period in shortest.items()), key=lambda run: (run[0], run[2]))


def _grown(array: np.ndarray, size: int) -> np.ndarray:
    """``array`` with room for ``size`` items; twice as many as before if it has to move, so pieces stay cheap."""
    if len(array) >= size:
        return array
    out = np.zeros(max(size, 2 * len(array)), array.dtype)
    out[:len(array)] = array
    return out


def _equal(a: np.ndarray, b: np.ndarray) -> int:
    """How many items two arrays share from their start on; looks little further than that."""
    at, step = 0, 16
    while at < len(a):
        differ = a[at: at + step] != b[at: at + step]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, 2 * step
    return len(a)


def _collapse(exponent: int, shortest: int):
    def collapse(texts: pa.Array) -> pa.Array:
        found, kept = [], []
        for first, end, data, bounds in row_slices(texts):
            # the texts of a slice are one sequence, in which a number of its own ends each text
            rows = [data[a:b].tobytes().split() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            codes: dict[bytes, int] = {}
            for words in rows:
                codes.update(dict.fromkeys(words, 0))
            codes = {word: code for code, word in enumerate(codes)}
            ends = np.cumsum([len(words) + 1 for words in rows])
            sequence = np.full(ends[-1], -1)
            sequence[ends - 1] = len(codes) + np.arange(len(rows))
            sequence[sequence < 0] = np.fromiter((codes[word] for words in rows for word in words), np.int64, ends[-1] - len(rows))
            catcher = SquareCatcher(exponent, shortest, max(map(len, rows)) // exponent)
            catcher.append(sequence)
            runs = catcher.runs()
            keep = np.ones(len(sequence), dtype=bool)
            for start, length, period in runs:
                keep[start + period: start + length] = False
            row_of = np.searchsorted(ends, [run[0] for run in runs], side="right").tolist()
            own: list[list[dict]] = [[] for _ in rows]
            for row, (start, length, period) in zip(row_of, runs):
                own[row].append({"start": start - int(ends[row]) + len(rows[row]) + 1, "length": length, "period": period})
            found += own
            kept += [b" ".join(compress(words, keep[stop - 1 - len(words): stop - 1].tolist()) if row_runs else words)
                     for words, stop, row_runs in zip(rows, ends.tolist(), own)]
        runs = pa.array(found, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])))
        return pa.StructArray.from_arrays([runs, pa.array(kept, pa.binary()).cast(pa.string())], ["runs", "collapsed"])

    return collapse


def periodic_runs(text: Column | str, exponent: int = 4, shortest: int = 6) -> Column:
    """``runs`` of periodic words in each text, and ``collapsed``, its words with every run cut to its first period.

    A run (start, length, period; counted in words) has a smallest period that
    fits in it ``exponent`` times, at least ``shortest`` words, and no neighbour
    that extends it. Runs may overlap; a word goes if any run holds it after that
    run's first period. A text without words, a null one too, has no runs and
    collapses to the empty text. Kept words are joined by one space.
    """
    return F.arrow_udf(_collapse(exponent, shortest),
                       "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>")(text)
