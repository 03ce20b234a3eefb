"""Words of whole Arrow text columns as NumPy arrays.

The text operators look at every word of every document, so they work on the
column's bytes at once: a class table marks which bytes belong to words, and
words, windows of words and their 64-bit hashes are arrays. Nothing here keeps
more than one slice of a batch in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20

_U = np.uint64
_K1, _K2, _K3 = _U(0x9E3779B97F4A7C15), _U(0xBF58476D1CE4E5B9), _U(0x94D049BB133111EB)
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)


def byte_table(separators: bytes, lower: bool = False) -> np.ndarray:
    """For each byte value, the byte a word keeps for it; 0 where the byte separates words."""
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[65:91] += 32
    table[list(separators)] = 0
    return table


#: words end at a space or at tab to carriage return; a zero byte is part of a word and kept as byte 1
SPACED = byte_table(b" \t\n\v\f\r")
SPACED[0] = 1


@dataclass
class Words:
    """The words of some consecutive rows."""

    data: np.ndarray  # bytes after the class table
    start: np.ndarray  # first byte of each word
    end: np.ndarray  # byte after each word
    first: np.ndarray  # index of each row's first word, and the number of words at the end

    def __len__(self) -> int:
        return len(self.start)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        return hash_bytes(self.data, self.start, self.end)

    def window_starts(self, size: int) -> np.ndarray:
        """Words at which a window of ``size`` words of one row starts."""
        left = np.repeat(self.first[1:], self.counts()) - np.arange(len(self))
        return np.flatnonzero(left >= size)


def row_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into (first row, end row, bytes, row bounds) of about ``limit`` bytes; a null row is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, side="right")) - 1)
        yield row, end, data[bounds[row]: bounds[end]], bounds[row: end + 1] - bounds[row]
        row = end


def find_words(data: np.ndarray, bounds: np.ndarray, table: np.ndarray) -> Words:
    data = table[data]
    inside = data != 0
    filled = bounds[:-1][bounds[:-1] < bounds[1:]]
    before = np.zeros(len(data), dtype=bool)
    before[1:] = inside[:-1]
    before[filled] = False
    start = np.flatnonzero(inside & ~before)
    after = np.zeros(len(data), dtype=bool)
    after[:-1] = inside[1:]
    after[filled[1:] - 1] = False
    end = np.flatnonzero(inside & ~after) + 1
    return Words(data, start, end, np.searchsorted(start, bounds))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value; one to one."""
    x = (x ^ (x >> _U(30))) * _K2
    x = (x ^ (x >> _U(27))) * _K3
    return x ^ (x >> _U(31))


def hash_bytes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range, eight bytes a step; equal bytes give equal hashes in any batch."""
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    eight = np.ndarray((len(data) + 1,), dtype="<u8", buffer=padded, strides=(1,))
    left = end - start
    out = mix(left.astype(np.uint64) * _K1)
    out = mix(out ^ (eight[start] & _KEEP[np.minimum(left, 8)]))
    todo = np.flatnonzero(left > 8)
    step = 8
    while len(todo):
        rest = left[todo] - step
        out[todo] = mix(out[todo] * _K1 + (eight[start[todo] + step] & _KEEP[np.minimum(rest, 8)]))
        step += 8
        todo = todo[rest > 8]
    return out


def hash_windows(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive word hashes, at the index of the first; empty when there are fewer."""
    if len(words) < size:
        return np.zeros(0, dtype=np.uint64)
    total = len(words) - size + 1
    out, done, block, width = None, 0, words, 1
    while done < size:
        if (size >> (width.bit_length() - 1)) & 1:
            part = block[done: done + total]
            out = part if out is None else mix(out * _K1 + part)
            done += width
        if done < size:
            block = mix(block[:-width] * _K1 + (block[width:] ^ _K3))
            width *= 2
    return out


def hash_columns(words: np.ndarray) -> np.ndarray:
    """A hash of each row of a matrix of word hashes."""
    out = np.zeros(len(words), dtype=np.uint64)
    for column in words.T:
        out = mix(out * _K1 + column)
    return out


def ramp(lengths: np.ndarray) -> np.ndarray:
    """0, 1, ... for each length, one after the other."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
