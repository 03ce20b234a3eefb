"""Remove passages that repeat earlier text, word for word.

A passage of ``size`` words that occurs twice holds, wherever its first place
lies, one of that document's non-overlapping blocks of half the size. These
blocks are the index; every rolling window of that length probes it. Around hits
the windows of full size are compared exactly, and those found earlier in the
corpus are extended to the longest repeats by joining all that touch.

Windows are as many as words, so they travel packed: a slice of documents sends
one row for each bin of hashes instead of one for each window. What repeats
within a slice is settled there, so a passage that a third of all documents share
reaches its bin once per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.skew import deal_anew
from shelfcast.llm.words import SPACED, Words, find_words, hash_windows, ramp, row_slices

#: bins for each shuffle partition of the session
BINS_PER_PARTITION = 4
#: bytes of text whose windows are settled together before anything is sent
SLICE = 8 << 20

PACKED = "bin int, slice bigint, payload binary"
LAST = np.iinfo(np.int64).max


def pack(*columns: np.ndarray) -> bytes:
    """Columns of one length as bytes, each byte of the numbers apart: those that hardly change compress to nothing."""
    return b"".join(np.ascontiguousarray(c).view(np.uint8).reshape(len(c), -1).T.tobytes() for c in columns)


def unpack(payload: bytes, *types: str) -> list[np.ndarray]:
    widths = [np.dtype(t).itemsize for t in types]
    n, at, out = len(payload) // sum(widths), 0, []
    for kind, width in zip(types, widths):
        planes = np.frombuffer(payload, np.uint8, n * width, at).reshape(width, n)
        out.append(np.ascontiguousarray(planes.T).view(kind).ravel())
        at += n * width
    return out


def merge_runs(at: np.ndarray, back: int, ahead: int, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join [at - back, at + ahead) for sorted word positions into runs within rows, as (row, from, to) in the row."""
    row = np.searchsorted(first, at, side="right") - 1
    begin, end = np.maximum(at - back, first[row]), np.minimum(at + ahead, first[row + 1])
    new = np.ones(len(at), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (begin[1:] > end[:-1])
    opens = np.flatnonzero(new)
    closes = np.append(opens[1:], len(at))[:len(opens)] - 1
    row = row[opens]
    return row, begin[opens] - first[row], end[closes] - first[row]


def _send(find: Callable, bins: int):
    """Send each slice's windows to their bins, and the slice's documents with what is settled to a row of its own.

    ``find`` gives the settled positions, pairs of positions of which the first shares what is decided on the
    second, and hashes, positions and further columns of the windows to send.
    """
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, keys = batch.column("id").to_numpy(), batch.column("key").to_numpy()
            for a, b, data, bounds in row_slices(batch.column("text"), SLICE):
                words = find_words(data, bounds, SPACED)
                settled, tied, hashes, at, more = find(words, ids[a:b], batch.slice(a, b - a))
                rows = [(-1 - number % bins, number, words.first.astype("<i8").tobytes()
                         + keys[a:b].astype("<i8").tobytes() + tied.astype("<u4").tobytes() + settled.astype("<u4").tobytes(),
                         np.array([b - a, tied.shape[1]], "<u4").tobytes())]
                bin_ = (hashes >> np.uint64(40)) % np.uint64(bins)
                order = np.argsort(bin_.astype(np.uint16 if bins < 1 << 16 else np.int64), kind="stable")
                cuts = np.flatnonzero(np.diff(bin_[order], prepend=bins, append=bins))
                columns = [c[order] for c in (hashes, at.astype(np.uint32), *more)]
                for i, j in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                    h, p, *rest = [c[i:j] for c in columns]
                    rows.append((int(bin_[order[i]]), number, h, np.diff(p, prepend=np.uint32(0)), rest))
                number += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.int64()),
                     pa.array([rows[0][3] + rows[0][2]] + [find.pack(*r[2:]) for r in rows[1:]],
                              pa.binary())], ["bin", "slice", "payload"])

    return send


class Anchors:
    """Rolling windows of half the size against aligned blocks of the same length."""

    def __init__(self, size: int):
        self.length = (size + 1) // 2

    def __call__(self, words: Words, ids: np.ndarray, rows: pa.RecordBatch):
        at = words.window_starts(self.length)
        hashes = hash_windows(words.hashes(), self.length)[at] if len(at) else np.zeros(0, np.uint64)
        block = (at - np.repeat(words.first[:-1], words.counts())[at]) % self.length == 0
        order = np.argsort(hashes, kind="stable")
        same = hashes[order][1:] == hashes[order][:-1]
        again = np.zeros(len(at), dtype=bool)  # equal to another window of the slice
        again[order[1:][same]] = again[order[:-1][same]] = True
        # of those, one block stands for all
        blocks = order[block[order]]
        first = blocks[np.diff(hashes[blocks], prepend=~hashes[blocks[:1]]) != 0]
        sent = ~again
        sent[first] = True
        sent = np.flatnonzero(sent)
        return at[again], np.zeros((2, 0)), hashes[sent], at[sent], [block[sent].astype(np.uint8)]

    @staticmethod
    def pack(hashes, steps, rest) -> bytes:
        # a false match only costs an exact comparison later, so half of the hash will do
        return pack(hashes.astype(np.uint32), steps, *rest)

    types = ("<u4", "<u4", "u1")

    @staticmethod
    def decide(hashes: np.ndarray, block: np.ndarray) -> np.ndarray:
        """Windows equal to a block of another slice."""
        _, group = np.unique(hashes, return_inverse=True)
        return np.bincount(group, weights=block)[group] > block


class Windows:
    """Windows of full size around the anchors, against all earlier ones."""

    def __init__(self, size: int):
        self.size = size

    def __call__(self, words: Words, ids: np.ndarray, rows: pa.RecordBatch):
        runs = [np.frombuffer(r.as_py() or b"", dtype="<i4").reshape(-1, 2) for r in rows.column("runs")]
        base = np.repeat(words.first[:-1], [len(r) for r in runs])
        begin, end = (np.concatenate([r[:, i] for r in runs] or [np.zeros(0, np.int64)]) + base for i in (0, 1))
        at = np.repeat(begin, end - begin) + ramp(end - begin)
        row = np.repeat(np.arange(len(runs)), words.counts())
        at = at[at + self.size <= words.first[1:][row[at]]] if len(at) else at
        hashes = hash_windows(words.hashes(), self.size)[at] if len(at) else np.zeros(0, np.uint64)
        owner, start = ids[row[at]], (at - words.first[row[at]]).astype(np.uint32)
        order = np.lexsort((start, owner, hashes))
        lead, later = self._first(hashes[order], owner[order], start[order])
        leads = lead == np.arange(len(lead))
        # rows with one id may have equal windows at one place: the first of them is sent for all
        tied = np.flatnonzero(~leads & ~later)
        sent = np.sort(order[leads])
        return (np.sort(at[order[later]]), at[order[np.stack([tied, lead[tied]])]],
                hashes[sent], at[sent], [owner[sent], start[sent]])

    @staticmethod
    def _first(hashes, owner, start):
        """For each of the sorted windows: the first one of its hash, and whether it starts later than that."""
        new = np.diff(hashes, prepend=~hashes[:1]) != 0
        lead = np.flatnonzero(new)[np.cumsum(new) - 1]
        return lead, (owner > owner[lead]) | (start > start[lead])

    @staticmethod
    def pack(hashes, steps, rest) -> bytes:
        return pack(hashes, steps, np.diff(rest[0], prepend=0), rest[1])

    types = ("<u8", "<u4", "<i8", "<u4")

    @classmethod
    def decide(cls, hashes: np.ndarray, owner: np.ndarray, start: np.ndarray) -> np.ndarray:
        order = np.lexsort((start, owner, hashes))
        out = np.zeros(len(hashes), dtype=bool)
        out[order] = cls._first(hashes[order], owner[order], start[order])[1]
        return out


def _match(find):
    """Decide the windows of one bin and send the positions of those that match back to their slices."""
    def match(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        if table["bin"][0].as_py() < 0:  # the slices' own rows pass
            return table
        parts = [unpack(p.as_py(), *find.types) for p in table["payload"]]
        sizes = np.array([len(p[0]) for p in parts])
        at = [np.cumsum(p[1], dtype=np.uint32) for p in parts]
        rest = [np.concatenate([np.cumsum(p[i]) if find.types[i] == "<i8" else p[i] for p in parts])
                for i in range(2, len(find.types))]
        hit = find.decide(np.concatenate([p[0] for p in parts]), *rest)
        hits = [a[h].astype("<u4").tobytes() for a, h in zip(at, np.split(hit, np.cumsum(sizes)[:-1]))]
        return pa.table([table["bin"], table["slice"], pa.array(hits, pa.binary())], ["bin", "slice", "payload"])

    return match


def _collect(back: int, ahead: int):
    """From one slice's matches, the runs of words around them in each document."""
    def collect(table: pa.Table) -> pa.Table:
        own, hits = b"", []
        for bin_, payload in zip(table["bin"].to_pylist(), table["payload"].to_pylist()):
            if bin_ < 0:
                own = payload
            else:
                hits.append(np.frombuffer(payload, dtype="<u4"))
        n, ties = np.frombuffer(own, "<u4", 2).tolist()
        first, keys = np.frombuffer(own, "<i8", n + 1, 8), np.frombuffer(own, "<i8", n, 8 * (n + 2))
        rest = np.frombuffer(own, "<u4", -1, 8 * (2 * n + 2))
        tied, lead = rest[:2 * ties].reshape(2, -1)
        hits = np.concatenate([*hits, rest[2 * ties:]])
        at = np.unique(np.concatenate([hits, tied[np.isin(lead, hits)]]) if ties else hits).astype(np.int64)
        row, begin, end = merge_runs(at, back, ahead, first)
        runs = np.stack([begin, end], axis=1).astype("<i4")
        rows, cuts = np.unique(row, return_index=True)
        return pa.table([pa.array(keys[rows]), pa.array([r.tobytes() for r in np.split(runs, cuts[1:])] if len(rows) else [],
                                                       pa.binary())], ["key", "runs"])

    return collect


def _runs(docs: DataFrame, find, bins: int, back: int, ahead: int) -> DataFrame:
    sent = docs.mapInArrow(_send(find, bins), PACKED)
    matched = sent.groupBy("bin").applyInArrow(_match(find), PACKED)
    found = matched.groupBy("slice").applyInArrow(_collect(back, ahead), "key bigint, runs binary")
    return found.groupBy("key").agg(F.max("runs").alias("runs"))  # repeated rows have equal runs


def _keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        total, removed, kept = [], [], []
        for text, runs in zip(batch.column("text"), batch.column("runs")):
            words = (text.as_py() or "").encode().split()
            total.append(len(words))
            for begin, end in reversed(np.frombuffer(runs.as_py() or b"", dtype="<i4").reshape(-1, 2).tolist()):
                del words[begin:end]
            removed.append(total[-1] - len(words))
            kept.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
             pa.array(kept, pa.binary()).cast(pa.string())], ["id", "n_words", "n_removed", "kept"])


def drop_repeats(docs: DataFrame, size: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document without the words of ``size``-word windows that also start earlier in the corpus.

    Earlier means in a document with a smaller id, or before in the same one;
    windows are judged on the texts as given. Returns the id, ``n_words``,
    ``n_removed`` and ``kept``, the words left, joined by one space. A null text
    has no words. Rows with one id count as one document, and so do all rows with
    a null id, which come last; each of them is returned.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.coalesce(F.col(id_col), F.lit(int(LAST))).cast("long").alias("id"), F.col(text_col).alias("text"),
                        F.xxhash64(id_col, text_col).alias("key"))
    bins = BINS_PER_PARTITION * partitions
    near = _runs(texts, Anchors(size), bins, back=size - (size + 1) // 2, ahead=1)
    again = _runs(texts.join(deal_anew(near, "key"), "key"), Windows(size), bins, back=0, ahead=size)
    kept = texts.join(deal_anew(again, "key"), "key", "left").mapInArrow(_keep, "id bigint, n_words bigint, n_removed bigint, kept string")
    return kept.select(F.when(F.col("id") != int(LAST), F.col("id")).alias(id_col), "n_words", "n_removed", "kept")
