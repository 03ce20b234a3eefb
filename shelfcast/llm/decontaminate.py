"""Find passages of benchmark items in documents: Wu-Manber search over words.

Test strings are the windows of consecutive words of every item. A block of the
last few words under the search position tells how far the search may move on:
as far as the nearest place of that block in any test string. Only where that is
nowhere, the block ends a test string; the position is a candidate if its whole
window also looks like one. Both tables have a fixed number of slots, so what
every task gets does not grow with the benchmark. Candidates then meet the test
strings that share their last block, and their words are compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.skew import deal_anew, whole_rows
from shelfcast.llm.words import Words, byte_table, find_words, hash_columns, ramp, row_slices

#: words are runs of digits, letters and anything beyond ASCII, compared without case from A to Z
WORD_BYTES = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()), lower=True)
#: words in a block, and slots of the tables
BLOCK, SLOTS = 3, 1 << 20
#: positions searched side by side are this far apart
STRIDE = 512

_MATCH = pa.list_(pa.struct([("at", pa.int32()), ("length", pa.int32()), ("suffix", pa.int64()), ("words", pa.string())]))


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(44)).astype(np.int64)


def _window(words: Words, first: int, length: int) -> str:
    parts = zip(words.start[first: first + length].tolist(), words.end[first: first + length].tolist())
    return b" ".join(words.data[a:b].tobytes() for a, b in parts).decode("utf-8", "replace")


def _test_strings(size: int):
    """For each item text its windows: length, words, suffix hash, slot of the whole, and (slot, shift) of each block."""

    def strings(texts: pa.Array) -> pa.Array:
        out = []
        for _, _, data, bounds in row_slices(texts):
            words = find_words(data, bounds, WORD_BYTES)
            hashes = words.hashes()
            for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
                length = min(size, b - a)
                own = []
                for first in range(a, b - length + 1 if length else a):
                    block = min(BLOCK, length)
                    at = np.arange(length - block + 1)
                    blocks = hash_columns(hashes[first + at[:, None] + np.arange(block)])
                    own.append({
                        "length": length, "words": _window(words, first, length), "suffix": int(blocks[-1].view(np.int64)),
                        "whole": int(_slot(hash_columns(hashes[None, first: first + length]))[0]),
                        "blocks": [{"slot": s, "shift": t} for s, t in zip(_slot(blocks).tolist(), at[::-1].tolist())]})
                out.append(own)
        return pa.array(out, pa.list_(pa.struct([
            ("length", pa.int32()), ("words", pa.string()), ("suffix", pa.int64()), ("whole", pa.int32()),
            ("blocks", pa.list_(pa.struct([("slot", pa.int32()), ("shift", pa.int32())])))])))

    return strings


def _candidates(words: Words, tables: dict[int, tuple[np.ndarray, np.ndarray]]) -> list[tuple[int, int, int]]:
    """(first word, length, suffix hash) of each window that may be a test string."""
    hashes, found = words.hashes(), []
    for length, (shifts, wholes) in tables.items():
        block = min(BLOCK, length)
        # each row's last-word positions in strides that are searched side by side
        start, stop = words.first[:-1] + length - 1, words.first[1:]
        strides = np.maximum(0, -(-(stop - start) // STRIDE))
        at = np.repeat(start, strides) + ramp(strides) * STRIDE
        stop = np.minimum(at + STRIDE, np.repeat(stop, strides))
        while len(at):
            suffix = hash_columns(hashes[at[:, None] + np.arange(1 - block, 1)])
            shift = shifts[_slot(suffix)]
            hit = np.flatnonzero(shift == 0)
            if len(hit):
                first = at[hit] - length + 1
                hit = hit[wholes[_slot(hash_columns(hashes[first[:, None] + np.arange(length)]))]]
                found += zip((at[hit] - length + 1).tolist(), [length] * len(hit), suffix[hit].view(np.int64).tolist())
            at = at + np.maximum(shift, 1)
            open_ = at < stop
            at, stop = at[open_], stop[open_]
    return found


def _search(tables: dict[int, tuple[np.ndarray, np.ndarray]]):
    def search(texts: pa.Array) -> pa.Array:
        counts, matches = [], []
        for _, _, data, bounds in row_slices(texts):
            words = find_words(data, bounds, WORD_BYTES)
            own: list[list[dict]] = [[] for _ in range(len(bounds) - 1)]
            for first, length, suffix in _candidates(words, tables):
                row = int(np.searchsorted(words.first, first, side="right")) - 1
                own[row].append({"at": first - int(words.first[row]), "length": length, "suffix": suffix,
                                 "words": _window(words, first, length)})
            counts += words.counts().tolist()
            matches += own
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(matches, _MATCH)], ["n_words", "found"])

    return search


class Benchmark:
    """The test strings of a benchmark table, ready to be searched for."""

    def __init__(self, items: DataFrame, size: int, id_col: str = "item_id", text_col: str = "text"):
        strings = F.arrow_udf(_test_strings(size), "array<struct<length: int, words: string, suffix: bigint, whole: int, "
                                                   "blocks: array<struct<slot: int, shift: int>>>>")
        rows = items.select(F.col(id_col).alias("item"), F.inline(strings(text_col))).checkpoint()
        self.strings = rows.groupBy("suffix", "words").agg(F.collect_set("item").alias("items"))
        # at most one row for each length and slot
        shifts = rows.select("length", F.inline("blocks")).groupBy("length", "slot").agg(F.min("shift")).collect()
        wholes = rows.select("length", "whole").distinct().collect()
        self.tables = {n: (np.full(SLOTS, max(1, n - BLOCK + 1), dtype=np.uint8), np.zeros(SLOTS, dtype=bool))
                       for n in sorted({row[0] for row in wholes})}
        for length, slot, shift in shifts:
            self.tables[length][0][slot] = shift
        for length, slot in wholes:
            self.tables[length][1][slot] = True

    def search(self, text: Column | str) -> Column:
        """``n_words`` of each text and the candidate windows ``found`` in it."""
        return F.arrow_udf(_search(self.tables), "struct<n_words: bigint, found: array<struct<at: int, length: int, "
                                                 "suffix: bigint, words: string>>>")(text)

    def confirm(self, rows: DataFrame, found: str = "found") -> DataFrame:
        """Replace the candidates in ``found`` by ``n_hit``, the words inside any confirmed window, and ``items``.

        Each row is confirmed for itself, repeated ones too.
        """
        rows = rows.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
        hits = rows.select("_row", F.inline(found)).join(deal_anew(self.strings, "suffix"), ["suffix", "words"])
        covered = F.sequence("at", F.col("at") + F.col("length") - 1)
        hits = hits.groupBy("_row").agg(
            F.size(F.array_distinct(F.flatten(F.collect_list(covered)))).cast("long").alias("_n_hit"),
            F.array_distinct(F.flatten(F.collect_set("items"))).alias("_items"))
        none = F.array().cast(hits.schema["_items"].dataType)
        return rows.join(hits, "_row", "left").withColumns(
            {"n_hit": F.coalesce("_n_hit", F.lit(0).cast("long")), "items": F.coalesce("_items", none)}).drop(
            "_row", "_n_hit", "_items", found)


def contamination(docs: DataFrame, items: DataFrame, size: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each document ``n_words``, ``n_hit`` and the benchmark ``items`` with a window of ``size`` words in it.

    An item of fewer words is one window; texts without words, nulls included,
    neither hold nor are passages. Repeated documents and items stay, and an item
    with a null id marks words but is not listed.
    """
    benchmark = Benchmark(items, size)
    return benchmark.confirm(docs.select(id_col, F.inline(F.array(benchmark.search(text_col)))))


def drop_contaminated(docs: DataFrame, items: DataFrame, size: int, text_col: str = "text") -> DataFrame:
    """The documents in which no benchmark passage occurs, as they are."""
    benchmark = Benchmark(items, size)
    searched = whole_rows(docs, benchmark.search(f"`{text_col}`")["found"].alias("found"))
    clean = benchmark.confirm(searched.where(F.size("found") > 0)).where("n_hit = 0")
    return searched.where(F.size("found") == 0).select("doc.*").union(clean.select("doc.*"))
