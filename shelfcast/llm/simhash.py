"""Near-duplicate texts by SimHash fingerprints, compared in bit-sliced blocks.

A fingerprint has one bit for each bit that most of a text's word shingles set
in their hashes. Two fingerprints within a few bits of each other agree on at
least one of their bands, so only fingerprints that share a band are compared.
There, blocks of 64 fingerprints are stored as vertical bit planes: one machine
word holds the same bit of all 64. The distances of a query to the whole block
are counted at once, with carries between words that hold the counters' bits,
and a block is given up as soon as all its counters are past the radius.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.components import connected_components, label_nodes
from shelfcast.llm.skew import deal_anew, whole_rows
from shelfcast.llm.words import ramp

BITS = 64
#: most fingerprints of a band value that one comparison task takes; larger groups are cut into pairs of parts
PART = 8192
#: hashes turned into bits at a time
SLAB = 1 << 15

_U = np.uint64
_ALL = _U(0xFFFFFFFFFFFFFFFF)


def shingle_hashes(text: str, size: int) -> list[int]:
    """XXH64 (seed 42) of each run of ``size`` words, lower-cased A to Z; of all words when there are fewer."""
    from xxhash import xxh64_intdigest

    words = text.encode().lower().split()
    if not words:
        return []
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-size].tolist()]
    return [xxh64_intdigest(line[a:b - 1], 42) for a, b in zip(starts, ends[min(size, len(words)) - 1:].tolist())]


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For consecutive groups of hashes, the bits set in more than half of each; 0 for an empty group."""
    ones = np.zeros((len(counts) + 1, BITS), dtype=np.int64)
    owner = np.repeat(np.arange(len(counts)), counts)
    for at in range(0, len(hashes), SLAB):
        bits = np.unpackbits(hashes[at: at + SLAB].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        first = np.flatnonzero(np.diff(owner[at: at + SLAB], prepend=-1))
        ones[owner[at: at + SLAB][first]] += np.add.reduceat(bits, first, axis=0, dtype=np.int64)
    return np.packbits(ones[:-1] * 2 > counts[:, None], axis=1, bitorder="little").view("<u8").ravel()


def fingerprints(size: int):
    """A function from a text column to its 64-bit fingerprint; null and wordless texts have fingerprint zero."""

    @F.arrow_udf("bigint")
    def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            out, held, counts, kept = [], [], [], 0
            for text in texts:
                own = np.array(shingle_hashes(text.as_py() or "", size), dtype=np.uint64)
                held.append(own)
                counts.append(len(own))
                kept += len(own)
                if kept > 8 * SLAB:
                    out.append(majority_bits(np.concatenate(held), np.array(counts)))
                    held, counts, kept = [], [], 0
            if counts:
                out.append(majority_bits(np.concatenate(held), np.array(counts)))
            yield pa.array(np.concatenate(out).view(np.int64) if out else [], pa.int64())

    return fingerprint


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Blocks of 64 values as planes: word ``[k, b]`` holds bit ``k`` of each value of block ``b``."""
    blocks = -(-len(values) // BITS)
    padded = np.zeros(blocks * BITS, dtype="<u8")
    padded[:len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    upright = np.ascontiguousarray(bits.reshape(blocks, BITS, BITS).transpose(2, 0, 1))
    return np.packbits(upright, axis=2, bitorder="little").view("<u8")[..., 0]


def near_masks(queries: np.ndarray, planes: np.ndarray, block: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Compare ``queries[i]`` with all of ``block[i]``: the comparisons that found any, and a mask of those within ``radius``.

    The counters are words too: ``count[j]`` holds bit ``j`` of 64 distances. They
    start so that going past the radius overflows them, and an overflow stays.
    """
    width = (radius + 1).bit_length()
    start = (1 << width) - radius - 1
    index = np.arange(len(queries))
    count = [np.full(len(queries), _ALL if (start >> j) & 1 else _U(0)) for j in range(width)]
    past = np.zeros(len(queries), dtype=np.uint64)
    for k in range(BITS):
        carry = planes[k][block] ^ (_U(0) - ((queries >> _U(k)) & _U(1)))
        for j in range(width):
            count[j], carry = count[j] ^ carry, count[j] & carry
        past |= carry
        if k % 8 == 7:
            open_ = np.flatnonzero(past != _ALL)
            if len(open_) < 0.8 * len(past):
                index, queries, block, past = index[open_], queries[open_], block[open_], past[open_]
                count = [c[open_] for c in count]
    open_ = past != _ALL
    return index[open_], ~past[open_]


def near_links(values: np.ndarray, group: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links, as pairs of positions, that connect what chains of values within ``radius`` connect in each group.

    ``group`` is sorted. Each value is linked to the first one that it is
    connected with, so links never outnumber values.
    """
    edges = np.flatnonzero(np.diff(group, prepend=group[:1] - 1, append=group[-1:] + 1))
    sizes = np.diff(edges)
    label = np.arange(len(values))
    several = np.flatnonzero(sizes > 1)
    # lay the groups out so that each starts a new block of 64
    blocks = -(-sizes[several] // BITS)
    block_from = np.concatenate([[0], np.cumsum(blocks)])
    member = np.repeat(edges[several], sizes[several]) + ramp(sizes[several])
    place = np.repeat(block_from[:-1] * BITS, sizes[several]) + ramp(sizes[several])
    slots = np.full(block_from[-1] * BITS, -1)
    slots[place] = member
    planes = bit_planes(np.where(slots < 0, _U(0), values[slots]))
    # every member meets the blocks from its own on
    meets = np.repeat(block_from[1:], sizes[several]) - place // BITS
    ends = np.cumsum(meets)
    at = 0
    while at < len(member):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + SLAB, side="right")))
        who = np.repeat(np.arange(at, to), meets[at:to])
        block = place[who] // BITS + ramp(meets[at:to])
        found, mask = near_masks(values[member[who]], planes, block, radius)
        hit, bit = np.nonzero(np.unpackbits(mask.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        a, b = member[who[found[hit]]], slots[block[found[hit]] * BITS + bit]
        good = (b >= 0) & (a != b)
        a, b = a[good], b[good]
        if len(a):
            nodes, both = np.unique(np.concatenate([label[a], label[b]]), return_inverse=True)
            root = nodes[label_nodes(len(nodes), both[:len(a)], both[len(a):])]
            moved = np.arange(len(values))
            moved[nodes] = root
            label = moved[label]
        at = to
    linked = np.flatnonzero(label != np.arange(len(label)))
    return linked, label[linked]


def link_cells(radius: int):
    """A function over partitions of (cell, fingerprint) sorted by cell that gives the links within each cell."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, values = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)

        def linked(cells: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            a, b = near_links(values.view(np.uint64), cells, radius)
            return pa.RecordBatch.from_arrays([pa.array(values[a]), pa.array(values[b])], ["a", "b"])

        for batch in batches:
            cells = np.concatenate([cells, batch.column(0).to_numpy()])
            values = np.concatenate([values, batch.column(1).to_numpy()])
            whole = int(np.searchsorted(cells, cells[-1])) if len(cells) else 0  # the last cell may go on
            if whole:
                yield linked(cells[:whole], values[:whole])
                cells, values = cells[whole:], values[whole:]
        if len(cells):
            yield linked(cells, values)

    return links


def comparison_cells(prints: DataFrame, radius: int) -> DataFrame:
    """Deal distinct fingerprints into cells so that any two within ``radius`` bits meet in one.

    Of ``radius + 1`` bands one must be equal, so a cell is a band's value. A value
    shared by more than PART fingerprints is cut into parts, and each pair of
    parts is a cell.
    """
    cuts = [round(i * BITS / (radius + 1)) for i in range(radius + 2)]
    bands = F.array(*[F.xxhash64(F.lit(i), F.shiftleft(F.shiftrightunsigned("fingerprint", a), BITS - b + a))
                      for i, (a, b) in enumerate(zip(cuts, cuts[1:]))])
    keyed = prints.select("fingerprint", F.explode(bands).alias("band"))
    # at most one row for each PART rows of a band, and for each value that a band can take
    large = keyed.groupBy("band").count().where(F.col("count") > PART).select(
        "band", F.ceil(F.col("count") / PART).cast("int").alias("parts"))
    dealt = keyed.join(F.broadcast(large), "band", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    met = dealt.select("band", "fingerprint", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    return met.select(F.xxhash64("band", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), "fingerprint")


def near_duplicates(docs: DataFrame, shingle: int, radius: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's ``fingerprint`` and ``component_id``, the smallest id that links of at most ``radius`` bits lead to.

    Returns the id column and these two. Texts without words, nulls included,
    have fingerprint zero and are linked like any others. Repeated rows stay, and
    rows with a null id are linked but never name a component that has other ids.
    """
    prints = docs.select(F.col(id_col), fingerprints(shingle)(text_col).alias("fingerprint")).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min(id_col).alias("_first")).checkpoint()
    cells = comparison_cells(distinct, radius).repartition("cell").sortWithinPartitions("cell")
    links = cells.mapInArrow(link_cells(radius), "a bigint, b bigint")
    roots = connected_components(links)
    rooted = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "_first", F.coalesce("root", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("_first").alias("component_id"))
    classes = rooted.join(deal_anew(smallest, "root"), "root").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select(id_col, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int, radius: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each near-duplicate class, the one with the smallest id; of rows with one id, one stays.

    Rows with a null id cannot be told apart, so all of them stay.
    """
    classes = near_duplicates(docs, shingle, radius, id_col, text_col)
    gone = classes.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).cast("string").alias("key"))
    # a row without an id gets a key of its own, so such rows neither meet nor go
    key = F.coalesce(F.col(f"`{id_col}`").cast("string"), F.concat(F.lit("row "), F.monotonically_increasing_id().cast("string")))
    again = F.row_number().over(Window.partitionBy("key").orderBy("key"))  # on the join's own order
    return whole_rows(docs, key.alias("key")).join(gone, "key", "left_anti").withColumn("again", again).where("again = 1").select("doc.*")
