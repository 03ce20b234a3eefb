"""Cut a corpus into a fixed number of shards of nearly equal bytes, equal texts staying together.

Texts are gathered by their hash in a fixed number of bins. A bin is never cut, so
equal texts share a shard and the list of sizes to partition has the same length for
any corpus. The order of the bins is free: they are laid out so that the large ones
are spread evenly and small ones lie between them. The smallest capacity with which
shards, filled one after the other, hold all bins in that order is found by binary
search, and the shards are cut there. A bin above a shard's fair share has a shard to
itself.
"""

from __future__ import annotations

from heapq import heapify, heapreplace

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BINS = 1 << 16


def greedy_cuts(sizes: np.ndarray, shards: int, capacity: int) -> list[int]:
    """Index at which each shard ends when shards are filled in order, each up to ``capacity``."""
    total = np.concatenate([[0], np.cumsum(sizes)])
    ends, taken = [], 0
    for _ in range(shards):
        ends.append(int(np.searchsorted(total, taken + capacity, side="right")) - 1)
        taken = int(total[ends[-1]])
    return ends


def minimax_cuts(sizes: np.ndarray, shards: int) -> list[int]:
    """The ``shards - 1`` cuts of the contiguous partition whose largest part is smallest."""
    low, high = 0, int(sizes.sum())
    while low < high:
        middle = (low + high) // 2
        if greedy_cuts(sizes, shards, middle)[-1] == len(sizes):
            high = middle
        else:
            low = middle + 1
    return greedy_cuts(sizes, shards, low)[:-1]


def spread(sizes: np.ndarray, stretches: int) -> np.ndarray:
    """An order of the bins in which ``stretches`` equal stretches hold about as much each.

    The largest bin comes first; each further one joins the stretch that holds least.
    """
    held = [(0, stretch) for stretch in range(stretches)]
    heapify(held)
    stretch_of = np.zeros(len(sizes), dtype=np.int64)
    order = np.argsort(-sizes, kind="stable")
    for bin_, size in zip(order.tolist(), sizes[order].tolist()):
        total, stretch_of[bin_] = held[0]
        heapreplace(held, (total + size, held[0][1]))
    return order[np.argsort(stretch_of[order], kind="stable")]


def deal_bins(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each bin."""
    shard_of, rest, left = np.zeros(len(sizes), dtype=np.int64), sizes.copy(), shards
    while left > 1 and rest.max() * left > rest.sum():
        left -= 1
        shard_of[rest.argmax()] = left
        rest[rest.argmax()] = 0
    own = shard_of == 0
    order = np.flatnonzero(own)[spread(rest[own], left)]
    shard_of[order] = np.searchsorted(minimax_cuts(rest[order], left), np.arange(len(order)), side="right")
    return shard_of


def _position(df: DataFrame, shard: str, order: Column) -> DataFrame:
    """Add ``slot``, a number from 0 without gaps within each shard.

    Rows of a shard are dealt into cells by hash, so that numbering needs no
    shard, and no group of equal texts, in one task; the cells' row counts,
    summed in order, say where each cell's numbers begin.
    """
    rows = df.withColumn("_cell", F.pmod(F.xxhash64(order), F.lit(BINS)))
    counts = rows.groupBy(shard, "_cell").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(shard).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(shard, "_cell", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_from"))
    within = F.row_number().over(Window.partitionBy(shard, "_cell").orderBy(order))
    return (rows.withColumn("_at", within).join(starts, [shard, "_cell"])
            .withColumn("slot", F.col("_from") + F.col("_at") - 1).drop("_cell", "_at", "_from"))


def shard_texts(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Assign every row a shard from 0 to ``shards - 1`` and a slot within it.

    Returns the id, ``size`` (UTF-8 bytes plus one for a separator),
    ``text_crc32``, ``shard`` and ``slot``. A null text counts as empty. Repeated
    rows and null ids are rows like any others. With few or very uneven texts,
    later shards may stay empty: one group of equal texts is never cut.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    # only sizes and hashes go on, so the texts are read once and never shuffled
    rows = docs.select(
        F.col(id_col), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(text), 48).cast("int").alias("_bin")).checkpoint()
    sizes = np.zeros(BINS, dtype=np.int64)
    for bin_, size in rows.groupBy("_bin").agg(F.sum("size")).collect():  # at most BINS rows
        sizes[bin_] = size
    dealt = docs.sparkSession.createDataFrame(list(enumerate(deal_bins(sizes, shards).tolist())), "_bin int, shard int")
    placed = rows.join(F.broadcast(dealt), "_bin").drop("_bin")  # BINS rows of two numbers
    return _position(placed, "shard", F.col(id_col)).select(
        id_col, "size", "text_crc32", "shard", "slot")
