"""Rank documents for many queries at once by the terms they share.

The terms of a block of queries make up a small vocabulary. Documents are read
once and kept as counts over it. Their term impacts fill dense tiles that a
matrix product weighs for all queries together. Every score is a sum of whole
numbers; a product covers so few terms that its sums stay below 2^53, where
double precision is exact, and the sums of several products are added as
integers. So equal scores are equal, and ties go by document id.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: terms and documents of a tile
TERMS, DOCS = 1024, 1024
#: most queries, and most terms over all of them, of a block (or one query, however long); each block is a pass over the documents
QUERIES, BLOCK_TERMS = 512, 1 << 15
#: partial sums stay below this
EXACT = 1 << 53
#: no term impact is above this: it nears 1,000,000 for a term that fills a document
TOP_IMPACT = 1_000_000
#: the best rows of so many groups of tasks are picked before they meet
GROUPS = 64

#: letters and digits, A to Z as small letters; bytes beyond ASCII stay, all others separate terms
_FOLD = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def terms(text: str | None) -> list[bytes]:
    """The terms of a text, repeats included."""
    return (text or "").encode().translate(_FOLD).split()


def _term_lists(texts: pa.Array) -> pa.Array:
    return pa.array([sorted(set(terms(t.as_py()))) for t in texts], pa.list_(pa.binary()))


def _count(vocabulary: dict[bytes, int]):
    """Reduce documents to their length in terms and the counts of vocabulary terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, found, counts = [], [], []
            for text in batch.column("text"):
                words = terms(text.as_py())
                own = [(vocabulary[w], n) for w, n in Counter(words).items() if w in vocabulary]
                lengths.append(len(words))
                found.append(np.array([t for t, _ in own], "<i4").tobytes())
                counts.append(np.array([n for _, n in own], "<i4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(lengths, pa.int64()), pa.array(found, pa.binary()), pa.array(counts, pa.binary())],
                ["id", "n_terms", "terms", "counts"])

    return count


def _unpack(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all rows, and how many each row has."""
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), "<i4"), np.array([len(r) // 4 for r in rows], np.int64)


def _document_counts(size: int):
    """For each term the documents of a task that hold it; -1 counts documents with terms and -2 all their terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, docs, total = np.zeros(size, np.int64), 0, 0
        for batch in batches:
            held += np.bincount(_unpack(batch.column("terms"))[0], minlength=size)
            lengths = batch.column("n_terms").to_numpy()
            docs, total = docs + int((lengths > 0).sum()), total + int(lengths.sum())
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(some, [-1, -2]).astype(np.int32)),
                                          pa.array(np.append(held[some], [docs, total]))], ["term", "n"])

    return count


class _Best:
    """The ``k`` best (score, id) of each query so far, ties by smaller id."""

    def __init__(self, k: int):
        self.k = k
        self.query = np.zeros(0, np.int32)
        self.score, self.id, self.unnamed = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)

    def add(self, scores: np.ndarray, ids: np.ndarray, unnamed: np.ndarray) -> None:
        """Take in a tile of scores, documents by queries."""
        at = max(0, len(scores) - self.k)
        bar = np.maximum(np.partition(scores, at, axis=0)[at], 1)  # ties with the last of the tile's best pass as well
        doc, query = np.nonzero(scores >= bar)
        columns = [np.concatenate(pair) for pair in (
            (self.query, query.astype(np.int32)), (self.score, scores[doc, query]), (self.id, ids[doc]), (self.unnamed, unnamed[doc]))]
        order = np.lexsort((columns[2], columns[3], -columns[1], columns[0]))
        query = columns[0][order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        self.query, self.score, self.id, self.unnamed = (c[order[rank < self.k]] for c in columns)


def _rank(weights: np.ndarray, queries: list[np.ndarray], docs: int, total: int, k: int):
    """Score documents, given as counts, for all queries of a block and keep each query's ``k`` best."""
    width = min(TERMS, max(1, (EXACT - 1) // (TOP_IMPACT * max(1, int(weights.max(initial=0))))))

    def weight_tile(low: int) -> np.ndarray:
        tile = np.zeros((min(width, len(weights) - low), len(queries)))
        for column, own in enumerate(queries):
            own = own[(own >= low) & (own < low + width)]
            tile[own - low, column] = weights[own]
        return tile

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, tiles = _Best(k), [(low, weight_tile(low)) for low in range(0, len(weights), width)]
        for batch in batches:
            for at in range(0, batch.num_rows, DOCS):
                part = batch.slice(at, DOCS)
                term, sizes = _unpack(part.column("terms"))
                count = _unpack(part.column("counts"))[0].astype(np.int64)
                doc = np.repeat(np.arange(part.num_rows), sizes)
                length = 10 + 90 * docs * part.column("n_terms").to_numpy() // max(1, total)
                impact = 1_000_000_000 * count // (1000 * count + 8 * length[doc])
                scores = np.zeros((part.num_rows, len(queries)), np.int64)
                for low, tile in tiles:
                    inside = (term >= low) & (term < low + len(tile))
                    dense = np.zeros((part.num_rows, len(tile)))
                    dense[doc[inside], term[inside] - low] = impact[inside]
                    scores += (dense @ tile).astype(np.int64)
                ids = part.column("id")
                best.add(scores, ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False))
        yield pa.RecordBatch.from_arrays(
            [pa.array(best.query), pa.array(best.id, mask=best.unnamed), pa.array(best.score)], ["query", "id", "score"])

    return rank


def _blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[tuple[list, list[list[bytes]]]]:
    """Queries and their terms, in blocks; the driver holds one block at a time."""
    lists = F.arrow_udf(_term_lists, "array<binary>")(text_col)
    rows = items.select(F.col(id_col).alias("item"), lists.alias("terms")).groupBy("item").agg(
        F.array_distinct(F.flatten(F.collect_set("terms"))).alias("terms")).where(F.size("terms") > 0)
    ids, held, size = [], [], 0
    for row in rows.toLocalIterator():
        if ids and (len(ids) == QUERIES or size + len(row["terms"]) > BLOCK_TERMS):
            yield ids, held
            ids, held, size = [], [], 0
        ids.append(row["item"])
        held.append([bytes(t) for t in row["terms"]])
        size += len(held[-1])
    if ids:
        yield ids, held


def rank_documents(docs: DataFrame, items: DataFrame, k: int, id_col: str = "doc_id", item_col: str = "item_id",
                   text_col: str = "text") -> DataFrame:
    """The ``k`` documents with the highest score above 0 for each item: item, ``rank`` from 1, document and ``score``.

    Terms are runs of letters, digits and characters beyond ASCII, compared
    without case from A to Z. With N documents that have terms, L terms in all of
    them, n in one, df documents holding a term and tf places of it in one, a term
    weighs w = floor(1000 ln((2N + 2) / (2 df + 1))), a document's length counts as
    m = 10 + 90 n N div L, and the score sums w * (10^9 tf div (1000 tf + 8 m)) over the
    item's terms. Items that share an id are one item with the terms of all, and
    one without terms has no rows. Repeated documents are ranked each; equal
    scores go by document id, a null id last.
    """
    spark, none = docs.sparkSession, F.lit(0).cast("long")
    ranked = items.limit(0).select(item_col, F.lit(0).alias("rank"), none.alias(id_col), none.alias("score"))
    for ids, held in _blocks(items, item_col, text_col):
        vocabulary = {term: i for i, term in enumerate(sorted(set().union(*held)))}
        counted = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
            _count(vocabulary), "id bigint, n_terms bigint, terms binary, counts binary").checkpoint()
        totals = dict(counted.mapInArrow(_document_counts(len(vocabulary)), "term int, n bigint").groupBy("term").agg(
            F.sum("n")).collect())  # a row for each term of the block at most
        n_docs, total = totals.pop(-1, 0), totals.pop(-2, 0)
        weights = np.zeros(len(vocabulary), np.int64)
        for term, holding in totals.items():
            weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding + 1)))
        queries = [np.array([vocabulary[t] for t in own], np.int64) for own in held]
        best = counted.mapInArrow(_rank(weights, queries, n_docs, total, k), "query int, id bigint, score bigint")
        best = best.withColumn("group", F.spark_partition_id() % GROUPS)
        for keys in (["query", "group"], ["query"]):
            order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc_nulls_last("id"))
            best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        names = spark.createDataFrame(list(enumerate(ids)), items.select(F.lit(0).alias("query"), item_col).schema)
        rows = best.join(F.broadcast(names), "query").select(item_col, "rank", F.col("id").alias(id_col), "score")
        ranked = ranked.unionByName(rows.checkpoint())
    return ranked
