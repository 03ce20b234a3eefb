"""Nearest vectors by inner product, through low-dimensional stable projections and a kd-tree.

One more coordinate makes all vectors equally long, so that the largest inner
product is the smallest distance. A Gaussian projection to a few dimensions
changes a squared distance by a chi-square factor, whatever the vectors are. A
kd-tree over projected vectors deals them into leaves. A query first looks into
its own leaf, then into each leaf that may still hold something nearer. In a leaf
it verifies vectors in the order of their projected distance, and stops when,
by the chi-square law, a nearer vector would almost surely have been met.
"""

from __future__ import annotations

import math
from collections import deque
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.skew import deal_anew

#: projected dimensions (even), and the chance that the stopping test keeps a true neighbour
DIMENSIONS, CONFIDENCE = 8, 0.9
#: vectors wanted in a leaf; leaves of the tree at most, and sampled vectors for each of them. A leaf that still holds
#: far more vectors than wanted is dealt into parts, which a query visits all
LEAF, LEAVES, SAMPLE = 4096, 16384, 16
#: queries that one task takes into a leaf at most, about
QUERIES = 16384
#: vectors verified between two stopping tests
STEP = 512

FOUND = "query bigint, score double, ids array<bigint>"


def chi_square_limit(share: float, dimensions: int) -> float:
    """The value that a chi-square variable of an even number of dimensions stays under with probability ``share``."""
    def below(x: float) -> float:
        return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(dimensions // 2))

    low, high = 0.0, 100.0 * dimensions
    for _ in range(80):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < share else (low, middle)
    return high


@dataclass
class Tree:
    """A kd-tree over projected vectors: its leaves' boxes, which fill the whole space."""

    length: float  # of the longest vector
    projection: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def empty(cls, size: int, length: float) -> Tree:
        """A tree for vectors of ``size`` components, without leaves yet."""
        projection = np.random.default_rng(7).standard_normal((size + 1, DIMENSIONS))
        return cls(length, projection, np.zeros(0), np.zeros(0))

    def grow(self, points: np.ndarray, leaves: int) -> Tree:
        """Cut the space into leaves that hold about as many of the projected ``points`` each."""
        boxes = deque([(points, np.full(DIMENSIONS, -np.inf), np.full(DIMENSIONS, np.inf))])
        while len(boxes) < leaves:
            points, low, high = boxes.popleft()
            axis = int(np.argmax(np.ptp(points, axis=0)))
            cut = float(np.median(points[:, axis]))
            left = points[:, axis] < cut
            if not left.any():
                boxes.append((points, low, high))
                break
            edge = np.arange(DIMENSIONS) == axis
            boxes += [(points[left], low, np.where(edge, cut, high)), (points[~left], np.where(edge, cut, low), high)]
        self.low, self.high = np.array([b[1] for b in boxes]), np.array([b[2] for b in boxes])
        return self

    def project(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        rest = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(0, self.length ** 2 - (vectors ** 2).sum(axis=1)))
        return np.column_stack([vectors, rest]) @ self.projection

    def squared_distances(self, points: np.ndarray) -> np.ndarray:
        """From each point to each leaf's box; 0 inside."""
        gap = np.maximum(0, np.maximum(self.low - points[:, None], points[:, None] - self.high))
        return (gap ** 2).sum(axis=2)


def _matrix(vectors) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _leaves(tree: Tree, k: int, query: bool):
    """Leaves of each vector: a candidate's one; a query's own, or with a bound those that may hold something nearer."""
    limit = chi_square_limit(CONFIDENCE, DIMENSIONS)

    def leaves(vectors: pa.Array, bounds: pa.Array) -> pa.Array:
        if not len(vectors):
            return pa.array([], pa.list_(pa.int32()))
        x, bound = _matrix(vectors), bounds.to_numpy(zero_copy_only=False)
        out = []
        step = max(1, (1 << 18) // max(1, len(tree.low)))  # the distances to all leaves take a few dozen megabytes
        for at in range(0, len(x), step):
            far = tree.squared_distances(tree.project(x[at: at + step], query))
            for row, best, own in zip(far, bound[at: at + step], far.argmin(axis=1)):
                rest = np.flatnonzero(row <= limit * best) if np.isfinite(best) else [own]
                out.append([int(leaf) for leaf in rest if leaf != own or not np.isfinite(best)] if query else [int(own)])
        return pa.array(out, pa.list_(pa.int32()))

    return F.arrow_udf(leaves, "array<int>")


def _verified(x: np.ndarray, vector: np.ndarray, apart: np.ndarray, whole: float, bound: float, limit: float,
              k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and places of the best ``k`` vectors that are no farther than ``bound``, in order of projected distance."""
    order = np.flatnonzero(apart <= limit * bound)
    order = order[np.argsort(apart[order])]
    least = (whole - bound) / 2 - 1e-9 * whole  # the score of a vector at the bound, and room for rounding
    scores, best, done = np.zeros(0), bound, 0
    while done < len(order) and apart[order[done]] <= limit * best:
        scores = np.append(scores, x[order[done: done + STEP]] @ vector)
        done += STEP
        if len(scores) >= k:
            last = np.partition(scores, -k)[-k]
            least, best = max(least, last), min(best, whole - 2 * last)
    top = np.flatnonzero(scores >= least)
    return scores[top], order[top]


def _verify(tree: Tree, k: int):
    """Within one leaf, the distinct vectors that may be among the best ``k`` of each query."""
    limit = chi_square_limit(CONFIDENCE, DIMENSIONS)

    def verify(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        rows: list[tuple[int, float, int]] = []
        if len(candidates) and len(queries):
            x, q = _matrix(candidates["vector"]), _matrix(queries["sought"])
            flat, asked = tree.project(x), tree.project(q, query=True)
            base = tree.length ** 2 + (q ** 2).sum(axis=1)  # squared distance = base - 2 * inner product
            bounds = queries["bound"].to_numpy()
            for at in range(0, len(q), 256):
                some = slice(at, at + 256)
                near = (flat ** 2).sum(axis=1) + (asked[some] ** 2).sum(axis=1)[:, None] - 2 * asked[some] @ flat.T
                for vector, apart, whole, query, bound in zip(
                        q[some], near, base[some], queries["query"][some].to_pylist(), bounds[some].tolist()):
                    scores, order = _verified(x, vector, apart, whole, bound, limit, k)
                    rows += zip([query] * len(order), scores.tolist(), order.tolist())
        query, score, place = zip(*rows) if rows else ((), (), ())
        return pa.table([pa.array(query, pa.int64()), pa.array(score, pa.float64()),
                         candidates["ids"].combine_chunks().take(pa.array(place, pa.int64())).cast(pa.list_(pa.int64()))], ["query", "score", "ids"])

    return verify


def usable(vector: Column) -> Column:
    """Whether a vector can be searched: not null, not zero, and no component null, infinite or not a number."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~odd & F.exists(vector, lambda x: x != 0)


def _square() -> Column:
    """The squared length of ``vector``."""
    return F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)


def nearest_vectors(vectors: DataFrame, wanted: Column, k: int, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest inner product for each row that ``wanted`` selects, itself left out.

    Returns (query_id, rank, vec_id, score), nearest first and ties to the smaller
    id; all others where there are fewer than ``k``. Unusable vectors take no part.
    An inner product needs vectors of one length, so each length is searched on its own.
    """
    rows = vectors.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), wanted.alias("wanted"))
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(
        F.max(F.sqrt(_square())).alias("length"), F.count("*").alias("count"), F.max("wanted").alias("asked"))
    # a length that no query has, or one vector only, has no results
    found = [_search(rows.where(F.size("vector") == s["size"]), s["size"], s["length"], s["count"], k)
             for s in sizes.where("asked and count > 1").collect()]
    return reduce(DataFrame.unionByName, found) if found else vectors.sparkSession.createDataFrame(
        [], "query_id bigint, rank int, vec_id bigint, score double")


def _search(rows: DataFrame, size: int, length: float, count: int, k: int) -> DataFrame:
    """Search ``count`` vectors of ``size`` components, the longest of them ``length`` long.

    Equal vectors are searched once. Of their ids the smallest ``k + 1`` suffice, as
    no query can see more.
    """
    rows = rows.withColumn("key", F.xxhash64("vector"))
    first = F.row_number().over(Window.partitionBy("key", "vector").orderBy("id"))
    distinct = rows.select("id", "key", "vector").withColumn("_at", first).where(F.col("_at") <= k + 1).groupBy(
        "key", "vector").agg(F.array_sort(F.collect_list("id")).alias("ids"))
    asked = rows.where("wanted").groupBy("key", "vector").agg(F.min("id").alias("query")).checkpoint()

    tree = Tree.empty(size, length)
    leaves = max(1, min(LEAVES, count // LEAF))

    def projected(vectors: pa.Array) -> pa.Array:
        points = tree.project(_matrix(vectors)) if len(vectors) else np.zeros((0, DIMENSIONS))
        return pa.FixedSizeListArray.from_arrays(pa.array(points.ravel()), DIMENSIONS).cast(pa.list_(pa.float64()))

    # only a few numbers of each sampled vector come to the driver
    share = min(1.0, 1.25 * SAMPLE * max(64, leaves) / count)
    sampled = distinct.where(F.pmod("key", F.lit(1 << 20)) <= int(share * (1 << 20))).limit(2 * SAMPLE * max(64, leaves))
    tree.grow(_matrix(sampled.select(F.arrow_udf(projected, "array<double>")("vector").alias("point")).toArrow()["point"]), leaves)
    place = _leaves(tree, k, query=False)("vector", F.lit(float("inf")))
    held = distinct.withColumn("leaf", F.get(place, F.lit(0))).checkpoint()

    def parts(of: DataFrame, size: int, name: str) -> DataFrame:
        """Into how many parts each leaf's rows are dealt so that each has about ``size``; one row a leaf."""
        return F.broadcast(of.groupBy("leaf").agg(F.ceil(F.count("*") / size).cast("int").alias(name)))

    vectors = parts(held, 4 * LEAF, "vector_parts")

    def visit(queries: DataFrame) -> DataFrame:
        asking = queries.select("query", F.col("vector").alias("sought"), "bound", _leaves(tree, k, query=True)("vector", "bound").alias("leaves")).checkpoint()
        going = asking.select("query", "sought", "bound", F.explode("leaves").alias("leaf"))
        groups = parts(going.select("leaf"), QUERIES, "query_parts")
        # a leaf's vectors are repeated only where its queries are too many for one task
        there = held.join(vectors, "leaf").join(groups, "leaf").select(
            "leaf", F.pmod("key", F.col("vector_parts")).cast("int").alias("part"),
            F.explode(F.sequence(F.lit(0), F.col("query_parts") - 1)).alias("turn"), "vector", "ids")
        asked = going.join(vectors, "leaf").join(groups, "leaf").select(
            "leaf", F.explode(F.sequence(F.lit(0), F.col("vector_parts") - 1)).alias("part"),
            F.pmod(F.xxhash64("query"), F.col("query_parts")).cast("int").alias("turn"), "query", "sought", "bound")
        keys = ["leaf", "part", "turn"]
        return there.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(_verify(tree, k + 1), FOUND)

    home = visit(asked.withColumn("bound", F.lit(float("inf")))).checkpoint()
    kth = home.groupBy("query").agg(F.count("*").alias("n"), F.min("score").alias("low"))
    whole = F.lit(length ** 2) + _square()
    bound = F.when(F.col("n") > k, whole - 2 * F.col("low")).otherwise(F.lit(1e300))
    further = visit(asked.join(kth, "query", "left").withColumn("bound", bound))

    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    found = home.unionByName(further).select("query", "score", F.explode("ids").alias("vec_id")).withColumn(
        "_at", F.row_number().over(best)).where(F.col("_at") <= k + 1).drop("_at")
    twins = rows.where("wanted").select("id", "key", "vector").join(deal_anew(asked, "key"), ["key", "vector"]).select(
        F.col("id").alias("query_id"), "query")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return twins.join(found, "query").where("vec_id != query_id").withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
