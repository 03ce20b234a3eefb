"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.skew import deal_anew


def label_nodes(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to ``n - 1``, the smallest node that links lead to; for graphs within one task."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while (label[label] != label).any():
            label = label[label]
        open_ = label[a] != label[b]
        a, b = a[open_], b[open_]
    return label


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest node reachable from each linked node, as (``node``, ``root``).

    Links are rewritten until every node points straight at its root: first each
    node hands its larger neighbours to its smallest one, then its smaller ones.
    The number of rounds grows with the logarithm of the longest path. Each round
    aggregates before it shuffles and joins without gathering a node's neighbours,
    so a node with very many of them is no burden to one task.
    """
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct().checkpoint()
    while True:
        # larger neighbours, and the node itself, go to the smallest neighbour
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(deal_anew(low, "u"), "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        # smaller neighbours go to the smallest of them
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(deal_anew(low, "u"), "u")
        new = (small.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
               .unionByName(low.select("u", F.col("m").alias("v"))).where("u != v").distinct().checkpoint())
        # finished when each node has one link and no root has one itself
        roots = new.select(F.col("v").alias("u")).distinct()
        many = new.groupBy("u").count().where("count > 1").select("u")
        if many.unionByName(new.join(roots, "u", "left_semi").select("u")).isEmpty():
            return new.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
                roots.select(F.col("u").alias("node"), F.col("u").alias("root")))
        edges = new
