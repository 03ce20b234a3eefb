"""Exact ranks over a whole table without moving it into one task.

A window ordered over the whole table (no partition) runs in a single task.
Here the distinct values are range-partitioned across the cluster and stored
with their partition's number (range bounds are sampled, so a second pass could
draw others). Each partition is sorted and counts its rows, and a prefix sum over the per-partition
totals (one small row per partition and group) gives every value its global
position. The offsets table is small; adaptive execution broadcasts it once
its measured size is under the broadcast threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def average_rank(df: DataFrame, value: str, groups: Sequence[str] = (), out: str = "rank",
                 partitions: int | None = None, count: str | None = None) -> DataFrame:
    """Ascending 1-based rank of ``value`` within ``groups``; ties get the mean of their positions.

    Returns ``df`` with column ``out`` added. Values 10, 10, 30 rank 1.5, 1.5, 3.
    ``count`` names a column that says how many equal rows each row stands for.
    """
    groups = list(groups)
    counts = df.groupBy(*groups, value).agg((F.sum(count) if count else F.count("*")).alias("_cnt"))
    n_parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = counts.repartitionByRange(n_parts, *groups, value).withColumn("_pid", F.spark_partition_id()).checkpoint()
    w = Window.partitionBy("_pid", *groups).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_before", F.coalesce(F.sum("_cnt").over(w), F.lit(0)))
    totals = ranged.groupBy("_pid", *groups).agg(F.sum("_cnt").alias("_tot"))
    wo = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *groups, F.coalesce(F.sum("_tot").over(wo), F.lit(0)).alias("_off"))
    ranks = local.join(offsets, ["_pid", *groups]).select(
        *groups, value,
        (F.col("_off") + F.col("_before") + F.lit(1) + (F.col("_cnt") - 1) / 2.0).alias(out))
    return df.join(ranks, [*groups, value], "left")


def sorted_codes(values: DataFrame, column: str, start: int = 0, order=None,
                 partitions: int | None = None) -> DataFrame:
    """Consecutive integer codes from ``start`` for the distinct values of ``column`` in ascending ``order``.

    ``values`` must already hold each value once. ``order`` is the sort
    expression (default: the column itself). Same scheme as
    :func:`average_rank`: range partitions sorted in parallel, plus a prefix
    sum over one count per partition.
    """
    order = F.col(column) if order is None else order
    n_parts = partitions or int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = values.select(column, order.alias("_o")).repartitionByRange(n_parts, "_o").withColumn(
        "_pid", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn("_pos", F.row_number().over(Window.partitionBy("_pid").orderBy("_o")))
    totals = ranged.groupBy("_pid").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return local.join(offsets, "_pid").select(
        column, (F.col("_off") + F.col("_pos") - 1 + F.lit(start)).cast("int").alias("code"))
