"""Help for joins: keys that may hold a large share of all rows, and rows whose columns may have any name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deal_anew(df: DataFrame, key: str) -> DataFrame:
    """Let a join on the long column ``key`` shuffle ``df`` again, though it was aggregated by that key.

    Spark splits a partition that one key fills only when both sides of the join
    come straight from a shuffle. An aggregate by the join key would spare its
    side that shuffle, small as it is, and leave the hot key to one task.
    """
    return df.withColumn(key, F.col(key).bitwiseXOR(F.lit(0)))


def whole_rows(df: DataFrame, *more: Column) -> DataFrame:
    """Each row as one column ``doc``, so that no name in it meets those added beside it; ``doc.*`` gives the row back."""
    return df.select(F.struct(*[F.col(f"`{name}`") for name in df.columns]).alias("doc"), *more)
