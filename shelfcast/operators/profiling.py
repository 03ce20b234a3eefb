"""Profiling and data-quality checks: column profiles, key candidates, coverage, panel rules."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NUMERIC = ("byte", "short", "integer", "long", "float", "double", "decimal")


def _numeric(field) -> bool:
    return field.dataType.typeName() in NUMERIC


def _long_rows(rows):
    return F.explode(F.array(*rows)).alias("r")


def profile_columns(df: DataFrame) -> DataFrame:
    """Type, null count and share, zero count and share of every top-level column, in one pass."""
    aggs = [F.count("*").alias("__rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        aggs.append((F.count_if(c == 0) if _numeric(f) else F.lit(0).cast("bigint")).alias(f"z{i}"))
    stats = df.agg(*aggs)
    rows = [
        F.struct(F.lit(f.name).alias("column"), F.lit(f.dataType.simpleString()).alias("type"),
                 F.col(f"n{i}").alias("nulls"), F.col(f"z{i}").alias("zeros"))
        for i, f in enumerate(df.schema.fields)
    ]
    long = stats.select("__rows", _long_rows(rows))
    n = F.col("__rows")
    return long.select(
        F.col("r.column").alias("column"), F.col("r.type").alias("type"), n.alias("rows"),
        F.col("r.nulls").alias("nulls"), (F.lit(100.0) * F.col("r.nulls") / n).alias("null_pct"),
        F.col("r.zeros").alias("zeros"), (F.lit(100.0) * F.col("r.zeros") / n).alias("zero_pct"))


def candidate_keys(df: DataFrame) -> DataFrame:
    """Exact distinct non-null count per column and whether the column is a key.

    Values are told apart as pairs of column and value, so what a task holds of each is
    that value alone, however wide the table is. Columns of one type share a scan.
    """
    fields = df.schema.fields
    alike: dict[str, list[int]] = {}
    for i, f in enumerate(fields):
        alike.setdefault(f.dataType.simpleString(), []).append(i)
    counts = None
    for places in alike.values():
        cells = df.select(F.inline(F.array(*[F.struct(F.lit(i).alias("place"), F.col(f"`{fields[i].name}`").alias("value")) for i in places])))
        own = cells.where(F.col("value").isNotNull()).distinct().groupBy("place").agg(F.count("*").alias("distinct"))
        counts = own if counts is None else counts.unionByName(own)
    stats = df.agg(F.count("*").alias("__rows"), *[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"n{i}") for i, f in enumerate(fields)])
    rows = [F.struct(F.lit(i).alias("place"), F.lit(f.name).alias("column"), F.col(f"n{i}").alias("nulls")) for i, f in enumerate(fields)]
    long = stats.select("__rows", _long_rows(rows)).select("__rows", "r.*").join(
        F.broadcast(counts), "place", "left")  # one row per column
    distinct = F.coalesce("distinct", F.lit(0)).cast("bigint")
    return long.select("column", distinct.alias("distinct"), ((distinct == F.col("__rows")) & (F.col("nulls") == 0)).alias("is_key"))


def feature_coverage(frames: Sequence[tuple[DataFrame, Sequence[str]]], day: str = "day") -> DataFrame:
    """First and last day each feature is non-zero, and how many features share those two days.

    ``frames`` pairs a frame with its feature columns; each frame is scanned
    once and has one row per day, or runs of days (``since`` and ``until``). The result has one row per feature, so the grouping window is small.
    """
    parts = []
    for df, features in frames:
        aggs = []
        since, until = ("since", "until") if "since" in df.columns else (day, day)
        for f in features:
            hit = F.col(f).isNotNull() & (F.col(f) != 0)
            aggs += [F.min(F.when(hit, F.col(since))).alias(f"{f}__first"), F.max(F.when(hit, F.col(until))).alias(f"{f}__last")]
        stats = df.agg(*aggs)
        rows = [F.struct(F.lit(f).alias("feature"), F.col(f"{f}__first").alias("first_day"),
                         F.col(f"{f}__last").alias("last_day")) for f in features]
        parts.append(stats.select(_long_rows(rows)).select("r.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    w = Window.partitionBy("first_day", "last_day")
    return out.select("feature", "first_day", "last_day", F.count("*").over(w).alias("group_size"))


class PanelContractError(ValueError):
    """Raised in strict mode when the panel breaks a rule."""


def validate_panel(panel: DataFrame, required: Sequence[str], keys: Sequence[str], origin: dt.date,
                   strict: bool = False) -> DataFrame:
    """Violations per rule: missing columns, nulls, duplicate keys, time index on the origin day.

    The panel has one row per day, or runs of days (``since`` and ``until``, with the
    time index of the first), which count as their days: a day is repeated as far as
    an earlier run of its series reaches. In strict mode any
    violation raises :class:`PanelContractError`.
    """
    if "since" not in panel.columns:
        panel = panel.withColumns({"since": F.col("day"), "until": F.col("day")})
    else:
        panel = panel.withColumn("day", F.col("since"))
    missing = [c for c in required if c not in panel.columns]
    present = [c for c in required if c in panel.columns]
    days = F.coalesce(F.datediff("until", "since") + 1, F.lit(1))
    null_cells = sum((F.col(c).isNull().cast("long") for c in present), F.lit(0).cast("long"))
    before = Window.partitionBy(*[k for k in keys if k != "day"]).orderBy("since", "until").rowsBetween(Window.unboundedPreceding, -1)
    repeated = F.greatest(F.datediff(F.least("until", F.max("until").over(before)), "since") + 1, F.lit(0))
    on_origin = F.lit(origin).between(F.col("since"), F.col("until"))
    stats = panel.select("*", F.when(F.max("until").over(before).isNotNull(), repeated).otherwise(0).alias("_repeated")).agg(
        F.sum(null_cells * days).alias("nulls"),
        F.coalesce(F.sum("_repeated"), F.lit(0)).alias("repeated"),
        F.countDistinct(F.when(on_origin, F.col("time_idx") + F.datediff(F.lit(origin), "since"))).alias("origin_idx"),
    )
    rows = F.array(
        F.struct(F.lit("missing_columns").alias("rule"), F.lit(len(missing)).cast("bigint").alias("violations")),
        F.struct(F.lit("null_values").alias("rule"),
                 F.coalesce(F.col("nulls"), F.lit(0)).cast("bigint").alias("violations")),
        F.struct(F.lit("duplicate_keys").alias("rule"), F.col("repeated").cast("bigint").alias("violations")),
        F.struct(F.lit("origin_index").alias("rule"), F.abs(F.col("origin_idx") - 1).cast("bigint").alias("violations")),
    )
    out = stats.select(F.inline(rows)).select("rule", "violations", (F.col("violations") == 0).alias("ok"))
    if strict:
        failed = [r["rule"] for r in out.where(~F.col("ok")).collect()]
        if failed:
            raise PanelContractError(f"panel breaks rules: {', '.join(failed)}")
    return out
