"""Forecast frames, training samples, label codes, the naive forecast and backtests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.ranking import sorted_codes
from shelfcast.operators.panel import spread_evenly

# Quantile levels forecast for every series and day, by quantile index 0..6.
QUANTILES = (0.02, 0.1, 0.25, 0.5, 0.75, 0.9, 0.98)
HORIZON = 90
HISTORY = 380
MIN_HISTORY = 190
STRIDE = 7


class OriginIndexError(ValueError):
    """The forecast origin day does not have exactly one time index."""


def forecast_frame(panel: DataFrame, future: DataFrame, origin: dt.date, history: int = HISTORY,
                   horizon: int = HORIZON) -> DataFrame:
    """History and horizon rows around ``origin``; future demand is 0.

    ``future`` is the spine (variant, day, time_idx) beyond the panel. The
    origin's time index is checked to be unique before the frame is returned.
    """
    lo, hi = origin - dt.timedelta(days=history), origin + dt.timedelta(days=horizon)
    past = panel.where((F.col("day") > F.lit(lo)) & (F.col("day") <= F.lit(origin))).select(
        "variant_id", "day", "time_idx", "net_units")
    ahead = future.where((F.col("day") > F.lit(origin)) & (F.col("day") <= F.lit(hi))).select(
        "variant_id", "day", "time_idx", F.lit(0.0).alias("net_units"))
    # one aggregate row: the smallest and largest time index on the origin day
    lo_idx, hi_idx = past.where(F.col("day") == F.lit(origin)).agg(F.min("time_idx"), F.max("time_idx")).first()
    if lo_idx is None or lo_idx != hi_idx:
        raise OriginIndexError(f"origin {origin} has time indexes from {lo_idx} to {hi_idx}")
    idx = [lo_idx]
    part = F.when(F.col("day") <= F.lit(origin), F.lit("history")).otherwise(F.lit("horizon"))
    return past.unionByName(ahead).select(
        "variant_id", "day", part.alias("part"), "time_idx", F.lit(idx[0]).alias("origin_idx"), "net_units")


def training_windows(series: DataFrame, history: int = HISTORY, min_history: int = MIN_HISTORY,
                     horizon: int = HORIZON, stride: int = STRIDE) -> DataFrame:
    """Sliding (history, target) samples per series; the last horizon is the validation sample.

    Target starts step back from the validation start by ``stride`` days.
    Each series is gathered into one day-ordered array (its length is bounded
    by the panel's day range), and samples are array slices of it.
    """
    per = series.groupBy("variant_id").agg(
        F.array_sort(F.collect_list(F.struct("day", "net_units"))).alias("_s"))
    per = per.select("variant_id", F.col("_s.day").alias("_d"), F.col("_s.net_units").alias("_v"),
                     F.size("_s").alias("_n"))
    # validation target starts at index n - horizon; training targets end before it
    per = per.where(F.col("_n") >= min_history + horizon)
    k = F.explode(F.sequence(F.lit(0), F.floor((F.col("_n") - horizon - min_history) / stride).cast("int")))
    samples = per.select("variant_id", "_d", "_v", "_n", k.alias("_k"))
    t0 = F.col("_n") - horizon - F.col("_k") * stride  # 0-based index of the target start
    samples = samples.select("*", t0.alias("_t0"))
    length = F.least(F.lit(history), F.col("_t0"))
    is_val = F.col("_k") == 0
    # a training sample's targets must end before the validation targets begin
    ok = is_val | (F.col("_t0") + horizon <= F.col("_n") - horizon)
    samples = samples.where(ok & (length >= min_history))
    return samples.select(
        "variant_id",
        F.element_at("_d", F.col("_t0") + 1).alias("target_start"),
        length.cast("int").alias("history_days"),
        F.slice("_v", F.col("_t0") - length + 1, length).alias("history"),
        F.slice("_v", F.col("_t0") + 1, F.lit(horizon)).alias("target"),
        F.when(is_val, F.lit("validation")).otherwise(F.lit("train")).alias("split"),
    )


def encode_labels(rows: DataFrame, column: str, train_mask, key: str = "variant_id") -> DataFrame:
    """Codes from 1 for the values seen in training rows (binary order); unseen and null get 0."""
    vocab = rows.where(train_mask & F.col(column).isNotNull()).select(column).distinct()
    codes = sorted_codes(vocab, column, start=1, order=F.col(column).cast("binary")).withColumnRenamed("code", "_c")
    return rows.join(codes, column, "left").select(key, column, F.coalesce("_c", F.lit(0)).cast("int").alias("code"))


def naive_forecast(routed: DataFrame, last: dt.date, horizon: int = HORIZON) -> DataFrame:
    """The 7-day mean at the origin for every horizon day and quantile of naive series, with the actual demand.

    ``routed`` are rows of ``route_series`` with ``ahead`` for the horizon; the
    actual is null after ``last``, the last day that is known. ``median`` repeats the
    day's middle quantile on each row, so that days can be chosen by it without meeting.
    """
    series = spread_evenly(routed.where("segment = 'naive'").select("origin", "variant_id", "level", "ahead"))
    naive = series.select(
        "origin", "variant_id", F.col("level").alias("value"), F.map_from_entries("ahead").alias("sold"),
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    day = F.date_add("origin", F.col("step"))
    # actuals are looked up per day, before the quantiles multiply the rows
    days = naive.select("origin", "variant_id", day.alias("day"), "step", "value", F.when(
        day <= F.lit(last), F.coalesce(F.element_at("sold", day), F.lit(0.0))).alias("actual"))
    quantiles = F.explode(F.sequence(F.lit(0), F.lit(len(QUANTILES) - 1))).alias("quantile")
    return days.select("origin", "variant_id", "day", quantiles, "step", "value", "actual", F.col("value").alias("median"))


def month_starts(start: dt.date, end: dt.date) -> list[dt.date]:
    out, d = [], start.replace(day=1)
    while d <= end:
        out.append(d)
        d = (d.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return out
