"""Per-series demand statistics, routing into model segments, ranks and roll-ups.

Every statistic is a built-in aggregate or window over one series (partition
by variant), so a series' rows meet in one task only when that series is
processed, and the series length is bounded by the statistics window.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.ranking import average_rank

STATS_DAYS = 120
SEASON_PERIOD = 7


def window_rows(panel: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    return panel.where((F.col("day") >= F.lit(start)) & (F.col("day") <= F.lit(end)))


def trimmed(rows: DataFrame, keys: Sequence[str], value: str = "net_units") -> DataFrame:
    """Rows of each series from its first positive value on."""
    w = Window.partitionBy(*keys)
    first = F.min(F.when(F.col(value) > 0, F.col("day"))).over(w)
    return rows.select("*", first.alias("_first")).where(F.col("day") >= F.col("_first")).drop("_first")


def iqr_filtered(rows: DataFrame, keys: Sequence[str], value: str = "net_units") -> DataFrame:
    """Rows whose value lies within 1.5 IQR of the series' interpolated quartiles (inclusive)."""
    w = Window.partitionBy(*keys)
    q1 = F.percentile(F.col(value), 0.25).over(w)
    q3 = F.percentile(F.col(value), 0.75).over(w)
    r = rows.select("*", q1.alias("_q1"), q3.alias("_q3"))
    iqr = F.col("_q3") - F.col("_q1")
    keep = (F.col(value) >= F.col("_q1") - 1.5 * iqr) & (F.col(value) <= F.col("_q3") + 1.5 * iqr)
    return r.where(keep).drop("_q1", "_q3")


def _volatility(mean: Column, sd: Column, n: Column) -> Column:
    return F.when((mean == 0) | mean.isNull() | (n < 2), F.lit(0.0)).otherwise(100.0 * sd / mean)


def series_statistics(rows: DataFrame, keys: Sequence[str] = ("variant_id",), value: str = "net_units",
                      seasonality: bool = True) -> DataFrame:
    """Zero share, volatility, detrended volatility and weekly seasonality per series.

    ``rows`` are one window of a dense daily series per key. Series that never
    sell have zero share 100 and the other statistics 0 (seasonality -1).
    """
    keys = list(keys)
    all_keys = rows.select(*keys).distinct()
    t = trimmed(rows, keys, value)
    zero = t.groupBy(*keys).agg(
        (100.0 * F.avg((F.col(value) == 0).cast("double"))).alias("zero_share"))
    f = iqr_filtered(t, keys, value)
    pos = F.row_number().over(Window.partitionBy(*keys).orderBy("day")) - 1
    f = f.select(*keys, "day", F.col(value).alias("_y"), pos.cast("double").alias("_x"))
    resid_var = F.var_pop("_y") - F.when(F.var_pop("_x") > 0, F.covar_pop("_x", "_y") ** 2 / F.var_pop("_x")
                                          ).otherwise(F.lit(0.0))
    vol = f.groupBy(*keys).agg(
        F.avg("_y").alias("_mean"), F.stddev_samp("_y").alias("_sd"), F.count("*").alias("_n"),
        F.sqrt(F.greatest(resid_var, F.lit(0.0))).alias("_rsd"))
    vol = vol.select(
        *keys,
        _volatility(F.col("_mean"), F.col("_sd"), F.col("_n")).alias("volatility"),
        F.when((F.col("_mean") == 0) | F.col("_mean").isNull(), F.lit(0.0))
        .otherwise(100.0 * F.col("_rsd") / F.col("_mean")).alias("detrended_volatility"))
    out = all_keys.join(zero, keys, "left").join(vol, keys, "left")
    out = out.select(
        *keys,
        F.coalesce("zero_share", F.lit(100.0)).alias("zero_share"),
        F.coalesce("volatility", F.lit(0.0)).alias("volatility"),
        F.coalesce("detrended_volatility", F.lit(0.0)).alias("detrended_volatility"))
    if seasonality:
        whole = t.select(*keys, F.col(value).alias("_y"), pos.alias("_x"))
        out = out.join(weekly_seasonality(whole, keys), keys, "left").withColumn(
            "seasonality", F.coalesce("seasonality", F.lit(-1.0)))
    return out


def weekly_seasonality(f: DataFrame, keys: list[str], period: int = SEASON_PERIOD) -> DataFrame:
    """Median of the classical additive seasonal component of each series.

    ``f`` has the values ``_y`` at positions ``_x`` (0-based). The
    trend is the centred moving average of ``period`` values (odd period), the
    seasonal figure of a phase is the mean detrended value at that phase, the
    figures are centred to mean 0 and repeated over the series. Series with
    fewer than two periods give null.
    """
    half = period // 2
    w = Window.partitionBy(*keys).orderBy("_x")
    n = F.count("*").over(Window.partitionBy(*keys))
    ma = F.avg("_y").over(w.rowsBetween(-half, half))
    rows = f.select(*keys, "_x", "_y", n.alias("_n"), ma.alias("_ma"))
    rows = rows.where(F.col("_n") >= 2 * period)
    phase = (F.col("_x") % period).cast("int")
    valid = (F.col("_x") >= half) & (F.col("_x") <= F.col("_n") - 1 - half)
    detr = rows.where(valid).groupBy(*keys, phase.alias("_p")).agg(F.avg(F.col("_y") - F.col("_ma")).alias("_s"))
    centred = detr.select(*keys, "_p", (F.col("_s") - F.avg("_s").over(Window.partitionBy(*keys))).alias("_season"))
    tiled = rows.select(*keys, phase.alias("_p")).join(centred, [*keys, "_p"])
    return tiled.groupBy(*keys).agg(F.percentile("_season", 0.5).alias("seasonality"))


def importance_scores(series: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """``series`` with list-price revenue and averaged-tie ranks scaled by the series count.

    ``series`` has one row each, with ``units``, ``list_price`` and any other columns.
    Many series share both figures: each pair of units and revenue is ranked once,
    and the series meet the ranked pairs in a single join.
    """
    groups = list(groups)
    series = series.withColumn("revenue", F.col("units") * F.col("list_price"))
    pairs = series.groupBy(*groups, "units", "revenue").agg(F.count("*").alias("_series")).checkpoint()
    ranked = average_rank(pairs, "units", groups, out="_ur", count="_series")
    ranked = average_rank(ranked, "revenue", groups, out="_rr", count="_series")
    counts = pairs.groupBy(*groups).agg(F.sum("_series").alias("_n"))
    ranked = ranked.join(counts, groups) if groups else ranked.crossJoin(F.broadcast(counts))
    ranked = ranked.select(
        *groups, F.col("units").alias("_units"), F.col("revenue").alias("_revenue"),
        (F.col("_ur") / F.col("_n")).alias("unit_rank"), (F.col("_rr") / F.col("_n")).alias("revenue_rank"))
    # a series without a price has a rank by units only
    same = F.col("units").eqNullSafe(F.col("_units")) & F.col("revenue").eqNullSafe(F.col("_revenue"))
    for g in groups:
        ranked = ranked.withColumnRenamed(g, f"_by_{g}")
        same = same & (F.col(g) == F.col(f"_by_{g}"))
    return series.join(ranked, same, "left").select(
        *series.columns, "unit_rank", "revenue_rank", ((F.col("unit_rank") + F.col("revenue_rank")) / 2).alias("score"))


def sold_series(rows: DataFrame) -> DataFrame:
    """One row per variant with its list price and ``sold``, the days with demand in order.

    ``rows`` (variant_id, list_price, day, net_units) may leave out days without
    demand; a variant that never sold needs one row, whose day may be null. What is
    left out counts as 0, so statistics of any window come from these few entries.
    """
    entry = F.when(F.col("day").isNotNull() & (F.col("net_units") != 0), F.struct("day", F.col("net_units").alias("units")))
    return rows.groupBy("variant_id").agg(
        F.first("list_price", ignorenulls=True).alias("list_price"), F.sort_array(F.collect_list(entry)).alias("sold"))


def _window_statistics(series: DataFrame, origins: Sequence[dt.date], days: int, ahead: int) -> DataFrame:
    """Per origin and variant, what its days with demand in [origin - days, origin] tell about all of them."""
    at = series.select("*", F.explode(F.array(*map(F.lit, origins))).alias("origin"))
    at = at.select(
        "origin", "variant_id", "list_price",
        F.get(F.filter("sold", lambda x: x["units"] > 0), F.lit(0))["day"].alias("first_sale"),
        F.filter("sold", lambda x: (x["day"] >= F.date_sub("origin", days)) & (x["day"] <= F.col("origin"))).alias("inside"),
        F.filter("sold", lambda x: (x["day"] > F.col("origin")) & (x["day"] <= F.date_add("origin", ahead))).alias("ahead"))

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)

    recent = F.filter("inside", lambda x: x["day"] > F.date_sub("origin", 7))
    at = at.withColumns({
        "units": total(F.col("inside.units")), "level": total(F.transform(recent, lambda x: x["units"])) / 7,
        # the series is trimmed: it starts on its first day with positive demand
        "since": F.get(F.filter("inside", lambda x: x["units"] > 0), F.lit(0))["day"]})
    at = at.withColumns({
        "n": F.datediff("origin", "since") + 1,
        "values": F.array_sort(F.transform(F.filter("inside", lambda x: x["day"] >= F.col("since")), lambda x: x["units"]))})
    at = at.withColumns({"zeros": F.col("n") - F.size("values"), "below": F.size(F.filter("values", lambda v: v < 0))})

    def quartile(share: float) -> Column:
        """The interpolated quartile of all values, the zeros between the negative and the positive ones."""
        place = (F.col("n") - 1) * F.lit(share)

        def value(k: Column) -> Column:
            k = k.cast("int")
            return F.when(k < F.col("below"), F.get("values", k)).when(
                k < F.col("below") + F.col("zeros"), F.lit(0.0)).otherwise(F.get("values", k - F.col("zeros")))

        low = F.floor(place)
        return value(low) + (place - low) * (value(F.ceil(place)) - value(low))

    at = at.withColumns({"q1": quartile(0.25), "q3": quartile(0.75)})
    at = at.withColumns({"low": F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")), "high": F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))})
    at = at.withColumns({
        "kept": F.filter("values", lambda v: v.between(F.col("low"), F.col("high"))),
        "kept_zeros": F.when(F.lit(0.0).between(F.col("low"), F.col("high")), F.col("zeros")).otherwise(0)})
    at = at.withColumn("count", F.size("kept") + F.col("kept_zeros")).withColumn("mean", F.try_divide(total(F.col("kept")), F.col("count")))
    squares = total(F.transform("kept", lambda v: (v - F.col("mean")) ** 2)) + F.col("kept_zeros") * F.col("mean") ** 2
    return at.select(
        "origin", "variant_id", "list_price", "first_sale", "since", "ahead", "units", "level",
        F.coalesce(100.0 * F.try_divide(F.col("zeros"), F.col("n")), F.lit(100.0)).alias("zero_share"),
        F.coalesce(_volatility(F.col("mean"), F.sqrt(F.try_divide(squares, F.col("count") - 1)), F.col("count")), F.lit(0.0)).alias("volatility"))


def route_series(series: DataFrame, origins: Sequence[dt.date], days: int = STATS_DAYS, ahead: int = 0,
                 unsold: bool = True) -> DataFrame:
    """Route each variant to top_seller, long_tail, naive or dropped, at every origin at once.

    ``series`` are those of ``sold_series`` up to the last origin or beyond.
    ``level`` is the mean demand of the 7 days up to the origin, and ``ahead`` has the
    days with demand among the next ``ahead`` ones. Without ``unsold``, series that sold
    nothing in the window count in the ranks but are left out: they are always dropped.
    """
    # one without an id counts in the ranks, but has no segment
    j = importance_scores(_window_statistics(series, origins, days, ahead), groups=["origin"]).where("variant_id is not null")
    if not unsold:
        j = j.where("since is not null")
    recent = F.coalesce(F.date_add("first_sale", 60) > F.col("origin"), F.lit(False))
    importance = F.coalesce("score", F.lit(0.0))
    segment = (
        F.when(F.col("zero_share") == 100, "dropped")
        .when((F.col("zero_share") > 90) | (F.col("volatility") <= 30) | (importance < 0.8) | recent, "naive")
        .when(F.col("zero_share") > 50, "long_tail")
        .otherwise("top_seller"))
    return j.select("origin", "variant_id", "zero_share", "volatility", importance.alias("importance"), recent.alias("recent"),
                    segment.alias("segment"), "level", "ahead")


def demand_statistics(panel: DataFrame, origin: dt.date, days: int = STATS_DAYS) -> DataFrame:
    """Zero share, volatility, detrended volatility, seasonality and their flags per variant."""
    rows = window_rows(panel, origin - dt.timedelta(days=days), origin).select("variant_id", "day", "net_units")
    s = series_statistics(rows)
    return s.select(
        "variant_id", "zero_share", "volatility", "detrended_volatility", "seasonality",
        (F.col("zero_share") > 50).alias("high_zero"), (F.col("volatility") > 30).alias("high_volatility"),
        (F.col("detrended_volatility") > 30).alias("high_detrended"),
        ((F.col("seasonality") > 0.5) & (F.col("seasonality") <= 1)).alias("high_seasonality"))


def importance_rank(panel: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    series = window_rows(panel, start, end).groupBy("variant_id").agg(
        F.sum("net_units").alias("units"), F.first("list_price", ignorenulls=True).alias("list_price"))
    return importance_scores(series).drop("list_price").withColumn("important", F.col("score") >= 0.8)


def volume_tiers(panel: DataFrame, as_of: dt.date, days: int = 380) -> DataFrame:
    rows = panel.where((F.col("day") > F.lit(as_of - dt.timedelta(days=days))) & (F.col("day") <= F.lit(as_of)))
    u = rows.groupBy("variant_id").agg(F.sum("net_units").alias("units"))
    tier = (F.when(F.col("units") >= 2 * days, F.lit("top"))
            .when(F.col("units") >= days / 2, F.lit("long_tail")).otherwise(F.lit("naive")))
    return u.select("variant_id", "units", tier.alias("tier"))


def category_productivity(panel: DataFrame, first_year: int = 2021, last_year: int = 2024) -> DataFrame:
    rows = panel.where((F.year("day") >= first_year) & (F.year("day") <= last_year))
    sold = F.col("net_units") > 0
    out = rows.groupBy("category", F.year("day").cast("int").alias("year")).agg(
        F.sum("net_units").alias("units"),
        F.countDistinct(F.when(sold, F.col("variant_id"))).alias("variants"),
        F.countDistinct(F.when(sold, F.col("product_id"))).alias("products"))
    return out.select("*", F.when(F.col("variants") > 0, F.col("units") / F.col("variants"))
                      .otherwise(F.lit(0.0)).alias("units_per_variant"))


def monthly_hierarchy_rollup(panel: DataFrame) -> DataFrame:
    """Monthly sums per variant, product and category; the finer sums feed the coarser ones."""
    month = F.trunc("day", "month").alias("month")
    v = panel.groupBy(month, "variant_id", "product_id", "category").agg(
        F.sum("units").alias("units"), F.sum("net_units").alias("net_units"))
    p = v.groupBy("month", "product_id").agg(F.sum("units").alias("units"), F.sum("net_units").alias("net_units"))
    c = v.groupBy("month", "category").agg(F.sum("units").alias("units"), F.sum("net_units").alias("net_units"))
    null_s, null_l = F.lit(None).cast("string"), F.lit(None).cast("bigint")
    return (
        v.select("month", F.lit("variant").alias("level"), null_s.alias("category"), null_l.alias("product_id"),
                 "variant_id", "units", "net_units")
        .unionByName(p.select("month", F.lit("product").alias("level"), null_s.alias("category"), "product_id",
                              null_l.alias("variant_id"), "units", "net_units"))
        .unionByName(c.select("month", F.lit("category").alias("level"), "category", null_l.alias("product_id"),
                              null_l.alias("variant_id"), "units", "net_units"))
    )


def iqr_filter(panel: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    rows = window_rows(panel, start, end).select("variant_id", "day", "net_units")
    return iqr_filtered(rows, ["variant_id"])


def scale_by_series(panel: DataFrame, end: dt.date) -> DataFrame:
    """ln(1 + demand) divided by its per-series mean; :func:`unscale` inverts it."""
    rows = panel.where(F.col("day") <= F.lit(end)).select("variant_id", "day", F.log1p("net_units").alias("_y"))
    scale = F.avg("_y").over(Window.partitionBy("variant_id"))
    r = rows.select("variant_id", "day", "_y", scale.alias("scale"))
    return r.select("variant_id", "day", "scale",
                    F.when(F.col("scale") != 0, F.col("_y") / F.col("scale")).otherwise(F.lit(0.0)).alias("scaled"))


def unscale(scaled: Column, scale: Column) -> Column:
    return F.expm1(scaled * scale)


def recent_products(panel: DataFrame, keys: Sequence[str] = ("variant_id",), days: int = 60,
                    target: str = "net_units", day: str = "day") -> DataFrame:
    """Series first sold less than ``days`` days before the table's last day: (keys, first_sale).

    The first sale is the first day with positive ``target`` over the whole
    history; a series that never sold is not recent. The last day is one
    global maximum (a single aggregate row), compared in a cross join with a
    one-row side.
    """
    keys = list(keys)
    last = panel.agg(F.max(day).alias("_last"))
    first = panel.where(F.col(target) > 0).groupBy(*keys).agg(F.min(day).alias("first_sale"))
    return first.crossJoin(F.broadcast(last)).where(
        F.date_add(F.col("first_sale"), days) > F.col("_last")).select(*keys, "first_sale")
