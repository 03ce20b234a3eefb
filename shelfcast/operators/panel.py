"""The dense product-by-day panel and its per-series window features.

The spine is variants x days; each variant's days are generated in place
from the date parameters, so it needs no join. The panel is made the same way
from runs of days without a change, and so stays where its variants are. Its
features are worked out on the runs and share one window specification
(partition by series, order by day), so Spark sorts them once; the partition
size per series is bounded by the number of days.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PANEL_START = dt.date(2020, 1, 1)


def _d(x: dt.date | str) -> dt.date:
    return x if isinstance(x, dt.date) else dt.date.fromisoformat(x)


def date_spine(spark: SparkSession, start: dt.date | str, as_of: dt.date | str, days_ahead: int = 0) -> DataFrame:
    """Every day from ``start`` to ``as_of + days_ahead`` inclusive, as column ``day``."""
    start, end = _d(start), _d(as_of) + dt.timedelta(days=days_ahead)
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("day"))


def time_index(day: Column | str = "day", start: dt.date | str = PANEL_START) -> Column:
    """Zero-based day number counted from the first spine day, equal for all series."""
    d = F.col(day) if isinstance(day, str) else day
    return F.datediff(d, F.lit(_d(start))).cast("int")


def spread_evenly(rows: DataFrame) -> DataFrame:
    """``rows`` dealt out in turn over the cluster's shuffle partitions, for rows that each become many.

    Few rows would otherwise stay in few partitions, as Spark merges small shuffles
    and drops a ``repartition`` by columns that the rows are already dealt by.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def product_day_spine(catalog: DataFrame, start: dt.date | str, as_of: dt.date | str, days_ahead: int = 200,
                      store: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Dense variant x day frame with catalogue attributes and a shared time index.

    ``catalog`` has one row per variant already. Each variant's days are
    generated in place (``explode`` of a date ``sequence``), so the spine
    needs no join and is written by the tasks that hold the catalogue rows.
    Its length per variant is fixed by the date parameters. The output multiplies
    each catalogue row by the number of days, so the catalogue is spread evenly first.
    A spine that is used several times can ``store`` these few rows before their days are made.
    """
    first, last = _d(start), _d(as_of) + dt.timedelta(days=days_ahead)
    prods = spread_evenly(catalog.select("variant_id", "product_id", "sku_key", "category", F.col("price").alias("list_price")))
    prods = store(prods) if store else prods
    day = F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 day"))).alias("day")
    return prods.select("variant_id", "product_id", "sku_key", "category", day, "list_price").select(
        "variant_id", "product_id", "sku_key", "category", "day", "list_price",
        time_index("day", first).alias("time_idx"),
    )


def series_window(keys: Sequence[str] = ("variant_id",), order: str = "day") -> Window:
    return Window.partitionBy(*keys).orderBy(order)


def rolling_mean(col: str, n: int, keys: Sequence[str] = ("variant_id",), order: str = "day") -> Column:
    """Trailing mean over the last ``n`` rows including the current one (short at the start)."""
    return F.avg(F.col(col)).over(series_window(keys, order).rowsBetween(1 - n, 0))


def carry_forward(col: str, keys: Sequence[str] = ("variant_id",), order: str = "day",
                  backward: bool = False) -> Column:
    """Last non-null value up to the current row (or first from it, for a backward fill)."""
    w = series_window(keys, order)
    if backward:
        return F.first(F.col(col), ignorenulls=True).over(w.rowsBetween(0, Window.unboundedFollowing))
    return F.last(F.col(col), ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))


def lag_one_year(col: str, keys: Sequence[str] = ("variant_id",), order: str = "day",
                 day: str = "day") -> Column:
    """Value 12 calendar months earlier on a dense daily series; 0 outside the series.

    28 Feb after a leap year takes the mean of the previous 28 and 29 Feb; a
    29 Feb takes the previous 28 Feb (what ``add_months`` returns). On a dense
    daily series "12 months earlier" is 365 or 366 rows back, so both lags are
    read from the one shared window instead of self-joining the panel.
    """
    w = series_window(keys, order)
    d = F.col(day)
    back = F.datediff(d, F.add_months(d, -12))
    lag365 = F.lag(F.col(col), 365).over(w)
    lag366 = F.lag(F.col(col), 366).over(w)
    after_leap = (F.month(d) == 2) & (F.dayofmonth(d) == 28) & (back == 366)
    value = (
        F.when(after_leap, (lag366 + lag365) / 2)
        .when(back == 365, lag365)
        .otherwise(lag366)
    )
    return F.coalesce(value, F.lit(0.0))


def _points_of_change(sold: Column, index: Column) -> Column:
    """The days from which a sale on the day ``sold`` changes a feature of its series.

    It enters the figures of its own day and both trailing means, then leaves
    them after 7 and 30 days, and is last year's value on one or two days. While
    a mean still has fewer days than its length, every day changes it.
    """
    steps = F.array(*[F.lit(n) for n in (0, 1, 7, 30, 365, 366, 367)])
    return F.transform(F.when(index < 30, F.array_union(steps, F.sequence(F.lit(1), F.lit(30)))).otherwise(steps),
                       lambda n: F.date_add(sold, n))


def shop_sales_runs(catalog: DataFrame, daily: DataFrame, start: dt.date | str, as_of: dt.date | str) -> DataFrame:
    """The sales panel as runs of days: one row per variant and run from ``since`` to ``until`` on which no feature changes.

    A day with sales is a run of its own. Most days of most variants have none,
    so there are far fewer runs than days, and all features are worked out on them.
    """
    first, last = _d(start), _d(as_of)
    attributes = ["variant_id", "product_id", "sku_key", "category", "list_price"]
    variants = catalog.select("variant_id", "product_id", "sku_key", "category", F.col("price").alias("list_price"))
    sales = daily.where(F.col("day").between(F.lit(first), F.lit(last))).select("sku_key", "day", "units", "net_units", "mean_price")
    # a fixed number of partitions: the rows are few here, but each stands for many days
    parts = int(catalog.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    known = variants.join(sales, "sku_key").unionByName(
        variants.withColumn("day", F.lit(None).cast("date")), allowMissingColumns=True).repartition(parts, "variant_id")
    points = F.when(F.col("day").isNull(), F.array(F.lit(first))).otherwise(_points_of_change(F.col("day"), time_index("day", first)))

    def on_the_day(c: str) -> Column:
        return F.max(F.when(F.col("since") == F.col("day"), F.col(c))).alias(c)

    runs = known.select("*", F.explode(points).alias("since")).where(F.col("since") <= F.lit(last)).groupBy(*attributes, "since").agg(
        *[on_the_day(c) for c in ("units", "net_units", "mean_price")])
    runs = runs.withColumn("time_idx", time_index("since", first))
    w = series_window(order="time_idx")

    def days_back(a: int, b: int = 0) -> Column:
        return F.coalesce(F.sum("net_units").over(w.rangeBetween(-a, -b)), F.lit(0.0))

    # 12 calendar months are 365 or 366 days; 28 Feb after a leap year takes the mean of 28 and 29 Feb
    back = F.datediff("since", F.add_months("since", -12))
    after_leap = (F.month("since") == 2) & (F.dayofmonth("since") == 28) & (back == 366)
    day365, day366 = days_back(365, 365), days_back(366, 366)
    last_year = F.when(after_leap, F.when(F.col("time_idx") >= 366, (day366 + day365) / 2).otherwise(0.0)).when(
        back == 365, day365).otherwise(day366)
    until = F.coalesce(F.date_sub(F.lead("since").over(w), 1), F.lit(last))
    return runs.select(
        *attributes, "since", until.alias("until"), "time_idx",
        F.coalesce("units", F.lit(0.0)).alias("units"), F.coalesce("net_units", F.lit(0.0)).alias("net_units"),
        F.coalesce(F.last("mean_price", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)), "list_price").alias("price"),
        (days_back(6) / F.least(F.lit(7), F.col("time_idx") + 1)).alias("mean_7"),
        (days_back(29) / F.least(F.lit(30), F.col("time_idx") + 1)).alias("mean_30"),
        last_year.alias("last_year"),
    ).withColumn("diff_7", F.col("net_units") - F.col("mean_7"))


def demand_runs(daily: DataFrame, last: dt.date, keys: Sequence[str]) -> DataFrame:
    """Each series of ``daily`` (keys, day, units) as runs of days without a change, from its first units above 0 to ``last``.

    ``units`` are 0 on days that ``daily`` lacks; ``mean_7`` and ``mean_30`` are means
    over the last days, as far as the series has them.
    """
    keys = list(keys)
    parts = int(daily.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    first = F.min(F.when(F.col("units") > 0, F.col("day"))).over(Window.partitionBy(*keys))
    known = daily.where(F.col("day") <= F.lit(last)).repartition(parts, *keys).select(
        *keys, "day", "units", first.alias("first")).where("day >= first")
    # while a mean still has fewer days than its length, every day changes it
    steps = F.when(F.col("day") == F.col("first"), F.sequence(F.lit(0), F.lit(30))).otherwise(F.array(*map(F.lit, (0, 1, 7, 30))))
    points = known.select("*", F.explode(F.transform(steps, lambda n: F.date_add("day", n))).alias("since")).where(F.col("since") <= F.lit(last))
    runs = points.groupBy(*keys, "first", "since").agg(
        F.coalesce(F.max(F.when(F.col("since") == F.col("day"), F.col("units"))), F.lit(0.0)).alias("units"))
    runs = runs.withColumn("_no", F.datediff("since", "first"))
    w = series_window(keys, "_no")

    def mean(n: int) -> Column:
        return (F.sum("units").over(w.rangeBetween(1 - n, 0)) / F.least(F.lit(n), F.col("_no") + 1)).alias(f"mean_{n}")

    until = F.coalesce(F.date_sub(F.lead("since").over(w), 1), F.lit(last)).alias("until")
    return runs.select(*keys, "since", until, "units", mean(7), mean(30))


def run_days(runs: DataFrame) -> DataFrame:
    """One row per day of each run, as column ``day`` in place of ``since`` and ``until``."""
    return runs.select(*[c for c in runs.columns if c not in ("since", "until")],
                       F.explode(F.sequence("since", "until", F.expr("interval 1 day"))).alias("day"))


def cut_runs(runs: DataFrame, last: dt.date, known: dt.date, figures: Sequence[str]) -> DataFrame:
    """``runs`` that end on the day ``known``, cut or prolonged to ``last``; ``figures`` are null on the days added."""
    if last <= known:
        return runs.where(F.col("since") <= F.lit(last)).withColumn("until", F.least("until", F.lit(last)))
    ahead = F.explode(F.when(F.col("until") == F.lit(known), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False))))
    both = runs.select("*", ahead.alias("_ahead"))
    return both.withColumns({
        "since": F.when(F.col("_ahead"), F.lit(known + dt.timedelta(days=1))).otherwise(F.col("since")),
        "until": F.when(F.col("_ahead"), F.lit(last)).otherwise(F.col("until")),
        **{c: F.when(~F.col("_ahead"), F.col(c)) for c in figures}}).drop("_ahead")


def split_runs(runs: DataFrame, days: DataFrame, keys: Sequence[str] = ("variant_id",)) -> DataFrame:
    """``runs`` with the figures that ``days`` (keys, day, figures) has of single days; they are null on all other days.

    Each of these days becomes a run of its own, so no join ever meets the dense days.
    """
    keys = list(keys)
    parts = int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    held = [c for c in runs.columns if c not in keys]
    figures = [c for c in days.columns if c not in (*keys, "day")]
    whole = runs.select(*keys, "since", F.struct(*held).alias("_run"))
    single = days.select(*keys, F.col("day").alias("since"), F.struct(*figures).alias("_day"))
    after = days.select(*keys, F.date_add("day", 1).alias("since"))
    points = whole.unionByName(single, allowMissingColumns=True).unionByName(after, allowMissingColumns=True).repartition(
        parts, *keys).groupBy(*keys, "since").agg(
        F.first("_run", ignorenulls=True).alias("_run"), F.first("_day", ignorenulls=True).alias("_day"))
    w = series_window(keys, "since")
    carried = points.select(
        *keys, "since", "_day", F.date_sub(F.lead("since").over(w), 1).alias("_until"),
        F.last("_run", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_run"))
    return carried.where("since <= _run.until").select(
        *keys, *[F.col("since") if c == "since" else F.least("_until", "_run.until").alias("until") if c == "until"
                 else F.col(f"_run.{c}") for c in held], *[F.col(f"_day.{c}") for c in figures])


def shop_sales_panel(catalog: DataFrame, daily: DataFrame, start: dt.date | str, as_of: dt.date | str) -> DataFrame:
    """Zero-filled sales per variant and day from ``start`` to ``as_of``, with prices and demand features.

    The dense frame is neither joined, shuffled nor sorted: its days come from
    the runs of :func:`shop_sales_runs`.
    """
    return run_days(shop_sales_runs(catalog, daily, start, as_of)).select(
        "variant_id", "product_id", "sku_key", "category", "day", time_index("day", start).alias("time_idx"), "list_price",
        "units", "net_units", "price", "mean_7", "mean_30", "diff_7", "last_year")


PANEL_COLUMNS = ("variant_id", "day", "units", "net_units", "price", "mean_7", "mean_30", "diff_7", "last_year")


def trim_before_first_sale(panel: DataFrame, target: str = "net_units",
                           keys: Sequence[str] = ("variant_id",)) -> DataFrame:
    """Drop rows before each series' first positive value; a never-sold series loses index 0 only."""
    w = Window.partitionBy(*keys)
    first = F.min(F.when(F.col(target) > 0, F.col("day"))).over(w)
    first_day = F.min(F.col("day")).over(w)
    keep = F.coalesce(F.col("day") >= first, F.col("day") > first_day)
    return panel.select("*", keep.alias("_keep")).where("_keep").drop("_keep")


def fill_gaps(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = ("variant_id",), order: str = "day",
              direction: str = "forward", zero_is_missing: bool = False) -> DataFrame:
    """Carry slow-moving values over gaps per series, forward or backward."""
    out = []
    for c in df.columns:
        if c in cols:
            src = F.when(F.col(c) != 0, F.col(c)) if zero_is_missing else F.col(c)
            w = series_window(keys, order)
            if direction == "forward":
                filled = F.last(src, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
            else:
                filled = F.first(src, ignorenulls=True).over(w.rowsBetween(0, Window.unboundedFollowing))
            out.append(F.coalesce(src, filled).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)
