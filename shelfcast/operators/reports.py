"""Forecast reports: weekly category view against the plan, history side by side, adjustments, ad return."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.text import norm_category
from shelfcast.operators.forecast import QUANTILES

BUDGETS = ("social_budget", "search_budget", "email_budget")
MARKET_FACTOR = 0.65


def weekly_category_forecast(forecast: DataFrame, catalog: DataFrame, plan: DataFrame) -> DataFrame:
    """Forecast units and list-price revenue per category and ISO week, with plan budgets and ratios."""
    f = forecast.join(catalog.select("variant_id", "category", "list_price"), "variant_id", "left")
    f = f.select("category", F.date_trunc("week", "day").cast("date").alias("week_start"), "quantile", "value",
                 (F.col("value") * F.col("list_price")).alias("_rev"))
    aggs = []
    for n in range(1, 6):
        aggs.append(F.sum(F.when(F.col("quantile") == n, F.col("value"))).alias(f"units_q{n}"))
    for n in range(1, 6):
        aggs.append(F.sum(F.when(F.col("quantile") == n, F.col("_rev"))).alias(f"revenue_q{n}"))
    aggs.append((F.count_if(F.col("quantile") == 1) / 7.0).alias("variants"))
    weekly = f.groupBy("category", "week_start").agg(*aggs)
    p = plan.dropDuplicates(["category", "week_start"]).groupBy(
        norm_category("category").alias("_ck"), F.col("week_start").alias("_ws")).agg(
        *[F.max(b).alias(b) for b in BUDGETS])
    j = weekly.join(p, (norm_category(weekly.category) == p._ck) & (weekly.week_start == p._ws), "left")
    ratios = [F.when(F.coalesce(F.col(b), F.lit(0.0)) != 0, F.col("revenue_q3") / F.col(b)).otherwise(F.lit(0.0))
              .alias(b.replace("_budget", "_ratio")) for b in BUDGETS]
    return j.select("category", "week_start", *[f"units_q{n}" for n in range(1, 6)],
                    *[f"revenue_q{n}" for n in range(1, 6)], "variants", *BUDGETS, *ratios)


def wide_forecast(forecast: DataFrame, prefix: str = "q") -> DataFrame:
    """One row per variant and day with one column per quantile index."""
    return forecast.groupBy("variant_id", "day").agg(*[
        F.max(F.when(F.col("quantile") == n, F.col("value"))).alias(f"{prefix}{n}") for n in range(len(QUANTILES))])


def forecast_with_history(panel: DataFrame, forecast: DataFrame, catalog: DataFrame, as_of: dt.date) -> DataFrame:
    """Panel days of forecast variants with actual and per-quantile forecast revenue side by side."""
    variants = forecast.select("variant_id").distinct()
    p = panel.where(F.col("day") <= F.lit(as_of)).join(variants, "variant_id", "left_semi")
    wide = wide_forecast(forecast)
    j = p.join(wide, ["variant_id", "day"], "left").join(
        catalog.select("variant_id", "product_title"), "variant_id", "left")
    return j.select(
        "variant_id", "day", "product_title", "net_units",
        (F.col("net_units") * F.col("price")).alias("actual_revenue"),
        *[F.coalesce(F.col("list_price") * F.col(f"q{n}"), F.lit(0.0)).alias(f"forecast_revenue_q{n}")
          for n in range(len(QUANTILES))])


def adjusted_forecast(forecast: DataFrame, trend: DataFrame, ratios: DataFrame, catalog: DataFrame, origin: dt.date,
                      market_factor: float = MARKET_FACTOR) -> DataFrame:
    """Each quantile scaled by the day's last-year trend z-score, the market factor and the budget ratio.

    ``trend`` has one row per variant with ``days`` (since 1970, without gaps) and their
    ``trend_ly``, over the year up to ``origin`` and the horizon; the z-score of a horizon day standardises its
    trend_ly by the variant's mean and standard deviation over that year.
    Undefined z-scores (flat trend) leave the factor at 1.

    What is known of a variant meets its forecast in one join, which shuffles no forecast
    row if the forecast is partitioned by variant.
    """
    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)

    start = F.lit((origin - dt.date(1970, 1, 1)).days + 1)
    known = F.greatest(start - F.get("days", F.lit(0)), F.lit(0))
    t = trend.select("variant_id", F.slice("trend_ly", F.lit(1), known).alias("year"),
                     F.slice("trend_ly", known + 1, F.size("trend_ly")).alias("ahead"))
    # distances from the first value: those of a flat trend are exactly 0
    t = t.withColumns({"base": F.get("year", F.lit(0)), "n": F.size("year")})
    t = t.withColumn("_avg", F.col("base") + F.try_divide(total(F.transform("year", lambda x: x - F.col("base"))), F.col("n")))
    squares = total(F.transform("year", lambda x: (x - F.col("_avg")) ** 2))
    t = t.select("variant_id", "ahead", "_avg", F.sqrt(F.try_divide(squares, F.col("n") - 1)).alias("_sd"))
    known_of = catalog.select("variant_id", "category").join(
        ratios.select("category", F.col("ratio").alias("budget_ratio")), "category", "left").drop("category").join(t, "variant_id", "full")
    j = forecast.join(known_of.hint("shuffle_hash"), "variant_id", "left")
    z = F.try_divide(F.get("ahead", F.unix_date("day") - start) - F.col("_avg"), F.col("_sd"))
    zc = F.coalesce(z, F.lit(1.0))
    br = F.coalesce(F.col("budget_ratio"), F.lit(1.0))
    return j.select("variant_id", "day", "quantile", "value", zc.alias("trend_z"), br.alias("budget_ratio"),
                    (F.col("value") * zc * F.lit(market_factor) * br).alias("adjusted"))


def plan_lines(planned: DataFrame, sold: DataFrame, spend: DataFrame, ahead: DataFrame, capacity: float) -> DataFrame:
    """The return that the plan asks for and the most that stock and staff can serve, in percent.

    ``planned`` holds (category, day, sales_target in units, list_price, budget).
    Units count at the day's mean price in ``sold``, or the list price where nothing
    is known yet. The target is set against the day's ``spend``, the capacity, a share
    of the highest forecast revenue ``most``, against the budget.
    """
    keys = ["category", "day"]
    j = planned.join(sold.select(*keys, "price"), keys, "left").join(spend, keys, "left").join(ahead.select(*keys, "most"), keys, "left")
    return j.select(
        *keys, F.when(F.col("spend") > 0, 100.0 * F.col("sales_target") * F.coalesce("price", "list_price") / F.col("spend")).alias("target_roas"),
        F.when(F.col("budget") > 0, 100.0 * capacity * F.col("most") / F.col("budget")).alias("capacity_roas"))


def roas_timeline(revenue: DataFrame, spend: DataFrame, plan_daily: DataFrame, as_of: dt.date) -> DataFrame:
    """Return on ad spend per category and day, historic up to ``as_of`` and forecast after.

    ``revenue`` holds (category, day, revenue) with actual revenue up to
    ``as_of`` and forecast median revenue after it; ``spend`` holds
    (category, day, spend) with actual then projected spend; ``plan_daily``
    holds (category, day, target_roas, capacity_roas) from the plan. Returns are in
    percent, 0 without spend; the threshold for a campaign to pay off is 200.
    """
    j = revenue.join(spend, ["category", "day"], "full").join(plan_daily, ["category", "day"], "left")
    roas = F.when(F.col("spend") > 0, 100.0 * F.coalesce("revenue", F.lit(0.0)) / F.col("spend")).otherwise(0.0)
    return j.select(
        "category", "day",
        F.when(F.col("day") <= F.lit(as_of), F.lit("history")).otherwise(F.lit("forecast")).alias("part"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"), F.coalesce("spend", F.lit(0.0)).alias("spend"),
        roas.alias("roas"), "target_roas", "capacity_roas", F.lit(200.0).alias("threshold_roas"))
