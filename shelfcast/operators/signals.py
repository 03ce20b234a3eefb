"""Figures from other tables as a forecast origin knows them.

A model that learns from many past origins may only see, for each of them, what
was known on that day: sums over the days before it, and plans for the days after
it. Both are made for all origins in one pass over the sparse daily figures: each
day goes to the few origins that look at it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.text import plain_key
from shelfcast.operators.email import sku_day_features
from shelfcast.operators.plan import daily_category_plan
from shelfcast.operators.web import funnel_rows

# Days before an origin whose figures count.
RECENT_DAYS = 28
# A plan this many times higher or lower than of late counts no further.
MOST_CHANGE = 4.0


def _for_origins(daily: DataFrame, dates: Sequence[dt.date], back: int, ahead: int = 0) -> DataFrame:
    """Each row once for every origin at most ``back`` - 1 days after or ``ahead`` days before its day."""
    day = F.col("day")
    looking = F.filter(F.array(*map(F.lit, dates)), lambda o: (o >= F.date_sub(day, ahead)) & (o < F.date_add(day, back)))
    return daily.select("*", F.explode(looking).alias("sample_origin"))


def interest_by_variant(catalog: DataFrame, events: DataFrame, traffic: DataFrame, dates: Sequence[dt.date],
                        days: int = RECENT_DAYS) -> DataFrame:
    """Per variant and origin, daily e-mail shop lines and web cart additions of its SKU over the last ``days`` days."""
    lines = F.coalesce("checkout_lines", F.lit(0)) + F.coalesce("ordered_units", F.lit(0))
    mail = sku_day_features(events).select("sku_key", "day", lines.cast("double").alias("email_lines"))
    carts = funnel_rows(traffic).select(plain_key("ga_productsku").alias("sku_key"), F.col("ga_date").alias("day"),
                                        F.col("ga_productaddstocart").alias("carts"))
    daily = mail.unionByName(carts, allowMissingColumns=True).where(F.col("sku_key").isNotNull())
    sums = _for_origins(daily, dates, days).groupBy("sku_key", "sample_origin").agg(
        *[(F.coalesce(F.sum(c), F.lit(0.0)) / days).alias(c) for c in ("email_lines", "carts")])
    return catalog.select("variant_id", "sku_key").join(sums, "sku_key").drop("sku_key")


def plan_by_category(plan: DataFrame, dates: Sequence[dt.date], horizon: int, days: int = RECENT_DAYS) -> DataFrame:
    """Per category and origin, how each horizon day's sales target compares with the last ``days`` days' mean.

    ``plan_ahead`` holds the logarithm of the ratio, 0 where a side is missing or 0.
    """
    step = F.datediff("day", "sample_origin")
    seen = _for_origins(daily_category_plan(plan), dates, days, horizon).select("cat_key", "sample_origin", step.alias("step"), "sales_target")
    known = seen.groupBy("cat_key", "sample_origin").agg(
        F.avg(F.when(F.col("step") <= 0, F.col("sales_target"))).alias("_recent"),
        F.map_from_entries(F.collect_list(F.when(F.col("step") > 0, F.struct("step", "sales_target")))).alias("_ahead"))

    def change(s):
        ratio = F.try_divide(F.element_at("_ahead", s), F.col("_recent"))
        return F.when(ratio > 0, F.log(F.greatest(F.lit(1 / MOST_CHANGE), F.least(F.lit(MOST_CHANGE), ratio)))).otherwise(0.0)

    return known.select("cat_key", "sample_origin", F.transform(F.sequence(F.lit(1), F.lit(horizon)), change).alias("plan_ahead"))
