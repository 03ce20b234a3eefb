"""Bills of material: bundle demand passed to components, and stock projection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.panel import run_days, split_runs


def components(bom: DataFrame) -> DataFrame:
    """One row per bundle and component (repeated rows of the bill of material are copies)."""
    return bom.select("bundle_variant_id", "component_variant_id", "units").dropDuplicates(
        ["bundle_variant_id", "component_variant_id"])


def pass_to_components(demand: DataFrame, bom: DataFrame, value: str, keys: Sequence[str]) -> DataFrame:
    """Component demand from bundle demand, one level: sum of bundle value x units per component.

    ``demand`` has ``variant_id``, ``keys`` (day, quantile, ...) and ``value``.
    The bill of material is joined on the bundle id, and the component sums
    are aggregated per (component, keys), combining partially before the shuffle.
    """
    c = components(bom)
    b = demand.select(F.col("variant_id").alias("bundle_variant_id"), *keys, F.col(value).alias("_v"))
    j = b.join(c, "bundle_variant_id")
    return j.groupBy(F.col("component_variant_id").alias("variant_id"), *keys).agg(
        F.sum(F.col("_v") * F.col("units")).alias("bundle_value"))


def bundle_flags(bom: DataFrame) -> DataFrame:
    return bom.select(F.col("bundle_variant_id").alias("variant_id")).distinct().withColumn("is_bundle", F.lit(True))


def unbundle_sales(panel: DataFrame, bom: DataFrame) -> DataFrame:
    """Own net units plus units sold inside bundles per panel variant and day.

    The panel has one row per day, or runs of days (``since`` and ``until``) on which
    each day with sales is a run of its own. Bundles' sales split the runs of their components.
    """
    ends = ("since", "until") if "since" in panel.columns else ("day", "day")
    own = panel.select("variant_id", F.col(ends[0]).alias("since"), F.col(ends[1]).alias("until"), F.col("net_units").alias("own"))
    inside = pass_to_components(own.where("own != 0").withColumnRenamed("since", "day"), bom, "own", ["day"])
    j = run_days(split_runs(own, inside).join(bundle_flags(bom), "variant_id", "left"))
    bu = F.coalesce("bundle_value", F.lit(0.0))
    return j.select("variant_id", "day", "own", bu.alias("bundle_units"), (F.col("own") + bu).alias("total"),
                    F.coalesce("is_bundle", F.lit(False)).alias("is_bundle"))


def unbundled_forecast(forecast: DataFrame, bom: DataFrame, catalog: DataFrame) -> DataFrame:
    """Own forecast plus bundle-driven demand per variant, day and quantile, with stock."""
    own = forecast.select("variant_id", "day", "quantile", F.col("value").alias("own"))
    inside = pass_to_components(own, bom, "own", ["day", "quantile"])
    j = own.join(inside, ["variant_id", "day", "quantile"], "full")
    j = j.join(bundle_flags(bom), "variant_id", "left").join(
        catalog.select("variant_id", "stock"), "variant_id", "left")
    o, b = F.coalesce("own", F.lit(0.0)), F.coalesce("bundle_value", F.lit(0.0))
    return j.select("variant_id", "day", "quantile", o.alias("own"), b.alias("bundle_demand"),
                    (o + b).alias("total"), F.coalesce("is_bundle", F.lit(False)).alias("is_bundle"), "stock")


# Decimal places kept when testing remaining stock for a stock-out: a billionth of a unit.
STOCK_PLACES = 9


def stockout_projection(unbundled: DataFrame, quantile: int = 3) -> DataFrame:
    """Remaining stock after the running median demand, and the first day it is negative.

    Stock used up exactly is not a stock-out. Demand values are often
    repeating fractions (a 7-day mean is k/7), so a float running sum ends a
    few ulps off zero; the sign test therefore looks at the remaining stock
    rounded to :data:`STOCK_PLACES` decimals.
    """
    rows = unbundled.where((F.col("quantile") == quantile) & F.col("stock").isNotNull())
    w = Window.partitionBy("variant_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    r = rows.select("variant_id", "day", (F.col("stock") - F.sum("total").over(w)).alias("remaining"))
    short = F.round(F.col("remaining"), STOCK_PLACES) < 0
    first = F.min(F.when(short, F.col("day"))).over(Window.partitionBy("variant_id"))
    return r.select("variant_id", "day", "remaining", first.alias("stockout_day"))
