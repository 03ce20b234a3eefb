"""Shared derived tables for the named jobs.

A :class:`Context` reads the raw tables of one data folder and builds the
derived tables that many jobs start from (catalogue, daily sales, spine,
panel) exactly once per job. Where a job uses the panel several times it is
materialised with a reliable checkpoint in the cluster's shared checkpoint
folder, which cuts the lineage and survives lost executors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import catalog as cat
from shelfcast.operators import orders as ords
from shelfcast.operators import panel as pnl
from shelfcast.operators.segments import sold_series
from shelfcast.session import checkpoint_dir
from shelfcast.sources.tables import Tables

AS_OF = dt.date(2024, 6, 30)
ORIGIN = dt.date(2024, 3, 31)
SPINE_DAYS_AHEAD = 200


def as_date(x: dt.date | str) -> dt.date:
    return x if isinstance(x, dt.date) else dt.date.fromisoformat(str(x))


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage by writing ``df`` to the shared checkpoint folder."""
    spark = df.sparkSession
    if not checkpoint_dir(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return df.checkpoint(eager=True)


class Context:
    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.t = Tables(spark, data_dir)
        self._cache: dict = {}

    def _memo(self, key, build):
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    def catalog(self) -> DataFrame:
        return self._memo("catalog", lambda: cat.product_catalog(self.t.shop_variants, self.t.shop_products))

    def daily_sales(self, orders: DataFrame | None = None, lines: DataFrame | None = None) -> DataFrame:
        if orders is not None or lines is not None:
            return ords.shop_daily_sales(lines if lines is not None else self.t.order_lines,
                                         orders if orders is not None else self.t.shop_orders, self.catalog())
        return self._memo("daily", lambda: ords.shop_daily_sales(self.t.order_lines, self.t.shop_orders,
                                                                  self.catalog()))

    def spine(self, as_of=AS_OF, days_ahead: int = SPINE_DAYS_AHEAD, stored: bool = False) -> DataFrame:
        """Every variant and day; ``stored`` keeps its variants, for jobs that use it several times."""
        return self._memo(("spine", as_date(as_of), days_ahead, stored), lambda: pnl.product_day_spine(
            self.catalog(), pnl.PANEL_START, as_date(as_of), days_ahead, materialize if stored else None))

    def runs(self, as_of=AS_OF) -> DataFrame:
        """The shop sales panel up to ``as_of`` as runs of days without a change."""
        return self._memo(("runs", as_date(as_of)), lambda: pnl.shop_sales_runs(
            self.catalog(), self._cache.get("stored_sales") or self.daily_sales(), pnl.PANEL_START, as_date(as_of)))

    def whole_runs(self, as_of=AS_OF) -> DataFrame:
        """Every variant with one run of days, from the first panel day to ``as_of``."""
        last = min(as_date(as_of), AS_OF + dt.timedelta(days=SPINE_DAYS_AHEAD))
        return self.catalog().select("variant_id", "sku_key", F.lit(pnl.PANEL_START).alias("since"), F.lit(last).alias("until"))

    def panel(self, as_of=AS_OF, materialized: bool = False) -> DataFrame:
        """The shop sales panel up to ``as_of`` (all spine columns plus features)."""
        as_of = as_date(as_of)
        df = self._memo(("panel", as_of), lambda: pnl.shop_sales_panel(
            self.catalog(), self._cache.get("stored_sales") or self.daily_sales(), pnl.PANEL_START, as_of))
        if materialized:
            return self._memo(("panel_m", as_of), lambda: materialize(df))
        return df

    def stored_sales(self) -> DataFrame:
        """Daily sales written once, for jobs that read them several times; a panel built later uses them too."""
        return self._memo("stored_sales", lambda: materialize(self.daily_sales()))

    def panel_days(self, first: dt.date, last: dt.date) -> DataFrame:
        """Demand, list price and 7-day mean of some days of the panel, without building the others."""
        last = min(last, AS_OF)
        start = max(pnl.PANEL_START, first - dt.timedelta(days=6))
        rows = pnl.shop_sales_panel(self.catalog(), self.stored_sales(), start, last)
        return window(rows, first, last).select("variant_id", "day", "list_price", "net_units", "mean_7")

    def sold_series(self) -> DataFrame:
        """Each variant's list price and days with demand up to ``AS_OF``, stored once."""
        return self._memo("sold", lambda: self._sold_series())

    def _sold_series(self) -> DataFrame:
        sales = window(self._cache.get("stored_sales") or self.daily_sales(), pnl.PANEL_START, AS_OF)
        variants = self.catalog().select("variant_id", "sku_key", F.col("price").alias("list_price"))
        return materialize(sold_series(variants.join(sales.select("sku_key", "day", "net_units"), "sku_key", "left")))

    def first_sales(self) -> DataFrame:
        """First panel day with demand of each variant that has one."""
        sold = F.get(F.filter("sold", lambda x: x["units"] > 0), F.lit(0))
        return self.sold_series().select("variant_id", sold["day"].alias("first_sale")).where("first_sale is not null")

    def denormalized_lines(self) -> DataFrame:
        return self._memo("denorm", lambda: ords.denormalize_order_lines(self.t.order_lines, self.t.shop_orders))


def window(df: DataFrame, start: dt.date, end: dt.date, col: str = "day") -> DataFrame:
    """Rows with ``start <= col <= end``."""
    return df.where((F.col(col) >= F.lit(start)) & (F.col(col) <= F.lit(end)))
