"""Readers for the raw exports.

Every reader returns a lazy DataFrame; Catalyst prunes the columns each job uses
and pushes its filters into the Parquet scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

RAW_TABLES = (
    "shop_products",
    "shop_variants",
    "shop_orders",
    "order_lines",
    "marketplace_lines",
    "ad_insights",
    "search_ad_stats",
    "web_traffic",
    "email_events",
    "email_campaigns",
    "sales_plan",
    "bundle_components",
    "market_feeds",
    "calendar_entries",
    "area_reports",
    "policy_stringency",
)


def utc_timestamps(df: DataFrame) -> DataFrame:
    """Zone-less timestamps as instants: the raw times are UTC wall-clock times.

    With the session zone set to UTC the cast keeps every value as written.
    """
    fields = df.schema.fields
    if not any(isinstance(f.dataType, TimestampNTZType) for f in fields):
        return df
    return df.select(*[
        F.col(f"`{f.name}`").cast("timestamp").alias(f.name) if isinstance(f.dataType, TimestampNTZType)
        else F.col(f"`{f.name}`") for f in fields])


def read_stored(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table named ``name`` from ``base_dir`` with the types it was written with."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table named ``name`` from ``base_dir``, timestamps as UTC instants."""
    return utc_timestamps(read_stored(spark, base_dir, name))


class Tables:
    """Lazy accessors for the raw tables of one data folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @cached_property
    def shop_products(self) -> DataFrame:
        return self.get("shop_products")

    @cached_property
    def shop_variants(self) -> DataFrame:
        return self.get("shop_variants")

    @cached_property
    def shop_orders(self) -> DataFrame:
        return self.get("shop_orders")

    @cached_property
    def order_lines(self) -> DataFrame:
        return self.get("order_lines")

    @cached_property
    def marketplace_lines(self) -> DataFrame:
        return self.get("marketplace_lines")

    @cached_property
    def ad_insights(self) -> DataFrame:
        return self.get("ad_insights")

    @cached_property
    def search_ad_stats(self) -> DataFrame:
        return self.get("search_ad_stats")

    @cached_property
    def web_traffic(self) -> DataFrame:
        return self.get("web_traffic")

    @cached_property
    def email_events(self) -> DataFrame:
        return self.get("email_events")

    @cached_property
    def email_campaigns(self) -> DataFrame:
        return self.get("email_campaigns")

    @cached_property
    def sales_plan(self) -> DataFrame:
        return self.get("sales_plan")

    @cached_property
    def bundle_components(self) -> DataFrame:
        return self.get("bundle_components")
