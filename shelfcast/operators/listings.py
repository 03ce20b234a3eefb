"""Marketplace listings: landed feeds joined to one row per listing, and a dense sales panel per listing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.text import repair_number
from shelfcast.operators.cleaning import latest_record, normalize_missing
from shelfcast.operators.marketplace import iso_utc
from shelfcast.operators.panel import carry_forward, run_days, split_runs

#: item conditions by the number that the listing feed gives, from 1
CONDITIONS = ("USED_LIKE_NEW", "USED_VERY_GOOD", "USED_GOOD", "USED_ACCEPTABLE", "COLLECTIBLE_LIKE_NEW",
              "COLLECTIBLE_VERY_GOOD", "COLLECTIBLE_GOOD", "COLLECTIBLE_ACCEPTABLE", "NOT_USED", "REFURBISHED", "NEW")
FEES = {"referral_fee": "ReferralFee", "closing_fee": "VariableClosingFee", "item_fee": "PerItemFee"}


def current_feed(feeds: DataFrame, feed: str, key: Column, name: str, columns: dict[str, Column]) -> DataFrame:
    """The latest fetched row of each key of one feed, reduced to ``columns``; null keys are dropped."""
    rows = feeds.where(F.col("feed") == feed).select(
        key.alias(name), "fetched_at", "feed_row_id", *[c.alias(n) for n, c in columns.items()]).where(F.col(name).isNotNull())
    return latest_record(rows, [name], ["fetched_at", "feed_row_id"], columns=list(columns))


def listing_features(feeds: DataFrame) -> DataFrame:
    """Each listing with its stock, competing offers, fees by type and EAN; nulls where a feed has nothing on it."""
    number = F.col("item_condition")
    known = F.get(F.array(*map(F.lit, CONDITIONS)), (number - 1).cast("int"))
    featured = F.filter("offers", lambda o: o["is_featured"])

    def fee(kind: str) -> Column:
        return F.try_element_at(F.filter("fee_details", lambda f: f["fee_type"] == kind), F.lit(-1))["amount"]

    groups = F.filter(F.transform("identifier_groups", lambda g: g["identifiers"]), lambda x: x.isNotNull())
    eans = F.filter(F.flatten(groups), lambda i: (i["identifier_type"] == "EAN") & i["identifier"].isNotNull())
    sku, asin = F.trim("seller_sku"), F.col("asin")
    out = current_feed(feeds, "listing", sku, "seller_sku", {
        "asin": asin, "title": F.col("item_name"), "price": F.col("price"), "status": F.col("status"),
        "condition": F.when(number.between(1, len(CONDITIONS)), known).otherwise("NEW")})
    out = out.join(current_feed(feeds, "stock", sku, "seller_sku", {"stock": F.col("details.fulfillable")}), "seller_sku", "left")
    for feed, columns in {
        "offers": {"offer_count": F.when(F.col("offers").isNotNull(), F.size("offers")).cast("long"),
                   "featured_price": F.array_min(F.transform(featured, lambda o: o["listing_price"])),
                   "sales_rank": F.col("sales_rank")},
        "fees": {"total_fee": F.col("total_fee"), **{name: fee(kind) for name, kind in FEES.items()}},
        "identifiers": {"ean": F.get(eans, F.lit(0))["identifier"]},
    }.items():
        out = out.join(current_feed(feeds, feed, asin, "asin", columns), "asin", "left")
    return out.select("seller_sku", "asin", "title", "price", "status", "condition", "stock", "offer_count", "featured_price",
                      "sales_rank", "total_fee", *FEES, "ean")


SHARES = ("eur_share", "new_share", "network_share", "business_share", "prime_share")


def listing_sales_panel(lines: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Units, mean price and shares of item kinds for each listing and day from ``first`` to ``last``.

    Items count in their latest version unless cancelled. Days without items have
    0 units; price and the share in euros keep the listing's latest value. All is
    settled on runs of days without items, whose days are made last.
    """
    columns = ["lineitem_asin", "lineitem_seller_sku", "order_purchase_date", "order_order_status", "order_fulfillment_channel",
               "order_is_business_order", "order_is_prime", "lineitem_quantity_ordered", "lineitem_item_price_amount",
               "lineitem_item_price_currency_code", "lineitem_condition_id"]
    items = latest_record(lines.withColumn("_updated", iso_utc("order_last_update_date")), ["lineitem_order_item_id"],
                          ["_updated", "lineitem_quantity_ordered", *columns], columns=columns)
    items = normalize_missing(items, ("", "None"), fill_numeric=None).where(
        ~F.col("order_order_status").eqNullSafe("Canceled")).select(
        F.col("lineitem_asin").alias("asin"), F.trim("lineitem_seller_sku").alias("seller_sku"),
        F.to_date(iso_utc("order_purchase_date")).alias("day"), F.col("lineitem_quantity_ordered").alias("units"),
        F.coalesce(repair_number("lineitem_item_price_amount"), F.lit(0.0)).alias("price"),
        (F.col("lineitem_item_price_currency_code") == "EUR").alias("eur_share"),
        (F.col("lineitem_condition_id") == "New").alias("new_share"),
        (F.col("order_fulfillment_channel") == "AFN").alias("network_share"),
        F.col("order_is_business_order").alias("business_share"), F.col("order_is_prime").alias("prime_share"),
    ).where("asin is not null and seller_sku is not null")
    keys = ["asin", "seller_sku"]
    daily = items.groupBy(*keys, "day").agg(
        F.sum("units").alias("units"), F.avg("price").alias("price"),
        *[F.avg(F.coalesce(c, F.lit(False)).cast("double")).alias(c) for c in SHARES])
    whole = daily.select(*keys).distinct().select(*keys, F.lit(first).alias("since"), F.lit(last).alias("until"))
    runs = split_runs(whole, daily.where(F.col("day").between(F.lit(first), F.lit(last))), keys)
    kept = [F.coalesce(carry_forward(c, keys, "since"), F.lit(0.0)).alias(c) for c in ("price", "eur_share")]
    filled = runs.select(*keys, "since", "until", F.coalesce("units", F.lit(0)).cast("long").alias("units"), *kept,
                         *[F.coalesce(c, F.lit(0.0)).alias(c) for c in SHARES[1:]])
    return run_days(filled).select(*keys, "day", "units", "price", *SHARES)
