"""Jobs that take landed data in: report files, raw tables cleaned by rules, nested feeds made flat."""

from __future__ import annotations

import csv
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.cleaning import clean_by_rules
from shelfcast.operators.payloads import flatten_nested
from shelfcast.session import result_path
from shelfcast.sources.files import scan_reports
from shelfcast.sources.sinks import SnapshotTable
from shelfcast.sources.tables import read_table

#: columns of the social-ad reports and their types
AD_REPORT = {"ad_id": "string", "ad_name": "string", "campaign_name": "string", "date_start": "date", "impressions": "bigint",
             "link_clicks": "bigint", "spend": "double", "frequency": "double"}


def report_intake(spark: SparkSession, folder: str, prefix: str, fields: dict[str, str], out: str) -> DataFrame:
    """Read all report files of a folder into one table and set their broken lines aside.

    The table and the quarantine of broken lines, each with its file's name, are
    written under ``out``. ``rejected`` counts the broken lines of a row's file.
    """
    # every file is read once: its lines are needed for the table, the quarantine and the counts
    lines = SnapshotTable(spark, f"{out}/lines").write(scan_reports(spark, folder, prefix, fields))
    broken = SnapshotTable(spark, f"{out}/quarantine").write(lines.where("broken is not null").select("file", F.col("broken").alias("line")))
    counts = broken.groupBy("file").agg(F.count("*").alias("rejected"))  # a row for each file
    good = lines.where("broken is null").drop("broken").join(counts, "file", "left")
    return SnapshotTable(spark, f"{out}/reports").write(good.withColumn("rejected", F.coalesce("rejected", F.lit(0).cast("long"))))


def default_rules(table: str) -> list[tuple[str, str, str]]:
    """The (column, rule, value) rules that come with the library for a raw table."""
    text = resources.files("shelfcast").joinpath("rules", f"{table}.csv").read_text()
    return [(r["column"], r["rule"], r["value"]) for r in csv.DictReader(text.splitlines())]


def stored_rules(spark: SparkSession, path: str) -> list[tuple[str, str, str]]:
    """Rules that a user keeps in a CSV file with the columns step, column, rule and value."""
    rows = spark.read.csv(path, schema="step int, column string, rule string, value string", header=True)
    return [(r["column"], r["rule"], r["value"] or "") for r in rows.orderBy("step").collect()]


def rule_based_cleaning(spark: SparkSession, data_dir: str, rules: str | None = None, out: str | None = None) -> DataFrame:
    """Marketplace order items cleaned by a table of rules alone; ``rules`` names a file of the user's own.

    ``failed`` lists the columns of each row whose text didn't fit their type. The
    cleaned rows and the number of failures per column are written as tables.
    """
    steps = stored_rules(spark, rules) if rules else default_rules("marketplace_lines")
    out = (out or result_path(spark, data_dir, "clean_marketplace_lines")).rstrip("/")
    cleaned = SnapshotTable(spark, f"{out}/rows").write(clean_by_rules(read_table(spark, data_dir, "marketplace_lines"), steps))
    failures = cleaned.select(F.explode("failed").alias("column")).groupBy("column").agg(F.count("*").alias("failed"))
    SnapshotTable(spark, f"{out}/failures").write(failures)
    return cleaned


def flatten_listing_feeds(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The landed marketplace feeds without structs and lists: one row per innermost entry, written as a table."""
    feeds = read_table(spark, data_dir, "market_feeds").dropDuplicates(["feed_row_id"])
    return SnapshotTable(spark, out or result_path(spark, data_dir, "flat_feeds")).write(flatten_nested(feeds, explode=None))


# Reference SQL: the same results stated in plain SQL over the raw tables.

RULE_BASED_CLEANING_SQL = """
WITH given AS (
  SELECT * REPLACE (
    CASE WHEN trim(lineitem_order_item_id) NOT IN ('', 'None') THEN lineitem_order_item_id END AS lineitem_order_item_id,
    CASE WHEN trim(order_order_status) NOT IN ('', 'None') THEN order_order_status END AS order_order_status,
    CASE WHEN trim(lineitem_asin) NOT IN ('', 'None') THEN lineitem_asin END AS lineitem_asin,
    CASE WHEN trim(lineitem_seller_sku) NOT IN ('', 'None') THEN lineitem_seller_sku END AS lineitem_seller_sku,
    CASE WHEN trim(lineitem_item_price_amount) NOT IN ('', 'None') THEN lineitem_item_price_amount END AS amount_text,
    CASE WHEN trim(order_purchase_date) NOT IN ('', 'None') THEN order_purchase_date END AS bought_text,
    CASE WHEN trim(order_last_update_date) NOT IN ('', 'None') THEN order_last_update_date END AS updated_text)
  FROM (SELECT *, lineitem_item_price_amount AS amount_text, order_purchase_date AS bought_text,
          order_last_update_date AS updated_text FROM marketplace_lines)
),
typed AS (
  SELECT *, CASE WHEN regexp_full_match(amount_text, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(amount_text AS DOUBLE) END AS amount,
    try_strptime(bought_text, '%Y-%m-%dT%H:%M:%SZ') AS bought, try_strptime(updated_text, '%Y-%m-%dT%H:%M:%SZ') AS updated
  FROM given WHERE order_order_status IS DISTINCT FROM 'Canceled'
)
SELECT coalesce(lineitem_order_item_id, '') AS lineitem_order_item_id, coalesce(order_order_status, '') AS order_order_status,
  coalesce(bought, TIMESTAMP '2020-01-01') AS order_purchase_date,
  coalesce(updated, bought, TIMESTAMP '2020-01-01') AS order_last_update_date,
  coalesce(lineitem_asin, '') AS lineitem_asin, coalesce(lineitem_seller_sku, '') AS lineitem_seller_sku,
  coalesce(lineitem_quantity_ordered, 0) AS lineitem_quantity_ordered, coalesce(amount, 0) AS lineitem_item_price_amount,
  coalesce(order_is_prime, false) AS order_is_prime,
  CAST(coalesce(lineitem_item_price_currency_code, '') = 'EUR' AS INTEGER) AS currency_eur,
  CAST(coalesce(lineitem_item_price_currency_code, '') = 'GBP' AS INTEGER) AS currency_gbp,
  CAST(coalesce(lineitem_item_price_currency_code, '') NOT IN ('EUR', 'GBP') AS INTEGER) AS currency_other,
  list_filter([CASE WHEN amount_text IS NOT NULL AND amount IS NULL THEN 'lineitem_item_price_amount' END,
    CASE WHEN updated_text IS NOT NULL AND updated IS NULL THEN 'order_last_update_date' END,
    CASE WHEN bought_text IS NOT NULL AND bought IS NULL THEN 'order_purchase_date' END], lambda x: x IS NOT NULL) AS failed
FROM typed"""

FLATTEN_LISTING_FEEDS_SQL = """
WITH feeds AS (SELECT * FROM market_feeds QUALIFY row_number() OVER (PARTITION BY feed_row_id) = 1),
opened AS (
  SELECT * EXCLUDE (offers, fee_details, identifier_groups),
    unnest(CASE WHEN len(offers) > 0 THEN offers ELSE [NULL] END) AS o, fee_details, identifier_groups FROM feeds
),
paid AS (SELECT * EXCLUDE (fee_details), unnest(CASE WHEN len(fee_details) > 0 THEN fee_details ELSE [NULL] END) AS f FROM opened),
grouped AS (
  SELECT * EXCLUDE (identifier_groups), unnest(CASE WHEN len(identifier_groups) > 0 THEN identifier_groups ELSE [NULL] END) AS g FROM paid
),
named AS (SELECT *, unnest(CASE WHEN len(g.identifiers) > 0 THEN g.identifiers ELSE [NULL] END) AS i FROM grouped)
SELECT feed_row_id, feed, fetched_at, seller_sku, asin, item_name, item_condition, price, fulfillment_channel, status, total_quantity,
  details.fulfillable AS details_fulfillable, details.reserved AS details_reserved, details.inbound AS details_inbound,
  details.unfulfillable AS details_unfulfillable, sales_rank, o.seller_id AS offers_seller_id,
  o.listing_price AS offers_listing_price, o.shipping AS offers_shipping, o.is_featured AS offers_is_featured, currency, total_fee,
  f.fee_type AS fee_details_fee_type, f.amount AS fee_details_amount, g.marketplace_id AS identifier_groups_marketplace_id,
  i.identifier_type AS identifier_groups_identifiers_identifier_type, i.identifier AS identifier_groups_identifiers_identifier
FROM named"""
