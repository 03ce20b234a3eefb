"""Marketplace, advertising, web and e-mail jobs against their reference SQL."""

import pytest

from shelfcast.functions.text import repair_number
from shelfcast.plans import channels
from tests.compare import assert_same_rows

CASES = [
    ("repair_marketplace_amounts", channels.repair_marketplace_amounts, channels.REPAIR_MARKETPLACE_AMOUNTS_SQL,
     ["raw"]),
    ("marketplace_daily_sales", channels.marketplace_daily_sales, channels.MARKETPLACE_DAILY_SALES_SQL,
     ["order_marketplace_id", "lineitem_asin", "lineitem_seller_sku", "day"]),
    ("social_ads_daily", channels.social_ads_daily, channels.SOCIAL_ADS_DAILY_SQL, ["day"]),
    ("active_ad_spend", channels.active_ad_spend, channels.ACTIVE_AD_SPEND_SQL, ["adset_id", "day"]),
    ("search_ads_by_channel", channels.search_ads_by_channel, channels.SEARCH_ADS_BY_CHANNEL_SQL,
     ["day", "channel_type"]),
    ("search_ads_by_product", channels.search_ads_by_product, channels.SEARCH_ADS_BY_PRODUCT_SQL,
     ["item_key", "day", "channel_type", "bidding_strategy"]),
    ("active_campaign_counts", channels.active_campaign_counts, channels.ACTIVE_CAMPAIGN_COUNTS_SQL,
     ["day", "dimension", "value"]),
    ("missing_day_runs", channels.missing_day_runs, channels.MISSING_DAY_RUNS_SQL, ["start_day"]),
    ("sku_event_counts", channels.sku_event_counts, channels.SKU_EVENT_COUNTS_SQL, ["event_name", "sku", "day"]),
    ("ordered_product_units", channels.ordered_product_units, channels.ORDERED_PRODUCT_UNITS_SQL, ["sku", "day"]),
    ("email_event_pivot", channels.email_event_pivot, channels.EMAIL_EVENT_PIVOT_SQL,
     ["day", "origin", "event_name"]),
    ("planned_recipients", channels.planned_recipients, channels.PLANNED_RECIPIENTS_SQL, ["day"]),
    ("campaign_labels", channels.campaign_labels, channels.CAMPAIGN_LABELS_SQL, ["column", "value"]),
    ("project_spend", channels.project_spend, channels.PROJECT_SPEND_SQL, ["source", "entity_id"]),
    ("email_feature_panel", channels.email_feature_panel, channels.EMAIL_FEATURE_PANEL_SQL, ["variant_id", "day"]),
    ("attribute_ads_to_category", channels.attribute_ads_to_category, channels.ATTRIBUTE_ADS_TO_CATEGORY_SQL,
     ["ad_id"]),
    ("allocate_shared_spend", channels.allocate_shared_spend, channels.ALLOCATE_SHARED_SPEND_SQL,
     ["category", "day"]),
    ("site_traffic_daily", channels.site_traffic_daily, channels.SITE_TRAFFIC_DAILY_SQL,
     ["day", "channel", "sub_channel", "paid_type"]),
    ("product_funnel_daily", channels.product_funnel_daily, channels.PRODUCT_FUNNEL_DAILY_SQL,
     ["sku_key", "day", "channel", "sub_channel", "paid_type"]),
    ("reconcile_hierarchy", channels.reconcile_hierarchy, channels.RECONCILE_HIERARCHY_SQL, ["day", "level"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf_dir, duck, name, job, sql, key):
    assert_same_rows(job(spark, sf_dir), duck, sql, key)


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, name, job, sql, key):
    assert_same_rows(job(spark, odd_dir), duck_odd, sql, key)


def test_amounts_are_repaired_by_their_decimals(spark):
    # made-up price texts
    texts = {"5": 5.0, " 4.99 ": 4.99, "4.994.99": 4.99, "1.5 2.5": 2.0, "2 x 3.50": 3.5, "12 EUR": None, "x": None, "": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", repair_number("t").alias("n")).collect()
    assert {r["t"]: r["n"] for r in rows} == texts
