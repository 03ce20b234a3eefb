"""Jobs for the marketplace, advertising, web-analytics and e-mail sources."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import ads, email, marketplace, web
from shelfcast.functions.text import camel_case_label
from shelfcast.plans.context import AS_OF, Context
from shelfcast.plans.sql_common import (CATALOG, CURRENT_ORDERS, DAILY_SALES, panel_sql, plain_key_sql, sku_key_sql,
                                        spine_sql)
from shelfcast.session import work_dir
from shelfcast.sources.sinks import SnapshotTable

WEB_CALENDAR = (dt.date(2021, 1, 1), dt.date(2024, 6, 30))
SPEND_AS_OF = dt.date(2024, 3, 31)


def repair_marketplace_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct marketplace price text with its repaired number."""
    return marketplace.repair_amounts(Context(spark, data_dir).t.marketplace_lines)


def marketplace_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, items, mean price and business/prime shares per marketplace listing and day."""
    return marketplace.marketplace_daily_sales(Context(spark, data_dir).t.marketplace_lines)


def campaign_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-camel-case labels of web campaign and channel-group names."""
    w = Context(spark, data_dir).t.web_traffic
    vals = w.select(F.explode(F.array(
        F.struct(F.lit("ga_campaign").alias("column"), F.col("ga_campaign").alias("value")),
        F.struct(F.lit("ga_channelgrouping").alias("column"), F.col("ga_channelgrouping").alias("value")),
    )).alias("x")).select("x.*").where(F.col("value").isNotNull()).distinct()
    return vals.select("column", "value", camel_case_label("value").alias("label"))


def social_ads_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily social-ad totals and per-ad means from deduplicated ad-days."""
    return ads.social_ads_daily(Context(spark, data_dir).t.ad_insights)


def search_ads_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily search-ad metrics per channel type."""
    return ads.search_ads_by_channel(Context(spark, data_dir).t.search_ad_stats)


def search_ads_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shopping and performance-max metrics per product item, day and bidding strategy."""
    return ads.search_ads_by_product(Context(spark, data_dir).t.search_ad_stats)


def active_campaign_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct search campaigns with impressions per day, channel type and bidding strategy."""
    return ads.active_campaign_counts(Context(spark, data_dir).t.search_ad_stats)


def attribute_ads_to_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category of each social ad found in its campaign, ad set or ad name."""
    ctx = Context(spark, data_dir)
    return ads.attribute_ads_to_category(ctx.t.ad_insights, ctx.catalog())


def active_ad_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily spend and budget per ad set, weighted by the share of active ads."""
    return ads.active_ad_spend(Context(spark, data_dir).t.ad_insights)


def project_spend(spark: SparkSession, data_dir: str, as_of: dt.date = SPEND_AS_OF) -> DataFrame:
    """Next-day spend projection per social ad set and search campaign."""
    ctx = Context(spark, data_dir)
    return ads.project_spend(ctx.t.ad_insights, ctx.t.search_ad_stats, as_of)


def allocate_shared_spend(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Direct social spend per category and day plus the unattributed spend split by demand."""
    ctx = Context(spark, data_dir)
    attribution = ads.attribute_ads_to_category(ctx.t.ad_insights, ctx.catalog())
    demand = ctx.panel(as_of).groupBy("category", "day").agg(F.sum("mean_7").alias("demand"))
    return ads.allocate_shared_spend(ctx.t.ad_insights, attribution, demand)


def site_traffic_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily site traffic per channel taxonomy node."""
    return web.site_traffic_daily(Context(spark, data_dir).t.web_traffic)


def product_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web funnel sums per SKU key, day and channel taxonomy node."""
    return web.product_funnel_daily(Context(spark, data_dir).t.web_traffic)


def reconcile_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each taxonomy depth adds up to the raw daily sessions."""
    return web.reconcile_hierarchy(Context(spark, data_dir).t.web_traffic)


def missing_day_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of calendar days missing from the web-traffic site report."""
    return web.missing_day_runs(Context(spark, data_dir).t.web_traffic, *WEB_CALENDAR)


def sku_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkout, order, cancel and refund line items per SKU and day from e-mail events."""
    return email.sku_event_counts(Context(spark, data_dir).t.email_events)


def ordered_product_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per SKU and day from ordered-product e-mail events."""
    return email.ordered_product_units(Context(spark, data_dir).t.email_events)


def email_event_pivot(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Events per day, origin and kind on the full grid; ambiguous events go to the data folder's quarantine table."""
    events = Context(spark, data_dir).t.email_events
    folder = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:12]
    SnapshotTable(spark, quarantine or work_dir(spark, "quarantine", "email_events", folder)).write(email.quarantined_events(events))
    return email.email_event_pivot(events)


def planned_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaigns and recipients sent and planned per day."""
    return email.planned_recipients(Context(spark, data_dir).t.email_campaigns)


def email_feature_panel(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """E-mail features per variant and day on the spine, zero-filled."""
    ctx = Context(spark, data_dir)
    return email.email_feature_panel(ctx.whole_runs(as_of), ctx.t.email_events, ctx.t.email_campaigns)


# Reference SQL: the same results stated in plain SQL over the raw tables.

def _repair_sql(expr: str) -> str:
    t = f"trim({expr})"
    half = f"left({t}, length({t}) // 2)"
    return f"""CASE
  WHEN regexp_full_match({t}, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?') THEN TRY_CAST({t} AS DOUBLE)
  WHEN length({t}) % 2 = 0 AND {half} = right({t}, length({t}) // 2) AND regexp_full_match({half}, '\\d+\\.\\d+')
    THEN CAST({half} AS DOUBLE)
  WHEN len(regexp_extract_all({t}, '\\d+\\.\\d+')) > 0
    THEN list_avg(list_transform(regexp_extract_all({t}, '\\d+\\.\\d+'), lambda x: CAST(x AS DOUBLE)))
END"""


REPAIR_MARKETPLACE_AMOUNTS_SQL = f"""
SELECT raw, {_repair_sql('raw')} AS amount
FROM (SELECT DISTINCT lineitem_item_price_amount AS raw FROM marketplace_lines)"""

MARKETPLACE_DAILY_SALES_SQL = f"""
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY lineitem_order_item_id
      ORDER BY TRY_CAST(order_last_update_date AS TIMESTAMPTZ) DESC) AS rn
    FROM marketplace_lines) WHERE rn = 1 AND coalesce(order_order_status, '') <> 'Canceled'
)
SELECT order_marketplace_id, lineitem_asin, trim(lineitem_seller_sku) AS lineitem_seller_sku,
  CAST(TRY_CAST(order_purchase_date AS TIMESTAMPTZ) AS DATE) AS day,
  sum(lineitem_quantity_ordered) AS units, count(*) AS items,
  avg(coalesce({_repair_sql('lineitem_item_price_amount')}, 0)) AS mean_amount,
  avg(CAST(coalesce(order_is_business_order, false) AS DOUBLE)) AS business_share,
  avg(CAST(coalesce(order_is_prime, false) AS DOUBLE)) AS prime_share
FROM latest GROUP BY ALL"""

_AD_DAYS = """
ad_days AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ad_id, date_start ORDER BY impressions DESC, fetched_at DESC) AS rn
    FROM ad_insights) WHERE rn = 1
)"""

SOCIAL_ADS_DAILY_SQL = f"""WITH {_AD_DAYS}
SELECT date_start AS day, sum(clicks) AS clicks, sum(impressions) AS impressions,
  sum(inline_post_engagements) AS inline_post_engagements, coalesce(sum(link_clicks), 0) AS link_clicks,
  sum(reach) AS reach, sum(unique_clicks) AS unique_clicks, sum(spend) AS spend, count(DISTINCT ad_id) AS ads,
  sum(clicks) / count(DISTINCT ad_id) AS clicks_per_ad, sum(impressions) / count(DISTINCT ad_id) AS impressions_per_ad,
  sum(inline_post_engagements) / count(DISTINCT ad_id) AS inline_post_engagements_per_ad,
  coalesce(sum(link_clicks), 0) / count(DISTINCT ad_id) AS link_clicks_per_ad,
  sum(reach) / count(DISTINCT ad_id) AS reach_per_ad, sum(unique_clicks) / count(DISTINCT ad_id) AS unique_clicks_per_ad,
  sum(spend) / count(DISTINCT ad_id) AS spend_per_ad, avg(frequency) AS mean_frequency
FROM ad_days GROUP BY date_start"""

ACTIVE_AD_SPEND_SQL = f"""WITH {_AD_DAYS},
daily AS (
  SELECT adset_id, date_start AS day, sum(spend) AS spend, avg(adset_daily_budget) / 100.0 AS budget,
    avg(CAST(effective_status = 'ACTIVE' AS DOUBLE)) AS share
  FROM ad_days GROUP BY ALL
),
last AS (SELECT adset_id, arg_max(share, day) AS active_share FROM daily GROUP BY adset_id)
SELECT d.adset_id, d.day, d.spend, d.budget, l.active_share, d.spend * l.active_share AS weighted_spend,
  d.budget * l.active_share AS weighted_budget
FROM daily d JOIN last l USING (adset_id)"""

_SEARCH_ROWS = """
search_rows AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY segments_date, campaign_id, segments_product_item_id
      ORDER BY metrics_impressions DESC, metrics_cost_micros DESC, metrics_clicks DESC) AS rn
    FROM search_ad_stats) WHERE rn = 1
)"""

SEARCH_ADS_BY_CHANNEL_SQL = f"""WITH {_SEARCH_ROWS}
SELECT segments_date AS day, campaign_advertising_channel_type AS channel_type,
  sum(metrics_impressions) AS impressions, sum(metrics_clicks) AS clicks, sum(metrics_cost_micros) / 1e6 AS cost,
  sum(metrics_conversions) AS conversions, sum(metrics_conversions_value) AS conversions_value,
  coalesce(avg(metrics_ctr), 0) AS ctr, coalesce(avg(metrics_average_cpc), 0) AS average_cpc,
  coalesce(sum(CASE WHEN campaign_advertising_channel_type IN ('DISPLAY', 'VIDEO') THEN metrics_video_views END), 0)
    AS video_views
FROM search_rows GROUP BY ALL"""

SEARCH_ADS_BY_PRODUCT_SQL = """
WITH r AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY segments_date, campaign_id, segments_product_item_id
      ORDER BY metrics_impressions DESC, metrics_cost_micros DESC) AS rn
    FROM search_ad_stats
    WHERE segments_product_item_id IS NOT NULL
      AND campaign_advertising_channel_type IN ('SHOPPING', 'PERFORMANCE_MAX')) WHERE rn = 1
),
g AS (
  SELECT nullif(upper(regexp_replace(segments_product_item_id, '[^\\p{L}\\p{N}]', '', 'g')), '') AS item_key,
    segments_date AS day, campaign_advertising_channel_type AS channel_type,
    campaign_bidding_strategy_type AS bidding_strategy,
    sum(metrics_impressions) AS impressions, sum(metrics_clicks) AS clicks, sum(metrics_cost_micros) / 1e6 AS cost,
    sum(metrics_conversions) AS conversions, sum(metrics_conversions_value) AS conversions_value,
    coalesce(avg(metrics_ctr), 0) AS ctr, coalesce(avg(metrics_average_cpc), 0) AS average_cpc
  FROM r GROUP BY ALL
)
SELECT *, CASE WHEN cost <> 0 THEN conversions_value / cost ELSE 0 END AS roas FROM g"""

ACTIVE_CAMPAIGN_COUNTS_SQL = """
WITH r AS (SELECT * FROM search_ad_stats WHERE metrics_impressions > 0),
grid AS (
  SELECT d.day, g.dimension, g.value FROM (SELECT DISTINCT segments_date AS day FROM r) d CROSS JOIN (VALUES
    ('channel', 'SHOPPING'), ('channel', 'PERFORMANCE_MAX'), ('channel', 'SEARCH'), ('channel', 'DISPLAY'),
    ('channel', 'VIDEO'), ('bidding', 'MAXIMIZE_CONVERSION_VALUE'), ('bidding', 'MANUAL_CPC'),
    ('bidding', 'TARGET_SPEND'), ('bidding', 'MAXIMIZE_CONVERSIONS'), ('bidding', 'TARGET_CPA'),
    ('bidding', 'TARGET_ROAS')) g(dimension, value)
),
counts AS (
  SELECT segments_date AS day, 'channel' AS dimension, campaign_advertising_channel_type AS value,
    count(DISTINCT campaign_id) AS campaigns FROM r GROUP BY ALL
  UNION ALL
  SELECT segments_date, 'bidding', campaign_bidding_strategy_type, count(DISTINCT campaign_id) FROM r GROUP BY ALL
)
SELECT g.day, g.dimension, g.value, coalesce(c.campaigns, 0) AS campaigns
FROM grid g LEFT JOIN counts c USING (day, dimension, value)"""

MISSING_DAY_RUNS_SQL = """
WITH cal AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2021-01-01', DATE '2024-07-01', INTERVAL 1 DAY) t(d)),
missing AS (
  SELECT day FROM cal WHERE day NOT IN (SELECT DISTINCT ga_date FROM web_traffic WHERE ga_productsku IS NULL)
),
g AS (SELECT day, day - CAST(row_number() OVER (ORDER BY day) AS INTEGER) AS grp FROM missing)
SELECT min(day) AS start_day, max(day) AS end_day, CAST(count(*) AS INTEGER) AS days,
  CASE WHEN min(day) = DATE '2021-01-01' THEN 'leading' WHEN max(day) = DATE '2024-06-30' THEN 'trailing'
       ELSE 'inner' END AS kind
FROM g GROUP BY grp"""

SKU_EVENT_COUNTS_SQL = """
WITH ev AS (
  SELECT event_name, CAST(datetime AS DATE) AS day,
    CAST(json_extract(event_properties, '$."$extra".line_items') AS JSON[]) AS items
  FROM email_events
  WHERE event_name IN ('Started Checkout', 'Placed Order', 'Cancelled Order', 'Refunded Order')
    AND json_valid(event_properties)
),
li AS (SELECT event_name, day, trim(json_extract_string(unnest(items), '$.sku')) AS sku FROM ev)
SELECT event_name, sku, day, count(*) AS line_items FROM li WHERE sku IS NOT NULL AND sku <> '' GROUP BY ALL"""

ORDERED_PRODUCT_UNITS_SQL = """
WITH ev AS (
  SELECT CAST(datetime AS DATE) AS day, json_extract_string(event_properties, '$.SKU') AS sku,
    TRY_CAST(json_extract(event_properties, '$.Quantity') AS DOUBLE) AS q
  FROM email_events WHERE event_name = 'Ordered Product' AND json_valid(event_properties)
)
SELECT trim(sku) AS sku, day, CAST(sum(coalesce(q, 0)) AS BIGINT) AS units
FROM ev WHERE sku IS NOT NULL AND trim(sku) <> '' GROUP BY ALL"""

EMAIL_EVENT_PIVOT_SQL = """
WITH ev AS (
  SELECT CAST(datetime AS DATE) AS day,
    coalesce(trim(campaign_id), '') <> '' AS c, coalesce(trim(flow_id), '') <> '' AS f, event_name
  FROM email_events
),
counted AS (
  SELECT day, CASE WHEN c THEN 'Campaign' WHEN f THEN 'Flow' ELSE 'Other' END AS origin, event_name
  FROM ev WHERE NOT (c AND f)
),
grid AS (
  SELECT d.day, o.origin, n.event_name FROM (SELECT DISTINCT day FROM counted) d
  CROSS JOIN (VALUES ('Campaign'), ('Flow'), ('Other')) o(origin)
  CROSS JOIN (VALUES ('Active on Site'), ('Bounced Email'), ('Cancelled Order'), ('Clicked Email'),
    ('Marked Email as Spam'), ('Opened Email'), ('Ordered Product'), ('Placed Order'), ('Received Email'),
    ('Refunded Order'), ('Started Checkout'), ('Subscribed to List'), ('Unsubscribed'), ('Viewed Product')) n(event_name)
)
SELECT g.day, g.origin, g.event_name, count(c.day) AS events
FROM grid g LEFT JOIN counted c USING (day, origin, event_name) GROUP BY ALL"""

PLANNED_RECIPIENTS_SQL = """
WITH c AS (SELECT *, lower(trim(status)) AS s FROM email_campaigns),
rows AS (
  SELECT CAST(sent_at AS DATE) AS day, 1 AS sent, 0 AS planned, coalesce(num_recipients, 0) AS sr, 0 AS pr
  FROM c WHERE s = 'sent'
  UNION ALL
  SELECT CAST(send_time AS DATE), 0, 1, 0,
    coalesce(list_sum([coalesce(x.person_count, 0) FOR x IN coalesce(lists, [])]), 0)
  FROM c WHERE s <> 'sent' AND s <> 'cancelled' AND send_time IS NOT NULL
)
SELECT day, sum(sent) AS sent_campaigns, sum(sr) AS sent_recipients, sum(planned) AS planned_campaigns,
  sum(pr) AS planned_recipients
FROM rows WHERE day IS NOT NULL GROUP BY day"""

CAMPAIGN_LABELS_SQL = """
WITH vals AS (
  SELECT DISTINCT 'ga_campaign' AS "column", ga_campaign AS value FROM web_traffic WHERE ga_campaign IS NOT NULL
  UNION
  SELECT DISTINCT 'ga_channelgrouping', ga_channelgrouping FROM web_traffic WHERE ga_channelgrouping IS NOT NULL
),
words AS (
  SELECT "column", value,
    list_filter(regexp_split_to_array(regexp_replace(value, '["()]', '', 'g'), '\\s+'), lambda w: w <> '') AS ws
  FROM vals
)
SELECT "column", value,
  coalesce(lower(ws[1]), '') || array_to_string(list_transform(ws[2:], lambda w: upper(w[1]) || lower(w[2:])), '')
    AS label
FROM words"""

PROJECT_SPEND_SQL = f"""WITH {_AD_DAYS}, {_SEARCH_ROWS},
social_days AS (
  SELECT adset_id, date_start AS day, sum(spend) AS spend, avg(adset_daily_budget) / 100.0 AS budget
  FROM ad_days WHERE date_start <= DATE '2024-03-31' GROUP BY ALL
),
last_day AS (SELECT * FROM social_days QUALIFY row_number() OVER (PARTITION BY adset_id ORDER BY day DESC) = 1)
SELECT 'social' AS source, CAST(adset_id AS VARCHAR) AS entity_id,
  CASE WHEN budget > spend THEN (budget + spend) / 2 ELSE spend END AS projected
FROM last_day
UNION ALL
SELECT 'search', CAST(campaign_id AS VARCHAR),
  sum(metrics_cost_micros / 1e6 * (datediff('day', DATE '2024-03-28', segments_date) + 1)) / 10.0
FROM search_rows WHERE segments_date BETWEEN DATE '2024-03-28' AND DATE '2024-03-31'
GROUP BY campaign_id"""

EMAIL_FEATURE_PANEL_SQL = f"""WITH {CATALOG}, {spine_sql()},
events AS ({SKU_EVENT_COUNTS_SQL}),
ordered AS ({ORDERED_PRODUCT_UNITS_SQL}),
event_days AS (
  SELECT {sku_key_sql('sku')} AS sku_key, day,
    sum(line_items) FILTER (WHERE event_name = 'Started Checkout') AS checkout_lines,
    sum(line_items) FILTER (WHERE event_name = 'Placed Order') AS order_lines,
    sum(line_items) FILTER (WHERE event_name = 'Cancelled Order') AS cancel_lines,
    sum(line_items) FILTER (WHERE event_name = 'Refunded Order') AS refund_lines
  FROM events GROUP BY ALL
),
ordered_days AS (SELECT {sku_key_sql('sku')} AS sku_key, day, sum(units) AS ordered_units FROM ordered GROUP BY ALL),
sends AS (
  SELECT CAST(sent_at AS DATE) AS day, count(*) AS campaigns_sent, sum(num_recipients) AS recipients
  FROM email_campaigns WHERE lower(trim(status)) = 'sent' AND sent_at IS NOT NULL GROUP BY 1
)
SELECT s.variant_id, s.day,
  CAST(coalesce(e.checkout_lines, 0) AS BIGINT) AS checkout_lines,
  CAST(coalesce(e.order_lines, 0) AS BIGINT) AS order_lines,
  CAST(coalesce(e.cancel_lines, 0) AS BIGINT) AS cancel_lines,
  CAST(coalesce(e.refund_lines, 0) AS BIGINT) AS refund_lines,
  CAST(coalesce(o.ordered_units, 0) AS BIGINT) AS ordered_units,
  coalesce(c.campaigns_sent, 0) AS campaigns_sent, CAST(coalesce(c.recipients, 0) AS BIGINT) AS recipients
FROM spine s
LEFT JOIN event_days e ON e.sku_key = s.sku_key AND e.day = s.day
LEFT JOIN ordered_days o ON o.sku_key = s.sku_key AND o.day = s.day
LEFT JOIN sends c ON c.day = s.day
WHERE s.day <= DATE '2024-06-30'"""

# Category per social ad (CTE attribution), after the catalogue CTEs.
_ATTRIBUTION = """
ads AS (
  SELECT ad_id, campaign_name, adset_name, ad_name FROM ad_insights
  QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY fetched_at DESC) = 1
),
categories AS (SELECT DISTINCT category FROM catalog WHERE category IS NOT NULL),
names AS (
  SELECT ad_id, 1 AS depth, 'campaign' AS level, campaign_name AS name FROM ads
  UNION ALL SELECT ad_id, 2, 'adset', adset_name FROM ads
  UNION ALL SELECT ad_id, 3, 'ad', ad_name FROM ads
),
hits AS (
  SELECT n.ad_id, n.depth, n.level, c.category, strpos(n.name, c.category) AS pos
  FROM names n JOIN categories c ON strpos(n.name, c.category) > 0
),
best AS (
  SELECT * FROM hits
  QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY depth, pos, length(category) DESC, category) = 1
),
attribution AS (
  SELECT a.ad_id, coalesce(b.category, 'Rest') AS category, coalesce(b.level, 'none') AS level
  FROM ads a LEFT JOIN best b ON b.ad_id = a.ad_id
)"""

ATTRIBUTE_ADS_TO_CATEGORY_SQL = f"WITH {CATALOG}, {_ATTRIBUTION} SELECT * FROM attribution"

ALLOCATE_SHARED_SPEND_SQL = f"""WITH {CURRENT_ORDERS}, {CATALOG}, {DAILY_SALES}, {panel_sql()}, {_ATTRIBUTION}, {_AD_DAYS},
ad_spend AS (
  SELECT coalesce(a.category, 'Rest') AS category, d.date_start AS day, d.spend
  FROM ad_days d LEFT JOIN attribution a ON a.ad_id = d.ad_id
),
by_category AS (SELECT category, day, sum(spend) AS spend FROM ad_spend GROUP BY ALL),
direct AS (SELECT category, day, spend AS direct FROM by_category WHERE category <> 'Rest'),
rest AS (SELECT day, spend AS rest FROM by_category WHERE category = 'Rest'),
demand AS (SELECT category, day, sum(mean_7) AS demand FROM panel WHERE category IS NOT NULL GROUP BY ALL),
allocation AS (
  SELECT d.category, d.day,
    CASE WHEN sum(d.demand) OVER w <> 0 THEN r.rest * d.demand / sum(d.demand) OVER w
         ELSE r.rest / count(*) OVER w END AS allocated
  FROM demand d JOIN rest r ON r.day = d.day
  WINDOW w AS (PARTITION BY d.day)
)
SELECT coalesce(x.category, y.category) AS category, coalesce(x.day, y.day) AS day,
  coalesce(x.direct, 0) AS direct, coalesce(y.allocated, 0) AS allocated,
  coalesce(x.direct, 0) + coalesce(y.allocated, 0) AS total
FROM direct x FULL JOIN allocation y ON x.category = y.category AND x.day = y.day"""

def _web_nodes(where: str) -> str:
    """Distinct web-report rows matching ``where`` with channel, sub-channel and paid type (CTE nodes)."""
    return f"""
site AS (SELECT DISTINCT * FROM web_traffic WHERE {where}),
classified AS (
  SELECT *, lower(coalesce(ga_source, '')) AS src,
    CASE
      WHEN (length(coalesce(ga_source, '')) = 17 AND starts_with(coalesce(ga_source, ''), '23'))
        OR starts_with(coalesce(ga_source, ''), 'ig_campaign_id') THEN 'Social'
      WHEN ga_channelgrouping = '(Other)' THEN CASE
        WHEN regexp_matches(lower(coalesce(ga_source, '')), 'facebook|instagram|pinterest|tiktok|youtube|snapchat')
          THEN 'Social'
        WHEN regexp_matches(lower(coalesce(ga_source, '')), 'google|bing') AND lower(coalesce(ga_medium, '')) = 'cpc'
          THEN 'Paid Search'
        WHEN regexp_matches(lower(coalesce(ga_source, '')), 'newsletter|klaviyo') THEN 'Email'
        ELSE 'Referral' END
      ELSE ga_channelgrouping
    END AS channel,
    lower(regexp_replace(coalesce(ga_campaign, ''), '\\s+', '', 'g')) AS compact_campaign
  FROM site
),
nodes AS (
  SELECT *,
    CASE channel
      WHEN 'Social' THEN coalesce(
        list_filter(['instagram', 'facebook', 'pinterest', 'youtube', 'snapchat', 'tiktok'],
                    lambda n: contains(src, n))[1],
        CASE src WHEN 'ig' THEN 'instagram' WHEN 'fb' THEN 'facebook' ELSE 'rest' END)
      WHEN 'Paid Search' THEN coalesce(
        list_filter(['smartshopping', 'discovery', 'pmax', 'display', 'search'],
                    lambda k: contains(compact_campaign, k))[1],
        'rest')
    END AS sub_channel,
    CASE WHEN channel = 'Social' THEN CASE WHEN ga_campaign = '(not set)' THEN 'organic' ELSE 'paid' END END
      AS paid_type
  FROM classified
)"""


_SITE_SUMS = """sum(ga_users) AS users, sum(ga_newusers) AS new_users, sum(ga_sessions) AS sessions,
  avg(ga_bouncerate) AS bounce_rate, avg(ga_avgsessionduration) AS session_duration"""

SITE_TRAFFIC_DAILY_SQL = f"""WITH {_web_nodes("ga_productsku IS NULL")}
SELECT ga_date AS day, channel, CAST(NULL AS VARCHAR) AS sub_channel, CAST(NULL AS VARCHAR) AS paid_type, {_SITE_SUMS}
FROM nodes GROUP BY ga_date, channel
UNION ALL
SELECT ga_date, channel, sub_channel, NULL, {_SITE_SUMS}
FROM nodes WHERE sub_channel IS NOT NULL GROUP BY ga_date, channel, sub_channel
UNION ALL
SELECT ga_date, channel, sub_channel, paid_type, {_SITE_SUMS}
FROM nodes WHERE paid_type IS NOT NULL GROUP BY ga_date, channel, sub_channel, paid_type"""

_FUNNEL_SUMS = """sum(ga_productdetailviews) AS detail_views, sum(ga_productaddstocart) AS adds_to_cart,
  sum(ga_productcheckouts) AS checkouts, sum(ga_uniquepurchases) AS purchases, sum(ga_itemrevenue) AS item_revenue"""

PRODUCT_FUNNEL_DAILY_SQL = f"""WITH {_web_nodes("ga_productsku IS NOT NULL")},
keyed AS (SELECT *, {plain_key_sql('ga_productsku')} AS sku_key FROM nodes),
rolled AS (
  SELECT sku_key, ga_date AS day, channel, CAST(NULL AS VARCHAR) AS sub_channel, CAST(NULL AS VARCHAR) AS paid_type,
    {_FUNNEL_SUMS}
  FROM keyed GROUP BY sku_key, ga_date, channel
  UNION ALL
  SELECT sku_key, ga_date, channel, sub_channel, NULL, {_FUNNEL_SUMS}
  FROM keyed WHERE sub_channel IS NOT NULL GROUP BY sku_key, ga_date, channel, sub_channel
  UNION ALL
  SELECT sku_key, ga_date, channel, sub_channel, paid_type, {_FUNNEL_SUMS}
  FROM keyed WHERE paid_type IS NOT NULL GROUP BY sku_key, ga_date, channel, sub_channel, paid_type
)
SELECT *, coalesce(CASE WHEN detail_views <> 0 THEN item_revenue / detail_views END, 0) AS mean_revenue_per_view
FROM rolled"""

RECONCILE_HIERARCHY_SQL = f"""WITH traffic AS ({SITE_TRAFFIC_DAILY_SQL}),
nodes AS (
  SELECT day, channel, sessions,
    1 + CAST(sub_channel IS NOT NULL AS INTEGER) + CAST(paid_type IS NOT NULL AS INTEGER) AS depth
  FROM traffic
),
deepest AS (SELECT *, max(depth) OVER (PARTITION BY day, channel) AS max_depth FROM nodes),
levels AS (SELECT * FROM (VALUES (1, 'channel'), (2, 'sub_channel'), (3, 'paid_type')) l(d, level)),
rolled AS (
  SELECT n.day, l.level, sum(n.sessions) AS rolled
  FROM deepest n JOIN levels l ON n.depth = least(l.d, n.max_depth) GROUP BY ALL
),
raw AS (
  SELECT ga_date AS day, sum(ga_sessions) AS raw
  FROM (SELECT DISTINCT * FROM web_traffic WHERE ga_productsku IS NULL) GROUP BY ga_date
)
SELECT coalesce(r.day, w.day) AS day, r.level, CAST(coalesce(r.rolled, 0) AS BIGINT) AS rolled,
  CAST(coalesce(w.raw, 0) AS BIGINT) AS raw, coalesce(r.rolled, 0) = coalesce(w.raw, 0) AS ok
FROM rolled r FULL JOIN raw w ON w.day = r.day"""
