"""Jobs for the catalogue, order lines, daily sales and the sales panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import orders as ords
from shelfcast.operators import panel as pnl
from shelfcast.operators.catalog import CATALOG_COLUMNS, identifier_conflicts
from shelfcast.operators.cleaning import category_codes, downcast_plan
from shelfcast.plans.context import AS_OF, Context, as_date
from shelfcast.plans.sql_common import CATALOG, CURRENT_ORDERS, DAILY_SALES, panel_sql, sku_key_sql, spine_sql
from shelfcast.session import work_dir
from shelfcast.sources.sinks import SnapshotTable


def product_catalog(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Current catalogue, one row per variant; written as a new snapshot of the catalogue table."""
    ctx = Context(spark, data_dir)
    table = SnapshotTable(spark, out or work_dir(spark, "tables", "product_catalog"))
    return table.write(ctx.catalog().select(*CATALOG_COLUMNS))


def product_day_spine(spark: SparkSession, data_dir: str, as_of=AS_OF, out: str | None = None) -> DataFrame:
    """Variant x day spine from 2020-01-01 to as_of + 200 days; written for the panel jobs.

    The rows returned are made from the same stored variants as the table: that
    takes less than reading all of their days back.
    """
    ctx = Context(spark, data_dir)
    spine = ctx.spine(as_of, stored=True).select("variant_id", "product_id", "sku_key", "category", "day", "list_price",
                                                 "time_idx")
    SnapshotTable(spark, out or work_dir(spark, "tables", "product_day_spine")).write(spine)
    return spine


def shop_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, lines, cancelled share, net units and mean price per SKU key and UTC day."""
    return Context(spark, data_dir).daily_sales()


def shop_sales_panel(spark: SparkSession, data_dir: str, as_of=AS_OF, out: str | None = None) -> DataFrame:
    """Dense zero-filled variant x day sales panel with features; written for modelling."""
    ctx = Context(spark, data_dir)
    panel = ctx.panel(as_of).select(*pnl.PANEL_COLUMNS)
    return SnapshotTable(spark, out or work_dir(spark, "tables", "shop_sales_panel")).write(panel)


def rolling_demand(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Trailing 7- and 30-day means of net units including today, and today's deviation."""
    p = Context(spark, data_dir).panel(as_of)
    return p.select(
        "variant_id", "day", "mean_7", "mean_30", "diff_7", (F.col("net_units") - F.col("mean_30")).alias("diff_30"))


def lag_one_year(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Net units twelve calendar months earlier with the leap-day rule."""
    return Context(spark, data_dir).panel(as_of).select("variant_id", "day", "last_year")


def price_carry_forward(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Last observed selling price carried forward per variant, else the list price."""
    return Context(spark, data_dir).panel(as_of).select("variant_id", "day", "price")


def trim_before_first_sale(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Panel rows from each variant's first positive demand on."""
    p = Context(spark, data_dir).panel(as_of)
    return pnl.trim_before_first_sale(p).select("variant_id", "day", "net_units")


def denormalize_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current order lines with discounts, taxes and properties folded in and order fields attached."""
    return Context(spark, data_dir).denormalized_lines().select(*ords.DENORMALIZED_COLUMNS)


def backfill_line_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with missing SKU keys, variant and product ids filled from the catalogue."""
    ctx = Context(spark, data_dir)
    return ords.backfill_keys(ctx.t.order_lines, ctx.catalog())


def order_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """EUR, cancelled, web, pre-order and new-customer flags, gateway group and locale per order."""
    return ords.order_flags(Context(spark, data_dir).t.shop_orders)


def order_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes from order creation to processing and to closing."""
    return ords.order_durations(Context(spark, data_dir).t.shop_orders)


def impute_tax_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tax rate per line, missing ones filled with the locale's most common rate."""
    return ords.impute_tax_rate(Context(spark, data_dir).denormalized_lines())


def discount_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line, order and current discount rates per current order line."""
    ctx = Context(spark, data_dir)
    return ords.discount_rates(ctx.denormalized_lines(), ctx.t.shop_orders)


def category_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-based code per catalogue category in binary sort order."""
    return category_codes(Context(spark, data_dir).catalog(), "category")


def identifier_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Barcodes with several SKU keys and SKU keys with several barcodes, per status."""
    return identifier_conflicts(Context(spark, data_dir).catalog())


def downcast_numerics(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Narrowest safe type per numeric column of the sales panel."""
    # runs of days without a change hold the same values as their days
    p = Context(spark, data_dir).runs(as_date(as_of)).select(*[c for c in pnl.PANEL_COLUMNS if c != "day"])
    return downcast_plan(p)


# Reference SQL: the same results stated in plain SQL over the raw tables.

PRODUCT_CATALOG_SQL = f"WITH {CATALOG} SELECT * FROM catalog"

SHOP_DAILY_SALES_SQL = f"WITH {CURRENT_ORDERS}, {CATALOG}, {DAILY_SALES} SELECT * FROM daily"

PRODUCT_DAY_SPINE_SQL = f"WITH {CATALOG}, {spine_sql()} SELECT * FROM spine"

_PANEL = f"WITH {CURRENT_ORDERS}, {CATALOG}, {DAILY_SALES}, {panel_sql()}"

SHOP_SALES_PANEL_SQL = f"""{_PANEL}
SELECT variant_id, day, units, net_units, price, mean_7, mean_30, diff_7, last_year FROM panel"""

ROLLING_DEMAND_SQL = f"""{_PANEL}
SELECT variant_id, day, mean_7, mean_30, diff_7, net_units - mean_30 AS diff_30 FROM panel"""

LAG_ONE_YEAR_SQL = f"{_PANEL} SELECT variant_id, day, last_year FROM panel"

PRICE_CARRY_FORWARD_SQL = f"{_PANEL} SELECT variant_id, day, price FROM panel"

TRIM_BEFORE_FIRST_SALE_SQL = f"""{_PANEL},
firsts AS (SELECT variant_id, min(day) FILTER (WHERE net_units > 0) AS first_sale, min(day) AS first_day
           FROM panel GROUP BY variant_id)
SELECT p.variant_id, p.day, p.net_units FROM panel p JOIN firsts f USING (variant_id)
WHERE coalesce(p.day >= f.first_sale, p.day > f.first_day)"""

_CURRENT_LINES = """
cur_lines AS (
  SELECT l.*, o.id AS order_id, o.created_at, o.currency, o.source_name, o.customer_locale,
         o.cancelled_at IS NOT NULL AS cancelled
  FROM (SELECT DISTINCT ON (_airbyte_line_items_hashid) * FROM order_lines) l
  JOIN cur_orders o USING (_airbyte_orders_hashid)
),
denorm AS (
  SELECT id AS line_id, order_id, sku, variant_id, quantity, price,
    coalesce(list_sum([coalesce(d.amount, 0) FOR d IN coalesce(discount_allocations, [])]), 0) AS discount_sum,
    CASE WHEN len(coalesce(tax_lines, [])) > 0 THEN list_sum([coalesce(t.rate, 0) FOR t IN tax_lines]) END AS tax_rate,
    CASE WHEN len(coalesce(tax_lines, [])) > 0 THEN list_sum([coalesce(t.price, 0) FOR t IN tax_lines]) END AS tax_sum,
    list_sort(list_distinct([p.name FOR p IN coalesce(properties, []) IF p.name IS NOT NULL])) AS property_names,
    created_at, currency, source_name, customer_locale, cancelled
  FROM cur_lines
)"""

DENORMALIZE_ORDER_LINES_SQL = f"WITH {CURRENT_ORDERS}, {_CURRENT_LINES} SELECT * FROM denorm"

BACKFILL_LINE_KEYS_SQL = f"""WITH {CATALOG},
lines AS (SELECT DISTINCT ON (_airbyte_line_items_hashid) _airbyte_line_items_hashid AS line_hashid,
            {sku_key_sql('sku')} AS own_key, nullif(variant_id, 0) AS variant_id, nullif(product_id, 0) AS product_id
          FROM order_lines),
step1 AS (SELECT l.line_hashid, coalesce(l.own_key, c.sku_key) AS sku_key, l.variant_id, l.product_id
          FROM lines l LEFT JOIN catalog c ON c.variant_id = l.variant_id),
by_key AS (SELECT sku_key, min(variant_id) AS kvid, arg_min(product_id, variant_id) AS kpid
           FROM catalog GROUP BY sku_key)
SELECT s.line_hashid, s.sku_key, coalesce(s.variant_id, k.kvid) AS variant_id,
       coalesce(s.product_id, k.kpid) AS product_id
FROM step1 s LEFT JOIN by_key k ON k.sku_key = s.sku_key"""

ORDER_FLAGS_SQL = f"""WITH {CURRENT_ORDERS}
SELECT id AS order_id, coalesce(currency = 'EUR', false) AS is_eur, cancelled_at IS NOT NULL AS cancelled,
  coalesce(source_name = 'web', false) AS web,
  (lower(coalesce(tags, '')) LIKE '%vorbestellung%' OR lower(coalesce(tags, '')) LIKE '%preorder%') AS preorder,
  coalesce(customer_orders_count <= 1, true) AS new_customer,
  nullif(lower(substr(trim(customer_locale), 1, 2)), '') AS locale2,
  CASE WHEN gateway IS NULL OR trim(gateway) = '' THEN 'unknown'
       WHEN gateway IN ('shopify_payments', 'paypal', 'klarna') THEN gateway ELSE 'other' END AS gateway_group
FROM cur_orders"""

ORDER_DURATIONS_SQL = f"""WITH {CURRENT_ORDERS}
SELECT id AS order_id,
  (epoch_us(processed_at) - epoch_us(created_at)) / 60000000.0 AS minutes_to_process,
  (epoch_us(closed_at) - epoch_us(created_at)) / 60000000.0 AS minutes_to_close
FROM cur_orders"""

IMPUTE_TAX_RATE_SQL = f"""WITH {CURRENT_ORDERS}, {_CURRENT_LINES},
d AS (SELECT *, nullif(lower(substr(trim(customer_locale), 1, 2)), '') AS locale2 FROM denorm),
counts AS (SELECT locale2, tax_rate, count(*) AS n FROM d WHERE tax_rate IS NOT NULL GROUP BY ALL),
tops AS (SELECT locale2, tax_rate, n, max(n) OVER (PARTITION BY locale2) AS top FROM counts),
modes AS (SELECT locale2, CASE WHEN count(*) = 1 THEN any_value(tax_rate) ELSE 0 END AS mode
          FROM tops WHERE n = top GROUP BY locale2)
SELECT d.line_id, d.locale2, coalesce(d.tax_rate, m.mode, 0) AS rate, d.tax_rate IS NULL AS imputed,
  d.price * d.quantity - d.price * d.quantity / (1 + coalesce(d.tax_rate, m.mode, 0)) AS included_tax
FROM d LEFT JOIN modes m ON m.locale2 IS NOT DISTINCT FROM d.locale2"""

DISCOUNT_RATES_SQL = f"""WITH {CURRENT_ORDERS}, {_CURRENT_LINES},
g AS (SELECT *, price * quantity AS gross, sum(price * quantity) OVER (PARTITION BY order_id) AS order_gross
      FROM denorm)
SELECT g.line_id,
  coalesce(CASE WHEN g.gross <> 0 THEN g.discount_sum / g.gross END, 0) AS line_rate,
  coalesce(CASE WHEN g.order_gross <> 0 THEN o.total_discounts / g.order_gross END, 0) AS order_rate,
  coalesce(CASE WHEN o.current_total_price + o.total_discounts <> 0
    THEN o.total_discounts / (o.current_total_price + o.total_discounts) END, 0) AS current_rate
FROM g LEFT JOIN cur_orders o ON o.id = g.order_id"""

CATEGORY_CODES_SQL = f"""WITH {CATALOG}
SELECT category, CAST(row_number() OVER (ORDER BY encode(category)) - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT category FROM catalog WHERE category IS NOT NULL)"""

IDENTIFIER_CONFLICTS_SQL = f"""WITH {CATALOG},
r AS (SELECT DISTINCT status, barcode, sku_key FROM catalog WHERE barcode IS NOT NULL)
SELECT status, 'barcode' AS kind, barcode AS identifier, count(DISTINCT sku_key) AS n_other
FROM r GROUP BY status, barcode HAVING count(DISTINCT sku_key) > 1
UNION ALL
SELECT status, 'sku' AS kind, sku_key AS identifier, count(DISTINCT barcode) AS n_other
FROM r GROUP BY status, sku_key HAVING count(DISTINCT barcode) > 1"""

DOWNCAST_NUMERICS_SQL = f"""{_PANEL},
cells AS (
  SELECT * FROM (
    SELECT CAST(variant_id AS DOUBLE) AS variant_id, units, net_units, price, mean_7, mean_30, diff_7, last_year
    FROM panel)
  UNPIVOT INCLUDE NULLS (v FOR "column" IN (COLUMNS(*)))
),
ranges AS (
  SELECT "column", min(v) AS min_value, max(v) AS max_value,
    bool_and(v IS NULL OR v = floor(v)) AS integral,
    bool_and(v IS NULL OR CAST(CAST(v AS FLOAT) AS DOUBLE) = v) AS float_safe
  FROM cells GROUP BY "column"
)
SELECT "column", min_value, max_value,
  CASE
    WHEN integral AND min_value > -128 AND max_value < 127 THEN 'tinyint'
    WHEN integral AND min_value > -32768 AND max_value < 32767 THEN 'smallint'
    WHEN integral AND min_value > -2147483648 AND max_value < 2147483647 THEN 'int'
    WHEN integral THEN 'bigint'
    WHEN float_safe AND min_value > -3.4028234663852886e38 AND max_value < 3.4028234663852886e38 THEN 'float'
    ELSE 'double'
  END AS chosen_type
FROM ranges"""
