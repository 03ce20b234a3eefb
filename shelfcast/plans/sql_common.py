"""Shared pieces of the reference SQL that state what the sales jobs return.

The reference SQL is plain SQL over the raw tables registered as views under
their own names (it runs in DuckDB in the tests). It is written
independently of the Spark code, row by row, as a second statement of each
job's result.
"""

from __future__ import annotations


def sku_key_sql(expr: str) -> str:
    """SQL for the SKU join key: upper case, before the first comma, letters and digits only."""
    return f"nullif(upper(regexp_replace(split_part({expr}, ',', 1), '[^\\p{{L}}\\p{{N}}]', '', 'g')), '')"


def plain_key_sql(expr: str) -> str:
    return f"nullif(upper(regexp_replace({expr}, '[^\\p{{L}}\\p{{N}}]', '', 'g')), '')"


def current_orders_sql(orders: str = "shop_orders", prefix: str = "") -> str:
    """The latest version of every order as CTE ``{prefix}cur_orders``, from the rows in ``orders``."""
    return f"""
{prefix}cur_orders AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id
      ORDER BY updated_at DESC, _airbyte_emitted_at DESC, _airbyte_orders_hashid DESC) AS rn
    FROM {orders}) WHERE rn = 1
)"""


CURRENT_ORDERS = current_orders_sql()


def catalog_sql(variants: str = "shop_variants", prefix: str = "") -> str:
    """The current catalogue as CTEs ``{prefix}catalog`` and helpers, from the variant rows in ``variants``."""
    return f"""
{prefix}cur_variants AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id
      ORDER BY updated_at DESC, _airbyte_emitted_at DESC, _airbyte_variants_hashid DESC) AS rn
    FROM {variants}) WHERE rn = 1
),
{prefix}cur_products AS (
  SELECT id,
    first(title ORDER BY updated_at DESC, _airbyte_emitted_at DESC, _airbyte_products_hashid DESC)
      FILTER (WHERE title IS NOT NULL) AS title,
    first(product_type ORDER BY updated_at DESC, _airbyte_emitted_at DESC, _airbyte_products_hashid DESC)
      FILTER (WHERE product_type IS NOT NULL) AS product_type,
    first(status ORDER BY updated_at DESC, _airbyte_emitted_at DESC, _airbyte_products_hashid DESC)
      FILTER (WHERE status IS NOT NULL) AS status
  FROM shop_products GROUP BY id
),
{prefix}catalog AS (
  SELECT v.id AS variant_id, v.product_id,
    trim(split_part(v.sku, ',', 1)) AS sku,
    {sku_key_sql('v.sku')} AS sku_key,
    nullif(regexp_replace(regexp_replace(trim(v.barcode), '\\.0$', ''), '[^0-9]', '', 'g'), '') AS barcode,
    p.title AS product_title,
    CASE WHEN trim(p.product_type) <> ''
      THEN upper(substr(trim(p.product_type), 1, 1)) || substr(trim(p.product_type), 2) END AS category,
    p.status,
    v.price,
    coalesce(v.compare_at_price, v.price) AS compare_at_price,
    CASE WHEN v.inventory_quantity IS NOT NULL THEN greatest(v.inventory_quantity, 0) END AS stock,
    v.updated_at
  FROM {prefix}cur_variants v LEFT JOIN {prefix}cur_products p ON p.id = v.product_id
  WHERE {sku_key_sql('v.sku')} IS NOT NULL
)"""


CATALOG = catalog_sql()

def daily_sales_sql(prefix: str = "") -> str:
    """Shop sales per SKU key and day as CTE ``{prefix}daily``, over ``{prefix}cur_orders`` and ``catalog``."""
    return f"""
{prefix}sale_orders AS (
  SELECT _airbyte_orders_hashid, CAST(created_at AS DATE) AS day, cancelled_at IS NOT NULL AS cancelled
  FROM {prefix}cur_orders WHERE NOT coalesce(test, false) AND created_at IS NOT NULL
),
{prefix}sale_lines AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY _airbyte_line_items_hashid) AS rn FROM order_lines) WHERE rn = 1
),
{prefix}keyed_lines AS (
  SELECT coalesce({sku_key_sql('l.sku')}, c.sku_key) AS sku_key, o.day, l.quantity, l.price,
    l.total_discount, o.cancelled
  FROM {prefix}sale_lines l JOIN {prefix}sale_orders o USING (_airbyte_orders_hashid)
  LEFT JOIN catalog c ON c.variant_id = nullif(l.variant_id, 0)
),
{prefix}daily AS (
  SELECT sku_key, day, sum(quantity) AS units, count(*) AS lines,
    avg(CAST(cancelled AS DOUBLE)) AS cancelled_share,
    sum(quantity) * (1 - avg(CAST(cancelled AS DOUBLE))) AS net_units,
    avg(price) AS mean_price, avg(total_discount) AS mean_discount
  FROM {prefix}keyed_lines WHERE sku_key IS NOT NULL GROUP BY sku_key, day
)"""


DAILY_SALES = daily_sales_sql()


def spine_sql(as_of: str = "2024-06-30", ahead: int = 200) -> str:
    return f"""
days AS (
  SELECT CAST(d AS DATE) AS day FROM range(DATE '2020-01-01', DATE '{as_of}' + INTERVAL {ahead + 1} DAY,
    INTERVAL 1 DAY) t(d)
),
spine AS (
  SELECT c.variant_id, c.product_id, c.sku_key, c.category, d.day, c.price AS list_price,
    CAST(datediff('day', DATE '2020-01-01', d.day) AS INTEGER) AS time_idx
  FROM catalog c CROSS JOIN days d
)"""


def panel_sql(as_of: str = "2024-06-30") -> str:
    """The sales panel up to ``as_of``; the leap rule is a join on shifted dates."""
    return spine_sql() + f""",
panel_base AS (
  SELECT s.*, coalesce(d.units, 0) AS units, coalesce(d.net_units, 0) AS net_units, d.mean_price
  FROM spine s LEFT JOIN daily d ON d.sku_key = s.sku_key AND d.day = s.day
  WHERE s.day <= DATE '{as_of}'
),
panel_w AS (
  SELECT *,
    coalesce(last_value(mean_price IGNORE NULLS) OVER (PARTITION BY variant_id ORDER BY day
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), list_price) AS price,
    avg(net_units) OVER (PARTITION BY variant_id ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS mean_7,
    avg(net_units) OVER (PARTITION BY variant_id ORDER BY day ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS mean_30
  FROM panel_base
),
panel AS (
  SELECT p.*, p.net_units - p.mean_7 AS diff_7,
    coalesce(CASE
      WHEN month(p.day) = 2 AND day(p.day) = 28
           AND datediff('day', p.day - INTERVAL 1 YEAR, p.day) = 366
        THEN (a.net_units + b.net_units) / 2
      ELSE a.net_units END, 0) AS last_year
  FROM panel_w p
  LEFT JOIN panel_base a ON a.variant_id = p.variant_id AND a.day = CAST(p.day - INTERVAL 1 YEAR AS DATE)
  LEFT JOIN panel_base b ON b.variant_id = p.variant_id AND b.day = CAST(p.day - INTERVAL 1 YEAR AS DATE) + 1
)"""
