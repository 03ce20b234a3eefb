"""Sales jobs against their reference SQL on the sf0.01 tables and the odd tables."""

import pytest

from shelfcast.plans import sales
from tests.compare import assert_same_rows

CASES = [
    ("product_catalog", sales.product_catalog, sales.PRODUCT_CATALOG_SQL, ["variant_id"]),
    ("shop_daily_sales", sales.shop_daily_sales, sales.SHOP_DAILY_SALES_SQL, ["sku_key", "day"]),
    ("product_day_spine", sales.product_day_spine, sales.PRODUCT_DAY_SPINE_SQL, ["variant_id", "day"]),
    ("shop_sales_panel", sales.shop_sales_panel, sales.SHOP_SALES_PANEL_SQL, ["variant_id", "day"]),
    ("rolling_demand", sales.rolling_demand, sales.ROLLING_DEMAND_SQL, ["variant_id", "day"]),
    ("lag_one_year", sales.lag_one_year, sales.LAG_ONE_YEAR_SQL, ["variant_id", "day"]),
    ("price_carry_forward", sales.price_carry_forward, sales.PRICE_CARRY_FORWARD_SQL, ["variant_id", "day"]),
    ("trim_before_first_sale", sales.trim_before_first_sale, sales.TRIM_BEFORE_FIRST_SALE_SQL,
     ["variant_id", "day"]),
    ("denormalize_order_lines", sales.denormalize_order_lines, sales.DENORMALIZE_ORDER_LINES_SQL, ["line_id"]),
    ("backfill_line_keys", sales.backfill_line_keys, sales.BACKFILL_LINE_KEYS_SQL, ["line_hashid"]),
    ("order_flags", sales.order_flags, sales.ORDER_FLAGS_SQL, ["order_id"]),
    ("order_durations", sales.order_durations, sales.ORDER_DURATIONS_SQL, ["order_id"]),
    ("impute_tax_rate", sales.impute_tax_rate, sales.IMPUTE_TAX_RATE_SQL, ["line_id"]),
    ("discount_rates", sales.discount_rates, sales.DISCOUNT_RATES_SQL, ["line_id"]),
    ("category_codes", sales.category_codes_job, sales.CATEGORY_CODES_SQL, ["category"]),
    ("identifier_conflicts", sales.identifier_conflicts_job, sales.IDENTIFIER_CONFLICTS_SQL,
     ["status", "kind", "identifier"]),
    ("downcast_numerics", sales.downcast_numerics, sales.DOWNCAST_NUMERICS_SQL, ["column"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf_dir, duck, name, job, sql, key):
    assert_same_rows(job(spark, sf_dir), duck, sql, key)


ODD = ["product_catalog", "shop_daily_sales", "shop_sales_panel", "denormalize_order_lines", "impute_tax_rate"]


@pytest.mark.parametrize("name,job,sql,key", [c for c in CASES if c[0] in ODD], ids=ODD)
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, name, job, sql, key):
    assert_same_rows(job(spark, odd_dir), duck_odd, sql, key)
