"""Bundles broken into components and stock-out projection, on small built inputs."""

import datetime as dt

from shelfcast.operators import bundles

DAY = dt.date(2024, 4, 1)


def _bom(spark):
    # bundle 2 holds two of variant 1; variant 3 is in no bundle
    return spark.createDataFrame([("set", 2, 1, 2)], "bundle_type string, bundle_variant_id long, "
                                                     "component_variant_id long, units long")


def test_unbundle_sales_adds_bundle_units_one_level(spark):
    panel = spark.createDataFrame([(1, DAY, 1.0), (2, DAY, 3.0), (3, DAY, 4.0)],
                                  "variant_id long, day date, net_units double")
    got = {r["variant_id"]: (r["total"], r["is_bundle"]) for r in bundles.unbundle_sales(panel, _bom(spark)).collect()}
    assert got == {1: (7.0, False), 2: (3.0, True), 3: (4.0, False)}


def test_unbundled_forecast_keeps_components_without_own_forecast(spark):
    fc = spark.createDataFrame([(2, DAY, 3, 3.0), (3, DAY, 3, 4.0)], "variant_id long, day date, quantile int, value double")
    catalog = spark.createDataFrame([(1, 5), (2, None), (3, 0)], "variant_id long, stock long")
    rows = bundles.unbundled_forecast(fc, _bom(spark), catalog).collect()
    got = {r["variant_id"]: (r["own"], r["bundle_demand"], r["total"], r["stock"]) for r in rows}
    assert got == {1: (0.0, 6.0, 6.0, 5), 2: (3.0, 0.0, 3.0, None), 3: (4.0, 0.0, 4.0, 0)}


def _stockout(spark, stock, totals):
    rows = [(1, DAY + dt.timedelta(days=i), 3, t, stock) for i, t in enumerate(totals)]
    df = spark.createDataFrame(rows, "variant_id long, day date, quantile int, total double, stock long")
    out = bundles.stockout_projection(df).orderBy("day").collect()
    return [r["remaining"] for r in out], {r["stockout_day"] for r in out}


def test_stock_used_up_exactly_is_not_a_stockout(spark):
    remaining, first = _stockout(spark, 10, [5.0, 5.0, 5.0])
    assert remaining == [5.0, 0.0, -5.0]
    assert first == {DAY + dt.timedelta(days=2)}


def test_repeating_fractions_reach_zero_without_a_false_stockout(spark):
    # 70 days of 2/7 use up 20 units exactly; the first shortfall is day 71
    remaining, first = _stockout(spark, 20, [2 / 7] * 72)
    assert abs(remaining[69]) < 1e-9
    assert first == {DAY + dt.timedelta(days=70)}


def test_no_stockout_gives_null(spark):
    _, first = _stockout(spark, 100, [1.0, 2.0])
    assert first == {None}
