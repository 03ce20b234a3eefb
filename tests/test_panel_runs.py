"""The dense sales panel comes from runs of days without a change, and is neither sorted nor shuffled itself."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfcast.operators.bundles import unbundle_sales
from shelfcast.operators.forecast import naive_forecast
from shelfcast.operators.listings import listing_sales_panel
from shelfcast.operators.panel import cut_runs, demand_runs, run_days, shop_sales_panel, shop_sales_runs, split_runs
from shelfcast.operators.profiling import feature_coverage, validate_panel

D = dt.date


def _inputs(spark):
    catalog = spark.createDataFrame([(1, 10, "A", "Mats", 5.0), (2, 10, "B", None, 7.0)],
                                    "variant_id long, product_id long, sku_key string, category string, price double")
    sold = [("A", D(2020, 1, 2), 4.0, 2.0, 6.0), ("A", D(2020, 2, 28), 3.0, 3.0, 4.0), ("A", D(2020, 2, 29), 5.0, 5.0, None)]
    return catalog, spark.createDataFrame(sold, "sku_key string, day date, units double, net_units double, mean_price double")


def test_panel_by_hand(spark):
    rows = shop_sales_panel(*_inputs(spark), D(2020, 1, 1), D(2021, 3, 2)).collect()
    days = {(r["variant_id"], r["day"]): r for r in rows}
    assert len(rows) == len(days) == 2 * 427
    assert [days[1, D(2020, 1, n)]["mean_7"] for n in (1, 2, 3, 7, 8, 9)] == pytest.approx([0, 1, 2 / 3, 2 / 7, 2 / 7, 0])
    assert [days[1, D(2020, 1, n)]["mean_30"] for n in (29, 30, 31)] == pytest.approx([2 / 29, 2 / 30, 2 / 30])
    assert days[1, D(2020, 2, 1)]["mean_30"] == 0
    assert [days[1, d]["price"] for d in (D(2020, 1, 1), D(2020, 1, 2), D(2020, 2, 27), D(2020, 2, 29), D(2021, 3, 2))] == [5, 6, 6, 4, 4]
    assert [days[1, d]["last_year"] for d in (D(2021, 1, 2), D(2021, 1, 3), D(2021, 2, 27), D(2021, 2, 28), D(2021, 3, 1))] == [2, 0, 0, 4, 0]
    assert days[1, D(2020, 1, 3)]["diff_7"] == pytest.approx(-2 / 3)
    assert all(r["net_units"] == 0 and r["price"] == 7 for r in rows if r["variant_id"] == 2)


def test_days_are_made_after_the_windows(spark):
    args = (*_inputs(spark), D(2020, 1, 1), D(2021, 3, 2))
    assert shop_sales_runs(*args).count() < 60
    plan = shop_sales_panel(*args)._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan[:plan.index("Generate")]
    assert run_days(shop_sales_runs(*args)).count() == 2 * 427


def test_runs_are_prolonged_and_cut(spark):
    runs = shop_sales_runs(*_inputs(spark), D(2020, 1, 1), D(2020, 3, 10)).select("variant_id", "since", "until", "net_units")
    longer = run_days(cut_runs(runs, D(2020, 3, 20), D(2020, 3, 10), ["net_units"]))
    assert longer.count() == 2 * 80 and longer.where("net_units is null").count() == 2 * 10
    assert run_days(cut_runs(runs, D(2020, 2, 10), D(2020, 3, 10), ["net_units"])).count() == 2 * 41


def test_quartiles_of_runs_are_those_of_their_days(spark):
    runs = shop_sales_runs(*_inputs(spark), D(2020, 1, 1), D(2020, 3, 10))
    by_run = runs.groupBy("variant_id").agg(F.percentile("mean_30", [0.25, 0.5, 0.75], F.datediff("until", "since") + 1).alias("q"))
    by_day = run_days(runs).groupBy("variant_id").agg(F.percentile("mean_30", [0.25, 0.5, 0.75]).alias("q"))
    assert {r["variant_id"]: r["q"] for r in by_run.collect()} == {r["variant_id"]: r["q"] for r in by_day.collect()}


def test_each_forecast_row_knows_its_median(spark):
    routed = spark.createDataFrame([(D(2024, 1, 1), 1, "naive", 2.5, [])],
                                   "origin date, variant_id long, segment string, level double, ahead array<struct<day: date, units: double>>")
    rows = naive_forecast(routed, D(2024, 6, 30), 2)
    assert rows.count() == 14 and rows.where("median = 2.5").count() == 14


def test_figures_of_single_days_split_the_runs(spark):
    runs = spark.createDataFrame([(1, D(2020, 1, 1), D(2020, 1, 9), 5.0)], "variant_id long, since date, until date, price double")
    opened = spark.createDataFrame([(1, D(2020, 1, 4), 2), (1, D(2020, 1, 5), 3), (1, D(2020, 2, 1), 4), (2, D(2020, 1, 4), 5)],
                                   "variant_id long, day date, mails long")
    rows = split_runs(runs, opened).orderBy("since").collect()
    assert [(r["since"].day, r["until"].day, r["price"], r["mails"]) for r in rows] == [
        (1, 3, 5.0, None), (4, 4, 5.0, 2), (5, 5, 5.0, 3), (6, 9, 5.0, None)]


def test_demand_runs_by_hand(spark):
    sold = [("a", D(2024, 1, 1), 0.0), ("a", D(2024, 1, 2), 2.0), ("a", D(2024, 1, 3), 4.0), ("a", D(2024, 2, 20), -1.0), ("b", D(2024, 1, 5), 0.0)]
    runs = demand_runs(spark.createDataFrame(sold, "id string, day date, units double"), D(2024, 4, 30), ["id"])
    assert runs.count() < 40
    days = {r["day"]: r for r in run_days(runs).collect()}
    assert len(days) == 120 and min(days) == D(2024, 1, 2)
    assert [days[D(2024, 1, n)]["mean_7"] for n in (2, 3, 4, 8, 9, 10)] == pytest.approx([2, 3, 2, 6 / 7, 4 / 7, 0])
    assert [days[d]["mean_30"] for d in (D(2024, 1, 31), D(2024, 2, 1), D(2024, 2, 2), D(2024, 3, 20), D(2024, 3, 21))] == pytest.approx(
        [6 / 30, 4 / 30, 0, -1 / 30, 0])


def test_listing_days_are_made_last(spark):
    columns = ["lineitem_order_item_id", "lineitem_asin", "lineitem_seller_sku", "order_purchase_date", "order_order_status",
               "order_fulfillment_channel", "order_last_update_date", "lineitem_item_price_amount", "lineitem_item_price_currency_code",
               "lineitem_condition_id"]
    item = ("1", "B1", "S1", "2024-01-02T10:00:00Z", "Shipped", "AFN", "2024-01-02T10:00:00Z", "5.00", "EUR", "New")
    lines = spark.createDataFrame([(*item, 2, False, False)], ", ".join(f"{c} string" for c in columns)
                                  + ", lineitem_quantity_ordered long, order_is_business_order boolean, order_is_prime boolean")
    panel = listing_sales_panel(lines, D(2024, 1, 1), D(2024, 1, 9))
    plan = panel._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "Window" not in plan[:plan.index("Generate")]
    assert [(r["units"], r["price"]) for r in panel.orderBy("day").collect()] == [(0, 0.0), (2, 5.0)] + [(0, 5.0)] * 7


def test_runs_are_checked_as_their_days(spark):
    runs = spark.createDataFrame([(1, D(2020, 1, 1), D(2020, 1, 9), 0, 5.0), (1, D(2020, 1, 8), D(2020, 1, 12), 7, None), (2, D(2020, 1, 1), D(2020, 1, 9), 0, 0.0)],
                                 "variant_id long, since date, until date, time_idx int, price double")
    for rows in (runs, run_days(runs).withColumn("time_idx", F.datediff("day", F.lit(D(2020, 1, 1))))):
        found = validate_panel(rows, ["variant_id", "day", "time_idx", "price"], ["variant_id", "day"], D(2020, 1, 5)).collect()
        assert {r["rule"]: r["violations"] for r in found} == {"missing_columns": 0, "null_values": 5, "duplicate_keys": 2, "origin_index": 0}
        first, last = feature_coverage([(rows, ["price"])]).select("first_day", "last_day").first()
        assert (first, last) == (D(2020, 1, 1), D(2020, 1, 9))


def test_bundle_sales_split_the_runs_of_components(spark):
    runs = spark.createDataFrame([(1, D(2020, 1, 1), D(2020, 1, 9), 0.0), (2, D(2020, 1, 1), D(2020, 1, 3), 0.0), (2, D(2020, 1, 4), D(2020, 1, 4), 3.0),
                                  (2, D(2020, 1, 5), D(2020, 1, 9), 0.0)], "variant_id long, since date, until date, net_units double")
    bom = spark.createDataFrame([(2, 1, 2)], "bundle_variant_id long, component_variant_id long, units long")
    rows = unbundle_sales(runs, bom).collect()
    assert len(rows) == 18 and {(r["variant_id"], r["day"], r["total"]) for r in rows if r["total"]} == {(1, D(2020, 1, 4), 6.0), (2, D(2020, 1, 4), 3.0)}
