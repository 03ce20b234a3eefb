"""Operators over landed inputs: calendar, covariates, payloads, file sources and cleaning helpers.

The inputs are small tables built here, odd rows included (nulls, repeated
keys, gaps, overlapping ranges); expected values are worked out by hand or
by a brute-force pass in plain Python.
"""

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import covariates, payloads
from shelfcast.operators.cleaning import (aggregate_by_suffix, assign_feature_roles, derive_flags, log_demand,
                                          select_features)
from shelfcast.operators.panel import date_spine
from shelfcast.operators.segments import recent_products
from shelfcast.sources import files

D = dt.date


def _days(spark, start, end):
    return date_spine(spark, start, end)


def test_country_indicators_fill_forward_then_zero(spark):
    rows = [
        ("de", "2021-01-02", 1.0, 10.0, 5.0), ("de", "2021-01-03", None, None, None),
        ("de", "2021-01-05", 3.0, 20.0, 0.0), ("at", "2021-01-03", None, 6.0, 2.0),
        ("xx", "2021-01-03", 9.0, 9.0, 9.0),
    ]
    df = spark.createDataFrame(rows, "country string, day string, new_cases_smoothed_per_million double, "
                                     "hosp_patients_per_million double, hospital_beds_per_thousand double")
    out = covariates.country_indicators(
        df, _days(spark, "2021-01-01", "2021-01-06"), countries=("de", "at"),
        metrics=("new_cases_smoothed_per_million", "hosp_beds_capacity_per_million"))
    got = {r["day"]: r.asDict() for r in out.collect()}
    assert len(got) == 6
    assert got[D(2021, 1, 1)]["de_new_cases_smoothed_per_million"] == 0.0
    assert got[D(2021, 1, 2)]["de_hosp_beds_capacity_per_million"] == pytest.approx(10.0 / 5000)
    # missing values are carried forward within the country
    assert got[D(2021, 1, 3)]["de_new_cases_smoothed_per_million"] == 1.0
    assert got[D(2021, 1, 3)]["de_hosp_beds_capacity_per_million"] == pytest.approx(10.0 / 5000)
    # and over days without a row; zero beds give no load, so the last load is carried
    assert got[D(2021, 1, 4)]["de_new_cases_smoothed_per_million"] == 1.0
    assert got[D(2021, 1, 6)]["de_new_cases_smoothed_per_million"] == 3.0
    assert got[D(2021, 1, 5)]["de_hosp_beds_capacity_per_million"] == pytest.approx(10.0 / 5000)
    assert got[D(2021, 1, 3)]["at_new_cases_smoothed_per_million"] == 0.0
    assert got[D(2021, 1, 3)]["at_hosp_beds_capacity_per_million"] == pytest.approx(6.0 / 2000)
    assert not any(c.startswith("xx_") for c in out.columns)


def test_regional_mean_takes_next_day_and_zero_after_end(spark):
    rows = [("de", "2021-01-02", 10.0), ("de", "2021-01-02", 20.0), ("de", "2021-01-04", None),
            ("de", "2021-01-05", 40.0), ("at", "2021-01-03", 7.0)]
    df = spark.createDataFrame(rows, "country string, day string, parks double")
    out = covariates.regional_daily_mean(df, _days(spark, "2021-01-01", "2021-01-07"), countries=("de", "at"),
                                         metrics=("parks",))
    de = {r["day"]: r["de_parks"] for r in out.collect()}
    at = {r["day"]: r["at_parks"] for r in out.collect()}
    # day 1 has no row: next day (2nd, mean 15); day 3 takes day 4, which carries 15 forward
    assert [de[D(2021, 1, d)] for d in range(1, 8)] == [15.0, 15.0, 15.0, 15.0, 40.0, 0.0, 0.0]
    assert [at[D(2021, 1, d)] for d in range(1, 8)] == [7.0, 7.0, 7.0, 0.0, 0.0, 0.0, 0.0]
    # forward, a day takes the latest earlier value, from before the first day too
    late = covariates.regional_daily_mean(df, _days(spark, "2021-01-03", "2021-01-07"), ("de", "at"), ("parks",), forward=True)
    assert sorted(tuple(r)[1:] for r in late.collect()) == [(15.0, 7.0), (15.0, 7.0), (40.0, 7.0), (40.0, 7.0), (40.0, 7.0)]


def test_unpivot_date_columns(spark):
    df = spark.createDataFrame([("de", 1.0, None, 3.0), ("at", None, 2.0, None)],
                               "country string, `01Jan2021` double, `02Jan2021` double, `04Jan2021` double")
    out = covariates.unpivot_date_columns(df, _days(spark, "2021-01-01", "2021-01-05"), "country",
                                          ["01Jan2021", "02Jan2021", "04Jan2021"], "stringency", ["de", "at"])
    got = {r["day"]: (r["de_stringency"], r["at_stringency"]) for r in out.collect()}
    assert got[D(2021, 1, 1)] == (1.0, 0.0)
    assert got[D(2021, 1, 2)] == (1.0, 2.0)
    assert got[D(2021, 1, 3)] == (3.0, 2.0)   # no column for the 3rd: the next day's values
    assert got[D(2021, 1, 5)] == (0.0, 0.0)


def test_weather_by_city(spark):
    berlin = json.dumps({"days": [
        {"datetime": "2022-07-01", "humidity": 50.0, "precip": 0.0, "tempmin": 14.0, "tempmax": 27.5},
        {"datetime": "2022-07-02", "humidity": 70.0, "precip": 3.2, "tempmin": 12.0, "tempmax": 20.0}]})
    vienna = json.dumps({"days": [{"datetime": "2022-07-02", "humidity": 40.0, "precip": None,
                                   "tempmin": 18.0, "tempmax": 31.0}]})
    df = spark.createDataFrame([("Berlin", berlin), ("Vienna", vienna), ("Paris", berlin), ("Berlin", None)],
                               "city string, payload string")
    out = covariates.weather_by_city(df, _days(spark, "2022-07-01", "2022-07-03"), cities=("Berlin", "Vienna"))
    got = {r["day"]: r.asDict() for r in out.collect()}
    assert got[D(2022, 7, 1)]["Berlin_temp_max"] == 27.5 and got[D(2022, 7, 1)]["Vienna_humidity"] is None
    assert got[D(2022, 7, 2)]["Berlin_rain"] == 3.2 and got[D(2022, 7, 2)]["Vienna_temp_min"] == 18.0
    assert got[D(2022, 7, 3)]["Berlin_humidity"] is None
    assert not any(c.startswith("Paris") for c in out.columns)


def test_flatten_nested_keeps_every_item_with_its_parent(spark):
    # a made-up marketplace order payload for the test
    schema = ("order_id string, buyer struct<name:string, address:struct<city:string>>, "
              "items array<struct<sku:string, price:struct<amount:string, currency:string>, "
              "promos:array<string>>>, tags array<string>")
    rows = [
        ("A", ("Ann", ("Köln",)), [("S1", ("4.99", "EUR"), ["p1", "p2"]), ("S2", None, [])], ["x", "y"]),
        ("B", None, [], None),
        ("C", ("Bo", None), None, ["z"]),
    ]
    df = spark.createDataFrame(rows, schema)
    out = payloads.flatten_nested(df, explode=["items"])
    assert set(out.columns) == {"order_id", "buyer_name", "buyer_address_city", "items_sku", "items_price_amount",
                                "items_price_currency", "items_promos", "tags"}
    got = sorted((r["order_id"], r["items_sku"], r["items_promos"]) for r in out.collect())
    # order A: S1 twice (two promos), S2 once (empty list kept); B and C kept once with null items
    assert got == sorted([("A", "S1", "p1"), ("A", "S1", "p2"), ("A", "S2", None), ("B", None, None),
                          ("C", None, None)])
    a = out.where("order_id = 'A'").select("buyer_address_city", "tags").distinct().collect()
    assert [(r[0], json.loads(r[1])) for r in a] == [("Köln", ["x", "y"])]


def test_extract_typed_entries(spark):
    schema = "asin string, fees array<struct<type:string, value:double>>, ids array<array<struct<type:string, value:string>>>"
    rows = [
        ("a1", [("FBA", 2.5), ("Referral", 1.0), ("FBA", 0.5)], [[("UPC", "0001"), ("EAN", "4001")], [("EAN", "4002")]]),
        ("a2", [], [[("UPC", "9")]]),
        ("a3", None, None),
    ]
    out = payloads.extract_typed_entries(spark.createDataFrame(rows, schema), "fees", sum_types=["FBA", "Referral"])
    out = payloads.extract_typed_entries(out, "ids", first_types=["EAN"])
    got = {r["asin"]: (r["fba"], r["referral"], r["ean"]) for r in out.collect()}
    assert got == {"a1": (3.0, 1.0, "4001"), "a2": (None, None, None), "a3": (None, None, None)}


def test_enrich_listings_left_wins_and_keeps_base_rows(spark):
    base = spark.createDataFrame([("s1", "T1", 5), ("s2", "T2", 6), ("s2", "T2b", 7)], "sku string, title string, qty int")
    stock = spark.createDataFrame([("s1", 10, "X"), ("s3", 30, "Y")], "sku string, stock int, title string")
    fees = spark.createDataFrame([("s2", 1.5), ("s2", 1.5)], "sku string, fee double")
    out = payloads.enrich_listings(base, [(stock, ["sku"]), (fees, ["sku"])])
    got = sorted(tuple(r) for r in out.select("sku", "title", "qty", "stock", "fee").collect())
    assert got == [("s1", "T1", 5, 10, None), ("s2", "T2", 6, None, 1.5), ("s2", "T2b", 7, None, 1.5)]


def test_scan_folder_stacks_layouts_by_name(spark, tmp_path):
    folder = tmp_path / "reports"
    folder.mkdir()
    (folder / "sales_2023.csv").write_text(",sku,units\n0,A,1\n1,B,2\n")
    (folder / "sales_2024.csv").write_text("units,sku,price\n3,C,9.5\n")
    (folder / "other.csv").write_text("sku,units\nZ,99\n")
    out = files.scan_folder(spark, str(folder), prefix="sales_")
    got = sorted(tuple(r) for r in out.select("sku", "units", "price").collect())
    assert got == [("A", "1", None), ("B", "2", None), ("C", "3", "9.5")]


def test_scan_csv_tab_latin1(spark, tmp_path):
    path = tmp_path / "listing.txt"
    path.write_bytes("seller-sku\titem-name\nA-1\tMüsli\n".encode("latin-1"))
    out = files.scan_csv(spark, str(path), sep="\t", encoding="ISO-8859-1")
    assert [tuple(r) for r in out.collect()] == [("A-1", "Müsli")]


def test_scan_forecast_runs_round_trip(spark, tmp_path):
    root = tmp_path / "forecasts"
    a = spark.createDataFrame([(1, 0.0), (2, 3.0)], "variant_id int, q3 double")
    b = spark.createDataFrame([(1, 5.0, "x")], "variant_id int, q3 double, note string")
    a.write.parquet(str(root / "run_2024_01"))
    b.write.parquet(str(root / "run_2024_02"))
    out = files.scan_forecast_runs(spark, str(root))
    assert sorted((r["run"], r["variant_id"], r["q3"]) for r in out.collect()) == [
        ("run_2024_01", 2, 3.0), ("run_2024_02", 1, 5.0)]
    only = files.scan_forecast_runs(spark, str(root), pattern="_02$")
    assert [r["run"] for r in only.collect()] == ["run_2024_02"]


def test_derive_flags(spark):
    df = spark.createDataFrame([("EUR", None, "web", 1), (None, "2024-01-01", "pos", None), ("USD", None, None, 3)],
                               "currency string, cancelled_at string, source string, orders long")
    out = derive_flags(df, [("is_eur", "currency", "eq", "EUR"), ("cancelled", "cancelled_at", "present", None),
                            ("web", "source", "contains", "web"), ("new_customer", "orders", "at_most", 1)])
    got = [tuple(r) for r in out.select("is_eur", "cancelled", "web", "new_customer").collect()]
    assert got == [(True, False, True, True), (False, True, False, True), (False, False, False, False)]
    with pytest.raises(ValueError):
        derive_flags(df, [("x", "currency", "like", "E")])


def test_select_features_and_roles(spark):
    df = spark.createDataFrame([(1, "A", "2", 0, 1)], "variant_id int, `cat.name` string, price string, hol_a int, hol_b int")
    reg = spark.createDataFrame([("cat.name", True), ("price", True), ("hol_a", True), ("hol_b", True),
                                 ("gone", False)], "feature string, keep boolean")
    kept = select_features(df, reg, keys=["variant_id"])
    assert kept.columns == ["variant_id", "cat.name", "price", "hol_a", "hol_b"]
    out = assign_feature_roles(kept, {"cat.name": "static_categorical", "hol_a": "known_real"}, keys=["variant_id"],
                               groups={"holidays": ["hol_a", "hol_b"]})
    assert out.columns == ["variant_id", "SC_cat_name", "TVUR_price", "TVKR_holidays"]
    r = out.first()
    assert (r["TVUR_price"], list(r["TVKR_holidays"])) == (2.0, [0.0, 1.0])
    with pytest.raises(ValueError):
        select_features(df, spark.createDataFrame([("missing", True)], "feature string, keep boolean"))
    with pytest.raises(ValueError):
        assign_feature_roles(df, {"price": "future_real"})


def test_log_demand(spark):
    df = spark.createDataFrame([(0.0,), (math.e - 1e-8,), (-1.0,), (None,)], "x double")
    got = [r[0] for r in df.select(log_demand("x")).collect()]
    assert got[0] == pytest.approx(math.log(1e-8)) and got[1] == pytest.approx(1.0)
    assert got[2:] == [0.0, 0.0]


def test_aggregate_by_suffix(spark):
    df = spark.createDataFrame([("a", 1, 2.0, None, "x"), ("a", 3, 4.0, None, "y"), ("b", None, None, 5.0, "z")],
                               "k string, clicks long, avg_cpc double, cost_avg double, name string")
    out = aggregate_by_suffix(df, ["k"], sums=["clicks", "cost_avg"], means=["cpc", "_avg"])
    got = {r["k"]: (r["clicks"], r["avg_cpc"], r["cost_avg"]) for r in out.collect()}
    assert got == {"a": (4, 3.0, 0.0), "b": (0, 0.0, 5.0)}
    assert "name" not in out.columns


def test_recent_products_brute_force(spark):
    rows = [(v, D(2024, 1, 1) + dt.timedelta(days=d), float(u))
            for v, first in ((1, 0), (2, 80), (3, None), (4, 99)) for d in range(100)
            for u in [1 if first is not None and d >= first else 0]]
    panel = spark.createDataFrame(rows, "variant_id int, day date, net_units double")
    got = {r["variant_id"]: r["first_sale"] for r in recent_products(panel).collect()}
    last = D(2024, 1, 1) + dt.timedelta(days=99)
    expect = {}
    for v in (1, 2, 3, 4):
        sold = [d for vv, d, u in rows if vv == v and u > 0]
        if sold and min(sold) + dt.timedelta(days=60) > last:
            expect[v] = min(sold)
    assert got == expect == {2: D(2024, 3, 21), 4: D(2024, 4, 9)}

