"""The global quantile forecaster: features by hand, what it may know, shape, accuracy and stored models."""

import datetime as dt
import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfcast.operators import quantile_model as qm
from shelfcast.operators import signals
from shelfcast.operators.forecast import HORIZON, QUANTILES
from shelfcast.plans import modelling
from shelfcast.plans.context import ORIGIN, Context
from shelfcast.sources.sinks import SnapshotTable, append_table

D = dt.date
TABLES = ("order_lines", "shop_orders", "shop_variants", "shop_products", "email_events", "web_traffic", "sales_plan")


@pytest.fixture(scope="module")
def forecast(spark, sf_dir, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("qf"))
    return modelling.quantile_forecast(spark, sf_dir, out=out), out


def test_one_row_per_routed_variant_day_and_quantile(spark, sf_dir, forecast):
    fc, _ = forecast
    routed = modelling.series_routing(spark, sf_dir).where(F.col("segment") != "dropped")
    assert fc.count() == routed.count() * HORIZON * len(QUANTILES)
    assert fc.select("variant_id", "day", "quantile").distinct().count() == fc.count()
    span = fc.agg(F.min("day"), F.max("day"), F.min("step"), F.max("step")).first()
    assert tuple(span) == (ORIGIN + dt.timedelta(days=1), ORIGIN + dt.timedelta(days=HORIZON), 1, HORIZON)
    kinds = fc.join(routed, "variant_id").where(F.col("model_type") != F.col("segment")).count()
    assert kinds == 0


def ordered_and_finite(fc):
    assert fc.where(F.col("value").isNull() | F.isnan("value") | (F.col("value") < 0)).count() == 0
    w = Window.partitionBy("variant_id", "day").orderBy("quantile")
    assert fc.select((F.col("value") < F.lag("value").over(w)).alias("d")).where("d").count() == 0


def losses(spark, sf_dir, fc):
    """Mean quantile loss of the modelled series, and that of their 7-day mean at the origin."""
    ctx = Context(spark, sf_dir)
    level = ctx.panel_days(ORIGIN, ORIGIN).select("variant_id", F.col("mean_7").alias("naive"))
    y = ctx.panel_days(ORIGIN, ORIGIN + dt.timedelta(days=HORIZON)).select("variant_id", "day", F.col("net_units").alias("actual"))
    pairs = fc.where(F.col("model_type") != "naive").join(y, ["variant_id", "day"]).join(level, "variant_id")
    return qm.mean_loss(pairs), qm.mean_loss(pairs.withColumn("value", F.col("naive")))


def test_values_and_held_out_loss(spark, sf_dir, forecast):
    ordered_and_finite(forecast[0])
    own, naive = losses(spark, sf_dir, forecast[0])
    assert own <= 1.1 * naive


def test_stored_models_forecast_without_training(spark, sf_dir, forecast, tmp_path, monkeypatch):
    out = str(tmp_path)
    first = modelling.stored_model_forecast(spark, sf_dir, out=out)
    stored = spark.read.parquet(f"{out}/quantile_models").collect()
    assert {r["origin"] for r in stored} == {D(2023, 12, 31)} and all(r["val_loss"] > 0 for r in stored)
    monkeypatch.setattr(qm, "fit_models", None)  # a call would fail
    again = modelling.stored_model_forecast(spark, sf_dir, out=out)
    assert first.exceptAll(again).count() == again.exceptAll(first).count() == 0
    assert spark.read.parquet(f"{out}/quantile_models").collect() == stored
    ordered_and_finite(first)
    assert first.count() == forecast[0].count()
    assert first.where((F.col("model_type") == "naive") != F.col("trained_to").isNull()).count() == 0
    own, naive = losses(spark, sf_dir, first)
    assert own <= 1.1 * naive


def test_the_best_stored_model_is_used_and_a_segment_without_one_is_naive(spark, sf_dir, tmp_path):
    out, day = str(tmp_path), D(2023, 12, 30)

    def store(segment, level, loss, origin=day):
        model = qm.SegmentModel(segment, ["x_m7"], [0.0], level, [0.0], [[0.0] * 7] * 3, loss)
        append_table(qm.model_table(spark, [model]).select(F.lit(origin).alias("origin"), F.lit("x").alias("version"), "*"),
                     f"{out}/quantile_models")

    for level, loss in ((5.0, 9.0), (3.0, 0.5), (4.0, None)):
        store("long_tail", level, loss)
    store("top_seller", 1.0, 0.1, D(2023, 12, 29))
    assert [(m.segment, m.intercept) for m in modelling._stored_models(spark, out, day)] == [("long_tail", 3.0)]
    forecast = modelling.stored_model_forecast(spark, sf_dir, model_origin=day, out=out)
    assert forecast.where("model_type = 'top_seller'").count() == 0
    missing = SnapshotTable(spark, f"{out}/segments_without_model").read().collect()
    assert [(r["segment"], r["model_origin"]) for r in missing] == [("top_seller", day)] and missing[0]["series"] > 0


def test_nothing_after_the_origin_changes_the_forecast_but_inputs_before_it_do(spark, sf_dir, tmp_path):
    origin = D(2023, 6, 30)

    def folder(name, mail, web):
        for table in TABLES:
            rows = spark.read.parquet(f"{sf_dir}/{table}.parquet")
            rows = mail(rows) if table == "email_events" else web(rows) if table == "web_traffic" else rows
            rows.write.parquet(f"{tmp_path}/{name}/{table}.parquet")
        return f"{tmp_path}/{name}"

    def run(data_dir):
        samples = modelling._learn(Context(spark, data_dir), origin, f"{data_dir}/out")[1]
        return samples.select("variant_id", "sample_origin", F.round("x_email", 9), F.round("x_carts", 9), F.round("x_m7", 9)).collect()

    whole = sorted(run(folder("whole", lambda e: e, lambda w: w)))
    cut = sorted(run(folder("cut", lambda e: e.where(F.to_date("datetime") <= F.lit(origin)), lambda w: w.where(F.col("ga_date") <= F.lit(origin)))))
    assert whole == cut and any(r[2] > 0 for r in whole)
    assert all(r[2] == r[3] == 0 for r in run(folder("none", lambda e: e.limit(0), lambda w: w.limit(0))))


def test_sample_features_by_hand(spark):
    start, n = D(2022, 1, 1), 500
    units = [float((i * 7) % 5) for i in range(n)]
    rows = spark.createDataFrame([(1, "top_seller", "a", start + dt.timedelta(days=i), units[i]) for i in range(n)]
                                 + [(2, "long_tail", "b", start + dt.timedelta(days=i), units[i]) for i in range(n)],
                                 "variant_id bigint, segment string, cat_key string, day date, net_units double")
    at, last = start + dt.timedelta(days=449), start + dt.timedelta(days=n - 1)
    interest = spark.createDataFrame([(1, at, 3.0, 1e9)], "variant_id bigint, sample_origin date, email_lines double, carts double")
    plans = spark.createDataFrame([("a", at, [0.5] * 20)], "cat_key string, sample_origin date, plan_ahead array<double>")
    found = {(r["variant_id"], r["sample_origin"]): r for r in qm.sample_origins(rows, [at, last], interest, plans, 20, 100).collect()}
    one, two = found[1, at], found[2, at]
    scale = sum(units[360:450]) / 90
    assert one["scale"] == pytest.approx(scale) and one["x_m30"] == pytest.approx(sum(units[420:450]) / 30 / scale)
    assert one["x_m380"] == pytest.approx(sum(units[350:450]) / 100 / scale)
    assert one["x_ly_origin"] == pytest.approx(sum(units[79:86]) / 7 / scale)
    assert (one["x_email"], one["x_carts"], two["x_email"]) == (pytest.approx(3 / scale), qm.MOST_INTEREST, 0)
    assert one["future"] == pytest.approx(units[450:470])
    assert two["future"] == pytest.approx([sum(units[i - 6: i + 1]) / 7 for i in range(450, 470)])
    assert one["ly_target"] == pytest.approx([sum(units[i - 370: i - 363]) / 7 for i in range(450, 470)])
    assert one["plan_ahead"] == [0.5] * 20 and two["plan_ahead"] == [0.0] * 20
    assert found[1, last]["future"] is None
    day = qm.sample_rows(qm.sample_origins(rows, [at], interest, plans, 20, 100), 20).where("variant_id = 1 and step = 8").first()
    assert (day["band"], day["day"], day["x_plan"]) == (1, at + dt.timedelta(days=8), 0.5)
    assert day["z"] == pytest.approx(units[457] / scale)


def test_plan_of_each_origin_by_hand(spark):
    weeks = [("Shoes ", D(2024, 1, 1) + dt.timedelta(weeks=i), [70.0, 70.0, 70.0, 70.0, 140.0, 7.0, 0.0][i]) for i in range(7)]
    plan = spark.createDataFrame([(c, w, t, *[0.0] * 3, 0, 0) for c, w, t in weeks],
                                 "category string, week_start date, sales_target double, social_budget double, search_budget double, "
                                 "email_budget double, campaign_count bigint, reach bigint")
    row = signals.plan_by_category(plan, [D(2024, 1, 28)], 25).first()
    lowest = -math.log(signals.MOST_CHANGE)
    assert row["plan_ahead"] == pytest.approx([math.log(2)] * 7 + [lowest] * 7 + [0.0] * 11)


def test_interest_before_each_origin_by_hand(spark):
    """The payloads are made up."""
    payload = '{"$extra": {"line_items": [{"sku": "A-1", "quantity": 1}, {"sku": "B", "quantity": 1}]}}'
    at = [dt.datetime(2024, 1, day, 12) for day in (1, 2, 29, 31)]
    events = spark.createDataFrame([("Started Checkout", t, payload) for t in at], "event_name string, datetime timestamp, event_properties string")
    web = spark.createDataFrame([("a1", D(2024, 1, 20), 7.0), ("a1", D(2024, 1, 20), 7.0), (None, D(2024, 1, 20), 9.0)],
                                "ga_productsku string, ga_date date, ga_productaddstocart double")
    catalog = spark.createDataFrame([(1, "A1"), (2, "C")], "variant_id bigint, sku_key string")
    found = signals.interest_by_variant(catalog, events, web, [D(2024, 1, 29), D(2024, 1, 5)]).orderBy("sample_origin").collect()
    assert [tuple(r) for r in found] == [(1, D(2024, 1, 5), 2 / 28, 0.0), (1, D(2024, 1, 29), 2 / 28, 7 / 28)]
