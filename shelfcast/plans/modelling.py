"""Jobs on the sales panel: quality checks, segmentation, plan, forecasts, bundles, scores and reports."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.operators import (bundles, decompose, evaluation, forecast, model_registry, plan, profiling,
                                 quantile_model, reports, segments, signals)
from shelfcast.operators import panel as pnl
from shelfcast.operators.ads import attribute_ads_to_category, dedupe_ad_days, dedupe_search_rows, split_by_demand
from shelfcast.operators.email import EMAIL_FEATURES, email_feature_panel
from shelfcast.functions.text import norm_category, plain_key
from shelfcast.plans.channels import EMAIL_FEATURE_PANEL_SQL
from shelfcast.plans.context import AS_OF, ORIGIN, SPINE_DAYS_AHEAD, Context, as_date, materialize
from shelfcast.plans.sql_common import CATALOG, CURRENT_ORDERS, DAILY_SALES, panel_sql
from shelfcast.session import result_path, work_dir
from shelfcast.sources.sinks import RunTable, SnapshotTable, append_table, new_version, stored_or_none
from shelfcast.sources.tables import read_stored

WINDOW_START = dt.date(2023, 12, 2)
BACKTEST_FIRST = dt.date(2022, 1, 1)
BACKTEST_LAST = dt.date(2024, 3, 1)
ENCODE_CUT = dt.date(2024, 1, 1)
# Share of the top-quantile revenue that stock and staff can serve.
CAPACITY = 0.7
PANEL_REQUIRED = ("variant_id", "day", "time_idx", *pnl.PANEL_COLUMNS[2:])


def _routed(ctx: Context, origin: dt.date) -> DataFrame:
    """Every variant's segment at the origin, its level then and its days with demand over the horizon."""
    return ctx._memo(("routed", origin), lambda: materialize(
        segments.route_series(ctx.sold_series(), [origin], ahead=forecast.HORIZON)))


def _routing(ctx: Context, origin: dt.date) -> DataFrame:
    return _routed(ctx, origin).drop("origin", "level", "ahead")


def routed_segments(ctx: Context, origin: dt.date) -> DataFrame:
    """(variant_id, segment) of all variants that are not dropped."""
    return _routing(ctx, origin).where(F.col("segment") != "dropped").select("variant_id", "segment")


def _naive_rows(routed: DataFrame, origin: dt.date) -> DataFrame:
    return forecast.naive_forecast(routed, AS_OF).select(
        "variant_id", "day", "quantile", "step", "value", F.lit("naive").alias("model_type"),
        F.lit(origin + dt.timedelta(days=1)).alias("model_date"))


def _naive(ctx: Context, origin: dt.date) -> DataFrame:
    return _naive_rows(_routed(ctx, origin), origin)


def _pairs(ctx: Context, origin: dt.date) -> DataFrame:
    """Naive forecast rows with the actual net units of their day (y) and the forecast (p)."""
    return forecast.naive_forecast(_routed(ctx, origin), AS_OF).where("actual is not null").select(
        "variant_id", "day", "quantile", F.col("actual").alias("y"), F.col("value").alias("p"))


# quality

def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, null and zero counts and shares per column of the order lines as stored."""
    return profiling.profile_columns(read_stored(spark, data_dir, "order_lines"))


def candidate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the stored shop orders whose distinct count equals the row count."""
    return profiling.candidate_keys(read_stored(spark, data_dir, "shop_orders"))


def feature_coverage(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """First and last non-zero day of every sales and e-mail panel feature."""
    ctx = Context(spark, data_dir)
    as_of = as_date(as_of)
    p = ctx.runs(as_of)
    e = email_feature_panel(ctx.whole_runs(as_of), ctx.t.email_events, ctx.t.email_campaigns)
    return profiling.feature_coverage([(p, list(pnl.PANEL_COLUMNS[2:])), (e, list(EMAIL_FEATURES))])


def validate_panel(spark: SparkSession, data_dir: str, strict: bool = False, origin=ORIGIN) -> DataFrame:
    """Violations of the panel contract per rule; strict mode raises on any."""
    p = Context(spark, data_dir).runs()
    return profiling.validate_panel(p, PANEL_REQUIRED, ["variant_id", "day"], as_date(origin), strict=strict)


# segmentation

def series_routing(spark: SparkSession, data_dir: str, origin=ORIGIN) -> DataFrame:
    """Model segment per variant from its recent demand statistics."""
    return _routing(Context(spark, data_dir), as_date(origin))


def recent_products(spark: SparkSession, data_dir: str, as_of=AS_OF, days: int = 60) -> DataFrame:
    """Variants first sold less than ``days`` days before the panel's last day, with that first day."""
    return segments.recent_products(Context(spark, data_dir).panel(as_date(as_of)), days=days)


def demand_statistics(spark: SparkSession, data_dir: str, origin=ORIGIN) -> DataFrame:
    """Zero share, volatility, detrended volatility and weekly seasonality per variant."""
    return segments.demand_statistics(Context(spark, data_dir).panel(), as_date(origin))


def iqr_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily demand values within 1.5 interquartile ranges of each variant's quartiles."""
    return segments.iqr_filter(Context(spark, data_dir).panel(), WINDOW_START, ORIGIN)


def importance_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit and revenue ranks per variant with the important flag."""
    return segments.importance_rank(Context(spark, data_dir).panel(), WINDOW_START, ORIGIN)


def volume_tiers(spark: SparkSession, data_dir: str, as_of=ORIGIN) -> DataFrame:
    """Volume tier per variant from units over the last 380 days."""
    return segments.volume_tiers(Context(spark, data_dir).panel(), as_date(as_of))


def category_productivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, selling variants and products, and units per variant per category and year."""
    return segments.category_productivity(Context(spark, data_dir).panel())


def monthly_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly demand at variant, product and category level."""
    return segments.monthly_hierarchy_rollup(Context(spark, data_dir).panel())


def stl_decompose(spark: SparkSession, data_dir: str, period: int = 30) -> DataFrame:
    """STL trend, season and remainder of each variant's 7-day mean demand, each also a year earlier."""
    runs = Context(spark, data_dir).runs()
    return decompose.stl_decompose(runs.select("variant_id", "since", "until", "mean_7"), "mean_7", period)


def scale_by_series(spark: SparkSession, data_dir: str, end=ORIGIN) -> DataFrame:
    """Log demand scaled by its per-variant mean."""
    return segments.scale_by_series(Context(spark, data_dir).panel(), as_date(end))


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category codes learnt on variants updated before 2024 and applied to all."""
    cat = Context(spark, data_dir).catalog()
    return forecast.encode_labels(cat, "category", F.col("updated_at") < F.lit(ENCODE_CUT))


def forecast_frame(spark: SparkSession, data_dir: str, origin=ORIGIN) -> DataFrame:
    """History and horizon rows around the origin with the checked origin index."""
    ctx = Context(spark, data_dir)
    return forecast.forecast_frame(ctx.panel(), ctx.spine(), as_date(origin))


def training_windows(spark: SparkSession, data_dir: str, origin=ORIGIN) -> DataFrame:
    """Sliding training samples of top-seller and long-tail series, last horizon for validation."""
    ctx = Context(spark, data_dir)
    origin = as_date(origin)
    ctx.stored_sales()
    routed = _routing(ctx, origin).where(F.col("segment").isin("top_seller", "long_tail")).select("variant_id")
    series = ctx.panel().where(F.col("day") <= F.lit(origin)).join(routed, "variant_id", "left_semi")
    return forecast.training_windows(series.select("variant_id", "day", "net_units"))


def segment_snapshots(spark: SparkSession, data_dir: str, origin=ORIGIN, out: str | None = None,
                      ctx: Context | None = None) -> DataFrame:
    """Panel rows per segment, full and trimmed, written as one folder per run date and segment.

    Also writes the combined top-seller plus long-tail set used for one
    shared model. Returns the rows written. Exports of several dates can share a
    ``ctx`` of the folder, so that its daily sales are worked out once.
    """
    ctx = ctx or Context(spark, data_dir)
    origin = as_date(origin)
    ctx.stored_sales()
    routed = routed_segments(ctx, origin)
    end = origin + dt.timedelta(days=200)
    # all is settled on runs of days; the first sale starts a run. They come dealt out and sorted by variant, and
    # the joins and the files take them as they are
    runs = ctx.runs().select("variant_id", "since", "until", "net_units").join(routed, "variant_id").join(ctx.first_sales(), "variant_id", "left")
    rows = pnl.cut_runs(runs, end, AS_OF, ["net_units"]).na.fill(0.0, ["net_units"]).withColumn(
        "trimmed", F.coalesce(F.col("since") >= F.col("first_sale"), F.lit(False)))
    forms = F.explode(F.when(F.col("trimmed"), F.array(F.lit("full"), F.lit("trimmed"))).otherwise(
        F.array(F.lit("full")))).alias("form")
    rows = pnl.run_days(rows.select("segment", forms, "variant_id", "since", "until", "net_units"))
    snap = rows.select(F.lit(origin).alias("run_date"), "segment", "form", "variant_id", "day", "net_units")
    root = out or result_path(spark, data_dir, "segment_snapshots")
    written = RunTable(spark, root, "run_date").store(snap, ["segment"], [origin]).where(F.col("run_date") == F.lit(origin))
    combined = written.where(F.col("segment").isin("top_seller", "long_tail"))
    RunTable(spark, root + "_combined", "run_date").store(combined, ["form"], [origin])
    return written.select("run_date", "segment", "form", "variant_id", "day", "net_units")


def segment_changes(spark: SparkSession, data_dir: str, first=dt.date(2023, 12, 31), second=ORIGIN, out: str | None = None) -> DataFrame:
    """Each variant's segment in two dated exports, read back by their run dates, and whether it changed."""
    root = out or work_dir(spark, "tables", "segment_exports", uuid.uuid4().hex)
    ctx = Context(spark, data_dir)
    for origin in (first, second):
        segment_snapshots(spark, data_dir, origin, root, ctx)
    exports = RunTable(spark, root, "run_date").read()

    def exported(origin, name: str) -> DataFrame:
        rows = exports.where((F.col("run_date") == F.lit(as_date(origin))) & (F.col("form") == "full"))
        # a variant has one segment in an export; pairs are told apart by hash, where F.first would sort all days
        return rows.select("variant_id", F.col("segment").alias(name)).distinct()

    both = exported(first, "first_segment").join(exported(second, "second_segment"), "variant_id", "full")
    return both.select("*", (~F.col("first_segment").eqNullSafe(F.col("second_segment"))).alias("changed"))


# plan

def weekly_plan_to_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly category plan spread to days on every variant of the category."""
    ctx = Context(spark, data_dir)
    return plan.weekly_plan_to_daily(ctx.t.sales_plan, ctx.catalog())


def category_sales_vs_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual units and revenue per category and day against the daily sales target."""
    ctx = Context(spark, data_dir)
    return plan.category_sales_vs_plan(ctx.panel(), ctx.t.sales_plan)


def budget_ratio(spark: SparkSession, data_dir: str, origin=ORIGIN) -> DataFrame:
    """Planned budget per variant over the horizon against a year earlier, per category."""
    ctx = Context(spark, data_dir)
    return plan.budget_ratio(ctx.t.sales_plan, ctx.catalog(), ctx.runs(), as_date(origin))


# forecasts

def naive_forecast(spark: SparkSession, data_dir: str, origin=ORIGIN) -> DataFrame:
    """7-day mean at the origin repeated for 90 days and seven quantiles of naive series."""
    return _naive(Context(spark, data_dir), as_date(origin))


def _sample_origins(ctx: Context, routed: DataFrame, dates: Sequence[dt.date], last: dt.date) -> DataFrame:
    """Series of the model segments at some dates, with what sales, e-mails, web traffic and the plan told on each."""
    catalog = ctx.catalog().select("variant_id", "sku_key", norm_category("category").alias("cat_key"))
    series = routed.where(F.col("segment").isin(*quantile_model.MODEL_SEGMENTS)).join(catalog.drop("sku_key"), "variant_id")
    first = min(dates) - dt.timedelta(days=forecast.HISTORY + quantile_model.YEAR_LAG)
    rows = ctx.panel_days(first, last).select("variant_id", "day", "net_units").join(series, "variant_id")
    return quantile_model.sample_origins(
        rows, dates, signals.interest_by_variant(catalog, ctx.t.email_events, ctx.t.web_traffic, dates),
        signals.plan_by_category(ctx.t.sales_plan, dates, forecast.HORIZON))


def _learn(ctx: Context, origin: dt.date, root: str) -> tuple[list[quantile_model.SegmentModel], DataFrame]:
    """Fit a model per segment on days up to ``origin`` and store them; also returns the series at all dates used."""
    ctx.stored_sales()
    dates = quantile_model.training_dates(origin)
    samples = materialize(_sample_origins(ctx, routed_segments(ctx, origin), [origin, *dates], origin))
    models = [m for _, m in quantile_model.fit_models(samples, dates[0] if len(dates) > 1 else None)]
    rows = quantile_model.model_table(ctx.spark, models).select(F.lit(origin).alias("origin"), F.lit(new_version()).alias("version"), "*")
    append_table(rows.coalesce(1), f"{root}/quantile_models")
    return models, samples


def _stored_models(spark: SparkSession, root: str, origin: dt.date) -> list[quantile_model.SegmentModel]:
    """Per segment, the stored model of ``origin`` with the lowest validation loss."""
    schema = f"origin date, version string, {quantile_model.MODEL_SCHEMA}"
    rows = stored_or_none(lambda: spark.read.schema(schema).parquet(f"{root}/quantile_models"))
    if rows is None:
        return []
    best = Window.partitionBy("segment").orderBy(F.asc_nulls_last("val_loss"), "version")
    rows = rows.where(F.col("origin") == F.lit(origin)).withColumn("place", F.row_number().over(best)).where("place = 1")
    return quantile_model.read_models(rows)


def quantile_forecast(spark: SparkSession, data_dir: str, origin=ORIGIN, out: str | None = None) -> DataFrame:
    """Seven demand quantiles for 90 days of every routed variant from one global model per segment.

    Top sellers and the long tail are forecast by their segment's model, fitted
    on days up to the origin only; beside past demand it knows the e-mail and web
    interest before each day it learns from, and the sales plan for the days
    ahead. Naive series take the naive forecast. The models are stored under the
    origin, and the long forecast is written as a snapshot table.
    """
    ctx = Context(spark, data_dir)
    origin = as_date(origin)
    root = (out or result_path(spark, data_dir, "forecasts")).rstrip("/")
    models, samples = _learn(ctx, origin, root)
    fc = quantile_model.forecast_series(models, samples.where(F.col("sample_origin") == F.lit(origin)), _naive(ctx, origin))
    return SnapshotTable(spark, f"{root}/quantile_forecast").write(
        fc.withColumn("model_date", F.lit(origin + dt.timedelta(days=1))))


def _forecast_with_stored(ctx: Context, model_origin: dt.date, origin: dt.date, root: str) -> tuple[DataFrame, DataFrame]:
    """The forecast of all routed series with the models of ``model_origin``, and the segments that lack one."""
    models = _stored_models(ctx.spark, root, model_origin)
    if not models:
        _learn(ctx, model_origin, root)
        models = _stored_models(ctx.spark, root, model_origin)
    routing = _routed(ctx, origin)
    modelled = F.col("segment").isin(*[m.segment for m in models])
    missing = routing.where(F.col("segment").isin(*quantile_model.MODEL_SEGMENTS) & ~modelled).groupBy("segment").agg(
        F.count("*").alias("series")).withColumn("model_origin", F.lit(model_origin))
    plain = routing.withColumn("segment", F.when(modelled | (F.col("segment") == "dropped"), F.col("segment")).otherwise("naive"))
    series = _sample_origins(ctx, plain.select("variant_id", "segment"), [origin], origin)
    return quantile_model.forecast_series(models, series, _naive_rows(plain, origin)), missing


def stored_model_forecast(spark: SparkSession, data_dir: str, model_origin=dt.date(2023, 12, 31), origin=ORIGIN,
                          out: str | None = None) -> DataFrame:
    """Forecast from ``origin`` with the models stored for ``model_origin``, without training.

    Of several stored models of a segment the one with the lowest validation loss
    is used; models are trained first only if none is stored for that day. A
    segment that had no series then has no model: its series take the naive
    forecast, and the segment is kept in a table of its own. ``trained_to`` is
    null for naive forecasts. The long forecast is written as a snapshot table.
    """
    ctx = Context(spark, data_dir)
    model_origin, origin = as_date(model_origin), as_date(origin)
    root = (out or result_path(spark, data_dir, "forecasts")).rstrip("/")
    ctx.stored_sales()
    fc, missing = _forecast_with_stored(ctx, model_origin, origin, root)
    SnapshotTable(spark, f"{root}/segments_without_model").write(missing)
    return SnapshotTable(spark, f"{root}/stored_model_forecast").write(fc.withColumn(
        "trained_to", F.when(F.col("model_type") != "naive", F.lit(model_origin))))


def select_best_model(spark: SparkSession, data_dir: str, run_date=ORIGIN, out: str | None = None,
                      regs: Sequence[float] = (0.001, 0.01, 0.1, 1.0)) -> DataFrame:
    """Train the day's runs per segment and pick the one with the lowest validation loss.

    Each segment's model is trained once per regularisation strength on
    samples ending before the last 90 days up to ``run_date`` and scored on
    those days. The runs are kept under their date, named by it and their loss the
    way checkpoint files are; the best run of the day per segment is returned.
    """
    ctx = Context(spark, data_dir)
    run_date = as_date(run_date)
    ctx.stored_sales()
    cut = run_date - dt.timedelta(days=forecast.HORIZON)
    samples = materialize(_sample_origins(
        ctx, routed_segments(ctx, run_date), [cut, *quantile_model.training_dates(cut)], run_date))
    runs = spark.createDataFrame(
        [(run_date, m.segment, reg, m.val_loss, f"{run_date}_{m.segment}_reg{reg}_val_loss=_{m.val_loss:.6f}")
         for reg, m in quantile_model.fit_models(samples, cut, regs=regs) if m.val_loss is not None],
        "run_date date, segment string, reg double, val_loss double, run_name string")
    table = RunTable(spark, out or result_path(spark, data_dir, "training_runs"), "run_date")
    best = model_registry.select_best_model(table.store(runs, runs=[run_date]), run_date)
    return best.select("segment", "run_name", "run_date", "reg", "val_loss")


def normalize_importance(spark: SparkSession, data_dir: str, origin=ORIGIN, out: str | None = None) -> DataFrame:
    """Variable and lag weights of each segment's stored model as percentages; models are trained if none is stored."""
    origin = as_date(origin)
    root = (out or result_path(spark, data_dir, "forecasts")).rstrip("/")
    models = _stored_models(spark, root, origin) or _learn(Context(spark, data_dir), origin, root)[0]
    weights = quantile_model.importance_weights(spark, models, origin + dt.timedelta(days=1))
    return model_registry.normalize_importance(weights)


def _backtest(ctx: Context) -> DataFrame:
    origins = forecast.month_starts(BACKTEST_FIRST, BACKTEST_LAST)
    routed = segments.route_series(ctx.sold_series(), origins, ahead=forecast.HORIZON, unsold=False)
    return forecast.naive_forecast(routed, AS_OF).drop("step")


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive forecasts from every month start 2022-01 to 2024-03, with actuals, in one job."""
    return _backtest(Context(spark, data_dir)).drop("median")


def forecast_run_scores(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Error metrics of every stored backtest run, so that runs from different origins can be compared.

    Runs are stored under their origin and read back. A variant's day counts
    where its actual is known and its median forecast is above 0.
    """
    root = (out or result_path(spark, data_dir, "backtests")).rstrip("/")
    origins = forecast.month_starts(BACKTEST_FIRST, BACKTEST_LAST)
    runs = RunTable(spark, f"{root}/forecast_runs", "origin").store(_backtest(Context(spark, data_dir)), runs=origins)
    rows = runs.where("actual is not null and median > 0")
    metrics = ["rows", "mae", "mse", "mape", "smape", "nd", "accuracy", "quantile_loss"]
    scores = evaluation.score(rows, ["origin", "quantile"], metrics, y="actual", p="value").withColumnRenamed("rows", "scored_rows")
    return SnapshotTable(spark, f"{root}/forecast_run_scores").write(scores)


def forecast_evaluation(spark: SparkSession, data_dir: str, origin=ORIGIN, out: str | None = None) -> DataFrame:
    """Error metrics of the naive forecast per variant and quantile; written as the score table."""
    ctx = Context(spark, data_dir)
    scores = evaluation.score(_pairs(ctx, as_date(origin)), ["variant_id", "quantile"],
                              [m for m in evaluation.ALL_METRICS if m != "r2"])
    return SnapshotTable(spark, out or work_dir(spark, "tables", "forecast_scores")).write(scores)


def forecast_error_overall(spark: SparkSession, data_dir: str, origin=ORIGIN,
                           metrics=("mae", "rmse", "mape", "smape", "nd", "quantile_loss", "r2")) -> DataFrame:
    """Metrics over the whole naive forecast per quantile."""
    return evaluation.score(_pairs(Context(spark, data_dir), as_date(origin)), ["quantile"], list(metrics))


def directional_symmetry(spark: SparkSession, data_dir: str, origin=ORIGIN) -> DataFrame:
    """Percentage of steps where the median forecast and the actual move the same way."""
    pairs = _pairs(Context(spark, data_dir), as_date(origin)).where(F.col("quantile") == 3)
    return evaluation.directional_symmetry(pairs)


def unbundle_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Own units plus units sold inside bundles per variant and day."""
    ctx = Context(spark, data_dir)
    return bundles.unbundle_sales(ctx.runs(), ctx.t.bundle_components)


def _unbundled(ctx: Context, origin: dt.date) -> DataFrame:
    return bundles.unbundled_forecast(_naive(ctx, origin), ctx.t.bundle_components, ctx.catalog())


def unbundled_forecast(spark: SparkSession, data_dir: str, origin=ORIGIN, out: str | None = None) -> DataFrame:
    """Forecast with bundle demand passed to components and stock attached; written as a table."""
    ctx = Context(spark, data_dir)
    table = SnapshotTable(spark, out or work_dir(spark, "tables", "unbundled_forecast"))
    return table.write(_unbundled(ctx, as_date(origin)))


def stockout_projection(spark: SparkSession, data_dir: str, origin=ORIGIN) -> DataFrame:
    """Remaining stock under the median forecast and the first day below zero."""
    return bundles.stockout_projection(_unbundled(Context(spark, data_dir), as_date(origin)))


def weekly_category_forecast(spark: SparkSession, data_dir: str, origin=ORIGIN) -> DataFrame:
    """Weekly forecast units and revenue per category against the plan budgets."""
    ctx = Context(spark, data_dir)
    cat = ctx.catalog().select("variant_id", "category", F.col("price").alias("list_price"))
    return reports.weekly_category_forecast(_naive(ctx, as_date(origin)), cat, ctx.t.sales_plan)


def forecast_with_history(spark: SparkSession, data_dir: str, origin=ORIGIN) -> DataFrame:
    """Panel with actual and per-quantile forecast revenue side by side."""
    ctx = Context(spark, data_dir)
    ctx.stored_sales()  # first, so that all parts use them
    return reports.forecast_with_history(ctx.panel(), _naive(ctx, as_date(origin)), ctx.catalog(), AS_OF)


def adjusted_forecast(spark: SparkSession, data_dir: str, origin=ORIGIN) -> DataFrame:
    """Naive forecast scaled by last year's trend z-score, the market factor and the budget ratio.

    The trend is that of the decomposed demand up to the origin, on the same day
    a year earlier (leap-day rule); its z-score is taken against the year before
    the origin.
    """
    ctx = Context(spark, data_dir)
    origin = as_date(origin)
    ctx.stored_sales()
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    routed = _routed(ctx, origin)
    # one row per variant until here: its forecast stays where it is made
    naive = _naive_rows(routed.repartition(parts, "variant_id"), origin)
    known = pnl.cut_runs(ctx.runs().select("variant_id", "since", "until", "mean_7"), min(origin, AS_OF), AS_OF, ["mean_7"]).join(
        routed.where("segment = 'naive'").select("variant_id"), "variant_id", "left_semi")
    last = min(origin + dt.timedelta(days=forecast.HORIZON), AS_OF + dt.timedelta(days=SPINE_DAYS_AHEAD))
    trend = decompose.decomposed_series(known, "mean_7", figures=["trend_ly"], span=(origin - dt.timedelta(days=364), last))
    ratios = plan.budget_ratio(ctx.t.sales_plan, ctx.catalog(), ctx.runs(), origin)
    return reports.adjusted_forecast(naive, trend, ratios, ctx.catalog(), origin)


def roas_timeline(spark: SparkSession, data_dir: str, origin=ORIGIN, out: str | None = None) -> DataFrame:
    """Historic and forecast return on ad spend per category and day with plan lines.

    History: panel revenue over social spend (attributed by ad names) plus search
    spend (by product item); what belongs to no category is split by the day's
    demand. Forecast: median revenue of all routed series, from the models stored
    for the origin or trained now, over the plan's daily social and search budget.
    Target: the plan's daily units at the category's mean price over the day's
    spend or budget; capacity: 0.7 of the top-quantile forecast revenue over the
    budget. All returns are in percent of the spend.
    """
    ctx = Context(spark, data_dir)
    origin = as_date(origin)
    ctx.stored_sales()
    known = F.col("day") <= F.lit(origin)
    cat = ctx.catalog().select("variant_id", "category", "sku_key", F.col("price").alias("list_price"))
    sold = materialize(ctx.panel().where(known).groupBy("category", "day").agg(
        F.sum(F.col("net_units") * F.col("price")).alias("revenue"), F.avg("price").alias("price"), F.sum("mean_7").alias("demand")))
    root = (out or result_path(spark, data_dir, "forecasts")).rstrip("/")
    fc = _forecast_with_stored(ctx, origin, origin, root)[0].where("quantile in (3, 6)").join(cat, "variant_id")
    worth = F.col("value") * F.col("list_price")
    ahead = materialize(fc.groupBy("category", "day").agg(
        F.sum(F.when(F.col("quantile") == 3, worth)).alias("revenue"), F.sum(F.when(F.col("quantile") == 6, worth)).alias("most")))

    social = dedupe_ad_days(ctx.t.ad_insights).join(attribute_ads_to_category(ctx.t.ad_insights, ctx.catalog()), "ad_id", "left").select(
        "category", F.col("date_start").alias("day"), "spend")
    items = cat.groupBy("sku_key").agg(F.min("category").alias("category"))
    search = dedupe_search_rows(ctx.t.search_ad_stats).select(
        plain_key("segments_product_item_id").alias("sku_key"), F.col("segments_date").alias("day"),
        (F.col("metrics_cost_micros") / 1e6).alias("spend")).join(items, "sku_key", "left").select("category", "day", "spend")
    spent = split_by_demand(social.unionByName(search).where(known).withColumn("category", F.coalesce("category", F.lit("Rest"))), sold)

    names = cat.where("category is not null").groupBy("category").agg(F.avg("list_price").alias("list_price")).withColumn(
        "cat_key", norm_category("category"))
    budget = F.coalesce("social_budget", F.lit(0.0)) + F.coalesce("search_budget", F.lit(0.0))
    planned = plan.daily_category_plan(ctx.t.sales_plan).join(names, "cat_key").select(
        "category", "day", "list_price", "sales_target", budget.alias("budget"))
    spend = spent.select("category", "day", F.col("total").alias("spend")).unionByName(
        planned.where(~known).select("category", "day", F.col("budget").alias("spend")))
    lines = reports.plan_lines(planned, sold, spend, ahead, CAPACITY)
    revenue = sold.select("category", "day", "revenue").unionByName(ahead.select("category", "day", "revenue"))
    return reports.roas_timeline(revenue, spend, lines, origin)


# Reference SQL: the same results stated in plain SQL over the raw tables.

RECENT_PRODUCTS_SQL = f"""WITH {CURRENT_ORDERS}, {CATALOG}, {DAILY_SALES}, {panel_sql()},
firsts AS (SELECT variant_id, min(day) AS first_sale FROM panel WHERE net_units > 0 GROUP BY variant_id)
SELECT variant_id, first_sale FROM firsts
WHERE first_sale + INTERVAL 60 DAY > (SELECT max(day) FROM panel)"""

_PANEL = f"WITH {CURRENT_ORDERS}, {CATALOG}, {DAILY_SALES}, {panel_sql()}"

CANDIDATE_KEYS_SQL = """
WITH cells AS (
  SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_orders)
  UNPIVOT INCLUDE NULLS (v FOR "column" IN (COLUMNS(*)))
)
SELECT "column", count(DISTINCT v) AS "distinct",
  count(DISTINCT v) = count(*) AND count(v) = count(*) AS is_key
FROM cells GROUP BY "column\""""

PROFILE_COLUMNS_SQL = """
WITH cells AS (
  SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM order_lines)
  UNPIVOT INCLUDE NULLS (v FOR "column" IN (COLUMNS(*)))
),
numeric_columns AS (
  SELECT column_name FROM (DESCRIBE order_lines)
  WHERE column_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'FLOAT', 'DOUBLE') OR column_type LIKE 'DECIMAL%'
)
SELECT c."column", count(*) AS "rows", count(*) - count(v) AS nulls,
  100.0 * (count(*) - count(v)) / count(*) AS null_pct,
  count(*) FILTER (WHERE n.column_name IS NOT NULL AND TRY_CAST(v AS DOUBLE) = 0) AS zeros,
  100.0 * count(*) FILTER (WHERE n.column_name IS NOT NULL AND TRY_CAST(v AS DOUBLE) = 0) / count(*) AS zero_pct
FROM cells c LEFT JOIN numeric_columns n ON n.column_name = c."column"
GROUP BY c."column\""""

VOLUME_TIERS_SQL = f"""{_PANEL}
SELECT variant_id, sum(net_units) AS units,
  CASE WHEN sum(net_units) >= 760 THEN 'top' WHEN sum(net_units) >= 190 THEN 'long_tail' ELSE 'naive' END AS tier
FROM panel WHERE day > DATE '2024-03-31' - INTERVAL 380 DAY AND day <= DATE '2024-03-31'
GROUP BY variant_id"""

IMPORTANCE_RANK_SQL = f"""{_PANEL},
totals AS (
  SELECT variant_id, sum(net_units) AS units, sum(net_units) * any_value(list_price) AS revenue
  FROM panel WHERE day BETWEEN DATE '2023-12-02' AND DATE '2024-03-31' GROUP BY variant_id
),
ranked AS (
  SELECT *,
    (rank() OVER (ORDER BY units) + (count(*) OVER (PARTITION BY units) - 1) / 2.0) / count(*) OVER () AS unit_rank,
    (rank() OVER (ORDER BY revenue) + (count(*) OVER (PARTITION BY revenue) - 1) / 2.0) / count(*) OVER ()
      AS revenue_rank
  FROM totals
)
SELECT *, (unit_rank + revenue_rank) / 2 AS score, (unit_rank + revenue_rank) / 2 >= 0.8 AS important
FROM ranked"""

CATEGORY_PRODUCTIVITY_SQL = f"""{_PANEL},
yearly AS (
  SELECT category, CAST(year(day) AS INTEGER) AS year, sum(net_units) AS units,
    count(DISTINCT variant_id) FILTER (WHERE net_units > 0) AS variants,
    count(DISTINCT product_id) FILTER (WHERE net_units > 0) AS products
  FROM panel WHERE year(day) BETWEEN 2021 AND 2024 GROUP BY category, year(day)
)
SELECT *, CASE WHEN variants > 0 THEN units / variants ELSE 0.0 END AS units_per_variant FROM yearly"""

MONTHLY_HIERARCHY_ROLLUP_SQL = f"""{_PANEL}
SELECT CAST(date_trunc('month', day) AS DATE) AS month, 'variant' AS level, CAST(NULL AS VARCHAR) AS category,
  CAST(NULL AS BIGINT) AS product_id, variant_id, sum(units) AS units, sum(net_units) AS net_units
FROM panel GROUP BY 1, variant_id
UNION ALL
SELECT CAST(date_trunc('month', day) AS DATE), 'product', NULL, product_id, NULL, sum(units), sum(net_units)
FROM panel GROUP BY 1, product_id
UNION ALL
SELECT CAST(date_trunc('month', day) AS DATE), 'category', category, NULL, NULL, sum(units), sum(net_units)
FROM panel GROUP BY 1, category"""

# The weekly plan spread to its days: a seventh of each figure, a third in ISO week 2020-53.
_PLAN_DAYS = """
plan_days AS (
  SELECT lower(trim(p.category)) AS cat_key, CAST(p.week_start + CAST(t.i AS INTEGER) AS DATE) AS day,
    CASE WHEN isoyear(p.week_start) = 2020 AND weekofyear(p.week_start) = 53 THEN 3.0 ELSE 7.0 END AS div,
    p.social_budget, p.search_budget, p.email_budget, p.sales_target, p.campaign_count, p.reach
  FROM (SELECT DISTINCT * FROM sales_plan) p CROSS JOIN range(7) t(i)
)"""

WEEKLY_PLAN_TO_DAILY_SQL = f"""WITH {CATALOG}, {_PLAN_DAYS}
SELECT c.variant_id, d.day, d.social_budget / d.div AS social_budget, d.search_budget / d.div AS search_budget,
  d.email_budget / d.div AS email_budget, d.sales_target / d.div AS sales_target,
  d.campaign_count / d.div AS campaign_count, d.reach / d.div AS reach
FROM catalog c JOIN plan_days d ON d.cat_key = lower(trim(c.category))
WHERE d.day BETWEEN DATE '2021-01-01' AND DATE '2024-09-30'"""

CATEGORY_SALES_VS_PLAN_SQL = f"""{_PANEL}, {_PLAN_DAYS},
actual AS (
  SELECT category, day, sum(net_units) AS units, sum(net_units * price) AS revenue, avg(price) AS mean_price
  FROM panel GROUP BY category, day
)
SELECT a.*, d.sales_target / d.div AS target, d.sales_target / d.div * a.mean_price AS target_revenue
FROM actual a LEFT JOIN plan_days d ON d.cat_key = lower(trim(a.category)) AND d.day = a.day
  AND d.day BETWEEN DATE '2021-01-01' AND DATE '2024-09-30'"""

UNBUNDLE_SALES_SQL = f"""{_PANEL},
bom AS (SELECT DISTINCT bundle_variant_id, component_variant_id, units FROM bundle_components),
inside AS (
  SELECT b.component_variant_id AS variant_id, p.day, sum(p.net_units * b.units) AS bundle_units
  FROM bom b JOIN panel p ON p.variant_id = b.bundle_variant_id GROUP BY ALL
)
SELECT p.variant_id, p.day, p.net_units AS own, coalesce(i.bundle_units, 0) AS bundle_units,
  p.net_units + coalesce(i.bundle_units, 0) AS total,
  p.variant_id IN (SELECT bundle_variant_id FROM bom) AS is_bundle
FROM panel p LEFT JOIN inside i ON i.variant_id = p.variant_id AND i.day = p.day"""

SCALE_BY_SERIES_SQL = f"""{_PANEL},
logs AS (
  SELECT variant_id, day, ln(1 + net_units) AS y, avg(ln(1 + net_units)) OVER (PARTITION BY variant_id) AS scale
  FROM panel WHERE day <= DATE '2024-03-31'
)
SELECT variant_id, day, scale, CASE WHEN scale <> 0 THEN y / scale ELSE 0 END AS scaled FROM logs"""

IQR_FILTER_SQL = f"""{_PANEL},
window_rows AS (
  SELECT variant_id, day, net_units FROM panel WHERE day BETWEEN DATE '2023-12-02' AND DATE '2024-03-31'
),
quartiles AS (
  SELECT variant_id, quantile_cont(net_units, 0.25) AS q1, quantile_cont(net_units, 0.75) AS q3
  FROM window_rows GROUP BY variant_id
)
SELECT r.variant_id, r.day, r.net_units FROM window_rows r JOIN quartiles q USING (variant_id)
WHERE r.net_units BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1)"""

FORECAST_FRAME_SQL = f"""{_PANEL}
SELECT s.variant_id, s.day, CASE WHEN s.day <= DATE '2024-03-31' THEN 'history' ELSE 'horizon' END AS part,
  s.time_idx, (SELECT min(time_idx) FROM spine WHERE day = DATE '2024-03-31') AS origin_idx,
  CASE WHEN s.day <= DATE '2024-03-31' THEN p.net_units ELSE 0.0 END AS net_units
FROM spine s LEFT JOIN panel p ON p.variant_id = s.variant_id AND p.day = s.day
WHERE s.day > DATE '2024-03-31' - INTERVAL 380 DAY AND s.day <= DATE '2024-03-31' + INTERVAL 90 DAY"""

BUDGET_RATIO_SQL = f"""{_PANEL}, {_PLAN_DAYS},
spend_days AS (
  SELECT cat_key, day, (coalesce(social_budget, 0) + coalesce(search_budget, 0)) / div AS spend FROM plan_days
),
budgets AS (
  SELECT cat_key,
    sum(spend) FILTER (WHERE day BETWEEN DATE '2024-04-01' AND DATE '2024-06-29') AS budget,
    sum(spend) FILTER (WHERE day BETWEEN DATE '2024-04-01' - INTERVAL 365 DAY
                                     AND DATE '2024-06-29' - INTERVAL 365 DAY) AS last_budget
  FROM spend_days GROUP BY cat_key
),
cats AS (SELECT category, count(*) AS variants FROM catalog WHERE category IS NOT NULL GROUP BY category),
sold AS (
  SELECT category, count(DISTINCT variant_id) AS n FROM panel
  WHERE net_units > 0 AND day BETWEEN DATE '2024-04-01' - INTERVAL 365 DAY AND DATE '2024-06-29' - INTERVAL 365 DAY
  GROUP BY category
),
joined AS (
  SELECT c.category, b.budget, b.last_budget, c.variants,
    CASE WHEN coalesce(s.n, 0) > 0 THEN s.n ELSE c.variants END AS last_variants
  FROM cats c LEFT JOIN sold s USING (category) LEFT JOIN budgets b ON b.cat_key = lower(trim(c.category))
)
SELECT category, coalesce(budget, 0) AS budget, coalesce(last_budget, 0) AS last_budget, variants, last_variants,
  CASE WHEN budget IS NULL OR last_budget IS NULL OR last_budget = 0 THEN 1.0
       ELSE (budget / variants) / (last_budget / last_variants) END AS ratio
FROM joined"""

# Segment per variant from the 120 days up to the origin 2024-03-31 (2023-12-02 is 120 days earlier).
_ROUTING = f"""{_PANEL},
win AS (
  SELECT variant_id, day, net_units, list_price FROM panel
  WHERE day BETWEEN DATE '2023-12-02' AND DATE '2024-03-31'
),
trimmed AS (
  SELECT * FROM win w
  WHERE day >= (SELECT min(day) FROM win x WHERE x.variant_id = w.variant_id AND x.net_units > 0)
),
zeros AS (
  SELECT variant_id, 100.0 * count(*) FILTER (WHERE net_units = 0) / count(*) AS zero_share
  FROM trimmed GROUP BY variant_id
),
quartiles AS (
  SELECT variant_id, quantile_cont(net_units, 0.25) AS q1, quantile_cont(net_units, 0.75) AS q3
  FROM trimmed GROUP BY variant_id
),
vol AS (
  SELECT t.variant_id,
    CASE WHEN count(*) < 2 OR avg(t.net_units) = 0 THEN 0.0 ELSE 100 * stddev_samp(t.net_units) / avg(t.net_units) END
      AS volatility
  FROM trimmed t JOIN quartiles q USING (variant_id)
  WHERE t.net_units BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1)
  GROUP BY t.variant_id
),
totals AS (
  SELECT variant_id, sum(net_units) AS units, sum(net_units) * any_value(list_price) AS revenue
  FROM win GROUP BY variant_id
),
importance AS (
  SELECT variant_id,
    ((rank() OVER (ORDER BY units) + (count(*) OVER (PARTITION BY units) - 1) / 2.0)
     + (rank() OVER (ORDER BY revenue) + (count(*) OVER (PARTITION BY revenue) - 1) / 2.0))
    / 2 / count(*) OVER () AS importance
  FROM totals
),
first_sales AS (SELECT variant_id, min(day) AS first_sale FROM panel WHERE net_units > 0 GROUP BY variant_id),
routing AS (
  SELECT i.variant_id, coalesce(z.zero_share, 100.0) AS zero_share, coalesce(v.volatility, 0.0) AS volatility,
    i.importance, coalesce(f.first_sale + INTERVAL 60 DAY > DATE '2024-03-31', false) AS recent
  FROM importance i LEFT JOIN zeros z USING (variant_id) LEFT JOIN vol v USING (variant_id)
  LEFT JOIN first_sales f USING (variant_id)
),
segments AS (
  SELECT *, CASE WHEN zero_share = 100 THEN 'dropped'
    WHEN zero_share > 90 OR volatility <= 30 OR importance < 0.8 OR recent THEN 'naive'
    WHEN zero_share > 50 THEN 'long_tail' ELSE 'top_seller' END AS segment
  FROM routing
)"""

SERIES_ROUTING_SQL = f"{_ROUTING} SELECT * FROM segments"

NAIVE_FORECAST_SQL = f"""{_ROUTING}
SELECT s.variant_id, CAST(DATE '2024-03-31' + CAST(h.step AS INTEGER) AS DATE) AS day,
  CAST(q.quantile AS INTEGER) AS quantile, CAST(h.step AS INTEGER) AS step, p.mean_7 AS value,
  'naive' AS model_type, DATE '2024-04-01' AS model_date
FROM segments s JOIN panel p ON p.variant_id = s.variant_id AND p.day = DATE '2024-03-31'
CROSS JOIN range(1, 91) h(step) CROSS JOIN range(7) q(quantile)
WHERE s.segment = 'naive'"""

# Naive forecast rows next to the actual demand of their day; q is the quantile level.
_PAIRS = f"""{_ROUTING},
forecast AS (
  SELECT s.variant_id, CAST(DATE '2024-03-31' + CAST(h.step AS INTEGER) AS DATE) AS day,
    CAST(q.quantile AS INTEGER) AS quantile, p.mean_7 AS value
  FROM segments s JOIN panel p ON p.variant_id = s.variant_id AND p.day = DATE '2024-03-31'
  CROSS JOIN range(1, 91) h(step) CROSS JOIN range(7) q(quantile)
  WHERE s.segment = 'naive'
),
pairs AS (
  SELECT f.variant_id, f.day, f.quantile, a.net_units AS y, f.value AS p, abs(a.net_units - f.value) AS e,
    CASE WHEN a.net_units = 0 THEN 1e-5 ELSE a.net_units END AS y1,
    [0.02, 0.1, 0.25, 0.5, 0.75, 0.9, 0.98][f.quantile + 1] AS q,
    avg(a.net_units) OVER (PARTITION BY f.quantile) AS y_mean
  FROM forecast f JOIN panel a ON a.variant_id = f.variant_id AND a.day = f.day
)"""

_METRICS = """
  avg(e) AS mae, avg(e * e) AS mse, sqrt(avg(e * e)) AS rmse,
  100 * CASE WHEN bool_or(y = 0) THEN avg(least(abs((y1 - p) / y1), 1)) ELSE avg(abs((y1 - p) / y1)) END AS mape,
  100 * avg(CASE WHEN abs(y) + abs(p) = 0 THEN 0 ELSE 2 * e / (abs(y) + abs(p)) END) AS smape,
  100 * avg(2 * e / (greatest(y, 1) + abs(p))) AS wmsmape,
  sum(e) / sum(abs(y1)) AS nd,
  100 * (1 - avg(least(abs((y1 - p) / y1), 1))) AS accuracy,
  2 * sum(q * greatest(y - p, 0) + (1 - q) * greatest(p - y, 0)) / sum(abs(y1)) AS quantile_loss"""

FORECAST_EVALUATION_SQL = f"""{_PAIRS}
SELECT variant_id, quantile, {_METRICS}
FROM pairs GROUP BY variant_id, quantile"""

FORECAST_ERROR_OVERALL_SQL = f"""{_PAIRS}
SELECT quantile, {_METRICS},
  CASE WHEN sum((y - y_mean) * (y - y_mean)) <> 0 THEN 1 - sum(e * e) / sum((y - y_mean) * (y - y_mean)) END AS r2
FROM pairs GROUP BY quantile"""

DIRECTIONAL_SYMMETRY_SQL = f"""{_PAIRS},
moves AS (
  SELECT variant_id, day, y, p, lag(y) OVER w AS y_prev, lag(p) OVER w AS p_prev
  FROM pairs WHERE quantile = 3 WINDOW w AS (PARTITION BY variant_id ORDER BY day)
),
dirs AS (
  SELECT variant_id, y_prev IS NOT NULL AS has_prev,
    CASE WHEN y = y_prev AND y_prev = 0 THEN 'flat' WHEN abs(y - y_prev) < 0.01 * abs(y_prev) THEN 'flat'
         WHEN y > y_prev THEN 'up' ELSE 'down' END AS dy,
    CASE WHEN p = p_prev AND p_prev = 0 THEN 'flat' WHEN abs(p - p_prev) < 0.01 * abs(p_prev) THEN 'flat'
         WHEN p > p_prev THEN 'up' ELSE 'down' END AS dp
  FROM moves
)
SELECT variant_id, count(*) FILTER (WHERE has_prev) AS steps,
  CASE WHEN count(*) FILTER (WHERE has_prev) > 0
    THEN round(100.0 * count(*) FILTER (WHERE has_prev AND dy = dp) / count(*) FILTER (WHERE has_prev), 2) END AS score
FROM dirs GROUP BY variant_id"""

_FORECAST = f"""{_ROUTING},
forecast AS (
  SELECT s.variant_id, CAST(DATE '2024-03-31' + CAST(h.step AS INTEGER) AS DATE) AS day,
    CAST(q.quantile AS INTEGER) AS quantile, p.mean_7 AS value
  FROM segments s JOIN panel p ON p.variant_id = s.variant_id AND p.day = DATE '2024-03-31'
  CROSS JOIN range(1, 91) h(step) CROSS JOIN range(7) q(quantile)
  WHERE s.segment = 'naive'
)"""

_UNBUNDLED = f"""{_FORECAST},
bom AS (SELECT DISTINCT bundle_variant_id, component_variant_id, units FROM bundle_components),
inside AS (
  SELECT b.component_variant_id AS variant_id, f.day, f.quantile, sum(f.value * b.units) AS bundle_demand
  FROM bom b JOIN forecast f ON f.variant_id = b.bundle_variant_id GROUP BY ALL
),
own_and_inside AS (
  SELECT coalesce(f.variant_id, i.variant_id) AS variant_id, coalesce(f.day, i.day) AS day,
    coalesce(f.quantile, i.quantile) AS quantile, coalesce(f.value, 0) AS own,
    coalesce(i.bundle_demand, 0) AS bundle_demand, coalesce(f.value, 0) + coalesce(i.bundle_demand, 0) AS total
  FROM forecast f FULL JOIN inside i ON i.variant_id = f.variant_id AND i.day = f.day AND i.quantile = f.quantile
),
unbundled AS (
  SELECT u.*, u.variant_id IN (SELECT bundle_variant_id FROM bom) AS is_bundle, c.stock
  FROM own_and_inside u LEFT JOIN catalog c USING (variant_id)
)"""

UNBUNDLED_FORECAST_SQL = f"{_UNBUNDLED} SELECT * FROM unbundled"

STOCKOUT_PROJECTION_SQL = f"""{_UNBUNDLED},
runs AS (
  SELECT variant_id, day, stock - sum(total) OVER (PARTITION BY variant_id ORDER BY day
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS remaining
  FROM unbundled WHERE quantile = 3 AND stock IS NOT NULL
)
SELECT variant_id, day, remaining,
  min(day) FILTER (WHERE round(remaining, 9) < 0) OVER (PARTITION BY variant_id) AS stockout_day
FROM runs"""

WEEKLY_CATEGORY_FORECAST_SQL = f"""{_FORECAST},
priced AS (
  SELECT c.category, CAST(date_trunc('week', f.day) AS DATE) AS week_start, f.quantile, f.value,
    f.value * c.price AS revenue
  FROM forecast f JOIN catalog c USING (variant_id)
),
weekly AS (
  SELECT category, week_start,
    sum(value) FILTER (WHERE quantile = 1) AS units_q1, sum(value) FILTER (WHERE quantile = 2) AS units_q2,
    sum(value) FILTER (WHERE quantile = 3) AS units_q3, sum(value) FILTER (WHERE quantile = 4) AS units_q4,
    sum(value) FILTER (WHERE quantile = 5) AS units_q5,
    sum(revenue) FILTER (WHERE quantile = 1) AS revenue_q1, sum(revenue) FILTER (WHERE quantile = 2) AS revenue_q2,
    sum(revenue) FILTER (WHERE quantile = 3) AS revenue_q3, sum(revenue) FILTER (WHERE quantile = 4) AS revenue_q4,
    sum(revenue) FILTER (WHERE quantile = 5) AS revenue_q5,
    count(*) FILTER (WHERE quantile = 1) / 7.0 AS variants
  FROM priced GROUP BY category, week_start
),
weekly_plan AS (
  SELECT DISTINCT lower(trim(category)) AS cat_key, week_start, social_budget, search_budget, email_budget
  FROM sales_plan
)
SELECT w.*, p.social_budget, p.search_budget, p.email_budget,
  CASE WHEN coalesce(p.social_budget, 0) = 0 THEN 0 ELSE w.revenue_q3 / p.social_budget END AS social_ratio,
  CASE WHEN coalesce(p.search_budget, 0) = 0 THEN 0 ELSE w.revenue_q3 / p.search_budget END AS search_ratio,
  CASE WHEN coalesce(p.email_budget, 0) = 0 THEN 0 ELSE w.revenue_q3 / p.email_budget END AS email_ratio
FROM weekly w LEFT JOIN weekly_plan p ON p.cat_key = lower(trim(w.category)) AND p.week_start = w.week_start"""

ENCODE_LABELS_SQL = f"""WITH {CATALOG},
vocab AS (
  SELECT category, row_number() OVER (ORDER BY category) AS code
  FROM (SELECT DISTINCT category FROM catalog WHERE updated_at < TIMESTAMP '2024-01-01' AND category IS NOT NULL)
)
SELECT c.variant_id, c.category, CAST(coalesce(v.code, 0) AS INTEGER) AS code
FROM catalog c LEFT JOIN vocab v ON v.category = c.category"""

VALIDATE_PANEL_SQL = f"""{_PANEL},
stats AS (
  SELECT count(*) AS n, count(DISTINCT (variant_id, day)) AS keys,
    sum(CAST(variant_id IS NULL AS BIGINT) + CAST(day IS NULL AS BIGINT) + CAST(time_idx IS NULL AS BIGINT)
      + CAST(units IS NULL AS BIGINT) + CAST(net_units IS NULL AS BIGINT) + CAST(price IS NULL AS BIGINT)
      + CAST(mean_7 IS NULL AS BIGINT) + CAST(mean_30 IS NULL AS BIGINT) + CAST(diff_7 IS NULL AS BIGINT)
      + CAST(last_year IS NULL AS BIGINT)) AS nulls,
    count(DISTINCT time_idx) FILTER (WHERE day = DATE '2024-03-31') AS origin_indexes
  FROM panel
)
SELECT 'missing_columns' AS rule, CAST(0 AS BIGINT) AS violations, true AS ok FROM stats
UNION ALL SELECT 'null_values', nulls, nulls = 0 FROM stats
UNION ALL SELECT 'duplicate_keys', n - keys, n = keys FROM stats
UNION ALL SELECT 'origin_index', abs(origin_indexes - 1), origin_indexes = 1 FROM stats"""

FORECAST_WITH_HISTORY_SQL = f"""{_FORECAST},
by_day AS (
  SELECT variant_id, day,
    sum(value) FILTER (WHERE quantile = 0) AS v0, sum(value) FILTER (WHERE quantile = 1) AS v1,
    sum(value) FILTER (WHERE quantile = 2) AS v2, sum(value) FILTER (WHERE quantile = 3) AS v3,
    sum(value) FILTER (WHERE quantile = 4) AS v4, sum(value) FILTER (WHERE quantile = 5) AS v5,
    sum(value) FILTER (WHERE quantile = 6) AS v6
  FROM forecast GROUP BY variant_id, day
)
SELECT p.variant_id, p.day, c.product_title, p.net_units, p.net_units * p.price AS actual_revenue,
  coalesce(p.list_price * f.v0, 0) AS forecast_revenue_q0, coalesce(p.list_price * f.v1, 0) AS forecast_revenue_q1,
  coalesce(p.list_price * f.v2, 0) AS forecast_revenue_q2, coalesce(p.list_price * f.v3, 0) AS forecast_revenue_q3,
  coalesce(p.list_price * f.v4, 0) AS forecast_revenue_q4, coalesce(p.list_price * f.v5, 0) AS forecast_revenue_q5,
  coalesce(p.list_price * f.v6, 0) AS forecast_revenue_q6
FROM panel p
JOIN (SELECT DISTINCT variant_id FROM forecast) n ON n.variant_id = p.variant_id
LEFT JOIN by_day f ON f.variant_id = p.variant_id AND f.day = p.day
LEFT JOIN catalog c ON c.variant_id = p.variant_id
WHERE p.day <= DATE '2024-06-30'"""

FEATURE_COVERAGE_SQL = f"""{_PANEL},
email AS ({EMAIL_FEATURE_PANEL_SQL}),
cells AS (
  SELECT day, feature, v FROM (SELECT day, units, net_units, price, mean_7, mean_30, diff_7, last_year FROM panel)
  UNPIVOT INCLUDE NULLS (v FOR feature IN (units, net_units, price, mean_7, mean_30, diff_7, last_year))
  UNION ALL
  SELECT day, feature, v FROM (
    SELECT day, CAST(checkout_lines AS DOUBLE) AS checkout_lines, CAST(order_lines AS DOUBLE) AS order_lines,
      CAST(cancel_lines AS DOUBLE) AS cancel_lines, CAST(refund_lines AS DOUBLE) AS refund_lines,
      CAST(ordered_units AS DOUBLE) AS ordered_units, CAST(campaigns_sent AS DOUBLE) AS campaigns_sent,
      CAST(recipients AS DOUBLE) AS recipients
    FROM email)
  UNPIVOT INCLUDE NULLS (v FOR feature IN (checkout_lines, order_lines, cancel_lines, refund_lines, ordered_units,
    campaigns_sent, recipients))
),
spans AS (
  SELECT feature, min(day) FILTER (WHERE v <> 0) AS first_day, max(day) FILTER (WHERE v <> 0) AS last_day
  FROM cells GROUP BY feature
)
SELECT *, count(*) OVER (PARTITION BY first_day, last_day) AS group_size FROM spans"""

# Samples step back from the validation target start (the last 90 days up to 2024-03-31) by 7 days.
TRAINING_WINDOWS_SQL = f"""{_ROUTING},
series AS (
  SELECT p.variant_id, list(p.net_units ORDER BY p.day) AS v, list(p.day ORDER BY p.day) AS d, count(*) AS n
  FROM panel p JOIN segments s ON s.variant_id = p.variant_id AND s.segment IN ('top_seller', 'long_tail')
  WHERE p.day <= DATE '2024-03-31'
  GROUP BY p.variant_id HAVING count(*) >= 190 + 90
),
steps AS (SELECT *, unnest(range(0, (n - 190 - 90) // 7 + 1)) AS k FROM series),
starts AS (SELECT *, n - 90 - 7 * k AS t0, least(380, n - 90 - 7 * k) AS len FROM steps)
SELECT variant_id, d[t0 + 1] AS target_start, CAST(len AS INTEGER) AS history_days,
  v[t0 - len + 1 : t0] AS history, v[t0 + 1 : t0 + 90] AS target,
  CASE WHEN k = 0 THEN 'validation' ELSE 'train' END AS split
FROM starts WHERE (k = 0 OR t0 + 90 <= n - 90) AND len >= 190"""

SEGMENT_SNAPSHOTS_SQL = f"""{_ROUTING},
snapshot_rows AS (
  SELECT s.variant_id, s.day, CASE WHEN s.day <= DATE '2024-06-30' THEN p.net_units ELSE 0.0 END AS net_units
  FROM spine s LEFT JOIN panel p ON p.variant_id = s.variant_id AND p.day = s.day
  WHERE s.day <= DATE '2024-03-31' + INTERVAL 200 DAY
)
,
routed_rows AS (
  SELECT g.segment, r.variant_id, r.day, r.net_units, r.day >= fs.first_sale AS trimmed
  FROM snapshot_rows r
  JOIN segments g ON g.variant_id = r.variant_id AND g.segment <> 'dropped'
  LEFT JOIN first_sales fs ON fs.variant_id = r.variant_id
)
SELECT DATE '2024-03-31' AS run_date, segment, 'full' AS form, variant_id, day, net_units FROM routed_rows
UNION ALL
SELECT DATE '2024-03-31', segment, 'trimmed', variant_id, day, net_units FROM routed_rows WHERE trimmed"""
