"""A global multi-horizon quantile forecaster per model segment.

One model serves every series of a segment. Each series is scaled by its own
recent level, so series of very different volume share one set of weights:

* the point model is a linear regression of the scaled target on scaled recent
  means, last-year values, e-mail and web interest of late, the category's plan
  for the target day, the horizon step and the weekday;
* the quantiles are the empirical quantiles of its scaled residuals per
  segment and horizon band, added to the scaled point forecast and mapped
  back to units (floored at 0).

Training samples are cut from many past origins (every ``STRIDE`` days before
``origin - horizon``), so every target day of every sample lies on or before
the forecast origin. A series is held as one array of running totals, from which
the means and targets of all its origins are differences; only the origins
are stored, and their horizon days are made while the fit reads them. The fit is
one distributed aggregation (normal equations) and the residual quantiles are
mergeable sketches, so both scale with the cluster. The learnt model is a few
dozen numbers: it is kept as one table row, and any row of that form can forecast.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.operators.forecast import HISTORY, HORIZON, QUANTILES
from shelfcast.operators.panel import PANEL_START

# Days between one training origin and the next; they go back to the first one with a full history.
STRIDE = 7
# Last-year lag in days: 52 whole weeks, so the weekday lines up.
YEAR_LAG = 364
# Upper step of each horizon band that gets its own residual quantiles.
STEP_BANDS = (7, 28, 90)
# E-mail and web interest above this many times the demand counts no further.
MOST_INTEREST = 10.0
# Features of a series at its origin, and those of one of its horizon days.
ORIGIN_FEATURES = ("x_m7", "x_m30", "x_m380", "x_ly_origin", "x_email", "x_carts")
FEATURES = (*ORIGIN_FEATURES, "x_ly_target", "x_plan", "x_step", "x_dow2", "x_dow3", "x_dow4", "x_dow5", "x_dow6", "x_dow7")
MODEL_SEGMENTS = ("top_seller", "long_tail")
# Days that each segment's target averages: top sellers learn their daily net units, the long tail its 7-day mean.
TARGET_DAYS = {"top_seller": 1, "long_tail": 7}


@dataclass
class SegmentModel:
    """What was learnt for one segment."""

    segment: str
    features: list[str]
    coefficients: list[float]
    intercept: float
    spreads: list[float]  # standard deviation of each feature over the training samples
    offsets: list[list[float]]  # residual quantiles of each horizon band
    val_loss: float | None = None  # mean quantile loss in units on samples that it has not seen


MODEL_SCHEMA = ("segment string, features array<string>, coefficients array<double>, intercept double, "
                "spreads array<double>, offsets array<array<double>>, val_loss double")


def model_table(spark: SparkSession, models: Sequence[SegmentModel]) -> DataFrame:
    """One row per model."""
    return spark.createDataFrame([tuple(vars(m).values()) for m in models], MODEL_SCHEMA)


def read_models(rows: DataFrame) -> list[SegmentModel]:
    """The models of a small table with the columns of ``model_table``."""
    names = [part.split()[0] for part in MODEL_SCHEMA.split(", ")]
    return [SegmentModel(*row) for row in rows.select(*names).orderBy("segment").collect()]


def training_dates(origin: dt.date, history: int = HISTORY, horizon: int = HORIZON, stride: int = STRIDE,
                   start: dt.date = PANEL_START) -> list[dt.date]:
    """Past origins whose targets end by ``origin``, latest first, back to ``history`` days after ``start``."""
    last = origin - dt.timedelta(days=horizon)
    return [last - dt.timedelta(days=back) for back in range(0, max(0, (last - start).days - history) + 1, stride)]


def sample_origins(rows: DataFrame, dates: Sequence[dt.date], interest: DataFrame, plans: DataFrame,
                   horizon: int = HORIZON, history: int = HISTORY) -> DataFrame:
    """One row per series and date with its features then, and what follows.

    ``rows`` are dense daily rows (variant_id, segment, cat_key, day, net_units).
    ``interest`` and ``plans`` hold what other tables knew on each date. ``ly_target``
    has the 7-day mean 52 weeks before each of the next ``horizon`` days, ``future``
    their targets; it is null where the rows end before that.
    """
    first = min(dates) - dt.timedelta(days=history + YEAR_LAG)
    by_day = Window.partitionBy("variant_id").orderBy("day")
    series = rows.where(F.col("day") >= F.lit(first)).select(
        "variant_id", "segment", "cat_key", "day", F.sum("net_units").over(by_day).alias("total")).groupBy("variant_id").agg(
        F.first("segment").alias("segment"), F.first("cat_key").alias("cat_key"), F.min("day").alias("first_day"),
        F.sort_array(F.collect_list(F.struct("day", "total"))).alias("days"))
    series = series.select("variant_id", "segment", "cat_key", "first_day",
                           F.concat(F.array(F.lit(0.0)), F.col("days.total")).alias("totals"))
    # totals[n] is the demand of a series' first n days; ``n`` days are known at the date
    at = series.select("*", F.explode(F.array(*map(F.lit, dates))).alias("sample_origin"))
    at = at.withColumn("n", F.datediff("sample_origin", "first_day") + 1).where("n between 1 and size(totals) - 1")

    def total(n: Column) -> Column:
        return F.get("totals", F.greatest(n, F.lit(0)))

    def mean(days: int, back: int = 0) -> Column:
        end = F.col("n") - back
        return F.coalesce(F.try_divide(total(end) - total(end - days), F.least(end, F.lit(days))), F.lit(0.0))

    def means(days: Column, back: int = 0) -> Column:
        """The mean over ``days`` days up to each horizon day, or up to the day ``back`` days before it."""
        begin = F.col("n") + 2 - back
        return F.when((begin > days) & (begin + horizon - 2 < F.size("totals")), F.zip_with(
            F.slice("totals", begin, horizon), F.slice("totals", begin - days, horizon), lambda a, b: (a - b) / days))

    spans = F.element_at(F.create_map(*[F.lit(x) for pair in TARGET_DAYS.items() for x in pair]), F.col("segment"))
    m90, m380 = mean(90), mean(history)
    # scale: the 90-day mean, else the long mean, else 1 (a series that never sold)
    scale = F.when(m90 > 0, m90).when(m380 > 0, m380).otherwise(1.0)
    at = at.select(
        "variant_id", "segment", "cat_key", "sample_origin", scale.alias("scale"), mean(7).alias("m7"), mean(30).alias("m30"),
        m380.alias("m380"), mean(7, YEAR_LAG).alias("ly"),
        F.coalesce(means(F.lit(7), YEAR_LAG), F.array_repeat(F.lit(0.0), horizon)).alias("ly_target"),
        means(spans).alias("future"))
    at = at.join(interest, ["variant_id", "sample_origin"], "left").join(plans, ["cat_key", "sample_origin"], "left")

    def scaled(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0.0)) / F.col("scale")

    return at.select(
        "variant_id", "segment", "sample_origin", "scale", scaled("m7").alias("x_m7"), scaled("m30").alias("x_m30"),
        scaled("m380").alias("x_m380"), scaled("ly").alias("x_ly_origin"),
        F.least(scaled("email_lines"), F.lit(MOST_INTEREST)).alias("x_email"),
        F.least(scaled("carts"), F.lit(MOST_INTEREST)).alias("x_carts"),
        "ly_target", F.coalesce("plan_ahead", F.array_repeat(F.lit(0.0), horizon)).alias("plan_ahead"), "future")


def sample_rows(origins: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Each sample origin's horizon days with the features of the day, and the scaled target ``z`` where it is known."""
    ahead = F.arrays_zip("ly_target", "plan_ahead", F.coalesce("future", F.array().cast("array<double>")).alias("future"))
    out = origins.select("variant_id", "segment", "sample_origin", "scale", *ORIGIN_FEATURES, F.posexplode(ahead).alias("i", "x"))
    step, day = F.col("i") + 1, F.date_add("sample_origin", F.col("i") + 1)
    band = sum(((step > last).cast("int") for last in STEP_BANDS[:-1]), F.lit(0))
    return out.select(
        "variant_id", "segment", "scale", *ORIGIN_FEATURES, step.alias("step"), day.alias("day"), band.alias("band"),
        (F.col("x.ly_target") / F.col("scale")).alias("x_ly_target"), F.col("x.plan_ahead").alias("x_plan"),
        (step / F.lit(float(horizon))).alias("x_step"),
        *[(F.dayofweek(day) == k).cast("double").alias(f"x_dow{k}") for k in range(2, 8)],
        (F.col("x.future") / F.col("scale")).alias("z"))


def fit_segment(train: DataFrame, segment: str, quantiles: Sequence[float] = QUANTILES,
                reg: float = 0.01, accuracy: int = 10000) -> SegmentModel:
    """Fit the point model and the residual quantiles per horizon band on ``train`` rows."""
    known = train.where(F.col("z").isNotNull())
    assembled = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(known).select("features", "z")
    point = LinearRegression(featuresCol="features", labelCol="z", regParam=reg, elasticNetParam=0.0,
                             solver="normal", standardization=True).fit(assembled)
    model = SegmentModel(segment, list(FEATURES), [float(c) for c in point.coefficients], float(point.intercept), [], [])
    left = known.select("band", (F.col("z") - predicted(model)).alias("r")).groupBy("band").agg(
        F.percentile_approx("r", F.array(*map(F.lit, quantiles)), accuracy).alias("offsets"))
    # one row per horizon band, and one of spreads
    by_band = {row["band"]: sorted(row["offsets"]) for row in left.collect()}
    model.offsets = [by_band.get(band, [0.0] * len(quantiles)) for band in range(len(STEP_BANDS))]
    model.spreads = [float(x or 0.0) for x in known.agg(*[F.stddev_samp(c) for c in FEATURES]).first()]
    return model


def predicted(model: SegmentModel) -> Column:
    """The scaled point forecast of sample rows."""
    return sum((F.lit(w) * F.col(f) for f, w in zip(model.features, model.coefficients)), F.lit(model.intercept))


def score_segment(model: SegmentModel, rows: DataFrame) -> DataFrame:
    """Quantile forecasts (variant_id, day, step, quantile, value) of sample rows; ``z`` is passed on.

    Offsets are sorted within a band, so the values never decrease with the
    quantile index; the floor at 0 keeps that order.
    """
    offsets = F.get(F.array(*[F.array(*map(F.lit, own)) for own in model.offsets]), F.col("band"))
    out = rows.select("variant_id", "day", "step", "scale", "z", predicted(model).alias("point"), F.posexplode(offsets).alias("quantile", "offset"))
    return out.select("variant_id", "day", "quantile", "step", F.greatest(
        F.lit(0.0), F.col("scale") * (F.col("point") + F.col("offset"))).alias("value"), (F.col("z") * F.col("scale")).alias("actual"))


def mean_loss(scored: DataFrame, quantiles: Sequence[float] = QUANTILES) -> float | None:
    """Mean quantile loss of scored rows whose actual is known."""
    level, off = F.get(F.array(*map(F.lit, quantiles)), F.col("quantile")), F.col("actual") - F.col("value")
    return scored.agg(F.avg(F.greatest(level * off, (level - 1) * off))).first()[0]


def fit_models(origins: DataFrame, held_out: dt.date | None, segments: Sequence[str] = MODEL_SEGMENTS,
               regs: Sequence[float] = (0.01,)) -> list[tuple[float, SegmentModel]]:
    """For each segment with samples and each regularisation strength, a model of all dates but ``held_out``.

    The samples of that date give its validation loss. ``origins`` is read several times, so it should be stored.
    """
    learnt = origins.where(F.col("sample_origin") != F.lit(held_out)) if held_out else origins
    present = {row["segment"] for row in learnt.where("future is not null").select("segment").distinct().collect()}
    out = []
    for segment in [s for s in segments if s in present]:
        own = F.col("segment") == segment
        for reg in regs:
            model = fit_segment(sample_rows(learnt.where(own)), segment, reg=reg)
            if held_out:
                unseen = origins.where(own & (F.col("sample_origin") == F.lit(held_out)) & F.col("future").isNotNull())
                model.val_loss = mean_loss(score_segment(model, sample_rows(unseen)))
            out.append((reg, model))
    return out


def forecast_series(models: Sequence[SegmentModel], origins: DataFrame, naive: DataFrame) -> DataFrame:
    """The long forecast: series of each model's segment from its model, and the ``naive`` rows as they are."""
    cols = ["variant_id", "day", "quantile", "step", "value", "model_type"]
    out = naive.select(*cols)
    for model in models:
        rows = score_segment(model, sample_rows(origins.where(F.col("segment") == model.segment)))
        out = out.unionByName(rows.withColumn("model_type", F.lit(model.segment)).select(*cols))
    return out


# Day spans of the mean features, for their implied weight per past day.
FEATURE_SPANS = {"x_m7": (1, 7), "x_m30": (1, 30), "x_m380": (1, HISTORY), "x_ly_origin": (YEAR_LAG + 1, YEAR_LAG + 1)}


def importance_weights(spark: SparkSession, models: Sequence[SegmentModel], model_date: dt.date) -> DataFrame:
    """Variable and lag weights of each segment's point model, as absolute numbers.

    A variable's weight is its coefficient times the feature's standard
    deviation over the training rows. Lag weights spread the weight of each
    trailing-mean feature evenly over the days it averages (day 0 is the
    origin), so they show how far back the model looks.
    """
    rows = []
    for m in models:
        var = {f: abs(c) * sd for f, c, sd in zip(m.features, m.coefficients, m.spreads)}
        rows += [(m.segment, model_date, "variable", f, w) for f, w in var.items()]
        lags: dict[int, float] = {}
        for f, (a, b) in FEATURE_SPANS.items():
            for d in range(a, b + 1):
                lags[d - 1] = lags.get(d - 1, 0.0) + var.get(f, 0.0) / (b - a + 1)
        rows += [(m.segment, model_date, "lag", str(d), w) for d, w in sorted(lags.items())]
    return spark.createDataFrame(rows, "model_type string, model_date date, kind string, name string, weight double")
