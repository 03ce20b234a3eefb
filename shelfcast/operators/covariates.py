"""Day-level covariates from landed country, region and weather data.

All inputs here are small day-level tables (countries or cities x days). Each
operator returns one row per day of a given day table with one column per
country (or city) and metric, the wide form the modelling table joins by day.

Fill rules, as the features were defined:

* country indicators are carried forward over missing values and days, then 0;
* regional series are averaged per country and day, carried forward, then 0;
  a day without a row takes the next day that has one (the day table was
  walked from the latest day back), and days after the last row are 0. With
  ``forward`` such a day takes the latest earlier one instead.

Pivots name their values explicitly, so the output schema never depends on
the data and Spark does not need an extra pass to find the pivot values.
The fills over the day table use one global window; that table has one row
per day (bounded by the date parameters, like the date spine), so the single
partition such a window needs stays small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

# Country indicators kept from the pandemic data, plus the derived hospital load.
COUNTRY_METRICS = (
    "new_cases_smoothed_per_million", "new_deaths_smoothed_per_million", "people_vaccinated_per_hundred",
    "weekly_icu_admissions_per_million", "new_tests_smoothed_per_thousand", "median_age", "gdp_per_capita",
    "human_development_index", "hosp_beds_capacity_per_million",
)

# Regional mobility changes against the baseline, in percent.
MOBILITY_METRICS = (
    "retail_and_recreation_percent_change_from_baseline", "grocery_and_pharmacy_percent_change_from_baseline",
    "parks_percent_change_from_baseline", "transit_stations_percent_change_from_baseline",
    "workplaces_percent_change_from_baseline", "residential_percent_change_from_baseline",
)

WEATHER_SCHEMA = StructType([StructField("days", ArrayType(StructType([
    StructField("datetime", StringType()), StructField("humidity", DoubleType()),
    StructField("precip", DoubleType()), StructField("tempmin", DoubleType()),
    StructField("tempmax", DoubleType()),
])))])

# Weather payload fields and the feature names they become.
WEATHER_FIELDS = (("humidity", "humidity"), ("precip", "rain"), ("tempmin", "temp_min"), ("tempmax", "temp_max"))


def hospital_load(patients_per_million: Column, beds_per_thousand: Column) -> Column:
    """Patients per million over beds per million; null where beds are missing or 0."""
    return F.try_divide(patients_per_million, beds_per_thousand * 1000)


def _pivot_wide(long: DataFrame, key: str, values: Sequence[str], metrics: Sequence[str],
                day: str) -> DataFrame:
    """One row per day, a column ``{value}_{metric}`` per key value and metric (long has one row per key and day)."""
    wide = long.groupBy(day).pivot(key, list(values)).agg(*[F.first(m).alias(m) for m in metrics])
    if len(metrics) == 1:
        # a single aggregate names pivot columns by the value alone
        wide = wide.select(day, *[F.col(v).alias(f"{v}_{metrics[0]}") for v in values])
    return wide


def _carry_forward_per_key(df: DataFrame, key: str, day: str, metrics: Sequence[str]) -> DataFrame:
    w = Window.partitionBy(key).orderBy(day).rowsBetween(Window.unboundedPreceding, 0)
    return df.select(key, day, *[F.coalesce(F.last(m, ignorenulls=True).over(w), F.lit(0.0)).alias(m)
                                 for m in metrics])


def country_indicators(df: DataFrame, days: DataFrame, countries: Sequence[str],
                       metrics: Sequence[str] = COUNTRY_METRICS, country: str = "country",
                       day: str = "day") -> DataFrame:
    """Country indicators per day, one column ``{country}_{metric}``.

    ``df`` is long: one row per country and day with the raw metrics, plus
    ``hosp_patients_per_million`` and ``hospital_beds_per_thousand`` from
    which ``hosp_beds_capacity_per_million`` is derived. Missing values, and days
    of ``days`` without a row, keep the country's latest earlier value, else 0.
    """
    raw = df.where(F.col(country).isin(*countries))
    derived = {"hosp_beds_capacity_per_million": hospital_load(
        F.col("hosp_patients_per_million"), F.col("hospital_beds_per_thousand"))}
    long = raw.select(country, F.to_date(day).alias(day),
                      *[(derived[m] if m in derived else F.col(m)).cast("double").alias(m) for m in metrics])
    return _fill_days(_pivot_wide(long, country, countries, metrics, day), days, day, forward=True)


def _fill_days(wide: DataFrame, days: DataFrame, day: str, forward: bool) -> DataFrame:
    """``wide`` on the days of ``days``; a gap takes the latest earlier value, or the next later one, else 0."""
    wanted = days.select(day, F.lit(True).alias("_wanted")).distinct()
    out = wanted.join(wide, day, "full")  # rows outside the days count for the first and last of them
    # one row per day: a global window over a table bounded by the date range
    w = Window.orderBy(day)
    w = w.rowsBetween(Window.unboundedPreceding, 0) if forward else w.rowsBetween(0, Window.unboundedFollowing)
    pick = F.last if forward else F.first
    filled = out.select(day, "_wanted", *[
        F.coalesce(pick(c, ignorenulls=True).over(w), F.lit(0.0)).alias(c) for c in wide.columns if c != day])
    return filled.where("_wanted").drop("_wanted")


def regional_daily_mean(df: DataFrame, days: DataFrame, countries: Sequence[str],
                        metrics: Sequence[str] = MOBILITY_METRICS, country: str = "country",
                        day: str = "day", forward: bool = False) -> DataFrame:
    """Regions averaged per country and day, one column ``{country}_{metric}``.

    Per country the daily means are carried forward, then 0. A day of
    ``days`` without a row takes the next day that has one, and days after the
    data ends are 0; with ``forward`` it takes the latest earlier one.
    """
    means = df.where(F.col(country).isin(*countries)).groupBy(country, F.to_date(day).alias(day)).agg(
        *[F.avg(F.col(m).cast("double")).alias(m) for m in metrics])
    filled = _carry_forward_per_key(means, country, day, metrics)
    return _fill_days(_pivot_wide(filled, country, countries, metrics, day), days, day, forward)


def unpivot_date_columns(df: DataFrame, days: DataFrame, id_col: str, date_cols: Sequence[str],
                         value_name: str, ids: Sequence[str], date_format: str = "ddMMMyyyy",
                         day: str = "day", forward: bool = False) -> DataFrame:
    """A table with one column per date becomes a daily series per id, one column ``{id}_{value_name}``.

    Values are carried forward per id, then 0; days without a value take the
    next day that has one, as in :func:`regional_daily_mean`.
    """
    long = df.where(F.col(id_col).isin(*ids)).unpivot(id_col, list(date_cols), "_date", value_name)
    long = long.select(id_col, F.to_date(F.col("_date"), date_format).alias(day),
                       F.col(value_name).cast("double").alias(value_name))
    filled = _carry_forward_per_key(long, id_col, day, [value_name])
    return _fill_days(_pivot_wide(filled, id_col, ids, [value_name], day), days, day, forward)


def weather_by_city(payloads: DataFrame, days: DataFrame, cities: Sequence[str],
                    city: str = "city", payload: str = "payload", day: str = "day") -> DataFrame:
    """Humidity, rain and minimum and maximum temperature per city and day as ``{city}_{field}`` columns.

    ``payloads`` holds one JSON timeline per city with a ``days`` list of
    daily records. Days without a record stay null.
    """
    parsed = payloads.where(F.col(city).isin(*cities)).select(
        city, F.explode(F.from_json(payload, WEATHER_SCHEMA)["days"]).alias("_d"))
    long = parsed.select(city, F.to_date("_d.datetime").alias(day),
                         *[F.col(f"_d.{src}").alias(name) for src, name in WEATHER_FIELDS])
    # a city may repeat a day across payloads: the mean keeps one value per city and day
    long = long.groupBy(city, day).agg(*[F.avg(name).alias(name) for _, name in WEATHER_FIELDS])
    wide = long.groupBy(day).pivot(city, list(cities)).agg(
        *[F.first(name).alias(name) for _, name in WEATHER_FIELDS])
    return days.select(day).distinct().join(wide, day, "left")


def weather_from_fetches(fetches: DataFrame, days: DataFrame, cities: Sequence[str], city: str = "city", day: str = "day") -> DataFrame:
    """Weather per city and day from typed timelines fetched one after the other; a later fetch corrects a day's values.

    ``fetches`` has ``fetched_at`` and a list ``days`` of daily records. Gaps keep
    the latest earlier value; before the first one it is 0.
    """
    fields = [name for _, name in WEATHER_FIELDS]
    rows = fetches.where(F.col(city).isin(*cities)).select(city, "fetched_at", F.explode("days").alias("record"))
    latest = rows.groupBy(city, F.to_date("record.day").alias(day)).agg(
        F.max_by("record", F.struct("fetched_at", "record")).alias("record")).select(city, day, *[f"record.{f}" for f in fields])
    wide = days.select(day).join(_pivot_wide(latest, city, cities, fields, day), day, "left")
    # one row per day, as in the other fills over the day table
    before = Window.orderBy(day).rowsBetween(Window.unboundedPreceding, 0)
    return wide.select(day, *[F.coalesce(F.last(c, ignorenulls=True).over(before), F.lit(0.0)).alias(c)
                              for c in wide.columns if c != day])
