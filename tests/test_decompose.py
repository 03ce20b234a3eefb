"""STL kernel against a direct loop form of the published algorithm, and on series with known parts."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F


def _est(y, n, span, deg, xs, left, right):
    h = max(xs - left, right - xs)
    if span > n:
        h += (span - n) // 2
    w = {}
    total = 0.0
    for j in range(left, right + 1):
        r = abs(j - xs)
        if r <= 0.999 * h:
            w[j] = 1.0 if r <= 0.001 * h else (1 - (r / h) ** 3) ** 3
        else:
            w[j] = 0.0
        total += w[j]
    if total <= 0:
        return None
    for j in w:
        w[j] /= total
    if h > 0 and deg > 0:
        a = sum(w[j] * j for j in w)
        c = sum(w[j] * (j - a) ** 2 for j in w)
        if math.sqrt(c) > 0.001 * (n - 1):
            b = (xs - a) / c
            for j in w:
                w[j] *= b * (j - a) + 1
    return sum(w[j] * y[j - 1] for j in w)


def _ess(y, span, deg):
    n = len(y)
    out = [0.0] * n
    if span >= n:
        for i in range(1, n + 1):
            v = _est(y, n, span, deg, i, 1, n)
            out[i - 1] = y[i - 1] if v is None else v
        return out
    half, left, right = (span + 1) // 2, 1, span
    for i in range(1, n + 1):
        if i > half and right != n:
            left, right = left + 1, right + 1
        v = _est(y, n, span, deg, i, left, right)
        out[i - 1] = y[i - 1] if v is None else v
    return out


def _ma(x, length):
    return [sum(x[i:i + length]) / length for i in range(len(x) - length + 1)]


def test_forecast_is_scaled_by_last_years_trend_without_being_shuffled(spark):
    import datetime as dt

    from shelfcast.operators import reports

    origin = dt.date(2024, 3, 31)
    start = (origin - dt.date(1970, 1, 1)).days - 2
    trend = spark.createDataFrame([(1, list(range(start, start + 5)), [1.0, 2.0, 3.0, 4.0, 0.0]), (2, list(range(start, start + 5)), [0.1] * 5)],
                                  "variant_id bigint, days array<int>, trend_ly array<double>")
    ratios = spark.createDataFrame([("a", 2.0)], "category string, ratio double")
    catalog = spark.createDataFrame([(1, "a"), (2, None), (3, "a")], "variant_id bigint, category string")
    days = spark.range(1, 4).withColumnRenamed("id", "variant_id").repartition(8, "variant_id").select(
        "variant_id", F.explode(F.array(*[F.lit(origin + dt.timedelta(days=i)) for i in (1, 2, 3)])).alias("day"), F.lit(3).alias("quantile"), F.lit(10.0).alias("value"))
    out = reports.adjusted_forecast(days, trend, ratios, catalog, origin)
    found = {(r["variant_id"], (r["day"] - origin).days): (r["trend_z"], r["adjusted"]) for r in out.collect()}
    # the year's trend 1, 2, 3 has mean 2 and deviation 1; a flat trend, or none, changes nothing
    assert found == {k: pytest.approx(v) for k, v in {
        (1, 1): (2.0, 26.0), (1, 2): (-2.0, -26.0), (1, 3): (1.0, 13.0), (2, 1): (1.0, 6.5), (2, 2): (1.0, 6.5), (2, 3): (1.0, 6.5),
        (3, 1): (1.0, 13.0), (3, 2): (1.0, 13.0), (3, 3): (1.0, 13.0)}.items()}
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan.split("ShuffledHashJoin")[1].split("Generate")[0]
