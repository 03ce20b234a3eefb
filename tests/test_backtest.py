"""Routing and naive forecasts of many origins against statistics of every single day."""

import datetime as dt
import random
import statistics

import numpy as np
import pytest

from shelfcast.operators import forecast, segments

START, DAYS = dt.date(2023, 1, 1), 400
ORIGINS = [START + dt.timedelta(days=n) for n in (150, 290, 380)]


def made_up():
    """Units per variant and day: steady, rare, growing, returned, new and unsold ones, some alike."""
    draw = random.Random(7)
    series = {}
    for variant in range(60):
        chance, top, begin = draw.choice([0.02, 0.08, 0.3, 0.7, 1.0]), draw.choice([1, 3, 40]), draw.choice([0, 0, 200, 260])
        series[variant] = [float(draw.randrange(1, top + 1)) if d >= begin and draw.random() < chance else 0.0 for d in range(DAYS)]
        if variant % 7 == 0:
            series[variant][draw.randrange(DAYS)] = -2.0
    series[58], series[59] = series[57], [0.0] * DAYS
    return series, {v: float(1 + v % 5) for v in series}


def by_day(series, prices, origin):
    end = (origin - START).days
    windows = {v: u[max(0, end - 120): end + 1] for v, u in series.items()}

    def ranks(values):
        return {v: (sum(w < x for w in values.values()) + (sum(w == x for w in values.values()) + 1) / 2) / len(values)
                for v, x in values.items()}

    units = ranks({v: sum(w) for v, w in windows.items()})
    revenue = ranks({v: sum(w) * prices[v] for v, w in windows.items()})
    out = {}
    for v, w in windows.items():
        first = next((i for i, x in enumerate(w) if x > 0), None)
        w = w[first:] if first is not None else []
        zero_share = 100 * sum(x == 0 for x in w) / len(w) if w else 100
        q1, q3 = np.percentile(w, [25, 75]) if w else (0, 0)
        kept = [x for x in w if q1 - 1.5 * (q3 - q1) <= x <= q3 + 1.5 * (q3 - q1)]
        volatility = 100 * statistics.stdev(kept) / statistics.mean(kept) if len(kept) > 1 and sum(kept) else 0
        sold = next((i for i, x in enumerate(series[v]) if x > 0), None)
        recent = sold is not None and sold + 60 > end
        importance = (units[v] + revenue[v]) / 2
        segment = ("dropped" if zero_share == 100 else "naive" if zero_share > 90 or volatility <= 30 or importance < 0.8 or recent
                   else "long_tail" if zero_share > 50 else "top_seller")
        out[v] = (zero_share, volatility, importance, recent, segment, sum(series[v][end - 6: end + 1]) / 7)
    return out


@pytest.mark.parametrize("sparse", [False, True])
def test_many_origins_at_once(spark, sparse):
    series, prices = made_up()
    rows = [(v, prices[v], START + dt.timedelta(days=d), x) for v, u in series.items() for d, x in enumerate(u) if x or not sparse]
    rows += [(v, prices[v], None, None) for v in series]
    sold = segments.sold_series(spark.createDataFrame(rows, "variant_id int, list_price double, day date, net_units double"))
    routed = segments.route_series(sold, ORIGINS, ahead=30).checkpoint()
    found = {(r["origin"], r["variant_id"]): tuple(r)[2:8] for r in routed.collect()}
    kinds = set()
    naive = {}
    for origin in ORIGINS:
        for v, expected in by_day(series, prices, origin).items():
            assert found[origin, v] == pytest.approx(expected), (origin, v)
            kinds.add(expected[4])
            if expected[4] == "naive":
                naive[origin, v] = expected[5]
    assert kinds == {"dropped", "naive", "long_tail", "top_seller"} and len(found) == len(ORIGINS) * len(series)
    last = START + dt.timedelta(days=DAYS - 1)
    rows = forecast.naive_forecast(routed, last, 30).where("quantile in (0, 6)").collect()
    assert len(rows) == len(naive) * 30 * 2
    for r in rows:
        at = (r["day"] - START).days
        assert r["day"] == r["origin"] + dt.timedelta(days=r["step"]) and r["value"] == pytest.approx(naive[r["origin"], r["variant_id"]])
        assert r["actual"] == (series[r["variant_id"]][at] if at < DAYS else None)
