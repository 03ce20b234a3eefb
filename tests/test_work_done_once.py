"""Jobs work out once what several of their parts need, and move rows no more often than they have to."""

import datetime as dt

import pytest

from shelfcast.operators import orders, segments
from shelfcast.plans import modelling, sales
from shelfcast.sources.sinks import RunTable, SnapshotTable

D = dt.date


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_exports_share_daily_sales_and_deal_runs_out_once(spark, sf_dir, tmp_path, monkeypatch):
    worked_out, stored = [], []
    daily, store = orders.shop_daily_sales, RunTable.store
    monkeypatch.setattr(orders, "shop_daily_sales", lambda *a: (worked_out.append(a), daily(*a))[1])
    monkeypatch.setattr(RunTable, "store", lambda self, df, *a, **b: (stored.append(df), store(self, df, *a, **b))[1])
    modelling.segment_changes(spark, sf_dir, out=str(tmp_path / "exports"))
    assert len(worked_out) == 1
    exports = stored[::2]  # each is followed by its combined set
    assert len(exports) == 2
    for df in exports:
        # the runs are made above the first exchange, so nothing moves them afterwards
        assert "Window" in plan_of(df).partition("Exchange")[0]


def series_of(spark, *rows):
    """(variant_id, list_price, [(day, units)]) as series."""
    return spark.createDataFrame(rows, "variant_id long, list_price double, sold array<struct<day: date, units: double>>")


def test_series_meet_their_ranks_in_one_join(spark):
    one, two = [(D(2024, 1, 5), 1.0)], [(D(2024, 1, 5), 2.0)]
    series = series_of(spark, (1, 10.0, one), (2, 10.0, one), (3, None, two), (4, 5.0, []), (None, 20.0, two))
    routed = segments.route_series(series, [D(2024, 1, 31)])
    # of 5 ranks by units they take 2.5, 2.5, 4.5 and 1, by revenue 3.5, 3.5, none and 2; the one without an id has the others
    found = {r["variant_id"]: (r["importance"], r["segment"]) for r in routed.collect()}
    assert found == {1: (pytest.approx(0.6), "naive"), 2: (pytest.approx(0.6), "naive"), 3: (0.0, "naive"), 4: (pytest.approx(0.3), "dropped")}
    assert "variant_id" not in "".join(x for x in plan_of(routed).splitlines() if "Exchange" in x)


def test_unsold_series_count_in_the_ranks_when_left_out(spark):
    series = series_of(spark, *[(v, 2.0, [(D(2024, 1, 5), float(v))] if v % 2 else []) for v in range(8)])
    whole = segments.route_series(series, [D(2024, 1, 31), D(2024, 6, 30)], days=60)
    sold = segments.route_series(series, [D(2024, 1, 31), D(2024, 6, 30)], days=60, unsold=False)
    assert sorted(sold.collect()) == sorted(whole.where("segment <> 'dropped'").collect())
    assert sold.count() == 4


def test_spine_is_returned_as_written_without_reading_it_back(spark, sf_dir, tmp_path):
    spine = sales.product_day_spine(spark, sf_dir, as_of=D(2020, 1, 3), out=str(tmp_path / "spine"))
    assert "FileScan" not in plan_of(spine)
    table = SnapshotTable(spark, str(tmp_path / "spine")).read()
    assert table.columns == spine.columns
    assert table.exceptAll(spine).isEmpty() and spine.exceptAll(table).isEmpty() and table.count() > 0
