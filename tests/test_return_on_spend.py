"""Return on ad spend: plan lines by hand, and a whole timeline against its own parts."""

import datetime as dt
import os

import pytest

from shelfcast.operators import reports

D = dt.date


def test_plan_lines_by_hand(spark):
    day = D(2024, 1, 1)
    planned = spark.createDataFrame([("a", day, 10.0, 4.0, 50.0), ("b", day, 10.0, 4.0, 0.0)],
                                    "category string, day date, sales_target double, list_price double, budget double")
    sold = spark.createDataFrame([("a", day, 5.0)], "category string, day date, price double")
    spend = spark.createDataFrame([("a", day, 25.0), ("b", day, 20.0)], "category string, day date, spend double")
    ahead = spark.createDataFrame([("a", day, 200.0)], "category string, day date, most double")
    found = {r["category"]: tuple(r)[2:] for r in reports.plan_lines(planned, sold, spend, ahead, 0.7).collect()}
    # ten units at 5 make 50, twice the spend of 25; 0.7 of 200 is 2.8 times the budget
    assert found == {"a": pytest.approx((200.0, 280.0)), "b": (200.0, None)}
