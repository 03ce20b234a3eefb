"""Column profiles that hold each value by itself."""

import datetime as dt

from shelfcast.operators import profiling


def test_keys_are_found_without_rows_as_wide_as_the_table(spark):
    rows = [(1, "a", 0.0, None, [1, 2], dt.date(2024, 1, 1)), (2, "b", -0.0, None, [1, 2], None), (3, "a", 1.0, None, [2, 1], dt.date(2024, 1, 2))]
    df = spark.createDataFrame(rows, "id bigint, name string, `a.b` double, never string, list array<int>, day date")
    out = profiling.candidate_keys(df)
    assert {r["column"]: (r["distinct"], r["is_key"]) for r in out.collect()} == {
        "id": (3, True), "name": (2, False), "a.b": (2, False), "never": (0, False), "list": (2, False), "day": (2, False)}
    # Expand is what repeats every column's place in each row
    assert "Expand" not in out._jdf.queryExecution().executedPlan().toString()
