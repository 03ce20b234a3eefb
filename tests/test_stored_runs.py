"""Stored tables keep the newest version and every run; ranks and attribution hold at any size and setting."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfcast.functions.ranking import average_rank
from shelfcast.operators import listings, reports, segments
from shelfcast.session import result_path
from shelfcast.sources.files import read_segment_snapshot
from shelfcast.sources.sinks import BucketTable, RunTable, SnapshotTable

D = dt.date


def test_the_last_of_quick_writes_is_current(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("time.time_ns", lambda: 5)  # a clock that stands still
    table = SnapshotTable(spark, str(tmp_path / "t"))
    for n in range(4):
        table.write(spark.createDataFrame([(n,)], "n int"))
        assert table.read().first()["n"] == n


def test_a_read_error_is_not_an_empty_table(spark):
    with pytest.raises(Exception, match="(?i)scheme"):
        SnapshotTable(spark, "nosuchscheme://x/t").exists()


def test_buckets_split_as_the_table_grows_and_a_merge_rewrites_only_those_it_touches(spark, tmp_path):
    shape = "id long, version int, note string"
    empty = spark.createDataFrame([], shape)
    table = BucketTable(spark, str(tmp_path / "t"), "id", empty.schema, bucket_rows=30)

    def merged(rows, order=()):
        before = table.current()
        table.merge(spark.createDataFrame(rows, shape), order)
        after = table.current()
        return {b for b in after if after[b] != before.get(b)}, {r["id"]: (r["version"], r["note"]) for r in table.read().collect()}

    assert table.read().count() == 0 and merged([]) == (set(), {})
    touched, rows = merged([(i, 1, "a") for i in range(100)] + [(None, 1, "no id")])
    assert len(touched) == 4 and len(rows) == 101 and table.read().count() == 101
    expected = rows | {7: (0, None)}
    touched, rows = merged([(7, 0, None)])
    assert len(touched) == 1 and rows == expected
    # with an order, an older row does not replace a newer one; a full bucket among the three splits
    touched, rows = merged([(8, 0, "old"), (9, 2, "new"), (None, 2, "newer")], ["version"])
    assert len(touched) <= 4 and rows == expected | {9: (2, "new"), None: (2, "newer")}
    touched, rows = merged([(i, 1, "b") for i in range(100, 1000)])
    assert len(table.current()) >= 30 and len(rows) == 1001 == table.read().count() and rows[9] == (2, "new") and rows[999] == (1, "b")
    assert sum(n for _, n in table.current().values()) == 1001
    touched, rows = merged([(500, 2, "c")])
    assert len(touched) <= 2 and len(rows) == 1001 and rows[500] == (2, "c")


def test_a_merge_that_stops_before_its_log_changes_nothing(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "id long, note string")
    table = BucketTable(spark, str(tmp_path / "t"), "id", rows.schema)
    table.merge(rows)
    # what a stopped merge leaves: a folder that no log entry names
    rows.withColumns({"_bits": F.lit(0), "_bucket": F.lit(0)}).write.partitionBy("_bits", "_bucket").parquet(str(tmp_path / "t" / "v=9"))
    assert table.read().count() == 2


def test_runs_stay_readable_and_are_replaced_by_date(spark, tmp_path):
    root = str(tmp_path / "runs")
    table = RunTable(spark, root, "run_date")

    def rows(day, n):
        return spark.createDataFrame([(D(2024, 1, day), s, "full", n) for s in ("naive", "top_seller")],
                                     "run_date date, segment string, form string, n int")

    for day, n in ((1, 10), (2, 20), (1, 11)):
        table.store(rows(day, n), ["segment"])
    assert [r["n"] for r in read_segment_snapshot(spark, root, "2024-01-01", "naive").collect()] == [11]
    assert [r["n"] for r in read_segment_snapshot(spark, root, "2024-01-02", "top_seller").collect()] == [20]


def test_ranks_do_not_depend_on_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        df = spark.range(400_000).select(F.xxhash64("id").alias("v"))
        ranks = average_rank(df, "v", partitions=16).agg(F.countDistinct("rank"), F.min("rank"), F.max("rank")).first()
        assert tuple(ranks) == (400_000, 1.0, 400_000.0)
    finally:
        spark.conf.set("spark.sql.exchange.reuse", "true")


def test_seasonality_is_that_of_the_whole_trimmed_series(spark):
    weekly = [0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 70.0]  # the peak is an outlier that the volatility filter drops
    rows = [(1, D(2024, 1, 1) + dt.timedelta(days=i), weekly[(i + 1) % 7]) for i in range(5, 61)]
    got = segments.series_statistics(spark.createDataFrame(rows, "variant_id int, day date, net_units double")).first()
    assert got["seasonality"] == pytest.approx(-10.0)  # six phases lie 10 under the mean of 10


def test_return_on_spend_in_percent(spark):
    revenue = spark.createDataFrame([("a", D(2024, 1, 1), 30.0), ("a", D(2024, 1, 2), 30.0)], "category string, day date, revenue double")
    spend = spark.createDataFrame([("a", D(2024, 1, 1), 10.0)], "category string, day date, spend double")
    lines = spark.createDataFrame([], "category string, day date, target_roas double, capacity_roas double")
    out = reports.roas_timeline(revenue, spend, lines, D(2024, 1, 1)).orderBy("day").collect()
    assert [(r["part"], r["roas"], r["threshold_roas"]) for r in out] == [("history", 300.0, 200.0), ("forecast", 0.0, 200.0)]


def test_listing_panel_by_hand(spark):
    columns = ("lineitem_order_item_id string, order_last_update_date string, lineitem_asin string, lineitem_seller_sku string, "
               "order_purchase_date string, order_order_status string, order_fulfillment_channel string, order_is_business_order boolean, "
               "order_is_prime boolean, lineitem_quantity_ordered bigint, lineitem_item_price_amount string, "
               "lineitem_item_price_currency_code string, lineitem_condition_id string")
    day = "2024-01-0{}T10:00:00Z"
    rows = [
        ("1", day.format(1), "A", " s ", day.format(2), "Pending", "AFN", True, None, 5, "9", "EUR", "New"),
        ("1", day.format(1), "A", " s ", day.format(2), "Shipped", "AFN", True, None, 2, "9", "EUR", "New"),
        ("2", day.format(1), "A", "s", day.format(2), "Shipped", "MFN", None, True, 1, "None", "None", "Used"),
        ("3", day.format(1), "A", "s", day.format(3), "Shipped", None, True, None, 4, "1", "EUR", "New"),
        ("3", day.format(2), "A", "s", day.format(3), "Canceled", None, True, None, 4, "1", "EUR", "New"),
        ("4", day.format(1), "A", "None", day.format(3), "Shipped", None, True, None, 4, "1", "EUR", "New"),
    ]
    out = listings.listing_sales_panel(spark.createDataFrame(rows, columns), D(2024, 1, 1), D(2024, 1, 3)).orderBy("day").collect()
    assert [tuple(r)[3:] for r in out] == [
        (0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0), (6, 4.5, 0.5, 0.5, 0.5, 0.5, 0.5), (0, 4.5, 0.5, 0.0, 0.0, 0.0, 0.0)]


def test_an_empty_rerun_replaces_the_run_before(spark, tmp_path):
    table = RunTable(spark, str(tmp_path / "runs"), "origin")
    rows = spark.createDataFrame([(D(2024, 1, 1), 1.0), (D(2024, 2, 1), 2.0)], "origin date, value double")
    assert table.store(rows).count() == 2
    left = table.store(rows.limit(0), runs=[D(2024, 1, 1)])
    assert [tuple(r) for r in left.collect()] == [(D(2024, 2, 1), 2.0)]
    assert table.read().columns == ["value", "origin"]


def test_data_folders_keep_their_own_tables(spark):
    paths = {result_path(spark, folder, "runs") for folder in ("/data/a", "/data/a/", "/data/b")}
    assert len(paths) == 2
