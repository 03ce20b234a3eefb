"""Few rows that each become many are dealt out first, and ids and stored runs are told apart without joins."""

import datetime as dt

from pyspark.sql import functions as F

from shelfcast.operators.forecast import naive_forecast
from shelfcast.operators.panel import product_day_spine
from shelfcast.sources.sinks import RunTable

D = dt.date


def test_all_tasks_make_days_of_the_spine(spark):
    catalog = spark.range(40).selectExpr("id as variant_id", "id as product_id", "string(id) as sku_key", "'Mats' as category", "5.0D as price")
    grouped = catalog.groupBy("variant_id").agg(*[F.max(c).alias(c) for c in catalog.columns[1:]])
    spine = product_day_spine(grouped, D(2024, 1, 1), D(2024, 1, 2), 1)
    sizes = spine.groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) == 8 and sum(r["count"] for r in sizes) == 40 * 3


def test_all_tasks_make_days_of_the_forecast(spark):
    routed = spark.range(80).selectExpr("date'2024-01-31' as origin", "id as variant_id", "'naive' as segment", "1.5D as level").groupBy(
        "origin", "variant_id").agg(F.max("segment").alias("segment"), F.max("level").alias("level")).withColumn(
        "ahead", F.array(F.struct(F.lit(D(2024, 2, 1)).alias("day"), F.lit(2.0).alias("units"))))
    sizes = naive_forecast(routed, D(2024, 2, 1), 3).groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) == 8 and sum(r["count"] for r in sizes) == 80 * 3 * 7


def test_a_stored_run_is_read_by_its_folders(spark, tmp_path):
    table = RunTable(spark, str(tmp_path / "runs"), "day")
    rows = spark.createDataFrame([(D(2024, 1, 1), 1), (D(2024, 1, 2), 2)], "day date, n int")
    table.store(rows)
    read = table.store(rows.where("n = 2").withColumn("n", F.lit(3)))
    assert {tuple(r) for r in read.collect()} == {(D(2024, 1, 1), 1), (D(2024, 1, 2), 3)}
    assert "Join" not in read._jdf.queryExecution().executedPlan().toString()
