"""Incremental loads and streaming state for orders, order lines, daily sales and variants.

Every job here keeps a target table in the cluster's shared folder and is
safe to re-run: a second run with no new input leaves the target as it is.
Targets are Parquet; a merge rewrites only the buckets that hold changed keys,
each as a new immutable version (see :class:`shelfcast.sources.sinks.BucketTable`),
so a failed run never leaves a half-written table behind.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.cleaning import latest_record
from shelfcast.operators.orders import ORDER_ORDER
from shelfcast.sources.sinks import BucketTable, append_table, stored_or_none
from shelfcast.sources.tables import utc_timestamps

STATE_COLUMNS = ("_airbyte_orders_hashid", "created_at", "cancelled_at", "updated_at", "currency", "total_price",
                 "test", "_airbyte_emitted_at")


def _version_key(prefix: str = "") -> list:
    return [F.col(f"{prefix}{c}") for c in ORDER_ORDER]


def order_state_stream(spark: SparkSession, source_path: str, state_root: str, checkpoint: str,
                       max_files_per_trigger: int = 1000) -> DataFrame:
    """Stream order versions into a current-state table and return the table.

    The streaming aggregate keeps, per order id, the greatest (updated_at,
    emitted_at, hash) version in Spark's state store; every micro-batch emits
    the changed orders, which are merged into their buckets of the state table. Because
    "greatest version" is idempotent and order-independent, any batch split,
    late versions, replays and restarts from ``checkpoint`` give the same
    final table.
    """
    schema = spark.read.parquet(source_path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    folder, _, name = source_path.rstrip("/").rpartition("/")
    if name.endswith(".parquet") and _is_file(spark, source_path):
        # a table stored as one file: watch its folder for that file name
        reader = reader.option("pathGlobFilter", name)
        source_path = folder
    stream = utc_timestamps(reader.parquet(source_path))
    best = stream.groupBy("id").agg(
        F.max_by(F.struct(*STATE_COLUMNS), F.struct(*_version_key())).alias("s"))
    changed = best.select("id", "s.*")
    table = BucketTable(spark, state_root, "id", changed.schema)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # a replayed batch may carry an older version than the table; the greater one stays
        table.merge(batch, ORDER_ORDER)

    query = (changed.writeStream.outputMode("update").foreachBatch(upsert)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return table.read().select("id", "_airbyte_orders_hashid", "created_at", "cancelled_at", "updated_at", "currency",
                               "total_price", "test")


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def high_water_mark(target: DataFrame | None, col: str = "updated_at"):
    if target is None:
        return None
    return target.agg(F.max(col)).first()[0]


def incremental_extract(spark: SparkSession, source: DataFrame, target_path: str, cut: dt.datetime,
                        columns: list[str]) -> DataFrame:
    """Two loads into ``target_path``: everything up to ``cut`` into an empty target, then newer rows.

    Before each load the target's latest ``updated_at`` is read; only rows
    strictly newer are appended, so re-running never duplicates rows.
    """
    src = source.select(*columns)
    target = stored_or_none(lambda: spark.read.parquet(target_path))
    if target is None:
        append_table(src.where(F.col("updated_at") <= F.lit(cut)), target_path)
        target = stored_or_none(lambda: spark.read.parquet(target_path))
    mark = high_water_mark(target)
    newer = src if mark is None else src.where(F.col("updated_at") > F.lit(mark))
    append_table(newer, target_path)
    return spark.read.parquet(target_path)


def lines_with_version(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Order lines carrying their order version's ordering fields."""
    versions = orders.select("_airbyte_orders_hashid", F.col("updated_at").alias("_o_updated"),
                             F.col("_airbyte_emitted_at").alias("_o_emitted"))
    return lines.join(versions, "_airbyte_orders_hashid")


def latest_line_rows(lines: DataFrame, columns: list[str]) -> DataFrame:
    """One row per line id from its latest order version."""
    order = [F.col("_o_updated"), F.col("_o_emitted"), F.col("_airbyte_orders_hashid"),
             F.col("_airbyte_line_items_hashid")]
    rest = [c for c in columns if c != "id"]
    return latest_record(lines, ["id"], order, mode="row", columns=[*rest, "_airbyte_line_items_hashid",
                                                                     "_o_updated", "_o_emitted"]).select(*columns)


def order_lines_upsert(spark: SparkSession, lines: DataFrame, orders: DataFrame, table_root: str,
                       split: dt.datetime, columns: list[str]) -> DataFrame:
    """Seed an empty line table with lines of versions before ``split``, then merge the later ones by line id."""
    lv = lines_with_version(lines, orders)
    table = BucketTable(spark, table_root, "id", lv.select(*columns).schema)
    if table.is_empty():
        table.merge(latest_line_rows(lv.where(F.col("_o_updated") < F.lit(split)), columns))
    table.merge(latest_line_rows(lv.where(F.col("_o_updated") >= F.lit(split)), columns))
    return table.read()


def extend_registry(spark: SparkSession, existing: DataFrame, current: DataFrame, registry_path: str,
                    key: str = "variant_id") -> DataFrame:
    """Append rows whose key the registry has not seen; existing rows are never rewritten."""
    reg = stored_or_none(lambda: spark.read.parquet(registry_path))
    if reg is None:
        append_table(existing.withColumn("first_seen", F.lit("existing")), registry_path)
        reg = spark.read.parquet(registry_path)
    new = current.join(reg.select(key), key, "left_anti").withColumn("first_seen", F.lit("appended"))
    append_table(new.select(*reg.columns), registry_path)
    return spark.read.parquet(registry_path)
