"""Writers: snapshot tables, tables merged by key, appendable tables and partitioned exports.

A snapshot table never overwrites a path that may be read: each write goes to a
new immutable folder and an append-only version log names the current one. A
reader therefore always sees a complete snapshot, and a failed write leaves the
previous version current.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.operators.cleaning import latest_record


def new_version(after: str | None = None) -> str:
    """A unique folder name for one write that sorts after ``after``, whatever the clock says."""
    number = max(time.time_ns(), int(after.split("-")[0]) + 1 if after else 0)
    return f"{number:020d}-{uuid.uuid4().hex[:12]}"


def stored_or_none(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` gives, or None where nothing was written yet; any other error is passed on."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


@contextmanager
def folders_side_by_side(spark: SparkSession, folders: int = 64) -> Iterator[None]:
    """Write the rows of up to ``folders`` folders as they come; Spark would sort them all by folder first."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name, None)
    spark.conf.set(name, folders)
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


class SnapshotTable:
    """A table stored as immutable snapshots plus an append-only version log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def _log(self) -> str:
        return f"{self.root}/_versions"

    def _versions(self) -> DataFrame | None:
        return stored_or_none(lambda: self.spark.read.json(self._log, schema="version string, written_at timestamp"))

    def current_version(self) -> str | None:
        log = self._versions()
        if log is None:
            return None
        row = log.agg(F.max("version").alias("v")).first()
        return row["v"] if row else None

    def exists(self) -> bool:
        return self.current_version() is not None

    def write(self, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the new current snapshot and return a reader of it."""
        version = new_version(self.current_version())
        path = f"{self.root}/v={version}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        with folders_side_by_side(self.spark):
            writer.parquet(path)
        (
            self.spark.createDataFrame([(version,)], "version string")
            .withColumn("written_at", F.current_timestamp())
            .coalesce(1)
            .write.mode("append")
            .json(self._log)
        )
        # read back with the written schema: an empty frame leaves no data file to infer it from
        parts = set(partition_by or [])
        fields = [f for f in df.schema.fields if f.name not in parts] + [
            f for f in df.schema.fields if f.name in parts]
        return self.spark.read.schema(StructType(fields)).parquet(path)

    def read(self) -> DataFrame:
        version = self.current_version()
        if version is None:
            raise FileNotFoundError(f"no snapshot written under {self.root}")
        return self.spark.read.parquet(f"{self.root}/v={version}")


class RunTable:
    """Runs of a job side by side, each under the value of one column; storing a run again replaces it for readers.

    A run counts once it is logged, so one that stops halfway changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str, run: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.run = run

    def store(self, df: DataFrame, partition_by: Sequence[str] = (), runs: Sequence | None = None) -> DataFrame:
        """Write the runs in ``df`` and return a reader of all stored runs.

        ``runs`` names them; a named run without rows is stored as an empty one.
        """
        version = new_version()
        rows = df.withColumn("_stored", F.lit(version))
        with folders_side_by_side(self.spark):
            rows.write.mode("append").partitionBy(self.run, "_stored", *partition_by).parquet(self.root)
        if runs is None:
            # partition values only
            written = self.spark.read.schema(rows.schema).parquet(self.root).where(F.col("_stored") == version)
            named = written.select(F.col(self.run).cast("string").alias("run")).distinct()
        else:
            named = self.spark.createDataFrame([(str(run),) for run in runs], "run string")
        named.withColumn("version", F.lit(version)).coalesce(1).write.mode("append").json(f"{self.root}/_runs")
        return self.read(rows.schema).select(df.columns)

    def read(self, schema: StructType | None = None) -> DataFrame:
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        log = self.spark.read.json(f"{self.root}/_runs", schema="run string, version string")
        current = log.groupBy("run").agg(F.max("version").alias("version")).collect()  # one row a run
        # only partition values are compared, so folders are chosen and no row is looked at
        folder = F.concat_ws("/", F.col(self.run).cast("string"), F.col("_stored"))
        return reader.parquet(self.root).where(folder.isin([f"{r['run']}/{r['version']}" for r in current])).drop("_stored")


class BucketTable:
    """A table with one row per key, kept in buckets by a hash of the key, so that a merge rewrites only those it touches.

    A bucket holds the keys whose hash ends in certain bits. One that would
    outgrow ``bucket_rows``, what one task rewrites, is split by further bits, so
    the table starts with few buckets and gets more as it grows. Every merge writes
    the new contents of its buckets to a new folder and then logs them in one file;
    readers take the last logged folder of each bucket. A merge that stops halfway
    therefore changes nothing. One writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, schema: StructType, bucket_rows: int = 2_000_000):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.schema = schema
        self.bucket_rows = bucket_rows

    def current(self) -> dict[tuple[int, int], tuple[str, int]]:
        """(bits, bucket): (version, rows) of every bucket; one bucket of no bits before the first merge."""
        log = stored_or_none(lambda: self.spark.read.json(
            f"{self.root}/_merges", schema="version string, bits int, bucket long, rows long"))
        if log is None:
            return {(0, 0): ("", 0)}
        last = log.groupBy("bits", "bucket").agg(F.max(F.struct("version", "rows")).alias("last")).collect()  # one row a bucket
        found = {(r["bits"], r["bucket"]): (r["last"]["version"], r["last"]["rows"]) for r in last}
        split = {(fewer, bucket % (1 << fewer)) for bits, bucket in found for fewer in range(bits)}
        return {bucket: found[bucket] for bucket in found if bucket not in split}

    def is_empty(self) -> bool:
        return not any(rows for _, rows in self.current().values())

    def _read(self, buckets: dict[tuple[int, int], tuple[str, int]]) -> DataFrame:
        paths = [f"{self.root}/v={version}/_bits={bits}/_bucket={bucket}" for (bits, bucket), (version, rows) in sorted(buckets.items()) if rows]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def read(self) -> DataFrame:
        return self._read(self.current())

    def _place(self, rows: DataFrame, buckets: Iterable[tuple[int, int]]) -> DataFrame:
        """``rows`` with ``_bits`` and ``_bucket``, the one of ``buckets`` that their key belongs to."""
        table = self.spark.createDataFrame(list(buckets), "_bits int, _bucket long")  # one row a bucket
        levels = F.array(*[F.lit(bits) for bits in sorted({bits for bits, _ in buckets})])
        own = rows.withColumn("_bits", F.explode(levels)).withColumn(
            "_bucket", F.expr(f"xxhash64(`{self.key}`) & (shiftleft(1L, _bits) - 1)"))
        return own.join(F.broadcast(table), ["_bits", "_bucket"])

    def merge(self, changes: DataFrame, order: Sequence[str] = ()) -> None:
        """Put ``changes``, one row per key, into the table; the others stay as they are.

        A row replaces the one with its key whole. With ``order``, the greater of
        the two in these columns stays, so that merging a row again, or late, does
        no harm.
        """
        buckets = self.current()
        changes = changes.select(*[F.col(f.name).cast(f.dataType) for f in self.schema]).checkpoint()
        counts = self._place(changes, buckets).groupBy("_bits", "_bucket").count().collect()  # one row a bucket
        if not counts:
            return
        touched, parts = {}, []
        for bits, bucket, new in counts:
            touched[bits, bucket] = buckets[bits, bucket]
            more = 0
            while (buckets[bits, bucket][1] + new) > self.bucket_rows << more:
                more += 1
            parts += [(bits + more, bucket + (part << bits)) for part in range(1 << more)]
        both = self._read(touched).withColumn("_new", F.lit(False)).unionByName(changes.withColumn("_new", F.lit(True)))
        # dealt by bucket once: rows of a key meet there, and each bucket becomes one file
        dealt = self._place(both, parts).repartition(len(parts), "_bits", "_bucket")
        merged = latest_record(dealt, ["_bits", "_bucket", self.key], [*order, "_new"], columns=self.schema.names)
        version = new_version(max(v for v, _ in buckets.values()) or None)
        merged.select("_bits", "_bucket", *self.schema.names).write.partitionBy("_bits", "_bucket").parquet(f"{self.root}/v={version}")
        written = self.spark.read.schema("_bits int, _bucket long").parquet(f"{self.root}/v={version}").groupBy("_bits", "_bucket").count()
        rows = {(r["_bits"], r["_bucket"]): r["count"] for r in written.collect()}
        self.spark.createDataFrame([(version, *part, rows.get(part, 0)) for part in parts],
                                   "version string, bits int, bucket long, rows long").coalesce(1).write.mode("append").json(f"{self.root}/_merges")


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append rows to a Parquet table without rewriting what is there."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def sink_table(df: DataFrame, target: str, mode: str = "snapshot", fmt: str = "parquet",
               jdbc_properties: dict | None = None, batch_size: int = 1000) -> None:
    """Replace (as a new snapshot) or append to a table.

    ``target`` is a path for file formats or ``jdbc:...|table`` for a database
    table. Database tables are only appended to, ``batch_size`` rows per round
    trip; replacing one is left to the database's own tooling.
    """
    if target.startswith("jdbc:"):
        url, table = target.split("|", 1)
        props = {"batchsize": str(batch_size), **(jdbc_properties or {})}
        df.write.mode("append").jdbc(url, table, properties=props)
        return
    if mode == "append":
        df.write.mode("append").format(fmt).save(target)
    else:
        SnapshotTable(df.sparkSession, target).write(df)
