"""Readers for landed files, database tables and stored forecast runs.

Every reader returns a lazy DataFrame. File readers hand whole folders to
Spark's own scans, so files are split across tasks and filters and column
selections reach the scan. Only file names and header lines are looked at on
the driver: metadata, whose size grows with the number of files, never with
their rows.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.operators.cleaning import TEXT_FORMS, conform_schema
from shelfcast.sources.sinks import RunTable

# Names a saved row index gets when a frame is written with its index.
INDEX_COLUMNS = ("Unnamed: 0", "_c0", "index")


def scan_csv(spark: SparkSession, path: str | Sequence[str], schema: StructType | str | None = None,
             sep: str = ",", encoding: str = "UTF-8", header: bool = True,
             drop_index: bool = True) -> DataFrame:
    """Read delimited text (a file, a folder or a glob) with an optional declared schema.

    Without a schema every column is text: types are applied by the cleaning
    operators, not guessed from a sample. A leading row-index column saved by
    a frame library (empty header or ``Unnamed: 0``) is dropped. Listing
    reports are tab-separated Latin-1: pass ``sep="\\t", encoding="ISO-8859-1"``.
    """
    reader = spark.read.option("header", header).option("sep", sep).option("encoding", encoding) \
        .option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(path if isinstance(path, str) else list(path))
    if drop_index and df.columns and df.columns[0] in INDEX_COLUMNS:
        df = df.drop(df.columns[0])
    return df


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_files(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """Paths of the plain files directly in ``folder`` whose names start with ``prefix``, sorted."""
    fs, p = _hadoop_fs(spark, folder)
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isFile() and name.startswith(prefix) and not name.startswith(("_", ".")):
            out.append(status.getPath().toString())
    return sorted(out)


def _first_line(spark: SparkSession, path: str, encoding: str) -> str:
    fs, p = _hadoop_fs(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, encoding))
        line = reader.readLine()
        return line or ""
    finally:
        stream.close()


def scan_folder(spark: SparkSession, folder: str, prefix: str = "", sep: str = ",",
                encoding: str = "UTF-8") -> DataFrame:
    """Every CSV file in ``folder`` whose name starts with ``prefix``, stacked by column name.

    Files are grouped by their header line; each group is one Spark scan
    (split across tasks like any CSV read), and the groups are stacked with
    ``unionByName``, so a column missing from a layout is null there. Only
    the first line of each file is read on the driver. Columns are text.
    """
    files = list_files(spark, folder, prefix)
    if not files:
        raise FileNotFoundError(f"no file starting with {prefix!r} in {folder}")
    layouts: dict[str, list[str]] = {}
    for f in files:
        layouts.setdefault(_first_line(spark, f, encoding), []).append(f)
    out = None
    for group in layouts.values():
        part = scan_csv(spark, group, sep=sep, encoding=encoding)
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out


def scan_reports(spark: SparkSession, folder: str, prefix: str, fields: dict[str, str], sep: str = ",",
                 encoding: str = "UTF-8") -> DataFrame:
    """Exported CSV reports whose columns changed over time, as one table with the columns in ``fields`` (name: type).

    Files are grouped by their header line, so columns are found by name: one that
    a file lacks is null, and one that isn't wanted is left out. Quoted text may hold
    line breaks, which is why a file is read by one task. ``file`` is the file's name.
    ``broken`` is null for a good line; for one with a wrong number of fields, or a value
    that doesn't fit its type, it has the line's text. Empty text is null.
    """
    layouts: dict[str, list[str]] = {}
    for path in list_files(spark, folder, prefix):
        layouts.setdefault(_first_line(spark, path, encoding), []).append(path)
    found = spark.createDataFrame([], ", ".join(f"`{name}` {kind}" for name, kind in [("file", "string"), *fields.items(), ("broken", "string")]))
    for header, paths in layouts.items():
        names = [name if name in fields else f"_{i}" for i, name in enumerate(next(csv.reader([header], delimiter=sep), []))]
        rows = (spark.read.schema(", ".join(f"`{n}` string" for n in [*names, "_line"]))
                .option("header", True).option("sep", sep).option("encoding", encoding).option("multiLine", True).option("escape", '"')
                .option("columnNameOfCorruptRecord", "_line").option("columnPruning", False).csv(paths))
        here = {name: kind for name, kind in fields.items() if name in names}
        # the line as written, for values that don't fit
        text = F.to_csv(F.struct(*[f"`{n}`" for n in names]), {"sep": sep, "escape": '"'})
        rows = rows.select(F.col("_metadata.file_name").alias("file"), "_line", text.alias("_text"), *[
            F.when(F.col(f"`{name}`") != "", F.col(f"`{name}`")).alias(name) for name in here])
        rows = conform_schema(rows, here, fill=False, failed="_failed", forms={k: v for k, v in TEXT_FORMS.items() if k != "double"})
        broken = F.coalesce("_line", F.when(F.size("_failed") > 0, F.col("_text")))
        found = found.unionByName(rows.select("file", *here, broken.alias("broken")), allowMissingColumns=True)
    return found


def scan_jdbc_table(spark: SparkSession, url: str, table: str, columns: Sequence[str] | None = None,
                    partition_by: str | None = None, bounds: tuple[int, int] | None = None,
                    num_partitions: int = 64, properties: dict | None = None,
                    fetch_size: int = 5000) -> DataFrame:
    """Read a whole database table, or chosen columns, in parallel ranges of a numeric column.

    With ``partition_by`` and ``bounds`` the table is read by
    ``num_partitions`` tasks, each a range of that column; without them one
    task reads it all (only for small tables). Column choices and later
    filters are pushed to the database as the query's select list and
    where clause.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table) \
        .option("fetchsize", str(fetch_size))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_by and bounds:
        reader = reader.option("partitionColumn", partition_by).option("lowerBound", str(bounds[0])) \
            .option("upperBound", str(bounds[1])).option("numPartitions", str(num_partitions))
    df = reader.load()
    return df.select(*columns) if columns else df


def scan_jdbc_query(spark: SparkSession, url: str, sql: str, properties: dict | None = None,
                    distinct: bool = False, fetch_size: int = 5000) -> DataFrame:
    """Rows of a query run by the database; ``distinct`` drops repeated rows (a warehouse export repeats some)."""
    reader = spark.read.format("jdbc").option("url", url).option("query", sql).option("fetchsize", str(fetch_size))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    df = reader.load()
    return df.distinct() if distinct else df


def scan_forecast_runs(spark: SparkSession, root: str, pattern: str | None = None,
                       value_col: str | None = "q3", run_col: str = "run") -> DataFrame:
    """Stored forecast runs under ``root`` (one Parquet folder per run) as one table with a run column.

    All runs are one scan with schemas merged by name; the run is the folder
    name. ``pattern`` (a regular expression on the run name) keeps matching
    runs; the filter is on the file path, so Spark skips the other folders'
    files. Rows whose ``value_col`` is not above 0 are dropped.
    """
    runs = spark.read.option("mergeSchema", "true").parquet(f"{root.rstrip('/')}/*")
    # the run is the folder holding the file
    name = F.regexp_extract(F.col("_metadata.file_path"), r"/([^/]+)/[^/]+$", 1)
    out = runs.select("*", name.alias(run_col))
    if pattern:
        out = out.where(F.col(run_col).rlike(pattern))
    if value_col:
        out = out.where(F.col(value_col) > 0)
    return out


def read_segment_snapshot(spark: SparkSession, root: str, run_date: str, segment: str,
                          form: str = "full") -> DataFrame:
    """One segment's snapshot of a run date, as written by the segment export (partition-pruned)."""
    return RunTable(spark, root, "run_date").read().where(
        (F.col("run_date") == F.lit(run_date).cast("date")) & (F.col("segment") == segment)
        & (F.col("form") == form)).drop("run_date", "segment", "form")
