"""Spark session settings and the shared working folder.

All jobs assume the session time zone is UTC: the raw tables store timestamps
without a zone and every "day" in this package is a UTC calendar day.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

import shelfcast

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "shelfcast",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    ``conf`` entries override the defaults, e.g. the number of shuffle
    partitions sized for the cluster.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    local_workers_import_package(spark)
    return spark


def local_workers_import_package(spark: SparkSession) -> None:
    """Let Python workers of a local session import this package from its source folder.

    Jobs that run Python on the executors (pandas UDFs) need the package
    there. On a cluster it is installed on the executors or shipped with
    ``--py-files``; a local session only needs the folder on the workers'
    path, whatever the driver's working directory is.
    """
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        return
    root = os.path.dirname(os.path.dirname(os.path.abspath(shelfcast.__file__)))
    current = sc.environment.get("PYTHONPATH", "")
    if root not in current.split(os.pathsep):
        sc.environment["PYTHONPATH"] = os.pathsep.join(p for p in (root, current) if p)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A path inside the shared checkpoint folder for tables the jobs write.

    Jobs write their result tables and lineage cuts here, so the folder must be
    visible to every executor (HDFS, object store or a shared mount).
    """
    root = checkpoint_dir(spark)
    if not root:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a location every executor can reach"
        )
    root = root.rstrip("/")
    return "/".join([root, "shelfcast", *parts])


def result_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where a job keeps its table ``name``: results of different data folders never share one."""
    return work_dir(spark, "tables", hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:12], name)
