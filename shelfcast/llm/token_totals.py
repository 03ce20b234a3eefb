"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

Totals only ever add up: a new document counts plus its tokens, a deleted one
minus, a recounted one the difference. A batch of changes is summed first and
added to the stored totals, which are a few rows; reading takes them as they are. A
batch has an id, and counts once however often it is committed, so a job that failed
halfway can simply run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.sources.sinks import new_version, stored_or_none

KEYS = ["source", "lang", "tokenizer"]
TOTALS = "source string, lang string, tokenizer string, n_documents bigint, n_tokens bigint"
_LOG = "batch string, version string"


def signed(changes: DataFrame) -> DataFrame:
    """What changes add to the totals, summed by key.

    ``changes`` has the keys, ``change`` (insert, delete or revise), ``n_tokens``
    and ``old_tokens``: an insert brings the first, a delete takes the second, a
    revised count does both. Null counts are 0, null keys a group of their own;
    a row with any other change counts nothing.
    """
    kind, new, old = F.col("change"), F.coalesce("n_tokens", F.lit(0)), F.coalesce("old_tokens", F.lit(0))
    documents = F.when(kind == "insert", 1).when(kind == "delete", -1).otherwise(0)
    tokens = F.when(kind == "insert", new).when(kind == "delete", -old).when(kind == "revise", new - old).otherwise(0)
    return changes.groupBy(*KEYS).agg(
        F.sum(documents).cast("long").alias("n_documents"), F.sum(tokens).cast("long").alias("n_tokens"))


class TokenTotals:
    """Totals stored in a folder that all executors reach, for one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _commits(self) -> DataFrame:
        """The id of each batch and the version of the totals that it led to."""
        log = stored_or_none(lambda: self.spark.read.schema(_LOG).json(f"{self.root}/commits"))
        return self.spark.createDataFrame([], _LOG) if log is None else log

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Add a batch of changes; False, and nothing done, if a batch with this id is committed already.

        The new totals are written whole before the commit names them.
        """
        commits = self._commits()
        last, known = commits.agg(F.max("version"), F.coalesce(F.max(F.col("batch") == batch), F.lit(False))).first()
        if known:
            return False
        version = new_version(last)
        totals = self._stored(last).unionByName(signed(changes)).groupBy(*KEYS).agg(
            F.sum("n_documents").alias("n_documents"), F.sum("n_tokens").alias("n_tokens"))
        totals.write.parquet(f"{self.root}/totals/{version}")
        self.spark.createDataFrame([(batch, version)], _LOG).coalesce(1).write.mode("append").json(f"{self.root}/commits")
        return True

    def _stored(self, version: str | None) -> DataFrame:
        rows = self.spark.read.schema(TOTALS)
        return rows.parquet(f"{self.root}/totals/{version}") if version else self.spark.createDataFrame([], TOTALS)

    def read(self) -> DataFrame:
        """The totals over all committed batches; groups that have come to nothing are left out."""
        return self._stored(self._commits().agg(F.max("version")).first()[0]).where("n_documents != 0 or n_tokens != 0")
