"""Turn raw documents into token ids for training, one stage after the other.

Each stage takes (spark, docs, data folder) and returns what it keeps. All but
the last return documents with the same columns, so stages can be left out or
run one at a time. Stages are written before the next one reads them: a lost
executor costs a part of one stage, and a stopped run can go on from any of them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import byte_bpe, decontaminate, jobs, quality, secret_scan, simhash
from shelfcast.session import work_dir
from shelfcast.sources.tables import read_stored


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    weights = quality.fit_quality(docs, read_stored(spark, data_dir, "labels"), held_out=jobs.held_out_fifth())
    return docs.where(quality.scorer(weights)("text") >= jobs.KEPT_SCORE)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of exact and near copies."""
    return simhash.drop_near_duplicates(docs, shingle=4, radius=4)


def drop_test_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items."""
    return decontaminate.drop_contaminated(docs, read_stored(spark, data_dir, "benchmark"), 10)


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask credentials in the texts."""
    masked = secret_scan.mask_secrets(docs, repository="doc_id", owner="source")
    return masked.withColumn("n_chars", F.coalesce(F.char_length("text").cast("long"), "n_chars"))


def to_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids and the tokens' characters (packed unsigned 32-bit integers) of each document, and whether the ids decode to its text."""
    model = byte_bpe.merge_model(byte_bpe.read_ranks(jobs.rank_file()))
    coded = docs.select("doc_id", "lang", "source", F.coalesce("text", F.lit("")).alias("text"),
                        byte_bpe.encode("text", model).alias("coded")).select("doc_id", "lang", "source", "text", "coded.*")
    return coded.select("doc_id", "lang", "source", F.expr("cast(octet_length(ids) div 4 as bigint)").alias("n_tokens"),
                        "ids", "spans", (byte_bpe.decode("ids", model) == F.col("text").cast("binary")).alias("lossless"))


STAGES = [
    ("quality_classifier", keep_good),
    ("near_duplicates", drop_copies),
    ("benchmark_decontamination", drop_test_passages),
    ("secret_scan", hide_secrets),
    ("token_ids", to_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; each one's result stays in the session's shared folder."""
    folder = work_dir(spark, "corpus", uuid.uuid4().hex)
    docs = read_stored(spark, data_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        kept = stage(spark, docs, data_dir)
        kept.write.parquet(path := f"{folder}/{number}-{name}")
        docs = spark.read.schema(kept.schema).parquet(path)
    return docs
