"""The corpus jobs: each applies one operator to the tables of a data folder.

The jobs reduce long results (token ids, formatted text, kept words) to counts
and digests, which two runs or two systems can compare row by row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import (
    byte_bpe, chat_format, decontaminate, lexical, nearest, periodic, personal_data, quality, repeats, secret_scan,
    sharding, simhash,
)
from shelfcast.sources.tables import read_stored

#: documents with at least this score count as good ones
KEPT_SCORE = 0.3


def rank_file(folder: str | None = None) -> str:
    """The rank file of the multilingual byte-level vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode it again: token count and digests of the ids, the decoded bytes and the tokens' places."""
    model = byte_bpe.merge_model(byte_bpe.read_ranks(rank_file()))
    coded = read_stored(spark, data_dir, "documents").select(
        "doc_id", byte_bpe.encode("text", model).alias("coded"))
    return coded.select("doc_id", "coded.*").select(
        "doc_id",
        F.expr("cast(octet_length(ids) div 4 as bigint)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode("ids", model), 256).alias("decoded_sha256"), F.sha2("spans", 256).alias("spans_sha256"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts by kind, a digest of the strict patterns' spans, and all spans.

    A document is a repository of its own here and its source is the owner.
    """
    docs = read_stored(spark, data_dir, "documents")
    found = secret_scan.judge(docs.select("doc_id", "source", secret_scan.candidates("text").alias("found")),
                              F.col("doc_id"), F.col("source"))
    strict = F.filter("secrets", lambda s: s["kind"] < secret_scan.KINDS.index("random"))

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == secret_scan.KINDS.index(kind))).cast("long")

    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(secret_scan.span_list(strict), 256).alias("base_sha256"),
        secret_scan.span_list(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document, by fingerprints of four-word shingles at most four bits apart."""
    classes = simhash.near_duplicates(read_stored(spark, data_dir, "documents"), shingle=4, radius=4)
    return classes.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def byte_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, equal texts together."""
    return sharding.shard_texts(read_stored(spark, data_dir, "documents"), 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations given by turn, read the output back and reduce it to counts and digests."""
    chats = chat_format.format_chats(
        chat_format.gather_messages(turns, "conv_id", "turn", "role", "text"), ["conv_id"])
    parsed, trained = chat_format.parse(F.col("formatted")), chat_format.under_mask(F.col("formatted"), F.col("loss_spans"))
    lines = F.array_join(F.transform(parsed, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        "conv_id", F.size(parsed).cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"), F.sha2(trained, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is benchmark text, by windows of ten words, and which items occur."""
    found = decontaminate.contamination(
        read_stored(spark, data_dir, "documents"), read_stored(spark, data_dir, "benchmark"), 10)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(F.col("items").cast("array<string>")), ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def held_out_fifth(id_col: str = "doc_id"):
    """Documents whose labels no model may learn from, so that it can be judged on them."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, by a model that has not seen the labels of the held-out fifth."""
    docs = read_stored(spark, data_dir, "documents")
    weights = quality.fit_quality(docs, read_stored(spark, data_dir, "labels"), held_out=held_out_fifth())
    scored = docs.select("doc_id", held_out_fifth().alias("held_out"), quality.scorer(weights)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEPT_SCORE).cast("int"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every vector whose id is divisible by 20."""
    return nearest.nearest_vectors(read_stored(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without passages of 20 words and more that occur earlier in the corpus."""
    kept = repeats.drop_repeats(read_stored(spark, data_dir, "documents"), 20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Periodic runs of words in every document: the longest one, and digests of all runs and of the words left."""
    found = docs.select("doc_id", F.inline(F.array(periodic.periodic_runs("text"))))
    ranked = F.array_sort(F.transform("runs", lambda r: F.struct((-r["length"]).alias("order"), r["start"].alias("start"),
                                                                 r["period"].alias("period"), r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("top", F.get(ranked, F.lit(0))).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, by weighted terms."""
    return lexical.rank_documents(read_stored(spark, data_dir, "documents"), read_stored(spark, data_dir, "benchmark"), 10)


def personal_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: strict matches by kind, their digest, and all spans, likely ones included."""
    docs = read_stored(spark, data_dir, "documents")
    found = docs.select("doc_id", personal_data.personal_spans("text", personal_data.fit(docs)).alias("found"))
    strict = F.filter("found", lambda s: s["strict"])

    def count(kind: str):
        return F.size(F.filter(strict, lambda s: s["kind"] == personal_data.KINDS.index(kind))).cast("long")

    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in personal_data.KINDS],
        F.sha2(personal_data.span_list(strict), 256).alias("base_sha256"), personal_data.span_list(F.col("found")).alias("spans"))
