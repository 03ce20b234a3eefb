import random

import numpy as np
from pyspark import TaskContext
from pyspark.sql import functions as F

from shelfcast.llm import quality
from tests.llm.texts import documents, odd_texts


def made_up(i: int) -> tuple[str, int]:
    """Prose with a few marks of junk for label 0."""
    draw, good = random.Random(i), i % 2
    words = [f"word{draw.randrange(300)}" for _ in range(draw.randrange(5, 80))]
    if not good:
        for _ in range(1 + len(words) // 6):
            words.insert(draw.randrange(len(words)), draw.choice(["CLICK!!", "$$$", "free-offer", "www.buy.now"]))
    return " ".join(words), good


def test_held_out_accuracy(spark):
    rows = [(i, *made_up(i)) for i in range(1500)]
    docs = documents(spark, [(i, t) for i, t, _ in rows])
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id bigint, quality int")
    held_out = F.col("doc_id") % 3 == 0
    # the held-out labels are turned round here: a model that saw them would do badly
    false = labels.withColumn("quality", F.when(held_out, 1 - F.col("quality")).otherwise(F.col("quality")))
    score = quality.scorer(quality.fit_quality(docs, false, held_out=held_out))
    found = docs.where(held_out).select("doc_id", score("text").alias("s")).join(labels, "doc_id").collect()
    assert np.mean([(r["s"] >= 0.5) == r["quality"] for r in found]) > 0.97


def test_score_is_a_sparse_dot_product():
    import pyarrow as pa

    weights = np.random.default_rng(0).standard_normal(quality.SLOTS).astype(np.float32)
    texts = pa.array(["One two two THREE", None, "", "x"])
    (words, slots), = quality._rows(texts)
    expected = [weights[slots[a:b]].sum() * quality.SCALE / max(1, b - a) + weights[-1] for a, b in zip(words.first, words.first[1:])]
    got = quality.scorer(weights).func(texts).to_numpy()
    assert np.allclose(got, 1 / (1 + np.exp(-np.array(expected))), atol=1e-5)


def test_odd_rows_get_scores(spark):
    docs = documents(spark, odd_texts())
    labels = spark.createDataFrame([(7, 1), (7, 1), (5, 0), (None, 1), (99, 0), (2, None)], "doc_id bigint, quality int")
    score = quality.scorer(quality.fit_quality(docs, labels))
    found = docs.select("text", score("text").alias("s")).collect()
    assert len(found) == len(odd_texts()) and all(0 <= r["s"] <= 1 for r in found)
    assert len({r["s"] for r in found if not (r["text"] or "").split()}) == 1


def test_documents_are_read_in_parallel(spark):
    tasks = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def text(i):
        tasks.add(TaskContext.get().partitionId())  # stays 0 if one task reads all
        return f"text {i}"

    docs = spark.range(0, 40, 1, 4).select(F.col("id").alias("doc_id"), text("id").alias("text"))
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id bigint, quality int")
    assert quality.fit_quality(docs, labels).any()
    assert tasks.value > 0


def test_without_labels_or_documents(spark):
    docs, labels = documents(spark, odd_texts()), spark.createDataFrame([], "doc_id bigint, quality int")
    score = quality.scorer(quality.fit_quality(docs, labels))
    assert {r[0] for r in docs.select(score("text")).collect()} == {0.5}
    assert documents(spark, []).select(score("text")).count() == 0
