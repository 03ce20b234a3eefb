"""Ranking by shared terms against a version that scores every pair."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shelfcast.llm import jobs, lexical
from tests.llm.texts import documents, odd_texts, sentences

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def by_pairs(docs, items, k=10):
    counts = [(i, Counter(TERM.findall((t or "").translate(SMALL)))) for i, t in docs]
    n_docs, total = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    wanted, out = defaultdict(set), []
    for item, text in items:
        wanted[item] |= set(TERM.findall((text or "").translate(SMALL)))
    for item, own in wanted.items():
        scores = []
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(1 for _, c in counts if t in c) + 1))) for t in own}
        for doc_id, c in counts:
            m = 10 + 90 * sum(c.values()) * n_docs // max(1, total)
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in own if t in c)
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        out += [(item, rank, s[2], -s[0]) for rank, s in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=repr)


def odd_items():
    return [(1, sentences(2, 12)), (2, None), (3, "..."), (4, "naïve ÜBER 漢字 É"), (5, "same SAME w1"), (5, "w2"), (None, "w3 w4"), (6, sentences(3, 300))]


@pytest.mark.parametrize("limits", [{}, {"TERMS": 7, "QUERIES": 2}, {"BLOCK_TERMS": 10, "EXACT": 1 << 36}])
def test_equals_scoring_every_pair(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(lexical, name, value)
    draw = random.Random(4)
    rows = odd_texts() + [(100 + i // 2, sentences(draw.randrange(12), draw.randrange(1, 60))) for i in range(120)]
    docs = documents(spark, rows).withColumns({"rank": F.lit(1), "score": F.lit("x")})
    items = spark.createDataFrame(odd_items(), "item_id bigint, text string")
    found = lexical.rank_documents(docs, items, 10)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=repr) == by_pairs(rows, odd_items())


def test_query_over_a_folder(spark, tmp_path):
    rows = [(i, sentences(i % 25, 30)) for i in range(90)]
    items = [(i, sentences(i, 8)) for i in range(5)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert sorted(map(tuple, jobs.ranked_documents(spark, str(tmp_path)).collect()), key=repr) == by_pairs(rows, items)


def test_empty_tables(spark):
    items = spark.createDataFrame(odd_items(), "item_id bigint, text string")
    assert lexical.rank_documents(documents(spark, []), items, 10).collect() == []
    assert lexical.rank_documents(documents(spark, odd_texts()), items.limit(0), 10).collect() == []
