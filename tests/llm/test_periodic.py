"""Periodic runs against a version that tries every period; the repeating texts are made up for the tests."""

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from shelfcast.llm import jobs, periodic
from tests.llm.texts import documents, odd_texts


def all_runs(words: list) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        at = period
        while at < len(words):
            end = at
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - at + period >= max(6, 4 * period):
                found.setdefault((at - period, end - at + period), period)
            at = end + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def repeating(draw: random.Random) -> list[int]:
    size, words = draw.randrange(120), []
    while len(words) < size:
        if words and draw.random() < 0.5:
            period = draw.randrange(1, min(len(words), 14) + 1)
            for _ in range(draw.randrange(1, 7 * period + 1)):
                words.append(words[-period])
        else:
            words.append(draw.randrange(3))
    return words


def test_runs_equal_a_search_of_all_periods_however_words_are_appended():
    draw = random.Random(1)
    for _ in range(500):
        words = repeating(draw)
        whole, pieces = periodic.SquareCatcher(), periodic.SquareCatcher()
        whole.append(np.array(words, np.int64))
        while pieces.size < len(words):
            pieces.append(np.array(words[pieces.size: pieces.size + draw.choice([1, 1, 2, 30])], np.int64))
        assert whole.runs() == pieces.runs() == all_runs(words)


def test_query_digests(spark):
    draw = random.Random(2)
    rows = odd_texts() + [(100 + i, "\n".join(f"é{w}" for w in repeating(draw)) or None) for i in range(60)]
    docs = documents(spark, rows).withColumns({"runs": F.lit(1), "collapsed": F.lit("x")})
    found = sorted(map(tuple, jobs.run_digests(docs).collect()), key=repr)
    expected = []
    for doc_id, text in rows:
        words = (text or "").encode().split()
        runs = all_runs(words) if len(words) < 1000 else []  # the long odd texts are random
        top = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        kept = [w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs)]
        expected.append((doc_id, len(runs), *top, 1000 * top[1] // top[2] if runs else None,
                         hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest(),
                         hashlib.sha256(b" ".join(kept)).hexdigest()))
    assert found == sorted(expected, key=repr)


def test_very_long_repeating_text_and_empty_table(spark):
    docs = documents(spark, [(1, "a b c " * 400_000)])
    assert docs.select(F.inline(F.array(periodic.periodic_runs("text")))).collect() == [([(0, 1_200_000, 3)], "a b c")]
    assert jobs.run_digests(documents(spark, [])).count() == 0
