import re

import pytest

from shelfcast.llm.repeats import drop_repeats
from tests.llm.texts import documents, odd_texts, sentences

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows, size):
    """Every window against the earliest place of its words, in order of (id, start); null ids come last."""
    split = [(2**63 - 1 if i is None else i, i, WORD.findall(t or "")) for i, t in rows]
    first = {}
    for order, _, words in split:
        for at in range(len(words) - size + 1):
            window = tuple(words[at: at + size])
            first[window] = min(first.get(window, (order, at)), (order, at))
    out = []
    for order, i, words in split:
        gone = {at + k for at in range(len(words) - size + 1) if first[tuple(words[at: at + size])] < (order, at)
                for k in range(size)}
        out.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("size", [1, 5, 20])
def test_equals_brute_force_on_odd_rows(spark, size):
    rows = odd_texts()
    found = drop_repeats(documents(spark, rows), size)
    assert sorted(map(tuple, found.collect()), key=repr) == brute_force(rows, size)


def test_passage_shared_over_partitions_stays_once(spark):
    shared = sentences(9, 55)
    rows = [(i, f"{sentences(100 + i, 30, 10**6)} {shared} {sentences(500 + i, 7, 10**6)}") for i in range(300)]
    docs = documents(spark, rows).repartition(16)
    found = sorted(map(tuple, drop_repeats(docs, 20).collect()))
    assert found == sorted(brute_force(rows, 20))
    assert [r[2] for r in found] == [0] + [55] * 299


def test_rows_with_one_id_lose_the_same_passages(spark):
    rows = []
    for i in range(0, 400, 10):
        one, two = sentences(1000 + i, 25, 10**6), sentences(2000 + i, 25, 10**6)
        again = f"{one} {sentences(3000 + i, 9, 10**6)} {two}"
        rows += [(i, one), (i + 1, two), (i + 2, again), (i + 2, again), (i + 2, f"{again} and more")]
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}  # rows spread out
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        found = sorted(map(tuple, drop_repeats(documents(spark, rows), 20).collect()))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert found == sorted(brute_force(rows, 20))


def test_empty_table(spark):
    found = drop_repeats(documents(spark, []), 20)
    assert found.columns == ["doc_id", "n_words", "n_removed", "kept"] and found.count() == 0
