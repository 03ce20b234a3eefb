import re

import pytest
from pyspark.sql import functions as F

from shelfcast.llm import decontaminate
from tests.llm.texts import documents, odd_texts, sentences

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(rows, items, size):
    windows = {}
    for item, text in items:
        own = words(text)
        for at in range(max(1, len(own) - size + 1) if own else 0):
            windows.setdefault(tuple(own[at: at + size]), set()).add(item)
    out = []
    for i, text in rows:
        own, hit, found = words(text), set(), set()
        for length in {len(w) for w in windows}:
            for at in range(len(own) - length + 1):
                if holders := windows.get(tuple(own[at: at + length])):
                    hit |= set(range(at, at + length))
                    found |= holders - {None}
        out.append((i, len(own), len(hit), sorted(found)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("size", [1, 4, 10])
def test_equals_brute_force_on_odd_rows(spark, size):
    items = [(0, sentences(50, 40)), (1, "Short item-text"), (2, None), (3, "...!"), (4, "word"), (5, sentences(50, 40)),
             (5, sentences(51, 12)), (None, sentences(52, 15)), (6, " ".join(["same"] * 12)), (7, "naïve über 漢字")]
    rows = odd_texts() + [
        (40, f"{sentences(60, 9)}, {sentences(50, 40).upper()}! {sentences(61, 9)}"), (41, " ".join(sentences(50, 40).split()[7:17])),
        (42, " ".join(sentences(50, 40).split()[7:16])), (43, "a SHORT item text"), (44, sentences(52, 15)),
        (45, sentences(62, 2000) + " " + sentences(51, 12) + " " + sentences(63, 700)), (46, "tail short\nitem")]
    table = spark.createDataFrame(items, "item_id int, text string")
    found = decontaminate.contamination(documents(spark, rows), table, size)
    got = sorted(((r["doc_id"], r["n_words"], r["n_hit"], sorted(r["items"])) for r in found.collect()), key=repr)
    assert got == brute_force(rows, items, size)


def test_only_documents_with_passages_go(spark):
    rows = odd_texts() + [(50, "x " + sentences(70, 10)), (50, "clean")]
    docs = documents(spark, rows).withColumns({"found": F.lit(1), "words": F.lit(2), "items": F.lit(3), "suffix": F.lit(4)})
    items = spark.createDataFrame([(1, sentences(70, 30))], "item_id int, text string")
    kept = decontaminate.drop_contaminated(docs, items, 10)
    assert kept.columns == docs.columns
    assert sorted((r["text"] for r in kept.collect()), key=repr) == sorted([t for _, t in odd_texts()] + ["clean"], key=repr)


def test_empty_tables(spark):
    none, docs = spark.createDataFrame([], "item_id int, text string"), documents(spark, odd_texts())
    assert decontaminate.contamination(documents(spark, []), none, 10).count() == 0
    assert {(r["n_hit"], len(r["items"])) for r in decontaminate.contamination(docs, none, 10).collect()} == {(0, 0)}
    assert decontaminate.drop_contaminated(docs, none, 10).count() == len(odd_texts())
