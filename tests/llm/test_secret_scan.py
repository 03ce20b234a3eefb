"""All credentials in these tests are made up."""

import random
import re
import time

from pyspark.sql import functions as F

from shelfcast.llm import secret_scan
from tests.llm.texts import documents, odd_texts

KEY = "AKIA" + "Q7RT" * 4
LIVE = "xY7" + "kQ2mZ9" * 4
COPIED = "bN4" + "tR8wV1" * 4


def scan(docs):
    found = secret_scan.judge(docs.select("doc_id", "source", secret_scan.candidates("text").alias("found")),
                              F.col("doc_id"), F.col("source"))
    return found.select("doc_id", secret_scan.span_list(F.col("secrets")).alias("spans"), "secrets").collect()


def test_strict_patterns_follow_their_definition():
    texts = [
        "password = 'abcdefghijkl' PASSWD:short token=abcdefghijk", f"x{KEY}y AKIAQ7 {KEY}{KEY}",
        "0123456789abcdef 0123456789ABCDEF 0123456789abcde", 'api_key": "aaaa.bbbb/cccc" apikey=token=abcdefghijklmnop',
        "secret:\tabcdefghijklmnop secret:   abcdefghijklmnop", "\U0001f600 paſsword=abcdefghijklmnop token=deadbeefdeadbeefdeadbeef",
    ]
    assign = re.compile(r"""((?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|"""
                        r"""[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    for text in texts:
        expected = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 12]
        expected += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        expected += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        found = [s[:3] for s in secret_scan.find_spans(text) if s[1] < 3]
        assert found == sorted(expected)


def test_ownership_tells_live_credentials_from_copied_ones(spark):
    rows = [(i, f"see {COPIED} here", "en", f"owner{i}", 0) for i in range(5)] + [(9, f"use {LIVE} now", "en", "owner1", 0)]
    rows += [(20 + i, f"key {KEY}", "en", f"owner{i}", 0) for i in range(4)]
    found = {r["doc_id"]: r for r in scan(spark.createDataFrame(rows, documents(spark, []).schema))}
    assert all(found[i]["spans"] == "" for i in range(5))  # a random-looking string in every repository is an example
    assert found[9]["spans"] == f"random:4:{4 + len(LIVE)}"
    assert found[20]["spans"] == f"access:4:{4 + len(KEY)}"  # a strict match stays, whoever holds it
    assert [(s["owners"], s["repositories"], s["live"]) for s in found[20]["secrets"]] == [(4, 4, False)]


def test_odd_rows_stay_and_clashing_columns_do_no_harm(spark):
    rows = odd_texts() + [(30, f"token={LIVE}"), (30, f"token={LIVE}"), (None, f"token={LIVE}")]
    docs = documents(spark, rows)
    assert len(scan(docs)) == len(rows)
    wide = docs.withColumns({"digest": F.lit(1), "owners": F.lit("x"), "secrets": F.lit(2), "kind": F.lit(3)})
    masked = secret_scan.mask_secrets(wide, "doc_id", "source")
    assert masked.columns == wide.columns
    texts = sorted((r["text"] for r in masked.collect()), key=repr)
    assert texts == sorted([t for _, t in odd_texts()] + ["[secret]"] * 3, key=repr)


def test_empty_table(spark):
    assert scan(documents(spark, [])) == []


def test_a_text_full_of_matches_is_scanned_in_one_pass():
    text = f"{LIVE} {KEY} " * 80_000  # 4 MB
    start = time.process_time()
    found = secret_scan.find_spans(text)
    assert len(found) == 160_000 and time.process_time() - start < 30


def test_random_strings_over_strict_matches_are_left_out():
    draw = random.Random(3)
    for _ in range(200):
        text = " ".join(draw.choice([LIVE, KEY, f"token={LIVE}", f"{KEY}/{LIVE}", "0123456789abcdef", "word"]) for _ in range(8))
        found = secret_scan.find_spans(text)
        strict = [s for s in found if s[1] < 3]
        mixed = [m for m in re.finditer("[A-Za-z0-9+/_-]{20,}", text) if all(re.search(c, m[0]) for c in ("[0-9]", "[a-z]", "[A-Z]"))]
        expected = [m.span() for m in mixed if not any(a < m.end() and m.start() < b for a, _, b, _ in strict)]
        assert [(s[0], s[2]) for s in found if s[1] == 3] == expected
