"""All addresses and numbers in these tests are made up."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from shelfcast.llm import jobs
from shelfcast.llm import personal_data as pd
from tests.llm.texts import documents, odd_texts, sentences

CARDS = ["4465758382889437", "7536784127813050", "4845168114407329"]


def plain_spans(text):
    def digits(s):
        return re.sub("[^0-9]", "", s)

    def luhn(s):
        doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(s))]
        return sum(n - 9 if n > 9 else n for n in doubled) % 10 == 0

    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(p) <= 255 for p in m[0].split("."))]
    found += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
              if 14 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))]
    found += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= len(digits(m[0])) <= 15]
    return sorted(found)


def written(draw: random.Random) -> str:
    """A text with one piece of personal data, often twice, and numbers that are none."""
    number = f"+1 ({draw.randrange(200, 999)}) 555-{draw.randrange(1000, 9999)}"
    data = draw.choice([number, draw.choice(CARDS), f"a{draw.randrange(99)}@mail{draw.randrange(9)}.example.com",
                        ".".join(str(draw.randrange(256)) for _ in range(4))])
    plain = [f"{draw.randrange(9)}.{draw.randrange(9)}", str(draw.randrange(10_000_000)), "handle@home", f"{draw.randrange(2000)}-12-01"]
    words = sentences(draw.randrange(10**6), 20).replace("w", "word").split() + [data] * draw.randrange(3) + draw.sample(plain, 2)
    draw.shuffle(words)
    return " ".join(re.sub(r"^word\d+$", "word", w) for w in words)


@pytest.fixture(scope="module")
def weights():
    draw = random.Random(1)
    return pd.train(pd.read_field([(i, written(draw)) for i in range(1500)])[0])


def added(weights, text):
    field, _ = pd.read_field([(0, text)])
    return [(pd.KINDS[kind], text[start:end]) for _, start, kind, end in pd._more_spans(field, pd.label_words(field, weights))]


def test_strict_patterns_follow_their_definition():
    draw = random.Random(2)
    parts = ["1", "25", "0", "9", ".", ".", "@", "a", "b-", "+", "+1", " ", "(", ")", "-", "é", CARDS[0], "1.2.3.4", "x@y.z", "300", "\n"]
    for _ in range(5000):
        text = "".join(draw.choice(parts) for _ in range(draw.randrange(25)))
        assert pd.strict_spans(text)[0] == plain_spans(text)


def test_field_adds_what_patterns_miss_and_leaves_other_numbers(weights):
    assert added(weights, f"see {CARDS[0]} {CARDS[1]} there") == [("card", CARDS[0]), ("card", CARDS[1])]
    assert added(weights, "see +1 (826) 555-4081 190.137.223.204 there") == [("phone", "+1 (826) 555-4081")]
    assert added(weights, f"version 2.0 of 1999-12-01, {int(CARDS[0]) + 1} and handle@home") == []


def test_like_words_far_apart_share_their_label(weights):
    far = " word" * 500
    field, _ = pd.read_field([(0, f"5554081{far}"), (1, f"5554081{far} +1 (826) 555-4081")])
    phone = pd.label_words(field, weights)[:, pd.KINDS.index("phone")]
    alone, linked = phone[field.place[:, 1] == 0]
    assert linked > 2 * alone


def test_labels_of_unseen_documents(weights):
    """Held out: the field alone, without strict matches as evidence, finds nearly all of them and little else."""
    draw = random.Random(9)
    field, _ = pd.read_field([(i, written(draw)) for i in range(500)])
    truth = field.label.copy()
    field.label[:] = pd._OTHER
    found = pd.label_words(field, weights).argmax(axis=1)
    known = truth >= 0
    assert (found == truth)[known].mean() > 0.98


def test_query_digests(spark, tmp_path):
    draw = random.Random(3)
    rows = odd_texts() + [(100 + i, written(draw)) for i in range(300)] + [(900, f"{CARDS[0]} {CARDS[1]}"), (901, CARDS[2])]
    documents(spark, rows).withColumns({"found": F.lit(1), "order": F.lit("x")}).write.parquet(f"{tmp_path}/documents.parquet")
    found = [r.asDict() for r in jobs.personal_spans(spark, str(tmp_path)).collect()]
    assert len(found) == len(rows)
    expected = []
    for doc_id, text in rows:
        spans = plain_spans(text or "")
        listed = ",".join(f"{pd.KINDS[kind]}:{start}:{end}" for start, kind, end in spans)
        expected.append((doc_id, *[sum(s[1] == k for s in spans) for k in range(4)], hashlib.sha256(listed.encode()).hexdigest()))
    names = ("doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256")
    assert sorted((tuple(r[n] for n in names) for r in found), key=repr) == sorted(expected, key=repr)
    by_id = {r["doc_id"]: r["spans"] for r in found}
    assert by_id[900] == "card:0:16,card:17:33" and by_id[901] == "card:0:16"


def test_empty_table_trains_and_finds_nothing(spark):
    docs = documents(spark, [])
    weights = pd.fit(docs)
    assert not weights.trait.any()
    assert docs.select(pd.personal_spans("text", weights)).count() == 0
    assert added(weights, f"{CARDS[0]} {CARDS[1]}") == []
