"""Distributed ranks and codes against brute-force Python versions."""

import random

import pandas as pd

from shelfcast.functions.ranking import average_rank, sorted_codes
from shelfcast.operators.cleaning import category_codes
from shelfcast.operators.forecast import encode_labels

# Made-up labels for the test: mixed case, accents, digits, an empty string and repeats.
LABELS = ["Schuhe", "schuhe", "Zubehör", "Äpfel", "apfel", "", "10er", "9er", "Mützen", "Hosen", "Hosen", None]


def test_sorted_codes_follow_byte_order_across_partitions(spark):
    words = sorted({f"w{random.Random(i).randint(0, 10**6)}" for i in range(500)} | {l for l in LABELS if l})
    df = spark.createDataFrame([(w,) for w in reversed(words)], "v string")
    got = {r["v"]: r["code"] for r in sorted_codes(df, "v", start=5, order=df.v.cast("binary"), partitions=7).collect()}
    want = {w: i + 5 for i, w in enumerate(sorted(words, key=lambda s: s.encode()))}
    assert got == want


def test_category_codes_skip_nulls_and_repeats(spark):
    df = spark.createDataFrame([(l,) for l in LABELS], "category string")
    got = {r["category"]: r["code"] for r in category_codes(df, "category").collect()}
    distinct = sorted({l for l in LABELS if l is not None}, key=lambda s: s.encode())
    assert got == {v: i for i, v in enumerate(distinct)}


def test_encode_labels_learn_on_training_rows_only(spark):
    rows = [(i, l, i % 3 != 0) for i, l in enumerate(LABELS)]
    df = spark.createDataFrame(rows, "variant_id long, category string, train boolean")
    got = {r["variant_id"]: r["code"] for r in encode_labels(df, "category", df.train).collect()}
    seen = sorted({l for _, l, t in rows if t and l is not None}, key=lambda s: s.encode())
    want = {i: (seen.index(l) + 1 if l in seen else 0) for i, l, _ in rows}
    assert got == want


def test_average_rank_matches_pandas_per_group(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice("abc"), float(rnd.randint(0, 20))) for _ in range(300)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = average_rank(df, "x", ["g"], partitions=5).toPandas().sort_values(["g", "x"])
    pdf = pd.DataFrame(rows, columns=["g", "x"])
    pdf["rank"] = pdf.groupby("g")["x"].rank(method="average")
    want = pdf.sort_values(["g", "x"])
    assert got["rank"].tolist() == want["rank"].tolist()


def test_average_rank_ties_share_their_mean_position(spark):
    df = spark.createDataFrame([(1, 10.0), (2, 10.0), (3, 30.0)], "id long, units double")
    got = {r["id"]: r["rank"] for r in average_rank(df, "units").collect()}
    assert got == {1: 1.5, 2: 1.5, 3: 3.0}
