import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.llm import nearest
from shelfcast.llm.nearest import nearest_vectors

SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force(rows, k, every):
    ids, x = np.array([i for i, _ in rows]), np.array([v for _, v in rows], dtype=np.float32).astype(np.float64)
    out = {}
    for i, v in zip(ids, x):
        if i % every == 0:
            scores = x @ v
            order = [j for j in np.lexsort((ids, -scores)) if ids[j] != i][:k]
            out[int(i)] = [(int(ids[j]), scores[j]) for j in order]
    return out


def results(found):
    out = {}
    for r in sorted(found.collect(), key=lambda r: (r["query_id"], r["rank"])):
        out.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(out[r["query_id"]])
    return out


@pytest.mark.parametrize("limits", [{}, {"LEAF": 32, "LEAVES": 16, "QUERIES": 20}], ids=["whole leaves", "leaves in parts"])
def test_recall_against_brute_force(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(nearest, name, value)
    draw = np.random.default_rng(1)
    centres = draw.standard_normal((40, 32))
    x = centres[draw.integers(0, 40, 12_000)] + 0.5 * draw.standard_normal((12_000, 32))
    rows = [(i, v) for i, v in enumerate(x.tolist())]
    found = results(nearest_vectors(spark.createDataFrame(rows, SCHEMA).repartition(8), F.col("vec_id") % 100 == 0, 20))
    exact = brute_force(rows, 20, 100)
    assert found.keys() == exact.keys() and all(len(v) == 20 for v in found.values())
    recall = np.mean([len({i for i, _ in found[q]} & {i for i, _ in exact[q]}) / 20 for q in exact])
    assert recall >= 0.9
    scores = dict(rows)
    assert all(abs(s - np.float32(scores[i]).astype(float) @ np.float32(scores[q]).astype(float)) < 1e-9
               for q, v in found.items() for i, s in v)


def test_small_table_with_ties_and_unusable_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 2.0]), (4, [-1.0, 0.5]), (10, [1.0, 0.0])]
    odd = [(20, None), (30, [0.0, 0.0]), (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0]), (7, [None, 1.0]), (None, [5.0, 5.0])]
    found = results(nearest_vectors(spark.createDataFrame(rows + odd, SCHEMA), F.col("vec_id") % 10 == 0, 3))
    assert found == brute_force(rows, 3, 10)
    few = results(nearest_vectors(spark.createDataFrame(rows + odd, SCHEMA), F.col("vec_id") % 10 == 0, 50))
    assert few == brute_force(rows, 50, 10)


def test_many_equal_vectors(spark):
    rows = [(i, [1.0, 1.0, 0.0] if i % 3 else [float(i), 1.0, -1.0]) for i in range(600)]
    found = results(nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0, 20))
    assert found == brute_force(rows, 20, 20)


def test_each_length_is_searched_on_its_own(spark):
    pairs = [(i, [float(i % 7), 1.0 + i]) for i in range(60)]
    triples = [(i, [1.0, float(i % 5), 0.5 * i]) for i in range(100, 130)]
    longer = [(200, [9.0, 9.0, 9.0, 9.0])]
    found = results(nearest_vectors(spark.createDataFrame(pairs + triples + longer, SCHEMA), F.col("vec_id") % 20 == 0, 5))
    assert found == brute_force(pairs, 5, 20) | brute_force(triples, 5, 20)


def test_nothing_to_search(spark):
    for rows in ([], [(0, None)], [(0, [1.0, 2.0])], [(1, [1.0, 2.0]), (3, [1.0, 2.0])]):
        assert nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0, 20).count() == 0
