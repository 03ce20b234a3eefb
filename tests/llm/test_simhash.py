import random
import re

import numpy as np
from xxhash import xxh64_intdigest

from shelfcast.llm import simhash
from tests.llm.texts import documents, odd_texts, sentences

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def fingerprint(text, size):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lower)
    shingles = [words[i: i + size] for i in range(len(words) - size + 1)] or ([words] if words else [])
    hashes = [xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def components(prints, radius):
    """The smallest id reachable over links of at most ``radius`` bits, each pair compared."""
    label = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if bin(prints[i][1] ^ prints[j][1]).count("1") <= radius:
                a, b = label[i], label[j]
                label = [b if x == a else x for x in label]
    return [min((p[0] for p, y in zip(prints, label) if y == x and p[0] is not None), default=None) for x in label]


def test_equals_all_pairs_on_odd_rows(spark):
    near = sentences(20, 900)
    rows = odd_texts() + [(20 + k, near.replace(f" w{k} ", " changed ", 1)) for k in range(12)]
    found = simhash.near_duplicates(documents(spark, rows), shingle=4, radius=4)
    prints = [(i, fingerprint(t, 4)) for i, t in rows]
    expected = [(i, p, c) for (i, p), c in zip(prints, components(prints, 4))]
    assert sorted(((i, p % 2**64, c) for i, p, c in found.collect()), key=repr) == sorted(expected, key=repr)


def test_bit_planes_find_all_pairs_within_radius():
    draw = random.Random(5)
    values = [draw.getrandbits(64) for _ in range(150)]
    values += [v ^ sum(1 << b for b in draw.sample(range(64), draw.randrange(8))) for v in values]
    values = np.array(values, dtype=np.uint64)
    planes = simhash.bit_planes(values)
    for radius in (0, 3, 4, 7):
        query, block = np.repeat(np.arange(300), planes.shape[1]), np.tile(np.arange(planes.shape[1]), 300)
        which, masks = simhash.near_masks(values[query], planes, block, radius)
        found = {(int(query[w]), int(block[w]) * 64 + b) for w, m in zip(which, masks) for b in range(64) if int(m) >> b & 1}
        exact = {(i, j) for i in range(300) for j in range(300) if int(values[i] ^ values[j]).bit_count() <= radius}
        assert {pair for pair in found if pair[1] < 300} == exact


def test_crowded_bands_are_cut_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PART", 16)
    draw = random.Random(6)
    # chains of small steps that leave the upper bands alone
    prints = {0}
    while len(prints) < 200:
        prints.add(draw.choice(sorted(prints)) ^ (1 << draw.randrange(14)) ^ (1 << draw.randrange(14)))
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint bigint")
    cells = simhash.comparison_cells(table, 4).groupBy("cell").agg({"fingerprint": "collect_set"}).collect()
    met = {frozenset((a, b)) for _, group in cells for a in group for b in group}
    assert all(frozenset((a, b)) in met for a in prints for b in prints if (a ^ b).bit_count() <= 4)


def test_one_document_of_each_class_stays(spark):
    rows = [(1, "a b c d e"), (2, "A b c d e"), (2, "A b c d e"), (3, sentences(4, 50)), (3, sentences(4, 50)),
            (None, "a b c d e"), (4, None), (5, "")]
    kept = simhash.drop_near_duplicates(documents(spark, rows), shingle=4, radius=4)
    assert kept.columns == documents(spark, rows).columns
    assert sorted((r["doc_id"] for r in kept.collect()), key=repr) == [1, 3, 4, None]


def test_empty_table(spark):
    assert simhash.near_duplicates(documents(spark, []), shingle=4, radius=4).count() == 0
