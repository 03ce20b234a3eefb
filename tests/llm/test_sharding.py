from collections import defaultdict
from itertools import combinations

import numpy as np

from shelfcast.llm.sharding import deal_bins, minimax_cuts, shard_texts
from tests.llm.texts import documents, odd_texts, sentences


def test_cuts_have_the_smallest_largest_part():
    draw = np.random.default_rng(3)
    for shards in (1, 2, 3, 5):
        for _ in range(20):
            sizes = draw.integers(0, 30, size=8)
            best = min(max(int(p.sum()) for p in np.split(sizes, cuts)) for cuts in combinations(range(9), shards - 1))
            cuts = minimax_cuts(sizes, shards)
            assert len(cuts) < shards
            assert max(int(p.sum()) for p in np.split(sizes, cuts)) == best


def test_shards_are_balanced_gapless_and_keep_equal_texts_together(spark):
    rows = [(i, sentences(i % 1500, 5 + i % 40)) for i in range(2000)]
    found = shard_texts(documents(spark, rows).repartition(7), 8).collect()
    sizes, slots, shard_of = defaultdict(int), defaultdict(list), defaultdict(set)
    text = dict(rows)
    for r in found:
        assert r["size"] == len(text[r["doc_id"]].encode()) + 1
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        shard_of[text[r["doc_id"]]].add(r["shard"])
    assert set(sizes) == set(range(8)) and max(sizes.values()) < 1.1 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shard_of.values())


def test_one_text_with_a_third_of_the_bytes_leaves_the_other_shards_equal(spark):
    common = sentences(0, 30)
    rows = [(i, common if i % 3 == 0 else sentences(i, 30)) for i in range(6000)]
    sizes, texts = defaultdict(int), defaultdict(set)
    for r in shard_texts(documents(spark, rows), 16).collect():
        sizes[r["shard"]] += r["size"]
        texts[rows[r["doc_id"]][1]].add(r["shard"])
    assert set(sizes) == set(range(16)) and all(len(s) == 1 for s in texts.values())
    others = [size for shard, size in sizes.items() if shard not in texts[common]]
    assert len(others) == 15 and max(others) < 1.1 * min(others)


def test_several_large_groups_leave_no_shard_empty():
    sizes = np.random.default_rng(5).integers(0, 100, size=4096)
    sizes[100:1100:100] = sizes.sum() // 10  # each a little less than a shard's share
    parts = np.bincount(deal_bins(sizes, 16), weights=sizes, minlength=16)
    assert parts.max() < 1.05 * parts.min()


def test_odd_rows_and_empty_table(spark):
    found = shard_texts(documents(spark, odd_texts()), 4).collect()
    assert len(found) == len(odd_texts())
    assert len({(r["shard"], r["slot"]) for r in found}) == len(found)
    assert {r["size"] for r in found if r["doc_id"] in (1, 2)} == {1}
    assert shard_texts(documents(spark, []), 4).count() == 0


def test_few_and_many_texts_are_cut_alike():
    draw = np.random.default_rng(8)
    for groups, close in ((200, 1.05), (10_000, 1.01)):
        sizes = np.zeros(1 << 16, dtype=np.int64)
        sizes[draw.choice(len(sizes), groups, replace=False)] = draw.lognormal(8, 1, groups)
        parts = np.bincount(deal_bins(sizes, 16), weights=sizes, minlength=16)
        assert parts.max() < close * parts.min()
