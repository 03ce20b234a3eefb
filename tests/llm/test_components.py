import random

from shelfcast.llm.components import connected_components


def test_chains_stars_and_rings(spark):
    draw = random.Random(4)
    links = [(i, i + 1) for i in range(100, 180)] + [(200, i) for i in range(201, 400)] + [(400 + i, 400 + (i + 1) % 9) for i in range(9)]
    links += [(draw.randrange(1000, 1300), draw.randrange(1000, 1300)) for _ in range(150)] + [(5, 5), (100, 101), (-7, 390)]
    label = {n: n for link in links for n in link}
    for _ in label:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert {r["node"]: r["root"] for r in found} == {n: label[n] for n in linked} and len(found) == len(linked)


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0
