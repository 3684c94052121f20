import random

from wardline.llm.components import components


def expected(links):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
    return {x: find(x) for x in root}


def test_components_of_chains_stars_and_odd_links(spark):
    draw = random.Random(3)
    chain = [(i, i + 1) for i in range(100, 140)]
    links = chain + [(500, i) for i in range(501, 530)] + [(7, 7), (None, 3), (9, None), (2, 1), (1, 2)]
    links += [(draw.randint(1000, 1060), draw.randint(1000, 1060)) for _ in range(40)]
    draw.shuffle(links)
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in found} == expected(links)
    assert len(found) == len(expected(links))


def test_no_links(spark):
    assert components(spark.createDataFrame([], "a long, b long")).collect() == []
