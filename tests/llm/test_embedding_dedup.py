import numpy as np

from tests.llm.test_components import expected
from wardline.llm import embedding_dedup

SCHEMA = "vec_id long, embedding array<float>, label int, node string, weight int"


def made_up():
    draw = np.random.default_rng(4)
    rows = []

    def add(v, label=0):
        rows.append((len(rows), None if v is None else [None if x is None else float(np.float32(x)) for x in v], label, "n", 1))

    for center in draw.standard_normal((6, 40)):
        for spread in np.linspace(0.0, 0.3, 25):
            v = center + draw.standard_normal(40) * spread
            add(v, int(draw.integers(0, 2)))
    for v in draw.standard_normal((60, 40)):
        add(v)
    copy = rows[3][1]
    add(copy), add(copy), add([2 * x for x in copy]), add(copy, None)
    add(None), add([]), add([0.0] * 40), add([None] * 40), add([float("nan")] * 40), add([float("inf")] + [1.0] * 39)
    add([1.0, 2.0]), add([1.0, 2.0]), add([1e-30] * 40), add([3e30] * 40)
    return rows


def by_hand(rows, cosine=0.98):
    good = [(i, np.array(v, float), l) for i, v, l, *_ in rows
            if l is not None and v and None not in v and np.isfinite(v).all() and np.any(v)]
    pairs = [(i, j) for i, x, l in good for j, y, m in good if i < j and l == m and len(x) == len(y)
             and x @ y >= cosine * np.linalg.norm(x) * np.linalg.norm(y)]
    return pairs


def check(spark, rows):
    pairs = by_hand(rows)
    groups = expected(pairs)
    counts = np.bincount(np.array(pairs).ravel(), minlength=len(rows))
    found = {r["vec_id"]: r for r in embedding_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == len(rows)
    for i, r in found.items():
        assert (r["n_links"], r["component_id"]) == (counts[i], groups.get(i, i)), rows[i]
        assert r["kept"] == (i == groups.get(i, i))


def test_links_equal_all_pairs_compared(spark):
    check(spark, made_up())


def test_crowded_cells_are_compared_in_tiles(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE", 7)
    check(spark, made_up())


def test_empty_table(spark):
    assert embedding_dedup.near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
