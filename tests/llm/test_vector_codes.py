import numpy as np
import pytest

from wardline.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, x string, code int"


def made_up(width):
    draw = np.random.default_rng(9)
    centers = draw.standard_normal((9, width)) * 0.2
    vectors = [[float(np.float32(c)) for c in centers[i % 9] + draw.standard_normal(width) * 0.02] for i in range(400)]
    vectors = [vectors[0]] * 3 + vectors  # equal entries at the start
    vectors += [None, [], [None] * width, [float("nan")] * width, [float("inf")] * width, [1.0] * 9, [3e38] + [0.0] * (width - 1)]
    return [(1000 - i, v, None if i % 5 == 0 else i % 3, "x", 1) for i, v in enumerate(vectors)]


def by_hand(rows, width):
    bound = 2**30 // -(-width // 8)
    kept = {i: (np.floor(np.clip(np.array(v) * 4096, -bound, bound)).astype(np.int64), label) for i, v, label, *_ in rows
            if v and len(v) == width and None not in v and np.isfinite(v).all()}
    ids = sorted(kept)
    x = np.array([kept[i][0] for i in ids])
    parts = np.array_split(x, 8, axis=1)
    books = [p[:16].copy() for p in parts]

    def distances(part, book):
        return ((part[:, None] - book[None]) ** 2).sum(axis=2)

    for _ in range(6):
        for part, book in zip(parts, books):
            index = distances(part, book).argmin(axis=1)
            for entry in set(index):
                book[entry] = part[index == entry].sum(axis=0) // (index == entry).sum()
    last = [distances(p, b) for p, b in zip(parts, books)]
    codes = np.stack([d.argmin(axis=1) for d in last], axis=1)
    return {i: (c.tolist(), int(e)) for i, c, e in zip(ids, codes, sum(d.min(axis=1) for d in last))}, books


@pytest.mark.parametrize("width", [32, 20])
def test_codes_equal_a_search_of_all_entries(spark, width):
    rows = made_up(width)
    want, books = by_hand(rows, width)
    found, codebooks = vector_codes.compress(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert {r["vec_id"]: (r["code"], r["error"]) for r in found.collect()} == want
    assert vector_codes.digest(codebooks) == vector_codes.digest(books)


def test_search_takes_the_lower_index_of_a_tie():
    entries = np.array([[4, 0], [0, 4], [2, 2], [0, 0], [4, 0]])
    index, distance = vector_codes.nearest(np.array([[2, 0], [3, 1], [4, 0], [9, 9]]), entries)
    assert (index.tolist(), distance.tolist()) == ([0, 0, 0, 2], [4, 2, 0, 98])


def test_few_or_short_vectors(spark):
    few = [(i, [float(i)] * 8, i, "x", 1) for i in range(3)]
    found, codebooks = vector_codes.compress(spark.createDataFrame(few, SCHEMA))
    assert {(r["vec_id"], *r["code"], r["error"]) for r in found.collect()} == {(i, *[i] * 8, 0) for i in range(3)}
    assert len(codebooks[0]) == 3
    assert vector_codes.compress(spark.createDataFrame([(1, [1.0], 0, "x", 1)], SCHEMA))[0].collect() == []
    assert vector_codes.compress(spark.createDataFrame([], SCHEMA))[0].collect() == []
