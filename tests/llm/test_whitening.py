import numpy as np
import pytest

from wardline.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, label int, x string, n int"


def made_up(rows=300, width=12):
    draw = np.random.default_rng(8)
    mixed = draw.standard_normal((rows, width)) @ draw.standard_normal((width, width)) * 0.3 + 0.1
    vectors = [[float(np.float32(c)) for c in v] for v in mixed]
    vectors += [vectors[0], vectors[0], [c + 1e-6 for c in vectors[1]]]
    vectors += [None, [], [None] * width, [float("nan")] * width, [float("-inf")] + [0.0] * (width - 1), [1.0, 2.0]]
    return [(i, v, 0, "x", 1) for i, v in enumerate(vectors)]


def usable(rows, width=12):
    return {i: np.floor(np.float32(v).astype(float) * 256).astype(int) for i, v, *_ in rows
            if v and len(v) == width and None not in v and np.isfinite(v).all()}


@pytest.mark.parametrize("largest", [9, 2**30, 2**46, 2**62])
def test_sums_of_squares_are_exact(largest):
    values = np.random.default_rng(1).integers(-largest, largest, (whitening.ROWS, 3))
    assert whitening.square_sums(values) == [sum(int(v) ** 2 for v in column) for column in values.T]


def test_equals_covariance_computed_directly(spark):
    rows = made_up()
    kept = usable(rows)
    fit = np.array(sorted({tuple(v) for v in kept.values()}))
    centred = fit - fit.mean(axis=0)
    variances, axes = np.linalg.eigh(centred.T @ centred / len(fit))
    found = {r["vec_id"]: r for r in whitening.whiten(spark.createDataFrame(rows, SCHEMA), components=4).collect()}
    assert found.keys() == kept.keys()
    for i, x in kept.items():
        row = found[i]
        assert row["n"] == len(fit)
        assert row["deviation"] == int(((len(fit) * x - fit.sum(axis=0)) ** 2).sum())
        assert row["explained"] == pytest.approx((variances[::-1] / variances.sum())[:4].tolist())
        assert row["identity_error"] < 1e-9
        want = (x - fit.mean(axis=0)) @ axes[:, ::-1][:, :4] / np.sqrt(variances[::-1][:4])
        assert np.abs(row["whitened"]) == pytest.approx(np.abs(want), abs=1e-8)
    signs = np.sign([found[i]["whitened"] for i in kept]) * np.sign(
        [(x - fit.mean(axis=0)) @ axes[:, ::-1][:, :4] for x in kept.values()])
    assert (signs == signs[0]).all()


def test_very_large_entries_and_flat_directions(spark):
    rows = [(i, [3e38 if i == 0 else float(i), 5.0, float(i)], 0, "x", 1) for i in range(6)]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA), components=4).collect()
    assert len(found) == 6 and all(len(r["whitened"]) == 3 and r["whitened"][2] is None for r in found)
    same = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0], 0, "x", 1)] * 2, SCHEMA), components=2).collect()
    assert [(r["n"], r["deviation"], r["whitened"], r["identity_error"]) for r in same] == [(1, 0, [None, None], None)] * 2


def test_empty_table(spark):
    assert whitening.whiten(spark.createDataFrame([], SCHEMA), components=4).collect() == []
