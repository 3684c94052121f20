"""Whitened embeddings: principal components of unit variance, from covariances found by polarisation.

Entries become whole numbers, so that every sum over the vectors is exact, in any
order and on any number of machines. The fit list holds each distinct vector once.
After a first pass for the sums ``S`` of its ``n`` vectors, a second adds up squares of
the centred values ``n * x - S``: one sum for every dimension, and one for every pair of
dimensions, of the two values added. A covariance is half of what the square of a pair
exceeds the squares of its two dimensions by. The matrix of all covariances is as wide as
a vector is long; its eigenvectors are found on the driver.

Defined results: vectors that are null, empty or hold null or non-finite entries are left
out, as are those that differ in length from most others (of two equally frequent lengths,
the smaller counts). Entries beyond 32,768 count as that bound.
Repeated ids and repeated vectors give a row each. A component without variance has null
values, and a deviation too large for a long is null. Extra columns are ignored. An empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.common import read, stored

#: An entry of 1 becomes this whole number.
SCALE = 256
#: Whole numbers stay within this bound either way.
LARGEST = SCALE << 15
#: Vectors handled at once; sums of this many squares of 24-bit numbers fit 64 bits.
ROWS = 2048
LIMB = 24
#: Components with less than this share of the largest variance count as having none.
FLAT = 1e-13


def whole(vector: Column, scale: int, largest: Column) -> Column:
    """``vector`` scaled and rounded down to whole numbers of up to ``largest`` either way; null unless all of its entries are finite."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))) & (F.size(vector) > 0)
    numbers = F.transform(vector, lambda c: F.floor(F.greatest(F.least(c.cast("double") * scale, largest), -largest)))
    return F.when(finite, numbers)


def of_usual_length(rows: DataFrame, column: str) -> tuple[DataFrame, int]:
    """The rows whose array ``column`` has the most frequent length, and that length (0 without rows)."""
    most = rows.where(F.col(column).isNotNull()).groupBy(F.size(column).alias("length")).count()
    first = most.orderBy(F.desc("count"), "length").first()
    length = first["length"] if first else 0
    return rows.where(F.size(column) == length), length


def matrices(batches: Iterator[pa.RecordBatch], column: str, width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of the batches, each with its arrays in ``column`` as a matrix."""
    for batch in batches:
        for at in range(0, len(batch), ROWS):
            part = batch.slice(at, ROWS)
            yield part, np.asarray(part.column(column).flatten()).reshape(-1, width)


def square_sums(values: np.ndarray) -> list[int]:
    """Exact sum of squares of each column of up to ``ROWS`` rows."""
    if len(values) and np.abs(values).max() >= 1 << 2 * LIMB - 1:
        values = values.astype(object)
        return list((values * values).sum(axis=0))
    high, low = values >> LIMB, values & (1 << LIMB) - 1
    sums = (np.einsum("ij,ij->j", a, b).tolist() for a, b in ((high, high), (high, low), (low, low)))
    return [(h << 2 * LIMB) + (m << LIMB + 1) + s for h, m, s in zip(*sums)]


def pair_squares(fit: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """Exact sums over the fit list: the centred values of two dimensions added, then squared; of one dimension on the diagonal."""
    width = len(sums)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width), object)
        for _, x in matrices(batches, "x", width):
            centred = n * x - sums
            for i in range(width):
                added = centred[:, i:] + centred[:, i:i + 1]
                added[:, 0] = centred[:, i]
                total[i, i:] += square_sums(added)
        one, two = np.triu_indices(width)
        yield pa.RecordBatch.from_arrays(
            [pa.array(one, pa.int32()), pa.array(two, pa.int32()), pa.array([str(v) for v in total[one, two]])], ["one", "two", "square"]
        )

    found = fit.select("x").mapInArrow(partial, "one int, two int, square string")
    out = np.zeros((width, width), object)
    for one, two, square in found.groupBy("one", "two").agg(F.sum(F.col("square").cast("decimal(38,0)"))).collect():
        out[one, two] = out[two, one] = int(square)
    return out


@dataclass(frozen=True)
class Whitening:
    """A fit: number of distinct vectors, their sums, and the components as columns with their variances."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    trace: float

    def apply(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Centred values ``n * x - S`` of whole-number vectors, and their whitened components (NaN without variance)."""
        centred = self.n * x - self.sums
        with np.errstate(divide="ignore", invalid="ignore"):
            flat = self.variances <= FLAT * max(self.trace, 1e-300)
            return centred, centred / self.n @ self.axes / np.where(flat, np.nan, np.sqrt(self.variances))


def fit_whitening(fit: DataFrame, width: int, components: int) -> Whitening:
    """The ``components`` directions of most variance of the distinct whole-number vectors ``x``."""
    sums = fit.select(F.posexplode("x")).groupBy("pos").agg(F.count("*"), F.sum(F.col("col").cast("decimal(38,0)"))).collect()
    n, total = sums[0][1], np.array([int(s) for _, _, s in sorted(sums)])
    squares = pair_squares(fit, n, total)
    alone = np.diag(squares)
    doubled = squares - alone[:, None] - alone[None, :]  # twice the cross products
    np.fill_diagonal(doubled, 2 * alone)
    covariance = np.array([[value / (2 * n**3) for value in row] for row in doubled], float)
    variances, axes = np.linalg.eigh(covariance)
    order = np.argsort(-variances, kind="stable")[:components]
    return Whitening(n, total, axes[:, order], variances[order], float(np.trace(covariance)))


def identity_error(fit: DataFrame, whitening: Whitening) -> float | None:
    """Largest entry by which the covariance of the whitened fit list differs from the identity."""
    width, count = whitening.axes.shape

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((count, count))
        for _, x in matrices(batches, "x", width):
            white = whitening.apply(x)[1]  # its mean is zero, as the centred values add up to it
            total += white.T @ white
        one, two = np.indices((count, count))
        yield pa.RecordBatch.from_arrays([pa.array(one.ravel()), pa.array(two.ravel()), pa.array(total.ravel())], ["one", "two", "product"])

    products = fit.select("x").mapInArrow(partial, "one long, two long, product double").groupBy("one", "two").agg(F.sum("product")).collect()
    errors = [abs(p / whitening.n - (i == j)) for i, j, p in products if p == p]
    return max(errors, default=None)


def whiten(embeddings: DataFrame, components: int) -> DataFrame:
    """``vec_id``, ``n``, ``deviation``, ``whitened`` and ``explained`` (an entry a component) and ``identity_error`` of every usable vector.

    ``n`` is the number of distinct vectors fitted on, ``deviation`` the vector's exact squared
    distance from their mean, times ``n`` squared. ``explained`` is a component's share of all variance.
    """
    rows = embeddings.select("vec_id", whole(F.col("embedding"), SCALE, F.lit(float(LARGEST))).alias("x"))
    kept, width = of_usual_length(rows, "x")
    key = embeddings.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {key}, n long, deviation long, whitened array<double>, explained array<double>, identity_error double"
    if not width:
        return embeddings.sparkSession.createDataFrame([], schema)
    fit = stored(kept.select("x").distinct(), "distinct-vectors")
    whitening = fit_whitening(fit, width, min(components, width))
    error = identity_error(fit, whitening)
    share = (whitening.variances / whitening.trace).tolist() if whitening.trace else [None] * len(whitening.variances)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in matrices(batches, "x", width):
            centred, white = whitening.apply(x)
            too_large = (centred.astype(float) ** 2).sum(axis=1) >= 2.0**63 * (1 - 1e-9)
            deviation = np.einsum("ij,ij->i", centred, centred)
            offsets = np.arange(len(x) + 1, dtype=np.int32) * white.shape[1]
            yield pa.RecordBatch.from_arrays([
                part.column("vec_id"), pa.array(np.full(len(x), whitening.n)), pa.array(deviation, mask=too_large),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(white.ravel(), from_pandas=True)),
                pa.array([share] * len(x), pa.list_(pa.float64())), pa.array([error] * len(x), pa.float64()),
            ], ["vec_id", "n", "deviation", "whitened", "explained", "identity_error"])

    return kept.mapInArrow(place, schema)


def whitening_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four leading whitened components of every vector in ``embeddings``, a row each."""
    found = whiten(read(spark, source_dir, "embeddings"), components=4)
    each = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "value")
    return found.select("vec_id", "n", "deviation", "identity_error", each).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "value.whitened", "value.explained", "identity_error"
    )
