"""Compression of embeddings into short codes, with an exact nearest-entry search that skips most entries.

Vectors become whole numbers and are cut into parts of equal length; every part position
has a codebook of its own. In each round every part is assigned to the nearest entry, and
each entry moves to the mean of its parts, rounded down. All sums are of whole numbers, so
the codes are the same in any order and on any number of machines.

The search relies on component sums. The squared distance of two parts is at least the
squared difference of their sums, divided by the number of dimensions. Entries are sorted by
sum, and the search expands outward from a part's own sum on both sides. It ends when the
nearer side's bound strictly exceeds the best distance; entries at an equal bound are still
compared, because ties go to the entry with the lower index.

Defined results: vectors that are null, empty or hold null or non-finite components are left
out, as are those that differ in length from most others or are shorter than the number of
parts. Where a length does not divide evenly, the first parts are one longer. Components far
beyond any embedding's (32,768 for parts of 8) count as that bound. Repeated ids give a row
each; null ids come last when the codebooks are started. With fewer vectors than entries the
codebooks are as short. Extra columns are ignored. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.common import read, stored
from wardline.llm.whitening import matrices, of_usual_length, whole

#: A component of 1 becomes this whole number.
SCALE = 4096
PARTS = 8
ENTRIES = 16
UPDATES = 6


def bounds(width: int, parts: int) -> np.ndarray:
    """Where each part begins, and the end of the last."""
    return np.concatenate([[0], np.cumsum([len(p) for p in np.array_split(np.arange(width), parts)])])


def nearest(values: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry to each row, the lower one of a tie, and the squared distance."""
    sums = entries.sum(axis=1)
    order = np.argsort(sums, kind="stable")
    sums, dimensions = sums[order], values.shape[1]
    own = values.sum(axis=1)
    right = np.searchsorted(sums, own)
    left = right - 1
    best = np.full(len(values), np.iinfo(np.int64).max // dimensions)
    index = np.full(len(values), len(entries))
    active = np.arange(len(values))
    far = np.iinfo(np.int64).max
    while len(active):
        l, r, s = left[active], right[active], own[active]
        gap_left = np.where(l >= 0, s - sums[np.maximum(l, 0)], far)
        gap_right = np.where(r < len(sums), sums[np.minimum(r, len(sums) - 1)] - s, far)
        gap = np.minimum(gap_left, gap_right)
        open_ = gap < far
        open_[open_] = gap[open_] ** 2 <= best[active[open_]] * dimensions
        go_left = (gap_left <= gap_right)[open_]
        active, l, r = active[open_], l[open_], r[open_]
        entry = order[np.where(go_left, l, r)]
        distance = ((values[active] - entries[entry]) ** 2).sum(axis=1)
        better = (distance < best[active]) | (distance == best[active]) & (entry < index[active])
        best[active[better]], index[active[better]] = distance[better], entry[better]
        left[active[go_left]] -= 1
        right[active[~go_left]] += 1
    return index, best


def assigned(x: np.ndarray, codebooks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The code of each vector (an index a part) and its squared error."""
    edges = bounds(x.shape[1], len(codebooks))
    found = [nearest(x[:, a:b], book) for a, b, book in zip(edges, edges[1:], codebooks)]
    return np.stack([index for index, _ in found], axis=1), sum(distance for _, distance in found)


def updated(vectors: DataFrame, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """The codebooks after one round: each entry the mean of the parts assigned to it, rounded down; unused ones as they are."""
    width = sum(book.shape[1] for book in codebooks)
    edges = bounds(width, len(codebooks))

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros((len(codebooks), len(codebooks[0])), np.int64)
        total = np.zeros((len(codebooks[0]), width), np.int64)
        for _, x in matrices(batches, "x", width):
            codes, _ = assigned(x, codebooks)
            for part, (a, b) in enumerate(zip(edges, edges[1:])):
                np.add.at(total[:, a:b], codes[:, part], x[:, a:b])
                count[part] += np.bincount(codes[:, part], minlength=len(count[part]))
        part, entry = np.nonzero(count)
        yield pa.RecordBatch.from_arrays([
            pa.array(part), pa.array(entry), pa.array(count[part, entry]),
            pa.array([total[e, edges[p]:edges[p + 1]].tolist() for p, e in zip(part, entry)], pa.list_(pa.int64())),
        ], ["part", "entry", "count", "total"])

    partials = vectors.select("x").mapInArrow(partial, "part long, entry long, count long, total array<long>")
    each = partials.select("part", "entry", "count", F.posexplode("total").alias("place", "value"))
    means = each.groupBy("part", "entry", "place").agg(F.sum("count"), F.sum("value")).collect()
    books = [book.copy() for book in codebooks]
    for part, entry, place, count, value in means:
        books[part][entry, place] = value // count
    return books


def digest(codebooks: list[np.ndarray]) -> str:
    """SHA-256 of all entries' numbers by part, entry and place, joined by commas."""
    return hashlib.sha256(",".join(str(v) for book in codebooks for v in book.ravel()).encode()).hexdigest()


def compress(embeddings: DataFrame) -> tuple[DataFrame, list[np.ndarray]]:
    """``vec_id``, ``label``, ``code`` (an entry's index a part) and ``error`` of every usable vector, and the codebooks."""
    widest = F.greatest(F.ceil(F.size("embedding") / PARTS), F.lit(1))
    bound = F.floor(F.lit(1 << 30) / widest).cast("double")  # so that squared sums stay within 64 bits
    rows = embeddings.select("vec_id", "label", whole(F.col("embedding"), SCALE, bound).alias("x"))
    kept, width = of_usual_length(rows, "x")
    types = {f.name: f.dataType.simpleString() for f in embeddings.schema}
    schema = f"vec_id {types['vec_id']}, label {types['label']}, code array<long>, error long"
    if width < PARTS:
        return embeddings.sparkSession.createDataFrame([], schema), []
    vectors = stored(kept, "whole-number-vectors")
    start = np.array([r["x"] for r in vectors.orderBy(F.asc_nulls_last("vec_id"), "x").limit(ENTRIES).collect()])
    edges = bounds(width, PARTS)
    codebooks = [start[:, a:b] for a, b in zip(edges, edges[1:])]
    for _ in range(UPDATES):
        codebooks = updated(vectors, codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in matrices(batches, "x", width):
            codes, error = assigned(x, codebooks)
            offsets = pa.array(np.arange(len(x) + 1, dtype=np.int32) * PARTS)
            yield pa.RecordBatch.from_arrays(
                [part.column("vec_id"), part.column("label"), pa.ListArray.from_arrays(offsets, pa.array(codes.ravel())), pa.array(error)],
                ["vec_id", "label", "code", "error"],
            )

    return vectors.mapInArrow(encode, schema), codebooks


def vector_codes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The code of every vector in ``embeddings``, with its error and that of its label."""
    codes, codebooks = compress(read(spark, source_dir, "embeddings"))
    codes = stored(codes, "vector-codes")
    # Labels are many times fewer than vectors; Spark broadcasts their sums if they are small, else splits frequent labels.
    of_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    hexadecimal = F.concat_ws("", F.transform("code", lambda i: F.lpad(F.lower(F.hex(i)), 2, "0")))
    return codes.join(of_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", hexadecimal.alias("code"), "error", "label_error", F.lit(digest(codebooks)).alias("codebooks_sha256")
    )
