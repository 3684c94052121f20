"""Near-duplicate embeddings: all vectors of one label linked by a high cosine, found exactly.

Unit vectors with a high cosine have a small squared distance. A fixed random
rotation spreads it evenly, and the rotated vectors are split into blocks of few
dimensions. Two close vectors are then close in at least one block, within the
share of the squared distance that is proportional to the block's dimensions.
Each block is range-joined on its own: vectors meet in cells along the block's
first axis, a vector near the upper end of its cell also as a guest in the next.
Within a cell the distances of the block select candidates, whose cosine is then
computed exactly in double precision. A pair counts in the first block that
selects it, so the union of the blocks holds each pair once.

Tasks return the number of links per vector and links to one vector per local
group, never the pairs, so dense groups stay linear in what they write. Equal
vectors are one row with a weight. Crowded cells are split into tiles that are
compared pairwise in separate tasks.

Defined results: null, empty and zero vectors, vectors with null or non-finite
components and vectors with a null label link with nothing and stay. Vectors of
different length never link. Repeated ids count as separate vectors. Extra columns
are ignored. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.common import read, stored
from wardline.llm.components import components

BLOCK_DIMENSIONS = 16
#: Width of a cell in units of the block's search radius.
CELL = 3.0
#: Vectors of one tile.
TILE = 2000


@lru_cache(maxsize=8)
def rotation(dimensions: int) -> np.ndarray:
    """A fixed random rotation."""
    return np.linalg.qr(np.random.default_rng(11).standard_normal((dimensions, dimensions)))[0]


def budgets(dimensions: int, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """First dimension of each block, and each block's part of the largest squared distance (with room for rounding)."""
    starts = np.arange(0, dimensions, BLOCK_DIMENSIONS)
    share = np.diff(np.append(starts, dimensions)) / dimensions
    return starts, 2 * (1 - cosine) * share * (1 + 1e-9) + 1e-12


def rotated(raw: np.ndarray) -> np.ndarray:
    """Unit vectors in double precision, rotated."""
    x = raw.astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True) @ rotation(x.shape[1])


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and one that is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def in_cells(nodes: DataFrame, cosine: float) -> DataFrame:
    """A row per block and vector, and one more per block where the vector is a guest in the next cell."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.array(batch.column("length"))
            for n in np.unique(lengths):
                part = batch.filter(pa.array(lengths == n))
                raw = np.array(part.column("vector").flatten()).reshape(-1, n)
                x = rotated(raw)
                packed = pa.array([v.tobytes() for v in raw.astype(np.float64)], pa.binary())
                for block, (first, budget) in enumerate(zip(*budgets(n, cosine))):
                    radius = np.sqrt(budget)
                    at = x[:, first] / (CELL * radius)
                    cell = np.floor(at).astype(np.int64)
                    guests = np.flatnonzero(at - cell >= 1 - 1.001 / CELL)
                    for rows, shift in ((np.arange(len(x)), 0), (guests, 1)):
                        kept = part.select(["label", "length", "node", "weight"]).take(pa.array(rows))
                        yield pa.RecordBatch.from_arrays(
                            [*kept.columns, packed.take(pa.array(rows)), pa.array(np.full(len(rows), block)),
                             pa.array(cell[rows] + shift), pa.array(np.full(len(rows), shift == 1))],
                            ["label", "length", "node", "weight", "vector", "block", "cell", "guest"],
                        )

    label = nodes.schema["label"].dataType.simpleString()
    return nodes.mapInArrow(
        place, f"label {label}, length int, node long, weight long, vector binary, block long, cell long, guest boolean"
    )


def local_roots(count: int, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """The smallest row that each row is connected with through the pairs (``one``, ``two``)."""
    root = np.arange(count)
    while True:
        low = np.minimum(root[one], root[two])
        after = root.copy()
        np.minimum.at(after, one, low)
        np.minimum.at(after, two, low)
        after = after[after]
        if (after == root).all():
            return root
        root = after


def compare(group: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Links within one tile or between two: per vector its number of links and one vector of its local group."""
    group = group.sort_values("node", ignore_index=True)
    raw = np.array([np.frombuffer(v) for v in group["vector"]])
    x = rotated(raw)
    starts, budget = budgets(x.shape[1], cosine)
    block = int(group["block"].iloc[0])
    part = x[:, starts[block]:starts[block] + BLOCK_DIMENSIONS]
    length = (part**2).sum(axis=1)
    tile, guest, weight, node = (group[c].to_numpy() for c in ("tile", "guest", "weight", "node"))
    across = group["one"].iloc[0] != group["two"].iloc[0]
    ones, twos = [], []
    for at in range(0, len(x), 256):
        rows = np.arange(at, min(at + 256, len(x)))
        apart = length[rows, None] + length[None, at:] - 2 * part[rows] @ part[at:].T
        i, j = np.nonzero(apart <= budget[block] + 1e-7)
        i, j = i + at, j + at
        fits = (i < j) & ~(guest[i] & guest[j]) & (node[i] != node[j])
        if across:
            fits &= tile[i] != tile[j]
        i, j = i[fits], j[fits]
        for k in range(0, len(i), 20_000):
            a, b = i[k:k + 20_000], j[k:k + 20_000]
            within = np.add.reduceat((x[a] - x[b]) ** 2, starts, axis=1) <= budget
            first_here = within[:, block] & ~within[:, :block].any(axis=1)
            a, b = a[first_here], b[first_here]
            dots = np.einsum("ij,ij->i", raw[a], raw[b])
            lengths = np.sqrt(np.einsum("ij,ij->i", raw[a], raw[a])) * np.sqrt(np.einsum("ij,ij->i", raw[b], raw[b]))
            linked = dots >= cosine * lengths
            ones.append(a[linked])
            twos.append(b[linked])
    one, two = (np.concatenate(v) if v else np.zeros(0, np.int64) for v in (ones, twos))
    links = np.bincount(one, weight[two], len(x)) + np.bincount(two, weight[one], len(x))
    root = local_roots(len(x), one, two)
    some = links > 0
    return pd.DataFrame({"node": node[some], "links": links[some].astype(np.int64), "root": node[root[some]]})


def near_duplicates(embeddings: DataFrame, cosine: float = 0.98) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` (smallest id reachable by links, itself included) and ``kept`` of every row."""
    rows = embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"), "label", F.col("embedding").alias("vector"),
        (F.col("label").isNotNull() & usable(F.col("embedding"))).alias("usable"),
    )
    nodes = stored(
        rows.where("usable and vec_id is not null").groupBy("label", "vector")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("weight")).withColumn("length", F.size("vector")),
        "embedding-nodes",
    )
    cells = stored(in_cells(nodes, cosine), "embedding-cells")
    key = ["label", "length", "block", "cell"]
    tiles = cells.groupBy(*key).agg(F.ceil(F.count("*") / TILE).alias("tiles"))
    tile = F.pmod(F.xxhash64("node"), F.col("tiles")).alias("tile")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)).alias("other")
    met = cells.join(tiles, key).select(*key, "node", "weight", "vector", "guest", tile, other).select(
        "*", F.least("tile", "other").alias("one"), F.greatest("tile", "other").alias("two")
    ).drop("other")
    pairs = [F.col(c).alias(f"by_{c}") for c in (*key, "one", "two")]
    found = stored(
        met.groupBy(*pairs).applyInPandas(lambda g: compare(g, cosine), "node long, links long, root long"), "embedding-links"
    )
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = components(found.select("node", "root"))

    copies = nodes.select(F.col("label").alias("of_label"), F.col("vector").alias("of_vector"), "node", "weight")
    own = F.col("usable") & (F.col("label") == F.col("of_label")) & (F.col("vector") == F.col("of_vector"))
    placed = (
        rows.join(copies, own, "left").drop("label", "vector", "of_label", "of_vector")
        .join(counts.withColumnRenamed("node", "counted"), F.col("node") == F.col("counted"), "left")
        .join(groups.withColumnRenamed("node", "grouped"), F.col("node") == F.col("grouped"), "left")
    )
    others = F.coalesce(F.col("links"), F.lit(0)) + F.coalesce(F.col("weight") - 1, F.lit(0))
    component = F.coalesce("component", "node", "vec_id")
    return placed.select(
        "vec_id", others.cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )


def embedding_dedup_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups over every vector in ``embeddings``."""
    return near_duplicates(read(spark, source_dir, "embeddings"))
