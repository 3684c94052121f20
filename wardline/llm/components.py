"""Connected components of a graph given as links, found by joins and aggregates alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it is linked with, directly or not) of all linked nodes.

    ``links`` has two columns of one integer type. In every round, each node first
    hands its larger neighbours, then its smaller ones, to the smallest neighbour it
    knows, until only stars remain. Long chains shrink by a constant factor a round.
    Links of a node with itself and links with null are ignored.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = stored(
        links.where(a != b).select(F.least(a, b).alias("low"), F.greatest(a, b).alias("high")).distinct(), "links"
    )
    before = None
    while (now := _state(edges)) != before:
        before = now
        both = edges.union(edges.select("high", "low")).toDF("node", "other")
        nearest = both.groupBy("node").agg(F.min("other").alias("least"))
        nearest = nearest.select(F.col("node").alias("of"), F.least("node", "least").alias("least"))
        upward = edges.join(nearest, F.col("low") == F.col("of")).select(F.col("least").alias("low"), "high").distinct()

        lowest = upward.groupBy("high").agg(F.min("low").alias("least")).withColumnRenamed("high", "of")
        rest = upward.join(lowest, F.col("high") == F.col("of")).where("low != least").select("least", "low")
        edges = stored(lowest.select("least", "of").union(rest).toDF("low", "high").distinct(), "links")
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )


def _state(edges: DataFrame) -> tuple:
    """A fingerprint that changes when the set of edges does."""
    mixed = F.xxhash64("low", "high").cast("decimal(20,0)")
    return tuple(edges.agg(F.count("*"), F.sum(mixed)).first())
