"""Generic table shapes: cross-tabulations, long forms and top-k with positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline import session


def with_levels(df: DataFrame, levels_of: DataFrame, col: str) -> DataFrame:
    """Add ``levels`` to every row: the distinct non-null values of ``levels_of.col`` in order."""
    levels = levels_of.agg(F.sort_array(F.collect_set(col)).alias("levels"))
    return df.crossJoin(F.broadcast(levels))  # one row


def crosstab_long(df: DataFrame, row: str, col: str, value_name: str = "count") -> DataFrame:
    """Counts of every (row, col) pair of observed values, zero-filled, in long form.

    The input is read once into pair counts, which are stored. Every observed row
    value is then expanded over the observed column values and joined with them.
    """
    pairs = session.materialize(
        df.where(F.col(row).isNotNull() & F.col(col).isNotNull())
        .groupBy(row, col).agg(F.count(F.lit(1)).alias("_n"))
    )
    cells = with_levels(pairs.select(row).distinct(), pairs, col).select(row, F.explode("levels").alias(col))
    return cells.join(pairs, [row, col], "left").select(
        row, col, F.coalesce("_n", F.lit(0)).cast("bigint").alias(value_name)
    )


def with_position(df: DataFrame, order: list[Column], name: str = "position", by: list[str] | None = None) -> DataFrame:
    """Number rows 1, 2, ... in ``order`` (within ``by`` groups when given).

    Meant for aggregated results (one row per group), not for raw facts.
    """
    w = Window.partitionBy(*(by or [])).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int"))


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered from 1 (Spark plans this as a take-ordered)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def filter_computed(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on columns that ``df`` computes, evaluating each computation once.

    Catalyst normally pushes a filter below the projection that computes its
    columns by copying the computing expressions into the filter, so costly
    expressions (date parsing, regular expressions) run twice and the
    generated code can exceed the JVM method limit. A non-deterministic column
    in the projection keeps the filter above it.
    """
    marked = df.withColumn("_keep_above", F.rand(0))
    return marked.where(condition & (F.col("_keep_above") >= 0)).drop("_keep_above")
