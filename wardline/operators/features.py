"""Feature preparation shared by the models: split, scaling, indicators and class weights.

Fitted state (means, deviations, levels, class counts) is a handful of numbers
per feature; it is brought to the driver and written into the transformation
as literals, so applying it is a plain projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions import flag
from wardline.operators.tables import with_levels

SPLIT_SEED = 42
TEST_SHARE = 0.2


def hash_unit(key: Column | str, seed: int = SPLIT_SEED) -> Column:
    """A value in [0, 1) that depends only on ``seed`` and the key: the first 32 bits of md5("seed:key")."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(float(2**32))


def split_label(key: Column | str, seed: int = SPLIT_SEED, test_share: float = TEST_SHARE) -> Column:
    """'test' for about ``test_share`` of the keys, else 'train'; the same key always lands on the same side."""
    return F.when(hash_unit(key, seed) < F.lit(test_share), F.lit("test")).otherwise(F.lit("train"))


def train_test_split(df: DataFrame, key: str, seed: int = SPLIT_SEED, test_share: float = TEST_SHARE) -> DataFrame:
    """Add a ``split`` column ('train' or 'test') assigned by key, independent of row order and partitioning."""
    return df.withColumn("split", split_label(key, seed, test_share))


def scaling_parameters(df: DataFrame, cols: list[str]) -> dict[str, tuple[float, float]]:
    """Mean and population deviation of each column (one aggregate, one row to the driver)."""
    row = df.agg(*[x for c in cols for x in (F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}"))]).first()
    return {c: (float(row[f"m_{c}"] or 0.0), float(row[f"s_{c}"] or 0.0)) for c in cols}


def scaled(col: str, mean: float, std: float) -> Column:
    """(x - mean) / std, or 0 for a column without spread."""
    if std == 0.0:
        return F.when(F.col(col).isNotNull(), F.lit(0.0))
    return (F.col(col) - F.lit(mean)) / F.lit(std)


def standard_scale(df: DataFrame, cols: list[str], params: dict[str, tuple[float, float]] | None = None) -> DataFrame:
    """Replace ``cols`` by their population z-scores (fitted on ``df`` unless ``params`` are given)."""
    p = params or scaling_parameters(df, cols)
    return df.withColumns({c: scaled(c, *p[c]) for c in cols})


def scaling_sql(cols: list[str], params: dict[str, tuple[float, float]]) -> str:
    """The fitted scaling as a SQL statement for ``SQLTransformer``, so it saves with a pipeline."""
    exprs = []
    for c in cols:
        mean, std = params[c]
        expr = f"CAST(0.0 AS DOUBLE)" if std == 0.0 else f"(`{c}` - ({mean!r})) / ({std!r})"
        exprs.append(f"{expr} AS `{c}__scaled`")
    return "SELECT *, " + ", ".join(exprs) + " FROM __THIS__"


def dummy_encode_long(df: DataFrame, key: str, col: str) -> DataFrame:
    """One row per (key, level) with a 0/1 indicator, the first sorted level dropped."""
    kept = F.explode(F.slice("levels", F.lit(2), F.greatest(F.size("levels") - 1, F.lit(0))))
    rows = with_levels(df.select(key, col), df, col).select(key, col, kept.alias("level"))
    return rows.select(key, "level", flag(F.col(col) == F.col("level")).alias("indicator"))


def class_weights(df: DataFrame, label: str) -> DataFrame:
    """Per class present: row count and balanced weight n / (classes x class rows)."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    from pyspark.sql import Window

    whole = Window.partitionBy()
    weight = F.sum("rows").over(whole) / (F.count(F.lit(1)).over(whole) * F.col("rows"))
    return counts.select(label, "rows", weight.cast("double").alias("weight"))


def with_class_weight(df: DataFrame, label: str, weight_col: str = "weight") -> DataFrame:
    """Add balanced class weights; the per-class weights are two numbers brought to the driver."""
    weights = {r[label]: r["weight"] for r in class_weights(df, label).collect()}
    expr = None
    for cls, w in weights.items():
        cond = F.col(label) == F.lit(cls)
        expr = F.when(cond, F.lit(w)) if expr is None else expr.when(cond, F.lit(w))
    return df.withColumn(weight_col, expr if expr is not None else F.lit(1.0))
