"""Statistics over grouped or whole tables: quantiles, box plots, histograms,
correlations and composite z-scores.

All are aggregates that return long tables. Exact quantiles (linear interpolation
between order statistics) are found by rank over value counts in range partitions, so
no task holds all values of a group, however many distinct ones there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline import session

QUARTILES = [0.25, 0.5, 0.75]


def value_counts(df: DataFrame, col: str, keys: list[str] | None = None) -> DataFrame:
    """Rows (``_n``) per keys and value (``_v``) of a non-null column, stored once for the steps that read it.

    One pass over the input. The result is in range partitions by keys and value,
    and ``_part`` numbers them in this order.
    """
    keys = keys or []
    counts = (
        df.where(F.col(col).isNotNull())
        .groupBy(*keys, F.col(col).cast("double").alias("_v"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return session.materialize(counts.repartitionByRange(*keys, "_v").withColumn("_part", F.spark_partition_id()))


def exact_quantiles(counts: DataFrame, keys: list[str], shares: list[float]) -> DataFrame:
    """Per group of :func:`value_counts`: the keys and ``quantiles``, one for each of ``shares``, linearly interpolated.

    A value's rank is the number of rows in earlier partitions plus those before it
    in its own; each quantile then needs the two values around its rank.
    """
    parts = counts.groupBy(*keys, "_part").agg(F.sum("_n").alias("_size"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per group and partition.
    offsets = parts.select(
        *(F.col(k).alias(f"_of_{k}") for k in keys), F.col("_part").alias("_of_part"),
        F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"), F.sum("_size").over(Window.partitionBy(*keys)).alias("_total"))
    same = F.col("_part") == F.col("_of_part")
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"_of_{k}"))
    inside = F.sum("_n").over(Window.partitionBy(*keys, "_part").orderBy("_v"))
    ranked = counts.withColumn("_end", inside).join(offsets, same).withColumn("_end", F.col("_end") + F.col("_offset"))

    def value_at(rank: Column) -> Column:
        return F.max(F.when((F.col("_end") - F.col("_n") <= rank) & (rank < F.col("_end")), F.col("_v")))

    values, last = [], F.col("_total") - 1
    for share in shares:
        low = F.floor(last * share)
        fraction = F.max(last * share - low)
        lower, upper = value_at(low), value_at(F.least(low + 1, last))
        values.append(F.when(lower == upper, lower).otherwise(lower + (upper - lower) * fraction))
    return ranked.groupBy(*keys).agg(F.array(*values).alias("quantiles"))


def described(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Per group of :func:`value_counts`: n, mean, sample deviation, min, quartiles and max.

    The deviation is taken from squared distances to the mean, so it keeps its digits for large values.
    """
    n = F.sum("_n")
    found = counts.groupBy(*keys).agg(
        n.cast("bigint").alias("n"), (F.sum(F.col("_v") * F.col("_n")) / n).alias("mean"), F.min("_v").alias("min"), F.max("_v").alias("max"))
    means = found.select(*(F.col(k).alias(f"_of_{k}") for k in keys), F.col("mean").alias("_mean"))
    quartiles = exact_quantiles(counts, keys, QUARTILES).select(*(F.col(k).alias(f"_of_{k}") for k in keys), "quantiles")
    same = F.lit(True)
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"_of_{k}"))
    squares = F.sum(F.col("_n") * (F.col("_v") - F.col("_mean")) ** 2)
    spread = counts.join(means, same).groupBy(*keys).agg(
        F.when(n >= 2, F.sqrt(squares / F.greatest(n - 1, F.lit(1)))).alias("std")).select(*(F.col(k).alias(f"_of_{k}") for k in keys), "std")
    q = F.col("quantiles")
    of = [f"_of_{k}" for k in keys]
    return found.join(spread, same).drop(*of).join(quartiles, same).select(
        *keys, "n", "mean", "std", "min", q[0].alias("q1"), q[1].alias("median"), q[2].alias("q3"), "max")


def summary_stats(df: DataFrame, col: str) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles (linear interpolation) and max of a column, in one row."""
    found = described(value_counts(df, col), [])
    return df.sparkSession.range(1).join(found, F.lit(True), "left").drop("id").withColumn("n", F.coalesce("n", F.lit(0).cast("bigint")))


def box_stats(df: DataFrame, col: str, keys: list[str]) -> DataFrame:
    """Per group: n, mean, median, quartiles, Tukey whiskers (1.5 IQR) and outlier count.

    The input is read once into per-value counts; whiskers and outliers are found
    against the group's fences.
    """
    counts = value_counts(df, col, keys)
    q = F.col("quantiles")
    quart = counts.groupBy(*keys).agg(
        F.sum("_n").alias("n"), (F.sum(F.col("_v") * F.col("_n")) / F.sum("_n")).alias("mean")
    ).join(exact_quantiles(counts, keys, QUARTILES), keys).select(
        *keys, "n", "mean", q[1].alias("median"), q[0].alias("q1"), q[2].alias("q3"))
    fences = quart.select(
        *keys,
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lo"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hi"),
    )
    within = counts.join(fences, keys, "inner").groupBy(*keys).agg(
        F.min(F.when(F.col("_v") >= F.col("_lo"), F.col("_v"))).alias("whisker_low"),
        F.max(F.when(F.col("_v") <= F.col("_hi"), F.col("_v"))).alias("whisker_high"),
    )
    outliers = counts.join(within, keys, "inner").groupBy(*keys).agg(
        F.sum(F.when((F.col("_v") < F.col("whisker_low")) | (F.col("_v") > F.col("whisker_high")), F.col("_n"))
              .otherwise(F.lit(0))).alias("outliers")
    )
    return quart.join(within, keys, "left").join(outliers, keys, "left")


def histogram(df: DataFrame, col: str, bins: int = 30) -> DataFrame:
    """Equal-width bins from min to max (last bin closed); empty bins kept.

    The input is read once into per-value counts; the range (two numbers) and the
    bin counts come from those. The bin list is generated from the range, so its
    size is the bin count, never the data size.
    """
    counts = value_counts(df, col)
    lo, hi = counts.agg(F.min("_v"), F.max("_v")).first()
    spark = df.sparkSession
    if lo is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, count bigint")
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    edge = lambda i: F.lit(lo) + i * F.lit(width)
    edges = spark.range(bins).select(
        F.col("id").cast("int").alias("bin"), edge(F.col("id")).alias("lower"), edge(F.col("id") + 1).alias("upper"),
    )
    # The quotient may be off by rounding; the edges as printed decide.
    guess = F.floor((F.col("_v") - F.lit(lo)) / F.lit(width))
    exact = (F.when(F.col("_v") < edge(guess), guess - 1).when(F.col("_v") >= edge(guess + 1), guess + 1).otherwise(guess))
    per_bin = (
        counts.select(F.greatest(F.least(exact, F.lit(bins - 1)), F.lit(0)).cast("int").alias("bin"), "_n")
        .groupBy("bin")
        .agg(F.sum("_n").alias("count"))
    )
    return edges.join(per_bin, "bin", "left").select(
        "bin", "lower", "upper", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")
    )


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pairwise-complete Pearson correlation for every ordered pair, as a long (x, y, corr) table.

    One pass keeps a row of co-moments per task, whatever the number of rows, so it
    runs on raw facts as on department tables. Null when a pair has fewer than two
    complete rows or no spread among them.
    """
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    entries = []
    for a, b in pairs:
        x, y = F.col(a).cast("double"), F.col(b).cast("double")
        both = x.isNotNull() & y.isNotNull()
        spread = F.stddev_samp(F.when(both, x)) * F.stddev_samp(F.when(both, y))
        r = F.when((F.count_if(both) >= 2) & (spread > 0), F.try_divide(F.covar_samp(x, y), spread))
        entries.append(F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), r.alias("r")))
    moments = df.agg(F.array(*entries).alias("pairs")).select(F.explode("pairs").alias("p")).select("p.*")
    clamped = F.when(F.col("r").isNotNull(),
                     F.when(F.col("x") == F.col("y"), F.lit(1.0))
                     .otherwise(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("r")))))
    upper = moments.select("x", "y", clamped.alias("corr"))
    mirrored = upper.where(F.col("x") != F.col("y")).select(F.col("y").alias("x"), F.col("x").alias("y"), "corr")
    return upper.unionByName(mirrored)


def zscore_parameters(df: DataFrame, cols: list[str]) -> dict[str, tuple[float, float]]:
    """Mean and sample deviation per column, for columns with at least two values and a non-zero deviation.

    Collects one row of 3 × len(cols) numbers to the driver.
    """
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_samp(c).alias(f"s_{c}"), F.count(c).alias(f"n_{c}")]
    row = df.agg(*aggs).first()
    params = {}
    for c in cols:
        n, s = row[f"n_{c}"], row[f"s_{c}"]
        if n is not None and n >= 2 and s is not None and s > 0:
            params[c] = (float(row[f"m_{c}"]), float(s))
    return params


def composite_zscore(df: DataFrame, cols: list[str], name: str = "composite_strain_score") -> DataFrame:
    """Add the row mean of the non-null sample z-scores of ``cols``; null if none.

    Columns with fewer than two values or no spread are skipped.
    """
    params = zscore_parameters(df, cols)
    if not params:
        return df.withColumn(name, F.lit(None).cast("double"))
    zs = [(F.col(c) - F.lit(m)) / F.lit(s) for c, (m, s) in params.items()]
    total = None
    count = None
    for z in zs:
        zv = F.coalesce(z, F.lit(0.0))
        zn = F.when(z.isNotNull(), F.lit(1)).otherwise(F.lit(0))
        total = zv if total is None else total + zv
        count = zn if count is None else count + zn
    return df.withColumn(name, F.when(count > 0, total / count))


def value_shares(df: DataFrame, col: str, scale: float = 100.0) -> DataFrame:
    """Frequencies of ``col`` with their share of all non-null rows (in percent by default).

    The total is summed over the grouped counts (one row per distinct value), not
    over the input rows, so the input is read once.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("count"))
    return counts.select(col, "count", (F.lit(scale) * F.col("count") / grand_total("count")).alias("pct"))


def grand_total(col: str) -> Column:
    """Sum of ``col`` over every row of an aggregated result (one row per group)."""
    from pyspark.sql import Window

    return F.sum(col).over(Window.partitionBy())


def pooled_rates(rows: DataFrame, event: Column, known: Column, levels: list[str], weight: float) -> DataFrame:
    """``rate`` of ``event`` per combination of ``levels`` in ``rows``, learned from the ``known`` rows alone.

    Each combination leans on the rate of the one without its last level, as if that
    had been seen ``weight`` times, so rare and new combinations get a sound rate too.
    """
    cells = rows.groupBy(*levels).agg(
        F.sum(F.when(known, 1).otherwise(0)).alias("_n"), F.sum(F.when(known & event, 1).otherwise(0)).alias("_k"))
    # From here on there is one row per combination.
    rate = F.lit(0.0)
    for depth in range(len(levels) + 1):
        group = Window.partitionBy(*levels[:depth])
        cells = cells.withColumn("rate", (F.sum("_k").over(group) + weight * rate) / (F.sum("_n").over(group) + F.lit(weight)))
        rate = F.col("rate")
    return cells.select(*levels, "rate")
