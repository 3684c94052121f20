"""How soon open cases will end, learned from ended and open ones alike: a life table with partial pooling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A group's own daily rates weigh as much as those of all groups once this many of its cases were at risk.
POOLING = 50


def chance_within(cases: DataFrame, group: str, days: int) -> DataFrame:
    """``group``, ``day`` and ``chance``: how likely a case that is open on that day of its life ends within ``days`` days.

    ``cases`` has ``group``, ``day`` (whole days observed) and ``ended`` (0 while open). An open case is
    at risk on every day it was seen through, and for half of its last one.
    """
    counts = cases.groupBy(F.col(group).alias("_of"), F.col("day").alias("_on")).agg(
        F.sum("ended").alias("ended"), (F.count(F.lit(1)) - F.sum("ended")).alias("open"))
    # From here on there is a row per group and day.
    grid = counts.groupBy(F.col("_of").alias(group)).agg(F.max("_on").alias("last")).select(group, F.explode(F.sequence(F.lit(0), "last")).alias("day"))
    met = grid.join(counts, F.col(group).eqNullSafe(F.col("_of")) & (F.col("day") == F.col("_on")), "left").fillna(0, ["ended", "open"])
    from_day_on = Window.partitionBy(group).orderBy(F.desc("day"))
    at_risk = F.sum(F.col("ended") + F.col("open")).over(from_day_on) - F.col("open") / 2
    met = met.withColumn("at_risk", at_risk)
    every = Window.partitionBy("day")
    usual = F.coalesce(F.try_divide(F.sum("ended").over(every), F.sum("at_risk").over(every)), F.lit(0.0))
    rate = (F.col("ended") + POOLING * F.col("usual")) / (F.col("at_risk") + POOLING)
    coming = Window.partitionBy(group).orderBy("day").rowsBetween(0, days - 1)
    staying = F.exp(F.sum(F.log(1 - F.least(F.col("rate"), F.lit(1 - 1e-9)))).over(coming))
    return met.withColumn("usual", usual).withColumn("rate", rate).select(group, "day", (1 - staying).alias("chance"))
