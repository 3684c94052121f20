"""Jobs on single workflow tasks: which open ones will be done soon, and which type spellings mean the same."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions import flag, strip_ws
from wardline.operators.spellings import propose_labels
from wardline.operators.survival import chance_within
from wardline.plans import common

AS_OF = dt.datetime(2024, 11, 15)
DAYS_AHEAD = 3


def forecast_open_tasks(tasks: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The tasks open at ``as_of`` with their chance of being completed within three days.

    Nothing that happens from ``as_of`` on is known: tasks still open then count as
    unfinished so far. The chance follows from a task's type and age.
    """
    now = F.lit(as_of).cast("timestamp_ntz")
    dated = tasks.where(F.col("created_date").isNotNull() & F.col("completed_date").isNotNull() & (F.col("created_date") < now))
    days = lambda end: F.greatest(F.floor(F.timestamp_diff("SECOND", F.col("created_date"), end) / 86_400), F.lit(0)).cast("int")
    cases = dated.select("task_type", days(F.least("completed_date", now)).alias("day"), flag(F.col("completed_date") < now).alias("ended"))
    chances = chance_within(cases, "task_type", DAYS_AHEAD).withColumnRenamed("task_type", "of")
    waiting = dated.where(F.col("completed_date") >= now).withColumn("days_open", days(now).cast("bigint"))
    same = F.col("task_type").eqNullSafe(F.col("of")) & (F.col("days_open") == F.col("day"))
    return waiting.join(chances, same, "left").select(
        "task_id", "department_id", "task_type", "days_open", F.coalesce("chance", F.lit(0.0)).alias("finish_probability"))


def forecast_open_tasks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open tasks with their chance of being done within three days, so that staff chase those likely to stall."""
    return forecast_open_tasks(common.clean_tasks(spark, source_dir))


def propose_task_aliases_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spellings of task types with the label each might belong to, for extending the alias map."""
    return propose_labels(common.raw(spark, source_dir, "workflow_tasks"), F.lower(strip_ws("task_type")), "system_used")
