"""How many patients will miss their appointment, per department and day of the newest month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators.stats import pooled_rates
from wardline.streaming.appointments import upsert_appointments_job

LEVELS = ["department_id", "visit_type", "wait_weeks"]
#: How many earlier appointments the rate of a wider group counts for.
WEIGHT = 200.0


def forecast_noshows(current: DataFrame) -> DataFrame:
    """Appointments and expected no-shows per department and day of the latest month in ``current`` appointments.

    Outcomes of earlier months alone are known. The rates differ by department, visit
    type and weeks of waiting, and add up to the numbers seen so far.
    """
    month = F.trunc("appointment_date", "month")
    newest = F.lit(current.agg(F.max(month)).first()[0]).cast("date")
    rows = current.withColumn("wait_weeks", F.floor(F.col("wait_days") / 7))
    rates = pooled_rates(rows, F.col("status") == "No Show", month < newest, LEVELS, WEIGHT)
    same = F.lit(True)
    for c in LEVELS:
        rates = rates.withColumnRenamed(c, f"_of_{c}")
        same &= F.col(c).eqNullSafe(F.col(f"_of_{c}"))
    return rows.where(month == newest).join(rates, same, "left").groupBy("department_id", F.to_date("appointment_date").alias("day")).agg(
        F.count(F.lit(1)).alias("appointments"), F.sum("rate").alias("expected_noshows"))


def forecast_daily_noshows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected no-shows of the newest month's days, so that schedulers know how far to overbook."""
    return forecast_noshows(upsert_appointments_job(spark, source_dir))
