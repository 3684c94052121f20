"""Appointment current state (batch merges and a stream) and daily on-time appointment counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline import session
from wardline.operators import cleaning, history
from wardline.plans import common, sql_text
from wardline.sources.raw import RAW_SCHEMAS
from wardline.sources.state import append_new, read_appended
from wardline.streaming.common import checkpoint_location, latest, read_loads, run_until_caught_up

#: What is kept of an on-time appointment.
ON_TIME = T.StructType([
    T.StructField("department_id", T.StringType()), T.StructField("day", T.DateType()),
    T.StructField("appointment_id", T.StringType()), T.StructField("ingested_at", T.TimestampNTZType()),
])

# A row counts for its day only if loaded within this many days of the day's start.
ALLOWED_LATENESS_DAYS = 30


def versions_path(spark: SparkSession, source_dir: str, name: str = "appointment_versions") -> str:
    """Where all loaded versions of appointments are kept; batch merges and the stream have a table each."""
    return session.output_path(spark, source_dir, name)


def current_state(spark: SparkSession, path: str) -> DataFrame:
    """One row per appointment id: the latest of the versions appended at ``path``."""
    schema = cleaning.clean_appointments(spark.createDataFrame([], RAW_SCHEMAS["appointments"])).schema
    return latest_appointments(read_appended(spark, path, schema))


def latest_appointments(rows: DataFrame) -> DataFrame:
    """The cleaned row with the latest load time per appointment id; ties go to the greatest status."""
    return latest(rows, "appointment_id", ["ingested_at", "status"])


def merge_load(path: str, raw_load: DataFrame) -> None:
    """Clean one load and append what is new in it; rows that cleaning drops never enter."""
    append_new(cleaning.clean_appointments(raw_load), path)


def upsert_appointments_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the appointment load into the current-state table and return the table.

    Re-running with the same load leaves the table unchanged.
    """
    path = versions_path(spark, source_dir)
    merge_load(path, common.raw(spark, source_dir, "appointments"))
    return current_state(spark, path)


def stream_appointment_current_state_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep the current-state table up to date from the stream of appointment loads.

    Each micro-batch is merged with :func:`merge_load`; the merge is idempotent,
    so a batch replayed after a failure changes nothing.
    """
    path = versions_path(spark, source_dir, "streams/appointment_versions")
    writer = (
        read_loads(spark, source_dir, "appointments").writeStream.foreachBatch(lambda batch, epoch: merge_load(path, batch))
        .option("checkpointLocation", checkpoint_location(spark, source_dir, "appointment_current_state"))
    )
    run_until_caught_up(writer)
    return current_state(spark, path)


def patient_monthly_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Appointments and no-shows per patient and month, with those of all earlier months, kept up from load to load.

    A run reads the appointments loaded since the last one and appends what they
    change: new versions, and the versions they replace in whatever month those
    counted. Months that no load touches are never written again.
    """
    path = session.output_path(spark, source_dir, "appointment_changes")
    schema = T.StructType([
        *cleaning.clean_appointments(spark.createDataFrame([], RAW_SCHEMAS["appointments"])).select(*history.CHANGE_COLUMNS).schema,
        T.StructField("change", T.IntegerType())])
    changes = read_appended(spark, path, schema)
    latest_load = changes.agg(F.max("ingested_at")).first()[0]
    raw = common.raw(spark, source_dir, "appointments")
    new = raw if latest_load is None else raw.where(F.col("ingested_at") >= F.lit(latest_load))
    history.version_changes(cleaning.clean_appointments(new), changes).write.mode("append").parquet(path)
    return history.monthly_history(read_appended(spark, path, schema))


def with_day_and_lateness(cleaned: DataFrame, lateness_days: int = ALLOWED_LATENESS_DAYS) -> DataFrame:
    """Add the appointment's calendar ``day`` and ``late``: loaded more than ``lateness_days`` after the day began."""
    day = F.to_date("appointment_date")
    deadline = F.timestamp_add("DAY", F.lit(lateness_days), day.cast("timestamp_ntz"))
    return cleaned.withColumn("day", day).withColumn("late", F.col("ingested_at") > deadline)


def daily_counts_root(spark: SparkSession, source_dir: str) -> str:
    return session.output_path(spark, source_dir, "daily_appointments")


def _merge_daily(spark: SparkSession, source_dir: str, batch: DataFrame) -> None:
    """Add one micro-batch's on-time appointments; adding them again changes nothing."""
    rows = with_day_and_lateness(cleaning.clean_appointments(batch)).where(~F.col("late"))
    append_new(rows.select(*ON_TIME.fieldNames()), f"{daily_counts_root(spark, source_dir)}/on_time")


def stream_daily_appointments_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily distinct appointments per department from the appointment stream, late rows set aside.

    A row is late when loaded more than 30 days after the start of its appointment
    day; late rows go to a side table and do not count. On-time appointments are
    appended per micro-batch and counted by id, so an appointment loaded twice
    counts once and a replayed batch changes nothing. Late rows are appended to
    their side table by a second stream through Spark's exactly-once file sink.
    """
    root = daily_counts_root(spark, source_dir)
    late = with_day_and_lateness(cleaning.clean_appointments(read_loads(spark, source_dir, "appointments")))
    run_until_caught_up(
        late.where(F.col("late")).drop("late").writeStream.format("parquet")
        .option("path", f"{root}/late_rows")
        .option("checkpointLocation", checkpoint_location(spark, source_dir, "late_appointments"))
    )
    loads = read_loads(spark, source_dir, "appointments")
    writer = (
        loads.writeStream.foreachBatch(lambda batch, epoch: _merge_daily(spark, source_dir, batch))
        .option("checkpointLocation", checkpoint_location(spark, source_dir, "daily_appointments"))
    )
    run_until_caught_up(writer)
    on_time = read_appended(spark, f"{root}/on_time", ON_TIME)
    return on_time.groupBy("department_id", "day").agg(F.count_distinct("appointment_id").alias("appointments"))


def late_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows set aside as late by :func:`stream_daily_appointments_job` (committed files only)."""
    return spark.read.parquet(f"{daily_counts_root(spark, source_dir)}/late_rows")


# Reference SQL (over the raw tables as views) stating the final tables once every load has arrived.
UPSERT_APPOINTMENTS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY appointment_id ORDER BY ingested_at DESC, status DESC) AS rn
  FROM ({sql_text.CLEANED_APPOINTMENTS}) c) r
WHERE rn = 1"""

STREAM_APPOINTMENT_CURRENT_STATE_SQL = UPSERT_APPOINTMENTS_SQL

PATIENT_MONTHLY_HISTORY_SQL = f"""
SELECT *, CAST(coalesce(sum(appointments) OVER earlier, 0) AS BIGINT) AS past_appointments,
       CAST(coalesce(sum(no_shows) OVER earlier, 0) AS BIGINT) AS past_no_shows
FROM (SELECT patient_id, CAST(date_trunc('month', appointment_date) AS DATE) AS month, count(*) AS appointments,
             count_if(status = 'No Show') AS no_shows
      FROM (SELECT *, row_number() OVER (PARTITION BY appointment_id
                      ORDER BY ingested_at DESC, status DESC, appointment_date DESC, patient_id DESC) AS version
            FROM ({sql_text.CLEANED_APPOINTMENTS}) c) v
      WHERE version = 1 GROUP BY 1, 2) m
WINDOW earlier AS (PARTITION BY patient_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

STREAM_DAILY_APPOINTMENTS_SQL = f"""
SELECT department_id, CAST(appointment_date AS DATE) AS day, count(DISTINCT appointment_id) AS appointments
FROM ({sql_text.CLEANED_APPOINTMENTS}) c
WHERE ingested_at <= CAST(CAST(appointment_date AS DATE) AS TIMESTAMP) + INTERVAL {ALLOWED_LATENESS_DAYS} DAY
GROUP BY 1, 2"""
