"""Descriptive reports behind the appointment, patient, provider and workflow analyses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline import session
from wardline.functions import (
    age_at_event,
    age_band,
    age_years,
    comorbidity_segment,
    flag,
    month_of,
    normalize_patient_id,
    round_half_even,
)
from wardline.functions.dates import AGE_BANDS
from wardline.operators import history, stats, tables
from wardline.operators.joins import spread_join
from wardline.plans import common, sql_text

HISTOGRAM_BINS = 30
# Reference date for patient ages in the age-band profile.
AGE_AS_OF = dt.datetime(2025, 1, 1)
TOP_OVERBOOKED = 15
DRILLDOWN_DEPARTMENT = "D017"


# ---------------------------------------------------------------- appointments

def wait_summary_stats_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summary statistics of wait days over de-duplicated cleaned appointments."""
    return stats.summary_stats(common.report_appointments(spark, source_dir), "wait_days")


def wait_histogram_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Thirty equal-width bins of wait days, empty bins kept."""
    return stats.histogram(common.report_appointments(spark, source_dir), "wait_days", HISTOGRAM_BINS)


def wait_by_visit_type_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per visit type: mean and median wait with box-plot statistics and outlier counts."""
    box = stats.box_stats(common.report_appointments(spark, source_dir), "wait_days", ["visit_type"])
    return box.select(
        "visit_type", F.col("n").cast("bigint").alias("n"), F.col("mean").alias("mean_wait"),
        F.col("median").alias("median_wait"), "q1", "q3", "whisker_low", "whisker_high",
        F.col("outliers").cast("bigint").alias("outliers"),
    )


def status_mix_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Appointment counts and percentage shares by normalised status."""
    shares = stats.value_shares(common.report_appointments(spark, source_dir), "status")
    return shares.select("status", F.col("count").cast("bigint").alias("count"), "pct")


def visit_mix_within_status_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each status, the share of its appointments in each visit type (zero-filled)."""
    pairs = tables.crosstab_long(common.report_appointments(spark, source_dir), "status", "visit_type")
    status_total = F.sum("count").over(Window.partitionBy("status"))
    pct = F.when(status_total > 0, round_half_even(F.lit(100.0) * F.col("count") / status_total, 2)).otherwise(0.0)
    return pairs.select("status", "visit_type", "count", pct.alias("pct"))


def monthly_volume(appts: DataFrame) -> DataFrame:
    return appts.groupBy(month_of("appointment_date").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("appointments")
    )


def monthly_volume_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Appointments per calendar month of the appointment date."""
    return monthly_volume(common.report_appointments(spark, source_dir))


def monthly_volume_extremes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Peak and lowest months of appointment volume; the earliest month wins ties."""
    months = monthly_volume(common.report_appointments(spark, source_dir))
    row = F.struct("month", "appointments")
    ext = months.agg(
        F.min_by(row, F.struct(-F.col("appointments"), F.col("month"))).alias("peak"),
        F.min_by(row, F.struct(F.col("appointments"), F.col("month"))).alias("lowest"),
    )
    return ext.select(
        F.explode(F.array(
            F.struct(F.lit("peak").alias("kind"), F.col("peak.month").alias("month"),
                     F.col("peak.appointments").alias("appointments")),
            F.struct(F.lit("lowest").alias("kind"), F.col("lowest.month").alias("month"),
                     F.col("lowest.appointments").alias("appointments")),
        )).alias("e")
    ).where(F.col("e.month").isNotNull()).select("e.*")


def visit_type_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per visit type: volume, mean wait and no-show percentage from the future no-show flag."""
    summary = common.report_appointments(spark, source_dir).groupBy("visit_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("volume"),
        round_half_even(F.avg("wait_days"), 2).alias("avg_wait_days"),
        round_half_even(F.lit(100.0) * F.avg("future_no_show_flag"), 2).alias("noshow_pct"),
    )
    return tables.with_position(summary, [F.col("volume").desc(), F.col("visit_type").asc()])


def patient_appointment_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per cleaned appointment: the patient's earlier appointments, no-shows and no-show rate."""
    hist = history.patient_history(common.clean_appointments(spark, source_dir))
    return hist.select(
        "appointment_id", "patient_id", "appointment_date", "status", "ingested_at",
        "past_appointments", "past_no_shows", "past_no_show_rate",
    )


def comorbidity_utilization_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per chronic-condition segment: visit-type mix, no-show rate and appointments per patient."""
    appts = common.clean_appointments(spark, source_dir)
    patients = common.clean_patients(spark, source_dir).select("patient_id", "chronic_diabetes", "chronic_hypertension")
    # Appointments are counted per patient and visit type before the join, so a frequent patient brings a few rows only.
    visits = appts.groupBy("patient_id", "visit_type").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(flag(F.col("status") == "No Show")).alias("no_shows"))
    segment = comorbidity_segment("chronic_diabetes", "chronic_hypertension").alias("segment")
    counts = session.materialize(
        visits.join(patients, "patient_id", "left").select("patient_id", "visit_type", "rows", "no_shows", segment)
        .where(F.col("segment").isNotNull()))
    pairs = counts.groupBy("segment", "visit_type").agg(F.sum("rows").alias("pair_rows"))
    segments = counts.groupBy("segment").agg(
        F.sum("rows").alias("segment_rows"),
        (F.sum("no_shows") / F.sum("rows")).alias("segment_noshow_rate"),
        F.count_distinct("patient_id").alias("segment_patients"),
    )
    return pairs.join(segments, "segment").select(
        "segment", "visit_type",
        (F.col("pair_rows") / F.col("segment_rows")).alias("visit_share"),
        "segment_noshow_rate",
        (F.col("segment_rows") / F.col("segment_patients")).alias("appts_per_patient"),
    )


# ---------------------------------------------------------------- patients

def patient_demographics_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patient counts by gender, region and each chronic-condition flag, in one long table."""
    patients = common.clean_patients(spark, source_dir)
    attrs = ["gender", "region", "chronic_diabetes", "chronic_hypertension"]
    entries = [F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value")) for a in attrs]
    long = patients.select(F.explode(F.array(*entries)).alias("e")).select("e.*").where(F.col("value").isNotNull())
    return long.groupBy("attribute", "value").agg(F.count(F.lit(1)).cast("bigint").alias("patients"))


def age_band_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patients and chronic-condition prevalence per age band, all bands in order."""
    patients = common.clean_patients(spark, source_dir)
    age = age_years("dob", F.lit(AGE_AS_OF).cast("timestamp_ntz"))
    banded = patients.select(age_band(age).alias("age_band"), "chronic_diabetes", "chronic_hypertension")
    counts = banded.where(F.col("age_band").isNotNull()).groupBy("age_band").agg(
        F.count(F.lit(1)).alias("patients"),
        F.avg("chronic_diabetes").alias("diabetes_rate"),
        F.avg("chronic_hypertension").alias("hypertension_rate"),
    )
    bands = spark.createDataFrame([(label, i + 1) for i, (_, _, label) in enumerate(AGE_BANDS)],
                                  "age_band string, band_order int")
    return bands.join(counts, "age_band", "left").select(
        "age_band", "band_order", F.coalesce(F.col("patients"), F.lit(0)).cast("bigint").alias("patients"),
        "diabetes_rate", "hypertension_rate",
    )


def insurance_by_region_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patients per region and insurance type, every observed pair present, zero-filled."""
    return tables.crosstab_long(common.clean_patients(spark, source_dir), "region", "insurance_type", "patients")


# ---------------------------------------------------------------- providers

def provider_load_by_specialty_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per specialty: mean overbooking and panel size with their ranking positions."""
    per = common.clean_providers(spark, source_dir).where(F.col("specialty").isNotNull()).groupBy("specialty").agg(
        F.count(F.lit(1)).cast("bigint").alias("providers"),
        F.avg("overbooking_index").alias("avg_overbooking"),
        F.avg("provider_panel_size").alias("avg_panel_size"),
    )
    per = tables.with_position(per, [F.col("avg_overbooking").asc_nulls_last(), F.col("specialty")], "overbooking_position")
    per = tables.with_position(per, [F.col("avg_panel_size").desc_nulls_last(), F.col("specialty")], "panel_position")
    return per.select("specialty", "providers", "avg_overbooking", "avg_panel_size", "overbooking_position", "panel_position")


def top_overbooked_departments_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fifteen departments whose providers have the highest mean overbooking index."""
    per = common.clean_providers(spark, source_dir).where(F.col("department_id").isNotNull()).groupBy(
        "department_id").agg(F.avg("overbooking_index").alias("avg_overbooking"))
    top = tables.top_k(per, [F.col("avg_overbooking").desc_nulls_last(), F.col("department_id")], TOP_OVERBOOKED)
    return top.select("rank", "department_id", "avg_overbooking")


def provider_strain_by_department_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per department and specialty, the share of strained providers and their mean panel size."""
    providers = common.clean_providers(spark, source_dir)
    return providers.where("department_id is not null and specialty is not null").groupBy("department_id", "specialty").agg(
        F.count(F.lit(1)).cast("bigint").alias("providers"),
        F.avg("high_admin_strain_flag").alias("strain_rate"),
        F.avg("provider_panel_size").alias("avg_panel_size"),
    )


# ---------------------------------------------------------------- workflow tasks

def daily_task_backlog(tasks: DataFrame) -> DataFrame:
    """Per department and day: tasks created, completed and without completion date, and the tasks open in the evening.

    Every task becomes a change of the counts on its created day and one on its
    completed day. The changes are summed per day before the running totals, which
    thus pass over one row per day, however many tasks a department has.
    """
    created, completed = F.to_date("created_date"), F.to_date("completed_date")
    waits = F.coalesce(completed > created, F.lit(False))
    minutes = F.when(waits, F.col("manual_minutes").cast("decimal(28,9)")).otherwise(0)
    change = lambda day, new, done, undated, sign: F.struct(
        day.alias("day"), F.lit(new).alias("created"), F.lit(done).alias("completed"), undated.cast("int").alias("undated"),
        (waits.cast("int") * sign).alias("open"), (minutes * sign).alias("minutes"))
    changes = F.array(change(created, 1, 0, completed.isNull(), 1), change(completed, 0, 1, F.lit(0), -1))
    daily = (
        tasks.where("department_id is not null and created_date is not null")
        .select("department_id", F.explode(changes).alias("c")).select("department_id", "c.*").where("day is not null")
        .groupBy("department_id", "day").agg(*(F.sum(c).alias(c) for c in ("created", "completed", "undated", "open", "minutes")))
    )
    so_far = Window.partitionBy("department_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "department_id", "day", "created", "completed", "undated", F.sum("open").over(so_far).alias("open_tasks"),
        F.round(F.sum("minutes").over(so_far), 2).cast("double").alias("open_minutes"),
    )


def daily_task_backlog_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where manual work piles up, and when: each department's daily backlog."""
    return daily_task_backlog(common.clean_tasks(spark, source_dir))


def task_type_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per task type: count, total and mean manual minutes and mean processing days."""
    per = common.clean_tasks(spark, source_dir).where(F.col("task_type").isNotNull()).groupBy("task_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("tasks"),
        F.sum("manual_minutes").alias("total_manual_minutes"),
        round_half_even(F.avg("manual_minutes"), 2).alias("avg_manual_minutes"),
        round_half_even(F.avg("processing_days"), 2).alias("avg_processing_days"),
    )
    return tables.with_position(per, [F.col("avg_manual_minutes").desc(), F.col("task_type")], "position_by_minutes")


def system_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per system used: count, share, total and mean manual minutes and mean processing days."""
    per = common.clean_tasks(spark, source_dir).where(F.col("system_used").isNotNull()).groupBy("system_used").agg(
        F.count(F.lit(1)).cast("bigint").alias("tasks"),
        F.sum("manual_minutes").alias("total_manual_minutes"),
        round_half_even(F.avg("manual_minutes"), 2).alias("avg_manual_minutes"),
        round_half_even(F.avg("processing_days"), 2).alias("avg_processing_days"),
    )
    pct = F.lit(100.0) * F.col("tasks") / stats.grand_total("tasks")
    return per.select("system_used", "tasks", pct.alias("pct"), "total_manual_minutes", "avg_manual_minutes",
                      "avg_processing_days")


def error_flag_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frequencies and shares of normalised error flags and of normalised task types."""
    tasks = common.clean_tasks(spark, source_dir)
    entries = [F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in ("error_flag", "task_type")]
    counts = (
        tasks.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
        .where(F.col("value").isNotNull())
        .groupBy("attribute", "value").agg(F.count(F.lit(1)).cast("bigint").alias("count"))
    )
    total = F.sum("count").over(Window.partitionBy("attribute"))
    return counts.select("attribute", "value", "count", (F.lit(100.0) * F.col("count") / total).alias("pct"))


def error_training_set(tasks: DataFrame, departments: DataFrame) -> DataFrame:
    """Tasks with a Y or N error flag, with department attributes and a 0/1 ``error_target``."""
    depts = departments.select("department_id", "department_name", "manual_workload_multiplier", "claim_denial_risk")
    labelled = tasks.where(F.col("error_flag").isin("Y", "N"))
    return labelled.join(depts, "department_id", "left").select(
        "task_id", "department_id", "department_name", "task_type", "system_used", "manual_minutes",
        "manual_workload_multiplier", "claim_denial_risk", "processing_days",
        F.when(F.col("error_flag") == "Y", F.lit(1)).otherwise(F.lit(0)).alias("error_target"),
    )


def error_training_set_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labelled tasks joined to department attributes, the input of the error models."""
    return error_training_set(common.clean_tasks(spark, source_dir), common.departments(spark, source_dir))


def department_task_summary(training: DataFrame) -> DataFrame:
    return (
        training.where(F.col("department_name").isNotNull() & F.col("task_type").isNotNull())
        .groupBy("department_name", "task_type")
        .agg(
            F.sum("manual_minutes").alias("total_manual_minutes"),
            F.count(F.lit(1)).cast("bigint").alias("task_count"),
            F.avg("manual_minutes").alias("avg_manual_minutes"),
        )
    )


def department_task_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Manual minutes and task counts per department name and task type, written as a CSV export."""
    from wardline.sources.sinks import write_csv

    summary = department_task_summary(error_training_set_job(spark, source_dir))
    path = write_csv(summary, session.output_path(spark, source_dir, "exports/department_task_summary_csv"))
    return spark.read.schema(summary.schema).option("header", True).option("escape", '"').csv(path)


def department_drilldown(summary: DataFrame, departments: DataFrame, department_id: str) -> DataFrame:
    names = departments.where(F.col("department_id") == department_id).select("department_name")
    rows = summary.join(names, "department_name", "left_semi")
    return tables.with_position(
        rows.select("task_type", "total_manual_minutes", "task_count", "avg_manual_minutes"),
        [F.col("total_manual_minutes").desc(), F.col("task_type")],
    )


def department_drilldown_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """One department's labelled tasks: minutes and counts per task type, largest total first."""
    summary = department_task_summary(error_training_set_job(spark, source_dir))
    return department_drilldown(summary, common.departments(spark, source_dir), DRILLDOWN_DEPARTMENT)


def noshow_features(appts: DataFrame, patients: DataFrame, providers: DataFrame, counted: DataFrame | None = None) -> DataFrame:
    """Appointments with the patient's demographics and age and the provider's workload.

    Patients with very many appointments are spread over several tasks; they are looked
    for in ``counted`` where finding them in ``appts`` would be dear.
    """
    pats = patients.select("patient_id", "dob", "insurance_type", "chronic_diabetes", "chronic_hypertension")
    provs = providers.select("provider_id", "department_id", "overbooking_index", "high_admin_strain_flag")
    rows = spread_join(appts, pats, "patient_id", counted).join(provs, ["provider_id", "department_id"], "left")
    return rows.withColumn("patient_age", age_at_event("dob", "appointment_date"))


HISTORY_COLUMNS = ["past_appointments", "past_no_show_rate"]


def noshow_training_set_job(spark: SparkSession, source_dir: str, with_history: bool = True) -> DataFrame:
    """Cleaned appointments enriched for the no-show models, with or without the patient's past attendance."""
    appts = common.clean_appointments(spark, source_dir)
    # Frequent patients are found before cleaning, which would parse every date once more.
    booked = common.raw(spark, source_dir, "appointments").where("patient_id IS NOT NULL")
    rows = noshow_features(
        history.patient_history(appts) if with_history else appts,
        common.clean_patients(spark, source_dir),
        common.clean_providers(spark, source_dir),
        counted=booked.select(normalize_patient_id("patient_id").alias("patient_id")),
    )
    return rows.where(
        F.col("future_no_show_flag").isNotNull() & F.col("patient_age").isNotNull() & F.col("wait_days").isNotNull()
    ).select(
        "appointment_id", "patient_id", "department_id", "visit_type", "insurance_type", "wait_days",
        "patient_age", "chronic_diabetes", "chronic_hypertension", "overbooking_index",
        "high_admin_strain_flag", *(HISTORY_COLUMNS if with_history else []), "future_no_show_flag",
    )


# ---------------------------------------------------------------- approximate, for large scales

def approx_wait_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate wait-day quartiles per department, with the exact row count."""
    q = F.percentile_approx("wait_days", [0.25, 0.5, 0.75], 10_000)
    per = common.clean_appointments(spark, source_dir).groupBy("department_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("q")
    )
    return per.select("department_id", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                      F.col("q")[2].alias("q3"))


def approx_distinct_patients_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct patients per department (HyperLogLog++), with the exact appointment count."""
    return common.clean_appointments(spark, source_dir).groupBy("department_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("appointments"),
        F.approx_count_distinct("patient_id", 0.01).cast("bigint").alias("patients"),
    )


def approx_manual_minutes_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of manual minutes per task type."""
    q = F.percentile_approx("manual_minutes", [0.5, 0.9, 0.99], 10_000)
    per = common.clean_tasks(spark, source_dir).where(F.col("task_type").isNotNull()).groupBy("task_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("q")
    )
    return per.select("task_type", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))





# Reference SQL (over the raw tables as views) stating what each report returns.
def _with(*ctes: str) -> str:
    bodies = {
        "appointments_clean": sql_text.CLEANED_APPOINTMENTS,
        "report_appointments": "SELECT DISTINCT * FROM appointments_clean",
        "patients_clean": sql_text.CLEANED_PATIENTS,
        "providers_clean": sql_text.CLEANED_PROVIDERS,
        "tasks_clean": sql_text.CLEANED_WORKFLOW_TASKS,
        "training": """
            SELECT t.task_id, t.department_id, d.department_name, t.task_type, t.system_used, t.manual_minutes,
                   d.manual_workload_multiplier, d.claim_denial_risk, t.processing_days,
                   CASE WHEN t.error_flag = 'Y' THEN 1 ELSE 0 END AS error_target
            FROM tasks_clean t LEFT JOIN departments d ON d.department_id = t.department_id
            WHERE t.error_flag IN ('Y', 'N')""",
        "task_summary": """
            SELECT department_name, task_type, sum(manual_minutes) AS total_manual_minutes,
                   count(*) AS task_count, avg(manual_minutes) AS avg_manual_minutes
            FROM training WHERE department_name IS NOT NULL AND task_type IS NOT NULL
            GROUP BY department_name, task_type""",
        "counted": """
            SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY appointment_id
                                  ORDER BY ingested_at DESC, status DESC, appointment_date DESC, patient_id DESC) AS version
                           FROM appointments_clean) v WHERE version = 1""",
        "history": """
            SELECT a.*, (SELECT count(*) FROM counted c WHERE c.patient_id = a.patient_id AND c.appointment_id <> a.appointment_id
                         AND (c.appointment_date < a.appointment_date OR c.appointment_date = a.appointment_date
                              AND c.appointment_id < a.appointment_id)) AS past_appointments,
                   (SELECT count(*) FROM counted c WHERE c.patient_id = a.patient_id AND c.appointment_id <> a.appointment_id
                         AND c.status = 'No Show'
                         AND (c.appointment_date < a.appointment_date OR c.appointment_date = a.appointment_date
                              AND c.appointment_id < a.appointment_id)) AS past_no_shows
            FROM appointments_clean a""",
    }
    needs = {
        "report_appointments": ["appointments_clean"],
        "training": ["tasks_clean"],
        "task_summary": ["tasks_clean", "training"],
        "history": ["appointments_clean", "counted"],
    }
    order: list[str] = []
    for c in ctes:
        for dep in needs.get(c, []) + [c]:
            if dep not in order:
                order.append(dep)
    return "WITH " + ", ".join(f"{name} AS ({bodies[name]})" for name in order) + " "


_round = sql_text.round_even

WAIT_SUMMARY_STATS_SQL = _with("report_appointments") + """
SELECT count(wait_days) AS n, avg(wait_days) AS mean,
       CASE WHEN count(wait_days) >= 2 THEN stddev_samp(wait_days) END AS std,
       min(wait_days) AS min, quantile_cont(wait_days, 0.25) AS q1, quantile_cont(wait_days, 0.5) AS median,
       quantile_cont(wait_days, 0.75) AS q3, max(wait_days) AS max
FROM report_appointments"""

WAIT_HISTOGRAM_SQL = _with("report_appointments") + f"""
, rng AS (SELECT CASE WHEN min(wait_days) = max(wait_days) THEN min(wait_days) - 0.5 ELSE min(wait_days) END AS lo,
                 CASE WHEN min(wait_days) = max(wait_days) THEN max(wait_days) + 0.5 ELSE max(wait_days) END AS hi
          FROM report_appointments),
bins AS (SELECT CAST(b AS INTEGER) AS bin, lo + b * ((hi - lo) / {HISTOGRAM_BINS}.0) AS lower,
                lo + (b + 1) * ((hi - lo) / {HISTOGRAM_BINS}.0) AS upper
         FROM rng, range({HISTOGRAM_BINS}) t(b) WHERE lo IS NOT NULL),
counts AS (SELECT CAST(least(floor((wait_days - lo) / ((hi - lo) / {HISTOGRAM_BINS}.0)), {HISTOGRAM_BINS - 1}) AS INTEGER) AS bin,
                  count(*) AS c FROM report_appointments, rng GROUP BY 1)
SELECT bins.bin, lower, upper, CAST(coalesce(c, 0) AS BIGINT) AS count FROM bins LEFT JOIN counts USING (bin)"""

WAIT_BY_VISIT_TYPE_SQL = _with("report_appointments") + """
, q AS (SELECT visit_type, count(wait_days) AS n, avg(wait_days) AS mean_wait,
               quantile_cont(wait_days, 0.5) AS median_wait, quantile_cont(wait_days, 0.25) AS q1,
               quantile_cont(wait_days, 0.75) AS q3
        FROM report_appointments GROUP BY visit_type),
w AS (SELECT a.visit_type, min(CASE WHEN wait_days >= q1 - 1.5 * (q3 - q1) THEN wait_days END) AS whisker_low,
             max(CASE WHEN wait_days <= q3 + 1.5 * (q3 - q1) THEN wait_days END) AS whisker_high
      FROM report_appointments a JOIN q USING (visit_type) GROUP BY a.visit_type),
o AS (SELECT a.visit_type, count_if(wait_days < whisker_low OR wait_days > whisker_high) AS outliers
      FROM report_appointments a JOIN w USING (visit_type) GROUP BY a.visit_type)
SELECT q.visit_type, n, mean_wait, median_wait, q1, q3, whisker_low, whisker_high, outliers
FROM q JOIN w USING (visit_type) JOIN o USING (visit_type)"""

STATUS_MIX_SQL = _with("report_appointments") + """
SELECT status, count(*) AS count, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM report_appointments WHERE status IS NOT NULL GROUP BY status"""

VISIT_MIX_WITHIN_STATUS_SQL = _with("report_appointments") + f"""
, s AS (SELECT DISTINCT status FROM report_appointments WHERE status IS NOT NULL),
v AS (SELECT DISTINCT visit_type FROM report_appointments WHERE visit_type IS NOT NULL),
c AS (SELECT status, visit_type, count(*) AS n FROM report_appointments GROUP BY status, visit_type),
p AS (SELECT s.status, v.visit_type, CAST(coalesce(c.n, 0) AS BIGINT) AS count
      FROM s CROSS JOIN v LEFT JOIN c ON c.status = s.status AND c.visit_type = v.visit_type)
SELECT status, visit_type, count,
       CASE WHEN sum(count) OVER (PARTITION BY status) > 0
            THEN {_round('100.0 * count / sum(count) OVER (PARTITION BY status)')} ELSE 0.0 END AS pct
FROM p"""

_MONTHLY = """SELECT CAST(date_trunc('month', appointment_date) AS DATE) AS month, count(*) AS appointments
FROM report_appointments GROUP BY 1"""

MONTHLY_VOLUME_SQL = _with("report_appointments") + _MONTHLY

MONTHLY_VOLUME_EXTREMES_SQL = _with("report_appointments") + f"""
, m AS ({_MONTHLY})
SELECT * FROM (SELECT 'peak' AS kind, month, appointments FROM m ORDER BY appointments DESC, month LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'lowest' AS kind, month, appointments FROM m ORDER BY appointments, month LIMIT 1)"""

VISIT_TYPE_SUMMARY_SQL = _with("report_appointments") + f"""
SELECT visit_type, count(*) AS volume, {_round('avg(wait_days)')} AS avg_wait_days,
       {_round('100.0 * avg(future_no_show_flag)')} AS noshow_pct,
       CAST(row_number() OVER (ORDER BY count(*) DESC, visit_type) AS INTEGER) AS position
FROM report_appointments GROUP BY visit_type"""

PATIENT_APPOINTMENT_HISTORY_SQL = _with("history") + """
SELECT appointment_id, patient_id, appointment_date, status, ingested_at, past_appointments, past_no_shows,
       CASE WHEN past_appointments = 0 THEN 0.0 ELSE past_no_shows / past_appointments END AS past_no_show_rate
FROM history"""

COMORBIDITY_UTILIZATION_SQL = _with("appointments_clean", "patients_clean") + """
, r AS (SELECT a.patient_id, a.visit_type, a.status,
               CASE WHEN p.chronic_diabetes IS NULL OR p.chronic_hypertension IS NULL THEN NULL
                    WHEN p.chronic_diabetes = 1 AND p.chronic_hypertension = 1 THEN 'Both'
                    WHEN p.chronic_diabetes = 1 THEN 'Diabetes only'
                    WHEN p.chronic_hypertension = 1 THEN 'Hypertension only' ELSE 'Neither' END AS segment
        FROM appointments_clean a LEFT JOIN patients_clean p ON p.patient_id = a.patient_id),
seg AS (SELECT segment, count(*) AS rows, avg(CASE WHEN status = 'No Show' THEN 1 ELSE 0 END) AS noshow,
               count(DISTINCT patient_id) AS patients FROM r WHERE segment IS NOT NULL GROUP BY segment)
SELECT r.segment, r.visit_type, count(*) / any_value(seg.rows) AS visit_share,
       any_value(seg.noshow) AS segment_noshow_rate, any_value(seg.rows) / any_value(seg.patients) AS appts_per_patient
FROM r JOIN seg USING (segment) GROUP BY r.segment, r.visit_type"""

PATIENT_DEMOGRAPHICS_SQL = _with("patients_clean") + """
SELECT attribute, value, count(*) AS patients FROM (
  SELECT 'gender' AS attribute, gender AS value FROM patients_clean
  UNION ALL SELECT 'region', region FROM patients_clean
  UNION ALL SELECT 'chronic_diabetes', CAST(chronic_diabetes AS VARCHAR) FROM patients_clean
  UNION ALL SELECT 'chronic_hypertension', CAST(chronic_hypertension AS VARCHAR) FROM patients_clean
) l WHERE value IS NOT NULL GROUP BY attribute, value"""

_AGE = sql_text.elapsed_days("dob", f"TIMESTAMP '{AGE_AS_OF:%Y-%m-%d %H:%M:%S}'") + " / 365.25"
AGE_BAND_PROFILE_SQL = _with("patients_clean") + f"""
, banded AS (SELECT CASE WHEN {_AGE} > 0 AND {_AGE} <= 18 THEN '0-18'
                         WHEN {_AGE} > 18 AND {_AGE} <= 35 THEN '19-35'
                         WHEN {_AGE} > 35 AND {_AGE} <= 50 THEN '36-50'
                         WHEN {_AGE} > 50 AND {_AGE} <= 65 THEN '51-65'
                         WHEN {_AGE} > 65 AND {_AGE} <= 120 THEN '65+' END AS age_band,
                    chronic_diabetes, chronic_hypertension FROM patients_clean),
bands AS (SELECT * FROM (VALUES ('0-18', 1), ('19-35', 2), ('36-50', 3), ('51-65', 4), ('65+', 5)) b(age_band, band_order))
SELECT bands.age_band, CAST(band_order AS INTEGER) AS band_order, count(banded.age_band) AS patients,
       avg(chronic_diabetes) AS diabetes_rate, avg(chronic_hypertension) AS hypertension_rate
FROM bands LEFT JOIN banded USING (age_band) GROUP BY bands.age_band, band_order"""

INSURANCE_BY_REGION_SQL = _with("patients_clean") + """
, r AS (SELECT DISTINCT region FROM patients_clean WHERE region IS NOT NULL),
i AS (SELECT DISTINCT insurance_type FROM patients_clean WHERE insurance_type IS NOT NULL),
c AS (SELECT region, insurance_type, count(*) AS n FROM patients_clean GROUP BY region, insurance_type)
SELECT r.region, i.insurance_type, CAST(coalesce(c.n, 0) AS BIGINT) AS patients
FROM r CROSS JOIN i LEFT JOIN c ON c.region = r.region AND c.insurance_type = i.insurance_type"""

PROVIDER_LOAD_BY_SPECIALTY_SQL = _with("providers_clean") + """
, s AS (SELECT specialty, count(*) AS providers, avg(overbooking_index) AS avg_overbooking,
               avg(provider_panel_size) AS avg_panel_size
        FROM providers_clean WHERE specialty IS NOT NULL GROUP BY specialty)
SELECT specialty, providers, avg_overbooking, avg_panel_size,
       CAST(row_number() OVER (ORDER BY avg_overbooking ASC NULLS LAST, specialty) AS INTEGER) AS overbooking_position,
       CAST(row_number() OVER (ORDER BY avg_panel_size DESC NULLS LAST, specialty) AS INTEGER) AS panel_position
FROM s"""

TOP_OVERBOOKED_DEPARTMENTS_SQL = _with("providers_clean") + f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY avg(overbooking_index) DESC NULLS LAST, department_id) AS INTEGER) AS rank,
         department_id, avg(overbooking_index) AS avg_overbooking
  FROM providers_clean WHERE department_id IS NOT NULL GROUP BY department_id) t
WHERE rank <= {TOP_OVERBOOKED}"""

TASK_TYPE_SUMMARY_SQL = _with("tasks_clean") + f"""
SELECT task_type, count(*) AS tasks, sum(manual_minutes) AS total_manual_minutes,
       {_round('avg(manual_minutes)')} AS avg_manual_minutes, {_round('avg(processing_days)')} AS avg_processing_days,
       CAST(row_number() OVER (ORDER BY {_round('avg(manual_minutes)')} DESC, task_type) AS INTEGER) AS position_by_minutes
FROM tasks_clean WHERE task_type IS NOT NULL GROUP BY task_type"""

SYSTEM_SUMMARY_SQL = _with("tasks_clean") + f"""
SELECT system_used, count(*) AS tasks, 100.0 * count(*) / sum(count(*)) OVER () AS pct,
       sum(manual_minutes) AS total_manual_minutes, {_round('avg(manual_minutes)')} AS avg_manual_minutes,
       {_round('avg(processing_days)')} AS avg_processing_days
FROM tasks_clean WHERE system_used IS NOT NULL GROUP BY system_used"""

ERROR_FLAG_COUNTS_SQL = _with("tasks_clean") + """
SELECT attribute, value, count(*) AS count, 100.0 * count(*) / sum(count(*)) OVER (PARTITION BY attribute) AS pct
FROM (SELECT 'error_flag' AS attribute, error_flag AS value FROM tasks_clean
      UNION ALL SELECT 'task_type', task_type FROM tasks_clean) l
WHERE value IS NOT NULL GROUP BY attribute, value"""

ERROR_TRAINING_SET_SQL = _with("training") + "SELECT * FROM training"

DEPARTMENT_TASK_SUMMARY_SQL = _with("task_summary") + "SELECT * FROM task_summary"

DEPARTMENT_DRILLDOWN_SQL = _with("task_summary") + f"""
SELECT task_type, total_manual_minutes, task_count, avg_manual_minutes,
       CAST(row_number() OVER (ORDER BY total_manual_minutes DESC, task_type) AS INTEGER) AS position
FROM task_summary
WHERE department_name IN (SELECT department_name FROM departments WHERE department_id = {sql_text.q(DRILLDOWN_DEPARTMENT)})"""

NOSHOW_TRAINING_SET_SQL = _with("history", "patients_clean", "providers_clean") + f"""
SELECT * FROM (
  SELECT h.appointment_id, h.patient_id, h.department_id, h.visit_type, p.insurance_type, h.wait_days,
         CAST(floor({sql_text.elapsed_days('p.dob', 'h.appointment_date')} / 365.0) AS BIGINT) AS patient_age,
         p.chronic_diabetes, p.chronic_hypertension, v.overbooking_index, v.high_admin_strain_flag,
         h.past_appointments,
         CASE WHEN h.past_appointments = 0 THEN 0.0 ELSE h.past_no_shows / h.past_appointments END AS past_no_show_rate,
         h.future_no_show_flag
  FROM history h
  LEFT JOIN patients_clean p ON p.patient_id = h.patient_id
  LEFT JOIN providers_clean v ON v.provider_id = h.provider_id AND v.department_id = h.department_id) t
WHERE future_no_show_flag IS NOT NULL AND patient_age IS NOT NULL AND wait_days IS NOT NULL"""

PROVIDER_STRAIN_BY_DEPARTMENT_SQL = _with("providers_clean") + """
SELECT department_id, specialty, count(*) AS providers, avg(high_admin_strain_flag) AS strain_rate,
       avg(provider_panel_size) AS avg_panel_size
FROM providers_clean WHERE department_id IS NOT NULL AND specialty IS NOT NULL GROUP BY ALL"""

DAILY_TASK_BACKLOG_SQL = _with("tasks_clean") + """
, t AS (SELECT department_id, CAST(created_date AS DATE) AS c, CAST(completed_date AS DATE) AS d, manual_minutes AS m
        FROM tasks_clean WHERE department_id IS NOT NULL AND created_date IS NOT NULL),
days AS (SELECT department_id, c AS day FROM t UNION SELECT department_id, d FROM t WHERE d IS NOT NULL)
SELECT days.department_id, days.day, count_if(c = day) AS created, count_if(d = day) AS completed,
       count_if(c = day AND d IS NULL) AS undated, count_if(c <= day AND d > day) AS open_tasks,
       round(coalesce(sum(CASE WHEN c <= day AND d > day THEN CAST(m AS DECIMAL(28, 9)) END), 0), 2)::DOUBLE AS open_minutes
FROM days JOIN t USING (department_id) GROUP BY ALL"""
