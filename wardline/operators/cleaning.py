"""Cleaning of the four raw extracts.

Each cleaner is one narrow projection (plus, where the rules ask for it, one
de-duplicating aggregate), so Spark runs it as a single scan stage with at most
one shuffle keyed on the row or id being de-duplicated.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions import (
    coerce_decimal,
    coerce_whole,
    elapsed_days,
    flag,
    normalize_error_flag,
    normalize_gender,
    normalize_patient_id,
    normalize_postal_code,
    normalize_status,
    normalize_task_type,
    strip_ws,
    title_case,
    with_parsed_dates,
)
from wardline.operators.tables import filter_computed

APPOINTMENT_COLUMNS = [
    "appointment_id", "patient_id", "provider_id", "department_id", "scheduled_date",
    "appointment_date", "visit_type", "wait_days", "status", "future_no_show_flag", "ingested_at",
]

# Checks behind a dropped appointment row, in the order they are reported.
REJECT_REASONS = [
    "patient_id", "provider_id", "department_id", "scheduled_date", "appointment_date",
    "visit_type", "wait_days", "status",
]

TASK_COLUMNS = [
    "task_id", "department_id", "task_type", "system_used", "manual_minutes", "created_date",
    "completed_date", "error_flag", "ingested_at", "processing_days",
]

# Plausible manual minutes for one task, inclusive.
MINUTES_RANGE = (0.0, 720.0)

# Overbooking index above which a provider counts as under high administrative strain.
STRAIN_OVERBOOKING_THRESHOLD = 1.5


def _with_appointment_dates(raw: DataFrame) -> DataFrame:
    return with_parsed_dates(raw, {"_scheduled": "scheduled_date", "_appointment": "appointment_date"})


def _normalized_exprs() -> dict[str, F.Column]:
    """Normalising expression per appointment column, over raw columns plus parsed dates."""
    return {
        "appointment_id": F.col("appointment_id"),
        "patient_id": normalize_patient_id("patient_id"),
        "provider_id": F.col("provider_id"),
        "department_id": F.col("department_id"),
        "scheduled_date": F.col("_scheduled"),
        "appointment_date": F.col("_appointment"),
        "visit_type": F.col("visit_type"),
        "wait_days": F.when(F.col("wait_days") >= 0, F.col("wait_days")),
        "status": normalize_status("status"),
        "future_no_show_flag": F.col("future_no_show_flag"),
        "ingested_at": F.col("ingested_at"),
    }


def normalize_appointments(raw: DataFrame) -> DataFrame:
    """Raw appointment rows with ids, dates, wait and status normalised (nothing dropped)."""
    return _with_appointment_dates(raw).select(*[e.alias(c) for c, e in _normalized_exprs().items()])


def clean_appointments(raw: DataFrame) -> DataFrame:
    """Normalise appointments and drop every row with a missing value; repeats stay.

    Rows that lack a raw value go first, which the scan can do; only the others are parsed.
    """
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in APPOINTMENT_COLUMNS])
    normalized = normalize_appointments(raw.where(present & (F.col("wait_days") >= 0)))
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in APPOINTMENT_COLUMNS])
    return filter_computed(normalized, complete)


def _reject_reason(norm: dict[str, F.Column]) -> F.Column:
    """First failed check of an appointment row, or null when cleaning keeps it."""
    reason = None
    for name in REJECT_REASONS:
        cond = norm[name].isNull()
        reason = F.when(cond, F.lit(name)) if reason is None else reason.when(cond, F.lit(name))
    # Columns the source never leaves empty; checked last so every dropped row has a reason.
    for name in APPOINTMENT_COLUMNS:
        if name not in REJECT_REASONS:
            reason = reason.when(norm[name].isNull(), F.lit(name))
    return reason


def appointment_rejects(raw: DataFrame) -> DataFrame:
    """Raw appointment rows that cleaning drops, unchanged, each with the first failed check.

    Together with :func:`clean_appointments` every raw row is accounted for once.
    """
    reason = _reject_reason(_normalized_exprs())
    tagged = _with_appointment_dates(raw).select(*APPOINTMENT_COLUMNS, reason.alias("reason"))
    return filter_computed(tagged, F.col("reason").isNotNull())


def clean_patients(raw: DataFrame) -> DataFrame:
    """Trim, de-duplicate whole rows, then standardise gender, dates, postal codes and names."""
    trimmed = raw.select(
        F.replace(F.col("patient_id"), F.lit("PAT-"), F.lit("P")).alias("patient_id"),
        strip_ws("first_name").alias("first_name"),
        strip_ws("last_name").alias("last_name"),
        strip_ws("gender").alias("gender"),
        "dob",
        "registration_date",
        "postal_code",
        strip_ws("region").alias("region"),
        strip_ws("insurance_type").alias("insurance_type"),
        "chronic_diabetes",
        "chronic_hypertension",
    ).dropDuplicates()
    unknown = F.lit("Unknown")
    trimmed = with_parsed_dates(trimmed, {"_dob": "dob", "_registration": "registration_date"})
    return trimmed.select(
        "patient_id",
        F.coalesce(title_case("first_name"), unknown).alias("first_name"),
        F.coalesce(title_case("last_name"), unknown).alias("last_name"),
        normalize_gender("gender").alias("gender"),
        F.col("_dob").alias("dob"),
        F.col("_registration").alias("registration_date"),
        F.coalesce(normalize_postal_code("postal_code"), unknown).alias("postal_code"),
        F.coalesce(F.col("region"), unknown).alias("region"),
        F.coalesce(F.col("insurance_type"), unknown).alias("insurance_type"),
        "chronic_diabetes",
        "chronic_hypertension",
    )


def normalize_providers(raw: DataFrame) -> DataFrame:
    """Provider rows with ids, specialty and numbers normalised; every line kept."""
    return raw.select(
        F.upper(strip_ws("provider_id")).alias("provider_id"),
        F.upper(strip_ws("department_id")).alias("department_id"),
        title_case(strip_ws("specialty")).alias("specialty"),
        coerce_whole("years_experience").alias("years_experience"),
        coerce_whole("provider_panel_size").alias("provider_panel_size"),
        coerce_decimal("avg_visit_duration_min").alias("avg_visit_duration_min"),
        coerce_decimal("overbooking_index").alias("overbooking_index"),
        "source_line",
    )


def clean_providers(raw: DataFrame) -> DataFrame:
    """One row per normalised provider id: its first line in file order, plus the strain flag."""
    in_file_order = Window.partitionBy("provider_id").orderBy("source_line")
    first = normalize_providers(raw).withColumn("_line", F.row_number().over(in_file_order)).where("_line = 1")
    return first.select(
        "provider_id", "department_id", "specialty", "years_experience", "provider_panel_size",
        "avg_visit_duration_min", "overbooking_index",
        flag(F.col("overbooking_index") > STRAIN_OVERBOOKING_THRESHOLD).alias("high_admin_strain_flag"),
        "source_line",
    )


def clean_workflow_tasks(raw: DataFrame) -> DataFrame:
    """Drop whole-row repeats of the raw text, then parse, normalise and keep plausible minutes.

    The minutes filter reads a raw column, so it runs before the de-duplicating
    shuffle; both orders keep the same rows.
    """
    return clean_workflow_tasks_distinct(plausible_minutes(raw).dropDuplicates())


def plausible_minutes(raw: DataFrame) -> DataFrame:
    lo, hi = MINUTES_RANGE
    return raw.where(F.col("manual_minutes").between(lo, hi) & ~F.isnan("manual_minutes"))


def clean_workflow_tasks_distinct(distinct_raw: DataFrame) -> DataFrame:
    """The task cleaning rules applied to raw rows that are already free of whole-row repeats."""
    distinct_rows = with_parsed_dates(
        plausible_minutes(distinct_raw), {"_created": "created_date", "_completed": "completed_date"}
    )
    created = F.col("_created")
    completed = F.col("_completed")
    return distinct_rows.select(
        "task_id",
        "department_id",
        normalize_task_type("task_type").alias("task_type"),
        "system_used",
        "manual_minutes",
        created.alias("created_date"),
        completed.alias("completed_date"),
        normalize_error_flag("error_flag").alias("error_flag"),
        "ingested_at",
        elapsed_days(created, completed).alias("processing_days"),
    )
