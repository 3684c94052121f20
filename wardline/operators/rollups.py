"""Department-level rollups of the cleaned facts and the department master.

Each rollup is one hash aggregate keyed on ``department_id``; Spark combines
partial sums inside every map task before the shuffle, so a department holding
a large share of the rows (one does hold about a tenth) sends one partial row
per task, not its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions import flag

DEPARTMENT_COLUMNS = [
    "department_id", "department_name", "location", "annual_budget", "base_wait_days",
    "manual_workload_multiplier", "claim_denial_risk", "lab_delay_risk",
]
WORKFLOW_ROLLUP_COLUMNS = ["total_manual_minutes", "avg_manual_minutes", "task_count", "error_rate"]
PROVIDER_ROLLUP_COLUMNS = ["avg_overbooking", "strain_rate", "provider_count"]
APPOINTMENT_ROLLUP_COLUMNS = ["avg_wait_days", "noshow_rate", "appt_count"]
MASTER_COLUMNS = DEPARTMENT_COLUMNS + WORKFLOW_ROLLUP_COLUMNS + PROVIDER_ROLLUP_COLUMNS + APPOINTMENT_ROLLUP_COLUMNS


def workflow_partials(tasks: DataFrame) -> DataFrame:
    """Additive per-department sums of cleaned tasks (mergeable across loads)."""
    return (
        tasks.where(F.col("department_id").isNotNull())
        .groupBy("department_id")
        .agg(
            F.sum("manual_minutes").alias("minutes_sum"),
            F.count(F.lit(1)).alias("task_count"),
            F.sum(flag(F.col("error_flag") == "Y")).alias("error_count"),
        )
    )


def workflow_from_partials(partials: DataFrame) -> DataFrame:
    return partials.select(
        "department_id",
        F.col("minutes_sum").alias("total_manual_minutes"),
        (F.col("minutes_sum") / F.col("task_count")).alias("avg_manual_minutes"),
        F.col("task_count").cast("bigint").alias("task_count"),
        (F.col("error_count") / F.col("task_count")).alias("error_rate"),
    )


def workflow_rollup(tasks: DataFrame) -> DataFrame:
    """Per department: total and mean manual minutes, task count and share of tasks flagged Y."""
    return (
        tasks.where(F.col("department_id").isNotNull())
        .groupBy("department_id")
        .agg(
            F.sum("manual_minutes").alias("total_manual_minutes"),
            F.avg("manual_minutes").alias("avg_manual_minutes"),
            F.count(F.lit(1)).alias("task_count"),
            F.avg(flag(F.col("error_flag") == "Y")).alias("error_rate"),
        )
    )


def provider_rollup(providers: DataFrame) -> DataFrame:
    """Per department: mean overbooking index, share of strained providers and provider count."""
    return (
        providers.where(F.col("department_id").isNotNull())
        .groupBy("department_id")
        .agg(
            F.avg("overbooking_index").alias("avg_overbooking"),
            F.avg("high_admin_strain_flag").alias("strain_rate"),
            F.count(F.lit(1)).alias("provider_count"),
        )
    )


def appointment_partials(appts: DataFrame) -> DataFrame:
    """Additive per-department sums of cleaned appointments (mergeable across loads)."""
    return appts.groupBy("department_id").agg(
        F.sum("wait_days").alias("wait_sum"),
        F.count(F.lit(1)).alias("appt_count"),
        F.sum(flag(F.col("status") == "No Show")).alias("noshow_count"),
    )


def appointment_from_partials(partials: DataFrame) -> DataFrame:
    return partials.select(
        "department_id",
        (F.col("wait_sum") / F.col("appt_count")).alias("avg_wait_days"),
        (F.col("noshow_count") / F.col("appt_count")).alias("noshow_rate"),
        F.col("appt_count").cast("bigint").alias("appt_count"),
    )


def appointment_rollup(appts: DataFrame) -> DataFrame:
    """Per department: mean wait, share of appointments whose status is No Show, and count."""
    return (
        appts.where(F.col("department_id").isNotNull())
        .groupBy("department_id")
        .agg(
            F.avg("wait_days").alias("avg_wait_days"),
            F.avg(flag(F.col("status") == "No Show")).alias("noshow_rate"),
            F.count(F.lit(1)).alias("appt_count"),
        )
    )


def department_master(
    departments: DataFrame, workflow: DataFrame, providers: DataFrame, appointments: DataFrame
) -> DataFrame:
    """Departments with their three rollups attached; missing rollups stay null.

    ``workflow``, ``providers`` and ``appointments`` are rollups (one row per
    department id), so the joins are between department-sized tables.
    """
    return (
        departments.select(*DEPARTMENT_COLUMNS)
        .join(workflow, "department_id", "left")
        .join(providers, "department_id", "left")
        .join(appointments, "department_id", "left")
        .select(*MASTER_COLUMNS)
    )
