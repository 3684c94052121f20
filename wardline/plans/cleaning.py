"""Cleaning jobs: read a raw extract, clean it and write the cleaned table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardline.operators import cleaning
from wardline.plans import common, sql_text


def clean_appointments_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the cleaned appointments table (normalised ids, dates and status; incomplete rows dropped)."""
    return common.publish(common.clean_appointments(spark, source_dir), spark, source_dir, "clean/appointments")


def clean_patients_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the cleaned patient register (standardised names, gender, dates, postal codes)."""
    return common.publish(common.clean_patients(spark, source_dir), spark, source_dir, "clean/patients")


def clean_providers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the cleaned provider roster: first line per provider, numbers coerced, strain flagged."""
    return common.publish(common.clean_providers(spark, source_dir), spark, source_dir, "clean/providers")


def clean_workflow_tasks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the cleaned workflow tasks with parsed dates, normalised flags and types, processing days."""
    return common.publish(common.clean_tasks(spark, source_dir), spark, source_dir, "clean/workflow_tasks")


def appointment_rejects_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the quarantine of raw appointment rows that cleaning drops, each with its first reason."""
    rejects = cleaning.appointment_rejects(common.raw(spark, source_dir, "appointments"))
    return common.publish(rejects, spark, source_dir, "quarantine/appointments")


# Reference SQL (over the raw tables as views) stating what each cleaning job returns.
CLEAN_APPOINTMENTS_SQL = sql_text.CLEANED_APPOINTMENTS
CLEAN_PATIENTS_SQL = sql_text.CLEANED_PATIENTS
CLEAN_PROVIDERS_SQL = sql_text.CLEANED_PROVIDERS
CLEAN_WORKFLOW_TASKS_SQL = sql_text.CLEANED_WORKFLOW_TASKS

APPOINTMENT_REJECTS_SQL = f"""
SELECT * FROM (
  SELECT appointment_id, patient_id, provider_id, department_id, scheduled_date, appointment_date,
         visit_type, wait_days, status, future_no_show_flag, ingested_at,
         CASE WHEN {sql_text.patient_id('patient_id')} IS NULL THEN 'patient_id'
              WHEN provider_id IS NULL THEN 'provider_id'
              WHEN department_id IS NULL THEN 'department_id'
              WHEN {sql_text.parse_dates('scheduled_date')} IS NULL THEN 'scheduled_date'
              WHEN {sql_text.parse_dates('appointment_date')} IS NULL THEN 'appointment_date'
              WHEN visit_type IS NULL THEN 'visit_type'
              WHEN wait_days IS NULL OR wait_days < 0 THEN 'wait_days'
              WHEN {sql_text.status('status')} IS NULL THEN 'status'
              WHEN appointment_id IS NULL THEN 'appointment_id'
              WHEN future_no_show_flag IS NULL THEN 'future_no_show_flag'
              WHEN ingested_at IS NULL THEN 'ingested_at' END AS reason
  FROM appointments
) r WHERE reason IS NOT NULL
"""
