"""Shared inputs of the jobs: raw extracts and their cleaned forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardline import session
from wardline.operators import cleaning
from wardline.sources import raw as raw_io
from wardline.sources.sinks import write_table


def raw(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """A raw extract with its fixed schema."""
    session.prepare(spark)
    return raw_io.read_raw(spark, source_dir, table)


def departments(spark: SparkSession, source_dir: str) -> DataFrame:
    return raw(spark, source_dir, "departments")


def clean_appointments(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.clean_appointments(raw(spark, source_dir, "appointments"))


def clean_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.clean_patients(raw(spark, source_dir, "patients"))


def clean_providers(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.clean_providers(raw(spark, source_dir, "providers"))


def clean_tasks(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.clean_workflow_tasks(raw(spark, source_dir, "workflow_tasks"))


def report_appointments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned appointments with whole-row repeats removed, the input of every appointment report."""
    return clean_appointments(spark, source_dir).dropDuplicates()


def publish(df: DataFrame, spark: SparkSession, source_dir: str, name: str,
            partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the output table ``name`` and return the written table.

    Each call writes a new committed version (see :mod:`wardline.sources.sinks`).
    Reading the written version back cuts the lineage: later steps start from
    the stored rows instead of recomputing them.
    """
    path = write_table(df, session.output_path(spark, source_dir, name), partition_by)
    return spark.read.parquet(path)

