"""Writing and reading the tables and files that jobs publish.

Published outputs are versioned: every run writes a new version folder under
the table's root and then appends a one-row commit record naming it. Readers
take the newest committed version, so a reader never sees a half-written
table, a rerun never deletes what an earlier run wrote, and a job may keep
reading an older version while it publishes a newer one.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession

from wardline.sources.raw import CSV_FORMAT

COMMITS = "_commits"


def new_version() -> str:
    """A version name that sorts by creation time and is unique across writers."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


def add_record(spark: SparkSession, root: str, name: str, schema: str, *values) -> None:
    """Write one row as the record ``name`` under ``root``.

    Every record has a folder of its own, so writers never touch each other's files.
    """
    spark.createDataFrame([values], schema).coalesce(1).write.mode("errorifexists").parquet(f"{root}/{name}")


def read_records(spark: SparkSession, root: str, schema: str) -> list[Row]:
    """All complete records under ``root``, none if the folder does not exist. Any other failure is raised."""
    try:
        return spark.read.schema(schema).parquet(f"{root}/*").collect()
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return []
        raise


def commit(spark: SparkSession, root: str, version: str) -> None:
    """Record ``version`` as the newest complete version of the table at ``root``."""
    add_record(spark, f"{root}/{COMMITS}", version, "version string", version)


def latest_version_path(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest committed version under ``root``, or None when nothing is committed."""
    versions = [r["version"] for r in read_records(spark, f"{root}/{COMMITS}", "version string")]
    return f"{root}/v={max(versions)}" if versions else None


def write_table(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new Parquet version under ``root``, commit it and return its folder."""
    version = new_version()
    path = f"{root}/v={version}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    commit(df.sparkSession, root, version)
    return path


def read_table(spark: SparkSession, root: str) -> DataFrame:
    """The newest committed version of the table at ``root``."""
    path = latest_version_path(spark, root)
    if path is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return spark.read.parquet(path)


def write_csv(df: DataFrame, root: str, single_file: bool = True) -> str:
    """Write a header CSV as a new committed version under ``root`` and return its folder.

    ``single_file`` gathers the rows into one part file; use it only for
    report-sized outputs, whose size is bounded by their grouping keys.
    """
    version = new_version()
    path = f"{root}/v={version}"
    out = df.repartition(1) if single_file else df
    out.write.mode("errorifexists").options(**CSV_FORMAT).csv(path)
    commit(df.sparkSession, root, version)
    return path


def save_model(model, root: str) -> str:
    """Save an MLlib model (or pipeline) as a new committed version under ``root``."""
    version = new_version()
    path = f"{root}/v={version}"
    model.write().save(path)
    commit(SparkSession.active(), root, version)
    return path
