"""Incremental refresh of the department master after new loads.

The refresh keeps additive per-department sums of the cleaned tasks and
appointments (one row per department) and the latest load time it has
processed. A run reads only rows loaded after that time (the predicate reaches
the Parquet scan), adds their sums, recomputes the small provider rollup, and
rebuilds the master from the sums. The new sums, the new master and the new
cut-off times are committed together in one record, so a run that stops half
way leaves the previous state in force and a rerun never counts a row twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline import session
from wardline.operators import cleaning, rollups
from wardline.plans import common, department
from wardline.sources.sinks import COMMITS, add_record, new_version, read_records

STATE = "master_refresh"
RECORD = "version string, task_sums string, appointment_sums string, master string, tasks_until string, appointments_until string"


def department_master_refresh_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the department master from rows loaded since the last refresh; equals a full rebuild.

    Departments and providers are small and may change in place, so their part of
    the master is always computed anew.
    """
    root = session.output_path(spark, source_dir, STATE)
    last = max(read_records(spark, f"{root}/{COMMITS}", RECORD), key=lambda r: r["version"], default=None)
    version = new_version()
    base = f"{root}/v={version}"

    def refreshed(table: str, name: str, until: str, sums: Callable[[DataFrame], DataFrame]) -> tuple[str, str | None]:
        """Folder of the table's sums over all rows so far, and the latest load time they cover.

        That time is read first and bounds the rows summed, so a load that arrives
        meanwhile waits for the next run.
        """
        new = common.raw(spark, source_dir, table)
        if last and last[until] is not None:
            new = new.where(F.col("ingested_at") > F.lit(last[until]).cast("timestamp_ntz"))
        latest = new.agg(F.max("ingested_at").cast("string")).first()[0]
        if last and latest is None:
            return last[name], last[until]
        added = sums(new.where(F.col("ingested_at") <= F.lit(latest).cast("timestamp_ntz")))
        total = added.unionByName(spark.read.parquet(last[name])) if last else added
        columns = [c for c in added.columns if c != "department_id"]
        total.groupBy("department_id").agg(*(F.sum(c).alias(c) for c in columns)).write.mode("errorifexists").parquet(f"{base}/{name}")
        return f"{base}/{name}", latest

    task_sums, tasks_until = refreshed(
        "workflow_tasks", "task_sums", "tasks_until", lambda rows: rollups.workflow_partials(cleaning.clean_workflow_tasks(rows)))
    appointment_sums, appointments_until = refreshed(
        "appointments", "appointment_sums", "appointments_until",
        lambda rows: rollups.appointment_partials(cleaning.clean_appointments(rows)))
    master = rollups.department_master(
        common.departments(spark, source_dir),
        rollups.workflow_from_partials(spark.read.parquet(task_sums)),
        rollups.provider_rollup(common.clean_providers(spark, source_dir)),
        rollups.appointment_from_partials(spark.read.parquet(appointment_sums)),
    )
    master.write.mode("errorifexists").parquet(f"{base}/master")
    add_record(spark, f"{root}/{COMMITS}", version, RECORD,
               version, task_sums, appointment_sums, f"{base}/master", tasks_until, appointments_until)
    return spark.read.parquet(f"{base}/master")


# Reference SQL (over the raw tables as views): after a refresh the master equals a full rebuild.
DEPARTMENT_MASTER_REFRESH_SQL = department.DEPARTMENT_MASTER_SQL
