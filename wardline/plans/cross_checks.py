"""Checks across tables and files: references between the cleaned tables, and the CSV round trip."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline import session
from wardline.operators import cleaning
from wardline.plans import common, sql_text
from wardline.sources.raw import RAW_SCHEMAS, read_csv
from wardline.sources.sinks import write_csv

#: Source table, target table and the columns that refer from one to the other.
REFERENCES = [
    ("appointments", "patients", ["patient_id"]),
    ("appointments", "providers", ["provider_id", "department_id"]),
    ("appointments", "departments", ["department_id"]),
    ("providers", "departments", ["department_id"]),
    ("workflow_tasks", "departments", ["department_id"]),
]

CLEANERS = {
    "providers": cleaning.clean_providers,
    "patients": cleaning.clean_patients,
    "appointments": cleaning.clean_appointments,
    "workflow_tasks": cleaning.clean_workflow_tasks,
}


def reference_counts(source: DataFrame, target: DataFrame, keys: list[str]) -> DataFrame:
    """One row: how the rows of ``source`` find partners in ``target``.

    Both sides are first reduced to counts per key, so a key that many rows share
    costs one row in the join.
    """
    complete = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    wanted = source.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).withColumn("complete", complete)
    offered = target.where(complete).groupBy(*keys).agg(F.count(F.lit(1)).alias("partners"))
    met = wanted.join(offered, keys, "left").withColumn("partners", F.coalesce("partners", F.lit(0)))
    rows_if = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("bigint")
    return met.agg(
        rows_if(F.lit(True)).alias("rows"),
        rows_if(~F.col("complete")).alias("null_keys"),
        rows_if(F.col("partners") > 0).alias("matched"),
        rows_if(F.col("complete") & (F.col("partners") == 0)).alias("unmatched"),
        rows_if(F.col("partners") > 1).alias("multiplied"),
        F.coalesce(F.sum(F.col("n") * F.greatest("partners", F.lit(1))), F.lit(0)).cast("bigint").alias("joined_rows"),
    )


def join_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every reference between the cleaned tables: rows without a partner, and rows that a join would multiply."""
    clean = {t: f(common.raw(spark, source_dir, t)) for t, f in CLEANERS.items()}
    clean["departments"] = common.departments(spark, source_dir)
    found = [
        reference_counts(clean[source], clean[target], keys)
        .select(F.lit(source).alias("source_table"), F.lit(target).alias("target_table"), "*")
        for source, target, keys in REFERENCES
    ]
    return reduce(DataFrame.unionByName, found)


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row with the number of whole rows, repeats counted, that only one of the tables holds."""
    columns = before.columns
    sides = before.withColumn("_side", F.lit(1)).unionByName(after.withColumn("_side", F.lit(-1)))
    return sides.groupBy(*columns).agg(F.sum("_side").alias("_more")).agg(
        F.coalesce(F.sum(F.abs("_more")), F.lit(0)).cast("bigint").alias("changed_rows"))


def csv_round_trip_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the extracts from header CSV, write them as CSV and compare what is read back.

    One row per table and cleaned column: missing raw values, cleaned rows, values
    read back, and the rows that the round trip changed.
    """
    reports = []
    for table, clean in CLEANERS.items():
        root = session.output_path(spark, source_dir, f"csv/{table}")
        extract = write_csv(common.raw(spark, source_dir, table), f"{root}/raw", single_file=False)
        raw = read_csv(spark, extract, RAW_SCHEMAS[table])
        cleaned = common.publish(clean(raw), spark, source_dir, f"csv/{table}/cleaned")
        back = read_csv(spark, write_csv(cleaned, f"{root}/export", single_file=False), cleaned.schema, missing=())
        missing = {c: F.count_if(F.col(c).isNull()) if c in raw.columns else F.lit(None) for c in cleaned.columns}
        counts = raw.agg(*(m.cast("bigint").alias(c) for c, m in missing.items()), F.count(F.lit(1)))
        filled = back.agg(*(F.count(c).alias(f"filled_{c}") for c in cleaned.columns), F.count(F.lit(1)).alias("clean_rows"))
        one_row = counts.crossJoin(filled).crossJoin(changed_rows(cleaned, back))  # one row each
        entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_missing"), F.col(f"filled_{c}").alias("clean_filled"))
                   for c in cleaned.columns]
        reports.append(one_row.select("clean_rows", "changed_rows", F.explode(F.array(*entries)).alias("e")).select(
            F.lit(table).alias("table_name"), "e.column_name", "e.raw_missing", "clean_rows", "e.clean_filled", "changed_rows"))
    return reduce(DataFrame.unionByName, reports)


def _reference_sql(source: str, target: str, keys: list[str]) -> str:
    same = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    empty = " OR ".join(f"s.{k} IS NULL" for k in keys)
    return f"""
SELECT '{source}' AS source_table, '{target}' AS target_table, count(*) AS rows, count_if({empty}) AS null_keys,
       count_if(n > 0) AS matched, count_if(n = 0 AND NOT ({empty})) AS unmatched, count_if(n > 1) AS multiplied,
       CAST(coalesce(sum(greatest(n, 1)), 0) AS BIGINT) AS joined_rows
FROM (SELECT s.*, (SELECT count(*) FROM clean_{target} t WHERE {same}) AS n FROM clean_{source} s) s"""


# Reference SQL (over the raw tables as views) stating what the audit returns.
JOIN_AUDIT_SQL = f"""WITH clean_appointments AS ({sql_text.CLEANED_APPOINTMENTS}), clean_patients AS ({sql_text.CLEANED_PATIENTS}),
clean_providers AS ({sql_text.CLEANED_PROVIDERS}), clean_workflow_tasks AS ({sql_text.CLEANED_WORKFLOW_TASKS}),
clean_departments AS (SELECT * FROM departments)
""" + " UNION ALL ".join(_reference_sql(*r) for r in REFERENCES)
