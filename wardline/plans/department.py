"""Department scorecards: rollups, the department master and the strain ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline import session
from wardline.functions import flag, overall_risk
from wardline.operators import rollups, stats
from wardline.plans import common, sql_text

# Master metrics whose z-scores average into the composite strain score.
STRAIN_METRICS = ["total_manual_minutes", "avg_overbooking", "avg_wait_days", "noshow_rate", "error_rate"]

# Master metrics of the wider correlation analysis.
MASTER_CORRELATION_METRICS = [
    "total_manual_minutes", "avg_manual_minutes", "task_count", "error_rate", "avg_overbooking",
    "strain_rate", "provider_count", "avg_wait_days", "noshow_rate", "appt_count",
    "manual_workload_multiplier",
]

# Department attributes compared in the department analysis.
DEPARTMENT_ATTRIBUTES = [
    "annual_budget", "base_wait_days", "manual_workload_multiplier", "claim_denial_risk", "lab_delay_risk",
]


def workflow_rollup_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per department: manual minutes, task count and error rate of the cleaned tasks."""
    return rollups.workflow_rollup(common.clean_tasks(spark, source_dir))


def provider_rollup_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per department: mean overbooking, strained-provider share and provider count."""
    return rollups.provider_rollup(common.clean_providers(spark, source_dir))


def appointment_rollup_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per department: mean wait, no-show rate by status and appointment count."""
    return rollups.appointment_rollup(common.clean_appointments(spark, source_dir))


def build_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """The department master, computed from the raw extracts (not yet written)."""
    return rollups.department_master(
        common.departments(spark, source_dir),
        rollups.workflow_rollup(common.clean_tasks(spark, source_dir)),
        rollups.provider_rollup(common.clean_providers(spark, source_dir)),
        rollups.appointment_rollup(common.clean_appointments(spark, source_dir)),
    )


def department_master_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and write the 18-column department master."""
    return common.publish(build_master(spark, source_dir), spark, source_dir, "department_master")


def master_with_strain(master: DataFrame) -> DataFrame:
    """The master plus ``composite_strain_score`` over all its departments."""
    return stats.composite_zscore(master, STRAIN_METRICS)


def strain_ranking(master: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` departments with the highest composite strain score (nulls last, ties by id)."""
    scored = master_with_strain(master)
    order = [F.col("composite_strain_score").desc_nulls_last(), F.col("department_id").asc()]
    top = scored.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "department_id",
        "department_name",
        "composite_strain_score",
        *STRAIN_METRICS,
    )


def strain_ranking_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """From the raw extracts: write the master, then rank the ten most strained departments."""
    master = department_master_job(spark, source_dir)
    return strain_ranking(master)


def department_rankings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank departments on budget, base wait, denial risk, lab delay risk and overall risk."""
    depts = common.departments(spark, source_dir).withColumn(
        "overall_risk", overall_risk("manual_workload_multiplier", "claim_denial_risk", "lab_delay_risk")
    )
    metrics = ["annual_budget", "base_wait_days", "claim_denial_risk", "lab_delay_risk", "overall_risk"]
    long = depts.select(
        "department_id",
        "department_name",
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
        ).alias("m"),
    ).select("m.metric", "department_id", "department_name", "m.value")
    w = Window.partitionBy("metric").orderBy(F.col("value").desc_nulls_last(), F.col("department_id"))
    return long.withColumn("position", F.row_number().over(w).cast("int"))


def department_correlations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson correlations between the five department attributes (25 ordered pairs)."""
    return stats.correlation_matrix(common.departments(spark, source_dir), DEPARTMENT_ATTRIBUTES)


def master_metric_correlations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairwise-complete correlations among eleven master metrics (121 ordered pairs).

    The master is written first, so the correlation aggregate runs over the stored
    department rows rather than on top of the cleaning plans.
    """
    master = department_master_job(spark, source_dir)
    return stats.correlation_matrix(master, MASTER_CORRELATION_METRICS)


def driver_outcome_pairs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per department, three driver-versus-outcome pairs: workload, wait and budget against results."""
    master = common.publish(build_master(spark, source_dir), spark, source_dir, "department_master")
    return master_with_strain(master).select(
        "department_id", "department_name", "manual_workload_multiplier", "total_manual_minutes",
        "base_wait_days", "avg_wait_days", "annual_budget", "composite_strain_score",
    )


# Reference SQL (over the raw tables as views) stating what the department jobs return.
_CLEAN_CTES = (
    f"cleaned_tasks AS ({sql_text.CLEANED_WORKFLOW_TASKS}), "
    f"cleaned_providers AS ({sql_text.CLEANED_PROVIDERS}), "
    f"cleaned_appointments AS ({sql_text.CLEANED_APPOINTMENTS})"
)
_ROLLUP_CTES = """
workflow AS (
  SELECT department_id, sum(manual_minutes) AS total_manual_minutes, avg(manual_minutes) AS avg_manual_minutes,
         count(*) AS task_count, avg(CASE WHEN error_flag = 'Y' THEN 1 ELSE 0 END) AS error_rate
  FROM cleaned_tasks WHERE department_id IS NOT NULL GROUP BY department_id),
provider AS (
  SELECT department_id, avg(overbooking_index) AS avg_overbooking, avg(high_admin_strain_flag) AS strain_rate,
         count(*) AS provider_count
  FROM cleaned_providers WHERE department_id IS NOT NULL GROUP BY department_id),
appointment AS (
  SELECT department_id, avg(wait_days) AS avg_wait_days,
         avg(CASE WHEN status = 'No Show' THEN 1 ELSE 0 END) AS noshow_rate, count(*) AS appt_count
  FROM cleaned_appointments GROUP BY department_id)
"""
_MASTER_CTE = """
master AS (
  SELECT d.department_id, d.department_name, d.location, d.annual_budget, d.base_wait_days,
         d.manual_workload_multiplier, d.claim_denial_risk, d.lab_delay_risk,
         w.total_manual_minutes, w.avg_manual_minutes, w.task_count, w.error_rate,
         p.avg_overbooking, p.strain_rate, p.provider_count,
         a.avg_wait_days, a.noshow_rate, a.appt_count
  FROM departments d
  LEFT JOIN workflow w ON w.department_id = d.department_id
  LEFT JOIN provider p ON p.department_id = d.department_id
  LEFT JOIN appointment a ON a.department_id = d.department_id)
"""


def _strain_cte() -> str:
    stats_cols = ", ".join(
        f"avg({m}) AS m_{m}, stddev_samp({m}) AS s_{m}, count({m}) AS n_{m}" for m in STRAIN_METRICS
    )
    zs = [f"CASE WHEN n_{m} >= 2 AND s_{m} > 0 THEN ({m} - m_{m}) / s_{m} END" for m in STRAIN_METRICS]
    total = " + ".join(f"coalesce({z}, 0.0)" for z in zs)
    count = " + ".join(f"(CASE WHEN ({z}) IS NOT NULL THEN 1 ELSE 0 END)" for z in zs)
    return (
        f"strain_stats AS (SELECT {stats_cols} FROM master), "
        f"scored AS (SELECT master.*, CASE WHEN ({count}) > 0 THEN ({total}) / ({count}) END "
        f"AS composite_strain_score FROM master, strain_stats)"
    )


WORKFLOW_ROLLUP_SQL = f"WITH {_CLEAN_CTES}, {_ROLLUP_CTES} SELECT * FROM workflow"
PROVIDER_ROLLUP_SQL = f"WITH {_CLEAN_CTES}, {_ROLLUP_CTES} SELECT * FROM provider"
APPOINTMENT_ROLLUP_SQL = f"WITH {_CLEAN_CTES}, {_ROLLUP_CTES} SELECT * FROM appointment"
DEPARTMENT_MASTER_SQL = f"WITH {_CLEAN_CTES}, {_ROLLUP_CTES}, {_MASTER_CTE} SELECT * FROM master"

STRAIN_RANKING_SQL = f"""
WITH {_CLEAN_CTES}, {_ROLLUP_CTES}, {_MASTER_CTE}, {_strain_cte()}
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY composite_strain_score DESC NULLS LAST, department_id) AS INTEGER) AS rank,
         department_id, department_name, composite_strain_score,
         total_manual_minutes, avg_overbooking, avg_wait_days, noshow_rate, error_rate
  FROM scored) r
WHERE rank <= 10
"""

DRIVER_OUTCOME_PAIRS_SQL = f"""
WITH {_CLEAN_CTES}, {_ROLLUP_CTES}, {_MASTER_CTE}, {_strain_cte()}
SELECT department_id, department_name, manual_workload_multiplier, total_manual_minutes,
       base_wait_days, avg_wait_days, annual_budget, composite_strain_score
FROM scored
"""

DEPARTMENT_RANKINGS_SQL = " UNION ALL ".join(
    f"""SELECT '{m}' AS metric, department_id, department_name, CAST({expr} AS DOUBLE) AS value,
       CAST(row_number() OVER (ORDER BY {expr} DESC NULLS LAST, department_id) AS INTEGER) AS position
FROM departments"""
    for m, expr in [
        ("annual_budget", "annual_budget"),
        ("base_wait_days", "base_wait_days"),
        ("claim_denial_risk", "claim_denial_risk"),
        ("lab_delay_risk", "lab_delay_risk"),
        ("overall_risk", "(manual_workload_multiplier + claim_denial_risk + lab_delay_risk)"),
    ]
)


def _correlation_sql(source: str, cols: list[str]) -> str:
    parts = []
    for a in cols:
        for b in cols:
            both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
            xa = f"CASE WHEN {both} THEN CAST({a} AS DOUBLE) END"
            xb = f"CASE WHEN {both} THEN CAST({b} AS DOUBLE) END"
            denom = f"(stddev_samp({xa}) * stddev_samp({xb}))"
            r = f"CASE WHEN count({xa}) >= 2 AND {denom} > 0 THEN covar_samp({xa}, {xb}) / {denom} END"
            r = f"CASE WHEN ({r}) IS NULL THEN NULL ELSE {'1.0' if a == b else f'greatest(-1.0, least(1.0, {r}))'} END"
            parts.append(f"SELECT '{a}' AS x, '{b}' AS y, {r} AS corr FROM {source}")
    return " UNION ALL ".join(parts)


DEPARTMENT_CORRELATIONS_SQL = _correlation_sql("departments", DEPARTMENT_ATTRIBUTES)
MASTER_METRIC_CORRELATIONS_SQL = (
    f"WITH {_CLEAN_CTES}, {_ROLLUP_CTES}, {_MASTER_CTE} " + _correlation_sql("master", MASTER_CORRELATION_METRICS)
)


MONTHLY_METRICS = ["total_manual_minutes", "error_rate", "avg_wait_days", "noshow_rate"]


def monthly_strain(tasks: DataFrame, appts: DataFrame) -> DataFrame:
    """Per department and calendar month: four strain metrics, their mean z-score over all rows, and its change in a month."""
    month = lambda rows, date: rows.where(F.col("department_id").isNotNull() & F.col(date).isNotNull()).groupBy(
        "department_id", F.trunc(date, "month").alias("month"))
    work = month(tasks, "created_date").agg(
        F.sum("manual_minutes").alias("total_manual_minutes"), F.avg(flag(F.col("error_flag") == "Y")).alias("error_rate"))
    visits = month(appts, "appointment_date").agg(
        F.avg("wait_days").alias("avg_wait_days"), F.avg(flag(F.col("status") == "No Show")).alias("noshow_rate"))
    rows = session.materialize(work.join(visits, ["department_id", "month"], "full"))
    scored = stats.composite_zscore(rows, MONTHLY_METRICS, "strain_score")
    earlier = Window.partitionBy("department_id").orderBy("month")
    follows = F.add_months(F.lag("month").over(earlier), 1) == F.col("month")
    change = F.when(follows, F.col("strain_score") - F.lag("strain_score").over(earlier))
    return scored.select("department_id", "month", *MONTHLY_METRICS, "strain_score", change.alias("change"))


def department_monthly_strain_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly strain of every department, comparable between months, to see whether it improves after a change."""
    return monthly_strain(common.clean_tasks(spark, source_dir), common.clean_appointments(spark, source_dir))


_Z = ", ".join(f"({m} - avg({m}) OVER ()) / nullif(stddev_samp({m}) OVER (), 0)" for m in MONTHLY_METRICS)
DEPARTMENT_MONTHLY_STRAIN_SQL = f"""
WITH work AS (SELECT department_id, CAST(date_trunc('month', created_date) AS DATE) AS month, sum(manual_minutes) AS total_manual_minutes,
                     avg(CASE WHEN error_flag = 'Y' THEN 1 ELSE 0 END) AS error_rate
              FROM ({sql_text.CLEANED_WORKFLOW_TASKS}) t WHERE department_id IS NOT NULL AND created_date IS NOT NULL GROUP BY 1, 2),
visits AS (SELECT department_id, CAST(date_trunc('month', appointment_date) AS DATE) AS month, avg(wait_days) AS avg_wait_days,
                  avg(CASE WHEN status = 'No Show' THEN 1 ELSE 0 END) AS noshow_rate
           FROM ({sql_text.CLEANED_APPOINTMENTS}) a WHERE department_id IS NOT NULL AND appointment_date IS NOT NULL GROUP BY 1, 2),
scored AS (SELECT *, list_avg([{_Z}]) AS strain_score FROM work FULL JOIN visits USING (department_id, month))
SELECT s.department_id, s.month, {", ".join("s." + m for m in MONTHLY_METRICS)}, s.strain_score, s.strain_score - b.strain_score AS change
FROM scored s LEFT JOIN scored b ON b.department_id = s.department_id AND b.month = s.month - INTERVAL 1 MONTH"""
