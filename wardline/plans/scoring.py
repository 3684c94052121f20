"""Dashboard scoring: profile, predicted risk and strain per department, and what-if scenarios.

Scoring loads the saved profile model and risk forest (fitting and saving them
first when none exist) and writes one scored department table that the
overview and recommendation queries read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.functions import strip_ws
from wardline.plans import common, department, segments

# What-if grid: workload multiplier 0.5 to 3.0 by 0.1, claim denial risk 0.0 to 1.0 by 0.05.
MULTIPLIER_STEPS = (0.5, 0.1, 26)
DENIAL_STEPS = (0.0, 0.05, 21)


def _predict_risk(model, master: DataFrame) -> DataFrame:
    """Risk prediction per department; null where a model input is missing."""
    inputs = segments.RISK_NUMERIC + [segments.RISK_CATEGORICAL]
    complete = master.na.drop(subset=inputs)
    predicted = model.transform(complete).select("department_id", F.col("prediction").alias("predicted_risk"))
    return master.select("department_id").join(predicted, "department_id", "left")


def score_departments(master: DataFrame, clusters: dict, risk) -> DataFrame:
    """Profile, predicted risk and strain of every department, by a fitted profile model and risk forest."""
    profiles = segments.assign(master, clusters).select("department_id", "profile")
    strain = department.master_with_strain(master).select("department_id", "department_name", "composite_strain_score")
    return (
        strain.join(profiles, "department_id", "left")
        .join(_predict_risk(risk, master), "department_id", "left")
        .select("department_id", "department_name", "profile", "predicted_risk", "composite_strain_score")
    )


def score_departments_job(spark: SparkSession, source_dir: str, master: DataFrame | None = None) -> DataFrame:
    """Score every department with the saved models and write the scored department table.

    ``master`` is the department master where the caller has built it already.
    """
    master = segments.master_table(spark, source_dir) if master is None else master
    scored = score_departments(
        master, segments.load_clusters(spark, source_dir, master), segments.load_risk_forest(spark, source_dir, master))
    return common.publish(scored, spark, source_dir, "scored_departments")


def risk_overview_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Departments ranked by predicted risk, with the count and the lowest- and highest-risk names (ties kept)."""
    scored = score_departments_job(spark, source_dir).where(F.col("predicted_risk").isNotNull())
    extremes = scored.agg(
        F.count(F.lit(1)).cast("bigint").alias("departments"),
        F.min("predicted_risk").alias("lo"),
        F.max("predicted_risk").alias("hi"),
    )
    stats = extremes.first()
    lowest = scored.where(F.col("predicted_risk") == F.lit(stats["lo"])).agg(
        F.array_join(F.sort_array(F.collect_list("department_name")), ", ").alias("n")).first()["n"]
    highest = scored.where(F.col("predicted_risk") == F.lit(stats["hi"])).agg(
        F.array_join(F.sort_array(F.collect_list("department_name")), ", ").alias("n")).first()["n"]
    order = [F.col("predicted_risk").desc(), F.col("department_id")]
    return scored.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "department_id", "department_name", "profile", "predicted_risk",
        F.lit(stats["departments"]).cast("bigint").alias("departments"),
        F.lit(lowest).alias("lowest_risk_departments"),
        F.lit(highest).alias("highest_risk_departments"),
    )


def department_recommendations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per department: risk, profile, key metrics and the ordered action list of its profile."""
    master = segments.master_table(spark, source_dir)
    scored = score_departments_job(spark, source_dir, master)
    metrics = master.select("department_id", "avg_manual_minutes", "avg_wait_days", "error_rate", "noshow_rate")
    actions = common.raw(spark, source_dir, "profile_actions").groupBy("profile_name").agg(
        F.sort_array(F.collect_list(F.struct("action_rank", strip_ws("action_text").alias("text")))).alias("a")
    ).select(F.col("profile_name").alias("profile"), F.col("a.text").alias("actions"))
    return (
        scored.join(metrics, "department_id", "left")
        .join(actions, "profile", "left")
        .select("department_id", "department_name", "profile", "predicted_risk", "composite_strain_score",
                "avg_manual_minutes", "avg_wait_days", "error_rate", "noshow_rate",
                F.coalesce(F.col("actions"), F.array().cast("array<string>")).alias("actions"))
    )


def score_scenarios_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted risk of every department under each workload multiplier and denial risk of the grid.

    Each department row is expanded into its 546 scenarios with ``explode`` (no
    join), the two inputs are overridden and the saved risk model scores them.
    """
    master = segments.master_table(spark, source_dir)
    model = segments.load_risk_forest(spark, source_dir, master)
    others = [c for c in segments.RISK_NUMERIC + [segments.RISK_CATEGORICAL]
              if c not in ("manual_workload_multiplier", "claim_denial_risk")]
    m0, mstep, mcount = MULTIPLIER_STEPS
    d0, dstep, dcount = DENIAL_STEPS
    base = master.na.drop(subset=others).select("department_id", *others)
    grid = (
        base.withColumn("_m", F.explode(F.sequence(F.lit(0), F.lit(mcount - 1))))
        .withColumn("_d", F.explode(F.sequence(F.lit(0), F.lit(dcount - 1))))
        .withColumn("manual_workload_multiplier", F.round(F.lit(m0) + F.col("_m") * F.lit(mstep), 2))
        .withColumn("claim_denial_risk", F.round(F.lit(d0) + F.col("_d") * F.lit(dstep), 2))
    )
    return model.transform(grid).select(
        "department_id",
        F.col("manual_workload_multiplier").alias("multiplier"),
        F.col("claim_denial_risk").alias("denial_risk"),
        F.col("prediction").alias("predicted_risk"),
    )
