"""Invariants of the fitted models: importances, persistence, held-out quality, clustering laws, PCA."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardline.operators import features
from wardline.plans import models, scoring, segments
from wardline.streaming.appointments import upsert_appointments_job


@pytest.fixture(scope="module")
def importances(spark, medium_dir):
    return models.train_error_driver_model_job(spark, medium_dir).collect()


def test_importances_cover_all_features_and_sum_to_one(importances):
    names = {r.feature for r in importances}
    assert {"manual_minutes", "manual_workload_multiplier", "claim_denial_risk"} <= names
    assert any(n.startswith("task_type_") for n in names) and any(n.startswith("system_used_") for n in names)
    assert all(r.importance >= 0 for r in importances)
    assert abs(sum(r.importance for r in importances) - 1.0) < 1e-9


def test_report_reads_the_saved_importances(spark, medium_dir, importances, monkeypatch):
    monkeypatch.setattr(models, "train_error_driver_model_job", None)
    rows = models.error_driver_report_job(spark, medium_dir).collect()
    by_name = {r.feature: r.importance for r in importances}
    assert rows and all(r.importance == by_name[r.feature] for r in rows)


def test_error_models_share_support_and_beat_chance(spark, medium_dir):
    rows = models.error_model_comparison_job(spark, medium_dir).collect()
    support = {(r.model, r.row_label): r.support for r in rows}
    for model in ("tree", "forest"):
        assert all(support[model, label] == support["logistic", label] for label in ("0", "1"))
    assert all(r.auc > 0.6 for r in rows)


@pytest.mark.parametrize("job", [models.noshow_forest_job, models.noshow_network_job])
def test_noshow_models_beat_chance(spark, medium_dir, job):
    rows = {r.row_label: r for r in job(spark, medium_dir).collect()}
    assert rows["0"].support > 0 and rows["1"].support > 0
    assert all(r.auc > 0.6 for r in rows.values())


def test_delay_forest_metrics_are_consistent(spark, medium_dir):
    m = {r.metric: r.value for r in models.delay_forest_job(spark, medium_dir).collect()}
    assert m["rmse"] >= m["mae"] > 0 and m["r2"] <= 1


def test_tree_rules_form_trees(spark, medium_dir):
    nodes = models.tree_rules_job(spark, medium_dir).collect()
    for name in ("error", "noshow"):
        own = {r.node_id: r for r in nodes if r.model == name}
        inner = [r for r in own.values() if not r.is_leaf]
        assert inner and len(own) == 2 * len(inner) + 1
        for r in inner:
            assert r.feature and (r.threshold is None) != (r.left_values is None)
            assert own[r.left_child].samples + own[r.right_child].samples == r.samples


def test_profile_reports_cover_every_department_once(spark, medium_dir):
    assigned = segments.cluster_departments_job(spark, medium_dir).collect()
    registry = segments.cluster_registry_job(spark, medium_dir).collect()
    assert sum(r.departments for r in registry) == len(assigned)
    assert all(r.departments == len(set(r.members)) and r.members == sorted(r.members) for r in registry)
    spread = segments.cluster_strain_spread_job(spark, medium_dir).collect()
    assert sum(r.n for r in spread) == len(assigned)
    assert all(r.whisker_low <= r.q1 <= r.median <= r.q3 <= r.whisker_high for r in spread)


def test_overview_and_recommendations_follow_the_scores(spark, medium_dir):
    overview = sorted(scoring.risk_overview_job(spark, medium_dir).collect(), key=lambda r: r.position)
    risks = [r.predicted_risk for r in overview]
    assert risks == sorted(risks, reverse=True) and overview[0].departments == len(overview)
    assert overview[0].department_name in overview[0].highest_risk_departments.split(", ")
    assert overview[-1].department_name in overview[0].lowest_risk_departments.split(", ")
    advice = {r.department_id: r for r in scoring.department_recommendations_job(spark, medium_dir).collect()}
    actions = spark.read.parquet(f"{medium_dir}/profile_actions.parquet").orderBy("action_rank").collect()
    for r in overview:
        assert advice[r.department_id].predicted_risk == pytest.approx(r.predicted_risk)
        assert advice[r.department_id].actions == [a.action_text.strip() for a in actions if a.profile_name == r.profile]


def test_error_driver_report_groups(spark, medium_dir):
    from wardline.plans.models import error_driver_report

    # Importances made up for the test.
    imp = spark.createDataFrame(
        [("manual_minutes", 0.5), ("system_used_EMR", 0.1), ("system_used_Paper Form", 0.05),
         ("manual_workload_multiplier", 0.2), ("task_type_Excel Report", 0.15)],
        "feature string, importance double",
    )
    rows = {r.feature: r for r in error_driver_report(imp).collect()}
    assert rows["system_used_EMR"].group == "system" and rows["system_used_EMR"].label == "EMR"
    assert rows["system_used_Paper Form"].label == "Paper Forms"
    assert rows["manual_minutes"].label == "Manual Processing Time" and rows["manual_minutes"].position == 1
    assert rows["manual_workload_multiplier"].label == "Workload Pressure"
    assert rows["task_type_Excel Report"].group == "workflow" and rows["task_type_Excel Report"].label == "Excel Report"


def test_noshow_tree_history_variants_share_support(spark, medium_dir):
    out = models.noshow_tree_with_history_job(spark, medium_dir).collect()
    by = {(r.variant, r.row_label): r for r in out}
    for label in ("0", "1"):
        assert by[("base", label)].support == by[("history", label)].support
    assert all(r.auc > 0.6 for r in out)


def test_split_is_stable_and_near_share(spark):
    df = spark.range(20000).select(F.format_string("T%08d", "id").alias("task_id"))
    a = features.train_test_split(df, "task_id")
    b = features.train_test_split(df.repartition(7).orderBy(F.rand(3)), "task_id")
    assert a.exceptAll(b).count() == 0
    share = a.where(F.col("split") == "test").count() / 20000
    assert abs(share - 0.2) <= 0.015
    other = features.train_test_split(df, "task_id", seed=7)
    assert a.join(other, "task_id").where(a.split != other.split).count() > 0


def test_clusters_obey_nearest_centroid_law(spark, medium_dir):
    master = segments.master_table(spark, medium_dir)
    state = segments.fit_clusters(master)
    assigned = segments.assign(segments.complete_departments(master, segments.CLUSTER_FEATURES), state).collect()
    rows = segments.complete_departments(master, segments.CLUSTER_FEATURES).select(
        "department_id", *segments.CLUSTER_FEATURES).collect()
    means, stds = np.array(state["means"]), np.array(state["stds"])
    x = {r.department_id: (np.array([r[c] for c in segments.CLUSTER_FEATURES]) - means) / np.where(stds == 0, 1, stds)
         for r in rows}
    cents = np.array(state["centroids"])
    for r in assigned:
        d = np.linalg.norm(cents - x[r.department_id], axis=1)
        assert r.cluster == int(np.argmin(d))
    members = {}
    for r in assigned:
        members.setdefault(r.cluster, []).append(x[r.department_id])
    for c, pts in members.items():
        assert np.allclose(np.mean(pts, axis=0), cents[c], atol=1e-9)
    assert len(members) == 3
    assert sorted(state["names"]) == sorted(["High Processing Friction", "High Patient Demand", "Standard Operations"])


def test_pca_matches_numpy(spark, medium_dir):
    out = segments.pca_projection_job(spark, medium_dir).orderBy("department_id").collect()
    rows = segments.complete_departments(segments.master_table(spark, medium_dir), segments.CLUSTER_FEATURES) \
        .orderBy("department_id").select(*segments.CLUSTER_FEATURES).collect()
    x = np.array([[r[c] for c in segments.CLUSTER_FEATURES] for r in rows], dtype=float)
    sd = x.std(axis=0)
    z = (x - x.mean(axis=0)) / np.where(sd == 0, 1, sd)
    vals, vecs = np.linalg.eigh(np.cov(z, rowvar=False))
    order = np.argsort(vals)[::-1]
    for j, col in ((0, "pc1"), (1, "pc2")):
        v = vecs[:, order[j]]
        v = v * np.sign(v[np.argmax(np.abs(v))])
        assert np.allclose(z @ v, [r[col] for r in out], atol=1e-6)
    assert abs(out[0].explained_ratio_1 - vals[order[0]] / vals.sum()) < 1e-6
    assert abs(np.mean([r.pc1 for r in out])) < 1e-9


def test_scores_agree_with_fitting_jobs(spark, medium_dir):
    clusters = {r.department_id: r.profile for r in segments.cluster_departments_job(spark, medium_dir).collect()}
    risk = {r.department_id: r.predicted for r in segments.risk_forest_job(spark, medium_dir).collect()}
    scored = {r.department_id: r for r in scoring.score_departments_job(spark, medium_dir).collect()}
    for d, profile in clusters.items():
        assert scored[d].profile == profile
    for d, pred in risk.items():
        assert abs(scored[d].predicted_risk - pred) < 1e-9
    scenarios = scoring.score_scenarios_job(spark, medium_dir)
    per_dept = scenarios.groupBy("department_id").count().collect()
    assert per_dept and all(r["count"] == 546 for r in per_dept)


def test_scenario_at_actual_values_equals_batch_score(spark, medium_dir):
    master = segments.master_table(spark, medium_dir)
    model = segments.load_risk_forest(spark, medium_dir, master)
    base = master.na.drop(subset=segments.RISK_NUMERIC + [segments.RISK_CATEGORICAL])
    row = base.orderBy("department_id").first()
    moved = base.where(F.col("department_id") == row.department_id).withColumn(
        "manual_workload_multiplier", F.lit(1.5)).withColumn("claim_denial_risk", F.lit(0.25))
    direct = model.transform(moved).first().prediction
    grid = scoring.score_scenarios_job(spark, medium_dir).where(
        (F.col("department_id") == row.department_id) & (F.col("multiplier") == 1.5) & (F.col("denial_risk") == 0.25)
    ).first()
    assert abs(grid.predicted_risk - direct) < 1e-12


def test_rebalance_evens_classes(spark):
    df = spark.createDataFrame([(float(i % 5 == 0),) for i in range(1000)], "label double")
    counts = {r.label: r["count"] for r in models.rebalance(df).groupBy("label").count().collect()}
    assert abs(counts[1.0] - counts[0.0]) <= 0.05 * counts[0.0]


def test_profile_summaries_agree_with_clustering(spark, medium_dir):
    assigned = segments.cluster_departments_job(spark, medium_dir).collect()
    long = segments.cluster_profile_job(spark, medium_dir).collect()
    sizes = {r.profile: r.departments for r in long}
    assert sum(sizes.values()) == len(assigned)
    wide = {r.metric: r for r in segments.cluster_profile_wide_job(spark, medium_dir).collect()}
    for profile, size in sizes.items():
        assert wide["departments"][profile] == size
    for r in long:
        got = wide[r.metric][r.profile]
        assert (got is None and r.mean is None) or abs(got - r.mean) < 1e-9


def test_risk_metrics_match_held_out_rows(spark, medium_dir):
    rows = [r for r in segments.risk_forest_job(spark, medium_dir).collect() if r.split == "test"]
    m = segments.risk_forest_metrics_job(spark, medium_dir).first()
    resid = [r.actual - r.predicted for r in rows]
    mean = sum(r.actual for r in rows) / len(rows)
    ss_tot = sum((r.actual - mean) ** 2 for r in rows)
    assert m.n == len(rows)
    assert abs(m.rmse - (sum(x * x for x in resid) / len(rows)) ** 0.5) < 1e-9
    assert abs(m.mae - sum(abs(x) for x in resid) / len(rows)) < 1e-9
    assert abs(m.r2 - (1 - sum(x * x for x in resid) / ss_tot)) < 1e-9


def test_next_months_noshow_scores(spark, medium_dir):
    rows = models.score_next_noshows_job(spark, medium_dir)
    current = upsert_appointments_job(spark, medium_dir)
    newest = current.agg(F.max(F.trunc("appointment_date", "month"))).first()[0]
    coming = current.where(F.trunc("appointment_date", "month") == F.lit(newest))
    assert rows.count() == rows.select("appointment_id").distinct().count() == coming.count()
    low, high, scored = rows.agg(F.min("noshow_score"), F.max("noshow_score"), F.count("noshow_score")).first()
    assert 0 <= low < high <= 1 and scored > 0
