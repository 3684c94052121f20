"""Cleaning and department jobs agree with their reference SQL on the small and the odd tables."""

import pytest

from tests.compare import check_against_sql
from wardline.plans import cleaning, department

CASES = [
    ("clean_appointments", cleaning.clean_appointments_job, cleaning.CLEAN_APPOINTMENTS_SQL),
    ("clean_patients", cleaning.clean_patients_job, cleaning.CLEAN_PATIENTS_SQL),
    ("clean_providers", cleaning.clean_providers_job, cleaning.CLEAN_PROVIDERS_SQL),
    ("clean_workflow_tasks", cleaning.clean_workflow_tasks_job, cleaning.CLEAN_WORKFLOW_TASKS_SQL),
    ("appointment_rejects", cleaning.appointment_rejects_job, cleaning.APPOINTMENT_REJECTS_SQL),
    ("workflow_rollup", department.workflow_rollup_job, department.WORKFLOW_ROLLUP_SQL),
    ("provider_rollup", department.provider_rollup_job, department.PROVIDER_ROLLUP_SQL),
    ("appointment_rollup", department.appointment_rollup_job, department.APPOINTMENT_ROLLUP_SQL),
    ("department_master", department.department_master_job, department.DEPARTMENT_MASTER_SQL),
    ("strain_ranking", department.strain_ranking_job, department.STRAIN_RANKING_SQL),
    ("driver_outcome_pairs", department.driver_outcome_pairs_job, department.DRIVER_OUTCOME_PAIRS_SQL),
    ("department_rankings", department.department_rankings_job, department.DEPARTMENT_RANKINGS_SQL),
    ("department_correlations", department.department_correlations_job, department.DEPARTMENT_CORRELATIONS_SQL),
    ("master_metric_correlations", department.master_metric_correlations_job,
     department.MASTER_METRIC_CORRELATIONS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, which, name, job, sql):
    source = request.getfixturevalue(which)
    check_against_sql(job(spark, source), sql, source)
