"""Report jobs agree with their reference SQL on the small and the odd tables."""

import pytest

from tests.compare import check_against_sql
from wardline.plans import reports

NAMES = [
    "wait_summary_stats", "wait_histogram", "wait_by_visit_type", "status_mix", "visit_mix_within_status",
    "monthly_volume", "monthly_volume_extremes", "visit_type_summary", "patient_appointment_history",
    "comorbidity_utilization", "patient_demographics", "age_band_profile", "insurance_by_region",
    "provider_load_by_specialty", "top_overbooked_departments", "task_type_summary", "system_summary",
    "error_flag_counts", "error_training_set", "department_task_summary", "department_drilldown",
    "noshow_training_set",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_report_matches_reference_sql(spark, request, which, name):
    source = request.getfixturevalue(which)
    job = getattr(reports, f"{name}_job")
    sql = getattr(reports, f"{name.upper()}_SQL")
    check_against_sql(job(spark, source), sql, source)
