"""Physical plans stay on the JVM, push filters into the scan and read only the needed columns."""

import pytest
from wardline.plans import cleaning, common, department, reports


def _plan(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("job", [
    cleaning.clean_appointments_job, cleaning.clean_patients_job, cleaning.clean_workflow_tasks_job,
    department.strain_ranking_job, reports.noshow_training_set_job, reports.comorbidity_utilization_job,
])
def test_no_python_evaluation(spark, small_dir, capsys, job):
    plan = _plan(job(spark, small_dir), capsys)
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_task_rollup_filters_at_scan_and_skips_date_parsing(spark, small_dir, capsys):
    plan = _plan(department.workflow_rollup_job(spark, small_dir), capsys)
    assert "PushedFilters: [IsNotNull(manual_minutes), GreaterThanOrEqual(manual_minutes,0.0)" in plan
    assert "try_to_date" not in plan and "to_date" not in plan


def test_narrow_query_reads_only_its_columns(spark, small_dir, capsys):
    plan = _plan(common.raw(spark, small_dir, "appointments").groupBy("department_id").count(), capsys)
    assert "ReadSchema: struct<department_id:string>" in plan


def test_incomplete_appointments_are_left_out_by_the_scan(spark, small_dir, capsys):
    plan = _plan(common.clean_appointments(spark, small_dir), capsys)
    pushed = next(line for line in plan.splitlines() if "PushedFilters" in line)
    assert "GreaterThanOrEqual(wait_days,0.0)" in pushed and "IsNotNull(department_id)" in pushed


def test_history_report_cleans_the_appointments_once(spark, small_dir):
    report = reports.patient_appointment_history_job(spark, small_dir)
    report.collect()
    final = report._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") == 1 and "ReusedExchange" in final


def test_frequent_patients_are_found_without_parsing_dates(spark, small_dir, capsys, monkeypatch):
    counted = []
    spread = reports.spread_join
    monkeypatch.setattr(reports, "spread_join", lambda rows, other, key, among: counted.append(among) or spread(rows, other, key, among))
    reports.noshow_training_set_job(spark, small_dir)
    assert "gettimestamp" not in _plan(counted[0], capsys) and counted[0].columns == ["patient_id"]
