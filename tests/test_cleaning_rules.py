"""Row accounting of the appointment cleaning and the drill-down of a department without tasks."""

from pyspark.sql import functions as F

from wardline.operators import cleaning
from wardline.plans import common, reports


def test_every_raw_appointment_is_kept_or_quarantined_once(spark, odd_dir):
    raw = common.raw(spark, odd_dir, "appointments")
    kept = cleaning.clean_appointments(raw).count()
    rejects = cleaning.appointment_rejects(raw)
    assert kept + rejects.count() == raw.count()
    assert rejects.where(F.col("reason").isNull()).count() == 0
    # A rejected row's first reason really fails: e.g. 'wait_days' rows have a null or negative wait.
    bad_wait = rejects.where(F.col("reason") == "wait_days")
    assert bad_wait.where(F.col("wait_days").isNotNull() & (F.col("wait_days") >= 0)).count() == 0


def test_drilldown_of_department_without_tasks_is_empty(spark, odd_dir):
    summary = reports.department_task_summary(reports.error_training_set_job(spark, odd_dir))
    depts = common.departments(spark, odd_dir)
    assert reports.department_drilldown(summary, depts, "D999").count() == 0
    busy = reports.department_drilldown(summary, depts, "D017").collect()
    assert busy and [r.position for r in busy] == list(range(1, len(busy) + 1))
    totals = [r.total_manual_minutes for r in busy]
    assert totals == sorted(totals, reverse=True)
