"""Checks across tables, the CSV round trip, and reports by department."""

import numpy as np
import pytest

from tests.compare import check_against_sql
from wardline.plans import cross_checks, department, reports, segments
from wardline.sources.raw import read_csv
from wardline.sources.sinks import write_csv


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job, sql", [
    (cross_checks.join_audit_job, cross_checks.JOIN_AUDIT_SQL),
    (reports.provider_strain_by_department_job, reports.PROVIDER_STRAIN_BY_DEPARTMENT_SQL),
    (reports.daily_task_backlog_job, reports.DAILY_TASK_BACKLOG_SQL),
])
def test_reports_match_reference_sql(spark, request, folder, job, sql):
    source = request.getfixturevalue(folder)
    check_against_sql(job(spark, source), sql, source)


def test_csv_keeps_every_text(spark, scratch_dir):
    texts = [None, "", " padded ", "a,b", 'say "hi"', "two\nlines", "return\r\nline", "\\", '"', "n/a", "NaN", "tab\t", "é"]
    df = spark.createDataFrame([(i, t, float(i) / 3) for i, t in enumerate(texts)], "i long, t string, x double")
    path = write_csv(df, scratch_dir + "/csv", single_file=False)
    assert {r["i"]: r["t"] for r in read_csv(spark, path, df.schema, missing=()).collect()} == dict(enumerate(texts))
    raw = {r["i"]: r["t"] for r in read_csv(spark, path, df.schema).collect()}
    assert [i for i, t in raw.items() if t is None] and {i for i, t in raw.items() if t is None} == {0, 1, 9, 10}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_round_trip_changes_no_row(spark, request, folder):
    rows = cross_checks.csv_round_trip_job(spark, request.getfixturevalue(folder)).collect()
    assert {r["table_name"] for r in rows} == set(cross_checks.CLEANERS)
    assert all(r["changed_rows"] == 0 and r["clean_rows"] > 0 for r in rows)
    assert {r["column_name"] for r in rows if r["raw_missing"] is None} == {"high_admin_strain_flag", "processing_days"}


def test_changed_rows_are_counted(spark):
    a = spark.createDataFrame([(1,), (1,), (2,)], "x int")
    b = spark.createDataFrame([(1,), (3,), (None,)], "x int")
    assert cross_checks.changed_rows(a, b).first()[0] == 4


def test_clusters_of_each_feature_set(spark, medium_dir):
    rows = segments.cluster_feature_sets_job(spark, medium_dir).collect()
    master = {r["department_id"]: r for r in department.master_with_strain(segments.master_table(spark, medium_dir)).collect()}
    for name, columns in segments.FEATURE_SETS.items():
        own = [r for r in rows if r["feature_set"] == name]
        x = np.array([[master[r["department_id"]][c] for c in columns] for r in own], float)
        z = (x - x.mean(axis=0)) / np.where(x.std(axis=0) == 0, 1, x.std(axis=0))
        cluster = np.array([r["cluster"] for r in own])
        assert set(cluster) == {0, 1, 2}
        means = np.array([z[cluster == k].mean(axis=0) for k in range(3)])
        far = np.linalg.norm(z[:, None] - means, axis=2)
        assert np.allclose(far[np.arange(len(z)), cluster], [r["distance"] for r in own])
        assert (far.min(axis=1) >= far[np.arange(len(z)), cluster] - 1e-9).all()
        strain = np.array([r["composite_strain_score"] for r in own])
        assert np.all(np.diff([strain[cluster == k].mean() for k in range(3)]) >= 0)
