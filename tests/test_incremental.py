"""Merges, streams and the master refresh end with the same rows as the batch jobs."""

import os
import tempfile
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of
from wardline.operators import cleaning
from wardline.plans import common, department, refresh
from wardline.sources.sinks import latest_version_path, read_table, write_table
from wardline.streaming import appointments as appt_stream


def _loads(source_dir: str, table: str, parts: int):
    """The raw table split into ``parts`` loads by load time, as Arrow tables in arrival order."""
    data = pq.read_table(os.path.join(source_dir, f"{table}.parquet")).sort_by("ingested_at")
    n = data.num_rows
    bounds = [round(n * i / parts) for i in range(parts + 1)]
    # Keep rows with the same load time in the same load, as a loader would.
    ts = data.column("ingested_at").to_pylist()
    for i in range(1, parts):
        while 0 < bounds[i] < n and ts[bounds[i]] == ts[bounds[i] - 1]:
            bounds[i] += 1
    return [data.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(parts)]


def _land(landing: str, table: str, loads, start: int, stop: int):
    for i in range(start, stop):
        pq.write_table(loads[i], os.path.join(landing, f"{table}_{i:03d}.parquet"))


@pytest.fixture()
def landing():
    return tempfile.mkdtemp(prefix="wardline-landing-")


def test_commits_from_several_threads(spark, scratch_dir):
    root = scratch_dir + "/table"
    with ThreadPoolExecutor(6) as pool:
        paths = list(pool.map(lambda i: write_table(spark.range(i, i + 1), root), range(12)))
    assert latest_version_path(spark, root) == max(paths)
    assert len(set(paths)) == 12


def test_unreadable_table_is_an_error_and_a_missing_one_is_not(spark, odd_dir, scratch_dir):
    path = scratch_dir + "/versions"
    assert appt_stream.current_state(spark, path).count() == 0
    appt_stream.merge_load(path, common.raw(spark, odd_dir, "appointments"))
    part = next(Path(path).glob("part-*.parquet"))
    part.write_bytes(b"damaged")
    for crc in part.parent.glob(".*.crc"):
        crc.unlink()
    with pytest.raises(Exception, match="(?i)parquet|damaged|file"):
        appt_stream.merge_load(path, common.raw(spark, odd_dir, "appointments"))


def test_load_that_comes_again_adds_no_rows(spark, odd_dir, scratch_dir):
    raw = common.raw(spark, odd_dir, "appointments")
    path = scratch_dir + "/versions"
    appt_stream.merge_load(path, raw)
    stored = spark.read.parquet(path).count()
    appt_stream.merge_load(path, raw.limit(50))
    appt_stream.merge_load(path, raw)
    assert spark.read.parquet(path).count() == stored
    assert_same_rows(rows_of(appt_stream.current_state(spark, path)), rows_of(appt_stream.latest_appointments(cleaning.clean_appointments(raw))))


def test_upsert_any_grouping_and_replay(spark, odd_dir):
    loads = _loads(odd_dir, "appointments", 3)
    schema = common.raw(spark, odd_dir, "appointments").schema
    frames = [spark.createDataFrame(t).select([F.col(f.name).cast(f.dataType) for f in schema.fields]) for t in loads]
    want = appt_stream.latest_appointments(cleaning.clean_appointments(common.raw(spark, odd_dir, "appointments")))

    one = tempfile.mkdtemp(prefix="wardline-upsert-a-") + "/versions"
    for f in frames:
        appt_stream.merge_load(one, f)
    appt_stream.merge_load(one, frames[1])  # replaying a load changes nothing

    other = tempfile.mkdtemp(prefix="wardline-upsert-b-") + "/versions"
    appt_stream.merge_load(other, frames[2].unionByName(frames[0]))
    appt_stream.merge_load(other, frames[1])

    expected = rows_of(want)
    assert_same_rows(rows_of(appt_stream.current_state(spark, one)), expected)
    assert_same_rows(rows_of(appt_stream.current_state(spark, other)), expected)
    ids = appt_stream.current_state(spark, one).groupBy("appointment_id").count().where(F.col("count") > 1).count()
    assert ids == 0


def test_stream_current_state_restart_equals_upsert(spark, odd_dir, landing):
    loads = _loads(odd_dir, "appointments", 3)
    _land(landing, "appointments", loads, 0, 1)
    appt_stream.stream_appointment_current_state_job(spark, landing)
    _land(landing, "appointments", loads, 1, 3)
    got = appt_stream.stream_appointment_current_state_job(spark, landing)
    want = appt_stream.latest_appointments(cleaning.clean_appointments(common.raw(spark, odd_dir, "appointments")))
    assert_same_rows(rows_of(got), rows_of(want))


def test_stream_daily_appointments_equals_brute_force(spark, odd_dir, landing):
    loads = _loads(odd_dir, "appointments", 3)
    _land(landing, "appointments", loads, 0, 2)
    appt_stream.stream_daily_appointments_job(spark, landing)
    _land(landing, "appointments", loads, 2, 3)
    got = appt_stream.stream_daily_appointments_job(spark, landing)
    rows = appt_stream.with_day_and_lateness(cleaning.clean_appointments(common.raw(spark, odd_dir, "appointments")))
    want = rows.where(~F.col("late")).groupBy("department_id", "day").agg(
        F.count_distinct("appointment_id").alias("appointments"))
    assert_same_rows(rows_of(got), rows_of(want))
    late = appt_stream.late_rows(spark, landing)
    assert late.count() == rows.where(F.col("late")).count()


def test_master_refresh_equals_full_rebuild(spark, odd_dir):
    source = tempfile.mkdtemp(prefix="wardline-refresh-")
    for table in ("departments", "providers", "profile_actions", "patients"):
        pq.write_table(pq.read_table(os.path.join(odd_dir, f"{table}.parquet")), os.path.join(source, f"{table}.parquet"))
    tasks = _loads(odd_dir, "workflow_tasks", 2)
    appts = _loads(odd_dir, "appointments", 2)
    for table, parts in (("workflow_tasks", tasks), ("appointments", appts)):
        os.makedirs(os.path.join(source, f"{table}.parquet"))
        pq.write_table(parts[0], os.path.join(source, f"{table}.parquet", "part-0.parquet"))
    first = refresh.department_master_refresh_job(spark, source)
    assert_same_rows(rows_of(first), rows_of(department.build_master(spark, source)), digits=5)
    for table, parts in (("workflow_tasks", tasks), ("appointments", appts)):
        pq.write_table(parts[1], os.path.join(source, f"{table}.parquet", "part-1.parquet"))
    second = refresh.department_master_refresh_job(spark, source)
    full = department.build_master(spark, source)
    assert_same_rows(rows_of(second), rows_of(full), digits=5)
    assert_same_rows(rows_of(second), rows_of(department.build_master(spark, odd_dir)), digits=5)
    third = refresh.department_master_refresh_job(spark, source)
    assert_same_rows(rows_of(third), rows_of(second), digits=5)
    # Only the roster changes.
    roster = pq.read_table(os.path.join(odd_dir, "providers.parquet"))
    pq.write_table(roster.slice(0, roster.num_rows // 2), os.path.join(source, "providers.parquet"))
    fourth = refresh.department_master_refresh_job(spark, source)
    assert_same_rows(rows_of(fourth), rows_of(department.build_master(spark, source)), digits=5)
    assert fourth.agg(F.sum("provider_count")).first()[0] < third.agg(F.sum("provider_count")).first()[0]


def test_monthly_history_job_takes_up_later_loads(spark, odd_dir, landing):
    loads = _loads(odd_dir, "appointments", 2)
    os.makedirs(os.path.join(landing, "appointments.parquet"))
    pq.write_table(loads[0], os.path.join(landing, "appointments.parquet", "part-0.parquet"))
    appt_stream.patient_monthly_history_job(spark, landing)
    pq.write_table(loads[1], os.path.join(landing, "appointments.parquet", "part-1.parquet"))
    got = appt_stream.patient_monthly_history_job(spark, landing)
    assert_same_rows(rows_of(got), rows_of(appt_stream.patient_monthly_history_job(spark, odd_dir)))


def test_lateness_boundary(spark):
    import datetime as dt

    day = dt.datetime(2024, 3, 1, 15, 30)
    start = dt.datetime(2024, 3, 1)
    # Appointments made up for the test, loaded just before, at and after the 30-day limit.
    rows = [("A1", day, start + dt.timedelta(days=30)),
            ("A2", day, start + dt.timedelta(days=30, microseconds=1)),
            ("A3", day, start + dt.timedelta(days=29, hours=23))]
    df = spark.createDataFrame(rows, "appointment_id string, appointment_date timestamp_ntz, ingested_at timestamp_ntz")
    got = {r.appointment_id: (r.day, r.late) for r in appt_stream.with_day_and_lateness(df).collect()}
    assert got == {"A1": (dt.date(2024, 3, 1), False), "A2": (dt.date(2024, 3, 1), True),
                   "A3": (dt.date(2024, 3, 1), False)}
