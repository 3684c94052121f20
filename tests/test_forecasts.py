import os

import pytest
from pyspark.sql import functions as F

from wardline.operators.date_checks import DateCheck, check_dates
from wardline.operators.stats import pooled_rates
from wardline.plans import audits, noshow_forecast
from wardline.streaming.appointments import upsert_appointments_job


def test_forecast_is_near_the_outcome_and_does_not_know_it(spark):
    current = upsert_appointments_job(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")).cache()
    newest = F.trunc("appointment_date", "month") == F.lit(current.agg(F.max(F.trunc("appointment_date", "month"))).first()[0])
    want = current.where(newest).groupBy("department_id").agg(F.count_if(F.col("status") == "No Show").alias("missed"), F.count("*").alias("n"))
    found = noshow_forecast.forecast_noshows(current)
    both = found.groupBy("department_id").agg(F.sum("expected_noshows").alias("expected"), F.sum("appointments").alias("all")).join(want, "department_id").collect()
    assert len(both) == want.count() and all(r["all"] == r["n"] for r in both)
    assert sum(r["expected"] for r in both) == pytest.approx(sum(r["missed"] for r in both), rel=0.1)
    changed = current.withColumn("status", F.when(newest, "No Show").otherwise(F.col("status")))
    as_text = lambda df: sorted(str((r["department_id"], r["day"], round(r["expected_noshows"], 9))) for r in df.collect())
    assert as_text(noshow_forecast.forecast_noshows(changed)) == as_text(found)


def test_rare_and_new_groups_lean_on_wider_ones(spark):
    rows = [("a", "x", 1, 1)] * 500 + [("a", "y", 0, 1)] * 500 + [("a", "new", 0, 0), ("b", "x", 1, 0)]
    df = spark.createDataFrame(rows, "g string, h string, event int, known int")
    found = {(r["g"], r["h"]): r["rate"] for r in pooled_rates(df, F.col("event") == 1, F.col("known") == 1, ["g", "h"], 10.0).collect()}
    assert found["a", "x"] > 0.97 and found["a", "y"] < 0.03
    assert found["a", "new"] == pytest.approx(0.5, abs=0.01) and found["b", "x"] == pytest.approx(0.5, abs=0.01)


def test_contradicting_dates_and_their_other_reading(spark):
    # Dates made up for the test; the last three contradict each other as read.
    rows = [("1/2/2024", "2024-01-05"), ("2024-01-05", "2024-01-05"), (None, "2024-01-05"), ("Unknown", "2024-01-05"),
            ("7/1/2024", "2024-02-01"), ("7/13/2024", "2024-02-01"), ("2024-03-01", "10/2/2023")]
    check = DateCheck("order", ("a", "b"), lambda a, b: a <= b)
    found = check_dates(spark.createDataFrame(rows, "a string, b string"), "t", [check]).first()
    assert (found["compared"], found["conflicts"], found["explained"]) == (5, 3, 1)
    assert check_dates(spark.createDataFrame([], "a string, b string"), "t", [check]).first()["compared"] == 0


def test_seven_date_checks(spark, odd_dir):
    rows = audits.date_order_audit_job(spark, odd_dir).collect()
    assert len(rows) == 7 and all(r["compared"] >= r["conflicts"] >= r["explained"] >= 0 for r in rows)
    assert any(r["explained"] for r in rows)
