"""Edge cases of the column functions, on small rows built here."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardline import functions as W
from wardline.functions.numbers import coerce_decimal
from wardline.operators import profiling, stats
from wardline.operators.stats import histogram
from wardline.operators.tables import crosstab_long


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_title_case(spark):
    assert _one(spark, W.title_case, ["o'neil-SMITH", "ENT", "élodie", None]) == ["O'Neil-Smith", "Ent", "Élodie", None]


def test_strip_unicode_space(spark):
    # Padding made up for the test: tab, no-break space and ideographic space.
    assert _one(spark, W.strip_ws, ["\t a b ", "　x　", None]) == ["a b", "x", None]


def test_patient_id(spark):
    got = _one(spark, W.normalize_patient_id, ["pat-42", "P12-34", "123456789", "unknown", "", None])
    assert got == ["P0000042", "P0001234", "P123456789", None, None, None]


def test_status(spark):
    got = _one(spark, W.normalize_status,
               ["DONE", "no_show", "not shown", "no show, cancelled", "canceled", "moved", "re-scheduled",
                "completed!", "pending", None])
    assert got == ["Completed", "No Show", "No Show", "No Show", "Cancelled", "Rescheduled", "Rescheduled",
                   None, None, None]


def test_error_flag(spark):
    got = _one(spark, W.normalize_error_flag, ["Error", "1", "FALSE", "yes", "True", " Y", None])
    assert got == ["Y", "Y", "N", "Unknown", "Unknown", "Unknown", "Unknown"]


def test_task_type(spark):
    got = _one(spark, W.normalize_task_type, ["SPREADSHEET", " followup ", "Audit", "claims review", None])
    assert got == ["Excel Report", "Patient Follow-Up", "audit", "Claim Review", None]


def test_gender(spark):
    assert _one(spark, W.normalize_gender, ["WOMAN", " m ", "x", None, "Other"]) == [
        "Female", "Male", "Unknown", "Unknown", "Other"]


def test_postal_code(spark):
    got = _one(spark, W.normalize_postal_code, ["k1a0b1", "K1A-0B1", "a1a1a1", " m5v 2t6 ", "00000", None])
    assert got == ["K1A 0B1", None, None, "M5V 2T6", None, None]


def test_dates(spark):
    got = _one(spark, W.parse_dates, ["01/06/2024", "13/06/2024", "Jan 5, 2024", "2024-02-30", "Unknown",
                                      "2024-02-29 23:59:59", "5 Jan 2024 7:05", "2024-01-05 24:00"])
    assert got == [dt.datetime(2024, 1, 6), dt.datetime(2024, 6, 13), dt.datetime(2024, 1, 5), None, None,
                   dt.datetime(2024, 2, 29, 23, 59, 59), dt.datetime(2024, 1, 5, 7, 5), None]


def test_elapsed_days_floor(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 23), dt.datetime(2024, 1, 2, 1)), (dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 1, 12)),
         (None, dt.datetime(2024, 1, 1))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert [r[0] for r in df.select(W.elapsed_days("a", "b")).collect()] == [0, -1, None]


def test_age_band(spark):
    assert _one(spark, W.age_band, [0.0, 18.0, 18.1, 65.0, 120.0, 121.0], "double") == [
        None, "0-18", "19-35", "51-65", "65+", None]


def test_round_half_even(spark):
    # Scaled, rounded half to even, unscaled: 2.675 * 100 is exactly 267.5 in binary, so it goes to 268.
    assert _one(spark, lambda c: W.round_half_even(c, 2), [0.125, 1.015, 2.675, 0.135], "double") == [
        0.12, 1.01, 2.68, 0.14]


def test_coerce_numbers(spark):
    assert _one(spark, W.coerce_whole, [" 12 ", "12.0", "12.5", "?", "nan", "tbd", "-3", None]) == [
        12, 12, None, None, None, None, -3, None]
    assert _one(spark, W.coerce_decimal, ["1.5", " NaN ", "n/a", "-0.2"]) == [1.5, None, None, -0.2]


def test_strain_flag(spark):
    from wardline.functions import flag

    assert _one(spark, lambda c: flag(c > 1.5), [1.5, 1.51, None], "double") == [0, 1, 0]


def test_summary_quartiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "wait_days double")
    row = stats.summary_stats(df, "wait_days").first()
    assert (row.q1, row.median, row.q3) == (1.75, 2.5, 4.75)


def test_deviation_keeps_its_digits_for_large_values(spark):
    df = spark.createDataFrame([(1e9 + i, None) for i in range(5)], "x double, y double")
    found = {r.column_name: r for r in profiling.describe_numeric(df, ["x", "y"]).collect()}
    assert found["x"]["std"] == pytest.approx(2.5**0.5)
    assert (found["y"]["n"], found["y"]["mean"], found["y"]["q1"]) == (0, None, None)


def test_quantiles_over_many_range_partitions(spark):
    draw = np.random.default_rng(3)
    data = [(g, float(v)) for g, n in (("a", 3000), ("b", 7), (None, 1), ("c", 2)) for v in np.round(draw.standard_normal(n), 3)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        counts = stats.value_counts(spark.createDataFrame(data, "g string, x double"), "x", ["g"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert counts.select("_part").distinct().count() > 3
    shares = [0.0, 0.1, 0.25, 0.5, 0.999, 1.0]
    found = {r["g"]: r["quantiles"] for r in stats.exact_quantiles(counts, ["g"], shares).collect()}
    for g in ("a", "b", None, "c"):
        assert found[g] == pytest.approx(np.quantile([v for k, v in data if k == g], shares).tolist())


def test_composite_zscore_skips_constant_column(spark):
    df = spark.createDataFrame([("a", 1.0, 5.0), ("b", 2.0, 5.0), ("c", 3.0, 5.0)], "k string, x double, y double")
    out = {r.k: r.s for r in stats.composite_zscore(df, ["x", "y"], "s").collect()}
    assert out == pytest.approx({"a": -1.0, "b": 0.0, "c": 1.0})


def test_histogram_keeps_empty_bins_and_closes_last(spark):
    df = spark.createDataFrame([(0.0,), (0.0,), (10.0,)], "v double")
    rows = stats.histogram(df, "v", 5).orderBy("bin").collect()
    assert [r["count"] for r in rows] == [2, 0, 0, 0, 1]
    single = stats.histogram(spark.createDataFrame([(4.0,)], "v double"), "v", 2).orderBy("bin").collect()
    assert (single[0].lower, single[-1].upper) == (3.5, 4.5) and sum(r["count"] for r in single) == 1


def test_csv_round_trip_with_missing_tokens(spark, scratch_dir):
    from wardline.sources import read_csv, write_csv
    from wardline.sources.raw import RAW_SCHEMAS

    # Rows made up for the test, with placeholders a CSV exporter writes for missing values.
    schema = RAW_SCHEMAS["providers"]
    rows = [("PR1", "D001", "Cardiology", "12", "1500", "30.5", "1.2", 1),
            ("PR2", "NULL", "n/a", "", "None", "nan", "NaN", 2),
            ("PR3", "D002", 'Say "hi", ok', "3", "10", "1", "0.9", 3)]
    path = write_csv(spark.createDataFrame(rows, schema), scratch_dir + "/providers")
    back = {r.provider_id: r for r in read_csv(spark, path, schema).collect()}
    assert back["PR1"].specialty == "Cardiology" and back["PR1"].source_line == 1
    assert back["PR2"].department_id is None and back["PR2"].specialty is None
    assert back["PR2"].years_experience is None and back["PR2"].overbooking_index is None
    assert back["PR3"].specialty == 'Say "hi", ok'


def test_only_decimal_numbers_are_read(spark):
    texts = [" 12 ", "12.0", "12d", "3f", "1e3", "-.5", "+7.", "NaN", "Infinity", "0x10", "1,5", "", None, "."]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(coerce_decimal("t")).collect()]
    assert got == [12.0, 12.0, None, None, 1000.0, -0.5, 7.0, None, None, None, None, None, None, None]


def test_histogram_bins_agree_with_their_edges(spark):
    df = spark.range(71).select(F.col("id").cast("double").alias("wait"))
    rows = histogram(df, "wait", 30).orderBy("bin").collect()
    for r in rows:
        inside = [v for v in range(71) if r["lower"] <= v < r["upper"] or (r["bin"] == 29 and v == 70)]
        assert r["count"] == len(inside), r


def test_crosstab_of_many_values(spark):
    df = spark.range(10_001).select(F.lit("a").alias("row"), F.col("id").cast("string").alias("col"))
    out = crosstab_long(df.union(df.limit(1).select(F.lit("b"), F.lit("0"))), "row", "col")
    assert out.count() == 20_002
    assert out.where("row = 'b'").agg(F.sum("count")).first()[0] == 1
