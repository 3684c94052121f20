"""Approximate aggregates stay within their error bounds of the exact answers."""

from pyspark.sql import functions as F

from wardline.plans import common, reports


def _rank_ok(values: list[float], returned: float, p: float, slack: float) -> bool:
    """``returned`` is an actual value whose 1-based rank lies within p*n +- (slack*n + 1).

    The extra rank allows for rounding p*n to a whole position in small groups.
    """
    vals = sorted(values)
    n = len(vals)
    if returned not in vals:
        return False
    lo_rank = vals.index(returned) + 1
    hi_rank = n - vals[::-1].index(returned)
    return lo_rank <= p * n + slack * n + 1 and hi_rank >= p * n - slack * n - 1


def test_wait_quantiles_within_rank_error(spark, odd_dir):
    got = {r.department_id: r for r in reports.approx_wait_quantiles_job(spark, odd_dir).collect()}
    exact = (
        common.clean_appointments(spark, odd_dir).groupBy("department_id")
        .agg(F.collect_list("wait_days").alias("v")).collect()
    )
    assert len(got) == len(exact)
    for row in exact:
        g = got[row.department_id]
        assert g.n == len(row.v)
        for p, val in ((0.25, g.q1), (0.5, g.median), (0.75, g.q3)):
            assert _rank_ok(row.v, val, p, 0.01)


def test_manual_minutes_quantiles_within_rank_error(spark, odd_dir):
    got = {r.task_type: r for r in reports.approx_manual_minutes_quantiles_job(spark, odd_dir).collect()}
    exact = (
        common.clean_tasks(spark, odd_dir).where(F.col("task_type").isNotNull()).groupBy("task_type")
        .agg(F.collect_list("manual_minutes").alias("v")).collect()
    )
    assert set(got) == {r.task_type for r in exact}
    for row in exact:
        g = got[row.task_type]
        assert g.n == len(row.v) and g.p50 <= g.p90 <= g.p99
        for p, val in ((0.5, g.p50), (0.9, g.p90), (0.99, g.p99)):
            assert _rank_ok(row.v, val, p, 0.01)


def test_distinct_patients_within_five_percent(spark, medium_dir):
    got = {r.department_id: r for r in reports.approx_distinct_patients_job(spark, medium_dir).collect()}
    exact = common.clean_appointments(spark, medium_dir).groupBy("department_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("patient_id").alias("d")
    ).collect()
    for row in exact:
        g = got[row.department_id]
        assert g.appointments == row.n
        assert abs(g.patients - row.d) <= 0.05 * row.d
