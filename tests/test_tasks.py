"""Forecasts for open tasks, proposed aliases and agreement of groupings, against held-out outcomes and plain counts."""

import datetime as dt
import itertools
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from wardline.functions.text import TASK_TYPE_ALIASES
from wardline.operators.evaluation import adjusted_rand_index, roc_auc_value
from wardline.operators.survival import chance_within
from wardline.plans import common, tasks


def test_forecast_separates_tasks_that_get_done(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = common.clean_tasks(spark, source).cache()
    soon = tasks.AS_OF + dt.timedelta(days=tasks.DAYS_AHEAD)
    done = rows.where(F.col("completed_date") >= F.lit(tasks.AS_OF)).groupBy("task_id").agg(
        F.max((F.col("completed_date") < F.lit(soon)).cast("int")).alias("done"))
    scored = tasks.forecast_open_tasks(rows).join(done, "task_id").cache()
    assert roc_auc_value(scored, "done", "finish_probability")[0] > 0.8
    mean, share = scored.agg(F.avg("finish_probability"), F.avg("done")).first()
    assert abs(mean - share) < 0.1
    # What happens later is not known: every later completion moved on gives the same forecast.
    moved = F.when(F.col("completed_date") >= F.lit(tasks.AS_OF), F.lit(tasks.AS_OF)).otherwise(F.col("completed_date"))
    again = tasks.forecast_open_tasks(rows.withColumn("completed_date", moved))
    want = tasks.forecast_open_tasks(rows)
    assert again.exceptAll(want).count() == 0 and again.count() == want.count() > 0


def test_open_cases_are_at_risk_but_do_not_end(spark):
    # Half of the cases made up for the test end on day 1; half stay open until day 4.
    cases = spark.createDataFrame([("a", 1, 1)] * 5000 + [("a", 4, 0)] * 5000, "kind string, day int, ended int")
    chances = {r["day"]: r["chance"] for r in chance_within(cases, "kind", 2).collect()}
    assert chances == pytest.approx({0: 0.5, 1: 0.5, 2: 0, 3: 0, 4: 0}, abs=1e-6)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_proposed_aliases_agree_with_the_known_ones(spark, folder):
    found = {r["spelling"]: r for r in tasks.propose_task_aliases_job(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder)).collect()}
    groups = defaultdict(list)
    for r in found.values():
        groups[r["proposed_label"]].append(r)
    for label, rows in groups.items():
        assert label == min(rows, key=lambda r: (-r["rows"], r["spelling"]))["spelling"]
    pairs = list(itertools.combinations([s for s in found if s in TASK_TYPE_ALIASES], 2))
    meant = {p for p in pairs if TASK_TYPE_ALIASES[p[0]] == TASK_TYPE_ALIASES[p[1]]}
    proposed = {p for p in pairs if found[p[0]]["proposed_label"] == found[p[1]]["proposed_label"]}
    assert len(meant & proposed) >= len(meant) / 2 and len(meant & proposed) >= len(proposed) / 2


def test_agreement_equals_a_count_of_all_pairs(spark):
    data = [("x", i % 3, (i * i + i // 7) % 4) for i in range(60)] + [("same", i % 3, 5 - i % 3) for i in range(9)] + [("one", 0, 0)] * 4
    found = {r["k"]: r["adjusted_rand_index"] for r in adjusted_rand_index(spark.createDataFrame(data, "k string, a int, b int"), "a", "b", ["k"]).collect()}
    pairs = list(itertools.combinations([r for r in data if r[0] == "x"], 2))
    a, b = ([p[0][i] == p[1][i] for p in pairs] for i in (1, 2))
    both, expected = sum(x and y for x, y in zip(a, b)), sum(a) * sum(b) / len(pairs)
    assert found["x"] == pytest.approx((both - expected) / ((sum(a) + sum(b)) / 2 - expected))
    assert found["same"] == pytest.approx(1) and found["one"] is None
