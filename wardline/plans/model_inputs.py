"""Model inputs and evaluation as queries: split, scaling, indicators, class weights, and metrics.

The metric queries score stand-in predictions built from the tables (a wait
threshold as a no-show prediction, the wait itself as a score, the base wait
as a predicted wait) so that the evaluation code runs at full scale on real rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators import evaluation, features
from wardline.plans import common, reports, segments, sql_text

# Stand-in no-show prediction: a wait of at least this many days.
LONG_WAIT_DAYS = 30.0


def train_test_split_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seeded 80/20 assignment of labelled tasks to training and test, by task id."""
    training = reports.error_training_set_job(spark, source_dir)
    ids = training.select("task_id").distinct()
    return ids.select("task_id", features.split_label("task_id", features.SPLIT_SEED, features.TEST_SHARE).alias("split"))


def standard_scale_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Population z-scores of the thirteen profile metrics per department, in long form."""
    rows = segments.complete_departments(segments.master_table(spark, source_dir), segments.CLUSTER_FEATURES)
    scaled = features.standard_scale(rows, segments.CLUSTER_FEATURES)
    entries = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
               for c in segments.CLUSTER_FEATURES]
    return scaled.select("department_id", F.explode(F.array(*entries)).alias("e")).select(
        "department_id", "e.feature", "e.value")


def dummy_encode_location_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Location indicators per department, the first sorted location dropped."""
    depts = common.departments(spark, source_dir)
    return features.dummy_encode_long(depts, "department_id", "location").select(
        "department_id", "level", F.col("indicator").cast("int").alias("indicator"))


def balanced_weights_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Balanced class weights of the task-error label."""
    return features.class_weights(reports.error_training_set_job(spark, source_dir), "error_target").select(
        F.col("error_target").cast("int").alias("error_target"), "rows", "weight")


def _stand_in_scored(spark: SparkSession, source_dir: str) -> DataFrame:
    appts = common.clean_appointments(spark, source_dir)
    return appts.select(
        F.col("future_no_show_flag").alias("label"),
        F.when(F.col("wait_days") >= LONG_WAIT_DAYS, F.lit(1)).otherwise(F.lit(0)).alias("prediction"),
        F.col("wait_days").alias("score"),
    )


def classification_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classification report of the long-wait rule as a no-show prediction."""
    return evaluation.classification_report(_stand_in_scored(spark, source_dir), "label", "prediction")


def roc_auc_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact ROC AUC of the wait as a no-show score (ties count half)."""
    return evaluation.roc_auc(_stand_in_scored(spark, source_dir), "label", "score")


def regression_metrics_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """R², RMSE and MAE of the department base wait as a prediction of each appointment's wait."""
    appts = common.clean_appointments(spark, source_dir).select("department_id", F.col("wait_days").alias("actual"))
    depts = common.departments(spark, source_dir).select(
        "department_id", F.col("base_wait_days").cast("double").alias("predicted"))
    return evaluation.regression_metrics(appts.join(depts, "department_id", "inner"))


# Reference SQL (over the raw tables as views) stating what each query returns.
_TRAINING = f"""tasks_clean AS ({sql_text.CLEANED_WORKFLOW_TASKS}),
training AS (
  SELECT t.task_id, t.error_flag, CASE WHEN t.error_flag = 'Y' THEN 1 ELSE 0 END AS error_target
  FROM tasks_clean t LEFT JOIN departments d ON d.department_id = t.department_id
  WHERE t.error_flag IN ('Y', 'N'))"""

TRAIN_TEST_SPLIT_SQL = f"""WITH {_TRAINING}
SELECT task_id, CASE WHEN CAST(('0x' || substr(md5('{features.SPLIT_SEED}:' || task_id), 1, 8)) AS UBIGINT)
                          / 4294967296.0 < {features.TEST_SHARE} THEN 'test' ELSE 'train' END AS split
FROM (SELECT DISTINCT task_id FROM training) t"""

BALANCED_WEIGHTS_SQL = f"""WITH {_TRAINING}
SELECT CAST(error_target AS INTEGER) AS error_target, count(*) AS rows,
       sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS weight
FROM training GROUP BY error_target"""

DUMMY_ENCODE_LOCATION_SQL = """
WITH levels AS (SELECT DISTINCT location AS level FROM departments WHERE location IS NOT NULL),
kept AS (SELECT level FROM levels WHERE level > (SELECT min(level) FROM levels))
SELECT d.department_id, k.level, CAST(CASE WHEN d.location = k.level THEN 1 ELSE 0 END AS INTEGER) AS indicator
FROM departments d CROSS JOIN kept k"""

def _standard_scale_sql() -> str:
    from wardline.plans import department

    feats = segments.CLUSTER_FEATURES
    complete = " AND ".join(f"{c} IS NOT NULL" for c in feats)
    stats = ", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in feats)
    parts = " UNION ALL ".join(
        f"SELECT department_id, '{c}' AS feature, CASE WHEN s_{c} = 0 THEN 0.0 "
        f"ELSE (CAST({c} AS DOUBLE) - m_{c}) / s_{c} END AS value FROM kept, st"
        for c in feats
    )
    return (
        f"WITH {department._CLEAN_CTES}, {department._ROLLUP_CTES}, {department._MASTER_CTE}, "
        f"kept AS (SELECT * FROM master WHERE {complete}), st AS (SELECT {stats} FROM kept) {parts}"
    )


STANDARD_SCALE_SQL = _standard_scale_sql()

_STAND_IN = f"""scored AS (
  SELECT future_no_show_flag AS label, CASE WHEN wait_days >= {LONG_WAIT_DAYS} THEN 1 ELSE 0 END AS prediction,
         wait_days AS score
  FROM ({sql_text.CLEANED_APPOINTMENTS}) a)"""

CLASSIFICATION_REPORT_SQL = f"""WITH {_STAND_IN},
cells AS (SELECT count_if(label = 0 AND prediction = 0) AS c00, count_if(label = 0 AND prediction = 1) AS c01,
                 count_if(label = 1 AND prediction = 0) AS c10, count_if(label = 1 AND prediction = 1) AS c11
          FROM scored),
cls AS (
  SELECT '0' AS row_label, CASE WHEN c00 + c10 = 0 THEN 0.0 ELSE c00 / (c00 + c10) END AS p,
         CASE WHEN c00 + c01 = 0 THEN 0.0 ELSE c00 / (c00 + c01) END AS r, c00 + c01 AS support FROM cells
  UNION ALL
  SELECT '1', CASE WHEN c01 + c11 = 0 THEN 0.0 ELSE c11 / (c01 + c11) END,
         CASE WHEN c10 + c11 = 0 THEN 0.0 ELSE c11 / (c10 + c11) END, c10 + c11 FROM cells),
f AS (SELECT row_label, p, r, CASE WHEN p + r = 0 THEN 0.0 ELSE 2 * p * r / (p + r) END AS f1, support FROM cls),
tot AS (SELECT sum(support) AS n FROM f)
SELECT row_label, p AS precision, r AS recall, f1, support FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, CASE WHEN n = 0 THEN 0.0 ELSE (c00 + c11) / n END, n FROM cells, tot
UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f1), any_value(n) FROM f, tot
UNION ALL SELECT 'weighted avg', CASE WHEN any_value(n) = 0 THEN 0.0 ELSE sum(p * support) / any_value(n) END,
                 CASE WHEN any_value(n) = 0 THEN 0.0 ELSE sum(r * support) / any_value(n) END,
                 CASE WHEN any_value(n) = 0 THEN 0.0 ELSE sum(f1 * support) / any_value(n) END, any_value(n)
          FROM f, tot"""

ROC_AUC_SQL = f"""WITH {_STAND_IN},
by_score AS (SELECT score, count_if(label = 1) AS pos, count_if(label = 0) AS neg FROM scored GROUP BY score),
cum AS (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
               AS neg_below FROM by_score),
t AS (SELECT sum(pos) AS p, sum(neg) AS n, sum(pos * (neg_below + 0.5 * neg)) AS wins FROM cum)
SELECT CASE WHEN p > 0 AND n > 0 THEN wins / (p * n) END AS auc, CAST(p AS BIGINT) AS positives,
       CAST(n AS BIGINT) AS negatives FROM t"""

REGRESSION_METRICS_SQL = f"""WITH pairs AS (
  SELECT a.wait_days AS actual, CAST(d.base_wait_days AS DOUBLE) AS predicted
  FROM ({sql_text.CLEANED_APPOINTMENTS}) a JOIN departments d ON d.department_id = a.department_id)
SELECT count(*) AS n,
       CASE WHEN var_pop(actual) * count(*) > 0
            THEN 1 - sum((actual - predicted) * (actual - predicted)) / (var_pop(actual) * count(*)) END AS r2,
       sqrt(sum((actual - predicted) * (actual - predicted)) / count(*)) AS rmse,
       avg(abs(actual - predicted)) AS mae
FROM pairs"""
