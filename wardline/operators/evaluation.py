"""Evaluation of scored rows: classification report, exact ROC AUC, regression metrics.

Each is one aggregate over the scored rows; only the handful of resulting
numbers leave the executors.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


REPORT_SCHEMA = "row_label string, precision double, recall double, f1 double, support bigint"


def _div(a: float, b: float) -> float:
    return a / b if b else 0.0


def classification_report(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per-class precision, recall, F1 and support for 0/1 labels, then accuracy, macro and weighted means.

    A zero denominator gives 0. Counts of the four (label, prediction) cells are
    the only values brought to the driver.
    """
    cells = scored.agg(
        *[
            F.count_if((F.col(label) == y) & (F.col(prediction) == p)).alias(f"c{y}{p}")
            for y in (0, 1) for p in (0, 1)
        ]
    ).first()
    c = {(y, p): int(cells[f"c{y}{p}"]) for y in (0, 1) for p in (0, 1)}
    total = sum(c.values())
    rows = []
    per_class = {}
    for k in (0, 1):
        tp = c[(k, k)]
        predicted = c[(0, k)] + c[(1, k)]
        support = c[(k, 0)] + c[(k, 1)]
        p = _div(tp, predicted)
        r = _div(tp, support)
        f1 = _div(2 * p * r, p + r)
        per_class[k] = (p, r, f1, support)
        rows.append((str(k), p, r, f1, support))
    accuracy = _div(c[(0, 0)] + c[(1, 1)], total)
    rows.append(("accuracy", None, None, accuracy, total))
    macro = [sum(per_class[k][i] for k in (0, 1)) / 2 for i in range(3)]
    rows.append(("macro avg", macro[0], macro[1], macro[2], total))
    weighted = [_div(sum(per_class[k][i] * per_class[k][3] for k in (0, 1)), total) for i in range(3)]
    rows.append(("weighted avg", weighted[0], weighted[1], weighted[2], total))
    return scored.sparkSession.createDataFrame(rows, REPORT_SCHEMA)


def roc_auc_value(scored: DataFrame, label: str = "label", score: str = "score") -> tuple[float | None, int, int]:
    """Exact area under the ROC curve (ties count half) with the positive and negative counts.

    MLlib's evaluator with ``numBins=0`` groups rows by distinct score in a
    distributed sort and integrates without down-sampling the curve.
    """
    data = scored.where(F.col(label).isNotNull() & F.col(score).isNotNull()).select(
        F.col(score).cast("double").alias("_score"), F.col(label).cast("double").alias("_label")
    )
    counts = data.agg(F.count_if(F.col("_label") == 1).alias("pos"), F.count_if(F.col("_label") == 0).alias("neg")).first()
    pos, neg = int(counts["pos"]), int(counts["neg"])
    if pos == 0 or neg == 0:
        return None, pos, neg
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="_score", labelCol="_label", metricName="areaUnderROC", numBins=0
    )
    return float(evaluator.evaluate(data)), pos, neg


def roc_auc(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    auc, pos, neg = roc_auc_value(scored, label, score)
    return scored.sparkSession.createDataFrame([(auc, pos, neg)], "auc double, positives bigint, negatives bigint")


def regression_metrics(scored: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """n, R², RMSE and MAE of ``predicted`` against ``actual`` (R² null when the actual has no spread)."""
    pairs = scored.where(F.col(actual).isNotNull() & F.col(predicted).isNotNull())
    res = F.col(actual) - F.col(predicted)
    m = pairs.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(res * res).alias("ss_res"),
        F.var_pop(actual).alias("var_actual"),
        F.avg(F.abs(res)).alias("mae"),
    )
    ss_tot = F.col("var_actual") * F.col("n")
    return m.select(
        F.col("n").cast("bigint").alias("n"),
        F.when(ss_tot > 0, F.lit(1.0) - F.col("ss_res") / ss_tot).alias("r2"),
        F.sqrt(F.col("ss_res") / F.col("n")).alias("rmse"),
        F.col("mae"),
    )


def probability_of_one(col: str = "probability") -> F.Column:
    """Class-1 probability from an MLlib probability vector."""
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(F.col(col))[1]



def adjusted_rand_index(pairs: DataFrame, one: str, two: str, keys: list[str]) -> DataFrame:
    """Per ``keys``: how far two groupings (columns ``one`` and ``two``) of the same rows agree.

    1 for equal groupings, about 0 for unrelated ones. Found from the table of
    counts, never from pairs of rows; null where one of the groupings leaves no choice.
    """
    choose = lambda n: n * (n - 1) / 2
    cells = pairs.groupBy(*keys, one, two).agg(F.count(F.lit(1)).alias("n"))
    side = lambda c, name: cells.groupBy(*keys, c).agg(F.sum("n").alias("n")).groupBy(*keys).agg(F.sum(choose(F.col("n"))).alias(name))
    found = cells.groupBy(*keys).agg(F.sum("n").alias("rows"), F.sum(choose(F.col("n"))).alias("together"))
    found = found.join(side(one, "in_one"), keys).join(side(two, "in_two"), keys)
    expected = F.col("in_one") * F.col("in_two") / F.greatest(choose(F.col("rows")), F.lit(1))
    most = (F.col("in_one") + F.col("in_two")) / 2
    return found.select(*keys, "rows", F.try_divide(F.col("together") - expected, most - expected).alias("adjusted_rand_index"))
