"""Model jobs: task errors, processing delay, no-shows, department risk, and the tree rules.

Training sets are cached once per job because MLlib passes over them many
times; everything else is a plain Spark plan.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline import session
from wardline.functions import feature_label, flag
from wardline.operators import evaluation, features, models
from wardline.operators.history import patient_history
from wardline.plans import common, reports
from wardline.sources.sinks import latest_version_path, save_model, write_csv, write_table
from wardline.streaming.appointments import upsert_appointments_job

SEED = 42

# Task-error model inputs.
ERROR_NUMERIC = ["manual_minutes", "manual_workload_multiplier", "claim_denial_risk"]
ERROR_CATEGORICAL = ["task_type", "system_used"]
ERROR_LABEL = "error_target"

# No-show model inputs; the history variant adds the patient's past attendance.
NOSHOW_NUMERIC = ["wait_days", "patient_age", "overbooking_index", "chronic_diabetes", "chronic_hypertension",
                  "high_admin_strain_flag"]
NOSHOW_CATEGORICAL = ["visit_type", "insurance_type"]
NOSHOW_HISTORY = ["past_no_show_rate", "past_appointments"]
NOSHOW_LABEL = "future_no_show_flag"

WORKFLOW_TOP = 10
# Optimiser iterations of the no-show network (L-BFGS).
NETWORK_ITERATIONS = 60


@contextmanager
def persisted(*frames: DataFrame):
    """Keep ``frames`` in executor memory (spilling to disk) for the block, then release them.

    MLlib and the evaluation pass over the same rows several times; without this
    each pass would recompute cleaning, joins and history from the raw tables.
    """
    kept = [f.persist(StorageLevel.MEMORY_AND_DISK) for f in frames]
    try:
        yield kept if len(kept) > 1 else kept[0]
    finally:
        for f in kept:
            f.unpersist()


# Tree-training settings that change speed, not the model: node ids are cached
# (and checkpointed to the shared folder) instead of re-walking every tree for
# every row at each level, and a larger buffer lets one pass serve more nodes.
TREE_SPEED = {"cacheNodeIds": True, "checkpointInterval": 10, "maxMemoryInMB": 512}


def _forest_classifier(trees: int = 50, depth: int = 12) -> RandomForestClassifier:
    return RandomForestClassifier(labelCol="label", weightCol="weight", numTrees=trees, maxDepth=depth,
                                  featureSubsetStrategy="sqrt", seed=SEED, **TREE_SPEED)


def _tree_classifier(depth: int = 5) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(labelCol="label", weightCol="weight", maxDepth=depth, seed=SEED)


def error_rows(training: DataFrame) -> DataFrame:
    """The labelled tasks of ``training`` with every error-model input present, with ``label``."""
    rows = models.drop_incomplete(training, ERROR_NUMERIC + ERROR_CATEGORICAL + [ERROR_LABEL])
    return rows.withColumn("label", F.col(ERROR_LABEL).cast("double"))


def _model_path(spark: SparkSession, source_dir: str, name: str) -> str:
    return session.output_path(spark, source_dir, f"models/{name}")


def train_error_driver_model_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit the served task-error forest on all labelled tasks, save it, and export its importances.

    Also writes the department-by-task-type summary alongside the model.
    """
    path = _model_path(spark, source_dir, "error_driver")
    with persisted(reports.error_training_set_job(spark, source_dir)) as training:
        rows = features.with_class_weight(error_rows(training), "label")
        fitted = models.fit_pipeline(rows, ERROR_NUMERIC, ERROR_CATEGORICAL, _forest_classifier())
        write_csv(reports.department_task_summary(training), path + "/department_task_summary_csv")
    save_model(fitted.model, path + "/pipeline")
    names = spark.createDataFrame([(i, n) for i, n in enumerate(fitted.feature_names)], "position int, feature string")
    write_table(names.coalesce(1), path + "/feature_names")
    imp = spark.createDataFrame(models.importances(fitted), "feature string, importance double")
    return spark.read.parquet(write_table(imp.coalesce(1), importance_root(spark, source_dir)))


def importance_root(spark: SparkSession, source_dir: str) -> str:
    return session.output_path(spark, source_dir, "error_feature_importance")


def served_error_model(spark: SparkSession, source_dir: str) -> PipelineModel:
    """The saved task-error model; fitted and saved first when there is none."""
    root = _model_path(spark, source_dir, "error_driver") + "/pipeline"
    if latest_version_path(spark, root) is None:
        train_error_driver_model_job(spark, source_dir)
    return PipelineModel.load(latest_version_path(spark, root))


def error_driver_report(importance: DataFrame) -> DataFrame:
    """Workflow drivers (top ten) and system drivers with display labels and positions."""
    name = F.lower(F.col("feature"))
    group = (
        F.when(name.contains("system_used"), F.lit("system"))
        .when(name.contains("task_type") | name.contains("manual") | name.contains("claim") | name.contains("workload"),
              F.lit("workflow"))
    )
    grouped = importance.withColumn("group", group).where(F.col("group").isNotNull())
    w = Window.partitionBy("group").orderBy(F.col("importance").desc(), F.col("feature"))
    ranked = grouped.withColumn("position", F.row_number().over(w).cast("int"))
    kept = ranked.where((F.col("group") == "system") | (F.col("position") <= WORKFLOW_TOP))
    return kept.select("group", "feature", feature_label("feature").alias("label"), "importance", "position")


def error_driver_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The error model's importances split into workflow and system drivers with display labels.

    Reads what the last fit exported; a model is fitted only when there is none yet.
    """
    path = latest_version_path(spark, importance_root(spark, source_dir))
    importance = spark.read.parquet(path) if path else train_error_driver_model_job(spark, source_dir)
    return error_driver_report(importance)


def _in_parallel(fn, items: list) -> list:
    """Run independent fits from several driver threads so Spark schedules their jobs side by side."""
    with ThreadPoolExecutor(max_workers=len(items)) as pool:
        return list(pool.map(fn, items))


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _report_with_auc(scored: DataFrame) -> DataFrame:
    """Classification report of held-out predictions with the AUC of their scores on every row."""
    with persisted(scored.select("label", "predicted", "score")) as kept:
        report = evaluation.classification_report(kept, "label", "predicted")
        auc, _, _ = evaluation.roc_auc_value(kept, "label", "score")
        rows = report.withColumn("auc", F.lit(auc).cast("double")).collect()
    return scored.sparkSession.createDataFrame(rows, report.schema.add("auc", "double"))


def error_model_comparison_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Logistic, tree and forest task-error classifiers compared on the same held-out tasks."""
    with persisted(features.train_test_split(error_rows(reports.error_training_set_job(spark, source_dir)), "task_id", SEED)) as rows:
        train = features.with_class_weight(rows.where(F.col("split") == "train"), "label")
        test = rows.where(F.col("split") == "test")
        n_weight = train.agg(F.sum("weight")).first()[0] or 1.0
        candidates = {
            # L2 strength 1 on the summed weighted loss is regParam = 1 / total weight on MLlib's mean loss.
            "logistic": LogisticRegression(labelCol="label", weightCol="weight", maxIter=1000,
                                           regParam=1.0 / n_weight, elasticNetParam=0.0, standardization=False),
            "tree": _tree_classifier(5),
            "forest": _forest_classifier(),
        }
        def evaluate(item):
            name, estimator = item
            fitted = models.fit_pipeline(train, ERROR_NUMERIC, ERROR_CATEGORICAL, estimator)
            return _report_with_auc(models.score(fitted.model, test)).withColumn("model", F.lit(name))

        reports_ = _in_parallel(evaluate, list(candidates.items()))
    return _union(reports_).select("model", "row_label", "precision", "recall", "f1", "support", "auc")


def delay_forest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regression forest for task processing days; R², RMSE and MAE on held-out tasks."""
    training = reports.error_training_set_job(spark, source_dir)
    rows = models.drop_incomplete(training, ERROR_NUMERIC + ERROR_CATEGORICAL + ["processing_days"])
    rows = rows.withColumn("label", F.col("processing_days").cast("double"))
    with persisted(features.train_test_split(rows, "task_id", SEED)) as tagged:
        train = tagged.where(F.col("split") == "train")
        test = tagged.where(F.col("split") == "test")
        forest = RandomForestRegressor(labelCol="label", numTrees=50, maxDepth=10, featureSubsetStrategy="all",
                                       seed=SEED, **TREE_SPEED)
        fitted = models.fit_pipeline(train, ERROR_NUMERIC, ERROR_CATEGORICAL, forest)
        scored = fitted.model.transform(test)
        m = evaluation.regression_metrics(scored, "label", "prediction").first()
    data = [("r2", m["r2"], m["n"]), ("rmse", m["rmse"], m["n"]), ("mae", m["mae"], m["n"])]
    return spark.createDataFrame(data, "metric string, value double, n bigint")


def noshow_rows(spark: SparkSession, source_dir: str, history: bool = False) -> DataFrame:
    numeric = NOSHOW_NUMERIC + (NOSHOW_HISTORY if history else [])
    training = reports.noshow_training_set_job(spark, source_dir, with_history=history)
    rows = models.drop_incomplete(training, numeric + NOSHOW_CATEGORICAL + [NOSHOW_LABEL])
    return rows.withColumn("label", F.col(NOSHOW_LABEL).cast("double"))


def noshow_forest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Balanced forest for future no-shows; classification report and AUC on held-out appointments."""
    with persisted(features.train_test_split(noshow_rows(spark, source_dir), "appointment_id", SEED)) as rows:
        train = features.with_class_weight(rows.where(F.col("split") == "train"), "label")
        test = rows.where(F.col("split") == "test")
        fitted = models.fit_pipeline(train, NOSHOW_NUMERIC, NOSHOW_CATEGORICAL, _forest_classifier())
        return _report_with_auc(models.score(fitted.model, test))


def score_next_noshows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """No-show risk of the newest month's appointments, by a model that knows earlier months only.

    A scored appointment's history is the patient's record before the month began,
    so neither its own outcome nor its neighbours' can reach a score.
    """
    current = upsert_appointments_job(spark, source_dir)
    month = F.trunc("appointment_date", "month")
    newest = current.agg(F.max(month)).first()[0]
    past, coming = current.where(month < F.lit(newest)), current.where(month == F.lit(newest))
    record = past.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("past_appointments"), F.avg(flag(F.col("status") == "No Show")).alias("past_no_show_rate"))
    coming = coming.join(record, "patient_id", "left").fillna(0, ["past_appointments", "past_no_show_rate"])
    patients = common.clean_patients(spark, source_dir).dropDuplicates(["patient_id"])
    described = lambda rows: reports.noshow_features(rows, patients, common.clean_providers(spark, source_dir))

    numeric = NOSHOW_NUMERIC + NOSHOW_HISTORY
    known = models.drop_incomplete(described(patient_history(past)), numeric + NOSHOW_CATEGORICAL)
    with persisted(known.withColumn("label", F.col(NOSHOW_LABEL).cast("double"))) as rows:
        fitted = models.fit_pipeline(features.with_class_weight(rows, "label"), numeric, NOSHOW_CATEGORICAL, _forest_classifier(depth=8))
    save_model(fitted.model, _model_path(spark, source_dir, "next_noshows"))
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in numeric + NOSHOW_CATEGORICAL])
    scored = fitted.model.transform(described(coming)).select(
        "appointment_id", "patient_id", "department_id", "appointment_date",
        F.when(complete, evaluation.probability_of_one("probability")).alias("noshow_score"))
    return common.publish(scored, spark, source_dir, "next_noshows")


def noshow_tree_with_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Depth-5 balanced trees without and with past attendance, compared on the same held-out rows."""
    rows = noshow_rows(spark, source_dir, history=True)
    with persisted(features.train_test_split(rows, "appointment_id", SEED)) as tagged:
        train = features.with_class_weight(tagged.where(F.col("split") == "train"), "label")
        test = tagged.where(F.col("split") == "test")

        def evaluate(item):
            variant, numeric = item
            fitted = models.fit_pipeline(train, numeric, NOSHOW_CATEGORICAL, _tree_classifier(5))
            return _report_with_auc(models.score(fitted.model, test)).withColumn("variant", F.lit(variant))

        reports_ = _in_parallel(evaluate, [("base", NOSHOW_NUMERIC), ("history", NOSHOW_NUMERIC + NOSHOW_HISTORY)])
    return _union(reports_).select("variant", "row_label", "precision", "recall", "f1", "support", "auc")


def rebalance(train: DataFrame, label: str = "label", seed: int = SEED) -> DataFrame:
    """Oversample the minority class to the majority's size (whole copies plus a seeded remainder)."""
    counts = {r[label]: r["count"] for r in train.groupBy(label).count().collect()}
    if len(counts) < 2:
        return train
    major = max(counts, key=counts.get)
    minor = min(counts, key=counts.get)
    ratio = counts[major] / counts[minor]
    whole = int(ratio)
    extra = ratio - whole
    minority = train.where(F.col(label) == F.lit(minor))
    copies = minority.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(whole)))).drop("_copy")
    if extra > 0:
        copies = copies.unionByName(minority.sample(fraction=extra, seed=seed))
    return train.where(F.col(label) == F.lit(major)).unionByName(copies)


def noshow_network_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed-forward network (64 and 32 hidden units) for no-shows, trained on rebalanced classes.

    The scaling and encoding are fitted first, because the network's input
    width is the number of assembled features.
    """
    rows = noshow_rows(spark, source_dir, history=True)
    with persisted(features.train_test_split(rows, "appointment_id", SEED)) as tagged:
        original = tagged.where(F.col("split") == "train")
        train = rebalance(original)
        test = tagged.where(F.col("split") == "test")
        numeric = NOSHOW_NUMERIC + NOSHOW_HISTORY
        # Scaling statistics come from the training rows as they are, before oversampling.
        params = features.scaling_parameters(original, numeric)
        prep = Pipeline(stages=models.feature_stages(train, numeric, NOSHOW_CATEGORICAL, params=params)).fit(train)
        width = len(models.feature_names(prep, numeric, NOSHOW_CATEGORICAL))
        network = MultilayerPerceptronClassifier(labelCol="label", layers=[width, 64, 32, 2], maxIter=NETWORK_ITERATIONS,
                                                 tol=1e-4, blockSize=128, seed=SEED)
        with persisted(prep.transform(train)) as prepared:
            fitted = PipelineModel(stages=prep.stages + [network.fit(prepared)])
        return _report_with_auc(models.score(fitted, test))


def tree_nodes(spark: SparkSession, fitted: models.FittedModel, saved_path: str, name: str) -> DataFrame:
    """Nodes of a saved decision tree: split feature and threshold in original units, impurity, count, class.

    Reads the node table MLlib writes with the model. A continuous split sends
    values <= ``threshold`` left; a scaled numeric threshold t is reported as
    t x deviation + mean. An indicator is split as a category: ``left_values``
    lists the values (0 or 1) that go left.
    """
    nodes = spark.read.parquet(saved_path + "/data")
    names = fitted.feature_names
    scale = fitted.scaling
    name_of = F.element_at(F.array(*[F.lit(n) for n in names]), F.col("split.featureIndex") + 1)
    raw_threshold = F.element_at(F.col("split.leftCategoriesOrThreshold"), 1)
    unscaled = raw_threshold
    for i, feat in enumerate(names):
        if feat in scale:
            mean, std = scale[feat]
            unscaled = F.when(F.col("split.featureIndex") == i, raw_threshold * F.lit(std) + F.lit(mean)).otherwise(unscaled)
    is_leaf = F.col("leftChild") < 0
    categorical = F.col("split.numCategories") > 0
    return nodes.select(
        F.lit(name).alias("model"),
        F.col("id").alias("node_id"),
        is_leaf.alias("is_leaf"),
        F.when(~is_leaf, name_of).alias("feature"),
        F.when(~is_leaf & ~categorical, unscaled).alias("threshold"),
        F.when(~is_leaf & categorical, F.col("split.leftCategoriesOrThreshold")).alias("left_values"),
        F.col("impurity"),
        F.col("rawCount").alias("samples"),
        F.col("prediction").cast("int").alias("predicted_class"),
        F.when(~is_leaf, F.col("leftChild")).alias("left_child"),
        F.when(~is_leaf, F.col("rightChild")).alias("right_child"),
    )


def tree_rules_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Node-by-node table of the depth-5 error tree and the depth-5 no-show tree (with history features).

    Each tree is fitted on its training split with balanced class weights and saved;
    the table is read back from the saved models.
    """
    out = None
    specs = (
        ("error", lambda: error_rows(reports.error_training_set_job(spark, source_dir)), "task_id", ERROR_NUMERIC, ERROR_CATEGORICAL),
        ("noshow", lambda: noshow_rows(spark, source_dir, history=True), "appointment_id",
         NOSHOW_NUMERIC + NOSHOW_HISTORY, NOSHOW_CATEGORICAL),
    )
    for name, rows_fn, key, numeric, categorical in specs:
        with persisted(features.train_test_split(rows_fn(), key, SEED)) as tagged:
            train = features.with_class_weight(tagged.where(F.col("split") == "train"), "label")
            fitted = models.fit_pipeline(train, numeric, categorical, _tree_classifier(5))
        path = save_model(fitted.model.stages[-1], _model_path(spark, source_dir, f"{name}_tree"))
        nodes = tree_nodes(spark, fitted, path, name)
        out = nodes if out is None else out.unionByName(nodes)
    return out
