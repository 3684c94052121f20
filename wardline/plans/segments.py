"""Department profiles: k-means segments, their registry and spread, PCA map, and the risk forest.

Department-level tables hold one row per department, so they are small by
construction; the fitted state (scaler, centroids, profile names, the risk
model) is saved under the output folder so that scoring reuses it.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline import session
from wardline.operators import evaluation, features, rollups, stats
from wardline.plans import common, department
from wardline.sources.sinks import latest_version_path, save_model, write_table

SEED = 42
CLUSTERS = 3
STARTS = 10
# k-means starts fitted at the same time.
PARALLEL_STARTS = 5

# Master metrics the department profiles are built from.
CLUSTER_FEATURES = [
    "task_count", "appt_count", "provider_count", "total_manual_minutes", "avg_manual_minutes",
    "manual_workload_multiplier", "avg_wait_days", "error_rate", "avg_overbooking", "noshow_rate",
    "strain_rate", "claim_denial_risk", "lab_delay_risk",
]

# Profile names, given to clusters by their mean manual minutes and mean wait.
FRICTION = "High Processing Friction"
DEMAND = "High Patient Demand"
STANDARD = "Standard Operations"

# Structural department attributes that predict the composite strain score.
RISK_NUMERIC = ["annual_budget", "base_wait_days", "manual_workload_multiplier", "claim_denial_risk",
                "lab_delay_risk", "provider_count"]
RISK_CATEGORICAL = "location"


def _model_path(spark: SparkSession, source_dir: str, name: str) -> str:
    return session.output_path(spark, source_dir, f"models/{name}")


def master_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and write the department master, returning the written table."""
    return department.department_master_job(spark, source_dir)


def complete_departments(master: DataFrame, cols: list[str]) -> DataFrame:
    return master.na.drop(subset=cols)


# ---------------------------------------------------------------- clustering

def _distance_to(point: list[float], scaled_cols: list[str]) -> Column:
    total = None
    for c, v in zip(scaled_cols, point):
        d = F.col(c) - F.lit(float(v))
        total = d * d if total is None else total + d * d
    return F.sqrt(total)


def nearest_centroid(df: DataFrame, centroids: list[list[float]], names: list[str],
                     scaled_cols: list[str]) -> DataFrame:
    """Add the nearest centroid's index (ties to the lower index), profile name and distance.

    Distances are projected as columns first so each is computed once per row.
    """
    dist_cols = [f"__dist_{i}" for i in range(len(centroids))]
    staged = df.withColumns({d: _distance_to(c, scaled_cols) for d, c in zip(dist_cols, centroids)})
    best = F.least(*[F.col(d) for d in dist_cols]) if len(dist_cols) > 1 else F.col(dist_cols[0])
    staged = staged.withColumn("distance", best)
    index = F.lit(len(dist_cols) - 1)
    for i in reversed(range(len(dist_cols) - 1)):
        index = F.when(F.col(dist_cols[i]) == F.col("distance"), F.lit(i)).otherwise(index)
    staged = staged.withColumn("cluster", index)
    name = F.lit(names[-1])
    for i in reversed(range(len(names) - 1)):
        name = F.when(F.col("cluster") == i, F.lit(names[i])).otherwise(name)
    return staged.withColumn("profile", name).drop(*dist_cols)


def name_profiles(means: dict[int, tuple[float, float]]) -> dict[int, str]:
    """Friction = highest mean manual minutes; of the rest, demand = highest mean wait; others standard."""
    names = {c: STANDARD for c in means}
    if not means:
        return names
    friction = max(means, key=lambda c: (means[c][0], -c))
    names[friction] = FRICTION
    rest = [c for c in means if c != friction]
    if rest:
        names[max(rest, key=lambda c: (means[c][1], -c))] = DEMAND
    return names


def fit_clusters(master: DataFrame, k: int = CLUSTERS, starts: int = STARTS,
                 feature_cols: list[str] | None = None) -> dict:
    """Scaled k-means, best of ``starts`` seeded runs; returns the scaler, centroids and profile names.

    ``feature_cols`` defaults to the thirteen profile metrics; the five strain
    metrics, or every numeric master column, are other sets used for comparison.
    Profiles are named from the members' mean manual minutes and mean wait.
    """
    feats = feature_cols or CLUSTER_FEATURES
    rows = complete_departments(master, feats)
    params = features.scaling_parameters(rows, feats)
    scaled_cols = [f"{c}__z" for c in feats]
    scaled = rows.select(
        "department_id", F.col("avg_manual_minutes").alias("_minutes_raw"), F.col("avg_wait_days").alias("_wait_raw"),
        *[features.scaled(c, *params[c]).alias(z) for c, z in zip(feats, scaled_cols)],
    )
    vectors = VectorAssembler(inputCols=scaled_cols, outputCol="features").transform(scaled).cache()

    def fit(seed: int):
        km = KMeans(k=k, seed=seed, maxIter=300, tol=0.0, featuresCol="features", predictionCol="cluster")
        model = km.fit(vectors)
        return model.summary.trainingCost, seed, model

    try:
        # The starts are independent chains of small jobs; submitting them from
        # several driver threads lets Spark run them side by side.
        with ThreadPoolExecutor(max_workers=min(starts, PARALLEL_STARTS)) as pool:
            fits = list(pool.map(fit, range(starts)))
        best = min(fits, key=lambda f: (f[0], f[1]))
        assigned = best[2].transform(vectors)
        # Centroids as the means of their members, in scaled units, plus the profile-naming means.
        agg = assigned.groupBy("cluster").agg(
            *[F.avg(z).alias(z) for z in scaled_cols],
            F.avg("_minutes_raw").alias("_minutes"),
            F.avg("_wait_raw").alias("_wait"),
        ).orderBy("cluster").collect()
    finally:
        vectors.unpersist()
    order = [r["cluster"] for r in agg]
    centroids = [[float(r[z]) for z in scaled_cols] for r in agg]
    names_by_cluster = name_profiles({r["cluster"]: (r["_minutes"], r["_wait"]) for r in agg})
    return {
        "features": feats,
        "means": [params[c][0] for c in feats],
        "stds": [params[c][1] for c in feats],
        "centroids": centroids,
        "names": [names_by_cluster[c] for c in order],
    }


def save_clusters(spark: SparkSession, source_dir: str, state: dict) -> None:
    path = _model_path(spark, source_dir, "department_clusters")
    write_table(spark.createDataFrame([(json.dumps(state),)], "state string").coalesce(1), path)


def load_clusters(spark: SparkSession, source_dir: str, master: DataFrame) -> dict:
    """The saved profile model; fitted on ``master`` and saved first when none has been saved."""
    path = latest_version_path(spark, _model_path(spark, source_dir, "department_clusters"))
    if path is not None:
        return json.loads(spark.read.parquet(path).first()["state"])
    state = fit_clusters(master)
    save_clusters(spark, source_dir, state)
    return state


def assign(master: DataFrame, state: dict) -> DataFrame:
    """Scale with the saved means and deviations and assign each department to its nearest saved centroid."""
    feats = state["features"]
    scaled_cols = [f"{c}__z" for c in feats]
    scaled = master.select(
        "department_id",
        *[features.scaled(c, m, s).alias(z) for c, m, s, z in zip(feats, state["means"], state["stds"], scaled_cols)],
    )
    complete = F.lit(True)
    for z in scaled_cols:
        complete = complete & F.col(z).isNotNull()
    nearest = nearest_centroid(scaled.withColumn("__complete", complete), state["centroids"], state["names"],
                               scaled_cols)
    return nearest.select(
        "department_id",
        F.when(F.col("__complete"), F.col("cluster")).cast("int").alias("cluster"),
        F.when(F.col("__complete"), F.col("profile")).alias("profile"),
        F.when(F.col("__complete"), F.col("distance")).alias("distance"),
    )


def cluster_departments_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Segment departments into three operating profiles; save the scaler and centroids for scoring."""
    master = master_table(spark, source_dir)
    state = fit_clusters(master)
    save_clusters(spark, source_dir, state)
    return assign(complete_departments(master, CLUSTER_FEATURES), state)


def assign_clusters_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign every department, changed ones included, to the saved profiles by nearest saved centroid."""
    master = master_table(spark, source_dir)
    return assign(master, load_clusters(spark, source_dir, master))


def cluster_registry_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members of each profile by name, and how many departments each profile holds."""
    assigned = cluster_departments_job(spark, source_dir)
    names = common.departments(spark, source_dir).select("department_id", "department_name")
    return assigned.join(names, "department_id").groupBy("profile").agg(
        F.count(F.lit(1)).cast("bigint").alias("departments"),
        F.sort_array(F.collect_list("department_name")).alias("members"),
    )


def cluster_strain_spread_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Box-plot statistics of the composite strain score within each profile."""
    master = master_table(spark, source_dir)
    scored = department.master_with_strain(master).select("department_id", "composite_strain_score")
    state = fit_clusters(master)
    save_clusters(spark, source_dir, state)
    assigned = assign(complete_departments(master, CLUSTER_FEATURES), state)
    rows = assigned.join(scored, "department_id").where(F.col("composite_strain_score").isNotNull())
    box = stats.box_stats(rows, "composite_strain_score", ["profile"])
    return box.select("profile", F.col("n").cast("bigint").alias("n"), "q1", "median", "q3", "whisker_low",
                      "whisker_high", F.col("outliers").cast("bigint").alias("outliers"))


# Feature sets on which departments are grouped to see what stays together whatever the features.
FEATURE_SETS = {
    "strain": department.STRAIN_METRICS,
    "operations": CLUSTER_FEATURES,
    "all": [c for c in rollups.MASTER_COLUMNS if c not in ("department_id", "department_name", "location")] + ["composite_strain_score"],
}


def cluster_feature_sets_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group the departments on each feature set; clusters are numbered by rising mean strain of their members."""
    master = department.master_with_strain(master_table(spark, source_dir))
    out = []
    for name, columns in FEATURE_SETS.items():
        state = fit_clusters(master, feature_cols=columns)
        rows = assign(complete_departments(master, columns), state).join(
            master.select("department_id", "composite_strain_score"), "department_id")
        strain = rows.groupBy(F.col("cluster").alias("of")).agg(F.avg("composite_strain_score").alias("mean"))
        number = (F.row_number().over(Window.orderBy("mean", "of")) - 1).cast("int")  # one row per cluster
        out.append(rows.join(strain.select("of", number.alias("number")), F.col("cluster") == F.col("of")).select(
            F.lit(name).alias("feature_set"), "department_id", F.col("number").alias("cluster"), "distance", "composite_strain_score"))
    return reduce(DataFrame.unionByName, out)


def pca_projection_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Departments on the first two principal components of the scaled profile metrics."""
    rows = complete_departments(master_table(spark, source_dir), CLUSTER_FEATURES)
    params = features.scaling_parameters(rows, CLUSTER_FEATURES)
    scaled_cols = [f"{c}__z" for c in CLUSTER_FEATURES]
    scaled = rows.select("department_id", *[features.scaled(c, *params[c]).alias(z)
                                             for c, z in zip(CLUSTER_FEATURES, scaled_cols)])
    vectors = VectorAssembler(inputCols=scaled_cols, outputCol="features").transform(scaled)
    model = PCA(k=2, inputCol="features", outputCol="pcs").fit(vectors)
    pc = model.pc.toArray()
    ratios = [float(v) for v in model.explainedVariance.toArray()]
    comps = []
    for j in range(2):
        col = [float(x) for x in pc[:, j]]
        lead = max(range(len(col)), key=lambda i: (abs(col[i]), -i))
        sign = 1.0 if col[lead] >= 0 else -1.0
        comps.append([sign * x for x in col])

    def project(weights: list[float]) -> Column:
        total = None
        for z, w in zip(scaled_cols, weights):
            term = F.col(z) * F.lit(w)
            total = term if total is None else total + term
        return total

    return scaled.select(
        "department_id", project(comps[0]).alias("pc1"), project(comps[1]).alias("pc2"),
        F.lit(ratios[0]).alias("explained_ratio_1"), F.lit(ratios[1]).alias("explained_ratio_2"),
    )


# ---------------------------------------------------------------- risk forest

def risk_frame(master: DataFrame) -> DataFrame:
    """Master rows with the composite strain score as the risk target."""
    return department.master_with_strain(master)


def fit_risk_forest(train: DataFrame) -> PipelineModel:
    """Location indicators over the training levels (first sorted level dropped), then a 200-tree forest."""
    indexer = StringIndexer(inputCol=RISK_CATEGORICAL, outputCol="level", stringOrderType="alphabetAsc")
    levels = indexer.fit(train).labels
    dummies = [f"CASE WHEN `{RISK_CATEGORICAL}` = '{lv.replace(chr(39), chr(39) * 2)}' THEN 1.0 ELSE 0.0 END "
               f"AS `loc__{i}`" for i, lv in enumerate(levels[1:])]
    statement = "SELECT *" + "".join(", " + d for d in dummies) + " FROM __THIS__"
    inputs = RISK_NUMERIC + [f"loc__{i}" for i in range(len(levels) - 1)]
    forest = RandomForestRegressor(labelCol="composite_strain_score", numTrees=200, maxDepth=30,
                                   featureSubsetStrategy="all", seed=SEED, minInstancesPerNode=1)
    pipeline = Pipeline(stages=[SQLTransformer(statement=statement),
                                VectorAssembler(inputCols=inputs, outputCol="features"), forest])
    return pipeline.fit(train)


def risk_forest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit the department risk forest on the training departments; actual, predicted and residual per department.

    Saves the model (with its frozen location levels) and writes R², RMSE and MAE on the test departments.
    """
    return fit_and_save_risk_forest(spark, source_dir, master_table(spark, source_dir))


def risk_rows(master: DataFrame) -> DataFrame:
    """The departments with every input of the risk forest, split into training and test rows."""
    frame = complete_departments(risk_frame(master), RISK_NUMERIC + [RISK_CATEGORICAL, "composite_strain_score"])
    return features.train_test_split(frame, "department_id", SEED)


def fit_and_save_risk_forest(spark: SparkSession, source_dir: str, master: DataFrame) -> DataFrame:
    tagged = risk_rows(master).cache()
    try:
        model = fit_risk_forest(tagged.where(F.col("split") == "train"))
        save_model(model, _model_path(spark, source_dir, "risk_forest"))
        scored = model.transform(tagged).select(
            "department_id", "split", F.col("composite_strain_score").alias("actual"),
            F.col("prediction").alias("predicted"),
        ).withColumn("residual", F.col("actual") - F.col("predicted"))
        result = spark.createDataFrame(scored.collect(), scored.schema)
    finally:
        tagged.unpersist()
    metrics = evaluation.regression_metrics(result.where(F.col("split") == "test"))
    write_table(metrics.repartition(1), session.output_path(spark, source_dir, "risk_forest_metrics"))
    return result


def load_risk_forest(spark: SparkSession, source_dir: str, master: DataFrame) -> PipelineModel:
    """The saved risk model; fitted on ``master`` and saved first when none has been saved."""
    root = _model_path(spark, source_dir, "risk_forest")
    path = latest_version_path(spark, root)
    if path is None:
        fit_and_save_risk_forest(spark, source_dir, master)
        path = latest_version_path(spark, root)
    return PipelineModel.load(path)


# Department metrics summarised per profile for the executive view.
PROFILE_SUMMARY_METRICS = [
    "total_manual_minutes", "avg_overbooking", "avg_wait_days", "noshow_rate", "error_rate",
    "composite_strain_score", "annual_budget", "provider_count", "task_count", "appt_count",
    "claim_denial_risk", "lab_delay_risk", "strain_rate",
]


def cluster_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per profile: member count and the mean of each summary metric, one row per (profile, metric).

    The mean of ``total_manual_minutes`` is the profile's mean of department totals.
    """
    master = master_table(spark, source_dir)
    scored = department.master_with_strain(master)
    state = fit_clusters(master)
    save_clusters(spark, source_dir, state)
    assigned = assign(complete_departments(master, CLUSTER_FEATURES), state).select("department_id", "profile")
    rows = scored.join(assigned, "department_id")
    wide = rows.groupBy("profile").agg(
        F.count(F.lit(1)).cast("bigint").alias("departments"),
        *[F.avg(m).alias(m) for m in PROFILE_SUMMARY_METRICS],
    )
    entries = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("mean")) for m in PROFILE_SUMMARY_METRICS]
    return wide.select("profile", "departments", F.explode(F.array(*entries)).alias("e")).select(
        "profile", "departments", "e.metric", "e.mean")


def cluster_profile_wide_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The profile summary transposed: one row per metric, one column of means per profile.

    A ``departments`` row carries each profile's member count. The three profile
    names are fixed, so the pivot needs no pass to find them.
    """
    long = cluster_profile_job(spark, source_dir)
    names = [FRICTION, DEMAND, STANDARD]
    counts = long.select("profile", F.lit("departments").alias("metric"),
                         F.col("departments").cast("double").alias("mean")).distinct()
    rows = long.select("profile", "metric", "mean").unionByName(counts)
    order = {m: i for i, m in enumerate(["departments"] + PROFILE_SUMMARY_METRICS)}
    position = F.coalesce(*[F.when(F.col("metric") == m, F.lit(i)) for m, i in order.items()])
    wide = rows.groupBy("metric").pivot("profile", names).agg(F.first("mean"))
    return wide.withColumn("position", position.cast("int")).select("position", "metric", *names)


def risk_forest_metrics_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """R², RMSE and MAE of the department risk forest on its held-out departments."""
    fitted = risk_forest_job(spark, source_dir)
    return evaluation.regression_metrics(fitted.where(F.col("split") == "test"))


def cluster_agreement_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far the department clusters of each two feature sets agree."""
    rows = session.materialize(cluster_feature_sets_job(spark, source_dir).select("feature_set", "department_id", "cluster"))
    other = rows.select(F.col("feature_set").alias("other_set"), "department_id", F.col("cluster").alias("other_cluster"))
    pairs = rows.join(other, "department_id").where("feature_set < other_set")
    return evaluation.adjusted_rand_index(pairs, "cluster", "other_cluster", ["feature_set", "other_set"]).withColumnRenamed("rows", "departments")
