"""Training jobs: holdout tree, boosted baseline, logistic regression, saved-unit round trip,
batch scoring, model search, and the monthly retrain that registers the winner."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabml import schema as S
from tabml.operators import classifiers as CL
from tabml.operators import features as FE
from tabml.operators import sampling as SA
from tabml.operators import training as TR
from tabml.operators.preprocessing import PopulationScalerModel
from tabml.plans import features as FP
from tabml.session import source_version, workspace

INPUTS = S.MODEL_INPUTS
# Settings of the generated boosted-tree baseline trial.
BOOSTED_SETTINGS = dict(maxDepth=8, stepSize=0.008098, subsample=0.1204, minChildWeight=3.0, seed=520692802, maxIter=100)
SEARCH_BUDGET_S = 300
SLICE_TAG = ",".join(S.SLICE_COLUMNS)

RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("job", T.StringType()),
        T.StructField("model_type", T.StringType()),
        T.StructField("params", T.MapType(T.StringType(), T.StringType())),
        T.StructField("metrics", T.MapType(T.StringType(), T.DoubleType())),
        T.StructField("model_path", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
    ]
)


def record_run(spark: SparkSession, run_id: str, job: str, model_type: str, params: dict, metrics: dict, model_path: str | None) -> None:
    """Append one run record (parameters, metrics, model location) to the workspace's runs table."""
    row = (run_id, job, model_type, {k: str(v) for k, v in params.items()},
           {k: float(v) for k, v in metrics.items() if v is not None}, model_path, dt.datetime.now(dt.timezone.utc))
    spark.createDataFrame([row], RUNS_SCHEMA).write.mode("append").parquet(f"{workspace(spark)}/runs")


def model_dir(spark: SparkSession, name: str, version: int | str) -> str:
    return f"{workspace(spark)}/models/{name}/{version}"


def holdout_tree_job(spark: SparkSession, root: str) -> DataFrame:
    """Depth-4 tree on a 70/30 split: train and test sizes, holdout and majority accuracy, saved path.

    The tree is cut back as far as cross-validation on the train rows advises.
    """
    rows = FP.feature_rows(spark, root)
    split = SA.split(rows, S.KEY, 0.3, FP.RANDOM_SPLIT_SEED, ("train", "test")).persist()
    data = TR.labelled_frame(split, INPUTS, keep=[S.KEY, "split"])
    train = data.where("split = 'train'")
    tree, cost = CL.fit_pruned_tree(train, INPUTS, F.pmod(F.xxhash64(S.KEY), F.lit(3)), folds=3, max_depth=4)
    model = PipelineModel(stages=[CL.TreeClassifier.of(INPUTS, tree)])
    run_id = TR.new_run_id()
    path = TR.save_model(model, model_dir(spark, "churn_holdout_tree", run_id), {"inputs": INPUTS, "run_id": run_id})
    scored = TR.predict(model, data.where("split = 'test'"), keep=[S.KEY])
    m = scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg((F.col("predictions") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg("label").alias("pos_share"),
    ).first()
    train_rows = split.where("split = 'train'").count()
    majority = max(m["pos_share"], 1 - m["pos_share"])
    record_run(spark, run_id, "holdout_tree", "decision_tree", {"max_depth": 4, "max_leaf_nodes": 32, "cost_per_leaf": cost},
               {"mean_acc": m["accuracy"]}, path)
    split.unpersist()
    schema = "train_rows bigint, test_rows bigint, accuracy double, majority_accuracy double, model_path string"
    return spark.createDataFrame([(train_rows, m["test_rows"], m["accuracy"], majority, path)], schema)


def boosted_pipeline():
    from tabml.operators.boosting import NewtonBoostedClassifier

    classifier = NewtonBoostedClassifier(featuresCol="features", labelCol="label", **BOOSTED_SETTINGS)
    return TR.pipeline(INPUTS, classifier, impute=True, scale=True, hash_key=S.KEY)


def stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The table kept at ``path``, or None before its first row is written."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    exists = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)
    return spark.read.parquet(path) if exists else None


def _index_path(spark: SparkSession) -> str:
    return f"{workspace(spark)}/model_index"


def saved_for(spark: SparkSession, name: str, root: str) -> str | None:
    """Path of the latest unit saved under ``name`` from the files now at ``root``, if any."""
    rows = stored(spark, _index_path(spark))
    if rows is None:
        return None
    same = (F.col("name") == name) & (F.col("root") == source_version(spark, root))
    row = rows.where(same).orderBy(F.col("saved_at").desc()).first()
    return row["path"] if row else None


def index_model(spark: SparkSession, name: str, root: str, path: str) -> None:
    spark.createDataFrame(
        [(name, source_version(spark, root), path, dt.datetime.now(dt.timezone.utc))], "name string, root string, path string, saved_at timestamp"
    ).write.mode("append").parquet(_index_path(spark))


def fit_boosted_baseline(spark: SparkSession, root: str, reuse: bool = False):
    """The boosted baseline on stratified train rows: (model, split frame, inputs frame, run id, path).

    With ``reuse``, the unit the baseline job last saved for the same tables is
    loaded instead of fitting a new one; the split is recomputed (it is repeatable).
    """
    rows = FP.feature_rows(spark, root)
    split = SA.split(rows, S.KEY, 0.25, FP.STRATIFIED_SPLIT_SEED, ("train", "val"), stratify=S.LABEL).persist()
    data = TR.labelled_frame(split, INPUTS, keep=[S.KEY, "split"])
    saved = saved_for(spark, "churn_boosted_baseline", root) if reuse else None
    if saved:
        model, meta = TR.load_model(saved)
        return model, split, data, meta["run_id"], saved
    model = boosted_pipeline().fit(data.where("split = 'train'"))
    run_id = TR.new_run_id()
    path = TR.save_model(model, model_dir(spark, "churn_boosted_baseline", run_id), {"inputs": INPUTS, "run_id": run_id})
    index_model(spark, "churn_boosted_baseline", root, path)
    return model, split, data, run_id, path


def boosted_baseline_job(spark: SparkSession, root: str) -> DataFrame:
    """Stratified split, imputation, key hashing, scaling and boosted trees; metrics per split."""
    model, split, data, run_id, path = fit_boosted_baseline(spark, root)
    scored = TR.predict(model, data, keep=[S.KEY, "split"])
    metrics = TR.split_metrics(scored, ["split"]).persist()
    flat = {}
    for r in metrics.collect():
        prefix = "val_" if r["split"] == "val" else "training_"
        for k in ("accuracy", "precision", "recall", "f1", "log_loss", "roc_auc"):
            flat[f"{prefix}{k}_score" if k not in ("log_loss",) else f"{prefix}{k}"] = r[k]
    record_run(spark, run_id, "boosted_baseline", "gradient_boosting", BOOSTED_SETTINGS, flat, path)
    split.unpersist()
    return metrics


def fit_l2_logistic(data: DataFrame, max_refits: int = 12, rel_tol: float = 1e-9) -> tuple[list[float], float]:
    """(coefficients, intercept) minimising sum(log loss) + ||w||^2 / 2 over ``features``/``label`` rows.

    ``GeneralizedLinearRegression`` (binomial, logit) fits by iteratively
    reweighted least squares, a few normal-equation passes over the data, and
    scales its L2 penalty by the sum of the working weights mu(1 - mu). Refitting
    with regParam = 1 / sum(mu(1 - mu)) at the current solution reaches the
    fixed point where the penalty is exactly ||w||^2 / 2; the intercept is not
    penalised.
    """
    from pyspark.ml.regression import GeneralizedLinearRegression

    n = data.count()
    lam = 1.0 / n
    model = None
    for _ in range(max_refits):
        model = GeneralizedLinearRegression(
            family="binomial", link="logit", regParam=lam, maxIter=100, tol=1e-12, fitIntercept=True
        ).fit(data)
        s = model.transform(data).agg(F.sum(F.col("prediction") * (1 - F.col("prediction")))).first()[0]
        new = 1.0 / s
        if abs(new - lam) <= rel_tol * lam:
            break
        lam = new
    else:
        raise RuntimeError(f"the penalty did not settle within {max_refits} fits")
    return model.coefficients.toArray().tolist(), float(model.intercept)


def fit_standardized(rows: DataFrame, label: str, stats: dict | None = None) -> tuple[list[float], float]:
    """(coefficients, intercept) of the C = 1 logistic regression on the standardized inputs."""
    from pyspark.ml.feature import VectorAssembler

    z = FE.standardize(rows, INPUTS, keep=[label], stats=stats)
    data = VectorAssembler(inputCols=INPUTS, outputCol="features").transform(z).select(
        "features", F.col(label).cast("double").alias("label")
    ).persist()
    fitted = fit_l2_logistic(data)
    data.unpersist()
    return fitted


def train_logistic(spark: SparkSession, root: str) -> DataFrame:
    """Coefficients of the C = 1 logistic regression on standardized inputs, plus the intercept."""
    coefs, intercept = fit_standardized(FP.feature_rows(spark, root), S.LABEL)
    out = [(name, float(c)) for name, c in zip(INPUTS, coefs)] + [("intercept", intercept)]
    return spark.createDataFrame(out, "term string, coefficient double")


def fit_logistic_unit(spark: SparkSession, root: str) -> tuple[PipelineModel, str]:
    """The ``train_logistic`` model with the statistics that standardize its inputs, as one saved unit: (unit, path)."""
    rows = FP.feature_rows(spark, root)
    stats = FE.population_stats(rows, INPUTS)
    model = PipelineModel(
        stages=[PopulationScalerModel.of(stats), CL.LogisticClassifier.of(INPUTS, *fit_standardized(rows, S.LABEL, stats))]
    )
    run_id = TR.new_run_id()
    path = TR.save_model(model, model_dir(spark, "churn_logistic", run_id), {"inputs": INPUTS, "run_id": run_id})
    index_model(spark, "churn_logistic", root, path)
    return model, path


def fit_model_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Fit scaler and logistic regression as one unit, save, reload and score every feature row."""
    _, path = fit_logistic_unit(spark, root)
    reloaded, meta = TR.load_model(path)
    rows = TR.labelled_frame(FP.feature_rows(spark, root), meta["inputs"], keep=[S.KEY])
    scored = TR.predict(reloaded, rows.drop("label"), keep=[S.KEY])
    return scored.select(S.KEY, "score", F.when(F.col("score") >= 0.5, 1.0).otherwise(0.0).alias("prediction"))


def score_saved(features: DataFrame, path: str) -> DataFrame:
    """All feature columns plus the saved model's predicted class; inputs bound by name, label never passed."""
    return scores_of_saved(features, path).drop("score")


def scores_of_saved(features: DataFrame, path: str) -> DataFrame:
    """All feature columns plus the saved model's predicted class and its score for class 1."""
    from pyspark.ml.functions import vector_to_array

    model, meta = TR.load_model(path)
    by_key = {c.lower().replace("-", "_"): c for c in features.columns}
    cols = [by_key[n.lower().replace("-", "_")] for n in meta["inputs"]]
    inputs = [F.col(c).cast("double").alias(n) for c, n in zip(cols, meta["inputs"])]
    tagged = features.withColumn("_row", F.struct(*[F.col(c) for c in features.columns]))
    scored = model.transform(tagged.select("_row", *inputs))
    return scored.select(
        "_row.*", F.col("prediction").cast("double").alias("predictions"), vector_to_array("probability")[1].alias("score")
    )


def batch_score(spark: SparkSession, root: str) -> DataFrame:
    """Score every feature row with the latest saved logistic unit (fitted first when none is saved)."""
    path = saved_for(spark, "churn_logistic", root) or fit_logistic_unit(spark, root)[1]
    return score_saved(FP.feature_rows(spark, root), path)


def search_candidates() -> list[tuple[str, dict, object]]:
    """Classifier families and settings tried by the model search, in start order."""
    return [
        ("decision_tree", {"maxDepth": 3}, lambda p: TR.tree(max_depth=p["maxDepth"])),
        ("logistic_regression", {"regParam": 0.01, "maxIter": 200}, lambda p: TR.logistic(**p)),
        ("gradient_boosting", {"maxIter": 10, "maxDepth": 3, "stepSize": 0.3, "seed": 1}, lambda p: TR.boosted(**p)),
        ("decision_tree", {"maxDepth": 5}, lambda p: TR.tree(max_depth=p["maxDepth"])),
        ("logistic_regression", {"regParam": 0.1, "maxIter": 200}, lambda p: TR.logistic(**p)),
        ("gradient_boosting", {"maxIter": 20, "maxDepth": 4, "stepSize": 0.1, "seed": 1}, lambda p: TR.boosted(**p)),
    ]


TRIALS_SCHEMA = (
    "trial_id int, model_type string, params map<string,string>, val_f1_score double, "
    "val_accuracy_score double, started_at timestamp, seconds double"
)


def trial_model(trials_path: str, trial_id: int) -> str:
    """Where a search keeps a trial's model."""
    return f"{trials_path}-models/{trial_id}"


def run_search(spark: SparkSession, features: DataFrame, trials_path: str, budget_s: float = SEARCH_BUDGET_S) -> DataFrame:
    """Fit each candidate on the stratified train rows and score it on the val rows, within a budget.

    Each finished trial's model is saved (see ``trial_model``) and the trial is
    appended to the trials table at ``trials_path``; no trial starts once the budget has run out. The split is cached for the
    search and released after it.
    """
    split = SA.split(features, S.KEY, 0.25, FP.STRATIFIED_SPLIT_SEED, ("train", "val"), stratify=S.LABEL)
    data = TR.labelled_frame(split, INPUTS, keep=[S.KEY, "split"]).persist()
    train, val = data.where("split = 'train'"), data.where("split = 'val'")
    deadline = time.time() + budget_s
    for trial_id, (kind, params, make) in enumerate(search_candidates(), start=1):
        if time.time() >= deadline:
            break
        started = dt.datetime.now(dt.timezone.utc)
        t0 = time.time()
        model = TR.pipeline(INPUTS, make(params), impute=True, scale=True).fit(train)
        m = TR.split_metrics(TR.predict(model, val, keep=[S.KEY]), []).first()
        meta = {"inputs": INPUTS, "run_id": TR.new_run_id(), "signature": TR.signature(train, INPUTS)}
        TR.save_model(model, trial_model(trials_path, trial_id), meta)
        row = (trial_id, kind, {k: str(v) for k, v in params.items()}, m["f1"] or 0.0, m["accuracy"], started, time.time() - t0)
        spark.createDataFrame([row], TRIALS_SCHEMA).write.mode("append").parquet(trials_path)
    data.unpersist()
    return spark.read.parquet(trials_path)


def model_search(spark: SparkSession, root: str) -> DataFrame:
    """Trials of a five-minute search over trees, logistic regressions and boosted trees."""
    from tabml.session import new_run_dir

    return run_search(spark, FP.feature_rows(spark, root), new_run_dir(spark, "trials"))


def registered_model(spark: SparkSession, model_name: str, version: int) -> str:
    """Where the model of a version registered by ``register_best`` is saved."""
    rows = stored(spark, f"{workspace(spark)}/registry/versions")
    row = None if rows is None else rows.where((F.col("model_name") == model_name) & (F.col("version") == version)).first()
    if row is None:
        raise LookupError(f"{model_name} has no registered version {version}")
    return row["source"]


def register_best(
    spark: SparkSession, trials: DataFrame, trials_path: str, model_name: str, versions: DataFrame, db_table: str
) -> DataFrame:
    """Register the best trial (highest val F1, ties to the smaller trial) with its saved model as the next
    version, and request Staging with archiving; returns the registration row.

    The next version follows all in ``versions`` and all registered here before.
    """
    best = trials.orderBy(F.col("val_f1_score").desc(), F.col("trial_id")).first()
    reg = f"{workspace(spark)}/registry"
    used = versions.select("model_name", "version")
    own = stored(spark, f"{reg}/versions")
    if own is not None:
        used = used.unionByName(own.select("model_name", "version"))
    top = used.where(F.col("model_name") == model_name).agg(F.max("version")).first()[0]
    version = (top or 0) + 1
    run_id = TR.new_run_id()
    description = (
        f"{best['model_type']} trial {best['trial_id']} with {dict(best['params'])}; "
        f"val F1 {best['val_f1_score']:.4f}, val accuracy {best['val_accuracy_score']:.4f}; trained on {db_table}"
    )
    now = dt.datetime.now(dt.timezone.utc)
    source = trial_model(trials_path, best["trial_id"])
    tags = {"db_table": db_table, "demographic_vars": SLICE_TAG}
    spark.createDataFrame(
        [(model_name, version, run_id, now, description, TR.load_meta(source).get("signature"), source, tags)],
        "model_name string, version int, run_id string, created_at timestamp, description string, signature string, "
        "source string, tags map<string,string>",
    ).write.mode("append").parquet(f"{reg}/versions")
    spark.createDataFrame(
        [(run_id, model_name, version, "Staging", True, now, "Requesting Staging for the monthly retrain winner")],
        "request_id string, model_name string, version int, to_stage string, archive_existing_versions boolean, requested_at timestamp, comment string",
    ).write.mode("append").parquet(f"{reg}/transition_requests")
    return spark.createDataFrame(
        [(model_name, version, int(best["trial_id"]), best["model_type"], float(best["val_f1_score"]), db_table, SLICE_TAG)],
        "model_name string, version int, trial_id int, model_type string, val_f1_score double, db_table string, demographic_vars string",
    )


def monthly_retrain_job(spark: SparkSession, root: str, model_name: str = "churn_main") -> DataFrame:
    """Publish and read the feature table, search models, register the winner and request Staging."""
    from tabml.session import new_run_dir

    FP.churn_feature_table(spark, root)
    features = spark.table(FP.FEATURE_TABLE)
    trials_path = new_run_dir(spark, "trials")
    trials = run_search(spark, features, trials_path)
    versions = spark.read.parquet(f"{root}/model_versions.parquet")
    return register_best(spark, trials, trials_path, model_name, versions, FP.FEATURE_TABLE)


SHAP_SEED = 520692802


def explain_boosted(spark: SparkSession, root: str, seed: int = SHAP_SEED) -> tuple[DataFrame, DataFrame]:
    """Shapley values of the boosted baseline's predicted class for every val row, against 100 background rows.

    The model is the one the baseline job saved for these tables (fitted first when none is saved).

    Imputation and scaling act column by column, so walks lead from already
    scaled background values to scaled example values. An example's key-hash
    slot stays its own on every walk. Tasks hold the model's leaves as arrays.
    """
    from pyspark.ml.functions import vector_to_array

    from tabml.operators import explain as XP
    from tabml.operators.boosting import class_walks, ensemble_leaves

    model, split, data, _, _ = fit_boosted_baseline(spark, root, reuse=True)
    stages = model.stages
    scale = PipelineModel(stages=stages[:2])
    background = SA.sample_n(TR.labelled_frame(FP.feature_rows(spark, root), INPUTS, keep=[S.KEY]), S.KEY, 100, FP.SAMPLE_SEED)
    bg = [[float(r[c]) for c in INPUTS] for r in scale.transform(background).select(*INPUTS).collect()]
    hashed = PipelineModel(stages=stages[3:7]).transform(scale.transform(data.where("split = 'val'")))
    slot = F.col("_kh_bucket").cast("int")
    examples = hashed.select(S.KEY, *INPUTS, slot.alias("slot"), vector_to_array("_kh_scaled")[slot].alias("value"))
    leaves = ensemble_leaves(stages[-1])
    out = XP.sampled_shapley(examples, len(bg), INPUTS, lambda: class_walks(leaves, bg), seed, extras=["slot", "value"])
    return out, split


def shapley_values(spark: SparkSession, root: str) -> DataFrame:
    """Per val row and input: the Shapley value of the boosted baseline's predicted class.

    The rows are also stored in the workspace, keyed by the input folder, for
    the importance ranking to reuse.
    """
    from tabml.session import new_run_dir

    path = new_run_dir(spark, "shapley_values")
    phis, split = explain_boosted(spark, root)
    phis.write.parquet(path)
    split.unpersist()
    spark.createDataFrame(
        [(source_version(spark, root), path, dt.datetime.now(dt.timezone.utc))], "root string, path string, saved_at timestamp"
    ).write.mode("append").parquet(
        f"{workspace(spark)}/explanations"
    )
    return spark.read.parquet(path)


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """The boosted baseline's 45 inputs ranked by mean absolute Shapley value over the val rows.

    Uses the latest stored Shapley rows for the same input folder, computing them when none exist.
    """
    from tabml.operators import explain as XP

    made = stored(spark, f"{workspace(spark)}/explanations")
    last = None if made is None else made.where(F.col("root") == source_version(spark, root)).orderBy(F.desc("saved_at")).first()
    phis = spark.read.parquet(last["path"]) if last else shapley_values(spark, root)
    return XP.importance(phis)
