"""Evaluation operators over scored rows: confusion counts, metrics, curves, slices, AUC, quantiles.

Everything is a partial-then-final hash aggregation keyed by model version (or
finer); windows only run over bounded summaries (score buckets, thresholds),
never over a version's raw rows, so a hot model version does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabml import schema as S

VERSION = ["model_name", "version"]
AUC_BUCKETS = 1 << 16


SCORED_COLUMNS = ["run_id", S.KEY, "model_name", "version", "score", "predictions"]


def distinct_predictions(log: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct logged rows over ``columns`` (which must hold run_id and customerID).

    Rows equal in (run_id, customerID) are copies, so a plain distinct over the
    needed columns equals dropping duplicates by that pair, and it runs as a
    hash aggregation keyed by the columns.
    """
    return (log.select(*columns) if columns else log).distinct()


def labelled(
    log: DataFrame, features: DataFrame, extra: list[str] | None = None, columns: list[str] = SCORED_COLUMNS
) -> DataFrame:
    """Distinct logged rows whose key is in the feature table, with that account's label.

    The log is hash-partitioned by account once: that one shuffle serves both the
    distinct (whose keys include the account) and the join, and a feature table
    bucketed by account into as many buckets joins without being shuffled.
    """
    cols = [S.KEY, F.col(S.LABEL).alias("label")] + [F.col(c) for c in (extra or [])]
    rows = log.select(*columns).repartition(S.KEY).distinct()
    return rows.join(features.select(*cols), S.KEY, "inner")


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def is_correct(pred: str = "predictions", label: str = "label") -> Column:
    """True when the prediction equals the label; a null prediction is never correct."""
    return F.coalesce(F.col(pred) == F.col(label).cast("double"), F.lit(False))


def accuracy(rows: DataFrame, by: list[str] = VERSION) -> DataFrame:
    """rows, correct and accuracy per group."""
    return rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(is_correct()).alias("correct")
    ).withColumn("accuracy", F.col("correct") / F.col("rows"))


def slice_accuracy(rows: DataFrame, slices: list[str], by: list[str] = VERSION) -> DataFrame:
    """acc (correct rows), obs (rows) and pct_acc per group and slice; null slice values are slices too."""
    return rows.groupBy(*by, *slices).agg(
        F.count_if(is_correct()).alias("acc"), F.count(F.lit(1)).alias("obs")
    ).withColumn("pct_acc", F.col("acc") / F.col("obs"))


def confusion(rows: DataFrame, by: list[str] = VERSION) -> DataFrame:
    """Row counts per group, true label and predicted class (null predictions grouped)."""
    return rows.groupBy(*by, "label", F.col("predictions").alias("prediction")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def scorable(rows: DataFrame) -> DataFrame:
    """Rows with a prediction and a usable score."""
    return rows.where(F.col("predictions").isNotNull() & F.col("score").isNotNull() & ~F.isnan("score"))


def exact_auc(rows: DataFrame, by: list[str] = VERSION) -> DataFrame:
    """Exact ROC AUC per group: the share of (positive, negative) pairs ranked right, ties half.

    Counts per distinct score come from a partial aggregation; pairs inside one
    of 65,536 score buckets are ranked by a window over that bucket's distinct
    scores, pairs across buckets by a window over bucket totals.
    """
    per_score = rows.groupBy(*by, "score").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")
    )
    bucket = F.least(F.greatest(F.floor(F.col("score") * AUC_BUCKETS), F.lit(-1)), F.lit(AUC_BUCKETS)).cast("int")
    per_score = per_score.withColumn("bucket", bucket)
    w_in = Window.partitionBy(*by, "bucket").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    inside = (
        per_score.withColumn("neg_below", F.coalesce(F.sum("neg").over(w_in), F.lit(0)))
        .groupBy(*by, "bucket")
        .agg(
            F.sum(F.col("pos").cast("double") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("inside"),
            F.sum("pos").alias("pos"),
            F.sum("neg").alias("neg"),
        )
    )
    w_b = Window.partitionBy(*by).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    return (
        inside.withColumn("neg_lower", F.coalesce(F.sum("neg").over(w_b), F.lit(0)))
        .groupBy(*by)
        .agg(
            F.sum(F.col("inside") + F.col("pos").cast("double") * F.col("neg_lower")).alias("wins"),
            F.sum("pos").alias("p"),
            F.sum("neg").alias("n"),
        )
        .select(*by, F.when((F.col("p") > 0) & (F.col("n") > 0), F.col("wins") / F.col("p") / F.col("n")).alias("roc_auc"))
    )


def approx_auc(rows: DataFrame, by: list[str] = VERSION, k: int = 4096) -> DataFrame:
    """ROC AUC from a histogram whose buckets follow the scores, however close together these lie.

    A quantile sketch of each group, of a size that ``k`` bounds, gives the
    limits between 1,024 buckets of about as many scores each. A score's bucket is
    found by halving, and pairs in one bucket count half.
    """
    steps = [1 << n for n in reversed(range(10))]
    shares = F.lit([n / 1024 for n in range(1, 1024)])
    sketch = F.kll_sketch_agg_double(F.col("score").cast("double"), k)
    limits = rows.groupBy(*by).agg(sketch.alias("sketch")).select(*by, F.kll_sketch_get_quantile_double("sketch", shares).alias("limits"))
    counts = rows.groupBy(*by, F.col("score").cast("double").alias("score")).agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")
    )
    bucket = F.aggregate(
        F.lit(steps), F.lit(0), lambda at, step: at + F.when(F.get("limits", at + step - 1) < F.col("score"), step).otherwise(0)
    )
    hist = counts.join(limits, by).groupBy(*by, bucket.alias("bucket")).agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    w = Window.partitionBy(*by).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    return (
        hist.withColumn("neg_lower", F.coalesce(F.sum("neg").over(w), F.lit(0)))
        .groupBy(*by)
        .agg(
            F.sum(F.col("pos") * (F.col("neg_lower") + 0.5 * F.col("neg"))).alias("wins"),
            F.sum("pos").alias("p"),
            F.sum("neg").alias("n"),
        )
        .where((F.col("p") > 0) & (F.col("n") > 0))
        .select(*by, (F.col("wins") / F.col("p") / F.col("n")).alias("auc"))
    )


def classification_metrics(rows: DataFrame, by: list[str] = VERSION) -> DataFrame:
    """Confusion counts, accuracy, precision, recall, F1 (class 1 positive), log loss and exact ROC AUC."""
    if not by:
        return classification_metrics(rows.withColumn("_all", F.lit(0)), ["_all"]).drop("_all")
    y = F.col("label")
    pred = F.col("predictions")
    p = F.least(F.greatest(F.col("score"), F.lit(1e-15)), F.lit(1 - 1e-15))
    loss = -(y * F.log(p) + (1 - y) * F.log(1 - p))
    counts = rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((y == 1) & (pred == 1.0)).alias("tp"),
        F.count_if((y == 0) & (pred == 1.0)).alias("fp"),
        F.count_if((y == 0) & (pred == 0.0)).alias("tn"),
        F.count_if((y == 1) & (pred == 0.0)).alias("fn"),
        F.avg(loss).alias("log_loss"),
    )
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    metrics = counts.select(
        *by,
        "rows", "tp", "fp", "tn", "fn",
        ((tp + tn) / F.col("rows")).alias("accuracy"),
        _ratio(tp, tp + fp).alias("precision"),
        _ratio(tp, tp + fn).alias("recall"),
        _ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
        "log_loss",
    )
    return metrics.join(exact_auc(rows, by), by, "left")


def score_curves(rows: DataFrame, by: list[str] = VERSION) -> DataFrame:
    """ROC and precision-recall points at thresholds floor(100 score) / 100 seen per group."""
    t = (F.floor(F.col("score") * 100) / 100).cast("double")
    hist = (
        rows.where(F.col("score").isNotNull() & ~F.isnan("score"))
        .groupBy(*by, t.alias("threshold"))
        .agg(F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg"))
    )
    desc = Window.partitionBy(*by).orderBy(F.col("threshold").desc()).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*by)
    tp, fp = F.sum("pos").over(desc), F.sum("neg").over(desc)
    curves = hist.select(
        *by, "threshold", tp.alias("tp"), fp.alias("fp"),
        F.sum("pos").over(whole).alias("positives"), F.sum("neg").over(whole).alias("negatives"),
    )
    return curves.select(
        *by, "threshold", "tp", "fp",
        _ratio(F.col("tp"), F.col("positives")).alias("tpr"),
        _ratio(F.col("fp"), F.col("negatives")).alias("fpr"),
        _ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
    )


def score_quantiles(rows: DataFrame, qs: list[float], by: list[str] = VERSION, accuracy_: int = 10_000) -> DataFrame:
    """Approximate quantiles of score per group (rank error about 1/accuracy of the group size)."""
    good = rows.where(F.col("score").isNotNull() & ~F.isnan("score"))
    agg = good.groupBy(*by).agg(F.percentile_approx("score", qs, accuracy_).alias("_v"))
    return agg.select(
        *by,
        F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_v").alias("score"))),
    )


def score_drift(rows: DataFrame, bins: int = 10, floor: float = 1e-4) -> DataFrame:
    """Population stability index of each run's scores against its version's first run.

    Scores fall into ``bins`` equal-width bins over [0, 1]; bin shares below
    ``floor`` are raised to it so empty bins stay finite. The baseline run of a
    version is its earliest (ties to the smallest run_id). Counts per (run, bin)
    come from one partial aggregation; everything after works on those counts.
    """
    good = rows.where(F.col("score").isNotNull() & ~F.isnan("score"))
    b = F.least(F.floor(F.col("score") * bins), F.lit(bins - 1)).cast("int")
    per_bin = good.groupBy(*VERSION, "run_id", b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    runs = good.groupBy(*VERSION, "run_id").agg(F.min("scored_at").alias("first_at"), F.count(F.lit(1)).alias("rows"))
    base = runs.groupBy(*VERSION).agg(F.min(F.struct("first_at", "run_id")).alias("_b")).select(
        *VERSION, F.col("_b.run_id").alias("baseline_run_id")
    )
    grid = F.sequence(F.lit(0), F.lit(bins - 1))
    full = runs.join(base, VERSION).select(*VERSION, "run_id", "rows", "baseline_run_id", F.explode(grid).alias("bin"))
    share = per_bin.join(runs.select("run_id", "rows"), "run_id").select("run_id", "bin", (F.col("n") / F.col("rows")).alias("share"))
    cur = full.join(share, ["run_id", "bin"], "left")
    ref = share.select(F.col("run_id").alias("baseline_run_id"), "bin", F.col("share").alias("ref_share"))
    both = cur.join(ref, ["baseline_run_id", "bin"], "left")
    p = F.greatest(F.coalesce("share", F.lit(0.0)), F.lit(floor))
    q = F.greatest(F.coalesce("ref_share", F.lit(0.0)), F.lit(floor))
    return both.groupBy(*VERSION, "run_id", "baseline_run_id", "rows").agg(F.sum((p - q) * F.log(p / q)).alias("psi"))


def slice_calibration(rows: DataFrame, slices: list[str], by: list[str] = VERSION) -> DataFrame:
    """Per group and slice: rows with a usable score, mean score, observed churn rate and their gap."""
    good = rows.where(F.col("score").isNotNull() & ~F.isnan("score"))
    return good.groupBy(*by, *slices).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("score").alias("mean_score"),
        F.avg(F.col("label").cast("double")).alias("churn_rate"),
    ).withColumn("gap", F.col("mean_score") - F.col("churn_rate"))


def compare_stages(rows: DataFrame, stages: DataFrame) -> DataFrame:
    """Per model with a Production and a Staging version: which of the two was right on the accounts both predicted.

    ``rows`` are labelled predictions, ``stages`` (model_name, stage, version).
    A version's prediction for an account is its latest by scored_at, ties to the greatest run_id.
    """
    pairs = (
        stages.groupBy("model_name")
        .agg(*[F.max(F.when(F.col("stage") == s, F.col("version"))).alias(f"{s.lower()}_version") for s in ("Production", "Staging")])
        .where("production_version is not null and staging_version is not null")
    )
    latest = (
        rows.where("predictions is not null")
        .join(stages, VERSION, "left_semi")
        .groupBy(*VERSION, S.KEY)
        .agg(F.max(F.struct("scored_at", "run_id", (F.col("predictions") == F.col("label")).alias("right"))).alias("last"))
    )
    old, new = F.col("version") == F.col("production_version"), F.col("version") == F.col("staging_version")
    both = (
        latest.join(pairs, "model_name")
        .groupBy("model_name", S.KEY)
        .agg(F.max(F.when(old, F.col("last.right"))).alias("old_right"), F.max(F.when(new, F.col("last.right"))).alias("new_right"))
        .where("old_right is not null and new_right is not null")
    )
    counts = both.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_if(F.expr("old_right and new_right")).alias("both_right"),
        F.count_if(F.expr("old_right and not new_right")).alias("only_production_right"),
        F.count_if(F.expr("not old_right and new_right")).alias("only_staging_right"),
        F.count_if(F.expr("not old_right and not new_right")).alias("both_wrong"),
    )
    names = ["accounts", "both_right", "only_production_right", "only_staging_right", "both_wrong"]
    return pairs.join(counts, "model_name", "left").select(
        "model_name", "production_version", "staging_version",
        *[F.coalesce(n, F.lit(0)).alias(n) for n in names],
        _ratio(F.col("only_staging_right") - F.col("only_production_right"), F.col("accounts")).alias("accuracy_gain"),
    )
