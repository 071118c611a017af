"""Evaluation jobs over the predictions log joined to the churn feature table's labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml import schema as S
from tabml.operators import evaluation as EV
from tabml.operators import predictions as PR
from tabml.plans import features as FP_SQL
from tabml.plans.features import feature_rows
from tabml.plans.registry import resolve_stage_model
from tabml.session import new_run_dir, read_table
from tabml.sources import tables

DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def prediction_log(spark: SparkSession, root: str) -> DataFrame:
    """The appended scoring output."""
    return read_table(spark, root, "prediction_log")


def labelled_rows(spark: SparkSession, root: str, extra: list[str] | None = None) -> DataFrame:
    """Distinct logged predictions of accounts in the feature table, with their churn label."""
    return EV.labelled(prediction_log(spark, root), feature_rows(spark, root), extra)


def accuracy_by_version(spark: SparkSession, root: str) -> DataFrame:
    """Rows, correct rows and accuracy of each model version on labelled accounts."""
    return EV.accuracy(labelled_rows(spark, root))


def classification_metrics_by_version(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts, precision, recall, F1, log loss and exact ROC AUC per model version."""
    return EV.classification_metrics(EV.scorable(labelled_rows(spark, root)))


def confusion_matrix_by_version(spark: SparkSession, root: str) -> DataFrame:
    """Labelled predictions counted by version, true label and predicted class."""
    return EV.confusion(labelled_rows(spark, root))


def score_curves_by_version(spark: SparkSession, root: str) -> DataFrame:
    """ROC and precision-recall points per version on a 0.01 threshold grid."""
    return EV.score_curves(labelled_rows(spark, root))


def slice_accuracy_by_version(spark: SparkSession, root: str) -> DataFrame:
    """Correct rows, observations and their ratio per version and (senior, female) slice."""
    return EV.slice_accuracy(labelled_rows(spark, root, S.SLICE_COLUMNS), S.SLICE_COLUMNS)


def approx_auc_by_version(spark: SparkSession, root: str) -> DataFrame:
    """ROC AUC per version from a 10,000-bucket score histogram."""
    return EV.approx_auc(EV.scorable(labelled_rows(spark, root)))


def approx_score_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate score deciles of each version's distinct logged rows."""
    return EV.score_quantiles(EV.distinct_predictions(prediction_log(spark, root), EV.SCORED_COLUMNS), DECILES)


def approx_distinct_scored_accounts(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog++ estimate of the distinct accounts each model has scored."""
    return (
        prediction_log(spark, root)
        .groupBy("model_name")
        .agg(F.approx_count_distinct(S.KEY, 0.005).alias("accounts"))
    )


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per scoring run: model, size, append count, time span, mean score and failures."""
    return PR.run_summary(prediction_log(spark, root))


def latest_prediction_per_customer(spark: SparkSession, root: str) -> DataFrame:
    """Each scored account's most recent prediction and the version that made it."""
    return PR.latest_per_key(prediction_log(spark, root))


def append_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Append the logged runs to a fresh predictions table, each run once, partitioned by run."""
    path = new_run_dir(spark, "predictions")
    log = prediction_log(spark, root).select(*PR.LOG_COLUMNS)
    tables.append_runs(EV.distinct_predictions(log), path)
    # A second delivery of runs already stored is refused run by run.
    tables.append_runs(log, path, on_existing="skip")
    return spark.read.parquet(path).select(*PR.LOG_COLUMNS)


# Reference SQL (DuckDB dialect) stating what the evaluation queries return.

DISTINCT_LOG_CTE = """
log as (select * exclude (rn) from (
  select *, row_number() over (partition by run_id, customerID order by scored_at) as rn from prediction_log
) where rn = 1)"""

LABELLED_CTE = (
    FP_SQL.FEATURES_CTE
    + ","
    + DISTINCT_LOG_CTE
    + """,
lab as (select l.*, f.churn as label, f.seniorCitizen, f.gender_Female from log l join features f using (customerID))"""
)

ACCURACY_BY_VERSION_SQL = f"""
with {LABELLED_CTE}
select model_name, version, count(*) as rows,
       count(*) filter (where predictions = label) as correct,
       (count(*) filter (where predictions = label)) / count(*) as accuracy
from lab group by model_name, version
"""

CONFUSION_MATRIX_BY_VERSION_SQL = f"""
with {LABELLED_CTE}
select model_name, version, label, predictions as prediction, count(*) as rows
from lab group by model_name, version, label, predictions
"""

SLICE_ACCURACY_BY_VERSION_SQL = f"""
with {LABELLED_CTE}
select model_name, version, seniorCitizen, gender_Female,
       count(*) filter (where predictions = label) as acc, count(*) as obs,
       (count(*) filter (where predictions = label)) / count(*) as pct_acc
from lab group by model_name, version, seniorCitizen, gender_Female
"""

CLASSIFICATION_METRICS_BY_VERSION_SQL = f"""
with {LABELLED_CTE},
m as (select * from lab where predictions is not null and not (isnan(score) or (not isfinite(score) and not isinf(score)))),
c as (
  select model_name, version, count(*) as rows,
    count(*) filter (where label = 1 and predictions = 1.0) as tp,
    count(*) filter (where label = 0 and predictions = 1.0) as fp,
    count(*) filter (where label = 0 and predictions = 0.0) as tn,
    count(*) filter (where label = 1 and predictions = 0.0) as fn,
    avg(-(label * ln(least(greatest(score, 1e-15), 1 - 1e-15))
          + (1 - label) * ln(1 - least(greatest(score, 1e-15), 1 - 1e-15)))) as log_loss
  from m group by model_name, version
),
s as (select model_name, version, score, count(*) as n, sum(label) as p from m group by all),
r as (select *, coalesce(sum(n) over (partition by model_name, version order by score
        rows between unbounded preceding and 1 preceding), 0) as below from s),
a as (
  select model_name, version, sum(p * (below + (n + 1) / 2.0)) as rank_sum, sum(p) as pos, sum(n) - sum(p) as neg
  from r group by model_name, version
)
select c.model_name, c.version, rows, tp, fp, tn, fn,
  (tp + tn) / rows as accuracy,
  case when tp + fp > 0 then tp / (tp + fp) end as precision,
  case when tp + fn > 0 then tp / (tp + fn) end as recall,
  case when 2 * tp + fp + fn > 0 then 2 * tp / (2 * tp + fp + fn) end as f1,
  log_loss,
  case when pos > 0 and neg > 0 then (rank_sum - pos * (pos + 1) / 2.0) / (pos * neg) end as roc_auc
from c join a using (model_name, version)
"""

SCORE_CURVES_BY_VERSION_SQL = f"""
with {LABELLED_CTE},
h as (
  select model_name, version, floor(score * 100) / 100 as threshold,
         count(*) filter (where label = 1) as pos, count(*) filter (where label = 0) as neg
  from lab where score is not null and not (isnan(score) or (not isfinite(score) and not isinf(score))) group by all
),
c as (
  select *, sum(pos) over (partition by model_name, version order by threshold desc) as tp,
         sum(neg) over (partition by model_name, version order by threshold desc) as fp,
         sum(pos) over (partition by model_name, version) as positives,
         sum(neg) over (partition by model_name, version) as negatives
  from h
)
select model_name, version, cast(threshold as double) as threshold, cast(tp as bigint) as tp, cast(fp as bigint) as fp,
  case when positives > 0 then tp / positives end as tpr,
  case when negatives > 0 then fp / negatives end as fpr,
  tp / (tp + fp) as precision
from c
"""

RUN_SUMMARY_SQL = """
with d as (
  select run_id, customerID, count(*) as copies, any_value(model_name) as model_name, any_value(version) as version,
         any_value(scored_at) as scored_at, any_value(score) as score, any_value(predictions) as predictions
  from prediction_log group by run_id, customerID
)
select run_id, any_value(model_name) as model_name, any_value(version) as version, count(*) as rows,
  cast(sum(copies) // count(*) as bigint) as appends,
  min(scored_at) as first_scored_at, max(scored_at) as last_scored_at,
  avg(score) filter (where not (isnan(score) or (not isfinite(score) and not isinf(score)))) as mean_score,
  avg(case when predictions = 1.0 then 1.0 else 0.0 end) filter (where predictions is not null) as positive_rate,
  count(*) filter (where predictions is null) as null_predictions,
  count(*) filter (where (isnan(score) or (not isfinite(score) and not isinf(score)))) as nan_scores
from d group by run_id
"""

LATEST_PREDICTION_PER_CUSTOMER_SQL = """
select run_id, model_name, version, customerID, scored_at, score, predictions from (
  select *, row_number() over (partition by customerID order by scored_at desc, run_id desc) as rn from prediction_log
) where rn = 1
"""

APPEND_PREDICTIONS_SQL = f"""
with {DISTINCT_LOG_CTE}
select run_id, model_name, version, customerID, scored_at, score, predictions from log
"""


def score_drift_by_version(spark: SparkSession, root: str) -> DataFrame:
    """Population stability index of every scoring run against its version's first run."""
    cols = ["run_id", S.KEY, "model_name", "version", "scored_at", "score"]
    return EV.score_drift(EV.distinct_predictions(prediction_log(spark, root), cols))


SCORE_DRIFT_BY_VERSION_SQL = f"""
with {DISTINCT_LOG_CTE},
good as (select * from log where score is not null and not (isnan(score) or (not isfinite(score) and not isinf(score)))),
runs as (select model_name, version, run_id, min(scored_at) as first_at, count(*) as rows from good group by all),
base as (select model_name, version, run_id as baseline_run_id from (
  select *, row_number() over (partition by model_name, version order by first_at, run_id) as rn from runs) where rn = 1),
bins as (select run_id, cast(least(floor(score * 10), 9) as integer) as bin, count(*) as n from good group by all),
share as (select b.run_id, b.bin, b.n / r.rows as share from bins b join runs r using (run_id)),
grid as (select r.model_name, r.version, r.run_id, r.rows, base.baseline_run_id, g.bin
         from runs r join base using (model_name, version), range(10) g(bin))
select g.model_name, g.version, g.run_id, g.baseline_run_id, g.rows,
       sum((greatest(coalesce(c.share, 0), 1e-4) - greatest(coalesce(q.share, 0), 1e-4))
           * ln(greatest(coalesce(c.share, 0), 1e-4) / greatest(coalesce(q.share, 0), 1e-4))) as psi
from grid g left join share c on c.run_id = g.run_id and c.bin = g.bin
left join share q on q.run_id = g.baseline_run_id and q.bin = g.bin
group by g.model_name, g.version, g.run_id, g.baseline_run_id, g.rows
"""


def slice_calibration_by_version(spark: SparkSession, root: str) -> DataFrame:
    """Mean score against observed churn rate per version and (senior, female) slice."""
    return EV.slice_calibration(labelled_rows(spark, root, S.SLICE_COLUMNS), S.SLICE_COLUMNS)


SLICE_CALIBRATION_BY_VERSION_SQL = f"""
with {LABELLED_CTE}
select model_name, version, seniorCitizen, gender_Female, count(*) as rows, avg(score) as mean_score,
       avg(cast(label as double)) as churn_rate, avg(score) - avg(cast(label as double)) as gap
from lab where score is not null and not (isnan(score) or (not isfinite(score) and not isinf(score)))
group by model_name, version, seniorCitizen, gender_Female
"""


def rows_with_time(spark: SparkSession, root: str, extra: list[str] | None = None) -> DataFrame:
    """The labelled rows with the time at which each was scored."""
    return EV.labelled(prediction_log(spark, root), feature_rows(spark, root), extra, [*EV.SCORED_COLUMNS, "scored_at"])


def slice_calibration_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Mean score against observed churn rate per version, month of scoring and (senior, female) slice."""
    month = F.trunc("scored_at", "month").alias("month")
    rows = rows_with_time(spark, root, S.SLICE_COLUMNS).select("*", month)
    return EV.slice_calibration(rows, S.SLICE_COLUMNS, [*EV.VERSION, "month"])


SLICE_CALIBRATION_BY_MONTH_SQL = f"""
with {LABELLED_CTE}
select model_name, version, cast(date_trunc('month', scored_at) as date) as month, seniorCitizen, gender_Female,
       count(*) as rows, avg(score) as mean_score,
       avg(cast(label as double)) as churn_rate, avg(score) - avg(cast(label as double)) as gap
from lab where score is not null and not (isnan(score) or (not isfinite(score) and not isinf(score)))
group by all
"""


def challenger_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Each model's Staging version against its Production version, on the accounts that both have scored."""
    return EV.compare_stages(rows_with_time(spark, root), resolve_stage_model(spark, root))
