"""One full model cycle: retrain, register, validate, move to Staging, and score with the registered model.

The cycle keeps its own registry in the workspace: versions, events, check
results and artifacts. Stages are derived from these events together with those
of the given registry, so each cycle sees the versions and stages of earlier ones.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tabml import schema as S
from tabml.operators import registry as RG
from tabml.operators import sampling as SA
from tabml.operators import validation as VA
from tabml.plans import features as FP
from tabml.plans import history as HP
from tabml.plans import scoring as SC
from tabml.plans import training as TP
from tabml.plans.registry import decoded_events, model_versions
from tabml.session import workspace

EVENT_SCHEMA = (
    "event_id bigint, event string, model_name string, version int, to_stage string, "
    "archive boolean, event_time timestamp_ntz, malformed boolean"
)


def record_event(spark: SparkSession, event: str, model_name: str, version: int) -> None:
    """Append an event about a version's move to Staging, which archives the former holders.

    Its id is the time in nanoseconds, far above the ids that a registry numbers from 1.
    """
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    row = (time.time_ns(), event, model_name, version, "Staging", True, now, False)
    spark.createDataFrame([row], EVENT_SCHEMA).write.mode("append").parquet(f"{workspace(spark)}/registry/events")


def validate(spark: SparkSession, features: DataFrame, model_name: str, version: int) -> Row:
    """The verdict on a registered version; its check results and feature profile are recorded with it.

    The version must score the validation rows of its search without failures
    and be accurate enough on each slice of them.
    """
    reg = f"{workspace(spark)}/registry"
    this = (F.col("model_name") == model_name) & (F.col("version") == version)
    versions = spark.read.parquet(f"{reg}/versions").where(this)
    run_id = versions.first()["run_id"]
    report = HP.write_profile(features, f"{reg}/artifacts/{run_id}/feature_profile")
    artifacts = spark.createDataFrame([(run_id, report.split(f"{run_id}/")[1])], "run_id string, path string")
    artifacts.write.mode("append").parquet(f"{reg}/run_artifacts")

    split = SA.split(features, S.KEY, 0.25, FP.STRATIFIED_SPLIT_SEED, ("train", "val"), stratify=S.LABEL)
    scored = TP.scores_of_saved(split.where("split = 'val'").drop("split"), TP.registered_model(spark, model_name, version))
    tags = [F.lit(run_id).alias("run_id"), F.lit(model_name).alias("model_name"), F.lit(version).alias("version")]
    rows = scored.select("*", *tags, F.col(S.LABEL).alias("label")).persist()
    checks = (
        VA.check_predicts(versions, rows),
        VA.check_signature(versions, S.FEATURE_COLUMNS, S.MODEL_INPUTS),
        VA.check_slices(versions, versions, rows, S.FEATURE_COLUMNS),
        VA.check_documentation(versions, artifacts),
    )
    VA.tag_rows(*checks).write.mode("append").parquet(f"{reg}/version_tags")
    verdict = VA.verdict(*checks).first()
    rows.unpersist()
    return verdict


def model_lifecycle_job(spark: SparkSession, root: str, model_name: str = "churn_main") -> DataFrame:
    """Retrain, register and validate; if approved, move the version to Staging and score every account with it.

    The scores are appended to the lasting predictions table as a new run.
    """
    new = TP.monthly_retrain_job(spark, root, model_name).first()
    version, features = new["version"], spark.table(FP.FEATURE_TABLE)
    record_event(spark, RG.REQUESTED, model_name, version)
    verdict = validate(spark, features, model_name, version)
    approved = verdict["verdict"] == "approve"
    record_event(spark, RG.TRANSITIONED if approved else RG.REJECTED, model_name, version)
    run_id, scored_rows = None, 0
    if approved:
        reg = f"{workspace(spark)}/registry"
        own = spark.read.parquet(f"{reg}/events")
        events = decoded_events(spark, root).select(own.columns).unionByName(own)
        versions = model_versions(spark, root).select(*RG.VERSION_KEY).unionByName(
            spark.read.parquet(f"{reg}/versions").select(*RG.VERSION_KEY)
        )
        scored = SC.staging_batch_inference(
            features, events, versions, lambda v: TP.registered_model(spark, model_name, v), SC.predictions_table(spark), model_name
        )
        run_id, scored_rows = scored.agg(F.first("run_id"), F.count(F.lit(1))).first()
    row = (model_name, version, new["val_f1_score"], verdict["failed_checks"], verdict["verdict"],
           "Staging" if approved else "None", run_id, scored_rows)
    return spark.createDataFrame(
        [row],
        "model_name string, version int, val_f1_score double, failed_checks array<string>, verdict string, "
        "stage string, run_id string, scored_rows bigint",
    )
