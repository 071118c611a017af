"""Operators over training runs: best trial, leaderboard, experiment summary and version lineage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

F1 = "val_f1_score"


def val_f1(metrics: str = "metrics") -> Column:
    return F.try_element_at(F.col(metrics), F.lit(F1))


def counted_runs(runs: DataFrame) -> DataFrame:
    """Finished runs with a usable validation F1."""
    f1 = val_f1()
    return runs.where((F.col("status") == "FINISHED") & f1.isNotNull() & ~F.isnan(f1)).withColumn(F1, f1)


def best_trial(runs: DataFrame) -> DataFrame:
    """Per experiment: the counted run with the highest F1 (ties to the smallest run_id) and the trial count."""
    counted = counted_runs(runs)
    best = F.min(F.struct((-F.col(F1)).alias("neg"), "run_id", "model_type", F.col(F1).alias("f1"))).alias("_b")
    return counted.groupBy("experiment_id").agg(best, F.count(F.lit(1)).alias("trials")).select(
        "experiment_id", "_b.run_id", "_b.model_type", F.col("_b.f1").alias(F1), "trials"
    )


def leaderboard(runs: DataFrame) -> DataFrame:
    """Every counted run ranked within its experiment by F1; ties share a rank."""
    w = Window.partitionBy("experiment_id").orderBy(F.col(F1).desc())
    return counted_runs(runs).select(
        "experiment_id", "run_id", "model_type", F1, F.rank().over(w).cast("int").alias("rank")
    )


def experiment_summary(runs: DataFrame) -> DataFrame:
    """Run counts by status, best validation F1, first start and last end per experiment."""
    f1 = val_f1()
    usable = (F.col("status") == "FINISHED") & f1.isNotNull() & ~F.isnan(f1)
    return runs.groupBy("experiment_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "FINISHED").alias("finished"),
        F.count_if(F.col("status") == "FAILED").alias("failed"),
        F.count_if(F.col("status") == "RUNNING").alias("running"),
        F.max(F.when(usable, f1)).alias("best_val_f1"),
        F.min("start_time").alias("first_start"),
        F.max("end_time").alias("last_end"),
    )


def lineage(versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Each version's training run, experiment, feature table and slice columns, with link checks."""
    r = runs.select(
        "run_id",
        F.lit(True).alias("run_found"),
        "experiment_id",
        "model_type",
        "status",
        F.try_element_at("tags", F.lit("db_table")).alias("db_table"),
        F.try_element_at("tags", F.lit("demographic_vars")).alias("demographic_vars"),
    )
    v = versions.select("model_name", "version", "run_id", "source")
    j = v.join(r, "run_id", "left")
    return j.select(
        "model_name",
        "version",
        "run_id",
        F.coalesce("run_found", F.lit(False)).alias("run_found"),
        "experiment_id",
        "model_type",
        "status",
        "db_table",
        "demographic_vars",
        F.lower(F.trim("db_table")).alias("table_name"),
        (
            F.col("run_id").isNotNull()
            & F.coalesce(F.col("source") == F.concat(F.lit("runs:/"), "run_id", F.lit("/model")), F.lit(False))
        ).alias("source_matches"),
    )
