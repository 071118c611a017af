"""Operators over the predictions log: run summaries and the latest prediction per account."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabml import schema as S

LOG_COLUMNS = ["run_id", "model_name", "version", S.KEY, "scored_at", "score", "predictions"]


def run_summary(log: DataFrame) -> DataFrame:
    """Per run: model, distinct rows, append count, time span, mean score, positive rate, failures.

    Copies are counted per (run_id, customerID) first, so both levels are
    partial aggregations.
    """
    per_row = log.groupBy("run_id", S.KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("model_name").alias("model_name"),
        F.first("version").alias("version"),
        F.first("scored_at").alias("scored_at"),
        F.first("score").alias("score"),
        F.first("predictions").alias("predictions"),
    )
    nan = F.col("score").isNotNull() & F.isnan("score")
    good = F.when(~nan, F.col("score"))
    out = per_row.groupBy("run_id").agg(
        F.first("model_name").alias("model_name"),
        F.first("version").alias("version"),
        F.count(F.lit(1)).alias("rows"),
        F.sum("copies").alias("_all"),
        F.min("scored_at").alias("first_scored_at"),
        F.max("scored_at").alias("last_scored_at"),
        F.avg(good).alias("mean_score"),
        F.avg(F.when(F.col("predictions").isNotNull(), (F.col("predictions") == 1.0).cast("double"))).alias(
            "positive_rate"
        ),
        F.count_if(F.col("predictions").isNull()).alias("null_predictions"),
        F.count_if(nan).alias("nan_scores"),
    )
    return out.select(
        "run_id", "model_name", "version", "rows",
        F.expr("_all div rows").alias("appends"),
        "first_scored_at", "last_scored_at", "mean_score", "positive_rate", "null_predictions", "nan_scores",
    )


def latest_per_key(log: DataFrame, key: str = S.KEY) -> DataFrame:
    """Per key as stored: the row with the latest scored_at, ties to the greatest run_id.

    A max over a struct is a partial aggregate, so an account present in every
    run (a hot key) is reduced on the map side.
    """
    others = [c for c in LOG_COLUMNS if c not in (key, "scored_at", "run_id")]
    best = F.max(F.struct("scored_at", "run_id", *others)).alias("_b")
    return log.groupBy(key).agg(best).select(
        *[F.col(key) if c == key else F.col(f"_b.{c}").alias(c) for c in LOG_COLUMNS]
    )
