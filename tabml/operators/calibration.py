"""Calibration of scores by the outcomes that followed: isotonic regression per model version."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VERSION = ["model_name", "version"]
STRETCH = ["min_score", "max_score", "rows", "churned"]
STRETCH_SCHEMA = "model_name string, version int, min_score double, max_score double, rows long, churned long"


def pooled(stretches: Iterable[tuple]) -> list[tuple]:
    """Join neighbouring (min_score, max_score, rows, churned) until the churn rate strictly rises.

    Rates are compared as whole numbers, so equal ones are always found.
    """
    out: list[tuple] = []
    for low, high, rows, churned in stretches:
        while out and out[-1][3] * rows >= churned * out[-1][2]:
            low, _, more, left = out.pop()
            rows, churned = rows + more, churned + left
        out.append((low, high, rows, churned))
    return out


def _pool_sorted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pool each version's stretches, which arrive sorted by version and score."""
    current, kept = None, []
    for frame in frames:
        for version, part in frame.groupby(VERSION, sort=False):
            if version != current and kept:
                yield _frame(current, kept)
                kept = []
            current = version
            kept = pooled([*kept, *part[STRETCH].astype(object).itertuples(index=False, name=None)])
    if kept:
        yield _frame(current, kept)


def _frame(version: tuple, stretches: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(stretches, columns=STRETCH)
    frame.insert(0, "model_name", version[0])
    frame.insert(1, "version", version[1])
    return frame


def calibrated(scored: DataFrame) -> DataFrame:
    """Per version, the stretches of scores that share one churn rate, which rises with the score.

    ``scored`` holds model_name, version, score and outcome (1 churned, 0 stayed).
    Pooling ranges of scores first and their results afterwards gives the same
    stretches as pooling all at once. So a version with many scores is shared by
    many tasks, and the last step sees only the stretches that are left.
    """
    counts = scored.groupBy(*VERSION, "score").agg(F.count(F.lit(1)).alias("rows"), F.sum("outcome").cast("long").alias("churned"))
    order = [*VERSION, "min_score"]
    ranges = (
        counts.select(*VERSION, F.col("score").alias("min_score"), F.col("score").alias("max_score"), "rows", "churned")
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInPandas(_pool_sorted, STRETCH_SCHEMA)
    )
    whole = ranges.repartition(*VERSION).sortWithinPartitions(*order).mapInPandas(_pool_sorted, STRETCH_SCHEMA)
    return whole.withColumn("calibrated", F.col("churned") / F.col("rows"))
