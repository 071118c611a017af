"""Scoring: saved MLlib models and plain Python models applied to whole tables.

MLlib pipelines score inside the JVM. A Python model (any function over NumPy
arrays) runs through ``predict_batch_udf``, which ships Arrow batches to
Python workers, so it is vectorised rather than row-at-a-time.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.functions import predict_batch_udf, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabml import schema as S


def resolve_inputs(df: DataFrame, names: list[str]) -> list[str]:
    """Table columns for model input names, matched ignoring case (and '-' as '_')."""
    by_key = {c.lower().replace("-", "_"): c for c in df.columns}
    out = []
    for n in names:
        k = n.lower().replace("-", "_")
        if k not in by_key:
            raise KeyError(f"model input {n!r} is not a column of the table")
        out.append(by_key[k])
    return out


def score_python(
    df: DataFrame,
    make_predict_fn: Callable[[], Callable[..., object]],
    inputs: list[str],
    return_type: T.DataType,
    keep: list[str] | None = None,
    alias: str = "_out",
    batch_size: int = 8192,
) -> DataFrame:
    """Apply a Python model to every row as an Arrow-batched vectorised UDF.

    ``make_predict_fn`` runs once per Python worker and returns a function taking one
    NumPy array per input column.
    """
    keep = keep if keep is not None else df.columns
    cols = resolve_inputs(df, inputs)
    udf = predict_batch_udf(
        make_predict_fn,
        return_type=return_type,
        batch_size=batch_size,
        input_tensor_shapes=[[1] for _ in cols],
    )
    return df.select(*keep, udf(*[F.col(c).cast("double") for c in cols]).alias(alias))


# Weights of the fixed churn scorer: risk = 2 + sum of weight * input, in risk points.
FIXED_WEIGHTS = {
    "contract_Month-to-month": 25.0,
    "internetService_Fiberoptic": 25.0,
    "tenure_lt_12": 30.0,
    "seniorCitizen": 10.0,
}
FIXED_BASE = 2.0
FIXED_CUTOFF = 50.0

FIXED_RETURN = T.StructType(
    [T.StructField(n, T.DoubleType()) for n in ("risk", "score", "predictions")]
)


def make_fixed_scorer() -> Callable[..., dict]:
    """The fixed-weight churn scorer as a function over NumPy arrays."""

    def predict(month_to_month: np.ndarray, fiber: np.ndarray, tenure: np.ndarray, senior: np.ndarray) -> dict:
        m, f, t, s = (a.reshape(-1).astype("float64") for a in (month_to_month, fiber, tenure, senior))
        risk = (
            FIXED_BASE
            + FIXED_WEIGHTS["contract_Month-to-month"] * m
            + FIXED_WEIGHTS["internetService_Fiberoptic"] * f
            + FIXED_WEIGHTS["tenure_lt_12"] * (t < 12).astype("float64")
            + FIXED_WEIGHTS["seniorCitizen"] * s
        )
        return {"risk": risk, "score": risk / 100.0, "predictions": (risk >= FIXED_CUTOFF).astype("float64")}

    return predict


FIXED_INPUTS = ["contract_Month-to-month", "internetService_Fiberoptic", "tenure", "seniorCitizen"]


def score_fixed(features: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """risk, score and predictions of the fixed-weight scorer for every feature row."""
    keep = keep if keep is not None else [S.KEY]
    out = score_python(features, make_fixed_scorer, FIXED_INPUTS, FIXED_RETURN, keep=keep)
    return out.select(*keep, "_out.risk", "_out.score", "_out.predictions")
