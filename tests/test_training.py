"""Training laws: the logistic objective's gradient vanishes, saved units reload identically, the search keeps its budget."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabml import schema as S
from tabml.operators import features as FE
from tabml.plans import features as FP
from tabml.plans import training as TP


def test_logistic_gradient_near_zero(spark, sf001):
    coefs = {r.term: r.coefficient for r in TP.train_logistic(spark, sf001).collect()}
    rows = FP.feature_rows(spark, sf001)
    z = FE.standardize(rows, S.MODEL_INPUTS, keep=[S.LABEL]).collect()
    x = np.array([[r[c] for c in S.MODEL_INPUTS] for r in z])
    y = np.array([r[S.LABEL] for r in z], dtype=float)
    w = np.array([coefs[c] for c in S.MODEL_INPUTS])
    p = 1 / (1 + np.exp(-(x @ w + coefs["intercept"])))
    grad_w = x.T @ (p - y) + w
    grad_b = np.sum(p - y)
    assert np.max(np.abs(grad_w)) < 1e-3 and abs(grad_b) < 1e-3


def test_saved_unit_holds_the_trained_coefficients(spark, sf001):
    coefs = {r.term: r.coefficient for r in TP.train_logistic(spark, sf001).collect()}
    z = FE.standardize(FP.feature_rows(spark, sf001), S.MODEL_INPUTS, keep=[S.KEY]).collect()
    want = {r[S.KEY]: 1 / (1 + np.exp(-coefs["intercept"] - sum(coefs[c] * r[c] for c in S.MODEL_INPUTS))) for r in z}
    got = TP.fit_model_roundtrip(spark, sf001).collect()
    assert len(got) == len(want)
    for r in got:
        assert r.score == pytest.approx(want[r[S.KEY]], abs=1e-9) and r.prediction == (r.score >= 0.5)


def test_label_never_changes_predictions(spark, sf001):
    _, path = TP.fit_logistic_unit(spark, sf001)
    rows = FP.feature_rows(spark, sf001)
    a = TP.score_saved(rows, path).select(S.KEY, F.col("predictions").alias("a"))
    b = TP.score_saved(rows.withColumn(S.LABEL, 1 - F.col(S.LABEL)), path).select(S.KEY, F.col("predictions").alias("b"))
    assert a.join(b, S.KEY).where("a != b").count() == 0 and a.count() == rows.count()


def leaf(*counts):
    return {"counts": list(counts)}


def inner(at, left, right):
    return {"counts": [a + b for a, b in zip(left["counts"], right["counts"])], "input": "x", "at": at, "left": left, "right": right}


def subtrees(tree):
    """Every way to cut a tree back."""
    yield leaf(*tree["counts"])
    if "input" in tree:
        for left, right in product(subtrees(tree["left"]), subtrees(tree["right"])):
            yield inner(tree["at"], left, right)


def test_search_budget(spark, sf001, tmp_path):
    trials = TP.run_search(spark, FP.feature_rows(spark, sf001), str(tmp_path / "trials"), budget_s=1.0).collect()
    assert 1 <= len(trials) < len(TP.search_candidates())
    assert all(0 <= t.val_f1_score <= 1 and 0 <= t.val_accuracy_score <= 1 for t in trials)
