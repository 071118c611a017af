"""Evaluation operators against brute force on made-up scored rows, ties and NaN included."""

import math
import random

import pytest

from tabml.operators import evaluation as EV

SCHEMA = "model_name string, version int, label int, score double, predictions double"


def made_up_rows(seed=7, n=400):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        label = int(rng.random() < 0.3)
        score = round(min(1.0, max(0.0, rng.gauss(0.35 + 0.3 * label, 0.2))), 2)  # rounding makes ties
        rows.append(("m", 1 + i % 2, label, score, float(score >= 0.5)))
    rows.append(("m", 1, 1, float("nan"), None))
    return rows


def brute_auc(rows):
    pos = [s for _, _, y, s, _ in rows if y == 1]
    neg = [s for _, _, y, s, _ in rows if y == 0]
    wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def test_exact_auc_and_metrics(spark):
    rows = made_up_rows()
    df = EV.scorable(spark.createDataFrame(rows, SCHEMA))
    got = {r.version: r for r in EV.classification_metrics(df).collect()}
    for v in (1, 2):
        mine = [r for r in rows if r[1] == v and r[4] is not None and not math.isnan(r[3])]
        assert abs(got[v].roc_auc - brute_auc(mine)) < 1e-12
        tp = sum(1 for r in mine if r[2] == 1 and r[4] == 1.0)
        fp = sum(1 for r in mine if r[2] == 0 and r[4] == 1.0)
        fn = sum(1 for r in mine if r[2] == 1 and r[4] == 0.0)
        assert (got[v].tp, got[v].fp, got[v].fn) == (tp, fp, fn)
        assert abs(got[v].f1 - 2 * tp / (2 * tp + fp + fn)) < 1e-12
        approx = {r.version: r.auc for r in EV.approx_auc(df).collect()}[v]
        assert abs(approx - got[v].roc_auc) <= 0.01 * got[v].roc_auc


def test_curves_never_grow(spark):
    df = spark.createDataFrame(made_up_rows(), SCHEMA)
    pts = sorted((r.version, r.threshold, r.tp, r.fp) for r in EV.score_curves(df).collect())
    for a, b in zip(pts, pts[1:]):
        if a[0] == b[0]:
            assert b[2] <= a[2] and b[3] <= a[3]


def test_quantile_rank_error(spark):
    rng = random.Random(3)
    rows = [("m", 1, 0, rng.random(), 0.0) for _ in range(5000)]
    df = spark.createDataFrame(rows, SCHEMA)
    scores = sorted(r[3] for r in rows)
    for r in EV.score_quantiles(df, [0.1 * i for i in range(1, 10)]).collect():
        rank = sum(1 for s in scores if s <= r.score)
        assert abs(rank - r.q * len(scores)) <= 0.01 * len(scores)


def test_slice_accuracy_null_slice_is_kept(spark):
    rows = [("m", 1, 1, 0.9, 1.0, None), ("m", 1, 0, 0.9, 1.0, None), ("m", 1, 0, 0.1, None, 1.0)]
    df = spark.createDataFrame(rows, SCHEMA + ", s double")
    got = {r.s: (r.acc, r.obs) for r in EV.slice_accuracy(df, ["s"]).collect()}
    assert got == {None: (1, 2), 1.0: (0, 1)}


@pytest.mark.parametrize("scale, shift", [(1.0, 0.0), (0.00002, 0.0), (1e-9, 0.5)])
def test_approximate_auc_is_within_one_percent_wherever_scores_lie(spark, scale, shift):
    rng = random.Random(9)
    rows = [("m", 1, shift + scale * min(1.0, rng.random() * (0.6 + 0.4 * y)), y) for y in (0, 1) for _ in range(20_000)]
    scored = spark.createDataFrame(rows, "model_name string, version int, score double, label int")
    near, exact = EV.approx_auc(scored).first()["auc"], EV.exact_auc(scored).first()["roc_auc"]
    assert abs(near - exact) <= 0.01 * exact
