"""Jobs over accounts' history against their reference SQL, and the monthly backtest."""

import random

import pytest

from tabml.operators.calibration import calibrated
from tabml.operators.evaluation import compare_stages


def test_stage_comparison_counts_latest_predictions(spark):
    # Made-up predictions: the Staging version (2) mends account b, breaks c, and never saw d.
    rows = [
        ("r1", "a", 1, 1.0, 1, 1), ("r1", "b", 1, 0.0, 1, 1), ("r1", "c", 1, 0.0, 0, 1), ("r1", "d", 1, 0.0, 0, 1),
        ("r2", "a", 2, 0.0, 1, 2), ("r3", "a", 2, 1.0, 1, 2), ("r2", "b", 2, 1.0, 1, 2), ("r2", "c", 2, 1.0, 0, 2),
        ("r4", "a", 2, None, 1, 3), ("r4", "d", 3, 0.0, 0, 3),
    ]
    scored = spark.createDataFrame(rows, "run_id string, customerID string, version int, predictions double, label int, scored_at int").selectExpr("*", "'m' as model_name")
    stages = spark.createDataFrame(
        [("m", "Production", 1), ("m", "Staging", 2), ("idle", "Production", 1), ("idle", "Staging", 3), ("alone", "Staging", 1)],
        "model_name string, stage string, version int",
    )
    got = {r["model_name"]: tuple(r)[1:] for r in compare_stages(scored, stages).collect()}
    assert got == {"m": (1, 2, 3, 1, 1, 1, 0, 0.0), "idle": (1, 3, 0, 0, 0, 0, 0, None)}


def test_calibration_is_the_best_rising_fit(spark, sf001):
    # Made-up outcomes with ties, runs and reversals; the fit at a score is a max over starts of a min over ends.
    rng = random.Random(5)
    rows = [("m", v, rng.randrange(30) / 30, int(rng.random() < 0.4)) for v in (1, 2, 3) for _ in range(40 * v)]
    got = calibrated(spark.createDataFrame(rows, "model_name string, version int, score double, outcome int")).collect()
    for version in (1, 2, 3):
        mine = [r for r in rows if r[1] == version]
        scores = sorted({r[2] for r in mine})

        def rate(low, high):
            found = [r[3] for r in mine if low <= r[2] <= high]
            return sum(found) / len(found)

        fit = {s: max(min(rate(a, b) for b in scores if b >= s) for a in scores if a <= s) for s in scores}
        stretches = sorted((r for r in got if r["version"] == version), key=lambda r: r["min_score"])
        assert len(stretches) == len({round(x, 12) for x in fit.values()})
        assert sum(r["rows"] for r in stretches) == len(mine)
        for s, x in fit.items():
            (r,) = [r for r in stretches if r["min_score"] <= s <= r["max_score"]]
            assert r["calibrated"] == pytest.approx(x)
