"""Evaluation, registry, trial and validation queries against their reference SQL."""

import pytest

from tabml.plans import evaluation as E
from tabml.plans import registry as R
from tabml.plans import validation as V
from tests.oracle import assert_same

CASES = [
    (E.accuracy_by_version, E.ACCURACY_BY_VERSION_SQL),
    (E.confusion_matrix_by_version, E.CONFUSION_MATRIX_BY_VERSION_SQL),
    (E.slice_accuracy_by_version, E.SLICE_ACCURACY_BY_VERSION_SQL),
    (E.classification_metrics_by_version, E.CLASSIFICATION_METRICS_BY_VERSION_SQL),
    (E.score_curves_by_version, E.SCORE_CURVES_BY_VERSION_SQL),
    (E.run_summary, E.RUN_SUMMARY_SQL),
    (E.latest_prediction_per_customer, E.LATEST_PREDICTION_PER_CUSTOMER_SQL),
    (E.append_predictions, E.APPEND_PREDICTIONS_SQL),
    (E.score_drift_by_version, E.SCORE_DRIFT_BY_VERSION_SQL),
    (E.slice_calibration_by_version, E.SLICE_CALIBRATION_BY_VERSION_SQL),
    (R.decode_events, R.DECODE_EVENTS_SQL),
    (R.event_quarantine, R.EVENT_QUARANTINE_SQL),
    (R.validation_triggers, R.VALIDATION_TRIGGERS_SQL),
    (R.pending_transition_requests, R.PENDING_TRANSITION_REQUESTS_SQL),
    (R.version_lineage, R.VERSION_LINEAGE_SQL),
    (R.best_trial, R.BEST_TRIAL_SQL),
    (R.trial_leaderboard, R.TRIAL_LEADERBOARD_SQL),
    (R.experiment_summary, R.EXPERIMENT_SUMMARY_SQL),
    (V.check_predicts, V.CHECK_PREDICTS_SQL),
    (V.check_signature, V.CHECK_SIGNATURE_SQL),
    (V.check_slices, V.CHECK_SLICES_SQL),
    (V.check_documentation, V.CHECK_DOCUMENTATION_SQL),
    (V.promotion_verdict, V.PROMOTION_VERDICT_SQL),
    (V.version_validation_job, V.VERSION_VALIDATION_JOB_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, query, sql):
    root = request.getfixturevalue(which)
    assert_same(query(spark, root), root, sql)
