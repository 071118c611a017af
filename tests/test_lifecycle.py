"""What must hold from one run of a job to the next: new data is seen, versions are new, appended rows count once."""

import json

import pytest
from pyspark.sql import functions as F

from tabml import schema as S
from tabml.plans import features, lifecycle, training, validation
from tabml.session import source_version


def _land(frame, folder, files):
    """Write the rows of one run as several files, each a part of its rows."""
    for n in range(files):
        part = frame.where(F.pmod(F.xxhash64(S.KEY), F.lit(files)) == n)
        part.coalesce(1).write.mode("append").parquet(folder)


def test_replaced_extract_changes_the_features(spark, sf001, tmp_path):
    raw = spark.read.parquet(f"{sf001}/customer_extract.parquet")
    root, table = str(tmp_path), str(tmp_path / "customer_extract.parquet")
    raw.write.parquet(table)
    before = source_version(spark, root)
    features.churn_feature_table(spark, root)
    whole = features.feature_rows(spark, root).count()
    raw.where(F.pmod(F.xxhash64("customerID"), F.lit(2)) == 0).write.mode("overwrite").parquet(table)
    assert source_version(spark, root) != before
    assert 0 < features.feature_rows(spark, root).count() < whole


def test_each_registration_gets_a_new_version_with_a_loadable_model(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr(training, "search_candidates", lambda: [("decision_tree", {"maxDepth": 2}, lambda p: training.TR.tree(max_depth=2))])
    first, second = (training.monthly_retrain_job(spark, sf001, "test_model").first() for _ in range(2))
    assert second["version"] == first["version"] + 1
    path = training.registered_model(spark, "test_model", second["version"])
    rows = features.feature_rows(spark, sf001)
    assert training.score_saved(rows, path).where("predictions is not null").count() == rows.count()
    with pytest.raises(LookupError):
        training.registered_model(spark, "test_model", second["version"] + 1)


def test_validation_without_requests_gives_no_rows(spark, sf001, tmp_path):
    import os

    for name in os.listdir(sf001):
        if name != "registry_events.parquet":
            os.symlink(f"{sf001}/{name}", tmp_path / name)
    events = spark.read.parquet(f"{sf001}/registry_events.parquet")
    events.where(~F.col("payload").contains("TRANSITION_REQUEST_CREATED")).write.parquet(str(tmp_path / "registry_events.parquet"))
    assert validation.version_validation_job(spark, str(tmp_path)).count() == 0


def test_rejected_version_scores_nothing(spark, sf001, monkeypatch):
    monkeypatch.setattr(training, "search_candidates", lambda: [("decision_tree", {"maxDepth": 2}, lambda p: training.TR.tree(max_depth=2))])
    monkeypatch.setattr(training.TR, "signature", lambda rows, inputs: "{}")
    got = lifecycle.model_lifecycle_job(spark, sf001, "unsigned").first()
    assert (got["verdict"], got["stage"], got["run_id"], got["scored_rows"]) == ("reject", "None", None, 0)
    assert "has_signature" in got["failed_checks"]
