"""Validation checks and the verdict on made-up edge cases."""

from pyspark.sql import functions as F

from tabml import schema as S
from tabml.operators import validation as VA

VERSIONS = "model_name string, version int, run_id string, description string"


def test_slice_gate_rules(spark):
    versions = spark.createDataFrame(
        [("m", 1, "r1", None), ("m", 2, "r2", None), ("m", 3, "r3", None), ("m", 4, None, None)], VERSIONS
    )
    runs = spark.createDataFrame(
        [("r1", {"demographic_vars": "g"}), ("r2", {"demographic_vars": " g , "}), ("r3", {"demographic_vars": ""})],
        "run_id string, tags map<string,string>",
    )
    rows = []
    # Version 1: slice accuracies 0.9 and 0.2. Version 2: exactly 0.55 in one slice.
    rows += [("m", 1, "a", 1.0, 1.0 if i < 9 else 0.0) for i in range(10)]
    rows += [("m", 1, "b", 1.0, 1.0 if i < 2 else 0.0) for i in range(10)]
    rows += [("m", 2, "a", 1.0, 1.0 if i < 11 else 0.0) for i in range(20)]
    rows += [("m", 2, "b", 1.0, 1.0) for _ in range(5)]
    lab = spark.createDataFrame(rows, "model_name string, version int, g string, label double, predictions double")
    out = {r.version: r for r in VA.check_slices(versions, runs, lab, ["g"]).collect()}
    assert out[1].demo_test == "fail" and abs(out[1].min_pct_acc - 0.2) < 1e-12 and out[1].slices == 2
    assert out[2].demo_test == "fail" and out[2].slice_cols == ["g"]
    assert out[3].demo_test == "none" and out[3].slices is None
    assert out[4].demo_test == "none"
    anyrule = {r.version: r.demo_test for r in VA.check_slices(versions, runs, lab, ["g"], rule="any").collect()}
    assert anyrule[1] == "pass"


def test_description_and_artifacts(spark):
    versions = spark.createDataFrame(
        [("m", 1, "r1", None), ("m", 2, "r2", "x" * 20), ("m", 3, "r3", "é" * 21), ("m", 4, None, "y" * 30)], VERSIONS
    )
    artifacts = spark.createDataFrame(
        [("r1", "model/model.pkl"), ("r2", "model/MLmodel"), ("r3", "plots/roc.png"), ("r3", "model/MLmodel")],
        "run_id string, path string",
    )
    got = {r.version: (r.has_description, r.has_artifacts) for r in VA.check_documentation(versions, artifacts).collect()}
    assert got == {1: (0, 0), 2: (0, 0), 3: (1, 1), 4: (1, 0)}


def test_signature_lists(spark):
    sig = '{"inputs": [{"name": "Tenure"}, {"name": "contract_Month-to-month"}, {"name": "age_band"}]}'
    versions = spark.createDataFrame(
        [("m", 1, sig), ("m", 2, None), ("m", 3, '{"inputs": []}'), ("m", 4, "not json")],
        "model_name string, version int, signature string",
    )
    out = {r.version: r for r in VA.check_signature(versions, S.FEATURE_COLUMNS, S.MODEL_INPUTS).collect()}
    assert out[1].has_signature == 1 and out[1].unknown_inputs == ["age_band"]
    assert "tenure" not in [m.lower() for m in out[1].missing_inputs] and len(out[1].missing_inputs) == 43
    assert [out[v].has_signature for v in (2, 3, 4)] == [0, 0, 0]
    assert out[2].unknown_inputs == [] and out[2].missing_inputs == []


def test_verdict(spark):
    key = "model_name string, version int"
    predicts = spark.createDataFrame([("m", 1, 1), ("m", 2, 0), ("m", 3, 1)], key + ", predicts int")
    signature = spark.createDataFrame([("m", 1, 1), ("m", 2, 1), ("m", 3, 1)], key + ", has_signature int")
    docs = spark.createDataFrame([("m", 1, 1, 1), ("m", 2, 1, 1), ("m", 3, 1, 1)], key + ", has_description int, has_artifacts int")
    slices = spark.createDataFrame([("m", 1, "none"), ("m", 2, "fail")], key + ", demo_test string")
    out = {r.version: (r.verdict, r.failed_checks) for r in VA.verdict(predicts, signature, slices, docs).collect()}
    assert out == {1: ("approve", []), 2: ("reject", ["demo_test", "predicts"]), 3: ("approve", [])}


def test_validation_job_decides_each_request_once(spark, sf001, tmp_path):
    from tabml.plans import validation as V

    store = str(tmp_path / "validation")
    first = V.validate_requests(spark, sf001, store).collect()
    again = V.validate_requests(spark, sf001, store).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    assert len({r.event_id for r in again}) == len(again)
