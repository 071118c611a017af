"""Keyed table writes and run appends refuse bad keys and repeated runs."""

import pytest

from tabml.sources import tables


def test_feature_table_refuses_null_and_repeated_keys(spark, tmp_path):
    for rows in ([("a", 1), ("a", 2)], [(None, 1), ("b", 2)]):
        df = spark.createDataFrame(rows, "k string, v int")
        with pytest.raises(tables.KeyViolation):
            tables.write_feature_table(df, "t_test.features", ["k"], "made-up test table", str(tmp_path / "ft"))


def test_feature_table_records_key_and_description(spark, tmp_path):
    df = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    out = tables.write_feature_table(df, "t_test.features_ok", ["k"], "made-up test table", str(tmp_path / "ok"))
    assert out.count() == 2
    assert tables.table_keys(spark, "t_test.features_ok") == ["k"]


def test_second_append_of_a_run_is_refused(spark, tmp_path):
    path = str(tmp_path / "preds")
    df = spark.createDataFrame([("r1", "a", 1.0), ("r1", "b", 0.0)], "run_id string, k string, p double")
    tables.append_runs(df, path)
    with pytest.raises(tables.DuplicateRun):
        tables.append_runs(df, path)
    skipped = tables.append_runs(df.union(spark.createDataFrame([("r2", "a", 1.0)], df.schema)), path, on_existing="skip")
    assert {r.run_id for r in skipped.collect()} == {"r2"}
    assert spark.read.parquet(path).count() == 3


def test_a_run_is_appended_as_one_file_however_many_tasks_hold_its_rows(spark, tmp_path):
    rows = spark.range(400).selectExpr("cast(id % 5 as string) as run_id", "id").repartition(8)
    tables.append_runs(rows, str(tmp_path / "predictions"))
    assert len(list((tmp_path / "predictions").glob("run_id=*/*.parquet"))) == 5
