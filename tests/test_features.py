"""Feature operators: snapshots, one-hot encoding, name clean-up, imputation and scaling."""

import pytest
from pyspark.sql import functions as F

from tabml import schema as S
from tabml.operators import features as FE
from tabml.plans import features as FP


def test_latest_snapshot_orders_by_time_then_file_then_row(spark):
    rows = [
        ("A", "2024-01-31 00:00:00", "2024-02-01 00:00:00", "f1", 1, "old"),
        ("A", "2024-02-29 00:00:00", "2024-03-01 00:00:00", "f2", 5, "new"),
        ("A", "2024-01-31 00:00:00", "2024-05-01 00:00:00", "f1_resend", 1, "late correction"),
        ("B", "2024-02-29 00:00:00", "2024-03-01 00:00:00", "f2", 7, "tie low row"),
        ("B", "2024-02-29 00:00:00", "2024-03-01 00:00:00", "f2", 9, "tie high row"),
        (None, "2024-12-31 00:00:00", "2025-01-01 00:00:00", "f9", 1, "no key"),
    ]
    df = spark.createDataFrame(rows, "customerID string, extracted_at string, landed_at string, src_file string, src_row long, v string")
    df = df.withColumn("extracted_at", F.col("extracted_at").cast("timestamp_ntz")).withColumn("landed_at", F.col("landed_at").cast("timestamp_ntz"))
    got = {r.customerID: r.v for r in FE.latest_snapshot(df).collect()}
    assert got == {"A": "new", "B": "tie high row"}


def test_latest_snapshot_sorts_short_rows(spark):
    """Listed values come back as they were, nulls too, though only one number stands for them in the aggregate."""
    listed = S.LISTED_VALUES
    most = max(map(len, listed.values()))
    values = [[None, *v] for v in listed.values()]
    rows = [(f"k{i}", i, *[v[(i + c) % len(v)] for c, v in enumerate(values)]) for i in range(3 * most * len(listed))]
    df = spark.createDataFrame(rows, f"customerID string, at long, {', '.join(f'{c} string' for c in listed)}")
    latest = FE.latest_snapshot(df, order=["at"], listed=listed)
    assert sorted(map(tuple, latest.collect())) == sorted(rows)
    sort = latest._jdf.queryExecution().optimizedPlan().toString()
    assert "max(row" in sort and "_packed" in sort.split("max(row")[1]


def test_one_hot_null_and_unseen_give_zeros(spark):
    df = spark.createDataFrame([(1, "a b"), (2, None), (3, "zz")], "k int, c string")
    out = FE.one_hot(df, {"c": ["a b", "c(d)"]}).orderBy("k").collect()
    assert out[0].asDict() == {"k": 1, "c_ab": 1, "c_c_d": 0}
    assert [r.c_ab + r.c_c_d for r in out] == [1, 0, 0]


def test_vectors_of_many_values_lead_back_to_them(spark):
    n = 100_000
    rows = spark.range(n).select(
        "id", F.concat(F.lit("v"), F.col("id").cast("string")).alias("wide"),
        F.when(F.col("id") % 3 != 0, F.col("id") % 2).alias("few"), F.lit(None).cast("string").alias("none"),
    )
    index = FE.value_index(rows, ["wide", "few", "none"]).persist()
    spans = {r.source_column: tuple(r)[1:] for r in index.groupBy("source_column").agg(
        F.min("position"), F.max("position"), F.countDistinct("position")).collect()}
    assert spans == {"wide": (0, n - 1, n), "few": (0, 1, 2)}
    unseen = rows.limit(1).select((F.col("id") * 0 - 1).alias("id"), F.lit("new").alias("wide"), F.lit(7).cast("long").alias("few"), "none")
    out = FE.one_hot_vectors(rows.unionByName(unseen), ["wide", "few", "none"], index)
    assert out.columns == ["id", "wide", "few", "none", "indicators"]
    plain = out.select("id", "wide", "few", F.unwrap_udt("indicators").alias("v"))
    # One vector may be stored dense if that is shorter; with 100,002 places none is.
    assert plain.where(f"v.type != 0 or v.size != {n + 2}").count() == 0
    offset = F.when(F.col("source_column") == "few", n).otherwise(0)
    names = index.select((F.col("position") + offset).alias("at"), "source_column", "value")
    back = plain.select("id", "wide", "few", F.explode("v.indices").alias("at")).join(names, "at")
    wrong = F.col("value") != F.when(F.col("source_column") == "few", F.col("few").cast("string")).otherwise(F.col("wide"))
    assert back.where(wrong).count() == 0
    assert back.count() == n + rows.where("few is not null").count()
    assert plain.where("id = -1 and size(v.indices) = 0").count() == 1


def test_name_collision_is_refused():
    with pytest.raises(FE.NameCollision):
        FE.one_hot_columns({"c": ["a b", "ab"]})
    with pytest.raises(FE.NameCollision):
        FE.one_hot_columns({"c": ["Yes", "YES"]})


def test_value_names_flag_collisions(spark):
    df = spark.createDataFrame([("Yes",), (" Yes ",), ("YES",), ("No",), ("No",)], "partner string")
    got = {r.value: (r.feature_name, r.rows, r.collides) for r in FE.value_names(df, ["partner"]).collect()}
    assert got == {
        "Yes": ("partner_Yes", 1, True), " Yes ": ("partner_Yes", 1, True),
        "YES": ("partner_YES", 1, True), "No": ("partner_No", 2, False),
    }


def test_vocabulary_sorted_and_empty_for_all_null(spark):
    df = spark.createDataFrame([("b", None), ("a", None), ("b", None)], "x string, y string")
    got = {r.source_column: (r.vals, r.feature_names) for r in FE.fit_vocabulary(df, ["x", "y"]).collect()}
    assert got == {"x": (["a", "b"], ["x_a", "x_b"]), "y": ([], [])}


def test_mean_imputation_of_integer_column(spark):
    df = spark.createDataFrame([(0,), (1,), (None,)], "x int").withColumn("x", F.col("x").cast("double"))
    filled = FE.fill_values(df, FE.column_means(df, ["x"]))
    assert sorted(r.x for r in filled.collect()) == [0.0, 0.5, 1.0]


def test_all_null_column_stays_null(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    assert FE.column_means(df, ["x"]) == {"x": None}
    assert [r.x for r in FE.fill_values(df, {"x": None}).collect()] == [None, None]


def test_mode_ties_go_to_first_value(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "c string")
    assert FE.column_modes(df, ["c"]) == {"c": "a"}


def test_standardize_population_and_constant(spark):
    df = spark.createDataFrame([(1, 1.0, 5.0), (2, 3.0, 5.0)], "k int, x double, c double")
    out = FE.standardize(df, ["x", "c"], keep=["k"]).orderBy("k").collect()
    assert [(r.x, r.c) for r in out] == [(-1.0, 0.0), (1.0, 0.0)]


def test_churn_features_indicators_sum_to_one(spark, sf001):
    from tabml.plans.features import feature_rows

    rows = feature_rows(spark, sf001)
    assert rows.columns == S.FEATURE_COLUMNS
    for col, values in S.CATEGORY_VALUES.items():
        total = sum(F.col(S.indicator_name(col, v)) for v in values)
        assert rows.where(~total.isin(0, 1)).count() == 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_category_vectors_tell_each_accounts_values(spark, request, which):
    from tabml.plans import features as FP

    root = request.getfixturevalue(which)
    _, index = FP.encode_categories(spark, root)
    known, names = index.collect(), []
    for c in S.CATEGORY_VALUES:
        names += [(c, r.value) for r in sorted((r for r in known if r.source_column == c), key=lambda r: r.position)]
    rows = FP.current_bronze(spark, root, [S.KEY, *S.CATEGORY_VALUES]).collect()
    want = {r[S.KEY]: {(c, r[c]) for c in S.CATEGORY_VALUES if r[c] is not None} for r in rows}
    got = FP.category_vectors(spark, root).collect()
    assert {r[S.KEY]: {names[p] for p in r.positions} for r in got} == want
    assert len(got) == len(rows) and {r.size for r in got} == {len(names)}


def test_feature_rows_are_derived_once(spark, odd):
    # Without a published table, the rows come from the extracts.
    spark.sql(f"DROP TABLE IF EXISTS {FP.FEATURE_TABLE}")
    rows = FP.feature_rows(spark, odd)
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan
    assert sorted(rows.inputFiles()) == sorted(FP.feature_rows(spark, odd).inputFiles())
    derived = FP.FE.churn_features(FP.current_bronze(spark, odd))
    assert rows.dtypes == derived.dtypes and rows.exceptAll(derived).count() == derived.exceptAll(rows).count() == 0
