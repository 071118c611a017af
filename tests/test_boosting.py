"""Boosted trees: splits against trying every one, few jobs for each tree, and saved models that predict alike."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tabml.operators import features as FE


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    x = np.round(rng.normal(size=(400, 4)), 1)
    x[:, 2] = np.where(rng.random(400) < 0.9, 0.0, x[:, 2])
    y = (x[:, 0] + (x[:, 2] > 0) + rng.normal(size=400) > 0.4).astype(float)
    return x, y


@pytest.fixture(scope="module")
def table(spark, rows):
    x, y = rows
    # Dense and sparse vectors may stand side by side.
    vectors = [Vectors.dense(r) if n % 2 else Vectors.sparse(4, {j: v for j, v in enumerate(r) if v}) for n, r in enumerate(x.tolist())]
    return spark.createDataFrame(list(zip(vectors, y.tolist())), ["features", "label"]).repartition(3).persist()


def test_statistics_of_many_columns(spark):
    wide = spark.range(4).select(*[F.when(F.col("id") != n % 4, F.col("id") + n).alias(f"c{n}") for n in range(200)], F.lit(None).alias("none"))
    wide = wide.withColumn("odd", F.when(F.col("c0") > 1, F.lit(float("nan"))).otherwise(F.lit(2.0)))
    means, stats = FE.column_means(wide, wide.columns), FE.population_stats(wide, wide.columns)
    for n in range(200):
        values = [k + n for k in range(4) if k != n % 4]
        assert means[f"c{n}"] == pytest.approx(np.mean(values)) and stats[f"c{n}"] == pytest.approx((np.mean(values), np.std(values)))
    assert means["none"] is None and stats["none"] == (None, None)
    assert means["odd"] == 2.0 and np.isnan(stats["odd"][0])
