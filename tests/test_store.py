"""Versioned stores: an uncommitted version (a stopped run) is ignored and superseded."""

from pyspark.sql import functions as F

from tabml.plans import features as FP
from tabml.plans import validation
from tabml.plans.ingest import raw_extract
from tabml.session import store_dir
from tabml.sources.store import VersionedStore


def test_uncommitted_version_is_ignored(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path / "s"))
    assert store.latest() is None
    v1 = store.next_version()
    spark.range(3).write.parquet(f"{v1}/part")
    store.commit(v1)
    half = store.next_version()
    spark.range(100).write.parquet(f"{half}/part")  # written but never committed
    assert store.latest() == v1
    assert store.read("part").count() == 3
    v2 = store.next_version()
    assert v2 != half
    spark.range(5).write.parquet(f"{v2}/part")
    store.commit(v2)
    assert store.read("part").count() == 5


def test_merge_after_a_stopped_run(spark, sf001, tmp_path):
    raw = raw_extract(spark, sf001)
    files = sorted(r[0] for r in raw.select("src_file").distinct().collect())
    store = FP.ChurnStore(spark, str(tmp_path / "bronze"))
    store.merge(raw.where(F.col("src_file").isin(files[:4])))
    # A run that stopped after writing part of its version leaves no marker.
    stopped = store.next_version()
    raw.limit(5).write.parquet(f"{stopped}/snapshot")
    store.merge(raw)
    out = store.snapshot()
    want = FP.current_bronze(spark, sf001)
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, want.collect()))


def _files(store):
    return {name: store.folders(name) for name in ("snapshot", "features")}


def test_merge_writes_only_the_parts_that_change(spark, sf001, tmp_path):
    raw = raw_extract(spark, sf001)
    store = FP.ChurnStore(spark, str(tmp_path / "s"), parts=16)
    store.merge(raw)
    before, account = _files(store), store.features().orderBy("customerID").first()["customerID"]
    last = raw.where(F.trim("customerID") == account).orderBy(F.desc("extracted_at")).limit(1)
    later = F.timestamp_add("DAY", F.lit(40), "extracted_at").cast("timestamp_ntz")
    new = last.withColumn("extracted_at", later).withColumn("src_file", F.lit("made_up.csv"))
    assert store.merge(raw.unionByName(new.withColumn("churnString", F.lit("maybe"))))
    after = _files(store)
    for name, folders in after.items():
        assert sum(before[name].get(part) != folder for part, folder in folders.items()) == 1
    assert store.features().where(F.col("customerID") == account).isEmpty()
    assert store.features().count() == FP.feature_rows(spark, sf001).count() - 1
    # An older row changes no account, so no part is written.
    old = new.withColumn("extracted_at", F.lit("2001-01-31").cast("timestamp_ntz")).withColumn("src_file", F.lit("late.csv"))
    assert store.merge(raw.unionByName(old)) and _files(store) == after


def test_second_run_processes_nothing(spark, sf001):
    first = sorted(map(tuple, FP.feature_table_upsert(spark, sf001).collect()))
    store = FP.churn_store(spark, sf001)
    version = store.latest()
    assert sorted(map(tuple, FP.feature_table_upsert(spark, sf001).collect())) == first
    assert FP.bronze_upsert(spark, sf001).count() == FP.current_bronze(spark, sf001).count()
    assert store.latest() == version
    decided = validation.version_validation_job(spark, sf001).count()
    versions = VersionedStore(spark, store_dir(spark, "version_validation", sf001))
    last = versions.latest()
    assert validation.version_validation_job(spark, sf001).count() == decided and versions.latest() == last
